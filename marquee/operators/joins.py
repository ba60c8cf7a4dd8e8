"""Join strategies for link-to-dimension lookups.

A link table (film -> genre, film -> person) is joined to a dimension keyed by a unique id.
Two properties of the catalogue drive the strategy:

* dimensions can be small (48 genres) or grow with the data (people);
* link keys are skewed: one genre or one placeholder person can hold a third of all links.

``lookup_join`` broadcasts the dimension only after checking its row count against a bound.
Beyond the bound it shuffles both sides, and salts the hottest keys so that no single task
receives all rows of one key. Results are exact either way; only the distribution changes.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimensions up to this many rows are broadcast to every task (about 40 MB for the
# narrow person and genre projections used here).
DEFAULT_BROADCAST_ROWS = 500_000
# A key is treated as hot when a sample suggests it holds at least this many link rows,
# far more than one task should sort and join on its own.
DEFAULT_HOT_ROWS = 200_000
# Number of salt buckets a hot key is spread over.
DEFAULT_SALT_BUCKETS = 64
HOT_KEY_SAMPLE_FRACTION = 0.01


_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows.

    The answer is remembered for the lifetime of the DataFrame object, so a dimension used
    by several branches of one job is counted once.
    """
    seen = _checked.setdefault(df, {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def hot_keys(links: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS,
             fraction: float = HOT_KEY_SAMPLE_FRACTION) -> DataFrame:
    """Keys estimated, from a random sample of ``links``, to hold ``hot_rows`` rows or more.

    A hot key also holds at least half of an average shuffle partition, so there are never more
    than two of them for each partition. The sample only chooses which keys to spread over
    several tasks; it never removes rows from any result.
    """
    sample = links.select(key).sample(fraction=fraction, seed=17)
    half_partition = sample.count() / (2 * int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= F.lit(max(1.0, hot_rows * fraction, half_partition)))
            .select(F.col(key).alias("_hot_key")))


def lookup_join(links: DataFrame, dim: DataFrame, link_key: str, dim_key: str, *,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                salt_buckets: int = DEFAULT_SALT_BUCKETS,
                hot_rows: int = DEFAULT_HOT_ROWS,
                spread_by: Column | None = None) -> DataFrame:
    """Left outer join of ``links`` to ``dim`` on ``links[link_key] == dim[dim_key]``.

    Every link row is kept; unmatched rows get null dimension columns. ``dim_key`` must be
    unique in ``dim``. ``spread_by`` picks the salt of a hot-key link row (default: a hash
    of all link columns), so equal rows land in the same bucket.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        return links.join(F.broadcast(dim), links[link_key] == dim[dim_key], "left")

    # The hot key list is bounded by the number of partitions. It is fixed once on the driver so that
    # both sides are salted from the same list, however often either side is recomputed.
    key_type = links.schema[link_key].dataType
    chosen = [r["_hot_key"] for r in hot_keys(links, link_key, hot_rows).collect()]
    if not chosen:
        return links.join(dim, links[link_key] == dim[dim_key], "left")
    hot = F.broadcast(links.sparkSession.createDataFrame(
        [(k,) for k in chosen], T.StructType([T.StructField("_hot_key", key_type)])))
    spread = spread_by if spread_by is not None else F.xxhash64(*[F.col(c) for c in links.columns])
    salted_links = (links.join(hot, links[link_key] == hot["_hot_key"], "left")
                    .withColumn("_salt", F.when(F.col("_hot_key").isNotNull(),
                                                F.pmod(spread, F.lit(salt_buckets))).otherwise(F.lit(0)))
                    .drop("_hot_key"))
    salted_dim = (dim.join(hot, dim[dim_key] == hot["_hot_key"], "left")
                  .withColumn("_salt", F.explode(
                      F.when(F.col("_hot_key").isNotNull(), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_hot_key")
                  .withColumnRenamed("_salt", "_dim_salt"))
    joined = salted_links.join(
        salted_dim,
        (salted_links[link_key] == salted_dim[dim_key]) & (salted_links["_salt"] == salted_dim["_dim_salt"]),
        "left",
    )
    return joined.drop("_salt", "_dim_salt")


def semi_join(left: DataFrame, left_key: str, keys: DataFrame, key: str,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``left`` rows whose ``left_key`` is in ``keys[key]``.

    A set of changed keys is usually small, but only a count tells: within the bound it is
    broadcast, so the large side is scanned once and never shuffled; beyond it both sides
    are shuffled and adaptive execution splits skewed keys.
    """
    if fits_broadcast(keys, max_broadcast_rows):
        keys = F.broadcast(keys)
    return left.join(keys, left[left_key] == keys[key], "left_semi")
