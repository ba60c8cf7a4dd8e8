"""A distributed global rank: 1-based positions in a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task. Instead the
rows are range-partitioned and sorted, each row takes its index within its partition, and
the per-partition row counts (one small row per partition) turn those indexes into global
positions. The sorted rows are checkpointed to the shared folder so that the count pass and
the numbering pass see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_rank(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus ``name``: each row's 1-based position under ``order_by``.

    ``order_by`` must be a total order (end with a unique key) for ranks to be reproducible.
    """
    tagged = (df.orderBy(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, so one task and a broadcast are safe.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
            .drop("_part", "_mid", "_offset"))
