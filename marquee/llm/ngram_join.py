"""Documents that share most of their word n-grams, by a blocked sparse matrix product.

Think of a matrix with a row for each document and a column for each n-gram. Its product with its
own transpose holds the overlap of every two documents. It is never computed as a whole:

* Equal rows are one row.
* Rows that can reach the threshold are brought into common blocks by bands of MinHash values; two
  rows at the threshold miss each other once in 140 million times.
* A block is multiplied one slice of columns after another, rare n-grams first. Overlaps add up,
  and a pair is dropped once its overlap so far and what is left of the smaller row cannot make
  the overlap that their sizes demand. What remains is exact.

Rows that belong together can be too many for one block. They are then dealt over several blocks,
and a few guides, which go to all of them, tie the blocks together. Only documents that are still
apart from most of their group afterwards are sent to every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import connected_components, spread_join
from marquee.llm.near_dedup import band_keys, shingle_hashes, signature

WORDS = 4
THRESHOLD = 85          # percent of the union that two linked documents share
BLOCK_ROWS = 512        # documents multiplied at once
BLOCK_GRAMS = 2_000_000  # n-grams of all rows of a block, unless one document has more
GUIDES = 8              # documents of a large group that go to all of its blocks
SLICE = 4096            # columns multiplied at once


def overlaps(sets: list[np.ndarray], apart: np.ndarray, threshold: int = THRESHOLD) -> np.ndarray:
    """Which two of ``sets`` (of distinct numbers) share ``threshold`` percent of their union.

    Only pairs marked in the square matrix ``apart`` are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    need = -(-threshold * np.add.outer(sizes, sizes) // (100 + threshold))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, rows_in = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Columns with a single row add to no overlap. The others stand in order of their rows, fewest first.
    order = np.argsort(rows_in, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.count_nonzero(rows_in == 1)
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]

    left = np.bincount(owner, minlength=len(sets))
    found = np.zeros(need.shape, np.float32)
    open_pairs = apart & (np.minimum.outer(left, left) >= need)
    at = 0
    while at < len(column) and open_pairs.any():
        stop = int(np.searchsorted(column, column[at] + SLICE))
        rows = np.flatnonzero(open_pairs.any(0) | open_pairs.any(1))
        row_of = np.full(len(sets), -1)
        row_of[rows] = np.arange(len(rows))
        here = row_of[owner[at:stop]]
        part = np.zeros((len(rows), int(column[stop - 1] - column[at]) + 1), np.float32)
        part[here[here >= 0], column[at:stop][here >= 0] - column[at]] = 1
        found[np.ix_(rows, rows)] += part @ part.T
        left = left - np.bincount(owner[at:stop], minlength=len(sets))
        open_pairs &= found + np.minimum.outer(left, left) >= need
        at = stop
    return open_pairs & (found >= need)


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    low = np.arange(len(linked))
    while True:
        near = np.where(linked, low, len(low)).min(1, initial=len(low))
        lower = np.minimum(low, near)
        lower = lower[lower]
        if (lower == low).all():
            return low
        low = lower


def _multiply(table: pa.Table, threshold: int) -> pa.Table:
    """Links of one block: each document to the smallest one that it reaches in the block."""
    docs, first = np.unique(table["doc"].to_numpy(), return_index=True)     # guides can arrive twice
    links = (docs[:0], docs[:0])
    if len(docs) > 1:
        group = table["group"].to_numpy()[first]
        sets = [np.frombuffer(table["grams"][int(i)].as_py(), np.uint64) for i in first]
        linked = overlaps(sets, np.not_equal.outer(group, group), threshold)
        low = smallest_linked(linked)
        links = (docs[low != np.arange(len(low))], docs[low[low != np.arange(len(low))]])
    return pa.table({"a": pa.array(links[0], pa.int64()), "b": pa.array(links[1], pa.int64())})


def ngram_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS,
                 threshold: int = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    A document's n-grams are its distinct runs of ``words`` words, or the whole text if it has
    fewer; A-Z count as a-z, and words are parted by ASCII white space. Two documents are linked
    when they share ``threshold`` percent of the union, and ``component_id`` is the smallest key
    that a document reaches over links. Null or blank texts have no n-grams and no links. Keys
    must be unique whole numbers; rows with a null key are left out.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for value in batch.column("text"):
                grams = shingle_hashes(value.as_py(), words)
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                bands.append(band_keys(signature(grams)) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc", "n_shingles", "digest", "bands"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(value.as_py(), words).tobytes() for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.binary())], names=["doc", "grams"])

    # Numbers only, and small next to the texts; written once because several steps read them.
    described = texts.mapInArrow(describe, "doc long, n_shingles long, digest binary, bands array<long>").checkpoint()
    classes = (described.where("digest is not null").groupBy("digest", "n_shingles", "bands")
               .agg(F.min("doc").alias("doc")))

    # A bucket holds the documents with one band in common. Those with the same documents (an
    # order-free sum of hashes tells) are one bucket.
    entries = classes.select("doc", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        "doc", "n_shingles", F.xxhash64("band", "value").alias("bucket"))
    mixed = F.xxhash64("doc")
    buckets = (entries.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("grams"),
                    F.sum(F.shiftright(mixed, 16)).alias("s1"), F.sum(F.shiftright(F.xxhash64(mixed), 16)).alias("s2"))
               .where("n > 1").groupBy("n", "grams", "s1", "s2").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.greatest(F.col("n") / block_rows, F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks")))
    members = (spread_join(entries.select("bucket", "doc"), buckets, "bucket", "doc")
               .withColumn("block", F.pmod(F.xxhash64("doc", F.lit(7)), F.col("blocks")).cast("int")).checkpoint())

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")

    def multiply(placed: DataFrame) -> DataFrame:
        """Links between documents of different ``group`` that meet in a block."""
        grams = texts.join(placed.select("doc").distinct(), "doc", "left_semi").mapInArrow(rows, "doc long, grams binary")
        return (placed.join(grams, "doc").groupBy("bucket", "block")
                .applyInArrow(lambda t: _multiply(t, threshold), "a long, b long"))

    large = members.where("blocks > 1")
    guides = (large.groupBy("bucket", "blocks", F.pmod(F.xxhash64("doc", F.lit(9)), F.lit(GUIDES)).alias("guide"))
              .agg(F.min("doc").alias("doc")).select("bucket", "doc", every_block))
    placed = members.select("bucket", "doc", "block").unionByName(guides)
    links = multiply(placed.withColumn("group", F.col("doc"))).checkpoint()
    components = connected_components(links)

    if not large.isEmpty():
        # Most documents of a large bucket are one group by now. The others still meet every block.
        grouped = (large.join(components.select(F.col("node").alias("doc"), "component"), "doc", "left")
                   .withColumn("group", F.coalesce("component", "doc")).drop("component"))
        main = (grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
                .where("groups > 1").drop("groups"))
        apart = spread_join(grouped, main, "bucket", "doc")
        again = apart.where("group = main").select("bucket", "doc", "block", "group").unionByName(
            apart.where("group != main").select("bucket", "doc", every_block, "group"))
        components = connected_components(links.unionByName(multiply(again)))

    named = (classes.select("digest", "doc").join(components, F.col("doc") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "doc").alias("component_id")))
    return (spread_join(described.select("doc", "n_shingles", "digest"), named, "digest", "doc", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")))
