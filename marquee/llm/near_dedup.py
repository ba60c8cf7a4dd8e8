"""Near-duplicate groups by MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles. Equal sets are joined first, by a
digest, and only one document of each class goes on. Banded MinHash signatures then put similar
documents into common buckets. Inside a bucket the signatures of two documents are compared a
batch of values at a time: from the values that agree so far follows a posterior of their
similarity, and a pair is dropped as soon as the chance that it still reaches the threshold
falls below the chosen miss probability. Pairs that survive all batches are verified on their
full sets. A bucket hands on a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import connected_components, spread_join

SHINGLE_WORDS = 5
THRESHOLD = 85        # percent of the union that two linked documents share
BANDS, ROWS = 32, 5   # a pair at the threshold misses every band once in 140 million times
BATCH = 32            # signature values compared before each look at the posterior
MISS = 1e-7           # chance of dropping a true pair at one such look
BLOCK = 512           # documents of one bucket that a task compares with another such block
CHUNK = 512          # shingles hashed into the signature at once

_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z count as a-z, and words are parted by ASCII white space. A text of fewer words is one
    shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    joined = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        joined = (joined ^ hashes[i:len(words) - n + 1 + i]) * _MIX
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set, one for each row of each band."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), CHUNK):
        low = np.minimum(low, (shingles[at:at + CHUNK, None] * _SEEDS).min(0))
    return low >> np.uint64(32)


def least_agreement(threshold: float, miss: float, total: int, batch: int) -> list[int]:
    """After each batch, the fewest agreeing values with which a pair can go on.

    With a uniform prior, m of n agreeing values leave a Beta(m+1, n-m+1) posterior. Its upper
    tail above the threshold equals the chance of at most m successes in n+1 trials.
    """
    fewest = []
    for n in range(batch, total + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return fewest


class Forest:
    """Union-find over the documents of two blocks."""

    def __init__(self, n: int):
        self.above = np.arange(n)

    def root(self, x: int) -> int:
        while self.above[x] != x:
            self.above[x] = x = self.above[self.above[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.above[b] = a


def links_in_bucket(keys: np.ndarray, sets: list[np.ndarray], band: int, left: np.ndarray, right: np.ndarray,
                    threshold: int = THRESHOLD) -> list[tuple[int, int]]:
    """Verified links between documents ``left`` and ``right`` (positions), as a forest.

    A pair that shares an earlier band is left to that band's bucket.
    """
    signatures = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    bands = signatures.reshape(len(sets), BANDS, ROWS)
    fewest = least_agreement(threshold / 100, MISS, BANDS * ROWS, BATCH)
    candidates: list[tuple[int, int, int]] = []
    for a in left.tolist():
        b = right[right > a]
        small, large = np.minimum(sizes[b], sizes[a]), np.maximum(sizes[b], sizes[a])
        b = b[small * 100 >= threshold * large]
        agree = np.zeros(len(b), np.int64)
        for i, least in enumerate(fewest):
            at = slice(i * BATCH, (i + 1) * BATCH)
            agree += (signatures[b, at] == signatures[a, at]).sum(1)
            b, agree = b[agree >= least], agree[agree >= least]
            if not len(b):
                break
        if len(b) and band:
            new = ~(bands[b, :band] == bands[a, :band]).all(2).any(1)
            b, agree = b[new], agree[new]
        candidates += zip(agree.tolist(), [a] * len(b), b.tolist())
    # The most similar pairs first: they join documents that then need no further check.
    forest, links = Forest(len(sets)), []
    for _, a, b in sorted(candidates, key=lambda c: -c[0]):
        if forest.root(a) != forest.root(b):
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if common * 100 >= threshold * (sizes[a] + sizes[b] - common):
                forest.join(a, b)
                links.append((int(keys[a]), int(keys[b])))
    return links


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the set and band keys of every text."""
    for batch in batches:
        sizes, digests, bands = [], [], []
        for value in batch.column("text"):
            shingles = shingle_hashes(value.as_py())
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["doc", "n_shingles", "digest", "bands"])


def band_keys(values: np.ndarray) -> np.ndarray:
    mixed = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        mixed = (mixed ^ column) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def _link(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    links: list[tuple[int, int]] = []
    table = pa.Table.from_batches(batches)
    if table.num_rows > 1:
        # Texts that arrive for both sides of a comparison are one document each.
        keys, order = np.unique(table["doc"].to_numpy(), return_index=True)
        sides = table["block"].to_numpy()[order]
        sets = [np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in order]
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        here = np.arange(len(keys))
        band = table["band"][0].as_py()
        if first == second:
            links = links_in_bucket(keys, sets, band, here, here, threshold)
        else:
            # Only pairs across the two blocks, whichever key is the smaller.
            links = (links_in_bucket(keys, sets, band, here[sides == first], here[sides == second], threshold)
                     + links_in_bucket(keys, sets, band, here[sides == second], here[sides == first], threshold))
    yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()),
                                      pa.array([b for _, b in links], pa.int64())], names=["a", "b"])


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                    threshold: int = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share ``threshold`` percent of their union.
    ``component_id`` is the smallest key that a document reaches over links, and ``kept`` marks
    the document with that key. A null or blank text has no shingles and is linked with nothing.
    Keys must be unique whole numbers; rows with a null key are left out.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    # Small next to the texts: numbers only, written once because several steps read them.
    described = texts.mapInArrow(_describe, "doc long, n_shingles long, digest binary, bands array<long>").checkpoint()
    classes = (described.where("digest is not null").groupBy("digest")
               .agg(F.min("doc").alias("doc"), F.first("bands").alias("bands")))

    # Buckets of two classes or more. Buckets with the same members (an order-free sum of hashes
    # tells) do the same work, so only the first band of them stays.
    entries = classes.select("doc", F.posexplode("bands").alias("band", "bucket"))
    mixed = F.xxhash64("doc")
    buckets = (entries.groupBy("band", "bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(mixed, 16)).alias("s1"),
                    F.sum(F.shiftright(F.xxhash64(mixed), 16)).alias("s2"))
               .where("n > 1"))
    buckets = (buckets.groupBy("n", "s1", "s2").agg(F.min(F.struct("band", "bucket")).alias("b"))
               .select("b.band", "b.bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
               .withColumn("key", F.xxhash64("band", "bucket")))
    members = spread_join(entries.withColumn("key", F.xxhash64("band", "bucket")).select("key", "doc"), buckets, "key", "doc").select(
        "doc", "band", "bucket", "blocks", F.pmod(F.xxhash64("doc", F.lit(7)), F.col("blocks")).cast("int").alias("block")
    ).checkpoint()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(value.as_py()).tobytes() for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.binary())], names=["doc", "shingles"])

    # Only documents in buckets send their sets. A large bucket is compared block by block.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sides = members.select("doc", "band", "bucket", "block", other).select(
        "doc", "band", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    sets = (texts.join(members.select("doc").distinct(), "doc", "left_semi")
            .mapInArrow(shingles, "doc long, shingles binary"))
    links = (sides.join(sets, "doc").groupBy("band", "bucket", "first", "second")
             .applyInArrow(lambda t: pa.Table.from_batches(_link(t.to_batches(), threshold)), "a long, b long"))
    components = connected_components(links)

    named = (classes.select("digest", "doc").join(components, F.col("doc") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "doc").alias("component_id")))
    return (spread_join(described.select("doc", "n_shingles", "digest"), named, "digest", "doc", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
