"""Removal of passages that a document shares with an earlier one.

Documents that share a passage are found by the hashes of runs of neighbouring lines with just
enough text: each repeated run leads from every document that holds it to the first that does.
Such a pair is aligned with patience diff: passages that stand once in either document are matched,
the longest run of matches in the same order holds, and equal lines next to a match join it. What is
left is aligned again, so passages that moved are found too. The aligned blocks are deleted from the
later document, so that every passage stays where it came first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import spread_join

MIN_BLOCK_CHARS = 120   # shorter common blocks stay: notices, headings, greetings
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def runs(hashes: list[int], sizes: list[int], min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First lines, ends and hashes of the shortest runs of ``min_chars`` characters or more.

    One run starts at each line and one ends at each, as far as there is enough text. Together
    they cover every line of every longer passage.
    """
    n = len(hashes)
    before = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])
    at = np.arange(n + 1)
    ends = np.maximum(np.searchsorted(before, before + min_chars), at + 1)
    starts = np.minimum(np.searchsorted(before, before - min_chars, side="right") - 1, at - 1)
    first = np.concatenate([at[ends <= n], starts[starts >= 0]])
    end = np.concatenate([ends[ends <= n], at[starts >= 0]])
    # A polynomial of the lines' hashes, modulo 2 to the 64th, that doesn't depend on the place.
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]), dtype=np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(np.array(hashes, np.int64).view(np.uint64) * power[:n], dtype=np.uint64)])
    return first, end, ((total[end] - total[first]) * back[first]).view(np.int64)


def in_order(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``matches`` in which both places rise; the first places must rise already."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(matches):
        at = bisect_left(tails, j)
        back.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [j], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(matches[k])
        k = back[k]
    return out[::-1]


def common_blocks(later: list[int], sizes: list[int], earlier: list[int], min_chars: int) -> list[tuple[int, int, int]]:
    """Blocks of ``min_chars`` characters or more that patience diff aligns in two documents.

    Each is its first line in the later document, that in the earlier one, and how many lines it has.
    Every line of the later document that is part of such a common block is in one of them.
    """
    # Lines that only the earlier document has are in no common run, so their size is of no account.
    size = dict(zip(later, sizes))
    place: dict[int, int] = {}
    times: Counter[int] = Counter()
    for j, name in sorted(set(zip(*(x.tolist() for x in runs(earlier, [size.get(x, 0) for x in earlier], min_chars)[::2])))):
        place.setdefault(name, j)
        times[name] += 1
    left = sorted({run for run in zip(*(x.tolist() for x in runs(later, sizes, min_chars))) if run[2] in place})
    blocks: list[tuple[int, int, int]] = []
    aligned = np.zeros(len(later), bool)
    while left:
        count = Counter(name for _, _, name in left)
        once = [(i, place[name]) for i, _, name in left if count[name] == 1 and times[name] == 1]
        if not once:
            # Only passages that repeat within a document are left; each goes with the first of its like.
            return blocks + [(i, place[name], end - i) for i, end, name in left]
        i = j = n = 0
        for a, b in in_order(once):
            if a < i + n and a - i == b - j:
                continue            # part of the block before
            i, j, n = a, b, 0
            while i and j and later[i - 1] == earlier[j - 1]:
                i, j = i - 1, j - 1
            while i + n < len(later) and j + n < len(earlier) and later[i + n] == earlier[j + n]:
                n += 1
            blocks.append((i, j, n))
            aligned[i:i + n] = True
        open_lines = np.concatenate([[0], np.cumsum(~aligned)]).tolist()
        left = [run for run in left if open_lines[run[1]] > open_lines[run[0]]]
    return blocks


def repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                   min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``key`` and ``lines``: positions of the lines that an earlier document also has.

    Documents without such lines have no row. Earlier means a smaller key.
    """
    lines = F.split(F.col(text), "\n")
    # Hashes and lengths of the lines of whole texts; equal lines differ at most in outer white space.
    forms = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("doc"),
        F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("hashes"),
        F.transform(lines, lambda x: F.length(F.trim(x))).alias("sizes"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(runs(hashes.as_py(), sizes.as_py(), min_chars)[2])
                     for hashes, sizes in zip(batch.column(1), batch.column(2))]
            docs = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], names=["doc", "hash"])

    held = forms.mapInArrow(passages, "doc long, hash long")
    first = (held.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("first != last").select("hash", "first"))
    pairs = (spread_join(held, first, "hash", "doc").where("doc != first")
             .select("doc", "first").distinct())
    both = (pairs.join(forms, "doc")
            .join(forms.select(F.col("doc").alias("first"), F.col("hashes").alias("first_hashes")), "first")
            .select("doc", "hashes", "sizes", "first_hashes"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for doc, hashes, sizes, earlier in zip(*(batch.column(i) for i in range(4))):
                blocks = common_blocks(hashes.as_py(), sizes.as_py(), earlier.as_py(), min_chars)
                positions = sorted({line for first, _, n in blocks for line in range(first, first + n)})
                if positions:
                    keys.append(doc.as_py())
                    found.append(positions)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                             names=["doc", "lines"])

    return (both.mapInArrow(align, "doc long, lines array<int>")
            .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
            .select(F.col("doc").alias(key), "lines"))


def remove_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                          min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``docs`` with the repeated blocks deleted from ``text``, and ``n_removed``, the lines deleted.

    All rows and columns stay; a document that is wholly a copy keeps an empty text. Null texts
    and rows with a null key are left as they are, and so is a passage repeated within one
    document. Rows with equal keys count as one document, and each loses the lines found.
    """
    found = repeated_lines(docs, key=key, text=text, min_chars=min_chars).select(
        F.col(key).alias("_key"), F.col("lines").alias("_lines"))
    joined = docs.join(found, F.col(key) == F.col("_key"), "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains(F.col("_lines"), i))
    return (joined.withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed", F.coalesce(F.size("_lines"), F.lit(0)))
            .drop("_key", "_lines"))
