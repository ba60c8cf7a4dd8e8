"""Token id files: whole corpora as ids, grammar-compressed, with random access to documents.

``write_token_files`` sorts documents by key, encodes them and writes blocks of about a million
ids as rows of a Parquet table. Each block carries its own Re-Pair grammar: pairs of
neighbouring ids that occur often are replaced by new symbols (nonterminals), again and again,
until no pair is frequent. The rules and the number of ids that each one expands to are stored
beside the remaining symbols, so one document can be decoded without the rest of its block.

``read_token_files`` expands the blocks again and gives each document's ids and its place in
the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.pieces import byte_batches, encoder, gather

BLOCK_IDS = 1 << 20      # ids in a block, unless one document is longer
BATCH_CHARS = 1 << 20    # characters encoded at once
MIN_PAIR = 16            # a pair that occurs less often in a block gets no rule
MAX_ROUNDS = 12          # passes of replacement over a block
MIN_GAIN = 0.02          # a pass that shortens the block by less is the last one
ROUND_RULES = 4096       # most frequent pairs that one pass replaces

BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_keys array<long>, doc_lengths array<long>, "
                "first_rule long, rules binary, rule_lengths binary, symbols binary, symbols_high binary")


def compress(ids: np.ndarray, first_rule: int, min_pair: int = MIN_PAIR) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: ``ids`` as a shorter row of symbols, and the rules as an array of pairs.

    Symbol ``first_rule + i`` stands for the pair ``rules[i]``, whose members may be symbols of
    earlier rules. Each pass replaces the most frequent pairs together; where occurrences
    overlap, the first of each run of them wins.
    """
    symbols = ids.astype(np.int64)
    rules = [np.zeros((0, 2), np.int64)]
    next_rule = first_rule
    for _ in range(MAX_ROUNDS):
        if len(symbols) < 2 * min_pair:
            break
        pairs = (symbols[:-1] << 32) | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(starts, len(ordered)))
        frequent = np.flatnonzero(counts >= min_pair)
        if len(frequent) > ROUND_RULES:
            frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:ROUND_RULES]])
        if not len(frequent):
            break
        chosen = ordered[starts[frequent]]
        # Find the chosen pairs by a table of hashes; of pairs with one hash, the last is replaced.
        table = np.full(1 << 16, -1, np.int32)
        table[_slot(chosen, 16).view(np.int64)] = np.arange(len(chosen))
        rule = table[_slot(pairs, 16).view(np.int64)]
        at = np.flatnonzero(rule >= 0)
        at = at[chosen[rule[at]] == pairs[at]]
        # Of neighbouring occurrences, which overlap, keep every other one.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
        at = at[(order - run) % 2 == 0]
        if len(at) < MIN_GAIN * len(symbols):
            break
        symbols[at] = next_rule + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], 1))
        next_rule += len(chosen)
    return symbols, np.concatenate(rules)


def _slot(pairs: np.ndarray, bits: int) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def _rounds(rules: np.ndarray, first_rule: int) -> Iterator[slice]:
    """Runs of rules, in order, that only name symbols of earlier runs."""
    newest, at = rules.max(1, initial=0) - first_rule, 0
    while at < len(rules):
        later = np.flatnonzero(newest[at:] >= at)
        stop = at + int(later[0]) if len(later) else len(rules)
        yield slice(at, stop)
        at = stop


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to."""
    lengths = np.ones(len(rules), np.int64)
    for run in _rounds(rules, first_rule):
        lengths[run] = sum(np.where(side < first_rule, 1, lengths[np.maximum(side - first_rule, 0)]) for side in rules[run].T)
    return lengths


def expand(symbols: np.ndarray, first_rule: int, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for; rule i expands to ``lengths[i]`` ids of ``flat`` from ``starts[i]`` on."""
    plain = symbols < first_rule
    rule = np.maximum(symbols - first_rule, 0)
    # Plain ids are looked up behind the expanded rules.
    at = np.where(plain, len(flat) + np.cumsum(plain) - 1, starts[rule] if len(starts) else 0)
    sizes = np.where(plain, 1, lengths[rule] if len(lengths) else 1)
    return gather(np.concatenate([flat, symbols[plain]]), at, sizes)


class Grammar:
    """The rules of one block, expanded once, for decoding any part of it."""

    def __init__(self, symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int):
        self.symbols, self.first = symbols, first_rule
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.flat = np.zeros(0, np.int64)
        for run in _rounds(rules, first_rule):
            self.flat = np.concatenate([self.flat, expand(rules[run].ravel(), first_rule, self.flat, self.starts, lengths)])
        nonterminal = symbols >= first_rule
        sizes = np.ones(len(symbols), np.int64)
        sizes[nonterminal] = lengths[symbols[nonterminal] - first_rule]
        self.sizes, self.ends = sizes, np.cumsum(sizes)

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block; only the symbols that cover them are expanded."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(self.ends, [start, stop - 1], side="right")
        ids = expand(self.symbols[a:b + 1], self.first, self.flat, self.starts, self.lengths)
        skipped = start - (self.ends[a] - self.sizes[a])
        return ids[skipped:skipped + stop - start].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, *,
                      key: str = "doc_id", text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` and write their ids to ``path``, in ascending order of ``key``.

    ``end_id`` follows each document. Null text is an empty document. A null key comes first;
    rows with equal keys stand in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        first_rule = max(encode.tokenizer.get_vocab_size(), end_id + 1)
        part = TaskContext.get().partitionId()
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        lengths: list[int] = []
        held, block = 0, 0
        end = np.array([end_id], np.uint32)

        def flush() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            symbols, rules = compress(joined, first_rule)
            row = {"part": part, "block": block, "n_ids": len(joined), "doc_keys": keys, "doc_lengths": lengths,
                   "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
                   "rule_lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
                   "symbols": (symbols & 0xFFFF).astype("<u2").tobytes(),
                   "symbols_high": (symbols >> 16).astype("<u2").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            names = batch.column(0).to_pylist()
            done = 0  # documents of this batch that are complete
            open_parts: list[np.ndarray] = []
            for rows, parts in byte_batches((x.as_py() for x in batch.column(1)), BATCH_CHARS):
                for row, encoded in zip(rows, encode.encode(parts)):
                    while row > done:
                        ids.append(np.concatenate([*open_parts, end]))
                        keys.append(names[done])
                        lengths.append(len(ids[-1]))
                        held += lengths[-1]
                        done, open_parts = done + 1, []
                        if held >= block_ids:
                            yield flush()
                            keys, ids, lengths, held, block = [], [], [], 0, block + 1
                    open_parts.append(encoded)
            if names:
                ids.append(np.concatenate([*open_parts, end]))
                keys.append(names[done])
                lengths.append(len(ids[-1]))
                held += lengths[-1]
        if keys:
            yield flush()

    (docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA)
     .write.parquet(path))


_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_keys", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("first_rule", pa.int64()), ("rules", pa.binary()),
    ("rule_lengths", pa.binary()), ("symbols", pa.binary()), ("symbols_high", pa.binary())])


def block_starts(blocks: DataFrame) -> DataFrame:
    """``part``, ``block`` and ``start``: how many ids of the corpus stand before each block.

    Only the blocks' sizes are read. One row per written part goes through a single task.
    """
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    return (blocks.select("part", "block", "n_ids", inside.alias("inside")).join(parts, "part")
            .select("part", "block", (F.col("part_start") + F.col("inside")).alias("start")))


def read_token_files(spark: SparkSession, path: str, per_document: Callable[[np.ndarray], int] | None = None,
                     result: str = "ids") -> DataFrame:
    """The documents of ``path``: ``key``, ``start``, ``n_tokens`` and their ids.

    ``start`` counts the ids of all documents before. With ``per_document``, the column
    ``result`` holds that function's value of each document's ids instead of the ids.
    """
    value_type = pa.list_(pa.int64()) if per_document is None else pa.int64()
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("key", pa.int64()),
                        ("offset", pa.int64()), ("n_tokens", pa.int64()), ("value", value_type)])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols = (np.frombuffer(row["symbols"], "<u2").astype(np.int64)
                           | np.frombuffer(row["symbols_high"], "<u2").astype(np.int64) << 16)
                rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
                grammar = Grammar(symbols, rules, np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64),
                                  row["first_rule"])
                ids = grammar.decode(0, row["n_ids"])
                lengths = np.array(row["doc_lengths"], np.int64)
                offsets = np.cumsum(lengths) - lengths
                if per_document is None:
                    values = pa.ListArray.from_arrays(np.append(offsets, len(ids)).astype(np.int32),
                                                      pa.array(ids.astype(np.int64)))
                else:
                    values = pa.array([per_document(ids[a:a + n]) for a, n in zip(offsets, lengths)], pa.int64())
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["block"], np.int32)),
                     pa.array(row["doc_keys"], pa.int64()), pa.array(offsets), pa.array(lengths), values],
                    schema=schema)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    value = "array<long>" if per_document is None else "long"
    found = blocks.mapInArrow(documents, f"part int, block int, key long, offset long, n_tokens long, value {value}")
    return (found.join(block_starts(blocks), ["part", "block"])
            .select("key", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", F.col("value").alias(result)))


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
