"""Shared beginnings of conversations, as a prefix trie with totals of every subtree.

A node is a distinct sequence of first turns, named by a digest that each turn continues. Totals
over subtrees are rolled up by depth bands: the trie is cut into bands of ``BAND`` levels, and a
node only sends its values to its ancestors inside its band. The tops of the bands form a trie of
their own, ``BAND`` times lower, whose totals are found in the same way; then each finished top
sends its total to the band above. No node is ever copied to more than ``BAND`` ancestors at a
time, and the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import spread_join

BAND = 8              # levels of a band
IDS_PER_PIECE = 10_000  # conversation ids joined to one text before their digest is taken

_MEMBERS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("n_bytes", pa.int64()),
                      ("ends", pa.int32()), ("above", pa.list_(pa.list_(pa.binary())))])
_ROOT = hashlib.blake2b(digest_size=16).digest()


def _prefixes(batches: Iterator[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    """The nodes that conversations pass, from their turns in order.

    ``above[j]`` holds a node's ancestors at depths that are multiples of ``band ** j``, from the
    top of the band (of such nodes) that its parent belongs to. Only the open bands are held.
    """
    conv, depth, node = None, 0, _ROOT
    open_bands: list[list[bytes]] = []
    rows: list[tuple] = []
    for batch in batches:
        for c, turn, n_bytes in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "content", "n_bytes"))):
            if c != conv:
                conv, depth, node, open_bands = c, 0, _ROOT, [[_ROOT]]
                rows.append((c, 0, _ROOT, 0, 1, []))
            if turn is None:
                continue
            depth, node = depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest()
            rows[-1] = (*rows[-1][:4], 0, rows[-1][5])      # the conversation goes on there
            above, level, step = [], 0, 1
            while depth % step == 0:
                if level == len(open_bands):
                    open_bands.append([_ROOT])
                above.append(open_bands[level])
                # A new list each time: rows still refer to the old one.
                open_bands[level] = [node] if depth % (step * band) == 0 else [*open_bands[level], node]
                level, step = level + 1, step * band
            rows.append((c, depth, node, n_bytes, 1, above))
        # The last row may still turn out not to be an end.
        if len(rows) > 1:
            yield _table(rows[:-1])
            rows = rows[-1:]
    if rows:
        yield _table(rows)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _MEMBERS)], schema=_MEMBERS)


def subtree_sums(nodes: DataFrame, values: list[str], deepest: int, band: int = BAND, level: int = 0) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included.

    ``nodes`` has ``node``, ``depth``, ``above`` and the values of all nodes whose depth is a
    multiple of ``band ** level``; ``deepest`` is the greatest depth.
    """
    above, height = F.get("above", F.lit(level)), band ** (level + 1)
    sums = lambda rows: rows.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])
    senders = nodes
    if deepest >= height:
        is_top = F.col("depth") % height == 0
        inside = sums(nodes.select(F.when(is_top, F.col("node")).otherwise(above[0]).alias("node"), *values))
        tops = nodes.where(is_top).select("node", "depth", "above")
        done = subtree_sums(tops.join(inside, "node"), values, deepest, band, level + 1)
        senders = nodes.where(~is_top).select("node", "above", *values).unionByName(
            tops.select("node", "above").join(done, "node"))
    sent = senders.select(F.explode(above).alias("node"), *values)
    return sums(nodes.select("node", *values).unionByName(sent))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring ids of one node, joined by commas."""
    node, ids = None, []
    for batch in batches:
        out = []
        for n, c in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (n != node or len(ids) == IDS_PER_PIECE):
                out.append((node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = n
            ids.append(c)
        yield _joined(out)
    if ids:
        yield _joined([(node, ids[0], ",".join(map(str, ids)))])


def _joined(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
         pa.array([r[2] for r in rows], pa.string())], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces in order, taken as they stream by."""
    node, digest = None, None
    for batch in batches:
        out = []
        for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if n == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256(ids.encode())
        yield _hex(out)
    if digest:
        yield _hex([(node, digest.hexdigest())])


def _hex(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def ends_digest(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the digest of the ids in ``ends`` (``node, conv_id``), ascending.

    The same conversation may have been copied very often. Ids are therefore sorted and joined
    over all tasks; only the joined texts of a node meet in one task, which reads them in order.
    """
    pieces = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_pieces, "node binary, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))


def _content(role: Column, text: Column) -> Column:
    """A digest that only turns with the same role and text share."""
    return F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, band: int = BAND) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns stand in ascending order of
    ``turn``, nulls first, and those that share a number in an order that depends on their content
    only. Null role or text is empty. ``conversations`` may name further ids that have no turns.
    Rows with a null ``conv_id`` are left out; a repeated row is another turn.

    Result: ``conv_id``, the smallest of the conversations that begin so; ``depth`` in turns;
    ``parent_conv_id``, the parent's ``conv_id`` (null for the root); ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, childless nodes in the subtree; ``saved_bytes``, the text that
    need not be processed again if each node of the subtree is processed once; ``ends_sha256``,
    the digest of the ids of conversations that end here, ascending and parted by commas.
    ``(conv_id, depth)`` is unique. Without conversations there is no root.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", _content(role, text).alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        steps = steps.unionByName(conversations.where("conv_id is not null")
                                  .select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    members = (steps.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content")
               .mapInArrow(lambda batches: _prefixes(batches, band),
                           "conv_id long, depth int, node binary, n_bytes long, ends int, above array<array<binary>>")
               .checkpoint())
    # All but the first column follow from the node.
    nodes = (members.groupBy("node", "depth", "n_bytes", "above")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("ends").alias("n_ends"))
             .withColumn("leaves", (F.col("n_ends") == F.col("n_convs")).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
             .withColumn("parent", F.element_at(F.get("above", F.lit(0)), -1)).checkpoint())
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    # Where conversations part or end, the parent can have a smaller conv_id than its child.
    forks = (nodes.select("node", F.col("conv_id").alias("parent_conv_id"), "n_ends").join(children, "node")
             .where((F.col("n_children") > 1) | (F.col("n_ends") > 0)).select(F.col("node").alias("parent"), "parent_conv_id"))
    family = (nodes.select("node", "parent", "depth", "conv_id", "n_convs")
              .join(subtree_sums(nodes.select("node", "depth", "above", "leaves", "saved"), ["leaves", "saved"], deepest, band), "node")
              .join(children, "node", "left")
              .join(ends_digest(members.where("ends = 1").select("node", "conv_id")), "node", "left"))
    return spread_join(family, forks, "parent", "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
