"""How filters interact: what each one removes at each place of every possible order.

Every row fails some set of the filters. Spark counts these sets for each part of the data, so
a part of any size shrinks to one count for each set. The counts form a decision diagram: level
by level it asks whether a row fails the next filter, and each node holds the counts of all rows
below it. The path on which all filters pass then tells what an order does, step by step: rows
that leave it at a level are removed by that filter. Neighbouring levels are swapped until every
order has been seen, which only touches the nodes of two levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import spread_join


class Node:
    """Rows that agree so far: those that fail the next filter, those that pass it, and their counts."""

    __slots__ = ("failed", "passed", "counts")

    def __init__(self, failed: Node | None, passed: Node | None, counts: tuple[int, ...]):
        self.failed, self.passed, self.counts = failed, passed, counts


def _node(failed: Node | None, passed: Node | None, made: dict) -> Node | None:
    """The node of a level with these children, from ``made`` if it is there; None for no rows."""
    below = [n for n in (failed, passed) if n]
    if not below:
        return None
    found = made.get((id(failed), id(passed)))
    if not found:
        counts = tuple(map(sum, zip(*(n.counts for n in below))))
        found = made[id(failed), id(passed)] = Node(failed, passed, counts)
    return found


class Diagram:
    """Counts of rows by the filters they fail; ``order[i]`` is the filter that level i asks for.

    ``counts`` maps a bit mask of failed filters to a tuple of counts. Equal parts of the diagram
    are stored once and empty ones not at all.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int):
        self.order = list(range(n_filters))
        self.levels: list[list[Node]] = [[]] * n_filters
        self.none = tuple(0 for _ in next(iter(counts.values())))
        ends: dict[tuple[int, ...], Node] = {}
        below = {mask: ends.setdefault(c, Node(None, None, c)) for mask, c in counts.items()}
        for level in reversed(range(n_filters)):
            made: dict = {}
            bit = 1 << level
            below = {m: _node(below.get(m | bit), below.get(m), made) for m in {m & ~bit for m in below}}
            self.levels[level] = list(made.values())
        self.root = below[0]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one after it."""
        made: dict = {}
        for node in self.levels[level]:
            a, b = node.failed, node.passed
            node.failed = _node(a and a.failed, b and b.failed, made)
            node.passed = _node(a and a.passed, b and b.passed, made)
        self.levels[level + 1] = list(made.values())
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """For each filter in order, the counts of rows that it removes and of those still kept."""
        node = self.root
        for _ in self.order:
            failed, node = (node.failed, node.passed) if node else (None, None)
            yield failed.counts if failed else self.none, node.counts if node else self.none


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with their right neighbour so that n things run through all their orders."""
    if n < 2:
        return
    inner = adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1)     # the last thing moves to the front
        swap = next(inner, None)
        if swap is None:
            return
        yield swap + 1
        yield from range(n - 1)             # and back to the end
        swap = next(inner, None)
        if swap is None:
            return
        yield swap


def all_orders(counts: dict[int, tuple[int, ...]], n_filters: int) -> dict[tuple[int, ...], list]:
    """The steps of every order of the filters, as ``Diagram.steps`` gives them."""
    diagram = Diagram(counts, n_filters)
    found = {tuple(diagram.order): list(diagram.steps())}
    for level in adjacent_swaps(n_filters):
        diagram.swap(level)
        found[tuple(diagram.order)] = list(diagram.steps())
    return found


def audit_filters(rows: DataFrame, fails: dict[str, Column], part: Column,
                  lost: dict[str, Column] | None = None) -> DataFrame:
    """What each filter does at each step of every order of the filters, for each part of ``rows``.

    ``fails`` names the filters and says which rows fail them; null counts as passing. There are
    n! orders, so it should be a handful. ``lost`` names kinds of rows to count among the removed.

    Result: ``part``, ``filter_order`` (the names, parted by spaces unless all are single letters),
    ``step`` (from 1), ``filter`` (its name), ``kept`` rows after the step, ``removed`` rows,
    ``redundant`` rows that fail the filter but were removed before, ``unique_fails`` that fail no
    other filter, ``shapley``, the filter's removed rows summed over all orders (divided by n!, its
    fair share), and a count of removed rows for each name in ``lost``. Repeated rows count as
    often as they occur. Without rows there are no parts and no result.
    """
    names, kinds = list(fails), list(lost or {})
    mask = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(fails.values())), F.lit(0))
    flags = [F.coalesce(c, F.lit(False)).cast("long").alias(f"kind{i}") for i, c in enumerate((lost or {}).values())]
    counted = (rows.select(part.alias("part"), mask.alias("mask"), *flags).groupBy("part", "mask")
               .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"kind{i}").alias(f"kind{i}") for i in range(len(kinds))]))
    # At most one entry for each set of filters.
    parts = counted.groupBy("part").agg(F.collect_list(
        F.struct("mask", F.array("n", *[f"kind{i}" for i in range(len(kinds))]).alias("counts"))).alias("sets"))

    joint = "" if all(len(n) == 1 for n in names) else " "
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *kinds]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, sets in zip(batch.column("part"), batch.column("sets").to_pylist()):
                orders = all_orders({s["mask"]: tuple(s["counts"]) for s in sets}, len(names))
                failing, alone, removals = [0] * len(names), [0] * len(names), [0] * len(names)
                for order, steps in orders.items():
                    failing[order[0]] = steps[0][0][0]      # first in its order: nothing went before
                    alone[order[-1]] = steps[-1][0][0]      # last: all others have passed
                    for i, (removed, _) in zip(order, steps):
                        removals[i] += removed[0]
                out = [(joint.join(names[i] for i in order), at + 1, names[i], kept[0], removed[0],
                        failing[i] - removed[0], alone[i], removals[i], *removed[1:])
                       for order, steps in orders.items() for at, (i, (removed, kept)) in enumerate(zip(order, steps))]
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(out), batch.schema.field("part").type), pa.array(columns[0]),
                     pa.array(columns[1], pa.int32()), pa.array(columns[2]), *[pa.array(c, pa.int64()) for c in columns[3:]]],
                    names=["part", "filter_order", "step", "filter", *numbers])

    part_type = parts.schema["part"].dataType.simpleString()
    return parts.mapInArrow(walk, f"part {part_type}, filter_order string, step int, filter string, "
                            + ", ".join(f"`{n}` long" for n in numbers))


def mark_later_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", mark: str = "later_copy") -> DataFrame:
    """``docs`` with the column ``mark``: whether a row with a smaller key has the same text.

    Null text is the same as empty text. Texts are compared by their SHA-256 digests, and only
    digests that occur more than once are joined back; a text may fill a large share of the rows.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    first = (docs.select(digest.alias("_digest"), F.col(key).alias("_first")).groupBy("_digest")
             .agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    return (spread_join(docs.withColumn("_digest", digest), first, "_digest", key, "left")
            .withColumn(mark, F.coalesce(F.col(key) > F.col("_first"), F.lit(False))).drop("_digest", "_first"))
