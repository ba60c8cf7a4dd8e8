"""The filter audit against filters that are applied one after another."""

import itertools

from pyspark.sql import functions as F

from marquee.llm.filter_audit import all_orders, audit_filters, mark_later_copies


def test_audit_equals_filters_applied_in_order(spark):
    # Rows made up for the test: a part, the filters they fail, and whether they are good.
    rows = [("a", "", True), ("a", "", None), ("a", "x", True), ("a", "xy", False), ("a", "xyz", True), ("a", "z", True),
            ("b", "y", True), ("b", "y", False), ("b", "yz", True), (None, "", False), (None, None, True)]
    df = spark.createDataFrame([(p, f, g, 0) for p, f, g in rows], "p string, fails string, good boolean, step int")
    got = audit_filters(df, {n: F.col("fails").contains(n) for n in "xyz"}, F.col("p"), {"good_lost": F.col("good")})
    wanted = set()
    for part in {"a", "b", None}:
        mine = [(set(f or ""), g) for p, f, g in rows if p == part]
        removed_by = dict.fromkeys("xyz", 0)
        steps = []
        for order in itertools.permutations("xyz"):
            left = mine
            for at, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                removed_by[name] += len(gone)
                steps.append(("".join(order), at, name, len(left), len(gone), sum(name in f for f, _ in mine) - len(gone),
                              sum(f == {name} for f, _ in mine), sum(bool(g) for _, g in gone)))
        wanted |= {(part, *s[:7], removed_by[s[2]], s[7]) for s in steps}
    assert {tuple(r) for r in got.collect()} == wanted
    assert got.count() == len(wanted) == 3 * 6 * 3
    assert audit_filters(df.limit(0), {"x": F.lit(True)}, F.col("p")).count() == 0


def test_every_order_is_seen():
    for n in range(1, 6):
        assert set(all_orders({0: (1,), (1 << n) - 1: (2,)}, n)) == set(itertools.permutations(range(n)))


def test_later_copies(spark):
    docs = spark.createDataFrame([(3, "a"), (1, "a"), (2, None), (5, ""), (4, "b"), (6, "a"), (1, "a")], "doc_id long, text string")
    marked = mark_later_copies(docs).where("later_copy").select("doc_id").collect()
    assert sorted(r["doc_id"] for r in marked) == [3, 5, 6]
