"""Overlapping writes, compaction, undone bulk files, snapshots and documents by type."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import validation as V
from marquee.operators.documents import film_documents
from marquee.operators.postings import search_index
from marquee.plans import bulk_load as B
from marquee.plans.rebuild import rebuild_target, store_with_index
from marquee.plans.snapshots import row_changes
from marquee.schema import DOCUMENT_FIELDS
from marquee.session import new_run_dir
from marquee.sinks.documents import DocumentTarget
from marquee.sinks.index import IndexStore
from marquee.sinks.typed import TypedDocuments
from tests.compare import assert_same, spark_rows
from tests.fixtures import edge_catalog


@pytest.fixture
def target(spark):
    return DocumentTarget(spark, f"{new_run_dir(spark, 'upkeep')}/documents")


def titles(target):
    return {r["id"]: r["title"] for r in target.latest().collect()}


def one(docs, film, title):
    return docs.where(F.col("id") == film).withColumn("title", F.lit(title))


@pytest.mark.parametrize("sync_ends_first", [True, False])
def test_sync_during_rebuild_stays(spark, target, sync_ends_first):
    index = IndexStore(spark, target.path + "-index")
    docs = film_documents(edge_catalog(spark))
    target.write_batch(one(docs, "f1", "Old").withColumn("id", F.lit("gone")), 1)
    batches = []

    def sync():
        for n, (film, title) in enumerate((("f1", "Recut"), ("f2", "Renamed"))):
            batches.append(target.begin("sync", n))
            store_with_index(batches[-1], one(docs, film, title), index)
        if sync_ends_first:
            [b.publish() for b in batches]
        assert "f3" not in titles(target)       # the rebuild is not seen yet

    rebuild_target(lambda: edge_catalog(spark), target, index, before_switch=sync)
    if not sync_ends_first:
        [b.publish() for b in batches]
    wanted = {r["id"]: r["title"] for r in docs.collect()} | {"f1": "Recut", "f2": "Renamed"}
    assert titles(target) == wanted
    current = target.latest().select(*docs.columns)
    assert_same(spark_rows(index.current(target.versions()).drop("version")), spark_rows(search_index(current)))
    target.compact()
    assert titles(target) == wanted
    assert_same(spark_rows(index.current(target.versions()).drop("version")), spark_rows(search_index(current)))


def test_versions_are_unique(spark, target):
    """Many writers, each with a target object of its own, begin at the same time."""
    target.ensure()
    with ThreadPoolExecutor(8) as pool:
        writes = list(pool.map(lambda _: DocumentTarget(spark, target.path).begin(), range(24)))
    assert len({w.version for w in writes}) == 24


def test_source_is_read_again_if_another_write_began(spark, target):
    write = target.begin()
    reads = []

    def load():
        reads.append(write.version)
        if len(reads) == 1:
            DocumentTarget(spark, target.path).begin()
        return len(reads)

    assert write.reading(load) == 2 and reads == [1, 3]


def test_compaction(spark, target):
    docs = film_documents(edge_catalog(spark))
    late = target.begin("slow", 1)
    target.replace_all(docs)
    early = target.begin("early", 1)
    target.write_batch(one(docs, "f1", "Newer"), 1)
    target.write_batch(docs.where("id = 'f2'").select("id", F.lit(True).alias("deleted")), 2)
    wanted = {r["id"]: r["title"] for r in docs.collect()} | {"f1": "Newer"}
    del wanted["f2"]
    assert titles(target) == wanted
    target.compact()
    assert titles(target) == wanted and target.replaced().count() == 3
    assert target.remove_replaced() == 3 and titles(target) == wanted
    assert target.stored().groupBy("id").count().where("count > 1").count() == 0
    assert target.compact() is None
    # Writes that began before others and end only now take their place among them.
    early.store(docs.where("id in ('f1', 'f2', 'f3')").withColumn("title", F.lit("Early")))
    early.publish()
    late.store(one(docs, "f4", "Before the rebuild"))
    late.publish()
    assert titles(target) == wanted | {"f3": "Early"}
    target.write_batch(one(docs, "f4", "Later"), 3)
    target.write_batch(one(docs, "f5", "Again"), 1)      # replaces the batch that renamed f1
    assert titles(target) == wanted | {"f1": "Early", "f3": "Early", "f4": "Later", "f5": "Again"}


def test_undone_bulk_file(spark, sf001):
    lines, catalog = jobs._lines(spark, sf001), jobs._catalog(spark, sf001)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    valid = V.validate_bulk_file(lines).checkpoint()
    without, target = [DocumentTarget(spark, f"{new_run_dir(spark, 'undo')}/documents") for _ in range(2)]
    for t, rows in ((target, valid), (without, valid.where(F.col("source_file") != files[-1]))):
        t.replace_all(film_documents(catalog).where("id > '4'"))
        B.upsert_documents(t, V.latest_bulk_documents(rows))
    some = film_documents(catalog).where("id > '4'").select("id")
    from dataclasses import replace
    partly = replace(catalog, film_work=catalog.film_work.join(some, "id", "left_semi"))
    undone = B.undo_bulk_file(target, valid, files[-1], partly)
    assert {r["op"] for r in undone.collect()} == {"restore", "delete"}
    columns = [*DOCUMENT_FIELDS, "origin"]
    assert_same(spark_rows(target.latest().select(*columns)), spark_rows(without.latest().select(*columns)))
    assert B.undo_bulk_file(target, valid, files[-1], partly).count() == 0


def test_types_read_back(spark, target):
    # Made-up types: alike but for case or form, odd characters, very long, empty and none.
    kinds = ["movie", "Movie", "a/b", " x ", "é", "é", "", None, "none", "%2F=", "long" * 100, "long" * 101]
    docs = spark.createDataFrame([(str(i), float(i)) for i in range(len(kinds))], "id string, imdb_rating double")
    docs = docs.select("id", "imdb_rating", *[F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields[2:11]])
    types = spark.createDataFrame([(str(i), k) for i, k in enumerate(kinds)], "id string, type string")
    store = TypedDocuments(spark, target.path)
    store.replace_all(docs, types.withColumn("type", F.lit("old")))
    store.replace_all(docs, types)
    assert {r["id"]: r["type"] for r in store.read().collect()} == {str(i): k for i, k in enumerate(kinds)}
    for i, kind in enumerate(kinds):
        assert [r["id"] for r in store.read(kind).collect()] == [str(i)]


def test_row_changes(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z"), ("d", None, "2")], "id string, n int, s string")
    new = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("e", 3, "z"), ("d", 2, None)], "id string, n int, s string")
    assert {tuple(r) for r in row_changes(old, new, ["id"]).collect()} == {
        ("b", 2, "y", "changed"), ("c", 3, "z", "removed"), ("e", 3, "z", "added"), ("d", 2, None, "changed")}
    links = spark.createDataFrame([("f", "g"), ("f", "g"), ("f", "h")], "film string, ref string")
    more = spark.createDataFrame([("f", "g"), ("k", None)], "film string, ref string")
    assert {tuple(r) for r in row_changes(links, more).collect()} == {
        ("f", "g", "removed"), ("f", "h", "removed"), ("k", None, "added")}


@pytest.mark.parametrize("few", [True, False])
def test_newest_compares_rewritten_documents_only(spark, target, monkeypatch, few):
    """The same documents are found whether few or many were written again."""
    if not few:
        monkeypatch.setattr("marquee.sinks.documents.DEFAULT_BROADCAST_ROWS", 0)
    docs = film_documents(edge_catalog(spark))
    target.replace_all(docs)
    target.write_batch(one(docs, "f1", "Recut").unionByName(one(docs, "f1", "Recut")), 1)     # twice in one write
    wanted = {r["id"]: r["title"] for r in docs.collect()} | {"f1": "Recut"}
    assert titles(target) == wanted and target.latest().count() == len(wanted)
    target.compact()
    assert titles(target) == wanted and target.latest().count() == len(wanted)


def test_index_of_a_single_write_is_read_without_a_lookup_of_films(spark, target):
    index = IndexStore(spark, target.path + "-index")
    docs = film_documents(edge_catalog(spark))
    rebuild_target(lambda: edge_catalog(spark), target, index)
    found = index.current_of(target)
    assert "LeftOuter" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert_same(spark_rows(found.drop("version")), spark_rows(search_index(docs)))
    write = target.begin("sync", 1)
    gone = one(docs, "f2", "Gone").withColumn("deleted", F.lit(True))
    store_with_index(write, one(docs, "f1", "Recut").withColumn("deleted", F.lit(False)).unionByName(gone), index)
    write.publish()
    current = target.latest().select(*docs.columns)
    assert_same(spark_rows(index.current_of(target).drop("version")), spark_rows(search_index(current)))
    assert_same(spark_rows(index.current_of(target)), spark_rows(index.current(target.versions())))
