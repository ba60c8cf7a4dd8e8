"""Properties of the sync jobs: full coverage, paging, and stream restarts."""

from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.documents import film_documents
from marquee.plans import sync as S
from marquee.session import new_run_dir
from marquee.sinks.documents import DocumentTarget
from marquee.sources.commits import CommitLog
from marquee.streaming.sync import CHANGE_SCHEMA, affected_films, sync_stream

from tests.compare import assert_same, spark_rows


def _fresh(spark):
    run = new_run_dir(spark, "prop")
    return run, CommitLog(spark, f"{run}/commits"), DocumentTarget(spark, f"{run}/documents")


def test_first_sync_equals_full_rebuild(spark, sf001):
    cat = jobs._catalog(spark, sf001)
    _, log, target = _fresh(spark)
    S.sync_once(cat, log, target)
    dated = film_documents(cat).where(F.col("last_update_at").isNotNull())
    assert_same(spark_rows(target.latest().select(*dated.columns)), spark_rows(dated))


def test_pages_of_any_size_cover_every_dated_film_once(spark, sf001):
    cat = jobs._catalog(spark, sf001)
    dated = {r["id"] for r in film_documents(cat).where(F.col("last_update_at").isNotNull()).collect()}
    for size in (7, 1000):
        _, log, target = _fresh(spark)
        rows = S.paged_sync(cat, log, target, page_size=size).collect()
        assert sorted(r["id"] for r in rows) == sorted(dated)
        pages = {}
        for r in rows:
            pages[r["page_no"]] = pages.get(r["page_no"], 0) + 1
        assert all(n == size for p, n in pages.items() if p != max(pages))
        assert log.read().count() == len(pages)


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    run = new_run_dir(spark, "prop-stream")
    changes = jobs._changes(spark, sf001)
    # The change feed is split into three landing files, delivered in two rounds.
    parts = changes.withColumn("_part", F.col("lsn") % 3)
    landing = f"{run}/landing"
    for part in range(3):
        (parts.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("errorifexists").parquet(f"{landing}/round{min(part, 1)}/part{part}"))
    target = DocumentTarget(spark, f"{run}/documents")

    def load():
        return jobs._catalog(spark, sf001)

    first = sync_stream(spark, f"{landing}/round0/*", load, target, f"{run}/checkpoint")
    first.awaitTermination()
    seen_first = {r["id"] for r in target.latest().collect()}
    second = sync_stream(spark, f"{landing}/round*/*", load, target, f"{run}/checkpoint")
    second.awaitTermination()
    cat = load()
    expected = spark_rows(film_documents(cat.restricted_to(affected_films(changes, cat))))
    got = target.latest().select(*film_documents(cat).columns)
    assert_same(spark_rows(got), expected)
    batches = {r["batch_id"] for r in target.read().select("batch_id").distinct().collect()}
    assert batches == {1, 2}
    later = parts.where(F.col("_part") > 0).drop("_part")
    second_ids = {r["id"] for r in target.read().where("batch_id = 2").collect()}
    assert second_ids == {r["id"] for r in affected_films(later, cat).collect()}
    assert seen_first == {r["id"] for r in affected_films(parts.where(F.col("_part") == 0), cat).collect()}
