"""Several kinds of jobs write to one document target: no document is lost, the newest version stays."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from marquee.operators import changes as C
from marquee.operators.documents import film_documents
from marquee.plans import sync as S
from marquee.plans.bulk_load import upsert_documents
from marquee.session import new_run_dir
from marquee.sinks.documents import DocumentTarget
from marquee.sources.commits import CommitLog, cursor_for, resume_cursor
from marquee.streaming.sync import rebuild_batch
from tests.fixtures import edge_catalog

LATER = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def place(spark):
    run = new_run_dir(spark, "shared-target")
    return CommitLog(spark, f"{run}/commits"), DocumentTarget(spark, f"{run}/documents")


def renamed(catalog, film, title, at=LATER):
    from dataclasses import replace

    hit = F.col("id") == film
    return replace(catalog, film_work=catalog.film_work.withColumn("title", F.when(hit, F.lit(title)).otherwise(F.col("title")))
                   .withColumn("updated_at", F.when(hit, F.lit(at)).otherwise(F.col("updated_at"))))


def titles(target):
    return {r["id"]: r["title"] for r in target.latest().collect()}


def test_sync_after_rebuild_keeps_everything(spark, place):
    log, target = place
    catalog = edge_catalog(spark)
    S.sync_once(catalog, log, target)
    target.replace_all(film_documents(catalog))
    everything = titles(target)
    marks = target._markers().count()
    assert S.sync_once(catalog, log, target).count() == 0
    assert titles(target) == everything and target._markers().count() == marks
    S.sync_once(renamed(catalog, "f1", "New"), log, target)
    assert titles(target) == {**everything, "f1": "New"}


def test_stream_batch_after_rebuild(spark, place):
    _, target = place
    catalog = edge_catalog(spark)
    target.replace_all(film_documents(catalog))
    everything = titles(target)
    change = spark.createDataFrame([(1, "film_work", "f2", LATER, LATER)],
                                   "lsn long, entity string, id string, updated_at timestamp, received_at timestamp")
    rebuild_batch(change, renamed(catalog, "f2", "Streamed"), target, 1)
    assert titles(target) == {**everything, "f2": "Streamed"}


def test_two_pipelines_and_an_upsert(spark, place):
    log, target = place
    catalog = edge_catalog(spark)
    S.sync_once(catalog, log, target, "a")
    everything = titles(target)
    S.sync_once(renamed(catalog, "f1", "By b"), log, target, "b")
    assert titles(target).keys() == everything.keys() and titles(target)["f1"] == "By b"
    update = film_documents(catalog).where("id = 'f1'").withColumn("title", F.lit("Bulk"))
    upsert_documents(target, update)
    assert titles(target)["f1"] == "Bulk" and titles(target).keys() == everything.keys()
    assert {r["id"]: r["origin"] for r in target.latest().collect()}["f1"] == "bulk"
    before = titles(target)
    target.compact()
    assert titles(target) == before and target.writes().count() == 1


def test_paged_sync_resumes_after_a_stop(spark, place):
    log, target = place
    catalog = edge_catalog(spark)
    everything = S.sync_once(catalog, CommitLog(spark, log.path + "-other"), DocumentTarget(spark, target.path + "-other"))
    wanted = {r["id"] for r in everything.collect()}

    def stop(batch):
        if batch > 1:
            raise S.InterruptedRun

    with pytest.raises(S.InterruptedRun):
        S.paged_sync(catalog, log, target, page_size=1, groups=[2, 2, 2], before_commit=stop)
    done = log.read().count()
    assert done == 2
    rest = S.paged_sync(catalog, log, target, page_size=1).collect()
    assert len(rest) == len(wanted) - done and log.read().count() == len(wanted)
    assert titles(target).keys() == wanted


def test_groups_of_pages_may_depend_on_the_load(spark, place):
    log, target = place
    loads = []

    def all_at_once(pages):
        loads.append(pages)
        return [pages]

    done = S.paged_sync(edge_catalog(spark), log, target, page_size=1, groups=all_at_once)
    assert loads == [done.count()] and target.writes().count() == 1


def test_cursor_survives_the_end_of_summer_time(spark, place, monkeypatch):
    log, target = place
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        catalog = edge_catalog(spark)
        S.sync_once(catalog, log, target)
        for minute, title in ((30, "first"), (50, "second")):
            at = dt.datetime(2030, 10, 27, 0, minute, tzinfo=dt.timezone.utc)
            catalog = renamed(catalog, "f1", title, at)
            assert [r["title"] for r in S.sync_once(catalog, log, target).collect()] == [title]
            assert cursor_for(log.read(), "movies")[0] == at
            assert S.sync_once(catalog, log, target).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_cursor_lag_counts_films_behind_each_cursor(spark):
    catalog = edge_catalog(spark)
    times = {r["id"]: r["m"] for r in film_documents(catalog).where("last_update_at is not null")
             .select("id", F.unix_micros("last_update_at").alias("m")).collect()}
    order = sorted((m, i) for i, m in times.items())
    rows = [("start", 1, None, None), ("middle", 1, order[1][0], order[1][1]), ("tie", 1, order[1][0], None),
            ("end", 1, order[-1][0], order[-1][1])]
    commits = spark.createDataFrame(rows, "pipeline string, batch_id long, m long, cursor_id string").withColumn(
        "cursor_ts", F.timestamp_micros("m")).withColumn("committed_at", F.current_timestamp())
    lag = {r["pipeline"]: r["pending"] for r in C.cursor_lag(catalog, resume_cursor(commits)).collect()}
    at_least = sum(m >= order[1][0] for m in times.values())
    assert lag == {"start": len(order), "middle": len(order) - 2, "tie": at_least, "end": 0}
