"""Jobs that follow edits, link changes and deletions, against SQL and full rebuilds."""

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.documents import film_documents
from marquee.operators.events import touched_films
from marquee.plans import all_changes as A
from marquee.schema import DOCUMENT_FIELDS
from marquee.session import new_run_dir
from marquee.sinks.documents import DocumentTarget
from marquee.sources.commits import CommitLog
from marquee.sqlfiles import load_sql
from marquee.streaming.all_changes import stream_all_changes, touched
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_root, duck
from tests.fixtures import day, edge_catalog

TABLES = ("film_work", "genre", "person", "genre_film_work", "person_film_work", "change_feed", "link_feed", "deletion_feed", "sync_commits")


def check(spark, folder, got, sql, columns):
    """The columns equal those of ``sql``, and the documents those of a full rebuild."""
    assert_same(spark_rows(got.select(*columns)), duck_rows(duck(folder, TABLES), sql, columns))
    docs = film_documents(jobs._catalog(spark, folder)).select(*DOCUMENT_FIELDS)
    indexed = got.where("op = 'index'").select(*DOCUMENT_FIELDS)
    assert_same(spark_rows(indexed), spark_rows(docs.join(indexed.select("id"), "id", "left_semi").select(*DOCUMENT_FIELDS)))
    assert got.where("op = 'delete'").where(" or ".join(f"{f} is not null" for f in DOCUMENT_FIELDS if f != "id")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sync_all_changes(spark, name):
    folder = f"{data_root()}/{name}"
    got = jobs.sync_all_changes(spark, folder)
    assert got.count() > 0
    check(spark, folder, got, load_sql("marquee.plans", "sync_all_changes"), ["id", "op", "change_time"])


def test_second_run_returns_nothing(spark, sf001):
    run = new_run_dir(spark, "all")
    log, target = CommitLog(spark, f"{run}/commits"), DocumentTarget(spark, f"{run}/documents")
    again = lambda: A.sync_all_changes(jobs._catalog(spark, sf001), jobs._link_events(spark, sf001), jobs._deletions(spark, sf001), log, target)
    first = again()
    deleted = {r["id"] for r in first.where("op = 'delete'").collect()}
    assert deleted and not deleted & {r["id"] for r in target.latest().collect()}
    assert again().count() == 0 and log.read().count() == 1


def test_one_row_for_a_film_whatever_its_events(spark):
    # Made-up events: three of a genre that f1 is linked to twice, one of a person in two roles, one of a missing film.
    events = spark.createDataFrame([("genre", "g1", day(3)), ("genre", "g1", day(2)), ("genre", "g1", None), ("person", "p3", day(1)),
                                    ("film_work", "f4", day(1)), ("film_work", "gone", None)], "entity string, id string, event_time timestamp")
    got = touched_films(events, edge_catalog(spark)).selectExpr("film_id", "events", "day(oldest)").collect()
    assert sorted(map(tuple, got)) == [("f1", 4, 1), ("f3", 4, 1), ("f4", 4, 1), ("gone", 1, None)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repair_late_changes(spark, name):
    folder = f"{data_root()}/{name}"
    sql = f"SELECT * FROM ({load_sql('marquee.operators', 'touched_films')}) WHERE late_events > 0"
    check(spark, folder, jobs.repair_late_changes(spark, folder), sql, ["id", "op", "late_events", "oldest_change"])


def test_repaired_events_are_left_alone(spark, sf001):
    run = new_run_dir(spark, "repair")
    log = CommitLog(spark, f"{run}/commits", jobs._commits(spark, sf001))
    target, done = DocumentTarget(spark, f"{run}/documents"), A.RepairLog(spark, f"{run}/done")
    again = lambda: A.repair_late_changes(jobs._catalog(spark, sf001), jobs._changes(spark, sf001), jobs._link_events(spark, sf001),
                                          jobs._deletions(spark, sf001), log, target, done).count()
    assert again() > 0 and again() == 0


def test_streamed_events_count_once(spark, sf001):
    run = new_run_dir(spark, "stream-all")
    target = DocumentTarget(spark, f"{run}/documents")
    feeds = {"changes": jobs._changes(spark, sf001), "links": jobs._link_events(spark, sf001), "deletions": jobs._deletions(spark, sf001)}

    def deliver(part: str, keep) -> None:
        for name, feed in feeds.items():
            feed.where(keep).write.parquet(f"{run}/landing/{name}/{part}")
        stream_all_changes(spark, *[f"{run}/landing/{n}/*" for n in feeds], lambda: jobs._catalog(spark, sf001), target,
                           f"{run}/touches", f"{run}/checkpoint").awaitTermination()

    deliver("first", F.col("lsn") % 2 == 0)
    versions = target.writes().count()
    deliver("again", F.col("lsn") % 4 == 0)     # all delivered before: nothing is rebuilt
    assert target.writes().count() == versions
    deliver("rest", F.col("lsn") % 3 > 0)
    deliver("last", F.lit(True))
    check(spark, sf001, touched(target, f"{run}/touches"), load_sql("marquee.operators", "touched_films"), ["id", "op", "events"])
