import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import changes as C
from marquee.operators.documents import film_documents
from marquee.plans import sync as S
from marquee.session import new_run_dir
from marquee.sinks.documents import DocumentTarget, TargetSchemaMismatch
from marquee.sources.commits import CommitLog, cursor_for, resume_cursor

from tests.compare import assert_same, spark_rows
from tests.fixtures import day, edge_catalog


def _state(spark, history=None):
    run = new_run_dir(spark, "test")
    return CommitLog(spark, f"{run}/commits", history), DocumentTarget(spark, f"{run}/documents")


def test_paging_loses_nothing_on_ties(spark):
    log, target = _state(spark)
    rows = S.paged_sync(edge_catalog(spark), log, target, page_size=2).orderBy("page_no", "id").collect()
    assert [(r["id"], r["page_no"], r["batch_id"]) for r in rows] == [
        ("f1", 1, 1), ("f2", 1, 1), ("f3", 2, 2), ("f4", 2, 2)]
    commits = log.read().orderBy("batch_id").collect()
    assert [(c["batch_id"], c["cursor_id"]) for c in commits] == [(1, "f1"), (2, "f4")]
    assert S.paged_sync(edge_catalog(spark), log, target, page_size=2).count() == 0


def test_changed_since_is_strict(spark):
    rows = C.changed_since(edge_catalog(spark), day(5)).collect()
    assert [r["id"] for r in rows] == ["f4"]


def test_affected_roots_equals_time_filter(spark, sf01):
    cat = jobs._catalog(spark, sf01)
    for cursor in (dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc), C.DEFAULT_CURSOR_TS):
        via_links = spark_rows(C.affected_roots(cat, cursor))
        via_times = spark_rows(film_documents(cat).where(F.col("last_update_at") >= F.lit(cursor)).select("id"))
        assert_same(via_links, via_times)


def test_sync_then_rename_rebuilds_whole_documents(spark):
    log, target = _state(spark)
    first = S.sync_once(edge_catalog(spark), log, target)
    assert sorted(r["id"] for r in first.collect()) == ["f1", "f2", "f3", "f4"]
    assert cursor_for(log.read(), "movies")[1:] == ("f4", 2)
    assert S.sync_once(edge_catalog(spark), log, target).count() == 0
    assert log.read().count() == 1
    renamed = S.sync_once(edge_catalog(spark, renamed_p3=True), log, target)
    assert sorted(r["id"] for r in renamed.collect()) == ["f1", "f3"]
    latest = {r["id"]: r for r in target.latest().collect()}
    assert len(latest) == 4 and latest["f1"]["batch_id"] == 2
    assert [p["id"] for p in latest["f1"]["actors"]] == ["p1", "p2"]
    assert latest["f1"]["director"] == ["Bo Kim Jr."]


def test_replay_after_stop_equals_uninterrupted_run(spark, sf01):
    history = jobs._commits(spark, sf01)
    cat = jobs._catalog(spark, sf01)
    log1, target1 = _state(spark, history)
    plain = spark_rows(S.sync_once(cat, log1, target1))
    log2, target2 = _state(spark, history)
    replayed = spark_rows(S.replay_after_stop(cat, log2, target2))
    assert_same(plain, replayed)
    assert log2.read().count() == history.count() + 1
    ids = [r[0] for r in replayed]
    assert len(ids) == len(set(ids))


def test_sync_once_rows_follow_cursor(spark, sf01):
    history = jobs._commits(spark, sf01)
    ts, cid, nxt = cursor_for(history, "movies")
    rows = jobs.sync_once(spark, sf01).collect()
    assert rows and all(r["batch_id"] == nxt for r in rows)
    assert all(r["last_update_at"].astimezone(ts.tzinfo) > ts or (r["last_update_at"].astimezone(ts.tzinfo) == ts and (cid is None or r["id"] > cid))
               for r in rows)
    pending = C.pending(jobs._catalog(spark, sf01), ts, cid).count()
    assert pending == len(rows)


def test_paged_sync_covers_sync_once(spark, sf01):
    once = {r["id"] for r in jobs.sync_once(spark, sf01).collect()}
    pages = jobs.paged_sync(spark, sf01).collect()
    assert {r["id"] for r in pages} == once and len(pages) == len(once)
    by_page = {}
    for r in pages:
        by_page.setdefault(r["page_no"], []).append(r)
    last = max(by_page)
    assert all(len(v) == 100 for k, v in by_page.items() if k != last)
    ordered = sorted(pages, key=lambda r: (r["last_update_at"], r["id"]))
    assert [r["page_no"] for r in ordered] == sorted(r["page_no"] for r in ordered)


def test_order_by_update_ranks_are_dense(spark, sf01):
    rows = sorted(jobs.order_by_update(spark, sf01).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r["last_update_at"], r["id"]) for r in rows] == sorted((r["last_update_at"], r["id"]) for r in rows)


def test_resume_cursor_rules(spark):
    rows = [("p", 1, day(1), "a", day(2)), ("p", 2, day(3), "b", day(4)), ("p", 2, day(3), "b", day(9)),
            ("p", 3, None, None, day(10)), ("q", 1, None, None, day(1))]
    commits = spark.createDataFrame(rows, "pipeline string, batch_id long, cursor_ts timestamp, cursor_id string, "
                                          "committed_at timestamp")
    got = {r["pipeline"]: r for r in resume_cursor(commits).collect()}
    assert (got["p"]["batch_id"], got["p"]["cursor_id"], got["p"]["next_batch_id"]) == (2, "b", 3)
    assert got["q"]["batch_id"] is None and got["q"]["next_batch_id"] == 1
    assert got["q"]["cursor_ts"] == dt.datetime(1700, 1, 1)


def test_export_writes_nothing_without_changes(spark):
    log, _ = _state(spark)
    out = new_run_dir(spark, "test-export")
    first = S.export_changes_ndjson(edge_catalog(spark), log, out)
    assert first.count() == 4
    text = spark.read.text(f"{out}/batch_id=1").collect()
    assert len(text) == 8 and text[0]["value"].startswith('{"index"')
    again = S.export_changes_ndjson(edge_catalog(spark), log, out)
    assert again.count() == 0 and log.read().count() == 1


def test_target_schema_is_checked(spark):
    _, target = _state(spark)
    target.ensure()
    target.ensure()
    from pyspark.sql import types as T
    other = DocumentTarget(spark, target.path, T.StructType([T.StructField("id", T.StringType())]))
    with pytest.raises(TargetSchemaMismatch):
        other.ensure()


def test_bulk_write_replaces_its_batch(spark, sf001):
    cat = jobs._catalog(spark, sf001)
    _, target = _state(spark)
    target.ensure()
    target.write_batch(film_documents(cat), 1)
    target.write_batch(film_documents(cat), 1)
    assert target.read().count() == cat.film_work.count()


def test_cursor_lag_counts_pending(spark, sf01):
    lag = {r["pipeline"]: r for r in jobs.cursor_lag(spark, sf01).collect()}
    history = jobs._commits(spark, sf01)
    ts, cid, _ = cursor_for(history, "movies")
    assert lag["movies"]["pending"] == C.pending(jobs._catalog(spark, sf01), ts, cid).count()


def test_batch_payload_is_the_page(spark, sf01):
    import json
    row = jobs.batch_payload(spark, sf01).first()
    page = jobs.keyset_page(spark, sf01).orderBy("last_update_at", "id").collect()
    assert row["docs"] == len(page)
    docs = json.loads(row["payload"])
    assert [d["id"] for d in docs] == [r["id"] for r in page]
    assert set(docs[0]) == set(("id imdb_rating genre title description director actors_names "
                                "writers_names actors writers").split())


def test_full_rebuild_replaces_previous_content(spark):
    _, target = _state(spark)
    cat = edge_catalog(spark)
    docs = film_documents(cat)
    target.write_batch(docs, 7)
    target.replace_all(docs.where(F.col("id") != "f5"))
    assert sorted(r["id"] for r in target.read().collect()) == ["f1", "f2", "f3", "f4"]
    assert sorted(r["id"] for r in target.latest().collect()) == ["f1", "f2", "f3", "f4"]


def test_rewritten_batch_supersedes_without_duplicates(spark):
    _, target = _state(spark)
    docs = film_documents(edge_catalog(spark))
    target.write_batch(docs, 3)
    target.write_batch(docs.where(F.col("id") == "f1"), 3)
    assert [r["id"] for r in target.read().collect()] == ["f1"]


def test_empty_root_stops_before_writing(spark):
    from dataclasses import replace

    from marquee.sources.catalog import source_not_empty

    cat = edge_catalog(spark)
    empty = replace(cat, film_work=cat.film_work.where(F.lit(False)))
    assert source_not_empty(empty.film_work).first()["has_rows"] is False
    log, target = _state(spark)
    with pytest.raises(RuntimeError, match="no rows"):
        S.sync_once(empty, log, target)
    assert log.read().count() == 0 and target.read().count() == 0
