import json

from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import validation as V
from marquee.operators.documents import film_documents
from marquee.plans.bulk_load import reconcile_documents
from marquee.schema import DOCUMENT_FIELDS
from marquee.sinks.bulk import bulk_actions, dry_run_sender, send_bulk, write_ndjson
from marquee.session import new_run_dir

from tests.compare import assert_same, norm, spark_rows
from tests.fixtures import edge_catalog


def _doc_value(row, field):
    value = row[field]
    return norm(value)


def test_document_json_keeps_every_field(spark, sf001):
    docs = {r["id"]: r for r in jobs.film_documents(spark, sf001).collect()}
    for row in jobs.document_json(spark, sf001).collect():
        parsed = json.loads(row["document"])
        assert list(parsed) == list(DOCUMENT_FIELDS)
        for field in DOCUMENT_FIELDS:
            assert norm(parsed[field]) == _doc_value(docs[row["id"]], field), field


def test_exported_sources_validate_to_the_same_values(spark, sf001):
    docs = film_documents(jobs._catalog(spark, sf001))
    actions = bulk_actions(docs)
    path = f"{new_run_dir(spark, 'test-ndjson')}/out"
    write_ndjson(actions, path)
    text = spark.read.text(path)
    lines = text.select(F.lit("export.ndjson").alias("source_file"),
                        F.monotonically_increasing_id().alias("line_no"), "value")
    classified = V.classify_bulk_lines(lines)
    assert classified.where(F.col("reason").isNotNull()).count() == 0
    valid = V.valid_documents(classified).select(*DOCUMENT_FIELDS)
    assert_same(spark_rows(valid), spark_rows(docs.select(*DOCUMENT_FIELDS)))
    headers = text.where(F.col("value").contains('{"index"')).collect()
    assert len(headers) == docs.count()
    first = json.loads(headers[0]["value"])
    assert set(first["index"]) == {"_index", "_id"} and first["index"]["_index"] == "movies"


def test_bulk_sender_reports_every_action(spark):
    actions = bulk_actions(film_documents(edge_catalog(spark)))
    report = send_bulk(actions, dry_run_sender, max_actions=2).collect()
    assert sum(r["actions"] for r in report) == 5
    assert all(r["status"] == "dry_run" and r["actions"] <= 2 for r in report)


def test_refused_requests_are_retried(spark):
    calls = {"n": 0}

    def flaky(body):
        calls["n"] += 1
        return calls["n"] % 2 == 0

    actions = bulk_actions(film_documents(edge_catalog(spark))).coalesce(1)
    report = send_bulk(actions, flaky, max_actions=10, backoff=0.01).collect()
    assert [r["attempts"] for r in report] == [2]


def test_refused_documents_do_not_hold_up_others(spark):
    seen = []

    def server(body):
        # A made-up server: "bad" breaks the schema, and "busy" is taken at the second attempt.
        seen.append(body)
        ids = [x for x in body.splitlines()[1::2]]
        return [400 if x == "bad" else 429 if x == "busy" and len(seen) == 1 else 201 for x in ids]

    actions = spark.createDataFrame([("a", x) for x in ("good", "bad", "busy")], "action string, source string").coalesce(1)
    report = send_bulk(actions, server, backoff=0.01).collect()
    assert [(r["actions"], r["attempts"], r["status"], r["refused"]) for r in report] == [(3, 2, "refused in part", ["a\nbad\n"])]


def test_approx_change_fanout_within_bound(spark, sf01):
    exact = {(r["entity"], r["id"]): r["films"] for r in jobs.change_fanout(spark, sf01).collect()}
    approx = {(r["entity"], r["id"]): r["approx_films"] for r in jobs.approx_change_fanout(spark, sf01).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for k, v in exact.items() if (v == 0 and approx[k] == 0) or abs(approx[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)
    assert all(approx[k] == 0 for k, v in exact.items() if v == 0)


def test_reconcile_matches_brute_force(spark, sf01):
    catalog = jobs._catalog(spark, sf01)
    loaded = V.latest_bulk_documents(V.validate_bulk_file(jobs._lines(spark, sf01)))
    truth = film_documents(catalog)
    got = spark_rows(reconcile_documents(loaded, truth, catalog.film_work.select("id")))
    films = {r["id"] for r in catalog.film_work.select("id").collect()}
    lo = {r["id"]: r for r in loaded.collect()}
    tr = {r["id"]: r for r in truth.collect()}
    expected = []
    for key in set(lo) | set(tr):
        if key in lo and key not in films:
            expected.append((key, "deleted", None))
        elif key not in lo:
            expected.append((key, "missing", None))
        else:
            diff = sorted(f for f in DOCUMENT_FIELDS if f != "id" and norm(lo[key][f]) != norm(tr[key][f]))
            if diff:
                expected.append((key, "stale", tuple(diff)))
    assert_same(got, expected)


def test_snapshot_round_trip(spark, sf001):
    from marquee.sources.catalog import read_catalog
    from marquee.sources.snapshot import parquet_reader, snapshot_tables, uuid_predicates

    out = f"{new_run_dir(spark, 'test-snapshot')}/catalog"
    counts = {r["table_name"]: r["row_count"] for r in snapshot_tables(spark, parquet_reader(spark, sf001), out).collect()}
    original = jobs._catalog(spark, sf001)
    assert counts == {name: df.count() for name, df in original.tables().items()}
    assert_same(spark_rows(film_documents(read_catalog(spark, out))), spark_rows(film_documents(original)))
    clauses = uuid_predicates("id", 4)
    assert len(clauses) == 4 and "IS NULL" in clauses[0]
    films = original.film_work
    assert sum(films.where(c).count() for c in clauses) == films.count()


def test_load_search_server_covers_pending_documents(spark, sf001):
    from marquee.plans.sync import changed_documents
    from marquee.sources.commits import cursor_for

    report = jobs.load_search_server(spark, sf001).collect()
    ts, cid, _ = cursor_for(jobs._commits(spark, sf001), "movies")
    expected = changed_documents(jobs._catalog(spark, sf001), ts, cid).count()
    assert sum(r["actions"] for r in report) == expected
    assert all(r["status"] == "dry_run" and r["actions"] <= 500 for r in report)
