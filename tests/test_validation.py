import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import validation as V

from tests import brute
from tests.compare import assert_same, norm, spark_rows


def _lines(folder):
    return pq.read_table(os.path.join(folder, "bulk_lines.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_strict_and_coercion_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [r for r in _lines(path) if brute.is_document_line(r["value"])]
    strict_expected, coerce_expected, valid_expected = [], [], []
    for r in rows:
        status, unknown, obj = brute.strict(r["value"])
        strict_expected.append((r["source_file"], r["line_no"], status, norm(unknown)))
        if status != "valid":
            continue
        bad, conv = brute.coerce(obj)
        ok = not bad
        coerce_expected.append((r["source_file"], r["line_no"], ok, norm(bad or None),
                                conv["imdb_rating"] if ok else None, norm(conv["genre"]) if ok else None))
        if ok and conv["id"] is not None:
            valid_expected.append((r["source_file"], r["line_no"], *[norm(conv[f]) for f in brute.FIELDS]))
    assert_same(spark_rows(jobs.validate_strict(spark, path)), strict_expected)
    assert_same(spark_rows(jobs.coerce_fields(spark, path)), coerce_expected)
    assert_same(spark_rows(jobs.validate_bulk_file(spark, path)), valid_expected)


def test_validation_inputs(spark):
    # Made-up bulk lines covering each outcome.
    values = [
        '{"index":{"_index":"movies"}}', '{"id":"a"}', '{"id":"b","imdb_rating":"8.5"}',
        '{"id":"c","genre":"Drama"}', '{"id":"d","imdb_rating":"high"}', '{"id":"e","year":1999}',
        '{"id":"f","actors":[{"id":"p1","age":3}]}', '{"id":', "   ", '{"imdb_rating": 7}',
        '{"id":"g","writers":{"id":"p2","name":"Bo"}}', '{"id":"h","title":{"x":1}}',
    ]
    lines = spark.createDataFrame([("f.ndjson", i + 1, v) for i, v in enumerate(values)],
                                  "source_file string, line_no long, value string")
    classified = {r["line_no"]: r for r in V.classify_bulk_lines(lines).collect()}
    assert 1 not in classified and 9 not in classified
    assert classified[2]["reason"] is None and classified[3]["c_imdb_rating"] == 8.5
    assert classified[4]["c_genre"] == ["Drama"]
    assert classified[5]["reason"] == "type" and classified[6]["reason"] == "unknown_field"
    assert classified[7]["unknown_fields"] == ["actors.age"]
    assert classified[8]["reason"] == "malformed" and classified[10]["reason"] == "missing_id"
    assert [p.asDict() for p in classified[11]["c_writers"]] == [{"id": "p2", "name": "Bo"}]
    assert classified[12]["reason"] == "type"
    assert V.drop_action_lines(lines).count() == len(values) - 1


def test_latest_bulk_documents_keeps_last_version(spark, sf01):
    valid = jobs.validate_bulk_file(spark, sf01)
    latest = {r["id"]: r for r in jobs.latest_bulk_documents(spark, sf01).collect()}
    last = {}
    for r in sorted(valid.collect(), key=lambda r: (r["source_file"], r["line_no"])):
        last[r["id"]] = r
    assert set(latest) == set(last)
    for key, row in last.items():
        assert (latest[key]["source_file"], latest[key]["line_no"]) == (row["source_file"], row["line_no"])
        assert latest[key]["title"] == row["title"]


def test_upsert_is_idempotent_and_whole(spark, sf01):
    first = spark_rows(jobs.upsert_documents(spark, sf01))
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    again = spark_rows(jobs.upsert_documents(spark, sf01))
    assert_same(first, again)


def test_reconcile_statuses(spark, sf01):
    rows = jobs.reconcile_documents(spark, sf01).collect()
    statuses = {r["status"] for r in rows}
    assert statuses <= {"deleted", "missing", "stale"}
    assert all((r["differing"] is not None) == (r["status"] == "stale") for r in rows)


def test_one_whole_object_and_numbers_as_written(spark):
    lines = ['{"id": 1.50, "title": "a 2.50 \\" 3"}', '{"id":"a"} {"id":"b"}', '{"id":"a"} x }', '{"id":"a"}} {}',
             '{"id":"a","id":"b"}', '{"id":1e3,"genre":[12.50]}', '{"id":01}', ' {"id":"a"}\t', '{5:1}']
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "source_file string, line_no long, value string")
    status = [r["status"] for r in V.validate_strict(df).orderBy("line_no").collect()]
    assert status == ["valid", "malformed", "malformed", "malformed", "malformed", "valid", "malformed", "valid", "malformed"]
    docs = {r["line_no"]: r for r in V.validate_bulk_file(df).collect()}
    assert docs[0]["id"] == "1.50" and docs[0]["title"] == 'a 2.50 " 3'
    assert docs[5]["id"] == "1e3" and docs[5]["genre"] == ["12.50"]


def test_a_line_is_parsed_once(spark, sf001):
    plan = jobs.latest_bulk_documents(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_lines_of_one_file_are_parsed_by_many_tasks(spark):
    lines = spark.createDataFrame([("f", n, f'{{"id": "{n}"}}') for n in range(100)], "source_file string, line_no long, value string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = V.validate_bulk_file(lines.coalesce(1)).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) == 4 and sum(r["count"] for r in tasks) == 100
