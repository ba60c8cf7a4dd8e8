"""Bulk files sent to a made-up search server, as a stream and as one batch."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import validation as V
from marquee.session import new_run_dir
from marquee.sinks.server import RehearsalServer, register_server
from marquee.streaming.server import stream_bulk_to_server, versioned_actions
from marquee.streaming.validate import VALID_SCHEMA

from tests.compare import assert_same, spark_rows


def held(server, spark, like):
    return spark_rows(server.documents(spark, VALID_SCHEMA).select(*like.columns))


def test_stream_leaves_the_latest_documents(spark, sf001):
    assert_same(spark_rows(jobs.stream_bulk_to_server(spark, sf001)), spark_rows(jobs.latest_bulk_documents(spark, sf001)))


def test_file_order_and_restarts_do_not_matter(spark, sf001):
    lines = jobs._lines(spark, sf001)
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    run = new_run_dir(spark, "test-server")
    server = RehearsalServer(f"{run}/server", unreliable=True)
    register_server(spark, "made_up_server", server, max_actions=20, backoff=0.001)
    # Newer files land first, and every landing is a run of its own.
    for part in (names[len(names) // 2:], names[:len(names) // 2]):
        lines.where(F.col("source_file").isin(part)).repartition(3).write.mode("append").parquet(f"{run}/lines")
        for query in stream_bulk_to_server(spark, f"{run}/lines", "made_up_server", f"{run}/quarantine", f"{run}/checkpoint",
                                           max_files_per_trigger=2):
            query.awaitTermination()
    latest = jobs.latest_bulk_documents(spark, sf001)
    assert_same(held(server, spark, latest), spark_rows(latest))
    rejected = V.rejected_lines(V.classify_bulk_lines(lines))
    assert_same(spark_rows(spark.read.parquet(f"{run}/quarantine").select(*rejected.columns)), spark_rows(rejected))


def test_batch_and_stream_writes_use_one_sink(spark, sf001):
    run = new_run_dir(spark, "test-server")
    numbered = V.numbered_bulk_documents(V.validate_bulk_file(jobs._lines(spark, sf001)))
    latest = numbered.drop("version")
    batch, stream = RehearsalServer(f"{run}/batch", unreliable=True), RehearsalServer(f"{run}/stream", unreliable=True)
    register_server(spark, "batch_server", batch, backoff=0.001)
    register_server(spark, "stream_server", stream, backoff=0.001)
    versioned_actions(numbered).write.format("batch_server").mode("append").save()
    assert_same(held(batch, spark, latest), spark_rows(latest))

    versioned_actions(numbered).write.parquet(f"{run}/actions")
    (spark.readStream.schema("action string, source string").parquet(f"{run}/actions").writeStream.format("stream_server")
     .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert_same(held(stream, spark, latest), spark_rows(latest))


def test_conflicts_are_settled_and_refusals_fail_the_write(spark):
    actions = spark.createDataFrame([("a", "x")], "action string, source string")
    register_server(spark, "newer_server", lambda body: [409])
    actions.write.format("newer_server").mode("append").save()
    register_server(spark, "strict_server", lambda body: [400])
    with pytest.raises(PySparkException, match="1 documents refused"):
        actions.write.format("strict_server").mode("append").save()


def test_server_without_documents(spark):
    server = RehearsalServer(f"{new_run_dir(spark, 'test-server')}/server")
    assert server.documents(spark, VALID_SCHEMA).count() == 0
