"""Structured Streaming validation of bulk NDJSON files as they land.

Each micro-batch of landed lines is classified once (checkpointed to the shared folder) and
split into the valid documents table and the quarantine table, both versioned tables keyed
by epoch, so a replayed epoch's output supersedes the earlier attempt. The stream
checkpoint makes a restart neither skip nor repeat a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators import validation as V
from marquee.schema import DOCUMENT_SCHEMA
from marquee.sinks.versioned import VersionedTable

BULK_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def stream_validate_bulk(spark: SparkSession, lines_path: str, valid_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = True, processing_time: str = "3 seconds",
                         max_files_per_trigger: int | None = None):
    """Start the validating stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(BULK_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        classified = V.output_columns(V.classify_bulk_lines(batch)).checkpoint(eager=True)
        for rows, table in ((V.valid_documents(classified), _valid_table(spark, valid_path)),
                            (V.rejected_lines(classified), _quarantine_table(spark, quarantine_path))):
            table.write(rows, epoch_id)

    writer = (reader.parquet(lines_path).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


VALID_SCHEMA = T.StructType(BULK_LINE_SCHEMA.fields[:2] + DOCUMENT_SCHEMA.fields
                            + [T.StructField("epoch", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(BULK_LINE_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                                            T.StructField("epoch", T.LongType())])


def _valid_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, VALID_SCHEMA, "epoch")


def _quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, QUARANTINE_SCHEMA, "epoch")


def read_valid(spark: SparkSession, valid_path: str) -> DataFrame:
    """The valid documents of every epoch's current write."""
    return _valid_table(spark, valid_path).read().drop("epoch", "write_id")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected lines with their reasons."""
    return _quarantine_table(spark, quarantine_path).read().drop("epoch", "write_id")
