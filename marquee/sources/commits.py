"""The commit log of sync runs and how a run finds where its pipeline stopped.

A commit row ``(pipeline, batch_id, cursor_ts, cursor_id, committed_at)`` is appended only
after batch ``batch_id`` is completely written. A row with a null ``cursor_ts`` was written
but never confirmed. The log is append-only, so saving one pipeline never touches another.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marquee.sources.catalog import check_columns

COMMIT_SCHEMA = T.StructType([
    T.StructField("pipeline", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("cursor_ts", T.TimestampType()),
    T.StructField("cursor_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Where a pipeline without a confirmed commit starts: before any real change time.
START_CURSOR = dt.datetime(1700, 1, 1, tzinfo=dt.timezone.utc)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

RESUME_DDL = "pipeline string, batch_id long, cursor_ts timestamp, cursor_id string, next_batch_id long"


class CommitLog:
    """An append-only Parquet commit log in a shared folder, optionally on top of earlier history."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.history = check_columns(history, COMMIT_SCHEMA, "commits") if history is not None else None

    def read(self) -> DataFrame:
        try:
            own = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)
        except AnalysisException:
            own = self.spark.createDataFrame([], COMMIT_SCHEMA)
        return own if self.history is None else self.history.unionByName(own)

    def append(self, rows: DataFrame) -> None:
        """Append commit rows (a DataFrame with the commit columns); never rewrites earlier rows.

        Each append has a folder of its own, so pipelines can commit at the same time.
        """
        check_columns(rows, COMMIT_SCHEMA, "commit").coalesce(1).write.parquet(f"{self.path}/{uuid.uuid4().hex}")


def resume_cursor(commits: DataFrame) -> DataFrame:
    """Per pipeline: its last confirmed cursor and the batch number to write next."""
    confirmed = commits.where(F.col("cursor_ts").isNotNull())
    last = confirmed.groupBy("pipeline").agg(
        F.max_by(F.struct("batch_id", "cursor_ts", "cursor_id"), F.col("batch_id")).alias("c"))
    pipelines = commits.select("pipeline").distinct()
    return pipelines.join(last, "pipeline", "left").select(
        "pipeline",
        F.col("c.batch_id").alias("batch_id"),
        F.coalesce(F.col("c.cursor_ts"), F.lit(START_CURSOR)).alias("cursor_ts"),
        F.col("c.cursor_id").alias("cursor_id"),
        (F.coalesce(F.col("c.batch_id"), F.lit(0)) + F.lit(1)).cast("long").alias("next_batch_id"),
    )


def instant(micros: int) -> dt.datetime:
    """The instant ``micros`` microseconds after the epoch, with its zone.

    Timestamps collected as such arrive as local times, which are ambiguous for an hour each
    autumn where clocks change; their ``unix_micros`` are not.
    """
    return EPOCH + dt.timedelta(microseconds=micros)


def cursor_for(commits: DataFrame, pipeline: str) -> tuple[dt.datetime, str | None, int]:
    """``(cursor_ts, cursor_id, next_batch_id)`` of one pipeline; the start cursor when it has none.

    Only this one small row comes back to the driver.
    """
    row = (resume_cursor(commits.where(F.col("pipeline") == F.lit(pipeline)))
           .withColumn("micros", F.unix_micros("cursor_ts")).drop("cursor_ts").first())
    if row is None:
        return START_CURSOR, None, 1
    return instant(row["micros"]), row["cursor_id"], int(row["next_batch_id"])
