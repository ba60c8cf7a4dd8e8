"""Streaming sync that follows edits, link changes and deletions, each event once.

Feeds deliver events more than once, also in later batches. Spark's state store remembers which
events have been handled (a feed's name and position for each), so a redelivery rebuilds
nothing. State and source offsets belong to the stream's checkpoint: a restart goes on
where the last complete batch ended, and a repeated batch takes the place of its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.events import (
    DELETION_SCHEMA,
    LINK_EVENT_SCHEMA,
    all_events,
    as_target_rows,
    documents_or_deletions,
    operations,
    touched_films,
)
from marquee.sinks.documents import DocumentTarget
from marquee.sinks.versioned import VersionedTable
from marquee.sources.catalog import Catalog
from marquee.streaming.sync import CHANGE_SCHEMA

TOUCH_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("events", T.LongType()),
                             T.StructField("epoch", T.LongType())])


def stream_all_changes(spark: SparkSession, changes_path: str, links_path: str, deletions_path: str,
                       load_catalog: Callable[[], Catalog], target: DocumentTarget, touches_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "3 seconds",
                       max_files_per_trigger: int | None = None):
    """Start the sync; returns the ``StreamingQuery``. ``touched(...)`` tells what it has done so far."""
    def feed(schema: T.StructType, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    events = all_events(feed(CHANGE_SCHEMA, changes_path), feed(LINK_EVENT_SCHEMA, links_path), feed(DELETION_SCHEMA, deletions_path))
    touches = VersionedTable(spark, touches_path, TOUCH_SCHEMA, "epoch")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = batch.select("entity", "id", "event_time").checkpoint()
        if new.isEmpty():
            return
        write = target.begin(f"all changes {checkpoint}", epoch_id + 1)
        source = write.reading(load_catalog)
        films = touched_films(new, source).select(F.col("film_id").alias("id"), "events").checkpoint()
        write.store(as_target_rows(documents_or_deletions(films.select("id"), source)))
        touches.write(films, epoch_id)
        write.publish()

    query = (events.dropDuplicates(["feed", "lsn"]).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=processing_time)
    return query.start()


def touched(target: DocumentTarget, touches_path: str) -> DataFrame:
    """Each film that an event has touched: its current ``op`` and document, and its number of ``events``."""
    counts = (VersionedTable(target.spark, touches_path, TOUCH_SCHEMA, "epoch").read()
              .groupBy("id").agg(F.sum("events").alias("events")))
    return operations(target.newest()).join(counts, "id")
