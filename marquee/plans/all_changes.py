"""Syncs that also follow link edits and deletions, which leave no trace in the films' own times."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.changes import affected_roots, after_cursor
from marquee.operators.events import (
    all_events,
    as_target_rows,
    documents_or_deletions,
    linked_films,
    operations,
    touched_films,
)
from marquee.operators.quality import late_events
from marquee.plans.sync import commit_rows, read_source
from marquee.sinks.documents import DocumentTarget
from marquee.sinks.versioned import VersionedTable
from marquee.sources.catalog import Catalog, require_rows
from marquee.sources.commits import CommitLog, cursor_for, instant


def changes_after(catalog: Catalog, links: DataFrame, deletions: DataFrame, cursor_ts, cursor_id: str | None) -> DataFrame:
    """Every film whose ``(changed_at, id)`` exceeds the cursor, as an operation on its document.

    ``changed_at`` of an existing film is the latest of its ``last_update_at``, its link edits, and
    the deletions of itself and of genres and people that its links still name. Films that don't
    exist have the time of their latest deletion. Only events at or after the cursor are read;
    older ones cannot be the latest of a film that is due.
    """
    gone = (deletions.where(F.col("deleted_at") >= F.lit(cursor_ts)).groupBy("entity", "id")
            .agg(F.max("deleted_at").alias("at")).checkpoint())

    def deleted(entity: str) -> DataFrame:
        return gone.where(F.col("entity") == entity).select("id", "at")

    film_ids = catalog.film_work.select(F.col("id").alias("film_id"))
    films_gone = deleted("film_work").withColumnRenamed("id", "film_id")
    edits = links.where(F.col("changed_at") >= F.lit(cursor_ts)).select(F.col("film_work_id").alias("film_id"), F.col("changed_at").alias("at"))
    times = (edits.unionByName(films_gone)
             .unionByName(linked_films(catalog.genre_film_work, "genre_id", deleted("genre")))
             .unionByName(linked_films(catalog.person_film_work, "person_id", deleted("person")))
             .join(film_ids, "film_id", "left_semi")
             .unionByName(films_gone.join(film_ids, "film_id", "left_anti")))
    own = affected_roots(catalog, cursor_ts).select(F.col("id").alias("film_id"), F.lit(None).cast("timestamp").alias("at"))
    films = times.unionByName(own).groupBy(F.col("film_id").alias("id")).agg(F.max("at").alias("changed_at")).checkpoint()
    found = documents_or_deletions(films, catalog).withColumn("changed_at", F.greatest("changed_at", "last_update_at"))
    return found.where(after_cursor(F.col("changed_at"), F.col("id"), cursor_ts, cursor_id))


def sync_all_changes(catalog: Catalog | Callable[[], Catalog], links: DataFrame, deletions: DataFrame, log: CommitLog,
                     target: DocumentTarget, pipeline: str = "movies",
                     before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """One incremental run over edits, link edits and deletions; returns what it did to each film.

    Rebuilt documents and removed films are one batch of the target, which readers see at once.
    The cursor, the greatest ``(change_time, id)``, is committed after it. Without a change nothing
    is published and the cursor stays. Result: ``id``, ``op`` (``index`` or ``delete``), the document
    fields, ``change_time`` and ``batch_id``.
    """
    cursor_ts, cursor_id, batch_id = cursor_for(log.read(), pipeline)
    write = target.begin(pipeline, batch_id)
    source = read_source(catalog, write)
    require_rows(source.film_work)
    stored = write.store(as_target_rows(changes_after(source, links, deletions, cursor_ts, cursor_id)))
    mark = stored.agg(F.max(F.struct("changed_at", "id")).alias("top")).select(
        F.unix_micros("top.changed_at").alias("micros"), "top.id").first()
    if mark["micros"] is not None:
        write.publish()
        if before_commit is not None:
            before_commit(batch_id)
        log.append(commit_rows(log.spark, pipeline, batch_id, instant(mark["micros"]), mark["id"]))
    return operations(stored, "changed_at", "batch_id").withColumnRenamed("changed_at", "change_time")


class RepairLog:
    """Events that a repair has dealt with, so that the next one leaves them alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, T.StructType([
            T.StructField("feed", T.StringType()), T.StructField("lsn", T.LongType()), T.StructField("version", T.LongType())]), "version")

    def read(self) -> DataFrame:
        return self.table.read().select("feed", "lsn")

    def append(self, events: DataFrame, version: int) -> None:
        self.table.write(events, version)


def repair_late_changes(catalog: Catalog | Callable[[], Catalog], changes: DataFrame, links: DataFrame, deletions: DataFrame,
                        log: CommitLog, target: DocumentTarget, repaired: RepairLog, pipeline: str = "movies") -> DataFrame:
    """Rebuild or remove the films of events that arrived after the pipeline's cursor had passed them.

    The events are noted in ``repaired`` once the documents are published, and the pipeline's cursor
    stays where it is. Result: ``id``, ``op``, the document fields, ``late_events`` (how many such
    events touched the film) and ``oldest_change``, the earliest of their times.
    """
    events = all_events(changes, links, deletions).dropDuplicates(["feed", "lsn"])
    late = late_events(events, log.read(), pipeline).join(repaired.read(), ["feed", "lsn"], "left_anti").checkpoint()
    write = target.begin(f"repair {uuid.uuid4().hex}")
    source = read_source(catalog, write)
    films = touched_films(late, source).select(
        F.col("film_id").alias("id"), F.col("events").alias("late_events"), F.col("oldest").alias("oldest_change")).checkpoint()
    stored = write.store(as_target_rows(documents_or_deletions(films, source)))
    if not films.isEmpty():
        write.publish()
    if not late.isEmpty():
        repaired.append(late.select("feed", "lsn"), write.version)
    return operations(stored).join(films, "id")
