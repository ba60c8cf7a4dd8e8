"""Incremental sync: read the cursor, rebuild what changed, write one batch, then commit.

The commit row is appended only after the batch is completely written and its high water
mark has been read back from what was stored, so a stop at any point leaves the cursor
where it was and a rerun rewrites the same batch number (the new write supersedes the
partial attempt for every reader). An empty run writes nothing and commits nothing.

All pending changes are handled in one job by default. ``paged_sync`` emits them in pages of
100, oldest first. Pages are assigned by a distributed global rank, then written and committed
in order, a few pages at first and more and more at a time, so that a load stopped at any point
has kept most of its work and goes on after its last committed page.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import document_json, index_action
from marquee.operators.changes import PAGE_SIZE, after_cursor, affected_roots, high_water, pending
from marquee.operators.documents import film_documents
from marquee.operators.ranking import global_rank
from marquee.schema import DOCUMENT_FIELDS
from marquee.sinks.documents import DocumentTarget, DocumentWrite
from marquee.sources.catalog import Catalog, require_rows
from marquee.sources.commits import CommitLog, cursor_for, instant

# Most pages that a paged load stores together: a million films of the usual page size, or a quarter of a
# larger load. Each group reads the link tables, so their number must not grow with the load.
PAGES_PER_WRITE = 10_000
MOST_OF_LOAD = 4
# How much larger each group of pages is than the one before.
PAGE_GROWTH = 8

SYNC_COLUMNS = (*DOCUMENT_FIELDS, "last_update_at", "batch_id")


class InterruptedRun(RuntimeError):
    """Raised by a ``before_commit`` hook to simulate a stop between write and commit."""


def changed_documents(catalog: Catalog, cursor_ts, cursor_id: str | None) -> DataFrame:
    """Rebuilt documents of every film whose ``(last_update_at, id)`` exceeds the cursor.

    Candidates are selected with ``>= cursor_ts`` (so ties at the cursor time are seen) and
    the composite test is applied to the rebuilt documents.
    """
    docs = film_documents(catalog.restricted_to(affected_roots(catalog, cursor_ts)))
    return docs.where(after_cursor(F.col("last_update_at"), F.col("id"), cursor_ts, cursor_id))


def commit_rows(spark, pipeline: str, batch_id: int, cursor_ts, cursor_id) -> DataFrame:
    return spark.createDataFrame(
        [(pipeline, int(batch_id), cursor_ts, cursor_id)],
        "pipeline string, batch_id long, cursor_ts timestamp, cursor_id string",
    ).withColumn("committed_at", F.current_timestamp())


def read_source(catalog: Catalog | Callable[[], Catalog], write: DocumentWrite) -> Catalog:
    """The catalogue to build ``write`` from; a function reads it as it stands once the write has begun."""
    return write.reading(catalog) if callable(catalog) else catalog


def sync_once(catalog: Catalog | Callable[[], Catalog], log: CommitLog, target: DocumentTarget, pipeline: str = "movies",
              before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """One incremental run; returns the rows stored as this run's batch (empty if none changed).

    ``catalog`` is one snapshot for the whole run: its DataFrames list their Parquet files
    when they are created, so every step of the run reads the same files. For a live
    database, take a snapshot first (``marquee.sources.snapshot``). While other jobs write to the
    target, pass a function that reads the catalogue, so that the newest state of a film wins.
    """
    spark = log.spark
    cursor_ts, cursor_id, batch_id = cursor_for(log.read(), pipeline)
    write = target.begin(pipeline, batch_id)
    source = read_source(catalog, write)
    require_rows(source.film_work)
    written = write.store(changed_documents(source, cursor_ts, cursor_id))
    mark = written.groupBy().agg(F.max(F.struct("last_update_at", "id")).alias("top")).select(
        F.unix_micros("top.last_update_at").alias("micros"), "top.id").first()
    if mark["micros"] is None:
        return written.select(*SYNC_COLUMNS)
    write.publish()
    if before_commit is not None:
        before_commit(batch_id)
    log.append(commit_rows(spark, pipeline, batch_id, instant(mark["micros"]), mark["id"]))
    return written.select(*SYNC_COLUMNS)


def replay_after_stop(catalog: Catalog, log: CommitLog, target: DocumentTarget,
                      pipeline: str = "movies") -> DataFrame:
    """Write a batch, stop before its commit, rerun; returns the target's latest view afterwards."""
    def stop(_batch_id: int) -> None:
        raise InterruptedRun("stopped between the batch write and its commit")

    try:
        sync_once(catalog, log, target, pipeline, before_commit=stop)
    except InterruptedRun:
        pass
    sync_once(catalog, log, target, pipeline)
    return target.latest().select(*SYNC_COLUMNS)


def page_groups(load: int) -> Iterator[int]:
    """How many pages of a ``load`` of so many to store together: one at first, then ever more up to a bound."""
    most = max(PAGES_PER_WRITE, -(-load // MOST_OF_LOAD))
    pages = 1
    while True:
        yield min(pages, most)
        pages *= PAGE_GROWTH


def paged_sync(catalog: Catalog, log: CommitLog, target: DocumentTarget, pipeline: str = "movies",
               page_size: int = PAGE_SIZE, groups: Iterable[int] | Callable[[int], Iterable[int]] = page_groups,
               before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """Emit pending films in pages of ``page_size``, oldest first, with one commit for each page.

    ``groups`` says how many pages to build and store together before they are committed; a function
    gets the number of pages that are due. A run after a stop starts behind the last committed page, and its
    pages replace those that were stored without a commit. Returns ``id, last_update_at,
    page_no, batch_id`` of every film that this run emitted.
    """
    require_rows(catalog.film_work)
    cursor_ts, cursor_id, first_batch = cursor_for(log.read(), pipeline)
    todo = pending(catalog, cursor_ts, cursor_id)
    ranked = global_rank(todo, [F.col("last_update_at").asc(), F.col("id").asc()])
    pages = ranked.select(
        F.col("id").alias("_pid"),
        (F.floor((F.col("rank") - 1) / F.lit(page_size)) + F.lit(first_batch)).cast("long").alias("batch_id")).checkpoint()
    last_batch = pages.agg(F.max("batch_id")).first()[0] or 0
    sizes = iter(groups(max(last_batch - first_batch + 1, 0)) if callable(groups) else groups)
    writes, start = [], first_batch
    while start <= last_batch:
        stop = start + next(sizes)
        group = pages.where((F.col("batch_id") >= start) & (F.col("batch_id") < stop))
        write = target.begin(pipeline, start)
        docs = film_documents(catalog.restricted_to(group.select(F.col("_pid").alias("id"))))
        stored = write.store(docs.join(group, F.col("id") == F.col("_pid")).drop("_pid"))
        write.publish()
        if before_commit is not None:
            before_commit(start)
        log.append(stored.groupBy("batch_id").agg(F.max(F.struct("last_update_at", "id")).alias("top"))
                   .select(F.lit(pipeline).alias("pipeline"), "batch_id",
                           F.col("top.last_update_at").alias("cursor_ts"), F.col("top.id").alias("cursor_id"),
                           F.current_timestamp().alias("committed_at")))
        writes.append(write.write_id)
        start = stop
    return (target.written(writes)
            .withColumn("page_no", (F.col("batch_id") - F.lit(first_batch - 1)).cast("long"))
            .select("id", "last_update_at", "page_no", "batch_id"))


def export_changes_ndjson(catalog: Catalog, log: CommitLog, out_dir: str, pipeline: str = "movies",
                          index: str = "movies") -> DataFrame:
    """Write changed documents as bulk NDJSON (action line, then source line), then commit.

    The changed documents are checkpointed once to the shared folder, so the empty test, the
    file write and the commit mark all read the same rows. With nothing changed no file is
    written and the cursor stays.
    """
    spark = log.spark
    require_rows(catalog.film_work)
    cursor_ts, cursor_id, batch_id = cursor_for(log.read(), pipeline)
    changed = changed_documents(catalog, cursor_ts, cursor_id).checkpoint(eager=True)
    mark = high_water(changed).select(F.unix_micros("cursor_ts").alias("micros"), "cursor_id").first()
    rows = changed.select("id", index_action(index, F.col("id")).alias("action"),
                          document_json().alias("source"))
    if mark["micros"] is None:
        return rows
    # Each attempt writes its own folder; a completion marker names the finished one.
    attempt = uuid.uuid4().hex
    base = out_dir.rstrip("/")
    (rows.select(F.concat_ws("\n", "action", "source").alias("value"))
     .write.mode("errorifexists").text(f"{base}/batch_id={batch_id}/write_id={attempt}"))
    (spark.createDataFrame([(int(batch_id), attempt)], "batch_id long, write_id string")
     .withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{base}/_writes"))
    log.append(commit_rows(spark, pipeline, batch_id, instant(mark["micros"]), mark["cursor_id"]))
    return rows
