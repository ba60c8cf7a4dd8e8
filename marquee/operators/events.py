"""Which films an edit, a link change or a deletion touches, and what becomes of their documents.

Three feeds tell what happened to the catalogue: ``change_feed`` (edited films, genres and
people), ``link_feed`` (links added or removed) and ``deletion_feed``. All three deliver rows
more than once; ``lsn`` names the event within its feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.documents import film_documents
from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from marquee.schema import DOCUMENT_FIELDS
from marquee.sources.catalog import Catalog

LINK_EVENT_SCHEMA = T.StructType([
    T.StructField("lsn", T.LongType()), T.StructField("link_table", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("film_work_id", T.StringType()), T.StructField("ref_id", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("changed_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())])
DELETION_SCHEMA = T.StructType([
    T.StructField("lsn", T.LongType()), T.StructField("entity", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("deleted_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())])
EVENT_COLUMNS = ("feed", "lsn", "entity", "id", "event_time", "received_at")


def all_events(changes: DataFrame, links: DataFrame, deletions: DataFrame) -> DataFrame:
    """The three feeds as one: a link event is an event of its film. Works on tables and on streams."""
    return (changes.select(F.lit("change").alias("feed"), "lsn", "entity", "id", F.col("updated_at").alias("event_time"), "received_at")
            .unionByName(links.select(F.lit("link").alias("feed"), "lsn", F.lit("film_work").alias("entity"),
                                      F.col("film_work_id").alias("id"), F.col("changed_at").alias("event_time"), "received_at"))
            .unionByName(deletions.select(F.lit("deletion").alias("feed"), "lsn", "entity", "id",
                                          F.col("deleted_at").alias("event_time"), "received_at")))


def linked_films(links: DataFrame, key: str, refs: DataFrame) -> DataFrame:
    """``film_id`` and the columns of ``refs`` for every link whose ``key`` is ``refs.id``.

    A referenced genre or person can hold a large share of the links. The references are few in
    most runs and then broadcast after a count; otherwise adaptive execution splits such keys.
    """
    refs = refs.withColumnRenamed("id", "_ref")
    found = F.broadcast(refs) if fits_broadcast(refs, DEFAULT_BROADCAST_ROWS) else refs
    return links.join(found, links[key] == found["_ref"]).select(
        F.col("film_work_id").alias("film_id"), *[c for c in refs.columns if c != "_ref"])


def touched_films(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Each film that an event touches: ``film_id``, the number of its ``events`` and their earliest time, ``oldest``.

    A film is touched by its own events, whether it (still) exists or not, and by those of every
    genre and person that its links name, in any role. ``events`` holds each event once, and an event
    counts once for a film, however many links lead to it. Events are counted for each genre and person
    before these meet their links, so the work grows with the links and not with links times events.
    """
    changed = events.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("oldest"))

    def of(entity: str) -> DataFrame:
        return changed.where(F.col("entity") == entity).withColumn("ref", F.col("id"))

    touches = (of("film_work").withColumnRenamed("id", "film_id")
               .unionByName(linked_films(catalog.genre_film_work, "genre_id", of("genre")))
               .unionByName(linked_films(catalog.person_film_work, "person_id", of("person"))))
    # Partitioned by film, both the removal of repeated links and the sums need no other shuffle.
    return (touches.repartition("film_id").distinct().groupBy("film_id")
            .agg(F.sum("events").alias("events"), F.min("oldest").alias("oldest")))


def documents_or_deletions(films: DataFrame, catalog: Catalog) -> DataFrame:
    """Each film of ``films`` (``id`` and more columns, ids unique) as it stands in the catalogue.

    ``op`` is ``index``, with the film's document, or ``delete`` for films that don't exist.
    """
    docs = film_documents(catalog.restricted_to(films.select("id"))).withColumn("_exists", F.lit(True))
    return films.join(docs, "id", "left").withColumn(
        "op", F.when(F.col("_exists"), F.lit("index")).otherwise(F.lit("delete"))).drop("_exists")


def as_target_rows(operations: DataFrame) -> DataFrame:
    """Rows with ``op`` as the document target stores them."""
    return operations.withColumn("deleted", F.col("op") == "delete").drop("op")


def operations(stored: DataFrame, *more: str) -> DataFrame:
    """Stored rows as operations again: ``id, op``, the other document fields, and ``more`` columns."""
    op = F.when(F.col("deleted"), F.lit("delete")).otherwise(F.lit("index")).alias("op")
    return stored.select("id", op, *[f for f in DOCUMENT_FIELDS if f != "id"], *more)
