"""Change detection: which films to rebuild, in what order, and in which page.

A film's sync time ``last_update_at`` is the greatest of its own, its genres' and its
people's ``updated_at``. Computing it for every film and then filtering, as a ``HAVING``
clause would, re-aggregates the whole catalogue on every run and no filter reaches a scan.
``affected_roots`` instead filters each entity table by the cursor (pushed down to Parquet),
propagates genre and person changes to their films through semi-joins, and only those films
are rebuilt. ``last_update_at >= c`` holds exactly when one of the three times is ``>= c``,
so the two formulations select the same films.

Cursors are composite ``(last_update_at, id)`` so that films sharing one timestamp are never
skipped when a page ends inside the tie.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import document_json
from marquee.operators.documents import film_documents, greatest_update
from marquee.operators.joins import semi_join
from marquee.operators.ranking import global_rank
from marquee.sources.catalog import Catalog

# Default cursor of the change queries: an instant on which many films tie.
DEFAULT_CURSOR_TS = dt.datetime(2024, 8, 17, 3, 0, 0, 417203, tzinfo=dt.timezone.utc)
DEFAULT_CURSOR_ID = "8"
# Page size of the page-by-page sync.
PAGE_SIZE = 100


def after_cursor(ts: Column, film_id: Column, cursor_ts, cursor_id: str | None) -> Column:
    """``(ts, id) > (cursor_ts, cursor_id)``; a null ``cursor_id`` ranks below every id; null ts never passes."""
    at = F.lit(cursor_ts)
    tie = ts == at if cursor_id is None else (ts == at) & (film_id > F.lit(cursor_id))
    return ts.isNotNull() & ((ts > at) | tie)


def affected_roots(catalog: Catalog, cursor_ts, inclusive: bool = True) -> DataFrame:
    """Ids of films that changed, or whose genre or credited person changed, at/after ``cursor_ts``.

    With ``inclusive=False`` the test is strictly after. Links to missing genres or people and
    links of films absent from ``film_work`` select nothing.
    """
    def newer(col: Column) -> Column:
        return col >= F.lit(cursor_ts) if inclusive else col > F.lit(cursor_ts)

    films = catalog.film_work.where(newer(F.col("updated_at"))).select("id")
    genres = catalog.genre.where(newer(F.col("updated_at"))).select(F.col("id").alias("_gid"))
    people = catalog.person.where(newer(F.col("updated_at"))).select(F.col("id").alias("_pid"))
    via_genre = semi_join(catalog.genre_film_work, "genre_id", genres, "_gid").select(F.col("film_work_id").alias("id"))
    via_person = semi_join(catalog.person_film_work, "person_id", people, "_pid").select(F.col("film_work_id").alias("id"))
    touched = films.unionByName(via_genre).unionByName(via_person)
    # Semi-joining the root table drops links of absent films and removes repeats.
    return catalog.film_work.select("id").join(touched.withColumnRenamed("id", "_tid"),
                                               F.col("id") == F.col("_tid"), "left_semi")


def change_times(catalog: Catalog, cursor_ts) -> DataFrame:
    """``(id, last_update_at)`` of every film whose sync time is at or after ``cursor_ts``.

    The newest of a film's times is at or after the cursor only if it is among those that are, so
    links are looked up among the changed genres and people alone.
    """
    def newer(table: DataFrame) -> DataFrame:
        return table.where(F.col("updated_at") >= F.lit(cursor_ts))

    changed = replace(catalog, genre=newer(catalog.genre), person=newer(catalog.person))
    return greatest_update(changed).where(F.col("last_update_at") >= F.lit(cursor_ts))


def changed_since(catalog: Catalog, cursor_ts=DEFAULT_CURSOR_TS) -> DataFrame:
    """Films whose sync time is strictly newer than ``cursor_ts``: ``id, last_update_at``."""
    return change_times(catalog, cursor_ts).where(F.col("last_update_at") > F.lit(cursor_ts))


def order_by_update(catalog: Catalog) -> DataFrame:
    """Every film with a sync time, ranked oldest first with the id as tiebreaker."""
    times = greatest_update(catalog).where(F.col("last_update_at").isNotNull())
    return global_rank(times, [F.col("last_update_at").asc(), F.col("id").asc()]).select(
        "id", "last_update_at", "rank")


def pending(catalog: Catalog, cursor_ts, cursor_id: str | None) -> DataFrame:
    """``(id, last_update_at)`` of films whose ``(last_update_at, id)`` exceeds the cursor."""
    times = change_times(catalog, cursor_ts)
    return times.where(after_cursor(F.col("last_update_at"), F.col("id"), cursor_ts, cursor_id))


def keyset_page(catalog: Catalog, cursor_ts=DEFAULT_CURSOR_TS, cursor_id: str | None = DEFAULT_CURSOR_ID,
                limit: int = PAGE_SIZE) -> DataFrame:
    """The next ``limit`` films after the composite cursor, in ``(last_update_at, id)`` order.

    Plans as a distributed top-k (``TakeOrderedAndProject``): each task keeps its best
    ``limit`` rows, so no sort of the whole candidate set is needed.
    """
    return (pending(catalog, cursor_ts, cursor_id)
            .orderBy(F.col("last_update_at").asc(), F.col("id").asc())
            .limit(limit))


def page_documents(catalog: Catalog, page: DataFrame) -> DataFrame:
    """Full documents of the films of one page (all of their links, not just changed ones)."""
    return film_documents(catalog.restricted_to(page.select("id")))


def batch_payload(catalog: Catalog, cursor_ts=DEFAULT_CURSOR_TS, cursor_id: str | None = DEFAULT_CURSOR_ID,
                  limit: int = PAGE_SIZE) -> DataFrame:
    """One row: ``docs`` in the page and ``payload``, a JSON array of their documents in page order.

    The page is bounded by ``limit``, so collecting it into one value is bounded too.
    """
    docs = page_documents(catalog, keyset_page(catalog, cursor_ts, cursor_id, limit))
    items = docs.select(F.struct("last_update_at", "id", document_json().alias("doc")).alias("item"))
    return items.groupBy().agg(
        F.count(F.lit(1)).cast("int").alias("docs"),
        F.array_sort(F.collect_list("item")).alias("items"),
    ).select(
        "docs",
        F.when(F.col("docs") > 0,
               F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["doc"]), ","), F.lit("]"))
               ).alias("payload"),
    )


def high_water(rows: DataFrame) -> DataFrame:
    """One row: the greatest ``(last_update_at, id)`` of ``rows`` as ``cursor_ts, cursor_id``."""
    top = rows.groupBy().agg(F.max(F.struct("last_update_at", "id")).alias("top"))
    return top.select(F.col("top.last_update_at").alias("cursor_ts"), F.col("top.id").alias("cursor_id"))


def batch_high_water(catalog: Catalog, cursor_ts=DEFAULT_CURSOR_TS, cursor_id: str | None = DEFAULT_CURSOR_ID,
                     limit: int = PAGE_SIZE) -> DataFrame:
    """The cursor a written page leaves behind; both columns null for an empty page."""
    return high_water(keyset_page(catalog, cursor_ts, cursor_id, limit))


def tie_groups(catalog: Catalog, page_size: int = PAGE_SIZE) -> DataFrame:
    """Sync times shared by two or more films, flagging ties larger than one page."""
    times = greatest_update(catalog).where(F.col("last_update_at").isNotNull())
    return (times.groupBy("last_update_at").agg(F.count(F.lit(1)).alias("films"))
            .where(F.col("films") >= 2)
            .withColumn("over_page", F.col("films") > F.lit(page_size)))


def cursor_lag(catalog: Catalog, cursors: DataFrame) -> DataFrame:
    """Per pipeline: how many films its next sync would emit, and their time range.

    ``cursors`` has one row per pipeline (``pipeline``, ``cursor_ts``, ``cursor_id``). Change times
    are computed once, from the oldest cursor on. Each film is counted at its place among the
    sorted cursors; a pipeline waits for all films placed behind its own.
    """
    cursor = F.struct(F.col("cursor_ts").alias("ts"), F.coalesce("cursor_id", F.lit("")).alias("id"))
    # One value for all pipelines: a commit log names few, whatever the catalogue's size.
    known = cursors.groupBy().agg(F.array_sort(F.collect_set(cursor)).alias("cursors"),
                                  F.unix_micros(F.min("cursor_ts")).alias("oldest")).first()
    names = "pipeline string, pending long, oldest_pending timestamp, newest_pending timestamp"
    if known["oldest"] is None:
        return catalog.film_work.sparkSession.createDataFrame([], names)
    places = cursors.select("pipeline", cursor.alias("c")).groupBy("c").agg(F.collect_list("pipeline").alias("pipelines"))
    every = F.broadcast(cursors.groupBy().agg(F.array_sort(F.collect_set(cursor)).alias("cursors")))
    oldest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=known["oldest"])
    times = change_times(catalog, oldest).where("last_update_at is not null")
    film = F.struct(F.col("last_update_at").alias("ts"), F.col("id").alias("id"))
    # A single row joined to every film: the sorted cursors.
    counted = (times.join(every, how="cross").withColumn("passed", F.size(F.filter("cursors", lambda c: c < film)))
               .groupBy("passed").agg(F.count(F.lit(1)).alias("n"), F.min("last_update_at").alias("low"),
                                      F.max("last_update_at").alias("high")))
    # At most one row for each cursor is left; it counts for all cursors before its place.
    waiting = (counted.where("passed > 0").select(F.explode(F.sequence(F.lit(1), "passed")).alias("place"), "n", "low", "high")
               .groupBy("place").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    return (places.join(every, how="cross").select("pipelines", F.array_position("cursors", F.col("c")).cast("int").alias("place"))
            .join(waiting, "place", "left")
            .select(F.explode("pipelines").alias("pipeline"), F.coalesce("n", F.lit(0)).cast("long").alias("pending"),
                    F.col("low").alias("oldest_pending"), F.col("high").alias("newest_pending")))
