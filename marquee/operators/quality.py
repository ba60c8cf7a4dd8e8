"""Data-quality reports and sync planning statistics over the catalogue and its change feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.documents import DOCUMENT_ROLES
from marquee.operators.joins import lookup_join, semi_join
from marquee.operators.ranking import global_rank
from marquee.sources.catalog import Catalog

# Change entities whose change fans out through a link table.
FANOUT_ENTITIES = ("genre", "person")
# White space of any kind around a value.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _missing(links: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``links`` whose ``key`` has no match in ``ref`` (skew-aware anti join)."""
    refs = ref.select(F.col(ref_key).alias("_ref")).distinct()
    return lookup_join(links, refs, key, "_ref").where(F.col("_ref").isNull()).drop("_ref")


def dangling_links(catalog: Catalog) -> DataFrame:
    """Link rows pointing at a missing film, genre or person, counted per distinct link."""
    films = catalog.film_work.select("id")
    out = []
    for table, links, ref_col, ref_table, problem in (
        ("genre_film_work", catalog.genre_film_work, "genre_id", catalog.genre, "missing_genre"),
        ("person_film_work", catalog.person_film_work, "person_id", catalog.person, "missing_person"),
    ):
        # Aggregating first (map-side) leaves one row per distinct link for the anti joins.
        grouped = links.groupBy("film_work_id", F.col(ref_col).alias("ref_id")).agg(
            F.count(F.lit(1)).alias("rows"))
        no_film = grouped.join(films, grouped["film_work_id"] == films["id"], "left_anti").withColumn(
            "problem", F.lit("missing_film"))
        no_ref = _missing(grouped, "ref_id", ref_table, "id").withColumn("problem", F.lit(problem))
        for part in (no_film, no_ref):
            out.append(part.select(F.lit(table).alias("link_table"), "film_work_id", "ref_id", "problem", "rows"))
    return out[0].unionByName(out[1]).unionByName(out[2]).unionByName(out[3])


def duplicate_links(catalog: Catalog) -> DataFrame:
    """Groups of identical link rows stored at least twice (null roles compare equal)."""
    genre = (catalog.genre_film_work.groupBy("film_work_id", "genre_id").agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") >= 2)
             .select(F.lit("genre_film_work").alias("link_table"), "film_work_id",
                     F.col("genre_id").alias("ref_id"), F.lit(None).cast("string").alias("role"), "copies"))
    person = (catalog.person_film_work.groupBy("film_work_id", "person_id", "role")
              .agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2)
              .select(F.lit("person_film_work").alias("link_table"), "film_work_id",
                      F.col("person_id").alias("ref_id"), "role", "copies"))
    return genre.unionByName(person)


def films_without_links(catalog: Catalog) -> DataFrame:
    """Films lacking any genre link or any credit, with a flag for each."""
    genre_films = catalog.genre_film_work.select(F.col("film_work_id").alias("_g")).distinct()
    credit_films = catalog.person_film_work.select(F.col("film_work_id").alias("_p")).distinct()
    film = catalog.film_work.select("id")
    flagged = (film.join(genre_films, film["id"] == genre_films["_g"], "left")
               .join(credit_films, film["id"] == credit_films["_p"], "left")
               .select("id", F.col("_g").isNull().alias("no_genres"), F.col("_p").isNull().alias("no_credits")))
    return flagged.where(F.col("no_genres") | F.col("no_credits"))


def namesake_people(person: DataFrame) -> DataFrame:
    """Non-null names held by two or more people, with their sorted ids."""
    return (person.where(F.col("full_name").isNotNull())
            .groupBy("full_name").agg(F.count(F.lit(1)).alias("people"),
                                      F.array_sort(F.collect_list("id")).alias("person_ids"))
            .where(F.col("people") >= 2))


def role_values(person_film_work: DataFrame) -> DataFrame:
    """Each stored role value (null included) with its credits, films, and whether documents use it."""
    return (person_film_work.groupBy("role")
            .agg(F.count(F.lit(1)).alias("credits"), F.countDistinct("film_work_id").alias("films"))
            .withColumn("used", F.coalesce(F.col("role").isin(*DOCUMENT_ROLES), F.lit(False))))


def dedupe_change_feed(change_feed: DataFrame) -> DataFrame:
    """One summary per changed entity; redelivered rows (same lsn) count once."""
    return change_feed.groupBy("entity", "id").agg(
        F.countDistinct("lsn").alias("changes"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max("updated_at").alias("latest_updated_at"),
        F.max("received_at").alias("last_received_at"),
    )


def _changed_refs(change_feed: DataFrame) -> DataFrame:
    return change_feed.where(F.col("entity").isin(*FANOUT_ENTITIES)).select("entity", "id").distinct()


def _fanout_links(catalog: Catalog, refs: DataFrame) -> DataFrame:
    """``(entity, ref_id, film_work_id)`` for links of the changed genres and people to existing films.

    Links are first restricted to the changed references (a size-checked broadcast semi
    join), so the work follows the number of changes rather than the whole link tables.
    """
    films = catalog.film_work.select(F.col("id").alias("_fid"))
    parts = []
    for entity, links, ref_col in (("genre", catalog.genre_film_work, "genre_id"),
                                   ("person", catalog.person_film_work, "person_id")):
        changed = refs.where(F.col("entity") == F.lit(entity)).select(F.col("id").alias("_ref"))
        parts.append(semi_join(links, ref_col, changed, "_ref").select(
            F.lit(entity).alias("entity"), F.col(ref_col).alias("ref_id"), "film_work_id"))
    linked = parts[0].unionByName(parts[1])
    return linked.join(films, linked["film_work_id"] == films["_fid"], "left_semi")


def change_fanout(change_feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Per changed genre or person, the exact number of distinct existing films it links to.

    ``countDistinct`` first groups by (entity, ref, film), so a hot genre is spread over many
    tasks before the final count.
    """
    refs = _changed_refs(change_feed)
    counts = _fanout_links(catalog, refs).groupBy("entity", "ref_id").agg(
        F.countDistinct("film_work_id").alias("films"))
    return _attach_counts(refs, counts, "films", "long")


def approx_change_fanout(change_feed: DataFrame, catalog: Catalog, rsd: float = 0.01) -> DataFrame:
    """Like ``change_fanout`` with a HyperLogLog estimate; sketches merge map-side, so no hot key.

    Most people have few films. Their sketches hold just these, and only those of many films take up
    the full size that ``rsd``, the relative standard deviation, asks for.
    """
    # An estimate from 2^k registers deviates by 1.04 / sqrt(2^k).
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    refs = _changed_refs(change_feed)
    counts = _fanout_links(catalog, refs).groupBy("entity", "ref_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("film_work_id", registers)).cast("double").alias("approx_films"))
    return _attach_counts(refs, counts, "approx_films", "double")


def _attach_counts(refs: DataFrame, counts: DataFrame, name: str, kind: str) -> DataFrame:
    joined = refs.join(counts, (refs["entity"] == counts["entity"]) & (refs["id"] == counts["ref_id"]), "left")
    return joined.select(refs["entity"], refs["id"], F.coalesce(counts[name], F.lit(0)).cast(kind).alias(name))


def late_changes(change_feed: DataFrame, commits: DataFrame, pipeline: str = "movies") -> DataFrame:
    """Changes a timestamp cursor had already passed when they arrived.

    A change is late when a confirmed commit of ``pipeline`` was made before the change
    arrived and its cursor is at or after the change's time; ``passed_by`` is the smallest
    such batch, also if commit times are out of order.
    """
    log = commits.where((F.col("pipeline") == F.lit(pipeline)) & F.col("cursor_ts").isNotNull() & F.col("batch_id").isNotNull())
    changes = change_feed.where(F.col("updated_at").isNotNull()).dropDuplicates(["lsn"]).select(
        "lsn", "entity", "id", "updated_at", "received_at")
    late = late_events(changes.withColumn("event_time", F.col("updated_at")), log, pipeline).drop("event_time")
    passed = _first_to_pass(late.select("received_at", "updated_at").distinct(), log)
    return late.join(passed, ["received_at", "updated_at"]).select(*changes.columns, "passed_by")


def _first_to_pass(moments: DataFrame, log: DataFrame) -> DataFrame:
    """``passed_by`` for each ``received_at`` and ``updated_at``: the smallest batch committed before the one
    whose cursor is at or after the other.

    Moments and commits are ranked by time. The commits before a rank fill one block of ranks for each
    1 among its binary digits, so a moment meets few blocks however long the log is. Within a block,
    the smallest batch so far is carried from late cursors to early ones, hour by hour.
    """
    both = (moments.select(F.col("received_at").alias("at"), F.col("updated_at").alias("time"), F.lit(None).cast("long").alias("batch"))
            # A replayed batch was first committed when it first appears.
            .unionByName(log.groupBy(F.col("batch_id").alias("batch"), F.col("cursor_ts").alias("time"))
                         .agg(F.min("committed_at").alias("at"))))
    ranked = global_rank(both, [F.col("at"), F.col("batch").isNotNull(), F.col("time"), F.col("batch")])
    digits = ranked.count().bit_length()
    is_moment, odd = F.col("batch").isNull(), F.col("block") % 2 == 1
    # The block before an odd one is even, so commits are needed in even blocks only.
    placed = (ranked.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(digits))))
              .withColumn("block", F.expr("shiftright(rank, level)")).where(odd == is_moment)
              .withColumn("block", F.col("block") - is_moment.cast("long"))
              .withColumn("hour", F.floor(F.unix_micros("time") / F.lit(3_600_000_000))))
    block = ["level", "block"]
    later = placed.groupBy(*block, "hour").agg(F.min("batch").alias("batch")).select(*block, "hour", F.min("batch").over(
        Window.partitionBy(*block).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    within = F.min("batch").over(Window.partitionBy(*block, "hour").orderBy(F.desc("time")))
    return (placed.withColumn("within", within).where(is_moment).join(later, [*block, "hour"])
            .groupBy(F.col("at").alias("received_at"), F.col("time").alias("updated_at"))
            .agg(F.min(F.least("within", "later")).alias("passed_by")).where(F.col("passed_by").isNotNull()))


def late_events(events: DataFrame, commits: DataFrame, pipeline: str = "movies") -> DataFrame:
    """The ``events`` that a cursor of ``pipeline`` had already passed when they arrived.

    ``events`` has ``event_time`` and ``received_at``. An event is late when the largest cursor
    committed before its arrival is at or after its time. That largest cursor is carried along
    the hours: one row for each hour tells what earlier hours have left, and within an hour
    commits and events are swept in order of time. Events without a time are never late.
    """
    def hour(at: str):
        return F.floor(F.col(at) / F.lit(3_600_000_000))

    passed = commits.where((F.col("pipeline") == F.lit(pipeline)) & F.col("cursor_ts").isNotNull()).select(
        F.unix_micros("committed_at").alias("_at"), F.col("cursor_ts").alias("_cursor"))
    arrived = events.where(F.col("event_time").isNotNull()).withColumn("_at", F.unix_micros("received_at"))
    both = (arrived.withColumn("_event", F.lit(True)).unionByName(passed, allowMissingColumns=True)
            .withColumn("_hour", hour("_at")))
    # Only hours with a commit leave something to later ones; a row for every hour, not for every event.
    hours = both.groupBy("_hour").agg(F.max("_cursor").alias("_cursor")).select("_hour", F.max("_cursor").over(
        Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.max("_cursor").over(Window.partitionBy("_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1))
    return (both.withColumn("_within", within).where("_event").join(hours, "_hour")
            .where(F.greatest("_before", "_within") >= F.col("event_time")).select(*events.columns))


def genre_name_variants(catalog: Catalog) -> DataFrame:
    """Genre names that differ only by case or surrounding white space.

    One row per normalised name (lower-cased, trimmed) held by two or more distinct stored
    names: the stored names and genre ids (sorted), and ``films``, the distinct existing
    films linked to any of them. The keyword field indexes each stored name separately, so
    these films are split between what a reader sees as one genre.
    """
    named = (catalog.genre.where(F.col("name").isNotNull())
             .select("id", "name", F.lower(F.regexp_replace("name", OUTER_SPACE, "")).alias("normalised")))
    groups = (named.groupBy("normalised")
              .agg(F.array_sort(F.collect_set("name")).alias("names"),
                   F.array_sort(F.collect_set("id")).alias("genre_ids"))
              .where(F.size("names") >= 2))
    films = catalog.film_work.select(F.col("id").alias("_fid"))
    links = catalog.genre_film_work.join(films, F.col("film_work_id") == F.col("_fid"), "left_semi")
    linked = lookup_join(links, named.select(F.col("id").alias("_gid"), "normalised"), "genre_id", "_gid")
    counts = (linked.where(F.col("normalised").isNotNull())
              .groupBy("normalised").agg(F.countDistinct("film_work_id").alias("films")))
    return (groups.join(counts, "normalised", "left")
            .select("normalised", "names", "genre_ids", F.coalesce("films", F.lit(0)).cast("long").alias("films")))
