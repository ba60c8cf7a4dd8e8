"""Denormalising the catalogue into one nested document per film.

The plan aggregates each link branch by film *before* joining it to the film table:

    genre_film_work --(broadcast or salted lookup)--> genre  --groupBy(film)--+
    person_film_work --(broadcast or salted lookup)--> person --groupBy(film)--+--> left join film_work

Each input is shuffled once, on the film key, with partial (map-side) aggregation, and the
two branch aggregates arrive hash-partitioned by film, so the final joins only move the
film table. Joining the flat five-table product first would multiply genres by credits
and then undo it with distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import (
    null_if_empty,
    null_singleton,
    sorted_distinct,
    sorted_distinct_people,
    sorted_ids,
)
from marquee.operators.joins import lookup_join
from marquee.schema import DOCUMENT_FIELDS
from marquee.sources.catalog import Catalog

# The credit roles that feed document fields; roles compare exactly (case and spaces count).
DOCUMENT_ROLES = ("director", "actor", "writer")

DOCUMENT_COLUMNS = DOCUMENT_FIELDS + ("last_update_at",)


def project_root(film_work: DataFrame) -> DataFrame:
    """Film attributes that enter the document, with ``rating`` renamed ``imdb_rating``."""
    return film_work.select("id", F.col("rating").alias("imdb_rating"), "title", "description")


def person_object(person: DataFrame) -> DataFrame:
    """Each person with the ``{id, name}`` struct that represents it inside documents."""
    return person.select("id", F.struct(F.col("id"), F.col("full_name").alias("name")).alias("person"))


def _film_ids(film_work: DataFrame) -> DataFrame:
    return film_work.select("id")


def _attach(film: DataFrame, per_film: DataFrame) -> DataFrame:
    """Left join a per-film aggregate (keyed by ``film_work_id``) onto films."""
    return film.join(per_film, film["id"] == per_film["film_work_id"], "left").drop("film_work_id")


def filter_role(film_work: DataFrame, person_film_work: DataFrame, role: str = "director") -> DataFrame:
    """Per film, the distinct person ids credited in exactly ``role``; null when none.

    The role test is a plain predicate, so it reaches the Parquet scan as a pushed filter.
    """
    credits = (person_film_work.where(F.col("role") == F.lit(role))
               .groupBy("film_work_id").agg(sorted_ids(F.col("person_id")).alias("person_ids")))
    return _attach(_film_ids(film_work), credits).select("id", "person_ids")


def join_genres(catalog: Catalog) -> DataFrame:
    """Flat film -> link -> genre rows; films without links give one row of nulls."""
    genres = catalog.genre.select(
        F.col("id").alias("g_id"), "name", F.col("updated_at").alias("genre_updated_at"))
    links = lookup_join(catalog.genre_film_work, genres, "genre_id", "g_id").drop("g_id")
    film = _film_ids(catalog.film_work)
    return (film.join(links, film["id"] == links["film_work_id"], "left")
            .select("id", "genre_id", "name", "genre_updated_at"))


def join_people(catalog: Catalog) -> DataFrame:
    """Flat film -> credit -> person rows carrying the role; films without credits give nulls."""
    people = catalog.person.select(
        F.col("id").alias("p_id"), "full_name", F.col("updated_at").alias("person_updated_at"))
    credits = lookup_join(catalog.person_film_work, people, "person_id", "p_id").drop("p_id")
    film = _film_ids(catalog.film_work)
    return (film.join(credits, film["id"] == credits["film_work_id"], "left")
            .select("id", "person_id", "role", "full_name", "person_updated_at"))


def group_by_root(catalog: Catalog) -> DataFrame:
    """Per film, its distinct linked genre ids and credited person ids (dangling ids kept)."""
    genre_ids = catalog.genre_film_work.groupBy("film_work_id").agg(sorted_ids(F.col("genre_id")).alias("genre_ids"))
    person_ids = catalog.person_film_work.groupBy("film_work_id").agg(sorted_ids(F.col("person_id")).alias("person_ids"))
    film = _film_ids(catalog.film_work)
    return _attach(_attach(film, genre_ids), person_ids).select("id", "genre_ids", "person_ids")


def genre_branch(genre_film_work: DataFrame, genre: DataFrame) -> DataFrame:
    """Per linked film: the genre array (missing genre or null name -> one null) and newest genre time."""
    genres = genre.select(F.col("id").alias("g_id"), "name", F.col("updated_at").alias("g_updated_at"))
    links = lookup_join(genre_film_work, genres, "genre_id", "g_id")
    return links.groupBy("film_work_id").agg(
        sorted_distinct(F.col("name")).alias("genre"),
        F.max("g_updated_at").alias("genre_updated_at"),
    )


def person_branch(person_film_work: DataFrame, person: DataFrame) -> DataFrame:
    """Per credited film: role name arrays, role object arrays and the newest person time.

    Names dedupe by text and objects by (id, name), each in its own aggregate, so two
    namesakes give one name and two objects. The newest time covers credits in any role.
    """
    people = person.select(F.col("id").alias("p_id"), "full_name", F.col("updated_at").alias("p_updated_at"))
    credits = lookup_join(person_film_work, people, "person_id", "p_id")
    role = F.col("role")
    return credits.groupBy("film_work_id").agg(
        null_if_empty(sorted_distinct(F.col("full_name"), role == "director")).alias("director"),
        null_if_empty(sorted_distinct(F.col("full_name"), role == "actor")).alias("actors_names"),
        null_if_empty(sorted_distinct(F.col("full_name"), role == "writer")).alias("writers_names"),
        null_if_empty(sorted_distinct_people(F.col("p_id"), F.col("full_name"), role == "actor")).alias("actors"),
        null_if_empty(sorted_distinct_people(F.col("p_id"), F.col("full_name"), role == "writer")).alias("writers"),
        F.max("p_updated_at").alias("person_updated_at"),
    )


def film_documents(catalog: Catalog) -> DataFrame:
    """One nested search document per film plus ``last_update_at``, the time that drives sync."""
    film = catalog.film_work.select(
        "id", F.col("rating").alias("imdb_rating"), "title", "description",
        F.col("updated_at").alias("film_updated_at"))
    docs = _attach(_attach(film, genre_branch(catalog.genre_film_work, catalog.genre)),
                   person_branch(catalog.person_film_work, catalog.person))
    return docs.select(
        "id", "imdb_rating", null_singleton(F.col("genre")).alias("genre"), "title", "description",
        "director", "actors_names", "writers_names", "actors", "writers",
        F.greatest("film_updated_at", "genre_updated_at", "person_updated_at").alias("last_update_at"),
    )


def agg_genres(catalog: Catalog) -> DataFrame:
    """Per film, the document's ``genre`` field."""
    film = _film_ids(catalog.film_work)
    return (_attach(film, genre_branch(catalog.genre_film_work, catalog.genre))
            .select("id", null_singleton(F.col("genre")).alias("genre")))


def agg_role_names(catalog: Catalog) -> DataFrame:
    """Per film, the ``director``, ``actors_names`` and ``writers_names`` fields."""
    film = _film_ids(catalog.film_work)
    return (_attach(film, person_branch(catalog.person_film_work, catalog.person))
            .select("id", "director", "actors_names", "writers_names"))


def agg_role_objects(catalog: Catalog) -> DataFrame:
    """Per film, the nested ``actors`` and ``writers`` fields."""
    film = _film_ids(catalog.film_work)
    return (_attach(film, person_branch(catalog.person_film_work, catalog.person))
            .select("id", "actors", "writers"))


def agg_last_update(catalog: Catalog) -> DataFrame:
    """Per film, the newest time of the film itself, of its credited people and of its genres."""
    genre_times = (lookup_join(catalog.genre_film_work,
                               catalog.genre.select(F.col("id").alias("g_id"), F.col("updated_at").alias("t")),
                               "genre_id", "g_id")
                   .where("t is not null").groupBy("film_work_id").agg(F.max("t").alias("genre_updated_at")))
    person_times = (lookup_join(catalog.person_film_work,
                                catalog.person.select(F.col("id").alias("p_id"), F.col("updated_at").alias("t")),
                                "person_id", "p_id")
                    .where("t is not null").groupBy("film_work_id").agg(F.max("t").alias("person_updated_at")))
    film = catalog.film_work.select("id", F.col("updated_at").alias("film_updated_at"))
    return (_attach(_attach(film, person_times), genre_times)
            .select("id", "film_updated_at", "person_updated_at", "genre_updated_at"))


def greatest_update(catalog: Catalog) -> DataFrame:
    """Per film, ``last_update_at``: the largest non-null of its three newest times."""
    return agg_last_update(catalog).select(
        "id", F.greatest("film_updated_at", "person_updated_at", "genre_updated_at").alias("last_update_at"))
