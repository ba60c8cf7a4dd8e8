"""The person side of the catalogue: who worked on which films, and as what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import lookup_join
from marquee.sources.catalog import Catalog


def person_filmographies(catalog: Catalog) -> DataFrame:
    """One row per person and film: names as stored, and the distinct ``roles``, a null role last.

    Credits are merged by person and film first, a key that is never hot. Only then are people
    looked up, where a placeholder credited on very many films is spread over several tasks.
    """
    credits = catalog.person_film_work.groupBy("person_id", "film_work_id").agg(
        F.array_sort(F.collect_set("role")).alias("named"), F.bool_or(F.col("role").isNull()).alias("unnamed"))
    films = catalog.film_work.select(F.col("id").alias("film_work_id"), "title", F.col("rating").alias("imdb_rating"))
    people = catalog.person.select(F.col("id").alias("_person"), "full_name")
    found = lookup_join(credits.join(films, "film_work_id"), people, "person_id", "_person").where(F.col("_person").isNotNull())
    roles = F.when(F.col("unnamed"), F.array_append("named", F.lit(None).cast("string"))).otherwise(F.col("named"))
    return found.select("person_id", "full_name", "film_work_id", "title", "imdb_rating", roles.alias("roles"))
