"""Reading the film catalogue: five tables with declared columns and types.

Every document job starts here. Tables are read with their declared columns only, so
Parquet scans prune everything else, and a missing column or a changed type fails the
job before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, semi_join

FILM_WORK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])
GENRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
PERSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
GENRE_FILM_WORK = T.StructType([
    T.StructField("film_work_id", T.StringType()),
    T.StructField("genre_id", T.StringType()),
])
PERSON_FILM_WORK = T.StructType([
    T.StructField("film_work_id", T.StringType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("role", T.StringType()),
])

CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "film_work": FILM_WORK,
    "genre": GENRE,
    "person": PERSON,
    "genre_film_work": GENRE_FILM_WORK,
    "person_film_work": PERSON_FILM_WORK,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(source_dir: str, name: str) -> str:
    """Location of one table in a catalogue folder: ``<folder>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns of ``df``, failing when one is missing or differs in type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{name}.{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_declared(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read a Parquet table and keep only its declared, type-checked columns."""
    return check_columns(spark.read.parquet(path), declared, name)


@dataclass(frozen=True)
class Catalog:
    """The five catalogue tables, each restricted to its declared columns."""

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "film_work": self.film_work,
            "genre": self.genre,
            "person": self.person,
            "genre_film_work": self.genre_film_work,
            "person_film_work": self.person_film_work,
        }

    def restricted_to(self, film_ids: DataFrame) -> "Catalog":
        """The catalogue seen by a partial rebuild: only the given films and all of their links.

        ``film_ids`` has one column ``id``. Links are semi-joined, never filtered by time,
        so an unchanged actor of a changed film stays in its rebuilt document. The id set is
        checkpointed to the shared folder once, so the three semi-joins read it instead of
        each recomputing how it was derived. Where most films are given, links of the others stay in:
        documents are joined to their films anyway, and all links would be shuffled once more to drop a few.
        Where few credits are left, so are only the people that they name: a small rebuild can then
        broadcast them, instead of shuffling everybody.
        """
        ids = film_ids.select(F.col("id").alias("_fid")).distinct().checkpoint(eager=True)
        films = semi_join(self.film_work, "id", ids, "_fid")
        if not fits_broadcast(ids, DEFAULT_BROADCAST_ROWS) and 2 * ids.count() >= self.film_work.count():
            return replace(self, film_work=films)
        credits = semi_join(self.person_film_work, "film_work_id", ids, "_fid")
        return replace(
            self,
            film_work=films,
            genre_film_work=semi_join(self.genre_film_work, "film_work_id", ids, "_fid"),
            person_film_work=credits,
            person=self._people_of(credits) if fits_broadcast(ids, DEFAULT_BROADCAST_ROWS) else self.person,
        )

    def _people_of(self, credits: DataFrame) -> DataFrame:
        """The people that ``credits`` name; all of them if they are few anyway or the credits are many."""
        named = credits.select(F.col("person_id").alias("_pid"))
        if fits_broadcast(self.person, DEFAULT_BROADCAST_ROWS) or not fits_broadcast(named, DEFAULT_BROADCAST_ROWS):
            return self.person
        return semi_join(self.person, "id", named, "_pid")


def read_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """Read the five catalogue tables from ``source_dir`` with declared columns and types."""
    return Catalog(**{
        name: read_declared(spark, table_path(source_dir, name), schema, name)
        for name, schema in CATALOG_SCHEMAS.items()
    })


def scan_tables(catalog: Catalog) -> DataFrame:
    """One row per catalogue table with its stored row count (repeats and dangling rows included)."""
    counts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in catalog.tables().items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def source_not_empty(film_work: DataFrame) -> DataFrame:
    """One row, ``has_rows``: whether the root table holds at least one row.

    Only one row is ever read: the limit stops the scan at the first row found.
    """
    return film_work.select(F.lit(1).alias("one")).limit(1).groupBy().agg(
        (F.count(F.lit(1)) > 0).alias("has_rows")
    )


def require_rows(film_work: DataFrame) -> None:
    """Stop a run before it writes or commits anything when the root table is empty."""
    if not source_not_empty(film_work).first()["has_rows"]:
        raise RuntimeError("film_work holds no rows; nothing is written and no cursor moves")
