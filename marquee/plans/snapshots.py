"""Syncing a source that keeps no reliable change times, by comparing snapshots of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.documents import film_documents
from marquee.operators.events import as_target_rows, linked_films, operations
from marquee.schema import DOCUMENT_FIELDS
from marquee.sinks.documents import DocumentTarget
from marquee.sources.catalog import Catalog

IGNORED = ("updated_at",)


def row_changes(old: DataFrame, new: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows that were ``added``, ``changed`` or ``removed`` (column ``change``), as they stand now or last stood.

    Rows are matched by ``key``; without one, equal rows are matched and a row that became more or
    less frequent is added or removed. Only keys and digests of the rows are shuffled to find
    the differences. The times in ``IGNORED`` are no part of a row's content.
    """
    content = [c for c in new.columns if c not in IGNORED]
    key = key or content
    digest = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)

    def side(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*key, digest.alias("_digest"), F.lit(sign).alias("_n"))

    # More of the new rows, or more of the old ones, for each content of a key.
    moved = side(new, 1).unionByName(side(old, -1)).groupBy(*key, "_digest").agg(F.sum("_n").alias("_n")).where("_n != 0")
    kinds = moved.groupBy(*key).agg(F.max("_n").alias("_up"), F.min("_n").alias("_down")).select(
        *key, F.when(F.col("_up") < 0, F.lit("removed")).when(F.col("_down") > 0, F.lit("added")).otherwise(F.lit("changed")).alias("change"))
    if key == content:
        return kinds

    def current(rows: DataFrame, which: str) -> DataFrame:
        return rows.select(*content).join(kinds.where(which), key)

    return current(new, "change != 'removed'").unionByName(current(old, "change = 'removed'"))


def table_changes(old: Catalog, new: Catalog) -> dict[str, DataFrame]:
    """``row_changes`` of each of the five tables."""
    before = old.tables()
    return {name: row_changes(before[name], table, ["id"] if "id" in table.columns else None) for name, table in new.tables().items()}


def sync_from_snapshots(old: Catalog, new: Catalog, target: DocumentTarget, changes_path: str, writer: str = "snapshots") -> DataFrame:
    """Bring the target from one snapshot to the next; returns what happened to each film.

    The changed rows of every table are stored under ``changes_path`` (one folder for each table).
    Films that they reach, over links of either snapshot, are built from both snapshots, and those
    whose documents differ are written or removed as one batch. ``new`` is the ``old`` of the next
    run. Result: ``id``, ``op`` (``index`` or ``delete``) and the document fields.
    """
    spark = target.spark
    changed = {}
    for name, rows in table_changes(old, new).items():
        rows.write.parquet(f"{changes_path.rstrip('/')}/{name}")
        changed[name] = spark.read.parquet(f"{changes_path.rstrip('/')}/{name}")
    films = changed["film_work"].select(F.col("id").alias("film_id"))
    for links, key, entity in (("genre_film_work", "genre_id", "genre"), ("person_film_work", "person_id", "person")):
        films = films.unionByName(changed[links].select(F.col("film_work_id").alias("film_id")))
        refs = changed[entity].select("id")
        for side in (old, new):
            films = films.unionByName(linked_films(side.tables()[links], key, refs))
    ids = films.select(F.col("film_id").alias("id")).distinct().checkpoint()

    fields = [f for f in DOCUMENT_FIELDS if f != "id"]
    before = film_documents(old.restricted_to(ids)).select("id", F.struct(*fields).alias("_old"))
    after = film_documents(new.restricted_to(ids)).select(*DOCUMENT_FIELDS, F.struct(*fields).alias("_new"), "last_update_at")
    differing = (after.join(before, "id", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
                 .withColumn("op", F.when(F.col("_new").isNull(), F.lit("delete")).otherwise(F.lit("index"))).drop("_old", "_new"))
    write = target.begin(writer)
    write.batch_id = write.version
    stored = write.store(as_target_rows(differing))
    if not stored.isEmpty():
        write.publish()
    return operations(stored)
