"""Loading raw bulk NDJSON files: validate, quarantine, keep the latest version, merge, reconcile."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import validation as V
from marquee.operators.events import as_target_rows, documents_or_deletions, operations
from marquee.operators.postings import text_postings
from marquee.schema import DOCUMENT_FIELDS
from marquee.sinks.documents import DocumentTarget
from marquee.sources.catalog import Catalog


def load_bulk_files(lines: DataFrame, valid_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into a valid documents table and a quarantine table with reasons.

    The classified lines are checkpointed once so that both writes read the same parse.
    Headers and blank lines go to neither output; every other line lands in exactly one.
    """
    classified = V.output_columns(V.classify_bulk_lines(lines)).checkpoint(eager=True)
    V.valid_documents(classified).write.mode("errorifexists").parquet(valid_path)
    V.rejected_lines(classified).write.mode("errorifexists").parquet(quarantine_path)
    spark = lines.sparkSession
    return spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)


def upsert_documents(target: DocumentTarget, updates: DataFrame, source: str = "bulk", batch_id: int = 1) -> DataFrame:
    """Replace documents by id with the bulk-loaded updates and insert new ids.

    The updates are a new write of the target, newer than all others; each updated id then has
    its new document (fields that the update lacks are null), and other rows are untouched.
    Loading batch ``batch_id`` of ``source`` again replaces its earlier load.
    """
    target.write_batch(updates.select(*DOCUMENT_FIELDS), batch_id, origin="bulk", writer=source)
    return target.latest().select(*DOCUMENT_FIELDS, "origin")


def undo_bulk_file(target: DocumentTarget, valid: DataFrame, source_file: str, catalog: Catalog) -> DataFrame:
    """Take back one loaded bulk file: its films get the documents that they would have without it.

    ``valid`` holds the valid lines of all bulk files. Films whose current document came from
    ``source_file`` get their last version from the other files, or else the catalogue's
    document, or are removed. Documents written since are left alone, so undoing a file again
    changes nothing. Result: ``id``, ``op`` (``restore`` or ``delete``), the document fields, ``origin``.
    """
    loaded = V.latest_bulk_documents(valid).where(F.col("source_file") == source_file).select(*DOCUMENT_FIELDS)
    held = target.latest().where(F.col("origin") == "bulk")
    same = [held[f].eqNullSafe(loaded[f]) for f in DOCUMENT_FIELDS]
    films = held.join(loaded, same, "left_semi").select("id").checkpoint()

    other_lines = valid.where(F.col("source_file") != source_file)
    earlier = (V.latest_bulk_documents(other_lines.join(films, "id", "left_semi")).select(*DOCUMENT_FIELDS)
               .withColumns({"op": F.lit("index"), "origin": F.lit("bulk")}))
    others = documents_or_deletions(films.join(earlier.select("id"), "id", "left_anti"), catalog).select(
        *DOCUMENT_FIELDS, "op", F.when(F.col("op") == "index", F.lit("catalogue")).alias("origin"))
    write = target.begin(f"undo {source_file} {uuid.uuid4().hex}")
    stored = write.store(as_target_rows(earlier.unionByName(others)), origin=None)
    write.publish()
    return operations(stored, "origin").replace({"index": "restore"}, subset="op")


def reconcile_documents(loaded: DataFrame, truth: DataFrame, film_ids: DataFrame) -> DataFrame:
    """Ids where the loaded documents and a full rebuild disagree: deleted, missing or stale."""
    la = loaded.select(F.col("id").alias("_lid"), *[F.col(f).alias(f"l_{f}") for f in DOCUMENT_FIELDS if f != "id"])
    tr = truth.select(F.col("id").alias("_tid"), *[F.col(f).alias(f"t_{f}") for f in DOCUMENT_FIELDS if f != "id"])
    joined = la.join(tr, la["_lid"] == tr["_tid"], "full_outer")
    joined = joined.join(film_ids.select(F.col("id").alias("_fid")), F.col("_lid") == F.col("_fid"), "left")
    diffs = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(f"l_{f}").eqNullSafe(F.col(f"t_{f}")), F.lit(f))
                  for f in DOCUMENT_FIELDS if f != "id"]),
        lambda x: x.isNotNull()))
    status = (F.when(F.col("_tid").isNull() & F.col("_fid").isNull(), F.lit("deleted"))
              .when(F.col("_lid").isNull(), F.lit("missing"))
              .when(F.size(diffs) > 0, F.lit("stale")))
    return (joined.select(F.coalesce("_lid", "_tid").alias("id"), status.alias("status"),
                          F.when(status == "stale", diffs).alias("differing"))
            .where(F.col("status").isNotNull()))


def current_bulk_postings(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Text postings of bulk-loaded documents, for each id's current version only.

    Every valid line is one version of its document, known by source file and line. Only the
    current versions are analysed, so no term of a replaced one reaches the index.
    """
    versions = ["id", "source_file", "line_no"]
    current = valid.join(latest.select(*versions), versions, "left_semi")
    return text_postings(current)
