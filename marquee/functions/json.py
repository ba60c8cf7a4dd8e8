"""JSON rendering of documents and bulk actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import DOCUMENT_FIELDS

# Null fields are written as JSON null, never omitted.
KEEP_NULLS = {"ignoreNullFields": "false"}


def document_struct(prefix: str | None = None) -> Column:
    """The ten document fields as one struct (optionally read from struct column ``prefix``)."""
    cols = [F.col(f"{prefix}.{f}" if prefix else f).alias(f) for f in DOCUMENT_FIELDS]
    return F.struct(*cols)


def document_json(prefix: str | None = None) -> Column:
    """The document as a JSON object text with all ten keys."""
    return F.to_json(document_struct(prefix), KEEP_NULLS)


def index_action(index: str, id_col: Column | None = None, version: Column | None = None) -> Column:
    """A bulk ``index`` action line; carries ``_id`` so a reload replaces instead of duplicating.

    With a ``version`` the server keeps a document that has a higher one.
    """
    meta = [F.lit(index).alias("_index")]
    if id_col is not None:
        meta.append(id_col.alias("_id"))
    if version is not None:
        meta += [version.alias("version"), F.lit("external_gte").alias("version_type")]
    return F.to_json(F.struct(F.struct(*meta).alias("index")), KEEP_NULLS)
