"""Index tables written beside the document target.

Postings are stored by the version of the document write they were built from, which no other
write has. The current index is the postings semi-joined with the target's latest ``(id, version)``:
when a film's document is written again or deleted, its older postings drop out of the view,
including terms that only the replaced version had. Postings are stored before their documents
are published, so readers find both change at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from marquee.sinks.documents import DocumentTarget
from marquee.sinks.versioned import VersionedTable

INDEX_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("element", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("freq", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("version", T.LongType()),
])


class IndexStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = VersionedTable(spark, self.path, INDEX_SCHEMA, "version")

    def write(self, postings: DataFrame, version: int) -> str:
        """Store the postings of the document write with ``version`` (rows need ``kind`` and the posting columns)."""
        return self.table.write(postings, version)

    def read(self) -> DataFrame:
        return self.table.read()

    def current(self, versions: DataFrame) -> DataFrame:
        """Postings of each film's current document only; ``versions`` has ``id`` and ``version``."""
        newest = versions.select(F.col("id").alias("_id"), F.col("version").alias("_version"))
        rows = self.read()
        return (rows.join(newest, (rows["id"] == newest["_id"]) & (rows["version"] == newest["_version"]), "left_semi")
                .drop("write_id"))

    def current_of(self, target: DocumentTarget) -> DataFrame:
        """The same for all documents of ``target``, without a lookup of every posting's document.

        Postings of writes that readers see are current unless their film was written again or deleted,
        so only such films are looked up.
        """
        seen = target.read().select(F.col("version").alias("_seen")).distinct()
        rows = self.read().drop("write_id").where("id is not null")
        # One row for each write.
        rows = rows.join(F.broadcast(seen), F.col("version") == F.col("_seen"), "left_semi")
        rewritten = target.rewritten()
        if rewritten is None:
            return rows
        rewritten = rewritten.select(F.col("id").alias("_id"), F.col("version").alias("_version"))
        if fits_broadcast(rewritten, DEFAULT_BROADCAST_ROWS):
            rewritten = F.broadcast(rewritten)
        return (rows.join(rewritten, F.col("id") == F.col("_id"), "left")
                .where("_id is null or version = _version").drop("_id", "_version"))
