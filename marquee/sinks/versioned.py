"""Append-only partitioned tables whose partitions are replaced by newer writes, never deleted.

Every write stores its rows under ``<path>/<key>=K/write_id=W/`` and, only after the data
write has completed, a marker under ``<path>/_writes/W``. Readers
take, for each key, the rows of the newest completed write. A rewrite of key K therefore
replaces the earlier one for every reader, an interrupted write (data without a marker) is
never read, and no file is ever removed: superseded writes stay until an operator prunes
them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marquee.operators.joins import fits_broadcast

MARKER_SCHEMA = "key long, write_id string, written_at timestamp"
# Up to this many current markers are broadcast to the scan of the data.
MAX_BROADCAST_MARKERS = 1_000_000


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        """``schema`` lists the data columns, including ``key`` (a long) but not ``write_id``."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.stored_schema = T.StructType(
            [f for f in schema.fields if f.name != key]
            + [T.StructField(key, T.LongType()), T.StructField("write_id", T.StringType())])

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in self.schema.fields])

    def write(self, df: DataFrame, key: int) -> str:
        """Store ``df`` as the rows of ``key``, in place of its earlier write; returns the ``write_id``.

        Every write has folders of its own, so writes may overlap.
        """
        write_id = uuid.uuid4().hex
        rows = self._conform(df).drop(self.key)
        rows.write.parquet(f"{self.path}/{self.key}={int(key)}/write_id={write_id}")
        (self.spark.createDataFrame([(int(key), write_id)], "key long, write_id string")
         .withColumn("written_at", F.current_timestamp())
         .coalesce(1).write.parquet(f"{self.path}/_writes/{write_id}"))
        return write_id

    def _all_rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.stored_schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.stored_schema)

    def markers(self) -> DataFrame:
        """The newest completed write per key: ``key, write_id``."""
        try:
            marks = (self.spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true")
                     .parquet(f"{self.path}/_writes"))
        except AnalysisException:
            marks = self.spark.createDataFrame([], MARKER_SCHEMA)
        return marks.groupBy("key").agg(F.max_by("write_id", "written_at").alias("write_id"))

    def _current(self) -> DataFrame:
        """Current markers, broadcast when their count is within the checked bound.

        There is one marker per key (per batch or epoch), so the set grows with the number
        of runs, not with the data; broadcasting it lets the scan prune superseded writes.
        """
        current = self.markers().select(F.col("key").alias("_k"), F.col("write_id").alias("_w"))
        return F.broadcast(current) if fits_broadcast(current, MAX_BROADCAST_MARKERS) else current

    def read(self) -> DataFrame:
        """Rows of the current write of every key (``write_id`` kept)."""
        rows = self._all_rows()
        current = self._current()
        return rows.join(current, (rows[self.key] == current["_k"]) & (rows["write_id"] == current["_w"]),
                         "left_semi")
