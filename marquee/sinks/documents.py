"""The document target: a Parquet table of search documents, for many writers at a time.

Layout::

    <target>/_schema/               the declared schema, written once by ``ensure``
    <target>/_claims/               empty files that tell which version numbers are taken
    <target>/write_id=W/            the rows of one write
    <target>/_writes/W/             a marker for each completed write

A write takes a version number when it begins, and no two writes get the same. Readers take each
id's row of the largest version, so it doesn't matter which of two overlapping writes ends first.
A write that reads its documents from a live source does so through ``DocumentWrite.reading``:
then the order of the versions is also the order in which the source was read.

* A full rebuild hides every version below its own once it is complete. Writes that began after
  it stay in force, whether they end before or after it.
* A write that repeats another (same writer and batch number) takes its place.
* A row can say that its document is deleted.
* ``compact`` merges the writes that readers see into one. Rows keep their versions, so a write
  that began earlier and ends later still finds its place.

A write without a marker was interrupted, or isn't complete yet, and is never read. All of a
write's rows are seen at once, when its marker appears.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marquee.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from marquee.schema import BUILT_DOCUMENT_SCHEMA
from marquee.sinks.files import Folder

Source = TypeVar("Source")

TARGET_SCHEMA = T.StructType(
    BUILT_DOCUMENT_SCHEMA.fields
    + [T.StructField("origin", T.StringType()), T.StructField("batch_id", T.LongType())]
)
# changed_at is the time of the change that a row answers to, where its writer knows one.
STORED_SCHEMA = T.StructType(
    TARGET_SCHEMA.fields
    + [T.StructField("changed_at", T.TimestampType()), T.StructField("deleted", T.BooleanType()),
       T.StructField("version", T.LongType()), T.StructField("writer", T.StringType()),
       T.StructField("writer_batch", T.LongType())])
MARKER_SCHEMA = ("version long, write_id string, writer string, batch_id long, rebuild boolean, "
                 "merged array<string>, written_at timestamp")
# Up to this many markers are broadcast to the scan of merged documents.
MAX_BROADCAST_WRITES = 1_000_000


class TargetSchemaMismatch(RuntimeError):
    """The folder already holds a target with a different schema."""


class DocumentWrite:
    """One write of a target: begun, stored out of the readers' sight, then published."""

    def __init__(self, target: "DocumentTarget", writer: str, batch_id: int, rebuild: bool):
        self.target, self.writer, self.batch_id, self.rebuild = target, writer, int(batch_id), rebuild
        self.write_id = uuid.uuid4().hex
        self.version = target._claim(self.write_id)

    def reading(self, load: Callable[[], Source]) -> Source:
        """``load()``, with this write's version renewed if another write began in the meantime.

        ``load`` fixes what will be read, such as the files of Parquet tables; it need not read them.
        """
        while True:
            source = load()
            if max(v for v, _ in self.target._claims()) == self.version:
                return source
            self.version = self.target._claim(self.write_id)

    def store(self, docs: DataFrame, origin: str | None = "catalogue") -> DataFrame:
        """Store ``docs``, unseen by readers, and return the stored rows.

        Rows may carry ``deleted``, ``changed_at`` and ``batch_id`` (by default, the write's).
        Without ``origin`` the documents keep the one they carry.
        """
        own = {"version": F.lit(self.version), "writer": F.lit(self.writer), "writer_batch": F.lit(self.batch_id)}
        if origin is not None:
            own["origin"] = F.lit(origin)
        if "batch_id" not in docs.columns and not self.rebuild:
            own["batch_id"] = F.lit(self.batch_id)
        return self._save(docs, own)

    def _save(self, docs: DataFrame, own: dict) -> DataFrame:
        (docs.select(*[(own[f.name] if f.name in own else F.col(f.name) if f.name in docs.columns else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])
         .write.parquet(f"{self.target.path}/write_id={self.write_id}"))
        self.target._made.add(self.write_id)
        return self.target.batch(self.write_id)

    def publish(self, merged: list[str] | None = None) -> str:
        """Let readers see what was stored; returns the ``write_id``. ``merged`` names writes that it contains."""
        (self.target.spark.createDataFrame(
            [(self.version, self.write_id, self.writer, self.batch_id, self.rebuild, merged)],
            "version long, write_id string, writer string, batch_id long, rebuild boolean, merged array<string>")
         .withColumn("written_at", F.current_timestamp())
         .coalesce(1).write.parquet(f"{self.target.path}/_writes/{self.write_id}"))
        return self.write_id


class DocumentTarget:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = TARGET_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._ensured = False
        self._claim_files = Folder(spark, f"{self.path}/_claims")
        self._last_claim = ""
        self._made: set[str] = set()    # writes stored through this object

    # -- creation -------------------------------------------------------------------------
    def ensure(self) -> "DocumentTarget":
        """Create the target with its fixed schema if absent; fail if it exists with another one.

        The check runs once per ``DocumentTarget`` object; later calls return at once.
        """
        if self._ensured:
            return self
        schema_dir = f"{self.path}/_schema"
        wanted = self.schema.json()
        try:
            stored = self.spark.read.text(schema_dir).first()
        except AnalysisException:
            stored = None
        if stored is None:
            self.spark.createDataFrame([(wanted,)], "value string").coalesce(1).write.mode("ignore").text(schema_dir)
        elif json.loads(stored["value"]) != json.loads(wanted):
            raise TargetSchemaMismatch(f"{self.path} holds documents with another schema")
        self._ensured = True
        return self

    # -- writing --------------------------------------------------------------------------
    def _claims(self) -> list[tuple[int, str]]:
        return [(int(v), w) for v, w in (name.split("-") for name in self._claim_files.names())]

    def _claim(self, write_id: str) -> int:
        """A version number larger than all given out before, for this write alone."""
        version = max((v for v, _ in self._claims()), default=0) + 1
        while True:
            claim = f"{version:012d}-{write_id}"
            self._claim_files.create(claim)
            claims = self._claims()
            same = sorted(w for v, w in claims if v == version)
            if same == [write_id]:
                # Only the largest number matters, so this object's last one can go.
                if self._last_claim:
                    self._claim_files.remove(self._last_claim)
                self._last_claim = claim
                return version
            # Whoever sees a rival takes another number, each its own.
            version = max(v for v, _ in claims) + 1 + same.index(write_id)

    def begin(self, writer: str = "catalogue", batch_id: int = 0, rebuild: bool = False) -> DocumentWrite:
        """Begin a write, as ``writer``'s batch ``batch_id`` or as a full rebuild."""
        self.ensure()
        return DocumentWrite(self, writer, batch_id, rebuild)

    def write_batch(self, docs: DataFrame, batch_id: int, origin: str | None = "catalogue", writer: str = "catalogue") -> str:
        """Store ``docs`` as ``writer``'s batch ``batch_id``, in place of its earlier write of that batch.

        Returns the ``write_id``. When this returns, every task has committed its files and the
        write's marker is stored.
        """
        write = self.begin(writer, batch_id)
        write.store(docs.drop("batch_id"), origin)
        return write.publish()

    def replace_all(self, docs: DataFrame | Callable[[], DataFrame], origin: str = "catalogue") -> str:
        """A full rebuild: ``docs`` hide every write that began before. Returns the ``write_id``.

        While other writers are at work, pass a function that reads the source and returns the documents.
        """
        write = self.begin("rebuild", 0, rebuild=True)
        write.store((write.reading(docs) if callable(docs) else docs).drop("batch_id"), origin)
        return write.publish()

    # -- reading --------------------------------------------------------------------------
    def _markers(self) -> DataFrame:
        try:
            return (self.spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(f"{self.path}/_writes"))
        except AnalysisException:
            return self.spark.createDataFrame([], MARKER_SCHEMA)

    def _rows(self, write_ids: list[str]) -> DataFrame:
        schema = T.StructType([*STORED_SCHEMA.fields, T.StructField("write_id", T.StringType())])
        if not write_ids:
            return self.spark.createDataFrame([], schema)
        # Only these folders are listed, however many others there are.
        return (self.spark.read.schema(schema).option("basePath", self.path)
                .parquet(*[f"{self.path}/write_id={w}" for w in write_ids]))

    @staticmethod
    def _newest(marks: DataFrame) -> DataFrame:
        """The newest write of each batch of each writer."""
        return (marks.groupBy("writer", "batch_id").agg(F.max_by(F.struct("version", "write_id", "merged"), "version").alias("w"))
                .select("writer", "batch_id", "w.*"))

    def writes(self) -> DataFrame:
        """The writes that readers see: ``version``, ``write_id`` and the writes they have ``merged``."""
        marks = self._markers()
        merged = marks.select(F.explode("merged").alias("write_id"))
        return (self._newest(marks).where(F.col("version") >= self._floor(marks))
                .join(merged, "write_id", "left_anti").select("version", "write_id", "merged"))

    @staticmethod
    def _floor(marks: DataFrame) -> int:
        """Version of the last complete rebuild; documents below it are gone."""
        return int(marks.where("rebuild").agg(F.max("version")).first()[0] or 0)

    def read(self) -> DataFrame:
        """Rows of every visible write, deletions included."""
        # One row for each run since the last rebuild or compaction.
        seen = self.writes().collect()
        rows = self._rows([w["write_id"] for w in seen])
        if any(w["merged"] is not None for w in seen):
            # Merged rows go when their batch is written again or a rebuild that began later is complete.
            marks = self._markers()
            newest = self._newest(marks).select("writer", F.col("batch_id").alias("writer_batch"), "version")
            if fits_broadcast(newest, MAX_BROADCAST_WRITES):
                newest = F.broadcast(newest)
            rows = rows.where(F.col("version") >= self._floor(marks)).join(
                newest, ["writer", "writer_batch", "version"], "left_semi").select(*rows.columns)
        return rows

    def batch(self, write_id: str) -> DataFrame:
        """Rows of one write, published or not."""
        return self._rows([write_id])

    def written(self, write_ids: list[str]) -> DataFrame:
        """Rows of several writes."""
        return self._rows(write_ids)

    def stored(self) -> DataFrame:
        """Every row that lies in the target's folder, seen by readers or not."""
        return self._rows([n.removeprefix("write_id=") for n in Folder(self.spark, self.path).names() if n.startswith("write_id=")])

    def newest(self) -> DataFrame:
        """One row per id that was ever written since the last rebuild: its newest version, be it a deletion.

        Ids and versions alone tell which documents were written more than once. Only those are
        compared; if they are few, all others stay where they are.
        """
        return self._newest_rows()[0]

    def _newest_rows(self) -> tuple[DataFrame, bool]:
        """``newest``, and whether all documents were shuffled for it."""
        rows = self.read().select(*STORED_SCHEMA.names)
        several = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("id").alias("_id"))
        same = F.col("id").eqNullSafe(F.col("_id"))
        if fits_broadcast(several, DEFAULT_BROADCAST_ROWS):
            several = F.broadcast(several)
            return rows.join(several, same, "left_anti").unionByName(self._best(rows.join(several, same, "left_semi"))), False
        # Hashing the short side spares the documents a sort.
        newest = rows.groupBy(F.col("id").alias("_id")).agg(F.max("version").alias("_version")).hint("shuffle_hash")
        best = rows.join(newest, same & (F.col("version") == F.col("_version")), "left_semi")
        twice = rows.groupBy("id", "version").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return (best if twice.isEmpty() else self._best(best)), True

    @staticmethod
    def _best(rows: DataFrame) -> DataFrame:
        payload = [c for c in rows.columns if c != "id"]
        best = rows.groupBy("id").agg(F.max_by(F.struct(*payload), "version").alias("v"))
        return best.select("id", *[F.col(f"v.{c}").alias(c) for c in payload])

    def latest(self) -> DataFrame:
        """One row per document: its newest version, unless that says it is deleted."""
        return self.newest().where(~F.coalesce("deleted", F.lit(False))).drop("deleted")

    def _states(self) -> DataFrame:
        """``id``, newest ``version``, whether that is a deletion, and the ``oldest`` version that readers see."""
        # As one number, the newest state needs no sorted aggregation.
        state = F.max(F.col("version") * 2 + F.coalesce("deleted", F.lit(False)).cast("long"))
        return (self.read().groupBy("id").agg(state.alias("s"), F.min("version").alias("oldest"))
                .select("id", F.shiftright("s", 1).alias("version"), (F.col("s") % 2 == 1).alias("deleted"), "oldest"))

    def versions(self) -> DataFrame:
        """``id`` and newest ``version`` of every document; nothing else is read."""
        return self._states().where("not deleted").select("id", "version")

    def rewritten(self) -> DataFrame | None:
        """``id`` and newest ``version`` (null if deleted) of documents that were written again or deleted.

        None if there has been only one write, so that nothing can have been replaced.
        """
        if [w["merged"] for w in self.writes().collect()] == [None]:
            return None
        return (self._states().where("deleted or oldest < version")
                .select("id", F.when(~F.col("deleted"), F.col("version")).alias("version")))

    # -- upkeep ---------------------------------------------------------------------------
    def compact(self) -> str | None:
        """Merge all visible writes into one with each document's newest version; returns its ``write_id``.

        Readers find the old writes until the new one is complete. Deletions stay on record until
        the next full rebuild, because a write that began before them may still be on its way. If
        there is nothing to merge, nothing is written.
        """
        write = self.begin(f"compaction {uuid.uuid4().hex}")
        merged = self.writes().collect()
        if not merged or len(merged) == 1 and merged[0]["merged"] is not None:
            return None
        # Evenly sized files, as few as adaptive execution finds right; shuffled documents are even already.
        newest, shuffled = self._newest_rows()
        write._save(newest if shuffled else newest.hint("rebalance"), {})
        return write.publish([w["write_id"] for w in merged])

    def replaced(self) -> DataFrame:
        """``write_id`` of completed writes that readers no longer need, whose folders can be removed."""
        return self._markers().select("write_id").join(self.writes(), "write_id", "left_anti")

    def remove_replaced(self) -> int:
        """Remove the folders of replaced writes that this object has stored; returns how many.

        Call it when no reader that began before the replacement is still at work. Folders of
        other runs are left to whoever keeps the storage; ``replaced`` lists them.
        """
        gone = [w["write_id"] for w in self.replaced().collect() if w["write_id"] in self._made]
        for write_id in gone:
            Folder(self.spark, self.path).remove(f"write_id={write_id}")
            self._made.discard(write_id)
        return len(gone)
