"""Structured Streaming sync: keep the document target (and its index) current as changes arrive.

The change feed is a stream of Parquet files ``(lsn, entity, id, updated_at, received_at)``.
Each micro-batch is handled in ``foreachBatch``:

1. its changes are reduced to distinct ``(entity, id)`` pairs;
2. the affected films are found by semi-joins against the current catalogue (a film change
   names its film, a genre or person change reaches every film linked to it);
3. those films' documents are rebuilt from *all* their links and written as batch
   ``epoch + 1`` of the target; a replayed epoch's write supersedes the earlier one.

The stream checkpoint records which files each epoch consumed, and a replayed epoch rewrites
the same batch number, so a restart neither loses nor repeats a change. The cursor is a
source offset, not event time, so no watermark or state store is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.documents import film_documents
from marquee.operators.joins import semi_join
from marquee.operators.postings import search_index, text_postings
from marquee.plans.rebuild import store_with_index
from marquee.sinks.documents import DocumentTarget
from marquee.sinks.index import IndexStore
from marquee.sources.catalog import Catalog

CHANGE_SCHEMA = T.StructType([
    T.StructField("lsn", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a file stream with its declared schema (``path``: folder or glob)."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def affected_films(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Ids of existing films reached by at least one change row."""
    refs = changes.select("entity", F.col("id").alias("_ref")).distinct()

    def of(entity: str) -> DataFrame:
        return refs.where(F.col("entity") == F.lit(entity)).select("_ref")

    films = of("film_work")
    genres = of("genre").join(catalog.genre.select(F.col("id").alias("_g")), F.col("_ref") == F.col("_g"), "left_semi")
    people = of("person").join(catalog.person.select(F.col("id").alias("_p")), F.col("_ref") == F.col("_p"), "left_semi")
    via_genre = semi_join(catalog.genre_film_work, "genre_id", genres, "_ref").select(
        F.col("film_work_id").alias("_ref"))
    via_person = semi_join(catalog.person_film_work, "person_id", people, "_ref").select(
        F.col("film_work_id").alias("_ref"))
    touched = films.unionByName(via_genre).unionByName(via_person)
    return catalog.film_work.select("id").join(touched, F.col("id") == F.col("_ref"), "left_semi")


def rebuild_batch(changes: DataFrame, catalog: Catalog | Callable[[], Catalog], target: DocumentTarget, batch_id: int,
                  index: IndexStore | None = None, index_kind: str = "text", writer: str = "stream") -> None:
    """Rebuild and store every film the changes affect, with its postings when ``index`` is given.

    ``catalog`` may be a function that reads the tables as they stand. The postings are stored
    first, so that readers never see a document without them.
    """
    write = target.begin(writer, batch_id)
    source = write.reading(catalog) if callable(catalog) else catalog
    docs = film_documents(source.restricted_to(affected_films(changes, source)))
    if index is None:
        write.store(docs)
    else:
        store_with_index(write, docs, index, postings=search_index if index_kind != "text" else
                         lambda stored, unique: text_postings(stored, unique).withColumn("kind", F.lit("text")))
    write.publish()


def sync_stream(spark: SparkSession, changes_path: str, load_catalog: Callable[[], Catalog],
                target: DocumentTarget, checkpoint: str, index: IndexStore | None = None,
                available_now: bool = True, processing_time: str = "3 seconds",
                max_files_per_trigger: int | None = None, writer: str | None = None):
    """Start the streaming sync; returns the ``StreamingQuery``.

    Epochs count from 0 for each ``checkpoint``, so the stream's batches carry its name
    (``writer``, by default from the checkpoint's path) and never replace those of others.

    ``load_catalog`` is called in every micro-batch so each rebuild sees the tables as they
    stand. With ``available_now`` the query stops once caught up; otherwise it polls on the
    ``processing_time`` trigger (3 seconds by default, the pause between polling rounds).
    """
    name = writer or f"stream {checkpoint}"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rebuild_batch(batch, load_catalog, target, epoch_id + 1, index, writer=name)

    query = (read_change_stream(spark, changes_path, max_files_per_trigger).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=processing_time)
    return query.start()
