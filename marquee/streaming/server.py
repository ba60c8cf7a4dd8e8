"""Bulk files sent to a search server as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.json import KEEP_NULLS, index_action
from marquee.operators import validation as V
from marquee.schema import DOCUMENT_FIELDS
from marquee.streaming.validate import BULK_LINE_SCHEMA


def versioned_actions(documents: DataFrame, index: str = "movies") -> DataFrame:
    """``action`` and ``source`` of numbered bulk documents.

    Each document also names the file and line that it came from, for which a strict index needs
    the fields ``source_file`` and ``line_no``.
    """
    return documents.select(index_action(index, F.col("id"), F.col("version")).alias("action"),
                            F.to_json(F.struct(*DOCUMENT_FIELDS, "source_file", "line_no"), KEEP_NULLS).alias("source"))


def stream_bulk_to_server(spark: SparkSession, lines_path: str, server: str, quarantine_path: str, checkpoint: str,
                          index: str = "movies", available_now: bool = True, processing_time: str = "3 seconds",
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start two streams: valid documents to the write format ``server``, rejected lines to a quarantine.

    The state of the first stream is the current document of each id and how many lines the id
    has had. That count is the document's version, so files may arrive in any order, and requests
    may be repeated or overtake each other: the server ends with the last line of each id. A batch
    is done when the server has accepted all of it; after a stop it is sent again.
    """
    reader = spark.readStream.schema(BULK_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    classified = V.classify_bulk_lines(reader.parquet(lines_path))

    def send(batch: DataFrame, _: int) -> None:
        batch.write.format(server).mode("append").save()

    actions = versioned_actions(V.numbered_bulk_documents(V.valid_documents(classified)), index)
    writers = [
        actions.writeStream.outputMode("update").foreachBatch(send).option("checkpointLocation", f"{checkpoint}/documents"),
        V.rejected_lines(classified).writeStream.format("parquet").option("path", quarantine_path)
         .option("checkpointLocation", f"{checkpoint}/quarantine")]
    when = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return [writer.trigger(**when).start() for writer in writers]
