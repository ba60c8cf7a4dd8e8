"""A search server as a Spark data source, for batch and stream writes alike.

``register_server`` gives a session a format of that name. Rows with the columns ``action`` and
``source`` (two lines of a bulk request) are then written with ``df.write.format(name)`` or
``df.writeStream.format(name)``. A task ends when the server has settled all its requests, and
fails when one document is refused for good, so Spark counts no write and no stream batch as done
before the server has everything. Actions with a version can be sent again at any time: a
server that holds a newer document answers with a conflict, which is as good as an acceptance.
"""

from __future__ import annotations

import hashlib
import json
import sys
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

from marquee.sinks.bulk import Sender, deliver

CONFLICT = 409      # HTTP status of an action whose document the server has in a newer version


class RefusedDocuments(Exception):
    """The server has turned documents down for good."""


class _Requests:
    """Bulk requests of one task."""

    def __init__(self, send: Sender, max_actions: int, backoff: float):
        self.send, self.max_actions, self.backoff = send, max_actions, backoff

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        pending: list[str] = []
        for row in iterator:
            pending.append(f"{row['action']}\n{row['source']}\n")
            if len(pending) >= self.max_actions:
                self._settle(pending)
                pending = []
        self._settle(pending)
        return WriterCommitMessage()

    def _settle(self, pending: list[str]) -> None:
        refused = [x for x in deliver(pending, self.send, self.backoff)[0] if x[1] != CONFLICT]
        if refused:
            action, status = refused[0]
            raise RefusedDocuments(f"{len(refused)} documents refused, the first with status {status}: {action[:500]}")


class _BatchWriter(_Requests, DataSourceWriter):
    pass


class _StreamWriter(_Requests, DataSourceStreamWriter):
    pass


def register_server(spark: SparkSession, name: str, send: Sender, max_actions: int = 500, backoff: float = 0.2) -> None:
    """Offer the server behind ``send`` to the session as the write format ``name``."""
    class Server(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
            return _BatchWriter(send, max_actions, backoff)

        def streamWriter(self, schema: T.StructType, overwrite: bool) -> DataSourceStreamWriter:
            return _StreamWriter(send, max_actions, backoff)

    spark.dataSource.register(Server)


class RehearsalServer:
    """Stands in for a search server, to try a load out: keeps accepted documents in a shared folder.

    It is a send function for versioned actions. With ``unreliable`` it keeps only half of each
    request when it first comes, and answers that the request failed.
    """

    def __init__(self, path: str, unreliable: bool = False):
        self.path, self.unreliable = path, unreliable
        for folder in ("documents", "seen"):
            self._open(folder)[0].create_dir(self._open(folder)[1])

    def _open(self, name: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.path}/{name}")

    def _store(self, name: str, lines: list[str]) -> None:
        files, path = self._open(name)
        with files.open_output_stream(path) as out:
            out.write("".join(f"{x}\n" for x in lines).encode("utf-8"))

    def __call__(self, body: str) -> bool | list[int]:
        lines = body.split("\n")
        documents = []
        for action, source in zip(lines[:-1:2], lines[1::2]):
            meta = json.loads(action)["index"]
            documents.append(f'{{"id": {json.dumps(meta["_id"])}, "version": {meta["version"]}, "document": {source}}}')
        seen = f"seen/{hashlib.sha256(body.encode('utf-8')).hexdigest()}"
        files, path = self._open(seen)
        fails = self.unreliable and files.get_file_info(path).type == fs.FileType.NotFound
        self._store(f"documents/{uuid.uuid4().hex}.json", documents[:len(documents) // 2] if fails else documents)
        self._store(seen, [])
        return False if fails else [200] * len(documents)

    def documents(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """What the server holds: of each id, the document with the highest version."""
        stored = T.StructType([T.StructField("id", T.StringType()), T.StructField("version", T.LongType()), T.StructField("document", schema)])
        return (spark.read.schema(stored).json(f"{self.path}/documents").groupBy("id")
                .agg(F.max_by("document", "version").alias("document")).select("document.*"))


# Requests are made on executors; ship the code with the task instead of requiring an install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
