"""Bulk-load output: NDJSON action/source pairs and request batches for a search server."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import document_json, index_action

REQUEST_DDL = "partition int, request_no long, actions long, bytes long, attempts int, status string, refused array<string>"
MAX_DELAY = 10.0  # seconds between two attempts

Sender = Callable[[str], "bool | list[int]"]


def bulk_actions(docs: DataFrame, index: str = "movies", with_id: bool = True) -> DataFrame:
    """``id, action, source``: an index action (carrying ``_id``) and the document JSON per film."""
    return docs.select("id", index_action(index, F.col("id") if with_id else None).alias("action"),
                       document_json().alias("source"))


def write_ndjson(actions: DataFrame, path: str) -> None:
    """Write NDJSON text files where each action line is directly followed by its source line.

    Both lines travel in one row, so no file split can separate them.
    """
    actions.select(F.concat_ws("\n", "action", "source").alias("value")).write.mode("errorifexists").text(path)


def deliver(pending: list[str], send: Sender, backoff: float) -> tuple[list[tuple[str, int]], int]:
    """Send actions until the server has settled each; returns those refused for good, with their status, and the attempts."""
    left, refused, attempt, delay = pending, [], 0, backoff
    while left:
        if attempt:
            time.sleep(delay)
            delay = min(delay * 2, MAX_DELAY)
        attempt += 1
        answer = send("".join(left))
        if isinstance(answer, bool):
            left = [] if answer else left
            continue
        refused += [(x, status) for x, status in zip(left, answer, strict=True) if status >= 400 and not temporary(status)]
        left = [x for x, status in zip(left, answer, strict=True) if temporary(status)]
    return refused, attempt


def _requests(batches: Iterator[pd.DataFrame], max_actions: int, send: Sender, backoff: float,
              accepted: str) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext
    part = TaskContext.get().partitionId() if TaskContext.get() else 0
    request_no, pending = 0, []

    def flush() -> pd.DataFrame:
        nonlocal request_no, pending
        refusals, attempts = deliver(pending, send, backoff)
        refused = [x for x, _ in refusals]
        size = sum(len(x.encode("utf-8")) for x in pending)
        report = (part, request_no, len(pending), size, attempts, "refused in part" if refused else accepted, refused)
        request_no, pending = request_no + 1, []
        return pd.DataFrame([report], columns=["partition", "request_no", "actions", "bytes", "attempts", "status", "refused"])

    for pdf in batches:
        for action, source in zip(pdf["action"], pdf["source"]):
            pending.append(f"{action}\n{source}\n")
            if len(pending) >= max_actions:
                yield flush()
    if pending:
        yield flush()


def temporary(status: int) -> bool:
    """Whether a server that answers with this HTTP status may accept the same thing later."""
    return status in (408, 429) or status >= 500


def send_bulk(actions: DataFrame, send: Sender, max_actions: int = 500, backoff: float = 0.2) -> DataFrame:
    """Send action/source pairs from the executors in bulk requests of at most ``max_actions``.

    ``send(body)`` posts one NDJSON body. It returns the HTTP status of each action, or True when
    all were accepted and False when the request as a whole has to be sent again. What the server
    can't take now is sent again until it does, with doubling delays (capped at 10 s). Documents
    that it refuses for good, such as those that break the schema, don't hold up the others: they
    are listed in ``refused``. Actions carry ``_id``, so a request repeated after a task retry
    replaces documents instead of duplicating them. Returns one report row per request when the
    result is computed.
    """
    accepted = "dry_run" if send is dry_run_sender else "accepted"

    def run(batches):
        return _requests(batches, max_actions, send, backoff, accepted)

    return actions.select("action", "source").mapInPandas(run, REQUEST_DDL)


def item_statuses(answer: dict) -> list[int]:
    """HTTP status of each action in a server's answer to a bulk request."""
    return [result["status"] for item in answer["items"] for result in item.values()]


def http_sender(url: str, timeout: float = 30.0) -> Sender:
    """A sender posting to a search server's ``_bulk`` endpoint.

    A server that is away or busy is asked again. One that turns the request itself down (wrong
    address, no access) fails the job.
    """
    def send(body: str) -> bool | list[int]:
        import json
        import urllib.error
        import urllib.request
        req = urllib.request.Request(url.rstrip("/") + "/_bulk", data=body.encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"}, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return item_statuses(json.loads(resp.read()))
        except urllib.error.HTTPError as answer:
            if temporary(answer.code):
                return False
            raise
        except OSError:
            return False
    return send


def dry_run_sender(body: str) -> bool:
    """Accepts every request without sending it anywhere (for runs without a server)."""
    return bool(body)


# The request loop runs on executors; ship it with the task instead of requiring an install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
