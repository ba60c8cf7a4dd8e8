"""Full rebuilds of a search target that other jobs keep writing to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.documents import film_documents
from marquee.operators.postings import search_index
from marquee.sinks.documents import DocumentTarget, DocumentWrite
from marquee.sinks.index import IndexStore
from marquee.sources.catalog import Catalog


def store_with_index(write: DocumentWrite, docs: DataFrame, index: IndexStore, origin: str | None = "catalogue",
                     postings: Callable[[DataFrame, bool], DataFrame] = search_index) -> DataFrame:
    """Store the documents of a write and their postings, all unseen until it is published.

    The stored documents are read back for the index, so they are built only once. ``postings`` gets
    them and whether their ids are unique; then no document needs to be moved.
    """
    stored = write.store(docs, origin)
    kept = stored.where(~F.coalesce("deleted", F.lit(False)))
    unique = kept.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
    index.write(postings(kept if unique else kept.repartition("id"), unique), write.version)
    return stored


def rebuild_target(load_catalog: Callable[[], Catalog], target: DocumentTarget, index: IndexStore,
                   before_switch: Callable[[], None] | None = None) -> str:
    """Build all documents and their index anew, then let readers switch over at once.

    Readers find the old documents and postings until the rebuild is published, and the new ones
    from then on. Batches that other jobs began after this rebuild stay on top of it, whichever
    ends first. A rebuild that stops on its way changes nothing. ``before_switch`` is called when
    all is stored, just before the switch. Returns the ``write_id``.
    """
    write = target.begin("rebuild", rebuild=True)
    store_with_index(write, film_documents(write.reading(load_catalog)), index)
    if before_switch is not None:
        before_switch()
    return write.publish()
