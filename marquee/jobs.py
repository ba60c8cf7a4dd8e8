"""Entry points: one function per job, each taking a Spark session and a table folder.

The folder holds one Parquet table per name (``film_work.parquet``, ``change_feed.parquet``
...). Jobs that write (targets, commit logs, stream checkpoints) write below a fresh folder
inside the session's shared work folder (``spark.checkpoint.dir``), so a job can be rerun
without seeing an earlier run's output. Parameters take their documented defaults; the
underlying operators accept others.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.json import document_json as document_json_expr
from marquee.operators import analysis as A
from marquee.operators import changes as C
from marquee.operators import documents as D
from marquee.operators import people as PE
from marquee.operators import postings as P
from marquee.operators import quality as Q
from marquee.operators import validation as V
from marquee.operators.events import DELETION_SCHEMA, LINK_EVENT_SCHEMA
from marquee.plans import all_changes as AC
from marquee.plans import bulk_load as BL
from marquee.plans import sync as S
from marquee.plans.rebuild import rebuild_target
from marquee.schema import DOCUMENT_FIELDS
from marquee.session import apply_job_conf, new_run_dir
from marquee.sinks import bulk as B
from marquee.sinks.documents import DocumentTarget
from marquee.sinks.index import IndexStore
from marquee.sinks.index_definition import field_coverage
from marquee.sinks.index_definition import index_definition as search_index_definition
from marquee.sinks.server import RehearsalServer, register_server
from marquee.sinks.typed import TypedDocuments
from marquee.sources.catalog import FILM_WORK, PERSON, PERSON_FILM_WORK, read_catalog, read_declared, table_path
from marquee.sources.catalog import scan_tables as scan
from marquee.sources.catalog import source_not_empty as not_empty
from marquee.sources.commits import COMMIT_SCHEMA, CommitLog, cursor_for
from marquee.sources.commits import resume_cursor as resume
from marquee.sources.snapshot import parquet_reader, snapshot_tables
from marquee.streaming import all_changes as SA
from marquee.streaming import server as SB
from marquee.streaming import sync as SS
from marquee.streaming import validate as SV
from marquee.streaming.sync import CHANGE_SCHEMA
from marquee.streaming.validate import BULK_LINE_SCHEMA

FILM_TYPE = T.StructType([T.StructField("id", T.StringType()), T.StructField("type", T.StringType())])


# -- inputs --------------------------------------------------------------------------------

def _catalog(spark: SparkSession, source_dir: str):
    apply_job_conf(spark)
    return read_catalog(spark, source_dir)


def _table(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    apply_job_conf(spark)
    return read_declared(spark, table_path(source_dir, name), schema, name)


def _changes(spark, source_dir):
    return _table(spark, source_dir, "change_feed", CHANGE_SCHEMA)


def _lines(spark, source_dir):
    return _table(spark, source_dir, "bulk_lines", BULK_LINE_SCHEMA)


def _commits(spark, source_dir):
    return _table(spark, source_dir, "sync_commits", COMMIT_SCHEMA)


def _stream_path(source_dir: str, name: str) -> str:
    """A file-stream path for one table: a glob, so a single-file table streams as well as a folder."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def _link_events(spark, source_dir):
    return _table(spark, source_dir, "link_feed", LINK_EVENT_SCHEMA)


def _deletions(spark, source_dir):
    return _table(spark, source_dir, "deletion_feed", DELETION_SCHEMA)


def _sync_state(spark: SparkSession, source_dir: str, label: str):
    run = new_run_dir(spark, label)
    log = CommitLog(spark, f"{run}/commits", history=_commits(spark, source_dir))
    target = DocumentTarget(spark, f"{run}/documents")
    return run, log, target


# -- documents -----------------------------------------------------------------------------

def film_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild: one nested search document per film with its sync time.

    The documents replace the whole content of a document target; the result is read back
    from what was stored.
    """
    target = DocumentTarget(spark, f"{new_run_dir(spark, 'rebuild')}/documents")
    write_id = target.replace_all(D.film_documents(_catalog(spark, source_dir)))
    return target.batch(write_id).select(*D.DOCUMENT_COLUMNS)


def scan_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each catalogue table, read with its declared columns and types."""
    return scan(_catalog(spark, source_dir))


def source_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the root table holds at least one film."""
    return not_empty(_table(spark, source_dir, "film_work", FILM_WORK))


def project_root(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film attributes of the document, ``rating`` renamed ``imdb_rating``."""
    return D.project_root(_table(spark, source_dir, "film_work", FILM_WORK))


def filter_role(spark: SparkSession, source_dir: str, role: str = "director") -> DataFrame:
    """Per film, the distinct people credited in one exact role."""
    return D.filter_role(_table(spark, source_dir, "film_work", FILM_WORK),
                         _table(spark, source_dir, "person_film_work", PERSON_FILM_WORK), role)


def join_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat film-link-genre rows, keeping films without genres."""
    return D.join_genres(_catalog(spark, source_dir))


def join_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat film-credit-person rows with roles, keeping films without credits."""
    return D.join_people(_catalog(spark, source_dir))


def group_by_root(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film, its distinct genre ids and person ids."""
    return D.group_by_root(_catalog(spark, source_dir))


def agg_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.agg_genres(_catalog(spark, source_dir))


def agg_role_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.agg_role_names(_catalog(spark, source_dir))


def agg_role_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.agg_role_objects(_catalog(spark, source_dir))


def agg_last_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.agg_last_update(_catalog(spark, source_dir))


def greatest_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.greatest_update(_catalog(spark, source_dir))


def person_object(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.person_object(_table(spark, source_dir, "person", PERSON))


def document_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each film document rendered as one JSON object text, null fields kept."""
    return D.film_documents(_catalog(spark, source_dir)).select("id", document_json_expr().alias("document"))


# -- changes and paging --------------------------------------------------------------------

def changed_since(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.changed_since(_catalog(spark, source_dir))


def affected_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.affected_roots(_catalog(spark, source_dir), C.DEFAULT_CURSOR_TS)


def order_by_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.order_by_update(_catalog(spark, source_dir))


def keyset_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.keyset_page(_catalog(spark, source_dir))


def batch_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.batch_payload(_catalog(spark, source_dir))


def batch_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.batch_high_water(_catalog(spark, source_dir))


def tie_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.tie_groups(_catalog(spark, source_dir))


def cursor_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cursor_lag(_catalog(spark, source_dir), resume(_commits(spark, source_dir)))


def resume_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    return resume(_commits(spark, source_dir))


# -- writes and sync -----------------------------------------------------------------------

def bulk_write(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    """Write all documents as one batch of a fresh target; returns what the batch holds."""
    target = DocumentTarget(spark, f"{new_run_dir(spark, 'bulk-write')}/documents")
    write_id = target.write_batch(D.film_documents(_catalog(spark, source_dir)), batch_id)
    return target.batch(write_id).select(*S.SYNC_COLUMNS)


def sync_once(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    _, log, target = _sync_state(spark, source_dir, "sync")
    return S.sync_once(_catalog(spark, source_dir), log, target, pipeline)


def replay_batch(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    _, log, target = _sync_state(spark, source_dir, "replay")
    return S.replay_after_stop(_catalog(spark, source_dir), log, target, pipeline)


def paged_sync(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    _, log, target = _sync_state(spark, source_dir, "paged")
    return S.paged_sync(_catalog(spark, source_dir), log, target, pipeline)


def export_changes_ndjson(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    run, log, _ = _sync_state(spark, source_dir, "export")
    return S.export_changes_ndjson(_catalog(spark, source_dir), log, f"{run}/ndjson", pipeline)


def export_bulk_actions(spark: SparkSession, source_dir: str, index: str = "movies") -> DataFrame:
    """All documents as bulk NDJSON files; returns the action and source of each film."""
    # Checkpointed once, so the files and the returned rows come from one document build.
    actions = B.bulk_actions(_docs(spark, source_dir), index).checkpoint(eager=True)
    path = f"{new_run_dir(spark, 'bulk-actions')}/ndjson"
    B.write_ndjson(actions, path)
    return actions


def load_search_server(spark: SparkSession, source_dir: str, pipeline: str = "movies",
                       index: str = "movies", sender=None) -> DataFrame:
    """Send the pending documents of ``pipeline`` in bulk requests from the executors.

    Without a ``sender`` the requests are built and checked but not sent anywhere.
    """
    catalog = _catalog(spark, source_dir)
    cursor_ts, cursor_id, _ = cursor_for(_commits(spark, source_dir), pipeline)
    docs = S.changed_documents(catalog, cursor_ts, cursor_id)
    return B.send_bulk(B.bulk_actions(docs, index), sender or B.dry_run_sender)


def snapshot_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the five catalogue tables into columnar snapshots; returns rows written per table."""
    apply_job_conf(spark)
    return snapshot_tables(spark, parquet_reader(spark, source_dir), f"{new_run_dir(spark, 'snapshot')}/catalog")


def sync_all_changes(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    """One incremental run that also follows link edits and deletions."""
    _, log, target = _sync_state(spark, source_dir, "sync-all")
    return AC.sync_all_changes(lambda: _catalog(spark, source_dir), _link_events(spark, source_dir), _deletions(spark, source_dir),
                               log, target, pipeline)


def repair_late_changes(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    """Rebuild or remove the films of events that arrived after the pipeline's cursor had passed them."""
    run, log, target = _sync_state(spark, source_dir, "repair")
    return AC.repair_late_changes(lambda: _catalog(spark, source_dir), _changes(spark, source_dir), _link_events(spark, source_dir),
                                  _deletions(spark, source_dir), log, target, AC.RepairLog(spark, f"{run}/repaired"), pipeline)


def resume_paged_sync(spark: SparkSession, source_dir: str, pipeline: str = "first load") -> DataFrame:
    """A paged first load that stops halfway, with a page stored but not committed, and is run again.

    Returns the films that the target then holds, their page, and which of the two runs committed it.
    """
    _, log, target = _sync_state(spark, source_dir, "resume")
    catalog = _catalog(spark, source_dir)
    half = 0

    def halfway(pages: int) -> list[int]:
        nonlocal half
        half = pages // 2
        return [half, 1] if half else [1]

    def stop(first_page: int) -> None:
        if first_page > half:
            raise S.InterruptedRun(f"stopped before page {first_page} was committed")

    with contextlib.suppress(S.InterruptedRun):
        S.paged_sync(catalog, log, target, pipeline, groups=halfway, before_commit=stop)
    S.paged_sync(catalog, log, target, pipeline)
    return target.latest().select("id", "last_update_at", "batch_id", F.when(F.col("batch_id") <= half, 1).otherwise(2).alias("run"))


def compact_document_target(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    """Merge what a rebuild, a bulk load and a sync have written into one stored row per film.

    Returns all rows that are stored afterwards, with the kind of job that wrote each.
    """
    _, log, target = _sync_state(spark, source_dir, "compact")
    target.replace_all(lambda: D.film_documents(_catalog(spark, source_dir)))
    BL.upsert_documents(target, V.latest_bulk_documents(V.validate_bulk_file(_lines(spark, source_dir))))
    S.sync_once(lambda: _catalog(spark, source_dir), log, target, pipeline)
    target.compact()
    target.remove_replaced()
    writer = F.when(F.col("writer") == pipeline, "sync").when(F.col("origin") == "bulk", "upsert").otherwise("rebuild")
    return target.stored().select(*DOCUMENT_FIELDS, writer.alias("last_writer"))


def film_documents_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild stored apart by film type; returns all types as read back."""
    store = TypedDocuments(spark, f"{new_run_dir(spark, 'by-type')}/documents")
    types = _table(spark, source_dir, "film_work", FILM_TYPE)
    store.replace_all(D.film_documents(_catalog(spark, source_dir)), types)
    return store.read()


# -- bulk files ----------------------------------------------------------------------------

def drop_action_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.drop_action_lines(_lines(spark, source_dir))


def validate_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.validate_strict(_lines(spark, source_dir))


def coerce_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.coerce_fields(_lines(spark, source_dir))


def validate_bulk_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid documents of the bulk files, written beside a quarantine of rejected lines."""
    run = new_run_dir(spark, "bulk-load")
    valid, _ = BL.load_bulk_files(_lines(spark, source_dir), f"{run}/valid", f"{run}/quarantine")
    return valid


def latest_bulk_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.latest_bulk_documents(V.validate_bulk_file(_lines(spark, source_dir)))


def upsert_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    target = DocumentTarget(spark, f"{new_run_dir(spark, 'upsert')}/documents")
    updates = V.latest_bulk_documents(V.validate_bulk_file(_lines(spark, source_dir)))
    target.replace_all(D.film_documents(_catalog(spark, source_dir)))
    return BL.upsert_documents(target, updates)


def undo_bulk_file(spark: SparkSession, source_dir: str, source_file: str | None = None) -> DataFrame:
    """Take one bulk file (by default, the last) back from a target that holds the catalogue and all bulk files."""
    catalog, lines = _catalog(spark, source_dir), _lines(spark, source_dir)
    valid = V.validate_bulk_file(lines).checkpoint()
    target = DocumentTarget(spark, f"{new_run_dir(spark, 'undo')}/documents")
    target.replace_all(D.film_documents(catalog))
    BL.upsert_documents(target, V.latest_bulk_documents(valid))
    source_file = source_file or lines.agg(F.max("source_file")).first()[0]
    return BL.undo_bulk_file(target, valid, source_file, catalog)


def reconcile_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = _catalog(spark, source_dir)
    loaded = V.latest_bulk_documents(V.validate_bulk_file(_lines(spark, source_dir)))
    return BL.reconcile_documents(loaded, D.film_documents(catalog), catalog.film_work.select("id"))


def prune_replaced_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = V.validate_bulk_file(_lines(spark, source_dir))
    latest = V.latest_bulk_documents(valid)
    return BL.current_bulk_postings(valid, latest)


# -- quality and planning ------------------------------------------------------------------

def dangling_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dangling_links(_catalog(spark, source_dir))


def duplicate_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_links(_catalog(spark, source_dir))


def films_without_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.films_without_links(_catalog(spark, source_dir))


def genre_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres whose names differ only by case or surrounding white space."""
    return Q.genre_name_variants(_catalog(spark, source_dir))


def namesake_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.namesake_people(_table(spark, source_dir, "person", PERSON))


def role_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.role_values(_table(spark, source_dir, "person_film_work", PERSON_FILM_WORK))


def dedupe_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dedupe_change_feed(_changes(spark, source_dir))


def late_changes(spark: SparkSession, source_dir: str, pipeline: str = "movies") -> DataFrame:
    return Q.late_changes(_changes(spark, source_dir), _commits(spark, source_dir), pipeline)


def change_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.change_fanout(_changes(spark, source_dir), _catalog(spark, source_dir))


def approx_change_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.approx_change_fanout(_changes(spark, source_dir), _catalog(spark, source_dir))


# -- text analysis -------------------------------------------------------------------------

def _film_tokens(spark, source_dir):
    return A.tokenize(A.film_text_values(_table(spark, source_dir, "film_work", FILM_WORK)))


def tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    return _film_tokens(spark, source_dir)


def lowercase(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.lowercase(_film_tokens(spark, source_dir))


def stop_english(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stop_english(A.lowercase(_film_tokens(spark, source_dir)))


def stem_english(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stem_english(A.stop_english(A.lowercase(_film_tokens(spark, source_dir))))


def strip_possessive(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.strip_possessive(A.lowercase(_film_tokens(spark, source_dir)))


def stop_russian(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stop_russian(A.lowercase(_film_tokens(spark, source_dir)))


def stem_russian(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stem_russian(A.stop_russian(A.lowercase(_film_tokens(spark, source_dir))))


def analyze_ru_en(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.analyze_ru_en(_table(spark, source_dir, "film_work", FILM_WORK))


# -- index tables --------------------------------------------------------------------------

def _docs(spark, source_dir):
    """Documents built in memory for the index jobs (no target write)."""
    return D.film_documents(_catalog(spark, source_dir))


def text_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.text_postings(_docs(spark, source_dir))


def keyword_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.keyword_postings(_docs(spark, source_dir))


def nested_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.nested_postings(_docs(spark, source_dir))


def term_document_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.term_document_frequency(P.text_postings(_docs(spark, source_dir), by_element=False))


def approx_distinct_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.approx_distinct_terms(_docs(spark, source_dir))


def index_definition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the index definition for a search server, and count the documents that fill each field."""
    definition = search_index_definition()
    (spark.createDataFrame([(definition,)], "value string").coalesce(1)
     .write.text(f"{new_run_dir(spark, 'index-definition')}/movies"))
    return field_coverage(_docs(spark, source_dir), definition)


def person_filmographies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every person's films and roles as an index table; returns its rows."""
    path = f"{new_run_dir(spark, 'people')}/person_filmographies"
    PE.person_filmographies(_catalog(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def build_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write documents and all their index tables; returns the current index rows."""
    run = new_run_dir(spark, "index")
    target = DocumentTarget(spark, f"{run}/documents")
    index = IndexStore(spark, f"{run}/index")
    rebuild_target(lambda: _catalog(spark, source_dir), target, index)
    return index.current_of(target).drop("version")


# -- streaming -----------------------------------------------------------------------------

def sync_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the change feed into a fresh target until caught up; returns its latest view."""
    run = new_run_dir(spark, "stream-sync")
    target = DocumentTarget(spark, f"{run}/documents")
    query = SS.sync_stream(spark, _stream_path(source_dir, "change_feed"), lambda: _catalog(spark, source_dir),
                           target, f"{run}/checkpoint")
    query.awaitTermination()
    return target.latest().select(*S.SYNC_COLUMNS[:-1])


def stream_all_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream edits, link changes and deletions into a fresh target until caught up; returns every touched film."""
    run = new_run_dir(spark, "stream-all")
    target = DocumentTarget(spark, f"{run}/documents")
    feeds = [_stream_path(source_dir, name) for name in ("change_feed", "link_feed", "deletion_feed")]
    query = SA.stream_all_changes(spark, *feeds, lambda: _catalog(spark, source_dir), target, f"{run}/touches", f"{run}/checkpoint")
    query.awaitTermination()
    return SA.touched(target, f"{run}/touches")


def stream_postings_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream changes, rewriting affected documents and their postings; returns the current postings."""
    run = new_run_dir(spark, "stream-postings")
    target = DocumentTarget(spark, f"{run}/documents")
    index = IndexStore(spark, f"{run}/index")
    query = SS.sync_stream(spark, _stream_path(source_dir, "change_feed"), lambda: _catalog(spark, source_dir),
                           target, f"{run}/checkpoint", index=index)
    query.awaitTermination()
    return index.current_of(target).select(*P.POSTING_COLUMNS)


def stream_validate_bulk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the bulk files as a stream; returns the valid documents once all are consumed."""
    apply_job_conf(spark)
    run = new_run_dir(spark, "stream-bulk")
    query = SV.stream_validate_bulk(spark, _stream_path(source_dir, "bulk_lines"), f"{run}/valid",
                                    f"{run}/quarantine", f"{run}/checkpoint")
    query.awaitTermination()
    return SV.read_valid(spark, f"{run}/valid")


def stream_bulk_to_server(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rehearse sending the bulk files to a search server that fails every request once; returns what it then holds."""
    apply_job_conf(spark)
    run = new_run_dir(spark, "bulk-server")
    server = RehearsalServer(f"{run}/server", unreliable=True)
    register_server(spark, "rehearsal_server", server)
    for query in SB.stream_bulk_to_server(spark, _stream_path(source_dir, "bulk_lines"), "rehearsal_server",
                                          f"{run}/quarantine", f"{run}/checkpoint"):
        query.awaitTermination()
    return server.documents(spark, SV.VALID_SCHEMA).select(*DOCUMENT_FIELDS, "source_file", "line_no")
