from marquee import jobs
from marquee.operators import postings as P
from marquee.operators.documents import film_documents
from marquee.streaming.sync import affected_films

from tests.compare import assert_same, spark_rows


def test_sync_stream_rebuilds_reached_films(spark, sf001):
    cat = jobs._catalog(spark, sf001)
    changes = jobs._changes(spark, sf001)
    expected_ids = affected_films(changes, cat)
    expected = spark_rows(film_documents(cat.restricted_to(expected_ids)))
    assert_same(spark_rows(jobs.sync_stream(spark, sf001)), expected)


def test_stream_postings_cover_reached_films(spark, sf001):
    cat = jobs._catalog(spark, sf001)
    docs = film_documents(cat.restricted_to(affected_films(jobs._changes(spark, sf001), cat)))
    assert_same(spark_rows(jobs.stream_postings_update(spark, sf001)), spark_rows(P.text_postings(docs)))


def test_stream_validation_equals_batch(spark, sf001):
    assert_same(spark_rows(jobs.stream_validate_bulk(spark, sf001)), spark_rows(jobs.validate_bulk_file(spark, sf001)))


def test_build_search_index_is_union(spark, sf001):
    docs = jobs.film_documents(spark, sf001)
    assert_same(spark_rows(jobs.build_search_index(spark, sf001)), spark_rows(P.search_index(docs)))


def test_prune_replaced_postings_uses_current_versions(spark, sf01):
    from marquee.operators import validation as V
    latest = V.latest_bulk_documents(V.validate_bulk_file(jobs._lines(spark, sf01)))
    assert_same(spark_rows(jobs.prune_replaced_postings(spark, sf01)), spark_rows(P.text_postings(latest)))
