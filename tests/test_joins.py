import random

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.joins import fits_broadcast, hot_keys, lookup_join
from marquee.operators.changes import change_times
from marquee.operators.documents import film_documents
from marquee.operators.quality import approx_change_fanout, change_fanout, late_changes
from marquee.operators.ranking import global_rank
from marquee.plans.sync import page_groups
from marquee.sources import catalog as catalogs
from marquee.sources.commits import instant

from tests.compare import assert_same, spark_rows


def test_salted_lookup_equals_plain_join(spark, sf01):
    cat = jobs._catalog(spark, sf01)
    people = cat.person.select(F.col("id").alias("p_id"), "full_name")
    salted = lookup_join(cat.person_film_work, people, "person_id", "p_id",
                         max_broadcast_rows=0, hot_rows=1, salt_buckets=8)
    plain = cat.person_film_work.join(people, F.col("person_id") == F.col("p_id"), "left")
    assert_same(spark_rows(salted), spark_rows(plain.select(*salted.columns)))
    assert hot_keys(cat.person_film_work, "person_id", hot_rows=1).count() > 0


def test_skewed_key_is_spread(spark):
    # Made-up links: one key holds most rows.
    links = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("row"))
    dim = spark.createDataFrame([("hot", "H"), ("1", "one")], "key string, label string")
    joined = lookup_join(links, dim, "k", "key", max_broadcast_rows=0, hot_rows=1000, salt_buckets=16)
    counts = joined.groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in counts}["H"] == 16000
    assert joined.count() == 20000


def test_fits_broadcast_bound(spark):
    df = spark.range(10)
    assert fits_broadcast(df, 10) and not fits_broadcast(df, 9)


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_rank(df, [F.col("v").asc()]).collect()
    assert sorted((r["v"], r["rank"]) for r in ranked) == [(i, i + 1) for i in range(5000)]


@pytest.mark.parametrize("size", [4, 300])
def test_late_changes_with_commit_times_out_of_order(spark, size):
    # Made-up minutes: (batch, cursor, committed); batch 2 was committed after batch 3.
    log = [(1, 10, 20), (2, 30, 60), (3, 40, 45), (1, 10, 70)]
    feed = [(5, 15), (5, 25), (25, 50), (25, 65), (41, 99), (10, 20), (10, 21)]
    if size > len(log):
        rng = random.Random(size)
        log = [(rng.randrange(size), rng.randrange(900), rng.randrange(900)) for _ in range(size)]
        feed = [(rng.randrange(900), rng.randrange(900)) for _ in range(size)]
    commits = spark.createDataFrame([("movies", b, instant(c * 60_000_000), "f", instant(m * 60_000_000)) for b, c, m in log],
                                    "pipeline string, batch_id long, cursor_ts timestamp, cursor_id string, committed_at timestamp")
    changes = spark.createDataFrame([(n, "film_work", "f", instant(u * 60_000_000), instant(r * 60_000_000))
                                     for n, (u, r) in enumerate(feed)],
                                    "lsn long, entity string, id string, updated_at timestamp, received_at timestamp")
    passed = {n: [b for b, c, m in log if m < r and c >= u] for n, (u, r) in enumerate(feed)}
    wanted = {n: min(batches) for n, batches in passed.items() if batches}
    assert {r["lsn"]: r["passed_by"] for r in late_changes(changes, commits).collect()} == wanted
    assert size > 4 or wanted == {1: 1, 2: 3, 3: 2, 6: 1}


def test_change_times_read_each_table_once(spark, sf001):
    plan = change_times(jobs._catalog(spark, sf001), instant(0))._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and plan.count("FileScan") == 5


def test_links_stay_when_most_films_are_rebuilt(spark, sf001, monkeypatch):
    monkeypatch.setattr(catalogs, "DEFAULT_BROADCAST_ROWS", 0)
    whole = jobs._catalog(spark, sf001)
    films = whole.film_work.where("id > '2'").select("id")
    some = whole.restricted_to(films)
    assert some.person_film_work is whole.person_film_work
    assert whole.restricted_to(films.limit(5)).person_film_work is not whole.person_film_work
    assert_same(spark_rows(film_documents(some)), spark_rows(film_documents(whole).where("id > '2'")))


def test_small_rebuilds_keep_only_the_people_they_name(spark, sf001, monkeypatch):
    whole = jobs._catalog(spark, sf001)
    films = whole.film_work.orderBy("id").limit(5).select("id")
    named = whole.person_film_work.join(films, F.col("film_work_id") == F.col("id")).select("person_id").distinct().count()
    monkeypatch.setattr(catalogs, "DEFAULT_BROADCAST_ROWS", whole.person.count() - 1)
    some = whole.restricted_to(films)
    assert 0 < some.person.count() <= named
    assert_same(spark_rows(film_documents(some)), spark_rows(film_documents(whole).join(films, "id", "left_semi")))


def test_large_loads_have_few_groups_of_pages():
    def groups(pages: int) -> int:
        sizes, done, n = page_groups(pages), 0, 0
        while done < pages:
            done, n = done + next(sizes), n + 1
        return n

    assert groups(100) == 4 and groups(10_000_000) <= 12


def test_small_fanouts_are_estimated_exactly(spark, sf01):
    feed, catalog = jobs._changes(spark, sf01), jobs._catalog(spark, sf01)
    both = change_fanout(feed, catalog).join(approx_change_fanout(feed, catalog), ["entity", "id"])
    assert both.where("films between 20 and 100").count() > 0
    assert both.where("films <= 100 and films <> approx_films").count() == 0
