from marquee.operators import documents as D
from marquee.sources.catalog import read_catalog
from marquee.sqlfiles import load_sql

from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck
from tests.fixtures import day, edge_catalog


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def people(*pairs):
    return [{"id": i, "name": n} for i, n in pairs]


def test_edge_documents(spark):
    docs = by_id(D.film_documents(edge_catalog(spark)))
    f1, f2, f3, f4, f5 = (docs[k] for k in ("f1", "f2", "f3", "f4", "f5"))
    assert f1["genre"] == ["Action", "Drama"]
    assert f1["director"] == ["Bo Kim"] and f1["writers_names"] == ["Bo Kim"]
    assert f1["actors_names"] == ["Ann Lee"]
    assert [p.asDict() for p in f1["actors"]] == people(("p1", "Ann Lee"), ("p2", "Ann Lee"))
    assert [p.asDict() for p in f1["writers"]] == people(("p3", "Bo Kim"))
    assert f1["last_update_at"] == day(5).replace(tzinfo=None)
    assert f2["genre"] == [None]
    assert all(f2[c] is None for c in ("director", "actors_names", "writers_names", "actors", "writers"))
    assert f3["genre"] == ["Drama"] and f3["actors_names"] == ["Bo Kim"] and f3["director"] is None
    assert f4["genre"] == ["Drama", None]
    assert f4["actors_names"] == [None]
    assert [p.asDict() for p in f4["actors"]] == people((None, None))
    assert f4["director"] is None and f4["last_update_at"] == day(6).replace(tzinfo=None)
    assert f5["genre"] == [None] and f5["last_update_at"] is None
    assert f1["imdb_rating"] == 8.6 and f2["imdb_rating"] is None


def test_edge_branches(spark):
    cat = edge_catalog(spark)
    roles = by_id(D.filter_role(cat.film_work, cat.person_film_work, "actor"))
    assert roles["f1"]["person_ids"] == ["p1", "p2"] and roles["f2"]["person_ids"] is None
    assert roles["f4"]["person_ids"] == ["p9"]
    grouped = by_id(D.group_by_root(cat))
    assert grouped["f4"]["genre_ids"] == ["g1", "g9"] and grouped["f2"]["genre_ids"] is None
    assert grouped["f4"]["person_ids"] == ["p4", "p9"]
    times = by_id(D.agg_last_update(cat))
    assert times["f4"]["person_updated_at"] == day(6).replace(tzinfo=None)
    assert times["f4"]["genre_updated_at"] == day(1).replace(tzinfo=None)
    assert times["f2"]["genre_updated_at"] is None
    flat = D.join_genres(cat).collect()
    assert sum(1 for r in flat if r["id"] == "f1") == 3
    assert [r["name"] for r in flat if r["id"] == "f4" and r["genre_id"] == "g9"] == [None]
    assert [r["genre_id"] for r in flat if r["id"] == "f2"] == [None]
    credits = D.join_people(cat).collect()
    assert [(r["role"], r["full_name"]) for r in credits if r["id"] == "f4" and r["person_id"] == "p9"] == [("actor", None)]


def test_greatest_update_equals_document_time(spark, sf001):
    cat = read_catalog(spark, sf001)
    a = D.greatest_update(cat)
    b = D.film_documents(cat).select("id", "last_update_at")
    assert_same(spark_rows(a), spark_rows(b))


def test_declared_columns_are_enforced(spark):
    import pytest

    from marquee.sources.catalog import FILM_WORK, SchemaMismatch, check_columns

    wrong_type = spark.createDataFrame([("f", "t", "d", "8.5", None)],
                                       "id string, title string, description string, rating string, updated_at timestamp")
    with pytest.raises(SchemaMismatch, match="rating"):
        check_columns(wrong_type, FILM_WORK, "film_work")
    missing = spark.createDataFrame([("f", "t")], "id string, title string")
    with pytest.raises(SchemaMismatch, match="description is missing"):
        check_columns(missing, FILM_WORK, "film_work")
    extra = spark.createDataFrame([("f", "t", "d", 1.0, None, "movie")],
                                  "id string, title string, description string, rating double, "
                                  "updated_at timestamp, type string")
    assert check_columns(extra, FILM_WORK, "film_work").columns == [f.name for f in FILM_WORK.fields]
