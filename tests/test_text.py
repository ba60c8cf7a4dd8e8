import os

from pyspark.sql import functions as F
import pyarrow.parquet as pq

from marquee import jobs
from marquee.functions.porter import porter_stem
from marquee.functions.russian import russian_stem
from marquee.operators import analysis as A
from marquee.operators import postings as P
from marquee.operators.documents import film_documents

from tests import brute
from tests.compare import assert_same, spark_rows
from tests.fixtures import edge_catalog


def _values(spark, texts):
    return spark.createDataFrame([("d", "title", t) for t in texts], "id string, field string, value string")


def test_tokenizer_and_lowercase(spark):
    toks = A.lowercase(A.tokenize(_values(spark, ["The Director's cut: sci-fi 3.14 Звёздные ВОЙНЫ u.s.a C++"])))
    assert [r["token"] for r in toks.orderBy("pos").collect()] == [
        "the", "director's", "cut", "sci", "fi", "3.14", "звёздные", "войны", "u.s.a", "c"]


def test_long_tokens_are_cut(spark):
    rows = A.tokenize(_values(spark, ["x" * 600 + " end"])).orderBy("pos").collect()
    assert [len(r["token"]) for r in rows] == [255, 255, 90, 3]
    assert [r["pos"] for r in rows] == [0, 1, 2, 3]


def test_stop_words_leave_gaps(spark):
    rows = A.stop_english(A.lowercase(A.tokenize(_values(spark, ["the war of war"])))).orderBy("pos").collect()
    assert [(r["pos"], r["token"]) for r in rows] == [(1, "war"), (3, "war")]
    ru = A.stop_russian(A.lowercase(A.tokenize(_values(spark, ["война и мир"])))).orderBy("pos").collect()
    assert [(r["pos"], r["token"]) for r in ru] == [(0, "война"), (2, "мир")]


def test_stemmers():
    assert [porter_stem(w) for w in "caresses ponies cats motoring hopping happy director's".split()] == [
        "caress", "poni", "cat", "motor", "hop", "happi", "director'"]
    assert [russian_stem(w) for w in ("войны", "книгами", "фильмов")] == ["войн", "книг", "фильм"]
    assert russian_stem("3.14") == "3.14" and porter_stem("войны") == "войны"


def test_possessive_and_full_chain(spark):
    poss = A.strip_possessive(A.lowercase(A.tokenize(_values(spark, ["Director's O'Neill's director’s"]))))
    assert [r["token"] for r in poss.orderBy("pos").collect()] == ["director", "o'neill", "director"]
    chain = A.analyze(A.tokenize(_values(spark, ["The director's cuts"]))).orderBy("pos").collect()
    assert [(r["pos"], r["term"]) for r in chain] == [(1, "director'"), (2, "cut")]


def test_analyzer_matches_brute_force(spark, sf01):
    films = pq.read_table(os.path.join(sf01, "film_work.parquet"), columns=["id", "title", "description"]).to_pylist()
    expected = [(f["id"], field, pos, term) for f in films for field in ("title", "description")
                if f[field] is not None for pos, term in brute.analyze(f[field])]
    assert_same(spark_rows(jobs.analyze_ru_en(spark, sf01)), expected)


def test_postings_of_edge_documents(spark):
    docs = film_documents(edge_catalog(spark))
    text = {(r["field"], r["id"], r["element"], r["term"]): (r["freq"], list(r["positions"]))
            for r in P.text_postings(docs).collect()}
    assert text[("description", "f1", 0, "director'")] == (1, [1])
    assert text[("description", "f1", 0, "cut")] == (1, [2])
    assert ("actors_names", "f1", 0, "ann") in text
    kw = {(r["field"], r["id"], r["term"]) for r in P.keyword_postings(docs).collect()}
    assert ("genre", "f1", "Action") in kw and ("title.raw", "f3", "Гамма") in kw
    assert not any(t[0] == "genre" and t[1] == "f2" for t in kw)
    nested = {(r["field"], r["id"], r["element"], r["term"]) for r in P.nested_postings(docs).collect()}
    assert ("actors.id", "f1", 1, "p2") in nested and ("actors.name", "f1", 1, "ann") in nested
    assert not any(t[1] == "f4" for t in nested)


def test_postings_match_brute_force(spark, sf001):
    docs = jobs.film_documents(spark, sf001).collect()
    expected = {}
    for d in docs:
        values = [("title", 0, d["title"]), ("description", 0, d["description"])]
        for f in ("director", "actors_names", "writers_names"):
            values += [(f, i, v) for i, v in enumerate(d[f] or [])]
        for field, element, value in values:
            if value is None:
                continue
            for pos, term in brute.analyze(value):
                expected.setdefault((field, d["id"], element, term), []).append(pos)
    rows = [(k[0], k[1], k[2], k[3], len(v), tuple(sorted(v))) for k, v in expected.items()]
    assert_same(spark_rows(jobs.text_postings(spark, sf001)), rows)
    stats = {(r["field"], r["term"]): (r["docs"], r["occurrences"])
             for r in jobs.term_document_frequency(spark, sf001).collect()}
    some = next(iter(expected))
    films = {k[1] for k in expected if (k[0], k[3]) == (some[0], some[3])}
    assert stats[(some[0], some[3])][0] == len(films)


def test_approx_distinct_terms_within_bound(spark, sf001):
    exact = {}
    for r in jobs.text_postings(spark, sf001).select("field", "term").distinct().collect():
        exact[r["field"]] = exact.get(r["field"], 0) + 1
    for r in jobs.approx_distinct_terms(spark, sf001).collect():
        assert abs(r["approx_terms"] - exact[r["field"]]) <= 0.05 * exact[r["field"]]


def test_tokens_of_a_very_long_joined_word(spark):
    from marquee.functions.text import tokens

    df = spark.createDataFrame([(".".join("a" * 200_000),)], "value string")
    assert df.select(F.sum(F.aggregate(F.transform(tokens(F.col("value")), F.length), F.lit(0), lambda a, n: a + n))).first()[0] == 399_999


def test_signs_of_numbers_are_no_digits(spark):
    from marquee.functions.text import tokens
    df = spark.createDataFrame([("2½ x² Ⅷ ٣.٤",)], "value string")
    assert df.select(tokens(F.col("value"))).first()[0] == ["2", "x", "٣.٤"]


def test_postings_of_repeated_rows_without_another_shuffle(spark):
    # Made-up documents: one comes twice, with different texts.
    rows = [("a", "Cuts and cut", None), ("a", "the cut", "Dog"), ("b", "и", "")]
    docs = spark.createDataFrame(rows, "id string, title string, description string").selectExpr(
        "*", *[f"cast(null as array<string>) as {f}" for f in ("director", "actors_names", "writers_names")]).repartition("id")
    found = P.text_postings(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r["field"], r["id"], r["term"], r["freq"], r["positions"]) for r in found.collect()) == [
        ("description", "a", "dog", 1, [0]), ("title", "a", "cut", 3, [0, 1, 2])]


def test_films_of_a_term_are_counted_before_the_shuffle(spark):
    # Made-up documents: a name stands twice in one film.
    docs = spark.createDataFrame([("a", "Cut", ["Ann Cut", "Ann Lee"]), ("b", "cuts cut", ["Ann"])],
                                 "id string, title string, director array<string>").selectExpr(
        "*", "cast(null as string) as description", *[f"cast(null as array<string>) as {f}" for f in ("actors_names", "writers_names")])
    found = P.term_document_frequency(P.text_postings(docs, by_element=False))
    assert_same(spark_rows(found), spark_rows(P.term_document_frequency(P.text_postings(docs))))
    assert ("director", "ann", 2, 3) in [tuple(r) for r in found.collect()]
    assert "count(distinct" not in found._jdf.queryExecution().analyzed().toString()
