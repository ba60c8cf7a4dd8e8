"""Each stage of the corpus pipeline on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from marquee.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _found string, contaminated boolean"


def documents(spark, texts, langs=None):
    """Documents with two further columns whose names the stages also use inside."""
    return spark.createDataFrame([(i, t, langs[i] if langs else "en", "s", len(t or ""), "clash", None) for i, t in enumerate(texts)], SCHEMA)


def kept(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_languages_that_cannot_be_told_go(spark):
    english, german = "the house and the garden of the old man number ", "das haus und der garten von dem alten mann nummer "
    texts = [(german if i % 2 else english) * 2 + chr(97 + i % 26) for i in range(60)] + [None, "", "123 456 !"]
    docs = documents(spark, texts, ["de" if i % 2 else "en" for i in range(60)] + [None] * 3)
    left = P.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns and set(kept(left)) == set(range(60))


def test_repeated_passages_go(spark):
    passage = "a passage of many words " * 8
    docs = documents(spark, [passage, f"own\n{passage}", passage, None, ""])
    left = P.drop_repeated_lines(spark, docs, "")
    assert left.columns == docs.columns and kept(left) == {0: passage, 1: "own", 3: None, 4: ""}


@pytest.mark.parametrize("items", [["the"], ["the", "of the house", None, ""]])
def test_short_benchmark_items_delete_nothing(spark, items):
    leak = "these nine words are the question of the benchmark"
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(list(enumerate([*items, leak])), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = documents(spark, ["the house", "of the house and the garden", None, "", f"before, {leak.upper()}! after", "the"])
    left = P.drop_benchmark_passages(spark, docs, folder)
    assert left.columns == docs.columns and set(kept(left)) == {0, 1, 2, 3, 5}


def test_every_text_is_encoded(spark):
    rows = P.encode(spark, documents(spark, ["some text", None, "", "é" * 50]), "")
    assert {r["doc_id"] for r in rows.collect()} == {0, 1, 2, 3}


def test_no_documents(spark):
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    documents(spark, ["x"]).where(F.lit(False)).write.parquet(f"{folder}/documents.parquet")
    assert P.run(spark, folder).count() == 0
