"""Index tables built from film documents: analysed text postings, keyword and nested postings.

Postings are grouped by ``(field, id, element, term)``. Those of one value are made within its row.
Only documents that share an id have to meet, and they do so as whole rows: when the documents
arrive partitioned and sorted by ``id`` (as the document build leaves them), nothing is shuffled
or sorted. Where ids are known to be unique, documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import analyze_tail_udf, is_english_stop, postings_udf, tokens
from marquee.operators.analysis import lowercase, stop_english, tokenize
from marquee.schema import NESTED_FIELDS

ARRAY_TEXT = ("director", "actors_names", "writers_names")
POSTING_COLUMNS = ("field", "id", "element", "term", "freq", "positions")

_VALUE = "struct<field:string,element:int,value:string>"


def _single(field: str) -> Column:
    return F.array(F.struct(F.lit(field).alias("field"), F.lit(0).alias("element"), F.col(field).alias("value")))


def _elements(field: str, source: Column | None = None) -> Column:
    arr = source if source is not None else F.col(field)
    name = F.lit(field)
    return F.coalesce(
        F.transform(arr, lambda x, i: F.struct(name.alias("field"), i.alias("element"), x.alias("value"))),
        F.array().cast(f"array<{_VALUE}>"))


def _text_values() -> Column:
    return F.flatten(F.array(_single("title"), _single("description"), *[_elements(f) for f in ARRAY_TEXT]))


def document_text_values(docs: DataFrame) -> DataFrame:
    """``(id, field, element, value)`` of every non-null text value."""
    return (docs.select("id", F.explode(_text_values()).alias("v"))
            .select("id", "v.field", "v.element", "v.value")
            .where(F.col("value").isNotNull()))


def _values_by_place(docs: DataFrame, values: Column, unique_ids: bool, unique_places: bool) -> DataFrame:
    """``(id, field, element, _values)``: the non-null values at each place of the documents with one id.

    ``unique_places`` says that no document has two values with the same field and element.
    """
    own = F.filter(values, lambda v: v["value"].isNotNull())
    alone = lambda found: F.transform(found, lambda v: F.struct(v["field"], v["element"], F.array(v["value"]).alias("_values")))
    if unique_ids and unique_places:
        return docs.select("id", F.explode(alone(own)).alias("v")).select("id", "v.*")
    same = Window.partitionBy("id")
    met = (docs.select("id", own.alias("_own"), F.monotonically_increasing_id().alias("_row"))
           .select("id", "_row", F.min("_row").over(same).alias("_first"), F.collect_list("_own").over(same).alias("_all"))
           .where("_row = _first"))
    every = F.flatten("_all")
    places = F.array_distinct(F.transform(every, lambda v: F.struct(v["field"], v["element"])))
    shared = F.transform(places, lambda p: F.struct(p["field"], p["element"], F.transform(
        F.filter(every, lambda v: (v["field"] == p["field"]) & (v["element"] == p["element"])), lambda v: v["value"]).alias("_values")))
    found = F.when(F.size("_all") == 1, alone(F.col("_all")[0])).otherwise(shared) if unique_places else shared
    return met.select("id", F.explode(found).alias("v")).select("id", "v.*")


def _postings(docs: DataFrame, values: Column, unique_ids: bool, unique_places: bool = True) -> DataFrame:
    """Posting rows of ``values``, an array of ``(field, element, value)`` in each document."""
    keys = ("field", "id", "element")
    found = F.flatten(F.transform("_values", lambda value: F.transform(
        tokens(value), lambda token, pos: F.struct(F.lower(token).alias("token"), pos.alias("pos")))))
    # Exploded, the tokens are found once, not once for each column that is taken from them.
    kept = _values_by_place(docs, values, unique_ids, unique_places).select(*keys, F.explode(F.array(found)).alias("_found")).select(
        *keys, F.filter("_found", lambda x: ~is_english_stop(x["token"])).alias("_found"))
    return (kept.select(*keys, F.explode(postings_udf(F.col("_found.token"), F.col("_found.pos"))).alias("p"))
            .select("field", "id", "element", "p.term", F.size("p.positions").cast("long").alias("freq"), "p.positions"))


def text_postings(docs: DataFrame, unique_ids: bool = False, by_element: bool = True) -> DataFrame:
    """Term frequency and sorted positions per (field, film, array element, term).

    Without ``by_element`` each film has one row per field and term, ``(field, id, term, freq)``.
    """
    if by_element:
        return _postings(docs, _text_values(), unique_ids)
    whole = F.transform(_text_values(), lambda v: F.struct(v["field"], F.lit(0).alias("element"), v["value"]))
    return _postings(docs, whole, unique_ids, unique_places=False).select("field", "id", "term", "freq")


def keyword_postings(docs: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Exact terms of ``id``, each ``genre`` element and ``title.raw``; nulls skipped, repeats once."""
    arr = F.flatten(F.array(
        F.array(F.struct(F.lit("id").alias("field"), F.col("id").alias("term"))),
        F.coalesce(F.transform("genre", lambda g: F.struct(F.lit("genre").alias("field"), g.alias("term"))),
                   F.array().cast("array<struct<field:string,term:string>>")),
        F.array(F.struct(F.lit("title.raw").alias("field"), F.col("title").alias("term"))),
    ))
    found = (docs.select("id", F.explode(F.array_distinct(arr)).alias("k"))
             .select("k.field", "id", "k.term")
             .where(F.col("term").isNotNull()))
    return found if unique_ids else found.distinct()


def _people(part: str) -> Column:
    """``part`` (``id`` or ``name``) of each actor / writer object, as values of fields like ``actors.id``."""
    def of(field: str) -> Column:
        name = F.lit(f"{field}.{part}")
        values = F.transform(field, lambda p, i: F.struct(name.alias("field"), i.alias("element"), p[part].alias("value")))
        return F.coalesce(values, F.array().cast(f"array<{_VALUE}>"))

    return F.flatten(F.array(*[of(field) for field in NESTED_FIELDS]))


def _person_ids(docs: DataFrame, unique_ids: bool) -> DataFrame:
    ids = (docs.select("id", F.explode(_people("id")).alias("p")).where("p.value is not null")
           .select("p.field", "id", "p.element", F.col("p.value").alias("term"), F.lit(1).cast("long").alias("freq"),
                   F.lit(None).cast("array<int>").alias("positions")))
    return ids if unique_ids else ids.distinct()


def nested_postings(docs: DataFrame) -> DataFrame:
    """Postings of each actor / writer object, keyed by its element so id and name stay paired."""
    return _person_ids(docs, unique_ids=False).unionByName(_postings(docs, _people("name"), unique_ids=False))


def search_index(docs: DataFrame, unique_ids: bool = False) -> DataFrame:
    """All index tables in one: ``kind`` text / keyword / nested. Texts and people's names are analysed together."""
    names = [f"{field}.name" for field in NESTED_FIELDS]
    analysed = _postings(docs, F.concat(_text_values(), _people("name")), unique_ids).select(
        F.when(F.col("field").isin(names), F.lit("nested")).otherwise(F.lit("text")).alias("kind"), "*")
    keyword = keyword_postings(docs, unique_ids).select(
        F.lit("keyword").alias("kind"), "field", "id", F.lit(None).cast("int").alias("element"), "term",
        F.lit(None).cast("long").alias("freq"), F.lit(None).cast("array<int>").alias("positions"))
    people = _person_ids(docs, unique_ids).select(F.lit("nested").alias("kind"), "*")
    return analysed.unionByName(keyword).unionByName(people)


def term_document_frequency(postings: DataFrame) -> DataFrame:
    """Per (field, term): distinct films containing it and total occurrences.

    Postings that were not made ``by_element`` name each film once, so films are counted before
    anything is shuffled.
    """
    films = F.countDistinct("id") if "element" in postings.columns else F.count("id")
    return postings.groupBy("field", "term").agg(films.alias("docs"), F.sum("freq").cast("long").alias("occurrences"))


def approx_distinct_terms(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per field: HyperLogLog++ estimate of its vocabulary size.

    No postings are built: each field's distinct tokens are stemmed once and go straight into
    the estimate.
    """
    words = stop_english(lowercase(tokenize(document_text_values(docs), keys=("id", "field", "element"))))
    terms = words.select("field", "token").distinct().withColumn("term", analyze_tail_udf("token"))
    return (terms.where(F.col("term").isNotNull()).groupBy("field")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms")))
