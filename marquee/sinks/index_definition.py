"""The definition of the search index, as a search server takes it before a load."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import DOCUMENT_FIELDS, NESTED_FIELDS, PERSON_FIELDS, TEXT_FIELDS

ANALYZER = "ru_en"
REFRESH_INTERVAL = "1s"
# The analyzer's filters in the order in which they run, as in marquee.operators.analysis.
FILTERS = {
    "lowercase": None,
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}


def _mapping(field: str) -> dict:
    if field in NESTED_FIELDS:
        return {"type": "nested", "dynamic": "strict",
                "properties": {f: _text() if f == "name" else {"type": "keyword"} for f in PERSON_FIELDS}}
    if field == "title":
        return {**_text(), "fields": {"raw": {"type": "keyword"}}}
    if field in TEXT_FIELDS:
        return _text()
    return {"type": "float" if field == "imdb_rating" else "keyword"}


def _text() -> dict:
    return {"type": "text", "analyzer": ANALYZER}


def index_definition() -> str:
    """One JSON object: settings with the analyzer, and the strict mapping of the document's fields."""
    return json.dumps({
        "settings": {
            "refresh_interval": REFRESH_INTERVAL,
            "analysis": {
                "filter": {name: options for name, options in FILTERS.items() if options},
                "analyzer": {ANALYZER: {"type": "custom", "tokenizer": "standard", "filter": list(FILTERS)}},
            },
        },
        "mappings": {"dynamic": "strict", "properties": {f: _mapping(f) for f in DOCUMENT_FIELDS}},
    })


def indexed_fields(definition: str) -> list[tuple[str, str, str | None]]:
    """Name, type and analyzer of every field of a definition; parts of a field follow it."""
    found = []

    def visit(properties: dict, above: str) -> None:
        for name, options in properties.items():
            found.append((above + name, options["type"], options.get("analyzer")))
            visit({**options.get("fields", {}), **options.get("properties", {})}, f"{above}{name}.")

    visit(json.loads(definition)["mappings"]["properties"], "")
    return found


def _filled(docs: DataFrame, field: str) -> Column:
    """Whether a document has a value in ``field``; an array needs an element that isn't null."""
    name, _, part = field.partition(".")
    if name in NESTED_FIELDS:
        return F.exists(name, lambda p: (p[part] if part else p).isNotNull())
    if docs.schema[name].dataType.typeName() == "array":
        return F.exists(name, lambda x: x.isNotNull())
    return F.col(name).isNotNull()


def field_coverage(docs: DataFrame, definition: str) -> DataFrame:
    """``field, type, analyzer, documents``: how many of ``docs`` fill each field of ``definition``."""
    fields = indexed_fields(definition)
    counts = docs.agg(*[F.count_if(_filled(docs, name)).alias(str(i)) for i, (name, _, _) in enumerate(fields)])
    rows = [F.struct(F.lit(name).alias("field"), F.lit(kind).alias("type"), F.lit(analyzer).cast("string").alias("analyzer"),
                     F.col(str(i)).alias("documents")) for i, (name, kind, analyzer) in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))
