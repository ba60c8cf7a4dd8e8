"""Validating raw bulk NDJSON lines against the strict document mapping.

Each line is parsed once into a VARIANT map (``try_parse_json`` then ``try_variant_get`` as
``map<string,variant>``), so field types stay visible: the string ``"8.5"`` and the number
``8.5`` are told apart, which a typed ``from_json`` would hide. All checks are JVM-side
expressions evaluated in the scan's stage; no row leaves the JVM.

* ``validate_strict``: unknown fields, top-level or inside ``actors`` / ``writers``, reject;
  missing fields are allowed (the mapping is ``dynamic: strict``).
* ``coerce_fields``: values convert to their index types or fail their document.
* ``validate_bulk_file``: both, plus a non-null ``id``; every other line is quarantined with
  the first applicable reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import ARRAY_TEXT_FIELDS, DOCUMENT_FIELDS, NESTED_FIELDS, PERSON_FIELDS

# Bulk action headers are recognised by this exact text.
ACTION_MARK = '{"index"'
# A rating string must be a plain decimal number: optional sign, digits, optional fraction
# and exponent, optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
SCALAR_TEXT_FIELDS = ("id", "title", "description")

_DOC = "_doc"


def drop_action_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not bulk action headers (blank and malformed lines are kept)."""
    return lines.where(~F.col("value").contains(ACTION_MARK))


def document_lines(lines: DataFrame) -> DataFrame:
    """Lines that should hold a document: not a header, not empty or white space only."""
    return drop_action_lines(lines).where(~F.col("value").rlike(r"^\s*$"))


# A JSON number outside of strings, with all that stands before it since the last one. A number
# before a colon is no value.
NUMBER_VALUE = (r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)')


def _once(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with ``values`` as new columns, each computed once for a row.

    Filters and projections on a plain derived column repeat its whole expression for each
    mention, which would parse a line hundreds of times. They cannot reach into an exploded one.
    """
    exploded = F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))
    return rows.select("*", exploded)


def _parsed(lines: DataFrame) -> DataFrame:
    """Lines plus ``_doc``: the top-level object as ``map<string,variant>``, null if not one object.

    Numbers are read as strings, since a parsed number no longer tells ``1.50`` from ``1.5``. The
    line is parsed inside another object whose last field must still be found, because the parser
    ignores whatever follows a complete value. An object that repeats a key is none.

    Lines take far longer to parse than to read, and a file of a few MB holds thousands, so they are
    dealt out to all cores first, however few files or row groups they come from.
    """
    lines = lines.repartition("source_file", "line_no")
    exact = F.regexp_replace(F.col("value"), NUMBER_VALUE, '$1"$2"')
    outer = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"line":'), exact, F.lit(',"line_end":true}'))),
                              "$", "map<string,variant>")
    return (_once(lines, _outer=outer)
            .withColumn(_DOC, F.when(F.col("_outer")["line_end"].isNotNull() & F.col("value").rlike(r"^\s*\{"),
                                     F.try_variant_get(F.col("_outer")["line"], "$", "map<string,variant>")))
            .drop("_outer"))


def _field(name: str) -> Column:
    return F.col(_DOC)[name]


def _kind(x: Column) -> Column:
    """absent / null / object / array / string / boolean / number."""
    sch = F.schema_of_variant(x)
    return (F.when(x.isNull(), F.lit("absent"))
            .when(sch == "VOID", F.lit("null"))
            .when(sch.startswith("OBJECT"), F.lit("object"))
            .when(sch.startswith("ARRAY"), F.lit("array"))
            .when(sch == "STRING", F.lit("string"))
            .when(sch == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def _scalar_ok(x: Column) -> Column:
    return ~_kind(x).isin("object", "array")


def _text(x: Column) -> Column:
    """A scalar as text: strings as they are, numbers and booleans as their JSON text."""
    return F.try_variant_get(x, "$", "string")


def _objects(x: Column) -> Column:
    """The objects of an actors / writers value: array elements, or the single object."""
    arr = F.try_variant_get(x, "$", "array<variant>")
    single = F.try_variant_get(x, "$", "map<string,variant>")
    return F.coalesce(F.transform(arr, lambda e: F.try_variant_get(e, "$", "map<string,variant>")),
                      F.array(single))


def _unknown_keys() -> Column:
    top = F.array_except(F.map_keys(F.col(_DOC)), F.array(*[F.lit(f) for f in DOCUMENT_FIELDS]))
    nested = []
    for field in NESTED_FIELDS:
        keys = F.flatten(F.transform(_objects(_field(field)),
                                     lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>"))))
        extra = F.array_except(keys, F.array(*[F.lit(f) for f in PERSON_FIELDS]))
        prefix = F.lit(field + ".")
        nested.append(F.transform(extra, lambda k: F.concat(prefix, k)))
    return F.array_sort(F.array_distinct(F.concat(top, *nested)))


def with_strict_status(lines: DataFrame) -> DataFrame:
    """Adds ``status`` (malformed / unknown_field / valid) and ``unknown_fields``."""
    parsed = _parsed(lines).withColumn("_unknown", _unknown_keys())
    status = (F.when(F.col(_DOC).isNull(), F.lit("malformed"))
              .when(F.size("_unknown") > 0, F.lit("unknown_field"))
              .otherwise(F.lit("valid")))
    return (parsed.withColumn("status", status)
            .withColumn("unknown_fields", F.when(F.col("status") == "unknown_field", F.col("_unknown")))
            .drop("_unknown"))


def validate_strict(lines: DataFrame) -> DataFrame:
    """Per document line: ``status`` and the sorted offending keys (nested as ``actors.KEY``)."""
    return with_strict_status(document_lines(lines)).select("source_file", "line_no", "status", "unknown_fields")


# -- conversion -----------------------------------------------------------------------------

def _rating() -> tuple[Column, Column]:
    x = _field("imdb_rating")
    kind = _kind(x)
    text = _text(x)
    ok = kind.isin("absent", "null", "number") | ((kind == "string") & text.rlike(DECIMAL_TEXT))
    value = (F.when(kind == "number", F.try_variant_get(x, "$", "double"))
             .when(kind == "string", F.trim(text).try_cast("double")))
    return ok, value


def _text_array(name: str) -> tuple[Column, Column]:
    x = _field(name)
    kind = _kind(x)
    elems = F.try_variant_get(x, "$", "array<variant>")
    ok = (F.when(kind == "array", F.forall(elems, _scalar_ok))
          .otherwise(kind != "object"))
    value = (F.when(kind == "array", F.transform(elems, _text))
             .when(kind.isin("string", "number", "boolean"), F.array(_text(x))))
    return ok, value


def _people(name: str) -> tuple[Column, Column]:
    x = _field(name)
    kind = _kind(x)
    elems = F.try_variant_get(x, "$", "array<variant>")

    def element_ok(e: Column) -> Column:
        m = F.try_variant_get(e, "$", "map<string,variant>")
        return (_kind(e) == "null") | (m.isNotNull() & _scalar_ok(m["id"]) & _scalar_ok(m["name"]))

    def element_value(e: Column) -> Column:
        m = F.try_variant_get(e, "$", "map<string,variant>")
        return F.when(m.isNotNull(), F.struct(_text(m["id"]).alias("id"), _text(m["name"]).alias("name")))

    ok = (F.when(kind == "array", F.forall(elems, element_ok))
          .when(kind == "object", element_ok(x))
          .otherwise(kind.isin("absent", "null")))
    value = (F.when(kind == "array", F.transform(elems, element_value))
             .when(kind == "object", F.array(element_value(x))))
    return ok, value


def _conversions() -> dict[str, tuple[Column, Column]]:
    out: dict[str, tuple[Column, Column]] = {}
    for name in SCALAR_TEXT_FIELDS:
        x = _field(name)
        out[name] = (_scalar_ok(x), _text(x))
    out["imdb_rating"] = _rating()
    for name in ARRAY_TEXT_FIELDS:
        out[name] = _text_array(name)
    for name in NESTED_FIELDS:
        out[name] = _people(name)
    return out


def with_conversions(parsed: DataFrame) -> DataFrame:
    """Adds ``ok``, ``bad_fields`` and the ten converted fields (``c_<field>``) to parsed lines."""
    conv = _conversions()
    bad = F.array_sort(F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, (ok, _) in sorted(conv.items())]),
        lambda b: b.isNotNull()))
    out = parsed.withColumn("_bad", bad)
    for name in DOCUMENT_FIELDS:
        out = out.withColumn(f"c_{name}", conv[name][1])
    return (out.withColumn("ok", F.size("_bad") == 0)
            .withColumn("bad_fields", F.when(F.size("_bad") > 0, F.col("_bad")))
            .drop("_bad"))


def coerce_fields(lines: DataFrame) -> DataFrame:
    """Per strictly valid line: whether its values convert, which fields fail, and two converted values."""
    checked = with_strict_status(document_lines(lines)).where(F.col("status") == "valid")
    conv = with_conversions(checked)
    return conv.select(
        "source_file", "line_no", "ok", "bad_fields",
        F.when(F.col("ok"), F.col("c_imdb_rating")).alias("imdb_rating"),
        F.when(F.col("ok"), F.col("c_genre")).alias("genre"),
    )


def classify_bulk_lines(lines: DataFrame) -> DataFrame:
    """Every document line with ``reason`` (null when valid) and its converted fields."""
    conv = with_conversions(with_strict_status(document_lines(lines)))
    reason = (F.when(F.col("status") == "malformed", F.lit("malformed"))
              .when(F.col("status") == "unknown_field", F.lit("unknown_field"))
              .when(~F.col("ok"), F.lit("type"))
              .when(F.col("c_id").isNull(), F.lit("missing_id")))
    return _once(conv, reason=reason)


def output_columns(classified: DataFrame) -> DataFrame:
    """Classified lines without what no output needs: the raw value stays on rejected lines only."""
    return classified.select("source_file", "line_no", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                             *[F.when(F.col("reason").isNull(), F.col(f"c_{f}")).alias(f"c_{f}") for f in DOCUMENT_FIELDS])


def valid_documents(classified: DataFrame) -> DataFrame:
    """Valid lines with the ten converted document fields."""
    return classified.where(F.col("reason").isNull()).select(
        "source_file", "line_no", *[F.col(f"c_{f}").alias(f) for f in DOCUMENT_FIELDS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines with their raw value and one reason."""
    return classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "value", "reason")


def validate_bulk_file(lines: DataFrame) -> DataFrame:
    """The valid documents of raw bulk lines, converted to their index types."""
    return valid_documents(classify_bulk_lines(lines))


def numbered_bulk_documents(valid: DataFrame) -> DataFrame:
    """The current version of each id: the valid line last in (source_file, line_no) order.

    ``version`` counts the id's lines so far. In a stream it grows with every newer document of an
    id, in whatever order the files arrive. ``max_by`` aggregates map-side, so a frequently
    repeated id never gathers all of its versions in one task.
    """
    payload = [f for f in DOCUMENT_FIELDS if f != "id"]
    best = valid.groupBy("id").agg(
        F.max_by(F.struct(*payload, "source_file", "line_no"), F.struct("source_file", "line_no")).alias("v"),
        F.count(F.lit(1)).alias("version"))
    return best.select("id", *[F.col(f"v.{c}").alias(c) for c in payload], "v.source_file", "v.line_no", "version")


def latest_bulk_documents(valid: DataFrame) -> DataFrame:
    """The current version of each id, without its number."""
    return numbered_bulk_documents(valid).drop("version")
