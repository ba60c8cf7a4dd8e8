"""The index analyzer as DataFrame steps over a token table ``(id, field, pos, token)``.

Steps, in the index's order: tokenize, lowercase, English stop words, Porter stemming,
possessive removal, Russian stop words, Russian stemming. Stop words are removed as rows,
so positions keep their gaps and repeated words stay separate occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    analyze_tail_udf,
    is_english_stop,
    is_russian_stop,
    porter_udf,
    russian_stem_udf,
    strip_possessive as strip_possessive_expr,
    tokens,
)

FILM_TEXT_FIELDS = ("title", "description")


def film_text_values(film_work: DataFrame) -> DataFrame:
    """``(id, field, value)`` for every non-null title and description."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FILM_TEXT_FIELDS])
    return (film_work.select("id", F.explode(pairs).alias("v"))
            .select("id", "v.field", "v.value")
            .where(F.col("value").isNotNull()))


def tokenize(values: DataFrame, keys: tuple[str, ...] = ("id", "field")) -> DataFrame:
    """One row per token: ``keys``, ``pos`` (0-based) and ``token`` (case kept)."""
    return values.select(*keys, F.posexplode(tokens(F.col("value"))).alias("pos", "token"))


def lowercase(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("token", F.lower("token"))


def stop_english(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.where(~is_english_stop(F.col("token")))


def stem_english(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("token", porter_udf("token"))


def strip_possessive(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("token", strip_possessive_expr(F.col("token")))


def stop_russian(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.where(~is_russian_stop(F.col("token")))


def stem_russian(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("token", russian_stem_udf("token"))


def analyze(tokens_df: DataFrame) -> DataFrame:
    """The full chain over raw tokens; the result has ``term`` in place of ``token``.

    Lower-casing and the English stop test stay JVM-side; the remaining steps run in one
    vectorised Python call per Arrow batch, so each token crosses into Python once.
    """
    kept = stop_english(lowercase(tokens_df))
    return (kept.withColumn("term", analyze_tail_udf("token"))
            .where(F.col("term").isNotNull())
            .drop("token"))


def analyze_ru_en(film_work: DataFrame) -> DataFrame:
    """Analysed terms of every film title and description: ``id, field, pos, term``."""
    return analyze(tokenize(film_text_values(film_work))).select("id", "field", "pos", "term")
