"""Entry points of the corpus operators: each takes a Spark session and a folder of tables.

The folder holds ``documents.parquet``, ``benchmark.parquet`` and ``conversations.parquet``.
Vocabulary files are read from the folder that the environment variable ``TOKENIZER_DIR`` names,
on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.chat import rotate_perspectives
from marquee.llm.decontamination import contamination
from marquee.llm.filter_audit import audit_filters, mark_later_copies
from marquee.llm.language_id import identify_languages, train
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.ngram_join import ngram_groups
from marquee.llm.subword_sampling import sample_segmentations
from marquee.llm.syncmers import compare_with_edits
from marquee.llm.token_counts import count_tokens
from marquee.llm.token_files import crc32_of_ids, read_token_files, write_token_files
from marquee.session import new_run_dir

BYTE_BPE, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2          # id that ends each document in the token files
CONTEXT_LIMIT = 512


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over the context limit."""
    return count_tokens(_documents(spark, folder), tokenizer_file(BYTE_BPE), CONTEXT_LIMIT)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed ids, read them back, and give place and checksum of each."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_documents(spark, folder), path, tokenizer_file(BYTE_BPE), END_ID)
    return (read_token_files(spark, path, crc32_of_ids, "ids_crc32")
            .withColumnRenamed("key", "doc_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items."""
    return contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the place of each participant, with training masks."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeated_lines(_documents(spark, folder)).select("doc_id", "text", "n_removed")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents, by checksum of the id, is held out."""
    docs = _documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    return identify_languages(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def syncmer_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next document."""
    return compare_with_edits(_documents(spark, folder))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, and the one document that stays of each."""
    return near_duplicates(_documents(spark, folder))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sampled subword segmentations of every document, and whether each decodes to its text."""
    return _documents(spark, folder).select(
        "doc_id", F.explode(sample_segmentations(F.col("text"), F.col("doc_id"), tokenizer_file(PIECE_MODEL))).alias("sample")
    ).select("doc_id", "sample.*")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they could run.

    A: under 200 words. B: less than half of the words are distinct. C: over 2 percent capital
    letters. D: holds one of the signs # $ % & * |. E: an earlier document has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    labels = (spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    docs = mark_later_copies(_documents(spark, folder)).withColumn("words", F.array_remove(F.split(text, r"[ \t-\r]+"), ""))
    n_words, n_chars = F.size("words"), F.length(text)
    measured = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), (n_words < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("B"),
        (100 * (n_chars - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 2 * n_chars).alias("C"),
        text.rlike("[#$%&*|]").alias("D"), F.col("later_copy").alias("E"))
    return audit_filters(measured.join(labels, "doc_id", "left"), {name: F.col(name) for name in "ABCDE"}, F.col("source"),
                         {"good_lost": F.col("good") == 1, "toxic_lost": F.col("toxic") == 1})


def ngram_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word n-grams."""
    return ngram_groups(_documents(spark, folder))
