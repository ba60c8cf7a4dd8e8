"""A corpus made ready for training, in stages that each work on what the one before kept.

``run`` applies all stages to the ``documents`` table of a folder. A scheduler can instead run
``STAGES`` one by one, write each result as Parquet and hand it to the next stage.

All stages but the last return the columns of their input, whatever their names, and treat rows
with the same text alike unless they say otherwise. ``doc_id`` must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import contamination, words
from marquee.llm.jobs import PIECE_MODEL, tokenizer_file
from marquee.llm.language_id import UNKNOWN, identify, train
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.subword_sampling import sample_segmentations
from marquee.session import new_run_dir

LEAST_ITEM_WORDS = 8    # benchmark items with fewer words delete nothing


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: null, no letters, or two languages fit alike."""
    found = docs.withColumn("_found", identify(F.col("text"), train(docs)))
    return found.where((F.col("_found.lang_pred") != UNKNOWN) & ~F.col("_found.ambiguous")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    left = remove_repeated_lines(docs)
    return (left.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 percent of their shingles or more."""
    copies = near_duplicates(docs, threshold=80).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Items of fewer than ``LEAST_ITEM_WORDS`` words are left out: ordinary documents hold a word or
    a phrase like theirs by chance.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination(docs, benchmark.where(F.size(words(F.col("text"))) >= LEAST_ITEM_WORDS))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Distinct sampled segmentations of each document, as vocabulary ids."""
    samples = sample_segmentations(F.col("text"), F.col("doc_id"), tokenizer_file(PIECE_MODEL))
    return docs.select("doc_id", F.explode(samples).alias("sample")).select("doc_id", "sample.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("subword_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
