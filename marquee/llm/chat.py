"""Dialogues as training texts, once from the place of every participant.

For each speaker of a conversation the dialogue is rendered with that speaker's turns as the
assistant's and everybody else as a named user. A mask marks what the model is to learn: the
assistant's words and the marker that ends them. System turns belong to nobody and are never
learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, NOBODY = "system", "unknown"
ASSISTANT, USER = "assistant", "user name="


def _plain(text: Column) -> Column:
    """Text that cannot open or close a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<\\|"))


def rotate_perspectives(turns: DataFrame, *, key: str = "conv_id", order: str = "turn", speaker: str = "role",
                        text: str = "text", turns_per_part: int | None = None) -> DataFrame:
    """One row per conversation and participant: ``key``, ``part``, ``perspective``, ``speaker``,
    ``text``, ``mask`` and ``n_turns``.

    ``mask`` holds the learnt stretches of ``text`` as structs of ``start`` and ``stop``
    (characters). Each text is the whole dialogue, and ``part`` is 0. With ``turns_per_part``, turn
    numbers cut a dialogue into parts of so many numbers, each a text for those who speak in it.

    Speakers are told apart by their stored value, ``speaker``. ``perspective`` is the name that
    the text shows: white space and signs become ``_``, a null speaker is ``unknown``, and speakers
    of a conversation who would get the same name are numbered, as in ``ann_lee`` and ``ann_lee#2``.

    Repeated rows count once. Turns with equal numbers stand in the order of speaker and text. A
    turn without a number has no place in the dialogue: it is a text of its own, with ``part``
    null. A null text is empty. Rows without a conversation are left out. A conversation of system
    turns only has no participants and no rows.
    """
    system = F.coalesce(F.trim(F.col(speaker)) == SYSTEM, F.lit(False))
    said = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), F.col(order).alias("turn"), F.col(speaker).alias("speaker"), system.alias("system"),
        F.coalesce(F.regexp_replace(F.trim(F.col(speaker)), r"[\s<|>#]+", "_"), F.lit(NOBODY)).alias("name"),
        F.coalesce(F.col(text), F.lit("")).alias("said")).distinct().repartition("conv")
    same_name = F.dense_rank().over(Window.partitionBy("conv", "system", "name").orderBy(F.col("speaker").asc_nulls_last()))
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.when(F.col("turn").isNotNull(), F.lit(0).cast("long"))
    body = F.concat(_plain(F.col("said")), F.lit(CLOSE))
    named = (said.withColumn("name", F.when(same_name > 1, F.concat("name", F.lit("#"), same_name)).otherwise(F.col("name")))
             .withColumns({"part": part, "body": body, "single": F.when(F.col("turn").isNull(), F.xxhash64("speaker", "said"))}))
    dialogues = named.groupBy("conv", "part", "single").agg(F.array_sort(F.collect_list(
        F.struct("turn", "name", "body", "system", "speaker"))).alias("turns"))
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: ~t["system"]), lambda t: F.struct(t["name"], t["speaker"])))
    rotated = dialogues.select("conv", "part", "turns", F.explode(speakers).alias("me"))

    def mine(t: Column) -> Column:
        return ~t["system"] & (t["name"] == F.col("me.name"))

    def piece(t: Column) -> Column:
        role = F.when(t["system"], SYSTEM).when(mine(t), ASSISTANT).otherwise(F.concat(F.lit(USER), t["name"]))
        return F.concat(F.lit(OPEN), role, F.lit("\n"), t["body"], F.lit("\n"))

    # Where each piece ends; a learnt stretch is the body, before the line break that closes the piece.
    rendered = rotated.withColumn("pieces", F.transform("turns", piece)).withColumn("ends", _running_total(F.transform("pieces", F.char_length)))
    spans = F.zip_with("turns", "ends", lambda t, end: F.when(
        mine(t), F.struct((end - 1 - F.char_length(t["body"])).alias("start"), (end - 1).alias("stop"))))
    return rendered.select(
        F.col("conv").alias(key), "part", F.col("me.name").alias("perspective"), F.col("me.speaker").alias("speaker"),
        F.array_join("pieces", "").alias("text"), F.array_compact(spans).alias("mask"), F.size("turns").alias("n_turns"))


def _running_total(sizes: Column) -> Column:
    """Sums of the first 1, 2, ... elements."""
    start = F.array().cast("array<int>")
    return F.aggregate(sizes, start, lambda sums, n: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + n))
