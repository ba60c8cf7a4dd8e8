"""Document fingerprints from closed syncmers.

A text is a row of words. Of all k-word grams, those count whose smallest inner s-word gram (by
hash) stands at the first or the last place. Whether a gram is chosen depends on its own words
alone, so an edit elsewhere never moves the anchors of an untouched passage. Anchors carry their
positions, for matching texts place by place; their smallest hashes make a fingerprint of fixed
size, from which the likeness of two texts is estimated.

Everything here is a built-in expression; no document leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.expressions import let, neighbours, upto
from marquee.operators.ranking import global_rank

GRAM = 5      # words of an anchor
INNER = 2     # words of the inner grams
SKETCH = 128  # hashes in a fingerprint; likeness is estimated to about 0.04


def anchors(text: Column, gram: int = GRAM, inner: int = INNER) -> Column:
    """Closed syncmers of a whole text: an array of structs of hash ``h`` and word position ``pos``.

    A text of which no gram is chosen, as of one with fewer words than ``gram``, is one anchor; a
    null or blank text has none.
    """
    places = gram - inner + 1
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+"), "")

    def choose(words: Column, hashes: Column) -> Column:
        def edge(i: Column) -> Column:
            around = neighbours(hashes, i, places)
            return F.least(around[0], around[-1]) <= F.least(*around)

        chosen = F.transform(F.filter(upto(F.size(hashes) - (places - 1)), edge),
                             lambda i: F.struct(F.xxhash64(*neighbours(hashes, i, places)).alias("h"), i.alias("pos")))
        whole = F.array(F.struct(F.xxhash64(words).alias("h"), F.lit(0).alias("pos")))
        return let(chosen, lambda c: F.when((F.size(c) == 0) & (F.size(words) > 0), whole).otherwise(c))

    return let(tokens, lambda t: let(
        F.transform(upto(F.size(t) - (inner - 1)), lambda i: F.xxhash64(*neighbours(t, i, inner))),
        lambda h: choose(t, h)))


def sketch(found: Column, size: int = SKETCH) -> Column:
    """The ``size`` smallest distinct hashes of a text's anchors, in 32 bits each."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(
        found, lambda a: F.shiftright(a["h"], 32).cast("int")))), 1, size)


def as_text(hashes: Column) -> Column:
    """A sketch as a string of eight hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), ""))


def likeness(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated share (0 to 1) of the anchors of two texts that both have, from their sketches.

    Twice the common anchors over the sum of both counts; 1 for two texts without anchors.
    """
    lowest = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(lowest, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        2.0 * common / F.greatest(F.lit(1), F.size(lowest) + common))


def compare_with_edits(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all documents, and how they take to an edit that replaces half of the text.

    The edited text of a document has its last floor(n_chars / 2) characters replaced by as many
    from the start of the next document (all of a shorter one), in descending order of ``key``;
    the last document takes the first. One row per document: ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of its fingerprint
    to the edited text's (``near_edited``) and to the next document's (``near_next``).

    A null text is empty. Keys must be whole numbers; rows with a null key are left out. Of rows
    with equal keys the longer text comes later, and those of one length share a place: each is
    compared with every text next to it.
    """
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))
    order = global_rank(texts.select("doc", "n_chars").distinct(), [F.col("doc"), F.col("n_chars")])
    last = order.count()
    # Every document is the next one of the document ranked above it, and the last of the first.
    above = order.select(F.when(F.col("rank") == 1, F.lit(last)).otherwise(F.col("rank") - 1).alias("rank"),
                         F.col("doc").alias("above"), F.col("n_chars").alias("above_chars"))
    # Sketched before the shuffle that both sides below share; only the start of a text then
    # travels on, to the document whose edit takes it.
    sketched = texts.withColumn("print", sketch(anchors(F.col("text"))))
    following = sketched.join(order.join(above, "rank").drop("rank"), ["doc", "n_chars"]).select(
        F.col("above").alias("doc"), F.col("above_chars").alias("n_chars"),
        F.left("text", F.floor(F.col("above_chars") / 2).cast("int")).alias("head"), F.col("print").alias("next_print"))
    edited = sketched.join(following, ["doc", "n_chars"]).withColumn(
        "edited", F.concat(F.left("text", F.ceil(F.col("n_chars") / 2).cast("int")), "head"))
    return (edited.select("doc", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                          "print", "next_print", sketch(anchors(F.col("edited"))).alias("edited_print"))
            .select(F.col("doc").alias(key), "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
                    as_text(F.col("edited_print")).alias("edited_fingerprint"),
                    likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("print"), F.col("next_print")).alias("near_next")))
