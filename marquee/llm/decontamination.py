"""Benchmark passages in training documents, found by winnowing.

Both sides are lower-cased and cut into words. Of the hashes of all k-word grams, winnowing keeps
the smallest in every window of neighbouring ones. Any shared span of k + window - 1 words holds
one whole window, so both sides keep the same hash of it: no such span is missed. Kept hashes are
joined, and each hit is extended word by word to see whether it belongs to a whole passage.

Everything here is a built-in expression; no document leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.expressions import let, neighbours, upto
from marquee.operators.joins import fits_broadcast

SPAN = 10   # consecutive words that make a passage
GRAM = 6    # words in a hashed gram; SPAN - GRAM + 1 neighbouring grams make a window

# Benchmark fingerprints up to this many are sent to every task (about 200 bytes each).
MAX_BROADCAST_ROWS = 200_000
_POSITION_BITS = 31  # a text has fewer words than this can count

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all characters beyond ASCII, A-Z as a-z."""
    text = F.coalesce(text, F.lit(""))
    # lower() would change other capitals too, so it serves only texts that have none.
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def fingerprints(tokens: Column, gram: int, window: int) -> Column:
    """Winnowed ``gram``-word hashes: an array of structs of hash ``h`` and position ``pos``.

    A text too short for one whole window keeps nothing. ``tokens`` should be a plain column.
    """
    if window == 1:
        return F.transform(upto(F.size(tokens) - (gram - 1)),
                           lambda i: F.struct(F.xxhash64(*neighbours(tokens, i, gram)).alias("h"), i.alias("pos")))
    # The hash's upper bits with the position below them: the smallest is the leftmost minimum.
    mask = (1 << _POSITION_BITS) - 1
    marked = F.transform(upto(F.size(tokens) - (gram - 1)),
                         lambda i: F.xxhash64(*neighbours(tokens, i, gram)).bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long")))
    kept = let(marked, lambda m: F.array_distinct(F.transform(
        upto(F.size(m) - (window - 1)), lambda i: F.least(*neighbours(m, i, window)))))
    return F.transform(kept, lambda x: F.struct(
        x.bitwiseAND(F.lit(~mask)).alias("h"), x.bitwiseAND(F.lit(mask)).cast("int").alias("pos")))


def contamination(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    A passage is ``span`` consecutive words of a benchmark item, or the whole of an item with
    fewer words. A document word inside any occurrence of a passage is hit. ``n_items`` counts the
    items with such an occurrence, and ``items_sha256`` is the digest of their ids, sorted as
    strings and joined by commas. Null texts have no words, and an item without words or without
    an id matches nothing. Keys must be unique.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(item_text)).alias("tokens")).where(
        "item is not null and size(tokens) > 0")
    # Items shorter than a passage are looked up whole, one gram size for each of their lengths.
    short = sorted(r[0] for r in items.where(F.size("tokens") < span).select(F.size("tokens")).distinct().collect())
    sizes = [(span, min(gram, span), span - min(gram, span) + 1)] + [(n, n, 1) for n in short]

    def marks(tokens: Column, of_item: bool) -> Column:
        """Fingerprints for every passage length, with the length and gram size."""
        found = []
        for length, k, window in sizes:
            prints = F.transform(fingerprints(tokens, k, window), lambda f: F.struct(
                F.lit(length).alias("length"), F.lit(k).alias("gram"), f["h"].alias("h"), f["pos"].alias("pos")))
            if of_item:
                fits = F.size(tokens) >= span if length == span else F.size(tokens) == length
                prints = F.filter(prints, lambda _: fits)
            found.append(prints)
        return F.concat(*found)

    def around(tokens: Column, length: Column, k: Column, pos: Column) -> tuple[Column, Column]:
        """The words that a passage with this gram can cover, and how many stand before the gram."""
        before = F.least(pos, length - k)
        return F.slice(tokens, pos - before + 1, before + length), before

    item_prints = items.select("item", "tokens", F.explode(marks(F.col("tokens"), True)).alias("f"))
    near, before = around(F.col("tokens"), F.col("f.length"), F.col("f.gram"), F.col("f.pos"))
    item_prints = (item_prints.select("item", F.col("f.length").alias("length"), F.col("f.h").alias("h"),
                                      near.alias("item_near"), before.alias("item_before"))
                   # Items often share passages; equal surroundings are compared once.
                   .groupBy("length", "h", "item_near", "item_before").agg(F.collect_set("item").alias("items")))
    if fits_broadcast(item_prints, MAX_BROADCAST_ROWS):
        item_prints = F.broadcast(item_prints)

    tokenized = docs.select(F.col(key).alias("doc"), words(F.col(text)).alias("tokens"))
    prints = tokenized.select("doc", "tokens", F.explode(marks(F.col("tokens"), False)).alias("f"))
    near, before = around(F.col("tokens"), F.col("f.length"), F.col("f.gram"), F.col("f.pos"))
    hits = (prints.select("doc", F.col("f.length").alias("length"), F.col("f.gram").alias("gram"), F.col("f.h").alias("h"),
                          F.col("f.pos").alias("pos"), near.alias("near"), before.alias("before"))
            .join(item_prints, ["length", "h"]))
    # Extend: the passages that hold the gram start up to length - gram words before it.
    starts = F.filter(
        F.sequence(F.lit(0), F.least("before", "item_before")),
        lambda o: ((F.size("near") >= F.col("before") - o + F.col("length"))
                   & (F.size("item_near") >= F.col("item_before") - o + F.col("length"))
                   & (F.slice("near", F.col("before") - o + 1, F.col("length"))
                      == F.slice("item_near", F.col("item_before") - o + 1, F.col("length")))))
    spans = (hits.select("doc", "pos", "length", "items", starts.alias("starts")).where("size(starts) > 0")
             .select("doc", "items", F.struct((F.col("pos") - F.array_max("starts")).alias("start"),
                                              (F.col("pos") - F.array_min("starts") + F.col("length")).alias("stop")).alias("span")))

    # Counts of all documents and the few hits meet in one aggregation by document.
    counts = tokenized.select("doc", F.size("tokens").cast("long").alias("n_words"),
                              F.lit(None).cast("array<string>").alias("items"),
                              F.lit(None).cast("struct<start:int,stop:int>").alias("span"))
    found = (counts.unionByName(spans.withColumn("n_words", F.lit(None).cast("long")))
             .groupBy("doc").agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    # Words covered by the spans in order of their starts, each word once.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], s["stop"]).alias("upto")))
    return (found.select(F.col("doc").alias(key), "n_words", covered["n"].cast("long").alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
