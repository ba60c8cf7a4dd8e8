"""Language identification by error-correcting output codes.

Every language gets a codeword of +1 and -1. For each position of the code a binary classifier,
trained on hashed letter trigrams, tells the languages with +1 from those with -1. A text's
language is the one whose codeword loses least against the classifiers' outputs, so a single
classifier that errs is outvoted; a text that two codewords fit about equally is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15          # hashed trigrams
TRAIN_ROWS = 20_000        # about so many labelled rows of each language are learnt from
MAX_BITS_EXHAUSTIVE = 7    # up to so many languages, the code holds every way to split them
CHUNK_BYTES = 1 << 20      # bytes of a text scored at once
TEMPERATURE = 0.2          # neighbouring trigrams overlap, so their evidence counts for less
AMBIGUOUS_MARGIN = 0.2     # score of the best language over the next below which a text is ambiguous
UNKNOWN = "und"

# A-Z as a-z, and ASCII characters that aren't letters as a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def has_letters(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of a text's letters, in chunks of bounded size."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    for at in range(0, len(data) - 2, CHUNK_BYTES):
        b = data[at:at + CHUNK_BYTES + 2].astype(np.uint32)
        code = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        code = code[code != 0x202020]
        yield (code * np.uint32(2654435761)) >> np.uint32(17)


def codewords(n: int) -> np.ndarray:
    """A code for ``n`` languages: one row of +1 and -1 each.

    Few languages get every split into two sides. For more, the best of several random codes of
    15 log2(n) positions is taken, by the smallest distance between two codewords.
    """
    if n == 1:
        return np.ones((1, 1), np.int8)
    if n <= MAX_BITS_EXHAUSTIVE:
        sides = [c for c in product((1, -1), repeat=n - 1) if -1 in c]
        return np.array([(1, *c) for c in sides], np.int8).T
    rng, best, distance = np.random.default_rng(n), None, -1
    for _ in range(50):
        code = rng.choice(np.array([1, -1], np.int8), (n, int(np.ceil(15 * np.log2(n)))))
        code = code[:, np.abs(code.sum(0, dtype=np.int64)) < n]
        apart = (code.shape[1] - code.astype(np.int64) @ code.T) // 2
        np.fill_diagonal(apart, code.shape[1])
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x classifiers
    weights: np.ndarray   # trigram buckets x classifiers

    def scores(self, text: str) -> np.ndarray:
        """Share of belief in each language, from the losses of its codeword."""
        margins, seen = np.zeros(self.weights.shape[1]), 0
        for buckets in trigrams(text):
            margins += self.weights[buckets].sum(0, dtype=np.float64)
            seen += len(buckets)
        losses = np.logaddexp(0, -self.code * (TEMPERATURE * margins)).sum(1)
        # Each pair of codewords differs in about half of the positions, all telling of one text.
        belief = np.exp((losses.min() - losses) / max(1, self.code.shape[1] / 2))
        return belief / belief.sum()


def train(docs: DataFrame, *, text: str = "text", lang: str = "lang", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    Of a language with more than ``rows`` rows, a random share of about that many is read, in
    full. Only trigram counts, one for each language and bucket, reach the driver.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(rows)) / F.count(F.lit(1))).alias("share"))
    # One row for each language.
    chosen = known.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * F.lit(float(1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column("text"), batch.column("lang").to_pylist()):
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for buckets in trigrams(value.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                             names=["lang", "bucket", "n"])

    counts = (chosen.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.int8), np.zeros((BUCKETS, 0), np.float32))
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(np.array(languages, object), counts["lang"].to_numpy()), counts["bucket"]] = counts["n"]
    # Every language weighs the same, however many rows it has.
    shares_of = (table + 0.05) / (table.sum(1, keepdims=True) + 0.05 * BUCKETS)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for b, side in enumerate(code.T):
        if (side < 0).any() and (side > 0).any():
            weights[:, b] = np.log(shares_of[side > 0].mean(0)) - np.log(shares_of[side < 0].mean(0))
    return LanguageModel(languages, code, weights)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a whole text.

    A text that is null or has no letters is ``und`` with score 0 and ambiguous, and so is every
    text when the model has learnt no language.
    """

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            names, scores, ambiguous = [], [], []
            for value in array:
                value = value.as_py()
                if not model.languages or not has_letters(value):
                    best, score, margin = UNKNOWN, 0.0, 0.0
                else:
                    belief = model.scores(value)
                    order = np.argsort(-belief, kind="stable")
                    best, score = model.languages[order[0]], float(belief[order[0]])
                    margin = score - (float(belief[order[1]]) if len(order) > 1 else 0.0)
                names.append(best)
                scores.append(score)
                ambiguous.append(margin < AMBIGUOUS_MARGIN)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(ambiguous, pa.bool_())],
                names=["lang_pred", "score", "ambiguous"])

    return F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean")(text)


def identify_languages(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``lang_pred``, ``score`` and ``ambiguous``."""
    return (docs.select(F.col(key), identify(F.col(text), model).alias("_found"))
            .select(key, "_found.lang_pred", "_found.score", "_found.ambiguous"))
