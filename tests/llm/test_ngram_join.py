"""N-gram groups and the blocked product against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import ngram_join
from marquee.llm.ngram_join import ngram_groups, overlaps, smallest_linked


def brute_force(rows, words=4, threshold=85):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of copies with some words changed, a passage that most share, and odd texts."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(60))
    out = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "One  TWO"), (5, "é"), (6, "É"), (7, passage), (8, passage)]
    for family in range(6):
        base = [word() for _ in range(rng.randint(30, 300))]
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                text[rng.randrange(len(text))] = word()
            out.append((len(out), " ".join(text) + (" " + passage if family % 2 else "")))
    return out


@pytest.mark.parametrize("block_rows", [512, 6])
def test_groups_equal_brute_force(spark, rows, block_rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))
    got = {r[0]: (r[1], r[2]) for r in ngram_groups(docs, block_rows=block_rows).collect()}
    assert got == brute_force(rows)
    assert ngram_groups(docs.limit(0)).count() == 0


def test_product_equals_pairwise_overlaps(monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE", 7)
    rng = np.random.default_rng(1)
    for _ in range(200):
        base = rng.choice(1000, 40, replace=False)
        sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(1, 40), replace=False), rng.integers(0, 2000, rng.integers(0, 4))]))
                for _ in range(12)]
        apart = ~np.eye(12, dtype=bool)
        got = overlaps([s.astype(np.uint64) for s in sets], apart, 60)
        wanted = [[a != b and 100 * len(np.intersect1d(x, y)) >= 60 * len(np.union1d(x, y)) for b, y in enumerate(sets)]
                  for a, x in enumerate(sets)]
        assert (got == np.array(wanted)).all()


def test_smallest_linked_follows_chains():
    linked = np.zeros((6, 6), bool)
    for a, b in ((5, 3), (3, 4), (4, 1)):
        linked[a, b] = linked[b, a] = True
    assert smallest_linked(linked).tolist() == [0, 1, 2, 1, 1, 1]
