"""Copies, shared passages and fingerprints against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from marquee.llm.decontamination import contamination
from marquee.llm.line_dedup import common_blocks, remove_repeated_lines
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.syncmers import compare_with_edits

AZ = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of copies with some words changed, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    out = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "One  TWO"), (5, "é"), (6, "É")]
    for family in range(8):
        base = [word() for _ in range(rng.randint(30, 300))]
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                text[rng.randrange(len(text))] = word()
            out.append((len(out), " ".join(text)))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))


@pytest.mark.parametrize("block", [512, 4])
def test_groups_equal_brute_force(docs, rows, block):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, block=block).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_corpus_keeps_one_of_texts_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(100)]
    # Two changed words leave 86 of 106 shingles in common, three leave 81 of 111.
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, changed()), (2, changed(30, 60)), (3, changed(20, 40, 80))], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_no_documents(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
    assert compare_with_edits(none).count() == 0


def test_passages_equal_brute_force(spark, docs, rows):
    source = dict(rows)
    items = [(10, " ".join(source[20].split()[3:25])), (9, "two"), (8, None), (7, ""), (None, "a"), (5, "É"), (11, source[60]),
             (10, " ".join(source[20].split()[3:25])), (12, "ONE two")]
    find = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for i, text in items:
        words = find((text or "").translate(AZ))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n and i is not None else 0):
            windows[tuple(words[k:k + n])].add(str(i))
    wanted = {}
    for i, text in rows:
        words, hit, found = find((text or "").translate(AZ)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k:k + n])]
        wanted[i] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in contamination(docs, benchmark).collect()} == wanted
    assert contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_edited_texts_and_likeness(docs, rows):
    texts = {i: t or "" for i, t in rows}
    got = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        half = len(text) // 2
        following = texts[i - 1 if i else max(texts)]
        edited = text[:len(text) - half] + following[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and (text != following or got[i]["near_next"] == 1)


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [" ".join(f"{w}{i}" for w in "abcdef"[:5 + i % 2]) for i in range(40)]
    got = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r["fingerprint"] for r in got} - {""}) == 40 and {r["near_next"] for r in got} == {0.0}


def test_repeated_passages_leave_the_later_document(spark):
    # Made-up lines; long ones count as passages.
    a, b, c = ("first " * 25).strip(), ("second " * 25).strip(), ("third " * 25).strip()
    rows = [(1, f"{a}\nshort\n{b}"), (2, f"own words\n{a}\nshort\nmore"), (3, f"{b}\n{c}\n{a}"), (4, c), (5, None), (6, "short"),
            (7, "short"), (8, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit(1))
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own words\nmore", 2), 3: (c, 2), 4: ("", 1), 5: (None, 0), 6: ("short", 0),
                   7: ("short", 0), 8: ("", 0), None: (a, 0)}


def test_passages_of_frequent_or_repeated_lines(spark):
    # Made-up lines of 70 characters: two make a passage, one does not.
    a, b, c = "a" * 70, "b" * 70, "c" * 70
    rows = [(1, f"{a}\nx"), (2, f"{b}\ny"), (3, f"{a}\n{b}"), (4, f"z\n{a}\n{b}"), (5, f"{c}\n{c}"), (6, f"{c}\n{c}\nw"), (7, c)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(rows) | {4: "z", 6: "w"}


def test_alignment_finds_moved_and_repeated_blocks():
    # Lines of one character each; two make a block.
    assert sorted(common_blocks([1, 2, 3, 9, 4, 5], [1] * 6, [4, 5, 7, 1, 2, 3], 2)) == [(0, 3, 3), (4, 0, 2)]
    assert {i for first, _, n in common_blocks([1, 1, 1], [1] * 3, [1, 1], 2) for i in range(first, first + n)} == {0, 1, 2}


def test_aligned_lines_equal_brute_force():
    rng = random.Random(8)
    for _ in range(3_000):
        kinds = rng.choice([2, 4, 12])
        later, earlier = ([rng.randint(1, kinds) for _ in range(rng.randint(0, 14))] for _ in range(2))
        size = [rng.randint(0, 4) for _ in range(kinds + 1)]
        wanted = set()
        for i in range(len(later)):
            for j in range(len(earlier)):
                n = 0
                while i + n < len(later) and j + n < len(earlier) and later[i + n] == earlier[j + n]:
                    n += 1
                    if sum(size[x] for x in later[i:i + n]) >= 5:
                        wanted.update(range(i, i + n))
        blocks = common_blocks(later, [size[x] for x in later], earlier, 5)
        assert all(later[i:i + n] == earlier[j:j + n] for i, j, n in blocks)
        assert {line for i, _, n in blocks for line in range(i, i + n)} == wanted
