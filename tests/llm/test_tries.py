"""The conversation trie against one that is built in memory."""

import hashlib
import random

import pytest

from marquee.llm.conversation_trie import conversation_trie


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations that share beginnings, some long, with nulls, repeats and odd roles."""
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        length = rng.choice([1, 2, 3, 5, 9, 70])
        for turn in range(length):
            said = "same" if turn < 40 and conv % 4 else f"{rng.random()}"
            rows.append((conv, turn or None, rng.choice(["a", "a", "a", None, "ab"]) if turn > 2 else "a", said))
    rows += [(100, 1, "a", "b:c"), (101, 1, "ab", ":c"), (102, 1, None, None), (103, 1, "", ""), (104, 7, "x", "é"), (104, 7, "x", "é")]
    return rows


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie_equals_one_in_memory(spark, turns, band):
    talks = {200: []}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
    wanted = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        wanted[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(all(q[:len(p)] != p or q == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(5)
    more = spark.createDataFrame([(200,), (3,), (None,)], "conv_id long")
    got = conversation_trie(df, more, band=band).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == wanted
    assert len(got) == len(wanted)


def test_no_conversations(spark, turns):
    none = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").limit(0)
    assert conversation_trie(none).count() == 0
