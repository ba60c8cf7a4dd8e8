"""Token counts, token files and sampled segmentations against the tokenizers' own results."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import token_files as TF
from marquee.llm.pieces import PieceEncoder
from marquee.llm.subword_sampling import Lattices, Vocabulary, decode_ids, kinds, sample_paths, sample_segmentations
from marquee.llm.token_counts import count_tokens
from marquee.session import new_run_dir

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the tests: odd white space, special strings, other scripts, one very long word.
TEXTS = ["", None, "a  b  c !\x1c  d", "x  y<|endoftext|> z  \n\n q's 'll", "  ", "᠎ a!᠎ b", " a" * 100_000,
         "!\x1cb", "\n\na", "日本語 \U0001f600 d'eau Straßeб", "q" * 5_000, "same", "same",
         "x y<|endoftext|> z", "<|endoftext|>", "a  <|endoftext|><|endoftext|>b <|endoftext|"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BPE)


def test_counts_equal_the_library(docs, tokenizer):
    got = {r["doc_id"]: r for r in count_tokens(docs, BPE, 3).collect()}
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 3)
    assert count_tokens(docs.limit(0), BPE).count() == 0


def test_pieces_are_numbered_once_and_learned_after_a_failure(tokenizer, monkeypatch):
    encoder = PieceEncoder(BPE)
    library, texts = encoder.tokenizer, [text or "" for text in TEXTS]
    encoder.tokenizer = None
    with pytest.raises(AttributeError):
        encoder.encode(texts)
    encoder.tokenizer = library
    wanted = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == wanted
    assert sorted(encoder.code.values()) == list(range(len(encoder.code))) and not encoder.code.new
    monkeypatch.setattr("marquee.llm.pieces.MAX_PIECES", 1)
    assert [ids.tolist() for ids in encoder.encode(texts)] == wanted


def test_token_files_round_trip(spark, docs, tokenizer):
    path = new_run_dir(spark, "token-files")
    TF.write_token_files(docs, path, BPE, 2, block_ids=50)
    got = {r["key"]: r for r in TF.read_token_files(spark, path).collect()}
    sums = {r["key"]: r["crc"] for r in TF.read_token_files(spark, path, TF.crc32_of_ids, "crc").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids"]) == (start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_grammar_decodes_any_part():
    ids = np.random.default_rng(3).choice(9, 5_000, p=[0.4, 0.2, 0.1, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03]).astype(np.uint32)
    ids[1000:2000] = 7
    symbols, rules = TF.compress(ids, 9)
    grammar = TF.Grammar(symbols, rules, TF.rule_lengths(rules, 9), 9)
    assert len(symbols) < len(ids) / 2
    for start, stop in ((0, 5_000), (0, 0), (999, 1_003), (4_999, 5_000), (17, 3_456)):
        assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_samples_spell_the_text_and_differ(docs):
    rows = (docs.withColumn("s", F.explode(sample_segmentations(F.col("text"), F.col("doc_id"), PIECES, 3)))
            .select("doc_id", "text", "s.*", decode_ids(F.col("s.ids"), PIECES).alias("back")).collect())
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    assert all(r["back"] == (r["text"] or "") and r["restores_text"] for r in rows)
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)


def test_finer_words_leave_the_samples_as_they_are():
    finer, coarser = Vocabulary(PIECES), Vocabulary(PIECES)
    coarser.kinds = kinds([" "])
    text = np.frombuffer(" an  end.\nNext²".encode("utf-32-le"), "<u4")
    assert finer.words(text, np.array([0])).tolist() == [0, 3, 8, 10, 14]
    assert coarser.words(text, np.array([0, 6])).tolist() == [0, 3, 6]
    found = []
    for vocabulary in (finer, coarser):
        lattices = Lattices(vocabulary)
        places = lattices.places([" " + (text or "") for text in TEXTS])
        samples = sample_paths(lattices.all, places, list(range(len(TEXTS))), 3)
        found.append([[lattices.all.ids(path.edges)[0].tolist() for path, _, _ in text] for text in samples])
    assert found[0] == found[1]


def test_letters_and_signs_are_one_kind_where_a_piece_mixes_them():
    assert kinds([" a", "b", "."])[[ord(c) for c in " ab."]].tolist() == [0, 2, 2, 1]
    assert kinds([" a", "b", ".", "b."])[[ord(c) for c in " ab."]].tolist() == [0, 1, 1, 1]


def test_inclusion_follows_the_probabilities():
    lattices, seen, chance = Lattices(Vocabulary(PIECES)), {}, {}
    words = lattices.places([" them"] * 4_000)
    lattice = lattices.all
    for samples in sample_paths(lattice, words, list(range(4_000)), 2):
        for path, log_prob, _ in samples:
            ids = tuple(lattice.ids(path.edges)[0])
            seen[ids] = seen.get(ids, 0) + 1
            chance[ids] = float(np.exp(log_prob))
    for ids, p in chance.items():
        wanted = p + sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert abs(seen[ids] / 4_000 - wanted) < 0.03
