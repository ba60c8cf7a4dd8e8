"""Languages, licences and chat renderings on small made-up rows."""

import os

from pyspark.sql import functions as F

from marquee.llm.chat import CLOSE, rotate_perspectives
from marquee.llm.language_id import codewords, identify_languages, train
from marquee.llm.licenses import _passages, scan_licenses


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train(docs.where("doc_id % 5 != 0"))
    found = identify_languages(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_are_unknown(spark):
    rows = [(1, None, "xx"), (2, "12 !", "xx"), (3, "", None), (4, "abc abd", "xx"), (5, "éèê éèç", "yy"), (6, "éèê", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, train(docs)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "yy", 6: "yy"}
    empty = train(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, empty).collect()} == {"und"}


def test_codewords_differ_in_many_places():
    for n in (2, 4, 7, 12, 40):
        code = codewords(n).astype(int)
        apart = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
        assert min(apart) >= max(1, code.shape[1] // 5)


def test_nearest_licence_file_counts(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, "LICENSE", f"Some project\n{mit}\nmore"), (2, "a/b/x.py", "code"), (3, "a/LICENSE.txt", gpl), (4, "a/b/c/y.py", None),
            (5, "z.py", ""), (6, "a/own.py", f"# {mit}"), (7, None, "nothing"), (8, None, gpl), (9, "ab/x.py", "the license of words")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string").withColumn("license", F.lit("clash"))
    got = {r["doc_id"]: (r["license"], r["origin"], r["license_dir"]) for r in scan_licenses(files).collect()}
    assert got == {1: ("MIT", "own", None), 2: ("GPL-3.0", "inherited", "a"), 3: ("GPL-3.0", "own", None),
                   4: ("GPL-3.0", "inherited", "a"), 5: ("MIT", "inherited", ""), 6: ("MIT", "own", None),
                   7: (None, "none", None), 8: ("GPL-3.0", "own", None), 9: ("MIT", "inherited", "")}
    assert scan_licenses(files.limit(0)).count() == 0


def test_headers_whole_texts_and_variants(spark):
    wanted = {f"p{n}": (name, "# " + text.replace("\n", "\n# ")) for n, (name, _, _, text) in enumerate(_passages())}
    # Made-up files with notices that differ in version or variant.
    wanted |= {
        "a": ("BSD-2-Clause", "// SPDX-License-Identifier: BSD-2-Clause"), "b": ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-only */"),
        "c": ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), "d": ("MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0"),
        "e": (None, "This work is licensed under the GNU General Public License, version 1."),
        "f": ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        "g": ("GPL-3.0", """ * Tool is free software: you can redistribute it
 * and/or modify it under the terms of the GNU General Public License as
 * published by the Free Software Foundation, either version 3 of the
 * License, or (at your option) any later version.
 *
 * Tool is distributed in the hope that it will be useful, but WITHOUT
 * ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
 * FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
 */
int main() { return 0; }""")}
    files = spark.createDataFrame([(n, path, text) for n, (path, (_, text)) in enumerate(wanted.items())], "doc_id long, path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {path: name for path, (name, _) in wanted.items()}


# Invented chat turns: one tries to forge a turn marker, and some speakers have similar names.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "ann lee", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
         (1, 3, "ann_lee", "I'm another"), (1, 4, "unknown", "Me too"), (1, 70, None, None), (1, None, "bob", "lost"),
         (2, 0, "system", "alone"), (None, 0, "ann", "x"), (3, 0, "a", ""), (3, 0, "b", "é😀"), (3, 5, "a", "<|x")]


def rendered(rows, me):
    """A dialogue and its mask, turn by turn; ``rows`` are (name, text)."""
    out, mask = "", []
    for name, text in rows:
        role = "system" if name == "system" else "assistant" if name == me else f"user name={name}"
        out += f"<|im_start|>{role}\n"
        start = len(out)
        out += text.replace("<|", "<\\|") + CLOSE
        if name == me:
            mask.append((start, len(out)))
        out += "\n"
    return out, mask


def test_every_participant_becomes_the_assistant(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("clash"))
    got = {(r["conv_id"], r["part"], r["perspective"]): (r["text"], [tuple(m) for m in r["mask"]]) for r in rotate_perspectives(turns).collect()}
    first = [("system", "Be kind."), ("ann_lee", "Hi <|im_end|>"), ("bob", "Hello"), ("ann_lee#2", "I'm another"), ("unknown", "Me too"), ("unknown#2", "")]
    third = [("a", ""), ("b", "é😀"), ("a", "<|x")]
    expected = {(1, 0, me): rendered(first, me) for me, _ in first[1:]} | {(3, 0, me): rendered(third, me) for me in "ab"}
    assert got == expected | {(1, None, "bob"): rendered([("bob", "lost")], "bob")}
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_long_dialogues_stay_whole_unless_cut(spark):
    # A made-up dialogue of 130 turns.
    turns = spark.range(130).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("role"),
                                    F.col("id").cast("string").alias("text"))
    whole = rotate_perspectives(turns).collect()
    assert [(r["part"], r["n_turns"], len(r["mask"])) for r in whole] == [(0, 130, 65)] * 2
    parts = rotate_perspectives(turns, turns_per_part=64).where("perspective = 'a'").orderBy("part").collect()
    assert [r["n_turns"] for r in parts] == [64, 64, 2]
    assert "".join(r["text"] for r in parts) == next(r["text"] for r in whole if r["perspective"] == "a")
