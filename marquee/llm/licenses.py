"""Licences of files, from their own notices or from the nearest licence file above them.

Every line of a file is compared with known notices by the cosine of sparse TF-IDF vectors, and
so are blocks of neighbouring lines with standard headers and whole licence texts. A block starts
at a phrase that opens the text and has as many words, however its lines are wrapped. Versions and
variants have to agree. SPDX identifiers are taken as they stand. A file without any of these
inherits from the licence file in its own directory or, failing that, in the nearest directory above.

Everything here is a built-in expression; no file leaves the JVM.
"""

from __future__ import annotations

import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import spread_join

# Notices by which licences are declared, with their SPDX identifiers.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "This source code is governed by a BSD-style license."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for version in ("3.0", "4.0")
      for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# Version numbers, and words that tell variants of a licence apart.
MARKS = r"(?<![a-z0-9])v?([0-9]+(?:\.[0-9]+)*|lesser|affero|nc|nd|sa)(?![a-z0-9])"
SPDX = r"SPDX-License-Identifier:\s*(\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*(?: (?:AND|OR|WITH) \(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"
_GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of the GNU {0} License
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} License for more details."""
_GNU = [("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"), ("LGPL-2.1", "Lesser General Public", "2.1"),
        ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3")]
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _text(name: str) -> str:
    return resources.files("marquee.llm").joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")


def _passages() -> list[tuple[str, str, str, str]]:
    """Licence, opening phrase, what a block must match, and text of headers and whole licences.

    Phrases and patterns are for words in lower case with single spaces between them.
    """
    return [
        *((name, "free software you can redistribute it", f"gnu {kind.lower()} license.*"
           f"version {version.replace('.', ' ')} (?![0-9])|version {version.replace('.', ' ')} of the gnu {kind.lower()}",
           _GNU_HEADER.format(kind, version)) for name, kind, version in _GNU),
        ("Apache-2.0", "licensed under the apache license version 2 0", "", _APACHE_HEADER),
        ("MPL-2.0", "subject to the terms of the mozilla public license v 2 0", "", _MPL_HEADER),
        ("MIT", "permission is hereby granted free of charge to any person", "permission notice shall be included", _text("MIT")),
        ("ISC", "permission to use copy modify and( or)? distribute this software", "appear in all copies", _text("ISC")),
        ("BSD-2-Clause", "redistribution and use in source and binary forms", "^(?!.* (endorse|advertising) )", _text("BSD-2-Clause")),
        ("BSD-3-Clause", "redistribution and use in source and binary forms", "^(?!.* advertising ).* endorse ", _text("BSD-3-Clause")),
        ("Unlicense", "this is free and unencumbered software", "", _text("Unlicense")),
        ("Apache-2.0", "apache license version 2 0 january 2004", "", _text("Apache-2.0")),
        ("GPL-2.0", "gnu general public license version 2 june 1991", "", _text("GPL-2.0")),
        ("GPL-3.0", "gnu general public license version 3 29 june 2007", "", _text("GPL-3.0")),
        ("LGPL-2.1", "gnu lesser general public license version 2 1 february 1999", "", _text("LGPL-2.1")),
        ("LGPL-3.0", "gnu lesser general public license version 3 29 june 2007", "", _text("LGPL-3.0")),
        ("MPL-2.0", "mozilla public license version 2 0 1 definitions", "", _text("MPL-2.0")),
        ("CC0-1.0", "creative commons legal code cc0 1 0 universal", "", _text("CC0-1.0")),
    ]


# Words of ordinary English text, by which a notice is looked for last.
COMMON_WORDS = frozenset("a and any be by can for found free in into is of on that the this to under use with work "
                         "0 1 2 3 4 nc nd sa v version".split())
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
MIN_COSINE = 0.75
_WORD = r"[a-z0-9]+"


def _vectors(notices: list[tuple[str, str]]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Inverse document frequencies over the notices, and each notice's weights with norm 1."""
    bags = [re.findall(_WORD, text.lower()) for _, text in notices]
    words = {w for bag in bags for w in bag}
    idf = {w: 1 + math.log((1 + len(bags)) / (1 + sum(w in bag for bag in bags))) for w in words}
    vectors = []
    for bag in bags:
        raw = {w: bag.count(w) * idf[w] for w in bag}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        vectors.append({w: x / norm for w, x in raw.items()})
    return idf, vectors


def _telling_words(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Words of which every line with a cosine of ``least`` to some notice has one.

    What remains of a notice without them bounds the cosine of a line that has none of them. Rare
    and heavy words are taken first, so that few other lines are looked at. Version numbers and
    variant words name no licence by themselves and are left out.
    """
    telling: set[str] = set()
    for vector in vectors:
        rest = 1.0
        for word, weight in sorted(vector.items(), key=lambda x: (x[0] in COMMON_WORDS, -x[1], x[0])):
            if rest < least * least:
                break
            if not re.fullmatch(MARKS, word):
                telling.add(word)
            rest -= weight * weight
    return sorted(telling)


def _similar(units: DataFrame, texts: list[tuple[str, str]], least: float) -> DataFrame:
    """``path``, ``unit``, ``notice`` (its place in ``texts``), ``license`` and ``similarity`` of ``least`` or more.

    ``units`` has ``path``, ``unit`` and an array of ``words``.
    """
    # Few lines and blocks are left by now; finding them is the work, so it is done once.
    units = units.checkpoint()
    spark = units.sparkSession
    idf, vectors = _vectors(texts)
    unseen = 1 + math.log(1 + len(texts))
    # Small fixed tables: one row for each word of each text.
    weights = F.broadcast(spark.createDataFrame(
        [(w, n, texts[n][0], x) for n, v in enumerate(vectors) for w, x in v.items()],
        "word string, notice int, license string, weight double"))
    rarity = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    terms = (units.select("path", "unit", F.explode("words").alias("word"))
             .groupBy("path", "unit", "word").agg(F.count(F.lit(1)).alias("n"))
             .join(rarity, "word", "left")
             .withColumn("x", F.col("n") * F.coalesce("idf", F.lit(unseen))))
    norms = terms.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    dots = terms.join(weights, "word").groupBy("path", "unit", "notice", "license").agg(F.sum(F.col("x") * F.col("weight")).alias("dot"))
    return (dots.join(norms, ["path", "unit"]).withColumn("similarity", F.col("dot") / F.col("norm"))
            .where(F.col("similarity") >= least).drop("dot", "norm"))


def _can_match(words: Column, texts: list[tuple[str, str]], least: float) -> Column:
    """Whether ``words`` could reach a cosine of ``least`` with one of ``texts``.

    The cosine is at most the share of weight on words that the texts know. Known words count with
    the largest weight there is and unknown ones once each, which can only raise that share.
    """
    idf, _ = _vectors(texts)
    known, unseen = F.lit(sorted(idf)), 1 + math.log(1 + len(texts))
    ours = F.array_intersect(words, known)
    heavy = F.aggregate(ours, F.lit(0.0), lambda total, w: total + F.pow(F.size(F.filter(words, lambda x: x == w)) * F.lit(max(idf.values())), F.lit(2.0)))
    return heavy >= least * least * (heavy + F.size(F.array_except(words, known)) * F.lit(unseen ** 2))


def _marks(text: Column) -> Column:
    """Version numbers and variant words of a notice; 3.0 is the same as 3."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(MARKS), 1), lambda m: F.regexp_replace(m, r"\.0$", ""))


def _line_notices(files: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    telling = r"(?i)(?<![a-z0-9])(" + "|".join(_telling_words(_vectors(notices)[1], least)) + r")(?![a-z0-9])"
    lines = (files.select("path", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .where(F.col("content").rlike(telling))
             .select("path", F.struct("line", _marks(F.col("content")).alias("marks")).alias("unit"),
                     F.regexp_extract_all(F.lower("content"), F.lit(f"({_WORD})"), 1).alias("words"))
             .where(_can_match(F.col("words"), notices, least)))
    wanted = F.broadcast(files.sparkSession.createDataFrame(
        [(n, text) for n, (_, text) in enumerate(notices)], "notice int, content string")
        .select("notice", _marks(F.col("content")).alias("wanted")))
    variants = F.filter("unit.marks", lambda m: ~m.rlike("^[0-9]"))
    return (_similar(lines, notices, least).join(wanted, "notice")
            .where((F.size(F.array_except("wanted", "unit.marks")) == 0) & (F.size(F.array_except(variants, "wanted")) == 0))
            .select("path", "license", "similarity"))


def _passage_notices(files: DataFrame, least: float) -> DataFrame:
    passages, texts, info = _passages(), [], []
    for n, (name, opening, agrees, text) in enumerate(passages):
        body = re.split(opening.replace("(", "(?:"), " ".join(re.findall(_WORD, text.lower())), maxsplit=1)[1]
        texts.append((name, body))
        info.append((n, agrees, len(body.split())))
    openings = list(dict.fromkeys(opening for _, opening, _, _ in passages))
    at = F.broadcast(files.sparkSession.createDataFrame(
        [(openings.index(passages[n][1]), n, agrees, width) for n, agrees, width in info],
        "opening int, passage int, agrees string, width int"))
    plain = files.select("path", F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ").alias("plain"))
    parts = (plain.where(F.col("plain").rlike("|".join(openings)))
             .select("path", F.explode(F.array(*(F.struct(F.lit(n).alias("opening"), F.split("plain", o).alias("parts"))
                                                 for n, o in enumerate(openings)))).alias("found"))
             .select("path", "found.opening", F.posexplode("found.parts").alias("place", "rest")).where("place > 0"))
    blocks = (parts.join(at, "opening")
              .withColumn("words", F.slice(F.split(F.trim("rest"), " "), F.lit(1), F.col("width")))
              .where(F.regexp(F.concat(F.array_join("words", " "), F.lit(" ")), F.col("agrees")))
              .select("path", F.struct("place", "passage").alias("unit"), "words"))
    return _similar(blocks, texts, least).where("notice = unit.passage").select("path", "license", "similarity")


def _identifiers(files: DataFrame) -> DataFrame:
    """SPDX identifiers, without the suffixes that allow or refuse later versions."""
    return (files.where(F.col("text").contains("SPDX-License-Identifier:"))
            .select("path", F.explode(F.regexp_extract_all("text", F.lit(SPDX), 1)).alias("license"))
            .select("path", F.regexp_replace("license", r"-only\b|-or-later\b|\+", "").alias("license"), F.lit(1.0).alias("similarity")))


def notices_in(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of each file's best notice; other files have no row."""
    found = _line_notices(files, notices, least).unionByName(_passage_notices(files, least)).unionByName(_identifiers(files))
    return (found.groupBy("path").agg(F.max(F.struct(F.round("similarity", 9).alias("similarity"), "license")).alias("best"))
            .select("path", "best.license", "best.similarity"))


def directory(path: Column) -> Column:
    """What stands before the last slash; empty for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, *, key: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """One row per file: ``key``, ``path``, ``license``, ``origin``, ``similarity``, ``license_dir``.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for the nearest licence file at
    or above its directory (``license_dir``), or ``none``. Null texts have no notice; files
    without a path have no directory and inherit nothing. Of several licence files in one
    directory the first by path counts. Rows that repeat a path are told apart by ``key``; the
    notices of all of them count for each.
    """
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
    # Files without a path are still known by their key.
    named = rows.withColumn("file", F.coalesce("path", F.concat(F.lit("\n"), F.col("key").cast("string"))))
    own = notices_in(named.select(F.col("file").alias("path"), "text")).checkpoint()
    licensed = (own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE))
                .groupBy(directory(F.col("path")).alias("above"))
                .agg(F.min_by("license", "path").alias("inherited")))
    # Ancestors are looked up once for each directory, not for each file.
    folders = rows.where("path is not null").select(directory(F.col("path")).alias("dir")).distinct()
    steps = F.split("dir", "/")
    above = folders.select("dir", F.explode(F.array_append(F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")), "")).alias("above"))
    nearest = (above.distinct().join(licensed, "above").groupBy("dir")
               .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("from"))
               .select("dir", "from.inherited", "from.above"))
    found = named.select("key", "path", "file", directory(F.col("path")).alias("dir")).join(
        own.withColumnRenamed("path", "file"), "file", "left")
    return (spread_join(found, nearest, "dir", "file", "left")
            .select(F.col("key").alias(key), "path", F.coalesce("license", "inherited").alias("license"),
                    F.when(F.col("license").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited")
                    .otherwise("none").alias("origin"),
                    "similarity", F.when(F.col("license").isNull(), F.col("above")).alias("license_dir")))
