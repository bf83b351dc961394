"""Licences of files: notices matched to templates, and inheritance along directories."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize

# Usual short notices, by SPDX identifier where there is one.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0, Creative Commons Attribution.",
    "CC-BY-NC-4.0": "This work is licensed under CC BY-NC 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0 Universal.",
    "proprietary": "All rights reserved.",
}
# Standard headers of source files; the whole texts lie in the folder license_texts.
GNU = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
    "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)
HEADERS = [
    ("GPL-2.0", GNU.format("This program", "", "2")),
    ("GPL-3.0", GNU.format("This program", "", "3")),
    ("LGPL-2.1", GNU.format("This library", "Lesser ", "2.1")),
    ("LGPL-3.0", GNU.format("This library", "Lesser ", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
RESERVED = "proprietary"  # also stands in many free licences, so it decides only where nothing else does
SIGNAL = r"(?i)licen[cs]e|copyright|rights reserved|public domain"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicen[cs]e)([.-].*)?$"
# All comments before the first line of code, with an interpreter or document type line among them.
LEADING_COMMENT = (
    r"""(?si)^(?:\s*+(?:/\*.*?\*/|<!--.*?-->|"{3}.*?"{3}|'{3}.*?'{3}|\(\*.*?\*\)|\{-.*?-\}|<[?!][^>\n]*+>?|"""
    r"""(?:#|//|--|;|%|rem\b|dnl\b)[^\n]*+))*+"""
)
BETWEEN_PARAGRAPHS = r"\n[^\p{L}\p{N}]*\n"
LINE, PART, WHOLE = 1, 2, 3


def license_texts() -> list[tuple[str, str]]:
    """(license, text) for the standard headers and the whole texts."""
    files = (f for f in resources.files("gasledger.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return HEADERS + sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)


def _notices(rows: DataFrame) -> DataFrame:
    """(path, extent, line) of the parts that speak of a licence: the whole licence file or leading comment, paragraphs and lines."""
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    whole = F.when(named, F.col("text")).otherwise(F.regexp_extract("text", LEADING_COMMENT, 0))

    def parts(extent: int, texts: Column) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(extent).alias("extent"), F.lower(F.trim(t)).alias("line")))

    found = F.concat(parts(WHOLE, F.array(whole)), parts(PART, F.split("text", BETWEEN_PARAGRAPHS)), parts(LINE, F.split("text", "\n")))
    return rows.where(F.col("text").rlike(SIGNAL)).select("path", F.inline(found)).where(F.col("line").rlike(SIGNAL))


def scan_licenses(
    files: DataFrame,
    path_column: str = "path",
    text_column: str = "text",
    templates: dict[str, str] | None = None,
    similarity: float = 0.6,
    texts: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """One row per file: (path, license, score, origin, from_path).

    A whole licence file (LICENSE, COPYING and the like), the leading comment of another file,
    and every paragraph that speaks of a licence are compared with ``texts``, pairs of a licence
    and its text or header, by the TF-IDF cosine of their pairs of neighbouring words. Every line
    that speaks of a licence is compared with the short notices in ``templates`` by its words.
    Each takes the most similar licence, if the cosine is at least ``similarity``. What the whole
    says decides before paragraphs, and these before lines; reserved rights count only where no
    licence is found. Then the best score decides, ties going to the first name. ``origin`` is
    ``notice`` then. Other files inherit from the licence file in the nearest directory
    above them or their own, with ``origin`` ``inherited``. ``from_path`` names the file
    whose notice decided; among several licence files of a directory, the first by name.

    Word frequencies come from all notices of all files. A null or empty text has no notice
    but inherits. A file with a null path keeps what its own text says. Repeated paths count
    as one file with all their texts, and each row is returned. Other columns are not used.
    """
    rows = files.select(F.col(path_column).cast("string").alias("path"), F.col(text_column).cast("string").alias("text"))
    notices = materialize(_notices(rows).withColumn("notice", F.xxhash64("line")), "notices")

    short = list((templates or TEMPLATES).items())
    lines, parts = (notices.where(c).select("notice", "line").distinct() for c in (F.col("extent") == LINE, F.col("extent") > LINE))
    by_line = _match(lines, short, similarity, _words).withColumn("by_line", F.lit(True))
    by_text = _match(parts, license_texts() if texts is None else texts, similarity, _pairs).withColumn("by_line", F.lit(False))
    matched = materialize(by_line.unionByName(by_text), "matched")
    weight = F.when(F.col("license") == RESERVED, 0).otherwise(F.col("extent")).alias("weight")
    best = F.max(F.struct(weight, "score", F.col("rank"), "license")).alias("best")
    own = notices.withColumn("by_line", F.col("extent") == LINE).join(matched, ["notice", "by_line"])
    own = materialize(own.groupBy("path").agg(best).select("path", "best.license", "best.score"), "own_licenses")

    inherited = materialize(_inherited(rows.select("path").distinct(), own), "inherited")
    folder = _folder("path")
    own = own.toDF("own_path", "own_license", "own_score")
    found = rows.select("path").join(own, F.col("path").eqNullSafe(F.col("own_path")), "left")
    found = found.withColumn("folder", folder).join(inherited, "folder", "left")
    mine = F.col("own_license").isNotNull()
    return found.select(
        "path",
        F.coalesce("own_license", "license").alias("license"),
        F.coalesce("own_score", "score").alias("score"),
        F.when(mine, "notice").when(F.col("license").isNotNull(), "inherited").alias("origin"),
        F.when(mine, F.col("path")).otherwise(F.col("from_path")).alias("from_path"),
    )


def _folder(path: str) -> Column:
    return F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace(path, "^/+", "")), "/[^/]*$", "")


def _words(text: str) -> Column:
    """The words of a text in lower case without outer punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|\.(?=\s|$)"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def _pairs(text: str) -> Column:
    """Pairs of neighbouring words, which unrelated texts seldom share."""
    words = _words(text)
    both = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(both, lambda p: p.isNotNull())


def _match(notices: DataFrame, templates: list[tuple[str, str]], similarity: float, terms: Callable[[str], Column]) -> DataFrame:
    """(notice, license, score, rank) of the most similar template of each distinct notice."""
    spark = notices.sparkSession
    place = {name: -k for k, name in enumerate(sorted({n for n, _ in templates}))}
    known = [(k, n, place[n], t) for k, (n, t) in enumerate(templates)]
    known = spark.createDataFrame(known, "template int, license string, rank int, line string")

    def counted(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, F.explode(terms("line")).alias("word")).groupBy(key, "word").agg(F.count("*").alias("times"))

    ours, theirs = materialize(counted(notices, "notice"), "notice_terms"), counted(known, "template")
    total = notices.count()
    frequency = materialize(ours.groupBy("word").agg(F.count("*").alias("notices")), "frequencies")
    rarity = F.log(F.lit(total + 1.0) / (F.coalesce("notices", F.lit(0)) + 1)) + 1

    def weighted(terms: DataFrame) -> DataFrame:
        return terms.join(frequency, "word", "left").withColumn("weight", F.col("times") * rarity).drop("times", "notices")

    ours, theirs = weighted(ours), materialize(weighted(theirs), "template_terms")
    norms = ours.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    lengths = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    lengths = lengths.join(known.drop("line"), "template")
    # The templates are a short fixed list, so their terms may go to every task.
    products = ours.join(F.broadcast(theirs.withColumnRenamed("weight", "other")), "word")
    products = products.groupBy("notice", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    scored = products.join(F.broadcast(lengths), "template").join(norms, "notice")
    scored = scored.withColumn("score", F.round(F.col("product") / (F.col("norm") * F.col("length")), 6))
    best = scored.where(F.col("score") >= similarity).groupBy("notice").agg(F.max(F.struct("score", "rank", "license")).alias("b"))
    return best.select("notice", "b.license", "b.score", "b.rank")


def _inherited(paths: DataFrame, own: DataFrame) -> DataFrame:
    """(folder, license, score, from_path) for each folder with a licence file in it or above it."""
    name = F.element_at(F.split("path", "/"), -1)
    given = own.where(name.rlike(LICENCE_FILE)).select(_folder("path").alias("above"), F.struct("path", "license", "score").alias("file"))
    given = materialize(given.groupBy("above").agg(F.min("file").alias("file")), "licence_files")
    folders = paths.where("path is not null").select(_folder("path").alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    steps = folders.select("folder", F.posexplode(above).alias("depth", "above"))
    nearest = steps.join(given, "above").groupBy("folder").agg(F.max_by("file", "depth").alias("file"))
    return nearest.select("folder", "file.license", "file.score", F.col("file.path").alias("from_path"))
