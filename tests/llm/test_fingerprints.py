"""Fingerprints against sets of shingles kept whole."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gasledger.llm.fingerprints import as_text, containment, fingerprint, merge_fingerprints, merged, n_distinct, resemblance


def shingles(text, n=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


def words(start, n):
    return " ".join(f"w{k}" for k in range(start, start + n))


PAIRS = [
    (words(0, 100), words(0, 100)),
    (words(0, 100), words(50, 100)),
    (words(0, 4000), words(1000, 4000)),
    (words(0, 3000), words(2900, 9000)),
    (words(0, 100), words(500, 100)),
    ("a b c", "a\t b\x0b\n c "),
    ("a b c", "a b d"),
    ("a b c d e", "a b c d e f"),
    ("  　", " "),
    (" ".join(["la"] * 50), "la la la la la"),
    ("", None),
    (" \n", "a"),
    (None, words(0, 10)),
]


def test_estimates_are_near_the_whole_sets(spark):
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(PAIRS)], "k int, a string, b string")
    prints = rows.select("k", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    found = prints.select("k", resemblance(a, b).alias("r"), containment(a, b).alias("c"), n_distinct(a).alias("n"), as_text(a).alias("ta"), as_text(b).alias("tb"))
    for row in found.collect():
        x, y = map(shingles, PAIRS[row["k"]])
        few = len(x | y) < 256
        assert row["r"] == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=1e-9 if few else 0.1)
        assert row["c"] == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=1e-9 if few else 0.2)
        assert row["n"] == pytest.approx(len(x), rel=1e-9 if len(x) < 256 else 0.2)
        assert (row["ta"] == row["tb"]) == (x == y) and len(row["ta"]) == 16 * min(256, len(x))


def test_a_long_text_taken_in_pieces_counts_every_shingle(spark):
    text = words(0, 60_000) + " " + "x" * 300_000 + "\n" * 250_000 + words(0, 30)
    rows = spark.createDataFrame([(text,)], "text string")
    found = rows.select(fingerprint(F.col("text"), size=200_000).alias("p")).select(F.size("p")).first()[0]
    assert found == len(shingles(text))


def test_parts_merge_to_the_fingerprint_of_the_whole(spark):
    parts = [("doc", words(k * 196, 200)) for k in range(40)] * 2 + [("empty", None), ("empty", ""), (None, "a b")]
    rows = spark.createDataFrame(parts, "_id string, text string").select("_id", fingerprint(F.col("text")).alias("fingerprint"))
    found = {r["_id"]: r["fingerprint"] for r in merge_fingerprints(rows, ["_id"]).collect()}
    whole = spark.createDataFrame([(words(0, 40 * 196 + 4),)], "t string").select(fingerprint(F.col("t"))).first()[0]
    assert found["doc"] == whole and found["empty"] == [] and len(found[None]) == 1
    two = rows.where("size(fingerprint) > 1").limit(1).select(merged(F.col("fingerprint"), F.col("fingerprint")), "fingerprint").first()
    assert two[0] == two[1]
