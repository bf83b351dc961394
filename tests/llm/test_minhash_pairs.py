"""Candidate pairs of documents that share many keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from gasledger.llm import minhash


def test_a_pair_is_formed_under_one_of_its_shared_keys(spark, monkeypatch):
    sketch = [0] * minhash.SKETCH
    rows = [(1, 50, [1, 2, 3], [7, 8], sketch), (2, 50, [3, 2, 9], [8, 7], sketch), (3, 50, [4, 5, 9], [6, 7], sketch), (4, 50, [10], [7, 8], sketch)]
    nodes = spark.createDataFrame(rows, "node bigint, n_shingles bigint, left array<bigint>, right array<bigint>, sketch array<bigint>")
    pairs = nodes.select("node", F.explode("left").alias("a"), "right").select("node", "a", F.explode("right").alias("b"))
    members = pairs.select("node", F.xxhash64("a", "b").alias("key"))
    found = spark.createDataFrame([], "node bigint, component bigint")
    # Repeats would be dropped afterwards; here they must not arise at all.
    monkeypatch.setattr(type(nodes), "distinct", lambda self: self)
    formed = minhash._apart(members, nodes, found, 0.75).collect()
    assert sorted((r.a, r.b) for r in formed) == [(2, 1), (3, 2)]
