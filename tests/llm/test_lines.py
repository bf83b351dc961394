"""Repeated lines against a comparison of every line with all earlier ones."""

import random

import pytest
from pyspark.sql import functions as F

from gasledger.llm.lines import _sift, deduplicate_lines


def one_apart(a, b):
    """Whether one part was replaced, inserted or deleted."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    return any(a[: k] + a[k + (len(a) == len(b)) :] == b[:k] + b[k + 1 :] for k in range(len(b)))


def near(a, b):
    if max(a.count(" "), b.count(" ")) >= 7:
        return min(a.count(" "), b.count(" ")) >= 6 and one_apart(a.split(" "), b.split(" "))
    return min(len(a), len(b)) >= 16 and one_apart(a, b)


def brute(rows):
    places = [(doc, pos, line) for doc, text in sorted(rows) for pos, line in enumerate(text.split("\n"))]
    first = {}
    for doc, pos, line in places:
        first.setdefault(line, (doc, pos))
    gone = {line for line in first for other in first if first[other] < first[line] and near(line, other)}
    kept = {doc: [] for doc, _ in rows}
    for doc, pos, line in places:
        if line not in gone and first[line] == (doc, pos):
            kept[doc].append(line)
    return {doc: "\n".join(lines) for doc, lines in kept.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_agree_with_comparing_all(spark, seed):
    draw = random.Random(seed)
    bases = [[draw.choice(["alpha", "beta", "gamma", "ñandú"]) for _ in range(draw.randint(4, 11))] for _ in range(25)]

    def line():
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = draw.choice([[], ["delta"], [words[at] + "x"]])
            words = words or ["omega"]
        return " ".join(words)

    rows = [(doc, "\n".join(line() for _ in range(6))) for doc in range(40)]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == brute(rows)


def test_lines_of_seven_and_eight_words_meet(spark):
    rows = [(1, "one two three four five six seven"), (2, "one two three four five six more seven"), (3, "one two three four five six other")]
    found = {r["doc_id"]: r["n_removed"] for r in deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 0, 2: 1, 3: 0}


def test_sifting_loses_no_match(spark):
    rows = spark.range(20000).select(F.xxhash64("id").alias("h"))
    keys = spark.range(0, 20000, 40).select(F.xxhash64("id").alias("h"))
    left = _sift(rows, keys, "h")
    assert left.join(keys, "h").count() == 500 and left.count() < 600
