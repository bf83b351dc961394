"""Candidates of the secret scan and its answer when there is nothing to learn from. All credentials are made up."""

from gasledger.llm.secrets import find_candidates, scan_secrets, train_forest

COLUMNS = "doc_id long, text string, source string"


def test_passwords_in_addresses_are_candidates(spark):
    rows = [(1, "ñandú at postgres://bob:hunter2@db/main", "a"), (2, "see https://example.com:8080/a@b and mailto:a@b.c", None), (3, None, "a"), (4, "", "a")]
    found = find_candidates(spark.createDataFrame(rows, COLUMNS), frozenset()).collect()
    assert [(r["id"], r["start"], r["candidate"]) for r in found] == [(1, rows[0][1].index("hunter2"), "hunter2")]


def test_without_findings_nothing_is_scored(spark):
    forest = train_forest(spark.createDataFrame([], "text string, path string, label int"), frozenset())
    docs = spark.createDataFrame([(1, "password = gatito99", "a")], COLUMNS)
    assert [tuple(r) for r in scan_secrets(docs, forest, frozenset()).collect()] == [(1, "a", 11, "gatito99", None, None)]
    assert scan_secrets(docs.limit(0), forest, frozenset()).count() == 0
