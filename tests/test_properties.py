"""Properties of the ordering helpers on random rows: results match a
brute-force statement and do not depend on partitioning, even when one key
(here NULL) holds a third of the rows. All rows are generated for the test."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gasledger.operators.keys import mark_later_occurrences, number_in_order

ROWS = st.lists(
    st.tuples(st.sampled_from(["a.json", "b.json", "c.json"]), st.integers(0, 9000), st.sampled_from(["k1", "k2", "k3", None])),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


def _frame(spark, rows, parts):
    # A third of the rows get the NULL key, the hot key of these tests.
    hot = [(f, p, None if i % 3 == 0 else k) for i, (f, p, k) in enumerate(rows)]
    return spark.createDataFrame(hot, "archivo string, pos int, k string").repartition(parts), hot


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_later_occurrences_match_brute_force(spark, rows, parts):
    df, hot = _frame(spark, rows, parts)
    got = {(r["archivo"], r["pos"]): r["later"] for r in mark_later_occurrences(df, ["k"], ["archivo", "pos"], "later").collect()}
    seen, want = set(), {}
    for f, p, k in sorted(hot, key=lambda r: (r[0], r[1])):
        want[(f, p)] = k in seen
        seen.add(k)
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7), start=st.integers(0, 1000))
def test_numbering_is_consecutive_in_order(spark, rows, parts, start):
    df, hot = _frame(spark, rows, parts)
    got = {(r["archivo"], r["pos"]): r["n"] for r in number_in_order(df, ["archivo", "pos"], "n", start).collect()}
    want = {(f, p): start + i + 1 for i, (f, p, _) in enumerate(sorted(hot, key=lambda r: (r[0], r[1])))}
    assert got == want
