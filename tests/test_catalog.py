"""Catalog decoding and quarantine on the small tables, parsing on invented cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute_catalog as brute
from compare import canonical, spark_rows
from gasledger.functions import names, uuids
from gasledger.operators import catalog as cat
from gasledger.plans import catalog_queries as cq

PARSED_COLS = [
    "archivo", "pos", "variable_uid", "codigo_ipcc", "nombre_completo", "medida", "medida_fallback",
    "gas_codigo", "parametro", "unidad", "sector", "es_calculada", "es_editable", "nke_permitido", "node_uid",
]


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_read_compressed_json_flags_bad_files(spark, folder):
    got = {r["archivo"]: (r["ok"], r["error"]) for r in cq.read_compressed_json(spark, folder).collect()}
    want = dict(brute.decode(folder))
    assert set(got) == set(want)
    for name, doc in want.items():
        assert got[name][0] == (doc is not None)
        assert (got[name][1] is None) == (doc is not None)


# Invented catalog variables and the row that each must give.
VARIABLES = [
    (
        ("u-1", "[3.A.1. Cattle][Dairy][Emissions][CH₄][Enteric][kt]", "n-1", "true", None, "false", ["is_calculated", "is_editable", "nke_allowed"]),
        ("u-1", "3.A.1", "[3.A.1. Cattle][Dairy][Emissions][CH₄][Enteric][kt]", "Emissions", False, "CH4", "Enteric", "kt", True, None, False, "n-1"),
    ),
    (
        (None, None, None, None, None, None, []),
        (None, None, "[sin nombre] uid=None", "Sin clasificar", True, None, None, None, False, True, True, None),
    ),
    (
        (" U-3 ", "[Ponds][ha]", "", "false", "false", None, ["is_calculated", "is_editable"]),
        (" U-3 ", None, "[Ponds][ha]", "Ponds", True, None, "Ponds", "ha", False, False, True, ""),
    ),
]


def test_parse_catalog_on_invented_variables(spark):
    schema = "uid string, name string, node_uid string, c string, e string, k string, claves array<string>, pos int"
    flags = {n: F.col(c).cast("boolean") for n, c in (("is_calculated", "c"), ("is_editable", "e"), ("nke_allowed", "k"))}
    rows = spark.createDataFrame([(*given, k) for k, (given, _) in enumerate(VARIABLES)], schema).withColumns(flags)
    rows = rows.withColumns({"archivo": F.lit("f"), "sector": F.lit("lulucf")})
    columns = [c for c in PARSED_COLS if c not in ("archivo", "pos", "sector")]
    got = [tuple(r) for r in cat.parse_catalog(rows).orderBy("pos").select(*columns).collect()]
    assert got == [want for _, want in VARIABLES]


@pytest.mark.parametrize("with_stored", [True, False])
def test_quarantine_reasons_match_rules(spark, folder, with_stored):
    got = canonical(spark_rows(cq.split_quarantine(spark, folder, with_stored).select("archivo", "pos", "motivo")))
    stored = brute.stored_uids(folder) if with_stored else None
    want = canonical([(p["archivo"], p["pos"], p["motivo"]) for p in brute.quarantine(brute.routed(folder), stored)])
    assert got == want


def test_valid_variables_by_sector_counts_valid_rows(spark, folder):
    valid = {(p["archivo"], p["pos"]) for p in brute.quarantine(brute.routed(folder)) if p["motivo"] is None}
    sectors: dict = {}
    for r in cq.parse_catalog(spark, folder).collect():
        if (r["archivo"], r["pos"]) in valid:
            sectors.setdefault(r["sector"], []).append(r)
    want = [
        (name, len(rows), sum(r["codigo_ipcc"] is not None for r in rows), sum(r["es_editable"] is True for r in rows),
         sum(r["es_calculada"] is True for r in rows), len({r["gas_codigo"] for r in rows} - {None}))
        for name, rows in sectors.items()
    ]
    assert canonical(spark_rows(cq.valid_variables_by_sector(spark, folder))) == canonical(want)


def test_normalize_uuids_matches_rules(spark, folder):
    got = canonical(spark_rows(cq.normalize_uuids(spark, folder)))
    want = canonical(
        [(p["archivo"], p["pos"], brute.uuid_canonical(p["variable_uid"]), brute.uuid_canonical(p["node_uid"]))
         for p in brute.routed(folder)]
    )
    assert got == want


# Invented names covering each parsing rule (none of them is real catalog data).
NAME_CASES = [
    ("[3.A.1.a. Dairy][Herd][Emissions][CH₄][no parameter][kt]", "3.A.1.a", "Emissions", "CH4", "no parameter", "kt", False),
    ("[4(III).A.1. Soils][All][Method][N₂O][Area][ha]", "4(III).A.1", "Area", "N2O", "Area", "ha", False),
    ("[3. Farming][All][Method][Aggregate GHGs][Total][kt]", "3.", "Method", "GHG_AGG", "Total", "kt", False),
    ("[1.A.2.g.viii. Other][Emissions][SF₆][t]", "1.A.2.g.v", "Emissions", "SF6", "SF₆", "t", False),
    ("[Goats][All][Population][no gas][CO₂][1000s]", None, "Population", None, "CO₂", "1000s", False),
    ("[4.B. Crops][][Other][CO2][kt]", "4.B", "CO2", None, "CO2", "kt", False),
    ("[Subtotal]", None, "Subtotal", None, None, "Subtotal", True),
    ("[5.A Sites][kt]", "5.A", "5.A Sites", None, "5.A Sites", "kt", True),
    ("plain text", None, "Sin clasificar", None, None, None, True),
    (None, None, "Sin clasificar", None, None, None, True),
    ("", None, "Sin clasificar", None, None, None, True),
    ("[a [b]][c]", None, "a [b", None, "a [b", "c", True),
    ("[ 3.A][x][y]", None, "y", None, "x", "y", False),
]


def test_name_rules_on_edge_cases(spark):
    df = spark.createDataFrame([(n,) for n, *_ in NAME_CASES], "name string")
    toks = names.tokens(F.col("name"))
    medida, fb = names.measure(toks, names.MEASURE_KEYWORDS_K21)
    out = df.select(
        "name", names.category_code(toks), medida, names.gas_code(toks), names.parameter(toks), names.unit(toks), fb
    ).collect()
    got = {r[0]: tuple(r[1:]) for r in out}
    for name, *expected in NAME_CASES:
        assert got[name] == tuple(expected), name


def test_harvest_keyword_only_in_full_load_set(spark):
    df = spark.createDataFrame([("[4.G Wood][All][Stock][Annual domestic harvest][m3]",)], "name string")
    toks = names.tokens(F.col("name"))
    k25, _ = names.measure(toks, names.MEASURE_KEYWORDS_K25)
    k21, _ = names.measure(toks, names.MEASURE_KEYWORDS_K21)
    row = df.select(k25, k21).first()
    assert tuple(row) == ("Annual domestic harvest", "Stock")


# A made-up UUID and its spellings, invented for the test.
U = "0a1b2c3d-0000-4000-8000-00000000abcd"
UUID_CASES = [
    (U, U), (U.upper(), U), ("{" + U + "}", U), (U.replace("-", ""), U), ("urn:uuid:" + U, U),
    (None, None), ("", None), (U.replace("-", "")[:31], None), (" " + U, None), (U + "\n", None), ("n/a", None),
]


def test_uuid_rules(spark):
    df = spark.createDataFrame([(v,) for v, _ in UUID_CASES], "v string")
    got = df.select("v", uuids.canonical_uuid(F.col("v"))).collect()
    assert [(r[0], r[1]) for r in got] == UUID_CASES


def test_long_name_is_cut_but_unit_comes_from_whole_name(spark):
    long = "[3.A " + "x" * 600 + "][All][Emissions][CH₄][no parameter][kt]"
    df = spark.createDataFrame([(long, "u")], "name string, uid string")
    r = df.select(names.display_name(F.col("name"), F.col("uid")).alias("n"), names.unit(names.tokens(F.col("name"))).alias("u")).first()
    assert len(r["n"]) == 500 and r["u"] == "kt"


@pytest.mark.parametrize("column", ["sector", "gas_codigo", "medida", "unidad"])
def test_value_distribution_matches_rules(spark, sf001, column):
    rows = cq.parse_catalog(spark, sf001).collect()
    counts = {}
    for p in rows:
        counts[p[column]] = counts.get(p[column], 0) + 1
    want = canonical([(k, n, n / len(rows)) for k, n in counts.items()])
    assert canonical(spark_rows(cq.value_distribution(spark, sf001, column))) == want
