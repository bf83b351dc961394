"""Seeds, version activation, view registration and start-up checks."""

from __future__ import annotations

import datetime as dt
from gasledger.operators import dimensions as dims
from gasledger.operators import quality as q
from gasledger.plans import fact_loads as fl
from gasledger.plans import report_queries as rq


def test_activation_of_unknown_version_leaves_none_active(spark, sf001):
    versions = rq._t(spark, sf001, "dim_versiones")
    result = q.check_single_active(dims.activate_version(versions, 99)).first()
    assert result["activas"] == 0 and result["como_mucho_una"] and not result["exactamente_una"]
    twice = dims.activate_version(dims.activate_version(versions, 2), 2).collect()
    assert [r["activa"] for r in sorted(twice, key=lambda r: r["version_id"])] == [False, True, False, False]


def test_views_register_and_answer_sql(spark, sf001):
    names = rq.register_views(spark, sf001)
    assert {"v_emisiones_afolu", "v_valores_etf_decodificados", "v_cobertura_inventario"} <= set(names)
    n = spark.sql("SELECT count(*) AS n FROM v_cobertura_inventario").first()["n"]
    assert n == rq.coverage_view(spark, sf001).count()


def test_verify_warehouse_reports_five_checks(spark, sf001):
    rows = {r["check"]: (r["found"], r["expected"], r["ok"]) for r in fl.verify_warehouse(spark, sf001).collect()}
    assert rows == {
        "tablas_faltantes": (0, 0, True),
        "versiones": (4, 4, True),
        "departamentos": (17, 17, True),
        "nk_codigos": (7, 7, True),
        "version_activa": (1, 1, True),
    }


def test_missing_keys_ignores_extra_keys(spark):
    expected = spark.createDataFrame([("a",), ("b",)], "k string")
    actual = spark.createDataFrame([("b",), ("c",)], "k string")
    assert [r["k"] for r in q.missing_keys(expected, actual, ["k"]).collect()] == ["a"]


def test_stored_constraints_catch_planted_violations(spark):
    from gasledger.tables import SCHEMAS

    # Made-up rows: one valid category, one with level 7, one without a name.
    cats = spark.createDataFrame(
        [(1, "3", "Agricultura", 1, "x", None, None, True), (2, "3.A", "Agricultura", 7, "y", None, "3", True),
         (3, "3.B", "Agricultura", 2, None, None, "3", None)],
        SCHEMAS["dim_categorias_ipcc"],
    )
    got = sorted((r["tabla"], r["id"], r["regla"]) for r in q.stored_constraint_violations({"dim_categorias_ipcc": cats}).collect())
    assert got == [("dim_categorias_ipcc", 2, "nivel_check"), ("dim_categorias_ipcc", 3, "nombre_es_not_null")]


def test_reload_refuses_with_dependants_and_cascades(spark, sf001):
    import pytest
    from gasledger.plans.workspace import warehouse_from

    wh = warehouse_from(spark, sf001, ["dim_variables_etf", "fact_valores_etf"])
    before = wh.read("dim_variables_etf").count()
    new = wh.read("dim_variables_etf").limit(3)
    with pytest.raises(RuntimeError):
        wh.reload_table("dim_variables_etf", new)
    assert wh.read("dim_variables_etf").count() == before
    assert wh.reload_table("dim_variables_etf", new, cascade=True) == ["fact_valores_etf"]
    assert wh.read("dim_variables_etf").count() == 3 and wh.read("fact_valores_etf").count() == 0
