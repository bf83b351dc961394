"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from gasledger.plans import report_queries as rq


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("fact_valores_etf", "dim_versiones", "dim_variables_etf", "raw_datos_actividad"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


def test_approx_coverage_counts(spark, folder):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rq.approx_coverage_view(spark, folder).collect()}
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in _duck(folder, """
            SELECT v.nombre_version, var.sector, count(*), count(DISTINCT f.variable_etf_id)
            FROM fact_valores_etf f JOIN dim_versiones v USING (version_id)
            JOIN dim_variables_etf var USING (variable_etf_id)
            WHERE f.anho_id BETWEEN 1 AND 35 GROUP BY 1, 2""")
    }
    assert set(got) == set(exact)
    good = sum(got[k][0] == exact[k][0] and _within(got[k][1], exact[k][1]) and got[k][1] >= 1 for k in exact)
    assert good >= math.ceil(0.95 * len(exact))


def test_approx_municipalities(spark, folder):
    got = {r["departamento"]: (r["filas"], r["municipios"]) for r in rq.approx_municipalities(spark, folder).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in _duck(folder, """
            SELECT strip_accents(lower(trim(departamento))), count(*), count(DISTINCT lower(trim(municipio)))
            FROM raw_datos_actividad GROUP BY 1""")
    }
    assert set(got) == set(exact)
    good = sum(got[k][0] == exact[k][0] and _within(got[k][1], exact[k][1]) for k in exact if exact[k][1] > 0)
    assert good >= math.ceil(0.95 * sum(1 for k in exact if exact[k][1] > 0))


def test_value_quantiles_rank_error(spark, folder):
    got = rq.value_quantiles(spark, folder).collect()
    values = {}
    for r in _duck(folder, """
            SELECT f.version_id, var.sector, var.unidad, CAST(f.valor_numerico AS DOUBLE)
            FROM fact_valores_etf f JOIN dim_variables_etf var USING (variable_etf_id)
            WHERE f.valor_tipo = 'numeric' AND f.valor_numerico IS NOT NULL"""):
        values.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert {(r[0], r[1], r[2]) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r[0], r[1], r[2])])
        n = len(vs)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
