"""Bringing stored variables up to date with a catalog, on made-up variables with the expected rows written out."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from catalog_files import catalog, roles, table, uid, variable
from compare import canonical, spark_rows
from gasledger.operators import drift
from gasledger.operators import quality as q
from gasledger.plans import catalog_loads, load_queries
from gasledger.plans.workspace import warehouse_from
from gasledger.session import new_work_dir
from gasledger.sources.warehouse import Warehouse, read_csv_extract
from gasledger.tables import read_table

OLD = {"codigo_ipcc": "3.A", "nombre_completo": "[3.A. Cattle][x][Emissions][CH₄][total][kt]", "medida": "Emissions", "gas_codigo": "CH4",
       "parametro": "total", "unidad": "kt", "sector": "agriculture", "es_calculada": False, "es_editable": True, "nke_permitido": True,
       "node_uid": None, "metadata_ver": "1.30.4"}


def stored(n, i, **changed):
    return {"variable_etf_id": i, "variable_uid": uid(n)} | OLD | changed


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.replace("dim_variables_etf", table(spark, "dim_variables_etf", [
        stored(1, 10),
        stored(2, 40, unidad="t", es_editable=False),
        stored(3, 7, nombre_completo="gone"),
        stored(4, 8, metadata_ver="1.20"),
        stored(5, 9, node_uid=uid(99)),
    ]))
    wh.replace("log_pipeline", table(spark, "log_pipeline", []))
    return wh


def last_audit(wh):
    return wh.read("log_pipeline").orderBy(F.desc("log_id")).first()


def today(spark):
    return catalog(
        spark,
        [variable(7), variable(2), variable(1), variable("bad-1"), variable(None), variable(1, "again"), variable(6, sector="nobody")],
        b"not compressed",
        [variable(4), variable(5), variable(uid(7).upper(), "other spelling"), variable(6, "[1. Fuel]", "energy", is_editable=None)],
    )


def test_ids_stay_attributes_follow_and_retired_variables_remain(spark, warehouse):
    catalog_loads.refresh_catalog(spark, today(spark), roles(spark), warehouse)
    audit = last_audit(warehouse)
    found = {r["variable_uid"]: r.asDict() for r in warehouse.read("dim_variables_etf").collect()}
    new = {"codigo_ipcc": "1.", "nombre_completo": "[1. Fuel]", "medida": "1. Fuel", "gas_codigo": None, "parametro": None,
           "unidad": "1. Fuel", "sector": "energy", "es_editable": None}
    expected = [stored(1, 10), stored(2, 40), stored(3, 7, nombre_completo="gone"), stored(4, 8), stored(5, 9), stored(7, 41), stored(6, 42, **new)]
    assert found == {r["variable_uid"]: r for r in expected}

    detail = json.loads(audit["detalle"])
    assert {k: detail[k] for k in ("nuevas", "cambiadas", "retiradas", "iguales", "filas_en_cuarentena", "archivos_fallidos")} == {
        "nuevas": 2, "cambiadas": 2, "retiradas": 1, "iguales": 2, "filas_en_cuarentena": 3, "archivos_fallidos": 1}
    assert audit["resultado"] == "ok"
    quarantine = read_csv_extract(spark, detail["extractos"]["cuarentena"], load_queries.EXTRACT_COLUMNS)
    assert sorted(r["motivo"] for r in quarantine.collect()) == ["duplicate", "malformed", "null"]


def test_a_second_run_changes_nothing(spark, warehouse):
    catalog_loads.refresh_catalog(spark, today(spark), roles(spark), warehouse)
    once = canonical(spark_rows(warehouse.read("dim_variables_etf")))
    catalog_loads.refresh_catalog(spark, today(spark), roles(spark), warehouse)
    assert canonical(spark_rows(warehouse.read("dim_variables_etf"))) == once
    assert json.loads(last_audit(warehouse)["detalle"])["filas_reescritas"] == 0


def test_a_failed_run_leaves_the_old_table(spark, warehouse, monkeypatch):
    before = canonical(spark_rows(warehouse.read("dim_variables_etf")))
    numbered = drift.number_new_variables

    def failing(merged, last_id):
        broken = F.when(F.col("variable_etf_id") > 40, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("medida"))
        return numbered(merged, last_id).withColumn("medida", broken)

    monkeypatch.setattr(drift, "number_new_variables", failing)
    with pytest.raises(PySparkException):
        catalog_loads.refresh_catalog(spark, today(spark), roles(spark), warehouse)
    assert canonical(spark_rows(warehouse.read("dim_variables_etf"))) == before


def test_drift_names_changed_attributes(spark, warehouse):
    parsed = spark.createDataFrame(
        [("f", 0, *[stored(1, 0)[c] for c in ("variable_uid", *drift.COMPARED)]),
         ("f", 1, *[stored(2, 0, gas_codigo=None)[c] for c in ("variable_uid", *drift.COMPARED)]),
         ("f", 2, *[stored(8, 0)[c] for c in ("variable_uid", *drift.COMPARED)])],
        "archivo string, pos int, variable_uid string, codigo_ipcc string, nombre_completo string, medida string, gas_codigo string, "
        "parametro string, unidad string, sector string, es_calculada boolean, es_editable boolean, nke_permitido boolean, node_uid string")
    found = {r["variable_uid"]: (r["estado"], r["cambios"]) for r in drift.catalog_drift(parsed, warehouse.read("dim_variables_etf")).collect()}
    retired = {uid(n): ("retirada", []) for n in (3, 4, 5)}
    assert found == retired | {uid(1): ("igual", []), uid(2): ("cambiada", ["es_editable", "gas_codigo", "unidad"]), uid(8): ("nueva", [])}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_value_facts_keep_their_variable(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    before, after = read_table(spark, folder, "dim_variables_etf"), load_queries.refresh_catalog(spark, folder)
    old, new = ({r["variable_etf_id"]: r["variable_uid"] for r in t.collect()} for t in (before, after))
    assert old.items() <= new.items() and len(set(new.values())) == len(new)
    assert all(i > max(old) for i in new.keys() - old.keys())


def test_total_against_the_known_size(spark, sf001):
    wh = warehouse_from(spark, sf001, ["dim_variables_etf", "log_pipeline"])
    catalog_loads.extend_catalog(spark, read_table(spark, sf001, "raw_catalogo_etf"), read_table(spark, sf001, "ref_roles_sector"), wh)
    n = wh.read("dim_variables_etf").count()
    assert [tuple(r) for r in load_queries.reconcile_catalog_total(spark, sf001, n + 3).collect()] == [(n, n + 3, -3, False)]
    assert [tuple(r) for r in q.reconcile_total(wh.read("dim_variables_etf"), n).collect()] == [(n, n, 0, True)]


def test_values_of_retired_variables_move_to_their_successor(spark, warehouse):
    """Variables 21 to 25 are retired; 31 took the name of 21 and 25, 32 that of 22, and both 33 and 34 that of 23."""
    names = {21: "[1. a]", 25: "[1. a]", 22: "[1. b]", 23: "[1. c]", 24: "[1. d]", 31: "[1. a]", 32: "[1. b]", 33: "[1. c]", 34: "[1. c]"}
    warehouse.replace("dim_variables_etf", table(spark, "dim_variables_etf", [
        stored(n, n, nombre_completo=names[n]) for n in (21, 22, 23, 24, 25, 32)]))
    rows = [(1, 21, 1), (2, 25, 1), (3, 21, 2), (4, 22, 1), (5, 32, 1), (6, 22, 2), (7, 23, 1), (8, 24, 1)]
    warehouse.replace("fact_valores_etf", table(spark, "fact_valores_etf", [
        {"valor_etf_id": i, "version_id": 1, "variable_etf_id": v, "anho_id": y, "valor_tipo": "NK", "valor_nk": i, "origen": "t"} for i, v, y in rows]
        + [{"valor_etf_id": 9, "version_id": 2, "variable_etf_id": 22, "anho_id": 1, "valor_tipo": "NK", "valor_nk": 9, "origen": "t"}]))
    files = catalog(spark, [variable(n, names[n], "energy") for n in (31, 32, 33, 34)])

    found = catalog_loads.replace_retired_variables(spark, files, roles(spark), warehouse).collect()
    assert {r["valor_etf_id"]: (r["uid_retirada"], r["uid_sucesora"], r["estado"]) for r in found} == {
        1: (uid(21), uid(31), "movida"), 2: (uid(25), uid(31), "ocupada"), 3: (uid(21), uid(31), "movida"), 4: (uid(22), uid(32), "ocupada"),
        6: (uid(22), uid(32), "movida"), 7: (uid(23), None, "ambigua"), 8: (uid(24), None, "sin_sucesora"), 9: (uid(22), uid(32), "movida")}
    assert last_audit(warehouse)["resultado"] == "warning"

    variables = {r["variable_etf_id"]: r["variable_uid"] for r in warehouse.read("dim_variables_etf").collect()}
    after = {r["valor_etf_id"]: (variables[r["variable_etf_id"]], r["valor_nk"]) for r in warehouse.read("fact_valores_etf").collect()}
    moved = {1: 31, 3: 31, 6: 32, 9: 32}
    assert after == {i: (uid(moved.get(i, v)), i) for i, v, _ in [*rows, (9, 22, 1)]}
    again = catalog_loads.replace_retired_variables(spark, files, roles(spark), warehouse)
    assert again.where("estado = 'movida'").count() == 0
