"""Report tables, key checks, gap filling and land areas, on small invented tables with the expected rows written out."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from catalog_files import NOON, table
from compare import canonical, spark_rows
from gasledger.operators import analytics, quality
from gasledger.plans import fact_loads
from gasledger.session import new_work_dir
from gasledger.sources.warehouse import Warehouse

CATEGORIES = [{"categoria_id": i, "codigo_ipcc": c, "codigo_padre": p, "sector": s, "nivel": c.count(".") + 1, "nombre_es": c}
              for i, c, p, s in [(1, "3", None, "Agricultura"), (2, "3.A", "3", "Agricultura"), (3, "3.A.1", "3.A", "Agricultura"), (4, "4", None, "UTCUTS")]]


def activity(i, year, value, category=3, department=1, unit="ha", kind="dato_actividad", version=1, **other):
    return {"dato_actividad_id": i, "version_id": version, "anho_id": year - 1989, "departamento_id": department, "categoria_id": category,
            "tipo_dato": kind, "valor": None if value is None else Decimal(value), "unidad": unit, "cargado_en": NOON} | other


def value(i, variable_id, year, version=1, kind="numeric", **payload):
    return {"valor_etf_id": i, "version_id": version, "variable_etf_id": variable_id, "anho_id": year - 1989, "valor_tipo": kind, "origen": "t"} | payload


def test_repeated_keys_name_the_row_that_stands(spark):
    tables = {
        "dim_departamentos": table(spark, "dim_departamentos", [
            {"departamento_id": 3, "codigo_dep": "01", "nombre": "Sur"}, {"departamento_id": 1, "codigo_dep": "01", "nombre": "sur"},
            {"departamento_id": 2, "codigo_dep": None, "nombre": "Sur"}, {"departamento_id": 4, "codigo_dep": None, "nombre": "Este"}]),
        "fact_datos_actividad": table(spark, "fact_datos_actividad", [
            activity(5, 1990, 1), activity(6, 1990, 2), activity(7, 1990, 3), activity(8, 1990, 1, department=None), activity(9, 1990, 1, department=None)]),
    }
    assert {tuple(r) for r in quality.stored_key_conflicts(tables).collect()} == {
        ("dim_departamentos", "codigo_dep", 3, 1), ("dim_departamentos", "nombre", 3, 2),
        ("fact_datos_actividad", "version_id,anho_id,departamento_id,categoria_id,tipo_dato", 6, 5),
        ("fact_datos_actividad", "version_id,anho_id,departamento_id,categoria_id,tipo_dato", 7, 5)}


def test_hectares_against_land_registers(spark):
    facts = table(spark, "fact_datos_actividad", [
        activity(1, 1990, 60), activity(2, 1990, 100, category=2), activity(3, 1990, 40, category=2, department=2), activity(4, 1990, 5, unit="km2"),
        activity(5, 1990, 900, category=1), activity(6, 1991, 7, category=1), activity(7, 1992, 1, kind="emision")])
    areas = table(spark, "ref_superficie_sector", [
        {"superficie_id": i, "version_id": 1, "anho_id": y, "sector": s, "superficie_ha": a and Decimal(a)}
        for i, y, s, a in [(1, 1, "Agricultura", 60), (2, 1, "Agricultura", 20), (3, 1, "Agricultura", None), (4, 3, "UTCUTS", 5)]])
    found = analytics.sum_area_vs_total(facts, table(spark, "dim_categorias_ipcc", CATEGORIES), areas, 5.0)
    got = {(r["anho_id"], r["sector"]): (r["hectareas"], r["total_referencia"], r["valor_obtenido"], r["aprobado"]) for r in found.collect()}
    assert got == {(1, "Agricultura"): (100, 80, 25.0, False), (2, "Agricultura"): (7, None, None, None), (3, "UTCUTS"): (None, 5, None, None)}


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    rows = {
        "dim_departamentos": [{"departamento_id": 1, "codigo_dep": "01", "nombre": "Norte"}], "dim_categorias_ipcc": CATEGORIES,
        "fact_datos_actividad": [
            activity(1, 1990, 10), activity(2, 1992, None), activity(3, 1994, 30), activity(4, 1994, 50), activity(5, 1996, 1, unit="km2"),
            activity(6, 1990, 1, department=None), activity(7, 1992, 2, department=None), activity(8, 1990, 5, version=2), activity(9, 1999, 5, version=2)],
    }
    for name in fact_loads.ACTIVITY_TABLES:
        wh.replace(name, table(spark, name, rows.get(name, [])))
    return wh


def test_missing_years_are_interpolated_and_stored(spark, warehouse):
    raw = table(spark, "raw_datos_actividad", [
        {"id": 1, "archivo_origen": "a", "id_lote_carga": "x", "cargado_en": NOON, "anho": 1998, "departamento": "Norte", "codigo_ipcc": "3.A.1",
         "tipo_dato_actividad": "dato_actividad", "unidad_actividad": "km2", "dato_actividad": Decimal(3)}])
    others = canonical(spark_rows(warehouse.read("fact_datos_actividad").where("version_id = 2")))
    filled = fact_loads.fill_activity_gaps(raw, warehouse, 1, NOON).collect()
    assert {(r["departamento_id"], r["anho_id"] + 1989): (r["valor"], r["unidad"], r["metodo_empalme"]) for r in filled} == {
        (1, 1991): (20.0, "ha", "interpolacion"), (1, 1992): (30.0, "ha", "interpolacion"), (1, 1993): (40.0, "ha", "interpolacion"),
        (1, 1997): (2.0, "km2", "interpolacion"), (None, 1991): (1.5, "ha", "interpolacion")}
    after = warehouse.read("fact_datos_actividad")
    once = canonical(spark_rows(after))
    stored = {r["dato_actividad_id"]: (r["valor"], r["metodo_empalme"]) for r in after.where("dato_actividad_id < 8").collect()}
    assert stored == {1: (10, None), 2: (30, "interpolacion"), 3: (30, None), 4: (50, None), 5: (1, None), 6: (1, None), 7: (2, None)}
    detail = json.loads(warehouse.read("log_pipeline").where("etapa = 'fill_activity_gaps'").first()["detalle"])
    assert (detail["rellenados"], detail["huecos_abiertos"]) == (5, 1)

    fact_loads.fill_activity_gaps(raw, warehouse, 1, NOON)
    assert canonical(spark_rows(warehouse.read("fact_datos_actividad"))) == once
    assert canonical(spark_rows(warehouse.read("fact_datos_actividad").where("version_id = 2"))) == others
