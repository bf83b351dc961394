"""Catalog queries over one small invented catalog, with the expected rows written out."""

from __future__ import annotations

import pytest

from catalog_files import catalog, roles, table, uid, variable
from gasledger.plans import catalog_queries as cq
from gasledger.plans import load_queries as lq
from gasledger.tables import METADATA_VER

CATTLE = "[3.A. Cattle][all][Emissions][CH₄][total][kt]"
FIRST = [
    variable(1, CATTLE),
    variable(2, "[3.A. Cattle][all][Activity Data][no gas][stock][head]", is_editable=False, node_uid="{" + uid(50).upper() + "}"),
    variable("bad-1", "[4.A]", "lulucf"),
    variable(None, None, "lulucf", node_uid="n/a"),
    variable(1, "again", node_uid=uid(51)),
    variable(3, "[1.A][fuel][Emissions][CO₂][total][kt]", "energy"),
    variable(4, "[5] nobody's", "unknown"),
    variable(5, "plain text", "lulucf", is_calculated=True, node_uid="n/a"),
]
SECOND = [variable(6, CATTLE, "energy"), variable(uid(3).upper(), "third", "energy"), variable(9, "stored", "energy"), variable(7, CATTLE, node_uid="")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    tables = {
        "raw_catalogo_etf": catalog(spark, FIRST, b"not compressed", SECOND),
        "ref_roles_sector": roles(spark),
        "dim_variables_etf": table(spark, "dim_variables_etf", [
            {"variable_etf_id": 70, "variable_uid": uid(9), "nombre_completo": "stored", "medida": "stored", "sector": "energy"}]),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_header_of_each_readable_file(spark, folder):
    found = {r["archivo"]: r for r in cq.catalog_header(spark, folder).collect()}
    assert {k: tuple(v)[1:] for k, v in found.items()} == {
        "0.json.xz": ("v0", "2024-05-01", 8), "2.json.xz": ("v2", "2024-05-01", 4)}


def test_counts_of_parsed_rows(spark, folder):
    assert rows(cq.parse_stats(spark, folder), "total", "con_codigo", "sin_codigo", "editables", "calculadas", "medida_fallback") == [(7, 4, 3, 6, 1, 4)]


def test_node_uids_that_cleaning_turned_to_null(spark, folder):
    assert rows(cq.uuid_cleanup_stats(spark, folder), "nulos_antes", "nulos_despues", "normalizados_a_null") == [(1, 3, 2)]


def test_most_frequent_measures(spark, folder):
    expected = [(1, "Sin clasificar", 3), (2, "Emissions", 2), (3, "4.A", 1), (4, "Activity Data", 1)]
    assert sorted(rows(cq.top_measures(spark, folder), "rango", "medida", "n")) == expected
    assert sorted(rows(cq.top_measures(spark, folder, 3), "rango", "medida", "n")) == expected[:3]


def test_first_coded_variables_in_source_order(spark, folder):
    found = rows(cq.preview_coded(spark, folder), "rango", "codigo_ipcc", "medida", "gas_codigo", "unidad", "es_editable", "variable_uid")
    assert found == [
        (1, "3.A", "Emissions", "CH4", "kt", True, uid(1)), (2, "3.A", "Activity Data", None, "head", False, uid(2)),
        (3, "4.A", "4.A", None, "4.A", True, "bad-1"), (4, "3.A", "Emissions", "CH4", "kt", True, uid(7))]
    assert rows(cq.preview_coded(spark, folder, 2), "variable_uid") == [(uid(1),), (uid(2),)]


def test_integrity_counts_overlap(spark, folder):
    assert dict(rows(cq.integrity_report(spark, folder))) == {
        "variable_uid_nulo": 1, "nombre_completo_nulo": 0, "medida_nulo": 0, "sector_nulo": 0, "variable_uid_invalido": 2,
        "node_uid_invalido": 3, "duplicado": 1, "ya_almacenado": 1}


def test_rows_conform_to_the_stored_table(spark, folder):
    found = {r["variable_uid"]: r.asDict() for r in cq.conform_schema(spark, folder).where("variable_uid is not null and nombre_completo <> 'again'").collect()}
    assert set(found) == {uid(n) for n in (1, 2, 3, 5, 6, 7, 9)}
    assert found[uid(2)] == {
        "variable_uid": uid(2), "codigo_ipcc": "3.A", "nombre_completo": FIRST[1]["name"], "medida": "Activity Data", "gas_codigo": None,
        "parametro": "stock", "unidad": "head", "sector": "agriculture", "es_calculada": False, "es_editable": False, "nke_permitido": True,
        "node_uid": uid(50), "metadata_ver": METADATA_VER}


def test_one_bad_row_never_loses_its_batch(spark, folder):
    found = {(r["archivo"], r["pos"]): (r["variable_uid"], r["cargada"], r["error"]) for r in lq.load_with_rejects(spark, folder).collect()}
    assert found == {("0.json.xz", 5): (uid(3), True, None), ("2.json.xz", 0): (uid(6), True, None),
                     ("2.json.xz", 1): (uid(3), False, "variable_uid_unique")}
