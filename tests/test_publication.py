"""National values, publication and checks of report values, on small invented tables with the expected rows written out."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from catalog_files import NOON, table, uid
from compare import canonical, spark_rows
from gasledger.operators import exchange as ex
from gasledger.operators import report_checks
from gasledger.plans import fact_loads, publication, report_queries
from gasledger.session import new_work_dir
from gasledger.sources import reports as rp
from gasledger.sources.warehouse import Warehouse
from gasledger.tables import read_table

VERSIONS = [{"version_id": 1, "nombre_version": "old", "anho_base_desde": 1990, "anho_base_hasta": 1992, "activa": False},
            {"version_id": 2, "nombre_version": "new", "anho_base_desde": 1990, "anho_base_hasta": 2000, "activa": True},
            {"version_id": 3, "nombre_version": "none", "anho_base_desde": 2001, "anho_base_hasta": 2000, "activa": False}]
DEPARTMENTS = [{"departamento_id": 1, "codigo_dep": "01", "nombre": "Norte"}, {"departamento_id": 2, "codigo_dep": "02", "nombre": "Sur"}]
CODES = {"3.A": 1, "3.B": 2, "3.C": 3}


def variable(i, code, measure="Activity Data", gas="CO2", unit="ha", **other):
    return {"variable_etf_id": i, "variable_uid": uid(i), "codigo_ipcc": code, "nombre_completo": str(i), "medida": measure,
            "gas_codigo": gas, "unidad": unit, "sector": "agriculture", "es_editable": True} | other


VARIABLES = [variable(1, "3.A"), variable(2, "3.A", "Implied emission factor"), variable(3, "3.B"), variable(4, "3.B"),
             variable(5, "3.C", "Emissions", unit="kt"), variable(6, "3.C", gas="CH4"), variable(7, "3.B", "Emissions"),
             variable(8, "3.B", "Implied emission factor")]


def fact(i, variable_id, year, version=2, kind="numeric", **value):
    return {"valor_etf_id": i, "version_id": version, "variable_etf_id": variable_id, "anho_id": year - 1989, "valor_tipo": kind,
            "origen": "manual", "cargado_en": NOON} | value


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    rows = {
        "dim_versiones": VERSIONS, "dim_departamentos": DEPARTMENTS, "dim_variables_etf": VARIABLES,
        "dim_categorias_ipcc": [{"categoria_id": i, "codigo_ipcc": c, "sector": "Agricultura", "nivel": 2, "nombre_es": c} for c, i in CODES.items()],
        "ref_nk_codigos": [{"codigo_nk": 16, "significado": "NA", "descripcion": "x"}],
        "fact_valores_etf": [fact(1, 1, 1995, valor_numerico=Decimal(1)), fact(2, 1, 1995, 1, valor_numerico=Decimal(1)),
                             fact(3, 77, 1995, valor_numerico=Decimal(1))],
        "fact_datos_actividad": [{"dato_actividad_id": 1, "version_id": 2, "anho_id": 6, "departamento_id": None, "categoria_id": 1,
                                  "tipo_dato": "dato_actividad", "valor": Decimal("0.5"), "unidad": "ha", "cargado_en": NOON}],
    }
    for name in (*publication.TABLES, "raw_sector_json"):
        wh.replace(name, table(spark, name, rows.get(name, [])))
    return wh


def staged(spark, *rows):
    """Staged spreadsheet rows (department, code, year, type, unit, value)."""
    names = ["departamento", "codigo_ipcc", "anho", "tipo_dato_actividad", "unidad_actividad", "dato_actividad"]
    return table(spark, "raw_datos_actividad", [
        dict(zip(names, r)) | {"id": k, "archivo_origen": "a.xlsx", "id_lote_carga": "one", "cargado_en": NOON} for k, r in enumerate(rows)])


ACTIVITY = [
    ("Norte", "3.A", 1995, "dato_actividad", "ha", Decimal("1.25")), ("Sur", "3.A", 1995, "dato_actividad", "ha", Decimal(2)),
    ("Norte", "3.A", 1996, "factor_emision", "ha", Decimal(7)), ("Sur", "3.A", 1996, "factor_emision", "ha", Decimal(7)),
    ("Sur", "3.C", 1996, "emision", "t", Decimal(3)),
    ("Norte", "3.C", 1996, "dato_actividad", "ha", Decimal(1)),
    ("Norte", "3.B", 1996, "dato_actividad", "ha", Decimal(1)),
    ("Norte", "3.B", 1997, "emision", "t", Decimal(1)), ("Sur", "3.B", 1997, "emision", "kt", Decimal(1)),
    ("Norte", "3.B", 1997, "factor_emision", "t", Decimal(1)), ("Sur", "3.B", 1997, "factor_emision", "t", Decimal(2)),
    ("Norte", "3.B", 1998, "emision", "t", None),
    ("Nowhere", "3.A", 1995, "dato_actividad", "ha", Decimal(9)),
]


def test_national_values_and_every_reason_to_reject(spark, warehouse):
    raw = staged(spark, *ACTIVITY)
    others = canonical(spark_rows(warehouse.read("fact_valores_etf").where("version_id <> 2")))
    states = []
    for _ in range(2):
        facts, rejected = publication.store_afolu_values(raw, warehouse, 2, "CO2", NOON)
        states.append(canonical(spark_rows(warehouse.read("fact_valores_etf"))))
    assert {(r["variable_etf_id"], r["anho_id"] + 1989, r["valor_numerico"]) for r in facts.collect()} == {
        (1, 1995, Decimal("3.75")), (2, 1996, Decimal(7)), (5, 1996, Decimal(3))}
    assert states[0] == states[1] and rejected == 6
    assert canonical(spark_rows(warehouse.read("fact_valores_etf").where("version_id <> 2"))) == others
    replaced = warehouse.read("fact_valores_etf").where("valor_etf_id = 1").first()
    assert (replaced["valor_numerico"], replaced["origen"]) == (Decimal("3.75"), "etl_afolu")

    audit = warehouse.read("log_pipeline").where("etapa = 'load_afolu_values'").orderBy("log_id").first()
    folder = json.loads(audit["detalle"])["extractos"]
    assert audit["resultado"] == "warning"
    rejects = {(r["codigo_ipcc"], r["tipo_dato"], r["motivo"]) for r in spark.read.csv(f"{folder}/rechazos", header=True).collect()}
    assert rejects == {("3.C", "dato_actividad", "missing"), ("3.B", "dato_actividad", "ambiguous"), ("3.B", "emision", "mixed_units"),
                       ("3.B", "factor_emision", "factor_conflict"), ("3.B", "emision", "no_value")}
    units = spark.read.csv(f"{folder}/unidades_distintas", header=True).collect()
    assert [(r["unidad"], r["unidad_variable"]) for r in units] == [("t", "kt")]


def report(spark, *values, version="new"):
    text = json.dumps({"version": {"metadata_ver": "1", "data_version": version}, "data": {"values": list(values)}})
    return table(spark, "raw_reportes_sector", [
        {"entrega_id": 1, "sector": "agriculture", "archivo_origen": "1.json", "contenido": text, "recibido_en": NOON}])


def number(variable_id, year, value):
    return {"variable_uid": uid(variable_id), "year": year, "type": "numeric", "number": value}


def test_publishing_twice_delivers_one_report(spark, warehouse):
    reports = report(spark, number(1, 1995, 100), number(7, 1991, 4.5), number(6, 2024, 1), number(99, 1991, 1))
    activity = staged(spark, *ACTIVITY[:5])
    others = canonical(spark_rows(warehouse.read("fact_valores_etf").where("version_id <> 2")))
    results = []
    for _ in range(2):
        results.append(canonical(spark_rows(publication.publish_version(reports, activity, warehouse, 2, "CO2", NOON))))
    values = {(r[0], r[1]): (r[3], r[-1]) for r in results[0]}
    assert values == {
        (uid(1), 1995): (Decimal("3.75"), "etl_afolu"), (uid(2), 1996): (7, "etl_afolu"), (uid(5), 1996): (3, "etl_afolu"),
        (uid(7), 1991): (Decimal("4.5"), "json_software"), (uid(6), 2024): (1, "json_software")}
    assert results[0] == results[1]
    assert canonical(spark_rows(warehouse.read("fact_valores_etf").where("version_id <> 2"))) == others

    stored = warehouse.read("json_generados").collect()
    assert [(r["version_id"], r["sector"], r["anho_desde"], r["anho_hasta"], r["estado"]) for r in stored] == [(2, "unified", 1991, 2024, "borrador")]
    delivered = json.loads(stored[0]["contenido"])["data"]["values"]
    assert [(v["variable_uid"], v["year"]) for v in delivered] == sorted(values)
    assert warehouse.read("raw_sector_json").count() == 1
    audit = warehouse.read("log_pipeline").where("etapa = 'publish_version'").orderBy("log_id").collect()
    assert [json.loads(r["detalle"])["informe_nuevo"] for r in audit] == [True, False]
    assert json.loads(audit[0]["detalle"])["valores_observados"] == 1 and audit[0]["resultado"] == "warning"

    publication.publish_version(report(spark, number(7, 1991, 5)), activity, warehouse, 2, "CO2", NOON)
    assert warehouse.read("json_generados").count() == 2


def test_appending_leaves_stored_facts_untouched(spark, warehouse, tmp_path):
    for name in ("dim_versiones", "dim_variables_etf", "fact_valores_etf"):
        warehouse.read(name).write.parquet(f"{tmp_path}/{name}.parquet")
    report(spark, number(1, 1995, 100), number(7, 1991, 4.5), number(6, 2024, 1)).write.parquet(f"{tmp_path}/raw_reportes_sector.parquet")
    before = {tuple(r) for r in warehouse.read("fact_valores_etf").collect()}
    after = {tuple(r) for r in fact_loads.append_value_facts_job(spark, str(tmp_path), 2).collect()}
    assert before < after
    assert sorted(r[:6] for r in after - before) == [(4, 2, 6, 35, "numeric", 1), (5, 2, 7, 2, "numeric", Decimal("4.5"))]


def test_each_rule_for_report_values(spark, warehouse):
    variables = table(spark, "dim_variables_etf", [variable(1, "x", nke_permitido=False), variable(2, "x", nke_permitido=None)])
    good = [fact(1, 2, 1990, kind="NK", valor_nk=16), fact(2, 9, 2000, kind="NK", valor_nk=16), fact(3, 1, 1995, valor_numerico=Decimal(0)),
            fact(4, 1, 1995, kind="dropdown", valor_dropdown=""), fact(5, 1, 2050, version=9, valor_numerico=Decimal(1)),
            fact(6, 1, 1995, kind="text", valor_nk=1, valor_dropdown="a")]
    bad = [(fact(11, 1, 1995, kind="NK", valor_nk=16), "nk_not_allowed"), (fact(12, 2, 1995, kind="NK", valor_nk=17), "nk_unknown"),
           (fact(13, 1, 1995), "payload_missing"), (fact(14, 1, 1995, valor_numerico=Decimal(1), valor_dropdown=""), "payload_stray"),
           (fact(15, 1, 2001, valor_numerico=Decimal(1)), "year_outside_series"), (fact(16, 1, 1989, valor_numerico=Decimal(1)), "year_outside_series")]
    facts = table(spark, "fact_valores_etf", [*good, *[row for row, _ in bad]])
    found = report_checks.validate_report_values(facts, variables, warehouse.read("dim_versiones"), warehouse.read("ref_nk_codigos"))
    assert {(r["valor_etf_id"], r["regla"]) for r in found.collect()} == {(row["valor_etf_id"], rule) for row, rule in bad}


def test_completeness_counts_years_once(spark, warehouse):
    versions = table(spark, "dim_versiones", [*VERSIONS, {"version_id": 4, "nombre_version": "long", "anho_base_desde": 1990, "anho_base_hasta": 2130}])
    variables = table(spark, "dim_variables_etf", [
        variable(1, "x"), variable(2, "x"), variable(3, "x"), variable(4, "x", sector=None), variable(5, "x", es_editable=None)])
    facts = [fact(k, 1, y, 1) for k, y in enumerate((1990, 1991, 1992, 1992, 1993))] + [fact(9, 2, 1990, 1), fact(10, 5, 1990, 1), fact(11, 4, 1980, 1)]
    facts += [fact(100 + y, 1, y, 4) for y in range(1990, 2131)] + [fact(999, 4, 2100, 4)]
    found = report_checks.report_completeness(table(spark, "fact_valores_etf", facts), variables, versions)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {
        (1, "agriculture"): (3, 1, 1, 1, 5), (1, None): (1, 0, 0, 1, 3), (2, "agriculture"): (3, 0, 0, 3, 33), (2, None): (1, 0, 0, 1, 11),
        (3, "agriculture"): (3, 0, 0, 3, 0), (3, None): (1, 0, 0, 1, 0), (4, "agriculture"): (3, 1, 0, 2, 282), (4, None): (1, 0, 1, 0, 140)}


def test_delivered_values_against_stored_ones(spark, warehouse):
    delivered = [fact(0, 1, y, valor_numerico=Decimal(y)) for y in range(1990, 1995)]
    delivered += [fact(0, 2, 1990, kind="NK"), fact(0, 2, 1991, kind="dropdown", valor_dropdown="a"), fact(0, 1, 1990, 1, valor_numerico=None)]
    stored = [fact(1, 1, 1990, valor_numerico=Decimal("1990.0"), valor_nk=3), fact(2, 1, 1991, valor_numerico=Decimal(5)),
              fact(3, 1, 1992, valor_numerico=Decimal(1992)), fact(4, 1, 1992, valor_numerico=Decimal(5)), fact(5, 1, 1993, kind="NK"),
              fact(6, 2, 1990, kind="NK"), fact(7, 2, 1991, kind="dropdown", valor_dropdown="A"), fact(8, 1, 1990, 1), fact(9, 1, 1999)]
    found = report_checks.reconcile_report_values(
        table(spark, "fact_valores_etf", delivered), table(spark, "fact_valores_etf", stored), warehouse.read("dim_variables_etf"))
    assert {tuple(r) for r in found.collect()} == {(2, "agriculture", 7, 2, 4, 1, False), (1, "agriculture", 1, 1, 0, 0, True)}


def test_one_pass_over_all_versions_gives_each_versions_facts(spark, sf001):
    elements = rp.report_elements(read_table(spark, sf001, "raw_reportes_sector"))
    variables, versions = read_table(spark, sf001, "dim_variables_etf"), read_table(spark, sf001, "dim_versiones")
    single = [spark_rows(ex.flatten_sector_values(elements, variables, v["version_id"], v["nombre_version"])[0]) for v in versions.collect()]
    together = spark_rows(ex.flatten_all_versions(elements, variables, versions))
    assert canonical(together) == canonical(sum(single, []))
    counts = report_queries.reconcile_report_values(spark, sf001).collect()
    assert sum(r["entregados"] for r in counts) == len(together)
    assert all(r["entregados"] == r["iguales"] + r["distintos"] + r["faltantes"] for r in counts)
