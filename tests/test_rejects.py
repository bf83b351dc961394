"""What loads refuse or report, on small invented tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gasledger.operators import quality as q
from gasledger.plans import catalog_loads, fact_loads, report_queries
from gasledger.plans.workspace import warehouse_from
from gasledger.sources import reports as rp
from gasledger.tables import SCHEMAS, read_table

NOON = dt.datetime(2025, 1, 1, 12)
UID = "0b7f6a52-3c1d-4e8f-9a10-5d2c7e4b9f31"


def _table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _report(version, *values):
    return json.dumps({"version": {"metadata_ver": "1", "data_version": version}, "data": {"values": list(values)}})


def _deliveries(spark, *texts):
    rows = [{"entrega_id": i, "sector": "energy", "archivo_origen": f"{i}.json", "contenido": t, "recibido_en": NOON}
            for i, t in enumerate(texts)]
    return _table(spark, "raw_reportes_sector", rows)


def test_only_texts_that_are_one_json_object_land(spark):
    good = ['{"a": 1}', ' \n{"data": {"values": [{"year": 1999}, {"year": 2003}]}} ', "{}"]
    bad = ['{"a": 1} xyz', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}], [{"b": 2}', "{'a': 1}", '{"a": 1',
           '{"a": NaN}', "[1]", "7", "", None]
    raw = _deliveries(spark, *good, *bad)
    landed = {r.entrega_id: (r.anho_desde, r.anho_hasta) for r in rp.land_sector_reports(raw).collect()}
    assert landed == {0: (None, None), 1: (1999, 2003), 2: (None, None)}
    assert {r.entrega_id for r in rp.unparseable_deliveries(raw).collect()} == set(range(3, 3 + len(bad)))


def test_merged_report_is_stored_under_its_own_version(spark, tmp_path):
    value = {"variable_uid": UID, "year": 2001, "type": "numeric", "number": 2.5}
    _deliveries(spark, _report("old", value)).write.parquet(f"{tmp_path}/raw_reportes_sector.parquet")
    versions = [{"version_id": 1, "nombre_version": "old", "activa": False}, {"version_id": 2, "nombre_version": "new", "activa": True}]
    _table(spark, "dim_versiones", versions).write.parquet(f"{tmp_path}/dim_versiones.parquet")
    stored = []
    keep = fact_loads.store_generated_report
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fact_loads, "store_generated_report", lambda wh, doc: stored.append(keep(wh, doc)) or stored[-1])
        merged = report_queries.merge_sector_reports(spark, str(tmp_path), "old").collect()
    assert [(r.variable_uid, r.year, float(r.valor_numerico), r.conflicto) for r in merged] == [(UID, 2001, 2.5, False)]
    assert [r.version_id for r in stored[0].collect()] == [1]
    with pytest.raises(ValueError, match="no report version"):
        report_queries.merge_sector_reports(spark, str(tmp_path), "unknown")


def test_unique_keys_of_several_columns(spark):
    facts = [(1, 1, 7, 1), (2, 1, 7, 1), (3, 1, 7, 2), (4, 1, None, 1), (5, 1, None, 1), (6, 2, 7, 1), (7, 1, 7, 1)]
    values = _table(spark, "fact_valores_etf", [
        {"valor_etf_id": i, "version_id": v, "variable_etf_id": x, "anho_id": y, "valor_tipo": "NK", "origen": "t"} for i, v, x, y in facts])
    activity = _table(spark, "fact_datos_actividad", [
        {"dato_actividad_id": i, "version_id": 1, "anho_id": 1, "departamento_id": d, "categoria_id": 1, "tipo_dato": "t", "unidad": "ha"}
        for i, d in [(1, 3), (2, 3), (3, None), (4, None)]])
    found = q.stored_constraint_violations({"fact_valores_etf": values, "fact_datos_actividad": activity})
    repeats = {(r.tabla, r.id) for r in found.collect() if r.regla.endswith("_unique")}
    assert repeats == {("fact_valores_etf", 2), ("fact_valores_etf", 7), ("fact_datos_actividad", 2)}

    rows = spark.createDataFrame([("a", 0, 1, 1), ("a", 1, 1, 1), ("a", 2, 1, 2), ("a", 3, 1, None), ("a", 4, 1, None)],
                                 "archivo string, pos int, k int, l int")
    stored = spark.createDataFrame([(1, 2), (None, 1)], "k int, l int")
    got = q.check_unique(rows, stored, ["k", "l"]).select("pos", "donde").collect()
    assert {tuple(r) for r in got} == {(1, "batch"), (2, "stored")}
    assert {tuple(r) for r in q.check_unique(rows, None, ["k", "l"]).select("pos", "donde").collect()} == {(1, "batch")}


def test_missing_required_value_stops_the_load(spark):
    rows = spark.createDataFrame([("x",), (None,)], "variable_uid string")
    with pytest.raises(PySparkException):
        q.require_not_null(rows, "variable_uid").collect()
    assert q.require_not_null(rows.dropna(), "variable_uid").count() == 1


def test_full_load_records_its_reconciliation(spark, sf001):
    wh = warehouse_from(spark, sf001, ["dim_variables_etf", "fact_valores_etf", "log_pipeline"])
    report = catalog_loads.load_catalog_full(
        spark, read_table(spark, sf001, "raw_catalogo_etf"), read_table(spark, sf001, "ref_roles_sector"), wh, cascade=True)
    detail = json.loads(report.audit.first().detalle)["conciliacion"]
    assert detail["almacenadas"] == report.loaded.count()
    assert detail["validas"] == report.decisions.count()
    assert detail["diferencia"] == -report.decisions.where("not cargada").count()


def test_queries_leave_nothing_cached(spark, sf001):
    spark.catalog.clearCache()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for query in (report_queries.merge_sector_reports, report_queries.normalize_activity, fact_loads.load_activity_facts_job):
        query(spark, sf001).where(F.lit(False)).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
