"""Continuous loads, fed in several files with a stop and restart in between,
end where the batch jobs end."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from catalog_files import NOON, catalog, roles as catalog_roles, table, uid, variable
from compare import canonical, spark_rows
from gasledger.operators import exchange as ex
from gasledger.operators import facts as fx
from gasledger.operators.keys import max_id
from gasledger.plans.workspace import warehouse_from
from gasledger.session import new_work_dir
from gasledger.sources import reports as rp
from gasledger.streaming import reports as sr
from gasledger.tables import read_table


def _land_in_parts(spark, folder, name, key, parts):
    """Copy a raw table into a landing folder as ``parts`` files split on ``key``."""
    landing = new_work_dir(spark, f"landing-{name}")
    df = read_table(spark, folder, name)
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        path = f"{landing}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return landing, paths


def test_report_stream_with_restart_equals_batch(spark, sf001):
    landing, _ = _land_in_parts(spark, sf001, "raw_reportes_sector", "entrega_id", 4)
    wh = warehouse_from(spark, sf001, ["dim_versiones", "dim_variables_etf", "fact_valores_etf", "raw_sector_json", "rechazos_valores"])
    sr.stream_sector_reports(spark, f"{landing}/part-00[01]/*.parquet", wh, 3).count()
    streamed = sr.stream_sector_reports(spark, f"{landing}/part-00[0123]/*.parquet", wh, 3)

    batch_wh = warehouse_from(spark, sf001, ["fact_valores_etf"])
    incoming, _ = ex.flatten_sector_values(
        rp.report_elements(read_table(spark, sf001, "raw_reportes_sector")),
        read_table(spark, sf001, "dim_variables_etf"), 3, "R-2022",
    )
    stored = batch_wh.read("fact_valores_etf")
    import datetime as dt

    part = fx.upsert_value_facts(stored.filter("version_id = 3"), incoming, max_id(stored, "valor_etf_id"), dt.datetime(2026, 1, 1))
    batch_wh.replace_partitions("fact_valores_etf", part, [3])
    cols = ["version_id", "variable_etf_id", "anho_id", "valor_tipo", "valor_numerico", "valor_nk", "valor_dropdown", "descripcion", "origen"]
    assert canonical(spark_rows(streamed.select(*cols))) == canonical(spark_rows(batch_wh.read("fact_valores_etf").select(*cols)))
    # Every stored row outside the streamed keys kept its id and load time.
    untouched = stored.join(incoming.select("version_id", "variable_etf_id", "anho_id"), ["version_id", "variable_etf_id", "anho_id"], "left_anti")
    streamed_rows = set(canonical(spark_rows(streamed.select(*untouched.columns))))
    assert set(canonical(spark_rows(untouched))) <= streamed_rows


def test_catalog_stream_with_restart_equals_incremental_load(spark, sf001):
    from gasledger.plans import catalog_loads as loads
    from gasledger.streaming import catalog as sc

    raw = read_table(spark, sf001, "raw_catalogo_etf")
    landing = new_work_dir(spark, "landing-catalog")
    first_arrival = raw.agg(F.min("recibido_en")).first()[0]
    raw.filter(F.col("recibido_en") == first_arrival).coalesce(1).write.parquet(f"{landing}/part-000")
    raw.filter(F.col("recibido_en") > first_arrival).coalesce(1).write.parquet(f"{landing}/part-001")
    roles = read_table(spark, sf001, "ref_roles_sector")

    wh = warehouse_from(spark, sf001, ["dim_variables_etf", "log_pipeline"])
    sc.stream_catalog_files(spark, f"{landing}/part-000/*.parquet", roles, wh).count()
    sc.stream_catalog_files(spark, f"{landing}/part-00[01]/*.parquet", roles, wh).count()

    batch_wh = warehouse_from(spark, sf001, ["dim_variables_etf", "log_pipeline"])
    loads.extend_catalog(spark, raw, roles, batch_wh)
    cols = [c for c in wh.read("dim_variables_etf").columns if c != "variable_etf_id"]
    assert canonical(spark_rows(wh.read("dim_variables_etf").select(*cols))) == canonical(
        spark_rows(batch_wh.read("dim_variables_etf").select(*cols))
    )
    ids = [r["variable_etf_id"] for r in wh.read("dim_variables_etf").collect()]
    assert len(ids) == len(set(ids))


def test_backlog_of_catalog_files_is_one_load(spark, tmp_path):
    from gasledger.streaming import catalog as sc

    landing = new_work_dir(spark, "landing-catalogs")
    other_spelling = variable(uid(1).upper(), sector="energy", node_uid="late")
    files = catalog(spark, [variable(2, sector="energy"), variable(1, sector="energy")], b"not compressed", [other_spelling, variable(3, sector="energy")])
    for k in range(3):
        files.filter(F.col("archivo") == f"{k}.json.xz").coalesce(1).write.mode("append").parquet(landing)

    def stream(files_per_batch):
        wh = warehouse_from(spark, str(tmp_path), ["dim_variables_etf", "log_pipeline"])
        added = sc.stream_catalog_files(spark, landing, catalog_roles(spark), wh, files_per_batch)
        return [tuple(r) for r in added.select("variable_etf_id", "variable_uid").orderBy("variable_etf_id").collect()], wh.read("log_pipeline").count()

    expected = [(1, uid(2)), (2, uid(1)), (3, uid(3))]
    assert stream(None) == (expected, 1)
    assert stream(1) == (expected, 3)


def test_backlog_of_reports_is_one_batch(spark, tmp_path):
    landing = new_work_dir(spark, "landing-reports")
    for k in range(3):
        values = [{"variable_uid": uid(1), "year": 2000 + year, "type": "numeric", "number": 10 * k + year} for year in (k, k + 1, -50)]
        text = json.dumps({"version": {"metadata_ver": "1", "data_version": "v"}, "data": {"values": values}})
        delivery = {"entrega_id": k, "sector": "energy", "archivo_origen": f"{k}.json", "contenido": text, "recibido_en": NOON}
        table(spark, "raw_reportes_sector", [delivery]).coalesce(1).write.mode("append").parquet(landing)

    def stream(files_per_batch):
        wh = warehouse_from(spark, str(tmp_path), ["fact_valores_etf", "raw_sector_json", "rechazos_valores"])
        wh.replace("dim_versiones", table(spark, "dim_versiones", [{"version_id": 1, "nombre_version": "v"}]))
        wh.replace("dim_variables_etf", table(spark, "dim_variables_etf", [{"variable_etf_id": 7, "variable_uid": uid(1)}]))
        before = len(wh._manifest("raw_sector_json")[1])
        facts = sr.stream_sector_reports(spark, landing, wh, 1, files_per_batch).collect()
        rejected = {(r.entrega_id, r.posicion, r.motivo) for r in wh.read("rechazos_valores").collect()}
        assert rejected == {(k, 2, "year") for k in range(3)} and wh.read("rechazos_valores").count() == 3
        assert wh.read("raw_sector_json").count() == 3
        return {(r.anho_id, int(r.valor_numerico)) for r in facts}, len(wh._manifest("raw_sector_json")[1]) - before

    expected = {(11, 0), (12, 11), (13, 22), (14, 23)}
    assert stream(None) == (expected, 1)
    assert stream(1) == (expected, 3)
