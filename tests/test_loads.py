"""Load properties: rows balance, reruns are idempotent, swaps are safe, and a
generated report flattens back to the facts it came from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import canonical, spark_rows
from gasledger.operators import exchange as ex
from gasledger.operators import facts as fx
from gasledger.operators.keys import max_id
from gasledger.plans import catalog_loads as loads
from gasledger.plans.workspace import warehouse_from
from gasledger.sources import reports as rp
from gasledger.tables import METADATA_VER, read_table

RUN = dt.datetime(2026, 1, 1, 12, 0, 0)


def _inputs(spark, folder):
    return read_table(spark, folder, "raw_catalogo_etf"), read_table(spark, folder, "ref_roles_sector")


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_full_load_balances_and_numbers_in_order(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "fact_valores_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    report = loads.load_catalog_full(spark, raw, roles, wh, cascade=True, run_at=RUN)
    m = report.metrics
    assert m["routed"] == m["loaded"] + m["quarantined"] + m["rejected"]
    stored = report.loaded.collect()
    assert len(stored) == m["loaded"]
    assert sorted(r["variable_etf_id"] for r in stored) == list(range(1, len(stored) + 1))
    assert len({r["variable_uid"] for r in stored}) == len(stored)
    assert {r["sector"] for r in stored} <= {"agriculture", "lulucf"}
    assert wh.read("fact_valores_etf").count() == 0
    audit = report.audit.first()
    assert audit["resultado"] == ("warning" if m["rejected"] else "ok")


def test_full_load_refuses_without_cascade_and_keeps_tables(spark, sf001):
    wh = warehouse_from(spark, sf001, ["dim_variables_etf", "fact_valores_etf", "log_pipeline"])
    before = canonical(spark_rows(wh.read("dim_variables_etf")))
    raw, roles = _inputs(spark, sf001)
    with pytest.raises(RuntimeError):
        loads.load_catalog_full(spark, raw, roles, wh, cascade=False, run_at=RUN)
    assert canonical(spark_rows(wh.read("dim_variables_etf"))) == before
    assert wh.read("fact_valores_etf").count() > 0


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_extend_catalog_rerun_appends_nothing(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    start = max_id(wh.read("dim_variables_etf"), "variable_etf_id")
    first = loads.extend_catalog(spark, raw, roles, wh, run_at=RUN).loaded.collect()
    assert first and min(r["variable_etf_id"] for r in first) == start + 1
    ids = sorted(r["variable_etf_id"] for r in first)
    assert ids == list(range(start + 1, start + 1 + len(ids)))
    after_first = wh.read("dim_variables_etf").count()
    second = loads.extend_catalog(spark, raw, roles, wh, run_at=RUN).loaded.count()
    assert second == 0
    assert wh.read("dim_variables_etf").count() == after_first
    uids = [r["variable_uid"] for r in wh.read("dim_variables_etf").collect()]
    assert len(uids) == len(set(uids))


def test_value_upsert_is_idempotent_and_leaves_other_versions(spark, sf001):
    wh = warehouse_from(spark, sf001, ["fact_valores_etf"])
    elements = rp.report_elements(read_table(spark, sf001, "raw_reportes_sector"))
    incoming, _ = ex.flatten_sector_values(elements, read_table(spark, sf001, "dim_variables_etf"), 3, "R-2022")
    others_before = canonical(spark_rows(wh.read("fact_valores_etf").filter("version_id <> 3")))
    for _ in range(2):
        stored = wh.read("fact_valores_etf")
        part = fx.upsert_value_facts(stored.filter("version_id = 3"), incoming, max_id(stored, "valor_etf_id"), RUN)
        wh.replace_partitions("fact_valores_etf", part, [3])
        if _ == 0:
            once = canonical(spark_rows(wh.read("fact_valores_etf")))
    assert canonical(spark_rows(wh.read("fact_valores_etf"))) == once
    assert canonical(spark_rows(wh.read("fact_valores_etf").filter("version_id <> 3"))) == others_before
    keys = wh.read("fact_valores_etf").groupBy("version_id", "variable_etf_id", "anho_id").count()
    assert keys.filter("count > 1").count() == 0
    ids = wh.read("fact_valores_etf").select("valor_etf_id")
    assert ids.distinct().count() == ids.count()


def test_generated_report_flattens_back_to_its_facts(spark, sf001):
    facts = read_table(spark, sf001, "fact_valores_etf")
    variables = read_table(spark, sf001, "dim_variables_etf")
    versions = read_table(spark, sf001, "dim_versiones")
    doc = ex.generate_report_json(facts, variables, versions, 3, ["energy"], "energy", METADATA_VER).first()
    import hashlib

    assert doc["checksum_sha256"] == hashlib.sha256(doc["contenido"].encode("utf-8")).hexdigest()
    raw = spark.createDataFrame(
        [(1, "gen.json", "energy", doc["contenido"], RUN)],
        "entrega_id bigint, archivo_origen string, sector string, contenido string, recibido_en timestamp",
    )
    back, rejects = ex.flatten_sector_values(rp.report_elements(raw), variables, 3, "R-2022")
    cols = ["variable_etf_id", "anho_id", "valor_tipo", "valor_numerico", "valor_nk", "valor_dropdown", "descripcion"]
    energy = variables.filter("sector = 'energy'").select("variable_etf_id")
    # Payload of the fact's own type only, as the document carries it.
    t = F.col("valor_tipo")
    want = facts.filter("version_id = 3").join(energy, "variable_etf_id").select(
        "variable_etf_id", "anho_id", "valor_tipo",
        F.when(t == "numeric", F.col("valor_numerico")).alias("valor_numerico"),
        F.when(t == "NK", F.col("valor_nk")).alias("valor_nk"),
        F.when(t == "dropdown", F.col("valor_dropdown")).alias("valor_dropdown"),
        "descripcion",
    ).filter(t.isin("numeric", "NK", "dropdown") & F.col("anho_id").between(1, 35))
    assert canonical(spark_rows(back.select(*cols))) == canonical(spark_rows(want))


def test_export_extract_round_trip(spark, sf001):
    from gasledger.plans.load_queries import export_extract_csv
    import brute_catalog as brute

    got = canonical(spark_rows(export_extract_csv(spark, sf001).select("archivo", "pos", "uid", "motivo")))
    rows = brute.quarantine(brute.routed(sf001))
    by_pos = {(r["archivo"], r["pos"]): r for r in brute.catalog_rows(sf001)}
    want = canonical(
        [(p["archivo"], str(p["pos"]), by_pos[(p["archivo"], p["pos"])]["el"].get("uid") or None, p["motivo"])
         for p in rows if p["motivo"] is not None]
    )
    assert got == want


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, sf001):
    from gasledger.plans.fact_loads import upsert_values_into

    elements = rp.report_elements(read_table(spark, sf001, "raw_reportes_sector"))
    incoming, _ = ex.flatten_sector_values(elements, read_table(spark, sf001, "dim_variables_etf"), 3, "R-2022")
    few = incoming.filter(F.col("variable_etf_id").isin(7, 8))

    wh = warehouse_from(spark, sf001, ["fact_valores_etf"])
    upsert_values_into(wh, incoming, 3, RUN)
    _, before = wh._manifest("fact_valores_etf")
    touched = upsert_values_into(wh, few, 3, RUN)
    _, after = wh._manifest("fact_valores_etf")
    assert touched == [7, 8]
    untouched_before = {e["path"] for e in before if e.get("bucket") not in (7, 8)}
    untouched_after = {e["path"] for e in after if e.get("bucket") not in (7, 8)}
    assert untouched_before == untouched_after

    full = warehouse_from(spark, sf001, ["fact_valores_etf"])
    for rows in (incoming, few):
        stored = full.read("fact_valores_etf")
        part = fx.upsert_value_facts(stored.filter("version_id = 3"), rows, max_id(stored, "valor_etf_id"), RUN)
        full.replace_partitions("fact_valores_etf", part, [3])
    cols = ["version_id", "variable_etf_id", "anho_id", "valor_tipo", "valor_numerico", "valor_nk", "valor_dropdown", "descripcion", "origen"]
    assert canonical(spark_rows(wh.read("fact_valores_etf").select(*cols))) == canonical(
        spark_rows(full.read("fact_valores_etf").select(*cols))
    )


def test_compaction_keeps_rows_and_lists_superseded_generations(spark, sf001):
    wh = warehouse_from(spark, sf001, ["log_pipeline"])
    for i in range(3):
        # Made-up audit rows, one append each.
        wh.append("log_pipeline", spark.createDataFrame(
            [(i + 1, "prueba", None, None, "ok", "m", "{}", 1, RUN, "u")], wh.read("log_pipeline").schema))
    before = canonical(spark_rows(wh.read("log_pipeline")))
    assert wh.superseded_generations("log_pipeline") == []
    wh.compact("log_pipeline")
    assert canonical(spark_rows(wh.read("log_pipeline"))) == before
    assert len(wh.superseded_generations("log_pipeline")) >= 3


def test_failed_write_leaves_table_intact(spark, sf001):
    wh = warehouse_from(spark, sf001, ["dim_variables_etf", "fact_valores_etf"])
    before_vars = canonical(spark_rows(wh.read("dim_variables_etf")))
    before_facts = canonical(spark_rows(wh.read("fact_valores_etf")))
    failing = wh.read("dim_variables_etf").withColumn(
        "medida", F.when(F.col("variable_etf_id") > 10, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("medida"))
    )
    with pytest.raises(Exception):
        wh.replace("dim_variables_etf", failing)
    failing_facts = wh.read("fact_valores_etf").withColumn(
        "origen", F.when(F.col("valor_etf_id") > 10, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("origen"))
    )
    with pytest.raises(Exception):
        wh.replace_partitions("fact_valores_etf", failing_facts.filter("version_id = 3"), [3])
    assert canonical(spark_rows(wh.read("dim_variables_etf"))) == before_vars
    assert canonical(spark_rows(wh.read("fact_valores_etf"))) == before_facts
