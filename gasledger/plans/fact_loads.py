"""Fact loads: sector reports into value facts, spreadsheets into activity facts.

Both loads are idempotent: they land their input, compute one version's new
partition contents by insert-or-update on the natural key, swap only that
partition in, write rejects and append an audit row.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import activity as act
from gasledger.operators import activity_series as series
from gasledger.operators import exchange as ex
from gasledger.operators import facts as fx
from gasledger.operators.keys import number_in_order
from gasledger.plans.audit import append_audit_log, outcome
from gasledger.plans.workspace import warehouse_from
from gasledger.session import write_through
from gasledger.sources import reports as rp
from gasledger.sources.warehouse import Warehouse, export_csv
from gasledger.tables import BUCKETS, EXPECTED_SEED_ROWS, read_table, table_exists


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _version_name(versions: DataFrame, version_id: int) -> str | None:
    row = versions.filter(F.col("version_id") == version_id).select("nombre_version").first()
    return row["nombre_version"] if row else None


def upsert_values_into(wh: Warehouse, incoming: DataFrame, version_id: int, loaded_at: dt.datetime) -> list[int]:
    """Upsert one version's incoming value facts, rewriting only touched buckets.

    The buckets are hash buckets of the variable id (a bounded list of ints);
    only those buckets of the version partition are read, merged and swapped.
    Returns the buckets rewritten.
    """
    name = "fact_valores_etf"
    column, count = BUCKETS[name]
    touched = sorted(r[0] for r in incoming.select(F.pmod(F.col(column), F.lit(count))).distinct().collect())
    if not touched:
        return []
    start = wh.max_id(name)
    mine = wh.read(name, partitions=[version_id], buckets=touched)
    part = fx.upsert_value_facts(mine, incoming, start, loaded_at)
    wh.replace_partitions(name, part, [version_id], buckets=touched)
    return touched


def stage_reports(wh: Warehouse, raw_reports: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Append deliveries not yet staged; a repeated run stages nothing new."""
    landed = rp.land_sector_reports(raw_reports, parsed)
    staged = wh.read("raw_sector_json").select("entrega_id")
    wh.append("raw_sector_json", landed.join(staged, "entrega_id", "left_anti"))
    return wh.read("raw_sector_json")


def load_sector_values(spark: SparkSession, raw_reports: DataFrame, wh: Warehouse, version_id: int, run_at: dt.datetime | None = None) -> DataFrame:
    """Land reports, flatten them for one version and upsert its value facts."""
    store_sector_values(raw_reports, wh, version_id, run_at)
    return wh.read("fact_valores_etf")


def store_sector_values(raw_reports: DataFrame, wh: Warehouse, version_id: int, run_at: dt.datetime | None = None) -> int:
    """What ``load_sector_values`` does; returns the number of rejected values."""
    started = time.monotonic()
    run_at = run_at or _now()
    # Documents are parsed once and feed both the staging and the flattening.
    parsed = write_through(rp.parse_reports(raw_reports), "reports")
    stage_reports(wh, raw_reports, parsed)
    name = _version_name(wh.read("dim_versiones"), version_id)
    elements = rp.report_elements(raw_reports, parsed)
    facts_in, rejects = ex.flatten_sector_values(elements, wh.read("dim_variables_etf"), version_id, name)
    # The incoming facts feed the upsert, the counts and the audit; keep them in
    # the shared checkpoint folder so a lost executor cannot change them midway.
    facts_in = facts_in.checkpoint(eager=True)
    rejects = write_through(rejects, "rejects")
    upsert_values_into(wh, facts_in, version_id, run_at)
    n_rejects = rejects.count()
    export_csv(rejects, f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-valores-{uuid.uuid4().hex[:8]}/rechazos")
    n_in = facts_in.count()
    append_audit_log(
        wh, "load_sector_values", outcome(n_rejects), f"{n_in} values upserted for version {version_id}, {n_rejects} rejected",
        {"version_id": version_id, "valores": n_in, "rechazos": n_rejects, "tiempo_seg": round(time.monotonic() - started, 3)},
        run_at, version_id=version_id, duracion_ms=int((time.monotonic() - started) * 1000),
    )
    return n_rejects


def load_activity_facts(spark: SparkSession, raw: DataFrame, wh: Warehouse, version_id: int, run_at: dt.datetime | None = None) -> DataFrame:
    """Normalize staged spreadsheets for one version and upsert its activity facts."""
    store_activity_facts(raw, wh, version_id, run_at)
    return wh.read("fact_datos_actividad")


def store_activity_facts(raw: DataFrame, wh: Warehouse, version_id: int, run_at: dt.datetime | None = None) -> int:
    """What ``load_activity_facts`` does; returns the number of rejected rows."""
    started = time.monotonic()
    run_at = run_at or _now()
    resolved = write_through(act.resolve_rows(raw, wh.read("dim_departamentos"), wh.read("dim_categorias_ipcc")), "resolved")
    facts_in, rejects = act.normalize_resolved(resolved, version_id)
    facts_in = facts_in.checkpoint(eager=True)
    rejects = write_through(rejects, "rejects")
    stored = wh.read("fact_datos_actividad")
    start = wh.max_id("fact_datos_actividad")
    batch = str(uuid.uuid5(uuid.NAMESPACE_URL, f"activity/{version_id}/{run_at.isoformat()}"))
    part = fx.upsert_activity_facts(stored.filter(F.col("version_id") == version_id), facts_in, start, batch, run_at)
    wh.replace_partitions("fact_datos_actividad", part, [version_id])
    n_rejects = rejects.count()
    export_csv(rejects, f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-actividad-{uuid.uuid4().hex[:8]}/rechazos")
    n_in = facts_in.count()
    append_audit_log(
        wh, "load_activity_facts", outcome(n_rejects), f"{n_in} activity facts upserted for version {version_id}, {n_rejects} rows rejected",
        {"version_id": version_id, "hechos": n_in, "rechazos": n_rejects, "tiempo_seg": round(time.monotonic() - started, 3)},
        run_at, version_id=version_id, duracion_ms=int((time.monotonic() - started) * 1000),
    )
    return n_rejects


def fill_activity_gaps(raw: DataFrame, wh: Warehouse, version_id: int, run_at: dt.datetime | None = None) -> DataFrame:
    """Load one version's activity data, then fill missing years inside each series; returns the filled values.

    Gaps between different units stay open and are listed in an extract. Known values don't change.
    """
    started, run_at = time.monotonic(), run_at or _now()
    rejected = store_activity_facts(raw, wh, version_id, run_at)
    name = "fact_datos_actividad"
    stored = wh.read(name, partitions=[version_id])
    spans = write_through(series.gaps(stored), "gaps")
    filled = write_through(series.interpolate(spans), "filled")
    n_filled = filled.count()
    if n_filled:
        batch = str(uuid.uuid5(uuid.NAMESPACE_URL, f"gaps/{version_id}/{run_at.isoformat()}"))
        incoming = filled.withColumn("valor", F.col("valor").cast("decimal(38,18)"))
        part = fx.upsert_activity_facts(stored, incoming, wh.max_id(name), batch, run_at, series.METHOD)
        wh.replace_partitions(name, part, [version_id])
    still_open = spans.filter(~series.same_unit())
    folder = f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-huecos-{uuid.uuid4().hex[:8]}"
    n_open = still_open.count()
    export_csv(still_open, f"{folder}/huecos_abiertos", rows=n_open)
    elapsed = time.monotonic() - started
    append_audit_log(
        wh, "fill_activity_gaps", outcome(rejected), f"{n_filled} values filled for version {version_id}, {n_open} gaps left open",
        {"version_id": version_id, "rellenados": n_filled, "huecos_abiertos": n_open, "extractos": folder, "tiempo_seg": round(elapsed, 3)},
        run_at, version_id=version_id, duracion_ms=int(elapsed * 1000),
    )
    return filled


def append_quality_rows(wh: Warehouse, rows: DataFrame, run_at: dt.datetime | None = None) -> None:
    """Append indicator rows to the quality-control table with new ids."""
    start = wh.max_id("control_calidad")
    numbered = number_in_order(rows, ["version_id", "anho_id"], "control_id", start, bucket=[F.col("version_id"), F.col("anho_id")])
    wh.append(
        "control_calidad",
        numbered.withColumn("observacion", F.lit(None).cast("string")).withColumn("evaluado_en", F.lit(run_at or _now())),
    )


def store_generated_report(wh: Warehouse, doc: DataFrame, generated_by: str = "gasledger") -> DataFrame:
    """Append a generated report with a new id; return the report columns."""
    start = wh.max_id("json_generados")
    row = doc.withColumn("json_id", F.lit(start + 1).cast("bigint")).withColumn(
        "errores_cli", F.lit(None).cast("string")
    ).withColumn("generado_en", F.lit(_now())).withColumn("generado_por", F.lit(generated_by))
    wh.append("json_generados", row)
    return wh.read("json_generados").filter(F.col("json_id") > start).select(
        "version_id", "sector", "anho_desde", "anho_hasta", "metadata_ver_etf", "contenido", "checksum_sha256", "estado"
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables, each in a fresh warehouse.

VALUE_TABLES = ["dim_versiones", "dim_variables_etf", "fact_valores_etf", "raw_sector_json", "log_pipeline"]
ACTIVITY_TABLES = ["dim_versiones", "dim_departamentos", "dim_categorias_ipcc", "fact_datos_actividad", "log_pipeline"]


def _active(spark: SparkSession, folder: str) -> int:
    from gasledger.plans.report_queries import active_version

    return active_version(spark, folder)[0]


def load_sector_values_job(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    wh = warehouse_from(spark, folder, VALUE_TABLES)
    vid = _active(spark, folder) if version_id is None else version_id
    return load_sector_values(spark, read_table(spark, folder, "raw_reportes_sector"), wh, vid)


def upsert_value_facts_job(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    wh = warehouse_from(spark, folder, ["fact_valores_etf"])
    vid = _active(spark, folder) if version_id is None else version_id
    name = _version_name(read_table(spark, folder, "dim_versiones"), vid)
    incoming, _ = ex.flatten_sector_values(
        rp.report_elements(read_table(spark, folder, "raw_reportes_sector")), read_table(spark, folder, "dim_variables_etf"), vid, name
    )
    upsert_values_into(wh, incoming, vid, _now())
    return wh.read("fact_valores_etf")


def append_value_facts_job(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    wh = warehouse_from(spark, folder, ["fact_valores_etf"])
    vid = _active(spark, folder) if version_id is None else version_id
    name = _version_name(read_table(spark, folder, "dim_versiones"), vid)
    incoming, _ = ex.flatten_sector_values(
        rp.report_elements(read_table(spark, folder, "raw_reportes_sector")), read_table(spark, folder, "dim_variables_etf"), vid, name
    )
    stored = wh.read("fact_valores_etf")
    new = fx.new_value_facts(stored.filter(F.col("version_id") == vid), incoming, wh.max_id("fact_valores_etf"), _now())
    wh.append("fact_valores_etf", new)
    return wh.read("fact_valores_etf")


def load_activity_facts_job(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    wh = warehouse_from(spark, folder, ACTIVITY_TABLES)
    vid = _active(spark, folder) if version_id is None else version_id
    return load_activity_facts(spark, read_table(spark, folder, "raw_datos_actividad"), wh, vid)


def fill_activity_gaps_job(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    wh = warehouse_from(spark, folder, ACTIVITY_TABLES)
    vid = _active(spark, folder) if version_id is None else version_id
    return fill_activity_gaps(read_table(spark, folder, "raw_datos_actividad"), wh, vid)


def upsert_activity_facts_job(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    wh = warehouse_from(spark, folder, ["fact_datos_actividad"])
    vid = _active(spark, folder) if version_id is None else version_id
    incoming, _ = act.normalize_activity(
        read_table(spark, folder, "raw_datos_actividad"), read_table(spark, folder, "dim_departamentos"),
        read_table(spark, folder, "dim_categorias_ipcc"), vid,
    )
    stored = wh.read("fact_datos_actividad")
    part = fx.upsert_activity_facts(
        stored.filter(F.col("version_id") == vid), incoming, wh.max_id("fact_datos_actividad"), "upsert", _now()
    )
    wh.replace_partitions("fact_datos_actividad", part, [vid])
    return wh.read("fact_datos_actividad")


WAREHOUSE_TABLES = [
    "dim_versiones", "dim_departamentos", "ref_nk_codigos", "dim_categorias_ipcc",
    "dim_variables_etf", "fact_valores_etf", "fact_datos_actividad",
]


def verify_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Start-up check: tables present, seed counts, one active version; logs a row."""
    from gasledger.operators.quality import missing_keys

    present = {name: table_exists(spark, folder, name) for name in WAREHOUSE_TABLES}
    expected = spark.createDataFrame([(n,) for n in WAREHOUSE_TABLES], "tabla string")
    found = spark.createDataFrame([(n,) for n, ok in present.items() if ok], "tabla string")
    parts = [
        missing_keys(expected, found, ["tabla"]).agg(F.count(F.lit(1)).alias("found")).select(
            F.lit("tablas_faltantes").alias("check"), F.col("found").cast("bigint"), F.lit(0).cast("bigint").alias("expected")
        )
    ]
    labels = {"dim_versiones": "versiones", "dim_departamentos": "departamentos", "ref_nk_codigos": "nk_codigos"}
    for name, label in labels.items():
        if present[name]:
            n = read_table(spark, folder, name).agg(F.count(F.lit(1)).cast("bigint").alias("found"))
        else:
            n = spark.createDataFrame([(0,)], "found bigint")
        parts.append(n.select(F.lit(label).alias("check"), "found", F.lit(EXPECTED_SEED_ROWS[name]).cast("bigint").alias("expected")))
    if present["dim_versiones"]:
        active = read_table(spark, folder, "dim_versiones").agg(F.count_if(F.col("activa")).cast("bigint").alias("found"))
    else:
        active = spark.createDataFrame([(0,)], "found bigint")
    parts.append(active.select(F.lit("version_activa").alias("check"), "found", F.lit(1).cast("bigint").alias("expected")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    result = result.withColumn("ok", F.col("found") == F.col("expected"))
    rows = result.collect()
    failed = [r["check"] for r in rows if not r["ok"]]
    wh = warehouse_from(spark, folder, ["log_pipeline"])
    append_audit_log(
        wh, "verify_warehouse", "warning" if failed else "ok",
        "all checks passed" if not failed else "failed: " + ", ".join(failed),
        {r["check"]: {"found": r["found"], "expected": r["expected"]} for r in rows}, _now(),
    )
    return spark.createDataFrame(rows, "check string, found bigint, expected bigint, ok boolean")
