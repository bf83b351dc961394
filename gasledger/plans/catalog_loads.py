"""Catalog loads: full refresh for agriculture and land use, incremental append
for energy, industry and waste, the continuous variant's batch step, and bringing
stored variables of all sectors up to date in place.

A load decodes, routes and parses the catalog, quarantines bad UIDs, conforms
the rest to the variable table, rejects rows that break its rules (one bad row
never loses its batch), numbers the accepted rows in source order and writes
them in one append or one table swap. Extracts and an audit row record it all.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import catalog as cat
from gasledger.operators import drift
from gasledger.operators import quality as q
from gasledger.operators.keys import number_in_order
from gasledger.plans.audit import append_audit_log, outcome
from gasledger.session import write_through
from gasledger.sources import catalog_files as cf
from gasledger.sources.warehouse import Warehouse, export_csv
from gasledger.tables import METADATA_VER, SCHEMAS, dependants

VARIABLE_COLUMNS = [f.name for f in SCHEMAS["dim_variables_etf"].fields]
ERROR_LIMIT = 200


def accept_rows(valid: DataFrame, stored: DataFrame | None, order=q.SOURCE_ORDER) -> DataFrame:
    """Decide, for normalized valid rows, which load and which are rejected.

    Rules in order: NOT NULL and CHECK, then the unique variable_uid against
    stored rows and earlier accepted rows. A rejected row never uses up a key,
    so uniqueness is tested only among rows that passed the row rules.
    """
    keep = tuple(dict.fromkeys(("archivo", "pos", *order)))
    conformed = cat.conform_schema(valid, keep=keep)
    ruled = conformed.withColumn("_rule", q.first_broken_rule(q.variable_rules()))
    passing = ruled.filter(F.col("_rule").isNull())
    dup = q.check_unique(passing, stored, order=order).select(
        "archivo", "pos", F.lit("variable_uid_unique").alias("_dup_rule")
    )
    decided = ruled.join(dup, ["archivo", "pos"], "left")
    error = F.substring(F.coalesce(F.col("_rule"), F.col("_dup_rule")), 1, ERROR_LIMIT)
    return decided.withColumn("error", error).withColumn("cargada", F.col("error").isNull()).drop(
        "_rule", "_dup_rule"
    )


@dataclass
class CatalogLoadReport:
    """What a catalog load did: stored rows, set-aside rows and bookkeeping."""

    loaded: DataFrame
    decisions: DataFrame
    failed_files: DataFrame
    summary: DataFrame
    reconcile: DataFrame | None
    audit: DataFrame
    extracts: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)


def _prepare(spark: SparkSession, raw_files: DataFrame, roles: DataFrame, sectors, keywords, stored, order=q.SOURCE_ORDER):
    """Decode, route, parse and quarantine the catalog files of one load."""
    decoded = write_through(cf.read_compressed_json(raw_files), "decoded")
    rows = cf.explode_catalog(decoded)
    extra = [c for c in order if c not in ("archivo", "pos")]
    if extra:
        # Arrival-order columns come from the (few) files of this run.
        files = raw_files.select("archivo", *extra).distinct()
        rows = rows.join(F.broadcast(files), "archivo")
    routed = cat.route_sectors(rows, roles, sectors, extra=tuple(extra))
    parsed = cat.parse_catalog(routed, keywords, keep=("uid", "name"), carry=tuple(extra))
    # Written to the shared checkpoint folder: the metrics, extracts and the
    # load all read it, and a lost executor does not send them back to decoding.
    flagged = q.flag_quarantine(parsed, stored, order).checkpoint(eager=True)
    return decoded, flagged


def _write_set_aside(flagged: DataFrame, decoded: DataFrame, folder: str, m: dict) -> dict:
    """Write the failed-file and quarantine extracts that have rows."""
    written = {}
    failed = decoded.filter(~F.col("ok")).select("archivo", "error")
    if export_csv(failed, f"{folder}/archivos_fallidos", rows=m["failed_files"]):
        written["archivos_fallidos"] = f"{folder}/archivos_fallidos"
    quarantined = flagged.filter(F.col("motivo").isNotNull()).select(
        "archivo", "pos", F.col("raw_uid").alias("uid"), F.col("raw_name").alias("name"), "sector", "motivo"
    )
    if export_csv(quarantined, f"{folder}/cuarentena", rows=m["quarantined"]):
        written["cuarentena"] = f"{folder}/cuarentena"
    return written


def _write_extracts(flagged: DataFrame, decisions: DataFrame, decoded: DataFrame, folder: str, backup: bool, m: dict) -> dict:
    """Write the failed-file, quarantine, backup and reject extracts that have rows."""
    written = _write_set_aside(flagged, decoded, folder, m)
    if backup:
        valid = q.valid_rows(flagged).drop("raw_uid", "raw_name", "uid_invalido", "node_invalido",
                                           "ya_almacenado", "repetido", "motivo")
        if export_csv(valid, f"{folder}/respaldo_validas", rows=m["routed"] - m["quarantined"]):
            written["respaldo_validas"] = f"{folder}/respaldo_validas"
    rejects = decisions.filter(~F.col("cargada")).select("variable_uid", "nombre_completo", "error")
    if export_csv(rejects, f"{folder}/errores_insercion", rows=m["rejected"]):
        written["errores_insercion"] = f"{folder}/errores_insercion"
    return written


def _decide(flagged: DataFrame, stored: DataFrame | None, order=q.SOURCE_ORDER) -> DataFrame:
    valid = cat.normalize_uuids(q.valid_rows(flagged))
    # Ids are numbered from these decisions; a checkpoint fixes them in the
    # shared folder so every consumer (load, rejects, metrics) sees the same rows.
    return accept_rows(valid, stored, order).checkpoint(eager=True)


def _metrics(flagged: DataFrame, decisions: DataFrame, decoded: DataFrame) -> dict:
    failed = decoded.agg(F.count_if(~F.col("ok")).alias("failed_files")).first()
    f = flagged.agg(
        F.count(F.lit(1)).alias("routed"),
        F.count_if(F.col("motivo").isNotNull()).alias("quarantined"),
        F.count_if(F.col("medida_fallback")).alias("fallback"),
        F.count_if(F.col("motivo").isNull() & F.col("node_uid").isNull()).alias("node_null_before"),
    ).first()
    d = decisions.agg(
        F.count_if(F.col("cargada")).alias("loaded"),
        F.count_if(~F.col("cargada")).alias("rejected"),
        F.count_if(F.col("node_uid").isNull()).alias("node_null_after"),
        F.count_if(F.col("cargada") & F.col("codigo_ipcc").isNotNull()).alias("coded"),
    ).first()
    return {**failed.asDict(), **f.asDict(), **d.asDict()}


def load_catalog_full(
    spark: SparkSession,
    raw_files: DataFrame,
    roles: DataFrame,
    wh: Warehouse,
    cascade: bool = False,
    sectors=cat.AFOLU_SECTORS,
    run_at: dt.datetime | None = None,
) -> CatalogLoadReport:
    """Full refresh of the variable table for agriculture and land use.

    Refuses while value facts depend on the table unless ``cascade`` is set,
    in which case the value facts are emptied with it. The new table replaces
    the old one only after it is completely written.
    """
    started = time.monotonic()
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    blocking = [d for d in dependants("dim_variables_etf") if wh.exists(d) and not wh.read(d).isEmpty()]
    if blocking and not cascade:
        # Refuse before any work, so nothing is written.
        raise RuntimeError(
            f"{', '.join(blocking)} hold rows that depend on dim_variables_etf; "
            "reload with cascade=True to empty them as well"
        )
    decoded, flagged = _prepare(spark, raw_files, roles, sectors, "K25", None)
    decisions = _decide(flagged, None)
    accepted = q.require_not_null(decisions.filter(F.col("cargada")), "variable_uid")
    numbered = number_in_order(accepted, ["archivo", "pos"], "variable_etf_id", 0).select(*VARIABLE_COLUMNS)
    m = _metrics(flagged, decisions, decoded)
    extracts = _write_extracts(
        flagged, decisions, decoded, f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-full-{uuid.uuid4().hex[:8]}", True, m
    )
    wh.reload_table("dim_variables_etf", numbered, cascade=cascade)
    stored = wh.read("dim_variables_etf")
    per_sector = {r["sector"]: r["total"] for r in q.sector_summary(stored).select("sector", "total").collect()}
    reconcile = q.reconcile_load(stored.filter(F.col("sector").isin(list(sectors))), q.valid_rows(flagged))
    detalle = {
        "metadata_ver": METADATA_VER,
        "conciliacion": reconcile.first().asDict(),
        "total_insertadas": int(sum(per_sector.values())),
        **{s: int(per_sector.get(s, 0)) for s in sectors},
        "con_codigo_ipcc": int(m["coded"]),
        "filas_en_cuarentena": int(m["quarantined"]),
        "filas_con_medida_fallback": int(m["fallback"]),
        "node_uid_normalizados_a_null": int(m["node_null_after"] - m["node_null_before"]),
        "filas_con_error_insercion": int(m["rejected"]),
        "tiempo_seg": round(time.monotonic() - started, 3),
    }
    audit = append_audit_log(
        wh, "load_catalog_full", outcome(m["rejected"]),
        f"{m['loaded']} variables loaded, {m['quarantined']} quarantined, {m['rejected']} rejected",
        detalle, run_at, duracion_ms=int((time.monotonic() - started) * 1000),
    )
    report = CatalogLoadReport(
        loaded=stored,
        decisions=decisions.select("archivo", "pos", "variable_uid", "nombre_completo", "cargada", "error"),
        failed_files=decoded.filter(~F.col("ok")).select("archivo", "error"),
        summary=q.sector_summary(stored),
        reconcile=reconcile,
        audit=audit,
        extracts=extracts,
        metrics={**m, **detalle},
    )
    return report


def extend_catalog(
    spark: SparkSession,
    raw_files: DataFrame,
    roles: DataFrame,
    wh: Warehouse,
    sectors=cat.OTHER_SECTORS,
    run_at: dt.datetime | None = None,
    etapa: str = "extend_catalog",
    order=q.SOURCE_ORDER,
) -> CatalogLoadReport:
    """Incremental append of energy, industry and waste variables.

    Stored rows are never rewritten. UIDs already stored (raw text) are
    quarantined and other spellings of stored UIDs are rejected, so a rerun, or
    a run resumed after a stop, appends only what is still missing.
    """
    started = time.monotonic()
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stored = wh.read("dim_variables_etf")
    decoded, flagged = _prepare(spark, raw_files, roles, sectors, "K21", stored, order)
    decisions = _decide(flagged, stored, order)
    accepted = q.require_not_null(decisions.filter(F.col("cargada")), "variable_uid")
    start = wh.max_id("dim_variables_etf")
    numbered = number_in_order(accepted, list(order), "variable_etf_id", start).select(*VARIABLE_COLUMNS)
    m = _metrics(flagged, decisions, decoded)
    extracts = _write_extracts(
        flagged, decisions, decoded, f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-{etapa}-{uuid.uuid4().hex[:8]}", False, m
    )
    wh.append("dim_variables_etf", numbered)
    after = wh.read("dim_variables_etf")
    appended = after.filter(F.col("variable_etf_id") > start)
    per_sector = {r["sector"]: r["total"] for r in q.sector_summary(after).select("sector", "total").collect()}
    detalle = {
        "metadata_ver": METADATA_VER,
        "total_insertadas": int(m["loaded"]),
        "por_sector": {str(k): int(v) for k, v in per_sector.items()},
        "filas_en_cuarentena": int(m["quarantined"]),
        "filas_con_medida_fallback": int(m["fallback"]),
        "filas_con_error_insercion": int(m["rejected"]),
        "tiempo_seg": round(time.monotonic() - started, 3),
    }
    audit = append_audit_log(
        wh, etapa, outcome(m["rejected"]),
        f"{m['loaded']} variables appended, {m['quarantined']} quarantined, {m['rejected']} rejected",
        detalle, run_at, duracion_ms=int((time.monotonic() - started) * 1000),
    )
    return CatalogLoadReport(
        loaded=appended,
        decisions=decisions.select("archivo", "pos", "variable_uid", "nombre_completo", "cargada", "error"),
        failed_files=decoded.filter(~F.col("ok")).select("archivo", "error"),
        summary=q.sector_summary(after),
        reconcile=None,
        audit=audit,
        extracts=extracts,
        metrics={**m, **detalle},
    )


def refresh_catalog(
    spark: SparkSession, raw_files: DataFrame, roles: DataFrame, wh: Warehouse, sectors=cat.ALL_SECTORS, run_at: dt.datetime | None = None
) -> DataFrame:
    """Bring the stored variables up to date with today's catalog; return (variable_uid, estado).

    ``estado`` is as in ``catalog_drift``.

    Ids never change and no variable is removed, so value facts keep their variable:
    attributes follow the catalog, retired variables stay, new ones get ids after all stored
    ones. The table is swapped once the new copy is complete, and not at all when nothing
    differs, so running twice equals running once.
    """
    started = time.monotonic()
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    decoded, flagged = _prepare(spark, raw_files, roles, sectors, "K25", None)
    today = cat.normalize_uuids(q.valid_rows(flagged))
    merged = write_through(drift.merge_catalog(today, wh.read("dim_variables_etf")), "merged")

    state = lambda name: F.count_if(F.col("estado") == name)
    counts = merged.agg(
        state("nueva").alias("nuevas"),
        state("cambiada").alias("cambiadas"),
        state("retirada").alias("retiradas"),
        state("igual").alias("iguales"),
        F.count_if("reescrita").alias("filas_reescritas"),
    ).first().asDict()
    if counts["filas_reescritas"]:
        wh.replace("dim_variables_etf", drift.number_new_variables(merged, wh.max_id("dim_variables_etf")))

    quarantined = flagged.agg(F.count_if(F.col("motivo").isNotNull())).first()[0]
    failed = decoded.agg(F.count_if(~F.col("ok"))).first()[0]
    set_aside = {"quarantined": quarantined, "failed_files": failed}
    folder = f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-refresh-{uuid.uuid4().hex[:8]}"
    extracts = _write_set_aside(flagged, decoded, folder, set_aside)
    elapsed = time.monotonic() - started
    detalle = {
        "metadata_ver": METADATA_VER, **counts, "filas_en_cuarentena": quarantined, "archivos_fallidos": failed,
        "extractos": extracts, "tiempo_seg": round(elapsed, 3),
    }
    message = f"{counts['nuevas']} variables new, {counts['cambiadas']} changed, {counts['retiradas']} retired"
    append_audit_log(wh, "refresh_catalog", "ok", message, detalle, run_at, duracion_ms=int(elapsed * 1000))
    return merged.select("variable_uid", "estado")


def replace_retired_variables(
    spark: SparkSession, raw_files: DataFrame, roles: DataFrame, wh: Warehouse, run_at: dt.datetime | None = None
) -> DataFrame:
    """Refresh the catalog, then move value facts of retired variables to their successors.

    Returns one row per such fact with its ``estado``. Only the versions that hold a moved
    fact are rewritten; a second run finds nothing left to move.
    """
    started = time.monotonic()
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    states = refresh_catalog(spark, raw_files, roles, wh, run_at=run_at)
    facts = wh.read("fact_valores_etf")
    decided = write_through(drift.successions(facts, wh.read("dim_variables_etf"), states), "successions")
    counts = {r["estado"]: r["n"] for r in decided.groupBy("estado").agg(F.count(F.lit(1)).alias("n")).collect()}
    moved = decided.filter(F.col("estado") == "movida").select("valor_etf_id", F.col("id_sucesora").alias("_to"))
    versions = [r[0] for r in decided.filter(F.col("estado") == "movida").select("version_id").distinct().collect()]
    if versions:
        touched = wh.read("fact_valores_etf", partitions=versions).join(moved, "valor_etf_id", "left")
        variable = F.coalesce("_to", "variable_etf_id")
        wh.replace_partitions("fact_valores_etf", touched.withColumn("variable_etf_id", variable).drop("_to"), versions)
    elapsed = time.monotonic() - started
    stuck = sum(counts.values()) - counts.get("movida", 0)
    append_audit_log(
        wh, "replace_retired_variables", outcome(stuck), f"{counts.get('movida', 0)} values moved, {stuck} could not move",
        {**counts, "tiempo_seg": round(elapsed, 3)}, run_at, duracion_ms=int(elapsed * 1000),
    )
    return decided.drop("id_sucesora")
