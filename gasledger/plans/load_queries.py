"""Catalog load jobs run against a fresh warehouse started from a folder's tables.

Each function copies the stored tables it needs into a new warehouse below the
shared folder, runs the load there and returns what the warehouse then holds;
the source folder is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import catalog as cat
from gasledger.operators import quality as q
from gasledger.plans import catalog_loads as loads
from gasledger.operators.keys import number_in_order
from gasledger.plans.catalog_queries import catalog_rows, parsed_rows
from gasledger.plans.workspace import warehouse_from
from gasledger.session import new_work_dir, write_through
from gasledger.sources.warehouse import export_csv, read_csv_extract
from gasledger.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "raw_catalogo_etf"), read_table(spark, folder, "ref_roles_sector")


def load_catalog_full(spark: SparkSession, folder: str, cascade: bool = True) -> DataFrame:
    """Full refresh of agriculture and land-use variables; returns the new table."""
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "fact_valores_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    return loads.load_catalog_full(spark, raw, roles, wh, cascade=cascade).loaded


def reload_variable_table(spark: SparkSession, folder: str, cascade: bool = True) -> DataFrame:
    """Replace the variable table's contents, ids restarting at 1."""
    return load_catalog_full(spark, folder, cascade)


def extend_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing energy, industry and waste variables; returns the appended rows."""
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    return loads.extend_catalog(spark, raw, roles, wh).loaded


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all stored variables up to date with the catalog; returns the variable table."""
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    loads.refresh_catalog(spark, raw, roles, wh)
    return wh.read("dim_variables_etf")


def replace_retired_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the catalog and move values of retired variables to their successors; returns what became of each."""
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "fact_valores_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    return loads.replace_retired_variables(spark, raw, roles, wh)


def reconcile_catalog_total(spark: SparkSession, folder: str, expected: int = q.CATALOG_VARIABLES) -> DataFrame:
    """Extend the catalog, then compare the size of the whole variable table with the catalog's known size."""
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    loads.extend_catalog(spark, raw, roles, wh)
    return q.reconcile_total(wh.read("dim_variables_etf"), expected)


def append_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit row a full catalog load appends."""
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "fact_valores_etf", "log_pipeline"])
    raw, roles = _inputs(spark, folder)
    report = loads.load_catalog_full(spark, raw, roles, wh, cascade=True)
    return report.audit.select("log_id", "etapa", "resultado", "mensaje", "detalle", "ejecutado_en")


def load_with_rejects(spark: SparkSession, folder: str, sectors=cat.OTHER_SECTORS, full_refresh: bool = False) -> DataFrame:
    """Load valid rows of the given sectors against the stored table, with rejects.

    Accepted rows are appended in one write with ids after the stored ones;
    rejects carry the violated rule and go to an extract. With ``full_refresh``
    the stored table starts empty, as in a full load.
    """
    wh = warehouse_from(spark, folder, ["dim_variables_etf", "log_pipeline"])
    if full_refresh:
        wh.replace("dim_variables_etf", spark.createDataFrame([], read_table(spark, folder, "dim_variables_etf").schema))
    stored = wh.read("dim_variables_etf")
    flagged = q.flag_quarantine(parsed_rows(spark, folder, sectors, "K25" if full_refresh else "K21"), stored)
    decisions = write_through(loads.accept_rows(cat.normalize_uuids(q.valid_rows(flagged)), stored), "decisions")
    accepted = decisions.filter(F.col("cargada"))
    start = wh.max_id("dim_variables_etf")
    wh.append(
        "dim_variables_etf",
        number_in_order(accepted, ["archivo", "pos"], "variable_etf_id", start).select(*loads.VARIABLE_COLUMNS),
    )
    export_csv(
        decisions.filter(~F.col("cargada")).select("variable_uid", "nombre_completo", "error"),
        f"{wh.root}/extracts/errores_insercion",
    )
    return decisions.select("archivo", "pos", "variable_uid", "nombre_completo", "cargada", "error")


EXTRACT_COLUMNS = ["archivo", "pos", "uid", "name", "sector", "motivo"]


def export_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantined rows of all sectors as a CSV extract and read it back."""
    routed = cat.route_sectors(catalog_rows(spark, folder), read_table(spark, folder, "ref_roles_sector"))
    flagged = q.flag_quarantine(cat.parse_catalog(routed, "K21", keep=("uid", "name")))
    quarantined = flagged.filter(F.col("motivo").isNotNull()).select(
        "archivo", "pos", F.col("raw_uid").alias("uid"), F.col("raw_name").alias("name"), "sector", "motivo"
    )
    path = f"{new_work_dir(spark, 'extract')}/cuarentena"
    if not export_csv(quarantined, path):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    return read_csv_extract(spark, path, EXTRACT_COLUMNS)
