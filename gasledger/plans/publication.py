"""From staged data to one report version's unified report.

Department activity data become national values of the reporting variables; together
with the sector reports they make up a version, whose values are checked and delivered as one report.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import exchange as ex
from gasledger.operators import national
from gasledger.operators.dimensions import LOOKUP_GAS
from gasledger.operators.report_checks import validate_report_values
from gasledger.operators.views import FIRST_YEAR_OFFSET
from gasledger.plans import fact_loads as loads
from gasledger.plans.audit import append_audit_log, outcome
from gasledger.plans.report_queries import active_version
from gasledger.plans.workspace import warehouse_from
from gasledger.session import write_through
from gasledger.sources.warehouse import Warehouse, export_csv
from gasledger.tables import METADATA_VER, read_table

TABLES = [*dict.fromkeys([*loads.VALUE_TABLES, *loads.ACTIVITY_TABLES, "ref_nk_codigos", "json_generados"])]
VALUE_COLUMNS = ["valor_tipo", "valor_numerico", "valor_nk", "valor_dropdown", "descripcion", "origen"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def store_afolu_values(raw: DataFrame, wh: Warehouse, version_id: int, gas: str | None, run_at: dt.datetime | None = None) -> tuple[DataFrame, int]:
    """Load staged activity data of one version and store its national values as value facts.

    Returns the values stored and the number of staged rows and groups rejected. Rejected
    groups, and values whose unit is not their variable's, go to extracts. Running twice
    equals running once.
    """
    started, run_at = time.monotonic(), run_at or _now()
    rejected_rows = loads.store_activity_facts(raw, wh, version_id, run_at)
    activity = wh.read("fact_datos_actividad", partitions=[version_id])
    values = write_through(
        national.national_values(activity, wh.read("dim_categorias_ipcc"), wh.read("dim_variables_etf"), gas), "national"
    )
    facts = national.as_value_facts(values, version_id)
    loads.upsert_values_into(wh, facts, version_id, run_at)

    total, accepted = values.agg(F.count(F.lit(1)), F.count_if(F.col("motivo").isNull())).first()
    folder = f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-afolu-{uuid.uuid4().hex[:8]}"
    groups = values.filter(F.col("motivo").isNotNull()).select("anho_id", "codigo_ipcc", "tipo_dato", "motivo")
    export_csv(groups, f"{folder}/rechazos", rows=total - accepted)
    export_csv(national.units_that_differ(values), f"{folder}/unidades_distintas")
    rejected = rejected_rows + total - accepted
    elapsed = time.monotonic() - started
    append_audit_log(
        wh, "load_afolu_values", outcome(rejected), f"{accepted} national values stored for version {version_id}, {total - accepted} groups rejected",
        {"version_id": version_id, "gas": gas, "valores": accepted, "grupos_rechazados": total - accepted,
         "filas_rechazadas": rejected_rows, "extractos": folder, "tiempo_seg": round(elapsed, 3)},
        run_at, version_id=version_id, duracion_ms=int(elapsed * 1000),
    )
    return facts, rejected


def version_values(facts: DataFrame, variables: DataFrame) -> DataFrame:
    """Value facts under their variable's UID and year; facts without a variable are left out."""
    year = (F.col("anho_id") + FIRST_YEAR_OFFSET).cast("int").alias("year")
    return facts.join(variables.select("variable_etf_id", "variable_uid"), "variable_etf_id").select("variable_uid", year, *VALUE_COLUMNS)


def publish_version(
    raw_reports: DataFrame, raw_activity: DataFrame, wh: Warehouse, version_id: int, gas: str | None, run_at: dt.datetime | None = None
) -> DataFrame:
    """Load all sources of one version and deliver its unified report; returns the version's values.

    Sector reports are loaded first, so a value derived from activity data replaces one that a
    report gives for the same variable and year. Values that ``validate_report_values``
    objects to are listed in an extract but delivered. The report is stored only if its
    checksum is new, so repeating a run on the same data adds none.
    """
    started, run_at = time.monotonic(), run_at or _now()
    rejected = loads.store_sector_values(raw_reports, wh, version_id, run_at)
    rejected += store_afolu_values(raw_activity, wh, version_id, gas, run_at)[1]

    facts = wh.read("fact_valores_etf", partitions=[version_id])
    variables, versions = wh.read("dim_variables_etf"), wh.read("dim_versiones")
    objections = write_through(validate_report_values(facts, variables, versions, wh.read("ref_nk_codigos")), "objections")
    n_objections = objections.count()
    folder = f"{wh.root}/extracts/{run_at:%Y%m%dT%H%M%S}-publicacion-{uuid.uuid4().hex[:8]}"
    export_csv(objections, f"{folder}/valores_observados", rows=n_objections)

    report = write_through(ex.generate_report_json(facts, variables, versions, version_id, None, "unified", METADATA_VER), "report")
    earlier = wh.read("json_generados").filter((F.col("version_id") == version_id) & (F.col("sector") == "unified"))
    report = report.join(earlier.select("checksum_sha256").distinct(), "checksum_sha256", "left_anti")
    is_new = not report.isEmpty()
    if is_new:
        loads.store_generated_report(wh, report)
    elapsed = time.monotonic() - started
    append_audit_log(
        wh, "publish_version", outcome(rejected), f"version {version_id}: " + ("new report" if is_new else "report unchanged"),
        {"version_id": version_id, "informe_nuevo": is_new, "valores_observados": n_objections, "rechazos": rejected,
         "extractos": folder, "tiempo_seg": round(elapsed, 3)},
        run_at, version_id=version_id, sector="unified", duracion_ms=int(elapsed * 1000),
    )
    return version_values(facts, variables)


# Jobs over a folder of tables, each in a fresh warehouse; the version defaults to the active one.


def load_afolu_values_job(spark: SparkSession, folder: str, version_id: int | None = None, gas: str | None = LOOKUP_GAS) -> DataFrame:
    """The national values that staged activity data give one version."""
    wh = warehouse_from(spark, folder, TABLES)
    version_id = active_version(spark, folder)[0] if version_id is None else version_id
    facts, _ = store_afolu_values(read_table(spark, folder, "raw_datos_actividad"), wh, version_id, gas)
    return facts.select("version_id", "variable_etf_id", "anho_id", "valor_tipo", "valor_numerico", "origen")


def publish_version_job(spark: SparkSession, folder: str, version_id: int | None = None, gas: str | None = LOOKUP_GAS) -> DataFrame:
    """The values of one version after loading all its sources and delivering its report."""
    wh = warehouse_from(spark, folder, TABLES)
    version_id = active_version(spark, folder)[0] if version_id is None else version_id
    reports, activity = read_table(spark, folder, "raw_reportes_sector"), read_table(spark, folder, "raw_datos_actividad")
    return publish_version(reports, activity, wh, version_id, gas)
