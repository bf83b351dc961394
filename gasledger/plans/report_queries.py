"""Queries over stored facts and delivered reports, reading a folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import activity as act
from gasledger.operators import analytics as an
from gasledger.operators import dimensions as dims
from gasledger.operators import exchange as ex
from gasledger.operators import quality as q
from gasledger.operators import report_checks, report_tables, views
from gasledger.session import write_through
from gasledger.sources import reports as rp
from gasledger.tables import METADATA_VER, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def active_version(spark: SparkSession, folder: str) -> tuple[int, str]:
    """(version_id, nombre_version) of the active version, from the small version table."""
    row = _t(spark, folder, "dim_versiones").filter(F.col("activa")).orderBy("version_id").first()
    if row is None:
        raise RuntimeError("no active report version")
    return int(row["version_id"]), row["nombre_version"]


def version_name(spark: SparkSession, folder: str, version_id: int) -> str | None:
    row = _t(spark, folder, "dim_versiones").filter(F.col("version_id") == version_id).first()
    return row["nombre_version"] if row else None


def version_id_of(spark: SparkSession, folder: str, name: str) -> int:
    row = _t(spark, folder, "dim_versiones").filter(F.col("nombre_version") == name).orderBy("version_id").first()
    if row is None:
        raise ValueError(f"no report version is named {name!r}")
    return int(row["version_id"])


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the stored tables and the three reporting views as temp views."""
    from gasledger.tables import table_exists

    names = []
    for name in ("dim_versiones", "dim_departamentos", "ref_nk_codigos", "dim_categorias_ipcc",
                 "dim_variables_etf", "fact_valores_etf", "fact_datos_actividad"):
        if table_exists(spark, folder, name):
            _t(spark, folder, name).createOrReplaceTempView(name)
            names.append(name)
    views_by_name = {
        "v_emisiones_afolu": activity_view,
        "v_valores_etf_decodificados": decoded_values_view,
        "v_cobertura_inventario": coverage_view,
    }
    for name, fn in views_by_name.items():
        fn(spark, folder).createOrReplaceTempView(name)
        names.append(name)
    return names


def list_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Report versions with their series range, active flag and description, by id."""
    return _t(spark, folder, "dim_versiones").select(
        "version_id", "nombre_version", "anho_base_desde", "anho_base_hasta", "activa", "descripcion"
    ).orderBy("version_id")


LIST_VERSIONS_SQL = """
SELECT version_id, nombre_version, anho_base_desde, anho_base_hasta, activa, descripcion
FROM dim_versiones ORDER BY version_id
"""


def activity_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.activity_view(
        _t(spark, folder, "fact_datos_actividad"), _t(spark, folder, "dim_versiones"),
        _t(spark, folder, "dim_departamentos"), _t(spark, folder, "dim_categorias_ipcc"),
    )


def decoded_values_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.decoded_values_view(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_versiones"),
        _t(spark, folder, "dim_variables_etf"), _t(spark, folder, "ref_nk_codigos"),
    )


def coverage_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.coverage_view(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_versiones"), _t(spark, folder, "dim_variables_etf")
    )


def approx_coverage_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.approx_coverage_view(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_versiones"), _t(spark, folder, "dim_variables_etf")
    )


def emission_totals(spark: SparkSession, folder: str) -> DataFrame:
    return an.emission_totals(_t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"))


def activity_totals_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return an.activity_totals_by_department(
        _t(spark, folder, "fact_datos_actividad"), _t(spark, folder, "dim_departamentos"), _t(spark, folder, "dim_categorias_ipcc")
    )


def compare_versions(spark: SparkSession, folder: str, version_a: int = an.COMPARED_VERSIONS[0], version_b: int = an.COMPARED_VERSIONS[1]) -> DataFrame:
    return an.compare_versions(_t(spark, folder, "fact_valores_etf"), version_a, version_b)


def missing_value_years(spark: SparkSession, folder: str) -> DataFrame:
    return an.missing_value_years(_t(spark, folder, "fact_valores_etf"))


def decode_notation_flags(spark: SparkSession, folder: str) -> DataFrame:
    return an.decode_notation_flags(_t(spark, folder, "fact_valores_etf"), _t(spark, folder, "ref_nk_codigos"))


def notation_key_usage(spark: SparkSession, folder: str) -> DataFrame:
    return an.notation_key_usage(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"), _t(spark, folder, "ref_nk_codigos")
    )


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return an.category_ancestors(_t(spark, folder, "dim_categorias_ipcc"))


def category_rollup_totals(spark: SparkSession, folder: str) -> DataFrame:
    return an.category_rollup_totals(_t(spark, folder, "fact_datos_actividad"), _t(spark, folder, "dim_categorias_ipcc"))


def quality_indicators(spark: SparkSession, folder: str, threshold: float = an.QUALITY_THRESHOLD) -> DataFrame:
    """Completeness indicator rows, also appended to a quality-control table."""
    from gasledger.plans.workspace import warehouse_from
    from gasledger.plans.fact_loads import append_quality_rows

    rows = an.quality_indicators(_t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"), threshold)
    wh = warehouse_from(spark, folder, ["control_calidad"])
    append_quality_rows(wh, rows)
    return rows


def sum_area_vs_total(spark: SparkSession, folder: str, tolerance_pct: float = an.AREA_TOLERANCE_PCT) -> DataFrame:
    """Summed hectares of activity facts against the official areas of land registers."""
    return an.sum_area_vs_total(
        _t(spark, folder, "fact_datos_actividad"), _t(spark, folder, "dim_categorias_ipcc"),
        _t(spark, folder, "ref_superficie_sector"), tolerance_pct,
    )


def common_reporting_tables(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    """One version as common reporting tables; the active version by default."""
    vid = active_version(spark, folder)[0] if version_id is None else version_id
    return report_tables.common_reporting_tables(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"), _t(spark, folder, "ref_nk_codigos"), vid
    )


def key_categories(spark: SparkSession, folder: str, share: int = 95) -> DataFrame:
    """The categories that make up most of each gas, per version and year."""
    return report_tables.key_categories(_t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"), share)


def check_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that repeat a unique key of their table."""
    from gasledger.tables import UNIQUE

    return q.stored_key_conflicts({name: _t(spark, folder, name) for name in UNIQUE})


def value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.value_quantiles(_t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"))


def approx_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return act.approx_municipalities(_t(spark, folder, "raw_datos_actividad"))


def resolve_variable_uids(spark: SparkSession, folder: str, gas: str | None = dims.LOOKUP_GAS) -> DataFrame:
    return dims.resolve_variable_uids(
        _t(spark, folder, "fact_datos_actividad"), _t(spark, folder, "dim_categorias_ipcc"),
        _t(spark, folder, "dim_variables_etf"), gas,
    )


def check_single_active(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_single_active(_t(spark, folder, "dim_versiones"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    names = ["fact_valores_etf", "fact_datos_actividad", "dim_categorias_ipcc", "dim_versiones",
             "dim_variables_etf", "dim_departamentos"]
    tables = {n: _t(spark, folder, n) for n in names}
    tables["dim_anhos"] = dims.seed_year_dimension(spark)
    return q.check_foreign_keys(tables)


CHECK_STORED_CONSTRAINTS_SQL = """
SELECT 'dim_versiones' AS tabla, CAST(version_id AS BIGINT) AS id, r AS regla FROM dim_versiones,
  unnest([CASE WHEN version_id IS NULL THEN 'version_id_not_null' END,
          CASE WHEN nombre_version IS NULL THEN 'nombre_version_not_null' END,
          CASE WHEN anho_base_desde IS NULL THEN 'anho_base_desde_not_null' END,
          CASE WHEN anho_base_hasta IS NULL THEN 'anho_base_hasta_not_null' END,
          CASE WHEN activa IS NULL THEN 'activa_not_null' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'dim_departamentos', departamento_id, r FROM dim_departamentos,
  unnest([CASE WHEN departamento_id IS NULL THEN 'departamento_id_not_null' END,
          CASE WHEN nombre IS NULL THEN 'nombre_not_null' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'dim_categorias_ipcc', categoria_id, r FROM dim_categorias_ipcc,
  unnest([CASE WHEN categoria_id IS NULL THEN 'categoria_id_not_null' END,
          CASE WHEN codigo_ipcc IS NULL THEN 'codigo_ipcc_not_null' END,
          CASE WHEN sector IS NULL THEN 'sector_not_null' END,
          CASE WHEN nivel IS NULL THEN 'nivel_not_null' END,
          CASE WHEN nombre_es IS NULL THEN 'nombre_es_not_null' END,
          CASE WHEN nivel IS NOT NULL AND nivel NOT BETWEEN 1 AND 4 THEN 'nivel_check' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'dim_variables_etf', variable_etf_id, r FROM dim_variables_etf,
  unnest([CASE WHEN variable_etf_id IS NULL THEN 'variable_etf_id_not_null' END,
          CASE WHEN variable_uid IS NULL THEN 'variable_uid_not_null' END,
          CASE WHEN nombre_completo IS NULL THEN 'nombre_completo_not_null' END,
          CASE WHEN medida IS NULL THEN 'medida_not_null' END,
          CASE WHEN sector IS NOT NULL AND sector NOT IN ('agriculture', 'lulucf', 'energy', 'ippu', 'waste')
               THEN 'sector_check' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'ref_nk_codigos', codigo_nk, r FROM ref_nk_codigos,
  unnest([CASE WHEN codigo_nk IS NULL THEN 'codigo_nk_not_null' END,
          CASE WHEN significado IS NULL THEN 'significado_not_null' END,
          CASE WHEN descripcion IS NULL THEN 'descripcion_not_null' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'fact_valores_etf', valor_etf_id, r FROM fact_valores_etf,
  unnest([CASE WHEN valor_etf_id IS NULL THEN 'valor_etf_id_not_null' END,
          CASE WHEN version_id IS NULL THEN 'version_id_not_null' END,
          CASE WHEN variable_etf_id IS NULL THEN 'variable_etf_id_not_null' END,
          CASE WHEN anho_id IS NULL THEN 'anho_id_not_null' END,
          CASE WHEN valor_tipo IS NULL THEN 'valor_tipo_not_null' END,
          CASE WHEN origen IS NULL THEN 'origen_not_null' END,
          CASE WHEN valor_tipo IS NOT NULL AND valor_tipo NOT IN ('numeric', 'NK', 'dropdown')
               THEN 'valor_tipo_check' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'fact_datos_actividad', dato_actividad_id, r FROM fact_datos_actividad,
  unnest([CASE WHEN dato_actividad_id IS NULL THEN 'dato_actividad_id_not_null' END,
          CASE WHEN version_id IS NULL THEN 'version_id_not_null' END,
          CASE WHEN anho_id IS NULL THEN 'anho_id_not_null' END,
          CASE WHEN categoria_id IS NULL THEN 'categoria_id_not_null' END,
          CASE WHEN tipo_dato IS NULL THEN 'tipo_dato_not_null' END,
          CASE WHEN unidad IS NULL THEN 'unidad_not_null' END]) AS t(r) WHERE r IS NOT NULL
UNION ALL
SELECT 'dim_versiones', b.version_id, 'nombre_version_unique' FROM dim_versiones b
WHERE version_id > (SELECT min(version_id) FROM dim_versiones a WHERE a.nombre_version = b.nombre_version)
UNION ALL
SELECT 'dim_departamentos', b.departamento_id, 'codigo_dep_unique' FROM dim_departamentos b
WHERE departamento_id > (SELECT min(departamento_id) FROM dim_departamentos a WHERE a.codigo_dep = b.codigo_dep)
UNION ALL
SELECT 'dim_departamentos', b.departamento_id, 'nombre_unique' FROM dim_departamentos b
WHERE departamento_id > (SELECT min(departamento_id) FROM dim_departamentos a WHERE a.nombre = b.nombre)
UNION ALL
SELECT 'dim_categorias_ipcc', b.categoria_id, 'codigo_ipcc_unique' FROM dim_categorias_ipcc b
WHERE categoria_id > (SELECT min(categoria_id) FROM dim_categorias_ipcc a WHERE a.codigo_ipcc = b.codigo_ipcc)
UNION ALL
SELECT 'dim_variables_etf', b.variable_etf_id, 'variable_uid_unique' FROM dim_variables_etf b
WHERE variable_etf_id > (SELECT min(variable_etf_id) FROM dim_variables_etf a WHERE a.variable_uid = b.variable_uid)
UNION ALL
SELECT 'fact_valores_etf', b.valor_etf_id, 'version_id_variable_etf_id_anho_id_unique' FROM fact_valores_etf b
WHERE valor_etf_id > (SELECT min(valor_etf_id) FROM fact_valores_etf a WHERE a.version_id = b.version_id
  AND a.variable_etf_id = b.variable_etf_id AND a.anho_id = b.anho_id)
UNION ALL
SELECT 'fact_datos_actividad', b.dato_actividad_id, 'version_id_anho_id_departamento_id_categoria_id_tipo_dato_unique'
FROM fact_datos_actividad b
WHERE dato_actividad_id > (SELECT min(dato_actividad_id) FROM fact_datos_actividad a WHERE a.version_id = b.version_id
  AND a.anho_id = b.anho_id AND a.departamento_id = b.departamento_id AND a.categoria_id = b.categoria_id
  AND a.tipo_dato = b.tipo_dato)
"""

VERIFY_WAREHOUSE_SQL = """
SELECT 'tablas_faltantes' AS "check", CAST(0 AS BIGINT) AS found, CAST(0 AS BIGINT) AS expected, TRUE AS ok
UNION ALL SELECT 'versiones', count(*), 4, count(*) = 4 FROM dim_versiones
UNION ALL SELECT 'departamentos', count(*), 17, count(*) = 17 FROM dim_departamentos
UNION ALL SELECT 'nk_codigos', count(*), 7, count(*) = 7 FROM ref_nk_codigos
UNION ALL SELECT 'version_activa', count(*) FILTER (WHERE activa), 1, count(*) FILTER (WHERE activa) = 1 FROM dim_versiones
"""


def check_stored_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break a NOT NULL, CHECK or UNIQUE rule of their table."""
    from gasledger.tables import NOT_NULL, table_exists

    tables = {n: _t(spark, folder, n) for n in NOT_NULL if table_exists(spark, folder, n)}
    return q.stored_constraint_violations(tables)


def validate_report_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that contradict their variable, their own type or their version's series."""
    return report_checks.validate_report_values(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"),
        _t(spark, folder, "dim_versiones"), _t(spark, folder, "ref_nk_codigos"),
    )


def report_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How many editable variables of each version and sector have their whole series."""
    return report_checks.report_completeness(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"), _t(spark, folder, "dim_versiones")
    )


def reconcile_report_values(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the warehouse stores the values that sector reports delivered, for every version."""
    variables = _t(spark, folder, "dim_variables_etf")
    elements = rp.report_elements(_t(spark, folder, "raw_reportes_sector"))
    delivered = ex.flatten_all_versions(elements, variables, _t(spark, folder, "dim_versiones"))
    return report_checks.reconcile_report_values(delivered, _t(spark, folder, "fact_valores_etf"), variables)


def land_sector_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every parseable delivery; unparseable ones are listed in an extract."""
    from gasledger.plans.workspace import warehouse_from
    from gasledger.sources.warehouse import export_csv

    raw = _t(spark, folder, "raw_reportes_sector")
    wh = warehouse_from(spark, folder, ["raw_sector_json"])
    wh.replace("raw_sector_json", rp.land_sector_reports(raw))
    export_csv(rp.unparseable_deliveries(raw), f"{wh.root}/extracts/entregas_invalidas")
    return wh.read("raw_sector_json")


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_row_constraints(rp.report_elements(_t(spark, folder, "raw_reportes_sector")))


def flatten_sector_values(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    vid, name = active_version(spark, folder) if version_id is None else (version_id, version_name(spark, folder, version_id))
    # Parsed elements feed both the facts and the rejects; keep them once.
    elements = write_through(rp.report_elements(_t(spark, folder, "raw_reportes_sector")), "elements")
    facts, rejects = ex.flatten_sector_values(elements, _t(spark, folder, "dim_variables_etf"), vid, name)
    _write_rejects(spark, rejects, "rechazos_valores")
    return facts


def _write_rejects(spark: SparkSession, rejects: DataFrame, label: str) -> None:
    from gasledger.session import new_work_dir
    from gasledger.sources.warehouse import export_csv

    # Written even when empty (header-less), so no separate emptiness pass runs.
    export_csv(rejects, f"{new_work_dir(spark, 'extracts')}/{label}", rows=-1)


def merge_sector_reports(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Unified values of the version's latest sector reports, with conflicts marked.

    Also stores the conflict-free values as one 'unified' report document and
    writes the conflict list as an extract.
    """
    from gasledger.plans.fact_loads import store_generated_report
    from gasledger.plans.workspace import warehouse_from
    from gasledger.sources.warehouse import export_csv

    raw = _t(spark, folder, "raw_reportes_sector")
    vid, name = active_version(spark, folder) if name is None else (version_id_of(spark, folder, name), name)
    merged = ex.merge_sector_reports(rp.report_elements(raw), rp.land_sector_reports(raw), name)
    merged = write_through(merged, "merged")
    wh = warehouse_from(spark, folder, ["json_generados"])
    doc = ex.unified_document(merged, name, METADATA_VER).select(
        F.lit(vid).cast("int").alias("version_id"), F.lit("unified").alias("sector"), "anho_desde", "anho_hasta",
        F.lit(METADATA_VER).alias("metadata_ver_etf"), "contenido", "checksum_sha256", F.lit("borrador").alias("estado"),
    )
    store_generated_report(wh, doc)
    export_csv(merged.filter(F.col("conflicto")), f"{wh.root}/extracts/conflictos")
    return merged


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "raw_reportes_sector")
    return ex.resubmission_changes(rp.report_elements(raw), rp.land_sector_reports(raw))


def latest_staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    return act.latest_staged_batch(_t(spark, folder, "raw_datos_actividad"))


def normalize_activity(spark: SparkSession, folder: str, version_id: int | None = None) -> DataFrame:
    vid = active_version(spark, folder)[0] if version_id is None else version_id
    # The resolved rows feed both the facts and the rejects; keep them once.
    resolved = act.resolve_rows(
        _t(spark, folder, "raw_datos_actividad"), _t(spark, folder, "dim_departamentos"), _t(spark, folder, "dim_categorias_ipcc")
    )
    facts, rejects = act.normalize_resolved(write_through(resolved, "resolved"), vid)
    _write_rejects(spark, rejects, "rechazos_actividad")
    return facts


def emission_factor_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return act.emission_factor_conflicts(
        _t(spark, folder, "raw_datos_actividad"), _t(spark, folder, "dim_departamentos"), _t(spark, folder, "dim_categorias_ipcc")
    )


def activate_version(spark: SparkSession, folder: str, version_id: int = dims.ACTIVATED_VERSION) -> DataFrame:
    """Activate one version and store the version table; returns the stored table."""
    from gasledger.plans.workspace import warehouse_from

    wh = warehouse_from(spark, folder, ["dim_versiones"])
    wh.replace("dim_versiones", dims.activate_version(wh.read("dim_versiones"), version_id))
    return wh.read("dim_versiones")


def generate_report_json(spark: SparkSession, folder: str, version_id: int | None = None, sector: str = "afolu") -> DataFrame:
    """One report document per version and sector, appended to the generated-report table."""
    from gasledger.plans.fact_loads import store_generated_report
    from gasledger.plans.workspace import warehouse_from

    vid = active_version(spark, folder)[0] if version_id is None else version_id
    sectors = ["agriculture", "lulucf"] if sector == "afolu" else [sector]
    doc = ex.generate_report_json(
        _t(spark, folder, "fact_valores_etf"), _t(spark, folder, "dim_variables_etf"),
        _t(spark, folder, "dim_versiones"), vid, sectors, sector, METADATA_VER,
    )
    wh = warehouse_from(spark, folder, ["json_generados"])
    return store_generated_report(wh, doc)
