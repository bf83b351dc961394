"""Operations on dimensions: the year series, version activation and variable lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 1990, 2024


def seed_year_dimension(spark: SparkSession) -> DataFrame:
    """Years 1990-2024 with anho_id = anho - 1989."""
    return spark.range(FIRST_YEAR, LAST_YEAR + 1).select(
        (F.col("id") - (FIRST_YEAR - 1)).cast("int").alias("anho_id"), F.col("id").cast("int").alias("anho")
    )


def activate_version(versions: DataFrame, version_id: int) -> DataFrame:
    """Make one version active and every other inactive; unknown ids leave none active."""
    return versions.withColumn("activa", F.coalesce(F.col("version_id") == F.lit(version_id), F.lit(False)))


# Measure looked up for each activity data type.
MEASURE_BY_DATA_TYPE = {
    "dato_actividad": "Activity Data",
    "emision": "Emissions",
    "factor_emision": "Implied emission factor",
}


def measure_of(data_type: str) -> Column:
    """The measure looked up for a column of activity data types, NULL for an unknown type."""
    mapping = F.create_map(*[F.lit(x) for pair in MEASURE_BY_DATA_TYPE.items() for x in pair])
    return F.try_element_at(mapping, F.col(data_type))


def resolve_variable_uids(activity_facts: DataFrame, categories: DataFrame, variables: DataFrame, gas: str | None) -> DataFrame:
    """Per (category code, measure) requested by the facts, the matching variable.

    Candidates are grouped by their lookup key first, so each request joins one
    row whatever the number of candidates; NULL matches NULL throughout.
    """
    requests = (
        activity_facts.join(F.broadcast(categories.select("categoria_id", "codigo_ipcc")), "categoria_id")
        .select("codigo_ipcc", measure_of("tipo_dato").alias("medida"))
        .distinct()
    )
    gas_col = F.lit(gas).cast("string")
    candidates = (
        variables.filter(F.col("gas_codigo").eqNullSafe(gas_col))
        .groupBy(F.col("codigo_ipcc").alias("_code"), F.col("medida").alias("_measure"))
        .agg(F.count(F.lit(1)).alias("candidatos"), F.min("variable_uid").alias("_uid"))
    )
    joined = requests.join(
        candidates,
        requests["codigo_ipcc"].eqNullSafe(candidates["_code"]) & requests["medida"].eqNullSafe(candidates["_measure"]),
        "left",
    )
    n = F.coalesce(F.col("candidatos"), F.lit(0)).cast("bigint")
    estado = F.when(n == 1, F.lit("matched")).when(n == 0, F.lit("missing")).otherwise(F.lit("ambiguous"))
    return joined.select(
        "codigo_ipcc",
        "medida",
        gas_col.alias("gas_codigo"),
        estado.alias("estado"),
        F.when(n == 1, F.col("_uid")).alias("variable_uid"),
        n.alias("candidatos"),
    )


# Parameters of the registered queries, and the same queries stated in SQL.
ACTIVATED_VERSION = 4
LOOKUP_GAS = "CO2"

ACTIVATE_VERSION_SQL = f"""
SELECT version_id, nombre_version, anho_base_desde, anho_base_hasta,
       coalesce(version_id = {ACTIVATED_VERSION}, FALSE) AS activa, descripcion, creada_en
FROM dim_versiones
"""

RESOLVE_VARIABLE_UIDS_SQL = f"""
WITH requests AS (
  SELECT DISTINCT c.codigo_ipcc,
         CASE f.tipo_dato WHEN 'dato_actividad' THEN 'Activity Data' WHEN 'emision' THEN 'Emissions'
                          WHEN 'factor_emision' THEN 'Implied emission factor' END AS medida
  FROM fact_datos_actividad f JOIN dim_categorias_ipcc c ON c.categoria_id = f.categoria_id),
cand AS (
  SELECT codigo_ipcc, medida, count(*) AS n, min(variable_uid) AS uid
  FROM dim_variables_etf WHERE gas_codigo IS NOT DISTINCT FROM '{LOOKUP_GAS}'
  GROUP BY codigo_ipcc, medida)
SELECT r.codigo_ipcc, r.medida, '{LOOKUP_GAS}' AS gas_codigo,
       CASE coalesce(c.n, 0) WHEN 1 THEN 'matched' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS estado,
       CASE WHEN c.n = 1 THEN c.uid END AS variable_uid,
       coalesce(c.n, 0) AS candidatos
FROM requests r LEFT JOIN cand c
  ON c.codigo_ipcc IS NOT DISTINCT FROM r.codigo_ipcc AND c.medida IS NOT DISTINCT FROM r.medida
"""
