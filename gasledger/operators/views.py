"""The three reporting views and their approximate, fact-scale variant.

Reference dimensions (versions, departments, categories, notation keys) are
small fixed tables and are broadcast; the variable dimension grows with the
catalog, so its join is left to adaptive execution, which broadcasts it only
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_YEAR_OFFSET = 1989  # anho_id 1 is 1990
YEAR_IDS = (1, 35)


def _year_resolves(col: str = "anho_id"):
    return F.col(col).between(*YEAR_IDS)


def activity_view(facts: DataFrame, versions: DataFrame, departments: DataFrame, categories: DataFrame) -> DataFrame:
    """Activity facts with readable names; facts without a department stay."""
    v = F.broadcast(versions.select("version_id", "nombre_version"))
    d = F.broadcast(departments.select("departamento_id", F.col("nombre").alias("departamento")))
    c = F.broadcast(
        categories.select("categoria_id", "codigo_ipcc", F.col("nombre_es").alias("categoria"), "sector")
    )
    return (
        facts.filter(_year_resolves())
        .join(v, "version_id")
        .join(c, "categoria_id")
        .join(d, "departamento_id", "left")
        .select(
            "nombre_version",
            "anho_id",
            (F.col("anho_id") + FIRST_YEAR_OFFSET).alias("anho"),
            "departamento",
            "codigo_ipcc",
            "categoria",
            "sector",
            "tipo_dato",
            "valor",
            "unidad",
            "tier",
            "fuente",
        )
    )


def plain_decimal_text(value) -> F.Column:
    """Decimal as plain text without trailing fractional zeros: 1.5, -0.002, 0."""
    text = value.cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def resolved_value_facts(facts: DataFrame, versions: DataFrame, variables: DataFrame, cols) -> DataFrame:
    """Value facts whose version, variable and year resolve, with chosen columns."""
    v = F.broadcast(versions.select("version_id", "nombre_version"))
    var = variables.select("variable_etf_id", *cols)
    return facts.filter(_year_resolves()).join(v, "version_id").join(var, "variable_etf_id")


def decoded_values_view(facts: DataFrame, versions: DataFrame, variables: DataFrame, nk_codes: DataFrame) -> DataFrame:
    """Value facts with variable attributes and one display string by value type."""
    base = resolved_value_facts(facts, versions, variables, ["codigo_ipcc", "medida", "gas_codigo", "unidad"])
    nk = F.broadcast(nk_codes.select(F.col("codigo_nk").alias("valor_nk"), "significado"))
    joined = base.join(nk, "valor_nk", "left")
    display = (
        F.when(F.col("valor_tipo") == "numeric", plain_decimal_text(F.col("valor_numerico")))
        .when(F.col("valor_tipo") == "NK", F.col("significado"))
        .when(F.col("valor_tipo") == "dropdown", F.col("valor_dropdown"))
    )
    return joined.select(
        "nombre_version",
        (F.col("anho_id") + FIRST_YEAR_OFFSET).alias("anho"),
        "codigo_ipcc",
        "medida",
        "gas_codigo",
        "unidad",
        "valor_tipo",
        display.alias("valor_display"),
        "valor_numerico",
        "origen",
    )


def coverage_view(facts: DataFrame, versions: DataFrame, variables: DataFrame) -> DataFrame:
    """Per version and sector: year span, years covered, numeric and NK counts, last load."""
    base = resolved_value_facts(facts, versions, variables, ["sector"])
    return base.groupBy("nombre_version", "sector").agg(
        (F.min("anho_id") + FIRST_YEAR_OFFSET).alias("anho_desde"),
        (F.max("anho_id") + FIRST_YEAR_OFFSET).alias("anho_hasta"),
        F.countDistinct("anho_id").alias("anhos_cubiertos"),
        F.count_if(F.col("valor_tipo") == "numeric").alias("valores_numericos"),
        F.count_if(F.col("valor_tipo") == "NK").alias("valores_nk"),
        F.max("cargado_en").alias("ultima_carga"),
    )


def approx_coverage_view(facts: DataFrame, versions: DataFrame, variables: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Coverage at fact-table scale: exact fact count, sketched distinct variables.

    HyperLogLog++ keeps a fixed-size sketch per group, so the aggregation is a
    single partial/final pass whatever the number of distinct variables.
    """
    base = resolved_value_facts(facts, versions, variables, ["sector"])
    return base.groupBy("nombre_version", "sector").agg(
        F.count(F.lit(1)).alias("valores"),
        F.greatest(F.approx_count_distinct("variable_etf_id", rsd), F.lit(1)).cast("bigint").alias("variables_aprox"),
    )


# The same views stated in SQL, independently of the DataFrame plans above;
# the tests run them in DuckDB and compare.
ACTIVITY_VIEW_SQL = """
SELECT v.nombre_version, f.anho_id, f.anho_id + 1989 AS anho, d.nombre AS departamento,
       c.codigo_ipcc, c.nombre_es AS categoria, c.sector, f.tipo_dato, f.valor, f.unidad,
       f.tier, f.fuente
FROM fact_datos_actividad f
JOIN dim_versiones v ON v.version_id = f.version_id
JOIN dim_categorias_ipcc c ON c.categoria_id = f.categoria_id
LEFT JOIN dim_departamentos d ON d.departamento_id = f.departamento_id
WHERE f.anho_id BETWEEN 1 AND 35
"""

DECODED_VALUES_VIEW_SQL = r"""
SELECT v.nombre_version, f.anho_id + 1989 AS anho, var.codigo_ipcc, var.medida,
       var.gas_codigo, var.unidad, f.valor_tipo,
       CASE f.valor_tipo
         WHEN 'numeric' THEN regexp_replace(
             regexp_replace(CAST(f.valor_numerico AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
         WHEN 'NK' THEN nk.significado
         WHEN 'dropdown' THEN f.valor_dropdown
       END AS valor_display,
       f.valor_numerico, f.origen
FROM fact_valores_etf f
JOIN dim_versiones v ON v.version_id = f.version_id
JOIN dim_variables_etf var ON var.variable_etf_id = f.variable_etf_id
LEFT JOIN ref_nk_codigos nk ON nk.codigo_nk = f.valor_nk
WHERE f.anho_id BETWEEN 1 AND 35
"""

COVERAGE_VIEW_SQL = """
SELECT v.nombre_version, var.sector,
       CAST(min(f.anho_id) + 1989 AS INTEGER) AS anho_desde,
       CAST(max(f.anho_id) + 1989 AS INTEGER) AS anho_hasta,
       count(DISTINCT f.anho_id) AS anhos_cubiertos,
       count(*) FILTER (WHERE f.valor_tipo = 'numeric') AS valores_numericos,
       count(*) FILTER (WHERE f.valor_tipo = 'NK') AS valores_nk,
       max(f.cargado_en) AS ultima_carga
FROM fact_valores_etf f
JOIN dim_versiones v ON v.version_id = f.version_id
JOIN dim_variables_etf var ON var.variable_etf_id = f.variable_etf_id
WHERE f.anho_id BETWEEN 1 AND 35
GROUP BY v.nombre_version, var.sector
"""
