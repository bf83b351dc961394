"""Analyses over the stored facts: totals, comparisons, gaps, notation keys,
the category tree, quality indicators and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import notation
from gasledger.operators.views import FIRST_YEAR_OFFSET

DEC = "decimal(38,18)"


def emission_totals(facts: DataFrame, variables: DataFrame) -> DataFrame:
    """Exact numeric emission totals per version, sector, gas, unit and year."""
    emissions = variables.filter(F.col("medida") == "Emissions").select(
        "variable_etf_id", "sector", "gas_codigo", "unidad"
    )
    numeric = facts.filter((F.col("valor_tipo") == "numeric") & F.col("valor_numerico").isNotNull())
    return (
        numeric.join(emissions, "variable_etf_id")
        .groupBy("version_id", "sector", "gas_codigo", "unidad", (F.col("anho_id") + FIRST_YEAR_OFFSET).alias("anho"))
        .agg(F.sum("valor_numerico").cast(DEC).alias("total"), F.count(F.lit(1)).alias("n"))
    )


def activity_totals_by_department(facts: DataFrame, departments: DataFrame, categories: DataFrame) -> DataFrame:
    """Activity-data totals per version, year, department, category sector and unit."""
    c = F.broadcast(categories.select("categoria_id", "sector"))
    d = F.broadcast(departments.select("departamento_id", F.col("nombre").alias("departamento")))
    grouped = (
        facts.filter(F.col("tipo_dato") == "dato_actividad")
        .join(c, "categoria_id")
        .groupBy("version_id", (F.col("anho_id") + FIRST_YEAR_OFFSET).alias("anho"), "departamento_id", "sector", "unidad")
        .agg(F.sum("valor").cast(DEC).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return grouped.join(d, "departamento_id", "left").select(
        "version_id", "anho", "departamento_id", "departamento", "sector", "unidad", "total", "n"
    )


def compare_versions(facts: DataFrame, version_a: int, version_b: int) -> DataFrame:
    """How each variable-year value changed between two report versions."""
    cols = ["variable_etf_id", "anho_id", "valor_tipo", "valor_numerico", "valor_nk", "valor_dropdown"]
    a = facts.filter(F.col("version_id") == version_a).select(*cols)
    b = facts.filter(F.col("version_id") == version_b).select(*cols)
    a = a.select("variable_etf_id", "anho_id", *[F.col(c).alias(f"{c}_a") for c in cols[2:]], F.lit(True).alias("in_a"))
    b = b.select("variable_etf_id", "anho_id", *[F.col(c).alias(f"{c}_b") for c in cols[2:]], F.lit(True).alias("in_b"))
    j = a.join(b, ["variable_etf_id", "anho_id"], "full_outer")
    same_payload = (
        F.when(F.col("valor_tipo_a") == "numeric", F.col("valor_numerico_a").eqNullSafe(F.col("valor_numerico_b")))
        .when(F.col("valor_tipo_a") == "NK", F.col("valor_nk_a").eqNullSafe(F.col("valor_nk_b")))
        .when(F.col("valor_tipo_a") == "dropdown", F.col("valor_dropdown_a").eqNullSafe(F.col("valor_dropdown_b")))
        .otherwise(F.lit(True))
    )
    estado = (
        F.when(F.col("in_b").isNull(), F.lit("solo_a"))
        .when(F.col("in_a").isNull(), F.lit("solo_b"))
        .when(F.col("valor_tipo_a").eqNullSafe(F.col("valor_tipo_b")) & same_payload, F.lit("igual"))
        .otherwise(F.lit("cambiado"))
    )
    return j.select(
        "variable_etf_id",
        "anho_id",
        F.col("valor_tipo_a").alias("tipo_a"),
        F.col("valor_numerico_a").alias("valor_a"),
        F.col("valor_tipo_b").alias("tipo_b"),
        F.col("valor_numerico_b").alias("valor_b"),
        estado.alias("estado"),
        (F.col("valor_numerico_b") - F.col("valor_numerico_a")).cast(DEC).alias("diferencia"),
    )


def missing_value_years(facts: DataFrame) -> DataFrame:
    """Years inside each (version, variable) reported span with no value fact."""
    keys = ["version_id", "variable_etf_id"]
    spans = facts.groupBy(*keys).agg(F.min("anho_id").alias("lo"), F.max("anho_id").alias("hi"))
    expected = spans.select(*keys, F.explode(F.sequence("lo", "hi")).alias("anho_id"))
    present = facts.select(*keys, "anho_id")
    return expected.join(present, [*keys, "anho_id"], "left_anti")


def decode_notation_flags(facts: DataFrame, nk_codes: DataFrame) -> DataFrame:
    """Each NK value expanded to its distinct meanings in bit order."""
    codes = notation.code_list(nk_codes)
    sig, known = notation.decode(F.col("valor_nk"), codes)
    return facts.filter((F.col("valor_tipo") == "NK") & F.col("valor_nk").isNotNull()).select(
        "valor_etf_id", "valor_nk", sig.alias("significados"), known.alias("conocido")
    )


def notation_key_usage(facts: DataFrame, variables: DataFrame, nk_codes: DataFrame) -> DataFrame:
    """NK facts counted by version, sector and decoded meanings."""
    codes = notation.code_list(nk_codes)
    sig, _ = notation.decode(F.col("valor_nk"), codes)
    nk = facts.filter(F.col("valor_tipo") == "NK").select(
        "version_id", "variable_etf_id", F.when(F.col("valor_nk").isNotNull(), sig).alias("significados")
    )
    return (
        nk.join(variables.select("variable_etf_id", "sector"), "variable_etf_id", "left")
        .groupBy("version_id", "sector", "significados")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("variable_etf_id").alias("variables"))
    )


def category_ancestors(categories: DataFrame) -> DataFrame:
    """(code, ancestor, depth) for every ancestor reachable through codigo_padre.

    The tree is expanded one level per step until no chain grows, so any depth
    works; the category table is a small fixed reference table and is broadcast.
    """
    nodes = categories.select("codigo_ipcc", "codigo_padre").distinct()
    parent_of = F.broadcast(nodes.select(F.col("codigo_ipcc").alias("_node"), F.col("codigo_padre").alias("_up")))
    known = F.broadcast(nodes.select(F.col("codigo_ipcc").alias("_code")).distinct())
    frontier = nodes.filter(F.col("codigo_padre").isNotNull()).join(
        known, F.col("codigo_padre") == F.col("_code")
    ).select("codigo_ipcc", F.col("codigo_padre").alias("ancestro"), F.lit(1).alias("profundidad"))
    result = frontier
    limit = nodes.count()
    depth = 1
    while depth < limit and not frontier.isEmpty():
        frontier = (
            frontier.join(parent_of, F.col("ancestro") == F.col("_node"))
            .filter(F.col("_up").isNotNull())
            .join(known, F.col("_up") == F.col("_code"))
            .select("codigo_ipcc", F.col("_up").alias("ancestro"), (F.col("profundidad") + 1).alias("profundidad"))
        )
        frontier = frontier.checkpoint()
        result = result.unionByName(frontier)
        depth += 1
    return result.groupBy("codigo_ipcc", "ancestro").agg(F.min("profundidad").cast("int").alias("profundidad"))


def category_rollup_totals(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Activity totals of each category including all its descendants."""
    ancestors = category_ancestors(categories)
    own = categories.select("codigo_ipcc", F.col("codigo_ipcc").alias("ancestro"))
    closure = own.unionByName(ancestors.select("codigo_ipcc", "ancestro")).distinct()
    cat_codes = categories.select("categoria_id", "codigo_ipcc")
    mapped = F.broadcast(cat_codes.join(closure, "codigo_ipcc").select("categoria_id", "ancestro"))
    kept = facts.filter((F.col("tipo_dato") == "dato_actividad") & F.col("valor").isNotNull())
    return (
        kept.join(mapped, "categoria_id")
        .groupBy("version_id", "anho_id", F.col("ancestro").alias("codigo_ipcc"), "unidad")
        .agg(F.sum("valor").cast(DEC).alias("total"), F.count(F.lit(1)).alias("n"))
    )


def quality_indicators(facts: DataFrame, variables: DataFrame, threshold: float) -> DataFrame:
    """Percent of numeric facts without a number, per version, year and sector."""
    numeric = facts.filter(F.col("valor_tipo") == "numeric").join(
        variables.select("variable_etf_id", "sector"), "variable_etf_id", "left"
    )
    pct = numeric.groupBy("version_id", "anho_id", "sector").agg(
        (F.count_if(F.col("valor_numerico").isNull()) * 100.0 / F.count(F.lit(1))).alias("valor_obtenido")
    )
    return pct.select(
        "version_id",
        "anho_id",
        "sector",
        F.lit("completitud").alias("dimension_calidad"),
        F.lit("pct_valores_nulos").alias("indicador"),
        F.col("valor_obtenido").cast("double"),
        F.lit(float(threshold)).alias("umbral_aceptable"),
        (F.col("valor_obtenido") <= F.lit(float(threshold))).alias("aprobado"),
    )


def sum_area_vs_total(facts: DataFrame, categories: DataFrame, official_areas: DataFrame, tolerance_pct: float) -> DataFrame:
    """Summed hectares of activity facts against official land areas, per version, year and sector.

    ``official_areas`` holds the areas of land registers, which add up. A category's hectares
    count only where none of its sub-categories reports any for the same version, year and
    department, since they are part of it. valor_obtenido is the relative gap in percent; the
    row passes when it is within ``tolerance_pct``. Where facts or official areas are
    missing, the row has no verdict.
    """
    keys = ["version_id", "anho_id", "sector"]
    codes = F.broadcast(categories.select("categoria_id", "codigo_ipcc", "sector"))
    hectares = facts.filter((F.col("tipo_dato") == "dato_actividad") & (F.col("unidad") == "ha") & F.col("valor").isNotNull()).join(codes, "categoria_id")
    place = [F.col("version_id"), F.col("anho_id"), F.coalesce("departamento_id", F.lit(-1))]
    parents = F.broadcast(category_ancestors(categories).select("codigo_ipcc", "ancestro"))
    covered = hectares.join(parents, "codigo_ipcc").select(*[p.alias(f"_{k}") for k, p in enumerate(place)], "ancestro").distinct()
    inside = (place[0] == F.col("_0")) & (place[1] == F.col("_1")) & (place[2] == F.col("_2")) & (F.col("codigo_ipcc") == F.col("ancestro"))
    area = hectares.join(covered, inside, "left_anti").groupBy(*keys).agg(F.sum("valor").cast(DEC).alias("hectareas"))
    total = official_areas.filter(F.col("superficie_ha").isNotNull()).groupBy(*keys).agg(F.sum("superficie_ha").cast(DEC).alias("total_referencia"))
    difference = F.abs(F.col("hectareas") - F.col("total_referencia"))
    gap = F.try_divide(100 * difference.cast("double"), F.col("total_referencia").cast("double"))
    return area.join(total, keys, "full_outer").select(
        *keys,
        F.lit("consistencia").alias("dimension_calidad"),
        F.lit("suma_hectareas_vs_total").alias("indicador"),
        "hectareas",
        "total_referencia",
        gap.alias("valor_obtenido"),
        F.lit(float(tolerance_pct)).alias("umbral_aceptable"),
        (gap <= F.lit(float(tolerance_pct))).alias("aprobado"),
    )


def value_quantiles(facts: DataFrame, variables: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of numeric values per group.

    percentile_approx keeps a bounded quantile summary per group, so no group
    is ever sorted whole; rank error is at most n / accuracy.
    """
    numeric = facts.filter((F.col("valor_tipo") == "numeric") & F.col("valor_numerico").isNotNull()).join(
        variables.select("variable_etf_id", "sector", "unidad"), "variable_etf_id"
    )
    q = F.percentile_approx(F.col("valor_numerico").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        numeric.groupBy("version_id", "sector", "unidad")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "version_id",
            "sector",
            "unidad",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# The same queries stated in SQL, independently of the plans above; the tests
# run them in DuckDB and compare.
COMPARED_VERSIONS = (2, 3)
QUALITY_THRESHOLD = 5.0

EMISSION_TOTALS_SQL = """
SELECT f.version_id, var.sector, var.gas_codigo, var.unidad, f.anho_id + 1989 AS anho,
       CAST(sum(f.valor_numerico) AS DECIMAL(38,18)) AS total, count(*) AS n
FROM fact_valores_etf f
JOIN dim_variables_etf var ON var.variable_etf_id = f.variable_etf_id
WHERE f.valor_tipo = 'numeric' AND f.valor_numerico IS NOT NULL AND var.medida = 'Emissions'
GROUP BY f.version_id, var.sector, var.gas_codigo, var.unidad, f.anho_id
"""

ACTIVITY_TOTALS_BY_DEPARTMENT_SQL = """
WITH g AS (
  SELECT f.version_id, f.anho_id + 1989 AS anho, f.departamento_id, c.sector, f.unidad,
         CAST(sum(f.valor) AS DECIMAL(38,18)) AS total, count(*) AS n
  FROM fact_datos_actividad f
  JOIN dim_categorias_ipcc c ON c.categoria_id = f.categoria_id
  WHERE f.tipo_dato = 'dato_actividad'
  GROUP BY f.version_id, f.anho_id, f.departamento_id, c.sector, f.unidad)
SELECT g.version_id, g.anho, g.departamento_id, d.nombre AS departamento, g.sector, g.unidad, g.total, g.n
FROM g LEFT JOIN dim_departamentos d ON d.departamento_id = g.departamento_id
"""

COMPARE_VERSIONS_SQL = f"""
WITH a AS (SELECT * FROM fact_valores_etf WHERE version_id = {COMPARED_VERSIONS[0]}),
     b AS (SELECT * FROM fact_valores_etf WHERE version_id = {COMPARED_VERSIONS[1]})
SELECT coalesce(a.variable_etf_id, b.variable_etf_id) AS variable_etf_id,
       coalesce(a.anho_id, b.anho_id) AS anho_id,
       a.valor_tipo AS tipo_a, a.valor_numerico AS valor_a,
       b.valor_tipo AS tipo_b, b.valor_numerico AS valor_b,
       CASE
         WHEN b.variable_etf_id IS NULL THEN 'solo_a'
         WHEN a.variable_etf_id IS NULL THEN 'solo_b'
         WHEN a.valor_tipo IS NOT DISTINCT FROM b.valor_tipo AND (CASE a.valor_tipo
                WHEN 'numeric' THEN a.valor_numerico IS NOT DISTINCT FROM b.valor_numerico
                WHEN 'NK' THEN a.valor_nk IS NOT DISTINCT FROM b.valor_nk
                WHEN 'dropdown' THEN a.valor_dropdown IS NOT DISTINCT FROM b.valor_dropdown
                ELSE TRUE END) THEN 'igual'
         ELSE 'cambiado'
       END AS estado,
       CAST(b.valor_numerico - a.valor_numerico AS DECIMAL(38,18)) AS diferencia
FROM a FULL OUTER JOIN b ON a.variable_etf_id = b.variable_etf_id AND a.anho_id = b.anho_id
"""

MISSING_VALUE_YEARS_SQL = """
WITH spans AS (
  SELECT version_id, variable_etf_id, min(anho_id) AS lo, max(anho_id) AS hi
  FROM fact_valores_etf GROUP BY version_id, variable_etf_id),
expected AS (
  SELECT version_id, variable_etf_id, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS anho_id FROM spans)
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM fact_valores_etf f WHERE f.version_id = e.version_id
                  AND f.variable_etf_id = e.variable_etf_id AND f.anho_id = e.anho_id)
"""

_NK_MATCHES_SQL = """
WITH m AS (
  SELECT f.valor_etf_id, f.version_id, f.variable_etf_id, f.valor_nk, c.codigo_nk, c.significado
  FROM fact_valores_etf f
  LEFT JOIN ref_nk_codigos c ON f.valor_nk IS NOT NULL AND c.codigo_nk > 0
       AND (f.valor_nk & c.codigo_nk) = c.codigo_nk
  WHERE f.valor_tipo = 'NK'),
s AS (SELECT valor_etf_id, significado, min(codigo_nk) AS code FROM m
      WHERE codigo_nk IS NOT NULL GROUP BY valor_etf_id, significado),
j AS (SELECT valor_etf_id, string_agg(significado, ',' ORDER BY code) AS significados FROM s GROUP BY valor_etf_id),
o AS (SELECT valor_etf_id, any_value(version_id) AS version_id, any_value(variable_etf_id) AS variable_etf_id,
             any_value(valor_nk) AS valor_nk, bit_or(codigo_nk) AS covered
      FROM m GROUP BY valor_etf_id)
"""

DECODE_NOTATION_FLAGS_SQL = _NK_MATCHES_SQL + """
SELECT o.valor_etf_id, o.valor_nk, j.significados, coalesce(o.covered = o.valor_nk, FALSE) AS conocido
FROM o LEFT JOIN j ON j.valor_etf_id = o.valor_etf_id
WHERE o.valor_nk IS NOT NULL
"""

NOTATION_KEY_USAGE_SQL = _NK_MATCHES_SQL + """
SELECT o.version_id, var.sector, j.significados, count(*) AS n, count(DISTINCT o.variable_etf_id) AS variables
FROM o LEFT JOIN j ON j.valor_etf_id = o.valor_etf_id
LEFT JOIN dim_variables_etf var ON var.variable_etf_id = o.variable_etf_id
GROUP BY o.version_id, var.sector, j.significados
"""

CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT codigo_ipcc, codigo_padre FROM dim_categorias_ipcc),
up(codigo_ipcc, ancestro, profundidad) AS (
  SELECT n.codigo_ipcc, n.codigo_padre, 1 FROM nodes n
  WHERE n.codigo_padre IN (SELECT codigo_ipcc FROM nodes)
  UNION
  SELECT u.codigo_ipcc, p.codigo_padre, u.profundidad + 1
  FROM up u JOIN nodes p ON p.codigo_ipcc = u.ancestro
  WHERE p.codigo_padre IN (SELECT codigo_ipcc FROM nodes)
    AND u.profundidad < (SELECT count(*) FROM nodes))
SELECT codigo_ipcc, ancestro, CAST(min(profundidad) AS INTEGER) AS profundidad
FROM up GROUP BY codigo_ipcc, ancestro
"""

CATEGORY_ROLLUP_TOTALS_SQL = CATEGORY_ANCESTORS_SQL.replace(
    "SELECT codigo_ipcc, ancestro, CAST(min(profundidad) AS INTEGER) AS profundidad\nFROM up GROUP BY codigo_ipcc, ancestro",
    """, closure AS (
  SELECT DISTINCT codigo_ipcc, ancestro FROM up
  UNION SELECT codigo_ipcc, codigo_ipcc FROM dim_categorias_ipcc),
mapped AS (SELECT DISTINCT c.categoria_id, cl.ancestro FROM dim_categorias_ipcc c
           JOIN closure cl ON cl.codigo_ipcc = c.codigo_ipcc)
SELECT f.version_id, f.anho_id, m.ancestro AS codigo_ipcc, f.unidad,
       CAST(sum(f.valor) AS DECIMAL(38,18)) AS total, count(*) AS n
FROM fact_datos_actividad f JOIN mapped m ON m.categoria_id = f.categoria_id
WHERE f.tipo_dato = 'dato_actividad' AND f.valor IS NOT NULL
GROUP BY f.version_id, f.anho_id, m.ancestro, f.unidad""",
)

QUALITY_INDICATORS_SQL = f"""
SELECT f.version_id, f.anho_id, var.sector,
       'completitud' AS dimension_calidad, 'pct_valores_nulos' AS indicador,
       100.0 * count(*) FILTER (WHERE f.valor_numerico IS NULL) / count(*) AS valor_obtenido,
       {QUALITY_THRESHOLD} AS umbral_aceptable,
       100.0 * count(*) FILTER (WHERE f.valor_numerico IS NULL) / count(*) <= {QUALITY_THRESHOLD} AS aprobado
FROM fact_valores_etf f LEFT JOIN dim_variables_etf var ON var.variable_etf_id = f.variable_etf_id
WHERE f.valor_tipo = 'numeric'
GROUP BY f.version_id, f.anho_id, var.sector
"""

AREA_TOLERANCE_PCT = 5.0

SUM_AREA_VS_TOTAL_SQL = CATEGORY_ANCESTORS_SQL.replace(
    "SELECT codigo_ipcc, ancestro, CAST(min(profundidad) AS INTEGER) AS profundidad\nFROM up GROUP BY codigo_ipcc, ancestro",
    f""", ha AS (
  SELECT f.*, c.sector, c.codigo_ipcc
  FROM fact_datos_actividad f JOIN dim_categorias_ipcc c ON c.categoria_id = f.categoria_id
  WHERE f.tipo_dato = 'dato_actividad' AND f.unidad = 'ha' AND f.valor IS NOT NULL),
area AS (
  SELECT version_id, anho_id, sector, CAST(sum(valor) AS DECIMAL(38,18)) AS hectareas FROM ha
  WHERE NOT EXISTS (SELECT 1 FROM ha part JOIN up ON up.codigo_ipcc = part.codigo_ipcc
                    WHERE up.ancestro = ha.codigo_ipcc AND part.version_id = ha.version_id AND part.anho_id = ha.anho_id
                      AND part.departamento_id IS NOT DISTINCT FROM ha.departamento_id)
  GROUP BY version_id, anho_id, sector),
ref AS (SELECT version_id, anho_id, sector, CAST(sum(superficie_ha) AS DECIMAL(38,18)) AS total_referencia
        FROM ref_superficie_sector WHERE superficie_ha IS NOT NULL GROUP BY version_id, anho_id, sector),
gap AS (SELECT *, CASE WHEN total_referencia <> 0 THEN 100 * CAST(abs(hectareas - total_referencia) AS DOUBLE) / CAST(total_referencia AS DOUBLE) END AS pct
        FROM area FULL OUTER JOIN ref USING (version_id, anho_id, sector))
SELECT version_id, anho_id, sector, 'consistencia' AS dimension_calidad, 'suma_hectareas_vs_total' AS indicador,
       hectareas, total_referencia, pct AS valor_obtenido, {AREA_TOLERANCE_PCT} AS umbral_aceptable, pct <= {AREA_TOLERANCE_PCT} AS aprobado
FROM gap""",
)
