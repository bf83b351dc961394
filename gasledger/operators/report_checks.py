"""Checks of a version's stored values before its report is uploaded."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import notation
from gasledger.operators.facts import VALUE_KEY
from gasledger.operators.quality import check_row_constraints
from gasledger.operators.views import FIRST_YEAR_OFFSET

# The column that carries the value of each type.
PAYLOADS = {"numeric": "valor_numerico", "NK": "valor_nk", "dropdown": "valor_dropdown"}
WORD = 64


def validate_report_values(facts: DataFrame, variables: DataFrame, versions: DataFrame, nk_codes: DataFrame) -> DataFrame:
    """One row (valor_etf_id, version_id, regla) for each rule that a stored value breaks.

    'nk_not_allowed': a notation key where the variable takes none. 'nk_unknown': a code that
    known keys don't add up to. 'payload_missing' and 'payload_stray': no value of the fact's own
    type, or one of another type. 'year_outside_series': a year that the version doesn't
    cover. A fact without its variable or version can't break the rule that needs it. All
    rules are tested in one pass over the facts.
    """
    _, known = notation.decode(F.col("valor_nk"), notation.code_list(nk_codes))
    kind = F.col("valor_tipo")
    own = [(kind == t) & F.col(c).isNull() for t, c in PAYLOADS.items()]
    other = [(kind == t) & F.col(c).isNotNull() for t in PAYLOADS for u, c in PAYLOADS.items() if u != t]
    year = F.col("anho_id") + FIRST_YEAR_OFFSET
    rules = (
        ("nk_not_allowed", (kind == "NK") & ~F.col("nke_permitido")),
        ("nk_unknown", (kind == "NK") & F.col("valor_nk").isNotNull() & ~known),
        ("payload_missing", reduce(lambda a, b: a | b, own)),
        ("payload_stray", reduce(lambda a, b: a | b, other)),
        ("year_outside_series", ~year.between(F.col("anho_base_desde"), F.col("anho_base_hasta"))),
    )
    series = F.broadcast(versions.select("version_id", "anho_base_desde", "anho_base_hasta"))
    complete = facts.join(series, "version_id", "left").join(
        variables.select("variable_etf_id", "nke_permitido"), "variable_etf_id", "left"
    )
    return check_row_constraints(complete, rules, keys=("valor_etf_id", "version_id"))


def report_completeness(facts: DataFrame, variables: DataFrame, versions: DataFrame) -> DataFrame:
    """Per version and sector: editable variables with their whole series, part of it or nothing.

    The years that a variable has are the bits of a few integers, so facts are reduced to one
    row per variable before any shuffle, and no grid of variables and years is built. Versions
    without facts have rows too; the versions are a handful of reference rows and are inlined.
    """
    editable = variables.filter(F.col("es_editable")).select("variable_etf_id", "sector")
    series = versions.select("version_id", "anho_base_desde", "anho_base_hasta", _length().alias("serie"))
    place = F.col("anho_id") + FIRST_YEAR_OFFSET - F.col("anho_base_desde")
    in_series = facts.join(F.broadcast(series), "version_id").filter((place >= 0) & (place < F.col("serie")))
    words = in_series.groupBy("variable_etf_id", "version_id", "serie", F.floor(place / WORD).alias("palabra")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % WORD).cast("int"))).alias("anhos")
    )
    reported = words.groupBy("variable_etf_id", "version_id", "serie").agg(F.sum(F.bit_count("anhos")).alias("n"))
    found = reported.join(editable, "variable_etf_id").groupBy("version_id", "sector").agg(
        F.count_if(F.col("n") == F.col("serie")).alias("completas"),
        F.count_if(F.col("n") < F.col("serie")).alias("parciales"),
        F.sum("n").alias("informados"),
    ).withColumnsRenamed({"version_id": "_version", "sector": "_sector"})

    inlined = F.array(*[F.struct(F.lit(r["version_id"]).alias("version_id"), F.lit(r["serie"]).alias("serie")) for r in series.collect()])
    totals = editable.groupBy("sector").agg(F.count(F.lit(1)).alias("variables"))
    expected = totals.select("sector", "variables", F.inline(inlined.cast("array<struct<version_id:int,serie:int>>")))
    joined = expected.join(found, (F.col("version_id") == F.col("_version")) & F.col("sector").eqNullSafe(F.col("_sector")), "left")
    joined = joined.fillna(0, ["completas", "parciales", "informados"])
    return joined.select(
        "version_id", "sector", "variables", "completas", "parciales",
        (F.col("variables") - F.col("completas") - F.col("parciales")).alias("sin_datos"),
        (F.col("variables") * F.col("serie") - F.col("informados")).alias("anhos_faltantes"),
    )


def _length() -> F.Column:
    """Years of a version's series, 0 when it ends before it begins."""
    return F.greatest(F.col("anho_base_hasta") - F.col("anho_base_desde") + 1, F.lit(0))


def reconcile_report_values(delivered: DataFrame, stored: DataFrame, variables: DataFrame) -> DataFrame:
    """Per version and sector: delivered facts that are stored equal, stored otherwise, or not stored.

    Two facts are equal when type and value of that type are, two NULLs included. A key that
    is stored several times is equal only if all its rows are.
    """
    there = stored.select(*VALUE_KEY, F.col("valor_tipo").alias("s_tipo"), *[F.col(c).alias(f"s_{c}") for c in PAYLOADS.values()])
    kind = F.col("valor_tipo")
    payload = reduce(and_, [(kind != t) | F.col(c).eqNullSafe(F.col(f"s_{c}")) for t, c in PAYLOADS.items()])
    equal = F.when(F.col("_stored"), kind.eqNullSafe(F.col("s_tipo")) & payload)
    keys = delivered.join(there.withColumn("_stored", F.lit(True)), VALUE_KEY, "left").groupBy(*VALUE_KEY).agg(F.bool_and(equal).alias("igual"))
    counts = keys.join(variables.select("variable_etf_id", "sector"), "variable_etf_id", "left").groupBy("version_id", "sector").agg(
        F.count(F.lit(1)).alias("entregados"),
        F.count_if("igual").alias("iguales"),
        F.count_if(~F.col("igual")).alias("distintos"),
        F.count_if(F.col("igual").isNull()).alias("faltantes"),
    )
    return counts.withColumn("cuadra", F.col("iguales") == F.col("entregados"))


# The same checks stated in SQL, independently of the plans above; the tests run them in DuckDB and compare.
VALIDATE_REPORT_VALUES_SQL = """
WITH known AS (
  SELECT f.valor_etf_id, coalesce(bit_or(c.codigo_nk) = any_value(f.valor_nk), FALSE) AS conocido
  FROM fact_valores_etf f LEFT JOIN ref_nk_codigos c ON c.codigo_nk > 0 AND (f.valor_nk & c.codigo_nk) = c.codigo_nk
  WHERE f.valor_tipo = 'NK' AND f.valor_nk IS NOT NULL GROUP BY f.valor_etf_id),
f AS (SELECT f.*, v.nke_permitido, s.anho_base_desde, s.anho_base_hasta, k.conocido
      FROM fact_valores_etf f LEFT JOIN dim_variables_etf v USING (variable_etf_id)
      LEFT JOIN dim_versiones s USING (version_id) LEFT JOIN known k USING (valor_etf_id))
SELECT valor_etf_id, version_id, 'nk_not_allowed' AS regla FROM f WHERE valor_tipo = 'NK' AND nke_permitido = FALSE
UNION ALL SELECT valor_etf_id, version_id, 'nk_unknown' FROM f WHERE conocido = FALSE
UNION ALL SELECT valor_etf_id, version_id, 'payload_missing' FROM f
  WHERE (valor_tipo = 'numeric' AND valor_numerico IS NULL) OR (valor_tipo = 'NK' AND valor_nk IS NULL)
     OR (valor_tipo = 'dropdown' AND valor_dropdown IS NULL)
UNION ALL SELECT valor_etf_id, version_id, 'payload_stray' FROM f
  WHERE valor_tipo IN ('numeric', 'NK', 'dropdown')
    AND ((valor_tipo <> 'numeric' AND valor_numerico IS NOT NULL) OR (valor_tipo <> 'NK' AND valor_nk IS NOT NULL)
      OR (valor_tipo <> 'dropdown' AND valor_dropdown IS NOT NULL))
UNION ALL SELECT valor_etf_id, version_id, 'year_outside_series' FROM f
  WHERE anho_id + 1989 < anho_base_desde OR anho_id + 1989 > anho_base_hasta
"""

REPORT_COMPLETENESS_SQL = """
WITH grid AS (
  SELECT s.version_id, v.sector, v.variable_etf_id, y.anho_id,
         EXISTS (SELECT 1 FROM fact_valores_etf f WHERE f.version_id = s.version_id
                 AND f.variable_etf_id = v.variable_etf_id AND f.anho_id = y.anho_id) AS informado
  FROM dim_versiones s, dim_variables_etf v, (SELECT unnest(range(-200, 400)) AS anho_id) y
  WHERE v.es_editable AND y.anho_id + 1989 BETWEEN s.anho_base_desde AND s.anho_base_hasta),
per_variable AS (
  SELECT version_id, sector, variable_etf_id, count(*) AS serie, count(*) FILTER (WHERE informado) AS n
  FROM grid GROUP BY ALL)
SELECT version_id, sector, count(*) AS variables, count(*) FILTER (WHERE n = serie) AS completas,
       count(*) FILTER (WHERE n BETWEEN 1 AND serie - 1) AS parciales, count(*) FILTER (WHERE n = 0) AS sin_datos,
       CAST(sum(serie - n) AS BIGINT) AS anhos_faltantes
FROM per_variable GROUP BY version_id, sector
"""
