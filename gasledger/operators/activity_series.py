"""Yearly series of department activity facts: missing years between known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["version_id", "departamento_id", "categoria_id", "tipo_dato"]
METHOD = "interpolacion"


def gaps(facts: DataFrame) -> DataFrame:
    """Spans of missing years between two known years of a series, with both ends.

    A year is known when the series has a number for it; of several facts the one with the
    greatest id counts. Facts without a department make up series of their own. Each year is
    reduced to one row first, so a window holds at most the years of one series.
    """
    known = facts.filter(F.col("valor").isNotNull()).groupBy(*SERIES, "anho_id").agg(
        F.max(F.struct("dato_actividad_id", "valor", "unidad")).alias("a")
    )
    later = Window.partitionBy(*SERIES).orderBy("anho_id")
    pairs = known.withColumn("hasta", F.lead("anho_id").over(later)).withColumn("b", F.lead("a").over(later))
    return pairs.filter(F.col("hasta") > F.col("anho_id") + 1).select(
        *SERIES, F.col("anho_id").alias("desde"), "hasta",
        F.col("a.valor").alias("valor_desde"), F.col("b.valor").alias("valor_hasta"),
        F.col("a.unidad").alias("unidad_desde"), F.col("b.unidad").alias("unidad_hasta"),
    )


def same_unit() -> F.Column:
    return F.col("unidad_desde").eqNullSafe(F.col("unidad_hasta"))


def interpolate(spans: DataFrame) -> DataFrame:
    """One row per missing year, on the line between both ends; spans whose units differ stay open."""
    first, last = F.col("valor_desde").cast("double"), F.col("valor_hasta").cast("double")
    years = spans.filter(same_unit()).withColumn("anho_id", F.explode(F.sequence(F.col("desde") + 1, F.col("hasta") - 1)))
    value = first + (last - first) * (F.col("anho_id") - F.col("desde")) / (F.col("hasta") - F.col("desde"))
    return years.select(
        "version_id", "anho_id", "departamento_id", "categoria_id", "tipo_dato",
        value.alias("valor"), F.col("unidad_desde").alias("unidad"), F.lit(METHOD).alias("metodo_empalme"),
    )
