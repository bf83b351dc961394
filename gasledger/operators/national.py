"""National values of reporting variables from department activity facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.operators.dimensions import measure_of, resolve_variable_uids

ORIGIN = "etl_afolu"
DEC = "decimal(38,18)"


def national_values(activity: DataFrame, categories: DataFrame, variables: DataFrame, gas: str | None) -> DataFrame:
    """One row per year, category code and data type over all departments, with its variable or ``motivo``.

    Values are summed exactly; an emission factor is the one that all departments share.
    ``motivo`` is the first reason that keeps a group from becoming a value: no variable for
    its code, type and ``gas`` ('missing') or several ('ambiguous'), different units
    ('mixed_units'), different factors ('factor_conflict') or no number at all ('no_value').
    A missing unit differs from a given one. Facts of an unknown category count as 'missing'.
    """
    codes = F.broadcast(categories.select("categoria_id", "codigo_ipcc"))
    groups = activity.join(codes, "categoria_id", "left").groupBy("anho_id", "codigo_ipcc", "tipo_dato").agg(
        F.sum("valor").alias("suma"),
        F.min("valor").alias("menor"),
        F.max("valor").alias("mayor"),
        F.min("unidad").alias("otra_unidad"),
        F.max("unidad").alias("unidad"),
        F.count_if(F.col("unidad").isNull()).alias("sin_unidad"),
    )
    found = resolve_variable_uids(activity, categories, variables, gas).select(
        F.col("codigo_ipcc").alias("_code"), F.col("medida").alias("_measure"), "estado", "variable_uid"
    )
    same = F.col("codigo_ipcc").eqNullSafe(F.col("_code")) & measure_of("tipo_dato").eqNullSafe(F.col("_measure"))
    named = variables.select("variable_uid", "variable_etf_id", F.col("unidad").alias("unidad_variable"))
    matched = groups.join(found, same, "left").join(named, "variable_uid", "left")

    is_factor = F.col("tipo_dato") == "factor_emision"
    mixed = (F.col("otra_unidad") != F.col("unidad")) | (F.col("unidad").isNotNull() & (F.col("sin_unidad") > 0))
    motivo = (
        F.when(F.coalesce("estado", F.lit("missing")) != "matched", F.coalesce("estado", F.lit("missing")))
        .when(mixed, F.lit("mixed_units"))
        .when(is_factor & (F.col("menor") != F.col("mayor")), F.lit("factor_conflict"))
        .when(F.col("mayor").isNull(), F.lit("no_value"))
    )
    return matched.select(
        "anho_id", "codigo_ipcc", "tipo_dato", "variable_uid", "variable_etf_id",
        F.when(is_factor, F.col("mayor")).otherwise(F.col("suma")).cast(DEC).alias("valor"),
        "unidad", "unidad_variable", motivo.alias("motivo"),
    )


def as_value_facts(values: DataFrame, version_id: int) -> DataFrame:
    """The accepted national values as incoming value facts of one version."""
    return values.filter(F.col("motivo").isNull()).select(
        F.lit(version_id).cast("int").alias("version_id"),
        "variable_etf_id",
        "anho_id",
        F.lit("numeric").alias("valor_tipo"),
        F.col("valor").alias("valor_numerico"),
        F.lit(None).cast("int").alias("valor_nk"),
        F.lit(None).cast("string").alias("valor_dropdown"),
        F.lit(None).cast("string").alias("descripcion"),
        F.lit(ORIGIN).alias("origen"),
    )


def units_that_differ(values: DataFrame) -> DataFrame:
    """Accepted values whose unit is not their variable's; units are never converted."""
    different = F.col("motivo").isNull() & ~F.col("unidad").eqNullSafe(F.col("unidad_variable"))
    return values.filter(different).select("variable_uid", "anho_id", "valor", "unidad", "unidad_variable")
