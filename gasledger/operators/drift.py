"""The stored variable dimension against today's catalog: what differs, and bringing it up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.operators.keys import mark_later_occurrences, number_in_order
from gasledger.tables import METADATA_VER, SCHEMAS

COMPARED = (
    "codigo_ipcc",
    "nombre_completo",
    "medida",
    "gas_codigo",
    "parametro",
    "unidad",
    "sector",
    "es_calculada",
    "es_editable",
    "nke_permitido",
    "node_uid",
)


def first_of_each_variable(today: DataFrame) -> DataFrame:
    """Of normalized catalog rows sharing a UID, the first in source order."""
    known = today.filter(F.col("variable_uid").isNotNull())
    marked = mark_later_occurrences(known, ["variable_uid"], ["archivo", "pos"], "_later")
    return marked.filter(~F.col("_later")).drop("_later")


def _side_by_side(today: DataFrame, stored: DataFrame) -> DataFrame:
    """Both sides joined on variable_uid; catalog attributes as ``t_<name>``, presence as ``_t`` and ``_s``."""
    t = first_of_each_variable(today).select(
        "variable_uid", "archivo", "pos", *[F.col(c).alias(f"t_{c}") for c in COMPARED], F.lit(True).alias("_t")
    )
    return t.join(stored.withColumn("_s", F.lit(True)), "variable_uid", "full_outer")


def _changes() -> Column:
    return F.array_compact(F.array(*[F.when(~F.col(f"t_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(COMPARED)]))


def _state() -> Column:
    return (
        F.when(F.col("_s").isNull(), F.lit("nueva"))
        .when(F.col("_t").isNull(), F.lit("retirada"))
        .when(F.size(_changes()) > 0, F.lit("cambiada"))
        .otherwise(F.lit("igual"))
    )


def catalog_drift(today: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per variable_uid on either side: nueva, retirada, cambiada or igual.

    ``today`` holds normalized catalog rows; of rows sharing a UID the first in
    source order counts. ``cambios`` lists, sorted, the attributes that differ.
    """
    both = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    return _side_by_side(today, stored).select(
        "variable_uid",
        _state().alias("estado"),
        F.when(both, _changes()).otherwise(F.array().cast("array<string>")).alias("cambios"),
    )


def merge_catalog(today: DataFrame, stored: DataFrame) -> DataFrame:
    """The variable table with today's attributes, and each row's ``estado`` as in ``catalog_drift``.

    Stored variables keep their id. Those in the catalog take every attribute from it, NULLs
    included; retired ones stay as they are. New variables have no id yet but their place in
    the catalog (``archivo``, ``pos``). ``reescrita`` marks rows that differ from the stored ones.
    """
    current = F.col("_t").isNotNull()
    attributes = [F.when(current, F.col(f"t_{c}")).otherwise(F.col(c)).alias(c) for c in COMPARED]
    metadata = F.when(current, F.lit(METADATA_VER)).otherwise(F.col("metadata_ver"))
    stale = current & ~F.col("metadata_ver").eqNullSafe(F.lit(METADATA_VER))
    return _side_by_side(today, stored).select(
        "variable_etf_id",
        "variable_uid",
        *attributes,
        metadata.alias("metadata_ver"),
        "archivo",
        "pos",
        _state().alias("estado"),
        (_state().isin("nueva", "cambiada") | stale).alias("reescrita"),
    )


def number_new_variables(merged: DataFrame, last_id: int) -> DataFrame:
    """The merged variable table with ids after ``last_id`` for new variables, in catalog order."""
    columns = [f.name for f in SCHEMAS["dim_variables_etf"].fields]
    fresh = merged.filter(F.col("estado") == "nueva").drop("variable_etf_id")
    numbered = number_in_order(fresh, ["archivo", "pos"], "variable_etf_id", last_id)
    return merged.filter(F.col("estado") != "nueva").select(*columns).unionByName(numbered.select(*columns))


def successions(facts: DataFrame, variables: DataFrame, states: DataFrame) -> DataFrame:
    """What becomes of each value fact stored on a retired variable.

    The successor is the catalog variable with exactly the same name. ``estado`` is
    'sin_sucesora' without one, 'ambigua' with several, 'ocupada' when it already has a fact
    for that version and year or a fact with a smaller id moves there, else 'movida'.
    """
    current = variables.join(states, "variable_uid")
    heirs = current.filter(F.col("estado") != "retirada").groupBy("nombre_completo").agg(
        F.count(F.lit(1)).alias("n"), F.min("variable_uid").alias("uid_sucesora"), F.min("variable_etf_id").alias("id_sucesora")
    )
    retired = current.filter(F.col("estado") == "retirada").select("variable_etf_id", F.col("variable_uid").alias("uid_retirada"), "nombre_completo")
    one = F.col("n") == 1
    pairs = retired.join(heirs, "nombre_completo", "left").select(
        "variable_etf_id", "uid_retirada", F.coalesce("n", F.lit(0)).alias("n"),
        F.when(one, F.col("uid_sucesora")).alias("uid_sucesora"), F.when(one, F.col("id_sucesora")).alias("id_sucesora"),
    )
    concerned = facts.select("valor_etf_id", "version_id", "anho_id", "variable_etf_id").join(pairs, "variable_etf_id")

    place = ["version_id", "id_sucesora", "anho_id"]
    heirs_ids = pairs.select("id_sucesora").dropna().distinct()
    taken = facts.select("version_id", F.col("variable_etf_id").alias("id_sucesora"), "anho_id").join(heirs_ids, "id_sucesora", "left_semi")
    first = concerned.filter(F.col("n") == 1).groupBy(*place).agg(F.min("valor_etf_id").alias("_first"))
    free = first.join(taken, place, "left_anti")
    estado = (
        F.when(F.col("n") == 0, "sin_sucesora").when(F.col("n") > 1, "ambigua")
        .when(F.coalesce(F.col("_first") == F.col("valor_etf_id"), F.lit(False)), "movida").otherwise("ocupada")
    )
    return concerned.join(free, place, "left").select(
        "valor_etf_id", "version_id", "anho_id", "uid_retirada", "uid_sucesora", estado.alias("estado"), "id_sucesora"
    )
