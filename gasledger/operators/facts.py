"""Insert-or-update of fact rows on their natural keys, one version at a time.

Each function returns the complete new contents of the touched version's
partition; callers swap that partition in, so other versions are never read
back or rewritten. New ids are numbered in key order above every stored id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.operators.keys import number_in_order
from gasledger.tables import SCHEMAS

VALUE_KEY = ["version_id", "variable_etf_id", "anho_id"]
VALUE_PAYLOAD = ["valor_tipo", "valor_numerico", "valor_nk", "valor_dropdown", "descripcion", "origen"]


def value_bucket():
    """Buckets of 1024 consecutive variable ids bound each numbering window."""
    return [F.floor(F.col("variable_etf_id") / 1024)]

ACTIVITY_KEY = ["version_id", "anho_id", "departamento_id", "categoria_id", "tipo_dato"]


def _cols(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields]


def upsert_value_facts(stored_version: DataFrame, incoming: DataFrame, start_id: int, loaded_at: dt.datetime) -> DataFrame:
    """New contents of one version's value facts after applying ``incoming``.

    Incoming keys keep their stored id and take the incoming payload; their
    load time changes only when the payload does, so reapplying the same set
    leaves the table identical. Stored keys not incoming are unchanged.
    """
    inc = incoming.select(*VALUE_KEY, *[F.col(c).alias(f"in_{c}") for c in VALUE_PAYLOAD])
    joined = stored_version.join(inc, VALUE_KEY, "full_outer")
    is_incoming = F.col("in_origen").isNotNull()
    unchanged = None
    for c in VALUE_PAYLOAD:
        same = F.col(c).eqNullSafe(F.col(f"in_{c}"))
        unchanged = same if unchanged is None else unchanged & same
    merged = joined.select(
        "valor_etf_id",
        *VALUE_KEY,
        *[F.when(is_incoming, F.col(f"in_{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_PAYLOAD],
        F.when(is_incoming & F.col("valor_etf_id").isNotNull() & ~unchanged, F.lit(loaded_at))
        .when(F.col("valor_etf_id").isNull(), F.lit(loaded_at))
        .otherwise(F.col("cargado_en"))
        .alias("cargado_en"),
    )
    existing = merged.filter(F.col("valor_etf_id").isNotNull())
    new = number_in_order(
        merged.filter(F.col("valor_etf_id").isNull()).drop("valor_etf_id"),
        ["variable_etf_id", "anho_id"],
        "valor_etf_id",
        start_id,
        bucket=value_bucket(),
    )
    return existing.unionByName(new).select(*_cols("fact_valores_etf"))


def new_value_facts(stored_version: DataFrame, incoming: DataFrame, start_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Incoming value facts whose key is not stored, with new ids (for appends)."""
    fresh = incoming.join(stored_version.select(*VALUE_KEY), VALUE_KEY, "left_anti")
    numbered = number_in_order(fresh, ["variable_etf_id", "anho_id"], "valor_etf_id", start_id, bucket=value_bucket())
    return numbered.withColumn("cargado_en", F.lit(loaded_at)).select(*_cols("fact_valores_etf"))


def upsert_activity_facts(
    stored_version: DataFrame, incoming: DataFrame, start_id: int, batch_id: str, loaded_at: dt.datetime, method: str | None = None
) -> DataFrame:
    """New contents of one version's activity facts after applying ``incoming``.

    The key matches NULL department to NULL. Stored rows of an incoming key
    collapse into the one with the smallest id, which takes the incoming value
    and unit and keeps its other columns; other stored rows stay as they are. ``method``
    names how the incoming values were estimated, if they were.
    """
    renamed = [f"_k{i}" for i in range(len(ACTIVITY_KEY))]
    inc = incoming.select(*[F.col(k).alias(r) for k, r in zip(ACTIVITY_KEY, renamed)], F.col("valor").alias("in_valor"), F.col("unidad").alias("in_unidad"))
    cond = None
    for k, r in zip(ACTIVITY_KEY, renamed):
        c = stored_version[k].eqNullSafe(inc[r])
        cond = c if cond is None else cond & c
    untouched = stored_version.join(inc, cond, "left_anti")
    touched = stored_version.join(inc, cond, "inner")
    keep_cols = [c for c in _cols("fact_datos_actividad") if c not in ACTIVITY_KEY]
    collapsed = touched.groupBy(*ACTIVITY_KEY).agg(
        F.min(F.struct("dato_actividad_id", *[c for c in keep_cols if c != "dato_actividad_id"], "in_valor", "in_unidad")).alias("s")
    )
    updated = collapsed.select(
        *ACTIVITY_KEY,
        *[F.col("s")[c].alias(c) for c in keep_cols if c not in ("valor", "unidad", "metodo_empalme")],
        F.coalesce(F.lit(method), F.col("s")["metodo_empalme"]).alias("metodo_empalme"),
        F.col("s")["in_valor"].alias("valor"),
        F.col("s")["in_unidad"].alias("unidad"),
    )
    stored_keys = stored_version.select(*[F.col(k).alias(r) for k, r in zip(ACTIVITY_KEY, renamed)]).distinct()
    cond_new = None
    for k, r in zip(ACTIVITY_KEY, renamed):
        c = incoming[k].eqNullSafe(stored_keys[r])
        cond_new = c if cond_new is None else cond_new & c
    fresh = incoming.join(stored_keys, cond_new, "left_anti").select(
        *ACTIVITY_KEY,
        "valor",
        "unidad",
        F.lit(None).cast("string").alias("tier"),
        F.lit(None).cast("string").alias("fuente"),
        F.lit(method).cast("string").alias("metodo_empalme"),
        F.lit(batch_id).alias("id_lote_carga"),
        F.lit(loaded_at).cast("timestamp").alias("cargado_en"),
    )
    numbered = number_in_order(
        fresh.withColumn("_dep", F.coalesce(F.col("departamento_id"), F.lit(-1))),
        ["anho_id", "_dep", "categoria_id", "tipo_dato"],
        "dato_actividad_id",
        start_id,
        bucket=[F.col("anho_id"), F.col("_dep")],
    ).drop("_dep")
    cols = _cols("fact_datos_actividad")
    return untouched.select(*cols).unionByName(updated.select(*cols)).unionByName(numbered.select(*cols))
