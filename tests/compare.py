"""Comparing Spark results with DuckDB results or with plain Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "dim_versiones", "dim_departamentos", "ref_nk_codigos", "dim_categorias_ipcc", "ref_roles_sector",
    "raw_catalogo_etf", "raw_reportes_sector", "raw_datos_actividad", "dim_variables_etf",
    "fact_valores_etf", "fact_datos_actividad", "ref_superficie_sector",
)


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def canonical(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]
