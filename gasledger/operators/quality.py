"""Integrity checks of catalog rows and stored tables.

Each check adds a flag or a reason column so that callers can count, filter or
explain rows in one pass; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import uuids
from gasledger.operators.keys import mark_later_occurrences

SOURCE_ORDER = ("archivo", "pos")

# Quarantine reasons in priority order.
QUARANTINE_REASONS = ("null", "malformed", "stored", "duplicate")


def flag_invalid_uuids(parsed: DataFrame) -> DataFrame:
    """uid_invalido: variable_uid NULL or malformed; node_invalido: non-NULL and malformed."""
    return parsed.withColumn(
        "uid_invalido", ~F.coalesce(uuids.is_valid_uuid(F.col("variable_uid")), F.lit(False))
    ).withColumn(
        "node_invalido",
        F.col("node_uid").isNotNull() & ~F.coalesce(uuids.is_valid_uuid(F.col("node_uid")), F.lit(False)),
    )


def flag_duplicates(parsed: DataFrame, order=SOURCE_ORDER) -> DataFrame:
    """repetido: an earlier row in source order has the same raw variable_uid."""
    return mark_later_occurrences(parsed, ["variable_uid"], list(order), "repetido")


def exclude_existing(parsed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """ya_almacenado: the raw variable_uid equals a stored variable_uid as text."""
    if stored is None:
        return parsed.withColumn("ya_almacenado", F.lit(False))
    keys = stored.select(F.col("variable_uid").alias("_stored_uid")).where(
        F.col("_stored_uid").isNotNull()
    ).distinct()
    return (
        parsed.join(keys, parsed["variable_uid"] == keys["_stored_uid"], "left")
        .withColumn("ya_almacenado", F.col("_stored_uid").isNotNull())
        .drop("_stored_uid")
    )


def flag_quarantine(parsed: DataFrame, stored: DataFrame | None = None, order=SOURCE_ORDER) -> DataFrame:
    """All integrity flags plus ``motivo``, the first reason that applies, or NULL."""
    flagged = flag_duplicates(exclude_existing(flag_invalid_uuids(parsed), stored), order)
    motivo = (
        F.when(F.col("variable_uid").isNull(), F.lit("null"))
        .when(F.col("uid_invalido"), F.lit("malformed"))
        .when(F.col("ya_almacenado"), F.lit("stored"))
        .when(F.col("repetido"), F.lit("duplicate"))
    )
    return flagged.withColumn("motivo", motivo)


def split_quarantine(parsed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every input row once, with its quarantine reason (NULL for valid rows)."""
    return flag_quarantine(parsed, stored).select(
        "archivo", "pos", "variable_uid", "nombre_completo", "motivo"
    )


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("motivo").isNull())


def integrity_report(parsed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Seven integrity counts, one row each; a row can count under several."""
    f = flag_quarantine(parsed, stored)
    counts = f.agg(
        F.count_if(F.col("variable_uid").isNull()).alias("variable_uid_nulo"),
        F.count_if(F.col("nombre_completo").isNull()).alias("nombre_completo_nulo"),
        F.count_if(F.col("medida").isNull()).alias("medida_nulo"),
        F.count_if(F.col("sector").isNull()).alias("sector_nulo"),
        F.count_if(F.col("uid_invalido")).alias("variable_uid_invalido"),
        F.count_if(F.col("node_invalido")).alias("node_uid_invalido"),
        F.count_if(F.col("repetido")).alias("duplicado"),
        F.count_if(F.col("ya_almacenado")).alias("ya_almacenado"),
    )
    checks = counts.columns
    return counts.unpivot([], checks, "check", "n").select(
        "check", F.col("n").cast("bigint").alias("n")
    )


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Fail the job when ``column`` is NULL on any row; otherwise pass rows through."""
    checked = F.when(
        F.col(column).isNull(),
        F.raise_error(F.lit(f"load aborted: column {column} is NULL after cleaning")),
    ).otherwise(F.col(column))
    return df.withColumn(column, checked.cast(df.schema[column].dataType))


def parse_stats(parsed: DataFrame) -> DataFrame:
    """One row of counts over parsed rows before quarantine."""
    return parsed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("codigo_ipcc").isNotNull()).alias("con_codigo"),
        F.count_if(F.col("codigo_ipcc").isNull()).alias("sin_codigo"),
        F.count_if(F.col("es_editable")).alias("editables"),
        F.count_if(F.col("es_calculada")).alias("calculadas"),
        F.count_if(F.col("medida_fallback")).alias("medida_fallback"),
    )


def uuid_cleanup_stats(valid: DataFrame) -> DataFrame:
    """NULL node UIDs before and after normalisation, and the difference."""
    after = uuids.canonical_uuid(F.col("node_uid"))
    stats = valid.agg(
        F.count_if(F.col("node_uid").isNull()).alias("nulos_antes"),
        F.count_if(after.isNull()).alias("nulos_despues"),
    )
    return stats.withColumn("normalizados_a_null", F.col("nulos_despues") - F.col("nulos_antes"))


def sector_summary(variables: DataFrame) -> DataFrame:
    """Per sector: total, with code, editable, calculated, distinct non-null gases."""
    return variables.groupBy("sector").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("codigo_ipcc").isNotNull()).alias("con_codigo"),
        F.count_if(F.col("es_editable")).alias("editables"),
        F.count_if(F.col("es_calculada")).alias("calculadas"),
        F.countDistinct("gas_codigo").alias("gases"),
    )


def value_distribution(parsed: DataFrame, column: str) -> DataFrame:
    """Frequency of each value of ``column`` (NULL is a group) and its share of rows."""
    total = parsed.count()
    counts = parsed.groupBy(F.col(column).cast("string").alias("valor")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("share", F.col("n") / F.lit(float(max(total, 1))))


def reconcile_load(stored_in_sectors: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored count against valid count, from one aggregate over both inputs."""
    both = stored_in_sectors.select(F.lit(1).alias("_s"), F.lit(0).alias("_v")).unionByName(
        valid.select(F.lit(0).alias("_s"), F.lit(1).alias("_v"))
    )
    totals = both.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("almacenadas"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("validas"),
    )
    return totals.withColumn("diferencia", F.col("almacenadas") - F.col("validas")).withColumn(
        "cuadra", F.col("diferencia") == 0
    )


# Variables in the published catalog, all sectors together.
CATALOG_VARIABLES = 71612


def reconcile_total(stored: DataFrame, expected: int) -> DataFrame:
    """The number of stored rows against a known total; a difference is reported, not an error."""
    counted = stored.agg(F.count(F.lit(1)).alias("almacenadas")).withColumn("esperadas", F.lit(expected).cast("bigint"))
    difference = F.col("almacenadas") - F.col("esperadas")
    return counted.withColumn("diferencia", difference).withColumn("cuadra", difference == 0)


def check_unique(
    rows: DataFrame, stored: DataFrame | None, key: str | Sequence[str] = "variable_uid", order=SOURCE_ORDER
) -> DataFrame:
    """Rows whose key is stored ('stored') or repeats an earlier row ('batch').

    ``key`` names one column or several. The earliest row of a key in source order
    passes; a key with a NULL in it always passes.
    """
    key = [key] if isinstance(key, str) else list(key)
    checked = mark_later_occurrences(rows, key, list(order), "_later")
    if stored is not None:
        keys = stored.select(*key).dropna().distinct().withColumn("_stored_key", F.lit(True))
        checked = checked.join(keys, key, "left").select(
            *[checked[c] for c in checked.columns], F.col("_stored_key").isNotNull().alias("_in_store")
        )
    else:
        checked = checked.withColumn("_in_store", F.lit(False))
    donde = (
        F.when(F.greatest(F.lit(False), *[F.col(k).isNull() for k in key]), F.lit(None))
        .when(F.col("_in_store"), F.lit("stored"))
        .when(F.col("_later"), F.lit("batch"))
    )
    return (
        checked.withColumn("donde", donde.cast("string"))
        .filter(F.col("donde").isNotNull())
        .drop("_later", "_in_store")
    )


# NOT NULL and CHECK rules of the variable table, as (rule name, violation).
VARIABLE_SECTORS = ("agriculture", "lulucf", "energy", "ippu", "waste")


def variable_rules():
    """Rules a new variable row must meet before it is numbered (its id comes later)."""
    return table_rules("dim_variables_etf", skip=("variable_etf_id",))


def table_rules(name: str, skip: tuple[str, ...] = ()):
    """(rule name, violation) pairs of a stored table's NOT NULL and CHECK rules."""
    from gasledger.tables import CHECKS, NOT_NULL

    rules = [(f"{c}_not_null", F.col(c).isNull()) for c in NOT_NULL.get(name, []) if c not in skip]
    for column, allowed in CHECKS.get(name, []):
        if column in skip:
            continue
        if isinstance(allowed, tuple) and len(allowed) == 2 and all(isinstance(v, int) for v in allowed):
            broken = F.col(column).isNotNull() & ~F.col(column).between(*allowed)
        else:
            broken = F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))
        rules.append((f"{column}_check", broken))
    return tuple(rules)


def stored_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of stored tables that break a NOT NULL, CHECK or UNIQUE rule: table, id, rule.

    Of rows that share a unique key, all but those with the smallest id break the rule.
    """
    from gasledger.tables import UNIQUE

    parts = []
    for name, df in tables.items():
        rules = table_rules(name)
        if not rules:
            continue
        id_col = df.columns[0]
        parts.append(
            check_row_constraints(df.withColumn("_id", F.col(id_col).cast("bigint")), rules, keys=("_id",))
            .select(F.lit(name).alias("tabla"), F.col("_id").alias("id"), "regla")
        )
        for key in UNIQUE.get(name, []):
            repeated = repeated_keys(df, key, id_col).select(F.col(id_col).cast("bigint").alias("id"))
            parts.append(repeated.select(F.lit(name).alias("tabla"), "id", F.lit("_".join([*key, "unique"])).alias("regla")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(rows: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Rows whose key, free of NULLs, a row with a smaller id has too."""
    firsts = rows.groupBy(*key).agg(F.min(id_column).alias("_first"), F.max(id_column).alias("_last"))
    return rows.join(firsts.where("_first < _last"), list(key)).where(F.col(id_column) > F.col("_first")).select(*rows.columns)


def stored_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that repeat a unique key of their table: (tabla, clave, id, id_primero).

    ``id_primero`` is the row that stands, the one with the smallest id. A key with a NULL in
    it never conflicts.
    """
    from gasledger.tables import UNIQUE

    parts = []
    for name, rows in tables.items():
        number = rows.columns[0]
        for key in UNIQUE.get(name, []):
            first = rows.dropna(subset=list(key)).groupBy(*key).agg(F.min(number).alias("_first"), F.max(number).alias("_last"))
            later = rows.join(first.where("_first < _last"), list(key)).where(F.col(number) > F.col("_first"))
            ids = [F.col(c).cast("bigint").alias(a) for c, a in ((number, "id"), ("_first", "id_primero"))]
            parts.append(later.select(F.lit(name).alias("tabla"), F.lit(",".join(key)).alias("clave"), *ids))
    return reduce(DataFrame.unionByName, parts)


def first_broken_rule(rules) -> "F.Column":
    """Name of the first rule whose violation holds, NULL when none does."""
    expr = None
    for name, violated in rules:
        cond = F.coalesce(violated, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def missing_keys(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Expected keys that are absent from ``actual``; extra actual keys are ignored."""
    return expected.select(*keys).subtract(actual.select(*keys))


def check_single_active(versions: DataFrame) -> DataFrame:
    """Active-version count, with the stored rule (<= 1) and the start-up rule (= 1)."""
    n = versions.agg(F.count_if(F.col("activa")).alias("activas"))
    return n.select(
        F.coalesce(F.col("activas"), F.lit(0)).cast("bigint").alias("activas"),
    ).select(
        "activas",
        (F.col("activas") <= 1).alias("como_mucho_una"),
        (F.col("activas") == 1).alias("exactamente_una"),
    )


def orphans(child: DataFrame, table: str, references: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Non-NULL references of ``child`` without a parent row: (tabla, id, columna, valor).

    ``references`` names each column with the table of its parents' keys, which has one column and
    no key twice. All references are looked up in one pass over ``child``, whose id is its first column.
    """
    rows, missing = child, []
    for n, (column, keys) in enumerate(references):
        rows = rows.join(keys.toDF(f"_parent{n}"), F.col(column) == F.col(f"_parent{n}"), "left")
        orphan = F.struct(F.lit(column).alias("columna"), F.col(column).cast("string").alias("valor"))
        missing.append(F.when(F.col(column).isNotNull() & F.col(f"_parent{n}").isNull(), orphan))
    found = rows.select(F.col(child.columns[0]).cast("bigint").alias("id"), F.explode(F.array_compact(F.array(*missing))).alias("_orphan"))
    return found.select(F.lit(table).alias("tabla"), "id", "_orphan.columna", "_orphan.valor")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL reference without a parent row, one row per orphan reference.

    The references checked are the declared foreign keys among the given
    tables; a child's id is its first column. Parents that are small fixed
    reference tables are broadcast; the variable dimension is left to the planner.
    """
    from gasledger.tables import FOREIGN_KEYS

    small = {"dim_versiones", "dim_anhos", "dim_departamentos", "dim_categorias_ipcc"}

    def keys(parent: str, column: str) -> DataFrame:
        found = tables[parent].select(column).where(F.col(column).isNotNull()).distinct()
        return F.broadcast(found) if parent in small else found

    checks = []
    for child, declared in FOREIGN_KEYS.items():
        references = [(column, keys(parent, key)) for column, parent, key in declared if parent in tables]
        if child in tables and references:
            checks.append(orphans(tables[child], child, references))
    return reduce(DataFrame.unionByName, checks)


# NOT NULL and CHECK rules of the value fact table, applied to report elements.
VALUE_TYPES = ("numeric", "NK", "dropdown")


def value_element_rules():
    return (
        ("variable_uid_not_null", F.col("variable_uid").isNull()),
        ("valor_tipo_not_null", F.col("type").isNull()),
        ("valor_tipo_check", F.col("type").isNotNull() & ~F.col("type").isin(list(VALUE_TYPES))),
        ("anho_not_null", F.col("year").isNull()),
        ("anho_check", F.col("year").isNotNull() & ~F.col("year").between(1990, 2100)),
    )


def check_row_constraints(elements: DataFrame, rules=None, keys=("entrega_id", "posicion")) -> DataFrame:
    """One row per element and broken rule: keys and the rule's name."""
    rules = rules if rules is not None else value_element_rules()
    broken = F.array_compact(F.array(*[F.when(F.coalesce(v, F.lit(False)), F.lit(name)) for name, v in rules]))
    return elements.select(*keys, F.explode(broken).alias("regla"))


# The same queries stated in SQL, independently of the plans above; the tests
# run them in DuckDB and compare.
SECTOR_SUMMARY_SQL = """
SELECT sector, count(*) AS total,
       count(*) FILTER (WHERE codigo_ipcc IS NOT NULL) AS con_codigo,
       count(*) FILTER (WHERE es_editable) AS editables,
       count(*) FILTER (WHERE es_calculada) AS calculadas,
       count(DISTINCT gas_codigo) AS gases
FROM dim_variables_etf GROUP BY sector
"""

CHECK_SINGLE_ACTIVE_SQL = """
SELECT count(*) FILTER (WHERE activa) AS activas,
       count(*) FILTER (WHERE activa) <= 1 AS como_mucho_una,
       count(*) FILTER (WHERE activa) = 1 AS exactamente_una
FROM dim_versiones
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'fact_valores_etf' AS tabla, CAST(valor_etf_id AS BIGINT) AS id, 'version_id' AS columna, CAST(version_id AS VARCHAR) AS valor
FROM fact_valores_etf WHERE version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM dim_versiones WHERE version_id IS NOT NULL)
UNION ALL
SELECT 'fact_valores_etf', valor_etf_id, 'variable_etf_id', CAST(variable_etf_id AS VARCHAR)
FROM fact_valores_etf WHERE variable_etf_id IS NOT NULL AND variable_etf_id NOT IN (SELECT variable_etf_id FROM dim_variables_etf WHERE variable_etf_id IS NOT NULL)
UNION ALL
SELECT 'fact_valores_etf', valor_etf_id, 'anho_id', CAST(anho_id AS VARCHAR)
FROM fact_valores_etf WHERE anho_id IS NOT NULL AND anho_id NOT BETWEEN 1 AND 35
UNION ALL
SELECT 'fact_datos_actividad', dato_actividad_id, 'version_id', CAST(version_id AS VARCHAR)
FROM fact_datos_actividad WHERE version_id IS NOT NULL AND version_id NOT IN (SELECT version_id FROM dim_versiones WHERE version_id IS NOT NULL)
UNION ALL
SELECT 'fact_datos_actividad', dato_actividad_id, 'anho_id', CAST(anho_id AS VARCHAR)
FROM fact_datos_actividad WHERE anho_id IS NOT NULL AND anho_id NOT BETWEEN 1 AND 35
UNION ALL
SELECT 'fact_datos_actividad', dato_actividad_id, 'departamento_id', CAST(departamento_id AS VARCHAR)
FROM fact_datos_actividad WHERE departamento_id IS NOT NULL AND departamento_id NOT IN (SELECT departamento_id FROM dim_departamentos WHERE departamento_id IS NOT NULL)
UNION ALL
SELECT 'fact_datos_actividad', dato_actividad_id, 'categoria_id', CAST(categoria_id AS VARCHAR)
FROM fact_datos_actividad WHERE categoria_id IS NOT NULL AND categoria_id NOT IN (SELECT categoria_id FROM dim_categorias_ipcc WHERE categoria_id IS NOT NULL)
UNION ALL
SELECT 'dim_categorias_ipcc', categoria_id, 'codigo_padre', codigo_padre
FROM dim_categorias_ipcc WHERE codigo_padre IS NOT NULL AND codigo_padre NOT IN (SELECT codigo_ipcc FROM dim_categorias_ipcc WHERE codigo_ipcc IS NOT NULL)
"""
