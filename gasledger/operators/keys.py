"""Ordering helpers that stay distributed: first occurrence and consecutive ids.

Neither uses a window without a partition key. "First in source order" is a
pre-aggregated minimum per key joined back, so a key that holds a third of the
rows still reduces to one row before the shuffle; consecutive ids come from
bounded buckets, their cumulative counts, and a row number within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket when numbering rows in order; buckets bound the work of any
# single window partition regardless of how the rows are distributed.
BUCKET_ROWS = 4096


def mark_later_occurrences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str
) -> DataFrame:
    """Add ``flag`` = true on every row whose key appeared earlier in ``order``.

    NULL keys form one group (null-safe match). The result does not depend on
    partitioning: the first row is the minimum of the order columns per key.
    """
    renamed = [f"_k{i}" for i in range(len(keys))]
    firsts = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.min(F.struct(*order)).alias("_first")
    )
    cond = [df[k].eqNullSafe(firsts[r]) for k, r in zip(keys, renamed)]
    joined = df.join(firsts, cond, "left")
    return joined.withColumn(flag, F.struct(*[df[c] for c in order]) != F.col("_first")).drop(
        "_first", *renamed
    )


def number_in_order(
    df: DataFrame,
    order: Sequence[str],
    id_column: str,
    start: int | Column = 0,
    bucket: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``id_column`` = start + 1-based rank of the row in ``order``.

    ``bucket`` are expressions monotone in ``order`` that cut the rows into
    bounded groups (by default the first order column and the last one divided
    by ``BUCKET_ROWS``). Only the per-bucket counts are ranked globally.
    """
    if bucket is None:
        bucket = [F.col(c) for c in order[:-1]] + [F.floor(F.col(order[-1]) / BUCKET_ROWS)]
    names = [f"_b{i}" for i in range(len(bucket))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(bucket, names)])
    counts = tagged.groupBy(*names).count()
    running = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("count").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*names).orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(offsets, names, "inner")
        .withColumn(
            id_column,
            (start_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"),
        )
        .drop("_offset", *names)
    )


def max_id(df: DataFrame, column: str) -> int:
    """Largest value of an id column, 0 for an empty table (a single scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
