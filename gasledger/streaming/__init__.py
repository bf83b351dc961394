"""Continuous loads with Structured Streaming.

Every job reads its raw table as a file stream, keeps its progress in a
checkpoint below the shared folder, and writes through ``foreachBatch`` with
key-based, idempotent merges, so a stop and restart (or a replayed batch after
a lost executor) neither loses nor repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.tables import SCHEMAS

BATCH_BYTES = 1 << 30


def arriving_rows(spark: SparkSession, name: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table ``name`` as a stream of the files at ``source``.

    A batch takes files up to ``BATCH_BYTES`` together, so that a backlog of many small files
    costs a few batches: each one also reads stored tables. ``files_per_batch`` counts files instead.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(source)


def single_file_source(folder: str, name: str) -> str:
    """A file-stream path for a table stored as one Parquet file in ``folder``.

    File streams watch a directory or a glob; a one-character class turns the
    file name into a glob that matches only that file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
