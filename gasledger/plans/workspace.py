"""Warehouses for one run: a fresh folder below the shared folder, started
from stored tables found in a source folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gasledger.session import new_work_dir
from gasledger.sources.warehouse import Warehouse
from gasledger.tables import empty_table, table_exists


def warehouse_from(spark: SparkSession, folder: str, tables: list[str], label: str = "warehouse") -> Warehouse:
    """A new warehouse whose listed tables start as ``folder``'s tables.

    Existing tables are attached without copying (they are only read; writes
    add generations in the new warehouse). Tables absent from the folder start
    empty.
    """
    wh = Warehouse(spark, new_work_dir(spark, label))
    for name in tables:
        if table_exists(spark, folder, name):
            wh.attach_parquet(name, f"{folder.rstrip('/')}/{name}.parquet")
        else:
            wh.replace(name, empty_table(spark, name))
    return wh
