"""Continuous extension of the variable dimension as catalog files arrive.

Each micro-batch runs the incremental catalog load with source
order (arrival, position): among spellings of one UUID the earliest arriving
file wins, and ids follow arrival order. The load is idempotent, so a
replayed batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasledger.plans import catalog_loads as loads
from gasledger.session import write_through
from gasledger.sources.warehouse import Warehouse
from gasledger.streaming import arriving_rows


def stream_catalog_files(
    spark: SparkSession, source: str, roles: DataFrame, wh: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Run until the source holds no new files; return the rows appended."""
    before = wh.read("dim_variables_etf").agg(F.max("variable_etf_id")).first()[0] or 0
    raw = arriving_rows(spark, "raw_catalogo_etf", source, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only names and times are ranked; the documents stay where they are read.
        names = batch.select("recibido_en", "archivo").distinct()
        ranked = names.withColumn("arrival", F.row_number().over(Window.orderBy("recibido_en", "archivo")).cast("int"))
        arrivals = write_through(ranked, "arrivals")
        if arrivals.isEmpty():
            return
        same = [batch[c].eqNullSafe(arrivals[c]) for c in ("recibido_en", "archivo")]
        files = batch.join(F.broadcast(arrivals), same).select(*[batch[c] for c in batch.columns], "arrival")
        loads.extend_catalog(spark, files, roles, wh, etapa="stream_catalog_files", order=("arrival", "pos"))

    query = (
        raw.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{wh.root}/_checkpoints/catalog_files")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("dim_variables_etf").filter(F.col("variable_etf_id") > before)
