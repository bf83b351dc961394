"""Continuous landing of sector reports into one version's value facts.

Elements are resolved per row (a stream-static join to the variable table),
then a stateful aggregation keeps, per (variable, year), the element of the
latest arrival, delivery and position. Spark's state store holds one row per
key; each micro-batch emits only the keys it changed, and those are upserted
into the version's partition. Because the winner is a maximum, any split of
the input into batches, and any replay, gives the batch result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import exchange as ex
from gasledger.plans.fact_loads import upsert_values_into
from gasledger.session import write_through
from gasledger.sources import reports as rp
from gasledger.sources.warehouse import Warehouse
from gasledger.streaming import arriving_rows

FIRST_YEAR = 1990


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stream_sector_reports(
    spark: SparkSession, source: str, wh: Warehouse, version_id: int, files_per_batch: int | None = None
) -> DataFrame:
    """Run the continuous load until the source holds no new files; return the facts."""
    versions = wh.read("dim_versiones")
    row = versions.filter(F.col("version_id") == version_id).select("nombre_version").first()
    name = row["nombre_version"] if row else None
    variables = wh.read("dim_variables_etf").select("variable_uid", "variable_etf_id")
    raw = arriving_rows(spark, "raw_reportes_sector", source, files_per_batch)
    checkpoints = f"{wh.root}/_checkpoints/sector_reports_v{version_id}"

    def land(batch: DataFrame, batch_id: int) -> None:
        # A batch's staged reports are committed together, and so are its rejects: a delivery
        # that is found in a table is there as a whole, and a replayed batch adds nothing.
        parsed = write_through(rp.parse_reports(batch), "reports")
        staged = wh.read("raw_sector_json").select("entrega_id")
        wh.append("raw_sector_json", rp.land_sector_reports(batch, parsed).join(staged, "entrega_id", "left_anti"))
        known = wh.read("rechazos_valores").select("entrega_id").distinct()
        elements = rp.report_elements(batch, parsed).filter(F.col("data_version") == F.lit(name))
        rejects = ex.classify_elements(elements.join(known, "entrega_id", "left_anti"), variables).filter(F.col("motivo").isNotNull())
        wh.append("rechazos_valores", rejects.select(
            "entrega_id", "archivo_origen", "posicion", "variable_uid", "year", "type", "motivo"
        ))

    elements = rp.report_elements(raw).filter(F.col("data_version") == F.lit(name))
    good = ex.classify_elements(elements, variables).filter(F.col("motivo").isNull())
    t = F.col("type")
    winners = good.groupBy("variable_etf_id", "year").agg(
        F.max(
            F.struct(
                F.col("recibido_en").alias("r"),
                F.col("entrega_id").alias("e"),
                F.col("posicion").alias("p"),
                t.alias("type"),
                F.when(t == "numeric", F.col("number")).alias("number"),
                F.when(t == "NK", F.col("nk")).alias("nk"),
                F.when(t == "dropdown", F.col("option")).alias("option"),
                F.col("description").alias("description"),
            )
        ).alias("w")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        w = F.col("w")
        incoming = write_through(batch.select(
            F.lit(version_id).cast("int").alias("version_id"),
            F.col("variable_etf_id").cast("bigint"),
            (F.col("year") - (FIRST_YEAR - 1)).cast("int").alias("anho_id"),
            w["type"].alias("valor_tipo"),
            w["number"].cast("decimal(38,18)").alias("valor_numerico"),
            w["nk"].cast("int").alias("valor_nk"),
            w["option"].alias("valor_dropdown"),
            w["description"].alias("descripcion"),
            F.lit(ex.ORIGIN).alias("origen"),
        ), "incoming")
        # Only the hash buckets this batch touches are read, merged and swapped;
        # the new buckets are written as a new generation before the swap.
        upsert_values_into(wh, incoming, version_id, _now())

    q1 = (
        raw.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{checkpoints}/landing")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2 = (
        winners.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoints}/winners")
        .trigger(availableNow=True)
        .start()
    )
    q2.awaitTermination()
    return wh.read("fact_valores_etf")
