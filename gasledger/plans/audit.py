"""The audit trail: one log row per stage run, with a JSON object of metrics."""

from __future__ import annotations

import datetime as dt
import getpass
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.sources.warehouse import Warehouse
from gasledger.tables import SCHEMAS

RESULTS = ("ok", "warning", "error")


def outcome(rejected: int) -> str:
    """'warning' when any row was rejected, else 'ok'; quarantine alone does not warn."""
    return "warning" if rejected > 0 else "ok"


def append_audit_log(
    wh: Warehouse,
    etapa: str,
    resultado: str,
    mensaje: str,
    detalle: dict,
    run_at: dt.datetime,
    version_id: int | None = None,
    sector: str | None = None,
    duracion_ms: int | None = None,
) -> DataFrame:
    """Append one log row with an id above every earlier one; return that row."""
    if resultado not in RESULTS:
        raise ValueError(f"resultado must be one of {RESULTS}")
    log_id = wh.max_id("log_pipeline") + 1
    try:
        user = getpass.getuser()
    except OSError:
        user = None
    row = [
        (
            log_id,
            etapa,
            version_id,
            sector,
            resultado,
            mensaje,
            json.dumps(detalle, sort_keys=True, ensure_ascii=False),
            duracion_ms,
            run_at,
            user,
        )
    ]
    new = wh.spark.createDataFrame(row, SCHEMAS["log_pipeline"])
    wh.append("log_pipeline", new)
    return wh.read("log_pipeline").filter(F.col("log_id") == log_id)
