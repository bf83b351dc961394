"""Delivered sector reports: landing whole documents and reading their values.

A report is one JSON document per delivery. Documents are parsed with an
explicit schema by Spark's JSON reader; numbers are read straight into
decimal(38,18), so they never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = (
    "version struct<metadata_ver: string, data_version: string>, "
    "data struct<values: array<struct<variable_uid: string, year: int, type: string, "
    "number: decimal(38,18), nk: int, option: string, description: string>>>, "
    "description string"
)


LARGE = 9e19  # decimal(38,18) has room for 20 digits before the point
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read_whole(text: str, schema: str) -> tuple[Column, Column]:
    """(document, whether the whole text is one JSON object).

    Spark's reader stops after the first value. The text is therefore read as the first of
    two array elements; the second, a hash of the text, is only reached when the text is
    exactly one value.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), F.col(text), F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    both = F.from_json(pair, f"array<struct<{schema}, _mark: string>>", STRICT_JSON)
    whole = (F.size(both) == 2) & (F.get(both, F.lit(1))["_mark"] == mark) & F.col(text).rlike(r"^\s*\{")
    return F.get(both, F.lit(0)), F.coalesce(whole, F.lit(False))


def parse_reports(raw_reports: DataFrame) -> DataFrame:
    """Parseable deliveries with their parsed document in ``_doc``.

    A job that both lands and flattens reports parses once with this and
    passes the result to both.
    """
    return _parsed(raw_reports)


def _parsed(raw_reports: DataFrame) -> DataFrame:
    # Documents are parsed where the file is read, so their text is never shuffled.
    doc, whole = _read_whole("contenido", REPORT_SCHEMA)
    return raw_reports.withColumns({"_doc": doc, "_whole": whole, "_large": _large_numbers("contenido")}).filter("_whole").drop("_whole")


def _large_numbers(text: str) -> Column:
    """Positions of the values whose number may have too many digits for decimal(38,18), which then reads it as NULL.

    Only documents with a very long or a scaled-up number are read for this; for the others it is NULL.
    """
    values = F.from_json(text, "data struct<values: array<struct<number: double>>>", STRICT_JSON)["data"]["values"]
    positions = F.array_compact(F.transform(values, lambda v, at: F.when(F.abs(v["number"]) >= LARGE, at)))
    return F.when(F.col(text).rlike(r'"number"\s*:\s*-?([0-9]{21}|[0-9.]+[eE]\+?[0-9])'), positions)


def land_sector_reports(raw_reports: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One staged row per parseable delivery, with its year range and version fields."""
    doc = F.col("_doc")
    years = F.transform(doc["data"]["values"], lambda v: v["year"])
    return (parsed if parsed is not None else _parsed(raw_reports)).select(
        "entrega_id",
        "sector",
        F.array_min(years).alias("anho_desde"),
        F.array_max(years).alias("anho_hasta"),
        doc["version"]["metadata_ver"].alias("metadata_ver"),
        doc["version"]["data_version"].alias("data_version"),
        "contenido",
        "archivo_origen",
        F.col("recibido_en").alias("cargado_en"),
    )


def unparseable_deliveries(raw_reports: DataFrame) -> DataFrame:
    """Deliveries whose content is not a JSON object; they land nowhere."""
    return raw_reports.filter(~_read_whole("contenido", "_other: string")[1]).select(
        "entrega_id", "archivo_origen", "sector", "recibido_en"
    )


def report_elements(raw_reports: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per data.values element of every parseable delivery.

    Carries the delivery's id, file, sector, arrival time and version name,
    and the element's 0-based position. ``too_large`` marks numbers that no stored value can hold.
    """
    doc = F.col("_doc")
    exploded = (parsed if parsed is not None else _parsed(raw_reports)).select(
        "entrega_id",
        "archivo_origen",
        "sector",
        "recibido_en",
        doc["version"]["data_version"].alias("data_version"),
        "_large",
        F.posexplode(doc["data"]["values"]).alias("posicion", "e"),
    )
    e = F.col("e")
    return exploded.select(
        "entrega_id",
        "archivo_origen",
        "sector",
        "recibido_en",
        "data_version",
        F.col("posicion").cast("int").alias("posicion"),
        e["variable_uid"].alias("variable_uid"),
        e["year"].alias("year"),
        e["type"].alias("type"),
        e["number"].alias("number"),
        e["nk"].alias("nk"),
        e["option"].alias("option"),
        e["description"].alias("description"),
        F.coalesce(F.array_contains("_large", F.col("posicion")) & e["number"].isNull(), F.lit(False)).alias("too_large"),
    )


# The same reading of report documents stated in SQL, used by the tests to
# check the plans above: parseable deliveries and their elements with typed fields.
# Numbers go through json_transform to DECIMAL, which reads their exact text.
REPORT_ELEMENTS_SQL = """
docs AS (
  SELECT entrega_id, archivo_origen, sector, recibido_en, contenido,
         json_extract_string(contenido, '$.version.metadata_ver') AS metadata_ver,
         json_extract_string(contenido, '$.version.data_version') AS data_version,
         CAST(json_extract(contenido, '$.data.values') AS JSON[]) AS vals,
         json_transform(contenido, '{"data": {"values": [{"number": "DECIMAL(38,18)"}]}}').data."values" AS nums
  FROM raw_reportes_sector
  WHERE json_valid(contenido) AND json_type(contenido) = 'OBJECT'),
raw_els AS (
  SELECT d.entrega_id, d.archivo_origen, d.sector, d.recibido_en, d.data_version,
         CAST(u.i - 1 AS INTEGER) AS posicion, u.e, d.nums[u.i].number AS exact_number
  FROM docs d, LATERAL (SELECT unnest(d.vals) AS e, generate_subscripts(d.vals, 1) AS i) u),
els AS (
  SELECT entrega_id, archivo_origen, sector, recibido_en, data_version, posicion,
         json_extract_string(e, '$.variable_uid') AS variable_uid,
         CASE WHEN json_type(e, '$.year') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(e, '$.year') AS INTEGER) END AS year,
         json_extract_string(e, '$.type') AS type,
         exact_number AS number,
         CASE WHEN json_type(e, '$.nk') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(e, '$.nk') AS INTEGER) END AS nk,
         json_extract_string(e, '$.option') AS option,
         json_extract_string(e, '$.description') AS description
  FROM raw_els)
"""

LAND_SECTOR_REPORTS_SQL = "WITH " + REPORT_ELEMENTS_SQL + """,
years AS (SELECT entrega_id, min(year) AS lo, max(year) AS hi FROM els GROUP BY entrega_id)
SELECT d.entrega_id, d.sector, y.lo AS anho_desde, y.hi AS anho_hasta, d.metadata_ver, d.data_version,
       d.contenido, d.archivo_origen, d.recibido_en AS cargado_en
FROM docs d LEFT JOIN years y ON y.entrega_id = d.entrega_id
"""

CHECK_ROW_CONSTRAINTS_SQL = "WITH " + REPORT_ELEMENTS_SQL + """
SELECT entrega_id, posicion, 'variable_uid_not_null' AS regla FROM els WHERE variable_uid IS NULL
UNION ALL SELECT entrega_id, posicion, 'valor_tipo_not_null' FROM els WHERE type IS NULL
UNION ALL SELECT entrega_id, posicion, 'valor_tipo_check' FROM els
  WHERE type IS NOT NULL AND type NOT IN ('numeric', 'NK', 'dropdown')
UNION ALL SELECT entrega_id, posicion, 'anho_not_null' FROM els WHERE year IS NULL
UNION ALL SELECT entrega_id, posicion, 'anho_check' FROM els
  WHERE year IS NOT NULL AND year NOT BETWEEN 1990 AND 2100
"""
