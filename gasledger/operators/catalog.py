"""Routing and parsing of catalog variables into variable-dimension columns.

All steps are narrow projections: no shuffle, no Python evaluation. The sector
routing map is a five-row reference table joined by broadcast, its size being
fixed by the number of sectors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import names, uuids
from gasledger.tables import METADATA_VER, SCHEMAS

ALL_SECTORS = ("agriculture", "lulucf", "energy", "ippu", "waste")
AFOLU_SECTORS = ("agriculture", "lulucf")
OTHER_SECTORS = ("energy", "ippu", "waste")

CATALOG_COLUMNS = (
    "archivo",
    "pos",
    "uid",
    "name",
    "role_node_uid",
    "node_uid",
    "is_calculated",
    "is_editable",
    "nke_allowed",
    "claves",
)


def route_sectors(
    catalog_rows: DataFrame, roles: DataFrame, sectors: Iterable[str] = ALL_SECTORS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Keep rows whose role_node_uid exactly matches a routed sector's role.

    Unmatched rows are dropped, not quarantined. The role map has one row per
    sector, so it is broadcast and the catalog is never shuffled here.
    """
    wanted = roles.filter(F.col("sector").isin(list(sectors))).select(
        F.col("role_node_uid").alias("_role"), "sector"
    )
    return catalog_rows.join(
        F.broadcast(wanted), catalog_rows["role_node_uid"] == F.col("_role"), "inner"
    ).select(*CATALOG_COLUMNS, "sector", *extra)


def parse_catalog(
    routed: DataFrame,
    keywords: str | Iterable[str] = "K21",
    keep: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Turn routed rows into the variable-dimension columns plus the fallback flag.

    Tokens are computed once from the untruncated name; the UIDs stay raw.
    ``keep`` names routed columns to carry along as ``raw_<name>`` (such as the
    raw name for extracts); ``carry`` names columns carried under their own name
    (such as an arrival order).
    """
    kw = names.KEYWORD_SETS[keywords] if isinstance(keywords, str) else tuple(keywords)
    with_tokens = routed.withColumn("_tokens", names.tokens(F.col("name")))
    toks = F.col("_tokens")
    medida, fallback = names.measure(toks, kw)
    keys = F.col("claves")
    return with_tokens.select(
        "archivo",
        "pos",
        F.col("uid").alias("variable_uid"),
        names.category_code(toks).alias("codigo_ipcc"),
        names.display_name(F.col("name"), F.col("uid")).alias("nombre_completo"),
        medida.alias("medida"),
        fallback.alias("medida_fallback"),
        names.gas_code(toks).alias("gas_codigo"),
        names.parameter(toks).alias("parametro"),
        names.unit(toks).alias("unidad"),
        "sector",
        names.flag_with_default(F.col("is_calculated"), keys, "is_calculated", False).alias("es_calculada"),
        names.flag_with_default(F.col("is_editable"), keys, "is_editable", True).alias("es_editable"),
        names.flag_with_default(F.col("nke_allowed"), keys, "nke_allowed", True).alias("nke_permitido"),
        "node_uid",
        F.lit(METADATA_VER).alias("metadata_ver"),
        *[F.col(c).alias(f"raw_{c}") for c in keep],
        *[F.col(c) for c in carry],
    )


def normalize_uuids(parsed: DataFrame) -> DataFrame:
    """Replace variable_uid and node_uid by their canonical form, or NULL."""
    return parsed.withColumn("variable_uid", uuids.canonical_uuid(F.col("variable_uid"))).withColumn(
        "node_uid", uuids.canonical_uuid(F.col("node_uid"))
    )


def conform_schema(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project onto the stored variable table's columns, types and defaults.

    The id column is left out: ids are assigned when rows are loaded. ``keep``
    names extra leading columns to carry along, such as the source order.
    """
    out = [F.col(c) for c in keep]
    for field in SCHEMAS["dim_variables_etf"].fields:
        if field.name == "variable_etf_id":
            continue
        value = F.col(field.name)
        if field.name == "metadata_ver":
            value = F.coalesce(value, F.lit(METADATA_VER))
        out.append(value.cast(field.dataType).alias(field.name))
    return normalized.select(*out)
