"""Catalog queries over a folder of raw tables: decode, route, parse, check.

Each function takes the session and the folder holding the tables and returns a
DataFrame; the heavy lifting lives in ``gasledger.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import catalog as cat
from gasledger.operators import quality as q
from gasledger.operators.keys import number_in_order
from gasledger.session import write_through
from gasledger.sources import catalog_files as cf
from gasledger.tables import read_table


def decoded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded catalog documents, one row per file, written once for the query.

    Several branches of a catalog query (the duplicate check joins rows back to
    their per-key minimum) read the same documents, so decompression runs once
    instead of once per branch.
    """
    return write_through(cf.read_compressed_json(read_table(spark, folder, "raw_catalogo_etf")), "decoded")


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cf.explode_catalog(decoded_files(spark, folder))


def routed_rows(spark: SparkSession, folder: str, sectors=cat.ALL_SECTORS) -> DataFrame:
    return cat.route_sectors(catalog_rows(spark, folder), read_table(spark, folder, "ref_roles_sector"), sectors)


def parsed_rows(spark: SparkSession, folder: str, sectors=cat.ALL_SECTORS, keywords="K21") -> DataFrame:
    return cat.parse_catalog(routed_rows(spark, folder, sectors), keywords)


def read_compressed_json(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_files(spark, folder)


def explode_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_rows(spark, folder)


def catalog_header(spark: SparkSession, folder: str) -> DataFrame:
    return cf.catalog_header(decoded_files(spark, folder))


def route_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return routed_rows(spark, folder)


def _token_rows(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.functions import names

    return catalog_rows(spark, folder).select("archivo", "pos", names.tokens(F.col("name")).alias("tokens"))


def tokenize_names(spark: SparkSession, folder: str) -> DataFrame:
    return _token_rows(spark, folder)


def extract_category_code(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.functions import names

    return _token_rows(spark, folder).select(
        "archivo", "pos", names.category_code(F.col("tokens")).alias("codigo_ipcc")
    )


def normalize_gas(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.functions import names

    return _token_rows(spark, folder).select(
        "archivo", "pos", names.gas_code(F.col("tokens")).alias("gas_codigo")
    )


def classify_measure(spark: SparkSession, folder: str, keywords: str = "K21") -> DataFrame:
    from gasledger.functions import names

    medida, fallback = names.measure(F.col("tokens"), names.KEYWORD_SETS[keywords])
    return _token_rows(spark, folder).select(
        "archivo", "pos", medida.alias("medida"), fallback.alias("medida_fallback")
    )


def extract_unit_parameter(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.functions import names

    toks = F.col("tokens")
    return _token_rows(spark, folder).select(
        "archivo", "pos", names.unit(toks).alias("unidad"), names.parameter(toks).alias("parametro")
    )


def fill_display_name(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.functions import names

    return catalog_rows(spark, folder).select(
        "archivo", "pos", names.display_name(F.col("name"), F.col("uid")).alias("nombre_completo")
    )


def default_flags(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.functions import names

    keys = F.col("claves")
    return catalog_rows(spark, folder).select(
        "archivo",
        "pos",
        names.flag_with_default(F.col("is_calculated"), keys, "is_calculated", False).alias("es_calculada"),
        names.flag_with_default(F.col("is_editable"), keys, "is_editable", True).alias("es_editable"),
        names.flag_with_default(F.col("nke_allowed"), keys, "nke_allowed", True).alias("nke_permitido"),
    )


def parse_catalog(spark: SparkSession, folder: str, keywords: str = "K21") -> DataFrame:
    return parsed_rows(spark, folder, cat.ALL_SECTORS, keywords)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return cat.conform_schema(cat.normalize_uuids(parsed_rows(spark, folder)))


def flag_invalid_uuids(spark: SparkSession, folder: str) -> DataFrame:
    return q.flag_invalid_uuids(parsed_rows(spark, folder)).select(
        "archivo", "pos", "uid_invalido", "node_invalido"
    )


def normalize_uuids(spark: SparkSession, folder: str) -> DataFrame:
    return cat.normalize_uuids(parsed_rows(spark, folder)).select("archivo", "pos", "variable_uid", "node_uid")


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return q.flag_duplicates(parsed_rows(spark, folder)).select("archivo", "pos", "repetido")


def exclude_existing(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_rows(spark, folder, cat.OTHER_SECTORS)
    stored = read_table(spark, folder, "dim_variables_etf")
    return q.exclude_existing(parsed, stored).select("archivo", "pos", "ya_almacenado")


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.integrity_report(parsed_rows(spark, folder), read_table(spark, folder, "dim_variables_etf"))


def split_quarantine(spark: SparkSession, folder: str, with_stored: bool = True) -> DataFrame:
    """Quarantine reasons of all parsed rows, optionally against the stored UIDs.

    The quarantined rows are also written as a CSV extract when there are any.
    """
    from gasledger.session import new_work_dir
    from gasledger.sources.warehouse import export_csv

    stored = read_table(spark, folder, "dim_variables_etf") if with_stored else None
    result = write_through(q.split_quarantine(parsed_rows(spark, folder), stored), "quarantine")
    export_csv(result.filter(F.col("motivo").isNotNull()), f"{new_work_dir(spark, 'extracts')}/cuarentena")
    return result


def _valid(spark: SparkSession, folder: str, sectors, keywords="K21", stored=None) -> DataFrame:
    return q.valid_rows(q.flag_quarantine(parsed_rows(spark, folder, sectors, keywords), stored))


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    normalized = cat.normalize_uuids(_valid(spark, folder, cat.ALL_SECTORS))
    return q.require_not_null(normalized, "variable_uid").select("archivo", "pos", "variable_uid")


def parse_stats(spark: SparkSession, folder: str, sectors=cat.AFOLU_SECTORS) -> DataFrame:
    return q.parse_stats(parsed_rows(spark, folder, sectors, "K25"))


def uuid_cleanup_stats(spark: SparkSession, folder: str, sectors=cat.AFOLU_SECTORS) -> DataFrame:
    return q.uuid_cleanup_stats(_valid(spark, folder, sectors, "K25"))


def valid_variables_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """For each sector, how many catalog variables are valid, coded, editable and calculated."""
    return q.sector_summary(_valid(spark, folder, cat.ALL_SECTORS))


DISTRIBUTION_COLUMNS = ("sector", "gas_codigo", "medida", "unidad")


def value_distribution(spark: SparkSession, folder: str, column: str = "medida") -> DataFrame:
    """Frequency of one parsed column's values, NULL as its own group."""
    if column not in DISTRIBUTION_COLUMNS:
        raise ValueError(f"column must be one of {DISTRIBUTION_COLUMNS}")
    return q.value_distribution(parsed_rows(spark, folder), column)


def top_measures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent measures of agriculture and land-use variables."""
    counts = parsed_rows(spark, folder, cat.AFOLU_SECTORS, "K25").groupBy("medida").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.desc("n"), F.asc("medida")).limit(k)
    return _rank(top, [F.desc("n"), F.asc("medida")]).select("rango", "medida", "n")


def _rank(limited: DataFrame, order) -> DataFrame:
    from pyspark.sql import Window

    # The input is already cut to a top-k, so ranking it in one partition is bounded by k.
    return limited.withColumn("rango", F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview_coded(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """First n parsed agriculture and land-use variables that carry a category code."""
    coded = parsed_rows(spark, folder, cat.AFOLU_SECTORS, "K25").filter(F.col("codigo_ipcc").isNotNull())
    first = coded.orderBy("archivo", "pos").limit(n)
    return _rank(first, [F.asc("archivo"), F.asc("pos")]).select(
        "rango", "codigo_ipcc", "sector", "medida", "gas_codigo", "unidad", "es_editable", "variable_uid"
    )


def sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    return q.sector_summary(read_table(spark, folder, "dim_variables_etf"))


KEY_CATEGORIES = (
    "3.A.1.a", "3.A.1.b", "3.B.1", "3.C.7", "3.D.1.a",
    "4.A.1", "4.A.2", "4.B", "4.C", "4.D", "4.E", "4.F",
)


EMISSION_VARIABLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY codigo_ipcc, gas_codigo, variable_uid) AS INTEGER) AS rango,
       codigo_ipcc, sector, medida, gas_codigo, unidad, es_editable, variable_uid
FROM dim_variables_etf
WHERE codigo_ipcc IN ('3.A.1.a', '3.A.1.b', '3.B.1', '3.C.7', '3.D.1.a', '4.A.1', '4.A.2',
                      '4.B', '4.C', '4.D', '4.E', '4.F')
  AND medida = 'Emissions' AND gas_codigo IS NOT NULL
ORDER BY rango LIMIT 25
"""


def emission_variables(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """Stored emission variables with a gas for the twelve key categories."""
    v = read_table(spark, folder, "dim_variables_etf")
    kept = v.filter(
        F.col("codigo_ipcc").isin(list(KEY_CATEGORIES))
        & (F.col("medida") == "Emissions")
        & F.col("gas_codigo").isNotNull()
    )
    order = [F.asc("codigo_ipcc"), F.asc("gas_codigo"), F.asc("variable_uid")]
    return _rank(kept.orderBy(*order).limit(n), order).select(
        "rango", "codigo_ipcc", "sector", "medida", "gas_codigo", "unidad", "es_editable", "variable_uid"
    )


def reconcile_load(spark: SparkSession, folder: str, sectors=cat.AFOLU_SECTORS) -> DataFrame:
    stored = read_table(spark, folder, "dim_variables_etf").filter(F.col("sector").isin(list(sectors)))
    return q.reconcile_load(stored, _valid(spark, folder, sectors, "K25"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Valid incoming rows whose canonical UID is stored or repeats an earlier row."""
    stored = read_table(spark, folder, "dim_variables_etf")
    valid = cat.normalize_uuids(_valid(spark, folder, cat.OTHER_SECTORS, "K21", stored))
    return q.check_unique(valid, stored).select("archivo", "pos", "variable_uid", "donde")


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.operators.drift import catalog_drift as drift

    today = cat.normalize_uuids(_valid(spark, folder, cat.ALL_SECTORS, "K25"))
    return drift(today, read_table(spark, folder, "dim_variables_etf"))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    from gasledger.operators.keys import max_id
    from gasledger.plans.catalog_loads import accept_rows

    stored = read_table(spark, folder, "dim_variables_etf")
    valid = cat.normalize_uuids(_valid(spark, folder, cat.OTHER_SECTORS, "K21", stored))
    accepted = accept_rows(valid, stored).filter(F.col("cargada"))
    start = max_id(stored, "variable_etf_id")
    return number_in_order(accepted, ["archivo", "pos"], "variable_etf_id", start).select(
        "archivo", "pos", "variable_etf_id"
    )
