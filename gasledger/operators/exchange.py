"""Exchange with the reporting platform: report values to facts and back.

Report values become tagged value facts (one per version, variable and year),
corrected resubmissions are compared with their originals, sector reports are
merged with their conflicts marked, and facts are written out as report
documents with a checksum for change detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import uuids
from gasledger.sources.reports import REPORT_ELEMENTS_SQL

VALUE_TYPES = ("numeric", "NK", "dropdown")
FIRST_YEAR, LAST_YEAR = 1990, 2024
ORIGIN = "json_software"
DEC = "decimal(38,18)"


def classify_elements(elements: DataFrame, variables: DataFrame) -> DataFrame:
    """Each element with its variable id and ``motivo``: NULL, type, year, variable or number.

    The last stands for a numeric value with more digits than a stored value can have.
    """
    stored = variables.select(F.col("variable_uid").alias("_uid"), "variable_etf_id")
    with_uid = elements.withColumn("_canon", uuids.canonical_uuid(F.col("variable_uid")))
    joined = with_uid.join(stored, F.col("_canon") == F.col("_uid"), "left")
    motivo = (
        F.when(~F.coalesce(F.col("type").isin(list(VALUE_TYPES)), F.lit(False)), F.lit("type"))
        .when(~F.coalesce(F.col("year").between(FIRST_YEAR, LAST_YEAR), F.lit(False)), F.lit("year"))
        .when(F.col("variable_etf_id").isNull(), F.lit("variable"))
        .when((F.col("type") == "numeric") & F.col("too_large"), F.lit("number"))
    )
    return joined.withColumn("motivo", motivo).drop("_uid")


def flatten_sector_values(elements: DataFrame, variables: DataFrame, version_id: int, version_name: str) -> tuple[DataFrame, DataFrame]:
    """(facts, rejects) for one version from report elements.

    Among elements with the same variable and year the latest arrival wins,
    then the greater delivery id, then the later position; the choice is a
    per-key maximum, aggregated map-side before any shuffle.
    """
    mine = elements.filter(F.col("data_version") == F.lit(version_name))
    classified = classify_elements(mine, variables)
    rejects = classified.filter(F.col("motivo").isNotNull()).select(
        "entrega_id", "archivo_origen", "posicion", "variable_uid", "year", "type", "motivo"
    )
    named = classified.withColumn("version_id", F.lit(version_id).cast("int"))
    return _latest_values(named), rejects


def flatten_all_versions(elements: DataFrame, variables: DataFrame, versions: DataFrame) -> DataFrame:
    """The facts that ``flatten_sector_values`` gives for each version, in one pass over the elements."""
    names = F.broadcast(versions.select("version_id", F.col("nombre_version").alias("data_version")))
    return _latest_values(classify_elements(elements.join(names, "data_version"), variables))


def _latest_values(classified: DataFrame) -> DataFrame:
    """The value fact of each version, variable and year among accepted elements."""
    good = classified.filter(F.col("motivo").isNull())
    t = F.col("type")
    latest = good.groupBy("version_id", "variable_etf_id", "year").agg(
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
    w = F.col("w")
    return latest.select(
        "version_id",
        F.col("variable_etf_id").cast("bigint"),
        (F.col("year") - (FIRST_YEAR - 1)).cast("int").alias("anho_id"),
        w["type"].alias("valor_tipo"),
        w["number"].cast(DEC).alias("valor_numerico"),
        w["nk"].cast("int").alias("valor_nk"),
        w["option"].alias("valor_dropdown"),
        w["description"].alias("descripcion"),
        F.lit(ORIGIN).alias("origen"),
    )


def _payload_struct(t, number, nk, option):
    return F.struct(
        t.alias("t"),
        F.when(t == "numeric", number).alias("n"),
        F.when(t == "NK", nk).alias("k"),
        F.when(t == "dropdown", option).alias("o"),
    )


def latest_report_per_sector(landed: DataFrame, version_name: str) -> DataFrame:
    """entrega_id of each sector's latest parseable delivery for a version name."""
    mine = landed.filter(F.col("data_version") == F.lit(version_name))
    return mine.groupBy("sector").agg(
        F.max(F.struct("cargado_en", "entrega_id"))["entrega_id"].alias("entrega_id")
    )


def merge_sector_reports(elements: DataFrame, landed: DataFrame, version_name: str) -> DataFrame:
    """One row per (variable_uid, year) over the latest report of every sector.

    conflicto is true when the elements differ in type or in their type's
    payload; the common value is kept otherwise.
    """
    chosen = latest_report_per_sector(landed, version_name).select("entrega_id")
    els = elements.join(F.broadcast(chosen), "entrega_id", "left_semi")
    canon = uuids.canonical_uuid(F.col("variable_uid"))
    usable = els.filter(canon.isNotNull() & F.col("year").isNotNull()).withColumn("_uid", canon)
    payload = _payload_struct(F.col("type"), F.col("number"), F.col("nk"), F.col("option"))
    grouped = usable.groupBy(F.col("_uid").alias("variable_uid"), "year").agg(
        F.countDistinct("sector").alias("n_sectores"),
        F.countDistinct(payload).alias("_variants"),
        F.min(payload).alias("_p"),
    )
    conflict = F.col("_variants") > 1
    p = F.col("_p")
    return grouped.select(
        "variable_uid",
        F.col("year").cast("int"),
        F.when(~conflict, p["t"]).alias("valor_tipo"),
        F.when(~conflict, p["n"]).cast(DEC).alias("valor_numerico"),
        F.when(~conflict, p["k"]).cast("int").alias("valor_nk"),
        F.when(~conflict, p["o"]).alias("valor_dropdown"),
        F.col("n_sectores").cast("bigint"),
        conflict.alias("conflicto"),
    )


def _numeric_by_key(elements: DataFrame) -> DataFrame:
    canon = uuids.canonical_uuid(F.col("variable_uid"))
    numeric = elements.filter((F.col("type") == "numeric") & F.col("year").isNotNull() & canon.isNotNull())
    return numeric.groupBy("entrega_id", canon.alias("variable_uid"), F.col("year").alias("anho")).agg(
        F.max(F.struct("posicion", "number"))["number"].alias("number")
    )


def resubmission_changes(elements: DataFrame, landed: DataFrame) -> DataFrame:
    """Numbers a corrected resubmission (X_corr.json) changed against X.json."""
    corr = landed.filter(F.col("archivo_origen").endswith("_corr.json"))
    latest_corr = corr.groupBy("sector", "archivo_origen").agg(
        F.max(F.struct("cargado_en", "entrega_id"))["entrega_id"].alias("corr_id")
    ).withColumn("original", F.regexp_replace("archivo_origen", r"_corr\.json$", ".json"))
    first_orig = landed.groupBy("sector", F.col("archivo_origen").alias("original")).agg(
        F.min(F.struct("cargado_en", "entrega_id"))["entrega_id"].alias("orig_id")
    )
    pairs = latest_corr.join(first_orig, ["sector", "original"]).select("original", "orig_id", "corr_id")
    values = _numeric_by_key(elements)
    before = values.join(F.broadcast(pairs), values["entrega_id"] == pairs["orig_id"]).select(
        "original", "variable_uid", "anho", F.col("number").alias("antes"), F.lit(True).alias("_b")
    )
    after = values.join(F.broadcast(pairs), values["entrega_id"] == pairs["corr_id"]).select(
        "original", "variable_uid", "anho", F.col("number").alias("despues"), F.lit(True).alias("_a")
    )
    j = before.join(after, ["original", "variable_uid", "anho"], "full_outer")
    changed = F.col("_b").isNull() | F.col("_a").isNull() | ~F.col("antes").eqNullSafe(F.col("despues"))
    return j.filter(changed).select(
        F.col("original").alias("archivo_origen"),
        "variable_uid",
        F.col("anho").cast("int"),
        F.col("antes").cast(DEC),
        F.col("despues").cast(DEC),
    )


def _element_json(uid, year, t, number, nk, option, description) -> F.Column:
    """JSON text of one report value: the payload field of its type (null kept),
    and description only when present."""
    opts = {"ignoreNullFields": "false"}

    def obj(payload_name, payload):
        base = [uid.alias("variable_uid"), year.alias("year"), t.alias("type")]
        if payload_name:
            base.append(payload.alias(payload_name))
        plain = F.to_json(F.struct(*base), opts)
        with_desc = F.to_json(F.struct(*base, description.alias("description")), opts)
        return F.when(description.isNull(), plain).otherwise(with_desc)

    return (
        F.when(t == "numeric", obj("number", number))
        .when(t == "NK", obj("nk", nk))
        .when(t == "dropdown", obj("option", option))
        .otherwise(obj(None, None))
    )


def assemble_document(values: DataFrame, version_name: str | None, metadata_ver: str) -> DataFrame:
    """One report document from (variable_uid, year, j) value texts.

    Assembled in two distributed steps, each group bounded: one fragment per
    variable (its years in order), then fragments concatenated in variable
    order within 256 UID-prefix buckets; only the 256 bucket texts meet in the
    final row. Returns no row for no values.
    """
    per_var = values.groupBy("variable_uid").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("year", "j"))), lambda s: s["j"]), ",").alias("frag"),
        F.min("year").alias("lo"),
        F.max("year").alias("hi"),
    )
    per_bucket = per_var.groupBy(F.substring("variable_uid", 1, 2).alias("bucket")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("variable_uid", "frag"))), lambda s: s["frag"]), ",").alias("frag"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    whole = per_bucket.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "frag"))), lambda s: s["frag"]), ",").alias("values"),
        F.min("lo").alias("anho_desde"),
        F.max("hi").alias("anho_hasta"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0)
    header = F.to_json(
        F.struct(F.lit(metadata_ver).alias("metadata_ver"), F.lit(version_name).cast("string").alias("data_version")),
        {"ignoreNullFields": "false"},
    )
    doc = F.concat(F.lit('{"version": '), header, F.lit(', "data": {"values": ['), F.col("values"), F.lit("]}}"))
    return whole.select(
        F.col("anho_desde").cast("int"),
        F.col("anho_hasta").cast("int"),
        doc.alias("contenido"),
        F.sha2(doc, 256).alias("checksum_sha256"),
    )


def generate_report_json(
    facts: DataFrame, variables: DataFrame, versions: DataFrame, version_id: int, sectors: list[str] | None, sector_label: str, metadata_ver: str
) -> DataFrame:
    """One report document for a version and sector(s), or all variables, with checksum and state."""
    chosen = variables if sectors is None else variables.filter(F.col("sector").isin(sectors))
    var = chosen.select("variable_etf_id", "variable_uid")
    mine = facts.filter(F.col("version_id") == F.lit(version_id)).join(var, "variable_etf_id")
    year = (F.col("anho_id") + (FIRST_YEAR - 1)).cast("int")
    elem = _element_json(
        F.col("variable_uid"), year, F.col("valor_tipo"), F.col("valor_numerico"),
        F.col("valor_nk"), F.col("valor_dropdown"), F.col("descripcion"),
    )
    # The version table is a handful of reference rows; its name is a literal here.
    found = versions.filter(F.col("version_id") == F.lit(version_id)).select("nombre_version").first()
    version_name = found["nombre_version"] if found else None
    doc = assemble_document(mine.select("variable_uid", year.alias("year"), elem.alias("j")), version_name, metadata_ver)
    return doc.select(
        F.lit(version_id).cast("int").alias("version_id"),
        F.lit(sector_label).alias("sector"),
        "anho_desde",
        "anho_hasta",
        F.lit(metadata_ver).alias("metadata_ver_etf"),
        "contenido",
        "checksum_sha256",
        F.lit("borrador").alias("estado"),
    )


def unified_document(merged: DataFrame, version_name: str, metadata_ver: str) -> DataFrame:
    """The merged, conflict-free values as one report document."""
    ok = merged.filter(~F.col("conflicto"))
    elem = _element_json(
        F.col("variable_uid"), F.col("year"), F.col("valor_tipo"), F.col("valor_numerico"),
        F.col("valor_nk"), F.col("valor_dropdown"), F.lit(None).cast("string"),
    )
    return assemble_document(ok.select("variable_uid", "year", elem.alias("j")), version_name, metadata_ver)

# The same queries stated in SQL, independently of the plans above, for the
# active version; the tests run them in DuckDB and compare.

_CANONICAL_UID_SQL = """
CASE WHEN regexp_full_match(replace(trim(replace(replace({u}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', ''),
                            '[0-9a-fA-F]{{32}}')
     THEN (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
                  substr(h, 17, 4) || '-' || substr(h, 21, 12)
           FROM (SELECT lower(replace(trim(replace(replace({u}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')) AS h))
END"""

FLATTEN_SECTOR_VALUES_SQL = "WITH " + REPORT_ELEMENTS_SQL + f""",
v AS (SELECT version_id, nombre_version FROM dim_versiones WHERE activa),
f AS (
  SELECT x.*, var.variable_etf_id
  FROM els x LEFT JOIN dim_variables_etf var ON var.variable_uid = {_CANONICAL_UID_SQL.format(u='x.variable_uid')}
  WHERE x.data_version = (SELECT nombre_version FROM v)),
good AS (
  SELECT * FROM f WHERE type IN ('numeric', 'NK', 'dropdown') AND year BETWEEN 1990 AND 2024
    AND variable_etf_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY variable_etf_id, year
                               ORDER BY recibido_en DESC, entrega_id DESC, posicion DESC) AS rn
  FROM good)
SELECT (SELECT version_id FROM v) AS version_id, variable_etf_id, CAST(year - 1989 AS INTEGER) AS anho_id,
       type AS valor_tipo,
       CASE WHEN type = 'numeric' THEN number END AS valor_numerico,
       CASE WHEN type = 'NK' THEN nk END AS valor_nk,
       CASE WHEN type = 'dropdown' THEN option END AS valor_dropdown,
       description AS descripcion, 'json_software' AS origen
FROM ranked WHERE rn = 1
"""

MERGE_SECTOR_REPORTS_SQL = "WITH " + REPORT_ELEMENTS_SQL + f""",
v AS (SELECT nombre_version FROM dim_versiones WHERE activa),
chosen AS (
  SELECT entrega_id FROM (
    SELECT entrega_id, row_number() OVER (PARTITION BY sector ORDER BY recibido_en DESC, entrega_id DESC) AS rn
    FROM docs WHERE data_version = (SELECT nombre_version FROM v))
  WHERE rn = 1),
usable AS (
  SELECT {_CANONICAL_UID_SQL.format(u='variable_uid')} AS uid, year, sector, type,
         CASE WHEN type = 'numeric' THEN number END AS n,
         CASE WHEN type = 'NK' THEN nk END AS k,
         CASE WHEN type = 'dropdown' THEN option END AS o
  FROM els WHERE entrega_id IN (SELECT entrega_id FROM chosen)),
g AS (
  SELECT uid, year, count(DISTINCT sector) AS n_sectores,
         count(DISTINCT coalesce(type, '<null>') || '|' || coalesce(CAST(n AS VARCHAR), '<null>') || '|' ||
                        coalesce(CAST(k AS VARCHAR), '<null>') || '|' || coalesce(o, '<null>')) AS variants,
         any_value(type) AS t, any_value(n) AS n, any_value(k) AS k, any_value(o) AS o
  FROM usable WHERE uid IS NOT NULL AND year IS NOT NULL GROUP BY uid, year)
SELECT uid AS variable_uid, year,
       CASE WHEN variants = 1 THEN t END AS valor_tipo,
       CASE WHEN variants = 1 THEN n END AS valor_numerico,
       CASE WHEN variants = 1 THEN k END AS valor_nk,
       CASE WHEN variants = 1 THEN o END AS valor_dropdown,
       n_sectores, variants > 1 AS conflicto
FROM g
"""

RESUBMISSION_CHANGES_SQL = "WITH " + REPORT_ELEMENTS_SQL + f""",
corr AS (
  SELECT sector, archivo_origen, regexp_replace(archivo_origen, '_corr\\.json$', '.json') AS original, entrega_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sector, archivo_origen ORDER BY recibido_en DESC, entrega_id DESC) AS rn
    FROM docs WHERE archivo_origen LIKE '%\\_corr.json' ESCAPE '\\')
  WHERE rn = 1),
orig AS (
  SELECT sector, archivo_origen, entrega_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sector, archivo_origen ORDER BY recibido_en ASC, entrega_id ASC) AS rn
    FROM docs)
  WHERE rn = 1),
pairs AS (
  SELECT c.original, o.entrega_id AS orig_id, c.entrega_id AS corr_id
  FROM corr c JOIN orig o ON o.sector = c.sector AND o.archivo_origen = c.original),
vals AS (
  SELECT entrega_id, uid, year, number FROM (
    SELECT entrega_id, {_CANONICAL_UID_SQL.format(u='variable_uid')} AS uid, year, number,
           row_number() OVER (PARTITION BY entrega_id, {_CANONICAL_UID_SQL.format(u='variable_uid')}, year
                              ORDER BY posicion DESC) AS rn
    FROM els WHERE type = 'numeric' AND year IS NOT NULL)
  WHERE rn = 1 AND uid IS NOT NULL),
b AS (SELECT p.original, v.uid, v.year, v.number FROM pairs p JOIN vals v ON v.entrega_id = p.orig_id),
a AS (SELECT p.original, v.uid, v.year, v.number FROM pairs p JOIN vals v ON v.entrega_id = p.corr_id)
SELECT coalesce(b.original, a.original) AS archivo_origen, coalesce(b.uid, a.uid) AS variable_uid,
       coalesce(b.year, a.year) AS anho, b.number AS antes, a.number AS despues
FROM b FULL OUTER JOIN a ON a.original = b.original AND a.uid = b.uid AND a.year = b.year
WHERE b.uid IS NULL OR a.uid IS NULL OR b.number IS DISTINCT FROM a.number
"""
