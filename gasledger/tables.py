"""Schemas of the stored and raw tables, and reading them from a folder.

Every read states its schema, so a file with a drifted column type fails at the
scan instead of producing silently different results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEC = T.DecimalType(38, 18)


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "double": T.DoubleType(),
    "decimal(38,18)": DEC,
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (types of ``_TYPES``)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "dim_versiones": _schema(
        "version_id int, nombre_version string, anho_base_desde int, anho_base_hasta int, "
        "activa boolean, descripcion string, creada_en timestamp"
    ),
    "dim_departamentos": _schema(
        "departamento_id int, codigo_dep string, nombre string, region string"
    ),
    "ref_nk_codigos": _schema("codigo_nk int, significado string, descripcion string"),
    "dim_categorias_ipcc": _schema(
        "categoria_id int, codigo_ipcc string, sector string, nivel int, nombre_es string, "
        "nombre_etf string, codigo_padre string, activa boolean"
    ),
    "ref_roles_sector": _schema("role_node_uid string, sector string"),
    "ref_superficie_sector": _schema(
        "superficie_id bigint, version_id int, anho_id int, sector string, superficie_ha decimal(38,18), registro string"
    ),
    "raw_catalogo_etf": _schema("archivo string, contenido binary, recibido_en timestamp"),
    "raw_reportes_sector": _schema(
        "entrega_id bigint, archivo_origen string, sector string, contenido string, "
        "recibido_en timestamp"
    ),
    "raw_datos_actividad": _schema(
        "id bigint, anho int, departamento string, municipio string, sector_ipcc string, "
        "categoria_nivel1 string, categoria_nivel2 string, categoria_nivel3 string, "
        "codigo_ipcc string, tier1_2 string, dato_actividad decimal(38,18), "
        "unidad_actividad string, tipo_dato_actividad string, archivo_origen string, "
        "cargado_en timestamp, id_lote_carga string"
    ),
    "dim_variables_etf": _schema(
        "variable_etf_id bigint, variable_uid string, codigo_ipcc string, "
        "nombre_completo string, medida string, gas_codigo string, parametro string, "
        "unidad string, sector string, es_calculada boolean, es_editable boolean, "
        "nke_permitido boolean, node_uid string, metadata_ver string"
    ),
    "fact_valores_etf": _schema(
        "valor_etf_id bigint, version_id int, variable_etf_id bigint, anho_id int, "
        "valor_tipo string, valor_numerico decimal(38,18), valor_nk int, "
        "valor_dropdown string, descripcion string, origen string, cargado_en timestamp"
    ),
    "fact_datos_actividad": _schema(
        "dato_actividad_id bigint, version_id int, anho_id int, departamento_id int, "
        "categoria_id int, tipo_dato string, valor decimal(38,18), unidad string, "
        "tier string, fuente string, metodo_empalme string, id_lote_carga string, "
        "cargado_en timestamp"
    ),
    # Tables that only loads fill: staged reports, generated reports, the audit
    # trail and quality-control results.
    "raw_sector_json": _schema(
        "entrega_id bigint, sector string, anho_desde int, anho_hasta int, "
        "metadata_ver string, data_version string, contenido string, "
        "archivo_origen string, cargado_en timestamp"
    ),
    "json_generados": _schema(
        "json_id bigint, version_id int, sector string, anho_desde int, anho_hasta int, "
        "metadata_ver_etf string, contenido string, checksum_sha256 string, estado string, "
        "errores_cli string, generado_en timestamp, generado_por string"
    ),
    "log_pipeline": _schema(
        "log_id bigint, etapa string, version_id int, sector string, resultado string, "
        "mensaje string, detalle string, duracion_ms int, ejecutado_en timestamp, "
        "ejecutado_por string"
    ),
    "control_calidad": _schema(
        "control_id bigint, version_id int, anho_id int, sector string, "
        "dimension_calidad string, indicador string, valor_obtenido double, "
        "umbral_aceptable double, aprobado boolean, observacion string, "
        "evaluado_en timestamp"
    ),
    # Rows set aside by continuous loads, keyed so that a replayed batch adds nothing.
    "rechazos_valores": _schema(
        "entrega_id bigint, archivo_origen string, posicion int, variable_uid string, "
        "year int, type string, motivo string"
    ),
    "rechazos_actividad": _schema("id bigint, archivo_origen string, id_lote_carga string, motivo string, cubo int"),
    # What a continuous load keeps of staged activity rows, by file: each row's group, and
    # partial results per load and group.
    "filas_actividad": _schema(
        "id bigint, archivo_origen string, id_lote_carga string, motivo string, anho int, departamento_id int, "
        "categoria_id int, tipo_dato_actividad string, lote_stream bigint, cubo int"
    ),
    "aportes_actividad": _schema(
        "archivo_origen string, id_lote_carga string, motivo string, anho int, departamento_id int, "
        "categoria_id int, tipo_dato_actividad string, unit_lo string, unit_hi string, "
        "null_units bigint, value_lo decimal(38,18), value_hi decimal(38,18), "
        "value_sum decimal(38,18), filas bigint, last_loaded timestamp, last_id bigint, lote_stream bigint, cubo int"
    ),
}

# Fact tables are stored partitioned by report version, so a load of one
# version rewrites only that version's files. What continuous loads keep by file is
# partitioned by buckets of files.
PARTITION_COLUMNS: dict[str, str] = {
    "fact_valores_etf": "version_id",
    "fact_datos_actividad": "version_id",
    "aportes_actividad": "cubo",
    "filas_actividad": "cubo",
    "rechazos_actividad": "cubo",
}

# Foreign keys: child table -> (column, parent table, parent column). A
# dimension's dependants are the tables that reference it here.
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "fact_valores_etf": [
        ("version_id", "dim_versiones", "version_id"),
        ("variable_etf_id", "dim_variables_etf", "variable_etf_id"),
        ("anho_id", "dim_anhos", "anho_id"),
    ],
    "fact_datos_actividad": [
        ("version_id", "dim_versiones", "version_id"),
        ("anho_id", "dim_anhos", "anho_id"),
        ("departamento_id", "dim_departamentos", "departamento_id"),
        ("categoria_id", "dim_categorias_ipcc", "categoria_id"),
    ],
    "dim_categorias_ipcc": [("codigo_padre", "dim_categorias_ipcc", "codigo_ipcc")],
    "json_generados": [("version_id", "dim_versiones", "version_id")],
    "control_calidad": [("version_id", "dim_versiones", "version_id"), ("anho_id", "dim_anhos", "anho_id")],
}


def dependants(name: str) -> list[str]:
    """Tables holding a foreign key to ``name`` (other than itself)."""
    return sorted({child for child, refs in FOREIGN_KEYS.items() for _, parent, _ in refs if parent == name and child != name})


# Row rules of the stored tables: NOT NULL columns, and CHECK rules as
# (column, allowed values) or (column, (low, high)). A CHECK on a NULL passes.
NOT_NULL: dict[str, list[str]] = {
    "dim_versiones": ["version_id", "nombre_version", "anho_base_desde", "anho_base_hasta", "activa"],
    "dim_departamentos": ["departamento_id", "nombre"],
    "dim_categorias_ipcc": ["categoria_id", "codigo_ipcc", "sector", "nivel", "nombre_es"],
    "dim_variables_etf": ["variable_etf_id", "variable_uid", "nombre_completo", "medida"],
    "ref_nk_codigos": ["codigo_nk", "significado", "descripcion"],
    "fact_valores_etf": ["valor_etf_id", "version_id", "variable_etf_id", "anho_id", "valor_tipo", "origen"],
    "fact_datos_actividad": ["dato_actividad_id", "version_id", "anho_id", "categoria_id", "tipo_dato", "unidad"],
    "json_generados": ["json_id", "version_id", "sector", "anho_desde", "anho_hasta", "metadata_ver_etf", "contenido", "estado"],
    "log_pipeline": ["log_id", "etapa", "resultado"],
    "control_calidad": ["control_id", "dimension_calidad", "indicador"],
}
CHECKS: dict[str, list[tuple[str, object]]] = {
    "dim_categorias_ipcc": [("nivel", (1, 4))],
    "dim_variables_etf": [("sector", ("agriculture", "lulucf", "energy", "ippu", "waste"))],
    "fact_valores_etf": [("valor_tipo", ("numeric", "NK", "dropdown"))],
    "json_generados": [("estado", ("borrador", "validado_cli", "importado_etf", "con_errores"))],
    "log_pipeline": [("resultado", ("ok", "warning", "error"))],
}

# Keys that no two rows of a table may share; a key with a NULL in it is never shared.
UNIQUE: dict[str, list[tuple[str, ...]]] = {
    "dim_versiones": [("nombre_version",)],
    "dim_departamentos": [("codigo_dep",), ("nombre",)],
    "dim_categorias_ipcc": [("codigo_ipcc",)],
    "dim_variables_etf": [("variable_uid",)],
    "fact_valores_etf": [("version_id", "variable_etf_id", "anho_id")],
    "fact_datos_actividad": [("version_id", "anho_id", "departamento_id", "categoria_id", "tipo_dato")],
}

# Surrogate id column of each table whose ids the warehouse hands out.
SURROGATE_IDS: dict[str, str] = {
    "dim_variables_etf": "variable_etf_id",
    "fact_valores_etf": "valor_etf_id",
    "fact_datos_actividad": "dato_actividad_id",
    "json_generados": "json_id",
    "log_pipeline": "log_id",
    "control_calidad": "control_id",
}

# Hash buckets inside each partition: (column, bucket count). A load that
# touches a few variables rewrites only their buckets of the version partition.
BUCKETS: dict[str, tuple[str, int]] = {
    "fact_valores_etf": ("variable_etf_id", 64),
}
BUCKET_COLUMN = "vbucket"

# Columns each table's files are sorted by within a write, so Parquet min/max
# statistics let scans skip row groups on the usual lookups (the tables have
# no secondary indexes).
SORT_COLUMNS: dict[str, list[str]] = {
    "fact_valores_etf": ["variable_etf_id", "anho_id"],
    "fact_datos_actividad": ["anho_id", "categoria_id"],
    "dim_variables_etf": ["variable_etf_id"],
}

# Seed row counts of the reference dimensions, checked at start-up.
EXPECTED_SEED_ROWS = {"dim_versiones": 4, "dim_departamentos": 17, "ref_nk_codigos": 7}

# Catalog metadata version recorded on every loaded variable.
METADATA_VER = "1.30.4"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``folder/name.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``folder/name.parquet`` exists, asked of the folder's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))
