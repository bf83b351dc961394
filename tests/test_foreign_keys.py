"""References without a parent row, on hand-written tables."""

from gasledger.operators.quality import check_foreign_keys


def test_each_missing_parent_is_listed_once(spark):
    tables = {
        "dim_versiones": spark.createDataFrame([(1,), (2,)], "version_id int"),
        "dim_departamentos": spark.createDataFrame([(7,)], "departamento_id int"),
        "dim_categorias_ipcc": spark.createDataFrame(
            [(1, "3", None), (2, "3.A", "3"), (3, "3.B.1", "3.B"), (4, "3", None)], "categoria_id int, codigo_ipcc string, codigo_padre string"
        ),
        "fact_datos_actividad": spark.createDataFrame(
            [(10, 1, 7, 1), (11, 1, None, 2), (12, 9, 8, 3), (13, 2, 7, 99), (13, 2, 7, 99)],
            "dato_actividad_id long, version_id int, departamento_id int, categoria_id int",
        ).selectExpr("*", "1 AS anho_id"),
    }
    found = sorted(tuple(r) for r in check_foreign_keys(tables).collect())
    assert found == [
        ("dim_categorias_ipcc", 3, "codigo_padre", "3.B"),
        ("fact_datos_actividad", 12, "departamento_id", "8"),
        ("fact_datos_actividad", 12, "version_id", "9"),
        ("fact_datos_actividad", 13, "categoria_id", "99"),
        ("fact_datos_actividad", 13, "categoria_id", "99"),
    ]
