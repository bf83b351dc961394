"""Edge cases on small made-up tables: every row here is invented for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gasledger.operators import analytics as an
from gasledger.operators import facts as fx
from gasledger.operators import views
from gasledger.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def _versions(spark):
    return spark.createDataFrame(
        [(1, "V1", 1990, 2020, True, None, T0), (2, "V2", 1990, 2024, False, "x", T0)], SCHEMAS["dim_versiones"]
    )


def _nk(spark):
    # Codes 16 and 128 with meanings NA and NO, and two codes sharing meaning C.
    return spark.createDataFrame(
        [(2, "C", "c"), (16, "NA", "na"), (128, "NO", "no"), (8192, "C", "c2")], SCHEMAS["ref_nk_codigos"]
    )


def _variables(spark):
    return spark.createDataFrame(
        [
            (1, "u1", "3.A", "n1", "Emissions", "CH4", None, "kt", "agriculture", False, True, True, None, "1.30.4"),
            (2, "u2", "4.B", "n2", "Area", None, None, "ha", "lulucf", False, True, True, None, "1.30.4"),
            (3, "u3", "1.A", "n3", "Emissions", "CO2", None, "kt", None, False, True, True, None, "1.30.4"),
        ],
        SCHEMAS["dim_variables_etf"],
    )


def _value_facts(spark, rows):
    return spark.createDataFrame(
        [(i + 1, v, var, y, t, Decimal(n) if n is not None else None, k, o, None, "json_software", T0)
         for i, (v, var, y, t, n, k, o) in enumerate(rows)],
        SCHEMAS["fact_valores_etf"],
    )


def test_combined_notation_code_decodes_and_displays_null(spark):
    facts = _value_facts(spark, [(1, 1, 1, "NK", None, 144, None), (1, 1, 2, "NK", None, 145, None),
                                 (1, 1, 3, "NK", None, 16, None), (1, 1, 4, "NK", None, 8194, None)])
    decoded = {r["valor_nk"]: (r["significados"], r["conocido"]) for r in an.decode_notation_flags(facts, _nk(spark)).collect()}
    assert decoded == {144: ("NA,NO", True), 145: ("NA,NO", False), 16: ("NA", True), 8194: ("C", True)}
    shown = {r["anho"]: r["valor_display"] for r in views.decoded_values_view(facts, _versions(spark), _variables(spark), _nk(spark)).collect()}
    assert shown == {1990: None, 1991: None, 1992: "NA", 1993: None}


def test_numeric_display_trims_trailing_zeros(spark):
    facts = _value_facts(spark, [(1, 1, 1, "numeric", "1.500", None, None), (1, 1, 2, "numeric", "-0.002", None, None),
                                 (1, 1, 3, "numeric", "0", None, None), (1, 1, 4, "numeric", "100", None, None),
                                 (1, 1, 5, "numeric", None, None, None)])
    shown = {r["anho"]: r["valor_display"] for r in views.decoded_values_view(facts, _versions(spark), _variables(spark), _nk(spark)).collect()}
    assert shown == {1990: "1.5", 1991: "-0.002", 1992: "0", 1993: "100", 1994: None}


def test_dropdown_only_sector_has_zero_counters_and_null_sector_is_a_group(spark):
    facts = _value_facts(spark, [(1, 2, 1, "dropdown", None, None, "T1"), (1, 2, 3, "dropdown", None, None, "T2"),
                                 (1, 3, 2, "numeric", "1", None, None), (2, 1, 40, "numeric", "1", None, None)])
    rows = {(r["nombre_version"], r["sector"]): r for r in views.coverage_view(facts, _versions(spark), _variables(spark)).collect()}
    assert set(rows) == {("V1", "lulucf"), ("V1", None)}
    lulucf = rows[("V1", "lulucf")]
    assert (lulucf["anhos_cubiertos"], lulucf["valores_numericos"], lulucf["valores_nk"]) == (2, 0, 0)
    assert (lulucf["anho_desde"], lulucf["anho_hasta"]) == (1990, 1992)


def _activity(spark, rows):
    return spark.createDataFrame(
        [(i + 1, v, y, d, c, t, Decimal(x) if x is not None else None, u, None, None, None, None, T0)
         for i, (v, y, d, c, t, x, u) in enumerate(rows)],
        SCHEMAS["fact_datos_actividad"],
    )


def test_activity_view_keeps_facts_without_department(spark):
    deps = spark.createDataFrame([(1, "01", "Uno", None)], SCHEMAS["dim_departamentos"])
    cats = spark.createDataFrame([(1, "3", "Agricultura", 1, "Agro", None, None, True)], SCHEMAS["dim_categorias_ipcc"])
    facts = _activity(spark, [(1, 1, None, 1, "dato_actividad", "2", "ha"), (1, 1, None, 1, "dato_actividad", "3", "ha"),
                              (1, 1, 9, 1, "dato_actividad", "4", "ha"), (1, 1, 1, 1, "emision", None, "kt")])
    rows = views.activity_view(facts, _versions(spark), deps, cats).collect()
    assert len(rows) == 4
    assert sorted((r["departamento"] or "", r["tipo_dato"]) for r in rows) == [
        ("", "dato_actividad"), ("", "dato_actividad"), ("", "dato_actividad"), ("Uno", "emision")]


def test_activity_upsert_matches_null_department_to_null(spark):
    stored = _activity(spark, [(1, 1, None, 1, "dato_actividad", "2", "ha"), (1, 1, None, 1, "dato_actividad", "3", "ha"),
                               (1, 2, 5, 1, "dato_actividad", "7", "ha")])
    incoming = spark.createDataFrame(
        [(1, 1, None, 1, "dato_actividad", Decimal("9"), "ha"), (1, 3, None, 1, "dato_actividad", Decimal("1"), "ha")],
        "version_id int, anho_id int, departamento_id int, categoria_id int, tipo_dato string, valor decimal(38,18), unidad string",
    )
    out = fx.upsert_activity_facts(stored, incoming, 3, "b", T0)
    rows = sorted((r["dato_actividad_id"], r["anho_id"], r["departamento_id"], float(r["valor"])) for r in out.collect())
    assert rows == [(1, 1, None, 9.0), (3, 2, 5, 7.0), (4, 3, None, 1.0)]
    again = fx.upsert_activity_facts(out, incoming, 4, "b", T0)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_missing_years_inside_span_only(spark):
    facts = _value_facts(spark, [(1, 1, 3, "numeric", "1", None, None), (1, 1, 6, "NK", None, 16, None),
                                 (1, 2, 10, "dropdown", None, None, "x")])
    gaps = sorted(tuple(r) for r in an.missing_value_years(facts).collect())
    assert gaps == [(1, 1, 4), (1, 1, 5)]


def test_emission_totals_never_mix_units(spark):
    variables = _variables(spark).union(spark.createDataFrame(
        [(4, "u4", "3.A", "n4", "Emissions", "CH4", None, "t", "agriculture", False, True, True, None, "1.30.4")],
        SCHEMAS["dim_variables_etf"]))
    facts = _value_facts(spark, [(1, 1, 1, "numeric", "1.25", None, None), (1, 4, 1, "numeric", "2", None, None),
                                 (1, 1, 1, "numeric", None, None, None)])
    rows = sorted((r["unidad"], r["total"], r["n"]) for r in an.emission_totals(facts, variables).collect())
    assert rows == [("kt", Decimal("1.25"), 1), ("t", Decimal("2"), 1)]
