"""Numbers that do not fit a stored value are set aside, not stored as NULL."""

import json

from gasledger.operators.exchange import flatten_sector_values
from gasledger.sources.reports import report_elements

UID = "11111111-2222-4333-8444-555555555555"


def test_numbers_with_too_many_digits_are_rejected(spark):
    numbers = ["99999999999999999999", "100000000000000000000", "-123456789012345678901234", "123456789012345e6", "1.5e3", "null", "0.123456789012345678"]
    values = ",".join(
        f'{{"variable_uid": "{UID}", "year": {1990 + k}, "type": "numeric", "number": {number}}}' for k, number in enumerate(numbers)
    )
    option = json.dumps({"variable_uid": UID, "year": 2000, "type": "dropdown", "number": 10**30, "option": "a"})
    text = f'{{"version": {{"data_version": "R"}}, "data": {{"values": [{values}, {option}]}}}}'
    raw = spark.createDataFrame([(1, "a.json", "energy", text)], "entrega_id long, archivo_origen string, sector string, contenido string")
    variables = spark.createDataFrame([(5, UID)], "variable_etf_id long, variable_uid string")
    facts, rejects = flatten_sector_values(report_elements(raw.selectExpr("*", "TIMESTAMP '2024-01-01' AS recibido_en")), variables, 1, "R")
    assert sorted((r["posicion"], r["motivo"]) for r in rejects.collect()) == [(1, "number"), (2, "number"), (3, "number")]
    stored = {r["anho_id"]: r["valor_numerico"] and str(r["valor_numerico"].normalize()) for r in facts.collect()}
    assert stored == {1: "99999999999999999999", 5: "1.5E+3", 6: None, 7: "0.123456789012345678", 11: None}
