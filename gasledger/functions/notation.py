"""Decoding of notation-key codes, which are bit flags that may be combined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_list(nk_codes: DataFrame) -> Column:
    """The reference codes as a literal array of (code, meaning), ascending by code.

    The notation-key table is a fixed reference table of a handful of rows, so
    it is read once and inlined into the expression instead of joined.
    """
    rows = nk_codes.select("codigo_nk", "significado").orderBy("codigo_nk").collect()
    return F.array(
        *[F.struct(F.lit(r["codigo_nk"]).alias("code"), F.lit(r["significado"]).alias("sig")) for r in rows]
    ).cast("array<struct<code:int,sig:string>>")


def decode(valor_nk: Column, codes: Column) -> tuple[Column, Column]:
    """(significados, conocido) for a combined code.

    Matching codes are those with c > 0 and valor AND c = c; meanings are kept
    distinct in ascending code order and joined with ','. ``conocido`` says the
    matching codes add up, bitwise, to exactly the value.
    """
    matches = F.filter(
        codes, lambda c: (c["code"] > 0) & (valor_nk.bitwiseAND(c["code"]) == c["code"])
    )
    meanings = F.array_distinct(F.transform(matches, lambda c: c["sig"]))
    significados = F.when(F.size(matches) > 0, F.array_join(meanings, ","))
    covered = F.aggregate(matches, F.lit(0), lambda acc, c: acc.bitwiseOR(c["code"]))
    conocido = F.coalesce((F.size(matches) > 0) & (covered == valor_nk), F.lit(False))
    return significados, conocido
