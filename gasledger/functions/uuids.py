"""UUID validation and canonical form as column expressions.

A value is a UUID when, after removing 'urn:' and 'uuid:', stripping braces
from both ends and removing hyphens, exactly 32 ASCII hex digits remain. No
trimming happens, so padding or a trailing newline makes a value invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX32 = r"^[0-9a-fA-F]{32}\z"


def _hex_digits(value: Column) -> Column:
    stripped = F.replace(F.replace(value, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    return F.replace(F.btrim(stripped, F.lit("{}")), F.lit("-"), F.lit(""))


def is_valid_uuid(value: Column) -> Column:
    """True for a well-formed UUID, false otherwise; NULL for NULL input."""
    return _hex_digits(value).rlike(HEX32)


def canonical_uuid(value: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a valid UUID, NULL for anything else."""
    digits = F.lower(_hex_digits(value))
    formatted = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return F.when(F.coalesce(is_valid_uuid(value), F.lit(False)), formatted)
