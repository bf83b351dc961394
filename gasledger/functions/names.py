"""Column expressions that read a catalog variable's bracketed name.

Names nominally hold six bracketed parts: category, subcategory, measure, gas,
parameter and unit. All rules are built-in Spark expressions, so parsing runs
inside generated code on the executors; tokens are computed once per row and
every other rule reads the token array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is '[' then one or more characters other than ']' then ']'.
TOKEN_PATTERN = r"\[([^\]]+)\]"

# Category code: digits, optional (ROMAN), optional '.', optional capital,
# digits, any '.digits' groups, then up to three '.letter' groups.
CODE_PATTERN = r"^([0-9]+(?:\([A-Z]+\))?\.?[A-Z]?[0-9]*(?:\.[0-9]+)*(?:\.[a-z]){0,3})"

# Gas labels as written in catalog names (Unicode subscript digits) and their
# canonical codes; 'no gas' maps to no code and stops the search.
GAS_LABELS = {
    "CO₂": "CO2",
    "CH₄": "CH4",
    "N₂O": "N2O",
    "Aggregate GHGs": "GHG_AGG",
    "HFCs": "HFC",
    "PFCs": "PFC",
    "SF₆": "SF6",
    "NF₃": "NF3",
    "no gas": None,
}

# Measure keywords shared by every sector load.
MEASURE_KEYWORDS_K21 = (
    "Activity Data",
    "Amount applied",
    "Annual change in stock",
    "Area",
    "Area burned",
    "Biomass burned",
    "Carbon stock change",
    "Emission factor information",
    "Emissions",
    "Gains",
    "Harvested area",
    "Implied emission factor",
    "Indirect emissions",
    "Losses",
    "Nitrogen input",
    "Population",
    "Production",
    "Source emissions",
    "Total Emissions",
    "Total N excreted",
    "Total area",
)

# The full agriculture and land-use load also recognises harvested-wood measures.
MEASURE_KEYWORDS_K25 = MEASURE_KEYWORDS_K21 + (
    "Annual domestic harvest",
    "Annual exports of wood, and paper products + wood fuel, pulp, recovered paper, roundwood/chips",
    "Annual imports of wood, and paper products + wood fuel, pulp, recovered paper, roundwood/chips",
    "Net CO2 emissions/ removals from HWP in use",
)

KEYWORD_SETS = {"K21": MEASURE_KEYWORDS_K21, "K25": MEASURE_KEYWORDS_K25}

UNCLASSIFIED_MEASURE = "Sin clasificar"
NAME_LIMIT = 500


def _string_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def tokens(name: Column) -> Column:
    """Bracketed tokens in order; a NULL or empty name gives an empty array."""
    return F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(TOKEN_PATTERN), 1)


def category_code(toks: Column) -> Column:
    """The IPCC code prefix of the first token, NULL when it has none."""
    return F.nullif(F.regexp_extract(F.get(toks, 0), CODE_PATTERN, 1), F.lit(""))


def gas_code(toks: Column) -> Column:
    """Canonical code of the first token equal to a gas label."""
    labels = _string_array(GAS_LABELS.keys())
    first_label = F.get(F.filter(toks, lambda t: F.array_contains(labels, t)), 0)
    codes = F.create_map(
        *[x for label, code in GAS_LABELS.items() for x in (F.lit(label), F.lit(code).cast("string"))]
    )
    return F.try_element_at(codes, first_label)


def measure(toks: Column, keywords) -> tuple[Column, Column]:
    """(medida, medida_fallback): keyword first, then position, then a fallback."""
    kw = _string_array(keywords)
    keyword_hit = F.get(F.filter(toks, lambda t: F.array_contains(kw, t)), 0)
    n = F.size(toks)
    medida = (
        F.when(keyword_hit.isNotNull(), keyword_hit)
        .when(n >= 3, F.get(toks, 2))
        .when(n >= 1, F.get(toks, 0))
        .otherwise(F.lit(UNCLASSIFIED_MEASURE))
    )
    fallback = keyword_hit.isNull() & (n < 3)
    return medida, fallback


def unit(toks: Column) -> Column:
    return F.try_element_at(toks, F.lit(-1))


def parameter(toks: Column) -> Column:
    return F.try_element_at(toks, F.lit(-2))


def display_name(name: Column, uid: Column) -> Column:
    """The name cut to 500 code points, or a placeholder built from the raw UID."""
    return F.when(
        name.isNotNull() & (name != F.lit("")), F.substring(name, 1, NAME_LIMIT)
    ).otherwise(F.concat(F.lit("[sin nombre] uid="), F.coalesce(uid, F.lit("None"))))


def flag_with_default(value: Column, keys: Column, key: str, default: bool) -> Column:
    """The flag's value when its key is present (NULL stays NULL), else the default."""
    return F.when(F.array_contains(keys, F.lit(key)), value).otherwise(F.lit(default))
