"""Fingerprints of texts: the smallest hashes of their shingles.

Equal shingles have equal hashes everywhere, so the smallest hashes of two texts are a
sample of both that shows how much they share, and the fingerprint of a whole follows
from those of its parts. All functions are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 256
SHINGLE_WORDS = 5
SPACE = r"[\x20\x09-\x0D]+"
# Long texts are taken apart after whole words, so that only one piece at a time is in memory as words.
PIECE = r"(?s).{1,100000}+[^\x20\x09-\x0D]*+"
PIECE_SHINGLES = 20_000


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def word_hashes(text: Column) -> Column:
    """A hash of each word of ``text``, in order."""
    words = lambda piece: F.filter(F.split(piece, SPACE), lambda word: word != "")
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.flatten(F.transform(pieces, lambda piece: F.transform(words(piece), lambda word: F.xxhash64(word))))


def fingerprint(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct hashes of the runs of ``words`` words in ``text``, ascending.

    A word is a run of characters other than ASCII white space. A text with fewer words is
    one shingle as a whole; null, and a text without words, has an empty fingerprint.
    """

    def of(hashes: Column) -> Column:
        last = F.size(hashes) - words  # the number of the last shingle
        shingle = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)])
        piece = lambda first: _smallest(F.transform(F.sequence(first, F.least(first + PIECE_SHINGLES - 1, last)), shingle), size)
        pieces = F.transform(F.sequence(F.lit(0), last, F.lit(PIECE_SHINGLES)), piece)
        whole = _smallest(F.flatten(pieces), size)
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.when(last >= 0, whole).otherwise(short)

    # Within the lambda, the hashes of the words are computed once.
    return F.transform(F.array(word_hashes(F.coalesce(text, F.lit("")))), of)[0]


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of all shingles of two fingerprints."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_fingerprints(parts: DataFrame, keys: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One row (``keys``, ``column``) per distinct key: the fingerprint of all its parts together.

    Every task passes on only the smallest hashes of a key, so a key may have any number of
    parts. Null keys are a key of their own; a key with nothing but null or empty
    fingerprints has an empty one.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())
    kept = hashes.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def n_distinct(print_: Column, size: int = SIZE) -> Column:
    """About how many distinct shingles a fingerprint stands for; exact below ``size``."""
    share = (F.element_at(print_, -1).cast("double") + 2.0**63) / 2.0**64  # of all possible hashes, up to the largest kept
    return F.when(F.size(print_) < size, F.size(print_).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """About which share of the shingles of two texts both have, 0 to 1; exact for short texts, 1 for two empty ones.

    The standard error is at most 1 / (2 * sqrt(size)).
    """
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """About which share of the shingles of ``a`` is in ``b`` too, 0 to 1; 1 for an empty ``a``."""
    shared = resemblance(a, b, size) * n_distinct(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / n_distinct(a, size)))


def as_text(print_: Column) -> Column:
    """A fingerprint as a string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")
