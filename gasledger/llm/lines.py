"""Removal of repeated lines across documents, with up to one word changed, or one character in short lines.

Equal lines meet under their hash. For other lines, every variant with one word deleted
becomes a hashed key: two lines of which one word was replaced, inserted or deleted have
equal variants. Lines first have to share a half, since one change leaves one half of a
line as it was; variants are made for the few that do. Short lines are treated in the same way
with characters in place of words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize

LINE = ["h1", "h2"]
READING = [*LINE, "by_word"]
SIEVE = 1 << 18
BLANKS = " \t\r\x0b\x0c"


def deduplicate_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 8, least_chars: int = 16
) -> DataFrame:
    """The rows of ``docs`` with their columns, later copies of lines removed from the text.

    Adds ``n_lines`` and ``n_removed``. Lines are compared without white space at their
    ends. A line goes when it equals an earlier one, or when an earlier one differs in one
    word and either has ``least_words`` words or more, or in one character and both have fewer
    words but ``least_chars`` characters or more: in still shorter lines, such as "page 1", one
    character makes another line. Earlier means a smaller id (null
    first), then a higher place in the text. Blank lines stay.

    Null and empty texts stay as they are. Rows repeated in full are treated alike, as one
    document. Columns of ``docs`` named like the two new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    text = F.col(text_column).cast("string")
    names = [F.xxhash64(F.col(id_column), text).alias("d1"), F.hash(text).alias("d2")]
    rows = docs.select(F.col(id_column).alias("id"), *names, F.posexplode(F.split(text, "\n")).alias("pos", "raw"))
    rows = rows.select("id", "d1", "d2", "pos", _trimmed("raw").alias("line")).where("line <> ''")
    hashes = [F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")]
    place = F.struct("id", "d1", "pos")

    halves = _halves("line", "n_words", least_words, least_chars).alias("halves")
    lines = rows.withColumn("n_words", _n_words("line")).select("id", "d1", "d2", "pos", *hashes, halves)
    lines = materialize(lines, "lines")
    first = lines.groupBy(*LINE).agg(F.min(place).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("n"))
    first = materialize(first, "distinct_lines")

    halves = first.select(*LINE, "first", F.explode("halves").alias("half"))
    shared = materialize(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared_halves")
    alike = _sift(halves, shared, "half").join(shared, "half").select(*LINE, "first").dropDuplicates(LINE)
    alike = materialize(alike, "open_lines")
    # Only the few open lines are split into words, after the join has found them.
    texts = _sift(rows.select(*hashes, place.alias("first"), "line"), alike, "h1")
    texts = materialize(texts.join(alike, [*LINE, "first"]).dropDuplicates(LINE), "open_texts")
    near = _near_earlier(_readings(texts, least_words))

    repeated = first.where("n > 1").select(*LINE, "first", F.lit(False).alias("near"))
    suspects = repeated.unionByName(near.withColumn("near", F.lit(True)), allowMissingColumns=True)
    suspects = suspects.groupBy(*LINE).agg(F.min("first").alias("first"), F.bool_or("near").alias("near"))
    suspects = materialize(suspects, "suspects")
    judged = _sift(lines.drop("halves"), suspects, "h1").join(suspects, LINE).where(F.col("near") | (place != F.col("first")))
    gone = judged.groupBy("d1", "d2").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    gone = materialize(gone, "removed_lines")

    named = docs.withColumns({"_d1": names[0], "_d2": names[1]})
    joined = named.join(gone, (F.col("_d1") == F.col("d1")) & (F.col("_d2") == F.col("d2")), "left")
    joined = joined.withColumn("_parts", F.split(text, "\n"))
    parts = F.col("_parts")
    # Stretches of kept lines between removed ones; each stretch is one slice of the text's lines.
    stops = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size(parts)))
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(stops) - 1),
            lambda k: F.slice(parts, F.element_at(stops, k) + 2, F.element_at(stops, k + 1) - F.element_at(stops, k) - 1),
        )
    )
    return joined.select(
        *[F.when(F.col("gone").isNull(), docs[c]).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_column else docs[c] for c in docs.columns],
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def _n_words(line: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(" "), F.lit(""))) + 1


def _sift(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose hash in ``column`` is not among ``keys``, ahead of a join on it.

    Every key sets one bit of a table of ``SIEVE`` words of 64 bits. The table is therefore small enough
    to send to all tasks whatever the number of keys, and rows that cannot match are not shuffled. With
    very many keys fewer rows are dropped; none that matches ever is.
    """

    def word(key: Column) -> Column:
        return F.pmod(key, F.lit(SIEVE))

    def bit(key: Column) -> Column:
        return F.shiftrightunsigned(key, 58).cast("int")

    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col(column)))
    table = keys.groupBy(word(F.col(column)).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    sifted = rows.join(F.broadcast(table), word(rows[column]) == F.col("_word"))
    return sifted.where(F.getbit("_bits", bit(F.col(column))) == 1).drop("_word", "_bits")


def _readings(texts: DataFrame, least_words: int) -> DataFrame:
    """(h1, h2, by_word, first, words, shortened): lines as words, and short lines as characters.

    A line one word short of ``least_words`` is read in both ways. As words it is not shortened, and so
    meets only lines that have a word more.
    """
    n = _n_words("line")
    by_word = texts.where(n >= least_words - 1).select(
        *LINE, F.lit(True).alias("by_word"), "first", F.split("line", " ").alias("words"), (n >= least_words).alias("shortened")
    )
    by_character = texts.where(n < least_words).select(
        *LINE, F.lit(False).alias("by_word"), "first", F.split("line", "").alias("words"), F.lit(True).alias("shortened")
    )
    return by_word.unionByName(by_character)


def _halves(line: str, n_words: str, least_words: int, least_chars: int) -> Column:
    """Hashes of a line's first and last words, or characters if it is short, just under half of them.

    Lengths are taken for the line and for one with a word or character less, so that lines
    whose lengths differ by one have a length in common.
    """

    def keys(n: Column, part: Callable[[int, Column], Column], kind: int) -> Column:
        def ends(k: Column) -> list[Column]:
            return [F.xxhash64(F.lit(kind * side), k, part(side, k)) for side in (1, -1)]

        half, less = F.shiftright(n - 1, 1), F.shiftright(n - 2, 1)
        return F.when(half == less, F.array(*ends(half))).otherwise(F.array(*ends(half), *ends(less)))

    n = F.col(n_words)
    words = keys(n, lambda side, k: F.call_function("substring_index", F.col(line), F.lit(" "), side * k), 1)
    characters = keys(F.char_length(line), lambda side, k: F.left(F.col(line), k) if side > 0 else F.right(F.col(line), k), 2)
    none = F.array().cast("array<bigint>")
    by_word = F.when(n >= least_words - 1, words).otherwise(none)
    return F.concat(by_word, F.when((n < least_words) & (F.char_length(line) >= least_chars), characters).otherwise(none))


def _trimmed(raw: str) -> Column:
    """``raw`` without white space at its ends; most lines have none, and looking first is cheaper."""
    ends = reduce(or_, [F.startswith(raw, F.lit(c)) | F.endswith(raw, F.lit(c)) for c in BLANKS])
    return F.when(ends, F.trim(raw, F.lit(BLANKS))).otherwise(F.col(raw))


def _near_earlier(readings: DataFrame) -> DataFrame:
    """(h1, h2) of the lines that differ in one word from an earlier line.

    Takes the result of ``_readings``; what is said of words holds for characters too. The hash of
    a variant is the exclusive or of its words hashed with their places, so running sums give all
    variants of a line in one go. Under each variant a line is compared with the earliest only: lines
    that lack the same word at the same place all differ in just that word.
    """
    words = readings.where("shortened").select(*READING, F.posexplode("words").alias("at", "word"))
    before = Window.partitionBy(*READING).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*READING).orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    kept = F.coalesce(F.bit_xor(F.xxhash64("word", "at", "by_word")).over(before), F.lit(0))
    moved = F.coalesce(F.bit_xor(F.xxhash64("word", F.col("at") - 1, "by_word")).over(after), F.lit(0))
    shorter = materialize(words.select(*READING, "at", kept.bitwiseXOR(moved).alias("variant")), "variants")
    hashed = F.transform("words", lambda word, at: F.xxhash64(word, at, "by_word"))
    whole = readings.select(*READING, "first", F.aggregate(hashed, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)).alias("variant"))
    whole = materialize(whole, "whole_lines")

    # Most variants meet nothing; only the others get the place of their line.
    met = shorter.groupBy("variant", "at").agg(F.count("*").alias("n")).where("n > 1").select("variant")
    met = materialize(met.unionByName(whole.select("variant")), "met_variants")
    shorter = materialize(_sift(shorter, met, "variant").join(whole.drop("variant"), READING), "open_variants")

    entry = F.struct("first", *READING, "at").alias("earliest")
    replaced = shorter.groupBy("variant", "at").agg(F.min(entry).alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    longer = shorter.groupBy("variant").agg(F.min(entry).alias("other")).join(whole.select("variant"), "variant", "left_semi")
    complete = whole.groupBy("variant").agg(F.min(F.struct("first", *READING, F.lit(None).cast("int").alias("at"))).alias("other"))

    pairs = shorter.join(replaced, ["variant", "at"]).select(*READING, "first", "at", "other")
    pairs = pairs.unionByName(shorter.join(complete, "variant").select(*READING, "first", "at", "other"))
    pairs = pairs.unionByName(whole.join(longer, "variant").select(*READING, "first", F.lit(None).cast("int").alias("at"), "other"))
    pairs = pairs.where("other.first < first and other.by_word = by_word").select(
        *READING, "at", F.col("other.h1").alias("o1"), F.col("other.h2").alias("o2"), F.col("other.at").alias("other_at")
    )
    one, two = readings.select(*READING, "words"), readings.select(F.col("h1").alias("o1"), F.col("h2").alias("o2"), "by_word", F.col("words").alias("others"))
    both = pairs.distinct().join(one, READING).join(two, ["o1", "o2", "by_word"])
    return both.where(_without("words", "at") == _without("others", "other_at")).select(*LINE).distinct()


def _without(words: str, at: str) -> Column:
    """The words but the one at ``at``; all of them if that is null."""
    left = F.concat(F.slice(words, F.lit(1), F.col(at)), F.slice(words, F.col(at) + 2, F.size(words)))
    return F.when(F.col(at).isNull(), F.col(words)).otherwise(left)
