"""Mixing sources to target weights by weighted fair queueing.

Every document of a source gets a virtual finish time: the words of its source up to its
end, in shuffled order, divided by the source's target. Sorting all sources by that time
interleaves them in proportion to their targets, and cutting the order at the budget ends
every source near its own target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, most_passes: float) -> DataFrame:
    """(source, source_size, documents, target) from rows (source, size).

    Sources in order of code points, null last, take ``weights`` in turn and share ``budget``
    times all words. No target exceeds ``most_passes`` times its source's words; what is
    over goes to the others by weight. Sources are few, so one task ranks them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    rated = totals.withColumn("weight", weight.cast("double")).withColumn("limit", most_passes * F.col("source_size"))
    # Sources reach their limits in this order; the level is what a unit of weight gets while the rest is not full.
    full, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    level = rated.withColumn("level", left / F.sum("weight").over(rest))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), "limit"))
    return level.select("source", "source_size", "documents", target.alias("target"))


def _words_before(rows: DataFrame) -> DataFrame:
    """Add ``before``, the words that precede each row in its source's shuffled order.

    Only the sums of whole ranges are added up over a source; rows are, within their range.
    """
    earlier = Window.partitionBy("in_source").orderBy("in_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(F.col("source").alias("in_source"), F.col("range").alias("in_range")).agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    same = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range"))
    order = Window.partitionBy("source", "range").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(order), F.lit(0))
    return rows.join(ranges, same).withColumn("before", before).drop("in_source", "in_range", "offset")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    budget: float = 1.5,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """One row per document: (id, turn, source, size, source_size, target, finish, passes).

    The mix holds ``budget`` times the words of ``docs``; see ``source_targets`` for the
    shares. ``passes`` tells how often the mix takes the document, at most ``most_passes``
    times, and ``finish`` is its virtual finish time in the first pass; each later pass
    adds the time of a whole pass over the source.

    ``turn``, a hash of id, text and ``seed``, shuffles each source, so reruns agree. Null
    and empty texts have size 0 and go with the document before them. Documents without a
    source form one. Ids may be null or repeat. Other columns are not used.
    """
    sizes = docs.select(
        F.col(id_column).alias("id"),
        _turn(id_column, text_column, seed).alias("turn"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sizes = materialize(sizes, "sizes")
    targets = materialize(source_targets(sizes, weights, budget, most_passes), "targets")

    # Ranges of a source's shuffled order hold about as many documents as the source has ranges.
    part = F.floor((F.col("turn") / 2.0**64 + 0.5) * F.ceil(F.sqrt("documents")))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = _words_before(rows.withColumn("range", part))
    rows = materialize(rows.withColumn("words", F.col("before") + F.col("size")).drop("range", "documents", "before"), "queued")

    cut = _cut(rows, budget, most_passes)
    passes = sum((F.when(_finish(k) <= cut, 1).otherwise(0) for k in range(most_passes)), F.lit(0))
    return rows.select(
        "id", "turn", "source", "size", "source_size", "target", _finish(0).alias("finish"), passes.alias("passes")
    )


def mixed_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 0, pass_column: str | None = None, **options
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all their columns kept, in order of finish time.

    Takes the options of ``mix_sources``. Rows with equal id and text are taken equally often.
    ``pass_column`` names a new column that numbers the passes over a document from 0.
    """
    mixed = mix_sources(docs, id_column, text_column, seed=seed, **options).where("passes > 0")
    share = F.col("source_size") / F.col("target")
    mixed = mixed.groupBy("turn").agg(F.max("passes").alias("_passes"), F.min("finish").alias("_finish"), F.max(share).alias("_share"))
    rows = docs.withColumn("_turn", _turn(id_column, text_column, seed)).join(mixed, F.col("_turn") == F.col("turn")).drop("turn")
    rows = rows.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
    rows = rows.orderBy(F.col("_finish") + F.col("_pass") * F.coalesce("_share", F.lit(0.0)))
    return rows.select(*[docs[c] for c in docs.columns], *([F.col("_pass").alias(pass_column)] if pass_column else []))


def _turn(id_column: str, text_column: str, seed: int) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column).cast("string"), F.lit(seed))


def _finish(earlier_passes: int | Column) -> Column:
    words = earlier_passes * F.col("source_size") + F.col("words")
    return F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(earlier_passes).cast("double"))


def _cut(rows: DataFrame, budget: float, most_passes: int) -> float:
    """The finish time at which the global order has filled the budget.

    Sums over ranges of finish time show in which range that is; only its rows are sorted.
    """
    totals = rows.agg(F.sum("size").alias("words"), F.count("*").alias("n")).first()
    if not totals["words"]:
        return 0.0
    whole, ranges = budget * totals["words"], max(1, round(totals["n"] ** 0.5))
    passes = rows.withColumn("finish", F.explode(F.array(*[_finish(k) for k in range(most_passes)])))
    passes = passes.select("size", "finish", F.floor(F.col("finish") * ranges).alias("range"))
    sums = passes.groupBy("range").agg(F.sum("size").alias("in_range"))
    sums = sums.withColumn("upto", F.sum("in_range").over(Window.orderBy("range")))
    last = sums.where(F.col("upto") >= whole).orderBy("range").first()
    if last is None:
        return float("inf")
    middle = last["upto"] - last["in_range"] + F.sum("size").over(Window.orderBy("finish")) - F.col("size") / 2
    edge = passes.where(F.col("range") == last["range"]).withColumn("middle", middle).where(F.col("middle") <= whole)
    found = edge.agg(F.max("finish")).first()[0]
    return found if found is not None else last["range"] / ranges - 1e-12
