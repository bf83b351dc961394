"""Quality rules: measures of each text, and removal of lines that many documents have."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize
from gasledger.llm.words import (
    LOWER, Words, find_lines, find_words, mix, per_text, runs, sequence_hashes, slices, span_hashes, text_bytes,
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs again, its first occurrence included."""
    order = np.argsort(keys, kind="stable")
    equal = np.zeros(len(keys) + 1, bool)
    equal[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order] = equal[1:] | equal[:-1]
    return out


def _later(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurred before."""
    out = np.ones(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def _keyed_lines(raw: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
    """Start, end, text, number of words and hash of every line with words.

    The hash is that of the normalised line, its sequence of words with ASCII letters in lower case.
    """
    starts, ends = find_lines(raw, offsets)
    first = np.searchsorted(words.starts, np.append(starts, len(raw)))
    full = np.diff(first) > 0
    starts, ends = starts[full], ends[full]
    bounds = np.append(first[:-1][full], len(words.starts))
    keys = sequence_hashes(span_hashes(LOWER[raw], words.starts, words.ends), bounds, 0xD1342543DE82EF95)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, np.diff(bounds), keys


def without_lines(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are in its list."""
    raw, offsets = text_bytes(texts)
    starts, _, owner, _, keys = _keyed_lines(raw, offsets, find_words(raw, offsets))
    bounds, out = np.searchsorted(owner, np.arange(len(texts) + 1)), texts.to_pylist()
    for t, names in enumerate(common.to_pylist()):
        if names:
            mine = slice(bounds[t], bounds[t + 1])
            gone = set((starts[mine] - offsets[t])[np.isin(keys[mine].view(np.int64), names)].tolist())
            at, left = 0, []
            for line in raw[offsets[t] : offsets[t + 1]].tobytes().split(b"\n"):
                if at not in gone:
                    left.append(line)
                at += len(line) + 1
            out[t] = b"\n".join(left).decode()
    return pa.array(out, pa.string())


def measure(texts: pa.Array) -> tuple[list[np.ndarray], pa.Array, pa.Array]:
    """The five measures of every text, then the hashes of its distinct normalised lines and their words."""
    raw, offsets = text_bytes(texts)
    n = len(offsets) - 1
    words = find_words(raw, offsets)
    text = words.text
    inside = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=inside[1:])
    chars = np.bincount(text, inside[words.ends] - inside[words.starts], n).astype(np.int64)
    marks = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(SYMBOLS[raw], out=marks[1:])

    starts, ends, owner, size, keys = _keyed_lines(raw, offsets, words)
    alike = _later(mix(span_hashes(raw, starts, ends) + owner.astype(np.uint64)))

    windows, at = runs(words.hashes, words.first, 3)
    again = at[_repeats(mix(windows + text[at].astype(np.uint64)))]
    repeated = np.zeros(len(text), bool)
    for k in range(3):
        repeated[again + k] = True

    order = np.lexsort((keys, owner))
    keys, size, line_owner = keys[order], size[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (line_owner[1:] != line_owner[:-1])
    sizes = np.add.reduceat(size, np.flatnonzero(new)) if len(keys) else size
    lists = pa.array(np.searchsorted(line_owner[new], np.arange(n + 1)).astype(np.int32))
    measures = [words.counts, chars, marks[offsets[1:]] - marks[offsets[:-1]], per_text(alike, owner, n), per_text(repeated, text, n)]
    return (
        measures,
        pa.ListArray.from_arrays(lists, pa.array(keys[new].view(np.int64))),
        pa.ListArray.from_arrays(lists, pa.array(sizes.astype(np.int64))),
    )


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's distinct normalised lines, with their numbers of words."""
    for batch in slices(batches, "text"):
        _, lines, sizes = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("key"), lines, sizes], names=["host", "key", "lines", "sizes"])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The measures of each text, and the text without its common lines."""
    for batch in slices(batches, "text"):
        measures, _, _ = measure(batch.column("text"))
        text = without_lines(batch.column("text"), batch.column("common"))
        columns = [pa.array(m.astype(np.int64)) for m in measures]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, batch.column("lost"), text], names=["id", *MEASURES, "lost", "text"])


def quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    least_documents: int = 20,
    depleted_share: float = 0.5,
    least_words: int = 50,
) -> DataFrame:
    """One row per document: (id, the five measures, n_common_words, base_failed, kept, text).

    A document fails the base rules with fewer than ``least_words`` words, or when more
    than half of its words lie in three-word windows that it repeats. Otherwise lines decide:
    a line is common on its host when more than ``least_documents`` different texts
    hold it, however often each does and however many the host has; copies of a text count once. ``text`` is the document's
    text without its common lines. A document is depleted, and not kept, when they held more
    than ``depleted_share`` of its words. The measures are those of the text as given.

    Null and empty texts have no words and fail. Documents with a null host share one.
    Repeated rows and ids get a row each. Other columns are not used.

    Only hashes of lines are written on the way, and each text is shuffled once at most.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        F.col(text_column).cast("string").alias("text"),
    )
    rows = rows.withColumn("key", F.xxhash64("host", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("host", "key", "text").mapInArrow(_lines, "host string, key bigint, lines array<bigint>, sizes array<bigint>")
    lines = materialize(found, "lines").select("host", "key", F.inline(F.arrays_zip("lines", "sizes")))
    common = lines.groupBy("host", "lines").agg(F.count_distinct("key").alias("n")).where(F.col("n") > least_documents)
    common = materialize(common.select("host", "lines"), "common_lines")
    lost = lines.join(common, ["host", "lines"]).distinct().groupBy("key").agg(F.sum("sizes").alias("lost"), F.collect_list("lines").alias("common"))
    lost = materialize(lost, "lost_lines")

    longs = ", ".join(f"{m} bigint" for m in MEASURES)
    # Merged at every size, so that a run on little data takes the way of a run on much.
    measured = rows.join(lost.hint("merge"), "key", "left").select("id", "text", "common", F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"))
    measured = measured.mapInArrow(_finish, f"id {kind}, {longs}, lost bigint, text string")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "id",
        *MEASURES,
        F.col("lost").alias("n_common_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("lost") <= depleted_share * F.col("n_words"))).alias("kept"),
        "text",
    )
