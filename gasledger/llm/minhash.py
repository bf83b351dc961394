"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of sub-keys are made for each document, each sub-key from a few
minima over its shingles. A table key is a pair of sub-keys, one from either collection,
so ``bands`` squared tables need only ``2 * bands * rows`` minima instead of
``2 * bands ** 2 * rows``. Documents that meet under a key are candidates; every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.components import connected_components
from gasledger.llm.storage import materialize
from gasledger.llm.words import LOWER, Words, find_words, mix, runs, sequence_hashes, slices, text_bytes

CROWDED = 4
LEADERS = 8
SIGNATURE = (
    "id bigint, n_shingles bigint, same_a bigint, same_b bigint, left array<bigint>, right array<bigint>, "
    "sketch array<bigint>"
)
SKETCH = 16  # 64-bit words


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, Words]:
    """Distinct shingle hashes of all texts in order of text, and the number of the text each belongs to.

    A text with fewer than ``width`` words has one shingle, its whole sequence.
    """
    raw, offsets = text_bytes(texts)
    words = find_words(LOWER[raw], offsets)
    hashes, at = runs(words.hashes, words.first, width)
    text = words.text
    owner = text[at]
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.array([_sequence(words.hashes[words.first[i] : words.first[i + 1]]) for i in short], np.uint64)
        hashes, owner = np.append(hashes, whole), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new], words


def _sequence(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 31 ^ h) % (1 << 64)
    return total


def _signatures(bands: int, rows: int, width: int):
    n = 2 * bands * rows
    factors = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, owner, words = shingles(batch.column("text"), width)
            size = np.bincount(owner, minlength=batch.num_rows)
            full = np.flatnonzero(size)
            first = (np.cumsum(size) - size)[full]
            least = np.zeros((batch.num_rows, n), np.uint64)
            if len(full):
                for k in range(n):
                    least[full, k] = np.minimum.reduceat(hashes * factors[k], first)
            keys = np.zeros((batch.num_rows, 2 * bands), np.uint64)
            for k in range(rows):
                keys = mix(keys * np.uint64(31) + least[:, k :: rows])
            # The sketch tells how many shingles two sets do not share: a bit is the parity of those that fall on it.
            # Shingles of a text are in order of hash, so those of one word of the sketch are neighbours.
            word = owner * SKETCH + (hashes >> np.uint64(60)).astype(np.int64)
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            sketch = np.zeros(batch.num_rows * SKETCH, np.uint64)
            if len(heads):
                bits = np.uint64(1) << (hashes >> np.uint64(54) & np.uint64(63))
                sketch[word[heads]] = np.bitwise_xor.reduceat(bits, heads)
            same = [sequence_hashes(words.hashes, words.first, b) for b in (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)]
            lists = [_lists(keys[:, :bands]), _lists(keys[:, bands:]), _lists(sketch.reshape(-1, SKETCH))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size.astype(np.int64)), *map(_longs, same), *lists],
                names=["id", "n_shingles", "same_a", "same_b", "left", "right", "sketch"],
            )

    return run


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _longs(values.reshape(-1)))


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, owner, _ = shingles(batch.column("text"), width)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), _longs(hashes))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "shingles"])

    return run


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.75,
    width: int = 5,
    bands: int = 10,
    rows: int = 3,
) -> DataFrame:
    """One row per document: (id, n_shingles, component_id, kept).

    Documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles (ASCII letters in lower case) is at least ``similarity``; ``component_id`` is
    the smallest id that links reach, and the document with that id is kept. A pair at
    similarity s is a candidate with probability (1 - (1 - s ** rows) ** bands) ** 2:
    0.99 at 0.75 and above 0.997 from 0.8 by default; equal texts always are.

    Copies fold into one node before any key is made. Under each key every node is first
    compared with the smallest one only. Where many nodes of a key are then outside its largest
    component, they are compared with a few more nodes of that component. Pairs under a key
    are formed just between nodes that are still in different components after that, so most
    members of a large group of near copies cost a few comparisons, not one for each other member.

    Texts without words, null ones included, have no shingles and stay apart. Rows that
    repeat an id each follow their own text. A row without an id links nothing; it gets
    the component of the documents with its very text, or a null one and is then kept.
    Other columns of ``docs`` are not used.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_signatures(bands, rows, width), SIGNATURE), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    copies = usable.groupBy("same_a", "same_b").agg(F.min("id").alias("node"))
    copies = materialize(copies, "copies")
    nodes = materialize(
        usable.join(copies, ["same_a", "same_b"]).where("id = node").drop("id", "same_a", "same_b"), "nodes"
    )

    pair = F.explode(F.array_distinct(F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))))
    keys = nodes.select("node", pair.alias("key"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    leaders = materialize(leaders.where("leader < last").drop("last"), "leaders")
    members = materialize(keys.join(leaders, "key"), "members")

    wanted = members.select(F.col("node").alias("id")).distinct()
    sets = materialize(texts.join(wanted, "id").mapInArrow(_full_sets(width), "id bigint, shingles array<bigint>"), "sets")
    stars = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = materialize(_confirm(stars, sets, similarity), "star_links")
    found = materialize(connected_components(links), "star_components")

    stars = materialize(_more_leaders(members, found), "more_stars")
    if not stars.isEmpty():
        links = materialize(links.unionByName(_confirm(stars, sets, similarity)), "more_links")
        found = materialize(connected_components(links), "more_components")

    rest = _apart(members, nodes, found, similarity)
    links = links.unionByName(_confirm(rest, sets, similarity))
    reached = materialize(connected_components(links), "components")
    placed = signed.join(copies, ["same_a", "same_b"], "left").join(reached, "node", "left")
    component = F.coalesce("component", "node", "id")
    return placed.select("id", "n_shingles", component.alias("component_id"), (F.coalesce("id", F.lit(0)) == F.coalesce(component, F.lit(0))).alias("kept"))


def _more_leaders(members: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node outside its key's largest component and ``LEADERS`` nodes b of that component.

    Only for keys with more pairs between components than ``CROWDED`` times their nodes.
    """
    placed = members.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(k)), "node"))["node"] for k in range(LEADERS)]
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.array(*drawn).alias("drawn"))
    whole = parts.groupBy("key").agg(
        F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("inside"), F.max(F.struct("n", "component", "drawn")).alias("largest")
    )
    crowded = whole.where((F.col("all") * F.col("all") - F.col("inside")) / 2 > CROWDED * F.col("all"))
    leaders = crowded.select("key", F.col("largest.component").alias("main"), F.explode(F.array_distinct("largest.drawn")).alias("b"))
    return placed.join(leaders, "key").where("component <> main").select(F.col("node").alias("a"), "b").distinct()


def _apart(members: DataFrame, nodes: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Pairs that share a key but not yet a component.

    Near copies share most of their keys. The join gives each pair under one of them only, the
    one made of the smallest sub-keys that both have.

    Sketches estimate inside the join how many shingles the two sets do not share. A pair is
    passed over only if that lies four standard deviations above what ``similarity`` allows.
    """
    placed = members.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = materialize(mixed.where("low < high").select("key"), "mixed_keys")
    sketch = [F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH)]
    open_rows = materialize(placed.join(mixed, "key").join(nodes.select("node", "n_shingles", "left", "right", *sketch), "node"), "open_members")
    a, b = open_rows.alias("a"), open_rows.alias("b")
    bits = 64 * SKETCH
    differing = sum((F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}"))) for k in range(SKETCH)), F.lit(0))
    allowed = (F.col("a.n_shingles") + F.col("b.n_shingles")) * ((1 - similarity) / (1 + similarity))
    fades = F.exp(-4 * allowed / bits)
    spread = F.sqrt(F.greatest(F.lit(1.0), bits / 4 * (1 - fades) - allowed * fades))
    most = bits / 2 * (1 - F.sqrt(fades)) + 4 * spread
    close = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") > F.col("b.node"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.least("a.n_shingles", "b.n_shingles") >= similarity * F.greatest("a.n_shingles", "b.n_shingles"))
        & (differing <= most)
        & (F.col("a.key") == F.xxhash64(*[F.array_min(F.array_intersect(f"a.{side}", f"b.{side}")) for side in ("left", "right")]))
    )
    return a.join(b, close).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Keep pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared: Column = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= 100 * similarity * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")
