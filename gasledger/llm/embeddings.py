"""Near-duplicate vectors by cross-polytope hashing.

A fast rotation (random signs, then a Hadamard transform, three times over) turns a unit
vector, and the axis it then lies closest to is its hash. A bucket key joins the axes of
several rotations; for each rotation in turn the second-closest axis is probed as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.components import connected_components
from gasledger.llm.storage import materialize

BLOCK = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of every row; the width is a power of two."""
    width = x.shape[1]
    step = 1
    while step < width:
        pairs = x.reshape(len(x), width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
        step *= 2
    return x


def bucket_keys(unit: np.ndarray, tables: int, rotations: int, seed: int) -> np.ndarray:
    """Keys of every row of ``unit``: for each table the closest axes, then one probe for each rotation."""
    width = 1 << max(0, int(unit.shape[1]) - 1).bit_length()
    padded = np.zeros((len(unit), width))
    padded[:, : unit.shape[1]] = unit
    random = np.random.default_rng([seed, width])
    rows, keys = np.arange(len(unit)), []
    for table in range(tables):
        axes = []
        for _ in range(rotations):
            x = padded
            for _ in range(3):
                x = hadamard(x * random.choice([-1.0, 1.0], width)) / width**0.5
            size = np.abs(x)
            best = size.argmax(1)
            size[rows, best] = -1
            second = size.argmax(1)
            axes.append([2 * a + (x[rows, a] > 0) for a in (best, second)])
        for probe in range(rotations + 1):
            key = np.full(len(unit), table, np.int64)
            for k, (best, second) in enumerate(axes):
                key = key * (2 * width) + (second if probe == k + 1 else best)
            keys.append(key)
    return np.stack(keys, 1)


def _usable(vector) -> bool:
    if vector is None or not len(vector):
        return False
    x = np.asarray(vector, float)
    return bool(np.isfinite(x).all() and x.any())


def _hash(tables: int, rotations: int, seed: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[[_usable(v) for v in frame["vector"]]]
            for _, same in frame.groupby(frame["vector"].map(len)):  # vectors of different widths never meet
                x = np.stack(same["vector"].map(lambda v: np.asarray(v, float)).to_list())
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield same.assign(vector=list(x), keys=list(bucket_keys(x, tables, rotations, seed)))

    return run


def _compare(similarity: float):
    """Links inside one pair of blocks of a bucket.

    A pair that meets under several keys is counted under the smallest of them only.
    """

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, _, low, high = key[:4]
        bucket = key[1]
        ids = frame["id"].to_numpy()
        x = np.stack(frame["vector"].to_list())
        linked = x @ x.T >= similarity
        linked &= ids[:, None] != ids[None, :]
        if low != high:
            block = frame["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        keys = np.stack(frame["keys"].to_list())
        names, place = np.unique(keys, return_inverse=True)
        earlier = np.zeros((len(ids), len(names)), np.float32)
        earlier[np.arange(len(ids))[:, None], place.reshape(keys.shape)] = 1
        earlier = earlier[:, names < bucket]
        first = linked & (earlier @ earlier.T == 0)
        return pd.DataFrame({"id": ids, "n_links": first.sum(1), "root": root})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    similarity: float = 0.98,
    tables: int = 8,
    rotations: int = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    Vectors of one label are linked when their cosine, in double precision, is at least
    ``similarity``; ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest id that links reach, and the vector with that id is kept.

    Only vectors that share a bucket are compared, each bucket in pairs of blocks of
    about 256 vectors, so that one crowded bucket spreads over many tasks and no list of
    pairs is ever written.

    A vector that is null, empty or zero, or holds a null or non-finite component, and one
    without a label or an id, links with nothing and is kept. Rows repeated in full count
    as one vector. Other columns are not used.
    """
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    usable = rows.where("id is not null and label is not null and vector is not null").where(
        "not exists(vector, x -> x is null)"
    )
    hashed = usable.distinct().mapInPandas(
        _hash(tables, rotations, seed), "id bigint, label string, vector array<double>, keys array<bigint>"
    )
    hashed = materialize(hashed, "vectors")
    members = hashed.select("id", "label", F.explode(F.array_distinct("keys")).alias("key"))
    buckets = members.groupBy("label", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(buckets.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")), "buckets")
    placed = members.join(buckets, ["label", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    placed = placed.select("id", "label", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = (
        placed.join(hashed, ["id", "label"])
        .groupBy("label", "key", "low", "high")
        .applyInPandas(_compare(similarity), "id bigint, n_links bigint, root bigint")
    )
    compared = materialize(compared, "links")
    degrees = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    reached = connected_components(compared.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(degrees, "id", "left")
        .join(reached.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
