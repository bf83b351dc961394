"""Centroid clustering of vectors along a space-filling curve.

Vectors are put in the order of a Hilbert curve and cut into blocks. The smallest box
around a block tells which centroids can be nearest to any vector in it; only these are
compared with the vectors, exactly. All arithmetic is on integers, so results do not
depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize

BLOCK = 256
CURVE_BITS = 4
LARGEST = 2**26 - 1  # squared distances of 64 such integers, and of their boxes, fit a long


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of every row of ``cells``, integers below 2 ** bits, on the Hilbert curve, as big-endian bytes.

    From the highest bit down, each coordinate mirrors the first one or swaps its lower
    bits with it, which undoes the turns that the curve takes; a Gray code then numbers the cells.
    """
    axes = list(np.ascontiguousarray(cells.T))
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for i, axis in enumerate(axes):
            mirror = axis >> bit & 1 == 1
            swap = np.where(mirror, 0, (axes[0] ^ axis) & lower)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ np.where(mirror, lower, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    digits = [(axis ^ turned) >> bit & 1 for bit in range(bits - 1, -1, -1) for axis in axes]
    return np.packbits(np.stack(digits, 1).astype(np.uint8), axis=1)


def candidates(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector of ``block``, by its box alone.

    A centroid is out when every point of the box is closer to the one nearest to the box's middle.
    """
    low, high = block.min(0), block.max(0)
    near = centroids[((2 * centroids - low - high) ** 2).sum(1).argmin()]
    away = centroids - near
    # |x - c|^2 - |x - near|^2 over the box is least at the corner furthest along ``away``.
    closest = ((centroids + near) * away).sum(1) - 2 * (np.where(away > 0, high, low) * away).sum(1)
    return np.flatnonzero(closest <= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smallest of equally near ones, and its squared distance."""
    largest = max(int(np.abs(vectors).max()), int(np.abs(centroids).max()))
    kind = np.float64 if 4 * vectors.shape[1] * largest**2 < 2**53 else np.int64  # floats are exact below that
    vectors, centroids = vectors.astype(kind), centroids.astype(kind)
    cluster, distance = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
    for start in range(0, len(vectors), BLOCK):
        block = vectors[start : start + BLOCK]
        possible = candidates(block, centroids)
        some = centroids[possible]
        squares = (block**2).sum(1)[:, None] - 2 * block @ some.T + (some**2).sum(1)
        best = squares.argmin(1)
        cluster[start : start + BLOCK] = possible[best]
        distance[start : start + BLOCK] = squares[np.arange(len(block)), best]
    return cluster, distance


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _place(width: int, largest: int):
    """Add each vector's place on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"], width).astype(np.int64)
                keys = hilbert_keys(((x + largest) << CURVE_BITS) // (2 * largest + 1), CURVE_BITS)
                yield batch.append_column("place", pa.array([k.tobytes() for k in keys], pa.binary()))

    return run


def _sum_up(width: int, centroids: np.ndarray):
    """Number and sums of the vectors that one task assigns to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"], width)
                member = np.eye(len(centroids))[nearest(x, centroids)[0]]
                counts += member.sum(0).astype(np.int64)
                sums += (member.T @ x).astype(np.int64)
        full = np.flatnonzero(counts)
        columns = [np.repeat(full, width), np.tile(np.arange(width), len(full)), np.repeat(counts[full], width), sums[full].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cluster", "axis", "n", "total"])

    return run


def _assign(width: int, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch["vector"], width), centroids)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    width: int = 64,
    scale: int = 256,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """One row per vector: (id, cluster, distance, cluster_inertia, inertia, centroid).

    Components are multiplied by ``scale`` and rounded down; all results are in these
    integers. The ``clusters`` vectors with the smallest SHA-256 of ``seed:id`` are the first
    centroids, numbered from 0 in that order. In each of ``rounds`` rounds every vector goes
    to its nearest centroid, the smaller number of equally near ones, and every centroid
    that has vectors moves to their mean, rounded down. ``distance`` is the squared distance
    to the final ``centroid``, and the inertias are its sums over a cluster and over all.

    Vectors that are null, have another width than ``width``, or hold a null or non-finite
    component are left out; an empty table gives no rows. Integers beyond ``LARGEST`` count
    as ``LARGEST``, and a sum of distances beyond a long is null. Repeated rows count as
    often as they come. Rows without an id are clustered but begin no cluster. With fewer vectors
    than ``clusters`` there are fewer clusters. Other columns are not used.
    """
    given = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("vector", lambda x: F.least(F.greatest(F.floor(x * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    rows = given.where(F.size("vector") == width).where(finite).select("id", whole.alias("vector"))

    hashed = rows.where("id is not null").withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    first = hashed.orderBy("hash", "vector").limit(clusters).collect()
    schema = "id bigint, cluster int, distance bigint"
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    if first:
        largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
        placed = rows.mapInArrow(_place(width, max(largest, 1)), "id bigint, vector array<int>, place binary")
        # The id parts equal vectors, so that any number of copies spreads over tasks.
        curve = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
        rows = materialize(curve.drop("place"), "vectors")
        for _ in range(rounds):
            sums = rows.mapInArrow(_sum_up(width, centroids), "cluster bigint, axis bigint, n bigint, total bigint")
            for mean in sums.groupBy("cluster", "axis").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
                centroids[mean["cluster"], mean["axis"]] = int(mean["total"]) // mean["n"]
        assigned = materialize(rows.mapInArrow(_assign(width, centroids), schema), "assigned")
    else:
        assigned = rows.sparkSession.createDataFrame([], schema)

    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    whole = None if None in inertia.values() or sum(inertia.values()) >= 2**63 else sum(inertia.values())
    ends = [(k, inertia[k], whole, centroids[k].tolist()) for k in sorted(inertia)]
    ends = rows.sparkSession.createDataFrame(ends, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(ends), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
