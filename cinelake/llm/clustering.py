"""Exact k-means over vectors, where only vectors whose bounds have expired are measured again.

Vectors lie in blocks.  For each block and cluster a heap holds, per vector,
by how much the nearest centroid beats the second nearest.  Centroids that move
use this gap up: instead of lowering every entry, each cluster adds up how far
centroids have moved, and an entry expires once that sum reaches it.  A round
pops the expired vectors only and measures them against all centroids; blocks
without any are not even read.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.lineage import stage
from cinelake.sources.tables import read_table

#: Vectors per block; a block is read and measured as a whole.
BLOCK_VECTORS = 4096
#: Components count in steps of 1 / SCALE.
SCALE = 1024
#: Larger components, in steps, count as this, so that squared distances fit into a long.
LARGEST = 1 << 27

# Gaps and drifts are rounded; entries this close to their end expire, too.
_SLACK = 1e-3
_STATE = "block long, clusters binary, heap_sizes array<int>, ends binary, members binary, soonest array<double>, sums array<long>"

Heaps = list[list[tuple[float, int]]]


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components; columns as in :func:`clusters`."""
    return clusters(read_table(spark, source_dir, "embeddings"))


def clusters(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
    count: int = 8, rounds: int = 10, seed: int = 3,
) -> DataFrame:
    """The cluster of every vector with exactly ``size`` finite components.

    Columns: the id, ``cluster`` from 0, ``distance`` (squared, to the
    cluster's centroid), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all vectors; null if beyond a long) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).

    Components are rounded down to steps of 1 / 1024 and all sums are exact, so
    the result depends on the rows alone.  The first centroids are the vectors
    whose ids have the smallest hashes under ``seed``.  Of equally near
    centroids the first one wins, and one without vectors stays where it is.

    Vectors that are null, of another size, or hold a null, NaN or infinity are
    left out.  Repeated rows count each.  With fewer vectors than ``count``
    there are fewer clusters; an empty table gives no rows.
    """
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter((F.size(value) == size) & finite).select(F.col(id_column).alias("id"), value.cast("array<double>").alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(key, "vector").limit(count).collect()
    centroids = _steps(np.array([row["vector"] for row in first]).reshape(-1, size))
    # Blocks stay where they are: each round moves the states of the heaps to them, not the vectors.
    blocks = _blocks(kept, size)
    drift = np.zeros(len(centroids))
    state = stage(blocks.mapInArrow(partial(_first_state, centroids), _STATE))
    for turn in range(rounds):
        moved = _means(state, centroids)
        drift = drift + _drifts(centroids, moved)
        centroids = moved
        if turn < rounds - 1:
            due = F.exists(F.arrays_zip("soonest", F.lit(drift.tolist()).cast("array<double>").alias("drift")), lambda x: x["soonest"] <= x["drift"] + _SLACK)
            renewed = state.filter(due).join(blocks, "block").mapInArrow(partial(_next_state, centroids, drift), _STATE)
            state = stage(renewed.unionByName(state.filter(~due)))
    kind = vectors.schema[id_column].dataType.simpleString()
    found = stage(state.join(blocks, "block").mapInArrow(partial(_distances, centroids, drift), f"id {kind}, cluster int, distance long"))
    blocks.unpersist()
    return _with_sums(found, centroids).withColumnRenamed("id", id_column)


def _steps(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _blocks(kept: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks of up to :data:`BLOCK_VECTORS`, as one row of 32-bit steps each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                steps = _steps(part["vector"].flatten().to_numpy().reshape(-1, size)).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"])
                yield pa.RecordBatch.from_pydict({"block": [number], "ids": ids, "steps": [steps.tobytes()]})
                number += 1

    packed = stage(kept.mapInArrow(pack, f"block long, ids array<{kept.schema['id'].dataType.simpleString()}>, steps binary"))
    return packed.repartition("block").persist()


def measured(steps: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and by how much it is nearer than the second nearest."""
    squares = np.stack([((steps - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    nearest = squares.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(steps), np.inf)
    two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float))
    return nearest, two[:, 1] - two[:, 0]


def renew(steps: np.ndarray, cluster: np.ndarray, heaps: Heaps, centroids: np.ndarray, drift: np.ndarray) -> int:
    """Pops the vectors whose gap has expired and files them anew; returns how many."""
    expired = []
    for heap, moved in zip(heaps, drift):
        while heap and heap[0][0] <= moved + _SLACK:
            expired.append(heapq.heappop(heap)[1])
    if expired:
        nearest, gaps = measured(steps[expired], centroids)
        cluster[expired] = nearest
        for member, number, end in zip(expired, nearest.tolist(), (gaps + drift[nearest]).tolist()):
            heapq.heappush(heaps[number], (end, member))
    return len(expired)


def _matrix(value: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int32).reshape(-1, size).astype(np.int64)


def _first_state(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All vectors start as expired members of the first cluster."""
    for batch in batches:
        for block, value in zip(batch["block"], batch["steps"]):
            steps = _matrix(value, centroids.shape[1])
            heaps: Heaps = [[(-np.inf, member) for member in range(len(steps))], *([] for _ in centroids[1:])]
            cluster = np.zeros(len(steps), np.int32)
            renew(steps, cluster, heaps, centroids, np.zeros(len(centroids)))
            yield _state_row(block, steps, cluster, heaps)


def _state_row(block: pa.Scalar, steps: np.ndarray, cluster: np.ndarray, heaps: Heaps) -> pa.RecordBatch:
    """Heaps follow each other in their own order, so that they need no sorting when they are read."""
    entries = [entry for heap in heaps for entry in heap]
    sums = np.zeros((len(heaps), steps.shape[1] + 1), np.int64)
    for number in range(len(heaps)):
        own = steps[cluster == number]
        sums[number] = len(own), *own.sum(axis=0)
    return pa.RecordBatch.from_pydict({
        "block": [block.as_py()], "clusters": [cluster.tobytes()], "heap_sizes": pa.array([[len(heap) for heap in heaps]], pa.list_(pa.int32())),
        "ends": [np.array([end for end, _ in entries]).tobytes()], "members": [np.array([member for _, member in entries], np.int32).tobytes()],
        "soonest": [[heap[0][0] if heap else np.inf for heap in heaps]], "sums": [sums.ravel().tolist()],
    })


def _read_state(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, Heaps]:
    get = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
    entries = list(zip(get("ends", float).tolist(), get("members", np.int32).tolist()))
    bounds = np.cumsum([0, *batch["heap_sizes"][row].as_py()])
    return get("clusters", np.int32).copy(), [entries[start:end] for start, end in zip(bounds, bounds[1:])]


def _next_state(centroids: np.ndarray, drift: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            steps, (cluster, heaps) = _matrix(batch["steps"][row], centroids.shape[1]), _read_state(batch, row)
            renew(steps, cluster, heaps, centroids, drift)
            yield _state_row(batch["block"][row], steps, cluster, heaps)


def _distances(centroids: np.ndarray, drift: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector, after the last expired ones have been filed."""
    for batch in batches:
        for row in range(len(batch)):
            steps, (cluster, heaps) = _matrix(batch["steps"][row], centroids.shape[1]), _read_state(batch, row)
            renew(steps, cluster, heaps, centroids, drift)
            squares = ((steps - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"id": batch["ids"][row].values, "cluster": cluster, "distance": squares})


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place, from the blocks' sums; one without vectors stays."""
    added = state.select(F.posexplode("sums").alias("place", "sum")).groupBy("place").agg(F.sum("sum").alias("sum"))
    sums = np.zeros(centroids.shape[0] * (centroids.shape[1] + 1), np.int64)
    for place, total in added.collect():
        sums[place] = total
    sums = sums.reshape(len(centroids), centroids.shape[1] + 1)
    filled = sums[:, :1] > 0
    return np.where(filled, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)


def _drifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How much a move can take from a gap: the own centroid's way and the longest way of another one."""
    ways = np.sqrt(((after - before).astype(float) ** 2).sum(axis=1))
    others = [max([0.0, *np.delete(ways, own)]) for own in range(len(ways))]
    return ways + others


def _with_sums(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds what is known per cluster; there are as many values as clusters."""
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = [0] * max(len(centroids), 1)
    for number, value in found.groupBy("cluster").agg(total).collect():
        sums[number] = int(value)
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()] or [""]
    fits = lambda value: F.lit(value if value < 1 << 63 else None).cast("bigint")
    of_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return found.select(
        "id", "cluster", "distance", of_cluster([fits(s) for s in sums]).alias("cluster_inertia"), fits(sum(sums)).alias("inertia"),
        of_cluster([F.lit(h) for h in hashes]).alias("centroid_sha256"),
    )
