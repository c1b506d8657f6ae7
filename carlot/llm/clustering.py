"""Lloyd's clustering of vectors with the dimensions dealt to blocks.

A shard is one block of columns of some thousand vectors. Each shard computes exact partial
distances to its slice of the centroids; the partial distances of a chunk of vectors are then
added over the blocks, and the smallest total names the cluster. Each block averages its own
columns of every cluster and so moves its own slice. No task holds whole centroids or whole
vectors, whatever the number of dimensions. All arithmetic is in integers, so results do not
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.sources.storage import stage

# Vectors of one shard.
CHUNK_ROWS = 2_048
# Columns of one shard.
BLOCK_WIDTH = 32
# Rounded components stay within this, so that squared distances fit 64 bits up to 2,048 dimensions.
LARGEST = 2**25


def usable(vector: Column, dims: int, scale: int) -> Column:
    """Whether a vector has ``dims`` components, all of them finite numbers."""
    small = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    return (F.size(vector) == dims) & small


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers: ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x * scale).cast("int"))


def cut_shards(vectors: DataFrame, dims: int) -> DataFrame:
    """Deal ``id, vector`` to shards ``(chunk, block, ids, columns)``; only block 0 has ids."""
    schema = "chunk long, block int, ids array<long>, columns binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(low, CHUNK_ROWS)
                values = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int32)
                ids = part["id"].to_pylist()
                rows = [(chunk, block, None if block else ids, np.ascontiguousarray(values[:, at:at + BLOCK_WIDTH]).tobytes())
                        for block, at in enumerate(range(0, dims, BLOCK_WIDTH))]
                names = ("chunk", "block", "ids", "columns")
                types = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                chunk += 1

    return stage(vectors.select("id", "vector").mapInArrow(cut, schema), "shards")


def _width(block: int, dims: int) -> int:
    return min(BLOCK_WIDTH, dims - block * BLOCK_WIDTH)


def partial_distances(columns: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of ``n x w`` integers to ``k x w`` ones, in the smallest type that holds them."""
    most = int(max(np.abs(columns).max(initial=0), np.abs(centroids).max(initial=0)))
    # Products in floating point are exact, and much faster, while every sum fits its 53 bits.
    kind = np.float64 if 4 * most * most * columns.shape[1] < 2**53 else np.int64
    x, c = columns.astype(kind), centroids.astype(kind)
    out = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    return out.astype(np.int32 if out.max(initial=0) < 2**31 else np.int64)


def assign(shards: DataFrame, slices: DataFrame, dims: int, k: int) -> DataFrame:
    """Nearest centroid of every vector: ``(chunk, clusters, distances)``, in the order of the chunk."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block, columns, centroids in zip(*(batch[c].to_pylist() for c in ("block", "columns", "slice"))):
                w = _width(block, dims)
                found = partial_distances(np.frombuffer(columns, np.int32).reshape(-1, w), np.array(centroids).reshape(k, w))
                out.append((found.itemsize, found.tobytes()))
            sizes, parts = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array(sizes, pa.int32()), pa.array(parts, pa.binary())],
                                             names=["chunk", "bytes", "partial"])

    def nearest(parts: pd.DataFrame) -> pd.DataFrame:
        total = 0
        for size, partial in zip(parts["bytes"], parts["partial"]):
            total = total + np.frombuffer(partial, f"i{size}").reshape(-1, k).astype(np.int64)
        best = total.argmin(axis=1)  # the first of equal ones
        return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "clusters": [best.astype(np.int32)],
                             "distances": [total[np.arange(len(best)), best]]})

    measured = shards.join(slices, "block").select("chunk", "block", "columns", "slice").mapInArrow(
        measure, "chunk long, bytes int, partial binary")
    return measured.groupBy("chunk").applyInPandas(nearest, "chunk long, clusters array<int>, distances array<long>")


def move(shards: DataFrame, slices: DataFrame, assigned: DataFrame, dims: int, k: int) -> DataFrame:
    """Slices at the rounded-down means of their clusters; a cluster without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, columns, clusters in zip(*(batch[c].to_pylist() for c in ("block", "columns", "clusters"))):
                w, clusters = _width(block, dims), np.array(clusters)
                order = np.argsort(clusters, kind="stable")
                held, first = np.unique(clusters[order], return_index=True)
                values = np.frombuffer(columns, np.int32).reshape(-1, w)[order].astype(np.int64)
                sums.setdefault(block, np.zeros((k, w), np.int64))[held] += np.add.reduceat(values, first)
                counts.setdefault(block, np.zeros(k, np.int64))[:] += np.bincount(clusters, minlength=k)
        for block, total in sums.items():
            w, held = total.shape[1], np.repeat(counts[block], total.shape[1])
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), block, np.int32)), pa.array(at.astype(np.int32)),
                                              pa.array(total.ravel()[at]), pa.array(held[at])],
                                             names=["block", "place", "total", "n"])

    sums = (shards.select("chunk", "block", "columns").join(assigned.select("chunk", "clusters"), "chunk")
            .mapInArrow(add_up, "block int, place int, total long, n long")
            .groupBy("block", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    whole = F.expr("(total - pmod(total, n)) div n")
    moved = sums.select("block", "place", whole.alias("moved"))
    old = slices.select("block", F.posexplode("slice").alias("place", "old"))
    places = old.join(moved, ["block", "place"], "left").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("moved", "old").alias("value")))).alias("places"))
    return places.select("block", F.transform("places", lambda p: p["value"]).alias("slice"))


def first_slices(vectors: DataFrame, seed: int, k: int, dims: int) -> tuple[DataFrame, int]:
    """Slices of the ``k`` vectors whose ids come first by hash, and how many there are."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    # A fixed number of vectors, set by ``k``.
    chosen = np.array([r["vector"] for r in vectors.orderBy(key.asc_nulls_last(), "id", "vector").limit(k).collect()], np.int64)
    blocks = [(block, chosen[:, at:at + BLOCK_WIDTH].ravel().tolist())
              for block, at in enumerate(range(0, dims, BLOCK_WIDTH))] if len(chosen) else []
    return vectors.sparkSession.createDataFrame(blocks, "block int, slice array<long>"), len(chosen)


def cluster_vectors(vectors: DataFrame, dims: int = 64, k: int = 40, rounds: int = 5, scale: int = 256,
                    seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vec_id, embedding`` around ``k`` centroids.

    Returns the vectors as ``vec_id, cluster, distance`` (squared, in units of ``1 / scale``)
    and the centroids as ``cluster, centroid``. Vectors without exactly ``dims`` components, or
    with one that is NULL, not finite or beyond ``2**25 / scale``, are left out. Components are
    rounded down to whole units. The first centroids are the vectors that come first by a hash
    of ``seed`` and their id; with fewer vectors than ``k`` there are as many clusters as
    vectors. Of equally near centroids the first counts. Repeated rows are vectors of their own.
    """
    vector = F.col("embedding").cast("array<double>")
    kept = vectors.where(usable(vector, dims, scale)).select(
        F.col("vec_id").cast("long").alias("id"), scaled(vector, scale).alias("vector"))
    shards = cut_shards(kept, dims)
    slices, k = first_slices(kept, seed, k, dims)
    for _ in range(rounds if k else 0):
        slices = stage(move(shards, slices, assign(shards, slices, dims, k), dims, k), "slices")
    ids = shards.where("block = 0").select("chunk", "ids")
    found = assign(shards, slices, dims, k).join(ids, "chunk").select(
        F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v")).select(
        F.col("v.ids").alias("vec_id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance"))
    width = F.least(F.lit(BLOCK_WIDTH), F.lit(dims) - F.col("block") * BLOCK_WIDTH)
    centroids = (slices.select("block", width.alias("width"), F.posexplode("slice").alias("place", "value"))
                 .groupBy((F.floor(F.col("place") / F.col("width"))).cast("int").alias("cluster"))
                 .agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("places"))
                 .select("cluster", F.transform("places", lambda p: p["value"]).alias("centroid")))
    return found, centroids
