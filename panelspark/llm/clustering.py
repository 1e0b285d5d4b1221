"""Group vectors around centroids, with distances summed from dictionaries of subvectors.

Components become integers, so all distances and means are exact and don't depend on how rows
are spread over tasks. Vectors are stored in chunks. Each chunk cuts the dimensions into
blocks and keeps every distinct subvector of a block once, with a code per vector and
block, so nothing is lost. A round computes the distances of the distinct subvectors to all
centroids, and a vector's distance is the sum over its codes. Only sums per cluster leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.shared import on_workers
from panelspark.session import stored_step

#: Dimensions that share a dictionary.
BLOCK = 2
#: Integers beyond this are cut to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 27

CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
_CHUNK = "ids binary, words binary, firsts binary, codes binary"


class Chunk(NamedTuple):
    """Encoded vectors: vector i is ``words[codes[i]]`` laid end to end.

    ``words`` are the distinct subvectors, one block's after the other's; block b begins at ``firsts[b]``.
    """

    ids: np.ndarray
    words: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray, vectors: np.ndarray) -> Chunk:
        words, codes, firsts = [], [], [0]
        for b in range(0, vectors.shape[1], BLOCK):
            part = np.ascontiguousarray(vectors[:, b:b + BLOCK])
            key = part[:, 0] * (4 * LARGEST) + part[:, -1]  # one number per pair sorts faster than rows
            _, first, code = np.unique(key, return_index=True, return_inverse=True)
            words.append(part[first])
            codes.append(code + firsts[-1])
            firsts.append(firsts[-1] + len(first))
        return cls(ids, np.concatenate(words), np.array(firsts), np.stack(codes, axis=1))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every vector, the smallest on a tie, and its squared distance."""
        blocks = centroids.reshape(len(centroids), -1, BLOCK)
        apart = np.concatenate([
            ((self.words[a:z, None, :] - blocks[None, :, b]) ** 2).sum(axis=2)
            for b, (a, z) in enumerate(zip(self.firsts[:-1], self.firsts[1:]))
        ])
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for code in self.codes.T:
            total += apart[code]
        best = total.argmin(axis=1)
        return best, total[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sum of each cluster's vectors, from how often it uses each subvector."""
        at = self.codes * clusters + cluster[:, None]
        uses = np.bincount(at.ravel(), minlength=len(self.words) * clusters).reshape(-1, clusters)
        return np.concatenate([uses[a:z].T @ self.words[a:z] for a, z in zip(self.firsts[:-1], self.firsts[1:])], axis=1)


def usable(embedding: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, NaN or infinite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(embedding) == size) & F.forall(embedding, finite), F.lit(False))


def to_integers(components: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(components.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def _encoded(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            chunk = Chunk.encode(batch.column("vec_id").to_numpy(), to_integers(flat, scale).reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays([pa.array([c.astype(np.int64).tobytes()], pa.binary()) for c in chunk],
                                             names=list(Chunk._fields))


def _chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Chunk]:
    for batch in batches:
        for row in zip(*(c for c in batch.columns)):
            ids, words, firsts, codes = (np.frombuffer(c.as_buffer(), np.int64) for c in row)
            yield Chunk(ids, words.reshape(-1, BLOCK), firsts, codes.reshape(-1, size // BLOCK))


def _next_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid becomes the mean of its vectors, rounded down; one without vectors stays."""
    clusters, size = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for chunk in _chunks(batches, size):
            cluster, _ = chunk.nearest(centroids)
            total += chunk.sums(cluster, clusters)
            n += np.bincount(cluster, minlength=clusters)
        where = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*where, total.ravel(), np.repeat(n, size))],
                                         names=["cluster", "dimension", "total", "n"])

    parts = chunks.mapInArrow(run, "cluster long, dimension long, total long, n long")
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(exact("total"), exact("n")).where("n > 0").collect():
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // int(row["n"])
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds, and how tight the clusters are.

    ``vectors`` has a ``vec_id`` and an ``embedding``; other columns are ignored. Vectors
    that don't have exactly ``size`` (an even number) finite components, or have no id, are left out. A
    component x counts as floor(scale * x), cut to :data:`LARGEST`. Centroids start as the vectors whose ids have the
    smallest checksums, fewer if there are fewer vectors; an empty table gives no rows.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, the sums of
    distances over the cluster and over all (null beyond 64 bits), and a checksum of the final centroid.
    """
    spark = vectors.sparkSession
    on_workers(spark)
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"), size)
    )
    starts = kept.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "embedding").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], CLUSTERED)
    centroids = to_integers(np.array([r["embedding"] for r in starts], np.float64), scale)
    chunks = stored_step(kept.mapInArrow(lambda batches: _encoded(batches, scale), _CHUNK), "vector-chunks")
    for _ in range(rounds):
        centroids = _next_centroids(chunks, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays([pa.array(chunk.ids), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    placed = stored_step(chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    tight = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).withColumn(
        "centroid_sha256", F.array(*map(F.lit, digests))[F.col("cluster")]
    )
    tight = tight.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))  # a row per cluster
    return placed.join(F.broadcast(tight), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the ``embeddings`` table; see :func:`cluster_vectors`."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
