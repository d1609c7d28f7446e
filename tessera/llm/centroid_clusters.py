"""Exact k-means on integer vectors, with most centroids ruled out by an n-simplex projection.

Every vector's distances to a few pivots become the apex of a simplex over the pivots (Connor et al., 2017). The apex
is computed once and kept beside the vector. The distance between two apexes is a lower bound of the distance of
their vectors, and an upper bound when one of them is mirrored in its last coordinate. Only centroids whose
lower bound reaches the smallest upper bound are compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import written
from tessera.sources.tables import scan

PIVOTS = 8
#: Integers may be this large, so that squared distances of up to 64 components fit a long.
MOST = 1 << 27
#: Bounds carry rounding errors; this share of the lengths involved is allowed for them.
SLACK = 1e-9


class Simplex:
    """Apex coordinates of vectors over a fixed set of pivots."""

    def __init__(self, pivots: np.ndarray):
        """Pivots that add no direction of their own are left out."""
        self.origin = pivots[0].astype(np.float64)
        spread = pivots[1:].astype(np.float64) - self.origin
        directions: list[np.ndarray] = []
        self.used = [0]
        for number, edge in enumerate(spread, 1):
            rest = edge - sum((edge @ one) * one for one in directions) if directions else edge
            length = np.linalg.norm(rest)
            if length > 1e-6 * max(1.0, np.linalg.norm(edge)):
                directions.append(rest / length)
                self.used.append(number)
        self.pivots = pivots[self.used].astype(np.float64)
        edges = self.pivots[1:] - self.origin
        #: Coordinates of the pivots themselves: a lower triangle.
        self.base = edges @ np.array(directions).T if directions else np.zeros((0, 0))
        self.norms = (edges ** 2).sum(axis=1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its place in the pivots' plane, then its height above it."""
        distances = np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1)
        place = np.linalg.solve(self.base, ((distances[:, :1] - distances[:, 1:] + self.norms) / 2).T).T \
            if len(self.base) else np.zeros((len(vectors), 0))
        height = np.sqrt(np.maximum(distances[:, 0] - (place ** 2).sum(axis=1), 0))
        return np.concatenate([place, height[:, None]], axis=1)


def nearest_centroids(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties to the smaller number), its squared distance, and how many were compared."""
    targets = simplex.apexes(centroids)
    plane = ((apexes[:, None, :-1] - targets[None, :, :-1]) ** 2).sum(axis=2)
    lower = plane + (apexes[:, -1:] - targets[:, -1]) ** 2
    upper = plane + (apexes[:, -1:] + targets[:, -1]) ** 2
    slack = SLACK * ((apexes ** 2).sum(axis=1) + (targets ** 2).sum(axis=1).max() + 1)
    # The likeliest centroid comes first: its exact distance rules out more than the bounds alone.
    cluster = lower.argmin(axis=1).astype(np.int32)
    best = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    compared = len(vectors)
    reach = np.minimum(upper.min(axis=1), best) + slack
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((lower[:, number] <= np.minimum(reach, best + slack)) & (cluster != number))
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = (distance < best[rows]) | (distance == best[rows]) & (number < cluster[rows])
        best[rows[closer]] = distance[closer]
        cluster[rows[closer]] = number
        compared += len(rows)
    return cluster, best, compared


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _with_apexes(simplex: Simplex) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column("vector"), np.float64))
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(apexes)], names=["key", "vector", "apex"])

    return add


def _totals(centroids: np.ndarray, simplex: Simplex) -> Callable:
    """Per task, cluster and component: the number of vectors and the sum of their components."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros(centroids.shape, dtype=object)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), np.int64)
                cluster, _, _ = nearest_centroids(vectors, _matrix(batch.column("apex"), np.float64), centroids, simplex)
                for number in np.unique(cluster):
                    own = vectors[cluster == number]
                    members[number] += len(own)
                    sums[number] += own.sum(axis=0).astype(object)
        found = np.flatnonzero(members)
        if len(found):
            dimensions = centroids.shape[1]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(found, dimensions).astype(np.int32)), pa.array(np.tile(np.arange(dimensions, dtype=np.int32), len(found))),
                pa.array(np.repeat(members[found], dimensions)), pa.array([str(value) for value in sums[found].ravel()]),
            ], names=["cluster", "component", "members", "total"])

    return add


def _assigned(centroids: np.ndarray, simplex: Simplex) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance, _ = nearest_centroids(
                    _matrix(batch.column("vector"), np.int64), _matrix(batch.column("apex"), np.float64), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cluster), pa.array(distance)],
                                                 names=["key", "cluster", "distance"])

    return add


def whole_vector(vector: Column, components: int) -> Column:
    """Whether a vector has exactly this many components, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == components) & ~odd


def centroid_clusters(vectors: DataFrame, key: str, vector: str, seed: Column, components: int = 64, scale: int = 64,
                      clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the vectors, each component ``x`` taken as the integer ``floor(scale * x)``.

    The ``clusters`` vectors with the smallest ``seed`` are the first centroids (ties by key, then components; nulls
    last). Each round assigns every vector to its nearest centroid and moves every centroid to the floor of its
    vectors' mean; a centroid without vectors stays. Returns ``key``, ``cluster``, ``distance`` (squared) after a last
    assignment, and the final centroids. Vectors that are null, of another length, or hold null or non-finite
    components take no part; repeated rows and rows without a key count each. Fewer vectors than ``clusters`` give
    fewer centroids, and an empty table an empty answer. Components of 2**27 or more raise an error.
    """
    values = F.col(vector).cast("array<double>")
    # Checked component by component: past the limit squared distances would not fit a long.
    whole = F.transform(values, lambda x: F.when(F.abs(x * scale) < MOST, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit(f"a vector component is too large: {scale} times it must stay below {MOST}"))).cast("int"))
    kept = vectors.where(whole_vector(values, components)).select(F.col(key).alias("key"), whole.alias("vector"), seed.alias("seed"))
    first = kept.orderBy(F.asc_nulls_last("seed"), F.asc_nulls_last("key"), "vector").limit(max(clusters, PIVOTS)).select("vector").collect()
    rows = kept.select("key", "vector")
    key_type = rows.schema["key"].dataType.simpleString()
    if not first:
        return rows.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    start = np.array([row["vector"] for row in first], dtype=np.int64)
    centroids, simplex = start[:clusters], Simplex(start[:PIVOTS])
    rows = written(rows.mapInArrow(_with_apexes(simplex), f"key {key_type}, vector array<int>, apex array<double>"))
    for _ in range(rounds):
        moved = centroids.copy()
        totals = rows.mapInArrow(_totals(centroids, simplex), "cluster int, component int, members long, total string")
        for row in totals.groupBy("cluster", "component").agg(
                F.sum("members").alias("members"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            moved[row["cluster"], row["component"]] = int(row["total"]) // row["members"]
        centroids = moved
    found = written(rows.mapInArrow(_assigned(centroids, simplex), f"key {key_type}, cluster int, distance long"))
    return found, centroids.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings after three rounds, with the spread of each cluster and of all."""
    seed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = centroid_clusters(scan(spark, data_dir, "embeddings"), "vec_id", "embedding", seed)
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    # One value per cluster: short arrays, indexed by its number.
    of_cluster = F.lit([spread.get(number, 0) for number in range(len(centroids))]).cast("array<long>")
    return found.select(
        F.col("key").alias("vec_id"), "cluster", "distance", F.get(of_cluster, "cluster").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )
