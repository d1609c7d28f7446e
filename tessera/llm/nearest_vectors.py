"""Nearest vectors by inner product, over several shifted Hilbert orderings.

Each ordering projects the vectors to a few dimensions, shifts them and sorts them along a Hilbert curve, range
partitioned by Spark. Every query is scored against the vectors around its place on each curve; the best found
give it a score to beat. Blocks of the first curve that may hold a better vector, by their centre and radius, are
then scored in full. On vectors without structure most blocks qualify, and the result is exact in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.store import shared_root
from tessera.sources.tables import scan

CURVES = 4
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
#: Vectors compared around a query: its own stretch of the curve and one on either side.
STRETCH = 512
BLOCK = 4096
QUERY_BLOCK = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell coordinates (Skilling, 2004)."""
    axes = cells.astype(np.int64).T.copy()
    count = len(axes)
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for axis in range(count):
            high = (axes[axis] & step) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(high, low, swap)
            axes[axis] ^= swap
        step >>= 1
    for axis in range(1, count):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros(axes.shape[1], dtype=np.int64)
    step = 1 << (bits - 1)
    while step > 1:
        flip ^= np.where((axes[-1] & step) != 0, step - 1, 0)
        step >>= 1
    axes ^= flip
    keys = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(count):
            keys = keys << 1 | (axes[axis] >> bit) & 1
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors' directions on one shifted curve."""
    random = np.random.default_rng(curve)
    dimensions = vectors.shape[1]
    axes = min(CURVE_DIMENSIONS, dimensions)
    projection = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0][:, :axes]
    shift = random.random(axes)
    places = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ projection * np.sqrt(dimensions) / 6
    cells = np.clip((places + 0.5 + 0.25 * (shift - 0.5)) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), CURVE_BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, least: np.ndarray, most: int) -> pa.RecordBatch:
    """Up to ``most`` vectors per query, best first and ties to the smaller id, that reach the query's least score."""
    order = np.argsort(ids, kind="stable")
    ids, scores = ids[order], scores[:, order]
    scores = np.where((ids == queries[:, None]) | (scores < least[:, None]), -np.inf, scores)
    top = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    found = np.take_along_axis(scores, top, axis=1)
    row, place = np.nonzero(found > -np.inf)
    return pa.RecordBatch.from_arrays(
        [pa.array(queries[row]), pa.array(ids[top[row, place]]), pa.array(found[row, place])], names=["query", "key", "score"],
    )


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(1))
            for curve in range(CURVES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(vectors), curve, dtype=np.int32)), pa.array(curve_keys(vectors, curve)), *batch.columns],
                    names=["curve", "place", "key", "vector", "asks"],
                )


def _around(neighbours: int):
    """Score each query against the stretches of its curve around it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for at in range(0, batch.num_rows, STRETCH):
                    part = batch.slice(at, STRETCH)
                    yield (part.column(0).to_numpy(), _matrix(part.column(1)), part.column(2).to_numpy(zero_copy_only=False))
            yield None

        near: list = []
        for stretch in stretches():
            if near:
                ids, vectors, asks = near[-1]
                if asks.any():
                    around = [*near, stretch] if stretch else near
                    every = np.concatenate([one[1] for one in around])
                    yield _best(ids[asks], np.concatenate([one[0] for one in around]), vectors[asks] @ every.T,
                                np.full(asks.sum(), -np.inf), neighbours)
            near = [*near[-1:], stretch]

    return search


def _packed(names: tuple[str, ...], size: int):
    """Pack rows into blocks: the keys, vectors and any further column of each as arrays."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([column.flatten().to_pylist() if pa.types.is_list(column.type) else column.to_pylist()], pa.list_(
                        column.type.value_type if pa.types.is_list(column.type) else column.type)) for column in part.columns],
                    names=list(names),
                )

    return pack


def _rescored(neighbours: int):
    """Score blocks in full for the queries that they may still improve."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, queries, asked, least = (
                    batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in range(5)
                )
                vectors = vectors.astype(np.float64).reshape(len(ids), -1)
                asked = asked.astype(np.float64).reshape(len(queries), -1)
                centre = vectors.mean(axis=0)
                radius = np.linalg.norm(vectors - centre, axis=1).max()
                reach = asked @ centre + np.linalg.norm(asked, axis=1) * radius * (1 + 1e-9) + 1e-12
                open_ = reach >= least
                if open_.any():
                    yield _best(queries[open_], ids, asked[open_] @ vectors.T, least[open_], neighbours)

    return score


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, key: str, vector: str, asks: Column, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for every row where ``asks`` holds.

    Returns ``query``, ``rank`` (from 1), ``key`` and ``score`` in double precision, ties to the smaller key. A query
    is not its own neighbour. Vectors without a direction, rows without a key and vectors of another length than
    most take no part; with fewer candidates than ``neighbours`` all are returned.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
    ).where(F.col("key").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (lengths["size"] if lengths else 0))
    kind = rows.schema["vector"].dataType.simpleString()
    curves = rows.mapInArrow(_keyed, f"curve int, place long, key long, vector {kind}, asks boolean")
    ordered = curves.repartitionByRange("curve", "place", "key").sortWithinPartitions("curve", "place", "key")
    found = ordered.select("key", "vector", "asks").mapInArrow(_around(neighbours), "query long, key long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    # Several curves may find a pair, with scores that differ in the last digits; it counts once.
    pairs = found.groupBy("query", "key").agg(F.min("score").alias("score"))
    least = (
        pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == neighbours)
        .select(F.col("query").alias("key"), F.col("score").alias("least"))
    )
    # Sums of products may differ in the last digits between blocks, so scores that nearly tie stay in.
    queries = rows.where("asks").select("key", "vector").join(least, "key", "left").select(
        "key", "vector", (F.coalesce("least", F.lit(-1e300)) - F.abs(F.coalesce("least", F.lit(0.0))) * 1e-12 - 1e-300).alias("least")
    )
    values = kind
    asking = (
        queries.repartition(F.floor(F.col("key") / (20 * QUERY_BLOCK)))
        .mapInArrow(_packed(("queries", "asked", "least"), QUERY_BLOCK), f"queries array<long>, asked {values}, least array<double>")
        .withColumn("turn", F.monotonically_increasing_id()).checkpoint()
    )
    turns = [row["turn"] for row in asking.select("turn").collect()]
    blocks = (
        ordered.where("curve = 0").select("key", "vector")
        .mapInArrow(_packed(("keys", "vectors"), BLOCK), f"keys array<long>, vectors {values}")
        .withColumn("turn", F.explode(F.lit(turns).cast("array<long>")))
    )
    better = (
        blocks.join(asking, "turn").select("keys", "vectors", "queries", "asked", "least")
        .mapInArrow(_rescored(neighbours), "query long, key long, score double")
    )
    return better.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query", "rank", "key", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, for checking neighbourhoods across the whole table."""
    found = nearest_vectors(scan(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
