"""The clusters against plain k-means with whole distance tables, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.centroid_clusters import Simplex, centroid_clusters, nearest_centroids

SCHEMA = "id long, v array<float>, cluster string"


def plain(vectors, clusters, rounds):
    """Assignments, distances and centroids; the first vectors are the first centroids."""
    centroids = vectors[:clusters].copy()
    for turn in range(rounds + 1):
        table = np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
        nearest = table.argmin(axis=1)
        if turn < rounds:
            for number in set(nearest):
                own = vectors[nearest == number]
                centroids[number] = own.sum(axis=0) // len(own)
    return nearest, table.min(axis=1), centroids


@pytest.mark.parametrize("components, clusters", [(5, 4), (12, 7), (1, 3)])
def test_clusters_equal_plain_ones(spark, components, clusters):
    random = np.random.default_rng(components)
    values = (random.integers(-9, 9, (300, components)) / 4).astype(np.float32)
    values[100:150] = values[:50]  # repeated vectors and ties
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], SCHEMA).repartition(3)
    found, centroids = centroid_clusters(frame, "id", "v", F.col("id"), components, 4, clusters)
    nearest, distance, wanted = plain(np.floor(values.astype(float) * 4).astype(np.int64), clusters, 3)
    rows = {row["key"]: (row["cluster"], row["distance"]) for row in found.collect()}
    assert rows == {i: (nearest[i], distance[i]) for i in range(300)} and centroids == wanted.tolist()


def test_vectors_that_take_no_part(spark):
    # Made-up odd rows: null, short, empty, and null, endless or undefined components; one row has no key.
    rows = [(1, None, ""), (2, [1.0], ""), (3, [], ""), (4, [1.0, None], ""), (5, [math.inf, 1.0], ""), (6, [math.nan, 1.0], ""),
            (7, [1.0, 2.0], ""), (7, [1.0, 2.0], ""), (None, [0.0, -0.25], "")]
    found, centroids = centroid_clusters(spark.createDataFrame(rows, SCHEMA), "id", "v", F.col("id"), 2, 10)
    assert sorted((row["key"] or 0, row["distance"]) for row in found.collect()) == [(0, 0), (7, 0), (7, 0)]
    assert centroids == [[10, 20], [10, 20], [0, -3]]
    found, centroids = centroid_clusters(spark.createDataFrame(rows[:6], SCHEMA), "id", "v", F.col("id"), 2, 10)
    assert found.count() == 0 and centroids == []
    with pytest.raises(Exception, match="too large"):
        centroid_clusters(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), "id", "v", F.col("id"), 2, 10)


def test_bounds_spare_comparisons_of_grouped_vectors():
    random = np.random.default_rng(3)
    centres = random.integers(-4000, 4000, (16, 64))
    vectors = np.repeat(centres, 50, axis=0) + random.integers(-40, 40, (800, 64))
    simplex = Simplex(vectors[::100])
    apexes = simplex.apexes(vectors)
    cluster, distance, compared = nearest_centroids(vectors, apexes, centres, simplex)
    assert (cluster == np.repeat(np.arange(16), 50)).all() and (distance == ((vectors - centres[cluster]) ** 2).sum(axis=1)).all()
    assert compared < 2 * len(vectors)
    lengths = np.linalg.norm(vectors[:, None] - centres, axis=2)
    targets = simplex.apexes(centres)
    mirrored = targets * np.r_[np.ones(targets.shape[1] - 1), -1]
    assert (np.linalg.norm(apexes[:, None] - targets, axis=2) <= lengths + 1e-6).all()
    assert (np.linalg.norm(apexes[:, None] - mirrored, axis=2) >= lengths - 1e-6).all()
