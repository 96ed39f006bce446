"""Clusters of vectors around centroids, in exact integers, with few distances computed.

A vector x and a centroid c of d components with means m and deviations v (the length of what is left
without the mean) are at least d * (m(x) - m(c))^2 + (v(x) - v(c))^2 apart, squared. Centroids are sorted
by their mean. Each vector starts at its own mean and looks outward on both sides; a side is finished
when the means alone are too far apart, and only centroids that pass both bounds are measured in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsync.llm.common import materialize

SLACK = 1e-12  # share by which rounding may lift a bound
VALUES_AT_ONCE = 1 << 22


class NearestCentroid:
    """Finds the nearest of some centroids; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.order = np.lexsort((np.arange(len(centroids)), centroids.sum(axis=1)))
        self.centroids = centroids[self.order]
        self.means, self.deviations = _mean_and_deviation(self.centroids)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroid of each vector and their squared distance."""
        found, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in np.array_split(vectors, max(1, vectors.size // VALUES_AT_ONCE)):
            a, b = self._search(part)
            found.append(a)
            distance.append(b)
        return np.concatenate(found), np.concatenate(distance)

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means, deviations = _mean_and_deviation(vectors)
        start = np.searchsorted(self.means, means)
        number, best = np.full(len(vectors), len(self.order)), np.full(len(vectors), np.iinfo(np.int64).max)
        sides = {1: np.arange(len(vectors)), -1: np.arange(len(vectors))}
        for step in range(len(self.order)):
            for side, rows in sides.items():
                at = start[rows] + (step if side > 0 else -1 - step)
                inside = (at >= 0) & (at < len(self.order))
                rows, at = rows[inside], at[inside]
                apart = vectors.shape[1] * (means[rows] - self.means[at]) ** 2
                near = ~self._beyond(apart, best[rows])
                rows, at, apart = rows[near], at[near], apart[near]
                sides[side] = rows
                near = ~self._beyond(apart + (deviations[rows] - self.deviations[at]) ** 2, best[rows])
                rows, at = rows[near], at[near]
                exact = ((vectors[rows] - self.centroids[at]) ** 2).sum(axis=1)
                better = (exact < best[rows]) | ((exact == best[rows]) & (self.order[at] < number[rows]))
                best[rows[better]], number[rows[better]] = exact[better], self.order[at[better]]
            if not any(map(len, sides.values())):
                break
        return number, best

    @staticmethod
    def _beyond(bound: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Distances are whole numbers, so half of one is room enough for rounding in small bounds."""
        return bound * (1 - SLACK) > best + 0.5


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = vectors.mean(axis=1)
    return means, np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """Vectors with all their components, none null or infinite, as whole numbers floor(scale * x)."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size("embedding") == components) & finite).select(
        F.col("vec_id").cast("long"), F.transform(embedding, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector")
    )


def _matrix(batch: pa.RecordBatch, components: int) -> np.ndarray:
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, components)
    if len(values) and max(int(values.max()), -int(values.min())) ** 2 > 2**61 // components:
        raise ValueError("squared distances exceed 64 bits; choose a smaller scale")
    return values


def _new_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster; a centroid without vectors stays.

    Tasks sum up their own vectors, so one row per cluster and component of each task is shuffled, and
    one per cluster and component reaches the driver.
    """

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums = NearestCentroid(centroids), np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            values = _matrix(batch, centroids.shape[1])
            cluster, _ = nearest.search(values)
            np.add.at(sums, cluster, values)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        place = np.tile(np.arange(centroids.shape[1]), len(used))
        columns = [np.repeat(used, centroids.shape[1]), place, sums[used].ravel(), np.repeat(counts[used], centroids.shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "held"])

    parts = vectors.mapInArrow(sum_up, "cluster long, place long, total long, held long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("held").alias("held")).collect():
        moved[r["cluster"], r["place"]] = r["total"] // r["held"]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, DataFrame]:
    """The cluster of each vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``. Left out are vectors with another number of components
    than ``components`` or a component that is null, not a number or infinite. The others are rounded
    down to steps of 1 / ``scale``, and everything after is exact. The first centroids are the vectors
    whose ids come first by the SHA-256 of "<seed>:<vec_id>"; equally near centroids give the smaller
    number, and empty clusters keep their centroid. Repeated rows count each. With fewer vectors than
    ``clusters`` there are as many centroids as vectors; without any, both results are empty. The
    centroids are held by the driver and every task: ``clusters * components`` numbers.

    Returns (vec_id, cluster, distance) and (cluster, centroid); the distance is squared.
    """
    spark = vectors.sparkSession
    kept = materialize(whole_vectors(vectors, components, scale), "vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(by_hash, "vec_id", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        moved = _new_centroids(kept, centroids)
        if np.array_equal(moved, centroids):  # nothing will move any more
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            cluster, distance = nearest.search(_matrix(batch, components))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = kept.mapInArrow(assign, "vec_id long, cluster int, distance long")
    return assigned, spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
