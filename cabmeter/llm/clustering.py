"""Exact k-means over integer vectors: most vectors keep their centroid without a single distance.

Each vector remembers its nearest and its second-nearest centroid, an upper bound on the distance to the one and a lower
bound on that to all others; how far centroids moved loosens both. Where they no longer decide, the scan starts from the
closer of the two remembered centroids and goes through its neighbours by distance. It ends at the first one outside the
ball that could still hold one of the two nearest, and the ball shrinks with every closer centroid found. What is left is
compared by whole-number squared distances, so ties go to the smaller number exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

#: Bounds are decimals: only differences beyond this share decide.
SLACK = 1e-9
STATE = "vec_id long, whole array<long>, cluster int, second int, upper double, lower double"
#: Components up to this size keep every squared distance within a long.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Centroids:
    """Centroid vectors, how far each moved last, and each one's neighbours by distance."""

    places: np.ndarray
    drift: np.ndarray

    @property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """For each centroid the others from the nearest on, and their distances."""
        apart = np.sqrt(((self.places[:, None] - self.places[None]) ** 2).sum(axis=2).astype(float))
        np.fill_diagonal(apart, -1)
        order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        return order, np.take_along_axis(apart, order, axis=1)

    def moved_to(self, places: np.ndarray) -> Centroids:
        return Centroids(places, np.sqrt(((places - self.places) ** 2).sum(axis=1).astype(float)))


def squared(vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((vectors - places) ** 2).sum(axis=1)


def comes_first(distance: np.ndarray, number: np.ndarray, other: np.ndarray, other_number: np.ndarray) -> np.ndarray:
    return (distance < other) | ((distance == other) & (number < other_number))


def reassign(vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: Centroids) -> None:
    """Brings the four arrays of what vectors remember up to date with the centroids, in place."""
    places, drift = centroids.places, centroids.drift
    order, apart = centroids.neighbours
    farthest = np.argsort(-drift, kind="stable")[:2]
    upper += drift[cluster]
    lower -= np.where(cluster == farthest[0], drift[farthest[-1]], drift[farthest[0]])
    alone = np.maximum(lower, apart[cluster, 0] / 2 if apart.shape[1] else np.inf)
    open_rows = np.flatnonzero(upper * (1 + SLACK) >= alone * (1 - SLACK))
    own = squared(vectors[open_rows], places[cluster[open_rows]])
    upper[open_rows] = np.sqrt(own)
    still = upper[open_rows] * (1 + SLACK) >= alone[open_rows] * (1 - SLACK)
    rows, own = open_rows[still], own[still]
    held, best, runner = vectors[rows], cluster[rows], second[rows]
    other = squared(held, places[runner])
    swap = comes_first(other, runner, own, best)
    best, runner = np.where(swap, runner, best), np.where(swap, best, runner)
    nearest, next_nearest = np.where(swap, other, own), np.where(swap, own, other)
    start, reach = best.copy(), np.sqrt(nearest)
    left = np.arange(len(rows))
    for step in range(apart.shape[1]):
        inside = apart[start[left], step] * (1 - SLACK) <= (reach[left] + np.sqrt(next_nearest[left])) * (1 + SLACK)
        left = left[inside]
        if not len(left):
            break
        found = order[start[left], step]
        distance = squared(held[left], places[found])
        wins = comes_first(distance, found, nearest[left], best[left])
        follows = ~wins & comes_first(distance, found, next_nearest[left], runner[left])
        won, followed = left[wins], left[follows]
        next_nearest[won], runner[won] = nearest[won], best[won]
        nearest[won], best[won] = distance[wins], found[wins]
        next_nearest[followed], runner[followed] = distance[follows], found[follows]
    cluster[rows], second[rows], upper[rows], lower[rows] = best, runner, np.sqrt(nearest), np.sqrt(next_nearest)


def assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    """The state with every vector at its nearest centroid."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("whole").flatten().to_numpy().reshape(len(batch), -1)
            known = [batch.column(name).to_numpy().copy() for name in ("cluster", "second", "upper", "lower")]
            reassign(vectors, *known, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("whole"), *map(pa.array, known)], batch.schema.names)

    return state.mapInArrow(assign, STATE)


def first_centroids(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """The vectors with the ``n`` smallest hashes of their ids."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.whole for row in vectors.orderBy(hashed, "whole").limit(n).collect()], np.int64)


def means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors by component, rounded down; an empty cluster keeps its centroid."""
    sums = [F.sum(F.col("whole")[k]).alias(f"sum_{k}") for k in range(before.shape[1])]
    places = before.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        places[row.cluster] = [row[f"sum_{k}"] // row.n for k in range(before.shape[1])]
    return places


def cluster_vectors(vectors: DataFrame, dimensions: int, n_clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for each vector of (vec_id, whole).

    ``whole`` is an array of whole numbers. Each of ``rounds`` rounds assigns all vectors to the nearest centroid and moves
    these to the means, rounded down; then vectors are assigned once more. ``distance`` is squared, and the inertias are its
    sums over the cluster and over all. Vectors that are NULL, have another number of components, or have one beyond
    2**27, whose distances don't fit a long, are left out. Repeated rows count each. With fewer vectors than
    ``n_clusters`` each starts a cluster, and an empty table gives no rows.
    """
    fits = (F.size("whole") == dimensions) & F.forall("whole", lambda x: x.between(-LARGEST, LARGEST))
    usable = vectors.where(F.col("whole").isNotNull() & fits).select("vec_id", "whole")
    places = first_centroids(usable, n_clusters, seed)
    if not len(places):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = Centroids(places, np.zeros(len(places)))
    nothing_known = {"cluster": F.lit(0), "second": F.lit(min(1, len(places) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    state = usable.withColumns(nothing_known)
    for _ in range(rounds):
        state = stored(assigned(state, centroids), "clustering-state")
        centroids = centroids.moved_to(means(state, centroids.places))
    final = assigned(state, centroids)
    listed = F.array(*[F.array(*[F.lit(int(x)) for x in place]).cast("array<long>") for place in centroids.places])
    apart = F.aggregate(F.zip_with("whole", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, x: total + x)
    near = stored(final.withColumn("centroid", listed[F.col("cluster")]).select("vec_id", "cluster", apart.alias("distance")), "clustering-distances")
    inertias = dict(near.groupBy("cluster").agg(F.sum("distance")).collect())
    of_cluster = F.array(*[F.lit(inertias.get(k, 0)).cast("long") for k in range(len(places))])
    return near.select("vec_id", "cluster", "distance", of_cluster[F.col("cluster")].alias("cluster_inertia"),
                       F.lit(sum(inertias.values())).cast("long").alias("inertia"), listed[F.col("cluster")].alias("centroid"))
