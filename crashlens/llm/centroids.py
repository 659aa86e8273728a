"""Clusters embeddings around centroids, finding each vector's nearest centroid by Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at some centroid and goes down its list. When
it meets a closer centroid, it jumps to that one's list; centroids that it has seen are passed over. As soon as the next
one on the list is more than twice as far from the current centroid as the vector is, no later one can be nearer.

All distances are between integers and exact, so ties are ties, and every run gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import checkpointed, read_table
from crashlens.llm.vectors import integer_vectors, matrix, summed

#: Vectors searched for at a time.
AT_ONCE = 8192
SCALE = 256


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    away = a - b
    return np.einsum("...i,...i->...", away, away)


class NeighbourLists:
    """Centroids, and for each the others by distance."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.gaps = squared_distances(centroids[:, None], centroids[None])
        self.order = np.argsort(self.gaps, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest centroid, the smaller one of equally near ones, and the squared distance."""
        found = [self._search(points[at : at + AT_ONCE]) for at in range(0, len(points), AT_ONCE)]
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.empty(0, np.int64), np.empty(0, np.int64))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        distance = squared_distances(points, self.centroids[0])
        seen = np.zeros((len(points), len(self.centroids)), bool)
        seen[:, 0] = True
        going = np.arange(len(points))
        while len(going := going[place[going] < len(self.centroids)]):
            following = self.order[best[going], place[going]]
            near = self.gaps[best[going], following] <= 4 * distance[going]
            going, following = going[near], following[near]
            place[going] += 1
            new = ~seen[going, following]
            at, other = going[new], following[new]
            seen[at, other] = True
            there = squared_distances(points[at], self.centroids[other])
            closer = (there < distance[at]) | ((there == distance[at]) & (other < best[at]))
            at, other = at[closer], other[closer]
            best[at], distance[at], place[at] = other, there[closer], 0
        return best, distance


def first_centroids(vectors: DataFrame, count: int, length: int) -> np.ndarray:
    """The vectors whose ids hash lowest, a choice that no order of rows changes."""
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256), "x").limit(count)
    return matrix(chosen.select("x").toArrow().column("x").combine_chunks().cast(pa.binary()), length)


def cluster(rows: DataFrame, id_column: str = "vec_id", column: str = "embedding", length: int = 64, count: int = 40, rounds: int = 5) -> DataFrame:
    """One row for each vector: the id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    Entries become floor(256 * entry). In each round every vector goes to its nearest centroid, and every centroid to the
    mean of its vectors, rounded down; one without vectors stays. `inertia` is the sum of all distances, `cluster_inertia` that of the
    vector's cluster, and `centroid_sha256` names the centroid by its entries.

    Vectors that are NULL, have another length or hold NULL or non-finite entries are left out, and those with integers so large
    that distances would exceed 64 bits (for 64 entries, beyond 2^26). Repeated rows count each and give a row each; of fewer than `count`
    vectors each is a centroid; no vectors give no rows. Other columns are ignored.
    """
    most = int((2**60 / length) ** 0.5) // 2
    vectors = checkpointed(integer_vectors(rows, id_column, column, length, SCALE, most))
    centroids = first_centroids(vectors, count, length)
    schema = T.StructType([vectors.schema["id"]]).add("cluster", "integer").add("distance", "long")
    schema = schema.add("cluster_inertia", "long").add("inertia", "long").add("centroid_sha256", "string")
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)

    for _ in range(rounds):
        lists = NeighbourLists(centroids)

        def members(x: np.ndarray, lists: NeighbourLists = lists) -> np.ndarray:
            nearest, _ = lists.nearest(x)
            return np.array([[(nearest == k).sum(), *x[nearest == k].sum(0)] for k in range(len(lists.centroids))])

        sums = summed(vectors, length, (len(centroids), length + 1), members, "long")
        filled = sums[:, 0] > 0
        centroids = np.where(filled[:, None], sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)

    lists = NeighbourLists(centroids)

    def distances(x: np.ndarray) -> np.ndarray:
        nearest, distance = lists.nearest(x)
        return np.array([distance[nearest == k].sum() for k in range(len(lists.centroids))])

    inertia = summed(vectors, length, (len(centroids),), distances, "long")
    names = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = lists.nearest(matrix(batch.column("x"), length))
            columns = [batch.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance), pa.array(inertia[nearest])]
            columns += [pa.array(np.full(len(nearest), inertia.sum())), names.take(pa.array(nearest))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.mapInArrow(assign, schema).withColumnRenamed("id", id_column)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """40 clusters of embeddings, to balance topics and to find crowded or far-off ones."""
    return cluster(read_table(spark, folder, "embeddings"))
