"""Clustering of embedding vectors around centroids, with exact integer distances.

Components are scaled and rounded down to integers, so that distances, ties and
centroids come out the same on every machine and in every order of the rows. In
each round the centroids are put in a vantage-point tree, which is broadcast.
Every vector searches the tree best-first: it opens the node with the smallest
lower bound on the distance, until no open node can hold a centroid as near as
the best one found. Equally near centroids are all reached, and the smallest
number wins. Spark sums the vectors of each cluster, combined within tasks, and
only these sums reach the driver.

Vectors of another length than ``size`` and those with a null or non-finite
component are left out. Repeated rows count each time. With fewer vectors than
``clusters`` there are fewer clusters, and without vectors the result is empty.
Components beyond +-2^27 after scaling raise an error, as their distances would
not fit 64 bits. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import stored
from mailrisk.sources.tables import read_table

LEAF = 4           # centroids that a node holds without a vantage point
LARGEST = 1 << 27  # magnitude of a scaled component
SEARCHED = 4096    # vectors that search the tree together


@dataclass
class Node:
    centroids: np.ndarray  # the bucket of a leaf, or the vantage point
    #: Number of each child, and the range of its centroids' distances from the vantage point.
    children: list[tuple[int, float, float]] = field(default_factory=list)


class VantageTree:
    """Finds the nearest of a few points, by squared Euclidean distance."""

    def __init__(self, points: np.ndarray):
        self.points, self.nodes = points, []
        self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(Node(members))
            return number
        node = Node(members[:1])
        self.nodes.append(node)
        away = np.sqrt(self._distances(self.points[members[1:]], node.centroids)[:, 0])
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            node.children.append((self._build(members[1:][half]), away[half[0]], away[half[-1]]))
        return number

    def _distances(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return np.stack([((vectors - self.points[c]) ** 2).sum(1) for c in centroids], 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest point and its squared distance, for each vector."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        owner = np.full(len(vectors), len(self.points))
        bound = np.full((len(vectors), len(self.nodes)), np.inf)  # of the nodes that are open
        bound[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = bound[searching].argmin(1)
            least = bound[searching, node]
            open_ = np.isfinite(least) & (least <= np.sqrt(best[searching]))
            searching, node = searching[open_], node[open_]
            for number in np.unique(node):
                rows, at = searching[node == number], self.nodes[number]
                distances = self._distances(vectors[rows], at.centroids)
                for centroid, distance in zip(at.centroids, distances.T):
                    nearer = (distance < best[rows]) | (distance == best[rows]) & (centroid < owner[rows])
                    best[rows[nearer]], owner[rows[nearer]] = distance[nearer], centroid
                bound_here, bound[rows, number] = bound[rows, number], np.inf
                for child, low, high in at.children:
                    away = np.sqrt(distances[:, 0])
                    rounding = 1e-12 * (away + high)
                    bound[rows, child] = np.maximum(bound_here, np.maximum(low - away, away - high) - rounding)
        return owner, best


def _scaled(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of the usable rows."""
    for whole in batches:
        for at in range(0, whole.num_rows, SEARCHED):
            batch = whole.slice(at, SEARCHED)
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), size))
            flat = pc.list_flatten(batch.column("vector")).cast(pa.float64())
            values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = np.isfinite(values).all(1)
            scaled = np.floor(values[usable] * scale)
            if (np.abs(scaled) > LARGEST).any():
                raise ValueError("vector components are too large for exact distances")
            yield batch.column("vec_id").filter(pa.array(usable)), scaled.astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], tree: Broadcast, size: int, scale: int) -> Iterator[pa.RecordBatch]:
    for _, vectors in _scaled(batches, size, scale):
        cluster, _ = tree.value.nearest(vectors)
        found = np.unique(cluster)
        yield pa.RecordBatch.from_pylist([
            {"cluster": int(c), "n": int((cluster == c).sum()), "sums": vectors[cluster == c].sum(0).tolist()} for c in found],
            pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))


def _assigned(batches: Iterator[pa.RecordBatch], tree: Broadcast, size: int, scale: int) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _scaled(batches, size, scale):
        cluster, distance = tree.value.nearest(vectors)
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _first_centroids(vectors: DataFrame, clusters: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The usable vectors with the smallest digests of seed and id."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where((F.size("vector") == size) & finite) \
        .select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("digest"), whole.alias("scaled")) \
        .orderBy(F.col("digest").asc_nulls_last(), "scaled").limit(clusters).collect()
    return np.array([r.scaled for r in rows], np.int64).reshape(len(rows), size)


def cluster_vectors(vectors: DataFrame, column: str = "embedding", clusters: int = 16, size: int = 64,
                    scale: int = 64, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia and the centroid's digest.

    ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col(column).alias("vector"))
    centroids = _first_centroids(vectors, clusters, size, scale, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        parts = vectors.mapInArrow(partial(_sums, tree=tree, size=size, scale=scale), "cluster int, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", i).cast("decimal(38,0)")) for i in range(size)]).alias("sums"))
        for row in totals.collect():  # one row per centroid
            centroids[row.cluster] = [int(total) // row.n for total in row.sums]
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    assigned = stored(vectors.mapInArrow(partial(_assigned, tree=tree, size=size, scale=scale),
                                         "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(c, n, sum(inertia.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of ``embeddings`` in 16 clusters after 3 rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
