"""Clusters of vectors around their means.

Vectors are turned into integers, so that sums, means and distances are exact
and every run gives the same clusters. Each vector carries an upper bound of
the distance to its own centroid and a lower bound of the distance to any
other. When centroids move, the lower bound need not fall by the full way that
the others went: the vectors of a cluster lie in a sphere, and in the plane
through its centre and the way of another centroid, that centroid can only have
come nearer to the sphere by so much. Vectors whose bounds still leave a doubt
are compared with every centroid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from dimsmith.llm.common import stored

#: Share by which bounds are widened, far above any rounding of a distance.
SLACK = 1e-9
#: Integers up to this size have distances that fit in 64 bits.
LARGEST = 1 << 27
BOUNDS = StructType().add("cluster", IntegerType()).add("upper", DoubleType()).add("lower", DoubleType())


def integers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def is_complete(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) == size) & F.forall(vector, finite), F.lit(False))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` vectors picked by a hash of their ids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(order, "v").select("v").limit(k).collect()
    return np.array([r.v for r in rows], np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much a vector of each cluster can have come nearer to any other
    centroid, if clusters lie within ``radius`` of their old centroids.

    With the way of a centroid as axis, a vector gains most where it lies as
    far along the axis and as close to it as its cluster's sphere allows."""
    way = (new - old).astype(float)
    drift = np.linalg.norm(way, axis=1)
    unit = way / np.where(drift > 0, drift, 1)[:, None]
    between = (old[:, None, :] - old[None]).astype(float)
    along = (between * unit[None]).sum(2)
    across = np.sqrt(np.maximum((between**2).sum(2) - along**2, 0))
    along, across = along + radius[:, None], np.maximum(across - radius[:, None] - SLACK * across, 0)
    gain = np.clip(np.hypot(along, across) - np.hypot(along - drift, across), 0, drift)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1) + SLACK * (drift.max() + np.abs(between).max())


def assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, nearer: np.ndarray) -> DataFrame:
    """Every vector with its nearest centroid (the first of equally near ones)
    and new bounds, after centroids moved by ``drift`` and others can have come
    ``nearer``."""

    @F.arrow_udf(BOUNDS)
    def move(vectors: pa.Array, cluster: pa.Array, upper: pa.Array, lower: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.int64)
        if len(x) and np.abs(x).max() > LARGEST:
            raise OverflowError(f"a component is beyond {LARGEST} after scaling")
        cluster = cluster.to_numpy(zero_copy_only=False).copy()
        upper, lower = upper.to_numpy() + drift[cluster], lower.to_numpy() - nearer[cluster]
        doubt = np.flatnonzero(upper >= lower)
        own = ((x[doubt] - centroids[cluster[doubt]]) ** 2).sum(1)
        upper[doubt] = np.sqrt(own) * (1 + SLACK)
        doubt = doubt[upper[doubt] >= lower[doubt]]
        if len(doubt):
            far = np.stack([((x[doubt] - c) ** 2).sum(1) for c in centroids], axis=1)
            cluster[doubt] = nearest = far.argmin(axis=1)
            rows = np.arange(len(doubt))
            upper[doubt] = np.sqrt(far[rows, nearest]) * (1 + SLACK)
            others = far.astype(float)
            others[rows, nearest] = np.inf
            lower[doubt] = np.sqrt(others.min(axis=1)) * (1 - SLACK)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(upper), pa.array(lower)], BOUNDS.names)

    return state.select("vec_id", "v", move("v", "cluster", "upper", "lower").alias("to")).select("vec_id", "v", "to.*")


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """For vectors (vec_id, embedding): ``vec_id``, its ``cluster``, the squared
    ``distance`` to its centroid and that ``centroid``, in integers of 1/scale.

    ``rounds`` times, each vector goes to its nearest centroid, the smaller
    number if several are equally near, and each centroid to the mean of its
    vectors, rounded down; a centroid without vectors stays. Then vectors are
    assigned once more.

    Vectors that are NULL, have another number of components than ``size`` or
    hold anything but finite numbers are left out. Rows that share an id are
    vectors of their own; rows without an id can't be first centroids. With
    fewer vectors than ``k``, each starts a cluster; an empty table gives an
    empty one. Other columns are ignored. Components beyond LARGEST / scale
    fail the job."""
    whole = vectors.where(is_complete(F.col("embedding"), size))
    state = whole.select("vec_id", integers(F.col("embedding"), scale).alias("v"))
    state = stored(state.withColumns({"cluster": F.lit(0), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}), "vectors")
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    drift = nearer = np.zeros(len(centroids))
    for _ in range(rounds):
        state = stored(assigned(state, centroids, drift, nearer), "clusters")
        sums = [F.sum(F.get("v", F.lit(i))) for i in range(size)]
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, count, upper, *total in state.groupBy("cluster").agg(F.count("*"), F.max("upper"), *sums).collect():
            moved[cluster], radius[cluster] = np.array(total) // count, upper
        drift = np.linalg.norm(moved - centroids, axis=1) * (1 + SLACK)
        nearer = loosening(centroids, moved, radius)
        centroids = moved
    last = assigned(state, centroids, drift, nearer)
    places = state.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    squares = F.zip_with("v", "centroid", lambda a, b: (a - b) * (a - b))
    last = last.join(F.broadcast(places), "cluster")  # k rows
    return last.select("vec_id", "cluster", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"), "centroid")
