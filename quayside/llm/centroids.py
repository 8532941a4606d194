"""k-means on integer vectors with bounds that are loosened by total displacement.

Every vector remembers its distance to each centroid and the round in which it was last computed.  In a later
round the true distance differs from it by at most how far the centroid lies from where it was then.
As the centroids of all rounds are kept, that is one norm, and it is never more than the sum of the moves
in between.  Only where these bounds cannot rule a centroid out are distances computed anew, exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored

LARGEST = 1 << 20  # up to this component, sums of squares and products stay exact in a double


def whole_numbers(vectors: DataFrame, scale: int, length: int) -> DataFrame:
    """The frame with a column ``point``: floor(scale * x) of each component.

    Only rows stay whose ``embedding`` has ``length`` components, all of them finite and under ``LARGEST`` when scaled.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)
    rows = vectors.withColumn("point", F.col("embedding").cast("array<double>")).where((F.size("point") == length) & F.forall("point", sound))
    return rows.withColumn("point", F.transform("point", lambda x: F.floor(x * scale).cast("int")))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column with rows of equal length as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first_look(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each point and all squared distances."""
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
    return squares.argmin(axis=1), squares


def reassign(points: np.ndarray, own: np.ndarray, far: np.ndarray, seen: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, int]:
    """New clusters of points from their last ones, and how many distances had to be computed.

    ``far`` and ``seen`` hold each point's last computed distance to every centroid and the round of it; both are updated.
    """
    now, rows, every = len(history) - 1, np.arange(len(points)), np.arange(history.shape[1])
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2))[seen, every]
    slack = 1e-5 + 1e-6 * (far + moved)  # covers the rounding of stored distances
    near, most = far - moved - slack, (far + moved + slack)[rows, own]
    doubt = near <= most[:, None]
    doubt[rows, own] = False
    open_rows = np.flatnonzero(doubt.any(axis=1))
    mine = own[open_rows]
    exact = np.full((len(open_rows), len(every)), np.inf)
    exact[np.arange(len(open_rows)), mine] = ((points[open_rows] - history[-1][mine]) ** 2).sum(axis=1)
    root = np.sqrt(exact[np.arange(len(open_rows)), mine])
    i, j = np.nonzero(doubt[open_rows] & (near[open_rows] <= root[:, None] * (1 + 1e-6)))
    exact[i, j] = ((points[open_rows[i]] - history[-1][j]) ** 2).sum(axis=1)
    far[open_rows], seen[open_rows] = np.where(exact < np.inf, np.sqrt(exact), far[open_rows]), np.where(exact < np.inf, now, seen[open_rows])
    out = own.copy()
    out[open_rows] = exact.argmin(axis=1)  # of equal distances the smaller number
    return out, len(open_rows) + len(i)


_STATE = "vec_id long, point array<int>, cluster int, far array<float>, seen array<short>"


def _assign(history: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("point")).astype(np.float64)
            if len(history) == 1:
                own, squares = _first_look(points, history[0])
                far, seen = np.sqrt(squares), np.zeros(squares.shape, np.int64)
            else:
                own, far, seen = batch.column("cluster").to_numpy(), matrix(batch.column("far")).astype(np.float64), matrix(batch.column("seen")).astype(np.int64)
                own, _ = reassign(points, own, far, seen, history)
            starts = pa.array(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(starts, pa.array(x.ravel())) for x in (far.astype(np.float32), seen.astype(np.int16))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), pa.array(own, pa.int32()), *lists], names=["vec_id", "point", "cluster", "far", "seen"])

    return assign


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one row a cluster comes to the driver."""
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])])
    out = centroids.copy()
    for r in sums.collect():
        out[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(centroids.shape[1])]
    return out


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, length: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the vectors (vec_id, cluster, distance: squared, to the final centroid), and the final centroids.

    See ``whole_numbers`` for the vectors that take part.  The first centroids are the k vectors with the smallest hashes of their ids; with
    fewer vectors there are fewer clusters, with none an empty result.  Repeated rows count as often as they occur, and a
    null vec_id is hashed last.
    """
    points = whole_numbers(vectors, scale, length).select(F.col("vec_id").cast("long"), "point")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = [r["point"] for r in points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, length), np.int64)
    history = np.array([first], np.float64)
    state = points
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(history), _STATE), "cluster-state")
        history = np.concatenate([history, _moved(state, history[-1])[None]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assign(history)(batches):
            own = batch.column("cluster").to_numpy()
            distance = ((matrix(batch.column("point")) - history[-1][own]) ** 2).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return stored(state.mapInArrow(finish, "vec_id long, cluster int, distance long"), "clusters"), history[-1].astype(np.int64)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster, with the inertia of the cluster and of all, and a digest of the centroid."""
    found, centroids = cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    sums = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), "cluster") if values else F.lit(None).cast(kind)
    return found.select(
        "vec_id", "cluster", "distance",
        of([sums.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        of(digests, "string").alias("centroid_sha256"),
    )
