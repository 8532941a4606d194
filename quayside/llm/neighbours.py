"""Nearest vectors by inner product from an inverted multi-index.

Both halves of a vector are quantised on their own, so that k centroids a half give k * k cells.  A query
walks the cells in order of its summed products with the two centroids, by a heap, until they hold
enough entries.  All cells it has passed lie at or above one sum, its reach; tasks that hold a
part of the cells need no more than that number to know which entries to rank exactly.
How many entries are enough is measured on a sample, against exact search, for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored

SAMPLE = 20_000
PART_VECTORS = 8192


@dataclass
class MultiIndex:
    """Centroids of both halves, entries per cell, and each cell's first part and number of parts."""

    left: np.ndarray
    right: np.ndarray
    share: float
    counts: np.ndarray | None = None
    part: np.ndarray | None = None
    parts_of: np.ndarray | None = None

    def sums(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return queries[:, :half] @ self.left.T, queries[:, half:] @ self.right.T

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        near = lambda x, c: ((c * c).sum(axis=1) - 2 * x @ c.T).argmin(axis=1)
        return near(vectors[:, :half], self.left) * len(self.right) + near(vectors[:, half:], self.right)

    def reach(self, one: np.ndarray, other: np.ndarray, enough: int) -> tuple[float, list[int]]:
        """Walk the cells from the highest sum down until they hold ``enough`` entries."""
        a, b = np.argsort(-one, kind="stable"), np.argsort(-other, kind="stable")
        x, y = one[a].tolist(), other[b].tolist()
        heap, found, cells, low = [(-(x[0] + y[0]), 0, 0)], 0, [], 0.0
        while heap and found < enough:
            low, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(y) + int(b[j])
            cells.append(cell)
            found += int(self.counts[cell])
            if j + 1 < len(y):
                heapq.heappush(heap, (-(x[i] + y[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (-(x[i + 1] + y[0]), i + 1, 0))
        return -low, cells


def _centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = vectors[rng.permutation(len(vectors))[:k]].copy()
    for _ in range(rounds):
        near = ((centres * centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
        for j in range(len(centres)):
            if (near == j).any():
                centres[j] = vectors[near == j].mean(axis=0)
    return centres


def fit(sample: np.ndarray, total: int, best: int, recall: float) -> MultiIndex:
    """Centroids from the sample, and the share of entries a query must rank for the wanted recall."""
    k = int(min(512, max(2, round(2 * total**0.25))))
    half = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :half], k), _centroids(sample[:, half:], k), 1.0)
    if len(sample) <= 50 * best:
        return index
    tests = np.arange(0, len(sample), max(1, len(sample) // 300))
    scores = sample[tests] @ sample.T
    scores[np.arange(len(tests)), tests] = -np.inf
    top = np.argpartition(-scores, best, axis=1)[:, :best]
    one, other = index.sums(sample[tests])
    sums = (one[:, :, None] + other[:, None, :]).reshape(len(tests), -1)[:, index.cells(sample)]
    mine = np.take_along_axis(sums, top, axis=1)
    needed = np.concatenate([1 - np.searchsorted(np.sort(s), m, "left") / len(sample) for s, m in zip(sums, mine)])
    index.share = float(min(1.0, np.quantile(needed, recall) + 0.01))
    return index


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be searched, each id once.

    Left out are null ids, and vectors that are null, empty or zero, or hold nulls or numbers that are not
    finite.  Of several vectors for one id the smallest counts.  Vectors of another length than most are left out too.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & good)
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.Array) -> np.ndarray:
    n = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.zeros((0, 0))


def search(vectors: DataFrame, queries: str, best: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``best`` nearest other vectors of every row for which the condition ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; see ``usable`` for rows that take no part.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows, total = rows.where(F.size("embedding") == length["n"]), length["count"]
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    index = fit(_matrix(sample), total, best, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("embedding"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], names=["vec_id", "embedding", "cell"])

    placed = stored(rows.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"), "vector-cells")
    index.counts = np.zeros(len(index.left) * len(index.right), np.int64)
    for r in placed.groupBy("cell").count().collect():  # one row per cell at most
        index.counts[r["cell"]] = r["count"]
    begin = np.cumsum(index.counts) - index.counts
    index.part = begin // PART_VECTORS
    index.parts_of = np.maximum(1, -(-index.counts // PART_VECTORS))
    index.part += np.concatenate([[0], np.cumsum(index.parts_of - 1)[:-1]])  # a crowded cell is spread over parts of its own
    parts = int((index.part + index.parts_of).max())
    enough = max(int(index.share * total) + 1, 10 * best)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("embedding"))
            if not len(found):
                continue
            one, other = index.sums(found)
            reaches, targets = [], []
            for i in range(len(found)):
                low, cells = index.reach(one[i], other[i], enough)
                cells = np.array(cells)[index.counts[cells] > 0]
                spread = {int(p) + k for p, m in zip(index.part[cells], index.parts_of[cells]) for k in range(int(m))}
                reaches.append(low)
                targets.append(sorted(spread))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"), pa.array(reaches), pa.array(targets, pa.list_(pa.int32()))],
                names=["vec_id", "embedding", "reach", "parts"],
            )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, ready = -1, [], None
        for whole in batches:
            column = whole.column("part").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1, [len(column)]]) if len(column) else [0]
            for a, b in zip(edges, edges[1:]):
                batch = whole.slice(a, b - a)
                if column[a] != part:
                    part, held, ready = column[a], [], None
                reach = batch.column("reach")
                asked = reach.is_valid().to_numpy(zero_copy_only=False)
                ids, found = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
                if not asked.all():
                    held.append((ids[~asked], found[~asked]))
                if not asked.any() or not held:
                    continue
                if ready is None:
                    ids_, vectors_ = (np.concatenate(x) for x in zip(*held))
                    ready = ids_, vectors_, index.cells(vectors_)
                yield _best_of(index, *ready, ids[asked], found[asked], reach.drop_null().to_numpy(), best)

    inside = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(index.parts_of.tolist()), "cell")).cast("int")
    entries = placed.select((F.get(F.lit(index.part.tolist()), "cell") + inside).cast("int").alias("part"), "vec_id", "embedding", F.lit(None).cast("double").alias("reach"))
    asked = placed.where(queries).select("vec_id", "embedding").mapInArrow(send, "vec_id long, embedding array<double>, reach double, parts array<int>")
    asked = asked.select(F.explode("parts").alias("part"), "vec_id", "embedding", "reach")
    dealt = entries.unionByName(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.asc_nulls_first("reach"))
    found = dealt.mapInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def _best_of(index: MultiIndex, ids, vectors, cells, query_ids, queries, reaches, best: int) -> pa.RecordBatch:
    """The best entries of one part for some queries; products are summed alike for equal vectors."""
    out = []
    one, other = index.sums(queries)
    left, right = np.divmod(cells, len(index.right))
    for at in range(0, len(queries), 256):
        s = slice(at, at + 256)
        near = queries[s] @ vectors.T
        near[(one[s][:, left] + other[s][:, right] < reaches[s][:, None] - 1e-9) | (ids == query_ids[s][:, None])] = -np.inf
        k = min(best, near.shape[1])
        border = np.partition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k]
        for i, low in enumerate(border):
            hits = np.flatnonzero((near[i] >= low - 1e-9) & (near[i] > -np.inf))
            exact = (vectors[hits] * queries[at + i]).sum(axis=1)
            top = np.lexsort([ids[hits], -exact])[:k]
            out.append((np.full(len(top), query_ids[at + i]), ids[hits][top], exact[top]))
    columns = [np.concatenate(x) for x in zip(*out)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")
