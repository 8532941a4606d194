"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are inner products of integers.  Several candidates are packed into one number: each component is made
non-negative and gets a field of its own, wide enough for the whole sum.  One multiplication per anchor
component then serves all packed candidates, and the fields of the sum are their exact scores.  Anchors and
candidates are dealt out in blocks, each pair of blocks to one task; nothing is kept but each anchor's best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.centroids import matrix, whole_numbers
from quayside.llm.storage import stored

BLOCK_ANCHORS = 8192
BLOCK_ROWS = 8192
_TILE = 1024
_EXACT_BITS = 53  # whole numbers up to this many bits are exact in a double
_FAR = 1 << 60


class PackedProducts:
    """Exact inner products of some anchors with any candidates, several candidates to a multiplication."""

    def __init__(self, anchors: np.ndarray):
        self.bias = int(anchors.min())
        self.anchors = (anchors - self.bias).astype(np.float64)
        self.sums = (anchors - self.bias).sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """One row per anchor, one column per candidate."""
        bias = int(rows.min())
        biased = rows - bias
        width = max(1, (int(self.sums.max()) * int(biased.max())).bit_length())
        fields = max(1, _EXACT_BITS // width)
        padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), np.int64)
        padded[: len(rows)] = biased
        packed = sum(padded[j::fields] << (width * j) for j in range(fields))
        wide = (self.anchors @ packed.astype(np.float64).T).astype(np.int64)
        out = np.empty((len(wide), len(padded)), np.int64)
        for j in range(fields):
            out[:, j::fields] = (wide >> (width * j)) & ((1 << width) - 1)
        return out[:, : len(rows)] + bias * self.sums[:, None] + self.bias * rows.sum(axis=1)


class _Best:
    """The ``n`` best candidates of each anchor in each of its score ranges; candidates come in order of their ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, n: int):
        self.low, self.high = low, high
        self.scores = np.repeat(low[:, :, None] - 1, n, axis=2)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        n = self.scores.shape[2]
        for r in range(self.low.shape[1]):
            i, j = np.nonzero(allowed & (scores <= self.high[:, r, None]) & (scores > self.scores[:, r, -1:]))
            if not len(i):
                continue
            found = scores[i, j]
            order = np.lexsort([j, -found, i])
            i, j, found = i[order], j[order], found[order]
            first = np.flatnonzero(np.diff(i, prepend=-1))
            place = np.arange(len(i)) - np.repeat(first, np.diff(first, append=len(i)))
            top = place < n
            changed, at = np.unique(i[top], return_inverse=True)
            both, names = (np.concatenate([x[changed, r], np.zeros((len(changed), n), np.int64)], axis=1) for x in (self.scores, self.ids))
            both[:, n:] = self.low[changed, r, None] - 1
            both[at, n + place[top]], names[at, n + place[top]] = found[top], ids[j[top]]
            keep = np.argsort(-both, axis=1, kind="stable")[:, :n]  # earlier, that is smaller, ids first
            self.scores[changed, r] = np.take_along_axis(both, keep, axis=1)
            self.ids[changed, r] = np.take_along_axis(names, keep, axis=1)


class _Block:
    """One block of anchors and the candidates that it meets."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.best: _Best | None = None

    def compare(self, batch: pa.RecordBatch, ranges, n: int, same_label: bool) -> None:
        if self.best is None:
            self.ids, self.labels, points, goals = (np.concatenate(x) for x in zip(*self.parts))
            self.products, self.best = PackedProducts(points), _Best(*ranges(goals), n)
        ids, labels, points = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("point")).astype(np.int64)
        for a in range(0, len(ids), _TILE):
            s = slice(a, a + _TILE)
            allowed = ((self.labels[:, None] == labels[s]) == same_label) & (self.ids[:, None] != ids[s])
            self.best.add(self.products.scores(points[s]), allowed, ids[s])

    def found(self) -> pa.RecordBatch:
        i, r, k = np.nonzero(self.best.scores >= self.best.low[:, :, None]) if self.best else (np.zeros(0, np.int64),) * 3
        columns = [self.ids[i], r + 1, self.best.ids[i, r, k], self.best.scores[i, r, k]] if self.best else [i] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "goal", "vec_id", "score"])


def _best_in_ranges(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], ranges, n: int, same_label: bool) -> DataFrame:
    """anchor_id, goal (place in the anchor's ``goals``, from 1), rank, vec_id and score of the ``n`` best rows for each goal.

    ``ranges`` turns an array of goals into the lowest and highest scores that count.
    """
    down, across = -(-counts[0] // BLOCK_ANCHORS), -(-counts[1] // BLOCK_ROWS)

    def place(frame: DataFrame, own: int, others: int, cell) -> DataFrame:
        """Each row once for every block on the other side; ``cell`` numbers the pairs of blocks."""
        spread = frame.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return spread.withColumn("cell", cell(F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.col("other")).cast("int")).drop("other")

    asked = place(anchors.select("vec_id", "label", "point", "goals"), down, across, lambda own, other: own * across + other)
    given = place(rows.select("vec_id", "label", "point", F.lit(None).cast("array<long>").alias("goals")), across, down, lambda own, other: other * across + own)
    dealt = asked.unionByName(given)
    dealt = dealt.repartitionById(min(down * across, 10_000), "cell").sortWithinPartitions("cell", F.col("goals").isNull(), "vec_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, block = -1, None
        for whole in batches:
            cells = whole.column("cell").to_numpy()
            edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                if cells[a] != now:
                    if block:
                        yield block.found()
                    now, block = cells[a], _Block()
                part = whole.slice(a, b - a)
                own = len(part) - part.column("goals").null_count
                if own:
                    head = part.slice(0, own)
                    block.parts.append((head.column("vec_id").to_numpy(), head.column("label").to_numpy(), matrix(head.column("point")).astype(np.int64), matrix(head.column("goals"))))
                if own < len(part) and block.parts:
                    block.compare(part.slice(own), ranges, n, same_label)
        if block:
            yield block.found()

    found = dealt.mapInArrow(compare, "anchor_id long, goal long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """The best ``negatives`` of other labels for each of the ``positives`` best rows of the anchor's own label.

    A negative's score lies between ``low`` and ``high`` per cent of the positive's; ties go to the smaller vec_id.  ``anchors`` is
    a condition on the rows.  Rows with a null vec_id, label or vector take no part, nor do vectors with null, infinite or huge
    components, or of another length than most.  Of several rows with one vec_id the smallest (label, vector) counts.
    Goals of negative score have no negatives, as the range is then empty.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark = vectors.sparkSession
    named = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    length = named.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    one = whole_numbers(named, scale, length["n"]).groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("row"))
    rows = stored(one.select("vec_id", "row.label", "row.point"), "labelled-vectors")
    asked = rows.where(anchors)
    counts = asked.count(), rows.count()
    if not counts[0]:
        return spark.createDataFrame([], schema)
    anything = lambda goals: (np.full(goals.shape, -_FAR), np.full(goals.shape, _FAR))
    between = lambda goals: (-(-low * goals // 100), high * goals // 100)
    best = _best_in_ranges(asked.withColumn("goals", F.array(F.lit(0).cast("long"))), rows, counts, anything, positives, True)
    best = stored(best.select("anchor_id", F.col("rank").cast("long").alias("goal"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Every anchor gets equally many goals; where it has fewer positives, the rest are negative and match nothing.
    goals = best.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("goal", "positive_score"))).alias("held"))
    listed = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.try_element_at("held", i.cast("long")), F.lit(-100).cast("long")))
    second = asked.join(goals, asked["vec_id"] == goals["anchor_id"]).select("vec_id", "label", "point", listed.alias("goals"))
    found = _best_in_ranges(second, rows, counts, between, negatives, False).withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
    return found.join(best, ["anchor_id", "goal"]).select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
