"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  What a line and its neighbours look like (symbols, capitals,
repeated words, repeated lines) speaks for either label, and neighbouring labels speak for each other.
The forward-backward marginals of all lines, weighted by length, give the document's score,
which a logistic fit turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scan import chunks, span_hashes, word_spans

_CLASSES = {
    "capitals": range(65, 91),
    "small letters": [*range(97, 123), *range(0xC3, 256)],
    "digits": range(48, 58),
    "symbols": b"#*$%&<>@^~=_+\\/{}[]",
    "bars": b"|",
    "shouts": b"!?",
    "stops": b".,;:",
}
_MASKS = np.stack([np.isin(np.arange(256), list(c)) for c in _CLASSES.values()])


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines that hold a word (lines x features), their bytes, and each row's first line."""
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros((0, 13), np.float32), np.zeros(0), np.zeros(len(offsets), np.int64)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    new = np.ones(len(starts), bool)
    new[1:] = (breaks[starts[1:]] != breaks[starts[:-1]]) | (doc[1:] != doc[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts))
    left, right = starts[heads], ends[tails - 1]
    size = (right - left).astype(float)
    words = (tails - heads).astype(float)
    found = [np.diff(np.concatenate([[0], np.cumsum(mask[data])])[np.stack([left, right])], axis=0)[0] / size for mask in _MASKS]
    letters = span_hashes(data, starts, ends)
    again = np.zeros(len(starts))
    again[1:] = (letters[1:] == letters[:-1]) & ~new[1:]
    total = np.concatenate([[0], np.cumsum(again)])
    line_doc = doc[heads]
    order = np.lexsort([np.arange(len(heads)), span_hashes(data, left, right), line_doc])
    lines = span_hashes(data, left, right)[order]
    repeated = np.zeros(len(heads))
    repeated[order[1:]] = (lines[1:] == lines[:-1]) & (line_doc[order[1:]] == line_doc[order[:-1]])
    features = [*found, (total[tails] - total[heads]) / words, repeated, np.log1p(size) / 5, np.log1p(words) / 4, size / words / 10, np.isin(data[right - 1], list(b".!?"))]
    return np.stack(features, axis=1).astype(np.float32), size, np.searchsorted(line_doc, np.arange(len(offsets)))


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A line's own features, those of the lines before and after it, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    inner = first[first < len(features)]
    before[inner] = 0
    after[inner[inner > 0] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), np.float32)], axis=1)


def marginals(scores: np.ndarray, first: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability that each line is good, expected neighbouring label pairs, and the log partition sum.

    ``scores`` are log-odds for a good line, ``links`` the 2 x 2 scores of neighbouring labels.
    Documents run side by side, so that a step costs one array operation over all that are long enough.
    """
    emit = np.stack([np.zeros_like(scores), scores], axis=1)
    top = emit.max(axis=1, keepdims=True)
    emit, log_sum = np.exp(emit - top), float(top.sum())
    move = np.exp(links)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    forward, backward, scale = emit.copy(), np.ones_like(emit), np.ones(len(scores))
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)) + 1)]
    for t in range(len(active) - 1):
        at = begin[: int(np.searchsorted(-lengths, -(t + 1), "right"))] + t
        if t:
            forward[at] *= forward[at - 1] @ move
        scale[at] = forward[at].sum(axis=1)
        forward[at] /= scale[at, None]
    for t in range(len(active) - 3, -1, -1):
        at = begin[: int(np.searchsorted(-lengths, -(t + 2), "right"))] + t
        backward[at] = (emit[at + 1] * backward[at + 1]) @ move.T / scale[at + 1, None]
    inner = np.ones(len(scores), bool)
    inner[begin[lengths > 0]] = False
    later = np.flatnonzero(inner)
    pairs = np.einsum("na,nb->ab", forward[later - 1], emit[later] * backward[later] / scale[later, None]) * move
    good = forward * backward
    return good[:, 1] / good.sum(axis=1), pairs, log_sum + float(np.log(scale).sum())


@dataclass
class LineModel:
    """A fitted field, the scale of its features, and the fit from document score to probability."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    empty: float = 0.5

    def raw(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted marginals of each document as log-odds; NaN for one without words."""
        x = with_neighbours((features - self.centre) / self.spread, first)
        good, _, _ = marginals((x @ self.weights).astype(float), first, self.links)
        total = np.concatenate([[0.0], np.cumsum(size)])
        part = np.concatenate([[0.0], np.cumsum(size * good)])
        with np.errstate(invalid="ignore", divide="ignore"):
            share = np.clip(np.diff(part[first]) / np.diff(total[first]), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        out = []
        for _, data, offsets in chunks(column):
            raw = self.raw(*line_features(data, offsets))
            out.append(np.where(np.isnan(raw), self.empty, 1 / (1 + np.exp(-(self.slope * raw + self.shift)))))
        return np.concatenate(out) if out else np.zeros(0)


def _adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def fit(texts: list[str | None], labels: list[int], steps: int = 80) -> LineModel:
    """Fit the field, each line bearing its document's label, then the document's probability.

    With no documents, or all of one label, every score is that label's share.
    """
    y = np.asarray(labels, float)
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    parts = [line_features(d, o) for _, d, o in chunks(pa.array(texts, pa.large_string()))]
    width = 13
    flat = LineModel(np.zeros(width), np.ones(width), np.zeros(3 * width + 1), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))), share)
    features = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, width))
    if not len(features) or y.min() == y.max():
        return flat
    size = np.concatenate([p[1] for p in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
    model = LineModel(features.mean(axis=0), features.std(axis=0) + 1e-3, flat.weights, flat.links, empty=share)
    x = with_neighbours((features - model.centre) / model.spread, first).astype(float)
    line = np.repeat(y, np.diff(first))
    inner = np.ones(len(line), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    seen = np.array([[np.sum(inner & (line == a)) * (a == b) for b in (0, 1)] for a in (0, 1)], float)
    k = x.shape[1]

    def gradient(p: np.ndarray) -> np.ndarray:
        good, pairs, _ = marginals(x @ p[:k], first, p[k:].reshape(2, 2))
        return np.concatenate([x.T @ (line - good), (seen - pairs).ravel()]) / len(line) - 1e-3 * p

    p = _adam(gradient, np.zeros(k + 4), steps, 0.1)
    model.weights, model.links = p[:k], p[k:].reshape(2, 2)
    raw = model.raw(features, size, first)
    known = ~np.isnan(raw)
    z = np.stack([raw[known], np.ones(known.sum())], axis=1)
    model.slope, model.shift = _adam(lambda w: z.T @ (y[known] - 1 / (1 + np.exp(-(z @ w)))) / len(z) - 1e-4 * w, np.array([1.0, 0.0]), 400, 0.05)
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 2000) -> LineModel:
    """Fit on at most ``max_documents`` labelled documents whose id checksum is not 1 modulo 3.

    Labels without id or quality are left out; of several labels for one document the lowest counts. Rows
    that share a doc_id give one text.
    The bound keeps the sample small enough to broadcast its ids and to bring its texts together.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    sample = known.where(order % 3 != 1).orderBy(order, "doc_id").limit(max_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text")).toArrow()
    return fit(rows["text"].to_pylist(), rows["quality"].to_pylist())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; texts without words get the share of good documents.

    Takes doc_id and text, and ignores other columns; repeated rows get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(batch.column("text")))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) >= least))

    return docs.mapInArrow(choose, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that two thirds of the labels train."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
