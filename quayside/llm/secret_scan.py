"""Find secrets in text: fixed patterns, and a character network for everything else that looks random.

Patterns give assigned passwords, cloud access keys and long hexadecimal strings.  Other long runs
of key characters are candidates; a small convolutional network reads each with the text around
it.  It learns to tell the patterns' secrets from host names, versions, numbers and words by the strings
themselves, for both appear in the same surroundings.  Its output is calibrated on findings kept aside, and its
threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OTHER = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_KEYWORD = r"""^(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Words with or without a few digits, and numbers, joined by signs: host names, paths, versions, dates.
_PLAIN = r"^(?!.*[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{5})[+/_.=-]*W([+/_.=-]+W)*[+/_.=-]*$".replace("W", "([A-Z]?[a-z]{1,14}[0-9]{0,4}|[A-Z]{2,14}[0-9]{0,4}|[0-9]+)")
BEFORE, INSIDE, AFTER = 24, 64, 12
_WIDTH = 5


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Pattern findings as (start, end, kind), in order of start and then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 12] if ":" in text or "=" in text else []
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, k, b in sorted(found)]


def candidates(text: str) -> list[tuple[int, int, str]]:
    """All pattern findings, and other runs of 16 and more key characters with a digit (kind ``model``).

    A run that goes beyond the hexadecimal string or access key inside it is a candidate of its own.
    """
    base = base_spans(text)
    other = []
    at = 0
    for m in _OTHER.finditer(text):
        a, b = m.span()
        if not _DIGIT.search(m.group()):
            continue
        while at < len(base) and base[at][1] <= a:
            at += 1
        if not any(s < b and a < e and (kind == "assign" or (s <= a and b <= e)) for s, e, kind in base[at : at + 8]):
            other.append((a, b, "model"))
    return sorted(base + other, key=lambda s: (s[0], KINDS.index(s[2])))


def context(text: str, start: int, end: int) -> str:
    """A fixed-width view: text before, the candidate's characters (the middle left out if long), text after."""
    inside = text[start:end]
    if len(inside) > INSIDE:
        inside = inside[: INSIDE // 2] + inside[-INSIDE // 2 :]
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def _codes(contexts: list[str]) -> np.ndarray:
    """Character numbers: 0 for padding, 1 to 127 for ASCII, 127 for all others."""
    wide = np.frombuffer("".join(contexts).encode("utf-32-le", "replace"), np.uint32).reshape(len(contexts), -1)
    return np.minimum(wide, 127).astype(np.int64)


@dataclass
class CharacterNet:
    """Embedding, one convolution with maximum pooling over each of the three parts, and a logistic layer."""

    table: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    @classmethod
    def fresh(cls, size: int = 8, filters: int = 16, seed: int = 0) -> "CharacterNet":
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (128, size)), rng.normal(0, 0.2, (_WIDTH * size, filters)), np.zeros(filters), rng.normal(0, 0.1, 3 * filters + 1))

    def forward(self, codes: np.ndarray):
        vectors = self.table[codes]
        windows = np.concatenate([vectors[:, i : codes.shape[1] - _WIDTH + 1 + i] for i in range(_WIDTH)], axis=2)
        active = np.maximum(windows @ self.filters + self.bias, 0)
        parts = ((0, BEFORE), (BEFORE, BEFORE + INSIDE), (BEFORE + INSIDE - _WIDTH + 1, active.shape[1]))
        places = np.stack([active[:, a:b].argmax(axis=1) + a for a, b in parts], axis=1)
        pooled = np.take_along_axis(active, places, axis=1).reshape(len(codes), -1)
        pooled = np.concatenate([pooled, np.ones((len(codes), 1))], axis=1)
        return pooled @ self.out, pooled, places, windows

    def score(self, contexts: list[str]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        raw = [self.forward(_codes(contexts[i : i + 2048]))[0] for i in range(0, len(contexts), 2048)]
        return 1 / (1 + np.exp(-(self.slope * np.concatenate(raw) + self.shift))) if raw else np.zeros(0)

    def learn(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int, rate: float = 0.01) -> None:
        parameters = [self.table, self.filters, self.bias, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        rng, step = np.random.default_rng(1), 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 128)):
                raw, pooled, places, windows = self.forward(codes[rows])
                error = (1 / (1 + np.exp(-raw)) - labels[rows]) * weights[rows] / len(rows)
                count, size = len(self.bias), self.table.shape[1]
                back = (error[:, None] * self.out[:-1] * (pooled[:, :-1] > 0)).reshape(len(rows), 3, count)
                filters, table = np.zeros_like(self.filters), np.zeros_like(self.table)
                for part in range(3):
                    seen = windows[np.arange(len(rows))[:, None], places[:, part]]
                    filters += np.einsum("nfw,nf->wf", seen, back[:, part])
                    spread = (back[:, part, :, None] * self.filters.T).reshape(-1, _WIDTH, size)
                    hit = places[:, part].reshape(-1, 1) + np.arange(_WIDTH)
                    np.add.at(table, codes[rows][np.repeat(np.arange(len(rows)), count)[:, None], hit], spread)
                step += 1
                for p, g, (m, v) in zip(parameters, (table, filters, back.sum(axis=(0, 1)), pooled.T @ error), moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def train(contexts: list[str], labels: list[int], recall: float = 0.98, rounds: int = 12) -> CharacterNet:
    """Learn from findings labelled 1 (secret) or 0; every fourth calibrates the output and sets the threshold.

    The threshold is the highest at which ``recall`` of the calibration secrets are found, however low that
    is.  Without findings of both labels the network accepts nothing.
    """
    net, y = CharacterNet.fresh(), np.asarray(labels, float)
    aside = np.arange(len(y)) % 4 == 3
    if not all(0 < y[part].sum() < part.sum() for part in (aside, ~aside)):
        net.threshold = float("inf")
        return net
    codes, positive = _codes(contexts), y[~aside].mean()
    net.learn(codes[~aside], y[~aside], np.where(y[~aside] == 1, 0.5 / positive, 0.5 / (1 - positive)), rounds)
    raw = net.forward(codes[aside])[0]
    for _ in range(500):
        error = 1 / (1 + np.exp(-(net.slope * raw + net.shift))) - y[aside]
        net.slope -= 0.1 * float((error * raw).mean() + 1e-3 * net.slope)
        net.shift -= 0.1 * float(error.mean())
    found = np.sort(net.score([c for c, s, t in zip(contexts, aside, y) if s and t == 1]))
    net.threshold = float(found[int((1 - recall) * len(found))])
    return net


_FOUND = "doc_id long, found array<struct<start: long, end: long, kind: string, context: string>>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id and all candidates of every row, nulls and repeated rows included; null texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("context", pa.string())]))
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": k, "context": context(text, a, b)} for a, b, k in candidates(text)]
                for text in (x.as_py() or "" for x in batch.column("text"))
            ]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "found": pa.array(found, kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)


def labelled_findings(found: DataFrame, limit: int = 4000) -> tuple[list[str], list[int]]:
    """Views of at most ``limit`` distinct findings of either label, each in its own and in another one's surroundings.

    Pattern findings are secrets, and are shown without their keyword.  Of the other candidates those that
    are plainly names, versions, numbers or words are not; what the rest are is unknown, and they are left out.
    """
    inside = F.regexp_replace(F.substring("f.context", BEFORE + 1, INSIDE), "\\x00+$", "")
    value = F.when(F.col("f.kind") == "assign", F.regexp_replace(inside, _KEYWORD, "")).otherwise(inside)
    rows = found.select(F.explode("found").alias("f")).select("f.context", value.alias("value"), (F.col("f.kind") != "model").cast("int").alias("label")).distinct()
    known = rows.where(F.col("value").rlike(_PLAIN) == (F.col("label") == 0))
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64("context"), "context").limit(limit).collect() for k in (0, 1)]
    views = set()
    for label, (own, others) in enumerate((parts, parts[::-1])):
        for i, r in enumerate(own):
            for around in (r, others[i % len(others)] if others else r):
                views.add((around["context"][:BEFORE] + r["value"].ljust(INSIDE, "\0") + around["context"][BEFORE + INSIDE :], label))
    both = sorted(views, key=lambda v: (hashlib.md5(v[0].encode("utf-8", "replace")).digest(), v[1]))
    return [v for v, _ in both], [label for _, label in both]


def judge(found: DataFrame, net: CharacterNet) -> DataFrame:
    """Drop the candidates that neither a pattern nor the network takes for a secret."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found").to_pylist()
            scores = iter(net.score([f["context"] for row in lists for f in row]))
            kept = [[f for f in row if (next(scores) >= net.threshold) | (f["kind"] != "model")] for row in lists]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "found": pa.array(kept, batch.schema.field("found").type)})

    return found.mapInArrow(choose, found.schema)


def redact(docs: DataFrame, net: CharacterNet, mark: str = "[SECRET]") -> DataFrame:
    """The rows with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows the text.

    Null texts stay null, and repeated rows are treated alike.
    """

    def clean(text: str) -> str:
        spans = candidates(text)
        scores = net.score([context(text, a, b) for a, b, _ in spans])
        out, at = [], 0
        for (a, b, kind), score in zip(spans, scores):
            if kind == "model" and score < net.threshold:
                continue
            if a >= at:
                out += [text[at:a], mark]
            at = max(at, b)
        return "".join([*out, text[at:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = [None if x is None else clean(x) for x in batch.column("text").to_pylist()]
            batch = batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))
            if "n_chars" in batch.schema.names:
                sizes = batch.schema.get_field_index("n_chars")
                batch = batch.set_column(sizes, batch.schema.field(sizes), pa.array([None if t is None else len(t) for t in texts], batch.schema.field(sizes).type))
            yield batch

    return docs.mapInArrow(rewrite, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a checksum of pattern findings, and all spans."""
    found = stored(find_candidates(spark.read.parquet(f"{data_dir}/documents.parquet")), "secret-candidates")
    kept = judge(found, train(*labelled_findings(found)))
    text = lambda rows: F.array_join(F.transform(rows, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    of = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("found", lambda f: f["kind"] != "model")
    return kept.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("found")).alias("spans"),
    )
