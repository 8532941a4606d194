"""Pack documents into training windows whose tokens follow target proportions of sources.

Every source is a queue of tokens, served by deficit round-robin.  In each round a queue earns
credit in proportion to its target, sends fixed-size grains while its credit lasts, and carries
the rest on to later rounds.  How many grains a queue has sent by the end of a round has a closed
form, and so has the place of each grain in the whole order: tasks lay out their own
documents without waiting for each other, and deficits carry on across windows and partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.token_ids import encoder, read_definition, tokenizer_path

OWN_QUEUES = 255
CACHED_WORDS = 1_500_000
_FINE = 256  # credit is counted in parts of a token


class Schedule:
    """The order in which grains of all queues are sent."""

    def __init__(self, totals: list[int], weights: list[float], window: int, grain: int):
        self.totals = np.asarray(totals, np.int64)
        self.window, self.grain = window, grain
        self.full = self.totals // grain
        share = np.asarray(weights, float) / max(sum(weights), 1e-300)
        self.credit = np.maximum(1, np.round(share * window * _FINE)).astype(np.int64)
        self.sent = int(self.full.sum()) * grain
        self.length = int(self.totals.sum())
        self.tails = self.sent + np.concatenate([[0], np.cumsum(self.totals % grain)[:-1]])
        last = self.length - self.length % window
        ends, at = [], last
        for bit in range(window.bit_length() - 1, -1, -1):  # the last window's rest, in powers of two
            if (self.length - last) >> bit & 1:
                at += 1 << bit
                ends.append(at)
        self.ends = np.asarray(ends or [last], np.int64)
        self.last = last

    def _sent_by(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(self.full, rounds[:, None] * self.credit // (self.grain * _FINE))

    def positions(self, queue: np.ndarray, grain: np.ndarray) -> np.ndarray:
        """Where each queue's grain begins in the line of all tokens; partial grains come last."""
        rows = max(1, (1 << 20) // len(self.totals))  # each row is compared with every queue
        parts = [self._positions(queue[i : i + rows], grain[i : i + rows]) for i in range(0, len(queue), rows)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _positions(self, queue: np.ndarray, grain: np.ndarray) -> np.ndarray:
        rounds = -(-(grain + 1) * self.grain * _FINE // self.credit[queue])
        before, after = self._sent_by(rounds - 1), self._sent_by(rounds)
        row = np.arange(len(queue))
        earlier = np.concatenate([np.zeros((len(queue), 1), np.int64), np.cumsum(after - before, axis=1)], axis=1)
        rank = before.sum(axis=1) + earlier[row, queue] + grain - before[row, queue]
        return np.where(grain < self.full[queue], rank * self.grain, self.tails[queue])

    def cuts(self, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each line position; ``length`` says how much of it fits that sequence."""
        in_last = start >= self.last
        rest = np.searchsorted(self.ends, start, "right")
        rest = np.minimum(rest, len(self.ends) - 1)
        begin = np.where(in_last, np.concatenate([[self.last], self.ends])[rest], start - start % self.window)
        end = np.where(in_last, self.ends[rest], begin + self.window)
        sequence = np.where(in_last, self.last // self.window + rest, start // self.window)
        return np.stack([sequence, start - begin]), np.minimum(length, end - start)


def _tokens(docs: DataFrame, queues: dict, definition: str, end_id: int, cached_words: int) -> DataFrame:
    """Token ids of each document, its queue, and how many of the queue's tokens this partition had before."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition, "packing", cached_words)
        part = TaskContext.get().partitionId()
        before = np.zeros(len(queues) + 1, np.int64)
        for batch in batches:
            sources = np.array([queues.get(s, len(queues)) for s in batch.column("source").to_pylist()], np.int64)
            for row, ids, counts in tokens.batches(batch.column("text"), end_id):
                own = sources[row : row + len(counts)]
                at = np.zeros(len(counts), np.int64)
                for q in np.unique(own):
                    mine = own == q
                    at[mine] = before[q] + np.cumsum(counts[mine]) - counts[mine]
                    before[q] += counts[mine].sum()
                raw, width = ids.tobytes(), ids.itemsize
                bounds = np.concatenate([[0], np.cumsum(counts)]) * width
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(counts)),
                        "part": pa.array(np.full(len(counts), part, np.int32)),
                        "queue": pa.array(own.astype(np.int32)),
                        "before": pa.array(at),
                        "n": pa.array(counts.astype(np.int64)),
                        "ids": pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    }
                )

    schema = "doc_id long, part int, queue int, before long, n long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(encode, schema)


def _pieces(schedule: Schedule, width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, begin, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("queue", "begin", "n"))
            grain = schedule.grain
            first, last = begin // grain, (begin + n - 1) // grain
            count = last - first + 1
            doc = np.repeat(np.arange(len(n)), count)
            k = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = np.maximum(begin[doc], k * grain)
            length = np.minimum((begin + n)[doc], (k + 1) * grain) - start
            line = schedule.positions(queue[doc], k) + start - k * grain
            start -= begin[doc]
            found = []
            while len(doc):  # only the last few grains can span sequences
                place, fits = schedule.cuts(line, length)
                found.append(np.stack([doc, start, fits, *place]))
                more = fits < length
                doc, start, line, length = doc[more], (start + fits)[more], (line + fits)[more], (length - fits)[more]
            doc, start, length, sequence, offset = np.concatenate(found, axis=1)[:, np.lexsort(np.concatenate(found, axis=1)[1::-1])]
            joined = np.zeros(len(doc), bool)  # neighbours in the document and in the sequence are one piece
            joined[1:] = (doc[1:] == doc[:-1]) & (sequence[1:] == sequence[:-1]) & (offset[1:] == offset[:-1] + length[:-1])
            heads = np.flatnonzero(~joined)
            length = np.add.reduceat(length, heads) if len(heads) else length
            doc, start, sequence, offset = doc[heads], start[heads], sequence[heads], offset[heads]
            raw = batch.column("ids")
            for a in range(0, len(doc), 4096):
                s = slice(a, a + 4096)
                ids = [
                    np.frombuffer(raw[d].as_buffer(), np.dtype(f"<u{width}"), count=m, offset=b * width).astype("<u4").tobytes()
                    for d, b, m in zip(doc[s].tolist(), start[s].tolist(), length[s].tolist())
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(doc[s])),
                        "start": pa.array(start[s]),
                        "length": pa.array(length[s]),
                        "doc_tokens": pa.array(n[doc[s]]),
                        "sequence_id": pa.array(sequence[s]),
                        "offset": pa.array(offset[s]),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    return cut


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int,
    window: int = 2048,
    grain: int = 256,
    targets: dict[str | None, float] | None = None,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Lay all documents' tokens into sequences of ``window`` tokens.

    ``targets`` weighs the sources: each that it names has a queue of its own, however many there are,
    and all others share one that is served last.  By default each source weighs as much as it has
    tokens, so that all queues end together; the ``OWN_QUEUES`` sources with most documents then have
    queues of their own and the rest share one.  Every token lies in exactly one piece.  The rest behind
    the last full window forms sequences whose lengths are powers of two, so nothing is padded.  Takes doc_id, text and source, and ignores other columns; null and empty texts
    hold the end id alone, a null source is a source, and repeated rows are packed as often as they come.
    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids (little-endian, 4 bytes each).
    ``window`` and ``grain`` are powers of two.  Each worker keeps the ids of ``cached_words`` words at most: fewer take less memory
    and more time.
    """
    if targets:
        names = list(targets)
    else:
        ranked = docs.groupBy(F.col("source").cast("string").alias("source")).count().orderBy(F.desc("count"), "source")
        names = [r["source"] for r in ranked.limit(OWN_QUEUES).collect()]
    tokens = stored(_tokens(docs, {s: i for i, s in enumerate(names)}, definition, end_id, cached_words), "packing-tokens")
    sums = tokens.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(sums.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "packing-bases")
    totals = [0] * (len(names) + 1)
    for r in bases.groupBy("queue").agg(F.sum("tokens").alias("n")).collect():
        totals[r["queue"]] = r["n"]
    totals = totals[: max((i + 1 for i, n in enumerate(totals) if n), default=1)]
    weights = [*map(float, targets.values()), 0.0][: len(totals)] if targets else totals
    schedule = Schedule(totals, weights, window, grain)
    begun = tokens.join(bases, ["queue", "part"]).withColumn("begin", F.col("base") + F.col("before"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    width = encoder(definition).width().itemsize
    return begun.select("doc_id", "queue", "begin", "n", "ids").mapInArrow(_pieces(schedule, width), schema)


def packed_pieces(docs: DataFrame, cached_words: int = CACHED_WORDS) -> DataFrame:
    """The pieces of all documents in windows of 2048 tokens, with a checksum of their ids."""
    definition = read_definition(tokenizer_path("byte_bpe_50k.json"))
    pieces = pack_documents(docs, definition, end_id=1, cached_words=cached_words)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into training sequences."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
