"""Token streams as wavelet matrices: one compressed file per shard that answers queries in place.

A wavelet matrix keeps the ids' bits in planes, from the highest bit down, and sorts the ids
stably by each bit before the next plane.  With ranks at block borders, a single token, the number
of times a token occurs before a position, and the place of its k-th occurrence each read one
block or a few per plane.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import read_bytes, shared_folder, stored, write_bytes
from quayside.llm.token_ids import encoder, read_definition, tokenizer_path

MAGIC = b"WVLT0001"
BLOCK = 1 << 16
_HEAD = struct.Struct("<8sQQI")


def build(ids: np.ndarray, doc_ids: np.ndarray, known: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A shard's file: header, documents (id, whether it has one, number of tokens), block index, bit planes."""
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    squeeze = zstandard.ZstdCompressor(level=1).compress
    current, blocks, ones, zeros = ids, [], [], []
    for level in range(bits - 1, -1, -1):
        bit = (current >> level & 1).astype(bool)
        for at in range(0, len(bit), BLOCK):
            piece = bit[at : at + BLOCK]
            ones.append(int(piece.sum()))
            blocks.append(squeeze(np.packbits(piece).tobytes()))
        low = current[~bit]
        zeros.append(len(low))
        current = np.concatenate([low, current[bit]])
    table = squeeze(b"".join(np.ascontiguousarray(x, t).tobytes() for x, t in ((doc_ids, "<i8"), (known, "u1"), (counts, "<i8"))))
    index = np.array([zeros], "<i8").tobytes() + np.array(ones, "<i8").tobytes() + np.array([len(b) for b in blocks], "<i8").tobytes()
    return [_HEAD.pack(MAGIC, len(ids), len(doc_ids), bits), struct.pack("<Q", len(table)), table, index, *blocks]


class WaveletMatrix:
    """Reads a shard's file; blocks are decompressed when a query needs them."""

    def __init__(self, raw: memoryview | bytes):
        self.raw = memoryview(raw)
        magic, self.length, docs, self.bits = _HEAD.unpack_from(self.raw)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = _HEAD.size
        (size,) = struct.unpack_from("<Q", self.raw, at)
        at += 8
        table = zstandard.ZstdDecompressor().decompress(self.raw[at : at + size]) if docs else b""
        self.doc_ids = np.frombuffer(table, "<i8", docs)
        self.known = np.frombuffer(table, "u1", docs, 8 * docs).astype(bool)
        self.counts = np.frombuffer(table, "<i8", docs, 9 * docs)
        at += size
        self.per_level = -(-self.length // BLOCK)
        total = self.per_level * self.bits
        index = np.frombuffer(self.raw, "<i8", self.bits + 2 * total, at)
        self.zeros = index[: self.bits]
        ones = index[self.bits : self.bits + total].reshape(self.bits, self.per_level)
        self.ones_before = np.concatenate([np.zeros((self.bits, 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        sizes = index[self.bits + total :]
        self.ends = at + index.nbytes + np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.kept: dict[int, np.ndarray] = {}

    def _block(self, level: int, block: int) -> np.ndarray:
        k = level * self.per_level + block
        if k not in self.kept:
            if len(self.kept) >= 4 * self.bits:
                self.kept.clear()
            packed = zstandard.ZstdDecompressor().decompress(self.raw[self.starts[k] : self.ends[k]])
            self.kept[k] = np.unpackbits(np.frombuffer(packed, np.uint8), count=min(BLOCK, self.length - block * BLOCK))
        return self.kept[k]

    def _ones(self, level: int, position: int) -> int:
        block, rest = divmod(position, BLOCK)
        return int(self.ones_before[level, block]) + (int(self._block(level, block)[:rest].sum()) if rest else 0)

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level in range(self.bits):
            bit = int(self._block(level, position // BLOCK)[position % BLOCK])
            ones = self._ones(level, position)
            value = value << 1 | bit
            position = int(self.zeros[level]) + ones if bit else position - ones
        return value

    def _range(self, token: int, position: int) -> tuple[int, int]:
        low, high = 0, position
        for level in range(self.bits):
            a, b = self._ones(level, low), self._ones(level, high)
            if token >> (self.bits - 1 - level) & 1:
                low, high = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, position: int) -> int:
        """How often the token occurs before a position."""
        if token < 0 or token >> self.bits:
            return 0
        low, high = self._range(token, min(position, self.length))
        return high - low

    def select(self, token: int, k: int) -> int:
        """The position of the token's k-th occurrence, from 0; -1 if there are fewer."""
        if k < 0 or k >= self.rank(token, self.length):
            return -1
        low, high = 0, self.length
        while high - low > 1:  # the first position before which k + 1 occurrences lie
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle, high)
        return low

    def all_ids(self) -> np.ndarray:
        """The whole stream, decoded plane by plane."""
        values = np.zeros(self.length, np.uint32)
        for level in range(self.bits - 1, -1, -1):
            bit = np.concatenate([self._block(level, b) for b in range(self.per_level)] or [np.zeros(0, np.uint8)]).astype(bool)
            zeros, before = int(self.zeros[level]), np.empty_like(values)
            before[~bit] = values[:zeros]
            before[bit] = values[zeros:] | np.uint32(1 << (self.bits - 1 - level))
            values = before
        return values


def write_token_shards(docs: DataFrame, definition: str, end_id: int, shard_bytes: int = 24 << 20) -> DataFrame:
    """Write all documents' ids, each text closed by ``end_id``, as wavelet matrices in doc_id order.

    Shards hold ranges of doc_id with about ``shard_bytes`` of text; a range that one id fills is
    cut into several files.  Takes doc_id and text, and ignores other columns.  Null ids come first, equal ids in
    the order of their token ids; null and empty texts hold the end id alone.
    Returns one row per file: shard, piece, path, n_docs, n_tokens; an empty table gives none.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    size, most = rows.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    shards = max(1, -(-(size or 0) // shard_bytes))
    steps = [i / shards for i in range(1, shards)]
    cuts = rows.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, steps)), 10_000)).first()[0] if steps and most else []
    folder = shared_folder(spark, "wavelet")
    limit = max(1, shard_bytes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, borders = encoder(definition), np.asarray(cuts or [], np.int64)
        for batch in batches:
            for row, ids, counts in tokens.batches(batch.column("text"), end_id):
                own = batch.column("doc_id").slice(row, len(counts))
                known = own.is_valid().to_numpy(zero_copy_only=False)
                shard = np.where(known, np.searchsorted(borders, own.fill_null(0).to_numpy(), "left"), 0)
                raw, bounds = ids.astype("<u4").tobytes() if ids.itemsize == 4 else ids.tobytes(), np.concatenate([[0], np.cumsum(counts)]) * ids.itemsize
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": own, "shard": pa.array(shard.astype(np.int32)), "ids": pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())}
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(encoder(definition).width).newbyteorder("<")
        held: list[tuple] = []
        state = {"shard": None, "piece": 0, "bytes": 0}

        def flush() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            ids = np.frombuffer(b"".join(x[1] for x in held), width)
            known = np.array([x[0] is not None for x in held])
            doc_ids = np.array([x[0] or 0 for x in held], np.int64)
            counts = np.array([len(x[1]) // width.itemsize for x in held], np.int64)
            path = f"{folder}/{state['shard']:08d}-{state['piece']:06d}.wvlt"
            write_bytes(path, build(ids, doc_ids, known, counts))
            yield pa.RecordBatch.from_pydict({"shard": [state["shard"]], "piece": [state["piece"]], "path": [path], "n_docs": [len(held)], "n_tokens": [len(ids)]}, schema=files)
            state["piece"] += 1
            held.clear()
            state["bytes"] = 0

        files = pa.schema([("shard", pa.int32()), ("piece", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            for shard, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids"))):
                if shard != state["shard"] or state["bytes"] >= limit:
                    yield from flush()
                    if shard != state["shard"]:
                        state |= {"shard": shard, "piece": 0}
                held.append((doc_id, ids))
                state["bytes"] += len(ids)
        yield from flush()

    encoded = rows.mapInArrow(encode, "doc_id long, shard int, ids binary")
    dealt = encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id", "ids")
    return stored(dealt.mapInArrow(write, "shard int, piece int, path string, n_docs long, n_tokens long"), "wavelet-files")


def read_token_shards(files: DataFrame) -> DataFrame:
    """Every document's ids from the files that ``write_token_shards`` lists.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 4 bytes each).
    """
    order = Window.orderBy("shard", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("begin", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin in zip(batch.column("path").to_pylist(), batch.column("begin").to_pylist()):
                matrix = WaveletMatrix(read_bytes(path))
                ids = matrix.all_ids().astype("<u4").tobytes()
                bounds = np.concatenate([[0], np.cumsum(matrix.counts)])
                for a in range(0, len(matrix.counts), 1024):
                    b = min(a + 1024, len(matrix.counts))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(matrix.doc_ids[a:b], mask=~matrix.known[a:b]),
                            "start": pa.array(begin + bounds[a:b]),
                            "n_tokens": pa.array(matrix.counts[a:b].astype(np.int64)),
                            "ids": pa.array([ids[4 * x : 4 * y] for x, y in zip(bounds[a:b], bounds[a + 1 : b + 1])], pa.binary()),
                        }
                    )

    spread = placed.select("path", "begin").repartition(max(1, min(files.count(), 100_000)))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token stream, read it back, and give each document's place and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    stream = read_token_shards(write_token_shards(docs, definition, end_id=1))
    return stream.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
