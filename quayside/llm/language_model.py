"""An interpolated modified Kneser-Ney trigram model, counted by Spark and read by memory-mapping.

Words become 64-bit hashes.  Tasks count word triples in sorted arrays and shuffle those by the
middle word's hash, so that all that stands before and after a word meets in one task.  That task writes the
triples with their counts, and the pairs of middle and last word with the number of different words before them,
to a file and passes on how many different words each word followed.  A
second shuffle, by word, joins these continuation counts with the plain word counts.  Scoring
tasks map the files into memory and look up each batch's words, pairs and triples.

Most triples and pairs occur once, and most of a sorted hash is told by its place.  So entries seen once have no count,
and a hash is stored as the 32 bits that follow its slot in a table of offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scan import chunks, mix, span_hashes, word_spans
from quayside.llm.storage import read_bytes, shared_folder, stored, write_bytes

END, BEGIN = np.uint64(0xE3D5A1C97B20F461), np.uint64(0xB16C2E9F50D7834B)
BUCKET_BYTES = 16 << 20
_FLUSH = 2_000_000
_U64 = np.uint64
_SPLIT = _U64(38)  # bits of the second word in a pair's key; 26 more of the first word follow its bucket
_LAST = _U64((1 << 38) - 1)


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case and an end after each row, and where each row starts (one more entry)."""
    starts, ends, first = word_spans(data, offsets)
    tokens = np.insert(span_hashes(data, starts, ends, fold_case=True), first[1:], END)
    return tokens, first + np.arange(len(first))


def contexts_of(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = BEGIN
    return before


def pair_keys(before: np.ndarray, tokens: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A pair's bucket (the first word's highest bits) and its key within the bucket."""
    return (before >> _U64(64 - bits)).astype(np.int64), (before << _U64(bits)) >> _SPLIT << _SPLIT | tokens >> _U64(26)


def _short(words: np.ndarray) -> np.ndarray:
    """The bits that name a word beside its neighbour."""
    return words >> _U64(26)


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _summed(counts: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the first key first, with the sums of their counts."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    heads = _heads(*keys)
    return np.add.reduceat(counts[order], heads, dtype=np.int64) if len(heads) else counts, *(k[heads] for k in keys)


def _squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers, compressed by the places of their bytes."""
    head = np.array([len(arrays), *(x for a in arrays for x in (len(a), a.itemsize))], np.int64)
    raw = head.tobytes() + b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), -1).T.tobytes() for a in arrays)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd").compress(raw, asbytes=True)


def _unsqueeze(data: bytes) -> list[np.ndarray]:
    raw = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    n = int.from_bytes(raw[:8], "little")
    at, out = 8 + 16 * n, []
    for length, width in np.frombuffer(raw, np.int64, 2 * n, 8).reshape(-1, 2).tolist():
        planes = np.frombuffer(raw, np.uint8, length * width, at).reshape(width, length)
        out.append(np.ascontiguousarray(planes.T).view(f"u{width}").ravel())
        at += length * width
    return out


def _squeeze_triples(counts: np.ndarray, keys: np.ndarray, earlier: np.ndarray) -> bytes:
    """Triples in order of their keys; their outer words become numbers in a list of words, common ones first."""
    words, place, n = np.unique(np.concatenate([keys & _LAST, earlier]), return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order))
    steps = np.diff(keys >> _SPLIT, prepend=_U64(0)).astype(np.uint32)
    return _squeeze(counts.astype(np.uint32), steps, number[place], words[order])


def _unsqueeze_triples(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts, steps, number, words = _unsqueeze(data)
    outer = words[number]
    return counts, np.cumsum(steps, dtype=np.uint64) << _SPLIT | outer[: len(counts)], outer[len(counts) :]


def _rows(kind: int, buckets: np.ndarray, counts: np.ndarray, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted entries as one row per bucket; kind 0 are triples."""
    edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else [0]
    spans = list(zip(edges, edges[1:]))
    squeeze = _squeeze if kind else _squeeze_triples
    for at in range(0, len(spans), 64):
        part = spans[at : at + 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(part), pa.int32()), pa.array([int(buckets[a]) for a, _ in part], pa.int32()), pa.array([squeeze(counts[a:b], *(k[a:b] for k in keys)) for a, b in part], pa.binary())],
            names=["kind", "bucket", "data"],
        )


_ROW = "kind int, bucket int, data binary"


def _count(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[np.ndarray] = []
        befores: list[np.ndarray] = []
        earliers: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            tokens, before, earlier = np.concatenate(words), np.concatenate(befores), np.concatenate(earliers)
            words.clear(), befores.clear(), earliers.clear()
            one, n = np.unique(tokens, return_counts=True)
            yield from _rows(1, (one >> _U64(64 - bits)).astype(np.int64), n.astype(np.uint32), one)
            bucket, keys = pair_keys(before, tokens, bits)
            order = np.lexsort([earlier, keys, bucket])
            bucket, keys, earlier = bucket[order], keys[order], earlier[order]
            heads = _heads(bucket, keys, earlier)
            yield from _rows(0, bucket[heads], np.diff(np.append(heads, len(keys))), keys[heads], earlier[heads])

        for batch in batches:
            for _, data, offsets in chunks(batch.column("text")):
                tokens, first = token_hashes(data, offsets)
                words.append(tokens)
                befores.append(contexts_of(tokens, first))
                earliers.append(_short(contexts_of(befores[-1], first)))
                if sum(map(len, words)) >= _FLUSH:
                    yield from flush()
        if words:
            yield from flush()

    return count


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[int, tuple[np.ndarray, ...]]]]:
    """Merged entries of each bucket by kind, counts first, from rows sorted by bucket."""
    held: dict[int, list] = {}
    now = -1
    merge = lambda: {k: _summed(*map(np.concatenate, zip(*v))) for k, v in held.items()}
    for batch in batches:
        for kind, bucket, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if bucket != now:
                if held:
                    yield now, merge()
                held, now = {}, bucket
            held.setdefault(kind, []).append((_unsqueeze if kind else _unsqueeze_triples)(data))
    if held:
        yield now, merge()


class _File:
    """Collects the arrays of several buckets for one file; a list of their kinds and lengths comes before them."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.size = 0

    def add(self, arrays: list[np.ndarray]) -> int:
        at = self.size
        head = np.array([len(arrays), *(x for a in arrays for x in (len(a), a.itemsize))], np.int64)
        for x in (head, *arrays):
            raw = x.tobytes()
            raw += b"\0" * (-len(raw) % 8)
            self.parts.append(raw)
            self.size += len(raw)
        return at


def _small(counts: np.ndarray) -> list[np.ndarray]:
    """Counts in a byte each, with places and values of those that need more."""
    large = np.flatnonzero(counts >= 255).astype(np.uint32)
    return [np.minimum(counts, 255).astype(np.uint8), large, counts[large].astype(np.uint64)]


def _count_at(small: np.ndarray, places: np.ndarray, values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Counts at some places of what ``_small`` stored."""
    n = small[at].astype(np.int64)
    large = np.flatnonzero(n == 255)
    n[large] = values[np.searchsorted(places, at[large])]
    return n


def _hashed(hashes: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """A table of hashes: where each slot of their highest bits starts, and the 32 bits after those; then counts in the same order."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    bits = max(1, len(hashes).bit_length() - 4)
    starts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << _U64(64 - bits))
    out = [np.append(starts, len(hashes)).astype(np.uint32), (hashes << _U64(bits) >> _U64(32)).astype(np.uint32)]
    return out + [x for c in columns for x in _small(c[order])]


def _find(starts: np.ndarray, low: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in a table, and whether it is there."""
    if not len(low):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    bits = len(starts).bit_length() - 1
    slot, want = (hashes >> _U64(64 - bits)).astype(np.int64), (hashes << _U64(bits) >> _U64(32)).astype(np.uint32)
    at, end = starts[slot].astype(np.int64), starts[slot + 1].astype(np.int64)
    size = end - at
    for _ in range(int(size.max(initial=0)).bit_length()):
        half = size >> 1
        less = (size > 0) & (low[np.minimum(at + half, len(low) - 1)] < want)
        at, size = np.where(less, at + half + 1, at), np.where(less, size - half - 1, half)
    inside = np.minimum(at, len(low) - 1)
    return inside, (at < end) & (low[inside] == want)


def _entries(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Two tables: what was seen once, and the rest with its counts."""
    once = counts == 1
    return [*_hashed(hashes[once]), *_hashed(hashes[~once], counts[~once])]


def _counts_of(arrays: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Counts of hashes in what ``_entries`` gave; 0 where unknown."""
    n = _find(*arrays[:2], hashes)[1].astype(np.int64)
    at, more = _find(*arrays[2:4], hashes)
    n[more] = _count_at(*arrays[4:7], at[more])
    return n


def _contexts(contexts: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Two tables of contexts: those with a single occurrence, and the rest with their sums and numbers of counts of 1, 2, and 3 or more."""
    order = np.argsort(contexts)
    contexts, counts = contexts[order], counts[order]
    heads = _heads(contexts)
    total = np.add.reduceat(counts, heads)
    types = [np.add.reduceat((counts == c) if c < 3 else (counts >= 3), heads, dtype=np.int64) for c in (1, 2, 3)]
    once, hashes = total == 1, mix(contexts[heads])
    return [*_hashed(hashes[once]), *_hashed(hashes[~once], total[~once], *(t[~once] for t in types))]


def _context_of(arrays: list[np.ndarray], contexts: np.ndarray, discounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each context's counts, 1 where unknown, and the share that its discounts free."""
    hashes = mix(contexts)
    total, back = np.ones(len(hashes)), np.where(_find(*arrays[:2], hashes)[1], discounts[1], 1.0)
    at, more = _find(*arrays[2:4], hashes)
    sums, *types = (_count_at(*arrays[i : i + 3], at[more]) for i in (4, 7, 10, 13))
    total[more] = sums
    back[more] = sum(d * t for d, t in zip(discounts[1:], types)) / np.maximum(1, sums)
    return total, back


def _triple_hashes(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return mix(keys ^ mix(earlier + _U64(1)))


def context_keys(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """The first two words of triples, from the pairs of the last two and the first word."""
    return keys >> _SPLIT << _SPLIT | earlier


def _of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == c).sum()) for c in (1, 2, 3, 4)]


_INDEX = "kind int, bucket int, data binary, path string, at long, stats array<long>"


def _index_row(bucket: int, path: str, at: int, stats: list[int], kind: int) -> pa.RecordBatch:
    columns = [pa.array([kind], pa.int32()), pa.array([bucket], pa.int32()), pa.array([None], pa.binary()), pa.array([path]), pa.array([at]), pa.array([stats], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names=["kind", "bucket", "data", "path", "at", "stats"])


def _pad(batch: pa.RecordBatch) -> pa.RecordBatch:
    n = batch.num_rows
    empty = {"path": pa.nulls(n, pa.string()), "at": pa.nulls(n, pa.int64()), "stats": pa.nulls(n, pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays([*batch.columns, *empty.values()], names=[*batch.schema.names, *empty])


def _write_pairs(folder: str, bits: int):
    """Write each bucket's triples, pairs and contexts; pass on word counts and continuation counts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, index, followed, path = _File(), [], [], None
        for bucket, found in _groups(batches):
            path = path or f"{folder}/pairs-{bucket:08d}"
            if 1 in found:
                counts, words = found[1]
                for batch in _rows(1, np.full(len(words), bucket), counts, words):
                    yield _pad(batch)
            if 0 not in found:
                continue
            n, triples, earlier = found.pop(0)
            arrays = _entries(_triple_hashes(triples, earlier), n) + _contexts(context_keys(triples, earlier), n)
            heads = _heads(triples)
            keys, counts = triples[heads], np.diff(np.append(heads, len(triples)))
            arrays += _entries(mix(keys), counts) + _contexts(keys >> _SPLIT, counts)
            index.append((bucket, file.add(arrays), _of_counts(n) + _of_counts(counts)))
            followed.append(keys & _LAST)
            if sum(map(len, followed)) >= _FLUSH:
                yield from _followed(followed, bits)
        if index:
            yield from _followed(followed, bits)
            write_bytes(path, file.parts)
            for bucket, at, stats in index:
                yield _index_row(bucket, path, at, stats, 3)

    return write


def _followed(parts: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    if not parts:
        return
    words, n = np.unique(np.concatenate(parts), return_counts=True)
    parts.clear()
    for batch in _rows(2, (words >> _U64(38 - bits)).astype(np.int64), n.astype(np.uint32), words):
        yield _pad(batch)


def _write_words(folder: str):
    """Write each bucket's word hashes with their counts and how many different words they follow."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, index, path = _File(), [], None
        for bucket, found in _groups(batches):
            path = path or f"{folder}/words-{bucket:08d}"
            counts, words = found[1]
            n, short = found[2]
            follows = n[np.minimum(np.searchsorted(short, _short(words)), len(short) - 1)]
            stats = [*_of_counts(follows), int(follows.sum()), int(counts.sum()), len(words)]
            index.append((bucket, file.add([words, *_small(counts), *_small(follows)]), stats))
        if index:
            write_bytes(path, file.parts)
            for bucket, at, stats in index:
                yield _index_row(bucket, path, at, stats, 4)

    return write


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2, and 3 or more."""
    y = n1 / max(1, n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / max(1, n1), 2 - 3 * y * n3 / max(1, n2), 3 - 4 * y * n4 / max(1, n3)]
    return np.array([0.0, *(min(max(d, 0.05), c - 0.05) for c, d in zip((1, 2, 3), raw))])


@dataclass
class Model:
    """File and place of each bucket's tables, and the corpus-wide numbers; one entry per bucket of about 16 MB of text."""

    bits: int
    pairs: dict[int, tuple[str, int]]
    words: dict[int, tuple[str, int]]
    triple_discounts: np.ndarray
    discounts: np.ndarray
    word_discounts: np.ndarray
    tokens: int
    vocabulary: int
    continuations: int
    rest: float


_open: dict[str, memoryview] = {}


def _mapped(path: str) -> memoryview:
    if path not in _open:
        if len(_open) > 4096:
            _open.clear()
        _open[path] = read_bytes(path)
    return _open[path]


def _arrays(path: str, at: int) -> list[np.ndarray]:
    data = _mapped(path)
    n = int(np.frombuffer(data, np.int64, 1, at)[0])
    shapes = np.frombuffer(data, np.int64, 2 * n, at + 8).reshape(-1, 2).tolist()
    at, out = at + 8 + 16 * n, []
    for length, width in shapes:
        out.append(np.frombuffer(data, f"u{width}", length, at))
        at += -(-length * width // 8) * 8
    return out


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [len(buckets)]])
    for a, b in zip(edges, edges[1:]):
        yield int(buckets[a]), slice(a, b)


def token_scores(model: Model, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's count in the training text, and the log10 probability the model gives it."""
    words, word_of = np.unique(tokens, return_inverse=True)
    counts, follows = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for bucket, part in _by_bucket((words >> _U64(64 - model.bits)).astype(np.int64)):
        if bucket in model.words:
            keys, *columns = _arrays(*model.words[bucket])
            at = np.minimum(np.searchsorted(keys, words[part]), len(keys) - 1)
            known = keys[at] == words[part]
            counts[part], follows[part] = (np.where(known, _count_at(*columns[i : i + 3], at), 0) for i in (0, 3))
    low = (follows - model.word_discounts[np.minimum(follows, 3)]) / max(1, model.continuations) + model.rest / (model.vocabulary + 1)
    before = contexts_of(tokens, first)
    bucket, keys = pair_keys(before, tokens, model.bits)
    order = np.lexsort([keys, bucket])
    bucket, keys, earlier = bucket[order], keys[order], _short(contexts_of(before, first))[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (bucket[1:] != bucket[:-1])])
    pair, heads = np.cumsum(new) - 1, np.flatnonzero(new)
    high, back = np.zeros(len(heads)), np.ones(len(heads))
    top, rest = np.zeros(len(tokens)), np.ones(len(tokens))
    share = lambda n, discounts, total: (n - discounts[np.minimum(n, 3)]) / total
    for b, own in _by_bucket(bucket):
        if b not in model.pairs:
            continue
        arrays = _arrays(*model.pairs[b])
        triples, contexts, pairs, middles = arrays[:7], arrays[7:23], arrays[23:30], arrays[30:]
        total, rest[own] = _context_of(contexts, context_keys(keys[own], earlier[own]), model.triple_discounts)
        top[own] = share(_counts_of(triples, _triple_hashes(keys[own], earlier[own])), model.triple_discounts, total)
        part = slice(pair[own.start], pair[own.stop - 1] + 1)
        once = keys[heads[part]]
        total, back[part] = _context_of(middles, once >> _SPLIT, model.discounts)
        high[part] = share(_counts_of(pairs, mix(once)), model.discounts, total)
    scores = np.empty(len(tokens))
    scores[order] = np.log10(top + rest * (high[pair] + back[pair] * low[word_of[order]]))
    return counts[word_of], scores


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` (column text; nulls are empty) and write the model to the shared folder.

    An empty table gives a model in which every token is equally unlikely.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(6, (size // BUCKET_BYTES).bit_length()))
    folder = shared_folder(spark, "language-model")
    partitions = min(1 << bits, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (64 << 20)))
    near = (F.col("bucket") * partitions / F.lit(1 << bits)).cast("int")
    deal = lambda rows: rows.repartitionById(partitions, near).sortWithinPartitions("bucket")
    counted = docs.select("text").mapInArrow(_count(bits), _ROW)
    first = stored(deal(counted).mapInArrow(_write_pairs(folder, bits), _INDEX), "language-model-pairs")
    second = stored(deal(first.where("kind < 3").select("kind", "bucket", "data")).mapInArrow(_write_words(folder), _INDEX), "language-model-words")
    index = lambda rows, kind: {r["bucket"]: ((r["path"], r["at"]), r["stats"]) for r in rows.where(F.col("kind") == kind).select("bucket", "path", "at", "stats").collect()}
    pairs, words = index(first, 3), index(second, 4)
    total = lambda found, width: np.array([s for _, s in found.values()] or [[0] * width], np.int64).sum(axis=0).tolist()
    p, w = total(pairs, 8), total(words, 7)
    places = lambda found: {b: e for b, (e, _) in found.items()}
    word_discounts = _discounts(*w[:4])
    types = [w[0], w[1], w[6] - w[0] - w[1]]
    rest = sum(d * n for d, n in zip(word_discounts[1:], types)) / w[4] if w[4] else 1.0
    return Model(bits, places(pairs), places(words), _discounts(*p[:4]), _discounts(*p[4:]), word_discounts, w[5], w[6], w[4], rest)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Every row's tokens, known tokens, add-half unigram score and model score (sums of log10 probabilities).

    Takes doc_id and text, and ignores other columns.  Null and empty texts hold the end token alone.
    A text's perplexity is 10 ** (-score / n_tokens).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text"), 6 << 20):
                tokens, first = token_hashes(data, offsets)
                counts, scores = token_scores(model, tokens, first)
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                total = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(first) - 1),
                        "n_tokens": pa.array(np.diff(first)),
                        "n_known": total((counts > 0).astype(np.int64)),
                        "base_score": total(base),
                        "score": total(scores),
                    }
                )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that four fifths of them train."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
