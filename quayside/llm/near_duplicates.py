"""Near-duplicate groups from an LSH forest of sorted MinHash signatures.

A document is the set of its word triples.  Equal sets are one class from the start.  Each tree of
the forest sorts the classes by their signature, begun at another place; classes that share a
long prefix then stand together.  Where a prefix region is small all its members are compared, and where it
is dense the order itself goes deeper and neighbours with the longest common prefix are.  Pairs
that look alike are confirmed on their full sets, and connected pairs form groups.  Classes that have a
partner get a longer sketch, so that few pairs just below the threshold are left to confirm.

Neighbours alone would miss a pair among many texts with one template.  All classes of dense
regions are therefore also joined on their rarest shingles, of which any two near copies share one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scan import chunks, mix, span_hashes, word_spans
from quayside.llm.storage import stored

TREES, DEPTH = 16, 5
VALUES = TREES * DEPTH
TILE = 64
SKETCH_BITS = 1024
BROADCAST_ROWS = 1_000_000
SLOT_BITS = 18
_U64 = np.uint64


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows in ascending order, and where each row's begin (one more entry)."""
    starts, ends, first = word_spans(data, offsets)
    h = span_hashes(data, starts, ends, fold_case=True)
    n = np.diff(first)
    windows = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), windows)
    at = first[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    total = np.zeros(len(row), np.uint64)
    for k in range(words):
        inside = at + k < first[1:][row]
        word = h[np.minimum(at + k, max(0, len(h) - 1))] if len(h) else total
        total = mix(total * _U64(3) + np.where(inside, word, _U64(k + 1)))
    order = np.lexsort([total, row])
    row, total = row[order], total[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return total[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def _signatures(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with shingles: two checksums of the set, and one byte of each of VALUES minima."""
    rows = np.flatnonzero(np.diff(first))
    heads = first[rows]
    if not len(rows):
        return np.zeros((0, 2), np.int64), np.zeros((0, VALUES), np.uint8)
    numbers = np.random.default_rng(5).integers(1, 1 << 63, (VALUES, 2), dtype=np.uint64)
    sums = np.stack([np.add.reduceat(mix(values), heads), np.add.reduceat(mix(values ^ numbers[0, 0]), heads)], axis=1)
    out = np.empty((len(rows), VALUES), np.uint8)
    for k, (a, b) in enumerate(numbers):
        out[:, k] = mix(np.minimum.reduceat((values ^ b) * (a | _U64(1)), heads)) >> _U64(56)
    return sums.view(np.int64), out


def signatures(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, number of shingles, checksums of the set, and MinHash signature of every row (null without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                values, first = shingles(data, offsets, words)
                n = np.diff(first)
                sums, found = _signatures(values, first)
                has, at = n > 0, np.cumsum(n > 0) - 1
                full = np.zeros((len(n), 2), np.int64)
                full[has] = sums
                raw = found.tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(n)),
                        "n_shingles": pa.array(n.astype(np.int64)),
                        "set_a": pa.array(full[:, 0]),
                        "set_b": pa.array(full[:, 1]),
                        "signature": pa.array([raw[i * VALUES : (i + 1) * VALUES] if h else None for h, i in zip(has, at)], pa.binary()),
                    }
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bit of each of ``SKETCH_BITS`` minimum hashes of every row's set; rows without shingles have zeros."""
    rows = np.flatnonzero(np.diff(first))
    bits = np.zeros((len(first) - 1, SKETCH_BITS), bool)
    if len(rows):
        numbers = np.random.default_rng(6).integers(1, 1 << 63, (SKETCH_BITS, 2), dtype=np.uint64)
        for k, (a, b) in enumerate(numbers):
            bits[rows, k] = mix(np.minimum.reduceat((values ^ b) * (a | _U64(1)), first[rows])) >> _U64(63)
    return np.packbits(bits, axis=1)


def _tile_pairs(keys: np.ndarray, ids: np.ndarray, groups: np.ndarray, similarity: float, nearest: bool) -> np.ndarray:
    """(high, low, equal signature bytes) of members of different groups that look alike: each one's nearest, or all.

    Both estimates leave more than four standard errors below ``similarity``.
    """
    least = similarity - 0.16
    equal = (keys[:, None, :VALUES] == keys[None, :, :VALUES]).sum(axis=2)
    equal[groups[:, None] == groups[None, :]] = 0
    if nearest:
        a = np.arange(len(ids))
        b = equal.argmax(axis=1)
        a, b = a[equal[a, b] >= least * VALUES], b[equal[a, b] >= least * VALUES]
    else:
        a, b = np.nonzero(np.triu(equal >= least * VALUES, 1))
        differ = np.bitwise_count(keys[a, VALUES:] ^ keys[b, VALUES:]).sum(axis=1, dtype=np.int64)
        near = 1 - 2 * differ / SKETCH_BITS >= similarity - 0.1
        a, b = a[near], b[near]
    return np.stack([np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b]), equal[a, b]], axis=1)


def candidate_pairs(classes: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """Pairs (high, low) of classes that some tree brings together and whose signatures look alike, and how much so.

    Takes doc_id, signature and group_id; members of one group make no pairs.  With ``nearest``, each class
    is paired with its most similar neighbour in each region only; without, a column sketch is needed too.
    """
    width = VALUES if nearest else VALUES + SKETCH_BITS // 8

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = batch.column("doc_id"), batch.column("group_id")
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, width)
            for tree in range(TREES):
                raw = np.concatenate([np.roll(signs[:, :VALUES], -tree * DEPTH, axis=1), signs[:, VALUES:]], axis=1).tobytes()
                keys = pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary())
                yield pa.RecordBatch.from_pydict({"tree": pa.array(np.full(len(ids), tree, np.int32)), "key": keys, "doc_id": ids, "group_id": groups})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((0, width), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, width)
            columns = [own, *(batch.column(c).to_numpy() for c in ("doc_id", "group_id", "tree"))]
            keys, ids, groups, trees = held = [np.concatenate(x) for x in zip(held, columns)]
            same = (trees[1:] == trees[:-1]) & (keys[1:, :DEPTH] == keys[:-1, :DEPTH]).all(axis=1)
            edges = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(ids)]])
            pairs = [np.zeros((0, 3), np.int64)]
            for a, b in zip(edges, edges[1:]):
                at = a
                while b - at > 1:
                    end = min(at + TILE, b)
                    pairs.append(_tile_pairs(keys[at:end], ids[at:end], groups[at:end], similarity, nearest))
                    if end == b:
                        break
                    at += TILE // 2
            # The last region may go on in the next batch, together with its last tile.
            keep = max(edges[-2], len(ids) - TILE)
            held = [x[keep:] for x in held]
            found = np.unique(np.concatenate(pairs), axis=0)
            yield pa.RecordBatch.from_pydict({c: pa.array(found[:, i]) for i, c in enumerate(("high", "low", "alike"))})

    signature = F.col("signature") if nearest else F.concat("signature", "sketch").alias("signature")
    rows = classes.select("doc_id", "group_id", signature).mapInArrow(orders, "tree int, key binary, doc_id long, group_id long")
    dealt = rows.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "doc_id")
    return dealt.mapInArrow(neighbours, "high long, low long, alike long").distinct()


def dense_classes(classes: DataFrame) -> DataFrame:
    """doc_id of all classes in prefix regions too large to compare all their members."""
    prefixes = f"transform(sequence(0, {TREES - 1}), t -> struct(t AS tree, substring(signature, t * {DEPTH} + 1, {DEPTH}) AS prefix))"
    rows = classes.select("doc_id", F.explode(F.expr(prefixes)).alias("region")).select("doc_id", "region.*")
    large = rows.groupBy("tree", "prefix").count().where(F.col("count") > TILE)
    return rows.join(large, ["tree", "prefix"], "left_semi").select("doc_id").distinct()


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a column of sets, and how many each set has."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.uint64), np.array([len(x) // 8 for x in raw], np.int64)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` fall in each of 2 ** SLOT_BITS slots of their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            total += np.bincount((_flat(batch.column("set"))[0] >> _U64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros(1 << SLOT_BITS, np.int64)
    for row in sets.select("set").coalesce(32).mapInArrow(count, "counts binary").toLocalIterator():
        total += np.frombuffer(row["counts"], np.int64)
    return total


def _bucket_pairs(left: np.ndarray, n: np.ndarray, ids: np.ndarray, groups: np.ndarray, similarity: int) -> Iterator[np.ndarray]:
    """(high, low) of the classes with one shingle whose sets can still be alike, if it is the first they share.

    ``left`` counts a set's shingles from this one on.  The largest group comes last and is not compared with itself.
    """
    _, group, size = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort([group, size[group]])
    left, n, ids, group = left[order], n[order], ids[order], group[order]
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
    after = ends[np.searchsorted(ends, np.arange(len(group)), "right")]
    for a in range(0, len(ids), 256):
        rows = slice(a, a + 256)
        for c in range(after[a], len(ids), 1 << 14):
            others = slice(c, c + (1 << 14))
            fits = (100 + similarity) * np.minimum(left[rows, None], left[None, others]) >= similarity * (n[rows, None] + n[None, others])
            one, other = np.nonzero(fits & (np.arange(c, c + fits.shape[1]) >= after[rows, None]))
            one, other = ids[one + a], ids[other + c]
            yield np.stack([np.maximum(one, other), np.minimum(one, other)], axis=1)


def rare_shingle_pairs(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs (high, low) that hold all near copies of different groups among ``members``; some come repeatedly.

    Takes doc_id, group_id and set.  All sets are put in one order, rarest shingles first.  Near copies have
    too much in common for the first shingle they share to stand far behind in either of them.
    """
    counts = members.sparkSession.sparkContext.broadcast(_shingle_counts(members))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, n = _flat(batch.column("set"))
            row = np.repeat(np.arange(len(n)), n)
            values = values[np.lexsort([values, counts.value[(values >> _U64(64 - SLOT_BITS)).astype(np.int64)], row])]
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            early = 100 * at <= (100 - similarity) * n[row]
            row = row[early]
            yield pa.RecordBatch.from_pydict(
                {
                    "shingle": pa.array(values[early].view(np.int64)),
                    "left": pa.array(n[row] - at[early]),
                    "n": pa.array(n[row]),
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "group_id": batch.column("group_id").take(pa.array(row)),
                }
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 5
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([x, y.to_numpy()]) for x, y in zip(held, batch.columns)]
            shingle, *columns = held
            edges = np.concatenate([[0], np.flatnonzero(shingle[1:] != shingle[:-1]) + 1, [len(shingle)]])
            whole = edges if batch is None else edges[:-1]  # the last shingle may go on in the next batch
            found = [np.zeros((0, 2), np.int64)]
            for k in np.flatnonzero(np.diff(whole) > 1):
                found += _bucket_pairs(*(x[whole[k] : whole[k + 1]] for x in columns), similarity)
            held = [x[whole[-1] :] for x in held]
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_pydict({"high": pa.array(pairs[:, 0]), "low": pa.array(pairs[:, 1])})

    rows = members.select("doc_id", "group_id", "set").mapInArrow(begin, "shingle long, left long, n long, doc_id long, group_id long")
    return rows.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(meet, "high long, low long")


def full_sets(members: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """doc_id, all shingles (set) and sketch of the rows of ``docs`` whose doc_id is in ``members``."""
    few = members.count() <= BROADCAST_ROWS
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(members) if few else members, "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                values, first = shingles(data, offsets, words)
                raw = values.tobytes()
                found = pa.array([raw[8 * a : 8 * b] for a, b in zip(first, first[1:])], pa.binary())
                sketches = pa.array([x.tobytes() for x in _sketches(values, first)], pa.binary())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(row, len(found)), "set": found, "sketch": sketches})

    return texts.mapInArrow(sets, "doc_id long, set binary, sketch binary")


def confirm(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs with 100 * intersection >= ``similarity`` * union of their full shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("one"), batch.column("other")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["high", "low"]).filter(pa.array(good, pa.bool_()))

    one, other = sets.select(F.col("doc_id").alias("high"), F.col("set").alias("one")), sets.select(F.col("doc_id").alias("low"), F.col("set").alias("other"))
    return pairs.join(one, "high").join(other, "low").select("high", "low", "one", "other").mapInArrow(compare, "high long, low long")


def components(pairs: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest id reachable) of every id in ``pairs``.

    Rounds join each id's neighbours to the smallest of them, first those above it and then those
    below, until nothing changes; paths shorten by half, so few rounds are needed.
    """
    edges = stored(pairs.select("high", "low").distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        down = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(down, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = stored(small.select("e.*").where("high > low").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = edges.select(F.col("high").alias("doc_id"), F.col("low").alias("component_id"))
    return ends.unionByName(edges.select(F.col("low").alias("doc_id"), F.col("low").alias("component_id")).distinct())


def group_duplicates(docs: DataFrame, similarity: int = 80, words: int = 5) -> DataFrame:
    """n_shingles and component_id of every row: the smallest doc_id among its direct and indirect near copies.

    Takes doc_id and text, and ignores other columns.  Sets of ``words``-word shingles count as
    near copies from a Jaccard similarity of ``similarity`` per cent.  Null, empty and blank texts have no
    shingles and no copies.  Rows that share a doc_id count as one document; rows without one stay alone.
    """
    signed = stored(signatures(docs, words), "signatures")
    known = signed.where("signature IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.count(F.lit(1)).alias("copies")), "classes")
    single = classes.withColumn("group_id", F.col("doc_id"))
    near = stored(candidate_pairs(single, similarity / 100, nearest=True), "nearest-pairs")
    # Most groups hold together by each member's most similar partner; only pairs between groups are left then.
    best = lambda one, other: near.groupBy(one).agg(F.max_by(other, F.struct("alike", other)).alias(other)).select("high", "low")
    tried = stored(best("high", "low").unionByName(best("low", "high")).distinct(), "best-pairs")
    # Outside dense regions, whoever looks like nobody in the first pass has no partner in the second one either.
    dense = stored(dense_classes(classes), "dense-classes")
    members = stored(near.select(F.explode(F.array("high", "low")).alias("doc_id")).unionByName(dense).distinct(), "members")
    sets = stored(full_sets(members, docs, words), "member-sets")
    joined = stored(components(confirm(tried, sets, similarity)), "first-groups")
    sketched = sets.select("doc_id", "sketch").join(joined, "doc_id", "left")
    grouped = stored(classes.join(sketched, "doc_id").withColumn("group_id", F.coalesce("component_id", "doc_id")), "grouped-classes")
    apart = candidate_pairs(grouped, similarity / 100, nearest=False).select("high", "low")
    if not dense.isEmpty():
        crowd = stored(sets.join(dense, "doc_id", "left_semi").join(grouped.select("doc_id", "group_id"), "doc_id").select("doc_id", "group_id", "set"), "dense-sets")
        apart = stored(apart.unionByName(rare_shingle_pairs(crowd, similarity)).distinct(), "apart-pairs")
    rest = stored(apart.join(tried, ["high", "low"], "left_anti"), "rest-pairs")
    more = stored(confirm(rest, sets, similarity), "more-links")
    known_links = joined.where("doc_id > component_id").select(F.col("doc_id").alias("high"), F.col("component_id").alias("low"))
    joined = stored(components(known_links.unionByName(more)), "groups") if not more.isEmpty() else joined
    least = joined.select(F.col("doc_id").alias("class_id"), "component_id")
    named = classes.join(least, F.col("doc_id") == F.col("class_id"), "left").where("copies > 1 OR component_id IS NOT NULL")
    homes = stored(named.select("set_a", "set_b", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "homes")
    found = signed.drop("signature").join(homes, ["set_a", "set_b", "n_shingles"], "left")
    own = F.when(F.col("n_shingles") > 0, F.least("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))


def drop_duplicates(docs: DataFrame, similarity: int = 80, words: int = 5) -> DataFrame:
    """One row, with all its columns, of each group of near copies: that with the smallest doc_id."""
    groups = stored(group_duplicates(docs, similarity, words), "duplicate-groups")
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their word triples."""
    groups = group_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), similarity=85, words=3)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
