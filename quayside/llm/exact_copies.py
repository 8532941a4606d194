"""Groups of equal texts, found by inserting whole texts into Patricia tries.

Texts are equal when they agree in every byte after white space is deleted.  Each task first merges its
own copies in a trie, so that a text held by a third of all rows leaves a task only once.  The distinct
texts are then dealt out by length and content hash, and a trie per task finds the owner of each: the
row with the longest original text, then the smallest doc_id.  A trie that outgrows its memory moves whole subtrees to
local files and works them off one by one.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TRIE_BYTES = 96 << 20
_NODE_BYTES = 400  # a node with its owner takes about this much besides its label
_BATCH_BYTES = 8 << 20
_NO_ID = (1, 0)  # sorts after every (0, doc_id)


class _Node:
    """The bytes that lead here from the node above, the nodes below by their first byte, and the text that ends here."""

    __slots__ = ("label", "below", "owner", "file")

    def __init__(self, label: bytes, owner: list | None = None):
        self.label, self.owner = label, owner
        self.below: dict[int, _Node] = {}
        self.file = None


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``label`` stand in ``text`` from ``at``."""
    most = min(len(label), len(text) - at)
    low, step = 0, 16
    while low < most and text.startswith(label[low : low + step], at + low) and low + step <= most:
        low, step = low + step, 2 * step
    high = min(most, low + step)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Distinct byte strings, each with its smallest candidate, number of copies and members.

    A candidate is any tuple that sorts before those it beats.  Beyond ``limit`` bytes the largest subtree below
    the first branch goes to a temporary file; later texts that lead there follow it.
    """

    def __init__(self, limit: int | None = None):
        self.root, self.limit, self.size = _Node(b""), limit, 0

    def insert(self, text: bytes, candidate: tuple, copies: int, members: list, digest: bytes = b"") -> None:
        self._put(text, [candidate, copies, members, digest])
        if self.limit and self.size > self.limit:
            self._spill()

    def _put(self, text: bytes, new: list) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = _Node(text[at:], new)
                self.size += len(text) - at + _NODE_BYTES
                return
            if not text.startswith(child.label, at):
                n = _shared_length(child.label, text, at)
                fork = _Node(child.label[:n])
                child.label = child.label[n:]
                fork.below[child.label[0]] = child
                node.below[text[at]] = child = fork
                self.size += _NODE_BYTES
            node, at = child, at + len(child.label)
            if node.file:
                pickle.dump((text[at:], new), node.file)
                return
        if node.owner is None:
            node.owner = new
            return
        held = node.owner
        held[0], held[1] = min(held[0], new[0]), held[1] + new[1]
        held[2] += new[2]
        self.size += 8 * len(new[2])

    def _spill(self) -> None:
        top = self.root
        while len(top.below) == 1 and top.owner is None:
            (top,) = top.below.values()
            if top.file:
                return
        sizes = {key: sum(len(n.label) + _NODE_BYTES for n in _nodes(node)) for key, node in top.below.items() if not node.file}
        if not sizes:
            return
        key = max(sizes, key=sizes.get)
        out, file = top.below[key], tempfile.TemporaryFile()
        for path, node in _paths(out):
            if node.owner is not None:
                pickle.dump((path, node.owner), file)
            if node.file:  # spilled before a fork grew above it
                for text, owner in _spilled(node.file):
                    pickle.dump((path + text, owner), file)
        out.below, out.owner, out.file = {}, None, file
        self.size -= sizes[key]

    def owners(self) -> Iterator[tuple[bytes, list]]:
        """All distinct texts with [smallest candidate, copies, members, digest]."""
        yield from _entries(self.root, b"")
        files = [(path, node) for path, node in _paths(self.root) if node.file]
        self.root = _Node(b"")
        for path, node in files:
            rest = OwnerTrie(self.limit)
            for text, owner in _spilled(node.file):
                rest.insert(text, *owner)
            for text, owner in rest.owners():
                yield path + text, owner


def _spilled(file) -> Iterator[tuple[bytes, list]]:
    """Read a file of spilled texts to its end and close it."""
    size = file.tell()
    file.seek(0)
    while file.tell() < size:
        yield pickle.load(file)
    file.close()


def _nodes(node: _Node) -> Iterator[_Node]:
    stack = [node]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(node.below.values())


def _paths(node: _Node) -> Iterator[tuple[bytes, _Node]]:
    stack = [(b"", node)]
    while stack:
        path, node = stack.pop()
        yield path, node
        stack.extend((path + x.label, x) for x in node.below.values())


def _entries(node: _Node, path: bytes) -> Iterator[tuple[bytes, list]]:
    """Texts that end at or below a node, without the node's own label."""
    return ((path + text, x.owner) for text, x in _paths(node) if x.owner is not None)


_ROW = "doc_id long, row long, first long, n_bytes long, digest binary, owner_chars long, owner_id long, owner_row long, copies long, text binary"


def _merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with its task's first row of equal text; that first row carries the text and the best candidate."""
    number = TaskContext.get().partitionId() << 33
    trie, ids = OwnerTrie(), []

    def flush() -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for text, ((chars, doc, row), copies, members, _) in trie.owners():
            first = members[0]
            carried = (len(text), hashlib.sha256(text).digest(), -chars, None if doc == _NO_ID else doc[1], row, copies, text)
            for m in members:
                out.append((ids[m - begin], m, first, *(carried if m == first else (None,) * 7)))
            size += len(text) + 100 * len(members)
            if size > _BATCH_BYTES:
                yield _batch(out, _ROW)
                out, size = [], 0
        if out:
            yield _batch(out, _ROW)

    begin = number
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        for doc, text, chars in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()), lengths):
            ids.append(doc)
            bare = (text.as_py() or b"").translate(None, WHITE_SPACE)
            trie.insert(bare, (-chars, _NO_ID if doc is None else (0, doc), number), 1, [number])
            number += 1
            if trie.size > TRIE_BYTES:
                yield from flush()
                trie, ids, begin = OwnerTrie(), [], number
    yield from flush()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields)], names=[name for name, _ in fields])


_OWNED = "first long, keep_id long, keep_row long, group_size long, digest binary"


def _find_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = OwnerTrie(TRIE_BYTES)
    for batch in batches:
        columns = [batch.column(n) for n in ("text", "first", "digest", "owner_chars", "owner_id", "owner_row", "copies")]
        for text, first, digest, chars, doc, row, copies in zip(*columns):
            doc = doc.as_py()
            candidate = (-chars.as_py(), _NO_ID if doc is None else (0, doc), row.as_py())
            trie.insert(text.as_py(), candidate, copies.as_py(), [first.as_py()], digest.as_py())
    out = []
    for _, ((_, doc, row), copies, members, digest) in trie.owners():
        out += [(first, None if doc == _NO_ID else doc[1], row, copies, digest) for first in members]
        if len(out) > 50_000:
            yield _batch(out, _OWNED)
            out = []
    if out:
        yield _batch(out, _OWNED)


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and the normalised text's digest (SHA-256, binary).

    Null texts count as empty, and all empty texts are one group.  Exactly one row of each group is kept; of rows that
    agree in length and doc_id as well, any one.  A null doc_id loses to every other.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = stored(texts.mapInArrow(_merge_local, _ROW), "distinct-texts")
    firsts = rows.where(F.col("text").isNotNull()).drop("doc_id", "row")
    owned = firsts.repartition("n_bytes", "digest").mapInArrow(_find_owners, _OWNED)
    return rows.select("doc_id", "row", "first").join(owned, "first").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    found = copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
