"""Vectorised scanning of Arrow text columns: word spans, hashes and cached unit values.

All functions work on the UTF-8 bytes of many texts at once.  White space is the ASCII set
``\\x20 \\x09-\\x0D``; its bytes never occur inside another character.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _tables() -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    folded = values.copy()
    folded[65:91] = values[97:123]
    return values, folded


_EXACT, _FOLDED = _tables()
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 1))
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``limit`` bytes: (first row, bytes, offsets with one more entry than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of all words, and per row the index of its first word (one more entry than rows)."""
    n = len(data)
    solid = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:n]))
    after = np.empty(n, bool)
    after[n - 1 :] = False
    after[: max(0, n - 1)] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; with ``fold_case`` A-Z count as a-z."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class UnitCache:
    """Values of distinct text units, computed once per worker process and kept in flat arrays.

    ``compute`` maps a list of texts to a list of value sequences.  After ``limit`` distinct
    units the cache starts afresh, so that memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[str]], list], dtype: type, limit: int = 1_500_000):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.where = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.values = np.zeros(0, self.dtype)

    def _add(self, keys: np.ndarray, texts: list[str]) -> None:
        found = self.compute(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.concatenate([np.asarray(x, self.dtype) for x in found]) if len(found) < 64 else np.fromiter((v for x in found for v in x), self.dtype, int(lengths.sum()))
        first = len(self.bounds) - 1
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.values = np.concatenate([self.values, flat])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.where = np.insert(self.where, at, np.arange(first, first + len(keys)))

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All units' values one after another, and the number of values of each unit."""
        if not len(starts):
            return np.zeros(0, self.dtype), np.zeros(0, np.int64)
        keys, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._add(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        unit = self.where[at][inverse]
        lengths = self.bounds[unit + 1] - self.bounds[unit]
        total = np.cumsum(lengths)
        index = np.arange(total[-1]) + np.repeat(self.bounds[unit] - (total - lengths), lengths)
        return self.values[index], lengths


def token_units(data: np.ndarray, offsets: np.ndarray, keep_space: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that a tokenizer with word-wise splitting encodes independently of each other.

    A unit is a word with the white space before it (``keep_space``) or without.  A text with
    other white space, or with something like a special token, is one unit of its own.
    """
    starts, ends, first = word_spans(data, offsets)
    if keep_space:
        rows = len(offsets) - 1
        counts = np.diff(first)
        left = np.empty(len(starts), np.int64)
        left[1:] = ends[:-1]
        has = counts > 0
        left[first[:-1][has]] = offsets[:-1][has]
        tail_from = offsets[:-1].copy()
        tail_from[has] = ends[first[1:][has] - 1]
        tails = np.flatnonzero(tail_from < offsets[1:])
        if len(tails):
            at = first[1:][tails]
            left = np.insert(left, at, tail_from[tails])
            ends = np.insert(ends, at, offsets[1:][tails])
            counts = counts + np.bincount(tails, minlength=rows)
            first = np.concatenate([[0], np.cumsum(counts)])
        starts = left
    odd = _odd_rows(data, offsets)
    if len(odd):
        keep = np.ones(len(starts), bool)
        for r in odd:
            keep[first[r] : first[r + 1]] = False
        counts = np.diff(first)
        counts[odd] = 0
        at = np.concatenate([[0], np.cumsum(counts)])[odd]
        starts, ends = np.insert(starts[keep], at, offsets[odd]), np.insert(ends[keep], at, offsets[odd + 1])
        counts[odd] = 1
        first = np.concatenate([[0], np.cumsum(counts)])
    return starts, ends, first


def _odd_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows holding white space beyond ASCII, separators that some libraries take for it, or ``<|``."""
    lead = np.flatnonzero(((data >= 0xE1) & (data <= 0xE3)) | (data == 0xC2) | (data == 60) | ((data >= 28) & (data < 32)))
    if not len(lead):
        return lead
    b = np.concatenate([data, np.zeros(2, np.uint8)])
    x, y, z = b[lead], b[lead + 1], b[lead + 2]
    odd = (x < 32) | ((x == 60) & (y == 124)) | ((x == 0xC2) & ((y == 0x85) | (y == 0xA0))) | ((x == 0xE1) & (y == 0x9A) & (z == 0x80)) | ((x == 0xE2) & (((y == 0x80) & ((z <= 0x8A) | (z == 0xA8) | (z == 0xA9) | (z == 0xAF))) | ((y == 0x81) & (z == 0x9F)))) | ((x == 0xE3) & (y == 0x80) & (z == 0x80))
    return np.unique(np.searchsorted(offsets, lead[odd], "right") - 1)
