"""Exact token counts at every prefix of a text, by dynamic programming over byte-pair tokens.

The encoding of a byte string ends with exactly one token, and two tokens may stand side by
side exactly if their joint bytes are encoded as these two.  So the last token of each prefix
follows from those of shorter prefixes, and its count is one more than the count before that
token.  The steps between successive counts are kept per character; they answer how many tokens
a truncated text has, and how much text fits a token budget, without encoding anything again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scan import UnitCache, chunks, token_units
from quayside.llm.storage import stored
from quayside.llm.token_ids import read_definition, tokenizer_path

_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_SOLID = _SPACE.replace("[", "[^", 1)
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?{_SOLID[:-1]}\p{{L}}\p{{N}}]+|{_SPACE}+(?!{_SOLID})|{_SPACE}+"
)
_RUN = regex.compile(f"{_SPACE}+")
_counters: dict[str, "PrefixCounter"] = {}


def _byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts tokens of all prefixes for one byte-level vocabulary."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        # Own numbers: the 256 bytes, then the merges in their order of priority.
        self.number = {bytes([b]): b for b in range(256)}
        self.left, self.right = list(range(256)), list(range(256))
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in pairs:
            a, b = as_bytes(a), as_bytes(b)
            pair = (self.number[a], self.number[b])
            self.merged[pair] = self.number[a + b] = len(self.left)
            self.left.append(pair[0])
            self.right.append(pair[1])
        self.longest = max(map(len, self.number))
        special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.before: tuple[bytes, list[int], list[int]] = (b"", [0], [-1])
        self.cache = UnitCache(self._all_steps, np.int8)

    def _all_steps(self, texts: list[str]) -> list[list[int]]:
        found = {text: self.steps(text) for text in sorted(texts)}
        return [found[text] for text in texts]

    def _side_by_side(self, a: int, b: int) -> bool:
        """Whether no merge across their border comes before the merges that build the two tokens."""
        merged, left, right = self.merged, self.left, self.right
        limit = len(left)
        while True:
            if merged.get((a, b), limit) < limit:
                return False
            if max(a, b) < 256:
                return True
            if a > b:
                limit, a = a, right[a]
            else:
                limit, b = b + 1, left[b]

    def piece(self, raw: bytes) -> list[int]:
        """Token counts of all prefixes of a piece that is encoded as a whole, from the empty one on."""
        number, longest, shared = self.number, self.longest, 0
        if len(raw) > 3:  # in sorted order, most of a word's prefixes are known from the word before
            before = self.before[0]
            for a, b in zip(raw, before):
                if a != b:
                    break
                shared += 1
        counts, last = self.before[1][: shared + 1], self.before[2][: shared + 1]
        for end in range(shared + 1, len(raw) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = number.get(raw[start:end])
                if token is not None and (not start or self._side_by_side(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        if len(raw) > 3:
            self.before = raw, counts, last
        return counts

    def _at_characters(self, text: str) -> list[int]:
        counts = self.piece(text.encode("utf-8", "replace"))
        if len(counts) == len(text) + 1:
            return counts
        ends = np.cumsum([0, *(len(c.encode("utf-8", "replace")) for c in text)])
        return [counts[e] for e in ends]

    def _segment(self, text: str, base: int, out: list[int]) -> int:
        """Append the counts of all prefixes of ``text``; white space at a prefix's end is one piece."""
        run_from = -1
        for found in _PIECES.finditer(text):
            at, piece = found.start(), found.group()
            counts = self._at_characters(piece)
            now = [base + c for c in counts[1:]]
            if _RUN.match(piece):
                if run_from < 0 or at == 0 or not _RUN.match(text[at - 1]):
                    run_from, run_base = at, base
                    whole = _RUN.match(text, at).group()
                    run = counts if whole == piece else self._at_characters(whole)
                for i in range(len(piece)):
                    if run_from + len(run) - 1 > at + i:
                        now[i] = run_base + run[at + i - run_from + 1]
            elif piece in ("'re", "'ve", "'ll"):
                now[1] = base + 2
            out += now
            base += counts[-1]
        return base

    def steps(self, text: str) -> list[int]:
        """For each character, how the token count changes when a prefix grows by it."""
        out: list[int] = []
        base = at = 0
        for found in self.special.finditer(text) if self.special else ():
            base = self._segment(text[at : found.start()], base, out)
            partial: list[int] = []
            self._segment(found.group()[:-1], base, partial)
            base, at = base + 1, found.end()
            out += [*partial, base]
        self._segment(text[at:], base, out)
        return [b - a for a, b in zip([0, *out], out)]


def _counter(definition: str) -> PrefixCounter:
    if definition not in _counters:
        _counters.clear()
        _counters[definition] = PrefixCounter(definition)
    return _counters[definition]


def tokens_in_prefix(steps: bytes, characters: int) -> int:
    """Tokens of the text's first ``characters`` characters."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_fit(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_prefix_tokens(docs: DataFrame, definition: str, budget: int) -> DataFrame:
    """Token counts of whole texts, the longest prefix within ``budget`` tokens, and the prefix steps.

    Takes ``doc_id`` and ``text`` and ignores other columns.  One row per input row, repeated
    rows and null ids included; a null or empty text has 0 bytes and 0 tokens.
    Returns doc_id, n_bytes, n_tokens, fit_chars and prefix_steps, which :func:`tokens_in_prefix` and
    :func:`longest_fit` read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                starts, ends, first = token_units(data, offsets, keep_space=True)
                steps, characters = counter.cache.look_up(data, starts, ends)
                bounds = np.concatenate([[0], np.cumsum(characters)])[first]
                counts = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
                tokens = counts[bounds[1:]] - counts[bounds[:-1]]
                fit = np.diff(bounds)
                for i in np.flatnonzero(tokens >= budget):
                    fit[i] = longest_fit(steps[bounds[i] : bounds[i + 1]], budget)
                raw = steps.tobytes()
                out = {
                    "doc_id": batch.column("doc_id").slice(row, len(tokens)),
                    "n_bytes": pa.array(np.diff(offsets)),
                    "n_tokens": pa.array(tokens),
                    "fit_chars": pa.array(fit),
                    "prefix_steps": pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, n_bytes long, n_tokens long, fit_chars long, prefix_steps binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def stored_prefix_counts(docs: DataFrame, budget: int = 1024) -> DataFrame:
    """The table of :func:`count_prefix_tokens`, written once, so that later questions about any prefix read it instead of the texts."""
    definition = read_definition(tokenizer_path("byte_bpe_50k.json"))
    return stored(count_prefix_tokens(docs, definition, budget), "prefix-token-counts")


def document_token_counts(spark: SparkSession, data_dir: str, budget: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token budget, from the stored prefix counts."""
    counted = stored_prefix_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), budget)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "fit_chars")
