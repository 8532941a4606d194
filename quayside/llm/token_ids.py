"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, by cached units."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm.scan import UnitCache, chunks, token_units

_encoders: dict[tuple[str, str], "TokenEncoder"] = {}


class TokenEncoder:
    """Encodes Arrow text columns; equal words are encoded once while the cache holds them (``units`` of them at most)."""

    def __init__(self, definition: str, units: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.keep_space = json.loads(definition).get("normalizer") is None
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.cache = UnitCache(self._encode, self.width, units)

    def _encode(self, texts: list[str]) -> list:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def batches(self, column: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of all rows, number of ids per row); ``end_id`` closes each row."""
        for row, data, offsets in chunks(column):
            starts, ends, first = token_units(data, offsets, self.keep_space)
            ids, per_unit = self.cache.look_up(data, starts, ends)
            total = np.concatenate([[0], np.cumsum(per_unit)])[first]
            if end_id is not None:
                ids = np.insert(ids, total[1:], end_id)
                total = total + np.arange(len(total))
            yield row, ids, np.diff(total)


def encoder(definition: str, key: str = "ids", units: int = 1_500_000) -> TokenEncoder:
    """The encoder of this worker process for a tokenizer file's contents."""
    if (key, definition) not in _encoders:
        _encoders.clear()
        _encoders[key, definition] = TokenEncoder(definition, units)
    return _encoders[key, definition]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
