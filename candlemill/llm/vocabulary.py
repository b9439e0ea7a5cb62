"""A serialisable wrapper for broadcasting a ``tokenizers`` tokenizer file to executors."""

import array
import functools
import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from candlemill.llm.arrays import (
    WHITESPACE,
    PieceCache,
    Words,
    build_byte_lookup,
    contents,
)

_LETTER = build_byte_lookup(string.ascii_letters.encode())
_ENDS_WORD = build_byte_lookup(b",.;:!?\n")
# The leading bytes of all UTF-8 whitespace characters.
_MAY_BE_SPACE = WHITESPACE | build_byte_lookup(b"\xc2\xe1\xe2\xe3")

# Each encoding holds about a kilobyte of memory until its ids are copied out.
_ENCODE_BATCH_SIZE = 1024


class Vocabulary:
    """Holds a tokenizer definition in memory, so executors do not need access to the file.

    Broadcast it so that each Python worker loads the tokenizer once and caches encoded words
    across tasks. Truncation, padding and special token insertion are disabled.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded because Spark already runs a task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def pieces(self) -> pa.RecordBatch:
        """The ``id`` and ``piece`` of every token, including special tokens."""
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        return pa.record_batch(
            {"id": pa.array(vocab.values(), pa.uint32()), "piece": list(vocab)}
        )

    def encode_each(self, pieces: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each piece of text, packed as unsigned 32-bit integers."""
        for start in range(0, len(pieces), _ENCODE_BATCH_SIZE):
            batch = pieces[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array.array("I", encoding.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts as a ragged array of token ids, identical to the library's output."""
        data, offsets = contents(texts)
        split_mask = (
            _byte_level_split_points(data)
            if self._is_plain_byte_level
            else np.zeros(len(data), bool)
        )
        ids, id_offsets = self._cache.translate(
            Words.from_cuts(data, offsets, split_mask)
        )
        return ids.view(np.uint32), id_offsets // 4

    @functools.cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self.encode_each)

    @functools.cached_property
    def _is_plain_byte_level(self) -> bool:
        """Whether only the standard byte-level regex splits text, so split points are known."""
        definition = json.loads(self._definition)
        pre_tokenizer = definition["pre_tokenizer"] or {}
        return (
            definition["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(_is_never_split(token) for token in definition["added_tokens"])
        )


def _byte_level_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex splits in any context.

    These are punctuation after a letter, and a space followed by neither whitespace nor the
    ``<`` of a special token.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    mask = np.zeros(len(data), bool)
    mask[:-1] = (
        (current_bytes == ord(" "))
        & ~_MAY_BE_SPACE.take(next_bytes)
        & (next_bytes != ord("<"))
    )
    mask[1:] |= _LETTER.take(current_bytes) & _ENDS_WORD.take(next_bytes)
    return mask


def _is_never_split(token: dict) -> bool:
    content = token["content"]
    return (
        content.startswith("<")
        and content.endswith(">")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and not _byte_level_split_points(
            np.frombuffer(content.encode(), np.uint8)
        ).any()
    )
