"""Exact token counts for every prefix of a text, using a SentencePiece BPE model.

Counting the full text's tokens up to a given character is not enough: the prefix may merge
differently when encoded alone, and adding a character can even lower the count. However, a piece
sequence is the encoding of its text if and only if every adjacent pair re-encodes to itself. Each
prefix therefore ends in the unique piece that forms such a pair with the last piece of the
preceding prefix, which gives the recurrence

    count[end] = count[end - len(piece)] + 1.

The output table stores the token count delta for each character, so token budget and truncation
queries need neither the text nor the model.
"""

import array
import functools
import itertools
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

from candlemill.llm.arrays import (
    Batches,
    PieceCache,
    Words,
    split_batches_by_bytes,
    contents,
    from_byte_buffer,
    sizes_to_offsets,
    row_sums,
)
from candlemill.llm.corpus import broadcast_with_code, select_texts

_PREFIX_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, steps binary"

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
# A noncharacter that occurs in no piece. Prepended to stop the model's leading space from merging.
_BARRIER = "\U0010ffff"
_NO_PIECE = -1
_BATCH_BYTES = 4 * 2**20
_PAIR_CACHE_SIZE = 2**18


def prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps`` for each row.

    ``steps`` holds a 16-bit delta per code point: the token count of the prefix ending there minus
    that of the previous prefix. Rows are counted independently, regardless of id. An empty or null
    text has no tokens. BOS and EOS tokens are not counted, and their strings count as plain text.
    """
    broadcast_counter = broadcast_with_code(
        docs.sparkSession, PrefixCounter(model_path)
    )

    def count_tokens(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", max_bytes=_BATCH_BYTES):
            steps, offsets = broadcast_counter.value.steps(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": row_sums(steps, offsets),
                    "steps": from_byte_buffer(steps, offsets, pa.binary()),
                }
            )

    return select_texts(docs).mapInArrow(count_tokens, _PREFIX_COUNTS_SCHEMA)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Count the tokens in up to the first ``n_chars`` code points of a `prefix_counts` row."""
    return _tokens_in_prefix("steps", F.lit(n_chars))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the longest prefix length within ``budget`` tokens for a `prefix_counts` row.

    The length is in code points, so it can be passed to ``left(text, ...)`` to truncate the text.
    A null or negative budget returns null.
    """
    # Only search the steps of texts that exceed the budget.
    fits_budget = F.col("n_tokens") <= budget
    prefix_length = _longest_prefix_within(
        F.when(~fits_budget, F.col("steps")), F.lit(budget)
    )
    return F.when(fits_budget, F.shiftright(F.octet_length("steps"), 1)).otherwise(
        prefix_length
    )


@F.arrow_udf(LongType())
def _tokens_in_prefix(steps: pa.Array, n_chars: pa.Array) -> pa.Array:
    token_counts = (
        None if length is None else counts[min(max(length, 0), len(counts) - 1)]
        for counts, length in zip(_counts(steps), n_chars.to_pylist())
    )
    return pa.array(token_counts, pa.int64())


@F.arrow_udf(LongType())
def _longest_prefix_within(steps: pa.Array, budgets: pa.Array) -> pa.Array:
    prefix_lengths = (
        None if budget is None or budget < 0 else np.flatnonzero(counts <= budget)[-1]
        for counts, budget in zip(_counts(steps), budgets.to_pylist())
    )
    return pa.array(prefix_lengths, pa.int64())


def _counts(steps: pa.Array) -> Iterator[np.ndarray]:
    return (
        sizes_to_offsets(np.frombuffer(row.as_py() or b"", np.int16)) for row in steps
    )


class PrefixCounter:
    """Counts prefix tokens by dynamic programming. Holds the serialised model for the executors.

    Raises `ValueError` unless the model is BPE with byte fallback, prepends a space to the text,
    and applies no other normalisation.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._definition)
        probe = "  ﬁＡ\t "
        if (
            model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or not model.is_byte(model.encode(_BARRIER)[-1])
            or not all(
                model.get_score(piece).is_integer() for piece in range(len(model))
            )
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps texts as is"
            )

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta at each code point of each text as a ragged array."""
        normalised = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, offsets = contents(pc.utf8_replace_slice(normalised, 0, 0, " "))
        # The recurrence restarts at byte boundaries no piece can span, so words can be cached.
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        steps, offsets = self._cache.translate(
            Words.from_cuts(data, offsets, is_boundary)
        )
        steps = steps.view(np.int16).copy()
        offsets = offsets // 2
        # The leading space is not part of the text, so add its delta to the first code point.
        leading_spaces = offsets[:-1][np.diff(offsets) > 1]
        steps[leading_spaces + 1] += steps[leading_spaces]
        return np.delete(steps, offsets[:-1]), offsets - np.arange(len(offsets))

    def _word_steps(self, word: str) -> bytes:
        if self._alphabet.issuperset(word):
            return self._merged_steps(word).tobytes()
        # Out-of-vocabulary characters fall back to one token per byte and never merge.
        steps = array.array("h")
        for in_vocab, run in itertools.groupby(word, self._alphabet.__contains__):
            text = "".join(run)
            steps.extend(
                self._merged_steps(text)
                if in_vocab
                else [len(c.encode()) for c in text]
            )
        return steps.tobytes()

    def _merged_steps(self, word: str) -> array.array:
        is_valid_pair = self._may_follow
        last_pieces = [_NO_PIECE]
        counts = [0]
        steps = array.array("h")
        for end, (piece, length) in self._automaton.iter(word):
            if end == len(steps) and is_valid_pair(last_pieces[-length], piece):
                count = counts[-length] + 1
                steps.append(count - counts[-1])
                counts.append(count)
                last_pieces.append(piece)
        if len(steps) != len(word):
            raise ValueError(
                f"the model does not encode {word[:40]!r} by merging pairs"
            )
        return steps

    @functools.cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(text for text in self._pieces.values() if len(text) == 1)

    @functools.cached_property
    def _may_follow(self) -> Callable[[int, int], bool]:
        model, pieces = self._model, self._pieces
        barrier_len = len(model.encode(_BARRIER))

        @functools.lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(previous: int, piece: int) -> bool:
            pair = [piece] if previous == _NO_PIECE else [previous, piece]
            return (
                model.encode(_BARRIER + "".join(pieces[p] for p in pair))[barrier_len:]
                == pair
            )

        return is_valid_pair

    @functools.cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @functools.cached_property
    def _pieces(self) -> dict[int, str]:
        model = self._model
        return {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ")
            for piece in range(len(model))
            if not (
                model.is_byte(piece)
                or model.is_control(piece)
                or model.is_unknown(piece)
            )
        }

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds all pieces ending at each position of a word."""
        automaton = ahocorasick.Automaton()
        for piece, text in self._pieces.items():
            automaton.add_word(text, (piece, len(text)))
        automaton.make_automaton()
        return automaton

    @functools.cached_property
    def _separates(self) -> np.ndarray:
        """Lookup table flagging byte pairs that never occur within a piece or a character."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        encoded = (text.encode() for text in self._pieces.values())
        left_bytes, right_bytes = zip(
            *{pair for text in encoded for pair in zip(text, text[1:])}
        )
        table[left_bytes, right_bytes] = False
        return table.ravel()

    @functools.cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(lambda words: map(self._word_steps, words))
