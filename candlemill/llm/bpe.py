"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

Words repeat thousands of times in a corpus, so Spark splits and counts them and each distinct word
is tokenized once. Two joins then map the token ids back to their positions. The most frequent
words, up to a fixed byte budget, use a map-side broadcast join, which keeps all hot keys out of
the shuffle. The remaining words, a few percent of all positions, use a shuffle join. For that
join, documents are shuffled as compressed word indices, a third of the size of their text.

Ids are little-endian unsigned 32-bit integers in a binary column; `unpack_ids` unpacks them.
"""

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from candlemill.llm import arrays
from candlemill.llm.arrays import Batches, Words
from candlemill.llm.corpus import broadcast_with_code, stored, select_texts
from candlemill.llm.vocabulary import Vocabulary
from candlemill.sources.scratch import short_lived_tables

BROADCAST_BYTES = 32 * 2**20

# Per-word overhead in the broadcast, in addition to the word's text and ids.
_ENTRY_BYTES = 8
_LOOKUP_BYTES = 4 * 2**20
_WORDS_PER_BATCH = 2**18
_PROBE_TEXT = " It's 20.5  °C,\n\nsaid O'Neil \t(twice). "
_DOC_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"


@dataclass(frozen=True)
class _Splitter:
    """A word-splitting strategy: a regex for Spark and an equivalent function for Arrow arrays."""

    boundary: str
    split: Callable[[pa.Array], Words]


# A tokenizer either drops whitespace or treats a space as the start of the next word.
_SPLITTERS = (
    _Splitter(r"[ \t\n\x0B\f\r]+", Words.between_whitespace),
    _Splitter(r"(?<=[!-~])(?= )", Words.before_spaces),
)


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` in the documents with its ``count`` and token ``ids``.

    Raises `ValueError` if the tokenizer does not encode words independently of each other.
    """
    vocabulary = broadcast_with_code(docs.sparkSession, Vocabulary(tokenizer_path))

    def encode_words(batches: Batches) -> Batches:
        for batch in batches:
            ids = vocabulary.value.encode_each(batch["word"].to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    words = F.explode(F.split("text", _select_splitter(tokenizer_path).boundary))
    counts = select_texts(docs).select(words.alias("word")).groupBy("word").count()
    return counts.mapInArrow(encode_words, "word string, count bigint, ids binary")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    as_array: bool = False,
) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``ids``, without adding special tokens.

    Rows are encoded independently, even if ``doc_id`` is duplicated or null. Empty or null text
    produces no ids. ``broadcast_bytes`` affects only the query plan, not the result.

    With ``as_array``, ids are returned in the format of `unpack_ids` by the Python worker that
    assembles them. Unpacking them afterwards costs a second worker, and its memory, per task.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    keyed_docs = select_texts(docs).select(doc_key, "text")
    with short_lived_tables(docs.sparkSession) as scratch:
        word_table = stored(build_word_table(docs, tokenizer_path), scratch)
        is_common = F.col("count") >= _find_min_broadcast_count(
            word_table, broadcast_bytes
        )
        common_words, common_ids = _broadcast_common_words(
            word_table.filter(is_common), tokenizer_path
        )
        arrays.release_memory()

        rare_schema = f"{_DOC_SCHEMA}, position int, word string"
        rare_words = keyed_docs.mapInArrow(
            lambda batches: common_words.value.others(batches), rare_schema
        )
        rare_ids = stored(
            rare_words.join(word_table.filter(~is_common), "word").drop(
                "word", "count"
            ),
            scratch,
        )
        by_doc = rare_ids.groupBy("doc").agg(
            F.collect_set(F.struct("position", "ids")).alias("rare")
        )
        rare_ids_by_doc = stored(by_doc)

    indexed_schema = f"{_DOC_SCHEMA}, n_words bigint, numbers binary"
    output_schema = (
        f"doc_id bigint, n_tokens bigint, ids {'array<int>' if as_array else 'binary'}"
    )
    # Force a sort-merge join even if the rare words are small enough to broadcast. Without the
    # shuffle, word indexing and id assembly would run in one task, holding a Python worker for each.
    return (
        keyed_docs.mapInArrow(
            lambda batches: common_words.value.number(batches), indexed_schema
        )
        .join(rare_ids_by_doc.hint("merge"), "doc", "left")
        .select("doc.doc_id", "n_words", "numbers", "rare")
        .mapInArrow(
            lambda batches: common_ids.value.place_ids(batches, as_array), output_schema
        )
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and ``text``.

    The piece table is only as large as the vocabulary, so it is broadcast and hash-joined with the
    ids map-side, avoiding a shuffle. Special tokens are included in the output. Out-of-vocabulary
    ids are skipped, and null ids produce empty ids and empty text.
    """
    vocabulary = Vocabulary(tokenizer_path)
    # A loaded tokenizer is much larger than its pieces, so broadcast it only if it has a decoder.
    has_decoder = vocabulary.tokenizer.decoder is not None
    lookup = broadcast_with_code(
        encoded.sparkSession, (vocabulary.pieces, vocabulary if has_decoder else None)
    )

    def decode_batches(batches: Batches) -> Batches:
        pieces, decoder_vocabulary = lookup.value
        decoder = decoder_vocabulary.tokenizer.decoder if has_decoder else None
        arrays.release_memory()
        for batch in arrays.split_batches_by_bytes(batches, "ids"):
            data, offsets = arrays.contents(batch["ids"])
            matches = pc.index_in(data.view("<u4"), pieces["id"])
            bounds = arrays.sizes_to_offsets(np.asarray(matches.is_valid()))[
                offsets // 4
            ]
            tokens = pa.ListArray.from_arrays(
                bounds, pieces["piece"].take(matches.drop_null())
            )
            if decoder is None:
                decoded = pc.binary_join(tokens, " ")
            else:
                decoded = pa.array(map(decoder.decode, tokens.to_pylist()), pa.string())
            yield batch.append_column("text", decoded)

    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    return df.mapInArrow(decode_batches, "doc_id bigint, ids binary, text string")


def unpack_ids(ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array. Null becomes an empty array."""
    return F.arrow_udf(_unpack_ids_arrow, ArrayType(IntegerType()))(
        F.coalesce(ids, F.lit(b""))
    )


def _unpack_ids_arrow(ids: pa.Array) -> pa.Array:
    data, offsets = arrays.contents(ids)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


def _select_splitter(tokenizer_path: str) -> _Splitter:
    vocabulary = Vocabulary(tokenizer_path)
    expected = b"".join(vocabulary.encode_each([_PROBE_TEXT]))
    for splitter in _SPLITTERS:
        if (
            b"".join(vocabulary.encode_each(re.split(splitter.boundary, _PROBE_TEXT)))
            == expected
        ):
            return splitter
    raise ValueError("this tokenizer does not encode words independently of each other")


def _find_min_broadcast_count(word_table: DataFrame, max_bytes: int) -> int:
    """Return a count threshold such that all words at or above it fit in ``max_bytes``.

    The threshold is computed from a log-scale histogram with a few hundred buckets.
    """
    size = F.octet_length("word") + F.octet_length("ids") + _ENTRY_BYTES
    buckets = word_table.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.max("count"), F.sum(size)
    )
    for _, max_count, bucket_bytes in sorted(buckets.collect(), reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return max_count + 1
    return 1


@dataclass(frozen=True)
class _CommonWords:
    """Broadcast lookup of the most frequent words. Indices start at 1; 0 marks a rare word."""

    split: Callable[[pa.Array], Words]
    words: pa.StringArray

    def others(self, batches: Batches) -> Batches:
        """Emit one row per occurrence of a rare word."""
        for doc_keys, words, word_indices in self._look_up(batches):
            rare_positions = np.flatnonzero(word_indices == 0)
            row_indices = np.searchsorted(words.offsets, rare_positions, "right") - 1
            yield pa.record_batch(
                {
                    "doc": doc_keys.take(row_indices),
                    "position": (rare_positions - words.offsets[row_indices]).astype(
                        np.int32
                    ),
                    "word": words.vocabulary.take(words.codes[rare_positions]),
                }
            )

    def number(self, batches: Batches) -> Batches:
        """Compress each document's word indices by byte plane, as high bytes are mostly zero."""
        codec = pa.Codec("zstd")
        for doc_keys, words, word_indices in self._look_up(batches):
            byte_planes = word_indices.view(np.uint8).reshape(-1, 4).T
            compressed = [
                codec.compress(byte_planes[:, start:stop].tobytes(), asbytes=True)
                for start, stop in itertools.pairwise(words.offsets)
            ]
            word_counts = np.diff(words.offsets)
            yield pa.record_batch(
                {"doc": doc_keys, "n_words": word_counts, "numbers": compressed}
            )

    def _look_up(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, Words, np.ndarray]]:
        # A reused worker has already freed the tokenizer, but its allocator still holds the pages.
        arrays.release_memory()
        for batch in arrays.split_batches_by_bytes(
            batches, "text", max_bytes=_LOOKUP_BYTES
        ):
            words = self.split(batch["text"])
            word_indices = (
                arrays.find_indices(self.words, words.vocabulary).astype(np.int32) + 1
            )
            yield batch["doc"], words, word_indices[words.codes]
        arrays.release_memory()


@dataclass(frozen=True)
class _CommonIds:
    """Token ids in `_CommonWords` order, broadcast separately because no task needs both."""

    ids: pa.BinaryArray

    def place_ids(self, batches: Batches, as_array: bool) -> Batches:
        """Merge the token ids of common and ``rare`` words in document order."""
        arrays.release_memory()
        for input_batch in batches:
            for batch in arrays.split_batch(
                input_batch, input_batch["n_words"].to_numpy(), _WORDS_PER_BATCH
            ):
                data, offsets = self._ids_in_order(batch)
                packed = arrays.from_byte_buffer(data, offsets, pa.binary())
                ids = _unpack_ids_arrow(packed) if as_array else packed
                n_tokens = np.diff(offsets) // 4
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
                )

    def _ids_in_order(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        codec = pa.Codec("zstd")
        word_counts = batch["n_words"].to_numpy()
        byte_planes = [
            np.frombuffer(codec.decompress(compressed, 4 * n_words), np.uint8)
            .reshape(4, n_words)
            .T
            for compressed, n_words in zip(batch["numbers"].to_pylist(), word_counts)
        ]
        indices = np.concatenate(byte_planes).ravel().view(np.int32) - 1
        word_offsets = arrays.sizes_to_offsets(word_counts)

        is_common = indices >= 0
        common_ids = self.ids.take(indices[is_common])
        indices[is_common] = np.arange(len(common_ids))

        rare = batch["rare"].flatten()
        rare_counts = pc.list_value_length(batch["rare"]).fill_null(0).to_numpy()
        rare_positions = (
            np.repeat(word_offsets[:-1], rare_counts)
            + rare.field("position").to_numpy()
        )
        indices[rare_positions] = len(common_ids) + np.arange(len(rare))
        # A position unmatched by both joins keeps index -1, which makes take() raise.
        data, offsets = arrays.contents(
            pa.concat_arrays([common_ids, rare.field("ids")]).take(indices)
        )
        return data, offsets[word_offsets]


def _broadcast_common_words(
    word_table: DataFrame, tokenizer_path: str
) -> list[Broadcast]:
    """Broadcast the given word table rows as `_CommonWords` and `_CommonIds`."""
    by_count = word_table.toArrow().sort_by([("count", "descending")])
    words, ids = (by_count[name].combine_chunks() for name in ("word", "ids"))
    del by_count
    lookups = _CommonWords(_select_splitter(tokenizer_path).split, words), _CommonIds(
        ids
    )
    return [broadcast_with_code(word_table.sparkSession, lookup) for lookup in lookups]
