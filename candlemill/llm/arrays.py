"""Vectorised operations on the Arrow batches that Spark passes to a task.

A ragged array is flat values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that batches of very short texts are also bounded.
_ROW_BYTES = 1024


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = build_byte_lookup(b" \t\n\v\f\r")


def split_batches_by_bytes(
    batches: Batches, *columns: str, max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches to about ``max_bytes`` across ``columns``. Oversized rows are not split."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        yield from split_batch(batch, sizes + _ROW_BYTES, max_bytes)


def split_batch(batch: pa.RecordBatch, sizes: np.ndarray, max_size: int) -> Batches:
    """Split a batch into slices whose total size, excluding the last row, is below ``max_size``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_size, prepend=-1)
    )
    for start, stop in itertools.pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Return freed memory still held by this process's allocators to the OS."""
    pa.default_memory_pool().release_unused()
    # Arrow only trims its default pool, regardless of which pool is called, so call glibc directly.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), sums.dtype)
    result[is_nonempty] = sums
    return result


def contents(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from the raw bytes of each row of a ragged array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def find_indices(table: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index of each key in ``table``, or -1 if it is missing.

    Keys must be distinct. The hash table is built only from the keys, not the larger ``table``.
    """
    matches = pc.index_in(table, keys)
    indices = np.full(len(keys), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = contents(strings)
    return splitmix64(
        row_sums(splitmix64(places(offsets).view(np.uint64) << 8 | data), offsets)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each index, truncated at the array's end."""
    combined = hashes.copy()
    for step, factor in enumerate(
        splitmix64(np.arange(1, width, dtype=np.uint64)) | 1, start=1
    ):
        combined[:-step] += hashes[step:] * factor
    return splitmix64(combined)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each window of ``width`` values that fits within one row."""
    row_ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(width, offsets[-1] + width) <= row_ends)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words per text, as a ragged array of ``codes`` into ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_whitespace(cls, strings: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = contents(strings)
        return cls.from_runs(data, offsets, ~WHITESPACE.take(data))

    @classmethod
    def before_spaces(cls, strings: pa.Array) -> "Words":
        """Split texts before each space that follows a visible ASCII character."""
        data, offsets = contents(strings)
        is_boundary = data == ord(" ")
        is_boundary[1:] &= (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        return cls.from_cuts(data, offsets, is_boundary)

    @classmethod
    def from_cuts(
        cls, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> "Words":
        """Split texts before each byte flagged in ``is_boundary``, without dropping any bytes."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = from_byte_buffer(data, bounds, pa.string()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    @classmethod
    def from_runs(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> "Words":
        """Split texts into runs of bytes of the same class, dropping bytes of class zero."""
        in_word = byte_classes != 0
        is_run_start = np.ones(len(data), bool)
        is_run_start[1:] = byte_classes[1:] != byte_classes[:-1]
        is_run_start[offsets[offsets < len(data)]] = True
        word_bytes = data[in_word]
        bounds = np.append(np.flatnonzero(is_run_start[in_word]), len(word_bytes))
        encoded = from_byte_buffer(word_bytes, bounds, pa.string()).dictionary_encode()
        word_offsets = np.searchsorted(np.flatnonzero(is_run_start & in_word), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values`` (one per vocabulary entry) over the words of each text."""
        return row_sums(
            word_values.cast(pa.int64()).to_numpy()[self.codes], self.offsets
        )


class PieceCache:
    """Cache that maps text pieces to bytes, computing values only on a cache miss.

    When it exceeds ``max_bytes``, all entries not used by the current batch are evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], max_bytes: int = 2**25
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def translate(self, pieces: Words) -> tuple[np.ndarray, np.ndarray]:
        """Map pieces to bytes and concatenate them per text, returning a ragged array."""
        values, offsets = contents(self._look_up(pieces.vocabulary).take(pieces.codes))
        return values, offsets[pieces.offsets]

    def _look_up(self, keys: pa.StringArray) -> pa.BinaryArray:
        indices = find_indices(self._pieces, keys)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = keys.take(misses)
        new_values = pa.array(self._compute(new_pieces.to_pylist()), pa.binary())
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._values = pa.concat_arrays([self._values, new_values])
        result = self._values.take(indices)
        if self._pieces.nbytes + self._values.nbytes > self._max_bytes:
            self._pieces, self._values = keys, result
        return result
