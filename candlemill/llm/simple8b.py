"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each word has a 4-bit selector in its top bits, which divides the other 60 into equal-width slots.
A slot stores its id plus one. Zero is an escape marker: the id is the next entry in a separate
list, so a rare large id does not widen neighbouring slots. Zero-width slots always represent id 0,
which compresses runs of padding.

Words never span blocks of `BLOCK_IDS` ids, and each block's word and escape offsets are recorded.
Packing can therefore be vectorised across blocks, and any range can be unpacked independently.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 960

# Slots per word and bits per slot for each of the 16 selectors.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

# Sentinel bit width, too large for any selector, inserted after the last id of each block.
_BLOCK_END = 255


@dataclass(frozen=True)
class Packed:
    """Packed token ids. Both offset arrays have one entry per block, plus an end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the blocks needed."""
        first = start // BLOCK_IDS
        last = -(-stop // BLOCK_IDS)
        words = self.words[self.word_offsets[first] : self.word_offsets[last]]
        selectors = (words >> 60).astype(np.uint8)
        counts = SLOT_COUNTS[selectors]
        word_starts = np.cumsum(counts) - counts
        slots = np.ones(counts.sum(), np.uint64)
        for word_indices, count, bits in _layouts(selectors):
            starts = word_starts[word_indices]
            values = words[word_indices]
            for slot in range(count):
                slots[starts + slot] = values >> (slot * bits) & (2**bits - 1)
        ids = (slots - 1).astype("<u4")
        ids[slots == 0] = self.escapes[
            self.escape_offsets[first] : self.escape_offsets[last]
        ]
        return ids[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


def pack(ids: np.ndarray) -> Packed:
    """Pack unsigned 32-bit ids, fitting as many as possible into each word."""
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    slots = ids.astype(np.uint64) + 1
    widths = np.frexp(slots)[1].astype(np.uint8)
    widths[ids == 0] = 0
    escape_indices = np.flatnonzero(
        widths > _optimal_slot_width(widths, 8 * escape_dtype.itemsize)
    )
    slots[escape_indices], widths[escape_indices] = 0, 1

    word_starts, selectors = _choose_words(widths)
    words = selectors.astype(np.uint64) << 60
    for word_indices, count, bits in _layouts(selectors):
        starts = word_starts[word_indices]
        words[word_indices] |= sum(
            slots[starts + slot] << (slot * bits) for slot in range(count)
        )

    block_starts = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    return Packed(
        words.astype("<u8", copy=False),
        np.searchsorted(word_starts, block_starts).astype("<u4"),
        np.searchsorted(escape_indices, block_starts).astype("<u4"),
        ids[escape_indices].astype(escape_dtype),
    )


def _optimal_slot_width(widths: np.ndarray, escape_bits: int) -> int:
    """Return the slot width that minimises the encoded size when all wider ids are escaped."""
    n_wider = len(widths) - np.cumsum(np.bincount(widths, minlength=61))
    bits = SLOT_BITS[SLOT_BITS > 0]
    counts = SLOT_COUNTS[SLOT_BITS > 0]
    return int(bits[np.argmin(64 * len(widths) / counts + escape_bits * n_wider[bits])])


def _choose_words(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, chosen greedily in all blocks at once."""
    block_ends = np.append(np.arange(BLOCK_IDS, len(widths), BLOCK_IDS), len(widths))
    delimited_widths = np.insert(widths, block_ends, _BLOCK_END)
    # If a selector fits, so do all with fewer slots, so counting those that fit gives the densest.
    best_selectors = np.full(len(delimited_widths), 15, np.uint8)
    max_widths = delimited_widths.copy()
    for selector in range(14, -1, -1):
        extra_slots = SLOT_COUNTS[selector] - SLOT_COUNTS[selector + 1]
        max_widths[:-extra_slots] = np.maximum(
            max_widths[:-extra_slots], max_widths[extra_slots:]
        )
        best_selectors -= max_widths <= SLOT_BITS[selector]

    is_word_start = np.zeros(len(delimited_widths), bool)
    cursors = np.arange(0, len(delimited_widths), BLOCK_IDS + 1)
    while len(cursors := cursors[delimited_widths[cursors] != _BLOCK_END]):
        is_word_start[cursors] = True
        cursors = cursors + SLOT_COUNTS[best_selectors[cursors]]
    word_starts = np.flatnonzero(is_word_start)
    return word_starts - word_starts // (BLOCK_IDS + 1), best_selectors[word_starts]


def _layouts(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, slot count, bits per slot) for each non-zero-width selector in use."""
    used = np.flatnonzero((np.bincount(selectors, minlength=16) > 0) & (SLOT_BITS > 0))
    return [
        (np.flatnonzero(selectors == s), int(SLOT_COUNTS[s]), int(SLOT_BITS[s]))
        for s in used
    ]
