"""Normalise texts into templates by replacing numbers, units and names with typed placeholders.

"Tom walks 3 miles" and "Ada walks 12.5 km" both become ``<name> walks <number> <unit>``. Case and
punctuation are ignored. Names are detected as capitalised words other than function words, so
changing a text's case changes its names. Each text therefore has three `VIEWS`, ranging from all
placeholders to none. The last view also handles texts that consist mostly of numbers.
"""

import enum
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm import arrays
from candlemill.llm.arrays import Words


class Slot(enum.IntEnum):
    """Word types. A slot value stores its type in the two lowest bits."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


# Each view replaces the non-literal types up to and including this one with placeholders.
VIEWS = (Slot.NAME, Slot.UNIT, Slot.LITERAL)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units matched anywhere, with an optional plural "s": currency, length, mass, volume, time, other.
UNITS = """
    $ € £ ¥ dollar euro cent pound yen
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre mm cm km
    inch inches foot feet yard mile
    milligram gram kilogram tonne ton ounce mg kg lb oz
    milliliter millilitre liter litre gallon pint cup ml
    second minute hour day week month year
    % ° percent degree mph kph
""".split()

# Abbreviations treated as units only when they directly follow a number.
UNITS_AFTER_NUMBERS = "m g l s h t ft mi min sec hr hrs usd eur".split()

# English words that often start a sentence. They are not treated as names when capitalised.
FUNCTION_WORDS = """
    a an the this that these those each every all some any no i you he she it we they there
    his her its our their my your what which who whom whose when where why how
    is are was were do does did can could will would should has have had
    and but or if then so because after before while in on at of for from to by with as
    calculate compute determine explain find given let show solve suppose write
""".split()

_LETTER, _DIGIT, _SIGN = 1, 2, 3


@dataclass(frozen=True)
class Templates:
    """The hash and `Slot` type of each word in a batch of texts, stored as a ragged array."""

    hashes: np.ndarray
    types: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Split texts into runs of letters, digits and unit symbols, and classify each run."""
        data, offsets = arrays.contents(texts)
        words = Words.from_runs(data, offsets, _byte_classes(data))
        normalised = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
        normalised = pc.replace_substring(normalised, "ß", "ss")

        def is_in(values: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(normalised, pa.array(values)))

        conditions = {
            Slot.NUMBER: np.asarray(
                pc.utf8_is_numeric(pc.utf8_slice_codeunits(normalised, 0, 1))
            )
            | is_in(NUMBER_WORDS),
            Slot.UNIT: is_in([*UNITS, *(f"{unit}s" for unit in UNITS)]),
            Slot.NAME: np.asarray(pc.utf8_is_title(words.vocabulary))
            & ~is_in(FUNCTION_WORDS),
        }
        types = np.select(list(conditions.values()), list(conditions)).astype(np.uint8)[
            words.codes
        ]
        after_number = np.setdiff1d(
            np.flatnonzero(types == Slot.NUMBER) + 1, words.offsets
        )
        types[after_number[is_in(UNITS_AFTER_NUMBERS)[words.codes[after_number]]]] = (
            Slot.UNIT
        )
        return cls(arrays.hash_strings(normalised)[words.codes], types, words.offsets)

    def is_placeholder(self, view: Slot) -> np.ndarray:
        """Return a mask of the words that ``view`` replaces with placeholders."""
        return (self.types != Slot.LITERAL) & (self.types <= view)

    def window_hashes(self, view: Slot, width: int) -> np.ndarray:
        """Return the signed hash of the template window starting at each word."""
        placeholders = np.flatnonzero(self.is_placeholder(view))
        hashes = self.hashes.copy()
        hashes[placeholders] = arrays.splitmix64(
            self.types[placeholders].astype(np.uint64)
        )
        return arrays.window_hashes(hashes, width).view(np.int64)

    def slots(self, view: Slot, width: int, starts: np.ndarray) -> pa.ListArray:
        """Return the type-tagged hashes of the words replaced by placeholders in each window."""
        word_indices = starts[:, None] + np.arange(width)
        is_slot = self.is_placeholder(view)[word_indices]
        slot_indices = word_indices[is_slot]
        values = (self.hashes[slot_indices] << 2 | self.types[slot_indices]).view(
            np.int64
        )
        return pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(is_slot.sum(axis=1)), values
        )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in "%°":
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], 0)


_ASCII_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(128)] * 2, np.uint8
)


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the class of its character. The input must be valid UTF-8."""
    classes = _ASCII_CLASSES.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    distinct_classes = np.array(
        [_character_class(chr(code)) for code in distinct], np.uint8
    )
    classes[non_ascii] = distinct_classes[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]

    # Treat a period or comma between digits as part of the number.
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[between_digits[np.isin(data[between_digits], list(b".,"))]] = _DIGIT
    return classes
