"""Code point decoding and Unicode character classification."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.batches import Ragged

LETTER, NUMBER, OTHER, WHITE = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


def get_character_class_table() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    bounds = np.append(find_character_starts(data), len(data))
    characters = Ragged(data, bounds).to_binary().cast(pa.string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (NUMBER, pc.utf8_is_numeric),
        (LETTER, pc.utf8_is_alpha),
    ):
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    table[_WHITE_SPACE] = WHITE
    return table


def find_character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def decode_code_points(texts: pa.Array) -> Ragged:
    """Decode each text into a row of code points."""
    utf32_bytes = str(Ragged.of_bytes(texts).values.data, "utf-8").encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )
