r"""Regex-free pre-tokenization for byte-level BPE.

The resulting pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class that encodes the limited lookahead the pattern needs. Each class
defines a transition function of a small finite automaton. Function composition is associative, so
a vectorized doubling prefix scan yields the state before every character, which determines the
pre-token boundaries.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from ebbline.llm.batches import Ragged
from ebbline.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    find_character_starts,
    get_character_class_table,
    decode_code_points,
)

# Lookahead classes: a space or other whitespace before non-whitespace, and an apostrophe starting a
# one- or two-letter contraction. The class of a text's first character is offset by _OPENING.
_LAST_SPACE, _LAST_WHITE, _SHORT_QUOTE, _LONG_QUOTE, _OPENING = range(4, 9)
_CONTRACTIONS = {_SHORT_QUOTE: ("s", "t", "m", "d"), _LONG_QUOTE: ("re", "ve", "ll")}

# States 0-3 are inside a run of that class. _LACKS_* track the letters remaining in a contraction.
_AFTER_SPACE, _BETWEEN, _LACKS_ONE, _LACKS_TWO, _STATES = range(4, 9)


def _advance_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if char_class >= _OPENING:
        return _advance_state(_BETWEEN, char_class - _OPENING)
    if char_class == LETTER and state in (_LACKS_ONE, _LACKS_TWO):
        return (_BETWEEN if state == _LACKS_ONE else _LACKS_ONE), False
    if char_class in (LETTER, NUMBER, OTHER):
        return char_class, state not in (char_class, _AFTER_SPACE)
    if char_class == WHITE:
        return WHITE, state != WHITE
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _BETWEEN), True
    if state in (OTHER, _AFTER_SPACE):
        return OTHER, False
    return (_LACKS_ONE if char_class == _SHORT_QUOTE else _LACKS_TWO), True


@dataclass(frozen=True)
class Splitter:
    """Table-driven pre-tokenizer automaton.

    Transition functions have integer ids. The id of a constant function is the state it returns.
    """

    classes: np.ndarray
    function_of_class: np.ndarray
    composition: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> "Splitter":
        """Build lookup tables from the closure of the transition functions under composition."""
        states = range(_STATES)
        class_ids = range(2 * _OPENING)
        transitions = [
            tuple(_advance_state(state, c)[0] for state in states) for c in class_ids
        ]
        functions = list(
            dict.fromkeys([(state,) * _STATES for state in states] + transitions)
        )
        while True:
            composed = [
                tuple(g[state] for state in f) for f, g in product(functions, repeat=2)
            ]
            if not (unseen := set(composed) - set(functions)):
                break
            functions += sorted(unseen)
        return cls(
            get_character_class_table(),
            np.array([*map(functions.index, transitions)], np.uint16),
            np.array([*map(functions.index, composed)], np.uint16).reshape(
                len(functions), -1
            ),
            np.array(
                [[_advance_state(state, c)[1] for c in class_ids] for state in states]
            ),
        )

    def split(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the bytes of all pre-tokens and each text's offsets into the pre-token array."""
        data = Ragged.of_bytes(texts)
        class_ids = self._classify(decode_code_points(texts))
        previous_states = np.roll(self._states(class_ids), 1)
        is_start = self.starts_piece.take(
            previous_states * self.starts_piece.shape[1] + class_ids
        )
        offsets = np.append(
            find_character_starts(data.values).compress(is_start), len(data.values)
        )
        return Ragged(data.values, offsets), np.searchsorted(offsets, data.bounds)

    def _classify(self, texts: Ragged) -> np.ndarray:
        code_points = texts.values
        non_empty = texts.lengths > 0
        class_ids = self.classes.take(code_points)
        has_next = np.ones(len(code_points), bool)
        has_next[texts.bounds[1:][non_empty] - 1] = False

        is_whitespace = class_ids == WHITE
        run_ends = np.flatnonzero(
            is_whitespace & has_next & ~np.roll(is_whitespace, -1)
        )
        class_ids[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for char_class, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                positions = apostrophes
                for letter in suffix:
                    positions = positions[has_next[positions]] + 1
                    positions = positions[code_points[positions] == ord(letter)]
                class_ids[positions - len(suffix)] = char_class
        class_ids[texts.bounds[:-1][non_empty]] += _OPENING
        return class_ids

    def _states(self, class_ids: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a prefix scan.

        Constant functions ignore earlier input, so the scan stops once every prefix is constant.
        """
        prefixes = self.function_of_class.take(class_ids)
        stride = 1
        while (prefixes >= _STATES).any():
            pair_indices = (
                prefixes[:-stride] * len(self.composition) + prefixes[stride:]
            )
            prefixes[stride:] = self.composition.take(pair_indices)
            stride *= 2
        return prefixes
