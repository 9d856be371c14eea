r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

BPE merges never cross a pre-token boundary. The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, and each class defines a transition function of a small DFA.
Function composition is associative, so a parallel prefix scan computes the state at every position at once.
"""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The first four classes depend only on the code point; the rest need lookahead. LAST_SPACE and LAST_BLANK end a
# whitespace run that is followed by more text. SHORT_QUOTE and LONG_QUOTE start a one- or two-letter contraction.
Kind = IntEnum(
    "Kind",
    "SYMBOL LETTER NUMBER BLANK LAST_SPACE LAST_BLANK SHORT_QUOTE LONG_QUOTE",
    start=0,
)
State = IntEnum(
    "State", "BETWEEN SYMBOLS LETTERS NUMBERS BLANKS SPACE ONE_TO_GO TWO_TO_GO", start=0
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Maximum number of code points needed to classify a code point, including itself.
_LOOKAHEAD = 1 + max(map(len, _CONTRACTIONS))

# The code points with Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def _transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new pre-token."""
    if kind is Kind.LETTER and state in (State.ONE_TO_GO, State.TWO_TO_GO):
        return State.BETWEEN if state is State.ONE_TO_GO else State.ONE_TO_GO, False
    if kind in (Kind.SHORT_QUOTE, Kind.LONG_QUOTE) and state not in (
        State.SYMBOLS,
        State.SPACE,
    ):
        return State.ONE_TO_GO if kind is Kind.SHORT_QUOTE else State.TWO_TO_GO, True
    if kind in (Kind.LAST_SPACE, Kind.LAST_BLANK):
        return State.SPACE if kind is Kind.LAST_SPACE else State.BETWEEN, True
    if kind is Kind.BLANK:
        return State.BLANKS, state is not State.BLANKS
    run_state = {Kind.LETTER: State.LETTERS, Kind.NUMBER: State.NUMBERS}.get(
        kind, State.SYMBOLS
    )
    return run_state, state not in (run_state, State.SPACE)


class Pretokenizer:
    """The pre-tokenization DFA, compiled to lookup tables.

    Every possible composition of transition functions has an integer id. Constant functions come first, so an id
    below the number of states identifies both a function that ignores its input state and the state it returns.
    """

    def __init__(self):
        transitions = [
            tuple(_transition(state, kind)[0] for state in State) for kind in Kind
        ]
        functions = list(
            dict.fromkeys([*((state,) * len(State) for state in State), *transitions])
        )
        for function in functions:
            functions.extend(
                sorted(
                    {_compose(function, transition) for transition in transitions}
                    - set(functions)
                )
            )
        self._states = len(State)
        self._function = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self._composed = np.array(
            [[functions.index(_compose(f, g)) for g in functions] for f in functions],
            np.uint8,
        )
        self._begins = np.array(
            [[_transition(state, kind)[1] for kind in Kind] for state in State]
        )

        self._kind = np.full(0x110000, Kind.SYMBOL, np.uint8)
        for code_points in np.array_split(np.r_[0:0xD800, 0xE000:0x110000], 32):
            characters = pa.array(list(map(chr, code_points.tolist())))
            self._kind[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = (
                Kind.LETTER
            )
            self._kind[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
                Kind.NUMBER
            )
        self._kind[_WHITE_SPACE] = Kind.BLANK

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-token, for the UTF-8 texts in ``data`` delimited by ``offsets``."""
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        text_bounds = np.searchsorted(byte_offsets, offsets)
        kinds = self._classify(code_points, text_bounds)

        text_starts = text_bounds[text_bounds < len(code_points)]
        scan = self._function.take(kinds)
        scan[text_starts] = self._composed[State.BETWEEN, scan[text_starts]]
        stride = 1
        while scan.max(initial=0) >= self._states:
            scan[stride:] = _look_up(self._composed, scan[:-stride], scan[stride:])
            stride *= 2

        prev_states = np.roll(scan, 1)
        prev_states[text_starts] = State.BETWEEN
        return byte_offsets[_look_up(self._begins, prev_states, kinds)]

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the bytes, pre-token starts and text offsets of each chunk of about ``chunk_size`` bytes.

        Chunks end on pre-token boundaries. Pre-tokens within lookahead distance of the end of the scanned window
        are deferred to the next chunk.
        """
        start, window_size = 0, chunk_size
        while start + window_size < len(data):
            end = start + window_size
            while data[end] & 0xC0 == 0x80:
                end -= 1
            pretoken_starts = self.piece_starts(
                data[start:end], offsets.clip(start, end) - start
            )
            if len(pretoken_starts) <= _LOOKAHEAD:
                window_size *= 2
                continue
            end = start + pretoken_starts[-_LOOKAHEAD]
            yield data[start:end], pretoken_starts[:-_LOOKAHEAD], offsets.clip(
                start, end
            ) - start
            start, window_size = end, chunk_size
        tail_offsets = offsets.clip(start) - start
        yield data[start:], self.piece_starts(data[start:], tail_offsets), tail_offsets

    def _classify(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the character class of each code point. Lookahead never crosses a text boundary."""
        kinds = self._kind.take(code_points)
        is_whitespace = kinds == Kind.BLANK.value
        run_ends = is_whitespace & ~np.roll(is_whitespace, -1)
        run_ends[text_bounds[text_bounds > 0] - 1] = False
        run_ends = np.flatnonzero(run_ends)
        kinds[run_ends] = np.where(
            code_points[run_ends] == ord(" "), Kind.LAST_SPACE, Kind.LAST_BLANK
        )

        quotes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_bounds[np.searchsorted(text_bounds, quotes, "right")] - quotes
        )
        for suffix in _CONTRACTIONS:
            matches = quotes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            kinds[matches] = Kind.SHORT_QUOTE if len(suffix) == 1 else Kind.LONG_QUOTE
        return kinds


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows * np.uint16(table.shape[1]) + columns)
