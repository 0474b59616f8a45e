r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that encodes the pattern's lookahead, and each class defines a
transition function of a small finite-state machine. Function composition is associative, so the state at every
position can be computed with a vectorized parallel prefix scan (Hillis and Steele, 1986).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. The last whitespace before other text is LEADING_BLANK if it is U+0020, otherwise LONE_SPACE.
# An apostrophe that can start a one- or two-letter contraction suffix is SHORT_SUFFIX or LONG_SUFFIX respectively.
LETTER, NUMBER, SYMBOL, SPACE, LEADING_BLANK, LONE_SPACE, SHORT_SUFFIX, LONG_SUFFIX = (
    _CLASSES
) = range(8)

# States. The first four mean "inside a run of the character class with the same value".
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_SYMBOLS,
    IN_SPACES,
    BETWEEN,
    AFTER_BLANK,
    ONE_MORE,
    TWO_MORE,
) = _STATES = range(8)

_SUFFIXES = {SHORT_SUFFIX: ("s", "t", "m", "d"), LONG_SUFFIX: ("re", "ve", "ll")}


def find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each piece, followed by the final end offset. Texts must be valid UTF-8."""
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    classes = _apply_lookahead(
        _classify_code_points(code_points), code_points, is_text_start
    )
    prev_states = np.roll(_scan(classes, is_text_start[:-1]), 1)
    prev_states[is_text_start[:-1]] = BETWEEN
    return byte_offsets[
        np.append(_BEGINS_PIECE.take(prev_states * len(_CLASSES) + classes), True)
    ]


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of the given class, and whether that code point starts a piece."""
    if char_class == LETTER and state in (ONE_MORE, TWO_MORE):
        return (BETWEEN if state == ONE_MORE else ONE_MORE), False
    if char_class in _SUFFIXES:
        if state in (IN_SYMBOLS, AFTER_BLANK):
            return IN_SYMBOLS, False
        return (ONE_MORE if char_class == SHORT_SUFFIX else TWO_MORE), True
    if char_class in (LEADING_BLANK, LONE_SPACE):
        return (AFTER_BLANK if char_class == LEADING_BLANK else BETWEEN), True
    return char_class, state not in (char_class, AFTER_BLANK)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the transition functions of all class sequences. Function `s` is the constant function for state `s`.

    Returns each class's function ID and a composition table, where entry `[f, g]` applies `f` and then `g`.
    """
    class_functions = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + class_functions)
    )
    for first in functions:
        functions += {
            tuple(second[state] for state in first) for second in class_functions
        }.difference(functions)
    composed = [
        [
            functions.index(tuple(second[state] for state in first))
            for second in functions
        ]
        for first in functions
    ]
    return np.array(
        [functions.index(function) for function in class_functions], np.int16
    ), np.array(composed, np.int16)


_CLASS_FUNCTIONS, _COMPOSED = _build_transition_tables()
_BEGINS_PIECE = np.array(
    [
        [_transition(state, char_class)[1] for char_class in _CLASSES]
        for state in _STATES
    ]
)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as a letter, number, space or symbol using Arrow's Unicode tables."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    characters = pa.array(map(chr, distinct.tolist()), pa.string())
    # Arrow treats the separators U+001C to U+001F as whitespace, but Unicode's White_Space property does not.
    is_space = np.asarray(pc.utf8_is_space(characters)) & (
        (distinct < 0x1C) | (distinct > 0x1F)
    )
    conditions = [
        np.asarray(pc.utf8_is_alpha(characters)),
        np.asarray(pc.utf8_is_numeric(characters)),
        is_space,
    ]
    lookup[distinct] = np.select(conditions, [LETTER, NUMBER, SPACE], SYMBOL)
    return lookup.take(code_points)


def _apply_lookahead(
    classes: np.ndarray, code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Reclassify whitespace and apostrophes based on the characters that follow them in the same text."""
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    classes[last_spaces] = np.where(
        code_points[last_spaces] == ord(" "), LEADING_BLANK, LONE_SPACE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for char_class, suffixes in _SUFFIXES.items():
        for suffix in suffixes:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[
                    ~is_text_start[starts + offset]
                    & (code_points.take(starts + offset, mode="clip") == ord(letter))
                ]
            classes[starts] = char_class
    return classes


def _scan(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Compute the state after each code point, doubling the scan stride until every function is constant."""
    functions = _CLASS_FUNCTIONS.take(classes)
    functions[is_text_start] = _COMPOSED[BETWEEN, functions[is_text_start]]
    stride = 1
    while functions.max(initial=0) >= len(_STATES):
        functions[stride:] = _COMPOSED.take(
            functions[:-stride] * len(_COMPOSED) + functions[stride:]
        )
        stride *= 2
    return functions
