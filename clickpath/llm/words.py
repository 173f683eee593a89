"""Words of many texts as 64-bit hashes, computed with numpy.

Texts are looked at as UTF-8 bytes.  Every splitting rule used here only names
ASCII characters, so a table of 256 flags says which bytes belong to words, and
letters outside ASCII need no decoding.  Texts are handled in blocks of about a
megabyte, so that short texts share the cost of each numpy call; a longer text
is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Words are runs of anything but the ASCII white space characters.
BETWEEN_SPACES = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

#: Words are runs of lower-case ASCII letters, digits and non-ASCII characters.
LETTERS_AND_DIGITS = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(1 << n.bit_length(), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def hashed_words(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word."""
    inside = in_word[data]
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside
    edges = np.flatnonzero(np.diff(flags))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    return starts, mix(np.add.reduceat(letters * _powers_up_to(int(lengths.max()))[place], offsets))


def blocks(texts: Sequence[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut the texts into runs of whole texts of about ``size`` bytes: first and end index."""
    first = held = 0
    for k, text in enumerate(texts):
        held += len(text) + 1
        if held >= size:
            yield first, k + 1
            first, held = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def word_blocks(
    texts: Sequence[bytes], in_word: np.ndarray = BETWEEN_SPACES, lower: bool = True
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield blocks as (index of the first text, word hashes, splits).

    The words of text ``k`` of a block are ``hashes[splits[k]:splits[k + 1]]``,
    in order.  Equal words have equal hashes on every machine.
    """
    for first, end in blocks(texts):
        block = texts[first:end]
        data = np.frombuffer(b"\n".join(block), np.uint8)
        starts, hashes = hashed_words(LOWER[data] if lower else data, in_word)
        begins = np.cumsum([0] + [len(x) + 1 for x in block])
        yield first, hashes, np.searchsorted(starts, begins)


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words; the order of words counts."""
    n = len(words) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for many values, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def per_text(values: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given one value for each word."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[splits])
