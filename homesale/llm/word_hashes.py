"""Split texts into words and hash each one, for whole Arrow batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_BLANKS = np.frombuffer(b" \t\n\x0b\f\r", np.uint8)
_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_VALUES[_BLANKS] = 0
_LETTER_VALUES = _VALUES.copy()  # only ASCII letters, digits and other alphabets belong to words
_LETTER_VALUES[[i for i in range(128) if not chr(i).isalnum()]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread number for each pair of numbers."""
    x = (a ^ (b * _BASE + (b >> np.uint64(29)))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, letters_only: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For successive runs of texts: hashes of all their words, and each text's number of words.

    Words are runs of characters other than space, tab and line breaks, or with ``letters_only`` of
    ASCII letters, digits and non-ASCII characters. Null is an empty text.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        yield _hash_words((_LETTER_VALUES if letters_only else _VALUES)[data[offsets[first]:offsets[last]]], bounds)
        first = last


def _hash_words(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins = values != 0
    after_word = np.concatenate([[False], begins[:-1]])[:len(values)]
    after_word[bounds[bounds < len(values)]] = False
    starts = np.flatnonzero(begins & ~after_word)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    gaps = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, gaps)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(gaps.max(), _BASE)]), dtype=np.uint64)
    sums = np.add.reduceat(values[starts[0]:] * powers[place], starts - starts[0])
    return mixed(sums, sums >> np.uint64(7)), counts
