"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a run of letters and digits of the lower-cased text, in any script; white
space and marks separate words. Chinese, Japanese and Thai don't put spaces between
words, so there each character is one. A null text has no words.
All functions work on bounded slices of an Arrow batch, so that memory follows
the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
# Blocks of characters in UTF-8 by their first bytes: marks and spaces, and scripts without spaces between words.
_MARKS = [(0xE28080, 0xE281AF), (0xE38080, 0xE380BF), (0xEFB890, 0xEFB9AF), (0xEFBC80, 0xEFBC8F), (0xEFBC9A, 0xEFBCA0), (0xEFBCBB, 0xEFBD80), (0xEFBD9B, 0xEFBDA5)]
_UNSPACED = [(0xE0B880, 0xE0B9BF), (0xE38180, 0xE383BF), (0xE39080, 0xE9BFBF)]
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(kind: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hash of each window ``values[start:end]``, from one running sum over all values."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * _powers_of("base", _BASE, len(values)), out=running[1:])
    return mix((running[ends] - running[starts]) * _powers_of("inverse", _INVERSE, len(values) + 1)[starts])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string array into (first row, rows) of at most ``limit`` bytes, or one longer text; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last
    # Workers outlive their tasks: what Arrow holds in reserve would stay with each of them.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _in_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 text belong to words, and where (with one more entry) a word surely begins or has ended."""
    inside, cut = _IN_WORD[data], np.zeros(len(data) + 1, bool)
    # C2 leads marks, but for the letters ª, µ and º; × and ÷ stand among the letters after C3.
    two = np.flatnonzero((data == 0xC2) | (data == 0xC3))
    follows = data[two + 1]
    marks = two[np.where(data[two] == 0xC2, ~np.isin(follows, (0xAA, 0xB5, 0xBA)), np.isin(follows, (0x97, 0xB7)))]
    inside[marks] = inside[marks + 1] = False
    three = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    if len(three):
        code = data[three].astype(np.int64) << 16 | data[three + 1].astype(np.int64) << 8 | data[three + 2]
        for low, high in _MARKS:
            own = three[(code >= low) & (code <= high)]
            inside[own] = inside[own + 1] = inside[own + 2] = False
        for low, high in _UNSPACED:
            own = three[(code >= low) & (code <= high)]
            cut[own] = cut[own + 3] = True
    return inside, cut


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the index of each text's first word (one more entry at the end)."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside, cut = _in_words(data)
    cut[offsets] = True  # a text never continues the word of the one before
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.append(inside[1:], False))) + 1
    return window_hashes(data + np.uint64(1), starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, with the index of each text's first one.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, size), counts)
    return window_hashes(words, starts, ends), bounds
