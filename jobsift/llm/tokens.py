"""Token ids of whole texts by a byte-level BPE tokenizer, each distinct word encoded once.

The tokenizer splits a text into words before it merges bytes, and never merges
across words. So texts are cut where such a split is certain, equal pieces are
folded by Arrow, and only pieces not seen before go to the tokenizer. Marks of
special tokens are pieces of their own. The ids are those of encoding each text as
a whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .words import text_bytes

# Pieces remembered by a worker, about 50 MB; beyond that it keeps only those of the texts at hand.
REMEMBERED = 200_000
_JOINED = 200

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[28:32] = _KIND[128:] = _OTHER


def cut_points(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which the tokenizer surely begins a new word."""
    kind = _KIND[data]
    # C3 leads the letters of Latin-1, but for the signs × (C3 97) and ÷ (C3 B7).
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    before, after = kind[:-1], kind[1:]
    cuts = np.zeros(len(data), bool)
    ends_word = (before == _LETTER) & ((after == _DIGIT) | (after == _MARK))
    ends_text = (after == _SPACE) & (before != _SPACE) & (before != _OTHER)
    cuts[1:] = ends_word | ends_text
    # A single line break between two words stands alone.
    breaks = np.flatnonzero(data[1:-1] == 10) + 1
    known = (kind != _SPACE) & (kind != _OTHER)
    cuts[breaks[known[breaks - 1] & known[breaks + 1]] + 1] = True
    return cuts


class Encoder:
    """Encodes slices of texts; ``content`` is that of a tokenizer file of byte-level BPE kind."""

    def __init__(self, content: str):
        # Every core has its own task; threads of the tokenizer would only add to each worker's memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        described = json.loads(content)
        vocabulary = described["model"]["vocab"]
        marks = {token["content"].encode(): token["id"] for token in described.get("added_tokens") or []}
        self.sizes = np.zeros(max([*vocabulary.values(), *marks.values()]) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # such a vocabulary writes each byte as one character
        for mark, number in marks.items():
            self.sizes[number] = len(mark)
        self.marks = re.compile(b"|".join(map(re.escape, sorted(marks, key=len, reverse=True)))) if marks else None
        self.seen: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, content: str) -> Encoder:
        """The encoder for a tokenizer file's content; a worker keeps one for all its tasks."""
        if content not in _encoders:
            _encoders.clear()
            _encoders[content] = cls(content)
        return _encoders[content]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces. Those that begin a word with a single space are joined, which saves calls."""
        joined, alone = [], []
        for p in pieces:
            plain = len(p) > 1 and p[0] == 32 and (32 < p[1] < 127 or p[1] == 0xC3) and (32 < p[-1] < 127 or p[-2] == 0xC3)
            (joined if plain else alone).append(p)
        for piece, code in zip(alone, self.tokenizer.encode_batch_fast([p.decode() for p in alone], add_special_tokens=False)):
            self.seen[piece] = array("I", code.ids).tobytes()
        groups = [joined[i : i + _JOINED] for i in range(0, len(joined), _JOINED)]
        encoded = self.tokenizer.encode_batch_fast([b"".join(g).decode() for g in groups], add_special_tokens=False)
        for group, code in zip(groups, encoded):
            ids = np.array(code.ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(p) for p in group])) + 1
            raw, start = ids.tobytes(), 0
            for piece, end in zip(group, ends.tolist()):
                self.seen[piece] = raw[4 * start : 4 * end]
                start = end

    def _marks_in(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where marks of special tokens start and end; none reaches from one text into the next."""
        whole = data.tobytes()
        if self.marks is None or not self.marks.search(whole):
            return
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for found in self.marks.finditer(whole[begin:end]):
                yield begin + found.start(), begin + found.end()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts one after another, and where each text's ids begin and the last end."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cuts = np.append(cut_points(data), True)
        cuts[offsets] = True
        for start, end in self._marks_in(data, offsets):
            cuts[start:end] = False
            cuts[[start, end]] = True
        bounds = np.flatnonzero(cuts)
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        if len(self.seen) > REMEMBERED:
            self.seen = {p: self.seen[p] for p in distinct if p in self.seen}
        codes = list(map(self.seen.get, distinct))
        new = [i for i, code in enumerate(codes) if code is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            codes[i] = self.seen[distinct[i]]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        begins = np.cumsum(sizes) - sizes
        which = pieces.indices.to_numpy(zero_copy_only=False)
        counts = sizes[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        source = np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], counts)
        return np.frombuffer(b"".join(codes), np.uint32)[source], ends[np.searchsorted(bounds, offsets)]


_encoders: dict[str, Encoder] = {}


def tokenizer_content(path: str) -> str:
    """The tokenizer file as text, read once by the driver and sent to the tasks, which may not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
