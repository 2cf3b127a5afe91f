"""Language identification by compression.

A text is compressed once with each language's sample text as zstandard
dictionary. The language whose dictionary saves most is the one it is written in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from .samples import sample_of_each
from .words import text_bytes, text_slices

# Sample text for each language's dictionary.
DICTIONARY_BYTES, DICTIONARY_TEXTS = 128 << 10, 10_000
# A second language that is nearly as good makes the answer doubtful.
LEAST_MARGIN = 0.01
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_PARAMETERS = zstandard.ZstdCompressionParameters(
    window_log=20, chain_log=17, hash_log=17, search_log=3, min_match=4, target_length=16, strategy=zstandard.STRATEGY_GREEDY
)


def letters_of(texts: pa.Array) -> list[memoryview]:
    """The lower-cased words of each text, with one space for everything between them."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    if not len(data):
        return [memoryview(b"")] * len(texts)
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    kept = letters | np.append(False, letters[:-1])
    bounds = np.concatenate(([0], np.cumsum(kept)))[offsets]
    levelled = memoryview(np.where(letters, data, 32)[kept].astype(np.uint8))
    return [levelled[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def learn_languages(docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """For each lang of ``docs`` (doc_id, text, lang), a raw-content dictionary of at most ``dictionary_bytes`` of its texts.

    Rows without a text or lang teach nothing.
    """
    known: dict[str, list[str]] = {}
    for lang, text in sorted(sample_of_each(docs, None, "lang", 3 * dictionary_bytes, DICTIONARY_TEXTS).collect()):
        known.setdefault(lang, []).append(text)
    # The shortest texts first: many writers tell more of a language than one long text.
    words = {lang: letters_of(pa.array(sorted(own, key=len), pa.large_string())) for lang, own in sorted(known.items())}
    return {lang: b" ".join(own)[:dictionary_bytes] for lang, own in words.items()}


class Identifier:
    """Compresses texts with every dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)
        self.packers = []
        for content in dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=_PARAMETERS)
            self.packers.append(zstandard.ZstdCompressor(compression_params=_PARAMETERS, dict_data=known))

    def identify(self, texts: pa.Array) -> list[tuple[str, float]]:
        """For each text of a slice its language, and by what share the next best compresses worse (0 to 1)."""
        found = []
        for text, letters in zip(texts, letters_of(texts)):
            if not self.packers or not len(letters) or not _LETTER.search(text.as_py()):
                found.append((UNKNOWN, 0.0))
                continue
            sizes = np.array([len(p.compress(letters)) for p in self.packers])
            best = int(np.argmin(sizes))
            others = np.delete(sizes, best)
            found.append((self.languages[best], float(1 - sizes[best] / others.min()) if len(others) else 1.0))
        return found


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """One row (doc_id, lang, score, sure) per document of ``docs`` (doc_id, text).

    ``score`` is the margin over the second best language. ``sure`` is false where it
    is under ``least_margin``; a caller who wants no doubtful answers drops those.
    Texts that are null or hold no letter are ``und`` with score 0.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            found = [f for _, texts in text_slices(batch.column(1)) for f in identifier.identify(texts)]
            langs, scores = [f[0] for f in found], np.array([f[1] for f in found], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores), pa.array(scores >= least_margin)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang string, score double, sure boolean")
