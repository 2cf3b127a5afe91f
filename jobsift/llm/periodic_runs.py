"""Stretches of text that repeat themselves at least four times in a row.

A word can only stand in such a run if it occurs four times near it. So each text
is split at words too rare within their segment, and the segments again, until
nothing changes; most texts fall apart at once. What is left is searched lag by lag.

A run of period q and length 4 q or more covers four multiples of q in a row, and the
blocks between them are equal. Comparing hashes of those few blocks finds every run, in
time that grows with n log n for n words, also for one word repeated a million times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import mix, text_bytes, text_slices, window_hashes

LEAST_WORDS, LEAST_REPEATS = 6, 4
# A long segment that loses fewer than one word in so many is scanned as it is, which finds the same runs.
_LEAST_LOSS = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False

Run = tuple[int, int, int]  # first word, number of words, period


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct word of a slice, and the index of each text's first word (one more entry at the end)."""
    data, offsets = text_bytes(texts)
    inside = _INSIDE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(first)
    ids = window_hashes(data + np.uint64(1), starts, np.flatnonzero(last) + 1)
    return np.unique(ids, return_inverse=True)[1].astype(np.int64), np.searchsorted(starts, offsets)


def segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Split the texts at words that occur under four times in their segment until none is left; (start, end) of what can hold a run."""
    distinct = int(words.max(initial=0)) + 1
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    done: list[tuple[int, int]] = []
    while len(at):
        keys = segment * distinct + words[at]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        kept = counts[which] >= LEAST_REPEATS
        lost = np.bincount(segment[~kept], minlength=int(segment[-1]) + 1)
        stable = (lost * _LEAST_LOSS <= np.bincount(segment))[segment]
        done += _stretches(at[stable], segment[stable])
        left = kept & ~stable
        at, segment = at[left], segment[left]
        if not len(at):
            break
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        at, segment = at[long], segment[long]
    return sorted(done)


def _stretches(at: np.ndarray, segment: np.ndarray) -> list[tuple[int, int]]:
    if not len(at):
        return []
    begins = np.flatnonzero(np.diff(segment, prepend=-1))
    lengths = np.diff(np.append(begins, len(at)))
    return [(int(at[b]), int(at[b]) + n) for b, n in zip(begins.tolist(), lengths.tolist()) if n >= LEAST_WORDS]


def runs_in(words: np.ndarray) -> list[Run]:
    """All runs of one segment: for each the smallest period, and no neighbouring word extends it."""
    n = len(words)
    found: list[Run] = []
    reach = np.zeros(n, np.int64)  # how far a known run reaches that covers this word
    powers = np.full(n + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    for period in range(1, n // LEAST_REPEATS + 1):
        marks = np.arange(0, n - 3 * period + 1, period)
        marks = marks[(words[marks] == words[marks + period]) & (words[marks] == words[marks + 2 * period])]
        marks = marks[reach[marks] < marks + 3 * period]  # else a shorter period explains it
        blocks = hashes[marks + 2 * period] - hashes[marks]
        marks = marks[blocks * powers[period] == hashes[marks + 3 * period] - hashes[marks + period]]
        for start, end in _extended(words, marks, period):
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.append((start, end - start, period))
                np.maximum(reach[start:end], end, out=reach[start:end])
        if reach[0] == n:
            break  # no longer period fits into a run that fills the segment
    return sorted(found, key=lambda run: (run[0], run[2]))


def _extended(words: np.ndarray, marks: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """The longest stretches with ``period`` around those ``marks`` whose next two blocks are equal."""
    done = 0
    for mark in marks.tolist():
        start, end = mark, mark + 3 * period
        if mark + period < done or not np.array_equal(words[start : end - period], words[start + period : end]):
            continue
        before = max(0, start - period)
        differs = np.flatnonzero(words[before:start] != words[before + period : start + period])
        start = before + int(differs[-1]) + 1 if len(differs) else before
        while end < len(words):  # in steps that double, so that a long run costs few
            step = min(len(words) - end, end - start)
            differs = np.flatnonzero(words[end : end + step] != words[end - period : end - period + step])
            end += int(differs[0]) if len(differs) else step
            if len(differs):
                break
        yield start, end
        done = end


def find_runs(texts: pa.Array) -> Iterator[tuple[int, list[Run]]]:
    """For each text of a slice its number of words and its runs, by start and then period."""
    words, bounds = _words(texts)
    found: list[list[Run]] = [[] for _ in range(len(texts))]
    for start, end in segments(words, bounds):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        found[text] += [(start - int(bounds[text]) + s, length, period) for s, length, period in runs_in(words[start:end])]
    yield from zip(np.diff(bounds).tolist(), found)


def collapsed(text: str, runs: list[Run]) -> str:
    """The words of ``text``, joined by spaces, without those that a run repeats after its first period."""
    words = text.encode().split()  # at the same blanks as above
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [words[k] for k in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words).decode()


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _runs_of(texts: pa.Array) -> Iterator[tuple[str, list[Run]]]:
    for _, part in text_slices(texts):
        for text, (_, runs) in zip(part, find_runs(part)):
            yield text.as_py(), runs


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row (doc_id, runs, collapsed_sha256) per document of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, numbered from 0. A run is a stretch
    of at least six words that repeats its first ``period`` words four times or more, as far as it
    goes; its period is the smallest. ``collapsed_sha256`` is the digest of the text that
    ``collapse_runs`` would leave. A null text has no words; repeated documents give repeated rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed_sha256", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, digests = [], []
            for text, own in _runs_of(batch.column(1)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                digests.append(hashlib.sha256(collapsed(text, own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, schema.types[1]), pa.array(digests, pa.string())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, runs {_RUNS}, collapsed_sha256 string")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and each run in ``text`` cut to its first period.

    Texts without a run, null ones too, stay as they are; in the others one space stands between words.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            field, given = batch.schema.field(at), batch.column(at)
            texts = [collapsed(text, runs) if runs else known.as_py() for known, (text, runs) in zip(given, _runs_of(given))]
            yield batch.set_column(at, field, pa.array(texts, field.type))

    return docs.mapInArrow(collapse, docs.schema)
