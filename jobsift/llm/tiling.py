"""Benchmark decontamination by greedy string tiling.

A benchmark item leaks into a document when the document holds most of its
words in runs of at least five, in whatever order the runs stand. Documents are
screened for runs that any item shares (seeds); for each document and item that
meet, the longest common runs are marked first and never overlap, so a word
counts once. Runs are found by Karp-Rabin hashes of a shrinking window length.

The benchmark is read in blocks of bounded size, each of which every task
holds; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import shingle_hashes, text_slices, window_hashes, word_hashes

MIN_RUN = 5
# Items of fewer words than a run must stand in the document whole; those under three are too common to tell.
MIN_WORDS = 3
MIN_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20

LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<item_word:int,doc_word:int,words:int>>"
_FILTER_BITS = 22
LEAK_ROWS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]))),
    ]
)


@dataclass
class Block:
    """Items of one benchmark block whose runs have ``run`` words, and these runs."""

    run: int
    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_items: np.ndarray
    filter: np.ndarray


def _block(rows: list, run: int) -> Block | None:
    rows = [r for r in rows if r.text]
    if not rows:
        return None
    words, offsets = word_hashes(pa.array([r.text for r in rows], pa.large_string()))
    items = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    seeds, bounds = shingle_hashes(words, offsets, run)
    owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
    size = np.diff(offsets)[owner]
    own_run = size >= run if run == MIN_RUN else size == run
    seeds, owner = seeds[own_run], owner[own_run]
    if not len(seeds):
        return None
    order = np.argsort(seeds, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
    return Block(run, [r.item_id for r in rows], items, seeds[order], owner[order], present)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark's items, cut by a hash of the text into blocks of about ``BLOCK_BYTES``."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("item_id", "text")
        rows = own.collect()
        yield from filter(None, (_block(rows, run) for run in range(MIN_WORDS, MIN_RUN + 1)))


def tiles(item: np.ndarray, doc: np.ndarray, min_run: int = MIN_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (start in item, start in doc, words), longest first, no word used twice.

    Bisection over window hashes finds the length of the longest common run; runs of
    that length are marked, and the search goes on among the words left.
    """
    found: list[tuple[int, int, int]] = []
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    longest = min(len(item), len(doc))
    while True:
        low = min_run - 1
        while low < longest:
            middle = (low + longest + 1) // 2
            if _in_common(item, doc, free_item, free_doc, middle):
                low = middle
            else:
                longest = middle - 1
        if longest < min_run:
            return found
        marked = False
        (starts, hashes), (doc_starts, doc_hashes) = (_windows(w, free, longest) for w, free in ((item, free_item), (doc, free_doc)))
        at = defaultdict(deque)
        for j in np.flatnonzero(np.isin(doc_hashes, hashes)).tolist():
            at[doc_hashes[j]].append(int(doc_starts[j]))
        for i, window in zip(starts.tolist(), hashes):
            if not free_item[i : i + longest].all():
                continue
            places = at.get(window, ())
            while places:  # a place once taken stays so; none is looked at twice
                j = places.popleft()
                if free_doc[j : j + longest].all() and np.array_equal(item[i : i + longest], doc[j : j + longest]):
                    free_item[i : i + longest] = free_doc[j : j + longest] = False
                    found.append((i, j, longest))
                    marked = True
                    break
        if not marked:
            longest -= 1  # only the hashes were equal


def _windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of ``length`` unmarked words."""
    marked = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(marked[length:] == marked[:-length])
    return starts, window_hashes(words, starts, starts + length)


def _in_common(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray, length: int) -> bool:
    return bool(np.isin(_windows(doc, free_doc, length)[1], _windows(item, free_item, length)[1]).any())


def leaks_in(texts: pa.Array, block: Block, min_coverage: float) -> Iterator[tuple[int, int, float, list[dict]]]:
    """(row, item id, coverage, tiles) for each text and item whose tiles cover enough of the item."""
    for first, part in text_slices(texts):
        words, offsets = word_hashes(part)
        grams, bounds = shingle_hashes(words, offsets, block.run)
        maybe = np.flatnonzero(block.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(block.seeds, grams[maybe], side) for side in ("left", "right"))
        hits: dict[tuple[int, int], list[int]] = defaultdict(list)
        rows = np.searchsorted(bounds, maybe, side="right") - 1
        for gram, row, a, b in zip(maybe[high > low], rows[high > low], low[high > low], high[high > low]):
            for k in set(block.seed_items[a:b].tolist()):
                hits[int(row), k].append(int(gram - bounds[row]))
        for (row, k), starts in hits.items():
            item, doc = block.words[k], words[offsets[row] : offsets[row + 1]]
            # Words outside every seed can't be in a tile; a blank stands for each gap between them.
            near = np.zeros(len(doc) + 1, bool)
            near[np.add.outer(starts, np.arange(block.run))] = True
            gaps = np.concatenate(([False], near[:-1])) & ~np.append(near, False)[:-1]
            kept = np.flatnonzero((near | gaps)[:-1])
            marked = [(i, int(kept[j]), n) for i, j, n in tiles(item, np.where(near[kept], doc[kept], 0), block.run)]
            coverage = sum(n for *_, n in marked) / len(item)
            if coverage >= min_coverage:
                yield first + row, block.ids[k], coverage, [dict(zip(("item_word", "doc_word", "words"), t)) for t in marked]


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each document and benchmark item that leaks into it, with its coverage and tiles.

    ``docs`` needs (doc_id, text), ``benchmark`` (item_id, text); other columns are ignored.
    Null and empty texts, and items of fewer than three words, never match. Repeated
    documents or items each give their own rows. An empty table gives no rows.
    """
    found = None
    for block in benchmark_blocks(benchmark):

        def scan(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                rows = [(ids[row].as_py(), *rest) for row, *rest in leaks_in(batch.column(1), block, min_coverage)]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(LEAK_ROWS.names, r)) for r in rows], LEAK_ROWS)

        part = docs.select("doc_id", "text").mapInArrow(scan, LEAKS)
        found = part if found is None else found.unionAll(part)
    return docs.sparkSession.createDataFrame([], LEAKS) if found is None else found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with all its columns, without the documents that any benchmark item leaks into."""
    for block in benchmark_blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in leaks_in(batch.column("text"), block, min_coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
