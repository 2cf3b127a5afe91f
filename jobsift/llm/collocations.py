"""Phrases whose words belong together, counted with stripes.

Every prefix keys a counter of the words that follow it. The stripe of the empty
prefix counts words, that of a word counts the words after it, and that of a pair
the words after the pair. So a phrase occurs as often as its last word in the
stripe of the words before it, and one table of stripes gives phrases, the totals of
their parts and the longer phrases that take them in.

Tasks add up stripes over many texts, send them in blocks, and the blocks of a shard
are merged entry by entry. A prefix so common that its stripe would weigh down one
shard has it split by the following word. Words of pairs are only counted where the
pair before and the pair itself can be frequent, which a bitmap of fixed size tells:
it may let a rare pair through, never hold a frequent one back.

Words and prefixes travel as 64-bit hashes. Two words that share one would be counted
together; for a billion distinct words the chance that any do is about 3 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import mix, text_bytes, text_slices, window_hashes

LEAST_COUNT, REPORTED = 10, 2000
# A longer phrase with this share (per cent) of a phrase's occurrences takes its place.
SUBSUMED_FROM = 50
UNKNOWN = "und"

# Words a task counts before it sends its stripes, and about how many entries a shard merges.
TASK_WORDS, SHARD_ENTRIES = 3 << 20, 2 << 20
# A prefix with more than this share of all words has its stripe split; so at most as many are split.
SPLIT_SHARE = 1 / 4096
MOST_BITS = 1 << 28
PART_PHRASES = 200_000
_SEGMENT_BITS = 1 << 19

_BLANK = np.zeros(256, bool)
_BLANK[[9, 32]] = True
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of a slice of texts: their ids, the piece each stands in, and where they lie in ``data``."""

    ids: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def cut_words(texts: pa.Array, langs: list[str]) -> Words:
    """Lower-case A to Z and cut each text into pieces and words; equal words of different languages get different ids."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    ends_piece = _ENDS_PIECE[data]
    inside = ~(_BLANK[data] | ends_piece)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    salts = np.array([_salt(lang) for lang in langs], np.uint64)
    ids = mix(window_hashes(data + np.uint64(1), starts, ends) ^ salts[text_of])
    pieces = np.cumsum(ends_piece)[starts] + text_of  # both only grow, so a new text or piece changes the sum
    return Words(ids, pieces, text_of, data, starts, ends)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _PAIR + second)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        langs = pc.fill_null(batch.column(1), UNKNOWN).to_pylist()
        for start, part in text_slices(batch.column(0)):
            own = langs[start : start + len(part)]
            yield cut_words(part, own), own


def _texts_of(words: Words, at: np.ndarray) -> pa.Array:
    """The words number ``at`` as strings."""
    sizes = words.ends[at] - words.starts[at]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    source = np.arange(bounds[-1]) + np.repeat(words.starts[at] - bounds[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(words.data[source])])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stripe of the empty prefix: rows (id, lang, word, count), each id once for about ``TASK_WORDS`` words."""
    held, seen = [], 0
    for words, langs in _slices(batches):
        ids, at, counts = np.unique(words.ids, return_index=True, return_counts=True)
        own = pa.array(langs, pa.string()).take(pa.array(words.texts[at]))
        held.append(pa.table({"id": ids, "lang": own, "word": _texts_of(words, at), "count": counts}))
        seen += len(words.ids)
        if seen >= TASK_WORDS:
            yield from _word_rows(held)
            held, seen = [], 0
    if held:
        yield from _word_rows(held)


def _word_rows(held: list[pa.Table]) -> list[pa.RecordBatch]:
    whole = pa.concat_tables(held)
    ids, at, which = np.unique(whole.column("id").to_numpy(), return_index=True, return_inverse=True)
    counts = np.bincount(which, whole.column("count").to_numpy(), len(ids)).astype(np.int64)
    names = whole.select(["lang", "word"]).take(pa.array(at))
    columns = {"id": ids.view(np.int64), "lang": names.column(0), "word": names.column(1).cast(pa.string()), "count": counts}
    return pa.table(columns).to_batches(max_chunksize=10_000)


def add_up(prefixes: np.ndarray, nexts: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge stripes entry by entry: each (prefix, next) once, in order, with its total."""
    order = np.lexsort((nexts, prefixes))
    prefixes, nexts = prefixes[order], nexts[order]
    new = np.ones(len(order), bool)
    new[1:] = (prefixes[1:] != prefixes[:-1]) | (nexts[1:] != nexts[:-1])
    at = np.flatnonzero(new)
    totals = np.diff(np.append(at, len(order))) if counts is None else np.add.reduceat(counts[order], at) if len(at) else counts
    return prefixes[at], nexts[at], totals.astype(np.int64)


@dataclass
class Shards:
    """Which shard merges an entry: all of a prefix in one, but for the stripes in ``split`` (prefix to number of parts)."""

    number: int
    split: dict[int, int] = field(default_factory=dict)

    def of(self, prefixes: np.ndarray, nexts: np.ndarray) -> np.ndarray:
        home = mix(prefixes)
        if self.split:
            known = np.array(sorted(self.split), np.uint64)
            parts = np.array([self.split[int(k)] for k in known], np.uint64)
            at = np.minimum(np.searchsorted(known, prefixes), len(known) - 1)
            part = np.where(known[at] == prefixes, mix(nexts) % parts[at], np.uint64(0))
            home = mix(home + part)
        return (home % np.uint64(self.number)).astype(np.int64)


_BLOCK = pa.schema([("shard", pa.int64()), ("prefixes", pa.binary()), ("sizes", pa.binary()), ("nexts", pa.binary()), ("counts", pa.binary())])


def _blocks(prefixes: np.ndarray, nexts: np.ndarray, shards: Shards) -> Iterator[pa.RecordBatch]:
    """Stripes of many texts as one row per shard: prefixes, how many entries each has, and the entries."""
    prefixes, nexts, counts = add_up(prefixes, nexts)
    shard = shards.of(prefixes, nexts)
    order = np.argsort(shard, kind="stable")
    prefixes, nexts, counts, shard = prefixes[order], nexts[order], counts[order].astype(np.uint32), shard[order]
    bounds = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
    rows = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = prefixes[a:b]
        begins = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sizes = np.diff(np.append(begins, b - a)).astype(np.uint32)
        rows.append((int(shard[a]), own[begins].tobytes(), sizes.tobytes(), nexts[a:b].tobytes(), counts[a:b].tobytes()))
    for k in range(0, len(rows), 256):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k : k + 256]), _BLOCK.types)], schema=_BLOCK)


def _merge(least: int) -> Callable[[pa.Table], pa.Table]:
    def merge(blocks: pa.Table) -> pa.Table:
        prefixes, sizes, nexts, counts = (
            np.frombuffer(b"".join(blocks.column(name).to_pylist()), kind)
            for name, kind in (("prefixes", np.uint64), ("sizes", np.uint32), ("nexts", np.uint64), ("counts", np.uint32))
        )
        prefixes, nexts, totals = add_up(np.repeat(prefixes, sizes), nexts, counts.astype(np.int64))
        kept = totals >= least
        return pa.table({"prefix": prefixes[kept].view(np.int64), "next": nexts[kept].view(np.int64), "count": totals[kept]})

    return merge


def _stripes(texts: DataFrame, entries: Callable[[Words], tuple[np.ndarray, np.ndarray]], shards: Shards, least: int) -> DataFrame:
    """Rows (prefix, next, count) of the stripes that ``entries`` reads off the texts, without counts under ``least``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = [], 0
        for words, _ in _slices(batches):
            held.append(entries(words))
            seen += len(held[-1][0])
            if seen >= TASK_WORDS:
                yield from _blocks(*map(np.concatenate, zip(*held)), shards)
                held, seen = [], 0
        if seen:
            yield from _blocks(*map(np.concatenate, zip(*held)), shards)

    blocks = texts.mapInArrow(count, "shard long, prefixes binary, sizes binary, nexts binary, counts binary")
    return blocks.groupBy("shard").applyInArrow(_merge(least), "prefix long, next long, count long")


def _after_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    follows = words.pieces[1:] == words.pieces[:-1]
    return words.ids[:-1][follows], words.ids[1:][follows]


def _after_pairs(can_be: Callable[[np.ndarray], np.ndarray]) -> Callable[[Words], tuple[np.ndarray, np.ndarray]]:
    def entries(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(words.pieces[2:] == words.pieces[:-2]) if len(words.ids) > 2 else np.zeros(0, np.int64)
        pairs = pair_ids(words.ids[:-1], words.ids[1:])
        frequent = can_be(pairs)
        at = at[frequent[at] & frequent[at + 1]]
        return pairs[at], words.ids[at + 2]

    return entries


def _bitmap(pairs: DataFrame, number: int) -> tuple[np.ndarray, int]:
    """A bitmap of the ids of ``pairs`` (prefix, next), with up to ``MOST_BITS`` bits, and its number of bits."""
    bits = min(MOST_BITS, max(_SEGMENT_BITS, 1 << int(16 * number).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(pair_ids(*(batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))), bits)
            yield pa.RecordBatch.from_arrays([pa.array(places // _SEGMENT_BITS), pa.array(places % _SEGMENT_BITS)], ["segment", "place"])

    def mark(rows: pa.Table) -> pa.Table:
        own = np.zeros(_SEGMENT_BITS, bool)
        own[rows.column("place").to_numpy()] = True
        return pa.table({"segment": rows.column("segment")[:1], "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    placed = pairs.select("prefix", "next").mapInArrow(place, "segment long, place long").distinct()
    # At most MOST_BITS / 8 bytes come to the driver.
    segments = placed.groupBy("segment").applyInArrow(mark, "segment long, bits binary").collect()
    whole = np.zeros(bits // 8, np.uint8)
    for row in segments:
        start = row.segment * _SEGMENT_BITS // 8
        whole[start : start + _SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return whole, bits


def _places(pairs: np.ndarray, bits: int) -> np.ndarray:
    return (pairs % np.uint64(bits)).astype(np.int64)


def _split(totals: DataFrame, words: int, prefix: Column) -> dict[int, int]:
    """How many parts the stripes of the most common prefixes get; their number is at most 1 / ``SPLIT_SHARE``, twice that for pairs."""
    least = max(SHARD_ENTRIES / 4, words * SPLIT_SHARE)
    rows = totals.where(F.col("count") > least).select(prefix.alias("prefix"), "count").collect()
    return {r.prefix & (1 << 64) - 1: int(r["count"] / least) + 1 for r in rows}


def mine_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED, subsumed_from: int = SUBSUMED_FROM) -> DataFrame:
    """The ``reported`` best phrases of two or three words of each language of ``docs`` (text, lang).

    Words are runs of characters other than blanks and ``.,;:!?`` or line ends, which no phrase
    crosses. A phrase of at least ``least_count`` occurrences scores a million times the square of
    its count over the product of its parts' counts, where it is cut worst. Phrases that lie in a
    longer one with ``subsumed_from`` per cent of their occurrences are left out.

    Rows: (lang, rank, phrase, a, l, r, n, score) with the phrase's count, those of its two parts
    and that of all words of the language. A null text has no words, a null lang is ``und``,
    repeated rows count each time, and without any phrase there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("text", "lang")
    counted = texts.mapInArrow(_count_words, "id long, lang string, word string, count long").groupBy("id")
    words = stored(counted.agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("count").alias("count")), "words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = int(total / SHARD_ENTRIES) + 1

    after_words = Shards(shards, _split(words, total, F.col("id")))
    pairs = stored(_stripes(texts, _after_words, after_words, least_count), "pairs")
    bitmap, bits = _bitmap(pairs, pairs.count())
    known = spark.sparkContext.broadcast(bitmap)

    def can_be(ids: np.ndarray) -> np.ndarray:
        places = _places(ids, bits)
        return (known.value[places >> 3] << (places & 7).astype(np.uint8) & 128).astype(bool)

    named = pairs.mapInArrow(_name_pairs, "pair long, prefix long, next long, count long")
    after_pairs = Shards(shards, _split(named, total, F.col("pair")))
    triples = stored(
        _stripes(texts, _after_pairs(can_be), after_pairs, least_count)
        .withColumnsRenamed({"prefix": "pair", "next": "third", "count": "a"})
        .join(named.select("pair", F.col("prefix").alias("first"), F.col("next").alias("second"), F.col("count").alias("begin")), "pair")
        .drop("pair"),
        "triples",
    )
    return _ranked(words.where(F.col("count") >= least_count), sizes, pairs, triples, reported, subsumed_from)


def _name_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = pair_ids(*(batch.column(k).to_numpy().view(np.uint64) for k in (0, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), *batch.columns], ["pair", "prefix", "next", "count"])


def _score(a: str, l: str, r: str) -> Column:
    """floor(1000000 a a / (l r)), exact for counts up to 10^13."""
    a, l, r = (f"cast({c} as decimal(13, 0))" for c in (a, l, r))
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({a} * {a})) div ({l} * {r})")


def _ranked(words: DataFrame, sizes: DataFrame, pairs: DataFrame, triples: DataFrame, reported: int, subsumed_from: int) -> DataFrame:
    def word(name: str) -> DataFrame:
        return words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("count").alias(f"{name}_count"))

    pairs = pairs.withColumnsRenamed({"prefix": "first", "next": "second", "count": "a"})
    longest = (
        triples.select("first", "second", "a")
        .union(triples.select("second", "third", "a"))
        .groupBy("first", "second")
        .agg(F.max("a").alias("longer"))
    )
    two = (
        pairs.join(longest, ["first", "second"], "left")
        .where(F.coalesce(100 * F.col("longer") < subsumed_from * F.col("a"), F.lit(True)))
        .join(word("first"), "first")
        .join(word("second"), "second")
        .select(
            F.col("first").alias("id"),
            F.concat_ws(" ", "first_word", "second_word").alias("phrase"),
            "a",
            F.col("first_count").alias("l"),
            F.col("second_count").alias("r"),
            _score("a", "first_count", "second_count").alias("score"),
        )
    )
    ends = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("end"))
    early, late = _score("a", "first_count", "end"), _score("a", "begin", "third_count")
    three = (
        triples.join(ends, ["second", "third"])
        .join(word("first"), "first")
        .join(word("second"), "second")
        .join(word("third"), "third")
        .select("*", early.alias("early"), late.alias("late"))
        .select(
            F.col("first").alias("id"),
            F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
            "a",
            F.when(F.col("early") <= F.col("late"), F.col("first_count")).otherwise(F.col("begin")).alias("l"),
            F.when(F.col("early") <= F.col("late"), F.col("end")).otherwise(F.col("third_count")).alias("r"),
            F.least("early", "late").alias("score"),
        )
    )
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    # A language's phrases are first ranked in parts, of which only the best go on.
    parts = (pairs.count() + triples.count()) // PART_PHRASES + 1
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    return (
        two.union(three)
        .join(words.select("id", "lang"), "id")
        .withColumn("rank", F.row_number().over(part))
        .where(F.col("rank") <= reported)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= reported)
        .join(F.broadcast(sizes), "lang")  # one row per language
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
