"""Packing of documents into training sequences by shortest-pack-first over the length histogram.

Documents are encoded and cut into full sequences and one rest. Only the
histogram of piece lengths, at most one row per length, goes to the driver. There
pieces are placed longest first, always into the pattern with the most room, and
where none has enough, new sequences take as many as they hold; a pattern counts
all sequences that are filled alike. Pieces then find their place
by their rank among those of the same length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import Encoder
from .words import text_slices

SEQUENCE = 2048

# Counts of pieces by length and task go to every task up to so many rows (some 30 MB); more are joined by a shuffle.
MOST_SENT = 1_000_000
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("task", pa.int32()),
        ("nth", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``size`` ids of every document of ``docs`` (doc_id, text), each closed by ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` the document's ids
    before the piece. A null or empty text gives ``end_id`` alone. ``nth`` numbers the
    pieces of one length that a task made, from 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        encoder = Encoder.of(tokenizer)
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                totals = np.diff(bounds) + 1
                counts = -(-totals // size)
                which = np.repeat(np.arange(len(totals)), counts)
                starts = (np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
                lengths = np.minimum(totals[which] - starts, size)
                order = np.argsort(lengths, kind="stable")
                run_starts = np.searchsorted(lengths[order], lengths[order])
                nth = np.empty(len(which), np.int64)
                nth[order] = np.arange(len(which)) - run_starts + made[lengths[order]]
                made += np.bincount(lengths, minlength=size + 1)
                ends = np.concatenate(([0], np.cumsum(4 * lengths))).astype(np.int32)
                raw = pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                columns = [batch.column(0).take(pa.array(row + which)), starts, lengths, totals[which], np.full(len(which), task, np.int32), nth, raw]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=PIECES)

    schema = "doc_id long, start long, length long, doc_tokens long, task int, nth long, ids binary"
    return stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")


def patterns(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Ways to fill a sequence, as (number of sequences, [(piece length, pieces)]), that use up the histogram."""
    open_packs: dict[int, list] = defaultdict(list)  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs and r >= length), default=0)
            if room:
                count, content = open_packs[room].pop()
                if count > left:
                    open_packs[room].append((count - left, content))
                    count = left
                each = min(room // length, left // count)
            else:  # new sequences are filled with this length; what is left over makes a last, shorter one
                room, content = size, []
                each = min(size // length, left)
                count = left // each
            open_packs[room - each * length].append((count, [*content, (length, each)]))
            left -= count * each
    return [pack for packs in open_packs.values() for pack in packs]


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that no sequence exceeds ``size`` and none has a gap.

    Needs (length, task, nth) as ``cut_documents`` makes them; ``task`` and ``nth``
    are dropped and other columns stay.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("tasks")).collect()
    histogram = {r.length: r.n for r in lengths}
    places, used, sequence = [], defaultdict(int), 0
    for count, content in patterns(histogram, size):
        offset = 0
        for length, each in content:
            first = used[length]
            used[length] += count * each
            places.append((length, first, used[length], each, sequence, offset))
            offset += length * each
        sequence += count
    table = spark.createDataFrame(places, "at_length long, first long, past long, each long, sequence long, at long")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    earlier = counts.select("length", "task", before.alias("before"))
    if sum(r.tasks for r in lengths) <= MOST_SENT:
        earlier = F.broadcast(earlier)  # so that the pieces stay where they are
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    here = (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    nth = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(table), here)  # bounded by the number of lengths
        .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("at") + nth % F.col("each") * F.col("length"))
        .drop("task", "nth", "before", "rank", *table.columns)
    )
