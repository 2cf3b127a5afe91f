"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Documents are weighted sets of five-word shingles (weight 1 + ln of the count).
Every shingle is a Poisson process whose rate is its weight; each arrival falls
into a random slot, and a slot keeps the shingle that arrives first. Two
documents agree in a slot with a probability that equals their probability
Jaccard similarity. Arrivals after the last slot is filled can't change
anything, so only the first few of a document's arrivals are ever drawn.

Equal texts are folded into one before anything is compared. Texts that agree in
a whole band of slots are candidates; candidates are gathered into groups, and
inside a group the exact similarity decides. Most are gathered around one centre
for each band. Those that it leaves apart are compared with each other, so a
passage that many unlike texts share hides no pair. Groups of more than ``BLOCK``
texts are compared block by block, in separate tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .storage import stored
from .words import SHINGLE_WORDS, SLICE_BYTES, mix, shingle_hashes, text_slices, word_hashes

SIMILARITY = 0.8
# A pair of similarity s shares no band with probability (1 - s^5)^20: 0.0004 at 0.8.
SLOTS, BAND_SLOTS = 100, 5
# The estimate from 100 slots has a standard deviation of 0.04 at 0.8: five of them are left as a margin.
ESTIMATE_MARGIN = 0.2
# Texts that are less alike than this to the centre of their bucket aren't gathered around it, but may be with each other.
GATHER_AT = 0.5
BLOCK = 1024


def weighted_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of one text, in ascending order, and their weights."""
    shingles, counts = np.unique(shingle_hashes(words, np.array([0, len(words)]), size)[0], return_counts=True)
    return shingles, 1 + np.log(counts)


def signatures(shingles: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set and slot, 32 bits of the shingle that arrives there first.

    The sets stand one after another in ``shingles``, ``sizes`` long. A set's
    processes stop once its slots are full and time has passed the last of them.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    times, winners = np.full(len(sizes) * SLOTS, np.inf), np.zeros(len(sizes) * SLOTS, np.uint32)
    running, clock, drawn = np.arange(len(shingles)), np.zeros(len(shingles)), 0
    while len(running):
        # The n-th arrival of a shingle depends on the shingle and n alone, so equal shingles behave alike everywhere.
        draws = max(1, min(SLOTS, len(shingles) // (8 * len(running))))
        numbers = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(shingles[running, None] + numbers)
        waits = -np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / weights[running, None]
        at = clock[running, None] + np.cumsum(waits, axis=1)
        clock[running], drawn = at[:, -1], drawn + draws
        slots = owner[running, None] * SLOTS + ((random & np.uint64(0xFFF)) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(times, slots.ravel(), at.ravel())
        row, column = np.nonzero(at == times[slots])
        winners[slots[row, column]] = shingles[running[row]] >> np.uint64(32)
        full_at = times.reshape(-1, SLOTS).max(axis=1)
        running = running[clock[running] <= full_at[owner[running]]]
    return winners.reshape(-1, SLOTS)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted shingle sets; with equal weights, the plain Jaccard."""
    (ids_a, x), (ids_b, y) = a, b
    both, i, j = np.intersect1d(ids_a, ids_b, assume_unique=True, return_indices=True)
    only = x.sum() - x[i].sum(), y.sum() - y[j].sum()
    total = 0.0
    for ratio, count in zip(*np.unique(x[i] / y[j], return_counts=True)):
        # Scale b so that these shingles weigh the same on both sides.
        union = np.maximum(x[i], ratio * y[j]).sum() + only[0] + ratio * only[1]
        total += x[i][x[i] / y[j] == ratio].sum() / union if count else 0.0
    return total


SIGNED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("node", pa.binary()), ("slots", pa.binary())])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, slots = [], []
        for _, part in text_slices(batch.column(2), SLICE_BYTES // 2):
            words, offsets = word_hashes(part)
            texts = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            nodes += [hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in texts]
            sets = [weighted_shingles(own) for own in texts if len(own)]
            if sets:
                signed = iter(signatures(*map(np.concatenate, zip(*sets)), np.array([len(x) for x, _ in sets])))
            slots += [next(signed).tobytes() if len(own) else None for own in texts]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(nodes, pa.binary()), pa.array(slots, pa.binary())], schema=SIGNED)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots for each pair of rows."""
    if len(a) * len(b) <= BLOCK:
        return (a[:, None] == b[None]).mean(axis=2, dtype=np.float32)
    equal = np.zeros((len(a), len(b)), np.uint8)
    for k in range(a.shape[1]):
        equal += a[:, k, None] == b[None, :, k]
    return equal / np.float32(a.shape[1])


def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    slots = (np.frombuffer(b"".join(x), np.uint32).reshape(-1, SLOTS) for x in (a, b))
    return pd.Series(np.equal(*slots).mean(axis=1))


def _alike(cell: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that join all texts of a bucket which agree in a share of ``least`` of their slots, without those that add nothing.

    A cell holds whole buckets, or one or two blocks of a large one.
    """
    links = []
    for _, texts in cell.groupby("bucket"):
        slots = np.frombuffer(b"".join(texts["slots"]), np.uint32).reshape(-1, SLOTS)
        nodes, root = texts["node"].to_numpy(), np.arange(len(texts))
        left = np.flatnonzero(texts["block"] == texts["first"])
        right = np.flatnonzero(texts["block"] == texts["second"])
        for a, near in zip(left, _agreement(slots[left], slots[right]) >= least):
            for tree in np.unique(root[right[near]]):
                if tree != root[a]:
                    links.append((nodes[a], nodes[tree]))
                    root[root == tree] = root[a]
    return pd.DataFrame(links, columns=["node", "other"])


def _links(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that join all texts of a cell which are similar enough, without those that add nothing.

    A cell holds one block, or two whose texts are compared across.
    """
    group = group.drop_duplicates("node").sort_values(["block", "node"], ignore_index=True)
    slots = np.frombuffer(b"".join(group["slots"]), np.uint32).reshape(-1, SLOTS)
    sides = group["block"].to_numpy()
    cut = int(np.searchsorted(sides, sides[0], side="right"))
    one = cut == len(group)
    if one and group["first"].iloc[0] != group["second"].iloc[0]:
        return pd.DataFrame({"a": [], "b": []})  # the other block is empty
    left, right = (np.arange(len(group)),) * 2 if one else (np.arange(cut), np.arange(cut, len(group)))
    near = _agreement(slots[left], slots[right])
    i, j = np.nonzero(near >= threshold - ESTIMATE_MARGIN)
    if one:
        i, j = i[i < j], j[i < j]
    order = np.argsort(-near[i, j], kind="stable")
    i, j = left[i[order]], right[j[order]]
    sets: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    root = np.arange(len(group))
    links = []
    for a, b in zip(i.tolist(), j.tolist()):
        if root[a] == root[b]:
            continue
        for k in (a, b):
            if k not in sets:
                text = pa.array([group["text"][k]], pa.large_string())
                sets[k] = weighted_shingles(word_hashes(text)[0])
        if similarity(sets[a], sets[b]) >= threshold:
            root[root == root[b]] = root[a]
            links.append((group["node"][a], group["node"][b]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, text_key, class_id, kept) per document of ``docs`` (doc_id, text).

    Documents are in one class if a chain of texts leads from one to the other whose
    neighbours have a similarity of at least ``threshold``. ``class_id`` is the
    smallest doc_id of the class, and ``kept`` marks the document that stands for it;
    ``text_key`` is Spark's xxhash64 of the text. Texts that differ only in case,
    marks and white space are copies; texts without a word (null, empty, only marks)
    are in no class with others: their class_id is their doc_id and they are kept.
    Repeated rows are copies, and all of them carry the same ``kept``.
    """
    signed = _signed(docs)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key"))
    texts = signed.where("node is not null").groupBy("node").agg(first.alias("sample"), F.first("slots").alias("slots"))
    texts = stored(texts.withColumn("short", F.xxhash64("node")), "texts")
    links = _links_within(_gathered(texts, threshold), texts, docs, threshold)

    named = texts.select("node", "sample").join(connected_components(links, "a", "b"), "node", "left")
    named = named.withColumn("class", F.coalesce("component", "node"))
    heads = named.groupBy("class").agg(F.min("sample").alias("head"))
    of_text = named.join(heads, "class").select("node", "head")
    same = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))
    return signed.drop("slots").join(of_text, "node", "left").select(
        "doc_id",
        "text_key",
        F.when(F.isnull("node"), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        (F.isnull("node") | same).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with all its columns and one document of each class; repeated rows are kept once."""
    kept = near_duplicate_classes(docs, threshold).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    # The rows travel as one column, so that no name of theirs meets one of these.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return rows.join(kept.distinct(), same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def _signed(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return stored(keyed.mapInArrow(_sign, "doc_id long, text_key long, node binary, slots binary"), "signatures")


def _gathered(texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Groups (node, component) in which all texts meet that share a band and may be similar enough.

    Every text of a bucket is compared with one centre. If a text agrees with the
    centre in all but a few slots, whatever is similar to it is gathered there too.
    The others are compared with each other where the centre has left any apart.
    ``short`` stands for a text where many rows move; two texts with the same one
    only add a candidate.
    """
    width = 4 * BAND_SLOTS
    bands = [F.xxhash64(F.lit(k), F.substring("slots", k * width + 1, width)) for k in range(SLOTS // BAND_SLOTS)]
    members = texts.select("short", F.explode(F.array(*bands)).alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("short").alias("centre"), F.count("*").alias("texts")).where("texts > 1")
    around = members.join(centres, "bucket").where("short <> centre").select("bucket", "short", "centre", "texts")
    others = texts.select(F.col("short").alias("centre"), F.col("node").alias("other"), F.col("slots").alias("other_slots"))
    estimate = F.pandas_udf(_estimate, "double")
    compared = (
        around.select("short", "centre").distinct()
        .join(texts.select("short", "node", "slots"), "short")
        .join(others, "centre")
        .select("short", "centre", "node", "other", estimate("slots", "other_slots").alias("agreement"))
    )
    compared = stored(compared, "compared")
    least = threshold - ESTIMATE_MARGIN
    gather_at = min(GATHER_AT, least)

    # Shares of unequal slots obey the triangle inequality: what is similar to a text this near to the centre is gathered.
    near_centre = gather_at + 1 - least
    apart = around.where("texts > 2").join(compared.where(F.col("agreement") < near_centre), ["short", "centre"])
    crowded = apart.groupBy("bucket").agg(F.count("*").alias("left"), F.min("agreement").alias("lowest"))
    crowded = crowded.where((F.col("left") > 1) & (F.col("lowest") < gather_at)).select("bucket")
    rest = stored(apart.join(crowded, "bucket").select("bucket", "node"), "apart")
    met = _dealt(_placed(rest, "bucket").join(texts.select("node", "slots"), "node"), "bucket", "node", "slots")
    alike = met.applyInPandas(lambda cell: _alike(cell, least), "node binary, other binary")

    near = compared.where(F.col("agreement") >= gather_at).select("node", "other")
    return stored(connected_components(near.union(alike), "node", "other"), "candidates")


def _placed(members: DataFrame, group: str) -> DataFrame:
    """``members`` (``group``, node) with a cell and a block: small groups share a cell with others, a large one is dealt into blocks."""
    cells = members.count() // BLOCK + 1
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    hashed = F.xxhash64(group)
    return (
        members.join(sizes, group)
        .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(hashed, F.lit(cells))).otherwise(hashed))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    )


def _dealt(placed: DataFrame, *columns: str) -> GroupedData:
    """Each text in all cells (cell, first, second) in which its block meets a block of the group."""
    dealt = (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .select("cell", "first", "second", "block", *columns)
    )
    dealt = dealt.repartition(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "cell", "first", "second")
    return dealt.groupBy("cell", "first", "second")


def _links_within(groups: DataFrame, texts: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts of a group."""
    placed = (
        _placed(groups, "component")
        .join(texts, "node")
        .select("cell", "block", "blocks", "node", "slots", F.col("sample.doc_id").alias("id"), F.col("sample.text_key").alias("key"))
    )
    found = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    dealt = _dealt(placed.join(docs.select("doc_id", "text"), found), "node", "slots", "text")
    return dealt.applyInPandas(lambda cell: _links(cell, threshold), "a binary, b binary")
