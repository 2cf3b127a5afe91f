"""Token ids of a corpus as byte planes: written in document order, with a chunk index.

A chunk holds whole documents. Its ids are cut into blocks of ``BLOCK`` ids, each
block is turned so that the first bytes of all ids stand together, then the
second ones and so on, and each of these planes is compressed on its own with
zstandard. Chunks are rows of a Parquet table (``chunks``), written by the tasks
that encode the texts, so that any store Spark writes to will do and a lost
task is simply repeated. The index (``shards``) says at which id of the whole
corpus each shard begins; a chunk says where it begins in its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import Encoder
from .words import text_slices

BLOCK = 1 << 16
LEVEL = 1
CHUNKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
    ]
)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes, four for each block of ids."""
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    blocks = (ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK))
    return [pack(np.ascontiguousarray(block[:, k]).tobytes()) for block in blocks for k in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for i in range(0, len(planes), 4):
        turned = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i : i + 4]], axis=1)
        blocks.append(np.ascontiguousarray(turned).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids under ``path`` in ascending order of doc_id.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` closes each
    document. Null and empty texts have that id alone. Documents without a doc_id
    come first, and those that share one stand in the order of their texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        encoder = Encoder.of(tokenizer)
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                columns = [[shard], [first], [len(ids)], [batch.column(0).slice(row, len(texts)).to_pylist()], [np.diff(bounds) + 1], [to_planes(ids)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, CHUNKS.types)], schema=CHUNKS)
                first += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "shard int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/chunks")
    totals = docs.sparkSession.read.parquet(f"{path}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each task of the job above.
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    totals.withColumn("start", before).write.parquet(f"{path}/shards")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row (doc_id, start, ids) per written document: ``ids`` as little-endian unsigned 32-bit integers, ``start`` the ids of all documents before it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                raw = from_planes(chunk["planes"])
                bounds = np.concatenate(([0], np.cumsum(chunk["lengths"])))
                buffers = [None, pa.py_buffer(4 * bounds.astype(np.int32)), pa.py_buffer(raw)]
                ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
                shard = pa.array(np.full(len(ids), chunk["shard"], np.int32))
                start = pa.array(chunk["first_id"] + bounds[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(chunk["doc_ids"], pa.int64()), shard, start, ids], names=["doc_id", "shard", "within", "ids"])

    chunks = spark.read.parquet(f"{path}/chunks").select("shard", "first_id", "doc_ids", "lengths", "planes")
    shards = spark.read.parquet(f"{path}/shards").select("shard", "start")
    found = chunks.mapInArrow(decode, "doc_id long, shard int, within long, ids binary")
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("start") + F.col("within")).alias("start"), "ids")
