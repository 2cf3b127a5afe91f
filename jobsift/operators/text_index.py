"""An inverted index over texts, kept as a table, and BM25 ranking with it.

Each row says how often a word occurs in a document and how long that is. The rows are
sorted by word, so a search reads only the parts of the files that hold its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..session import run_dir

K1, B = 1.2, 0.75
ROWS_SORTED = 2_000_000  # rows of the index that a task sorts, some 200 MB
_DOCS_COUNTED = 1000


def words_of(text: Column) -> Column:
    """The runs of letters and digits of ``text``, lower-cased; null gives none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index ``docs`` (doc, text; ``doc`` unique) as the table ``path``: word, doc, times, length.

    The empty word stands for the document itself, so texts without words are counted too.
    """
    cut = docs.select("doc", words_of(F.col("text")).alias("words"))
    schema = StructType([StructField("word", StringType()), cut.schema["doc"], StructField("times", LongType()), StructField("length", IntegerType())])
    spark = docs.sparkSession
    counted = run_dir(spark, "counted-words")
    cut.mapInArrow(_count, schema).write.parquet(counted)
    rows = spark.read.schema(schema).parquet(counted)
    parts = rows.count() // ROWS_SORTED + 1
    rows.repartitionByRange(parts, "word", "doc").sortWithinPartitions("word", "doc").write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, doc, times, length) of each (doc, words): a document's words are counted where it stands."""
    for batch in batches:
        for first in range(0, batch.num_rows, _DOCS_COUNTED):
            docs, words = batch.slice(first, _DOCS_COUNTED).columns
            lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
            every = np.arange(len(docs))
            held = pa.table({"row": np.repeat(every, lengths), "word": words.flatten()})
            counts = held.group_by(["row", "word"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            row = np.concatenate([every, counts["row"].to_numpy()])
            word = pa.concat_arrays([pa.array([""] * len(docs), held["word"].type), *counts["word"].chunks])
            times = np.concatenate([np.ones(len(docs), np.int64), counts["count_all"].to_numpy()])
            columns = [word, docs.take(pa.array(row)), pa.array(times), pa.array(lengths[row].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "doc", "times", "length"])


def rank(index: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, doc, score) of every document that holds a word of the query, by BM25.

    ``queries`` has (query, text). Order, case and repetition of its words don't matter.
    """
    whole = index.where("word = ''").agg(F.count("*").alias("docs"), F.avg("length").alias("mean_length"))
    wanted = queries.select("query", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    hits = index.join(wanted.select("word").distinct(), "word")
    held_by = hits.groupBy("word").agg(F.count("*").alias("d"))
    weights = held_by.crossJoin(F.broadcast(whole)).select(  # the right side is one row
        "word", "mean_length", F.log(1 + (F.col("docs") - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("weight")
    )
    spread = K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    score = F.col("weight") * (K1 + 1) * F.col("times") / (F.col("times") + spread)
    found = hits.join(weights, "word").select("word", "doc", score.alias("score")).join(wanted, "word")
    return found.groupBy("query", "doc").agg(F.sum("score").alias("score"))
