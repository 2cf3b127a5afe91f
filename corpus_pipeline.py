"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run`` writes
every stage's result to the shared work folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import near_duplicates, quality, queries, secret_scan, tiling
from jobsift.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality, as the labelled ones mark it."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.of_quality(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return tiling.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by their kind; the documents stay."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents and place the pieces in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
