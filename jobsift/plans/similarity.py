"""Repost detection across postings: near-identical descriptions and linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components_by_key
from ..operators.similarity import near_duplicate_pairs
from ..session import work_root
from ..sources import tables
from .postings import survivor_rows

NEAR_DUPLICATE_THRESHOLD = 0.8


def near_duplicate_descriptions(
    spark: SparkSession, folder: str, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Pairs of distinct postings whose descriptions, of at least five words, share most 5-word shingles.

    Every reported pair has exact shingle Jaccard >= ``threshold`` (0.8) and is
    found with probability above 0.999; identical descriptions are always paired.
    """
    work_root(spark)
    posts = survivor_rows(spark, folder, "jobDescription").where(F.col("jobDescription").isNotNull())
    pairs = near_duplicate_pairs(posts, "jobId", "jobDescription", threshold)
    return pairs.select(F.col("id_a").alias("jobId_a"), F.col("id_b").alias("jobId_b"), "similarity")


def link_path(url: F.Column) -> F.Column:
    """A posting link without its query string (everything from the first '?')."""
    return F.substring_index(url, "?", 1)


def repost_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Posting ids linked through a shared link path or identical description, clustered."""
    work_root(spark)
    items = tables.raw_items(spark, folder, "jobId", "jobUrl", "jobDescription").where(F.col("jobId").isNotNull())
    by_url = items.where(F.col("jobUrl").isNotNull()).select(
        F.col("jobId").alias("node"), F.concat(F.lit("u:"), link_path(F.col("jobUrl"))).alias("key")
    )
    by_text = items.where(F.col("jobDescription").isNotNull() & (F.col("jobDescription") != "")).select(
        F.col("jobId").alias("node"), F.concat(F.lit("d:"), F.sha2("jobDescription", 256)).alias("key")
    )
    unlinked = items.select(F.col("jobId").alias("node"), F.lit(None).cast("string").alias("key"))
    clusters = components_by_key(by_url.unionByName(by_text).unionByName(unlinked))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("jobId"), F.col("component").alias("cluster_id"), "cluster_size"
    )
