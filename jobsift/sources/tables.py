"""Readers for the posting tables, with the cleanup every job shares.

The tables are Parquet files named ``<table>.parquet`` under one folder. The
readers select columns early so Parquet column pruning reaches the scan, and
they remove stored copies (identical repeated rows) with a hash aggregate on
the projected columns only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.skills import Skill
from ..functions.times import parse_instant
from ..session import use_utc

ITEM_FIELDS = [
    "jobId",
    "jobTitle",
    "companyName",
    "location",
    "experienceLevel",
    "contractType",
    "workType",
    "sector",
    "publishedAt",
    "jobDescription",
    "keywordMatchScorePercentage",
    "matchedKeywords",
    "unmatchedKeywords",
    "jobUrl",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def items(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct posting items: one row per (snapshot_id, item_pos), stored copies once.

    Only ``cols`` are read besides the key. Copies are identical, so a
    distinct over the projected columns keeps exactly one row per key.
    """
    wanted = list(cols) or ITEM_FIELDS
    return read_table(spark, folder, "posting_items").select("snapshot_id", "item_pos", *wanted).distinct()


def item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(snapshot_id, item_pos) of every stored row, copies included; no other column is read."""
    return read_table(spark, folder, "posting_items").select("snapshot_id", "item_pos")


def item_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (snapshot_id, item_pos) keys: only the two key columns are read and shuffled."""
    return item_rows(spark, folder).distinct()


def stored_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """(snapshot_id, stored): distinct items kept for every run that has any."""
    return item_keys(spark, folder).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("stored"))


def raw_items(spark: SparkSession, folder: str, *cols: str | Column) -> DataFrame:
    """Posting items as stored, copies included (for jobs that dedupe by key anyway)."""
    wanted = list(cols) or ITEM_FIELDS
    return read_table(spark, folder, "posting_items").select("snapshot_id", "item_pos", *wanted)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapshots with the landing instant parsed: one row per snapshot_id."""
    snaps = read_table(spark, folder, "snapshots").dropDuplicates(["snapshot_id"])
    return snaps.withColumn("ingested_at", parse_instant("ingested_at_utc"))


def run_times(spark: SparkSession, folder: str) -> DataFrame:
    """(snapshot_id, search_id, ingested_at) of every distinct snapshot."""
    return (
        read_table(spark, folder, "snapshots")
        .select("snapshot_id", "search_id", parse_instant("ingested_at_utc").alias("ingested_at"))
        .distinct()
    )


def newest_first(ts: str = "ingested_at", snap: str = "snapshot_id") -> list[Column]:
    """Ordering of runs from newest: latest instant, then higher snapshot_id."""
    return [F.col(ts).desc_nulls_last(), F.col(snap).desc()]


def skills(spark: SparkSession, folder: str, profile_id: int | None = None) -> list[Skill]:
    """All profiles' skills, or one profile's, by position. People keep this short list by hand, so it fits the driver."""
    rows = read_table(spark, folder, "skill_profiles")
    if profile_id is not None:
        rows = rows.where(F.col("profile_id") == profile_id)
    return [Skill(*r) for r in rows.orderBy("profile_id", "position").select("profile_id", "keyword", "aliases").collect()]


def run_profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(snapshot_id, profile_id): the scoring profile of each run's search."""
    snaps = read_table(spark, folder, "snapshots").select("snapshot_id", "search_id").distinct()
    specs = read_table(spark, folder, "search_specs").select("search_id", "profile_id")
    return snaps.join(specs, "search_id", "left").select("snapshot_id", "profile_id")
