"""Distinct postings of any period, from a small stored summary of each day.

A sketch counts distinct ids roughly and can be merged with others without counting any
twice. So sketches of 1, 2, 4, 8, ... days are kept, and any period is covered by just
two of them that may overlap.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import times
from ..session import run_dir
from ..sources import tables, versions

# 2^14 registers: a standard error of 0.8 %.
REGISTERS_LOG2 = 14

DAY_SCHEMA = "day date, runs bigint, sketch binary"


def summarise_days(spark: SparkSession, folder: str, days_dir: str) -> None:
    """Add the days that ``days_dir`` lacks to it: their runs and a sketch of the posting ids these list.

    The newest stored day is summarised anew, since runs may have landed on it since.
    Only items of runs of these days are read into sketches.
    """
    runs = tables.run_times(spark, folder).where("ingested_at is not null").select("snapshot_id", times.utc_date("ingested_at").alias("day")).distinct()
    stored = stored_days(spark, days_dir)
    known = stored.agg(F.max("day")).first()[0] if stored is not None else None
    if known is not None:
        runs = runs.join(stored.where(F.col("day") < known).select("day"), "day", "left_anti")
    listed = tables.raw_items(spark, folder, "jobId").join(runs, "snapshot_id").where("jobId is not null")
    sketches = listed.groupBy("day").agg(F.hll_sketch_agg("jobId", F.lit(REGISTERS_LOG2)).alias("sketch"))
    days = runs.groupBy("day").agg(F.count("*").alias("runs")).join(sketches, "day", "left").select("day", "runs", "sketch")
    versions.publish(days, days_dir, versions.ADDED)


def stored_days(spark: SparkSession, days_dir: str) -> DataFrame | None:
    """The summaries of all days, the latest of each; None before the first."""
    paths = versions.additions_since(spark, days_dir, None)
    if not paths:
        return None
    added = [spark.read.schema(DAY_SCHEMA).parquet(path).withColumn("number", F.lit(k)) for k, path in enumerate(paths)]
    newest = F.max_by(F.struct("runs", "sketch"), "number").alias("d")
    return reduce(DataFrame.union, added).groupBy("day").agg(newest).select("day", "d.runs", "d.sketch")


def _merged(*sketches: str) -> F.Column:
    """The union of two sketches of which either may be missing."""
    a, b = map(F.col, sketches)
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def count_periods(days: DataFrame, work_dir: str) -> DataFrame:
    """(from_day, to_day, runs, approx_postings) for each pair of ``days`` (day, runs, sketch), from these alone.

    The days of the market are few; their sketches never pass through the driver.
    """
    spark = days.sparkSession
    ordered = days.select("day", "runs").orderBy("day").collect()
    places = spark.createDataFrame([(r.day, k) for k, r in enumerate(ordered)], "day date, place int")
    before = [0]
    for row in ordered:
        before.append(before[-1] + row.runs)
    path = os.path.join(work_dir, "spans")
    span = 1
    days.join(places, "day").select("place", "sketch").write.parquet(os.path.join(path, "span=1"))
    while 2 * span <= len(ordered):
        half = spark.read.parquet(os.path.join(path, f"span={span}"))
        other = half.select((F.col("place") - span).alias("place"), F.col("sketch").alias("other"))
        half.join(other, "place").select("place", _merged("sketch", "other").alias("sketch")).write.parquet(os.path.join(path, f"span={2 * span}"))
        span *= 2
    spans = spark.read.parquet(path).select(F.col("span").cast("int").alias("span"), "place", "sketch")

    pairs = [(a.day, b.day, i, j, 1 << (j - i + 1).bit_length() - 1, before[j + 1] - before[i]) for i, a in enumerate(ordered) for j, b in enumerate(ordered) if i <= j]
    periods = spark.createDataFrame(pairs, "from_day date, to_day date, i int, j int, span int, runs bigint")
    start = spans.select("span", F.col("place").alias("i"), F.col("sketch").alias("first"))
    end = spans.select("span", (F.col("place") + F.col("span") - 1).alias("j"), F.col("sketch").alias("last"))
    found = periods.join(start, ["span", "i"]).join(end, ["span", "j"])
    number = F.coalesce(F.hll_sketch_estimate(_merged("first", "last")), F.lit(0)).cast("double")
    return found.select("from_day", "to_day", "runs", number.alias("approx_postings"))


def distinct_postings_any_period(spark: SparkSession, folder: str, days_dir: str | None = None) -> DataFrame:
    """Runs, and distinct postings within 5 %, for every period between two days with runs.

    ``days_dir`` keeps the daily summaries; a later call adds the days since.
    """
    root = days_dir or run_dir(spark, "posting-days")
    summarise_days(spark, folder, root)
    return count_periods(stored_days(spark, root), run_dir(spark, "posting-spans"))


EXACT_POSTINGS_BY_PERIOD_SQL = """
WITH r AS (SELECT DISTINCT snapshot_id, CAST(timezone('UTC', TRY_CAST(ingested_at_utc AS TIMESTAMPTZ)) AS DATE) AS day FROM snapshots),
     d AS (SELECT DISTINCT day FROM r WHERE day IS NOT NULL)
SELECT a.day AS from_day, b.day AS to_day, count(DISTINCT r.snapshot_id) AS runs, count(DISTINCT jobId) AS postings
FROM d a JOIN d b ON a.day <= b.day JOIN r ON r.day BETWEEN a.day AND b.day LEFT JOIN posting_items i ON i.snapshot_id = r.snapshot_id
GROUP BY 1, 2
"""
