"""Deduplication of scraped items, deterministic at any partitioning.

Two shapes, chosen by what the result needs:

* ``keep_first`` ranks rows inside a key with ``row_number() == 1``. Spark
  plans that filter as a partial ``WindowGroupLimit`` before the shuffle and a
  final one after it, so a hot key (the promoted posting is a tenth of all
  rows) reaches its reducer as one row per map task, not as all its rows.
* ``survivors`` uses a single aggregate (``min_by`` over an ordering struct),
  which also gets map-side partial aggregation, and counts occurrences in the
  same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (null keys group together): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_run_order() -> list[Column]:
    """Survivor order across runs: latest landing instant, higher snapshot_id, lowest position."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("snapshot_id").desc(), F.col("item_pos").asc()]


def survivors(items_with_time: DataFrame) -> DataFrame:
    """(jobId, snapshot_id, item_pos, occurrences) of the survivor of every jobId.

    ``items_with_time`` holds distinct (snapshot_id, item_pos, jobId, ingested_at)
    rows. Null ingested instants sort oldest.
    """
    order = F.struct(
        F.coalesce(-F.unix_micros("ingested_at"), F.lit(2**63 - 1)).alias("t"),
        (-F.col("snapshot_id")).alias("s"),
        F.col("item_pos").alias("p"),
    )
    return items_with_time.groupBy("jobId").agg(
        F.min_by(F.struct("snapshot_id", "item_pos"), order).alias("w"),
        F.count(F.lit(1)).alias("occurrences"),
    ).select("jobId", "w.snapshot_id", "w.item_pos", "occurrences")


def first_per_run(df: DataFrame) -> DataFrame:
    """One row per (snapshot_id, jobId): the lowest item_pos, as the transform keeps."""
    return keep_first(df, ["snapshot_id", "jobId"], [F.col("item_pos").asc()])
