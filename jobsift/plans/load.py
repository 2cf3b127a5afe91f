"""The load stage: processed layer to the keyed warehouse, then the summary.

Read the processed Parquet (missing is an error, empty is a no-op), stamp the
rows for the warehouse, set keyless rows aside and add the others to the
warehouse. The per-seniority summary is a temp view over what a reader sees.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_instant
from ..operators import upsert
from ..session import run_dir
from ..sources import processed, tables, warehouse
from . import sql_rules as R
from .transform import TRANSFORM_STAGE_SQL, newest_snapshot_id, run_transform, snapshot_items, transform_rows

log = logging.getLogger("jobsift.load")

SUMMARY_VIEW = "v_daily_summary"


@dataclass
class LoadResult:
    table: DataFrame
    load_path: str | None
    rows_upserted: int
    null_keys_set_aside: int
    inserted: int
    table_total: int


def base_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse as earlier loads left it (the stored table, storage row ids dropped)."""
    return warehouse.conform(tables.read_table(spark, folder, "jobs_warehouse"))


def daily_summary_of(table: DataFrame) -> DataFrame:
    """Per seniority: rows, mean whole-number score to one decimal, latest load instant."""
    return table.groupBy("seniority").agg(
        F.count(F.lit(1)).alias("postings"),
        F.round(F.avg("keywordMatchScorePercentage"), 1).alias("avg_match_score"),
        F.max(parse_instant("loaded_at_utc")).alias("last_loaded"),
    )


def refresh_summary_view(table: DataFrame) -> DataFrame:
    summary = daily_summary_of(table).orderBy(F.desc("postings"), F.asc_nulls_last("seniority"))
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary


def load_processed(
    spark: SparkSession,
    processed_path: str,
    warehouse_root: str,
    base: DataFrame | None = None,
    load_time: str = upsert.DEFAULT_LOAD_TIME,
) -> LoadResult:
    """Upsert the processed layer into the warehouse at ``warehouse_root``, which first held ``base``."""
    batch_rows = processed.read_parquet(spark, processed_path)
    if batch_rows.isEmpty():
        log.warning("processed layer at %s has no rows; nothing to load", processed_path)
        table = warehouse.read_latest(spark, warehouse_root, base)
        return LoadResult(table, None, 0, 0, 0, warehouse.row_count(spark, warehouse_root, base))
    return load_batch(upsert.stamp(batch_rows, load_time), warehouse_root, base)


def load_batch(stamped: DataFrame, warehouse_root: str, base: DataFrame | None = None) -> LoadResult:
    """Add already stamped rows to the warehouse at ``warehouse_root``; all counts come from the load's own rows."""
    spark = stamped.sparkSession
    batch, keyless = upsert.split_null_keys(stamped)
    set_aside = keyless.count()
    if set_aside:
        log.warning("%d batch rows without jobId set aside", set_aside)
    path = warehouse.add_load(batch, warehouse_root, base)
    sizes = warehouse.read_load(spark, path).agg(F.count("*").alias("upserted"), F.count_if("is_new").alias("inserted")).first()
    table = warehouse.read_latest(spark, warehouse_root, base)
    total = warehouse.row_count(spark, warehouse_root, base)
    log.info("upserted %d rows (%d new); warehouse now holds %d rows", sizes.upserted, sizes.inserted, total)
    refresh_summary_view(table)
    return LoadResult(table, path, sizes.upserted, set_aside, sizes.inserted, total)


def run_load_stage(
    spark: SparkSession, folder: str, load_time: str = upsert.DEFAULT_LOAD_TIME, warehouse_dir: str | None = None
) -> LoadResult:
    """Transform the newest snapshot, then load it into the warehouse kept in ``warehouse_dir``.

    A new warehouse (by default each call makes one) starts from the stored table.
    """
    sid = newest_snapshot_id(spark, folder)
    result = run_transform(spark, folder, sid, run_dir(spark, "processed"))
    root = warehouse_dir or run_dir(spark, "warehouse")
    return load_processed(spark, result.parquet_path, root, base_warehouse(spark, folder), load_time)


def load_stage(spark: SparkSession, folder: str, load_time: str = upsert.DEFAULT_LOAD_TIME) -> DataFrame:
    """The whole warehouse after loading the newest snapshot."""
    return run_load_stage(spark, folder, load_time).table


def warehouse_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The table as a reader finds it after the load is published."""
    result = run_load_stage(spark, folder)
    root = os.path.dirname(result.load_path) if result.load_path else None
    return warehouse.read_latest(spark, root, base_warehouse(spark, folder)) if root else result.table


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the newest load did: rows upserted, keyless rows set aside, inserts, table total."""
    r = run_load_stage(spark, folder)
    return spark.createDataFrame(
        [(r.rows_upserted, r.null_keys_set_aside, r.inserted, r.table_total)],
        "rows_upserted bigint, null_keys_set_aside bigint, inserted bigint, table_total bigint",
    )


def stamp_load(spark: SparkSession, folder: str, load_time: str = upsert.DEFAULT_LOAD_TIME) -> DataFrame:
    """The newest snapshot's processed rows shaped as warehouse rows, keyless row included."""
    sid = newest_snapshot_id(spark, folder)
    return upsert.stamp(transform_rows(snapshot_items(spark, folder, sid)), load_time)


def upsert_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stamped newest snapshot into the stored warehouse, marking each row's change."""
    batch, _ = upsert.split_null_keys(stamp_load(spark, folder))
    return upsert.merge_with_change(base_warehouse(spark, folder), batch)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-seniority summary of the stored warehouse (all rows, keyless ones included)."""
    return daily_summary_of(base_warehouse(spark, folder))


DAILY_SUMMARY_SQL = f"""
SELECT seniority, count(*) AS postings, round(avg(keywordMatchScorePercentage), 1) AS avg_match_score,
       max({R.instant('loaded_at_utc')}) AS last_loaded
FROM jobs_warehouse GROUP BY seniority
"""


def stamped_sql(rows_sql: str, loaded_at_text: str) -> str:
    """Reference SQL of stamping processed rows for the warehouse."""
    return f"""
SELECT jobId, jobTitleClean, companyName, city, seniority, contractType, workType, sector, publishedAt,
       {R.coerce_score('keywordMatchScorePercentage')} AS keywordMatchScorePercentage,
       {R.flatten('matchedKeywords')} AS matchedKeywords, {R.flatten('unmatchedKeywords')} AS unmatchedKeywords,
       jobUrl, {loaded_at_text} AS loaded_at_utc
FROM ({rows_sql})
"""


STAMP_LOAD_SQL = stamped_sql(TRANSFORM_STAGE_SQL, "'2026-07-25T00:00:00.000000+00:00'")

UPSERT_POSTINGS_SQL = f"""
WITH batch AS (SELECT * FROM ({STAMP_LOAD_SQL}) WHERE jobId IS NOT NULL),
     wh AS (SELECT * EXCLUDE (row_id) FROM jobs_warehouse)
SELECT wh.*, 'keep' AS change FROM wh WHERE jobId IS NULL OR jobId NOT IN (SELECT jobId FROM batch)
UNION ALL
SELECT batch.*, CASE WHEN jobId IN (SELECT jobId FROM wh WHERE jobId IS NOT NULL) THEN 'update' ELSE 'insert' END
FROM batch
"""

LOAD_STAGE_SQL = f"SELECT * EXCLUDE (change) FROM ({UPSERT_POSTINGS_SQL})"

LOAD_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({STAMP_LOAD_SQL}) WHERE jobId IS NOT NULL) AS rows_upserted,
       (SELECT count(*) FROM ({STAMP_LOAD_SQL}) WHERE jobId IS NULL) AS null_keys_set_aside,
       (SELECT count(*) FROM ({UPSERT_POSTINGS_SQL}) WHERE change = 'insert') AS inserted,
       (SELECT count(*) FROM ({UPSERT_POSTINGS_SQL})) AS table_total
"""
