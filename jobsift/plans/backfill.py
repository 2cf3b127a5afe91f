"""Warehouse rebuilds from stored history.

Replaying every snapshot in landing order with last-write-wins upserts ends
in a simple state: each posting holds the values of the latest run that
listed it. Instead of a driver loop of hundreds of merges, the rebuild
computes that state in one pass (a ranked dedupe over all items) and
publishes it as one table version.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import instant_literal, parse_instant
from ..operators import upsert
from ..operators.dedupe import keep_first, newest_run_order
from ..session import run_dir, work_root
from ..sources import tables, versions, warehouse
from ..sources.processed import PROCESSED_COLUMNS
from . import sql_rules as R
from .columns import enrich, project
from .load import base_warehouse, load_batch
from .postings import RUN_TIMES_SQL, survivor_rows

log = logging.getLogger("jobsift.backfill")

# Item fields the warehouse rows are built from; descriptions are never stored.
WAREHOUSE_SOURCE_FIELDS = [c for c in tables.ITEM_FIELDS if c not in ("jobId", "jobDescription")]


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows after loading every snapshot in time order, each stamped with its run's time."""
    surv = survivor_rows(spark, folder, *WAREHOUSE_SOURCE_FIELDS, known_runs_only=True)
    rows = enrich(surv).select(*PROCESSED_COLUMNS, "ingested_at")
    return upsert.stamp(rows, F.col("ingested_at"))


def history_backfill(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the warehouse from every stored snapshot and publish it as a new version."""
    keyless = tables.items(spark, folder, "jobId").where(F.col("jobId").isNull()).count()
    log.info("%d keyless items left out of the rebuild", keyless)
    root = table_root or run_dir(spark, "warehouse")
    warehouse.publish(backfill_rows(spark, folder), root)
    return warehouse.read_latest(spark, root)


def backfill_sql(runs: str = RUN_TIMES_SQL) -> str:
    """Reference SQL of a warehouse rebuilt from ``runs`` (snapshot_id, search_id, t)."""
    return f"""
SELECT jobId, {R.clean_title('jobTitle')} AS jobTitleClean, companyName, {R.extract_city('location')} AS city,
       {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority, contractType, workType, sector, publishedAt,
       {R.coerce_score('keywordMatchScorePercentage')} AS keywordMatchScorePercentage,
       {R.flatten('matchedKeywords')} AS matchedKeywords, {R.flatten('unmatchedKeywords')} AS unmatchedKeywords, jobUrl,
       strftime(t, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS loaded_at_utc
FROM (SELECT i.*, r.t, row_number() OVER (PARTITION BY i.jobId ORDER BY r.t DESC, i.snapshot_id DESC, i.item_pos) AS rn
      FROM (SELECT DISTINCT * FROM posting_items WHERE jobId IS NOT NULL) i JOIN {runs} r USING (snapshot_id))
WHERE rn = 1
"""


HISTORY_BACKFILL_SQL = backfill_sql()


def _within(instant: Column, periods: list[tuple[str, str]]) -> Column:
    inside = [(instant >= instant_literal(start)) & (instant < instant_literal(end)) for start, end in periods]
    return F.coalesce(reduce(Column.__or__, inside, F.lit(False)), F.lit(False))


def take_back(spark: SparkSession, folder: str, table_root: str, from_time: str, to_time: str) -> DataFrame:
    """Take the loads of all runs from ``from_time`` up to, but not including, ``to_time`` out of a rebuilt warehouse.

    The warehouse in ``table_root`` is one that :func:`history_backfill` wrote. Postings whose row
    came from these runs get the row that the latest other run gives them, or are removed if no
    other run lists them; the result tells which (``change``). Periods are remembered beside the
    table, so runs taken back earlier stay out. Only items of the postings concerned are ranked again.
    """
    bounds = spark.range(1).select(F.lit(from_time).alias("from_time"), F.lit(to_time).alias("to_time"))
    taken = os.path.join(table_root, "taken-back")
    versions.publish(bounds, taken, versions.ADDED)
    # One row for each time that somebody took loads back.
    periods = [tuple(row) for row in spark.read.schema(bounds.schema).parquet(*versions.additions_since(spark, taken, None)).collect()]

    table = warehouse.read_latest(spark, table_root)
    faulty = table.where(_within(parse_instant("loaded_at_utc"), periods)).select("jobId").checkpoint()
    sound_runs = tables.run_times(spark, folder).where(~_within(F.col("ingested_at"), periods)).select("snapshot_id", "ingested_at")
    items = tables.raw_items(spark, folder, "jobId", *WAREHOUSE_SOURCE_FIELDS).join(faulty, "jobId", "left_semi")
    latest = keep_first(items.join(sound_runs, "snapshot_id"), ["jobId"], newest_run_order())
    restored = upsert.stamp(enrich(latest).select(*PROCESSED_COLUMNS, "ingested_at"), F.col("ingested_at")).checkpoint()
    warehouse.publish(table.join(faulty, "jobId", "left_anti").unionByName(restored), table_root)

    change = F.when(F.isnull("loaded_at_utc"), "removed").otherwise("restored").alias("change")
    return faulty.join(restored, "jobId", "left").select("jobId", change, *warehouse.WAREHOUSE_COLUMNS[1:])


def load_rollback(
    spark: SparkSession, folder: str, from_time: str = "2026-04-01T00:00:00Z", to_time: str = "2026-07-01T00:00:00Z", table_root: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from every snapshot, then take the loads of a faulty period back out of it."""
    root = table_root or run_dir(spark, "warehouse")
    history_backfill(spark, folder, root)
    return take_back(spark, folder, root, from_time, to_time)


_SOUND_RUNS_SQL = f"(SELECT * FROM {RUN_TIMES_SQL} WHERE t IS NULL OR t < TIMESTAMP '2026-04-01' OR t >= TIMESTAMP '2026-07-01')"

LOAD_ROLLBACK_SQL = f"""
SELECT jobId, CASE WHEN s.loaded_at_utc IS NULL THEN 'removed' ELSE 'restored' END AS change, s.* EXCLUDE (jobId)
FROM ({HISTORY_BACKFILL_SQL}) a LEFT JOIN ({backfill_sql(_SOUND_RUNS_SQL)}) s USING (jobId)
WHERE a.loaded_at_utc >= '2026-04-01' AND a.loaded_at_utc < '2026-07-01'
"""


def newest_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """(snapshot_id, search_id, ingested_at) of each search's newest run; one row per search."""
    runs = tables.run_times(spark, folder)
    key = F.struct("ingested_at", "snapshot_id")
    newest = runs.groupBy("search_id").agg(F.max_by(F.struct("snapshot_id", "ingested_at"), key).alias("w"))
    return newest.select("w.snapshot_id", "search_id", "w.ingested_at")


def all_searches_refresh(
    spark: SparkSession, folder: str, load_time: str = upsert.DEFAULT_LOAD_TIME, table_root: str | None = None
) -> DataFrame:
    """Refresh the stored warehouse from the newest snapshot of every saved search in one load."""
    newest = newest_per_search(spark, folder)
    # One row per search: bounded by the fixed-size search table, so it is broadcast.
    items = (
        tables.raw_items(spark, folder, "jobId", *WAREHOUSE_SOURCE_FIELDS)
        .join(F.broadcast(newest), "snapshot_id")
        .where(F.col("jobId").isNotNull())
    )
    # Used by the per-search report and by the load: computed once, kept in the checkpoint folder.
    work_root(spark)
    batch = keep_first(items, ["jobId"], newest_run_order()).checkpoint()
    for r in batch.groupBy("search_id").count().collect():
        log.info("search %s: %d rows upserted", r["search_id"], r["count"])
    root = table_root or run_dir(spark, "warehouse")
    stamped = upsert.stamp(project(enrich(batch)), load_time)
    result = load_batch(stamped, root, base_warehouse(spark, folder))
    return result.table


ALL_SEARCHES_REFRESH_SQL = f"""
WITH r AS {RUN_TIMES_SQL},
     nw AS (SELECT snapshot_id, t FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY t DESC NULLS LAST,
                                                                     snapshot_id DESC) AS rn FROM r) WHERE rn = 1),
     b AS (SELECT * EXCLUDE (rn) FROM (
             SELECT i.*, row_number() OVER (PARTITION BY i.jobId ORDER BY nw.t DESC NULLS LAST, i.snapshot_id DESC, i.item_pos) AS rn
             FROM (SELECT DISTINCT * FROM posting_items WHERE jobId IS NOT NULL) i JOIN nw USING (snapshot_id)) WHERE rn = 1),
     s AS (SELECT jobId, {R.clean_title('jobTitle')} AS jobTitleClean, companyName, {R.extract_city('location')} AS city,
                  {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority, contractType, workType, sector,
                  publishedAt, {R.coerce_score('keywordMatchScorePercentage')} AS keywordMatchScorePercentage,
                  {R.flatten('matchedKeywords')} AS matchedKeywords, {R.flatten('unmatchedKeywords')} AS unmatchedKeywords,
                  jobUrl, '2026-07-25T00:00:00.000000+00:00' AS loaded_at_utc FROM b),
     wh AS (SELECT * EXCLUDE (row_id) FROM jobs_warehouse)
SELECT * FROM wh WHERE jobId IS NULL OR jobId NOT IN (SELECT jobId FROM s)
UNION ALL SELECT * FROM s
"""

