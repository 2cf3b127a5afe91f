"""Streaming jobs over the item, run and landing-file tables.

Each job reads its table as a file stream, processes what is available in
micro-batches (``availableNow``), and returns the result over everything read so
far. Runs can arrive up to 20 days late in event time. Jobs whose output must
not change once written leave it to Spark's watermark to hold rows back; what is
still held back is added to the returned result but not stored, so a later run
on the same work folder decides it anew together with late data.
"""

from __future__ import annotations

import logging
import os
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text, times
from ..operators import upsert
from ..plans import sql_rules as R
from ..plans.postings import RUN_TIMES_SQL
from ..session import run_dir, use_utc, work_root
from ..sources import landing, tables, versions, warehouse
from .state import add_share, has_share, open_groups, read_shares, run_until_caught_up, table_stream

log = logging.getLogger("jobsift.streaming")

LATENESS = "20 days"
REPOST_WINDOW = timedelta(days=30)
LATE_FILE = timedelta(hours=24)


def _paths(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    use_utc(spark)
    work_root(spark)
    root = work_dir or run_dir(spark, name)
    return root, os.path.join(root, "_checkpoint")


def _timed_items(items: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Items with a posting id, with their run's search and event time."""
    runs = tables.run_times(spark, folder).withColumnRenamed("ingested_at", "event_time")
    return items.where(F.col("jobId").isNotNull()).join(runs, "snapshot_id")


# ------------------------------------------------------------ latest per search

NEWEST_RUN = "search_id bigint, snapshot_id bigint, ingested_at timestamp"


def _newest_runs(runs: DataFrame) -> DataFrame:
    newest = runs.groupBy("search_id").agg(F.max(F.struct("ingested_at", "snapshot_id")).alias("run"))
    return newest.select("search_id", "run.snapshot_id", "run.ingested_at")


def streaming_latest_per_search(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest run of every search and its item count, published after each micro-batch."""
    root, checkpoint = _paths(spark, "latest_per_search", work_dir)
    newest_root, table_root = os.path.join(root, "newest"), os.path.join(root, "table")

    def counted() -> DataFrame:
        newest = _newest_runs(read_shares(spark, newest_root, NEWEST_RUN))
        # Only the newest runs' items are counted.
        keys = tables.item_rows(spark, folder).join(newest, "snapshot_id", "left_semi").distinct()
        counts = keys.groupBy("snapshot_id").agg(F.count("*").alias("items"))
        return newest.join(counts, "snapshot_id", "left").select(
            "search_id", "snapshot_id", "ingested_at", F.coalesce("items", F.lit(0)).alias("items")
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        runs = batch.select("search_id", "snapshot_id", times.parse_instant("ingested_at_utc").alias("ingested_at"))
        add_share(_newest_runs(runs), newest_root, batch_id)
        versions.publish(counted(), table_root)

    run_until_caught_up(table_stream(spark, folder, "snapshots", max_files_per_trigger), on_batch, checkpoint)
    return spark.read.parquet(versions.latest_path(spark, table_root))


# -------------------------------------------------------- seniority counts

SIGHTING = (
    "search_id bigint, jobId string, first struct<event_time: timestamp, snapshot_id: bigint, item_pos: int, seniority: string>"
)


def streaming_seniority_counts(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running distinct postings per search and seniority (of the first sighting), published after each micro-batch."""
    root, checkpoint = _paths(spark, "seniority_counts", work_dir)
    first_root, counts_root = os.path.join(root, "first_seen"), os.path.join(root, "counts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        seniority = text.derive_seniority("jobTitle", "experienceLevel").alias("seniority")
        sighting = F.struct("event_time", "snapshot_id", "item_pos", seniority)
        first = _timed_items(batch, spark, folder).groupBy("search_id", "jobId").agg(F.min(sighting).alias("first"))
        add_share(first, first_root, batch_id)
        seen = read_shares(spark, first_root, SIGHTING).groupBy("search_id", "jobId").agg(F.min("first").alias("first"))
        counts = seen.groupBy("search_id", "first.seniority").agg(F.count("*").alias("postings"))
        versions.publish(counts, counts_root)

    run_until_caught_up(table_stream(spark, folder, "posting_items", max_files_per_trigger), on_batch, checkpoint)
    return spark.read.parquet(versions.latest_path(spark, counts_root))


# ---------------------------------------------------- new postings by day

FIRST_DAY = "search_id bigint, jobId string, day date"
DAY_COUNT = "search_id bigint, day date, new_postings bigint"


def streaming_new_postings_by_day(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Postings first seen per search and UTC day, each day stored once late runs can no longer change it."""
    root, checkpoint = _paths(spark, "new_postings_by_day", work_dir)
    seen_root, days_root = os.path.join(root, "seen"), os.path.join(root, "days")
    items = table_stream(spark, folder, "posting_items", max_files_per_trigger).select("snapshot_id", "jobId")
    sightings = (
        _timed_items(items, spark, folder)
        .withWatermark("event_time", LATENESS)
        .groupBy("search_id", "jobId", F.window("event_time", "1 day").alias("window"))
        .agg(F.count("*").alias("sightings"))
    )

    def new_postings(days: DataFrame) -> DataFrame:
        """First day of every posting that no earlier closed day holds."""
        first = days.groupBy("search_id", "jobId").agg(F.to_date(F.min("window.start")).alias("day"))
        return first.join(read_shares(spark, seen_root, FIRST_DAY), ["search_id", "jobId"], "left_anti")

    def per_day(postings: DataFrame) -> DataFrame:
        return postings.groupBy("search_id", "day").agg(F.count("*").alias("new_postings"))

    def on_closed_days(days: DataFrame, batch_id: int) -> None:
        # The counts go first: a batch replayed between the two writes still finds its postings unseen.
        new = new_postings(days)
        add_share(per_day(new), days_root, batch_id)
        add_share(new, seen_root, batch_id)

    run_until_caught_up(sightings, on_closed_days, checkpoint)
    still_open = new_postings(open_groups(spark, checkpoint).select("key.*"))
    return read_shares(spark, days_root, DAY_COUNT).unionByName(per_day(still_open))


# ------------------------------------------------------------- item dedupe

ITEM = "snapshot_id bigint, item_pos int, jobId string, event_time timestamp"


def pass_reposts(items: DataFrame, kept: DataFrame) -> DataFrame:
    """Items more than 30 days after the last kept item of their posting, in event-time order.

    ``items`` holds at most one row per posting and instant, none earlier than those
    of ``kept``. Every round keeps each posting's earliest item that is still free,
    so the rounds grow with the time that ``items`` spans, not with its rows.
    """
    last = kept.groupBy("jobId").agg(F.max("event_time").alias("last_kept"))
    rounds = [kept.limit(0)]
    while True:
        free = F.col("last_kept").isNull() | (F.col("event_time") > F.col("last_kept") + REPOST_WINDOW)
        items = items.join(last, "jobId", "left").where(free).drop("last_kept").checkpoint()
        if items.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        first = items.groupBy("jobId").agg(F.min(F.struct("event_time", "snapshot_id", "item_pos")).alias("item"))
        first = first.select("item.snapshot_id", "item.item_pos", "jobId", "item.event_time").checkpoint()
        rounds.append(first)
        last = first.select("jobId", F.col("event_time").alias("last_kept"))


def streaming_item_dedupe(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Items whose posting was not passed in the previous 30 days, decided in event-time order."""
    root, checkpoint = _paths(spark, "item_dedupe", work_dir)
    kept_root = os.path.join(root, "kept")
    items = table_stream(spark, folder, "posting_items", max_files_per_trigger).select("snapshot_id", "item_pos", "jobId")
    instants = (
        _timed_items(items, spark, folder)
        .withWatermark("event_time", LATENESS)
        .groupBy("jobId", "event_time")
        .agg(F.min(F.struct("snapshot_id", "item_pos")).alias("item"))
    )

    def passed(ready: DataFrame) -> DataFrame:
        """Those of ``ready`` to keep; of the kept items only those of the last 30 days matter."""
        since = ready.agg((F.min("event_time") - REPOST_WINDOW).alias("since")).first()["since"]
        kept = read_shares(spark, kept_root, ITEM).where(F.col("event_time") >= F.lit(since))
        return pass_reposts(ready.select("item.snapshot_id", "item.item_pos", "jobId", "event_time"), kept)

    def on_batch(ready: DataFrame, batch_id: int) -> None:
        if not has_share(spark, kept_root, batch_id):
            add_share(passed(ready.checkpoint()), kept_root, batch_id)

    run_until_caught_up(instants, on_batch, checkpoint)
    waiting = open_groups(spark, checkpoint).select("key.jobId", "key.event_time", F.col("value.min").alias("item"))
    return read_shares(spark, kept_root, ITEM).unionByName(passed(waiting))


# ------------------------------------------------------------- file monitor

HOUR = "hour timestamp, files bigint, ok bigint, empty bigint, corrupt bigint, late bigint"
FILE_COUNTS = ["files", "ok", "empty", "corrupt", "late"]


def streaming_file_monitor(
    spark: SparkSession, folder: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per landing hour: files arrived, usable, empty, corrupt and late; one alert row for each hour with a corrupt file."""
    root, checkpoint = _paths(spark, "file_monitor", work_dir)
    hours_root, alerts_root = os.path.join(root, "hours"), os.path.join(root, "alerts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        late = F.col("landed_at") - times.parse_instant("env.ingested_at_utc") > LATE_FILE
        hours = (
            landing.with_status(batch)
            .groupBy(F.date_trunc("hour", "landed_at").alias("hour"))
            .agg(
                F.count("*").alias("files"),
                *[F.count_if(F.col("status") == s).alias(s) for s in ("ok", "empty", "corrupt")],
                F.count_if((F.col("status") != "corrupt") & late).alias("late"),
            )
        )
        hours = hours.checkpoint()
        alerted = read_shares(spark, alerts_root, HOUR)
        alerts = hours.where("corrupt > 0").join(alerted, "hour", "left_anti")
        if not alerts.isEmpty():
            log.warning("corrupt snapshot files landed; see the alerts in %s", alerts_root)
            add_share(alerts, alerts_root, batch_id)
        add_share(hours, hours_root, batch_id)

    run_until_caught_up(table_stream(spark, folder, "snapshot_files", max_files_per_trigger), on_batch, checkpoint)
    return read_shares(spark, hours_root, HOUR).groupBy("hour").agg(*[F.sum(c).alias(c) for c in FILE_COUNTS])


# --------------------------------------------------------- incremental load

APPLIED = "jobId string, landing struct<landed_at: timestamp, file_path: string>"


def streaming_landing_load(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Continuously validate landed files, transform the usable ones and upsert them.

    Each usable file is one snapshot loaded with its landing time. Per posting the
    last-landed file wins (ties: file path), also when files are read out of order.
    Corrupt files go to a quarantine table with a reason.
    """
    root, checkpoint = _paths(spark, "landing_load", work_dir)
    wh_root, applied_root, quarantine_root, keyless_root = (
        os.path.join(root, p) for p in ("warehouse", "applied", "quarantine", "keyless")
    )
    base = base if base is not None else warehouse.conform(tables.read_table(spark, folder, "jobs_warehouse"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        checked = landing.with_status(batch).checkpoint()
        add_share(landing.corrupt_files(checked), quarantine_root, batch_id)
        items = landing.items_of(checked, "landed_at").drop("jobDescription")
        keyless = items.where(F.col("jobId").isNull()).groupBy("file_path").agg(F.count("*").alias("keyless_items"))
        add_share(keyless, keyless_root, batch_id)

        file = F.struct("landed_at", "file_path")
        keyed = items.where(F.col("jobId").isNotNull()).withColumn("landing", file)
        row = F.struct(*[c for c in keyed.columns if c != "jobId"])
        last = keyed.groupBy("jobId").agg(F.max_by(row, F.struct("landing", -F.col("item_pos"))).alias("row"))
        applied = read_shares(spark, applied_root, APPLIED).groupBy("jobId").agg(F.max("landing").alias("before"))
        last = last.select("jobId", "row.*").join(applied, "jobId", "left")
        last = last.where(F.col("before").isNull() | (F.col("landing") >= F.col("before"))).checkpoint()

        shaped = last.withColumns(
            {
                "jobTitleClean": text.clean_title("jobTitle"),
                "seniority": text.derive_seniority("jobTitle", "experienceLevel"),
                "city": text.extract_city("location"),
            }
        )
        warehouse.add_load(upsert.stamp(shaped, F.col("landed_at")), wh_root, base)
        add_share(last.select("jobId", "landing"), applied_root, batch_id)

    run_until_caught_up(table_stream(spark, folder, "snapshot_files", max_files_per_trigger), on_batch, checkpoint)
    return warehouse.read_latest(spark, wh_root, base)


# Reference SQL of the final results, as batch definitions over the whole tables.

LATEST_PER_SEARCH_SQL = f"""
WITH r AS {RUN_TIMES_SQL},
     n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY t DESC, snapshot_id DESC) AS rn FROM r)
           WHERE rn = 1),
     c AS (SELECT snapshot_id, count(DISTINCT item_pos) AS items FROM posting_items GROUP BY snapshot_id)
SELECT n.search_id, n.snapshot_id, n.t AS ingested_at, coalesce(c.items, 0) AS items FROM n LEFT JOIN c USING (snapshot_id)
"""

_FIRST_SQL = f"""
(SELECT * FROM (SELECT o.*, row_number() OVER (PARTITION BY search_id, jobId ORDER BY t, snapshot_id, item_pos) AS rn
 FROM (SELECT i.*, r.search_id, r.t FROM (SELECT DISTINCT * FROM posting_items WHERE jobId IS NOT NULL) i
       JOIN {RUN_TIMES_SQL} r USING (snapshot_id)) o) WHERE rn = 1)
"""

SENIORITY_COUNTS_SQL = f"""
SELECT search_id, {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority, count(*) AS postings
FROM {_FIRST_SQL} GROUP BY 1, 2
"""

NEW_POSTINGS_BY_DAY_SQL = f"SELECT search_id, CAST(t AS DATE) AS day, count(*) AS new_postings FROM {_FIRST_SQL} GROUP BY 1, 2"
