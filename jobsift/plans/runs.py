"""Per-run reports: what each scraper run held, kept and reported.

All of these group by run (snapshot_id) or search, after one hash aggregate
that removes stored copies. Runs are bounded by the search's item cap, so
per-run windows stay small whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text, times
from ..operators.dedupe import first_per_run
from ..sources import tables
from . import sql_rules as R
from .load import base_warehouse, daily_summary_of
from .transform import TRANSFORM_STAGE_SQL, newest_snapshot_id, seniority_report, snapshot_items, transform_rows


class NoSnapshotsError(LookupError):
    """The snapshots table is empty."""


def _usable_score() -> F.Column:
    s = F.col("keywordMatchScorePercentage")
    return F.when(~F.isnan(s), s)


def unique_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting once per run, at its earliest position, with its number of copies."""
    df = tables.items(spark, folder, "jobId")
    return df.groupBy("snapshot_id", "jobId").agg(
        F.min("item_pos").alias("item_pos"), F.count(F.lit(1)).alias("copies")
    ).select("snapshot_id", "jobId", "item_pos", "copies")


UNIQUE_ITEMS_SQL = """
SELECT snapshot_id, jobId, min(item_pos) AS item_pos, count(DISTINCT item_pos) AS copies
FROM posting_items GROUP BY snapshot_id, jobId
"""


def dedupe_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Items before dedup, distinct postings after, and duplicates removed, for every run."""
    per_key = tables.items(spark, folder, "jobId").groupBy("snapshot_id", "jobId").count()
    per_run = per_key.groupBy("snapshot_id").agg(
        F.sum("count").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")
    )
    snaps = tables.read_table(spark, folder, "snapshots").select("snapshot_id").distinct()
    out = snaps.join(per_run, "snapshot_id", "left").fillna(0, ["rows_before", "rows_after"])
    return out.select(
        "snapshot_id",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
    )


DEDUPE_AUDIT_SQL = """
WITH g AS (SELECT snapshot_id, jobId, count(*) AS c
           FROM (SELECT DISTINCT snapshot_id, item_pos, jobId FROM posting_items) GROUP BY snapshot_id, jobId),
     a AS (SELECT snapshot_id, sum(c) AS b, count(*) AS n FROM g GROUP BY snapshot_id)
SELECT s.snapshot_id, CAST(coalesce(b, 0) AS BIGINT) AS rows_before, CAST(coalesce(n, 0) AS BIGINT) AS rows_after,
       CAST(coalesce(b, 0) - coalesce(n, 0) AS BIGINT) AS duplicates_removed
FROM (SELECT DISTINCT snapshot_id FROM snapshots) s LEFT JOIN a USING (snapshot_id)
"""


def _run_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's items reduced as the transform reduces them, with seniority."""
    df = tables.raw_items(spark, folder, "jobId", "jobTitle", "experienceLevel", "keywordMatchScorePercentage")
    return first_per_run(df).withColumn("seniority", text.derive_seniority("jobTitle", "experienceLevel"))


_RUN_POSTINGS_SQL = f"""
SELECT *, {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, jobId ORDER BY item_pos) AS rn
      FROM (SELECT DISTINCT * FROM posting_items)) WHERE rn = 1
"""


def seniority_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated postings per seniority in every run."""
    return _run_postings(spark, folder).groupBy("snapshot_id", "seniority").agg(F.count(F.lit(1)).alias("postings"))


SENIORITY_BREAKDOWN_SQL = f"""
SELECT snapshot_id, seniority, count(*) AS postings FROM ({_RUN_POSTINGS_SQL}) GROUP BY snapshot_id, seniority
"""


def avg_score_by_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean supplied score per seniority in every run, with the number of scores used."""
    return _run_postings(spark, folder).groupBy("snapshot_id", "seniority").agg(
        F.avg(_usable_score()).alias("avg_score"), F.count(_usable_score()).alias("scored")
    )


AVG_SCORE_BY_SENIORITY_SQL = f"""
SELECT snapshot_id, seniority,
       avg(CASE WHEN isnan(keywordMatchScorePercentage) THEN NULL ELSE keywordMatchScorePercentage END) AS avg_score,
       count(CASE WHEN isnan(keywordMatchScorePercentage) THEN NULL ELSE keywordMatchScorePercentage END) AS scored
FROM ({_RUN_POSTINGS_SQL}) GROUP BY snapshot_id, seniority
"""


def _stored_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stored_per_run(spark, folder)


def item_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed against stored items for every run: ok, short, over or empty."""
    snaps = tables.read_table(spark, folder, "snapshots").select("snapshot_id", "item_count").distinct()
    df = snaps.join(_stored_per_run(spark, folder), "snapshot_id", "left").fillna(0, ["stored"])
    claimed, stored = F.col("item_count"), F.col("stored")
    status = (
        F.when((claimed == 0) & (stored == 0), "empty")
        .when(claimed == stored, "ok")
        .when(stored < claimed, "short")
        .otherwise("over")
    )
    return df.select(
        "snapshot_id", claimed.alias("claimed"), stored, (claimed - stored).alias("missing"), status.alias("status")
    )


ITEM_COUNT_CHECK_SQL = """
WITH st AS (SELECT snapshot_id, count(*) AS stored FROM (SELECT DISTINCT snapshot_id, item_pos FROM posting_items)
            GROUP BY snapshot_id)
SELECT s.snapshot_id, s.item_count AS claimed, coalesce(stored, 0) AS stored, s.item_count - coalesce(stored, 0) AS missing,
       CASE WHEN s.item_count = 0 AND coalesce(stored, 0) = 0 THEN 'empty' WHEN s.item_count = coalesce(stored, 0) THEN 'ok'
            WHEN coalesce(stored, 0) < s.item_count THEN 'short' ELSE 'over' END AS status
FROM (SELECT DISTINCT snapshot_id, item_count FROM snapshots) s LEFT JOIN st USING (snapshot_id)
"""


def search_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, empty runs, items, items per run, capped runs and last run for every saved search."""
    specs = tables.read_table(spark, folder, "search_specs").select("search_id", "max_items")
    runs = tables.run_times(spark, folder).join(_stored_per_run(spark, folder), "snapshot_id", "left").fillna(0, ["stored"])
    per_search = runs.join(specs, "search_id", "left").groupBy("search_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("stored") == 0).alias("empty_runs"),
        F.sum("stored").alias("items"),
        F.count_if(F.col("stored") >= F.col("max_items")).alias("capped_runs"),
        F.max("ingested_at").alias("last_run"),
    )
    out = specs.select("search_id").join(per_search, "search_id", "left")
    return out.select(
        "search_id",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("empty_runs", F.lit(0)).alias("empty_runs"),
        F.coalesce("items", F.lit(0)).alias("items"),
        (F.col("items") / F.col("runs")).alias("avg_items"),
        F.coalesce("capped_runs", F.lit(0)).alias("capped_runs"),
        "last_run",
    )


SEARCH_RUN_STATS_SQL = f"""
WITH st AS (SELECT snapshot_id, count(*) AS stored FROM (SELECT DISTINCT snapshot_id, item_pos FROM posting_items)
            GROUP BY snapshot_id),
     r AS (SELECT DISTINCT snapshot_id, search_id, {R.instant('ingested_at_utc')} AS t FROM snapshots),
     rs AS (SELECT r.*, coalesce(st.stored, 0) AS stored FROM r LEFT JOIN st USING (snapshot_id))
SELECT ss.search_id, count(rs.snapshot_id) AS runs, count(rs.snapshot_id) FILTER (WHERE rs.stored = 0) AS empty_runs,
       CAST(coalesce(sum(rs.stored), 0) AS BIGINT) AS items, sum(rs.stored) / count(rs.snapshot_id) AS avg_items,
       count(rs.snapshot_id) FILTER (WHERE rs.stored >= ss.max_items) AS capped_runs, max(rs.t) AS last_run
FROM search_specs ss LEFT JOIN rs USING (search_id) GROUP BY ss.search_id
"""


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest run of each search by landing instant, flagging the newest overall."""
    raw = tables.read_table(spark, folder, "snapshots")
    if raw.isEmpty():
        raise NoSnapshotsError(f"no snapshots in {folder}; nothing to choose from")
    runs = tables.run_times(spark, folder)
    key = F.struct("ingested_at", "snapshot_id")
    per_search = runs.groupBy("search_id").agg(F.max_by(F.struct("snapshot_id", "ingested_at"), key).alias("w"))
    per_search = per_search.select("search_id", "w.snapshot_id", "w.ingested_at")
    # One row per search: the global newest is picked over that small result.
    overall = F.max(F.struct("ingested_at", "snapshot_id")).over(Window.partitionBy())
    return per_search.withColumn("is_newest", F.struct("ingested_at", "snapshot_id") == overall)


LATEST_SNAPSHOT_SQL = f"""
WITH r AS (SELECT DISTINCT snapshot_id, search_id, {R.instant('ingested_at_utc')} AS t FROM snapshots),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY t DESC NULLS LAST, snapshot_id DESC) AS rn,
                       row_number() OVER (ORDER BY t DESC NULLS LAST, snapshot_id DESC) AS g FROM r)
SELECT search_id, snapshot_id, t AS ingested_at, g = 1 AS is_newest FROM ranked WHERE rn = 1
"""


def cap_items(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """At most the cap of items per run, newest publication first (n overrides every cap)."""
    df = tables.items(spark, folder, "jobId", "publishedAt")
    if n is None:
        specs = tables.read_table(spark, folder, "search_specs").select("search_id", "max_items")
        caps = tables.read_table(spark, folder, "snapshots").select("snapshot_id", "search_id").distinct()
        caps = caps.join(specs, "search_id").select("snapshot_id", F.col("max_items").alias("cap"))
        df = df.join(caps, "snapshot_id", "left")
        # The largest cap of any search (a fixed-size table) as a literal bound lets
        # Spark keep at most that many rows per run on the map side.
        bound = specs.agg(F.max("max_items")).first()[0] or 0
    else:
        df = df.withColumn("cap", F.lit(n))
        bound = n
    w = Window.partitionBy("snapshot_id").orderBy(
        times.parse_published("publishedAt").desc_nulls_last(), F.col("jobId").asc_nulls_last(), "item_pos"
    )
    ranked = df.withColumn("rank", F.row_number().over(w))
    kept = ranked.where((F.col("rank") <= F.lit(int(bound))) & (F.col("rank") <= F.col("cap")))
    return kept.select("snapshot_id", "item_pos", "jobId", "rank")


CAP_ITEMS_SQL = f"""
WITH i AS (SELECT DISTINCT snapshot_id, item_pos, jobId, publishedAt FROM posting_items),
     c AS (SELECT DISTINCT s.snapshot_id, ss.max_items AS cap FROM snapshots s JOIN search_specs ss USING (search_id)),
     r AS (SELECT i.*, c.cap, row_number() OVER (PARTITION BY i.snapshot_id
              ORDER BY {R.published('publishedAt')} DESC NULLS LAST, jobId ASC NULLS LAST, item_pos) AS rank
           FROM i LEFT JOIN c USING (snapshot_id))
SELECT snapshot_id, item_pos, jobId, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= cap
"""


def ordered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The transform's two seniority reports and the warehouse summary as one ranked listing."""
    sid = newest_snapshot_id(spark, folder)
    rows = transform_rows(snapshot_items(spark, folder, sid))
    rep = seniority_report(rows)
    summary = daily_summary_of(base_warehouse(spark, folder))
    parts = [
        rep.select(F.lit("breakdown").alias("report"), "seniority", F.col("postings").cast("double").alias("value"),
                   F.col("postings").alias("n")),
        rep.select(F.lit("avg_score").alias("report"), "seniority", F.col("avg_score").alias("value"),
                   F.lit(0).cast("bigint").alias("n")),
        summary.select(F.lit("summary").alias("report"), "seniority", F.col("postings").cast("double").alias("value"),
                       F.col("postings").alias("n")),
    ]
    listing = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("report").orderBy(F.desc("n"), F.asc_nulls_last("seniority"))
    return listing.select("report", F.row_number().over(w).alias("position"), "seniority", "value")


ORDERED_REPORTS_SQL = """
WITH t AS ({transform}),
     rep AS (SELECT seniority, count(*) AS n,
                    avg(CASE WHEN isnan(keywordMatchScorePercentage) THEN NULL ELSE keywordMatchScorePercentage END) AS a
             FROM t GROUP BY seniority),
     summ AS (SELECT seniority, count(*) AS n FROM jobs_warehouse GROUP BY seniority),
     l AS (SELECT 'breakdown' AS report, seniority, CAST(n AS DOUBLE) AS value, n FROM rep
           UNION ALL SELECT 'avg_score', seniority, a, 0 FROM rep
           UNION ALL SELECT 'summary', seniority, CAST(n AS DOUBLE), n FROM summ)
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY n DESC, seniority ASC NULLS LAST) AS INTEGER)
       AS position, seniority, value FROM l
""".format(transform=TRANSFORM_STAGE_SQL)
