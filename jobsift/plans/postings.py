"""Posting life across runs: survivors, sightings, versions, diffs and trends.

An *observation* is one posting in one run: the run's lowest item position
for that jobId, with the run's search and landing instant. Everything here
is built from observations with aggregates (partial on the map side, so the
promoted posting that sits in nearly every run costs one row per map task)
or with windows over one posting's runs, which are bounded by the run count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text, times
from ..operators.dedupe import first_per_run, keep_first, newest_run_order, survivors
from ..session import run_dir
from ..sources import tables
from ..sources.versions import latest_path, publish
from . import sql_rules as R

TRACKED = [
    "jobTitleClean",
    "companyName",
    "city",
    "seniority",
    "contractType",
    "workType",
    "sector",
    "publishedAt",
    "score",
]


def observations(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """One row per (run, non-null jobId): lowest position, with search_id and ingested_at."""
    df = tables.raw_items(spark, folder, "jobId", *cols).where(F.col("jobId").isNotNull())
    return first_per_run(df).join(tables.run_times(spark, folder), "snapshot_id")


def tracked_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with the attributes whose changes make a new version."""
    obs = observations(
        spark,
        folder,
        "jobTitle",
        "companyName",
        "location",
        "experienceLevel",
        "contractType",
        "workType",
        "sector",
        "publishedAt",
        "keywordMatchScorePercentage",
    )
    return obs.select(
        "jobId",
        "snapshot_id",
        "search_id",
        "ingested_at",
        text.clean_title("jobTitle").alias("jobTitleClean"),
        "companyName",
        text.extract_city("location").alias("city"),
        text.derive_seniority("jobTitle", "experienceLevel").alias("seniority"),
        "contractType",
        "workType",
        "sector",
        "publishedAt",
        F.col("keywordMatchScorePercentage").alias("score"),
    )


def _differs(a: str, b: str) -> F.Column:
    """True when any tracked attribute differs (null equals null, NaN equals NaN)."""
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return cond


# ------------------------------------------------------------- survivors


def survivor_rows(spark: SparkSession, folder: str, *cols: str | Column, known_runs_only: bool = False) -> DataFrame:
    """The surviving item of every non-null jobId over all runs (newest run, lowest position).

    Items of runs missing from ``snapshots`` rank oldest, or are left out with ``known_runs_only``.
    """
    df = tables.raw_items(spark, folder, "jobId", *cols).where(F.col("jobId").isNotNull())
    how = "inner" if known_runs_only else "left"
    df = df.join(tables.run_times(spark, folder).select("snapshot_id", "ingested_at"), "snapshot_id", how)
    return keep_first(df, ["jobId"], newest_run_order())


def dedupe_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per jobId over all items: the survivor's run and position, and its occurrences."""
    df = tables.items(spark, folder, "jobId")
    df = df.join(tables.run_times(spark, folder).select("snapshot_id", "ingested_at"), "snapshot_id", "left")
    return survivors(df)


RUN_TIMES_SQL = f"(SELECT DISTINCT snapshot_id, search_id, {R.instant('ingested_at_utc')} AS t FROM snapshots)"

DEDUPE_POSTINGS_SQL = f"""
WITH j AS (SELECT i.*, r.t FROM (SELECT DISTINCT snapshot_id, item_pos, jobId FROM posting_items) i
           LEFT JOIN {RUN_TIMES_SQL} r USING (snapshot_id)),
     k AS (SELECT *, row_number() OVER (PARTITION BY jobId ORDER BY t DESC NULLS LAST, snapshot_id DESC, item_pos) AS rn,
                  count(*) OVER (PARTITION BY jobId) AS occurrences FROM j)
SELECT jobId, snapshot_id, item_pos, occurrences FROM k WHERE rn = 1
"""

SURVIVORS_SQL = f"""
(SELECT * EXCLUDE (rn) FROM (
   SELECT i.*, r.t, row_number() OVER (PARTITION BY i.jobId ORDER BY r.t DESC NULLS LAST, i.snapshot_id DESC, i.item_pos) AS rn
   FROM (SELECT DISTINCT * FROM posting_items WHERE jobId IS NOT NULL) i LEFT JOIN {RUN_TIMES_SQL} r USING (snapshot_id))
 WHERE rn = 1)
"""

OBSERVATIONS_SQL = f"""
(SELECT f.*, r.search_id, r.t FROM (
   SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, jobId ORDER BY item_pos) AS rn
                               FROM (SELECT DISTINCT * FROM posting_items WHERE jobId IS NOT NULL)) WHERE rn = 1) f
 JOIN {RUN_TIMES_SQL} r USING (snapshot_id))
"""

TRACKED_SQL = f"""
(SELECT jobId, snapshot_id, search_id, t, {R.clean_title('jobTitle')} AS jobTitleClean, companyName,
        {R.extract_city('location')} AS city, {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority,
        contractType, workType, sector, publishedAt, keywordMatchScorePercentage AS score
 FROM {OBSERVATIONS_SQL})
"""


# ------------------------------------------------------------ first, last


def posting_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, runs, searches, and the first later run of its searches."""
    obs = observations(spark, folder)
    life = obs.groupBy("jobId").agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("search_id").alias("searches"),
    )
    pairs = obs.select("jobId", "search_id").distinct().join(life.select("jobId", "last_seen"), "jobId")
    gone = _first_run_after(spark, folder, pairs).groupBy("jobId").agg(F.min("next_run").alias("gone_since"))
    return life.join(gone, "jobId", "left").select(
        "jobId", "first_seen", "last_seen", "runs", "searches", "gone_since"
    )


def _first_run_after(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    """For (jobId, search_id, last_seen) rows, the search's first run strictly after last_seen.

    Postings last seen by one run share their answer, so it is looked up once for each search and
    instant: in one sorted pass over each day of a search, or from a per-search calendar of
    "first run after this day", whose size is searches times days, not data.
    """
    runs = tables.run_times(spark, folder).select("search_id", "ingested_at", times.utc_date("ingested_at").alias("day"))
    asked = pairs.where("last_seen is not null").select("search_id", "last_seen").distinct()
    asked = asked.withColumn("day", times.utc_date("last_seen"))
    instants = asked.withColumn("run_at", F.lit(None).cast("timestamp")).unionByName(
        runs.where("day is not null").select("search_id", F.lit(None).cast("timestamp").alias("last_seen"), "day", F.col("ingested_at").alias("run_at"))
    )
    # From the latest instant backwards: the frame only grows, and ends before runs of the same instant.
    latest_first = Window.partitionBy("search_id", "day").orderBy(-F.unix_micros(F.coalesce("run_at", "last_seen")))
    after = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    same_day = instants.withColumn("same_day_next", F.min("run_at").over(after)).where("last_seen is not null").drop("run_at")
    first_of_day = runs.groupBy("search_id", "day").agg(F.min("ingested_at").alias("first_t"))
    span = first_of_day.groupBy("search_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("search_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    later = Window.partitionBy("search_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    next_days = (
        calendar.join(first_of_day, ["search_id", "day"], "left")
        .withColumn("later_first", F.min("first_t").over(later))
        .select("search_id", "day", "later_first")
    )
    next_runs = same_day.join(next_days, ["search_id", "day"], "left").select(
        "search_id", "last_seen", F.coalesce("same_day_next", "later_first").alias("next_run")
    )
    return pairs.join(next_runs, ["search_id", "last_seen"], "left").select("jobId", "search_id", "next_run")


POSTING_FIRST_LAST_SEEN_SQL = f"""
WITH obs AS {OBSERVATIONS_SQL},
     life AS (SELECT jobId, min(t) AS first_seen, max(t) AS last_seen, count(*) AS runs,
                     count(DISTINCT search_id) AS searches FROM obs GROUP BY jobId),
     gone AS (SELECT l.jobId, min(r.t) AS g FROM life l JOIN (SELECT DISTINCT jobId, search_id FROM obs) p USING (jobId)
              JOIN {RUN_TIMES_SQL} r ON r.search_id = p.search_id AND r.t > l.last_seen GROUP BY l.jobId)
SELECT life.*, gone.g AS gone_since FROM life LEFT JOIN gone USING (jobId)
"""


# --------------------------------------------------------------- versions


def scd2_versions(tracked: DataFrame) -> DataFrame:
    """Validity intervals of each posting's consecutive distinct states.

    States are compared within each day first, and then each day's first state with the last one
    of the day before. So a posting that nearly every run lists is spread over its days.
    """
    order, state = F.struct("ingested_at", "snapshot_id"), F.struct(*TRACKED)
    rows = tracked.select("*", times.utc_date("ingested_at").alias("day"), state.alias("state"))
    over_days = Window.partitionBy("jobId").orderBy("day")
    in_day = Window.partitionBy("jobId", "day").orderBy("ingested_at", "snapshot_id")

    last = rows.groupBy("jobId", "day").agg(F.max_by("state", order).alias("last"))
    day_before = last.select("jobId", "day", F.lag("last").over(over_days).alias("day_before"))
    marked = rows.join(day_before, ["jobId", "day"]).withColumn("before", F.coalesce(F.lag("state").over(in_day), "day_before"))
    starts = marked.where(~F.col("state").eqNullSafe(F.col("before")))

    per_day = starts.groupBy("jobId", "day").agg(F.count("*").alias("n"), F.min("ingested_at").alias("first"))
    placed = per_day.select(
        "jobId", "day", (F.sum("n").over(over_days) - F.col("n")).alias("earlier"), F.lead("first").over(over_days).alias("next_day")
    )
    valid_to = F.coalesce(F.lead("ingested_at").over(in_day), "next_day")
    return starts.join(placed, ["jobId", "day"]).select(
        "jobId",
        (F.col("earlier") + F.row_number().over(in_day)).cast("int").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *TRACKED,
    )


def posting_scd2_history(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Versioned history of every posting, kept as a table in ``history_dir`` that each call extends.

    Only postings that runs have listed since the last call are compared again, over all their
    runs, since a run may be recorded late. The others keep their stored history. Every call
    publishes a complete version, and earlier ones stay readable.
    """
    root = history_dir or run_dir(spark, "posting_history")
    history_root, runs_root = os.path.join(root, "history"), os.path.join(root, "runs")
    runs = tables.run_times(spark, folder).select("snapshot_id").distinct()
    tracked = tracked_observations(spark, folder)
    stored, known = latest_path(spark, history_root), latest_path(spark, runs_root)
    if stored and known:
        new = runs.join(spark.read.parquet(known), "snapshot_id", "left_anti")
        touched = tables.raw_items(spark, folder, "jobId").join(new, "snapshot_id", "left_semi").where("jobId is not null").select("jobId").distinct()
        kept = spark.read.parquet(stored).join(touched, "jobId", "left_anti")
        history = kept.unionByName(scd2_versions(tracked.join(touched, "jobId", "left_semi")))
    else:
        history = scd2_versions(tracked)
    path = publish(history, history_root)
    publish(runs, runs_root)  # last, so that a call cut short is made up for by the next
    return spark.read.parquet(path)


_DIFF_SQL = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)

POSTING_SCD2_HISTORY_SQL = f"""
WITH o AS {TRACKED_SQL},
     c AS (SELECT *, CASE WHEN lag(snapshot_id) OVER w IS NULL OR {_DIFF_SQL} THEN 1 ELSE 0 END AS chg
           FROM o WINDOW w AS (PARTITION BY jobId ORDER BY t, snapshot_id)),
     v AS (SELECT *, sum(chg) OVER (PARTITION BY jobId ORDER BY t, snapshot_id ROWS UNBOUNDED PRECEDING) AS version FROM c),
     g AS (SELECT jobId, version, min(t) AS valid_from, {', '.join(f'arg_min_null({c}, (t, snapshot_id)) AS {c}' for c in TRACKED)}
           FROM v GROUP BY jobId, version)
SELECT jobId, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY jobId ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY jobId ORDER BY version) IS NULL AS is_current,
       {', '.join(TRACKED)}
FROM g
"""


# ----------------------------------------------------------------- diffs


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each run against the previous run of its search: new, removed, changed or same."""
    runs = tables.run_times(spark, folder)
    order = Window.partitionBy("search_id").orderBy("ingested_at", "snapshot_id")
    chain = runs.select("snapshot_id", F.lag("snapshot_id").over(order).alias("prev_snapshot_id"))
    obs = tracked_observations(spark, folder).select("snapshot_id", "jobId", *TRACKED)
    cur = obs.select("snapshot_id", "jobId", *[F.col(c).alias(f"c_{c}") for c in TRACKED], F.lit(True).alias("_c"))
    prev = obs.join(chain.where(F.col("prev_snapshot_id").isNotNull()),
                    obs["snapshot_id"] == chain["prev_snapshot_id"]).select(
        chain["snapshot_id"], "jobId", *[F.col(c).alias(f"p_{c}") for c in TRACKED], F.lit(True).alias("_p")
    )
    both = cur.join(prev, ["snapshot_id", "jobId"], "full")
    status = (
        F.when(F.col("_p").isNull(), "new")
        .when(F.col("_c").isNull(), "removed")
        .when(_differs("c_", "p_"), "changed")
        .otherwise("same")
    )
    return both.join(chain, "snapshot_id", "left").select("snapshot_id", "prev_snapshot_id", "jobId", status.alias("status"))


_DIFF_PAIR_SQL = " OR ".join(f"c.{c} IS DISTINCT FROM p.{c}" for c in TRACKED)

SNAPSHOT_DIFF_SQL = f"""
WITH r AS {RUN_TIMES_SQL},
     chain AS (SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY search_id ORDER BY t, snapshot_id) AS prev_snapshot_id FROM r),
     o AS {TRACKED_SQL},
     p AS (SELECT ch.snapshot_id AS sid, o.* FROM o JOIN chain ch ON o.snapshot_id = ch.prev_snapshot_id),
     j AS (SELECT coalesce(c.snapshot_id, p.sid) AS snapshot_id, coalesce(c.jobId, p.jobId) AS jobId,
                  CASE WHEN p.jobId IS NULL THEN 'new' WHEN c.jobId IS NULL THEN 'removed'
                       WHEN {_DIFF_PAIR_SQL} THEN 'changed' ELSE 'same' END AS status
           FROM o c FULL OUTER JOIN p ON c.snapshot_id = p.sid AND c.jobId = p.jobId)
SELECT j.snapshot_id, chain.prev_snapshot_id, j.jobId, j.status FROM j LEFT JOIN chain USING (snapshot_id)
"""


# ---------------------------------------------------------------- trends


def daily_posting_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: runs, postings seen, postings first seen, and change against the day before."""
    runs = tables.run_times(spark, folder).withColumn("day", times.utc_date("ingested_at"))
    per_day = runs.groupBy("day").agg(F.count(F.lit(1)).alias("runs"))
    obs = observations(spark, folder).withColumn("day", times.utc_date("ingested_at"))
    seen = obs.select("day", "jobId").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("postings_seen"))
    first = obs.groupBy("jobId").agg(F.min("ingested_at").alias("first_seen"))
    new = first.groupBy(times.utc_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_postings"))
    days = per_day.join(seen, "day", "left").join(new, "day", "left").fillna(0, ["postings_seen", "new_postings"])
    yesterday = days.select(F.date_add("day", 1).alias("day"), F.col("postings_seen").alias("_prev"))
    return days.join(yesterday, "day", "left").select(
        "day", "runs", "postings_seen", "new_postings", (F.col("postings_seen") - F.col("_prev")).alias("change_vs_prev_day")
    )


DAILY_POSTING_TRENDS_SQL = f"""
WITH r AS (SELECT *, CAST(t AS DATE) AS day FROM {RUN_TIMES_SQL}),
     o AS (SELECT *, CAST(t AS DATE) AS day FROM {OBSERVATIONS_SQL}),
     pd AS (SELECT day, count(*) AS runs FROM r GROUP BY day),
     seen AS (SELECT day, count(DISTINCT jobId) AS postings_seen FROM o GROUP BY day),
     nw AS (SELECT CAST(f AS DATE) AS day, count(*) AS new_postings FROM (SELECT jobId, min(t) AS f FROM o GROUP BY jobId)
            GROUP BY 1),
     d AS (SELECT pd.day, runs, coalesce(postings_seen, 0) AS postings_seen, coalesce(new_postings, 0) AS new_postings
           FROM pd LEFT JOIN seen USING (day) LEFT JOIN nw USING (day))
SELECT d.day, d.runs, d.postings_seen, d.new_postings, d.postings_seen - y.postings_seen AS change_vs_prev_day
FROM d LEFT JOIN d y ON y.day = d.day - INTERVAL 1 DAY
"""


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose supplied score changed between runs: first, last, range and drift."""
    obs = observations(spark, folder, "keywordMatchScorePercentage")
    s = F.col("keywordMatchScorePercentage")
    scored = obs.where(s.isNotNull() & ~F.isnan(s))
    order = F.struct("ingested_at", "snapshot_id")
    agg = scored.groupBy("jobId").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by(s, order).alias("first_score"),
        F.max_by(s, order).alias("last_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.count_distinct(s).alias("distinct_scores"),
    )
    return agg.where(F.col("observations") >= 2).withColumn("drift", F.col("last_score") - F.col("first_score"))


SCORE_DRIFT_SQL = f"""
WITH o AS (SELECT * FROM {OBSERVATIONS_SQL}
           WHERE keywordMatchScorePercentage IS NOT NULL AND NOT isnan(keywordMatchScorePercentage))
SELECT jobId, count(*) AS observations,
       arg_min(keywordMatchScorePercentage, (t, snapshot_id)) AS first_score,
       arg_max(keywordMatchScorePercentage, (t, snapshot_id)) AS last_score,
       min(keywordMatchScorePercentage) AS min_score, max(keywordMatchScorePercentage) AS max_score,
       count(DISTINCT keywordMatchScorePercentage) AS distinct_scores,
       arg_max(keywordMatchScorePercentage, (t, snapshot_id)) - arg_min(keywordMatchScorePercentage, (t, snapshot_id)) AS drift
FROM o GROUP BY jobId HAVING count(*) >= 2
"""


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: how long after publication its postings were first scraped, in days."""
    obs = observations(spark, folder, "publishedAt")
    first = obs.groupBy("search_id", "jobId").agg(
        F.min_by(F.col("publishedAt"), F.struct("ingested_at", "snapshot_id", "item_pos")).alias("publishedAt"),
        F.min("ingested_at").alias("first_seen"),
    )
    lag = first.select(
        "search_id",
        ((F.unix_micros("first_seen") - F.unix_micros(times.parse_published("publishedAt"))) / 86_400_000_000).alias("lag"),
    ).where(F.col("lag").isNotNull())
    return lag.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("lag").alias("avg_lag_days"), F.max("lag").alias("max_lag_days")
    )


PUBLICATION_LAG_SQL = f"""
WITH o AS {OBSERVATIONS_SQL},
     f AS (SELECT search_id, jobId, min(t) AS first_seen, arg_min_null(publishedAt, (t, snapshot_id, item_pos)) AS p
           FROM o GROUP BY search_id, jobId),
     l AS (SELECT search_id, (epoch_us(first_seen) - epoch_us({R.published('p')})) / 86400000000.0 AS lag FROM f)
SELECT search_id, count(*) AS postings, avg(lag) AS avg_lag_days, max(lag) AS max_lag_days
FROM l WHERE lag IS NOT NULL GROUP BY search_id
"""


def promoted_posting_share(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Postings listed by at least ``threshold`` of all runs that hold items."""
    items = tables.items(spark, folder, "jobId")
    total_runs = items.select("snapshot_id").distinct().count()
    per_run = items.where(F.col("jobId").isNotNull()).groupBy("jobId", "snapshot_id").count()
    per_job = per_run.groupBy("jobId").agg(F.count(F.lit(1)).alias("runs_with"), F.sum("count").alias("_rows"))
    return per_job.select(
        "jobId",
        "runs_with",
        (F.col("runs_with") / F.lit(total_runs)).alias("share"),
        (F.col("_rows") / F.col("runs_with")).alias("avg_copies"),
    ).where(F.col("share") >= threshold)


PROMOTED_POSTING_SHARE_SQL = """
WITH i AS (SELECT DISTINCT snapshot_id, item_pos, jobId FROM posting_items),
     n AS (SELECT count(DISTINCT snapshot_id) AS total FROM i),
     j AS (SELECT jobId, count(DISTINCT snapshot_id) AS runs_with, count(*) AS rows_ FROM i WHERE jobId IS NOT NULL
           GROUP BY jobId)
SELECT jobId, runs_with, runs_with / total AS share, rows_ / runs_with AS avg_copies FROM j, n
WHERE runs_with / total >= 0.5
"""


def search_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Postings shared by each pair of saved searches, and the pair's Jaccard index.

    Pairs come from a self-join of distinct (search, posting) memberships on
    the posting, so a posting yields at most one row per pair of the searches
    that list it; the hot promoted posting is reduced to one membership per
    search before the join.
    """
    runs = tables.read_table(spark, folder, "snapshots").select("snapshot_id", "search_id").distinct()
    member = (
        tables.raw_items(spark, folder, "jobId").where(F.col("jobId").isNotNull())
        .join(runs, "snapshot_id").select("search_id", "jobId").distinct()
    )
    sizes = member.groupBy("search_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = member.alias("a"), member.alias("b")
    shared = (
        a.join(b, (F.col("a.jobId") == F.col("b.jobId")) & (F.col("a.search_id") < F.col("b.search_id")))
        .groupBy(F.col("a.search_id").alias("search_a"), F.col("b.search_id").alias("search_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    return (
        shared.join(sa, F.col("search_a") == F.col("sa.search_id"))
        .join(sb, F.col("search_b") == F.col("sb.search_id"))
        .select("search_a", "search_b", "shared",
                (F.col("shared") / (F.col("sa.n") + F.col("sb.n") - F.col("shared"))).alias("jaccard"))
    )


SEARCH_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT s.search_id, i.jobId FROM posting_items i JOIN snapshots s USING (snapshot_id)
           WHERE i.jobId IS NOT NULL),
     n AS (SELECT search_id, count(*) AS n FROM m GROUP BY search_id),
     p AS (SELECT a.search_id AS search_a, b.search_id AS search_b, count(*) AS shared
           FROM m a JOIN m b ON a.jobId = b.jobId AND a.search_id < b.search_id GROUP BY 1, 2)
SELECT search_a, search_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM p JOIN n na ON na.search_id = search_a JOIN n nb ON nb.search_id = search_b
"""
