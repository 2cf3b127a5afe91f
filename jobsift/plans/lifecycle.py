"""How postings live: when a job is new, who offers it over time, and how long it stays open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import skills, text, times
from ..sources import tables
from .columns import enrich
from .postings import (
    OBSERVATIONS_SQL,
    POSTING_FIRST_LAST_SEEN_SQL,
    SURVIVORS_SQL,
    observations,
    posting_first_last_seen,
    survivor_rows,
)
from .similarity import repost_clusters
from . import sql_rules as R


def new_job_digest(spark: SparkSession, folder: str, profile_id: int = 1) -> DataFrame:
    """The genuinely new jobs of each day, best fit to the skill profile first.

    Postings that :func:`repost_clusters` puts together are one job, shown once
    through its posting seen first, as it looked then.
    """
    items = tables.raw_items(spark, folder, "jobId").join(tables.run_times(spark, folder), "snapshot_id")
    first = items.groupBy("jobId").agg(F.min(F.struct("ingested_at", "snapshot_id", "item_pos")).alias("seen"))
    posting = F.struct(F.col("seen.ingested_at").alias("first_seen"), "jobId", "seen.snapshot_id", "seen.item_pos")
    jobs = first.join(repost_clusters(spark, folder), "jobId").groupBy("cluster_id").agg(F.min(posting).alias("job"))
    jobs = jobs.select(times.utc_date("job.first_seen").alias("day"), "job.jobId", "job.snapshot_id", "job.item_pos")

    known = tables.skills(spark, folder, profile_id)
    fields = ["jobTitle", "companyName", "location", "experienceLevel", "jobUrl"]
    # Only the descriptions of the jobs shown are searched.
    items = tables.raw_items(spark, folder, "jobDescription", *fields).join(jobs, ["snapshot_id", "item_pos"])
    mentioned = skills.mentioned_skills(F.col("jobDescription"), known)
    shown = items.withColumn("mentioned", mentioned).drop("jobDescription").distinct()
    shown = enrich(shown).withColumn("score", skills.match_score(F.col("mentioned"), skills.profile_of(F.lit(profile_id), known)))

    # Jobs are ordered within one score only; whole scores are then counted past.
    better = F.sum("jobs").over(
        Window.partitionBy("day").orderBy(F.col("score").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = shown.groupBy("day", "score").agg(F.count("*").alias("jobs"))
    counts = counts.select("day", F.col("score").alias("of"), F.coalesce(better, F.lit(0)).alias("better"))
    same_score = F.row_number().over(Window.partitionBy("day", "score").orderBy("jobId"))
    placed = shown.withColumn("same_score", same_score).alias("s")
    placed = placed.join(counts.alias("c"), (F.col("s.day") == F.col("c.day")) & F.col("score").eqNullSafe(F.col("of")))
    return placed.select(
        "s.day",
        (F.col("better") + F.col("same_score")).cast("int").alias("place"),
        *["jobId", "jobTitleClean", "companyName", "city", "seniority", "score", "jobUrl"],
    )


def company_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """(jobId, company, seen): each time a run or a later check named a posting's company.

    ``seen`` orders them: by instant, runs before checks, then by id.
    """

    def sightings(rows: DataFrame, at: str, is_check: int, number: str) -> DataFrame:
        seen = F.struct(F.col(at).alias("at"), F.lit(is_check).alias("is_check"), F.col(number).alias("number"))
        return rows.where(F.col("companyName").isNotNull()).select("jobId", F.col("companyName").alias("company"), seen.alias("seen"))

    runs = sightings(observations(spark, folder, "companyName"), "ingested_at", 0, "snapshot_id")
    checks = tables.read_table(spark, folder, "company_checks").where(F.col("jobId").isNotNull())
    return runs.unionByName(sightings(checks, "checked_at", 1, "check_id"))


def company_changes(sightings: DataFrame) -> DataFrame:
    """Sightings whose company differs from the posting's one before, numbered per posting.

    A promoted posting is seen all the time, so its sightings are compared within
    each day; only one row a day is then needed to carry names and numbers over.
    """
    sightings = sightings.withColumn("day", times.utc_date("seen.at"))
    in_day, over_days = Window.partitionBy("jobId", "day").orderBy("seen"), Window.partitionBy("jobId").orderBy("day")
    entry = F.struct("company", F.col("seen.at").alias("at"))

    days = sightings.groupBy("jobId", "day").agg(F.max_by(entry, "seen").alias("last"))
    days = days.select("jobId", "day", F.lag("last").over(over_days).alias("day_before"))
    before = F.coalesce(F.lag(entry).over(in_day), "day_before")
    compared = sightings.join(days, ["jobId", "day"]).withColumn("before", before)
    changes = compared.where(F.col("company") != F.col("before.company"))

    earlier_days = F.sum("changes").over(over_days.rowsBetween(Window.unboundedPreceding, -1))
    counts = changes.groupBy("jobId", "day").agg(F.count("*").alias("changes"))
    counts = counts.select("jobId", "day", F.coalesce(earlier_days, F.lit(0)).alias("earlier"))
    return changes.withColumn("in_day", F.row_number().over(in_day)).join(counts, ["jobId", "day"]).select(
        "jobId",
        (F.col("earlier") + F.col("in_day")).cast("int").alias("change_no"),
        F.col("before.company").alias("old_company"),
        F.col("company").alias("new_company"),
        F.col("before.at").alias("last_old"),
        F.col("seen.at").alias("first_new"),
    )


def posting_company_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a posting's company, with the number of postings that made the same change.

    Many postings: one company took over another. A single one: an agency took the posting.
    """
    changes = company_changes(company_sightings(spark, folder))
    pair = ["old_company", "new_company"]
    alike = changes.select("jobId", *pair).distinct().groupBy(*pair).agg(F.count("*").alias("postings"))
    return changes.join(alike, pair).select("jobId", "change_no", *pair, "last_old", "first_new", "postings")


def posting_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier estimate per seniority: the share of postings still open after each number of days.

    Postings still open count as at risk up to the age at which they were last seen.
    """
    rank = survivor_rows(spark, folder, "jobTitle", "experienceLevel").select(
        "jobId", text.derive_seniority("jobTitle", "experienceLevel").alias("seniority")
    )
    life = posting_first_last_seen(spark, folder).join(rank, "jobId")
    end = F.coalesce("gone_since", "last_seen")
    age = F.floor((F.unix_micros(end) - F.unix_micros("first_seen")) / (86400 * 1_000_000)).cast("int")
    ages = life.groupBy("seniority", age.alias("age_days")).agg(F.count("*").alias("ended"), F.count("gone_since").alias("gone"))
    # From here on there is one row per seniority and day of age.
    by_age = Window.partitionBy("seniority").orderBy("age_days")
    at_risk = F.sum("ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = ages.withColumn("at_risk", at_risk).where("gone > 0")
    survival = F.product(1 - F.col("gone") / F.col("at_risk")).over(by_age)
    return steps.select("seniority", "age_days", "at_risk", "gone", survival.alias("survival"))


POSTING_COMPANY_CHANGES_SQL = f"""
WITH seen AS (SELECT jobId, companyName, t AS seen_at, 0 AS is_check, snapshot_id AS number FROM {OBSERVATIONS_SQL}
              UNION ALL SELECT jobId, companyName, timezone('UTC', checked_at), 1, check_id FROM company_checks),
     named AS (SELECT *, lag(companyName) OVER w AS old_company, lag(seen_at) OVER w AS last_old
               FROM seen WHERE companyName IS NOT NULL AND jobId IS NOT NULL
               WINDOW w AS (PARTITION BY jobId ORDER BY seen_at, is_check, number)),
     changes AS (SELECT *, row_number() OVER (PARTITION BY jobId ORDER BY seen_at, is_check, number) AS change_no
                 FROM named WHERE companyName <> old_company),
     alike AS (SELECT old_company, companyName, count(DISTINCT jobId) AS postings FROM changes GROUP BY ALL)
SELECT jobId, CAST(change_no AS INTEGER) AS change_no, old_company, companyName AS new_company, last_old, seen_at AS first_new, postings
FROM changes JOIN alike USING (old_company, companyName)
"""

POSTING_SURVIVAL_SQL = f"""
WITH life AS ({POSTING_FIRST_LAST_SEEN_SQL}),
     ages AS (SELECT {R.derive_seniority('s.jobTitle', 's.experienceLevel')} AS seniority, gone_since IS NOT NULL AS is_gone,
                     CAST(epoch_us(coalesce(gone_since, last_seen)) - epoch_us(first_seen) AS BIGINT) // 86400000000 AS age_days
              FROM life JOIN {SURVIVORS_SQL} s USING (jobId)),
     steps AS (SELECT seniority, age_days, count(*) FILTER (WHERE is_gone) AS gone FROM ages GROUP BY ALL HAVING gone > 0),
     risk AS (SELECT steps.*, (SELECT count(*) FROM ages a WHERE a.seniority = steps.seniority AND a.age_days >= steps.age_days)
                     AS at_risk FROM steps)
SELECT seniority, CAST(age_days AS INTEGER) AS age_days, at_risk, gone,
       product(1 - gone / at_risk) OVER (PARTITION BY seniority ORDER BY age_days) AS survival
FROM risk
"""
