"""The whole market: scraped postings and the listings of other job boards, each job once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..session import run_dir
from ..sources import tables, versions
from . import sql_rules as R
from .employers import COMPANY_NAME_GROUPS_SQL, company_name_groups
from .postings import SURVIVORS_SQL, survivor_rows

JOB_KEY = ["employer", "title_key", "city_key"]
ROW = ["jobTitleClean", "companyName", "city", "seniority", "contractType", "workType", "publishedAt", "url"]


def _shaped(entries: DataFrame, groups: DataFrame, level: Column, published: Column, url: str, *ids: str) -> DataFrame:
    """Entries of any board with the columns ``ROW`` and what tells their job, null where that can't be told."""
    rows = entries.select(
        *ids,
        text.clean_title("jobTitle").alias("jobTitleClean"),
        "companyName",
        text.extract_city("location").alias("city"),
        text.derive_seniority("jobTitle", level).alias("seniority"),
        "contractType",
        "workType",
        published.alias("publishedAt"),
        F.col(url).alias("url"),
    )
    told = (F.col("jobTitleClean") != "") & (F.col("city") != "")
    keys = {"title_key": F.when(told, F.lower("jobTitleClean")), "city_key": F.when(told, F.lower("city"))}
    return rows.join(groups, "companyName", "left").withColumns(keys)


def other_boards_merge(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Every scraped posting with the other boards that list its job, and the jobs that only those boards have.

    Entries are one job if employer, title and city are the same. The result is written as the next
    version of the table in ``table_root`` (by default a new one).
    """
    table_root = table_root or run_dir(spark, "all-boards")
    groups = company_name_groups(spark, folder).select("companyName", F.col("group_name").alias("employer")).checkpoint()
    fields = ["jobTitle", "companyName", "location", "contractType", "workType"]
    scraped = survivor_rows(spark, folder, *fields, "experienceLevel", "publishedAt", "jobUrl")
    postings = _shaped(scraped, groups, F.col("experienceLevel"), F.col("publishedAt"), "jobUrl", "jobId")
    listed = tables.read_table(spark, folder, "board_listings").select("listing_id", "board", "listed_on", *fields, "listingUrl")
    day = F.date_format("listed_on", "yyyy-MM-dd")
    listings = _shaped(listed, groups, F.lit(None).cast("string"), day, "listingUrl", "listing_id", "board", "listed_on")

    known = F.col("employer").isNotNull() & F.col("title_key").isNotNull()
    earliest = F.struct(F.isnull("listed_on"), "listed_on", "listing_id")
    jobs = listings.where(known).groupBy(*JOB_KEY).agg(
        F.array_sort(F.collect_set("board")).alias("boards"), F.min_by(F.struct("listing_id", *ROW), earliest).alias("first")
    )
    own = postings.join(jobs.select(*JOB_KEY, "boards"), JOB_KEY, "left").select(
        "jobId", F.lit(None).cast("bigint").alias("listing_id"), *ROW, F.coalesce("boards", F.array().cast("array<string>")).alias("boards")
    )
    elsewhere = jobs.join(postings.where(known).select(*JOB_KEY).distinct(), JOB_KEY, "left_anti").select("first.*", "boards")
    untold = listings.where(~known).dropDuplicates(["listing_id"]).select("listing_id", *ROW, F.array("board").alias("boards"))
    merged = own.unionByName(elsewhere.unionByName(untold).withColumn("jobId", F.lit(None).cast("string")))
    return spark.read.schema(merged.schema).parquet(versions.publish(merged, table_root))


OTHER_BOARDS_MERGE_SQL = f"""
WITH g AS ({COMPANY_NAME_GROUPS_SQL}),
     e AS (SELECT jobId, NULL AS listing_id, NULL AS board, NULL AS listed_on, jobTitle, companyName, location, experienceLevel,
                  contractType, workType, publishedAt, jobUrl AS url FROM {SURVIVORS_SQL}
           UNION ALL
           SELECT NULL, listing_id, board, listed_on, jobTitle, companyName, location, NULL, contractType, workType,
                  strftime(listed_on, '%Y-%m-%d'), listingUrl FROM board_listings),
     s AS (SELECT *, {R.clean_title('jobTitle')} AS jobTitleClean, {R.extract_city('location')} AS city,
                  {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority FROM e),
     k AS (SELECT s.*, CASE WHEN group_name IS NOT NULL AND jobTitleClean <> '' AND city <> ''
                            THEN [group_name, lower(jobTitleClean), lower(city)] ELSE [jobId, CAST(listing_id AS VARCHAR)] END AS job
           FROM s LEFT JOIN g USING (companyName)),
     b AS (SELECT job, list_sort(list(DISTINCT board) FILTER (WHERE board IS NOT NULL)) AS boards, count(jobId) AS postings FROM k GROUP BY job)
SELECT jobId, listing_id, jobTitleClean, companyName, city, seniority, contractType, workType, publishedAt, url, coalesce(boards, []) AS boards
FROM k JOIN b USING (job)
QUALIFY jobId IS NOT NULL OR (postings = 0 AND row_number() OVER (PARTITION BY job ORDER BY listed_on NULLS LAST, listing_id) = 1)
"""
