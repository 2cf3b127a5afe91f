"""Run a saved search over the scraped postings and land the result as a snapshot.

This is the scraper's request re-expressed over stored data: search by role
and city, keep the recency window, one item per posting, cap the count
(a distributed top-k), score against the search's skill profile, then land
one envelope that never overwrites an existing snapshot.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import skills, times
from ..functions.times import instant_literal, render_utc
from ..session import run_dir, work_root
from ..sources import storage, tables
from ..sources.landing import ITEM_FIELDS
from .columns import DEFAULT_AS_OF, search_postings, snapshot_name_col, within_window
from .landing import land_envelopes
from .postings import survivor_rows

SOURCE = "jobsift:stored-search"


class Search(NamedTuple):
    """What to look for, how far back, and the skill profile to score with."""

    keyword: str
    location: str
    window: str = times.DEFAULT_WINDOW
    max_items: int = 150
    profile_id: int = 1


def saved_search(spark: SparkSession, folder: str, search_id: int | None = None) -> tuple[int, Search]:
    """A saved search and its id (default: the first one)."""
    specs = tables.read_table(spark, folder, "search_specs")
    if search_id is not None:
        specs = specs.where(F.col("search_id") == search_id)
    row = specs.orderBy("search_id").first()
    if row is None:
        raise LookupError(f"search {search_id} is not a saved search")
    return row["search_id"], Search(
        row["keyword"], row["location"], row["published_window"], int(row["max_items"]), int(row["profile_id"])
    )


def matching_postings(spark: SparkSession, folder: str, search: Search) -> DataFrame:
    """All stored postings that fit the search, whenever they were published."""
    return search_postings(survivor_rows(spark, folder, *ITEM_FIELDS[1:]), search.keyword, search.location)


def search_items(
    spark: SparkSession, folder: str, search: Search, as_of: str = DEFAULT_AS_OF, hits: DataFrame | None = None
) -> DataFrame:
    """The items a run of the search would return at ``as_of``, scored with its profile.

    ``hits`` are its :func:`matching_postings`, for callers that run it more than once.
    """
    hits = matching_postings(spark, folder, search) if hits is None else hits
    published = times.parse_published("publishedAt")
    recent = hits.where(within_window(published, search.window, as_of))
    top = recent.orderBy(published.desc(), F.col("jobId").asc()).limit(search.max_items)
    ranked = top.withColumn(
        "item_pos", (F.row_number().over(Window.orderBy(published.desc(), F.col("jobId").asc())) - 1).cast("int")
    )
    known = tables.skills(spark, folder, search.profile_id)
    profile = skills.profile_of(F.lit(search.profile_id), known)
    found = ranked.withColumn("mentioned", skills.mentioned_skills(F.col("jobDescription"), known))
    mentioned = F.col("mentioned")
    out = found.withColumns(
        {
            "matchedKeywords": skills.matched_keywords(mentioned, profile),
            "unmatchedKeywords": skills.unmatched_keywords(mentioned, profile),
            "keywordMatchScorePercentage": skills.match_score(mentioned, profile).cast("double"),
        }
    )
    return out.select("item_pos", *ITEM_FIELDS)


def search_snapshot_ingest(
    spark: SparkSession,
    folder: str,
    search_id: int | None = None,
    as_of: str = DEFAULT_AS_OF,
    landing_dir: str | None = None,
) -> DataFrame:
    """Land a new snapshot of one saved search and return its items (default: the first search)."""
    search_id, search = saved_search(spark, folder, search_id)
    found = land_search(spark, folder, search, as_of, landing_dir or run_dir(spark, "landing"))
    return found.select(F.lit(search_id).cast("bigint").alias("search_id"), "*")


def land_search(
    spark: SparkSession, folder: str, search: Search, as_of: str, target: str, hits: DataFrame | None = None
) -> DataFrame:
    """Run any search at ``as_of``, land its snapshot in ``target`` and return its items."""
    work_root(spark)
    # At most the search's item limit; kept, as it is landed and returned.
    found = search_items(spark, folder, search, as_of, hits).checkpoint()
    run_id = f"search-{search.keyword}-{search.location}-{as_of}"
    item = F.struct("item_pos", *ITEM_FIELDS)
    # A global aggregate yields exactly one envelope, also when nothing matched.
    env = found.agg(F.array_sort(F.collect_list(item)).alias("_items"))
    env = env.select(
        F.xxhash64(F.lit(run_id)).alias("snapshot_id"),
        render_utc(instant_literal(as_of)).alias("ingested_at_utc"),
        F.lit(SOURCE).alias("source"),
        F.lit(run_id).alias("run_id"),
        F.lit(run_id).alias("dataset_id"),
        F.struct(
            F.lit(search.keyword).alias("keyword"),
            F.lit(search.location).alias("location"),
            F.lit(search.window).alias("publishedAt_window"),
        ).alias("query"),
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in ITEM_FIELDS])).alias("items"),
    ).withColumn("item_count", F.size("items").cast("bigint"))
    env = env.withColumn("file_name", snapshot_name_col())
    name = env.select("file_name").first()
    if name is not None:
        taken = {unquote(d.removeprefix("file_name=")) for d in storage.list_dirs(spark, target)}
        if name["file_name"] in taken:
            raise FileExistsError(f"a snapshot named {name['file_name']} already exists in {target}")
    land_envelopes(env, target)
    return found


def search_snapshot_sql(search_id: int = 101, as_of: str = "2026-07-24 00:00:00") -> str:
    """Reference SQL of :func:`search_items` for one saved search."""
    from . import sql_rules as R
    from .postings import SURVIVORS_SQL

    return f"""
WITH sp AS (SELECT * FROM search_specs WHERE search_id = {search_id}),
     pool AS (SELECT s.*, {R.published('s.publishedAt')} AS pub FROM {SURVIVORS_SQL} s),
     hit AS (SELECT pool.* FROM pool, sp
             WHERE pool.jobTitle IS NOT NULL AND pool.location IS NOT NULL
               AND regexp_matches({R.clean_title('pool.jobTitle')},
                     '(?i)(^|[^\\p{{L}}\\p{{N}}_])(\\Q' || {R.strip('sp.keyword')} || '\\E)($|[^\\p{{L}}\\p{{N}}_])')
               AND lower({R.extract_city('pool.location')}) = lower({R.extract_city('sp.location')})
               AND pub BETWEEN TIMESTAMP '{as_of}' - to_seconds(CAST(substr(sp.published_window, 2) AS BIGINT))
                           AND TIMESTAMP '{as_of}'),
     top AS (SELECT *, CAST(row_number() OVER (ORDER BY pub DESC, jobId) - 1 AS INTEGER) AS pos FROM hit
             QUALIFY pos < (SELECT max_items FROM sp)),
     k AS (SELECT * FROM {R.PROFILE_TERMS} WHERE profile_id = (SELECT profile_id FROM sp)),
     h AS (SELECT top.jobId, k.position, k.keyword, coalesce(regexp_matches(top.jobDescription, k.pat), false) AS hit
           FROM top JOIN k ON true),
     m AS (SELECT jobId, list(keyword ORDER BY position) FILTER (WHERE hit) AS mk,
                  list(keyword ORDER BY position) FILTER (WHERE NOT hit) AS uk,
                  floor(100 * count(*) FILTER (WHERE hit) / count(*)) AS score FROM h GROUP BY jobId)
SELECT {search_id}::BIGINT AS search_id, top.pos AS item_pos, top.jobId, jobTitle, companyName, location, experienceLevel,
       contractType, workType, sector, publishedAt, jobDescription, CAST(m.score AS DOUBLE) AS keywordMatchScorePercentage,
       coalesce(m.mk, []) AS matchedKeywords, coalesce(m.uk, []) AS unmatchedKeywords, jobUrl
FROM top LEFT JOIN m USING (jobId)
"""


SEARCH_SNAPSHOT_INGEST_SQL = search_snapshot_sql()
