"""Per-item column jobs: clean, classify, locate, shape and score every scraped item.

Each job reads only the columns it needs from ``posting_items`` (pruned at
the Parquet scan), removes stored copies with one hash aggregate, and adds
its columns with native expressions in a single codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keywords, skills, text, times
from ..sources import tables
from . import sql_rules as R

# Processed-layer columns, in the order the transform writes them.
PROCESSED_COLUMNS = [
    "jobId",
    "jobTitleClean",
    "companyName",
    "city",
    "seniority",
    "contractType",
    "workType",
    "sector",
    "publishedAt",
    "keywordMatchScorePercentage",
    "matchedKeywords",
    "unmatchedKeywords",
    "jobUrl",
]

DEFAULT_KEYWORD = "Data Engineer"
DEFAULT_LOCATION = "Warsaw, Poland"
DEFAULT_AS_OF = "2026-07-24T00:00:00Z"
DEFAULT_SKILL = "SQL"


def enrich(df: DataFrame) -> DataFrame:
    """Add jobTitleClean, seniority (from the raw title) and city in one projection."""
    return df.withColumns(
        {
            "jobTitleClean": text.clean_title("jobTitle"),
            "seniority": text.derive_seniority("jobTitle", "experienceLevel"),
            "city": text.extract_city("location"),
        }
    )


def project(df: DataFrame) -> DataFrame:
    """The 13 processed columns in fixed order; copied fields absent from ``df`` become typed nulls."""
    types = {
        "keywordMatchScorePercentage": "double",
        "matchedKeywords": "array<string>",
        "unmatchedKeywords": "array<string>",
    }
    cols = [
        F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "string")).alias(c)
        for c in PROCESSED_COLUMNS
    ]
    return df.select(*cols)


# ---------------------------------------------------------------- text rules


def clean_title(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned title of every distinct item: decoration deleted, white space collapsed."""
    df = tables.items(spark, folder, "jobTitle")
    return df.select("snapshot_id", "item_pos", text.clean_title("jobTitle").alias("jobTitleClean"))


CLEAN_TITLE_SQL = f"""
SELECT snapshot_id, item_pos, {R.clean_title('jobTitle')} AS jobTitleClean
FROM {R.DISTINCT_ITEMS}
"""


def derive_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Seniority of every distinct item from its raw title words, else its level."""
    df = tables.items(spark, folder, "jobTitle", "experienceLevel")
    return df.select("snapshot_id", "item_pos", text.derive_seniority("jobTitle", "experienceLevel").alias("seniority"))


DERIVE_SENIORITY_SQL = f"""
SELECT snapshot_id, item_pos, {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority
FROM {R.DISTINCT_ITEMS}
"""


def experience_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Seniority of every distinct item from the site's experience level alone."""
    df = tables.items(spark, folder, "experienceLevel")
    return df.select("snapshot_id", "item_pos", text.experience_fallback("experienceLevel").alias("level_seniority"))


EXPERIENCE_FALLBACK_SQL = f"""
SELECT snapshot_id, item_pos, {R.experience_fallback('experienceLevel')} AS level_seniority
FROM {R.DISTINCT_ITEMS}
"""


def extract_city(spark: SparkSession, folder: str) -> DataFrame:
    """City of every distinct item: location text before the first comma, stripped."""
    df = tables.items(spark, folder, "location")
    return df.select("snapshot_id", "item_pos", text.extract_city("location").alias("city"))


EXTRACT_CITY_SQL = f"""
SELECT snapshot_id, item_pos, {R.extract_city('location')} AS city
FROM {R.DISTINCT_ITEMS}
"""


def enrich_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct item with cleaned title, seniority and city added in one pass."""
    df = tables.items(spark, folder, "jobId", "jobTitle", "experienceLevel", "location")
    return enrich(df).select("snapshot_id", "item_pos", "jobId", "jobTitleClean", "seniority", "city")


ENRICH_POSTINGS_SQL = f"""
SELECT snapshot_id, item_pos, jobId, {R.clean_title('jobTitle')} AS jobTitleClean,
       {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority, {R.extract_city('location')} AS city
FROM {R.DISTINCT_ITEMS}
"""


def project_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct item shaped into the 13 processed columns (descriptions never read)."""
    df = tables.items(spark, folder, *[c for c in tables.ITEM_FIELDS if c != "jobDescription"])
    return project(enrich(df))


PROJECT_POSTINGS_SQL = f"""
SELECT jobId, {R.clean_title('jobTitle')} AS jobTitleClean, companyName, {R.extract_city('location')} AS city,
       {R.derive_seniority('jobTitle', 'experienceLevel')} AS seniority, contractType, workType, sector,
       publishedAt, keywordMatchScorePercentage, matchedKeywords, unmatchedKeywords, jobUrl
FROM {R.DISTINCT_ITEMS}
"""


# ------------------------------------------------------------ keyword shaping


def flatten_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword arrays of every distinct item as pipe-joined text."""
    df = tables.items(spark, folder, "matchedKeywords", "unmatchedKeywords")
    return df.select(
        "snapshot_id",
        "item_pos",
        keywords.flatten_keywords("matchedKeywords").alias("matched_text"),
        keywords.flatten_keywords("unmatchedKeywords").alias("unmatched_text"),
    )


FLATTEN_KEYWORDS_SQL = f"""
SELECT snapshot_id, item_pos, {R.flatten('matchedKeywords')} AS matched_text,
       {R.flatten('unmatchedKeywords')} AS unmatched_text
FROM {R.DISTINCT_ITEMS}
"""


def coerce_score(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied score of every distinct item as a whole-number percentage."""
    df = tables.items(spark, folder, "keywordMatchScorePercentage")
    return df.select("snapshot_id", "item_pos", keywords.coerce_score("keywordMatchScorePercentage").alias("score"))


COERCE_SCORE_SQL = f"""
SELECT snapshot_id, item_pos, {R.coerce_score('keywordMatchScorePercentage')} AS score
FROM {R.DISTINCT_ITEMS}
"""


# ------------------------------------------------------------------- filters


def search_postings(df: DataFrame, keyword: str, location: str) -> DataFrame:
    """Rows whose cleaned title holds ``keyword`` as a phrase and whose city is ``location``'s."""
    phrase = text.strip_ws(F.lit(keyword))
    pattern = text.whole_term_pattern_col(F.array(phrase))
    wanted_city = F.lower(text.extract_city(F.lit(location)))
    title_hit = F.regexp_like(text.clean_title("jobTitle"), pattern)
    city_hit = F.lower(text.extract_city("location")) == wanted_city
    return df.where(F.col("jobTitle").isNotNull() & F.col("location").isNotNull() & title_hit & city_hit)


def posting_search(
    spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Items whose role and city match a search, as the scraper's search would pick them."""
    df = tables.items(spark, folder, "jobId", "jobTitle", "location")
    return search_postings(df, keyword, location).select("snapshot_id", "item_pos", "jobId")


POSTING_SEARCH_SQL = f"""
SELECT snapshot_id, item_pos, jobId
FROM {R.DISTINCT_ITEMS}
WHERE jobTitle IS NOT NULL AND location IS NOT NULL
  AND {R.has_word(R.clean_title('jobTitle'), 'data engineer')}
  AND lower({R.extract_city('location')}) = 'warsaw'
"""


def within_window(published_at: F.Column, window: str, as_of: str) -> F.Column:
    end = times.instant_literal(as_of)
    start = end - F.make_dt_interval(secs=F.lit(times.window_seconds(window)))
    return published_at.isNotNull() & (published_at >= start) & (published_at <= end)


def published_window(
    spark: SparkSession, folder: str, window: str = times.DEFAULT_WINDOW, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Items published within a recency window ending at ``as_of``, both ends included."""
    df = tables.items(spark, folder, "jobId", "publishedAt")
    df = df.select("snapshot_id", "item_pos", "jobId", times.parse_published("publishedAt").alias("published_at"))
    return df.where(within_window(F.col("published_at"), window, as_of))


PUBLISHED_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT snapshot_id, item_pos, jobId, {R.published('publishedAt')} AS published_at FROM {R.DISTINCT_ITEMS})
WHERE published_at BETWEEN TIMESTAMP '2026-07-24 00:00:00' - INTERVAL 2592000 SECOND
                       AND TIMESTAMP '2026-07-24 00:00:00'
"""


def skill_filter(spark: SparkSession, folder: str, skill: str = DEFAULT_SKILL) -> DataFrame:
    """Items whose supplied keyword lists hold ``skill`` exactly, once per side."""
    df = tables.items(spark, folder, "jobId", "matchedKeywords", "unmatchedKeywords")

    def hit(c: str) -> F.Column:
        return F.coalesce(F.array_contains(c, F.lit(skill)), F.lit(False))

    matched = df.where(hit("matchedKeywords")).select("snapshot_id", "item_pos", F.lit("matched").alias("side"), "jobId")
    unmatched = df.where(hit("unmatchedKeywords")).select(
        "snapshot_id", "item_pos", F.lit("unmatched").alias("side"), "jobId"
    )
    return matched.unionByName(unmatched)


SKILL_FILTER_SQL = f"""
SELECT snapshot_id, item_pos, 'matched' AS side, jobId FROM {R.DISTINCT_ITEMS}
WHERE list_contains(matchedKeywords, 'SQL')
UNION ALL
SELECT snapshot_id, item_pos, 'unmatched' AS side, jobId FROM {R.DISTINCT_ITEMS}
WHERE list_contains(unmatchedKeywords, 'SQL')
"""


# ------------------------------------------------------------------- scoring


def items_with_mentions(spark: SparkSession, folder: str, skills_: list[skills.Skill], *cols: str) -> DataFrame:
    """Distinct items with the skills their description mentions; the description itself is never shuffled."""
    stored = tables.raw_items(spark, folder, "jobDescription", *cols)
    mentioned = skills.mentioned_skills(F.col("jobDescription"), skills_)
    return stored.select("snapshot_id", "item_pos", *cols, mentioned.alias("mentioned")).distinct()


def items_with_run_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items with the skills they mention and their run's scoring profile."""
    known = tables.skills(spark, folder)
    found = items_with_mentions(spark, folder, known).join(tables.run_profile_ids(spark, folder), "snapshot_id", "left")
    return found.withColumn("profile", skills.profile_of(F.col("profile_id"), known))


def match_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's run profile split into keywords its description mentions and the rest."""
    found = F.col("mentioned"), F.col("profile")
    return items_with_run_profile(spark, folder).select(
        "snapshot_id",
        "item_pos",
        "profile_id",
        skills.matched_keywords(*found).alias("matched"),
        skills.unmatched_keywords(*found).alias("unmatched"),
    )


def match_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's description scored against its run profile, as whole percent."""
    matched = skills.matched_keywords(F.col("mentioned"), F.col("profile"))
    score = skills.match_score(matched, F.col("profile"))
    return items_with_run_profile(spark, folder).select("snapshot_id", "item_pos", score.alias("score"))


def rescore_snapshots(spark: SparkSession, folder: str, profile_id: int = 1) -> DataFrame:
    """Every item rescored against one chosen profile, compared with the supplied score."""
    known = tables.skills(spark, folder, profile_id)
    profile = skills.profile_of(F.lit(profile_id), known)
    scored = items_with_mentions(spark, folder, known, "keywordMatchScorePercentage").select(
        "snapshot_id",
        "item_pos",
        skills.matched_keywords(F.col("mentioned"), profile).alias("matched"),
        skills.match_score(F.col("mentioned"), profile).alias("rescored"),
        F.col("keywordMatchScorePercentage").alias("supplied"),
    )
    supplied = keywords.coerce_score("supplied")
    return scored.withColumn("changed", ~supplied.eqNullSafe(F.col("rescored")))


# --------------------------------------------------------------- run naming


def snapshot_name(spark: SparkSession, folder: str, prefix: str = "raw_jobs") -> DataFrame:
    """File name of each stored run: prefix, city, keyword and landing second."""
    snaps = tables.read_table(spark, folder, "snapshots").select("snapshot_id", "query", "ingested_at_utc").distinct()
    return snaps.select("snapshot_id", snapshot_name_col(prefix).alias("snapshot_name"))


def snapshot_name_col(prefix: str = "raw_jobs") -> F.Column:
    city = F.lower(text.extract_city(F.col("query.location")))
    kw = F.replace(F.lower(text.strip_ws(F.col("query.keyword"))), F.lit(" "), F.lit("_"))
    stamp = F.date_format(times.parse_instant("ingested_at_utc"), "yyyyMMdd_HHmmss")
    return F.concat(F.lit(prefix + "_"), city, F.lit("_"), kw, F.lit("_"), stamp, F.lit(".json"))


SNAPSHOT_NAME_SQL = f"""
SELECT snapshot_id,
       'raw_jobs_' || lower({R.extract_city('query.location')}) || '_' ||
       replace(lower({R.strip('query.keyword')}), ' ', '_') || '_' ||
       strftime({R.instant('ingested_at_utc')}, '%Y%m%d_%H%M%S') || '.json' AS snapshot_name
FROM {R.DISTINCT_SNAPSHOTS}
"""


def utc_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's landing time parsed, and rendered back in one canonical UTC form."""
    snaps = tables.read_table(spark, folder, "snapshots").select("snapshot_id", "ingested_at_utc").distinct()
    parsed = snaps.select("snapshot_id", times.parse_instant("ingested_at_utc").alias("ingested_at"))
    return parsed.withColumn("ingested_at_text", times.render_utc("ingested_at"))


UTC_STAMP_SQL = f"""
SELECT snapshot_id, {R.instant('ingested_at_utc')} AS ingested_at,
       strftime({R.instant('ingested_at_utc')}, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at_text
FROM {R.DISTINCT_SNAPSHOTS}
"""


_PROFILE_HITS_SQL = f"""
(SELECT i.snapshot_id, i.item_pos, rp.profile_id, k.position, k.keyword,
        coalesce(regexp_matches(i.jobDescription, k.pat), false) AS hit
 FROM (SELECT DISTINCT snapshot_id, item_pos, jobDescription FROM posting_items) i
 LEFT JOIN {R.RUN_PROFILE_IDS} rp USING (snapshot_id) LEFT JOIN {R.PROFILE_TERMS} k ON k.profile_id = rp.profile_id)
"""

MATCH_KEYWORDS_SQL = f"""
SELECT snapshot_id, item_pos, any_value(profile_id) AS profile_id,
       coalesce(list(keyword ORDER BY position) FILTER (WHERE hit AND keyword IS NOT NULL), []) AS matched,
       coalesce(list(keyword ORDER BY position) FILTER (WHERE NOT hit AND keyword IS NOT NULL), []) AS unmatched
FROM {_PROFILE_HITS_SQL} GROUP BY snapshot_id, item_pos
"""

MATCH_SCORE_SQL = f"""
SELECT snapshot_id, item_pos,
       CASE WHEN count(keyword) > 0 THEN CAST(floor(100 * count(*) FILTER (WHERE hit) / count(keyword)) AS BIGINT) END AS score
FROM {_PROFILE_HITS_SQL} GROUP BY snapshot_id, item_pos
"""

RESCORE_SNAPSHOTS_SQL = f"""
WITH h AS (SELECT i.snapshot_id, i.item_pos, i.keywordMatchScorePercentage AS supplied, k.position, k.keyword,
                  coalesce(regexp_matches(i.jobDescription, k.pat), false) AS hit
           FROM (SELECT DISTINCT snapshot_id, item_pos, jobDescription, keywordMatchScorePercentage FROM posting_items) i
           LEFT JOIN (SELECT * FROM {R.PROFILE_TERMS} WHERE profile_id = 1) k ON true),
     g AS (SELECT snapshot_id, item_pos, any_value(supplied) AS supplied,
                  coalesce(list(keyword ORDER BY position) FILTER (WHERE hit AND keyword IS NOT NULL), []) AS matched,
                  CASE WHEN count(keyword) > 0 THEN CAST(floor(100 * count(*) FILTER (WHERE hit) / count(keyword)) AS BIGINT)
                  END AS rescored
           FROM h GROUP BY snapshot_id, item_pos)
SELECT snapshot_id, item_pos, matched, rescored, supplied,
       ({R.coerce_score('supplied')}) IS DISTINCT FROM rescored AS changed
FROM g
"""
