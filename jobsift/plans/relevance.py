"""Search by relevance: postings whose whole text fits a search, best first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text
from ..operators import text_index
from ..session import run_dir
from ..sources import tables
from . import sql_rules as R
from .postings import SURVIVORS_SQL, dedupe_postings


def posting_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(jobId, city, text) of every posting as its newest run shows it; texts are read once it is known which."""
    newest = dedupe_postings(spark, folder).where(F.col("jobId").isNotNull()).select("snapshot_id", "item_pos")
    items = tables.raw_items(spark, folder, "jobId", "jobTitle", "location", "jobDescription")
    whole = F.concat_ws(" ", text.clean_title("jobTitle"), "jobDescription")
    chosen = items.join(newest, ["snapshot_id", "item_pos"], "left_semi").dropDuplicates(["jobId"])
    return chosen.select("jobId", text.extract_city("location").alias("city"), whole.alias("text"))


def posting_relevance_search(spark: SparkSession, folder: str, k: int = 50, index_dir: str | None = None) -> DataFrame:
    """For each saved search the ``k`` postings in its city whose title and description fit its keyword best.

    The index is written to ``index_dir`` and can serve further searches with :func:`.text_index.rank`.
    """
    postings = posting_texts(spark, folder)
    index = text_index.build_index(postings.select(F.col("jobId").alias("doc"), "text"), index_dir or run_dir(spark, "posting-index"))
    searches = tables.read_table(spark, folder, "search_specs").select("search_id", "keyword", F.lower(text.extract_city("location")).alias("city"))
    ranked = text_index.rank(index, searches.select(F.col("search_id").alias("query"), F.col("keyword").alias("text")))
    cities = postings.select("jobId", F.lower("city").alias("city"))
    fitting = (
        ranked.select(F.col("query").alias("search_id"), F.col("doc").alias("jobId"), F.round("score", 6).alias("score"))
        .join(searches.select("search_id", "city"), "search_id")
        .join(cities, ["jobId", "city"])
    )
    best = Window.partitionBy("search_id").orderBy(F.desc("score"), "jobId")
    return fitting.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("search_id", "place", "jobId", "score")


_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}]+')"

POSTING_RELEVANCE_SEARCH_SQL = f"""
WITH p AS (SELECT jobId, lower({R.extract_city('location')}) AS city,
                  {_WORDS.format(f"{R.clean_title('jobTitle')} || ' ' || coalesce(jobDescription, '')")} AS words FROM {SURVIVORS_SQL}),
     a AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM p),
     w AS (SELECT jobId, word, count(*) AS f FROM (SELECT jobId, unnest(words) AS word FROM p) GROUP BY 1, 2),
     d AS (SELECT word, count(*) AS d FROM w GROUP BY 1),
     q AS (SELECT DISTINCT search_id, lower({R.extract_city('location')}) AS city, unnest({_WORDS.format('keyword')}) AS word FROM search_specs),
     s AS (SELECT search_id, p.jobId,
                  round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)), 6) AS score
           FROM q JOIN w USING (word) JOIN d USING (word) JOIN p ON p.jobId = w.jobId AND p.city = q.city CROSS JOIN a GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, jobId) AS place FROM s)
SELECT search_id, CAST(place AS INTEGER) AS place, jobId, score FROM r WHERE place <= 50
"""
