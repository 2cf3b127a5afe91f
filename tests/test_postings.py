"""Cross-run posting analytics against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsift.plans import lifecycle as C
from jobsift.plans import postings as P

from .conftest import assert_same, rows_of

CASES = [
    (P.dedupe_postings, P.DEDUPE_POSTINGS_SQL),
    (P.posting_first_last_seen, P.POSTING_FIRST_LAST_SEEN_SQL),
    (P.posting_scd2_history, P.POSTING_SCD2_HISTORY_SQL),
    (P.snapshot_diff, P.SNAPSHOT_DIFF_SQL),
    (P.daily_posting_trends, P.DAILY_POSTING_TRENDS_SQL),
    (P.score_drift, P.SCORE_DRIFT_SQL),
    (P.publication_lag, P.PUBLICATION_LAG_SQL),
    (P.promoted_posting_share, P.PROMOTED_POSTING_SHARE_SQL),
    (P.search_overlap, P.SEARCH_OVERLAP_SQL),
    (C.posting_company_changes, C.POSTING_COMPANY_CHANGES_SQL),
    (C.posting_survival, C.POSTING_SURVIVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_new_jobs_by_hand(spark, tmp_path):
    # Made-up runs and postings: 20 is 10 under a new id, 40 was only seen in a run that is not recorded.
    runs = [(1, 1, "2026-03-01T09:00:00Z"), (2, 1, "2026-03-02T09:00:00Z")]
    items = [
        (1, 0, "10", "Cook", "https://a/10", "Tea and bread."),
        (1, 1, "11", "Senior Cook", "https://a/11", "Bread."),
        (1, 2, "12", "Baker", "https://a/12", "Tea, bread!"),
        (2, 0, "20", "Cook", "https://a/20", "Tea and bread."),
        (2, 1, "10", "Cook (new title)", "https://a/10", "Nothing."),
        (2, 2, "30", "Waiter", "https://a/30", None),
        (9, 0, "40", "Ghost", "https://a/40", "Tea"),
    ]
    spark.createDataFrame(runs, "snapshot_id bigint, search_id bigint, ingested_at_utc string").write.parquet(
        f"{tmp_path}/snapshots.parquet"
    )
    columns = "snapshot_id bigint, item_pos int, jobId string, jobTitle string, jobUrl string, jobDescription string"
    table = spark.createDataFrame(items, columns).selectExpr("*", "'X' companyName", "'Bonn, DE' location", "'' experienceLevel")
    table.union(table.limit(2)).write.parquet(f"{tmp_path}/posting_items.parquet")
    spark.createDataFrame(
        [(1, 0, "Tea", None), (1, 1, "Bread", None)], "profile_id bigint, position int, keyword string, aliases array<string>"
    ).write.parquet(f"{tmp_path}/skill_profiles.parquet")
    got = C.new_job_digest(spark, str(tmp_path)).selectExpr("string(day)", "place", "jobId", "jobTitleClean", "seniority", "score")
    assert rows_of(got) == [
        ("2026-03-01", 1, "10", "Cook", "unspecified", 100),
        ("2026-03-01", 2, "12", "Baker", "unspecified", 100),
        ("2026-03-01", 3, "11", "Senior Cook", "senior", 50),
        ("2026-03-02", 1, "30", "Waiter", "unspecified", 0),
    ]


def test_digest_shows_every_job_once(spark, sf_dir):
    digest = C.new_job_digest(spark, sf_dir).cache()
    assert digest.count() == digest.select("jobId").distinct().count() == digest.select("day", "place").distinct().count() > 0
    assert digest.groupBy("day").agg((F.max("place") != F.count("*")).alias("gap")).where("gap").isEmpty()


def test_history_extended_run_by_run_equals_a_rebuild(spark, sf_dir, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "history")
    runs = spark.read.parquet(f"{sf_dir}/snapshots.parquet")
    spark.read.parquet(f"{sf_dir}/posting_items.parquet").write.parquet(f"{folder}/posting_items.parquet")
    for share in (0.5, 0.9, 1.0):  # late runs are among those added
        some = runs.where(F.pmod(F.xxhash64("snapshot_id"), F.lit(100)) < 100 * share)
        some.write.mode("overwrite").parquet(f"{folder}/snapshots.parquet")
        extended = P.posting_scd2_history(spark, folder, root)
    assert_same(extended, sf_dir, P.POSTING_SCD2_HISTORY_SQL)
