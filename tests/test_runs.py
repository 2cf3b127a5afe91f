"""Per-run reports against their reference SQL."""

from __future__ import annotations

import pytest

from jobsift.plans import runs as P

from .conftest import assert_same

CASES = [
    (P.unique_items, P.UNIQUE_ITEMS_SQL),
    (P.dedupe_audit, P.DEDUPE_AUDIT_SQL),
    (P.seniority_breakdown, P.SENIORITY_BREAKDOWN_SQL),
    (P.avg_score_by_seniority, P.AVG_SCORE_BY_SENIORITY_SQL),
    (P.item_count_check, P.ITEM_COUNT_CHECK_SQL),
    (P.search_run_stats, P.SEARCH_RUN_STATS_SQL),
    (P.latest_snapshot, P.LATEST_SNAPSHOT_SQL),
    (P.cap_items, P.CAP_ITEMS_SQL),
    (P.ordered_reports, P.ORDERED_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_breakdown_sums_to_audit(spark, sf_dir):
    from pyspark.sql import functions as F

    sums = P.seniority_breakdown(spark, sf_dir).groupBy("snapshot_id").agg(F.sum("postings").alias("n"))
    audit = P.dedupe_audit(spark, sf_dir).where("rows_after > 0")
    joined = audit.join(sums, "snapshot_id", "full")
    assert joined.where(F.col("n").isNull() | (F.col("n") != F.col("rows_after"))).count() == 0
