"""Per-item column jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from jobsift.plans import columns as C

from .conftest import assert_same

CASES = [
    (C.clean_title, C.CLEAN_TITLE_SQL),
    (C.derive_seniority, C.DERIVE_SENIORITY_SQL),
    (C.experience_fallback, C.EXPERIENCE_FALLBACK_SQL),
    (C.extract_city, C.EXTRACT_CITY_SQL),
    (C.enrich_postings, C.ENRICH_POSTINGS_SQL),
    (C.project_postings, C.PROJECT_POSTINGS_SQL),
    (C.flatten_keywords, C.FLATTEN_KEYWORDS_SQL),
    (C.coerce_score, C.COERCE_SCORE_SQL),
    (C.posting_search, C.POSTING_SEARCH_SQL),
    (C.published_window, C.PUBLISHED_WINDOW_SQL),
    (C.skill_filter, C.SKILL_FILTER_SQL),
    (C.snapshot_name, C.SNAPSHOT_NAME_SQL),
    (C.utc_stamp, C.UTC_STAMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
