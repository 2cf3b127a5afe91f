"""Transform and load stages against their reference SQL, plus sink round trips."""

from __future__ import annotations

import pytest

from jobsift.plans import load as L

from .conftest import rows_of


def test_repeated_merge_only_moves_load_time(spark, sf_dir):
    from jobsift.operators import upsert

    batch, _ = upsert.split_null_keys(L.stamp_load(spark, sf_dir))
    once = upsert.merge(L.base_warehouse(spark, sf_dir), batch)
    later, _ = upsert.split_null_keys(L.stamp_load(spark, sf_dir, load_time="2026-08-01T00:00:00Z"))
    twice = upsert.merge_with_change(once, later)
    assert twice.count() == once.count()
    assert twice.where("change = 'insert'").count() == 0
    assert twice.where("change = 'update'").count() == batch.count()
    strip = ["jobId", "jobTitleClean", "companyName", "city", "seniority", "keywordMatchScorePercentage"]
    assert rows_of(twice.select(*strip)) == rows_of(once.select(*strip))
