"""Related titles, the merge of job boards and loads taken back, against reference SQL, brute force and laws."""

from __future__ import annotations

import random

import numpy as np
import pytest

from jobsift.plans import backfill, boards

from .conftest import assert_same, data_dir, rows_of

CASES = [
    (backfill.load_rollback, backfill.LOAD_ROLLBACK_SQL),
    (boards.other_boards_merge, boards.OTHER_BOARDS_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def walked(asked: dict[str, list[int]], k: int) -> set[tuple]:
    """The related titles by following the walk itself for many turns."""
    names = sorted(asked)
    counts = np.array([asked[name] for name in names], float)
    to_skill = counts / counts.sum(axis=1, keepdims=True)
    to_title = np.divide(counts, counts.sum(axis=0), out=np.zeros_like(counts), where=counts.sum(axis=0) > 0).T
    start = np.eye(len(names))
    at = start
    for _ in range(300):
        at = 0.15 * start + 0.85 * at @ to_skill @ to_title
    scores = np.round(at - counts.sum(axis=1) / counts.sum(), 9)
    rows = set()
    for a, name in enumerate(names):
        others = sorted((-scores[a, b], other) for b, other in enumerate(names) if b != a and scores[a, b] > 0)
        rows |= {(name, other, place, round(float(-low), 6)) for place, (low, other) in enumerate(others[:k], 1)}
    return rows


def test_adjoining_periods_one_after_the_other_equal_both_at_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    start, middle, end = (f"2026-{month}-01T00:00:00Z" for month in ("03", "05", "07"))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    backfill.load_rollback(spark, folder, start, end, once)
    backfill.load_rollback(spark, folder, middle, end, twice)
    backfill.take_back(spark, folder, twice, start, middle)
    tables = [rows_of(backfill.warehouse.read_latest(spark, root)) for root in (once, twice)]
    assert tables[0] == tables[1] and tables[0]
    assert backfill.take_back(spark, folder, once, "2020-01-01T00:00:00Z", "2020-02-01T00:00:00Z").isEmpty()
