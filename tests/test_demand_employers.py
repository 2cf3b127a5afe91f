"""Relevance search, skill demand and employers against reference SQL and brute force."""

from __future__ import annotations

import datetime
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.operators import text_index
from jobsift.plans import employers, periods, relevance

from .conftest import assert_same, duck

CASES = [
    (relevance.posting_relevance_search, relevance.POSTING_RELEVANCE_SEARCH_SQL),
    (employers.company_name_groups, employers.COMPANY_NAME_GROUPS_SQL),
    (employers.open_postings_by_day, employers.OPEN_POSTINGS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_distinct_postings_within_five_percent(spark, sf_dir, tmp_path):
    exact = {(a, b): (runs, n) for a, b, runs, n in duck(sf_dir).execute(periods.EXACT_POSTINGS_BY_PERIOD_SQL).fetchall()}
    days = str(tmp_path / "days")
    for _ in range(2):  # the second call finds all days stored and counts no run twice
        got = {(r.from_day, r.to_day): (r.runs, r.approx_postings) for r in periods.distinct_postings_any_period(spark, sf_dir, days).collect()}
        assert got.keys() == exact.keys()
        assert all(got[k][0] == runs and abs(got[k][1] - n) <= 0.05 * n for k, (runs, n) in exact.items())


def fit(k, n):
    return sum(p * math.log(p / n) for p in (k, n - k) if p)


def test_hiring_sequences_equal_brute_force(spark, tmp_path):
    rng = random.Random(5)
    base = datetime.datetime(2026, 1, 1)
    runs = [(d, 1, (base + datetime.timedelta(d)).isoformat() + "Z") for d in range(6)]
    items = [(rng.randrange(6), k, str(k), rng.choice("ABCD"), rng.choice(["Cook", "cook ", "Nurse", "Welder", "★", None])) for k in range(40)]
    items += [(0, 90, None, "A", "Cook"), (1, 91, "91", None, "Cook")]
    spark.createDataFrame(runs, "snapshot_id long, search_id long, ingested_at_utc string").write.parquet(str(tmp_path / "snapshots.parquet"))
    schema = "snapshot_id long, item_pos int, jobId string, companyName string, jobTitle string"
    spark.createDataFrame(items * 2, schema).write.parquet(str(tmp_path / "posting_items.parquet"))
    roles = {}
    for day, _, job, company, title in items:
        role = (title or "").strip(" ★").lower()
        if job and company and role:
            roles.setdefault(company, {}).setdefault(day, set()).add(role)
    followed = Counter()
    for days in roles.values():
        own = set()
        for size in range(2, 7):
            for chosen in itertools.combinations(sorted(days), size):
                own |= set(itertools.product(*(days[d] for d in chosen)))
        followed.update(own)
    expected = {"→".join(s): (len(s), n, n / len(roles)) for s, n in followed.items() if n >= 2}
    got = {r.roles: (r.length, r.companies, r.share) for r in employers.company_hiring_sequences(spark, str(tmp_path)).collect()}
    assert got == expected and expected


# Made-up names: slips, legal forms, and others that look alike.
NAMES = ["Oak & Pine Sp. z o.o.", "OAK PINE", "Oak Pina", "Oak Pnie", "Oat Pine", "Birch", "Birhc", "S.A.", "GmbH", "!!", "??", "Oak Pine Two"]


def test_spellings_meet_where_they_share_a_job(spark, tmp_path):
    rows = [(name, "Cook", "Town, Land") for name in NAMES if name != "Oat Pine"] + [("Oat Pine", "Baker", "Town"), (None, "Cook", "Town")]
    for table in ("posting_items", "board_listings"):
        spark.createDataFrame(rows, "companyName string, jobTitle string, location string").write.parquet(str(tmp_path / f"{table}.parquet"))
    groups = {}
    for r in employers.company_name_groups(spark, str(tmp_path)).collect():
        groups.setdefault(r.group_name, set()).add(r.companyName)
        assert r.names >= 1
    assert groups.pop("OAK PINE") == {"Oak & Pine Sp. z o.o.", "OAK PINE", "Oak Pina", "Oak Pnie"}
    assert all(names == {group} for group, names in groups.items()) and len(groups) == 8


def test_text_index_is_sorted_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_index, "ROWS_SORTED", 200)
    texts = {"none": None, "empty": " ,", **{f"d{i}": "The the job, " + " ".join(f"w{j % 7}é" for j in range(i % 30)) for i in range(300)}}
    index = text_index.build_index(spark.createDataFrame(list(texts.items()), "doc string, text string"), str(tmp_path / "index"))
    wanted = set()
    for doc, text in texts.items():
        words = re.findall(r"\w+", (text or "").lower())
        wanted |= {("", doc, 1, len(words)), *((word, doc, n, len(words)) for word, n in Counter(words).items())}
    assert sorted(map(tuple, index.collect())) == sorted(wanted)
    assert index.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 3 * 200
