"""Streaming jobs: final results equal the batch definitions, in one batch and split."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsift.sources import warehouse
from jobsift.streaming import jobs as S

from .conftest import assert_same, rows_of

TABLES = ["skill_profiles", "search_specs", "snapshots", "posting_items", "snapshot_files", "jobs_warehouse"]


@pytest.fixture(scope="module")
def split_dir(spark, sf_dir, tmp_path_factory):
    """The sf0.01 tables with items, runs and files each split into several part files."""
    out = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet"))
        key = {"posting_items": "snapshot_id", "snapshots": "snapshot_id", "snapshot_files": "landed_at"}.get(t)
        path = os.path.join(out, f"{t}.parquet")
        if key is None:
            df.coalesce(1).write.parquet(path)
            continue
        # Parts are appended one after another in arrival order, as a feed lands them.
        ranked = df.withColumn("_part", F.ntile(4).over(Window.orderBy(key)))
        for part in range(1, 5):
            ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
    return out


def brute_dedupe(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "posting_items.parquet")).where("jobId is not null").dropDuplicates(
        ["snapshot_id", "item_pos"]
    ).join(spark.read.parquet(os.path.join(folder, "snapshots.parquet")).select(
        "snapshot_id", F.try_to_timestamp("ingested_at_utc").alias("t")).distinct(), "snapshot_id").collect()
    by_job = {}
    for r in rows:
        by_job.setdefault(r.jobId, []).append((r.t, r.snapshot_id, r.item_pos))
    kept = set()
    for job, obs_list in by_job.items():
        last = None
        for t, sid, pos in sorted(obs_list):
            if last is None or (t - last).total_seconds() > 30 * 86400:
                kept.add((sid, pos, job, t))
                last = t
    return sorted(kept, key=repr)


@pytest.mark.parametrize("split", [False, True])
def test_latest_per_search(spark, sf_dir, split_dir, split):
    folder = split_dir if split else sf_dir
    assert_same(S.streaming_latest_per_search(spark, folder, max_files_per_trigger=1), sf_dir, S.LATEST_PER_SEARCH_SQL)


@pytest.mark.parametrize("split", [False, True])
def test_seniority_counts(spark, sf_dir, split_dir, split):
    folder = split_dir if split else sf_dir
    assert_same(S.streaming_seniority_counts(spark, folder, max_files_per_trigger=1), sf_dir, S.SENIORITY_COUNTS_SQL)


@pytest.mark.parametrize("split", [False, True])
def test_new_postings_by_day(spark, sf_dir, split_dir, split):
    folder = split_dir if split else sf_dir
    assert_same(S.streaming_new_postings_by_day(spark, folder, max_files_per_trigger=1), sf_dir, S.NEW_POSTINGS_BY_DAY_SQL)


@pytest.mark.parametrize("split", [False, True])
def test_item_dedupe(spark, sf_dir, split_dir, split):
    folder = split_dir if split else sf_dir
    got = rows_of(S.streaming_item_dedupe(spark, folder, max_files_per_trigger=1))
    want = [tuple(x) for x in brute_dedupe(spark, sf_dir)]
    assert sorted(got, key=repr) == sorted([(s, p, j, t.replace(tzinfo=None)) for s, p, j, t in want], key=repr)


def test_file_monitor_and_landing_load(spark, sf_dir, split_dir):
    from jobsift.plans import landing as L

    mon = S.streaming_file_monitor(spark, split_dir, max_files_per_trigger=1)
    v = L.snapshot_validate(spark, sf_dir)
    assert mon.agg(F.sum("files")).first()[0] == v.count()
    assert mon.agg(F.sum("corrupt")).first()[0] == v.where("status = 'corrupt'").count()
    wh = S.streaming_landing_load(spark, split_dir, max_files_per_trigger=1)
    base = spark.read.parquet(os.path.join(sf_dir, "jobs_warehouse.parquet"))
    scanned = L.snapshot_scan(spark, sf_dir).where("jobId is not null").select("jobId").distinct()
    untouched = base.join(scanned, "jobId", "left_anti").count()
    assert wh.count() == untouched + scanned.count()


def test_restart_from_checkpoint_does_not_double_count(spark, sf_dir, split_dir, tmp_path):
    work = str(tmp_path / "counts")
    first = rows_of(S.streaming_seniority_counts(spark, split_dir, work_dir=work, max_files_per_trigger=1))
    again = rows_of(S.streaming_seniority_counts(spark, split_dir, work_dir=work, max_files_per_trigger=1))
    assert first == again
    assert_same(S.streaming_seniority_counts(spark, split_dir, work_dir=work), sf_dir, S.SENIORITY_COUNTS_SQL)


# Made-up runs: (snapshot_id, search_id, landing time, posting ids). The second
# part brings a run 15 days late, then newer ones.
PARTS = [
    [
        (1, 7, "2026-01-01T08:00:00Z", ["a", "b", "a"]),
        (2, 7, "2026-02-15T08:00:00Z", ["a", "c"]),
        (3, 8, "2026-03-20T08:00:00Z", ["a", None, "d"]),
    ],
    [(4, 7, "2026-03-05T08:00:00Z", ["d", "e", "a"]), (5, 8, "2026-03-20T08:00:00Z", ["d"])],
    [(6, 8, "2026-05-01T08:00:00Z", ["a", "e", "f"]), (7, 7, "2026-05-02T08:00:00Z", ["b", "f"])],
]


def land(spark, folder, runs):
    """Append the runs and their items to the tables of ``folder``."""
    snapshots = [(s, search, t) for s, search, t, _ in runs]
    items = [(s, pos, job) for s, _, _, jobs in runs for pos, job in enumerate(jobs)]
    for name, rows, schema in [
        ("snapshots", snapshots, "snapshot_id bigint, search_id bigint, ingested_at_utc string"),
        ("posting_items", items, "snapshot_id bigint, item_pos int, jobId string"),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job", [S.streaming_item_dedupe, S.streaming_new_postings_by_day])
def test_resumed_runs_with_late_data_equal_a_fresh_run(spark, tmp_path, job):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    for part in PARTS:
        land(spark, folder, part)
        resumed = rows_of(job(spark, folder, work_dir=work))
        assert resumed == rows_of(job(spark, folder))
        assert resumed == rows_of(job(spark, folder, work_dir=work))
    assert resumed


def test_reposts_by_hand(spark, tmp_path):
    land(spark, str(tmp_path), [run for part in PARTS for run in part])
    got = rows_of(S.streaming_item_dedupe(spark, str(tmp_path)).select("snapshot_id", "item_pos", "jobId"))
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, 0, "a"), (2, 1, "c"), (3, 0, "a"), (4, 0, "d"), (4, 1, "e"),
                   (6, 0, "a"), (6, 1, "e"), (6, 2, "f"), (7, 0, "b")]


def landed(name, hour, title, job="1"):
    body = json.dumps({"items": [{"jobId": job, "jobTitle": title}, {"jobTitle": "no id"}]}) if title else "{"
    return name, datetime(2026, 5, 1, tzinfo=timezone.utc) + timedelta(hours=hour), body


def test_files_read_out_of_landing_order(spark, tmp_path):
    # Made-up files: the second batch holds one that landed two days before the first.
    batches = [
        [landed("new.json", 48, "New"), landed("bad.json", 48, None)],
        [landed("old.json", 0, "Old"), landed("other.json", 1, "Other", "2"), landed("bad2.json", 48, None)],
    ]
    base = spark.createDataFrame([], warehouse.WAREHOUSE_SCHEMA)
    load, watch = str(tmp_path / "load"), str(tmp_path / "watch")
    for batch in batches:
        files = spark.createDataFrame(batch, "file_path string, landed_at timestamp, body string")
        files.coalesce(1).write.mode("append").parquet(str(tmp_path / "snapshot_files.parquet"))
        table = S.streaming_landing_load(spark, str(tmp_path), work_dir=load, base=base)
        hours = S.streaming_file_monitor(spark, str(tmp_path), work_dir=watch)
    assert rows_of(table.select("jobId", "jobTitleClean")) == [("1", "New"), ("2", "Other")]
    bad = spark.read.parquet(f"{load}/quarantine/*").select("file_path", "reason")
    assert rows_of(bad) == [("bad.json", "not one complete JSON object"), ("bad2.json", "not one complete JSON object")]
    assert spark.read.parquet(f"{load}/keyless/*").agg(F.sum("keyless_items")).first()[0] == 3
    assert rows_of(hours.select(F.hour("hour"), F.dayofmonth("hour"), "files", "corrupt")) == [(0, 1, 1, 0), (0, 3, 3, 2), (1, 1, 1, 0)]
    assert spark.read.parquet(f"{watch}/alerts/*").count() == 1
