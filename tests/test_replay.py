"""Landed folders to the processed layer, and a warehouse that lasts between loads."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from jobsift.plans import landing, load, replay
from jobsift.plans.ingest import Search

from .conftest import data_dir, rows_of

# Made-up snapshot files for the test.
FILES = {
    "run1/a.json": json.dumps({"items": [{"jobId": 7, "jobTitle": "Senior  Cook"}, {"jobId": "7"}, {}, {"jobTitle": "x"}]}, indent=1),
    "run2/łódź b.json": json.dumps({"items": [{"jobId": "7", "location": "Łódź, Poland", "sector": 5}]}),
    "empty.json": json.dumps({"items": []}),
    "run1/broken.json": "{",
}


@pytest.fixture()
def folder(tmp_path):
    for age, (name, body) in enumerate(FILES.items()):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
        os.utime(path, (1_800_000_000 - age, 1_800_000_000 - age))
    return str(tmp_path / "landing")


def test_each_landed_file_is_a_snapshot(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = replay.transform_landed(spark, folder, out).select("file_path", "jobId", "jobTitleClean", "seniority", "city")
    assert set(rows_of(rows)) == {
        ("run1/a.json", "7", "Senior Cook", "senior", ""),
        ("run1/a.json", None, "", "unspecified", ""),
        ("run2/łódź b.json", "7", "", "unspecified", "Łódź"),
    }
    assert rows_of(spark.read.parquet(f"{out}/corrupt").select("file_path")) == [("run1/broken.json",)]
    assert set(rows_of(spark.read.parquet(f"{out}/report"))) == {("run1/a.json", 4, 2), ("run2/łódź b.json", 1, 1), ("empty.json", 0, 0)}


def test_one_file_must_be_readable(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    assert replay.transform_landed(spark, folder, out, replay.NEWEST).select("file_path").distinct().collect()[0][0] == "run1/a.json"
    assert replay.transform_landed(spark, folder, out, "run2/łódź b.json").count() == 1
    with pytest.raises(landing.CorruptSnapshotError):
        replay.transform_landed(spark, folder, out, "run1/broken.json")
    with pytest.raises(Exception, match="(?i)not.exist|not_found"):
        replay.transform_landed(spark, folder, out, "gone.json")


def test_written_snapshots_can_be_transformed(spark, tmp_path):
    source, target = data_dir("sf0.001"), str(tmp_path / "landing")
    landing.snapshot_write(spark, source, target)
    rows = replay.transform_landed(spark, target, str(tmp_path / "out"))
    items = spark.read.parquet(f"{source}/posting_items.parquet")
    assert rows.count() == items.select("snapshot_id", F.coalesce("jobId", F.lit("none"))).distinct().count()


def test_searches_keep_one_warehouse(spark, tmp_path):
    source, root = data_dir("sf0.1"), str(tmp_path / "warehouse")
    times = replay.MONTHLY[-2:]
    first = rows_of(replay.recurring_search_refresh(spark, source, as_of=times, warehouse_dir=root))
    again = replay.recurring_search_refresh(spark, source, Search(" data ENGINEER ", "warsaw"), times, root)
    assert rows_of(again) == first != rows_of(load.base_warehouse(spark, source))
