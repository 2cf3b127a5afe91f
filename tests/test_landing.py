"""Landing-folder jobs and the stored-search ingest."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from jobsift.plans import ingest as I
from jobsift.plans import landing as L
from jobsift.sources import landing as S

from .conftest import assert_same, data_dir, rows_of

# Made-up landed files for the test: valid, empty, truncated, HTML, wrong shapes.
GOOD = {
    "ingested_at_utc": "2026-07-01T10:00:00Z",
    "run_id": "r1",
    "item_count": 3,
    "query": {"keyword": "Data Engineer", "location": "Warsaw, Poland", "publishedAt_window": "r2592000"},
    "items": [
        {"jobId": 4000000001, "jobTitle": "  Data\tEngineer ", "keywordMatchScorePercentage": 50, "benefits": ["x"]},
        {"jobId": "4000000002", "keywordMatchScorePercentage": 62.5, "applicantsCount": 7},
    ],
}
FILES = [
    ("good.json", json.dumps(GOOD, indent=2)),
    ("empty_items.json", json.dumps({"item_count": 0, "items": []})),
    ("truncated.json", json.dumps(GOOD)[:60]),
    ("error.html", "<html><body>502 Bad Gateway</body></html>"),
    ("blank.json", ""),
    ("array.json", "[1, 2]"),
    ("no_items.json", json.dumps({"run_id": "x"})),
    ("trailing.json", json.dumps(GOOD) + " extra"),
    ("two_documents.json", json.dumps(GOOD) + "\n" + json.dumps(GOOD)),
    ("two_listed.json", json.dumps(GOOD) + "," + json.dumps(GOOD)),
    ("items_is_text.json", json.dumps({"items": "none"})),
    ("null.json", None),
]
# Usable files in which single values have an unexpected type.
MISTYPED = [
    ("score.json", json.dumps({"item_count": 1, "items": [{"jobId": "1", "keywordMatchScorePercentage": "high"}]})),
    ("count.json", '{"item_count": 2.0, "items": [{"jobId": "2", "matchedKeywords": "SQL", "jobTitle": "Clerk"}, 7]}'),
    ("query.json", json.dumps({"query": "Clerk", "run_id": 9, "items": [{"jobId": "3"}]})),
]


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(FILES, "file_path string, body string")


def test_validate_statuses(files):
    got = {r["file_path"]: (r["status"], r["claimed_items"], r["actual_items"], r["count_mismatch"])
           for r in S.validate(files).collect()}
    assert got["good.json"] == ("ok", 3, 2, True)
    assert got["empty_items.json"] == ("empty", 0, 0, False)
    for bad in sorted({name for name, _ in FILES} - {"good.json", "empty_items.json"}):
        assert got[bad] == ("corrupt", None, None, None), bad


def test_a_mistyped_value_costs_its_field_only(spark):
    files = spark.createDataFrame(MISTYPED, "file_path string, body string")
    statuses = {r.file_path: (r.status, r.claimed_items, r.actual_items) for r in S.validate(files).collect()}
    assert statuses == {"score.json": ("ok", 1, 1), "count.json": ("ok", 2, 2), "query.json": ("ok", None, 1)}
    rows = S.scan(files).select(
        "file_path", "item_pos", "run_id", "jobId", "jobTitle", "keywordMatchScorePercentage", "matchedKeywords"
    )
    assert sorted(map(tuple, rows.collect())) == [
        ("count.json", 0, None, "2", "Clerk", None, None),
        ("count.json", 1, None, None, None, None, None),
        ("query.json", 0, "9", "3", None, None, None),
        ("score.json", 0, None, "1", None, None, None),
    ]


def test_each_body_is_parsed_once(files):
    plan = S.scan(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the envelope, and each item of it


def test_strict_validation_lists_every_corrupt_file(spark, tmp_path):
    many = [(f"{i}.json", "{") for i in range(30)] + [("good.json", json.dumps(GOOD))]
    spark.createDataFrame(many, "file_path string, body string").write.parquet(str(tmp_path / "snapshot_files.parquet"))
    with pytest.raises(L.CorruptSnapshotError) as error:
        L.snapshot_validate(spark, str(tmp_path), strict=True)
    assert spark.read.parquet(str(error.value).split()[-1]).count() == 30


def test_landing_twice_keeps_one_envelope_a_run(spark, sf_dir, tmp_path):
    target = str(tmp_path / "landing")
    first = rows_of(L.snapshot_write(spark, sf_dir, target))
    assert rows_of(L.snapshot_write(spark, sf_dir, target)) == first


def test_scan_types_and_exact_text(files):
    rows = S.scan(files).orderBy("item_pos").collect()
    assert [r["jobId"] for r in rows] == ["4000000001", "4000000002"]
    assert [r["keywordMatchScorePercentage"] for r in rows] == [50.0, 62.5]
    assert rows[0]["jobTitle"] == "  Data\tEngineer "
    assert rows[0]["run_id"] == "r1" and rows[0]["ingested_at_utc"] == "2026-07-01T10:00:00Z"


def test_table_jobs_run(spark, sf_dir):
    v = L.snapshot_validate(spark, sf_dir)
    scan = L.snapshot_scan(spark, sf_dir)
    cat = L.snapshot_catalog(spark, sf_dir)
    usable = v.where("status != 'corrupt'")
    assert cat.count() == usable.count()
    assert scan.count() == usable.agg(F.sum("actual_items")).first()[0]


def test_snapshot_write_round_trip(spark, sf_dir):
    assert_same(L.snapshot_write(spark, sf_dir), sf_dir, L.SNAPSHOT_WRITE_SQL)


def test_search_ingest_matches_reference_and_refuses_overwrite(spark, tmp_path):
    folder = data_dir("sf0.1")
    target = str(tmp_path / "landing")
    got = I.search_snapshot_ingest(spark, folder, 101, landing_dir=target)
    assert got.count() > 0
    assert_same(got, folder, I.SEARCH_SNAPSHOT_INGEST_SQL)
    with pytest.raises(FileExistsError):
        I.search_snapshot_ingest(spark, folder, 101, landing_dir=target)
    landed = spark.read.json(target)
    assert landed.count() == 1 and landed.first()["item_count"] == got.count()
    assert rows_of(got.select("jobId")) == sorted(
        rows_of(landed.select(F.explode("items.jobId"))), key=repr
    )


def test_search_ingest_lands_an_empty_snapshot(spark, sf_dir, tmp_path):
    target = str(tmp_path / "landing")
    got = I.search_snapshot_ingest(spark, sf_dir, 102, landing_dir=target)
    assert got.count() == 0
    landed = spark.read.json(target).collect()
    assert len(landed) == 1 and landed[0]["item_count"] == 0


def test_validate_agrees_with_reference_sql_on_bad_files(files):
    import duckdb

    from .conftest import norm

    con = duckdb.connect()
    con.execute("CREATE TABLE snapshot_files (file_path VARCHAR, body VARCHAR)")
    con.executemany("INSERT INTO snapshot_files VALUES (?, ?)", FILES)
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(L.SNAPSHOT_VALIDATE_SQL).fetchall()), key=repr)
    assert rows_of(S.validate(files)) == want


@pytest.mark.parametrize("job,sql", [(L.snapshot_validate, L.SNAPSHOT_VALIDATE_SQL), (L.snapshot_catalog, L.SNAPSHOT_CATALOG_SQL)])
def test_landing_jobs_match_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
