"""Landing-folder jobs: validate, scan and catalogue landed snapshot files, and
land stored runs as envelope files.

The landing folder is given as a table of files (path, landing time, text),
so each file is one row and parsing spreads across executors by file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import parse_instant
from ..session import run_dir
from ..sources import landing, storage, tables
from .columns import snapshot_name_col

log = logging.getLogger("jobsift.landing")


class CorruptSnapshotError(ValueError):
    """A landed snapshot file could not be read (strict mode)."""


def snapshot_validate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Status of every landed file: ok, empty or corrupt, with claimed and actual counts."""
    files = tables.read_table(spark, folder, "snapshot_files").select("file_path", "body")
    report = landing.validate(files)
    counts = {r["status"]: r["count"] for r in report.groupBy("status").count().collect()}
    if counts.get("empty"):
        log.warning("%d landed snapshots have no items", counts["empty"])
    if counts.get("corrupt"):
        if strict:
            listed = run_dir(spark, "corrupt-files")
            report.where("status = 'corrupt'").select("file_path").write.parquet(listed)
            raise CorruptSnapshotError(f"{counts['corrupt']} corrupt snapshot files, listed in {listed}")
        log.warning("%d landed snapshots are corrupt", counts["corrupt"])
    return report


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every readable landed file, one row per array element."""
    files = tables.read_table(spark, folder, "snapshot_files").select("file_path", "body")
    return landing.scan(files)


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Usable landed files with provenance, search, landing time and item count."""
    files = tables.read_table(spark, folder, "snapshot_files")
    df = landing.with_status(files).where(F.col("status") != "corrupt")
    return df.select(
        "file_path",
        F.col("env.run_id").alias("run_id"),
        F.col("env.dataset_id").alias("dataset_id"),
        F.col("env.source").alias("source"),
        F.col("env.query.keyword").alias("keyword"),
        F.col("env.query.location").alias("location"),
        F.col("env.query.publishedAt_window").alias("publishedAt_window"),
        parse_instant("env.ingested_at_utc").alias("ingested_at"),
        F.size("env.items").cast("bigint").alias("items"),
        "landed_at",
    )


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One envelope row per distinct stored run, items ordered by position.

    A run's items are grouped into one record because the envelope format
    holds them together; a run is bounded by its search's item cap.
    """
    snaps = tables.read_table(spark, folder, "snapshots").dropDuplicates(["snapshot_id"])
    items = tables.raw_items(spark, folder)
    item = F.struct(
        "item_pos",
        *[
            F.when(~F.isnan(c), F.col(c)).alias(c) if c == "keywordMatchScorePercentage" else F.col(c)
            for c in landing.ITEM_FIELDS
        ],
    )
    # The set holds stored copies once, so one shuffle both removes them and groups the run.
    grouped = items.groupBy("snapshot_id").agg(F.array_sort(F.collect_set(item)).alias("_items"))
    joined = snaps.join(grouped, "snapshot_id", "left")
    ordered = F.coalesce(
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in landing.ITEM_FIELDS])),
        F.array().cast(T.ArrayType(landing.ITEM_SCHEMA)),
    )
    return joined.select(
        "snapshot_id",
        snapshot_name_col().alias("file_name"),
        "ingested_at_utc",
        "source",
        "run_id",
        "dataset_id",
        "query",
        F.size(ordered).cast("bigint").alias("item_count"),
        ordered.alias("items"),
    )


def land_envelopes(env: DataFrame, landing_dir: str) -> None:
    """Write each envelope as JSON under ``<file_name>/snapshot_id=<id>/``; existing files are never replaced."""
    env.repartition("file_name", "snapshot_id").write.mode("append").partitionBy("file_name", "snapshot_id").option(
        "ignoreNullFields", "false"
    ).json(landing_dir)


def snapshot_write(spark: SparkSession, folder: str, landing_dir: str | None = None) -> DataFrame:
    """Land every stored run as a JSON envelope and read the envelopes back.

    Runs that ``landing_dir`` already holds are left as they are.
    """
    target = landing_dir or run_dir(spark, "landing")
    env = envelopes(spark, folder)
    if storage.exists(spark, target):
        landed = spark.read.schema("file_name string, snapshot_id bigint").json(target)
        env = env.join(landed, ["file_name", "snapshot_id"], "left_anti")
    land_envelopes(env, target)
    back = spark.read.schema(
        "ingested_at_utc string, source string, run_id string, dataset_id string, item_count bigint, "
        "file_name string, snapshot_id bigint"
    ).json(target)
    return back.select("snapshot_id", "run_id", "ingested_at_utc", "item_count")


SNAPSHOT_WRITE_SQL = """
SELECT s.snapshot_id, s.run_id, s.ingested_at_utc, coalesce(n, 0) AS item_count
FROM (SELECT DISTINCT snapshot_id, run_id, ingested_at_utc FROM snapshots) s
LEFT JOIN (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT snapshot_id, item_pos FROM posting_items)
           GROUP BY snapshot_id) c USING (snapshot_id)
"""



_ENVELOPE_OK_SQL = """
(CASE WHEN coalesce(json_valid(body), false)
      THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END)
"""

SNAPSHOT_VALIDATE_SQL = f"""
WITH f AS (SELECT file_path, body, {_ENVELOPE_OK_SQL} AS ok FROM snapshot_files),
     s AS (SELECT file_path,
                  CASE WHEN NOT ok THEN 'corrupt' WHEN json_array_length(body, '$.items') = 0 THEN 'empty' ELSE 'ok' END AS status,
                  CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.item_count') AS BIGINT) END AS claimed_items,
                  CASE WHEN ok THEN CAST(json_array_length(body, '$.items') AS BIGINT) END AS actual_items
           FROM f)
SELECT *, CASE WHEN claimed_items IS NOT NULL AND actual_items IS NOT NULL THEN claimed_items <> actual_items END
       AS count_mismatch
FROM s
"""

SNAPSHOT_CATALOG_SQL = f"""
SELECT file_path, json_extract_string(body, '$.run_id') AS run_id, json_extract_string(body, '$.dataset_id') AS dataset_id,
       json_extract_string(body, '$.source') AS source, json_extract_string(body, '$.query.keyword') AS keyword,
       json_extract_string(body, '$.query.location') AS location,
       json_extract_string(body, '$.query.publishedAt_window') AS publishedAt_window,
       timezone('UTC', TRY_CAST(json_extract_string(body, '$.ingested_at_utc') AS TIMESTAMPTZ)) AS ingested_at,
       CAST(json_array_length(body, '$.items') AS BIGINT) AS items, timezone('UTC', landed_at) AS landed_at
FROM snapshot_files WHERE {_ENVELOPE_OK_SQL}
"""
