"""From landed snapshot files to the processed layer, and searches that repeat into one lasting warehouse."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import keep_first
from ..session import run_dir, use_utc
from ..sources import landing, processed, warehouse
from .columns import enrich
from .ingest import Search, land_search, matching_postings
from .landing import CorruptSnapshotError
from .load import base_warehouse, load_processed

log = logging.getLogger("jobsift.replay")

NEWEST = "newest"
MONTHLY = tuple(f"2026-{month:02d}-01T00:00:00Z" for month in range(2, 9))


def transform_landed(spark: SparkSession, landing_dir: str, out_dir: str, only: str | None = None) -> DataFrame:
    """Transform the snapshot files below ``landing_dir``, each as a snapshot of its own.

    ``only`` names one file (relative to the folder) or is :data:`NEWEST`; that file
    must then be readable. Otherwise corrupt files are set aside. Replaces the layer
    ``jobs.parquet`` in ``out_dir`` and writes ``corrupt`` and ``report`` beside it.
    """
    use_utc(spark)
    if only == NEWEST:
        newest = F.max_by("file_path", F.struct("landed_at", "file_path"))
        only = landing.read_folder(spark, landing_dir).agg(newest).first()[0]
        if only is None:
            raise FileNotFoundError(f"no snapshot files in {landing_dir}")
    checked = landing.with_status(landing.read_folder(spark, landing_dir, only))
    corrupt = landing.corrupt_files(checked)
    if only and not corrupt.isEmpty():
        raise CorruptSnapshotError(f"{only} in {landing_dir} is not a snapshot")

    layer, report = os.path.join(out_dir, "jobs.parquet"), os.path.join(out_dir, "report")
    survivors = keep_first(landing.items_of(checked), ["file_path", "jobId"], [F.col("item_pos").asc()])
    rows = enrich(survivors).select("file_path", *processed.PROCESSED_COLUMNS)
    rows.write.mode("overwrite").parquet(layer)
    corrupt.write.mode("overwrite").parquet(os.path.join(out_dir, "corrupt"))
    written = spark.read.schema(rows.schema).parquet(layer)

    before = checked.where(F.col("status") != "corrupt").select("file_path", F.size("env.items").alias("items"))
    after = written.groupBy("file_path").agg(F.count("*").alias("kept"))
    before.join(after, "file_path", "left").fillna(0, ["kept"]).write.mode("overwrite").parquet(report)
    log.info("items before and after deduplication, per file: %s", report)
    return written


def recurring_search_refresh(
    spark: SparkSession,
    folder: str,
    search: Search = Search("Data Engineer", "Warsaw, Poland"),
    as_of: Sequence[str] = MONTHLY,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run one search at several times: land each result, transform what was landed, load it.

    Returns the warehouse after the last load. ``warehouse_dir`` keeps it between
    calls; the first load of a new one starts from the stored warehouse.
    """
    root = warehouse_dir or run_dir(spark, "warehouse")
    landed = landing_dir or run_dir(spark, "landing")
    base = base_warehouse(spark, folder)
    hits = matching_postings(spark, folder, search).checkpoint()
    for number, instant in enumerate(sorted(as_of)):
        target = os.path.join(landed, f"search-{number:04d}")
        land_search(spark, folder, search, instant, target, hits)
        out = run_dir(spark, "processed")
        transform_landed(spark, target, out)
        result = load_processed(spark, os.path.join(out, "jobs.parquet"), root, base, instant)
        log.info("%s: %d rows upserted, %d in the warehouse", instant, result.rows_upserted, result.table_total)
    return warehouse.read_latest(spark, root, base)
