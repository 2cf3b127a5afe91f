"""Loads that add to the warehouse against rewriting the whole table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from jobsift.sources import warehouse

from .conftest import rows_of


def rows(spark, *pairs):
    """Warehouse rows with a key and a title."""
    made = spark.createDataFrame([*pairs], "jobId string, jobTitleClean string")
    others = {f.name: F.lit(None).cast(f.dataType) for f in warehouse.WAREHOUSE_SCHEMA.fields[2:-1]}
    return made.withColumns({**others, "loaded_at_utc": F.lit("2026-07-25T00:00:00.000000+00:00")})


def test_failed_load_is_never_seen(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    base = rows(spark, ("1", "a"))
    broken = rows(spark, ("1", "new"), ("2", "new")).withColumn("city", F.when(F.col("jobId") == "2", F.raise_error(F.lit("disk full"))).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.add_load(broken, root, base)
    assert rows_of(warehouse.read_latest(spark, root, base)) == rows_of(base)
    warehouse.add_load(rows(spark, ("2", "b")), root, base)
    assert warehouse.row_count(spark, root, base) == 2


def test_loads_on_a_table_kept_elsewhere_need_it(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    assert warehouse.read_latest(spark, root).count() == 0
    warehouse.add_load(rows(spark, ("1", "a")), root, rows(spark, ("2", "b")))
    with pytest.raises(ValueError, match="kept elsewhere"):
        warehouse.read_latest(spark, root)
