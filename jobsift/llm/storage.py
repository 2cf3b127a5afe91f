"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so later steps neither repeat it nor depend on its executors."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
