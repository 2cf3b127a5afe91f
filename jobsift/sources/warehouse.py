"""The keyed warehouse table: its schema, and versions that loads add to.

A load writes its own rows and nothing else. Readers put the newest row of each key
together with the rest of the last whole version, and now and then a load folds all
additions into a new one. Folders are managed by :mod:`.versions`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import versions

WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("jobId", T.StringType()),
        T.StructField("jobTitleClean", T.StringType()),
        T.StructField("companyName", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("seniority", T.StringType()),
        T.StructField("contractType", T.StringType()),
        T.StructField("workType", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("keywordMatchScorePercentage", T.LongType()),
        T.StructField("matchedKeywords", T.StringType()),
        T.StructField("unmatchedKeywords", T.StringType()),
        T.StructField("jobUrl", T.StringType()),
        T.StructField("loaded_at_utc", T.StringType(), nullable=False),
    ]
)
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMA.fields]
# A load's own rows, and whether the table got their key from it.
LOAD_SCHEMA = T.StructType([*WAREHOUSE_SCHEMA.fields, T.StructField("is_new", T.BooleanType())])
FOLD_AFTER = 16


def conform(df: DataFrame) -> DataFrame:
    """The 14 warehouse columns in order and type (storage-only columns such as row_id dropped)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMA.fields])


def read_latest(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """The table as the newest complete load left it.

    ``base`` is the table that the first load found, if it was kept elsewhere; every
    reader gives it until the loads have been folded into a version of their own.
    """
    table, added = _parts(spark, root, base)
    if added is None:
        return table
    # A few loads' rows, the newest of each key; the stored rows of these keys are out of date.
    row = F.struct(*WAREHOUSE_COLUMNS)
    newest = added.groupBy("jobId").agg(F.max_by(row, "load_number").alias("row")).select("row.*")
    return table.join(newest.select("jobId"), "jobId", "left_anti").select(*WAREHOUSE_COLUMNS).unionByName(newest)


def _parts(spark: SparkSession, root: str, base: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """The newest whole version (or ``base``), and the rows of all loads since with ``is_new`` and ``load_number``."""
    whole = versions.latest_path(spark, root)
    paths = versions.additions_since(spark, root, whole)
    if whole is not None:
        table = spark.read.schema(WAREHOUSE_SCHEMA).parquet(whole)
    elif base is not None:
        table = conform(base)
    elif paths:
        raise ValueError(f"the loads in {root} add to a table kept elsewhere; give it as base")
    else:
        table = spark.createDataFrame([], WAREHOUSE_SCHEMA)
    loads = [spark.read.schema(LOAD_SCHEMA).parquet(p).withColumn("load_number", F.lit(k)) for k, p in enumerate(paths)]
    return table, reduce(DataFrame.unionByName, loads) if loads else None


def row_count(spark: SparkSession, root: str, base: DataFrame | None = None) -> int:
    """Rows of the table, from the files' row counts and what each load marked as new."""
    table, added = _parts(spark, root, base)
    return table.count() + (added.where("is_new").count() if added is not None else 0)


def create_if_absent(spark: SparkSession, root: str) -> str:
    """Create the empty table with the declared schema when no version exists."""
    path = versions.latest_path(spark, root)
    return path if path is not None else publish(spark.createDataFrame([], WAREHOUSE_SCHEMA), root)


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the whole table, all or nothing; returns the version folder."""
    return versions.publish(conform(df), root)


def add_load(batch: DataFrame, root: str, base: DataFrame | None = None, fold_after: int = FOLD_AFTER) -> str:
    """Upsert ``batch`` (keys unique and not null) by writing its rows alone, all or nothing; returns their folder.

    Only the keys of the stored table are read, to mark the rows that are new in it.
    After ``fold_after`` loads the table is written as a whole again.
    """
    spark = batch.sparkSession
    table, added = _parts(spark, root, base)
    stored = table.select("jobId") if added is None else table.select("jobId").union(added.select("jobId"))
    known = stored.join(batch.select("jobId"), "jobId", "left_semi").distinct().withColumn("is_new", F.lit(False))
    marked = batch.join(known, "jobId", "left").select(*WAREHOUSE_COLUMNS, F.coalesce("is_new", F.lit(True)).alias("is_new"))
    path = versions.publish(marked, root, versions.ADDED)
    if len(versions.additions_since(spark, root, versions.latest_path(spark, root))) >= fold_after:
        publish(read_latest(spark, root, base), root)
    return path


def read_load(spark: SparkSession, path: str) -> DataFrame:
    """The rows that one load wrote to ``path``, with ``is_new`` for keys the table didn't have."""
    return spark.read.schema(LOAD_SCHEMA).parquet(path)
