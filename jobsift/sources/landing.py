"""Landed snapshot files: parse, validate and explode JSON envelopes on executors.

A landed file is one JSON envelope holding provenance, the search and all
items. The files are parsed with a declared schema (``from_json``), so a
multi-megabyte body is one row's work on one executor and the folder scales
across files; there is no driver-side parsing and no schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import storage

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("jobId", T.StringType()),
        T.StructField("jobTitle", T.StringType()),
        T.StructField("companyName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("experienceLevel", T.StringType()),
        T.StructField("contractType", T.StringType()),
        T.StructField("workType", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("jobDescription", T.StringType()),
        T.StructField("keywordMatchScorePercentage", T.DoubleType()),
        T.StructField("matchedKeywords", T.ArrayType(T.StringType())),
        T.StructField("unmatchedKeywords", T.ArrayType(T.StringType())),
        T.StructField("jobUrl", T.StringType()),
    ]
)
ITEM_FIELDS = [f.name for f in ITEM_SCHEMA.fields]

QUERY_SCHEMA = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("publishedAt_window", T.StringType()),
    ]
)

# The items stay text here and are parsed one by one, so a value of the wrong
# type costs its own field and never the file.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("ingested_at_utc", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("query", QUERY_SCHEMA),
        T.StructField("item_count", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def read_folder(spark: SparkSession, landing_dir: str, only: str | None = None) -> DataFrame:
    """(file_path, landed_at, body) of every file below the folder, or of the one at ``only``; paths are relative to it."""
    root = storage.full_path(spark, landing_dir)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/{only}" if only else root)
    return files.select(
        F.substring("path", len(root) + 2, 1 << 30).alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def with_status(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``env`` (the envelope, null unless the body is exactly one JSON object)
    and ``status``: ok, empty (no items) or corrupt (no envelope or no items array)."""
    # Read as the first element of a two-element array: text after the envelope's
    # end, which the parser would ignore, breaks that array or changes its length.
    closed = F.concat(F.lit("["), F.col(body), F.lit(",{}]"))
    # A generated column is parsed once a file. A projected one would be copied into
    # every filter and field that reads it, and parsed again by each.
    parsed = files.withColumn("env", F.explode(F.array(F.from_json(closed, T.ArrayType(ENVELOPE_SCHEMA)))))
    parsed = parsed.withColumn("env", F.when(F.size("env") == 2, F.col("env")[0]))
    status = F.when(F.col("env.items").isNull(), "corrupt").when(F.size("env.items") == 0, "empty").otherwise("ok")
    return parsed.withColumn("status", status)


def corrupt_files(checked: DataFrame) -> DataFrame:
    """(file_path, landed_at, reason) of the corrupt files among those :func:`with_status` has parsed."""
    reason = (
        F.when(F.trim(F.coalesce("body", F.lit(""))) == "", "empty body")
        .when(F.col("env").isNull(), "not one complete JSON object")
        .otherwise("no items array")
    )
    return checked.where(F.col("status") == "corrupt").select("file_path", "landed_at", reason.alias("reason"))


def validate(files: DataFrame) -> DataFrame:
    """One status row per landed file with claimed and actual item counts."""
    df = with_status(files)
    ok = F.col("status") != "corrupt"
    claimed = F.when(ok, F.col("env.item_count").try_cast("decimal(38,9)").try_cast("bigint"))
    actual = F.when(ok, F.size("env.items").cast("bigint"))
    return df.select(
        "file_path",
        "status",
        claimed.alias("claimed_items"),
        actual.alias("actual_items"),
        F.when(claimed.isNotNull() & actual.isNotNull(), claimed != actual).alias("count_mismatch"),
    )


def scan(files: DataFrame) -> DataFrame:
    """One row per item of every usable file, with its file and envelope fields."""
    return items_of(with_status(files))


def items_of(checked: DataFrame, *also: str) -> DataFrame:
    """The items of files that :func:`with_status` has parsed, with the file columns ``also``."""
    exploded = checked.where(F.col("status") != "corrupt").select(
        "file_path",
        F.col("env.run_id").alias("run_id"),
        F.col("env.ingested_at_utc").alias("ingested_at_utc"),
        *also,
        F.posexplode("env.items").alias("item_pos", "text"),
    )
    parsed = exploded.withColumn("item", F.explode(F.array(F.from_json("text", ITEM_SCHEMA))))
    return parsed.select(
        "file_path", "run_id", "ingested_at_utc", *also, "item_pos", *[F.col(f"item.{c}").alias(c) for c in ITEM_FIELDS]
    )
