"""Data-quality jobs: keyless items, field rules, warehouse constraints and drift.

Each check is a filter or aggregate over one scan; reject and quarantine rows
are written as tables so that a bad item can be traced to its run and position.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text, times
from ..sources import tables, warehouse
from ..session import run_dir
from . import sql_rules as R
from .backfill import HISTORY_BACKFILL_SQL, backfill_rows

log = logging.getLogger("jobsift.quality")

DEFAULT_AS_OF = "2026-07-24T00:00:00Z"


def null_key_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Items without a usable jobId (null, empty or white space), written to a quarantine table."""
    df = tables.items(spark, folder, "jobId", "companyName", "jobUrl").where(text.is_blank("jobId"))
    out = df.select(
        "snapshot_id",
        "item_pos",
        F.when(F.col("jobId").isNull(), "null").otherwise("blank").alias("reason"),
        "companyName",
        "jobUrl",
    )
    path = out_dir or run_dir(spark, "quarantine")
    out.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    per_run = run_dir(spark, "quarantine-counts")
    written.groupBy("snapshot_id").agg(F.count("*").alias("keyless_items")).write.parquet(per_run)
    log.info("keyless items set aside, per run: %s", per_run)
    return written


NULL_KEY_QUARANTINE_SQL = f"""
SELECT snapshot_id, item_pos, CASE WHEN jobId IS NULL THEN 'null' ELSE 'blank' END AS reason, companyName, jobUrl
FROM {R.DISTINCT_ITEMS} WHERE jobId IS NULL OR {R.strip('jobId')} = ''
"""


def field_rules() -> list[tuple[str, F.Column]]:
    """(rule, broken-when) pairs checked on every raw item."""
    job_id, score, url = F.col("jobId"), F.col("keywordMatchScorePercentage"), F.col("jobUrl")
    return [
        ("missing_id", text.is_blank(job_id)),
        ("bad_id", ~text.is_blank(job_id) & ~job_id.rlike(r"^[0-9]+\z")),
        ("missing_title", F.col("jobTitle").isNull() | (text.clean_title("jobTitle") == "")),
        ("bad_date", times.parse_published("publishedAt").isNull()),
        ("bad_score", score.isNotNull() & (F.isnan(score) | (score < 0) | (score > 100))),
        ("bad_url", url.isNull() | ~url.startswith("https://")),
    ]


def raw_field_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per item and broken rule, written to a reject table with counts per rule."""
    df = tables.items(
        spark, folder, "jobId", "jobTitle", "publishedAt", "keywordMatchScorePercentage", "jobUrl"
    )
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in field_rules()]))
    rejects = df.select("snapshot_id", "item_pos", F.explode(broken).alias("rule"))
    path = out_dir or run_dir(spark, "rejects")
    rejects.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    for r in written.groupBy("rule").count().collect():
        log.info("rule %s broken by %d items", r["rule"], r["count"])
    return written


RAW_FIELD_VALIDATION_SQL = f"""
WITH i AS {R.DISTINCT_ITEMS}
SELECT snapshot_id, item_pos, 'missing_id' AS rule FROM i WHERE jobId IS NULL OR {R.strip('jobId')} = ''
UNION ALL SELECT snapshot_id, item_pos, 'bad_id' FROM i
  WHERE jobId IS NOT NULL AND {R.strip('jobId')} <> '' AND NOT regexp_matches(jobId, '^[0-9]+$')
UNION ALL SELECT snapshot_id, item_pos, 'missing_title' FROM i WHERE jobTitle IS NULL OR {R.clean_title('jobTitle')} = ''
UNION ALL SELECT snapshot_id, item_pos, 'bad_date' FROM i WHERE ({R.published('publishedAt')}) IS NULL
UNION ALL SELECT snapshot_id, item_pos, 'bad_score' FROM i
  WHERE keywordMatchScorePercentage IS NOT NULL AND (isnan(keywordMatchScorePercentage)
        OR keywordMatchScorePercentage < 0 OR keywordMatchScorePercentage > 100)
UNION ALL SELECT snapshot_id, item_pos, 'bad_url' FROM i WHERE jobUrl IS NULL OR NOT starts_with(jobUrl, 'https://')
"""


def constraint_counts(table: DataFrame) -> DataFrame:
    """Violations of the warehouse's declared constraints, one row per check."""
    loaded = F.col("loaded_at_utc")
    row = table.agg(
        F.count_if(loaded.isNull()).alias("null_loaded_at"),
        F.count_if(loaded.isNotNull() & times.parse_instant(loaded).isNull()).alias("unparseable_loaded_at"),
        F.count_if(F.col("jobId").isNull()).alias("null_key"),
        F.count_if(~F.coalesce(F.col("seniority").isin(text.SENIORITIES), F.lit(False))).alias("bad_seniority"),
    )
    dups = (
        table.where(F.col("jobId").isNotNull()).groupBy("jobId").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("duplicate_key"))
    )
    both = row.unionByName(dups, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["null_loaded_at", "unparseable_loaded_at", "null_key", "duplicate_key", "bad_seniority"]]
    )
    pairs = ", ".join(f"'{c}', {c}" for c in ["null_loaded_at", "unparseable_loaded_at", "null_key", "duplicate_key", "bad_seniority"])
    return both.selectExpr(f"stack(5, {pairs}) AS (check, violations)")


def warehouse_table(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Constraint violations of the stored warehouse (or of the table at ``table_root``,
    which is created empty with the declared schema when absent)."""
    if table_root is not None:
        warehouse.create_if_absent(spark, table_root)
        return constraint_counts(warehouse.read_latest(spark, table_root))
    return constraint_counts(tables.read_table(spark, folder, "jobs_warehouse"))


WAREHOUSE_TABLE_SQL = f"""
SELECT 'null_loaded_at' AS "check", count(*) FILTER (WHERE loaded_at_utc IS NULL) AS violations FROM jobs_warehouse
UNION ALL SELECT 'unparseable_loaded_at', count(*) FILTER (WHERE loaded_at_utc IS NOT NULL AND {R.instant('loaded_at_utc')} IS NULL)
  FROM jobs_warehouse
UNION ALL SELECT 'null_key', count(*) FILTER (WHERE jobId IS NULL) FROM jobs_warehouse
UNION ALL SELECT 'duplicate_key', count(*) FROM (SELECT jobId FROM jobs_warehouse WHERE jobId IS NOT NULL
                                                 GROUP BY jobId HAVING count(*) > 1)
UNION ALL SELECT 'bad_seniority', count(*) FILTER (WHERE seniority IS NULL
                                                  OR seniority NOT IN ('junior', 'mid', 'senior', 'unspecified'))
  FROM jobs_warehouse
"""


def stale_warehouse_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Warehouse postings not refreshed for ``days`` before ``as_of`` (unparseable times included)."""
    wh = tables.read_table(spark, folder, "jobs_warehouse").where(F.col("jobId").isNotNull())
    end = times.instant_literal(as_of)
    loaded = times.parse_instant("loaded_at_utc")
    df = wh.select("jobId", "companyName", loaded.alias("loaded_at"))
    cutoff = end - F.make_dt_interval(days=F.lit(days))
    age = F.floor((F.unix_micros(end) - F.unix_micros("loaded_at")) / F.lit(86_400_000_000))
    return df.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < cutoff)).withColumn("age_days", age.cast("bigint"))


STALE_WAREHOUSE_ROWS_SQL = f"""
WITH w AS (SELECT jobId, companyName, {R.instant('loaded_at_utc')} AS loaded_at FROM jobs_warehouse WHERE jobId IS NOT NULL)
SELECT jobId, companyName, loaded_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-07-24 00:00:00') - epoch_us(loaded_at)) / 86400000000) AS BIGINT) AS age_days
FROM w WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2026-07-24 00:00:00' - INTERVAL 30 DAY
"""

DRIFT_COLUMNS = [c for c in warehouse.WAREHOUSE_COLUMNS if c not in ("jobId", "loaded_at_utc")]


def warehouse_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns where the stored warehouse disagrees with the latest observation of a posting."""
    stored = tables.read_table(spark, folder, "jobs_warehouse").where(F.col("jobId").isNotNull())
    expected = backfill_rows(spark, folder)
    s = stored.select("jobId", *[F.col(c).cast("string").alias(f"s_{c}") for c in DRIFT_COLUMNS])
    e = expected.select("jobId", *[F.col(c).cast("string").alias(f"e_{c}") for c in DRIFT_COLUMNS])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"s_{c}").alias("stored"), F.col(f"e_{c}").alias("expected"))
          for c in DRIFT_COLUMNS]
    )
    long = s.join(e, "jobId").select("jobId", F.explode(pairs).alias("d"))
    return long.where(~F.col("d.stored").eqNullSafe(F.col("d.expected"))).select(
        "jobId", "d.column", "d.stored", "d.expected"
    )


WAREHOUSE_DRIFT_CHECK_SQL = """
WITH e AS ({backfill}),
     s AS (SELECT * FROM jobs_warehouse WHERE jobId IS NOT NULL),
     j AS (SELECT s.jobId, {pairs} FROM s JOIN e ON s.jobId = e.jobId),
     u AS (SELECT jobId, unnest(d) AS x FROM (SELECT jobId, [{names}] AS d FROM j))
SELECT jobId, x.c AS "column", x.s AS stored, x.e AS expected FROM u WHERE x.s IS DISTINCT FROM x.e
""".format(
    backfill=HISTORY_BACKFILL_SQL,
    pairs=", ".join(
        f"{{'c': '{c}', 's': CAST(s.{c} AS VARCHAR), 'e': CAST(e.{c} AS VARCHAR)}} AS p_{c}" for c in DRIFT_COLUMNS
    ),
    names=", ".join(f"p_{c}" for c in DRIFT_COLUMNS),
)
