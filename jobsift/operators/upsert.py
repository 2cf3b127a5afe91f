"""Keyed merge of a batch into the warehouse: last load wins per jobId.

The merge is an anti join plus a union: stored rows whose key is not in the
batch are kept as they are (null keys never match, so keyless stored rows
survive), and every batch row is taken whole. Catalyst picks a broadcast
join when the batch is small (one snapshot) and a sort-merge join when it is
not (a backfill); nothing is rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keywords import coerce_score, flatten_keywords
from ..functions.times import instant_literal, render_utc
from ..sources.warehouse import WAREHOUSE_COLUMNS, conform

DEFAULT_LOAD_TIME = "2026-07-25T00:00:00Z"


def stamp(processed_rows: DataFrame, load_time: F.Column | str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Processed rows to warehouse rows: flat keyword text, whole-number score, one load time."""
    when = instant_literal(load_time) if isinstance(load_time, str) else load_time
    shaped = processed_rows.withColumns(
        {
            "keywordMatchScorePercentage": coerce_score("keywordMatchScorePercentage"),
            "matchedKeywords": flatten_keywords("matchedKeywords"),
            "unmatchedKeywords": flatten_keywords("unmatchedKeywords"),
            "loaded_at_utc": render_utc(when),
        }
    )
    return conform(shaped)


def split_null_keys(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, keyless rows set aside)."""
    return batch.where(F.col("jobId").isNotNull()), batch.where(F.col("jobId").isNull())


def merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows not in the batch, plus every batch row (batch keys must be unique and non-null)."""
    kept = target.join(batch.select("jobId"), "jobId", "left_anti")
    return kept.select(*WAREHOUSE_COLUMNS).unionByName(batch.select(*WAREHOUSE_COLUMNS))


def merge_with_change(target: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`merge` with a ``change`` column: insert, update or keep."""
    # Keys already stored, found by probing the (small) batch keys from the table side.
    known = (
        target.join(batch.select("jobId"), "jobId", "left_semi").select("jobId").distinct().withColumn("_known", F.lit(True))
    )
    flagged = batch.join(known, "jobId", "left").select(
        *WAREHOUSE_COLUMNS, F.when(F.col("_known"), "update").otherwise("insert").alias("change")
    )
    kept = target.join(batch.select("jobId"), "jobId", "left_anti").select(*WAREHOUSE_COLUMNS, F.lit("keep").alias("change"))
    return kept.unionByName(flagged)
