"""Building blocks for the streaming jobs: table streams, the run loop, and
tables that grow by one share for each micro-batch.

A share is written once: a batch that is replayed after a failure finds its
finished share and leaves it, and an unfinished share is never read. Batches
therefore write only what they add, and nothing is counted twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources import storage
from ..sources.tables import read_table, table_path



def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over table ``name`` of ``folder``: the part files of ``<name>.parquet``
    when it is a folder, or that single file."""
    path = table_path(folder, name)
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def _finished_shares(spark: SparkSession, root: str, prefix: str = "batch-") -> list[str]:
    paths = [os.path.join(root, d) for d in storage.list_dirs(spark, root) if d.startswith(prefix)]
    return [p for p in paths if storage.exists(spark, os.path.join(p, "_SUCCESS"))]


def has_share(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether the micro-batch has finished its share of the table at ``root``."""
    return bool(_finished_shares(spark, root, f"batch-{batch_id}-"))


def add_share(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as what one micro-batch adds to the table at ``root``, unless it already has."""
    if not has_share(df.sparkSession, root, batch_id):
        df.write.parquet(os.path.join(root, f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"))


def read_shares(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All finished shares of the table at ``root``; empty when there are none."""
    paths = _finished_shares(spark, root)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Groups (key, value) that a finished streaming aggregate still holds back for late rows."""
    return spark.read.format("statestore").load(checkpoint).select("key", "value")


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
