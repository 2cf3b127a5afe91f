"""Skills by meaning: hand-made vectors, and agreement with the keywords in real postings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from jobsift.plans import columns
from jobsift.plans import semantic as S


def test_meanings_by_hand(spark):
    known = pd.DataFrame({"skill_id": [1, 2], "asked": [[1.0, 0, 0], [0, 1.0, 0]], "declined": [[0.8, 0, 0.6], [0, 0.8, 0.6]]})
    passages = [[2.0, 0.0, 0.0], [0.8, 0.0, 0.7], [1.0, 1.0, 0.0], [0.0, 0.0, 0.0], None, [-1.0, 0.0, 0.0], [float("nan"), 1.0, 0.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(passages)], "i int, v array<float>").coalesce(1)
    said = df.select("i", S.skill_meanings(F.col("v"), known).alias("said")).collect()
    assert {r.i: [(s.skill_id, s.asked) for s in r.said] for r in said} == {
        0: [(1, True)], 1: [(1, False)], 2: [(1, True), (2, True)], 3: [], 4: [], 5: [], 6: []
    }


def test_asked_skills_are_mostly_mentioned(spark, sf_dir):
    found = S.semantic_skill_match(spark, sf_dir)
    assert found.count() == found.select("jobId", "profile_id", "keyword").distinct().count() > 0
    items = spark.read.parquet(f"{sf_dir}/posting_items.parquet").select("snapshot_id", "item_pos", "jobId").distinct()
    matched = columns.rescore_snapshots(spark, sf_dir).join(items, ["snapshot_id", "item_pos"])
    matched = matched.select("jobId", F.explode("matched").alias("keyword")).distinct().withColumn("hit", F.lit(1))
    asked = found.where("asked and profile_id = 1").join(matched, ["jobId", "keyword"], "left")
    share = asked.agg(F.count("hit") / F.count("*")).first()[0]
    print("asked skills also mentioned:", share)
    assert share > 0.5
