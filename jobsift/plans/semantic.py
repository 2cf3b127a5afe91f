"""Skills that a posting asks for by meaning, whatever its wording.

Every passage of a description and every skill come as vectors of one text
model; a skill has one vector for being asked for and one for being declined.
"No Python needed" mentions the keyword but points the declining way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables

# Least cosine with a skill's vector. A passage about two skills at once still has about 0.7 with each.
SAME_MEANING = 0.5


def _directions(vectors: pd.Series) -> np.ndarray:
    """Vectors at unit length; null, zero and non-finite ones become zeros, which are like nothing."""
    width = max((len(v) for v in vectors if v is not None), default=0)
    usable = [v if v is not None and len(v) == width and np.isfinite(v).all() else np.zeros(width) for v in vectors]
    matrix = np.array(usable, dtype=float).reshape(len(usable), width)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, length, out=np.zeros_like(matrix), where=length > 0)


def skill_meanings(vector: Column, skill_vectors: pd.DataFrame, threshold: float = SAME_MEANING) -> Column:
    """What a passage says of each skill it is about: ``array<struct<similarity, asked, skill_id>>``."""
    asked, declined = _directions(skill_vectors["asked"]), _directions(skill_vectors["declined"])
    ids = skill_vectors["skill_id"].tolist()

    def about(vectors: pd.Series) -> pd.Series:
        passages = _directions(vectors)
        if not passages.shape[1]:
            return pd.Series([[] for _ in vectors])
        ask, decline = passages @ asked.T, passages @ declined.T
        best = np.maximum(ask, decline)
        return pd.Series(
            [
                [(float(best[i, j]), bool(ask[i, j] >= decline[i, j]), ids[j]) for j in np.flatnonzero(best[i] >= threshold)]
                for i in range(len(passages))
            ]
        )

    return F.pandas_udf(about, "array<struct<similarity: double, asked: boolean, skill_id: bigint>>")(vector)


def semantic_skill_match(spark: SparkSession, folder: str) -> DataFrame:
    """One row per posting and profile skill that its description is about: asked for or declined, and how clearly.

    Where passages disagree, the one closest to the skill decides.
    """
    # One row per profile keyword: a short list that people keep by hand.
    meanings = tables.read_table(spark, folder, "skill_vectors").select("skill_id", "asked", "declined").toPandas()
    passages = tables.read_table(spark, folder, "posting_vectors").select("jobId", "vector")
    said = passages.select("jobId", F.explode(skill_meanings(F.col("vector"), meanings)).alias("said"))
    clearest = said.groupBy("jobId", "said.skill_id").agg(F.max("said").alias("said"))
    profiles = tables.read_table(spark, folder, "skill_profiles").select("skill_id", "profile_id", "keyword")
    return clearest.join(profiles, "skill_id").select("jobId", "profile_id", "keyword", "said.asked", "said.similarity")
