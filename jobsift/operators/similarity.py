"""Text near-duplicates and linked-id clusters as Spark jobs.

Near-duplicates use MinHash signatures with banded locality-sensitive
hashing: signatures are computed per row (no shuffle), rows meet only when a
band of their signature agrees, and every candidate is verified with the
exact Jaccard similarity of the shingle sets, so the reported similarity is
exact. Identical texts are collapsed to one representative first, so a text
repeated k times costs one signature instead of k and its k*(k-1)/2 pairs
(all of which must be reported) are expanded only at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.ml.feature import NGram
from pyspark.sql import functions as F

from ..functions.text import WS

# Bands x rows of the MinHash signature. With 20 bands of 5 rows a pair of
# similarity s becomes a candidate with probability 1 - (1 - s^5)^20: 0.9996 at
# 0.8, 0.97 at 0.7, 0.05 at 0.3.
BANDS = 20
ROWS = 5


def words_of(text: Column) -> Column:
    """Lower-cased text split on white space, empty pieces dropped; null text gives []."""
    words = F.filter(F.split(F.lower(text), f"{WS}+"), lambda w: F.length(w) > 0)
    return F.coalesce(words, F.array().cast("array<string>"))


def word_shingles(docs: DataFrame, words_col: str, out_col: str, n: int = 5) -> DataFrame:
    """Add the distinct 64-bit hashes of the n-word shingles of ``words_col``; null below n words.

    Shingles come from Spark ML's ``NGram`` transformer, which walks the word
    array once; the hashes are computed over that array column.
    """
    grams = NGram(n=n, inputCol=words_col, outputCol="_grams").transform(docs)
    hashed = F.array_distinct(F.transform("_grams", lambda g: F.xxhash64(g)))
    return grams.withColumn(out_col, F.when(F.size("_grams") > 0, hashed)).drop("_grams")


# Multiply-add hash family over 64-bit shingle hashes: h_i(x) = a_i * x + b_i (mod 2^64),
# with fixed odd multipliers so signatures are stable across runs.
_RNG = np.random.default_rng(20260101)
_A = _RNG.integers(1, 2**63, size=BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_B = _RNG.integers(0, 2**63, size=BANDS * ROWS, dtype=np.uint64)


def _band_keys(shingles: np.ndarray) -> list[int]:
    x = np.asarray(shingles, dtype=np.int64).view(np.uint64)
    mins = (_A[:, None] * x[None, :] + _B[:, None]).min(axis=1).reshape(BANDS, ROWS)
    return [int.from_bytes(hashlib.blake2b(band.tobytes(), digest_size=8).digest(), "little", signed=True) for band in mins]


def _band_keys_batch(shingles: pd.Series) -> pd.Series:
    return pd.Series([_band_keys(s) for s in shingles])


def minhash_band_keys(shingles: Column) -> Column:
    """Per shingle set, one key per MinHash band (BANDS bands of ROWS minima).

    The signature is numeric work on one small array per row, done with numpy
    over Arrow batches; Spark still partitions the rows and joins the keys.
    """
    return F.pandas_udf(_band_keys_batch, "array<bigint>")(shingles)


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8) -> DataFrame:
    """Pairs (id_a < id_b) of docs whose shingle-set Jaccard is at least ``threshold``.

    Returns id_a, id_b, similarity (exact). Identical texts always pair with 1.0.
    Texts of fewer than five words have no shingle and are left out.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("w"), F.sha2(F.col(text_col), 256).alias("h"))
    # Shingle sets feed both the representatives and the member lists: computed once,
    # written to the checkpoint folder, read by both branches.
    sh = word_shingles(words, "w", "sh").select("id", "h", "sh").where(F.col("sh").isNotNull()).checkpoint()
    # Identical texts: one representative (smallest id) per text.
    members = sh.select("h", "id")
    reps = sh.groupBy("h").agg(F.min("id").alias("rep"), F.min_by("sh", "id").alias("sh"))
    keys = reps.select("rep", F.posexplode(minhash_band_keys(F.col("sh"))).alias("band", "key"))
    a, b = keys.alias("a"), keys.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.rep") < F.col("b.rep")))
        .select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb"))
        .distinct()
    )
    ra, rb = reps.alias("ra"), reps.alias("rb")
    scored = (
        cand.join(ra, F.col("ra") == F.col("ra.rep"))
        .join(rb, F.col("rb") == F.col("rb.rep"))
        .select("ra", "rb", F.col("ra.h").alias("ha"), F.col("rb.h").alias("hb"),
                jaccard(F.col("ra.sh"), F.col("rb.sh")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma, mb = members.alias("ma"), members.alias("mb")
    near = (
        scored.join(ma, F.col("ha") == F.col("ma.h"))
        .join(mb, F.col("hb") == F.col("mb.h"))
        .select(F.least("ma.id", "mb.id").alias("id_a"), F.greatest("ma.id", "mb.id").alias("id_b"), "similarity")
    )
    same = (
        ma.join(mb, (F.col("ma.h") == F.col("mb.h")) & (F.col("ma.id") < F.col("mb.id")))
        .select(F.col("ma.id").alias("id_a"), F.col("mb.id").alias("id_b"), F.lit(1.0).alias("similarity"))
    )
    return near.unionByName(same)
