"""Near-duplicates and clusters against brute-force versions on small data."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from jobsift.operators.components import components_by_key
from jobsift.operators.similarity import near_duplicate_pairs
from jobsift.plans import postings as P
from jobsift.plans import similarity as S

WS = re.compile(r"[\s\u0085   -     　\x1c-\x1f]+")


def shingles(text):
    words = [w for w in WS.split(text.lower()) if w]
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else None


def test_near_duplicates_against_all_pairs(spark, sf_dir):
    posts = P.survivor_rows(spark, sf_dir, "jobDescription").where(F.col("jobDescription").isNotNull())
    docs = {r["jobId"]: shingles(r["jobDescription"]) for r in posts.collect()}
    docs = {k: v for k, v in docs.items() if v}
    ids = sorted(docs)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
            if j >= 0.7:
                truth[(a, b)] = j
    got = {(r["jobId_a"], r["jobId_b"]): r["similarity"] for r in S.near_duplicate_descriptions(spark, sf_dir).collect()}
    assert len(got) == len(set(got))
    for pair, sim in got.items():
        assert pair in truth and abs(truth[pair] - sim) <= 0.1
    high = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in high) >= 0.9 * len(high)
    assert all(p in got for p, j in truth.items() if j == 1.0)


def test_near_duplicates_edge_rows(spark):
    # Made-up descriptions for the test: copies, a near copy, a short text and a null.
    base = "we build data pipelines in python and sql for analytics teams every day"
    rows = [("1", base), ("2", base), ("3", base + " daily"), ("4", "too short text"), ("5", None), ("6", base.upper())]
    df = spark.createDataFrame(rows, "id string, t string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df, "id", "t").collect()}
    assert got[("1", "2")] == 1.0 and got[("1", "6")] == 1.0 and got[("2", "6")] == 1.0
    assert ("1", "3") in got and 0.8 <= got[("1", "3")] < 1.0
    assert not any("4" in p or "5" in p for p in got)


def test_pairs_just_above_the_threshold_are_found(spark):
    # Made-up texts of 100 words; two changed words leave 86 of 106 shingles in common.
    rows = []
    for k in range(300):
        words = [f"w{k}x{i}" for i in range(100)]
        rows.append((f"{k:03d}a", " ".join(words)))
        words[30] = words[60] = "changed"
        rows.append((f"{k:03d}b", " ".join(words)))
    found = near_duplicate_pairs(spark.createDataFrame(rows, "id string, t string"), "id", "t").collect()
    assert sorted((r.id_a, r.id_b) for r in found) == [(f"{k:03d}a", f"{k:03d}b") for k in range(300)]


def test_components_against_union_find(spark):
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), ("f", "k4"), ("c", "k5"), ("g", "k5")]
    edges += [("h", None)] + [(f"z{i:03d}", f"chain{i + j}") for i in range(150) for j in (0, 1)]
    found = components_by_key(spark.createDataFrame(edges, "node string, key string")).collect()
    got = {r.node: r.component for r in found if r.node < "z"}
    assert [r.component for r in found if r.node >= "z"] == ["z000"] * 150
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "e", "f": "e", "h": "h"}


def test_repost_clusters_against_union_find(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/posting_items.parquet").select("jobId", "jobUrl", "jobDescription").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        if r.jobId is None:
            continue
        find(r.jobId)
        keys = []
        if r.jobUrl is not None:
            keys.append("u" + r.jobUrl.split("?")[0])
        if r.jobDescription:
            keys.append("d" + r.jobDescription)
        for k in keys:
            if k in owner:
                ra, rb = find(owner[k]), find(r.jobId)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[k] = r.jobId
    clusters = {}
    for n in parent:
        clusters.setdefault(find(n), []).append(n)
    want = {n: (min(m), len(m)) for m in clusters.values() for n in m}
    got = {r.jobId: (r.cluster_id, r.cluster_size) for r in S.repost_clusters(spark, sf_dir).collect()}
    assert got == want
