"""Corpus jobs: each takes (spark, folder) and applies one operator to a whole table of ``folder``.

Models learn from the documents whose ``doc_id`` has a CRC-32 that five doesn't
divide; the others are held out, so that accuracy can be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import bitplanes, collocations, language, licences, near_duplicates, neighbours, packing, periodic_runs, quality, secret_scan, tiling, toxicity
from .tokens import tokenizer_content

TOKENIZER = "byte_bpe_50k.json"
STORED_END, PACKED_END = 2, 1
NEIGHBOURS, QUERY_EVERY = 5, 50


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer() -> str:
    return tokenizer_content(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; false where there is no id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the share of its words found and how many runs they stand in."""
    found = tiling.find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("runs"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies it belongs to, and whether it stands for the class."""
    return near_duplicates.near_duplicate_classes(_documents(spark, folder)).select("doc_id", "class_id", "kept")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write their ids as byte planes, and give each document's place, length and checksum as read back."""
    path = run_dir(spark, "token-ids")
    bitplanes.write_ids(_documents(spark, folder), _tokenizer(), STORED_END, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return bitplanes.read_ids(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence, or are or hold as a line a known notice of one."""
    return licences.find_licences(_documents(spark, folder), licences.known_licences(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that aren't held out."""
    docs = _documents(spark, folder)
    known = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, known)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "sure")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn quality from the labelled documents that aren't held out."""
    return quality.fit_quality(docs.where(~held_out(F.col("doc_id"))), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and 1 where it is good enough to keep."""
    docs = _documents(spark, folder)
    scores = quality.score_quality(docs, quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    accepted = (F.col("score") >= quality.ACCEPT_FROM).cast("int")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", accepted.alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and a digest of those of the base kinds."""
    found = secret_scan.find_secrets(_documents(spark, folder))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256)
    return found.select("doc_id", *map(count, kinds), base.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, from all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = neighbours.build_index(vectors, NEIGHBOURS)
    return neighbours.nearest(index, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its checksum and its place in a training sequence."""
    pieces = packing.cut_documents(_documents(spark, folder), _tokenizer(), PACKED_END)
    # The ids are reduced to a checksum before rows move.
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed(docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` with its ids (little-endian unsigned 32-bit integers) and its place in a training sequence."""
    pieces = packing.cut_documents(docs, _tokenizer(), PACKED_END)
    return packing.pack(pieces).select("sequence_id", "offset", "length", "ids", "doc_id", "start", "doc_tokens")


def phrases_of_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The words that stand together in each language far more often than apart, best first."""
    return collocations.mine_phrases(_documents(spark, folder))


def runs_of(docs: DataFrame) -> DataFrame:
    """Each document's runs: how many, the one that repeats most often, and digests of all and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r["length"].alias("length")))
    best = F.array_max(ranked)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    start, length, period = -best["early"], best["length"], -best["short"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        (1000 * length).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        "collapsed_sha256",
    ).withColumn("exponent_milli", F.expr("exponent_milli div period"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and 1 where it counts as toxic."""
    docs = _documents(spark, folder)
    lexicon = toxicity.learn_terms(docs.where(~held_out(F.col("doc_id"))), spark.read.parquet(f"{folder}/labels.parquet"))
    toxic = (F.col("score") >= toxicity.TOXIC_FROM).cast("int")
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", toxic.alias("predicted"))
