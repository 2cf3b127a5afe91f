"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_of_each(docs: DataFrame, labels: DataFrame | None, label: str, most_bytes: int, most_texts: int) -> DataFrame:
    """Rows (``label``, text): texts of each label, whole and each once, with about ``most_bytes`` or ``most_texts`` in all for each label, whichever is less.

    ``docs`` has (doc_id, text) and ``labels`` (doc_id, ``label``); without ``labels`` the label
    is a column of ``docs``. A hash of the text alone decides whether it is taken, so the sample is the
    same on every run, favours no part of the table and doesn't grow with copies. Texts only
    move once they are chosen. Rows without a text or label are passed over.
    """
    texts = docs.where(F.length("text") > 0).withColumn("text_id", F.xxhash64("text"))
    size = F.octet_length("text").alias("size")
    if labels is None:
        known = texts.select(label, "text_id", size)
    else:
        known = texts.select("doc_id", "text_id", size).join(labels.select("doc_id", label), "doc_id")
    folded = known.where(F.col(label).isNotNull()).groupBy(label, "text_id").agg(F.max("size").alias("size"))
    totals = folded.groupBy(label).agg(F.sum("size"), F.count("*")).collect()
    if not totals:
        return known.select(label, F.lit("").alias("text")).limit(0)
    share = F.create_map(*[F.lit(x) for value, size, number in totals for x in (value, min(most_bytes / size, most_texts / number))])
    place = F.pmod("text_id", F.lit(1 << 30)) / (1 << 30)
    chosen = folded.where(place < share[F.col(label)]).select(label, "text_id")
    # About ``most_texts`` rows for each label.
    found = texts.select("text_id", "text").join(F.broadcast(chosen), "text_id")
    return found.groupBy(label, "text_id").agg(F.first("text").alias("text")).select(label, "text")
