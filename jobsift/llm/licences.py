"""Licence scans by canonical digest.

Two texts are the same licence if they agree after case, punctuation, white space,
copyright lines and spelling variants are levelled. The digest of the levelled text
is looked up in a table of known licences: once for the whole document, and once
for each of its lines, since a document often states its licence in a line of its own.
Only built-in column functions are used.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, and the one that stands for them.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "organisation": "organization",
    "organisations": "organizations",
    "authorised": "authorized",
    "recognised": "recognized",
    "merchantibility": "merchantability",
    "favour": "favor",
    "behaviour": "behavior",
    "programme": "program",
    "acknowledgement": "acknowledgment",
    "whilst": "while",
    "v": "version",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}
# Whole licences, each in a file named after it; what follows "_" tells versions of one licence apart.
TEXTS = Path(__file__).parent / "licence_texts"
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Notices by which documents name their licence.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# Digests of this many licences take about 100 MB; larger tables are joined by a shuffle.
BROADCAST_LICENCES = 1_000_000

# Terms that speak of copyright may have the word at the start of a line too, depending on where lines break.
_TERMS = (
    r"notices?|holders?|owners?|ownership|interests?|laws?|licen[sc]es?|statements?|permission|lines?|disclaimer|doctrines?|treaty|patent"
    r"|resulting|also|those|are|if|and|on|or|the (software|library)"
)
_COPYRIGHT = rf"(?m)^[ \t#*/;]*(copyright(?![^\w\n]*({_TERMS})\b)|\(c\)(?! *(you|under|representations)\b)|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """Lower-cased words of ``text`` without copyright lines, in one spelling, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, " "), r"[^\p{L}\p{N}]+", " "))
    variants = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    return F.array_join(F.transform(F.split(words, " "), lambda w: F.coalesce(variants[w], w)), " ")


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row (doc_id, licence, line) per known licence in ``docs`` (doc_id, text).

    ``line`` is 0 if the whole text is the licence, otherwise the number of the line
    that is. ``licences`` has (licence, text); of several names for one text the
    first in alphabetical order is given. Null texts, and lines without a letter or
    digit, match nothing; repeated documents give repeated rows.
    """
    levelled = licences.select("licence", canonical("text").alias("levelled")).where("levelled <> ''")
    known = levelled.groupBy(F.sha2("levelled", 256).alias("digest")).agg(F.min("licence").alias("licence"))
    if known.limit(BROADCAST_LICENCES + 1).count() <= BROADCAST_LICENCES:
        known = F.broadcast(known)
    lines = F.split("text", "\n")
    units = F.concat(F.array("text"), F.when(F.size(lines) > 1, lines).otherwise(F.array().cast("array<string>")))
    parts = docs.select("doc_id", F.posexplode(units).alias("line", "part"))
    return parts.select("doc_id", "line", F.sha2(canonical("part"), 256).alias("digest")).join(known, "digest").select("doc_id", "licence", "line")


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices known by default, as a table for ``find_licences``.

    A text is known with usual forms of its title or none, and with and without the
    advice that follows its terms and the numbers of its clauses.
    """
    rows = list(NOTICES)
    for file in sorted(TEXTS.glob("*.txt")):
        name = file.stem.split("_")[0]
        title, _, body = file.read_text(encoding="utf-8").strip().partition("\n\n")
        terms, end, _ = body.partition(_END_OF_TERMS)
        for text in {body, terms, terms + end}:
            for form in {text, re.sub(r"(?m)^\s*\d+\.\s", "", text)}:
                rows += [(name, f"{first}\n\n{form}") for first in ("", title, f"The {title}", f"{title} ({name})", f"The {title} ({name})")]
    return spark.createDataFrame(rows, "licence string, text string")
