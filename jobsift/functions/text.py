"""Text rules for postings, as native Spark column expressions.

Every function takes and returns a ``Column`` so that it runs inside
whole-stage codegen on the executors; none of them starts a Python worker.
The patterns use Java regex syntax, which Spark evaluates on the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode space separators
# (category Z) plus the C0 controls U+0009..U+000D, U+001C..U+001F and U+0085.
WS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# Decoration deleted from titles: the emoji planes U+1F000..U+1FFFF and the
# arrows, maths symbols, dingbats and stars of U+2190..U+2BFF.
DECOR = r"[\x{1F000}-\x{1FFFF}\x{2190}-\x{2BFF}]"

# A term is a whole word when neither neighbour is a letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# Seniority words read from the raw title; the first list that fires wins.
SENIOR_WORDS = ["senior", "staff", "principal", "lead", "expert", "architect"]
JUNIOR_WORDS = ["junior", "graduate", "intern", "entry"]
MID_WORDS = ["mid", "associate"]

# Exact lookup of the site's experience level (stripped, lower-cased).
EXPERIENCE_LEVELS = {
    "entry level": "junior",
    "internship": "junior",
    "associate": "mid",
    "mid-senior level": "mid",
    "director": "senior",
}

UNSPECIFIED = "unspecified"
SENIORITIES = ["junior", "mid", "senior", UNSPECIFIED]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(term: str) -> str:
    """Quote a literal term for a Java regex (``\\Q...\\E``, with ``\\E`` escaped)."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def whole_term_pattern(terms: Iterable[str]) -> str:
    """Case-insensitive regex matching any of ``terms`` as a whole word or phrase."""
    alternatives = "|".join(quote_regex(t) for t in terms if t)
    return rf"(?iu)(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def whole_term_pattern_col(terms: Column) -> Column:
    """Column form of :func:`whole_term_pattern` over an ``array<string>`` of terms.

    Empty and null terms are dropped; an array with no usable term gives null,
    which matches nothing.
    """
    usable = F.filter(terms, lambda t: t.isNotNull() & (F.length(t) > 0))
    quoted = F.transform(
        usable,
        lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")),
    )
    return F.when(
        F.size(usable) > 0,
        F.concat(
            F.lit(rf"(?iu)(?<!{WORD_CHAR})(?:"),
            F.array_join(quoted, "|"),
            F.lit(rf")(?!{WORD_CHAR})"),
        ),
    )


def strip_ws(c: Column | str) -> Column:
    """Remove white space (as :data:`WS`) at both ends; inner spaces are kept."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Make every white-space run one space and trim both ends."""
    return strip_ws(F.regexp_replace(_col(c), rf"{WS}+", " "))


def clean_title(title: Column | str) -> Column:
    """Delete emoji and symbol decoration, collapse white space, trim; null gives ''."""
    no_decor = F.regexp_replace(F.coalesce(_col(title), F.lit("")), DECOR, "")
    return collapse_ws(no_decor)


def extract_city(location: Column | str) -> Column:
    """Text before the first comma, stripped; null or empty gives ''."""
    return strip_ws(F.substring_index(F.coalesce(_col(location), F.lit("")), ",", 1))


def experience_fallback(level: Column | str) -> Column:
    """Map an experience level to a seniority by exact lookup; default 'unspecified'."""
    key = F.lower(strip_ws(_col(level)))
    lookup = F.create_map(*[F.lit(x) for kv in EXPERIENCE_LEVELS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(UNSPECIFIED))


def derive_seniority(title: Column | str, level: Column | str) -> Column:
    """Seniority from whole words of the raw title, else from the experience level."""
    t = _col(title)
    return (
        F.when(t.rlike(whole_term_pattern(SENIOR_WORDS)), F.lit("senior"))
        .when(t.rlike(whole_term_pattern(JUNIOR_WORDS)), F.lit("junior"))
        .when(t.rlike(whole_term_pattern(MID_WORDS)), F.lit("mid"))
        .otherwise(experience_fallback(level))
    )


def normalize_key(c: Column | str) -> Column:
    """Grouping key: lower-cased, white-space runs made one space, trimmed."""
    return F.lower(collapse_ws(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    x = _col(c)
    return x.isNull() | (strip_ws(x) == "")
