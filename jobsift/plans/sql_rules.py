"""The posting text rules written as DuckDB SQL expressions.

These state the expected results of the jobs independently of Spark: each
job module keeps a reference SQL text built from these pieces, and the tests
run it in DuckDB over the same Parquet tables and compare. DuckDB's regex
engine has no look-around, so whole-word tests use explicit boundary groups.
"""

from __future__ import annotations

WS = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"
DECOR = r"[\x{1F000}-\x{1FFFF}\x{2190}-\x{2BFF}]"
NOT_WORD = r"[^\p{L}\p{N}_]"

SENIOR = "senior|staff|principal|lead|expert|architect"
JUNIOR = "junior|graduate|intern|entry"
MID = "mid|associate"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean_title(t: str) -> str:
    collapsed = f"regexp_replace(regexp_replace(coalesce({t}, ''), '{DECOR}', '', 'g'), '{WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ +| +$', '', 'g')"


def extract_city(loc: str) -> str:
    return strip(f"split_part(coalesce({loc}, ''), ',', 1)")


def experience_fallback(level: str) -> str:
    return (
        f"coalesce(CASE lower({strip(level)}) WHEN 'entry level' THEN 'junior' WHEN 'internship' THEN 'junior' "
        f"WHEN 'associate' THEN 'mid' WHEN 'mid-senior level' THEN 'mid' WHEN 'director' THEN 'senior' END, "
        f"'unspecified')"
    )


def has_word(text: str, alternatives: str) -> str:
    return f"coalesce(regexp_matches({text}, '(?i)(^|{NOT_WORD})({alternatives})($|{NOT_WORD})'), false)"


def derive_seniority(title: str, level: str) -> str:
    return (
        f"CASE WHEN {has_word(title, SENIOR)} THEN 'senior' WHEN {has_word(title, JUNIOR)} THEN 'junior' "
        f"WHEN {has_word(title, MID)} THEN 'mid' ELSE {experience_fallback(level)} END"
    )


def flatten(arr: str) -> str:
    return f"coalesce(array_to_string(list_filter({arr}, lambda x: x IS NOT NULL), '|'), '')"


def coerce_score(s: str) -> str:
    return f"CASE WHEN isnan({s}) THEN NULL ELSE CAST(trunc({s}) AS BIGINT) END"


def instant(text: str) -> str:
    """ISO text to a UTC timestamp without zone, null when unparseable."""
    return f"timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ))"


def published(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"THEN CAST(TRY_CAST({text} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_matches({text}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:?\\d{{2}})$') "
        f"THEN {instant(text)} END"
    )


DISTINCT_ITEMS = "(SELECT DISTINCT * FROM posting_items)"
DISTINCT_SNAPSHOTS = "(SELECT DISTINCT * FROM snapshots)"


# Each profile keyword with a case-insensitive whole-term pattern over the
# keyword and its aliases, every term quoted literally.
PROFILE_TERMS = (
    r"(SELECT profile_id, position, keyword, '(?i)(^|[^\p{L}\p{N}_])(' || "
    r"array_to_string(list_transform(list_filter(list_prepend(keyword, coalesce(aliases, [])), "
    r"lambda t: t IS NOT NULL AND t <> ''), lambda t: '\Q' || t || '\E'), '|') || ')($|[^\p{L}\p{N}_])' AS pat "
    r"FROM skill_profiles)"
)

RUN_PROFILE_IDS = (
    "(SELECT DISTINCT s.snapshot_id, ss.profile_id FROM snapshots s JOIN search_specs ss USING (search_id))"
)
