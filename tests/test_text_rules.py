"""The text rules as Spark columns: documented cases and edge cases."""

from __future__ import annotations

import pytest

from jobsift.functions import keywords, text, times


def one(spark, expr, *values, schema):
    return spark.createDataFrame([values], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "title,expected",
    [
        (None, ""),
        ("★ Nurse (nights) ★", "Nurse (nights)"),
        ("Welder\u00a0\t II\r\n", "Welder II"),
        ("Chef→Patissier", "ChefPatissier"),
        ("🟢🟢", ""),
        ("Główny Księgowy – Gdańsk", "Główny Księgowy – Gdańsk"),
    ],
)
def test_titles_lose_decoration_and_spare_white_space(spark, title, expected):
    assert one(spark, text.clean_title("t"), title, schema="t string") == expected
    assert one(spark, text.clean_title(text.clean_title("t")), title, schema="t string") == expected


@pytest.mark.parametrize("title,expected", [
    # A word of a higher rank wins, wherever it stands.
    ("Junior to Senior Welder", "senior"),
    ("Mid or Junior Welder", "junior"),
    # Only whole words count; an underscore belongs to the word, a slash does not.
    ("Seniority Researcher", "unspecified"),
    ("lead_welder", "unspecified"),
    ("Welder/LEAD", "senior"),
])
def test_seniority_from_title_words(spark, title, expected):
    assert one(spark, text.derive_seniority("t", "l"), title, None, schema="t string, l string") == expected


def test_level_decides_only_without_a_title_word(spark):
    levels = {" director\n": "senior", "ASSOCIATE": "mid", "Internship": "junior", "Volunteer": "unspecified"}
    rows = spark.createDataFrame([(title, level) for level in levels for title in ("Welder", "Junior Welder")], "t string, l string")
    got = {(r.t, r.l): r.s for r in rows.withColumn("s", text.derive_seniority("t", "l")).collect()}
    assert got == {("Welder", k): v for k, v in levels.items()} | {("Junior Welder", k): "junior" for k in levels}


def test_city_is_the_text_before_the_first_comma(spark):
    cities = {"Lyon,Rhône,France": "Lyon", "\tBad  Ems , Germany": "Bad  Ems", ",": "", "Anywhere": "Anywhere", None: ""}
    rows = spark.createDataFrame([(c,) for c in cities], "l string")
    assert {r.l: r.c for r in rows.withColumn("c", text.extract_city("l")).collect()} == cities


def test_flatten_and_coerce(spark):
    df = spark.createDataFrame(
        [(None, None), ([], float("nan")), (["a", None, "b"], 62.9), (["x"], -0.5), (["y"], 12.5)],
        "a array<string>, s double",
    )
    out = df.select(keywords.flatten_keywords("a").alias("f"), keywords.coerce_score("s").alias("c")).collect()
    assert [(r.f, r.c) for r in out] == [("", None), ("", None), ("a|b", 62), ("x", 0), ("y", 12)]


def test_only_iso_text_is_an_instant(spark):
    texts = ["2026-03-01T08:15:00Z", "2026-03-01T08:15:00.250000+00:00", "2026-03-01", "12:30", "T12:30", "2026", "soon", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = rows.where(times.parse_instant("t").isNotNull()).collect()
    assert [r.t for r in parsed] == texts[:3]
