"""Employers: one company under many spellings, how many postings it has open, and which roles it looks for next."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text, times
from ..operators.components import connected_components
from ..sources import tables
from . import sql_rules as R
from .postings import RUN_TIMES_SQL, SURVIVORS_SQL, survivor_rows

# Legal forms at the end of a name, once its marks have become spaces.
LEGAL_FORMS = "sp z o o|s a|sa|gmbh"
LEAST_FOR_SLIPS = 8


def name_core(name: Column) -> Column:
    """A company name without case, marks and legal form."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, f" ({LEGAL_FORMS})$", "")


def _without_one(core: Column) -> Column:
    """The core and all it becomes when one character is left out. Cores one slip apart share one of these."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(core)), lambda i: F.concat(F.substring(core, F.lit(1), i - 1), F.substring(core, i + 1, F.length(core))))
    return F.array_distinct(F.concat(F.array(core), shorter))


def one_slip(a: Column, b: Column) -> Column:
    """Whether one character added, dropped or replaced, or two swapped neighbours, make ``a`` of ``b``."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    swap = (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b)
    return (F.levenshtein(a, b) == 1) | ((F.levenshtein(a, b) == 2) & swap)


def company_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a company name with the group it belongs to.

    Names with the same core belong together. So do long ones that differ by a slip of the
    keyboard, if both advertise a job of the same title in the same city.
    """
    sources = [
        tables.read_table(spark, folder, name).select("companyName", "jobTitle", "location") for name in ("posting_items", "board_listings")
    ]
    title, city = F.lower(text.clean_title("jobTitle")), F.lower(text.extract_city("location"))
    rows = sources[0].union(sources[1]).where("companyName is not null").distinct()
    jobs = rows.select("companyName", title.alias("title"), city.alias("city")).distinct()
    names = jobs.select("companyName").distinct().withColumn("core", name_core(F.col("companyName"))).checkpoint()

    long = names.where(F.length("core") >= LEAST_FOR_SLIPS).select("core").distinct()
    keyed = long.select("core", F.explode(_without_one(F.col("core"))).alias("key"))
    alike = (
        keyed.select("key", F.col("core").alias("a"))
        .join(keyed.select("key", F.col("core").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & one_slip(F.col("a"), F.col("b")))
        .select("a", "b")
        .distinct()
    )
    advertised = jobs.where("title <> '' and city <> ''").join(names, "companyName").select("core", "title", "city").distinct()
    first = alike.join(advertised.withColumnRenamed("core", "a"), "a")
    linked = first.join(advertised.withColumnRenamed("core", "b"), ["b", "title", "city"], "left_semi").select("a", "b").distinct()

    # A name without a core stands alone.
    own = F.when(F.col("core") == "", F.concat(F.lit("\n"), "companyName")).otherwise(F.col("core"))
    grouped = (
        names.join(connected_components(linked, "a", "b"), F.col("core") == F.col("node"), "left")
        .select("companyName", F.coalesce("component", own).alias("component"))
    )
    groups = grouped.groupBy("component").agg(F.min("companyName").alias("group_name"), F.count("*").alias("names"))
    return grouped.join(groups, "component").select("companyName", "group_name", "names")


_CORE_SQL = rf"regexp_replace(trim(regexp_replace(lower({{}}), '[^\p{{{{L}}}}\p{{{{N}}}}]+', ' ', 'g')), ' ({LEGAL_FORMS})$', '')"

COMPANY_NAME_GROUPS_SQL = f"""
WITH RECURSIVE
     j AS (SELECT DISTINCT companyName AS name, lower({R.clean_title('jobTitle')}) AS title, lower({R.extract_city('location')}) AS city
           FROM (SELECT companyName, jobTitle, location FROM posting_items UNION ALL SELECT companyName, jobTitle, location FROM board_listings)
           WHERE companyName IS NOT NULL),
     c AS (SELECT *, {_CORE_SQL.format('name')} AS core FROM j),
     n AS (SELECT DISTINCT name, core FROM c),
     o AS (SELECT DISTINCT core FROM n WHERE length(core) >= 8),
     e AS (SELECT a.core AS x, b.core AS y FROM o a JOIN o b ON a.core <> b.core AND abs(length(a.core) - length(b.core)) < 2
           WHERE damerau_levenshtein(a.core, b.core) = 1
             AND EXISTS (SELECT 1 FROM c p JOIN c q USING (title, city) WHERE p.core = a.core AND q.core = b.core AND title <> '' AND city <> '')),
     r AS (SELECT DISTINCT core AS x, core AS y FROM n WHERE core <> '' UNION SELECT r.x, e.y FROM r JOIN e ON e.x = r.y),
     g AS (SELECT name, (SELECT min(r.y) FROM r WHERE r.x = core) AS grp FROM n)
SELECT name AS companyName, min(name) OVER w AS group_name, count(*) OVER w AS names
FROM g WINDOW w AS (PARTITION BY coalesce(grp, chr(10) || name))
"""


def posting_days(spark: SparkSession, folder: str) -> DataFrame:
    """(jobId, first_day, last_day) on which runs listed each posting."""
    seen = tables.raw_items(spark, folder, "jobId").where("jobId is not null")
    seen = seen.join(tables.run_times(spark, folder).select("snapshot_id", "ingested_at"), "snapshot_id")
    day = times.utc_date("ingested_at")
    return seen.groupBy("jobId").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")).where("first_day is not null")


def open_postings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many postings each company had open on each day, and how many opened and closed.

    A sweep over the days on which something changes: what opened so far less what closed before.
    Postings are added up per company and day first, so no company is more than a row a day.
    """
    owned = survivor_rows(spark, folder, "companyName").where("companyName is not null").select("jobId", "companyName")
    open_ = owned.join(posting_days(spark, folder), "jobId")
    begins = open_.groupBy("companyName", F.col("first_day").alias("day")).agg(F.count("*").alias("opened"))
    gone = open_.groupBy("companyName", F.date_add("last_day", 1).alias("day")).agg(F.count("*").alias("gone"))
    changes = begins.join(gone, ["companyName", "day"], "full").fillna(0, ["opened", "gone"])
    by_day = Window.partitionBy("companyName").orderBy("day")
    steps = changes.select(
        "companyName",
        "day",
        "opened",
        F.sum(F.col("opened") - F.col("gone")).over(by_day).alias("open_postings"),
        F.lead("day").over(by_day).alias("next_day"),
        F.lead("gone").over(by_day).alias("next_gone"),
    ).where("open_postings > 0")
    days = steps.withColumn("on", F.explode(F.sequence("day", F.date_sub("next_day", 1))))
    return days.select(
        "companyName",
        F.col("on").alias("day"),
        "open_postings",
        F.when(F.col("on") == F.col("day"), F.col("opened")).otherwise(0).alias("opened"),
        F.when(F.col("on") == F.date_sub("next_day", 1), F.col("next_gone")).otherwise(0).alias("closed"),
    )


_POSTING_DAYS_SQL = f"""
(SELECT jobId, CAST(min(t) AS DATE) AS first_day, CAST(max(t) AS DATE) AS last_day
 FROM posting_items JOIN {RUN_TIMES_SQL} USING (snapshot_id) WHERE jobId IS NOT NULL GROUP BY jobId HAVING min(t) IS NOT NULL)
"""

OPEN_POSTINGS_BY_DAY_SQL = f"""
SELECT companyName, CAST(day AS DATE) AS day, count(*) AS open_postings, count(*) FILTER (WHERE day = first_day) AS opened,
       count(*) FILTER (WHERE day = last_day) AS closed
FROM (SELECT companyName, first_day, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
      FROM {SURVIVORS_SQL} JOIN {_POSTING_DAYS_SQL} USING (jobId) WHERE companyName IS NOT NULL)
GROUP BY 1, 2
"""


def company_hiring_sequences(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Sequences of roles that at least two companies, and ``min_share`` of all, advertised one after another.

    Roles that too few companies advertise can't be part of any and are left out first, which keeps
    the history of a company with a great many postings short.
    """
    role = F.lower(text.clean_title("jobTitle"))
    owned = survivor_rows(spark, folder, "companyName", "jobTitle").where("companyName is not null").select("jobId", "companyName", role.alias("role"))
    advertised = owned.where("role <> ''").join(posting_days(spark, folder), "jobId").select("companyName", F.col("first_day").alias("day"), "role").distinct().checkpoint()
    companies = advertised.select("companyName").distinct().count()
    least = max(2, math.ceil(min_share * companies - 1e-9))
    common = advertised.groupBy("role").agg(F.count_distinct("companyName").alias("n")).where(F.col("n") >= least)
    days = advertised.join(common, "role").groupBy("companyName", "day").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    histories = days.groupBy("companyName").agg(F.array_sort(F.collect_list(F.struct("day", "roles"))).alias("days")).select(F.col("days.roles").alias("sequence"))
    number = histories.count()
    schema = "roles string, length int, companies bigint, share double"
    if not number:
        return spark.createDataFrame([], schema)
    found = PrefixSpan(minSupport=(least - 0.5) / number, maxPatternLength=1000).findFrequentSequentialPatterns(histories)
    # Roles advertised on one day don't follow one another.
    found = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda roles: F.size(roles) == 1))
    return found.select(F.array_join(F.flatten("sequence"), "→").alias("roles"), F.size("sequence").alias("length"), F.col("freq").alias("companies"), (F.col("freq") / companies).alias("share"))
