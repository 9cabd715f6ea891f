"""Jobs for people who maintain the survey: peers, sorted pages, rule gaps, upload reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.classify import has_keyword, rules_from_table
from paysight.operators.facets import rank_within
from paysight.plans.intake import latest_responses
from paysight.plans.salaries import (
    CLEANED_ROWS_SQL, LOADED_ROWS_SQL, Dictionaries, clean_salaries, load_salaries, read_cleaned, read_loaded,
)
from paysight.plans.uploads import merge_versions, parse_uploads
from paysight.schema import CATEGORY, CLEANED_COLUMNS, COUNTRY, MEASURE
from paysight.session import written
from paysight.sources.tables import read_responses, read_title_rules, read_upload_lines

PEERS = [COUNTRY, CATEGORY, "experience_level"]
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def standing(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """``rows`` with ``n_peers``, ``n_below`` and ``share_below`` within their group.

    Rows are counted by value first, so the ranking sorts a group's distinct
    values, not its rows. Rows without a value are left out.
    """
    rows = rows.filter(F.col(value).isNotNull())
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*by)
    below = group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *by, value,
        F.sum("n").over(group).alias("n_peers"),
        F.coalesce(F.sum("n").over(below), F.lit(0)).alias("n_below"),
    )
    same = F.lit(True)
    for c in [*by, value]:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))
    joined = rows.alias("r").join(written(ranks, "standing").alias("s"), same)
    return joined.select("r.*", "n_peers", "n_below", (F.col("n_below") / F.col("n_peers")).alias("share_below"))


def salary_standing_among_peers(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned salary's standing within its country, job category and experience level."""
    rows = read_cleaned(spark, root).select("response_id", "submitted_at", *PEERS, MEASURE)
    return standing(rows, PEERS, MEASURE)


SALARY_STANDING_AMONG_PEERS_SQL = CLEANED_ROWS_SQL + """
SELECT r.*, r.n_below / r.n_peers AS share_below FROM (
  SELECT response_id, submitted_at, country, job_category, experience_level, salary_in_usd,
         count(*) OVER (PARTITION BY country, job_category, experience_level) AS n_peers,
         rank() OVER (PARTITION BY country, job_category, experience_level ORDER BY salary_in_usd) - 1 AS n_below
  FROM cleaned WHERE salary_in_usd IS NOT NULL) r"""


def salary_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """Each year's change in mean salary, split into better pay and a changed mix.

    ``pay_effect`` is what jobs present in both years (same country, category and
    experience level) gained, weighted by their average share of the responses.
    ``mix_effect`` is the rest. A year is compared with the nearest earlier one.
    """
    rows = read_cleaned(spark, root).filter(F.col(MEASURE).isNotNull())
    jobs = rows.groupBy("work_year", *PEERS).agg(F.count(F.lit(1)).alias("n"), F.sum(MEASURE).alias("usd"))
    jobs = written(jobs, "jobs")
    years = jobs.groupBy("work_year").agg(F.sum("n").alias("total"), (F.sum("usd") / F.sum("n")).alias("mean_usd"))
    before = lambda c: F.lag(c).over(Window.orderBy("work_year")).alias(f"previous_{c.removeprefix('work_')}")
    years = years.select("*", before("work_year"), before("total"), before("mean_usd")).filter("previous_year IS NOT NULL")

    same = F.col("a.previous_year") == F.col("b.work_year")
    for c in PEERS:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    both = jobs.join(years, "work_year").alias("a").join(jobs.alias("b"), same)
    share = F.expr("(a.n / a.total + b.n / a.previous_total) / 2")
    gained = both.groupBy("a.work_year").agg(F.sum(share * F.expr("a.usd / a.n - b.usd / b.n")).alias("gained"))
    pay = F.coalesce("gained", F.lit(0.0))
    return years.join(gained, "work_year", "left").select(
        "work_year", "previous_year", "previous_mean_usd", "mean_usd", pay.alias("pay_effect"),
        (F.col("mean_usd") - F.col("previous_mean_usd") - pay).alias("mix_effect"),
    )


SALARY_CHANGE_CAUSES_SQL = CLEANED_ROWS_SQL + """,
jobs AS (SELECT work_year, country, job_category, experience_level, count(*) AS n, avg(salary_in_usd) AS mean
         FROM cleaned WHERE salary_in_usd IS NOT NULL GROUP BY ALL),
years AS (SELECT work_year, sum(n) AS total, sum(n * mean) / sum(n) AS mean_usd,
                 lag(work_year) OVER (ORDER BY work_year) AS previous_year,
                 lag(sum(n)) OVER (ORDER BY work_year) AS previous_total,
                 lag(sum(n * mean) / sum(n)) OVER (ORDER BY work_year) AS previous_mean_usd
          FROM jobs GROUP BY work_year),
gained AS (SELECT y.work_year, sum((a.n / y.total + b.n / y.previous_total) / 2 * (a.mean - b.mean)) AS pay
           FROM years y JOIN jobs a ON a.work_year = y.work_year JOIN jobs b ON b.work_year = y.previous_year
            AND a.country = b.country AND a.job_category IS NOT DISTINCT FROM b.job_category
            AND a.experience_level = b.experience_level
           GROUP BY y.work_year)
SELECT y.work_year, previous_year, previous_mean_usd, mean_usd, coalesce(pay, 0) AS pay_effect,
       mean_usd - previous_mean_usd - coalesce(pay, 0) AS mix_effect
FROM years y LEFT JOIN gained g ON g.work_year = y.work_year WHERE previous_year IS NOT NULL"""


def detail_rows_sorted(
    spark: SparkSession, root: str, column: str = MEASURE, descending: bool = True
) -> DataFrame:
    """The cleaned rows with their 1-based ``position`` in the table sorted by ``column``.

    NULLs come last in both directions; ties go by response and submission
    time. A page of the table is a range of positions.
    """
    first = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    rows = read_cleaned(spark, root).withColumn("_table", F.lit(0))
    ranked = rank_within(rows, "_table", [first, F.col("response_id").asc(), F.col("submitted_at").asc()])
    return ranked.select(F.col("_rank").cast("long").alias("position"), *CLEANED_COLUMNS)


DETAIL_ROWS_SORTED_SQL = CLEANED_ROWS_SQL + f"""
SELECT row_number() OVER (ORDER BY salary_in_usd DESC NULLS LAST, response_id, submitted_at) AS position,
       {", ".join(CLEANED_COLUMNS)} FROM cleaned"""


def uncategorised_title_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of the titles that no keyword rule matches, to find missing keywords.

    ``n_titles`` counts distinct titles with the word, ``n_rows`` their rows.
    """
    rules = rules_from_table(read_title_rules(spark, root))
    titles = read_loaded(spark, root).groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))
    titles = titles.filter(~has_keyword(F.col("job_title"), rules))
    words = F.array_distinct(F.regexp_extract_all(F.lower("job_title"), F.lit(WORD), F.lit(0)))
    return (
        titles.select("n", F.explode(words).alias("word")).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.sum("n").alias("n_rows"))
    )


UNCATEGORISED_TITLE_WORDS_SQL = "WITH" + LOADED_ROWS_SQL + f""",
titles AS (SELECT job_title, count(*) AS n FROM loaded GROUP BY job_title),
words AS (
  SELECT n, unnest(list_distinct(regexp_extract_all(lower(job_title), '{WORD}'))) AS word FROM titles t
  WHERE NOT EXISTS (SELECT 1 FROM title_rules r WHERE contains(lower(t.job_title), r.keyword)))
SELECT word, count(*) AS n_titles, sum(n)::BIGINT AS n_rows FROM words GROUP BY word"""


def country_impact(before: DataFrame, after: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Cleaned row count and mean salary per country in two states of the responses."""
    def state(responses: DataFrame, name: str) -> DataFrame:
        cleaned = clean_salaries(load_salaries(responses), dicts)
        return cleaned.groupBy(COUNTRY).agg(
            F.count(F.lit(1)).alias(f"n_{name}"), F.avg(MEASURE).alias(f"mean_{name}")
        )

    joined = state(before, "before").join(state(after, "after"), COUNTRY, "full")
    return joined.fillna(0, ["n_before", "n_after"]).select(
        COUNTRY, "n_before", "n_after", "mean_before", "mean_after"
    )


def upload_impact_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Every country's cleaned figures before and after merging the uploads."""
    before = written(latest_responses(read_responses(spark, root)), "responses-before")
    good, _ = parse_uploads(read_upload_lines(spark, root))
    after = written(merge_versions(before, good), "responses-after")
    return country_impact(before, after, Dictionaries.load(spark, root, labels=False))
