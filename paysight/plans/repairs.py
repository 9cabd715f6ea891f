"""Repairs of the survey's values: missing dollar amounts and spellings of titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.selection import selected_percentiles
from paysight.plans.salaries import LOADED_ROWS_SQL, read_loaded
from paysight.schema import LOADED_COLUMNS, MEASURE
from paysight.session import written

RATE_KEYS = ["salary_currency", "work_year"]


def exchange_rates(loaded: DataFrame) -> DataFrame:
    """The exact median of dollars per unit of each currency in each year.

    Almost every row has a ratio of its own, so the median is searched for in
    counting passes; no task holds the ratios of a currency.
    """
    priced = loaded.filter("salary_currency IS NOT NULL AND salary_in_usd IS NOT NULL AND salary > 0")
    priced = priced.select(*RATE_KEYS, (F.col(MEASURE) / F.col("salary")).alias("rate"))
    return selected_percentiles(priced, RATE_KEYS, "rate", [0.5]).select(
        *RATE_KEYS, F.col("percentiles")[0].alias("rate")
    )


def with_usd(loaded: DataFrame) -> DataFrame:
    """``loaded`` with ``usd`` and ``usd_source``: given, estimated or unknown."""
    joined = loaded.join(written(exchange_rates(loaded), "rates"), RATE_KEYS, "left")
    given, estimated = F.col(MEASURE).cast("double"), F.col("salary") * F.col("rate")
    source = F.when(given.isNotNull(), "given").when(estimated.isNotNull(), "estimated").otherwise("unknown")
    return joined.select(*loaded.columns, F.coalesce(given, estimated).alias("usd"), source.alias("usd_source"))


def fill_missing_usd(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded row with its dollar amount, estimated from its own currency if it has none."""
    return with_usd(read_loaded(spark, root))


FILL_MISSING_USD_SQL = "WITH" + LOADED_ROWS_SQL + f""",
rates AS (SELECT salary_currency, work_year, quantile_cont(salary_in_usd / salary, 0.5) AS rate
          FROM loaded WHERE salary_in_usd IS NOT NULL AND salary > 0 GROUP BY ALL)
SELECT {", ".join(f"l.{c}" for c in LOADED_COLUMNS)},
       coalesce(l.salary_in_usd::DOUBLE, l.salary * r.rate) AS usd,
       CASE WHEN l.salary_in_usd IS NOT NULL THEN 'given'
            WHEN r.rate IS NOT NULL THEN 'estimated' ELSE 'unknown' END AS usd_source
FROM loaded l LEFT JOIN rates r ON l.salary_currency = r.salary_currency AND l.work_year = r.work_year"""


def tidied(text: Column) -> Column:
    """``text`` without outer white space, every inner run of it turned into one space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def preferred_titles(loaded: DataFrame) -> DataFrame:
    """``job_title``, ``preferred_title`` and ``n_rows`` for each title as written.

    Titles are the same if they differ only in white space and case. Their most
    frequent tidied form is preferred, on ties the first by code point.
    """
    titles = loaded.groupBy("job_title").agg(F.count(F.lit(1)).alias("n_rows"))
    titles = titles.withColumn("form", tidied(F.col("job_title"))).withColumn("same", F.lower("form"))
    titles = written(titles, "titles")
    forms = titles.groupBy("same", "form").agg(F.sum("n_rows").alias("n"))
    best = forms.groupBy("same").agg(F.min_by("form", F.struct(-F.col("n"), "form")).alias("preferred_title"))
    return titles.join(best, "same").select("job_title", "preferred_title", "n_rows")


def unify_job_titles(spark: SparkSession, root: str) -> DataFrame:
    """One preferred spelling for every spelling of a job title."""
    return preferred_titles(read_loaded(spark, root))


UNIFY_JOB_TITLES_SQL = "WITH" + LOADED_ROWS_SQL + r""",
titles AS (
  SELECT job_title, count(*) AS n_rows, trim(regexp_replace(job_title,
    '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS form
  FROM loaded GROUP BY job_title),
forms AS (SELECT lower(form) AS same, form, sum(n_rows) AS n FROM titles GROUP BY ALL),
best AS (SELECT same, first(form ORDER BY n DESC, form) AS preferred_title FROM forms GROUP BY same)
SELECT job_title, preferred_title, n_rows FROM titles JOIN best ON same = lower(form)"""
