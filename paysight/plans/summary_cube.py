"""One stored summary that answers the dashboard's grouped panels, alone or combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.counts import amounts_of_counts
from paysight.plans.salaries import CLEANED_ROWS_SQL, read_cleaned
from paysight.schema import CATEGORY, COUNTRY, MEASURE
from paysight.session import written

DIMENSIONS = ["work_year", COUNTRY, CATEGORY, "experience_level", "company_size", "remote_ratio"]


def summarise(cleaned: DataFrame) -> DataFrame:
    """Row counts and salary figures for every combination of every subset of the dimensions.

    NULL in a dimension means all of its values. Rows that lack a value are left
    out where that dimension counts.
    """
    # Equal salaries of a combination are counted first, so the cube reads fewer rows.
    counts = cleaned.groupBy(*DIMENSIONS, MEASURE).agg(F.count(F.lit(1)).alias("n"))
    figures = amounts_of_counts(MEASURE)
    missing = F.lit(False)
    for c in DIMENSIONS:
        missing = missing | (F.col(c).isNull() & (F.grouping(c) == 0))
    cube = counts.cube(*DIMENSIONS).agg(*(f.alias(name) for name, f in figures.items()), missing.alias("missing"))
    amounts = [F.col(name).alias(f"{name}_usd") for name in ("mean", "median", "min", "max")]
    return cube.filter("NOT missing").select(*DIMENSIONS, "n_rows", "n_values", *amounts)


def panel(summary: DataFrame, *by: str) -> DataFrame:
    """The rows of a :func:`summarise` table for one grouping."""
    for c in DIMENSIONS:
        summary = summary.filter(F.col(c).isNotNull() if c in by else F.col(c).isNull())
    return summary.drop(*(c for c in DIMENSIONS if c not in by))


def salary_summary_cube(spark: SparkSession, root: str) -> DataFrame:
    """The summary of the unfiltered dashboard, written to the shared folder."""
    return written(summarise(read_cleaned(spark, root)), "summary")


_HAS_VALUES = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in DIMENSIONS)
SALARY_SUMMARY_CUBE_SQL = CLEANED_ROWS_SQL + f"""
SELECT {", ".join(DIMENSIONS)}, count(*) AS n_rows, count(salary_in_usd) AS n_values,
       avg(salary_in_usd) AS mean_usd, quantile_cont(salary_in_usd, 0.5) AS median_usd,
       min(salary_in_usd) AS min_usd, max(salary_in_usd) AS max_usd
FROM cleaned GROUP BY CUBE({", ".join(DIMENSIONS)}) HAVING {_HAS_VALUES}"""
