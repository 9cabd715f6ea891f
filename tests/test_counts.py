"""Count cubes, selected percentiles and stored pages against plain versions.

All rows of this file are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_over, rows
from paysight.operators import cleaning, counts, selection
from paysight.plans import dashboard, insights, pages, summary_cube
from paysight.plans.report import SalaryReport
from paysight.plans.salaries import Selection, read_cleaned


@pytest.fixture(scope="module")
def values(spark):
    random_ = random.Random(2)
    data = [(random_.choice(["a", "b", None]), random_.choice([None, 5, 5, 7, 10**12, -3, random_.randrange(10**9)])) for _ in range(4_000)]
    data += [("one", 9), ("two", 1), ("two", 4), ("none", None)]
    return spark.createDataFrame(data, "g string, v bigint").repartition(4)


@pytest.mark.parametrize("kind", ["bigint", "double", "int"])
def test_selected_percentiles_equal_percentile(values, kind):
    typed = values.filter("v IS NULL OR v < 2000000000").withColumn("v", F.col("v").cast(kind))
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    want = typed.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, shares))).alias("p"))
    assert rows(selection.selected_percentiles(typed, ["g"], "v", shares)) == rows(want)


def test_selection_narrows_large_groups(spark):
    many = spark.range(300_000).select(F.lit("x").alias("g"), (F.col("id") * F.col("id")).alias("v"))
    found = cleaning.iqr_fences_by_selection(many, ["g"], "v")
    assert rows(found) == rows(cleaning.iqr_fences(many, ["g"], "v"))
    assert cleaning.iqr_fences_by_selection(many.limit(0), ["g"], "v").count() == 0


def test_cube_counts_each_grouping(values):
    wide = values.withColumn("h", F.col("v") % 3)
    cube = counts.count_cube(wide, [("g",), ("h",), ("g", "h")], "v")
    for by in (["g"], ["h"], ["g", "h"]):
        figures = counts.amounts_of_counts("v")
        got = cube.counts(*by).groupBy(*by).agg(*(f.alias(name) for name, f in figures.items()))
        want = wide.groupBy(*by).agg(
            F.count(F.lit(1)), F.count("v"), F.avg("v"), F.median("v"), F.min("v"), F.max("v")
        )
        assert rows(got) == rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_answers_panels(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    summary = summary_cube.salary_summary_cube(spark, root)
    assert_same_rows(summary, duckdb_over(root), summary_cube.SALARY_SUMMARY_CUBE_SQL)
    trend = summary_cube.panel(summary, "work_year").select("work_year", "mean_usd")
    assert rows(trend) == rows(dashboard.mean_salary_by_year(spark, root))
    both = summary_cube.panel(summary, "job_category", "work_year").select("job_category", "work_year", "n_rows", "mean_usd")
    assert rows(both) == rows(dashboard.category_year_trend(spark, root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_hold_the_sorted_table(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    assert_same_rows(pages.publish_detail_pages(spark, root), duckdb_over(root), pages.PUBLISH_DETAIL_PAGES_SQL)
    table = insights.detail_rows_sorted(spark, root)
    stored = pages.DetailPages(str(tmp_path / "pages"), page_rows=7)
    stored.write(table)
    last = -(-table.count() // 7)
    for number in (1, 101, last):
        want = table.filter(F.col("position").between(7 * number - 6, 7 * number))
        assert rows(stored.page(spark, number)) == rows(want)
    plan = stored.page(spark, 101)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(book" in plan


def test_report_of_a_selection_equals_the_single_jobs(spark, data_root):
    root = f"{data_root}/sf0.001"
    chosen = Selection(work_years=[2022, 2023, 2024], countries=["US", "FR", "GB"], experience=["Senior", "Mid"])
    panels = SalaryReport(spark, root, chosen, category="Data Engineer").panels()
    cleaned = read_cleaned(spark, root, chosen)
    assert rows(panels["detail"]) == rows(cleaned)
    assert rows(panels["kpis"]) == rows(dashboard._kpis(cleaned))
    assert rows(panels["ranking"]) == rows(dashboard.top_titles(cleaned.filter("job_category = 'Data Engineer'")))
    mean = F.avg("salary_in_usd").alias("mean_usd")
    assert rows(panels["yearly_trend"]) == rows(cleaned.groupBy("work_year").agg(mean))
    everywhere = read_cleaned(spark, root, Selection(chosen.work_years, None, None, chosen.experience))
    assert rows(panels["map"].select("country", "mean_usd")) == rows(
        everywhere.groupBy("country").agg(mean).join(panels["map"].select("country"), "country")
    )
    assert sum(r.n_values for r in panels["histogram"].collect()) == cleaned.filter("salary_in_usd IS NOT NULL").count()
