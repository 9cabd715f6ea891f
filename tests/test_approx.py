"""Approximate jobs stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from paysight.operators.summaries import approx_distinct
from paysight.plans import approximate as ap
from paysight.plans import dashboard as d


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def within_rank(values, p, q):
    n = len(values)
    a = max(0, math.floor(p * (n - 1) - 0.01 * n))
    b = min(n - 1, math.ceil(p * (n - 1) + 0.01 * n))
    return values[a] <= q <= values[b]


def test_approximate_fences(spark, folder):
    faceted = d._faceted_all(spark, folder)
    values = {
        r.country: sorted(r.v)
        for r in faceted.groupBy("country").agg(F.collect_list("salary_in_usd").alias("v")).collect()
    }
    for r in ap.approx_country_fences(spark, folder).collect():
        vs = values[r.country]
        assert r.n_values == len(vs)
        if len(vs) < 3:
            assert r.q1 is None and r.lower is None
            continue
        assert within_rank(vs, 0.25, r.q1) and within_rank(vs, 0.75, r.q3)
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        assert r.upper == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))


def test_approximate_filter_keeps_the_sure_rows(spark, folder):
    exact = d.iqr_fences_by_country(spark, folder).filter("lower IS NOT NULL")
    kept = ap.approx_outlier_filter(spark, folder)
    faceted = d._faceted_all(spark, folder)
    assert kept.count() <= faceted.count()
    # Rows well inside the exact fences must stay; far outside must go.
    margin = (F.col("upper") - F.col("lower")) * 0.05
    joined = faceted.join(exact, "country")
    sure_in = joined.filter((F.col("salary_in_usd") >= F.col("lower") + margin) & (F.col("salary_in_usd") <= F.col("upper") - margin))
    sure_out = joined.filter((F.col("salary_in_usd") < F.col("lower") - margin) | (F.col("salary_in_usd") > F.col("upper") + margin))
    cols = faceted.columns
    assert sure_in.select(*cols).exceptAll(kept).count() == 0
    assert sure_out.select(*cols).intersect(kept).count() == 0


def close_count(approx, exact):
    return approx == exact if exact < 20 else abs(approx - exact) <= round(0.05 * exact)


def test_approximate_kpis(spark, folder):
    a = ap.approx_salary_kpis(spark, folder).first()
    e = d.salary_kpis(spark, folder).first()
    assert (a.mean_usd, a.min_usd, a.max_usd) == (e.mean_usd, e.min_usd, e.max_usd)
    for name in ["n_countries", "n_titles", "n_categories"]:
        assert close_count(a[name], e[name])
    vs = sorted(r[0] for r in d.clean_salaries(spark, folder).filter("salary_in_usd IS NOT NULL").select("salary_in_usd").collect())
    assert within_rank(vs, 0.5, a.median_usd) or within_rank(vs, 0.5, a.median_usd + 1)


def test_approximate_title_counts(spark, folder):
    exact = {
        r.country: (r.n, r.t)
        for r in d.load_salaries(spark, folder).groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("job_title").alias("t")).collect()
    }
    for r in ap.approx_title_counts_by_country(spark, folder).collect():
        n, t = exact[r.country]
        assert r.n_rows == n and close_count(r.n_titles, t)


def test_small_distinct_counts_are_exact(spark):
    values = spark.range(0, 2000 * 19).selectExpr("id % 2000 AS g", "concat('title ', id) AS title")
    counts = values.union(values).groupBy("g").agg(approx_distinct("title", ap.SKETCH_BITS).alias("n"))
    assert counts.filter("n != 19").count() == 0
