"""Approximate variants for very large groups.

Exact quartiles and medians keep a value -> count map per group, which grows
with the distinct values of the group. ``percentile_approx`` keeps a
fixed-size quantile summary instead (rank error about ``1 / accuracy`` of the
group size), and distinct values are counted by a HyperLogLog sketch. The
results change which edge rows survive, so these are separate jobs rather
than options of the exact ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.summaries import approx_distinct
from paysight.plans.dashboard import _faceted_all, _fences_all, _kpis
from paysight.plans.salaries import Dictionaries, read_loaded, remove_outliers
from paysight.plans.salaries import apply_exclusions, add_category
from paysight.schema import COUNTRY

# 1 / accuracy is the allowed rank error of a quartile: 1e-4 of the group.
QUANTILE_ACCURACY = 10_000
# Sketches of 2**14 cells: a relative standard deviation below 1%.
SKETCH_BITS = 14


def approx_country_fences(spark: SparkSession, root: str) -> DataFrame:
    """Per-country fences from approximate quartiles."""
    return _fences_all(spark, root, approx_accuracy=QUANTILE_ACCURACY)


def approx_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows inside approximate per-country fences."""
    return remove_outliers(_faceted_all(spark, root), approx_accuracy=QUANTILE_ACCURACY)


def approx_salary_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures with an approximate median and distinct counts,
    over the exactly cleaned rows."""
    dicts = Dictionaries.load(spark, root, labels=False)
    cleaned = add_category(apply_exclusions(remove_outliers(_faceted_all(spark, root))), dicts.rules)
    return _kpis(cleaned, approx_accuracy=QUANTILE_ACCURACY, sketch_bits=SKETCH_BITS)


def approx_title_counts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct titles per country."""
    return read_loaded(spark, root).groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct("job_title", SKETCH_BITS).alias("n_titles"),
    )
