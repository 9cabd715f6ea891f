"""Outlier fences, exclusions and the cleaning order on small hand-made groups."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from paysight.operators.cleaning import exclude_matching, exclude_values, iqr_fences, iqr_outlier_filter
from paysight.plans.salaries import apply_exclusions

SCHEMA = "country string, salary_in_usd bigint"

# (country, values in, values kept) per one-country input.
CASES = [
    ("US", [10, 20, 30, 40, 1000, None], [10, 20, 30, 40]),
    ("GB", [10, 20, 30, 80], [10, 20, 30, 80]),
    ("GB", [10, 20, 30, 81], [10, 20, 30]),
    ("DE", [50, 50, 50, 50, 51], [50, 50, 50, 50]),
    ("IS", [10, 900, None], [10, 900, None]),
    ("LU", [10, 20, 9000, None], [10, 20, 9000]),
    ("IS", [None, None, None], [None, None, None]),
]


def kept_values(df):
    return sorted((r[0] for r in df.select("salary_in_usd").collect()), key=lambda v: (v is None, v))


@pytest.mark.parametrize("country, values, expected", CASES)
def test_fences_per_group(spark, country, values, expected):
    df = spark.createDataFrame([(country, v) for v in values], SCHEMA)
    out = iqr_outlier_filter(df, ["country"], "salary_in_usd")
    assert kept_values(out) == sorted(expected, key=lambda v: (v is None, v))


def test_interpolated_quartiles_and_inclusive_fence(spark):
    df = spark.createDataFrame([("GB", v) for v in [10, 20, 30, 80]], SCHEMA)
    f = iqr_fences(df, ["country"], "salary_in_usd").first()
    assert (f.n_values, f.q1, f.q3, f.lower, f.upper) == (4, 17.5, 42.5, -20.0, 80.0)


def test_small_group_has_no_fences(spark):
    df = spark.createDataFrame([("IS", 10), ("IS", 900), ("IS", None)], SCHEMA)
    f = iqr_fences(df, ["country"], "salary_in_usd").first()
    assert f.n_values == 2 and f.q1 is None and f.lower is None


def test_groups_are_fenced_separately(spark):
    data = [("US", v) for v in [10, 20, 30, 40, 1000]] + [("FR", v) for v in [1000, 1010, 1020]]
    out = iqr_outlier_filter(spark.createDataFrame(data, SCHEMA), ["country"], "salary_in_usd")
    assert rows(out) == sorted(
        [("FR", 1000), ("FR", 1010), ("FR", 1020), ("US", 10), ("US", 20), ("US", 30), ("US", 40)]
    )


def test_exclusions_are_null_safe(spark):
    df = spark.createDataFrame(
        [("DZ", 100000), ("DZ", 60000), ("DZ", None), ("CD", 10), ("cd", 10), (None, 5)], SCHEMA
    )
    assert rows(apply_exclusions(df)) == rows(
        spark.createDataFrame([("DZ", 60000), ("DZ", None), ("cd", 10), (None, 5)], SCHEMA)
    )


def test_fences_come_before_exclusions(spark):
    df = spark.createDataFrame([("DZ", v) for v in [10000, 20000, 30000, 90000, 100000]], SCHEMA)
    out = apply_exclusions(iqr_outlier_filter(df, ["country"], "salary_in_usd"))
    assert kept_values(out) == [10000, 20000, 30000, 90000]


def test_generic_exclusions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v bigint")
    assert rows(exclude_values(df, "k", ["a"])) == [("b", 2), (None, 3)]
    assert rows(exclude_matching(df, {"k": "b", "v": 2})) == [("a", 1), (None, 3)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=0, max_size=30))
def test_filter_keeps_a_sub_multiset_and_all_middle_values(spark, values):
    df = spark.createDataFrame([("X", v) for v in values], SCHEMA)
    kept = kept_values(iqr_outlier_filter(df, ["country"], "salary_in_usd"))
    remaining = list(values)
    for v in kept:
        remaining.remove(v)
    present = sorted(v for v in values if v is not None)
    if len(present) >= 3:
        assert None not in kept
        # The values between the quartiles always survive.
        for v in present[(len(present) - 1) // 4 + 1 : (3 * (len(present) - 1)) // 4]:
            assert v in kept
    else:
        assert sorted(kept, key=lambda v: (v is None, v)) == sorted(values, key=lambda v: (v is None, v))


def test_result_does_not_depend_on_partitioning(spark):
    data = [("US", v) for v in range(0, 2000, 7)] + [("US", 99999), ("GB", 5), ("GB", 6), ("GB", 7000)]
    df = spark.createDataFrame(data, SCHEMA)
    one = rows(iqr_outlier_filter(df.coalesce(1), ["country"], "salary_in_usd"))
    many = rows(iqr_outlier_filter(df.repartition(7, F.rand(3)), ["country"], "salary_in_usd"))
    assert one == many
