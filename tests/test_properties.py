"""Properties that hold for any input: histogram counts add up, shares sum to
one, and the country facet commutes with cleaning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from paysight.functions.classify import rules_from_rows
from paysight.operators.summaries import histogram, with_share
from paysight.plans.salaries import ALL, Dictionaries, Selection, clean_salaries
from paysight.schema import LOADED_SCHEMA

RULES = rules_from_rows([(1, "engineer", "Engineer"), (2, None, "Other")])
DICTS = Dictionaries(RULES, {"experience_level": {}, "company_size": {}, "remote_ratio": {}})

values = st.lists(st.one_of(st.none(), st.integers(-10**6, 10**7)), max_size=40)


@settings(max_examples=12, deadline=None)
@given(values)
def test_histogram_counts_every_value_once(spark, vs):
    df = spark.createDataFrame([(v,) for v in vs], "v bigint")
    bins = histogram(df, "v").collect()
    assert sum(b.n_values for b in bins) == sum(v is not None for v in vs)
    assert len(bins) <= 41
    for b in bins:
        assert b.bin_start < b.bin_end


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "d"]), min_size=1, max_size=30))
def test_shares_sum_to_one(spark, keys):
    counts = spark.createDataFrame([(k,) for k in keys], "k string").groupBy("k").count()
    total = with_share(counts, "count").agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def loaded_row(i, country, usd, year=2024):
    return (i, None, None, year, "SE", "FT", "Data Engineer", 1, "USD", usd, country, 0, country, "M")


def test_country_facet_commutes_with_cleaning(spark):
    data = [loaded_row(i, c, v) for i, (c, v) in enumerate(
        [("US", v) for v in (10, 20, 30, 40, 1000, None)]
        + [("GB", v) for v in (10, 20, 30, 81)]
        + [("DZ", v) for v in (100000, 60000, 70000, 65000)]
    )]
    loaded = spark.createDataFrame(data, LOADED_SCHEMA)
    everything = clean_salaries(loaded, DICTS, ALL)
    for chosen in (["US"], ["GB", "DZ"], []):
        narrowed = clean_salaries(loaded, DICTS, Selection(countries=chosen))
        assert rows(narrowed) == rows(everything.filter(F.col("country").isin(chosen)))
