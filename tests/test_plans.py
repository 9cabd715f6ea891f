"""Physical plans: no Python evaluation, pruned scans, pushed filters,
bounded broadcasts and top-k without a global sort."""

import pytest

from paysight.plans import dashboard as d
from paysight.operators.cleaning import iqr_outlier_filter
from paysight.operators.facets import facet_values, rank_within
from paysight.plans.salaries import FACET_COLUMNS, Dictionaries, Selection, clean_salaries, read_loaded

PY_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [
    d.clean_salaries, d.salary_kpis, d.facet_options, d.country_salary_map, d.salary_histogram,
    d.detail_rows_search, d.top_titles_per_category,
])
def test_no_python_evaluation(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert not [n for n in PY_NODES if n in plan]


def test_facet_values_read_only_facet_columns(spark, folder):
    plan = plan_of(facet_values(read_loaded(spark, folder), FACET_COLUMNS))
    schema_line = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "salary_in_usd" not in schema_line and "job_title" in schema_line


def test_selection_reaches_the_scan(spark, folder):
    dicts = Dictionaries.load(spark, folder)
    df = clean_salaries(read_loaded(spark, folder), dicts, Selection(work_years=[2024], countries=["US"]))
    plan = plan_of(df)
    assert "PushedFilters" in plan and "EqualTo(work_year,2024)" in plan


def test_top_k_is_not_a_global_sort(spark, folder):
    plan = plan_of(d.top_paid_categories(spark, folder))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_country_dimension_is_broadcast(spark, folder):
    plan = d.country_salary_map(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()


def test_ranking_spans_sorted_partitions(spark):
    df = spark.range(0, 5000).selectExpr("CAST(id % 3 AS STRING) AS g", "id").repartition(7)
    ranked = rank_within(df, "g", [df["id"].desc()])
    got = {(r.g, r.id): r._rank for r in ranked.collect()}
    for g in "012":
        ids = sorted((i for (gg, i) in got if gg == g), reverse=True)
        assert [got[(g, i)] for i in ids] == list(range(1, len(ids) + 1))


@pytest.fixture
def settings(spark):
    """Sets session settings for one test."""
    before = {}

    def put(**values):
        for name, value in values.items():
            key = "spark.sql." + name.replace("__", ".")
            before.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_small_fences_leave_the_table_unshuffled(spark, folder, settings):
    settings(autoBroadcastJoinThreshold="20KB")
    plan = plan_of(iqr_outlier_filter(read_loaded(spark, folder), ["country"], "salary_in_usd"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_hot_countries_are_split_when_shuffled(spark, settings):
    settings(
        autoBroadcastJoinThreshold="-1", adaptive__autoBroadcastJoinThreshold="-1",
        adaptive__skewJoin__skewedPartitionThresholdInBytes="10KB", adaptive__advisoryPartitionSizeInBytes="10KB",
        adaptive__skewJoin__skewedPartitionFactor="1.5",
    )
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 'US', concat('C', id % 97)) AS country", "id % 1000 AS salary_in_usd"
    )
    kept = iqr_outlier_filter(df, ["country"], "salary_in_usd")
    assert len(kept.collect()) == 200_000
    assert "skew=true" in plan_of(kept)
