"""Dashboard panels on a survey made up for the tests, with ties, NULLs and unknown codes."""

from datetime import datetime

import pytest

from helpers import rows
from paysight.operators.facets import facet_filter, facet_options
from paysight.plans import dashboard
from paysight.schema import RESPONSES_SCHEMA

# work_year, experience_level, job_title, salary_in_usd, country, remote_ratio, company_size
ANSWERS = [
    (2022, "EN", "Data Engineer", 100, "FR", 0, "S"),
    (2022, "SE", "data ENGINEER", 200, "FR", 100, "M"),
    (2022, "EN", "Engineer", 200, "DK", 0, "S"),
    (2024, "SE", "Engineer X", None, "DK", 0, "S"),
    (2023, "SE", "Analyst", None, "US", 0, None),
    (2023, "zz", "analyst II", 150, "US", 50, "S"),
    (2023, "SE", "Baker", 150, "NO", None, None),
    (2023, "EN", "Cook", 150, "GB", None, "XL"),
    (2024, "EN", "Cook", 150, "GB", 0, "S"),
    (2022, "EN", "Clerk", 70, "fr", 0, "S"),
    (2022, "EN", "Judge", None, "XK", 0, "S"),
    (2024, None, "Cook", 999, "IT", 0, "S"),  # no level, so never selected
]
RULES = [(1, "engineer", "Engineer"), (2, "analyst", "Analyst"), (3, "baker", "Baker"), (4, "judge", "Judge"), (9, None, "Other")]
LABELS = [("experience_level", "EN", "Entry"), ("experience_level", "SE", "Senior"), ("company_size", "S", "Small")]
CODES = [("FR", "FRA"), ("US", "USA"), ("GB", "GBR"), ("IT", "ITA")]


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("survey")
    day = datetime(2024, 1, 1)
    responses = [
        (k, day, day, year, level, "FT", title, 1, "USD", usd, country, remote, country, size)
        for k, (year, level, title, usd, country, remote, size) in enumerate(ANSWERS)
    ]
    tables = {
        "salary_responses": (responses, RESPONSES_SCHEMA),
        "title_rules": (RULES, "rule_order int, keyword string, category string"),
        "code_labels": (LABELS, "facet string, code string, label string"),
        "country_codes": (CODES, "alpha_2 string, alpha_3 string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


EXPECTED = {
    "country_salary_map": {("FR", "FRA", 150), ("US", "USA", 150), ("GB", "GBR", 150), ("fr", "FRA", 70)},
    "mean_salary_by_year": {(2022, 142.5), (2023, 150), (2024, 150)},
    "mean_salary_by_experience": {("Entry", 134), ("Senior", 175), ("zz", 150)},
    "mean_salary_by_company_size": {("Small", 134), ("M", 200), ("XL", 150)},
    "top_paid_categories": {
        (1, "Engineer", 166.666667), (2, "Analyst", 150), (3, "Baker", 150), (4, "Other", 123.333333), (5, "Judge", None)
    },
}


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_panels(spark, survey, job):
    assert set(rows(getattr(dashboard, job)(spark, survey))) == EXPECTED[job]


def test_titles_with_equal_means_go_by_name(spark, survey):
    found = rows(dashboard.top_titles_in_category(spark, survey, "Engineer"))
    assert found == [(1, "Engineer", 200), (2, "data ENGINEER", 200), (3, "Data Engineer", 100), (4, "Engineer X", None)]


def test_a_selection_without_one_facet(spark):
    data = spark.createDataFrame([(1, "a"), (1, None), (2, "a"), (None, "b"), (1, "b")], "year int, country string")
    chosen = {"year": [1], "country": ["a"]}
    assert rows(facet_filter(data, chosen)) == [(1, "a")]
    assert set(rows(facet_filter(data, chosen, ignore=["country"]))) >= {(1, "a"), (1, "b")}
    assert (2, "a") not in rows(facet_filter(data, chosen, ignore=["country"]))
    assert rows(facet_filter(data, {"year": [], "country": None})) == []


def test_options_list_each_value_once(spark):
    data = spark.createDataFrame([(10, "EN"), (9, "EN"), (10, None), (None, "x"), (9, "SE")], "year int, level string")
    found = facet_options(data, ["year", "level"], {"level": {"EN": "Entry"}}, unordered=["level"])
    assert set(rows(found)) == {
        ("year", "9", "9", 1), ("year", "10", "10", 2),
        ("level", "EN", "Entry", None), ("level", "SE", "SE", None), ("level", "x", "x", None),
    }
