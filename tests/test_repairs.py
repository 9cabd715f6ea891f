"""Repairs, publication and pay estimates on small rows built here."""

import math

from helpers import rows
from paysight.functions.classify import KeywordRules
from paysight.plans.estimates import expected_salaries, salary_effects, with_expected_salary
from paysight.plans.publication import anonymous_rows
from paysight.plans.repairs import preferred_titles, with_usd
from paysight.plans.salaries import add_category, read_cleaned
from paysight.schema import LOADED_SCHEMA


def loaded(spark, listed):
    return spark.createDataFrame([tuple(r.get(f.name) for f in LOADED_SCHEMA.fields) for r in listed], LOADED_SCHEMA)


def test_missing_dollars_come_from_the_median_rate_of_currency_and_year(spark):
    def row(currency, year, salary, usd):
        return {"salary_currency": currency, "work_year": year, "salary": salary, "salary_in_usd": usd}

    found = with_usd(loaded(spark, [
        row("EUR", 2024, 100, 110), row("EUR", 2024, 100, 130), row("EUR", 2024, 200, None), row("EUR", 2023, 200, None),
        row("EUR", 2024, 0, 50), row(None, 2024, 100, 900), row(None, 2024, 100, None), row("eur", 2024, 100, None),
    ]))
    assert rows(found.select("salary_currency", "work_year", "usd", "usd_source")) == rows(spark.createDataFrame([
        ("EUR", 2024, 110.0, "given"), ("EUR", 2024, 130.0, "given"), ("EUR", 2024, 240.0, "estimated"),
        ("EUR", 2023, None, "unknown"), ("EUR", 2024, 50.0, "given"), (None, 2024, 900.0, "given"),
        (None, 2024, None, "unknown"), ("eur", 2024, None, "unknown"),
    ], "c string, y int, usd double, source string"))


def test_titles_get_their_most_frequent_spelling(spark):
    titles = ["Data Engineer"] * 2 + ["DATA ENGINEER", " data \t engineer ", "Données", "donnees", "b  A", "B a", ""]
    found = {r.job_title: (r.preferred_title, r.n_rows) for r in preferred_titles(
        loaded(spark, [{"job_title": t} for t in titles])).collect()}
    assert found == {
        "Data Engineer": ("Data Engineer", 2), "DATA ENGINEER": ("Data Engineer", 1),
        " data \t engineer ": ("Data Engineer", 1), "Données": ("Données", 1), "donnees": ("donnees", 1),
        "b  A": ("B a", 1), "B a": ("B a", 1), "": ("", 1),
    }


def test_small_groups_lose_detail_until_they_are_large_enough(spark):
    def row(country, title, usd):
        return {"country": country, "job_title": title, "experience_level": "SE", "salary_in_usd": usd}

    cleaned = add_category(loaded(spark, [
        row("FR", "A", 1), row("FR", "A", 1), row("FR", "B", 2), row("FR", "C", 3),
        row("DE", "A", 4), row("US", "B", 5), row("US", "B", None),
    ]), KeywordRules((), None))
    assert rows(anonymous_rows(cleaned, 2)) == rows(spark.createDataFrame([
        (1, "FR", "A", None, "SE", 1), (1, "FR", "A", None, "SE", 1),
        (2, "FR", None, None, "SE", 2), (2, "FR", None, None, "SE", 3),
        (3, None, None, None, "SE", 4), (3, None, None, None, "SE", 5),
    ], "level int, country string, title string, category string, experience string, usd bigint"))
    assert anonymous_rows(cleaned, 7).count() == 0


def test_expected_salaries_follow_traits_and_not_the_own_answer(spark):
    pay, grade = {"FR": 50_000, "US": 100_000, None: 70_000}, {"EN": 1.0, "SE": 2.0}

    def survey(answer):
        listed = [
            {"response_id": i, "country": c, "experience_level": e, "job_title": "T", "work_year": 2024,
             "salary_in_usd": int(pay[c] * grade[e])}
            for i, (c, e) in enumerate([(c, e) for c in pay for e in grade] * 50)
        ]
        listed[0]["salary_in_usd"] = answer
        return loaded(spark, [*listed, {"response_id": 999, "country": "XX", "job_title": "new"}])

    def estimates(answer):
        rows_ = survey(answer)
        return {r.response_id: r for r in with_expected_salary(rows_, salary_effects(rows_)).collect()}

    first, second = estimates(50_000), estimates(5_000_000)
    assert first[0].expected_usd == second[0].expected_usd
    assert all(r.expected_usd > 0 for r in first.values())
    errors = [abs(math.log(r.expected_usd / r.salary_in_usd)) for i, r in first.items() if i != 999]
    assert max(errors) < 0.15


def test_estimates_without_any_salary(spark):
    rows_ = loaded(spark, [{"response_id": 1, "country": "FR", "job_title": "T"}])
    assert [r.expected_usd for r in with_expected_salary(rows_, salary_effects(rows_)).collect()] == [1.0]


def test_estimates_beat_the_median_of_the_country(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = expected_salaries(spark, folder).distinct()
    cleaned = read_cleaned(spark, folder).filter("salary_in_usd > 0").select(
        "response_id", "submitted_at", "salary_in_usd", "country")
    joined = cleaned.join(found, ["response_id", "submitted_at", "salary_in_usd"]).toPandas()
    median = joined.groupby("country")["salary_in_usd"].transform("median")
    error = (joined["expected_usd"] / joined["salary_in_usd"]).map(math.log).abs().mean()
    assert error <= 0.75 * (median / joined["salary_in_usd"]).map(math.log).abs().mean()
