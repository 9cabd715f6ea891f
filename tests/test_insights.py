"""Jobs of the insights module on small rows built here."""

from helpers import rows
from paysight.functions.classify import KeywordRules
from paysight.plans.insights import country_impact, standing
from paysight.plans.salaries import Dictionaries
from paysight.schema import RESPONSES_SCHEMA


def test_standing_counts_ties_repeats_and_null_groups(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("a", None), (None, 5), ("b", 7)], "g string, v int"
    )
    got = sorted(map(tuple, standing(df, ["g"], "v").collect()), key=str)
    assert got == sorted(
        [("a", 1, 3, 0, 0.0), ("a", 1, 3, 0, 0.0), ("a", 2, 3, 2, 2 / 3), (None, 5, 1, 0, 0.0), ("b", 7, 1, 0, 0.0)],
        key=str,
    )


def test_country_impact_follows_a_moved_response(spark):
    def responses(*listed):
        full = [
            {"response_id": i, "work_year": 2024, "experience_level": "SE", "job_title": "Analyst",
             "salary": 1, "salary_in_usd": usd, "employee_residence": country}
            for i, country, usd in listed
        ]
        return spark.createDataFrame(
            [tuple(r.get(f.name) for f in RESPONSES_SCHEMA.fields) for r in full], RESPONSES_SCHEMA
        )

    dicts = Dictionaries(KeywordRules((), None), {"experience_level": {}})
    found = country_impact(
        responses((1, "FR", 10), (2, "FR", 30), (3, "US", 50)),
        responses((1, "FR", 10), (2, "DE", 40), (3, "US", None)),
        dicts,
    )
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "FR": (2, 1, 20.0, 10.0), "DE": (0, 1, None, 40.0), "US": (1, 1, 50.0, None)
    }
