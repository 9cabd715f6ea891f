"""Monthly figures and version histories on small rows built here."""

import datetime as dt
import random

import numpy as np

from helpers import rows
from paysight.functions.classify import KeywordRules
from paysight.operators.running import running_percentiles
from paysight.plans.history import monthly_kpis, write_history
from paysight.plans.uploads import merge_versions
from paysight.schema import RESPONSE_COLUMNS, RESPONSES_SCHEMA

UPLOADED = "upload_id bigint, line_no int, " + RESPONSES_SCHEMA.simpleString()[7:-1].replace(":", " ")


def response(**given):
    return tuple(given.get(c) for c in RESPONSE_COLUMNS)


def test_running_percentiles_equal_those_of_each_period(spark):
    chance = random.Random(1)
    present, changes, want = {"a": [], "b": []}, [], {}
    for period in range(6):
        for group, values in present.items():
            if group == "b" and period < 2:
                continue
            for value in [chance.choice([1, 5, 5, 9, 100, -3, 40]) for _ in range(7)]:
                values.append(value)
                changes.append((group, value, period, 1))
            for value in chance.sample(values, 3):
                values.remove(value)
                changes.append((group, value, period, -1))
    # A group that has emptied is left out.
    changes += [("c", 4, 1, 2), ("c", 4, 3, -2)]
    df = spark.createDataFrame(changes, "g string, v bigint, period int, n bigint")
    for period in range(7):
        for group in "abc":
            values = [v for g, v, p, n in changes for _ in range(max(n, 0)) if g == group and p <= period]
            for g, v, p, n in changes:
                if g == group and p <= period and n < 0:
                    for _ in range(-n):
                        values.remove(v)
            if values:
                want[group, period] = (len(values), *np.percentile(values, [25, 50, 100]))
    found = running_percentiles(df, ["g"], "v", 7, [0.25, 0.5, 1.0], parts=4).collect()
    assert {(r.g, r.period): (r.n_values, *r.percentiles) for r in found} == want


def test_a_salary_returns_once_the_fences_have_moved(spark):
    def row(month, usd):
        return response(response_id=month * 100 + (usd or 0), ingested_at=dt.datetime(2024, month, 5), work_year=2024,
                        salary=1, job_title="T", employee_residence="FR", experience_level="SE", salary_in_usd=usd)

    listed = [row(1, 10), row(1, 50), row(2, 10), row(2, 11), row(2, 12), row(4, 50), row(4, 51), row(4, 52), row(4, None)]
    found = monthly_kpis(spark.createDataFrame(listed, RESPONSES_SCHEMA), KeywordRules((), "Other"))
    got = [(r.month_start.month, r.n_rows, r.mean_usd, r.median_usd, r.max_usd, r.n_titles, r.n_categories)
           for r in found.orderBy("month_start").collect()]
    assert got == [(1, 2, 30, 30, 50, 1, 1), (2, 4, 10, 10, 12, 1, 1), (4, 8, 30, 31, 52, 1, 1)]


def test_no_responses_have_no_months(spark):
    assert monthly_kpis(spark.createDataFrame([], RESPONSES_SCHEMA), KeywordRules((), None)).collect() == []


def test_versions_are_numbered_and_compared(spark, tmp_path):
    d1, d2, d3 = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    table = spark.createDataFrame([
        response(response_id=1, submitted_at=d2, salary=10, job_title="A"),
        response(response_id=1, submitted_at=d2, salary=10, job_title="A"),
        response(response_id=1, salary=10), response(response_id=2, submitted_at=d1),
    ], RESPONSES_SCHEMA)
    uploaded = spark.createDataFrame([
        (7, 3, *response(response_id=1, submitted_at=d2, salary=11, job_title="a")),
        (7, 2, *response(response_id=1, submitted_at=d2, salary=10, job_title="A")),
        (7, 4, *response(response_id=1, submitted_at=d3, salary=11, job_title="a")),
        (7, 5, *response(submitted_at=d3)),
    ], UPLOADED)
    history = write_history(table, uploaded, str(tmp_path / "first"))
    got = history.orderBy("response_id", "version").select(
        "response_id", "version", "submitted_at", "valid_to", "line_no", "changed")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, None, d2, None, None), (1, 2, d2, d2, None, ["job_title"]), (1, 3, d2, d2, 2, []),
        (1, 4, d2, d3, 3, ["job_title", "salary"]), (1, 5, d3, None, 4, []), (2, 1, d1, None, None, None),
    ]
    again = write_history(history, uploaded, str(tmp_path / "second"))
    assert rows(again) == rows(history)
    last = history.filter("valid_to IS NULL").select(*RESPONSE_COLUMNS)
    assert rows(last) == rows(merge_versions(table, uploaded))
