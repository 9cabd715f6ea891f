"""Parsing uploaded CSV lines, refusing bad ones, and merging new versions."""

import datetime as dt
import re

from pyspark.sql import functions as F

from paysight.plans.uploads import merge_versions, parse_uploads
from paysight.schema import RESPONSE_COLUMNS, RESPONSES_SCHEMA

AT = dt.datetime(2025, 6, 1, 12, 0, 0)
STANDARD = ",".join(c for c in RESPONSE_COLUMNS if c != "ingested_at")
SHORT = "response_id,submitted_at,work_year,experience_level,employment_type,job_title,salary,salary_currency,salary_in_usd,employee_residence,company_location"

# Made-up upload lines: one standard file, one with shuffled and missing columns.
LINES = [
    (1, 1, STANDARD),
    (1, 2, '7,2024-05-01 10:00:00,2024,SE,FT,"Engineer, Data",100,USD,100,US,0,US,M'),
    (1, 3, '8,2024-05-01 10:00:00,2024,SE,FT,"Say ""hi""",100,USD,95k,US,0,US,M'),
    (1, 4, "   "),
    (1, 5, "9,2024-02-30 10:00:00,2024,SE,FT,T,100,USD,100,US,0,US,M"),
    (1, 6, "10,2024-05-01 10:00:00,2024,SE"),
    (1, 7, '11,2024-05-01 10:00:00,,,FT," padded ",100,USD,,,50,US,'),
    (1, 8, '7,2024-05-01 10:00:00,2024,SE,FT,"Engineer, Data",100,USD,100,US,0,US,M'),
    (2, 1, SHORT),
    (2, 2, "12,2023-01-01 00:00:00,2023,MI,FT,Analyst,5,EUR,6,FR,FR"),
    (2, 3, "x,2023-01-01 00:00:00,2023,MI,FT,Analyst,5,EUR,n/a,FR,FR"),
]


def lines_df(spark):
    return spark.createDataFrame(
        [(u, n, line, AT) for u, n, line in LINES],
        "upload_id bigint, line_no int, line string, received_at timestamp_ntz",
    )


def test_good_rows_and_reasons(spark):
    good, bad = parse_uploads(lines_df(spark))
    got = {(r.upload_id, r.line_no): r for r in good.collect()}
    assert sorted(got) == [(1, 2), (1, 7), (1, 8), (2, 2)]
    assert got[(1, 2)].job_title == "Engineer, Data" and got[(1, 2)].salary_in_usd == 100
    assert got[(1, 7)].job_title == " padded " and got[(1, 7)].work_year is None
    assert got[(1, 7)].company_size is None and got[(1, 7)].remote_ratio == 50
    assert got[(2, 2)].remote_ratio is None and got[(2, 2)].company_size is None
    assert got[(2, 2)].ingested_at == AT
    assert got[(1, 2)].submitted_at == dt.datetime(2024, 5, 1, 10, 0, 0)
    reasons = {(r.upload_id, r.line_no): r.reason for r in bad.collect()}
    assert reasons == {
        (1, 3): "bad_value:salary_in_usd",
        (1, 5): "bad_value:submitted_at",
        (1, 6): "field_count",
        (2, 3): "bad_value:response_id",
    }


def test_every_data_line_lands_once(spark):
    good, bad = parse_uploads(lines_df(spark))
    data_lines = [(u, n) for u, n, line in LINES if n != 1 and line.strip()]
    seen = [(r.upload_id, r.line_no) for r in good.select("upload_id", "line_no").collect()]
    seen += [(r.upload_id, r.line_no) for r in bad.select("upload_id", "line_no").collect()]
    assert sorted(seen) == sorted(data_lines)


def _response(rid, submitted, usd, ingested=AT):
    row = dict.fromkeys(RESPONSE_COLUMNS)
    row.update(response_id=rid, submitted_at=submitted, ingested_at=ingested, salary_in_usd=usd)
    return tuple(row[c] for c in RESPONSE_COLUMNS)


def test_newest_version_wins_and_merge_is_idempotent(spark):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    current = spark.createDataFrame(
        [_response(1, d1, 10), _response(2, d2, 20), _response(3, d1, 30)], RESPONSES_SCHEMA
    )
    later = dt.datetime(2025, 1, 1)
    up_rows = [
        (5, 1) + _response(1, d2, 11, later),
        (5, 2) + _response(2, d2, 21, later),
        (6, 1) + _response(2, d2, 22, later),
        (6, 2) + _response(3, dt.datetime(2023, 1, 1), 31, later),
    ]
    uploaded = spark.createDataFrame(
        up_rows, "upload_id bigint, line_no int, " + RESPONSES_SCHEMA.simpleString()[7:-1].replace(":", " ")
    )
    merged = merge_versions(current, uploaded)
    got = {r.response_id: r.salary_in_usd for r in merged.collect()}
    assert got == {1: 11, 2: 22, 3: 30}
    again = merge_versions(merged, uploaded)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert merged.columns == RESPONSE_COLUMNS
    assert merged.filter(F.col("response_id") == 1).first().ingested_at == later


def test_quoted_empty_fields_are_null(spark):
    # A made-up line whose text and number fields are quoted and empty.
    line = '7,2024-05-01 10:00:00,"",SE,FT,"",100,USD,"",US,0,US,M'
    lines = spark.createDataFrame([(1, 1, STANDARD, AT), (1, 2, line, AT)], lines_df(spark).schema)
    good, bad = parse_uploads(lines)
    row = good.first()
    assert (row.work_year, row.job_title, row.salary_in_usd, row.salary) == (None, None, None, 100)
    assert bad.count() == 0


def test_lines_are_parsed_once_by_all_tasks(spark):
    """A filter on the reason doesn't repeat the parse, and one file of lines keeps all tasks busy."""
    refused = parse_uploads(lines_df(spark).coalesce(1))[1]
    plan = refused._jdf.queryExecution().optimizedPlan().toString()
    # Once for the header, once for the line.
    assert plan.count("regexp_extract_all") == 2
    dealt = re.search(r"RepartitionByExpression \[upload_id.*\], ([0-9]+)", plan)
    assert int(dealt[1]) >= spark.sparkContext.defaultParallelism
