"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["salary_responses", "upload_lines", "saved_views", "country_codes", "title_rules", "code_labels"]


def norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(norm_value(x) for x in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w)
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:3]


def rows(df) -> list[tuple]:
    """Sorted plain tuples of a small Spark result."""
    return rows_of(df.toPandas())
