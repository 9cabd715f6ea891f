"""Column functions: keyword classes, labels, display amounts, histogram edges, search."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysight.functions.classify import classify_keywords, rules_from_rows, rules_from_table
from paysight.functions.labels import decode, encode, encode_values, format_amount, label_dict
from paysight.operators.summaries import histogram, kpi_summary
from paysight.sources.tables import read_code_labels, read_title_rules


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "title, category",
    [
        ("Retail Analyst", "AI"),
        ("Email Campaign Analyst", "AI"),
        ("HTML Developer", "AI"),
        ("DATA ENGINEER", "Data Engineer"),
        ("Data  Engineer", "Engineer"),
        ("Engineering Director", "Director"),
        ("Datenanalyst", "Data Analyst"),
        ("Chef de projet IA", "Autre"),
        ("Statistician", "Autre"),
        (None, None),
    ],
)
def test_keyword_classes(spark, tables, title, category):
    rules = rules_from_table(read_title_rules(spark, tables))
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(classify_keywords("t", rules)).first()[0] == category


def test_labels_decode_and_encode(spark, tables):
    labels = read_code_labels(spark, tables)
    exp = label_dict(labels, "experience_level")
    remote = label_dict(labels, "remote_ratio")
    df = spark.createDataFrame([("SE", 50), ("ZZ", 25), (None, None), ("se", 0)], "e string, r int")
    out = df.select(decode("e", exp).alias("e"), decode("r", remote).alias("r")).collect()
    assert [tuple(r) for r in out] == [("Senior", "Hybride"), ("ZZ", "25"), (None, None), ("se", "Présentiel")]
    back = spark.createDataFrame([("Senior",), ("ZZ",)], "l string").select(encode("l", exp)).collect()
    assert [r[0] for r in back] == ["SE", "ZZ"]
    assert encode_values(["Exec", "EN", "nope"], exp) == ["EX", "EN", "nope"]
    assert encode_values(None, exp) is None


@pytest.mark.parametrize(
    "value, text",
    [(125894.45, "125,894"), (1234.5, "1,235"), (999.0, "999"), (0.0, "0"), (None, None), (2.5, "3")],
)
def test_display_amounts(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_amount("v")).first()[0] == text


def test_histogram_closes_last_bin_and_counts_every_value(spark):
    values = [0, 4999, 5000, 199999, 200000, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    bins = {r.bin_start: r.n_values for r in histogram(df, "v").collect()}
    assert bins == {0.0: 2, 5000.0: 1, 195000.0: 2}


def test_per_group_histograms_pick_their_own_bins(spark):
    df = spark.createDataFrame([("a", 50000), ("a", 50000), ("b", 0), ("b", 200000)], "g string, v bigint")
    got = sorted(tuple(r) for r in histogram(df, "v", by=["g"]).collect())
    assert got == [("a", 50000.0, 52000.0, 2), ("b", 0.0, 5000.0, 1), ("b", 195000.0, 200000.0, 1)]


def test_kpis_truncate_and_fall_back_to_zero(spark):
    df = spark.createDataFrame([("a", 10), ("b", 11)], "c string, v bigint")
    r = kpi_summary(df, "v", ["c"]).first()
    assert (r.mean_usd, r.median_usd, r.min_usd, r.max_usd, r._n_c) == (10, 10, 10, 11, 2)
    empty = kpi_summary(df.limit(0), "v", ["c"]).first()
    assert (empty.mean_usd, empty.median_usd, empty._n_c) == (0, 0, 0)
    nulls = kpi_summary(spark.createDataFrame([("a", None)], "c string, v bigint"), "v", ["c"]).first()
    assert (nulls.mean_usd, nulls.max_usd, nulls._n_c) == (0, 0, 1)


def test_many_rules_and_labels(spark):
    rules = rules_from_rows([(i, f"word{i:05}", f"class {i}") for i in range(10_001)] + [(10_001, None, "other")])
    titles = spark.createDataFrame([("A Word10000",), ("word00007 word00003",), ("none",), (None,)], "t string")
    got = [r[0] for r in titles.select(classify_keywords("t", rules)).collect()]
    assert got == ["class 10000", "class 3", "other", None]
    labels = {str(i): f"label {i}" for i in range(10_001)}
    codes = spark.createDataFrame([(0,), (10_000,), (10_001,)], "c int")
    assert [r[0] for r in codes.select(decode("c", labels)).collect()] == ["label 0", "label 10000", "10001"]
