"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.schema import RESPONSES_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """salary_responses with its declared schema."""
    return read_table(spark, root, "salary_responses", RESPONSES_SCHEMA)


def read_title_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_rules")


def read_code_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_labels")


def read_country_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_codes")


def read_saved_views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_views")


def read_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_lines")
