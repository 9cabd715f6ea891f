"""Streams that keep the cleaned rows and the headline figures current.

Fences depend on every value of a country, so one new row may change which
earlier rows of its country survive. The job therefore keeps every received
(loaded, faceted) row in a *store* partitioned by a hash bucket of the
country and by batch, and after each batch recomputes the cleaned rows of
the buckets the batch touched, from all their stored rows, appending a new
version of exactly those buckets of the cleaned table. Buckets the batch did not touch keep
their rows, so a batch costs the rows of its countries, not the whole table.

For the headline figures each bucket also keeps a small summary: a
value -> count table of its cleaned salaries and its distinct countries,
titles and categories. The figures are aggregated from the summaries, never
from the cleaned rows; the exact median comes from ``percentile`` with
frequencies.

The world map has one row per country, so each bucket keeps its own part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysight.functions.classify import KeywordRules
from paysight.operators.cleaning import fences_of_quartiles, with_fence_reason
from paysight.operators.counts import amounts_of_counts
from paysight.operators.lookup import iso3_enrich
from paysight.operators.summaries import amount_columns
from paysight.plans.salaries import (
    ALL, FENCE_K, FENCE_MIN_VALUES, add_category, apply_exclusions, clean_selected, load_salaries, select_rows,
)
from paysight.schema import CATEGORY, CLEANED_COLUMNS, CLEANED_SCHEMA, COUNTRY, MEASURE
from paysight.session import written
from paysight.streaming.responses import start_query
from paysight.streaming.sources import response_stream
from paysight.streaming.tables import (
    BUCKET,
    append_bucket_versions,
    append_version,
    bucket_ids,
    bucket_of,
    new_run_id,
    read_buckets,
    read_log,
    read_result,
)

DEFAULT_BUCKETS = 64
# Distinct-count figure -> the column whose distinct values it counts.
KEY_KINDS = {"n_countries": COUNTRY, "n_titles": "job_title", "n_categories": CATEGORY}


class CleaningTables:
    """Folder layout of one cleaning stream."""

    def __init__(self, out_dir: str):
        self.store = f"{out_dir}/store"
        self.cleaned = f"{out_dir}/cleaned"
        self.values = f"{out_dir}/value_counts"
        self.keys = f"{out_dir}/distinct_keys"
        self.kpis = f"{out_dir}/kpis"
        self.map = f"{out_dir}/map"


def refresh_cleaned(
    batch: DataFrame, batch_id: int, run_id: str, tables: CleaningTables, rules: KeywordRules,
    n_buckets: int, with_kpis: bool, country_codes: DataFrame | None = None, with_rows: bool = True,
) -> None:
    spark = batch.sparkSession
    faceted = select_rows(load_salaries(batch), ALL).withColumn(BUCKET, bucket_of([COUNTRY], n_buckets))
    if not with_rows:
        faceted = faceted.groupBy(BUCKET, COUNTRY, "job_title", MEASURE).agg(F.count(F.lit(1)).alias("n"))
    append_version(faceted, tables.store, batch_id, run_id, partition_by=[BUCKET])
    arrived = read_log(spark, tables.store, batch_id)
    # Nothing is stored as long as no row passes loading.
    touched = bucket_ids(arrived, n_buckets) if arrived is not None else []
    if touched:
        rows = read_log(spark, tables.store, buckets=touched)
        if with_rows:
            cleaned = clean_selected(rows, rules).select(*CLEANED_COLUMNS, BUCKET)
            append_bucket_versions(cleaned, touched, tables.cleaned, batch_id, run_id)
            fresh = read_buckets(spark, tables.cleaned, touched, keep_bucket=True).withColumn("n", F.lit(1))
        else:
            fresh = written(clean_counts(rows), "counts")
        if country_codes is not None:
            amounts = amounts_of_counts(MEASURE)
            means = fresh.groupBy(BUCKET, COUNTRY).agg(amounts["mean"].alias("mean_usd"))
            append_bucket_versions(iso3_enrich(means, COUNTRY, country_codes), touched, tables.map, batch_id, run_id)
        if with_kpis:
            values = (
                fresh.filter(F.col(MEASURE).isNotNull())
                .groupBy(BUCKET, MEASURE)
                .agg(F.sum("n").alias("n"))
            )
            append_bucket_versions(values, touched, tables.values, batch_id, run_id)
            kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("key")) for k, c in KEY_KINDS.items()])
            titles = add_category(fresh.select(BUCKET, COUNTRY, "job_title").distinct(), rules)
            keys = (
                titles.select(BUCKET, F.explode(kinds).alias("k"))
                .select(BUCKET, "k.kind", "k.key")
                .filter(F.col("key").isNotNull())
                .distinct()
            )
            append_bucket_versions(keys, touched, tables.keys, batch_id, run_id)
    if with_kpis:
        figures = kpis_from_summaries(read_buckets(spark, tables.values), read_buckets(spark, tables.keys), spark)
        append_version(figures, tables.kpis, batch_id, run_id)


def clean_counts(counts: DataFrame) -> DataFrame:
    """The counted rows that outlier fences and exclusions leave; each stands for ``n`` equal rows."""
    by, value = [BUCKET, COUNTRY], F.col(MEASURE)
    quartiles = counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)), F.col("n")).alias("_q"),
    )
    fences = fences_of_quartiles(quartiles, by, FENCE_K, FENCE_MIN_VALUES)
    kept = with_fence_reason(counts, fences, by, MEASURE).filter("reason IS NULL")
    return apply_exclusions(kept.select(*by, "job_title", MEASURE, "n"))


def kpis_from_summaries(values: DataFrame | None, keys: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The seven headline figures from per-bucket value counts and distinct keys."""
    if values is None:
        values = spark.createDataFrame([], f"{MEASURE} bigint, n bigint")
    if keys is None:
        keys = spark.createDataFrame([], "kind string, key string")
    v, n = F.col(MEASURE), F.col("n")
    amounts = values.agg(
        (F.sum(v.cast("decimal(38,0)") * n) / F.sum(n)).alias("_mean"),
        F.percentile(v, F.lit(0.5), n).alias("_median"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    ).select(*amount_columns())
    counts = keys.agg(
        *[F.count_distinct(F.when(F.col("kind") == k, F.col("key"))).alias(k) for k in KEY_KINDS]
    )
    return amounts.crossJoin(counts).select(
        *[F.col(c).cast("long").alias(c) for c in
          ["mean_usd", "median_usd", "min_usd", "max_usd", "n_countries", "n_titles", "n_categories"]]
    )


def start_clean_salaries(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, rules: KeywordRules,
    max_files: int | None = None, available_now: bool = True,
    n_buckets: int = DEFAULT_BUCKETS, with_kpis: bool = False, country_codes: DataFrame | None = None,
    with_rows: bool = True,
) -> StreamingQuery:
    """Maintain the cleaned rows under ``out_dir`` as responses arrive in ``source``.

    ``with_kpis`` adds the headline figures, ``country_codes`` the world map.
    Without ``with_rows`` only these are kept, from counts of equal salaries; no
    row is stored. Don't change it for a stream that has already started.
    """
    tables = CleaningTables(out_dir)
    run_id = new_run_id()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_cleaned(batch, batch_id, run_id, tables, rules, n_buckets, with_kpis, country_codes, with_rows)

    writer = response_stream(spark, source, max_files).writeStream.foreachBatch(refresh)
    return start_query(writer, checkpoint, available_now)


def read_cleaned_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned rows so far; none before the first row that passes loading."""
    table = read_buckets(spark, CleaningTables(out_dir).cleaned)
    if table is None:
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return table.select(*CLEANED_COLUMNS)


def read_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, CleaningTables(out_dir).kpis)


def read_country_map(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mean cleaned salary and alpha-3 code of every country so far."""
    table = read_buckets(spark, CleaningTables(out_dir).map)
    if table is None:
        return spark.createDataFrame([], f"{COUNTRY} string, iso_alpha string, mean_usd double")
    return table.select(COUNTRY, "iso_alpha", "mean_usd")
