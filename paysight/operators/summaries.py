"""Aggregates over a measure: KPIs, grouped means, shares, top-k, histograms.

All are single ``groupBy().agg()`` plans with partial aggregation, so each
map task ships one small row per group. Exact medians use ``percentile``,
whose partial state is a value -> count map: memory grows with the distinct
values of a group, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.histogram import bin_start_col, edges_cols, edges_value

AMOUNT_KPIS = ["mean_usd", "median_usd", "min_usd", "max_usd"]


def _truncated(c: Column) -> Column:
    """Truncate toward zero to a whole number; 0 when NULL."""
    return F.coalesce(c.cast("long"), F.lit(0).cast("long"))


def amount_aggs(value: str, approx_accuracy: int | None = None) -> list[Column]:
    v = F.col(value)
    if approx_accuracy is None:
        median = F.percentile(v, F.lit(0.5))
    else:
        median = F.percentile_approx(v, F.lit(0.5), approx_accuracy)
    return [
        F.avg(v).alias("_mean"),
        median.alias("_median"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    ]


def amount_columns() -> list[Column]:
    return [
        _truncated(F.col("_mean")).alias("mean_usd"),
        _truncated(F.col("_median")).alias("median_usd"),
        _truncated(F.col("_min")).alias("min_usd"),
        _truncated(F.col("_max")).alias("max_usd"),
    ]


def approx_distinct(name: str, sketch_bits: int) -> Column:
    """Approximate number of distinct values, from a HyperLogLog sketch of
    ``2 ** sketch_bits`` cells at most. Few values are kept and counted exactly."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(name), F.lit(sketch_bits)))


def kpi_summary(
    df: DataFrame,
    value: str,
    distinct: Sequence[str],
    by: Sequence[str] = (),
    approx_accuracy: int | None = None,
    sketch_bits: int | None = None,
) -> DataFrame:
    """Mean, median, min and max of ``value`` (truncated, 0 when there is no
    value) and the distinct counts of ``distinct`` columns, per ``by`` group.

    With no ``by`` the result is one row, also for empty input. ``approx_accuracy``
    switches the median to ``percentile_approx``, ``sketch_bits`` the distinct
    counts to sketches of that size.
    """
    counts = []
    for name in distinct:
        if sketch_bits is None:
            counts.append(F.count_distinct(F.col(name)).alias(f"_n_{name}"))
        else:
            counts.append(approx_distinct(name, sketch_bits).alias(f"_n_{name}"))
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(*amount_aggs(value, approx_accuracy), *counts)
    return agg.select(
        *by,
        *amount_columns(),
        *[F.coalesce(F.col(f"_n_{n}"), F.lit(0)).cast("long").alias(f"_n_{n}") for n in distinct],
    )


def group_mean(
    df: DataFrame, by: Sequence[str], value: str, mean_name: str = "mean_usd"
) -> DataFrame:
    """Per group: ``n_rows``, ``n_values`` (non-NULL) and the mean of ``value``."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col(value)).alias("n_values"),
        F.avg(F.col(value)).alias(mean_name),
    )


def with_share(
    df: DataFrame, count_col: str = "n_rows", within: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add ``count / sum(count)`` over rows sharing the ``within`` columns.

    Meant for aggregated results (one row per group), never raw rows.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(count_col)).over(w)
    return df.withColumn(name, F.col(count_col).cast("double") / total)


def top_k(
    df: DataFrame,
    key: str,
    metric: str,
    k: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the ``k`` rows per partition with the largest ``metric`` (NULL last,
    ties by ``key`` ascending) and number them 1..k in ``rank``.

    ``row_number() <= k`` lets the planner insert a per-partition group limit
    before the shuffle, so at most ``k`` rows per group and map task move.
    """
    w = Window.partitionBy(*partition_by).orderBy(
        F.col(metric).desc_nulls_last(), F.col(key).asc()
    )
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def _rows(times: str | None) -> Column:
    return F.count(F.lit(1)) if times is None else F.sum(times)


def histogram(
    df: DataFrame, value: str, maxbins: int = 40, by: Sequence[str] = (), times: str | None = None
) -> DataFrame:
    """Round-edged histogram of the non-NULL ``value``s, bins chosen per group.

    ``times`` names a column with how many equal rows each row stands for.

    Output ``by``, ``bin_start``, ``bin_end``, ``n_values`` for non-empty bins.
    Per-group minimum and maximum come from one aggregation joined back on the
    group key. Without groups the two scalars are read on the driver.
    """
    values = df.filter(F.col(value).isNotNull())
    if not by:
        row = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
        if row is None or row["lo"] is None:
            return _empty_bins(df, by)
        return shared_histogram(df, value, float(row["lo"]), float(row["hi"]), maxbins, by, times)
    counts = values.groupBy(*by, value).agg(_rows(times).alias("_n"))
    stats = counts.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    step, start, stop = edges_cols(F.col("_lo"), F.col("_hi"), maxbins)
    stats = stats.select(
        *by, step.alias("_step"), start.alias("_start"), stop.alias("_stop")
    )
    joined = counts.join(stats, on=list(by), how="inner")
    b = bin_start_col(F.col(value), F.col("_step"), F.col("_start"), F.col("_stop"))
    return (
        joined.withColumn("bin_start", b)
        .groupBy(*by, "bin_start", "_step")
        .agg(F.sum("_n").alias("n_values"))
        .select(
            *by,
            F.col("bin_start").cast("double").alias("bin_start"),
            (F.col("bin_start") + F.col("_step")).cast("double").alias("bin_end"),
            F.col("n_values").cast("long").alias("n_values"),
        )
    )


def shared_histogram(
    df: DataFrame,
    value: str,
    lo: float,
    hi: float,
    maxbins: int = 40,
    by: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """Histogram on one set of bins chosen from ``lo``/``hi``, counted per group."""
    step, start, stop = edges_value(lo, hi, maxbins)
    b = bin_start_col(F.col(value), F.lit(step), F.lit(start), F.lit(stop))
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, b.alias("bin_start"))
        .agg(_rows(times).alias("n_values"))
        .select(
            *by,
            F.col("bin_start").cast("double").alias("bin_start"),
            (F.col("bin_start") + F.lit(step)).cast("double").alias("bin_end"),
            F.col("n_values").cast("long").alias("n_values"),
        )
    )


def _empty_bins(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.limit(0).select(
        *by,
        F.lit(None).cast("double").alias("bin_start"),
        F.lit(None).cast("double").alias("bin_end"),
        F.lit(None).cast("long").alias("n_values"),
    )
