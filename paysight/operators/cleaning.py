"""Row cleaning: renames, required fields, interquartile outlier fences and
null-safe exclusions.

Outlier fences are computed per group with one aggregation (partial
aggregation on the map side, one small row per group after the shuffle),
written to a table in the shared folder and joined on the group key. Spark
knows the size of that table: it broadcasts a small one, so that the rows stay
where they are, and splits hot groups when it has to shuffle for a large one.
A window over the group would instead put each group's rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.operators.selection import selected_percentiles
from paysight.session import written

FENCE_COLUMNS = ["n_values", "q1", "q3", "lower", "upper"]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns that exist; absent ones are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any required column."""
    return df.dropna(how="any", subset=list(required))


def quartile_expr(value: str, approx_accuracy: int | None) -> Column:
    """Exact, linearly interpolated quartiles, or approximate ones."""
    qs = F.array(F.lit(0.25), F.lit(0.75))
    if approx_accuracy is None:
        return F.percentile(F.col(value), qs)
    return F.percentile_approx(F.col(value), qs, approx_accuracy)


def iqr_fences(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    k: float = 1.5,
    min_count: int = 3,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Per-group quartiles and inclusive fences ``q1 - k*iqr``, ``q3 + k*iqr``.

    Output columns: ``by``, ``n_values`` (non-NULL values), ``q1``, ``q3``,
    ``lower``, ``upper``. Groups with fewer than ``min_count`` values get NULL
    quartiles and fences: they pass whole. ``approx_accuracy`` switches to
    ``percentile_approx`` with bounded memory per group.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.col(value)).alias("n_values"),
        quartile_expr(value, approx_accuracy).alias("_q"),
    )
    return fences_of_quartiles(agg, by, k, min_count)


def iqr_fences_by_selection(
    df: DataFrame, by: Sequence[str], value: str, k: float = 1.5, min_count: int = 3
) -> DataFrame:
    """The same exact fences as :func:`iqr_fences`, for groups with very many distinct values.

    The quartiles are searched for in several passes, so no task has to hold a
    group's values. It computes at once.
    """
    found = selected_percentiles(df, by, value, [0.25, 0.75])
    return fences_of_quartiles(found.withColumnRenamed("percentiles", "_q"), by, k, min_count)


def fences_of_quartiles(quartiles: DataFrame, by: Sequence[str], k: float, min_count: int) -> DataFrame:
    """Fences from ``n_values`` and ``_q``, an array of the first and third quartile."""
    enough = F.col("n_values") >= F.lit(min_count)
    q1 = F.when(enough, F.col("_q")[0].cast("double"))
    q3 = F.when(enough, F.col("_q")[1].cast("double"))
    return (
        quartiles.withColumn("q1", q1)
        .withColumn("q3", q3)
        .withColumn("lower", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
        .withColumn("upper", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
        .select(*by, *FENCE_COLUMNS)
    )


def fence_reason(value: Column) -> Column:
    """Why a row leaves its group's fences, NULL when it stays.

    Expects ``n_values``, ``lower`` and ``upper`` from :func:`iqr_fences`.
    ``'null'`` is a NULL measure in a fenced group.
    """
    fenced = F.col("lower").isNotNull()
    return (
        F.when(~fenced, F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("null"))
        .when(value < F.col("lower"), F.lit("low"))
        .when(value > F.col("upper"), F.lit("high"))
    )


def with_fence_reason(
    df: DataFrame, fences: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """``df`` with its group's fence columns and a ``reason`` column.

    Computes the fences at once and writes them to the shared folder.
    """
    joined = df.join(written(fences, "fences"), on=list(by), how="left")
    return joined.withColumn("reason", fence_reason(F.col(value)))


def iqr_outlier_filter(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    k: float = 1.5,
    min_count: int = 3,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Keep rows inside their group's inclusive fences, in one pass.

    Groups with fewer than ``min_count`` non-NULL values keep every row, NULL
    measures included; elsewhere a NULL measure is dropped. The output is a
    sub-multiset of the input with the input's columns.
    """
    fences = iqr_fences(df, by, value, k, min_count, approx_accuracy)
    marked = with_fence_reason(df, fences, by, value)
    return marked.filter(F.col("reason").isNull()).select(*df.columns)


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Remove rows whose column equals one of ``values``; NULL stays."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def exclude_matching(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Remove rows matching every ``column == value`` pair, null-safely.

    A NULL never equals a non-NULL value, so such a row stays.
    """
    hit = F.lit(True)
    for column, value in conditions.items():
        hit = hit & F.col(column).eqNullSafe(F.lit(value))
    return df.filter(~hit)
