"""Exact percentiles of groups with any number of distinct values.

``percentile`` keeps every distinct value of a group in the memory of one task.
Here each wanted value is searched for instead: its range is cut into bins, the
rows in each bin are counted, and the search goes on in the bin that holds it.
A pass reads only values still in some range, and three or four passes settle
even groups with billions of values. No task holds more than the bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.session import written

BINS = 1_000


def _same_group(by: Sequence[str], a: str, b: str) -> Column:
    same = F.lit(True)
    for c in by:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def values_at_ranks(counts: DataFrame, ranks: DataFrame, by: Sequence[str], value: str, bins: int = BINS) -> DataFrame:
    """``by``, ``rank`` and ``found``, the value at each 0-based rank of a group.

    ``counts`` has how often, ``n``, each ``value`` occurs in a group; ``ranks``
    has the ranks to find with ``low`` and ``high``, the group's extremes.
    """
    open_ = written(ranks.select(*by, "rank", "low", "high", F.lit(0).cast("long").alias("before")), "ranges")
    found = []
    while True:
        done = F.col("low") == F.col("high")
        found.append(open_.filter(done).select(*by, "rank", F.col("low").alias("found")))
        open_ = open_.filter(~done)
        if open_.isEmpty():
            break
        inside = counts.alias("c").join(
            open_.alias("r"), _same_group(by, "c", "r") & F.col(f"c.{value}").between(F.col("r.low"), F.col("r.high"))
        )
        v, low, high = (F.col(c).cast("double") for c in (f"c.{value}", "r.low", "r.high"))
        share = (v - low) / F.nullif(high - low, F.lit(0.0))
        # The extremes of a range are always in different bins, so it gets smaller.
        bin_ = F.when(F.col(f"c.{value}") == F.col("r.low"), 0).when(F.col(f"c.{value}") == F.col("r.high"), bins)
        bin_ = bin_.otherwise(F.coalesce(F.least(F.floor(share * (bins - 1)), F.lit(bins - 2)) + 1, F.lit(1)))
        binned = inside.select(*(F.col(f"r.{c}") for c in (*by, "rank", "before")), bin_.alias("bin"), f"c.{value}", "c.n")
        binned = binned.groupBy(*by, "rank", "before", "bin").agg(
            F.min(value).alias("low"), F.max(value).alias("high"), F.sum("n").alias("n")
        )
        earlier = Window.partitionBy(*by, "rank").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        binned = binned.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        holds = (F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("n"))
        open_ = written(binned.filter(holds).select(*by, "rank", "low", "high", "before"), "ranges")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def selected_percentiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Per group: ``n_values`` (not NULL) and ``percentiles``, an array of doubles.

    Equal to ``percentile(value, shares)``, interpolation included. Groups
    without values have 0 and NULL.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts, "values")
    is_value = F.col(value).isNotNull()
    groups = counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(is_value, F.col("n"))), F.lit(0)).alias("n_values"),
        F.min(value).alias("low"), F.max(value).alias("high"),
    )
    groups = written(groups, "groups")
    wanted = groups.filter("n_values > 0").select("*", F.explode(F.array(*map(F.lit, shares))).alias("share"))
    position = F.col("share") * (F.col("n_values") - 1)
    ranks = wanted.select("*", F.explode(F.array(F.floor(position), F.ceil(position))).alias("rank"))
    ranks = ranks.select(*by, "rank", "low", "high").distinct()
    found = written(values_at_ranks(counts.filter(is_value), ranks, by, value), "ranks")

    at = F.map_from_entries(F.collect_list(F.struct("rank", F.col("found").cast("double"))))
    found = found.groupBy(*by).agg(at.alias("at"))

    def interpolated(share: float) -> Column:
        position = F.lit(share) * (F.col("g.n_values") - 1)
        below, above = F.floor(position), F.ceil(position)
        low, high = F.col("f.at")[below], F.col("f.at")[above]
        return F.when((below == above) | (low == high), low).otherwise(
            (above - position) * low + (position - below) * high
        )

    joined = groups.alias("g").join(found.alias("f"), _same_group(by, "g", "f"), "left")
    values = F.when(F.col("g.n_values") > 0, F.array(*map(interpolated, shares)))
    return joined.select(*(f"g.{c}" for c in by), "g.n_values", values.alias("percentiles"))
