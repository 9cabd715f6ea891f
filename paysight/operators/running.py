"""Exact percentiles at the end of every period, from what changed in each.

A report for each of many months would otherwise sort the whole history once a
month. Here values are dealt into parts of about equal size, and the parts are
counted for all periods at once. Only the part that holds a percentile is then
opened, for the periods that need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.session import written

PARTS = 64


def running_percentiles(
    changes: DataFrame, by: Sequence[str], value: str, n_periods: int, shares: Sequence[float], parts: int = PARTS
) -> DataFrame:
    """``by``, ``period``, ``n_values`` and ``percentiles`` for every period in which a group has values.

    ``changes`` says how many rows with a ``value`` enter a group in a
    ``period``, from 0 on: ``n``, negative for rows that leave. No column may be
    NULL. Equal to ``percentile`` over the values present at each period's end.
    """
    by = list(by)
    splits = F.percentile_approx(value, F.array(*(F.lit(k / parts) for k in range(1, parts))), F.lit(20 * parts))
    splits = written(changes.groupBy(*by).agg(splits.alias("splits")), "splits")
    cells = changes.join(splits, by) if by else changes.crossJoin(F.broadcast(splits))
    part = F.size(F.filter("splits", lambda split: split < F.col(value))).alias("part")
    cells = written(cells.select(*by, part, value, F.col("period").cast("int").alias("period"), "n"), "changes")

    counts = cells.groupBy(*by, "part", "period").agg(F.sum("n").alias("n"))
    every = F.explode(F.sequence(F.lit(0), F.lit(n_periods - 1))).alias("period")
    grid = cells.select(*by, "part").distinct().select(*by, "part", every, F.lit(0).cast("long").alias("n"))
    counts = grid.unionByName(counts).groupBy(*by, "part", "period").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy(*by, "part").orderBy("period")
    present = counts.select(*by, "part", "period", F.sum("n").over(so_far).alias("n"))
    whole = Window.partitionBy(*by, "period")
    lower = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    present = present.select(
        "*", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("n_values")
    )

    def position(share: float) -> Column:
        return F.lit(float(share)) * (F.col("n_values") - 1)

    ranks = [rank(position(share)) for share in shares for rank in (F.floor, F.ceil)]
    holds = F.lit(False)
    for rank in ranks:
        holds = holds | ((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")))
    wanted = present.filter("n_values > 0 AND n > 0").filter(holds)
    wanted = wanted.select(*by, "part", F.col("period").alias("end"), "before", "n_values")

    inside = cells.join(written(wanted, "parts"), [*by, "part"]).filter(F.col("period") <= F.col("end"))
    inside = inside.groupBy(*by, "end", "part", "before", "n_values", value).agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy(*by, "end", "part").orderBy(value)
    inside = inside.filter("n > 0").withColumn("above", F.col("before") + F.sum("n").over(up_to))
    # The value at a rank is the first with more values up to it than the rank.
    found = [F.min(F.when(F.col("above") > rank, F.col(value))).cast("double").alias(f"at{k}") for k, rank in enumerate(ranks)]
    found = inside.groupBy(*by, F.col("end").alias("period"), "n_values").agg(*found)

    def interpolated(k: int, share: float) -> Column:
        low, high, at = F.col(f"at{2 * k}"), F.col(f"at{2 * k + 1}"), position(share)
        between = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
        return F.when(low == high, low).otherwise(between)

    percentiles = F.array(*(interpolated(k, share) for k, share in enumerate(shares)))
    return found.select(*by, "period", "n_values", percentiles.alias("percentiles"))
