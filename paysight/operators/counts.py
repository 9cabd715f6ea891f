"""Count cubes: how often each value occurs in each group, for many groupings at once.

One pass over the rows counts the values of a measure for every grouping that a
report needs. Means, medians, distinct groups and histograms are then read from
the counts, whose number grows with the distinct values and not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.session import written


def amounts_of_counts(value: str, n: str = "n") -> dict[str, Column]:
    """Aggregates over rows that stand for ``n`` equal rows each.

    ``n_rows``, ``n_values`` (not NULL), and ``mean``, exact ``median``, ``min``
    and ``max``, which are NULL without values.
    """
    v, times = F.col(value), F.col(n)
    n_values = F.coalesce(F.sum(F.when(v.isNotNull(), times)), F.lit(0))
    return {
        "n_rows": F.sum(times),
        "n_values": n_values,
        "mean": F.sum(v.cast("double") * times) / F.nullif(n_values, F.lit(0)),
        "median": F.percentile(v, F.lit(0.5), times),
        "min": F.min(v),
        "max": F.max(v),
    }


@dataclass(frozen=True)
class CountCube:
    """A stored table of counts ``n`` by ``grouping``, the grouping's columns and ``value``.

    Columns outside a row's grouping are NULL.
    """

    table: DataFrame
    columns: tuple[str, ...]
    groupings: tuple[tuple[str, ...], ...]
    value: str

    def place(self, *by: str) -> int:
        """The number of the first grouping that has all columns ``by``."""
        return next(k for k, own in enumerate(self.groupings) if set(by) <= set(own))

    def counts(self, *by: str) -> DataFrame:
        """Counts ``n`` of each ``value`` within groups of ``by``.

        They can be more than one row for the same group and value, so sum them up.
        """
        rows = self.table.filter(F.col("grouping") == self.place(*by))
        return rows.select(*self.groupings[self.place(*by)], self.value, "n")


def count_cube(rows: DataFrame, groupings: Sequence[Sequence[str]], value: str) -> CountCube:
    """Count the values of ``value`` in ``rows`` for all ``groupings`` in one pass."""
    columns = tuple(dict.fromkeys(c for own in groupings for c in own))
    sets = [[*own, value] for own in groupings]
    counted = rows.groupingSets(sets, *columns, value).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("absent")
    )
    # A bit of `absent` for each column, from the left, that is not in the grouping.
    grouping = F.lit(None).cast("int")
    for k, own in reversed(list(enumerate(groupings))):
        bits = "".join("0" if c in own else "1" for c in columns) + "0"
        grouping = F.when(F.col("absent") == int(bits, 2), k).otherwise(grouping)
    table = written(counted.select(grouping.alias("grouping"), *columns, value, "n"), "counts")
    return CountCube(table, columns, tuple(tuple(own) for own in groupings), value)
