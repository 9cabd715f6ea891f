"""Latest version per key.

``max_by`` over a struct keeps the whole winning row; it is a declarative
aggregate with partial aggregation, so a key repeated many times is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` columns compare left to right; NULL sorts lowest. Ties pick one
    of the tied rows, so use a tuple that only ties on identical rows.
    """
    columns = list(columns or df.columns)
    rank = F.struct(*[(F.col(c) if isinstance(c, str) else c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*key)
        .agg(F.max_by(payload, rank).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in columns])
    )
