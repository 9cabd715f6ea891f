"""Training rows for classifiers: a fixed split and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.storage import stored


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its key as text, modulo ``parts``.

    False where the key is null.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, key: list[str], most_rows: int) -> DataFrame:
    """``most_rows`` rows, or all if there are fewer; the same ones each time.

    They are the first by a hash of the columns ``key``. Rows that are equal in
    those are interchangeable. Only hashes come to the driver.
    """
    total = rows.count()
    if total <= most_rows:
        return rows
    code = F.xxhash64(*key)
    codes: list[int] = []
    # A range of hashes that holds enough rows, unless many are equal.
    for share in ((1.2 * most_rows + 50) / total, 1.0):
        if len(codes) <= most_rows:
            near = rows.select(code.alias("code")).filter(F.col("code") / 2.0**64 + 0.5 <= share)
            codes = [r.code for r in near.orderBy("code").limit(most_rows + 1).collect()]
    last = codes[most_rows - 1]
    if codes[most_rows] > last:
        return rows.filter(code <= last)
    equal = rows.filter(code == last).limit(codes[:most_rows].count(last))
    return rows.filter(code < last).union(equal)


def sample_of_each(rows: DataFrame, group: str, key: list[str], most_rows: int) -> DataFrame:
    """Up to ``most_rows`` rows of every value of ``group``; the same ones each time.

    Rows are taken by a hash of the columns ``key``. Null groups are left out.
    """
    sizes = stored(rows.groupBy(group).agg(F.count("*").alias("group_rows")), "sizes")
    code = F.xxhash64(*key)
    # Few enough of a large group to be sorted in one task.
    near = (code / 2.0**64 + 0.5) * F.col("group_rows") <= 1.2 * most_rows + 50
    place = F.row_number().over(Window.partitionBy(group).orderBy("code")).alias("place")
    some = rows.join(sizes, group).filter(near | (F.col("group_rows") <= most_rows))
    some = some.withColumn("code", code).select("*", place).filter(F.col("place") <= most_rows)
    return some.select(*rows.columns)
