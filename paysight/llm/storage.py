"""Intermediate tables in the shared folder.

A table that several later steps read is written once. The files survive lost
executors, which a cached table does not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.session import new_shared_path

# Texts go to Python workers in small batches, so that a worker needs little
# memory. Shuffle files are removed once the table is there, not when the driver
# happens to collect its garbage.
WHILE_WRITING = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


# Where this process has stored tables.
_paths: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new path in the shared folder and read it back."""
    spark = df.sparkSession
    path = new_shared_path(spark, name)
    before = {key: spark.conf.get(key, None) for key in WHILE_WRITING}
    try:
        for key, value in WHILE_WRITING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    _paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the result of ``make`` and remove the tables that it stored on its way."""
    first = len(_paths)
    result = stored(make(), name)
    spark = result.sparkSession
    for path in _paths[first:-1]:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    del _paths[first:-1]
    return result


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Each row of ``docs`` as ``document``, with a number of its own, ``row``.

    The numbers are stored with the rows, so every later step sees the same ones.
    """
    row = F.monotonically_increasing_id().alias("row")
    return stored(docs.select(row, F.struct("*").alias("document")), name)
