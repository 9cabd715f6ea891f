"""Headed CSV folders, written so that they read back unchanged.

Fields holding a delimiter, quote, line break or outer white space are quoted
with inner quotes doubled, and NULL is an empty field. Spark's own CSV writer
leaves outer spaces unquoted, so lines are built from column expressions. The
reader parses multi-line records and matches columns by header name.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}
# An unquoted empty field is NULL; a quoted empty field ("") is the empty
# string. The reader's null marker is a character that never appears alone
# in a field, so the two stay apart.
_READ_NULL = "\u0000"
# A delimiter, quote or line break anywhere, white space at an end, or no text.
_NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$|^$'
ROWS_PER_FILE = 500_000


def _field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(c.rlike(_NEEDS_QUOTES), quoted).otherwise(c), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a new folder of headed CSV part files.

    A partition goes to files of up to ``rows_per_file`` rows, since a file with
    quoted line breaks is read by one task. The first row of each file carries
    the header line before it. One more file holds the header alone, so that an
    empty table keeps its columns. In a table of one column NULL is written as
    an empty string, since readers skip blank lines.
    """
    fields = df.schema.fields
    header = ",".join(f.name if not re.search(_NEEDS_QUOTES, f.name) else '"' + f.name.replace('"', '""') + '"' for f in fields)
    columns = [F.col("`" + f.name.replace("`", "``") + "`") for f in fields]
    line = F.concat_ws(",", *[_field(c, f.dataType) for c, f in zip(columns, fields)])
    if len(fields) == 1:
        line = F.when(line == "", F.lit('""')).otherwise(line)
    # The lower 33 bits number the rows of a partition.
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % F.lit(rows_per_file) == 0
    lines = df.select(F.when(is_first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    df.sparkSession.range(1).select(F.lit(header).alias("value")).coalesce(1).write.text(path)
    lines.write.mode("append").option("maxRecordsPerFile", rows_per_file).text(path)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a folder, grouped by their first line."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    # Paths come percent-encoded; a plus sign in them is a plus sign.
    decoded = F.transform("files", lambda f: F.url_decode(F.replace(f, F.lit("+"), F.lit("%2B"))))
    return [r.files for r in groups.orderBy("header").select(decoded.alias("files")).collect()]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV folder.

    With ``schema``, every column is read as text under its header name and
    cast to the schema's type; files with another column order are read by
    their own header. Without it, types are inferred from the data and all
    files must have the same header.
    """
    reader = spark.read.option("multiLine", "true").option("nullValue", _READ_NULL)
    for key, value in _COMMON.items():
        reader = reader.option(key, value)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    reader = reader.option("inferSchema", "false")
    groups = _files_by_header(spark, path)
    texts = [reader.csv(path if len(groups) == 1 else files) for files in groups]
    typed = [_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]
    return reduce(DataFrame.unionByName, [text.select(*typed) for text in texts])


def _typed(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c
    return F.when(c != F.lit(""), c).cast(dtype)
