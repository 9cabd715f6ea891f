"""Parse uploaded CSV files that arrive as one row per physical line.

Each upload's header is its line with the smallest ``line_no``; the header
names the columns, in any order, and may leave some out. Data lines are
split into fields with one regular expression (JVM-side): a field is either
double-quoted, where commas are literal and a doubled quote is one quote, or
runs to the next comma. An empty field is NULL, quoted or not. Blank lines
are skipped.

A line is refused when its field count differs from the header's
(``field_count``), or when a non-empty field does not parse as its column's
type (``bad_value:<column>``, the first such column in header order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.schema import UPLOAD_COLUMNS, response_type

# One field followed by a comma; each line gets a trailing comma first.
# Possessive quantifiers match runs of characters without backtracking, so
# long fields (titles of thousands of characters) cannot exhaust the stack.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
BLANK_PATTERN = r"^\s*$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

LINE_COLUMNS = ["upload_id", "line_no", "line", "received_at"]
PARSED_COLUMNS = ["upload_id", "line_no", "response_id", "submitted_at", "ingested_at"] + [
    c for c in UPLOAD_COLUMNS if c not in ("response_id", "submitted_at")
]


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))


def split_fields(line: Column) -> Column:
    """CSV fields of one line, quotes removed; empty fields are NULL."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def parse_value(raw: Column, name: str) -> tuple[Column, Column]:
    """``(typed value, failed)`` for a field of column ``name``."""
    dtype = response_type(name).simpleString()
    present = raw.isNotNull()
    if dtype in ("bigint", "int"):
        typed = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
        return typed, present & typed.isNull()
    if dtype == "timestamp_ntz":
        parts = [F.regexp_extract(raw, TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
        typed = F.when(
            raw.rlike(TIMESTAMP_PATTERN),
            F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")),
        )
        return typed, present & typed.isNull()
    return raw, F.lit(False)


def upload_headers(lines: DataFrame) -> DataFrame:
    """One row per upload: ``upload_id, header_no, header_line`` (its line with
    the smallest line_no)."""
    return lines.groupBy("upload_id").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header_line"),
    )


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line with its parsed columns and a refusal ``reason``
    (NULL for a good line).

    ``headers`` (from :func:`upload_headers`) defaults to the headers found in
    ``lines``; lines of uploads without a header are left out.

    Parsing takes far longer than reading, so the lines are dealt over all tasks.
    """
    if headers is None:
        headers = upload_headers(lines)
    parsed_headers = headers.select(
        "upload_id", "header_no", split_fields(F.col("header_line")).alias("header")
    )
    spark = lines.sparkSession
    # A fixed number, since few bytes of text would else be merged into few tasks.
    n_tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = lines.select(*LINE_COLUMNS).repartition(n_tasks, "upload_id", "line_no")
    data = dealt.join(parsed_headers, "upload_id").filter(
        (F.col("line_no") != F.col("header_no")) & ~F.col("line").rlike(BLANK_PATTERN)
    )
    data = data.withColumn("_fields", split_fields(F.col("line")))
    out = [F.col(c) for c in LINE_COLUMNS]
    failures = []
    for name in UPLOAD_COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(name))
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        typed, failed = parse_value(raw, name)
        out.append(typed.alias(name))
        failures.append(F.when(failed, F.struct(pos.alias("pos"), F.lit(name).alias("name"))))
    first_bad = F.array_min(F.array_compact(F.array(*failures)))
    reason = F.when(
        F.size(F.col("_fields")) != F.size(F.col("header")), F.lit("field_count")
    ).when(first_bad.isNotNull(), F.concat(F.lit("bad_value:"), first_bad["name"]))
    # Filters on the result stop at a generator. Pushed further, they would parse
    # a line again for each column that they test.
    return data.select(*out, reason.alias("reason")).select(F.inline(F.array(F.struct("*"))))


def good_rows(classified: DataFrame) -> DataFrame:
    """Parsed response rows of the accepted lines; ``ingested_at`` is the
    upload's arrival time."""
    return classified.filter(F.col("reason").isNull()).select(
        *[
            F.col("received_at").alias("ingested_at") if c == "ingested_at" else F.col(c)
            for c in PARSED_COLUMNS
        ]
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Refused lines, unchanged, with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "line", "reason"
    )
