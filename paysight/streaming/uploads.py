"""Stream that parses arriving upload lines into response rows.

An upload's header is its line with the smallest line_no, but the lines of
one upload may be split over several micro-batches. A line is parsed as soon
as its upload's header is final, and held in a *pending* table until then.
A header is final when

* line 1 has arrived (line numbers start at 1, so nothing can precede it), or
* a line received later than the upload has arrived: the stream runs in
  ``received_at`` order and all lines of an upload share one ``received_at``,
  so the upload is complete.

Lines still pending when the tables are read are parsed then, by the smallest
line of their upload so far.

Every table is a per-batch log read one run per batch, so a batch that runs
again after a stop neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysight.session import written
from paysight.sources.uploads import LINE_COLUMNS, classify_lines, good_rows, quarantine
from paysight.streaming.responses import start_query
from paysight.streaming.sources import UPLOAD_LINES_SCHEMA, upload_line_stream
from paysight.streaming.tables import BATCH, append_version, new_run_id, read_log

FIRST_LINE_NO = 1
HEADER_COLUMNS = ["upload_id", "header_no", "header_line"]


class UploadTables:
    def __init__(self, out_dir: str):
        self.landing = f"{out_dir}/landing"
        self.quarantine = f"{out_dir}/quarantine"
        self.pending = f"{out_dir}/pending"
        self.headers = f"{out_dir}/headers"
        self.marks = f"{out_dir}/received_marks"


def _headers(spark: SparkSession, path: str, until: int) -> DataFrame:
    """Final headers found by batches up to ``until``."""
    table = read_log(spark, path, until=until)
    if table is None:
        return spark.createDataFrame([], "upload_id bigint, header_no int, header_line string")
    return table.select(*HEADER_COLUMNS).dropDuplicates(["upload_id"])


def refresh_uploads(batch: DataFrame, batch_id: int, run_id: str, tables: UploadTables) -> None:
    spark = batch.sparkSession
    arrived = batch.select(*LINE_COLUMNS)
    append_version(arrived.agg(F.max("received_at").alias("received_at")), tables.marks, batch_id, run_id)
    high_water = read_log(spark, tables.marks, until=batch_id).agg(F.max("received_at").alias("high_water"))
    lines = arrived
    carried = read_log(spark, tables.pending, batch_id=batch_id - 1)
    if carried is not None:
        lines = lines.unionByName(carried.select(*LINE_COLUMNS))
    # Headers found by earlier batches; this batch's own are written next.
    known = _headers(spark, tables.headers, batch_id - 1)
    open_lines = lines.join(known.select("upload_id"), "upload_id", "left_anti")
    finished = (
        open_lines.groupBy("upload_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("header_line"),
            F.max("received_at").alias("_received"),
        )
        .crossJoin(high_water)
        .filter((F.col("header_no") == FIRST_LINE_NO) | (F.col("_received") < F.col("high_water")))
        .select(*HEADER_COLUMNS)
    )
    append_version(finished, tables.headers, batch_id, run_id)
    headers = _headers(spark, tables.headers, batch_id)
    # Written, so that both tables below come from one parse.
    classified = written(classify_lines(lines, headers), "parsed-lines")
    append_version(good_rows(classified), tables.landing, batch_id, run_id)
    append_version(quarantine(classified), tables.quarantine, batch_id, run_id)
    append_version(lines.join(headers.select("upload_id"), "upload_id", "left_anti"), tables.pending, batch_id, run_id)


def start_ingest_uploads(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving upload lines into ``out_dir/landing`` (good rows) and
    ``out_dir/quarantine`` (refused lines with their reason)."""
    tables = UploadTables(out_dir)
    run_id = new_run_id()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_uploads(batch, batch_id, run_id, tables)

    writer = upload_line_stream(spark, source, max_files).writeStream.foreachBatch(refresh)
    return start_query(writer, checkpoint, available_now)


def _waiting(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pending lines of the last batch, parsed by their smallest line so far."""
    tables = UploadTables(out_dir)
    last = spark.read.parquet(tables.marks).agg(F.max(BATCH)).first()[0]
    lines = read_log(spark, tables.pending, batch_id=last)
    return classify_lines(lines if lines is not None else spark.createDataFrame([], UPLOAD_LINES_SCHEMA))


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All good lines so far."""
    waiting = good_rows(_waiting(spark, out_dir))
    landed = read_log(spark, UploadTables(out_dir).landing)
    return waiting if landed is None else landed.unionByName(waiting)


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """All refused lines so far."""
    waiting = quarantine(_waiting(spark, out_dir))
    refused = read_log(spark, UploadTables(out_dir).quarantine)
    return waiting if refused is None else refused.unionByName(waiting)
