"""Uploaded files of new responses: parse, quarantine, and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.versions import latest_version
from paysight.plans.intake import latest_responses
from paysight.schema import RESPONSE_COLUMNS
from paysight.session import new_shared_path
from paysight.sources.tables import read_responses, read_upload_lines
from paysight.sources.uploads import classify_lines, good_rows, quarantine


def parse_uploads(
    lines: DataFrame, landing_path: str | None = None, quarantine_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(good rows, refused lines)``; each is written when a path is given."""
    classified = classify_lines(lines)
    good, bad = good_rows(classified), quarantine(classified)
    if landing_path is None and quarantine_path is None:
        return good, bad
    # Both outputs come from one parse: keep it while the two writes run.
    classified.persist()
    if landing_path is not None:
        good.write.mode("errorifexists").parquet(landing_path)
    if quarantine_path is not None:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    classified.unpersist()
    return good, bad


def ingest_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Good rows of every uploaded file, landed in the shared folder, read back."""
    landing = new_shared_path(spark, "upload-landing")
    parse_uploads(
        read_upload_lines(spark, root), landing, new_shared_path(spark, "upload-quarantine")
    )
    return spark.read.parquet(landing)


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The refused lines of every uploaded file, with their reason."""
    return parse_uploads(read_upload_lines(spark, root))[1]


def merge_versions(current: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Newest version per response_id over current rows and uploaded rows.

    Greatest ``submitted_at`` wins; on a tie an uploaded row beats a current
    one, and among uploads the greatest ``(upload_id, line_no)`` wins. The
    winner is taken whole. Merging the same uploads again changes nothing.
    """
    cur = current.select(
        *RESPONSE_COLUMNS,
        F.lit(0).alias("_src"),
        F.lit(None).cast("long").alias("upload_id"),
        F.lit(None).cast("int").alias("line_no"),
    )
    up = uploaded.filter(F.col("response_id").isNotNull()).select(
        *RESPONSE_COLUMNS, F.lit(1).alias("_src"), "upload_id", "line_no"
    )
    return latest_version(
        cur.unionByName(up),
        ["response_id"],
        ["submitted_at", "_src", "upload_id", "line_no"],
        RESPONSE_COLUMNS,
    )


def upsert_table(current: DataFrame, uploaded: DataFrame, out_path: str) -> DataFrame:
    """Write the merged table as a new version at ``out_path`` and read it back."""
    merge_versions(current, uploaded).write.mode("errorifexists").parquet(out_path)
    return current.sparkSession.read.parquet(out_path)


def upsert_uploaded_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current responses (latest versions) merged with the good upload rows."""
    current = latest_responses(read_responses(spark, root))
    good, _ = parse_uploads(read_upload_lines(spark, root))
    return upsert_table(current, good, new_shared_path(spark, "responses-current"))
