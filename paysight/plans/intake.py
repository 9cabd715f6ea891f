"""Intake jobs over the raw responses: versions, validation and CSV exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.lookup import MAX_ALPHA2_CODES, broadcast_if_small
from paysight.operators.versions import latest_version
from paysight.plans.salaries import read_cleaned
from paysight.schema import CLEANED_SCHEMA, RESPONSE_COLUMNS, RESPONSES_SCHEMA
from paysight.session import new_shared_path
from paysight.sources.csv_files import read_csv, write_csv
from paysight.sources.tables import read_country_codes, read_responses

# ----------------------------------------------------------------- versions


def latest_responses(responses: DataFrame) -> DataFrame:
    """The newest version (greatest ``submitted_at``) of every response."""
    return latest_version(responses, ["response_id"], ["submitted_at"], RESPONSE_COLUMNS)


def dedupe_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per response_id: its latest submitted version, values untouched."""
    return latest_responses(read_responses(spark, root))


DEDUPE_RESPONSES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) AS rn
  FROM salary_responses) WHERE rn = 1"""


# ----------------------------------------------------------------- validation

# Codes the survey defines; anything else is reported (and still loaded).
EXPERIENCE_CODES = ["EN", "MI", "SE", "EX"]
COMPANY_SIZE_CODES = ["S", "M", "L"]
REMOTE_RATIO_CODES = [0, 50, 100]
LATE_AFTER_DAYS = 7
ROW_RULES = [
    "missing_required",
    "missing_salary_in_usd",
    "unknown_experience",
    "unknown_company_size",
    "unknown_remote_ratio",
    "residence_not_iso",
    "title_not_trimmed",
]
RULES = ROW_RULES + ["repeated_row", "late_arrival"]


def _unknown(name: str, allowed) -> F.Column:
    c = F.col(name)
    return c.isNotNull() & ~c.isin(list(allowed))


def flag_rows(responses: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Responses with one boolean column per rule (and ``_iso`` matched code)."""
    codes = broadcast_if_small(
        country_codes.select(F.col("alpha_2").alias("_iso")).distinct(), MAX_ALPHA2_CODES
    )
    joined = responses.join(codes, F.col("employee_residence") == F.col("_iso"), "left")
    flags = {
        "missing_required": F.col("work_year").isNull() | F.col("salary").isNull()
        | F.col("employee_residence").isNull() | F.col("job_title").isNull(),
        "missing_salary_in_usd": F.col("salary_in_usd").isNull(),
        "unknown_experience": _unknown("experience_level", EXPERIENCE_CODES),
        "unknown_company_size": _unknown("company_size", COMPANY_SIZE_CODES),
        "unknown_remote_ratio": _unknown("remote_ratio", REMOTE_RATIO_CODES),
        "residence_not_iso": F.col("employee_residence").isNotNull() & F.col("_iso").isNull(),
        "title_not_trimmed": F.col("job_title").rlike(r"^[ \t\r\n]|[ \t\r\n]$"),
        "late_arrival": F.col("ingested_at")
        > F.col("submitted_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"),
    }
    return joined.select(
        *RESPONSE_COLUMNS,
        *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()],
    )


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule, all nine rules present.

    Rows are first grouped on all their columns (flags are functions of the
    columns, so they are constant per group); the group sizes give repeated
    rows (rows minus distinct rows) and weight the other rules.
    """
    rules = [r for r in RULES if r != "repeated_row"]
    grouped = flagged.groupBy(*RESPONSE_COLUMNS, *rules).agg(F.count(F.lit(1)).alias("_n"))
    totals = grouped.agg(
        *[F.sum(F.when(F.col(r), F.col("_n")).otherwise(0)).alias(r) for r in rules],
        F.sum(F.col("_n") - 1).alias("repeated_row"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return totals.select(
        F.expr(f"stack({len(RULES)}, {stack}) AS (rule, n_rows)")
    ).select("rule", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """Rows breaking a row rule, each with the list of rules it breaks."""
    broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROW_RULES]))
    return flagged.select(*RESPONSE_COLUMNS, broken.alias("broken_rules")).filter(
        F.size("broken_rules") > 0
    )


def validate(
    responses: DataFrame, country_codes: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Rule counts; when ``quarantine_path`` is given, failing rows are written there."""
    flagged = flag_rows(responses, country_codes)
    if quarantine_path is not None:
        quarantined_rows(flagged).write.mode("errorifexists").parquet(quarantine_path)
    return rule_counts(flagged)


def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Violations per rule; failing rows go to a quarantine table in the shared folder."""
    path = new_shared_path(spark, "response-quarantine")
    return validate(read_responses(spark, root), read_country_codes(spark, root), path)


VALIDATE_RESPONSES_SQL = """
WITH r AS (
  SELECT s.*, c.alpha_2 AS iso FROM salary_responses s
  LEFT JOIN (SELECT DISTINCT alpha_2 FROM country_codes) c ON c.alpha_2 = s.employee_residence)
SELECT * FROM (VALUES
 ('missing_required', (SELECT count(*) FROM r WHERE work_year IS NULL OR salary IS NULL OR employee_residence IS NULL OR job_title IS NULL)),
 ('missing_salary_in_usd', (SELECT count(*) FROM r WHERE salary_in_usd IS NULL)),
 ('unknown_experience', (SELECT count(*) FROM r WHERE experience_level NOT IN ('EN', 'MI', 'SE', 'EX'))),
 ('unknown_company_size', (SELECT count(*) FROM r WHERE company_size NOT IN ('S', 'M', 'L'))),
 ('unknown_remote_ratio', (SELECT count(*) FROM r WHERE remote_ratio NOT IN (0, 50, 100))),
 ('residence_not_iso', (SELECT count(*) FROM r WHERE employee_residence IS NOT NULL AND iso IS NULL)),
 ('title_not_trimmed', (SELECT count(*) FROM r WHERE regexp_matches(job_title, '^[ \\t\\r\\n]|[ \\t\\r\\n]$'))),
 ('repeated_row', (SELECT count(*) FROM salary_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salary_responses))),
 ('late_arrival', (SELECT count(*) FROM r WHERE ingested_at > submitted_at + INTERVAL 7 DAY))
) t(rule, n_rows)"""


# ----------------------------------------------------------------- CSV exchange

def csv_round_trip(df: DataFrame, path: str, schema) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


def csv_scan_responses(spark: SparkSession, root: str) -> DataFrame:
    """The responses written as a headed CSV folder and read back by header name."""
    path = new_shared_path(spark, "responses-csv")
    return csv_round_trip(read_responses(spark, root), path, RESPONSES_SCHEMA)


CSV_SCAN_RESPONSES_SQL = "SELECT * FROM salary_responses"


def export_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned rows exported as a headed CSV folder and read back."""
    path = new_shared_path(spark, "cleaned-csv")
    return csv_round_trip(read_cleaned(spark, root), path, CLEANED_SCHEMA)
