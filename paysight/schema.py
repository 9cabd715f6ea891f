"""Column names and declared schemas of the survey tables."""

from __future__ import annotations

from pyspark.sql import types as T

RESPONSE_COLUMNS = [
    "response_id",
    "submitted_at",
    "ingested_at",
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
]

_RESPONSE_TYPES = {
    "response_id": T.LongType(),
    "submitted_at": T.TimestampNTZType(),
    "ingested_at": T.TimestampNTZType(),
    "work_year": T.IntegerType(),
    "experience_level": T.StringType(),
    "employment_type": T.StringType(),
    "job_title": T.StringType(),
    "salary": T.LongType(),
    "salary_currency": T.StringType(),
    "salary_in_usd": T.LongType(),
    "employee_residence": T.StringType(),
    "remote_ratio": T.IntegerType(),
    "company_location": T.StringType(),
    "company_size": T.StringType(),
}

RESPONSES_SCHEMA = T.StructType(
    [T.StructField(c, _RESPONSE_TYPES[c], True) for c in RESPONSE_COLUMNS]
)

# Columns an uploaded CSV file may carry: every response column but ingested_at,
# which is taken from the upload's arrival time.
UPLOAD_COLUMNS = [c for c in RESPONSE_COLUMNS if c != "ingested_at"]

RESIDENCE = "employee_residence"
COUNTRY = "country"
MEASURE = "salary_in_usd"
CATEGORY = "job_category"

LOADED_COLUMNS = [COUNTRY if c == RESIDENCE else c for c in RESPONSE_COLUMNS]
CLEANED_COLUMNS = LOADED_COLUMNS + [CATEGORY]

LOADED_SCHEMA = T.StructType(
    [
        T.StructField(COUNTRY if f.name == RESIDENCE else f.name, f.dataType, True)
        for f in RESPONSES_SCHEMA.fields
    ]
)
CLEANED_SCHEMA = T.StructType(
    LOADED_SCHEMA.fields + [T.StructField(CATEGORY, T.StringType(), True)]
)


def response_type(name: str) -> T.DataType:
    """Declared Spark type of a response column."""
    return _RESPONSE_TYPES[name]
