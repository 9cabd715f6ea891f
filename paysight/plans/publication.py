"""Salaries for open publication: no respondent stands out among fewer than ``k``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.plans.intake import DEDUPE_RESPONSES_SQL, latest_responses
from paysight.plans.salaries import CLEANED_ROWS_SQL, Dictionaries, clean_salaries, load_salaries
from paysight.schema import CATEGORY, COUNTRY, MEASURE
from paysight.session import new_shared_path, written
from paysight.sources.tables import read_responses

SMALLEST_GROUP = 10
TRAITS = [COUNTRY, "job_title", CATEGORY, "experience_level"]
# What is told about a salary at each level, from much to little.
LEVELS = [
    [COUNTRY, "job_title", "experience_level"],
    [COUNTRY, CATEGORY, "experience_level"],
    [CATEGORY, "experience_level"],
]


def anonymous_rows(cleaned: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Each salary with as many traits as it shares with ``k - 1`` others.

    A level groups the rows that no earlier level could publish; rows left after
    the last one are withheld. Levels are chosen on counts of equal traits, so
    the groups that are sorted hold one row for each combination.
    """
    rows = written(cleaned.filter(F.col(MEASURE).isNotNull()).select(*TRAITS, MEASURE), "salaries")
    groups = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, told in enumerate(LEVELS, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*told))
        groups = groups.withColumn("left", left)
        groups = groups.withColumn("level", F.coalesce("level", F.when(F.col("left") >= k, level)))
    levels = written(groups.filter("level IS NOT NULL").select(*TRAITS, "level"), "levels")
    same = F.lit(True)
    for c in TRAITS:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}"))

    def told(column: str):
        levels_with = [level for level, columns in enumerate(LEVELS, 1) if column in columns]
        return F.when(F.col("level").isin(levels_with), F.col(f"r.{column}")).alias(column)

    return rows.alias("r").join(levels.alias("l"), same).select(
        "level", told(COUNTRY), told("job_title"), f"r.{CATEGORY}", "r.experience_level", MEASURE
    )


def publish_anonymous_salaries(spark: SparkSession, root: str, k: int = SMALLEST_GROUP) -> DataFrame:
    """Write the salaries that can be published, one for each response, and read them back."""
    current = load_salaries(latest_responses(read_responses(spark, root)))
    cleaned = clean_salaries(current, Dictionaries.load(spark, root, labels=False))
    path = new_shared_path(spark, "public-salaries")
    # Sorted by what is published, so that the order of rows tells nothing else.
    anonymous_rows(cleaned, k).orderBy("level", *TRAITS, MEASURE).write.parquet(path)
    return spark.read.parquet(path)


PUBLISH_ANONYMOUS_SALARIES_SQL = CLEANED_ROWS_SQL.replace(
    "FROM salary_responses", f"FROM ({DEDUPE_RESPONSES_SQL})"
) + f""",
one AS (SELECT *, count(*) OVER (PARTITION BY country, job_title, experience_level) AS n1
        FROM cleaned WHERE salary_in_usd IS NOT NULL),
two AS (SELECT *, count(*) OVER (PARTITION BY country, job_category, experience_level) AS n2
        FROM one WHERE n1 < {SMALLEST_GROUP}),
three AS (SELECT *, count(*) OVER (PARTITION BY job_category, experience_level) AS n3
          FROM two WHERE n2 < {SMALLEST_GROUP})
SELECT 1 AS level, country, job_title, job_category, experience_level, salary_in_usd
FROM one WHERE n1 >= {SMALLEST_GROUP}
UNION ALL SELECT 2, country, NULL, job_category, experience_level, salary_in_usd FROM two WHERE n2 >= {SMALLEST_GROUP}
UNION ALL SELECT 3, NULL, NULL, job_category, experience_level, salary_in_usd FROM three WHERE n3 >= {SMALLEST_GROUP}"""
