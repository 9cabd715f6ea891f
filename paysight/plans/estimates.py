"""What a job is expected to pay, learned from the cleaned responses.

The logarithm of a salary is a sum of effects: of the country, the experience
level, the title and so on. Each effect is learned from what the earlier ones
leave unexplained. Responses are split into two halves by their id, and each
half is estimated from the other, so no answer takes part in its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.plans.repairs import tidied
from paysight.plans.salaries import Dictionaries, clean_salaries, load_salaries
from paysight.schema import COUNTRY, MEASURE
from paysight.session import written
from paysight.sources.tables import read_responses

# Traits whose effects are added up, in the order in which they are learned.
EFFECTS = [
    [], [COUNTRY], ["experience_level"], ["title"], ["work_year"], ["company_location"], ["employment_type"],
    ["remote_ratio"], ["company_size"], [COUNTRY, "experience_level"], [COUNTRY, "title"],
]
# An effect counts as if it had been seen so many more times without any effect.
CAUTION = 5.0


def _half() -> Column:
    return F.pmod(F.xxhash64("response_id"), F.lit(2))


def _key(half: Column, traits: list[str]) -> Column:
    """Structs are equal also where both have the same NULLs."""
    return F.struct(half.alias("half"), *traits)


def salary_effects(cleaned: DataFrame) -> list[DataFrame]:
    """For each entry of ``EFFECTS`` a table of ``key`` (half and traits) and ``effect``."""
    traits = sorted({c for own in EFFECTS for c in own})
    rows = cleaned.filter(F.col(MEASURE) > 0).withColumn("title", F.lower(tidied(F.col("job_title"))))
    rows = written(rows.select(_half().alias("half"), *traits, F.log(MEASURE).alias("rest")), "logarithms")
    effects = []
    for own in EFFECTS:
        keyed = rows.withColumn("key", _key(F.col("half"), own))
        caution = F.lit(CAUTION if own else 0.0)
        effect = (F.sum("rest") / (F.count(F.lit(1)) + caution)).alias("effect")
        effects.append(written(keyed.groupBy("key").agg(effect), "effects"))
        if len(effects) < len(EFFECTS):
            left = keyed.join(effects[-1], "key").withColumn("rest", F.col("rest") - F.col("effect"))
            rows = written(left.select(*rows.columns), "logarithms")
    return effects


def with_expected_salary(loaded: DataFrame, effects: list[DataFrame]) -> DataFrame:
    """``loaded`` with ``expected_usd``; unknown traits have no effect.

    Where the other half has no salaries at all, the estimate is 1.
    """
    rows = loaded.withColumn("title", F.lower(tidied(F.col("job_title")))).withColumn("total", F.lit(0.0))
    for own, effect in zip(EFFECTS, effects):
        rows = rows.withColumn("key", _key(1 - _half(), own)).join(effect, "key", "left")
        rows = rows.withColumn("total", F.col("total") + F.coalesce("effect", F.lit(0.0))).drop("key", "effect")
    return rows.select(*loaded.columns, F.exp("total").alias("expected_usd"))


def expected_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded response with the salary that its job's traits let expect."""
    loaded = load_salaries(read_responses(spark, root))
    effects = salary_effects(clean_salaries(loaded, Dictionaries.load(spark, root, labels=False)))
    rows = with_expected_salary(loaded, effects)
    return rows.select("response_id", "submitted_at", MEASURE, "expected_usd")
