"""The survey's past: headline figures month by month, and every version of a response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.classify import KeywordRules, classify_keywords, rules_from_table
from paysight.operators.cleaning import fences_of_quartiles
from paysight.operators.running import running_percentiles
from paysight.plans.salaries import (
    CLEANED_ROWS_SQL, FENCE_K, FENCE_MIN_VALUES, apply_exclusions, load_salaries, select_rows,
)
from paysight.plans.uploads import parse_uploads
from paysight.schema import COUNTRY, MEASURE, RESPONSE_COLUMNS
from paysight.session import new_shared_path, written
from paysight.sources.tables import read_responses, read_title_rules, read_upload_lines

# ----------------------------------------------------------------- headline figures

KPI_HISTORY_SCHEMA = (
    "month_start timestamp_ntz, n_rows bigint, mean_usd bigint, median_usd bigint, min_usd bigint,"
    " max_usd bigint, n_countries bigint, n_titles bigint, n_categories bigint"
)


def _once(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _stays(counted: DataFrame, fences: DataFrame, n_periods: int) -> DataFrame:
    """From which period (``first``) until before which (``until``) rows lie within their country's fences.

    A row can leave and come back as the fences move, which gives it several stays.
    """
    moves = F.array_sort(F.collect_list(F.struct("period", "lower", "upper")))
    moves = written(fences.groupBy(COUNTRY).agg(moves.alias("fences")), "fences")
    rows = counted.join(moves, COUNTRY, "left")

    def inside(period):
        fence = F.get("fences", period - F.col("fences")[0]["period"])
        kept = fence["lower"].isNull() | F.coalesce(F.col(MEASURE).between(fence["lower"], fence["upper"]), F.lit(False))
        return (period < n_periods) & kept

    def turns(kept):
        """Places where rows enter or leave, by turns."""
        return F.filter(
            F.sequence(F.lit(0), F.size(kept) - 1),
            lambda k: F.get(kept, k) != F.coalesce(F.get(kept, k - 1), F.lit(False)),
        )

    def pairs(turns):
        places = F.filter(F.sequence(F.lit(0), F.size(turns)), lambda k: (k % 2 == 0) & (k < F.size(turns)))
        return F.transform(
            places, lambda k: F.struct(F.get(turns, k).alias("first"), F.get(turns, k + 1).alias("until"))
        )

    # One more period than there are, in which nothing stays, closes every stay.
    kept = F.transform(F.sequence("period", F.lit(n_periods)), inside)
    stays = _once(_once(kept, turns), pairs)
    rows = rows.select(COUNTRY, "job_title", MEASURE, "n", "period", F.explode(stays).alias("stay"))
    first, until = (F.col("period") + F.col(f"stay.{end}") for end in ("first", "until"))
    return rows.select(COUNTRY, "job_title", MEASURE, "n", first.alias("first"), until.alias("until"))


def _each_period(rows: DataFrame) -> DataFrame:
    return rows.withColumn("period", F.explode(F.sequence(F.col("first"), F.col("until") - 1)))


def monthly_kpis(responses: DataFrame, rules: KeywordRules) -> DataFrame:
    """The headline figures at the end of each month in which responses arrived.

    Every month is cleaned by fences over the responses received by then. The
    history is read once: rows are turned into stays between the months in which
    they enter and leave the cleaned rows. Responses without ``ingested_at``
    never arrived.
    """
    month = F.year("ingested_at") * 12 + F.month("ingested_at") - 1
    arrived = responses.filter("ingested_at IS NOT NULL")
    # One number for each calendar month.
    months = sorted(r[0] for r in arrived.select(month).distinct().collect())
    if not months:
        return responses.sparkSession.createDataFrame([], KPI_HISTORY_SCHEMA)
    period = (F.array_position(F.array(*map(F.lit, months)), month) - 1).cast("int").alias("period")
    rows = select_rows(load_salaries(arrived)).select(period, COUNTRY, "job_title", MEASURE)
    counted = written(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")), "arrivals")

    values = counted.filter(F.col(MEASURE).isNotNull()).groupBy("period", COUNTRY, MEASURE).agg(F.sum("n").alias("n"))
    quartiles = running_percentiles(values, [COUNTRY], MEASURE, len(months), [0.25, 0.75])
    quartiles = quartiles.withColumnRenamed("percentiles", "_q")
    fences = fences_of_quartiles(quartiles, [COUNTRY, "period"], FENCE_K, FENCE_MIN_VALUES)
    stays = written(_stays(apply_exclusions(counted), fences, len(months)), "stays")

    n, usd = F.col("n"), F.col(MEASURE)
    spans = stays.groupBy("first", "until").agg(
        F.sum(n).alias("n"), F.sum(F.when(usd.isNotNull(), n)).alias("n_values"), F.sum(usd * n).alias("usd"),
        F.min(usd).alias("least"), F.max(usd).alias("most"),
    )
    amounts = _each_period(spans).groupBy("period").agg(
        F.sum("n").alias("n_rows"), (F.sum("usd") / F.sum("n_values")).alias("mean_usd"),
        F.min("least").alias("min_usd"), F.max("most").alias("max_usd"),
    )
    stays_with_usd = stays.filter(usd.isNotNull())
    changes = stays_with_usd.select(MEASURE, F.col("first").alias("period"), "n").union(
        stays_with_usd.filter(F.col("until") < len(months)).select(MEASURE, "until", -n)
    )
    changes = changes.groupBy(MEASURE, "period").agg(F.sum("n").alias("n"))
    medians = running_percentiles(changes, [], MEASURE, len(months), [0.5])
    medians = medians.select("period", F.col("percentiles")[0].alias("median_usd"))

    def distinct(column: str) -> DataFrame:
        # Of stays that end together the longest covers the others.
        longest = stays.groupBy(column, "until").agg(F.min("first").alias("first"))
        return _each_period(longest).select("period", column).distinct()

    countries = distinct(COUNTRY).groupBy("period").agg(F.count(F.lit(1)).alias("n_countries"))
    titles = distinct("job_title").withColumn("category", classify_keywords("job_title", rules))
    titles = titles.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_titles"), F.count_distinct("category").alias("n_categories")
    )
    calendar = responses.sparkSession.createDataFrame(list(enumerate(months)), "period int, month int")
    for figures in (amounts, medians, countries, titles):
        calendar = calendar.join(figures, "period", "left")
    start = F.expr("make_timestamp_ntz(month div 12, month % 12 + 1, 1, 0, 0, 0)").alias("month_start")
    figures = [c.split()[0] for c in KPI_HISTORY_SCHEMA.split(", ")[1:]]
    return calendar.select(start, *(F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in figures))


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard would have shown at the end of every month."""
    return monthly_kpis(read_responses(spark, root), rules_from_table(read_title_rules(spark, root)))


# The cleaning chain once for every month, over the rows that had arrived.
KPI_HISTORY_SQL = (
    CLEANED_ROWS_SQL.replace("FROM salary_responses", """
  , month_start FROM salary_responses JOIN (
      SELECT DISTINCT date_trunc('month', ingested_at)::TIMESTAMP AS month_start FROM salary_responses
    ) ON ingested_at < month_start + INTERVAL 1 MONTH""")
    .replace("SELECT country, count(salary_in_usd)", "SELECT month_start, country, count(salary_in_usd)")
    .replace("GROUP BY country)", "GROUP BY month_start, country)")
    .replace("ON f.country = x.country", "ON f.country = x.country AND f.month_start = x.month_start")
) + """
SELECT m.month_start, count(c.month_start) AS n_rows,
       coalesce(trunc(avg(salary_in_usd)), 0)::BIGINT AS mean_usd,
       coalesce(trunc(quantile_cont(salary_in_usd, 0.5)), 0)::BIGINT AS median_usd,
       coalesce(min(salary_in_usd), 0) AS min_usd, coalesce(max(salary_in_usd), 0) AS max_usd,
       count(DISTINCT country) AS n_countries, count(DISTINCT job_title) AS n_titles,
       count(DISTINCT job_category) AS n_categories
FROM (SELECT DISTINCT date_trunc('month', ingested_at)::TIMESTAMP AS month_start FROM salary_responses) m
LEFT JOIN cleaned c ON c.month_start = m.month_start GROUP BY m.month_start"""

# ----------------------------------------------------------------- versions

ORIGIN = ["upload_id", "line_no"]
ANSWERS = RESPONSE_COLUMNS[RESPONSE_COLUMNS.index("work_year"):]


def with_history(versions: DataFrame) -> DataFrame:
    """Number the versions of each response and say how long each held and what it changed.

    ``versions`` has the response columns and the uploaded line of each, NULL
    for versions from the survey itself. Equal rows are one version. Versions go
    by submission time, then those of the survey come first, then by upload and
    line. A history can be passed again together with new versions.
    """
    rows = versions.select(*RESPONSE_COLUMNS, *ORIGIN).distinct()
    rest = [c for c in RESPONSE_COLUMNS if c not in ("response_id", "submitted_at")]
    order = Window.partitionBy("response_id").orderBy("submitted_at", *ORIGIN, *rest)
    rows = rows.select(
        "*", F.row_number().over(order).alias("version"), F.lead("submitted_at").over(order).alias("valid_to"),
        F.lag(F.struct(*ANSWERS)).over(order).alias("previous"),
    )
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in ANSWERS]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*changed))).alias("changed")
    return rows.select(*RESPONSE_COLUMNS, "version", "valid_to", *ORIGIN, changed)


def write_history(known: DataFrame, uploaded: DataFrame, path: str) -> DataFrame:
    """Write the history of ``known`` versions and uploaded rows to ``path`` and read it back.

    ``known`` is a table of responses or an earlier history. Uploads that it
    already has change nothing; uploaded rows without a ``response_id`` are left out.
    """
    if "upload_id" not in known.columns:
        known = known.select("*", F.lit(None).cast("long").alias("upload_id"), F.lit(None).cast("int").alias("line_no"))
    columns = [*RESPONSE_COLUMNS, *ORIGIN]
    versions = known.select(*columns).union(uploaded.filter("response_id IS NOT NULL").select(*columns))
    with_history(versions).write.mode("errorifexists").parquet(path)
    return known.sparkSession.read.parquet(path)


def response_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every response, from the survey and from uploads."""
    good, _ = parse_uploads(read_upload_lines(spark, root))
    return write_history(read_responses(spark, root), good, new_shared_path(spark, "response-history"))
