"""Dashboard jobs over the survey responses.

Every public job takes ``(spark, root)``, where ``root`` is a folder holding
the parquet tables, and returns a lazy DataFrame. Jobs that must write
something (an export, a quarantine) write under the shared checkpoint folder.

Beside each job, a ``*_SQL`` constant states the same result as DuckDB SQL
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.classify import classify_keywords, rules_from_table
from paysight.functions.labels import decode, format_amount, label_dict
from paysight.functions.text import row_matches
from paysight.operators.cleaning import iqr_fences, iqr_fences_by_selection, with_fence_reason
from paysight.operators.facets import facet_options as facet_options_op
from paysight.operators.lookup import iso3_enrich as iso3_enrich_op
from paysight.operators.lookup import unmatched_codes
from paysight.operators.summaries import (
    group_mean,
    histogram,
    kpi_summary,
    shared_histogram,
    top_k,
    with_share,
)
from paysight.plans.salaries import (
    ALL,
    CLEANED_ROWS_SQL,
    CLEANED_SQL,
    FACET_COLUMNS,
    FENCE_K,
    FENCE_MIN_VALUES,
    LOADED_ROWS_SQL,
    Dictionaries,
    Selection,
    apply_exclusions as apply_exclusions_op,
    exclusion_survivor,
    clean_salaries as clean_salaries_op,
    read_loaded,
    remove_outliers,
    select_rows,
)
from paysight.schema import CATEGORY, COUNTRY, LOADED_COLUMNS, MEASURE
from paysight.sources.tables import read_code_labels, read_country_codes, read_responses, read_title_rules

KPI_COLUMNS = ["mean_usd", "median_usd", "min_usd", "max_usd", "n_countries", "n_titles", "n_categories"]


def _cleaned(spark: SparkSession, root: str, selection: Selection = ALL, labels: bool = False) -> DataFrame:
    dicts = Dictionaries.load(spark, root, labels=labels or selection.experience is not None)
    return clean_salaries_op(read_loaded(spark, root), dicts, selection)


def _faceted_all(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows with every facet "all" (drops NULL experience)."""
    return select_rows(read_loaded(spark, root), ALL)


# ----------------------------------------------------------------- load and clean

LOAD_SALARIES_SQL = "WITH" + LOADED_ROWS_SQL + " SELECT * FROM loaded"


def load_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Responses with ``country`` for residence, rows missing a required field dropped."""
    return read_loaded(spark, root)


def clean_salaries(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's cleaned rows with every facet "all"."""
    return _cleaned(spark, root)


CLEAN_SALARIES_SQL = CLEANED_SQL


SELECTION_YEARS = [2023, 2024]
SELECTION_EXPERIENCE = ["Senior", "Exec"]


def clean_salaries_for_selection(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of a narrowed selection (years 2023-2024, Senior and Exec);
    the fences are computed over the selected rows only."""
    sel = Selection(work_years=SELECTION_YEARS, experience=SELECTION_EXPERIENCE)
    return _cleaned(spark, root, sel)


CLEAN_SALARIES_FOR_SELECTION_SQL = CLEANED_ROWS_SQL.replace(
    "faceted AS (SELECT * FROM loaded WHERE experience_level IS NOT NULL)",
    "faceted AS (SELECT * FROM loaded WHERE work_year IN (2023, 2024) AND experience_level IN ("
    "SELECT coalesce(min(code), l) FROM (VALUES ('Senior'), ('Exec')) v(l) "
    "LEFT JOIN code_labels c ON c.facet = 'experience_level' AND c.label = v.l GROUP BY l))",
) + "SELECT " + ", ".join(LOADED_COLUMNS + [CATEGORY]) + " FROM cleaned"


def apply_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows without country CD and without DZ rows paid exactly 100000."""
    return apply_exclusions_op(read_loaded(spark, root))


APPLY_EXCLUSIONS_SQL = "WITH" + LOADED_ROWS_SQL + """
SELECT * FROM loaded
WHERE country IS DISTINCT FROM 'CD'
  AND NOT (country IS NOT DISTINCT FROM 'DZ' AND salary_in_usd IS NOT DISTINCT FROM 100000)"""


# ----------------------------------------------------------------- facets

def facet_options(spark: SparkSession, root: str) -> DataFrame:
    """Option lists of the four filters, from all loaded rows, in one scan."""
    labels = label_dict(read_code_labels(spark, root), "experience_level")
    return facet_options_op(
        read_loaded(spark, root),
        FACET_COLUMNS,
        labels={"experience_level": labels},
        unordered=["experience_level"],
    )


FACET_OPTIONS_SQL = "WITH" + LOADED_ROWS_SQL + """,
opts AS (
  SELECT DISTINCT 'work_year' AS facet, CAST(work_year AS VARCHAR) AS value, CAST(work_year AS DOUBLE) AS num FROM loaded
  UNION ALL SELECT DISTINCT 'country', country, NULL FROM loaded
  UNION ALL SELECT DISTINCT 'job_title', job_title, NULL FROM loaded
  UNION ALL SELECT DISTINCT 'experience_level', experience_level, NULL FROM loaded WHERE experience_level IS NOT NULL)
SELECT o.facet, o.value,
       CASE WHEN o.facet = 'experience_level' THEN coalesce(l.label, o.value) ELSE o.value END AS label,
       CASE WHEN o.facet = 'experience_level' THEN NULL
            ELSE CAST(row_number() OVER (PARTITION BY o.facet ORDER BY o.num NULLS LAST, o.value) AS INTEGER) END AS position
FROM opts o LEFT JOIN code_labels l ON l.facet = 'experience_level' AND o.facet = 'experience_level' AND l.code = o.value"""


def facet_filter(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows of years 2023-2024 and experience Senior or Exec (labels)."""
    labels = label_dict(read_code_labels(spark, root), "experience_level")
    sel = Selection(work_years=SELECTION_YEARS, experience=SELECTION_EXPERIENCE)
    return select_rows(read_loaded(spark, root), sel, labels)


FACET_FILTER_SQL = "WITH" + LOADED_ROWS_SQL + """
SELECT * FROM loaded WHERE work_year IN (2023, 2024) AND experience_level IN (
  SELECT coalesce(min(code), l) FROM (VALUES ('Senior'), ('Exec')) v(l)
  LEFT JOIN code_labels c ON c.facet = 'experience_level' AND c.label = v.l GROUP BY l)"""


def facet_filter_except_country(spark: SparkSession, root: str) -> DataFrame:
    """The map's filter: year 2024 with the country choice (US, GB) ignored."""
    labels = label_dict(read_code_labels(spark, root), "experience_level")
    sel = Selection(work_years=[2024], countries=["US", "GB"])
    return select_rows(read_loaded(spark, root), sel, labels, ignore=[COUNTRY])


FACET_FILTER_EXCEPT_COUNTRY_SQL = "WITH" + LOADED_ROWS_SQL + """
SELECT * FROM loaded WHERE work_year = 2024 AND experience_level IS NOT NULL"""


# ----------------------------------------------------------------- fences

def _fences_all(spark: SparkSession, root: str, approx_accuracy: int | None = None) -> DataFrame:
    return iqr_fences(
        _faceted_all(spark, root), [COUNTRY], MEASURE, FENCE_K, FENCE_MIN_VALUES, approx_accuracy
    )


def iqr_fences_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quartiles and inclusive fences per country."""
    return _fences_all(spark, root)


IQR_FENCES_BY_COUNTRY_SQL = "WITH" + LOADED_ROWS_SQL + """,
f AS (SELECT country, count(salary_in_usd) AS n_values,
             quantile_cont(salary_in_usd, 0.25) AS q1, quantile_cont(salary_in_usd, 0.75) AS q3
      FROM loaded WHERE experience_level IS NOT NULL GROUP BY country)
SELECT country, n_values,
       CASE WHEN n_values >= 3 THEN q1 END AS q1,
       CASE WHEN n_values >= 3 THEN q3 END AS q3,
       CASE WHEN n_values >= 3 THEN q1 - 1.5 * (q3 - q1) END AS lower,
       CASE WHEN n_values >= 3 THEN q3 + 1.5 * (q3 - q1) END AS upper
FROM f"""


def iqr_fences_of_large_countries(spark: SparkSession, root: str) -> DataFrame:
    """The same fences, found without any country's values in the memory of one task."""
    rows = _faceted_all(spark, root)
    return iqr_fences_by_selection(rows, [COUNTRY], MEASURE, FENCE_K, FENCE_MIN_VALUES)


def iqr_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows inside their country's fences; no exclusions, no categories."""
    return remove_outliers(_faceted_all(spark, root))


IQR_OUTLIER_FILTER_SQL = CLEANED_ROWS_SQL + " SELECT * FROM kept"


def _marked(spark: SparkSession, root: str, approx_accuracy: int | None = None) -> DataFrame:
    faceted = _faceted_all(spark, root)
    fences = iqr_fences(faceted, [COUNTRY], MEASURE, FENCE_K, FENCE_MIN_VALUES, approx_accuracy)
    return with_fence_reason(faceted, fences, [COUNTRY], MEASURE)


def removed_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows the fences remove, with reason low, high or null."""
    marked = _marked(spark, root)
    return marked.filter(F.col("reason").isNotNull()).select(*LOADED_COLUMNS, "reason")


REMOVED_OUTLIER_ROWS_SQL = CLEANED_ROWS_SQL + """,
marked AS (
  SELECT f.*, CASE WHEN x.n_values < 3 THEN NULL
                   WHEN f.salary_in_usd IS NULL THEN 'null'
                   WHEN f.salary_in_usd < x.q1 - 1.5 * (x.q3 - x.q1) THEN 'low'
                   WHEN f.salary_in_usd > x.q3 + 1.5 * (x.q3 - x.q1) THEN 'high' END AS reason
  FROM faceted f JOIN fences x ON f.country = x.country)
SELECT * FROM marked WHERE reason IS NOT NULL"""


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country: rows kept by the fences and rows removed as low, high or null."""
    marked = _marked(spark, root)
    r = F.col("reason")
    return marked.groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col(MEASURE)).alias("n_values"),
        F.count(F.when(r == "low", 1)).alias("n_low"),
        F.count(F.when(r == "high", 1)).alias("n_high"),
        F.count(F.when(r == "null", 1)).alias("n_null_dropped"),
        F.count(F.when(r.isNull(), 1)).alias("n_kept"),
    )


OUTLIER_SUMMARY_SQL = REMOVED_OUTLIER_ROWS_SQL.replace(
    "SELECT * FROM marked WHERE reason IS NOT NULL",
    """SELECT country, count(*) AS n_rows, count(salary_in_usd) AS n_values,
       count(*) FILTER (WHERE reason = 'low') AS n_low,
       count(*) FILTER (WHERE reason = 'high') AS n_high,
       count(*) FILTER (WHERE reason = 'null') AS n_null_dropped,
       count(*) FILTER (WHERE reason IS NULL) AS n_kept
FROM marked GROUP BY country""",
)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning stage, from two aggregations.

    The raw rows are joined with the fences once; every stage is a
    conditional count in the same aggregation.
    """
    raw = read_responses(spark, root).withColumnRenamed("employee_residence", COUNTRY)
    required = (
        F.col("work_year").isNotNull() & F.col("salary").isNotNull()
        & F.col(COUNTRY).isNotNull() & F.col("job_title").isNotNull()
    )
    staged = raw.withColumn("_required", required).withColumn(
        "_faceted", F.col("_required") & F.col("experience_level").isNotNull()
    )
    fences = iqr_fences(
        staged.filter(F.col("_faceted")), [COUNTRY], MEASURE, FENCE_K, FENCE_MIN_VALUES
    )
    marked = with_fence_reason(staged, fences, [COUNTRY], MEASURE)
    kept = F.col("_faceted") & F.col("reason").isNull()
    excluded = exclusion_survivor()
    counts = marked.agg(
        F.count(F.lit(1)).alias("input"),
        F.count(F.when(F.col("_required"), 1)).alias("required"),
        F.count(F.when(F.col("_faceted"), 1)).alias("facets"),
        F.count(F.when(kept, 1)).alias("outliers"),
        F.count(F.when(kept & excluded, 1)).alias("exclusions"),
    )
    return counts.select(
        F.expr(
            "stack(5, 1, 'input', input, 2, 'required', required, 3, 'facets', facets, "
            "4, 'outliers', outliers, 5, 'exclusions', exclusions) AS (stage_order, stage, n_rows)"
        )
    ).select(F.col("stage_order").cast("int"), "stage", F.col("n_rows").cast("long"))


CLEANING_FUNNEL_SQL = CLEANED_ROWS_SQL + """
SELECT * FROM (VALUES
  (1, 'input', (SELECT count(*) FROM salary_responses)),
  (2, 'required', (SELECT count(*) FROM loaded)),
  (3, 'facets', (SELECT count(*) FROM faceted)),
  (4, 'outliers', (SELECT count(*) FROM kept)),
  (5, 'exclusions', (SELECT count(*) FROM excluded))) t(stage_order, stage, n_rows)"""


# ----------------------------------------------------------------- KPIs

def salary_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The seven headline figures over the cleaned rows."""
    return _kpis(_cleaned(spark, root))


def _kpis(cleaned: DataFrame, by=(), approx_accuracy=None, sketch_bits=None) -> DataFrame:
    out = kpi_summary(
        cleaned, MEASURE, [COUNTRY, "job_title", CATEGORY], by,
        approx_accuracy=approx_accuracy, sketch_bits=sketch_bits,
    )
    return out.select(
        *by,
        "mean_usd", "median_usd", "min_usd", "max_usd",
        F.col(f"_n_{COUNTRY}").alias("n_countries"),
        F.col("_n_job_title").alias("n_titles"),
        F.col(f"_n_{CATEGORY}").alias("n_categories"),
    )


SALARY_KPIS_SQL = CLEANED_ROWS_SQL + """
SELECT coalesce(CAST(trunc(avg(salary_in_usd)) AS BIGINT), 0) AS mean_usd,
       coalesce(CAST(trunc(quantile_cont(salary_in_usd, 0.5)) AS BIGINT), 0) AS median_usd,
       coalesce(min(salary_in_usd), 0) AS min_usd,
       coalesce(max(salary_in_usd), 0) AS max_usd,
       count(DISTINCT country) AS n_countries,
       count(DISTINCT job_title) AS n_titles,
       count(DISTINCT job_category) AS n_categories
FROM cleaned"""


def country_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The headline amounts, row count and distinct titles of every country."""
    cleaned = _cleaned(spark, root)
    from paysight.operators.summaries import amount_aggs, amount_columns

    agg = cleaned.groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *amount_aggs(MEASURE),
        F.count_distinct(F.col("job_title")).alias("n_titles"),
    )
    return agg.select(COUNTRY, "n_rows", *amount_columns(), "n_titles")


COUNTRY_KPIS_SQL = CLEANED_ROWS_SQL + """
SELECT country, count(*) AS n_rows,
       coalesce(CAST(trunc(avg(salary_in_usd)) AS BIGINT), 0) AS mean_usd,
       coalesce(CAST(trunc(quantile_cont(salary_in_usd, 0.5)) AS BIGINT), 0) AS median_usd,
       coalesce(min(salary_in_usd), 0) AS min_usd,
       coalesce(max(salary_in_usd), 0) AS max_usd,
       count(DISTINCT job_title) AS n_titles
FROM cleaned GROUP BY country"""


# ----------------------------------------------------------------- map

def country_salary_map(spark: SparkSession, root: str) -> DataFrame:
    """Mean cleaned salary per country with its alpha-3 code; unknown codes left out.

    The mean is taken first and the code looked up on the small result.
    """
    cleaned = _cleaned(spark, root)
    means = cleaned.groupBy(COUNTRY).agg(F.avg(MEASURE).alias("mean_usd"))
    enriched = iso3_enrich_op(means, COUNTRY, read_country_codes(spark, root))
    return enriched.select(COUNTRY, "iso_alpha", "mean_usd")


COUNTRY_SALARY_MAP_SQL = CLEANED_ROWS_SQL + """
SELECT m.country, c.alpha_3 AS iso_alpha, m.mean_usd
FROM (SELECT country, avg(salary_in_usd) AS mean_usd FROM cleaned GROUP BY country) m
JOIN country_codes c ON c.alpha_2 = upper(m.country)"""


def iso3_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows with the alpha-3 code of their country; unknown codes dropped."""
    return iso3_enrich_op(read_loaded(spark, root), COUNTRY, read_country_codes(spark, root))


ISO3_ENRICH_SQL = "WITH" + LOADED_ROWS_SQL + """
SELECT l.*, c.alpha_3 AS iso_alpha FROM loaded l JOIN country_codes c ON c.alpha_2 = upper(l.country)"""


def unmatched_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country values no alpha-2 code matches, with their loaded row counts."""
    counts = read_loaded(spark, root).groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("n_rows"))
    return unmatched_codes(counts, COUNTRY, read_country_codes(spark, root))


UNMATCHED_COUNTRY_CODES_SQL = "WITH" + LOADED_ROWS_SQL + """
SELECT country, count(*) AS n_rows FROM loaded
WHERE upper(country) NOT IN (SELECT alpha_2 FROM country_codes) GROUP BY country"""


# ----------------------------------------------------------------- grouped means

def mean_salary_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly trend of the mean cleaned salary."""
    return _cleaned(spark, root).groupBy("work_year").agg(F.avg(MEASURE).alias("mean_usd"))


MEAN_SALARY_BY_YEAR_SQL = CLEANED_ROWS_SQL + """
SELECT work_year, avg(salary_in_usd) AS mean_usd FROM cleaned GROUP BY work_year"""


def _labels(spark: SparkSession, root: str, facet: str) -> dict[str, str]:
    return label_dict(read_code_labels(spark, root), facet)


def mean_salary_by_experience(spark: SparkSession, root: str) -> DataFrame:
    """Mean per experience code, labelled after the aggregation."""
    labels = _labels(spark, root, "experience_level")
    means = _cleaned(spark, root).groupBy("experience_level").agg(F.avg(MEASURE).alias("mean_usd"))
    return means.select(decode("experience_level", labels).alias("experience"), "mean_usd")


MEAN_SALARY_BY_EXPERIENCE_SQL = CLEANED_ROWS_SQL + """
SELECT coalesce(l.label, m.experience_level) AS experience, m.mean_usd
FROM (SELECT experience_level, avg(salary_in_usd) AS mean_usd FROM cleaned GROUP BY experience_level) m
LEFT JOIN code_labels l ON l.facet = 'experience_level' AND l.code = m.experience_level"""


def mean_salary_by_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean per company size code (NULL sizes left out), labelled after."""
    labels = _labels(spark, root, "company_size")
    means = (
        _cleaned(spark, root)
        .filter(F.col("company_size").isNotNull())
        .groupBy("company_size")
        .agg(F.avg(MEASURE).alias("mean_usd"))
    )
    return means.select(decode("company_size", labels).alias("company_size"), "mean_usd")


MEAN_SALARY_BY_COMPANY_SIZE_SQL = CLEANED_ROWS_SQL + """
SELECT coalesce(l.label, m.company_size) AS company_size, m.mean_usd
FROM (SELECT company_size, avg(salary_in_usd) AS mean_usd FROM cleaned
      WHERE company_size IS NOT NULL GROUP BY company_size) m
LEFT JOIN code_labels l ON l.facet = 'company_size' AND l.code = m.company_size"""


def _mode(labels: dict[str, str]):
    return decode(F.col("remote_ratio"), labels)


def remote_work_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per work mode; modes labelled before counting."""
    labels = _labels(spark, root, "remote_ratio")
    counts = (
        _cleaned(spark, root)
        .filter(F.col("remote_ratio").isNotNull())
        .groupBy(_mode(labels).alias("mode"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return with_share(counts)


REMOTE_WORK_SHARE_SQL = CLEANED_ROWS_SQL + """,
m AS (SELECT coalesce(l.label, CAST(c.remote_ratio AS VARCHAR)) AS mode
      FROM cleaned c LEFT JOIN code_labels l
        ON l.facet = 'remote_ratio' AND l.code = CAST(c.remote_ratio AS VARCHAR)
      WHERE c.remote_ratio IS NOT NULL)
SELECT mode, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM m GROUP BY mode"""


def remote_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Work-mode shares within each work year."""
    labels = _labels(spark, root, "remote_ratio")
    counts = (
        _cleaned(spark, root)
        .filter(F.col("remote_ratio").isNotNull())
        .groupBy("work_year", _mode(labels).alias("mode"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return with_share(counts, within=["work_year"])


REMOTE_SHARE_BY_YEAR_SQL = CLEANED_ROWS_SQL + """,
m AS (SELECT c.work_year, coalesce(l.label, CAST(c.remote_ratio AS VARCHAR)) AS mode
      FROM cleaned c LEFT JOIN code_labels l
        ON l.facet = 'remote_ratio' AND l.code = CAST(c.remote_ratio AS VARCHAR)
      WHERE c.remote_ratio IS NOT NULL)
SELECT work_year, mode, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY work_year) AS share
FROM m GROUP BY work_year, mode"""


def size_remote_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows by labelled company size and work mode, with shares of the total."""
    size_labels = _labels(spark, root, "company_size")
    mode_labels = _labels(spark, root, "remote_ratio")
    counts = (
        _cleaned(spark, root)
        .filter(F.col("company_size").isNotNull() & F.col("remote_ratio").isNotNull())
        .groupBy("company_size", "remote_ratio")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            decode("company_size", size_labels).alias("company_size"),
            _mode(mode_labels).alias("mode"),
            "n_rows",
        )
        .groupBy("company_size", "mode")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return with_share(counts)


SIZE_REMOTE_MIX_SQL = CLEANED_ROWS_SQL + """,
m AS (SELECT coalesce(s.label, c.company_size) AS company_size,
             coalesce(r.label, CAST(c.remote_ratio AS VARCHAR)) AS mode
      FROM cleaned c
      LEFT JOIN code_labels s ON s.facet = 'company_size' AND s.code = c.company_size
      LEFT JOIN code_labels r ON r.facet = 'remote_ratio' AND r.code = CAST(c.remote_ratio AS VARCHAR)
      WHERE c.company_size IS NOT NULL AND c.remote_ratio IS NOT NULL)
SELECT company_size, mode, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM m GROUP BY company_size, mode"""


def mean_salary_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Rows, values, mean and row share of every job category."""
    means = group_mean(_cleaned(spark, root), [CATEGORY], MEASURE)
    return with_share(means).select(CATEGORY, "n_rows", "n_values", "mean_usd", "share")


MEAN_SALARY_BY_CATEGORY_SQL = CLEANED_ROWS_SQL + """
SELECT job_category, count(*) AS n_rows, count(salary_in_usd) AS n_values,
       avg(salary_in_usd) AS mean_usd, count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY job_category"""


def mean_salary_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Category, rows and mean of every job title as written."""
    cleaned = _cleaned(spark, root)
    return cleaned.groupBy("job_title").agg(
        F.first(CATEGORY).alias(CATEGORY),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(MEASURE).alias("mean_usd"),
    )


MEAN_SALARY_BY_TITLE_SQL = CLEANED_ROWS_SQL + """
SELECT job_title, any_value(job_category) AS job_category, count(*) AS n_rows,
       avg(salary_in_usd) AS mean_usd
FROM cleaned GROUP BY job_title"""


def experience_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean per experience code and work year, labelled after."""
    labels = _labels(spark, root, "experience_level")
    means = group_mean(_cleaned(spark, root), ["experience_level", "work_year"], MEASURE)
    return means.select(
        decode("experience_level", labels).alias("experience"), "work_year", "n_rows", "mean_usd"
    )


EXPERIENCE_YEAR_TREND_SQL = CLEANED_ROWS_SQL + """
SELECT coalesce(l.label, m.experience_level) AS experience, m.work_year, m.n_rows, m.mean_usd
FROM (SELECT experience_level, work_year, count(*) AS n_rows, avg(salary_in_usd) AS mean_usd
      FROM cleaned GROUP BY experience_level, work_year) m
LEFT JOIN code_labels l ON l.facet = 'experience_level' AND l.code = m.experience_level"""


def category_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean per job category and work year."""
    means = group_mean(_cleaned(spark, root), [CATEGORY, "work_year"], MEASURE)
    return means.select(CATEGORY, "work_year", "n_rows", "mean_usd")


CATEGORY_YEAR_TREND_SQL = CLEANED_ROWS_SQL + """
SELECT job_category, work_year, count(*) AS n_rows, avg(salary_in_usd) AS mean_usd
FROM cleaned GROUP BY job_category, work_year"""


def country_experience_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean per country and experience code, labelled after."""
    labels = _labels(spark, root, "experience_level")
    means = group_mean(_cleaned(spark, root), [COUNTRY, "experience_level"], MEASURE)
    return means.select(
        COUNTRY, decode("experience_level", labels).alias("experience"), "n_rows", "mean_usd"
    )


COUNTRY_EXPERIENCE_MEANS_SQL = CLEANED_ROWS_SQL + """
SELECT m.country, coalesce(l.label, m.experience_level) AS experience, m.n_rows, m.mean_usd
FROM (SELECT country, experience_level, count(*) AS n_rows, avg(salary_in_usd) AS mean_usd
      FROM cleaned GROUP BY country, experience_level) m
LEFT JOIN code_labels l ON l.facet = 'experience_level' AND l.code = m.experience_level"""


# ----------------------------------------------------------------- rankings

TOP_K = 10


def top_categories(cleaned: DataFrame, k: int = TOP_K, by=()) -> DataFrame:
    means = cleaned.groupBy(*by, CATEGORY).agg(F.avg(MEASURE).alias("mean_usd"))
    return top_k(means, CATEGORY, "mean_usd", k, by).select(*by, "rank", CATEGORY, "mean_usd")


def top_titles(cleaned: DataFrame, k: int = TOP_K, by=()) -> DataFrame:
    means = cleaned.groupBy(*by, "job_title").agg(F.avg(MEASURE).alias("mean_usd"))
    return top_k(means, "job_title", "mean_usd", k, by).select(*by, "rank", "job_title", "mean_usd")


def top_paid_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-paid job categories once per-country outliers are removed."""
    return top_categories(_cleaned(spark, root))


TOP_PAID_CATEGORIES_SQL = CLEANED_ROWS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_usd DESC NULLS LAST, job_category) AS INTEGER) AS rank,
         job_category, mean_usd
  FROM (SELECT job_category, avg(salary_in_usd) AS mean_usd FROM cleaned GROUP BY job_category))
WHERE rank <= 10"""


def formatted_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The top-category ranking with means as display amounts ('125,894')."""
    top = top_paid_categories(spark, root)
    return top.select("rank", CATEGORY, format_amount("mean_usd").alias("mean_text"))


FORMATTED_TOP_CATEGORIES_SQL = TOP_PAID_CATEGORIES_SQL.replace(
    "SELECT * FROM (\n  SELECT CAST(row_number()",
    "SELECT rank, job_category, CASE WHEN mean_usd IS NULL THEN NULL ELSE "
    "format('{:,}', CAST(round(mean_usd) AS BIGINT)) END AS mean_text FROM (\n  SELECT CAST(row_number()",
)

DRILL_CATEGORY = "Data Engineer"


def top_titles_in_category(spark: SparkSession, root: str, category: str = DRILL_CATEGORY) -> DataFrame:
    """Drill-down: the ten best-paid titles of one job category."""
    cleaned = _cleaned(spark, root).filter(F.col(CATEGORY) == F.lit(category))
    return top_titles(cleaned)


TOP_TITLES_IN_CATEGORY_SQL = CLEANED_ROWS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_usd DESC NULLS LAST, job_title) AS INTEGER) AS rank,
         job_title, mean_usd
  FROM (SELECT job_title, avg(salary_in_usd) AS mean_usd FROM cleaned
        WHERE job_category = 'Data Engineer' GROUP BY job_title))
WHERE rank <= 10"""


def top_titles_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The drill-down of every category at once: top ten titles per category."""
    return top_titles(_cleaned(spark, root), by=[CATEGORY]).select(
        CATEGORY, "rank", "job_title", "mean_usd"
    )


TOP_TITLES_PER_CATEGORY_SQL = CLEANED_ROWS_SQL + """
SELECT * FROM (
  SELECT job_category,
         CAST(row_number() OVER (PARTITION BY job_category
                                 ORDER BY mean_usd DESC NULLS LAST, job_title) AS INTEGER) AS rank,
         job_title, mean_usd
  FROM (SELECT job_category, job_title, avg(salary_in_usd) AS mean_usd
        FROM cleaned GROUP BY job_category, job_title))
WHERE rank <= 10"""


# ----------------------------------------------------------------- histograms

MAXBINS = 40


def salary_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of cleaned salaries on round edges, about 40 bins at most."""
    return histogram(_cleaned(spark, root), MEASURE, MAXBINS)


_BINS_SQL = """
stats AS (SELECT min(salary_in_usd)::DOUBLE AS lo, max(salary_in_usd)::DOUBLE AS hi FROM {src}),
spans AS (SELECT lo, hi, CASE WHEN hi - lo <> 0 THEN hi - lo WHEN abs(lo) <> 0 THEN abs(lo) ELSE 1 END AS span
          FROM stats WHERE lo IS NOT NULL),
expo AS (SELECT *, floor(log10(span / 40)) AS e FROM spans),
steps AS (SELECT lo, hi, CASE
    WHEN span / (1 * pow(10, e - 1)) <= 40 THEN 1 * pow(10, e - 1)
    WHEN span / (2 * pow(10, e - 1)) <= 40 THEN 2 * pow(10, e - 1)
    WHEN span / (5 * pow(10, e - 1)) <= 40 THEN 5 * pow(10, e - 1)
    WHEN span / (1 * pow(10, e)) <= 40 THEN 1 * pow(10, e)
    WHEN span / (2 * pow(10, e)) <= 40 THEN 2 * pow(10, e)
    WHEN span / (5 * pow(10, e)) <= 40 THEN 5 * pow(10, e)
    WHEN span / pow(10, e + 1) <= 40 THEN pow(10, e + 1)
    ELSE pow(10, e + 2) END AS step FROM expo),
edges AS (SELECT step, floor(lo / step) * step AS start,
                 greatest(ceil(hi / step) * step, floor(lo / step) * step + step) AS stop FROM steps)"""

SALARY_HISTOGRAM_SQL = CLEANED_ROWS_SQL + "," + _BINS_SQL.format(src="cleaned") + """
SELECT b AS bin_start, b + step AS bin_end, count(*) AS n_values FROM (
  SELECT e.step, e.start + least(floor((c.salary_in_usd - e.start) / e.step),
                                round((e.stop - e.start) / e.step) - 1) * e.step AS b
  FROM cleaned c, edges e WHERE c.salary_in_usd IS NOT NULL)
GROUP BY b, step"""


def histogram_by_experience(spark: SparkSession, root: str) -> DataFrame:
    """Salary distribution per experience level on one shared set of bins."""
    labels = _labels(spark, root, "experience_level")
    cleaned = _cleaned(spark, root).filter(F.col(MEASURE).isNotNull())
    row = cleaned.agg(F.min(MEASURE).alias("lo"), F.max(MEASURE).alias("hi")).first()
    if row is None or row["lo"] is None:
        return histogram(cleaned.select("experience_level", MEASURE), MEASURE, MAXBINS, ["experience_level"]).select(
            F.col("experience_level").alias("experience"), "bin_start", "bin_end", "n_values"
        )
    bins = shared_histogram(
        cleaned, MEASURE, float(row["lo"]), float(row["hi"]), MAXBINS, ["experience_level"]
    )
    return bins.select(
        decode("experience_level", labels).alias("experience"), "bin_start", "bin_end", "n_values"
    )


HISTOGRAM_BY_EXPERIENCE_SQL = CLEANED_ROWS_SQL + "," + _BINS_SQL.format(src="cleaned") + """
SELECT coalesce(l.label, h.experience_level) AS experience, h.bin_start, h.bin_end, h.n_values FROM (
  SELECT experience_level, b AS bin_start, b + step AS bin_end, count(*) AS n_values FROM (
    SELECT c.experience_level, e.step,
           e.start + least(floor((c.salary_in_usd - e.start) / e.step),
                           round((e.stop - e.start) / e.step) - 1) * e.step AS b
    FROM cleaned c, edges e WHERE c.salary_in_usd IS NOT NULL)
  GROUP BY experience_level, b, step) h
LEFT JOIN code_labels l ON l.facet = 'experience_level' AND l.code = h.experience_level"""


# ----------------------------------------------------------------- detail rows

SEARCH_TERM = "engineer"


def detail_rows_search(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Cleaned rows whose text, in any column, contains the search term."""
    cleaned = _cleaned(spark, root)
    return cleaned.filter(row_matches(cleaned, term))


DETAIL_ROWS_SEARCH_SQL = CLEANED_ROWS_SQL + " SELECT * FROM cleaned WHERE " + " OR ".join(
    f"coalesce(contains(lower(CAST({c} AS VARCHAR)), 'engineer'), false)"
    for c in LOADED_COLUMNS + [CATEGORY]
)


# ----------------------------------------------------------------- labels

def classify_job_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw job title with its category by the ordered keyword rules."""
    rules = rules_from_table(read_title_rules(spark, root))
    titles = read_responses(spark, root).select("job_title").filter(F.col("job_title").isNotNull()).distinct()
    return titles.select("job_title", classify_keywords(F.col("job_title"), rules).alias(CATEGORY))


CLASSIFY_JOB_TITLES_SQL = """
SELECT t.job_title,
       coalesce(
         (SELECT min_by(r.category, r.rule_order) FROM title_rules r
           WHERE r.keyword IS NOT NULL AND contains(lower(t.job_title), r.keyword)),
         (SELECT min_by(category, rule_order) FROM title_rules WHERE keyword IS NULL)) AS job_category
FROM (SELECT DISTINCT job_title FROM salary_responses WHERE job_title IS NOT NULL) t"""


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label of every code seen in the three labelled columns."""
    labels = read_code_labels(spark, root)
    opts = facet_options_op(
        read_responses(spark, root),
        ["experience_level", "company_size", "remote_ratio"],
        labels={f: label_dict(labels, f) for f in ["experience_level", "company_size", "remote_ratio"]},
        unordered=["experience_level", "company_size", "remote_ratio"],
    )
    return opts.select("facet", F.col("value").alias("code"), "label")


DECODE_LABELS_SQL = """
WITH codes AS (
  SELECT DISTINCT 'experience_level' AS facet, experience_level AS code FROM salary_responses WHERE experience_level IS NOT NULL
  UNION ALL SELECT DISTINCT 'company_size', company_size FROM salary_responses WHERE company_size IS NOT NULL
  UNION ALL SELECT DISTINCT 'remote_ratio', CAST(remote_ratio AS VARCHAR) FROM salary_responses WHERE remote_ratio IS NOT NULL)
SELECT c.facet, c.code, coalesce(l.label, c.code) AS label
FROM codes c LEFT JOIN code_labels l ON l.facet = c.facet AND l.code = c.code"""
