"""The salary preset: column roles, cleaning rules and the cleaning chain.

Cleaning runs in this order, and the order matters:

1. load: rename ``employee_residence`` to ``country`` and drop rows missing
   ``work_year``, ``salary``, ``country`` or ``job_title``;
2. facet filter (a selection; "all" still drops NULL facet values);
3. per-country inclusive 1.5 * IQR fences over the selected rows, once;
   countries with fewer than 3 non-NULL salaries pass whole;
4. exclusions: country ``CD``, and country ``DZ`` with salary 100000
   (null-safe, so a ``DZ`` row with a NULL salary stays);
5. ``job_category`` from ordered keyword rules.

Fences follow the selection, so a narrowed selection is cleaned on its own
rows, never filtered after cleaning everything (except for the country facet,
whose groups are the fence groups themselves).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.classify import KeywordRules, classify_keywords, rules_from_table
from paysight.functions.labels import encode_values, label_dict
from paysight.operators.cleaning import (
    drop_incomplete,
    exclude_matching,
    exclude_values,
    iqr_outlier_filter,
    rename_columns,
)
from paysight.operators.facets import facet_filter
from paysight.schema import CATEGORY, COUNTRY, LOADED_COLUMNS, MEASURE, RESIDENCE
from paysight.sources.tables import (
    read_code_labels,
    read_responses,
    read_title_rules,
)

REQUIRED_COLUMNS = ["work_year", "salary", COUNTRY, "job_title"]
FACET_COLUMNS = ["work_year", COUNTRY, "job_title", "experience_level"]
FENCE_K = 1.5
FENCE_MIN_VALUES = 3
# Countries whose rows never reach the dashboard, and one country/salary pair
# that is removed as a known bad value.
EXCLUDED_COUNTRIES = ["CD"]
EXCLUDED_MATCH = {COUNTRY: "DZ", MEASURE: 100000}
LABELLED_FACETS = ["experience_level", "company_size", "remote_ratio"]


@dataclass(frozen=True)
class Selection:
    """Dashboard filter state. ``None`` is "all", ``[]`` is "none".

    ``experience`` may hold display labels (``'Senior'``) or codes; labels
    are turned into codes with the experience dictionary.
    """

    work_years: Sequence[int] | None = None
    countries: Sequence[str] | None = None
    job_titles: Sequence[str] | None = None
    experience: Sequence[str] | None = None

    def facets(self, experience_labels: dict[str, str]) -> dict[str, Sequence | None]:
        return {
            "work_year": None if self.work_years is None else list(self.work_years),
            COUNTRY: None if self.countries is None else list(self.countries),
            "job_title": None if self.job_titles is None else list(self.job_titles),
            "experience_level": encode_values(
                None if self.experience is None else list(self.experience),
                experience_labels,
            ),
        }


ALL = Selection()


@dataclass(frozen=True)
class Dictionaries:
    """Small configuration read once per job: title rules and code labels."""

    rules: KeywordRules
    labels: dict[str, dict[str, str]]

    @property
    def experience(self) -> dict[str, str]:
        return self.labels["experience_level"]

    @classmethod
    def from_tables(cls, title_rules: DataFrame | None, code_labels: DataFrame | None):
        rules = rules_from_table(title_rules) if title_rules is not None else KeywordRules((), None)
        labels = {f: (label_dict(code_labels, f) if code_labels is not None else {}) for f in LABELLED_FACETS}
        return cls(rules, labels)

    @classmethod
    def load(cls, spark: SparkSession, root: str, rules: bool = True, labels: bool = True):
        return cls.from_tables(
            read_title_rules(spark, root) if rules else None,
            read_code_labels(spark, root) if labels else None,
        )


def load_salaries(responses: DataFrame) -> DataFrame:
    """The loaded rows: residence renamed to ``country``, incomplete rows dropped."""
    renamed = rename_columns(responses, {RESIDENCE: COUNTRY})
    return drop_incomplete(renamed, REQUIRED_COLUMNS)


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    return load_salaries(read_responses(spark, root))


def select_rows(
    loaded: DataFrame,
    selection: Selection = ALL,
    experience_labels: dict[str, str] | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    return facet_filter(loaded, selection.facets(experience_labels or {}), ignore)


def remove_outliers(selected: DataFrame, by: Sequence[str] = (), approx_accuracy: int | None = None) -> DataFrame:
    """Per-country fences over the selected rows (``by`` adds outer group keys)."""
    return iqr_outlier_filter(
        selected, [*by, COUNTRY], MEASURE, FENCE_K, FENCE_MIN_VALUES, approx_accuracy
    )


def apply_exclusions(df: DataFrame) -> DataFrame:
    return exclude_matching(exclude_values(df, COUNTRY, EXCLUDED_COUNTRIES), EXCLUDED_MATCH)


def exclusion_survivor() -> Column:
    """True for a row that :func:`apply_exclusions` keeps."""
    hit = F.lit(True)
    for column, value in EXCLUDED_MATCH.items():
        hit = hit & F.col(column).eqNullSafe(F.lit(value))
    return ~F.coalesce(F.col(COUNTRY).isin(EXCLUDED_COUNTRIES), F.lit(False)) & ~hit


def add_category(df: DataFrame, rules: KeywordRules) -> DataFrame:
    return df.withColumn(CATEGORY, classify_keywords(F.col("job_title"), rules))


def clean_selected(
    selected: DataFrame,
    rules: KeywordRules,
    by: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Steps 3-5 on rows that already passed the facet filter."""
    kept = remove_outliers(selected, by, approx_accuracy)
    return add_category(apply_exclusions(kept), rules)


def clean_salaries(
    loaded: DataFrame,
    dicts: Dictionaries,
    selection: Selection = ALL,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """The cleaned rows of a selection: loaded columns plus ``job_category``."""
    selected = select_rows(loaded, selection, dicts.experience, ignore)
    return clean_selected(selected, dicts.rules)


def read_cleaned(spark: SparkSession, root: str, selection: Selection = ALL) -> DataFrame:
    dicts = Dictionaries.load(spark, root, labels=selection.experience is not None)
    return clean_salaries(read_loaded(spark, root), dicts, selection)


LOADED_ROWS_SQL = """
loaded AS (
  SELECT response_id, submitted_at, ingested_at, work_year, experience_level,
         employment_type, job_title, salary, salary_currency, salary_in_usd,
         employee_residence AS country, remote_ratio, company_location, company_size
  FROM salary_responses
  WHERE work_year IS NOT NULL AND salary IS NOT NULL
    AND employee_residence IS NOT NULL AND job_title IS NOT NULL)"""

# Cleaned rows with every facet "all", as DuckDB SQL over the raw tables.
CLEANED_ROWS_SQL = "WITH" + LOADED_ROWS_SQL + """,
faceted AS (SELECT * FROM loaded WHERE experience_level IS NOT NULL),
fences AS (
  SELECT country, count(salary_in_usd) AS n_values,
         quantile_cont(salary_in_usd, 0.25) AS q1,
         quantile_cont(salary_in_usd, 0.75) AS q3
  FROM faceted GROUP BY country),
kept AS (
  SELECT f.* FROM faceted f JOIN fences x ON f.country = x.country
  WHERE x.n_values < 3
     OR (f.salary_in_usd >= x.q1 - 1.5 * (x.q3 - x.q1)
         AND f.salary_in_usd <= x.q3 + 1.5 * (x.q3 - x.q1))),
excluded AS (
  SELECT * FROM kept
  WHERE country IS DISTINCT FROM 'CD'
    AND NOT (country IS NOT DISTINCT FROM 'DZ' AND salary_in_usd IS NOT DISTINCT FROM 100000)),
title_category AS (
  SELECT t.job_title,
         coalesce(
           (SELECT min_by(r.category, r.rule_order) FROM title_rules r
             WHERE r.keyword IS NOT NULL AND contains(lower(t.job_title), r.keyword)),
           (SELECT min_by(category, rule_order) FROM title_rules WHERE keyword IS NULL)
         ) AS job_category
  FROM (SELECT DISTINCT job_title FROM excluded) t),
cleaned AS (
  SELECT e.*, c.job_category FROM excluded e JOIN title_category c ON e.job_title = c.job_title)
"""

CLEANED_SQL = CLEANED_ROWS_SQL + "SELECT " + ", ".join(LOADED_COLUMNS + [CATEGORY]) + " FROM cleaned"
