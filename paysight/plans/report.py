"""Every dashboard panel for one selection.

The cleaned rows are computed once and written to a table in the shared
checkpoint folder. This cuts the lineage (a lost executor recomputes nothing
upstream of the table) and keeps no cache alive in the session. One pass over that
table counts the salaries of every group that a panel shows, and the panels read
these counts; only the detail rows read the table again. ``long_form()`` stacks
the panels into one ``panel, key, metric, value, row`` table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.labels import decode
from paysight.functions.text import row_matches
from paysight.operators.counts import amounts_of_counts, count_cube
from paysight.operators.lookup import iso3_enrich
from paysight.operators.summaries import histogram, top_k, with_share
from paysight.plans.dashboard import TOP_K
from paysight.plans.salaries import ALL, Dictionaries, Selection, clean_salaries, read_loaded
from paysight.schema import CATEGORY, COUNTRY, MEASURE
from paysight.session import written
from paysight.sources.tables import read_country_codes

GROUPINGS = [
    ("work_year",), (COUNTRY,), (CATEGORY,), (CATEGORY, "job_title"),
    ("experience_level",), ("company_size",), ("remote_ratio",),
]


class SalaryReport:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        selection: Selection = ALL,
        category: str | None = None,
        search: str | None = None,
    ):
        self.dicts = Dictionaries.load(spark, root)
        # The map obeys every facet but the country. Fences are per country, so
        # the country facet can be applied after cleaning.
        rows = clean_salaries(read_loaded(spark, root), self.dicts, selection, ignore=[COUNTRY])
        countries = selection.countries
        chosen = F.lit(True) if countries is None else F.col(COUNTRY).isin(list(countries))
        rows = written(rows.withColumn("chosen", chosen), "report-cleaned")
        self.cleaned = rows.filter("chosen").drop("chosen")
        self.cube = count_cube(rows, [("chosen", *own) for own in GROUPINGS], MEASURE)
        self.codes = read_country_codes(spark, root)
        self.category = category
        self.search = search

    def _counts(self, *by: str) -> DataFrame:
        return self.cube.counts("chosen", *by).filter("chosen")

    def _means(self, by: str, rows: DataFrame | None = None) -> DataFrame:
        mean = amounts_of_counts(MEASURE)["mean"].alias("mean_usd")
        rows = self._counts(by) if rows is None else rows
        return rows.filter(F.col(by).isNotNull()).groupBy(by).agg(mean)

    def _kpis(self) -> DataFrame:
        """The headline figures, each from the counts of its own grouping."""
        rows = self.cube.table.filter("chosen")
        of = lambda name: F.when(F.col("grouping") == self.cube.place("chosen", name), F.col(name))
        value = F.when(F.col("grouping") == self.cube.place("chosen", "work_year"), F.col(MEASURE))
        figures = amounts_of_counts("value")
        rows = rows.select(value.alias("value"), "n", *(of(c).alias(c) for c in (COUNTRY, "job_title", CATEGORY)))
        names = ("mean", "median", "min", "max")
        return rows.agg(
            *(F.coalesce(figures[x].cast("long"), F.lit(0)).alias(f"{x}_usd") for x in names),
            F.count_distinct(COUNTRY).alias("n_countries"),
            F.count_distinct("job_title").alias("n_titles"),
            F.count_distinct(CATEGORY).alias("n_categories"),
        )

    def panels(self) -> dict[str, DataFrame]:
        c = self.cleaned
        labels = self.dicts.labels
        if self.category is None:
            ranking = top_k(self._means(CATEGORY), CATEGORY, "mean_usd", TOP_K).select("rank", CATEGORY, "mean_usd")
        else:
            titles = self._counts("job_title").filter(F.col(CATEGORY) == self.category)
            ranking = top_k(self._means("job_title", titles), "job_title", "mean_usd", TOP_K)
            ranking = ranking.select("rank", "job_title", "mean_usd")
        modes = self._counts("remote_ratio").filter(F.col("remote_ratio").isNotNull())
        modes = modes.groupBy(decode(F.col("remote_ratio"), labels["remote_ratio"]).alias("mode"))
        return {
            "kpis": self._kpis(),
            "map": iso3_enrich(self._means(COUNTRY, self.cube.counts("chosen", COUNTRY)), COUNTRY, self.codes),
            "yearly_trend": self._means("work_year"),
            "histogram": histogram(self._counts("work_year"), MEASURE, 40, times="n"),
            "ranking": ranking,
            "by_experience": self._means("experience_level").select(
                decode("experience_level", labels["experience_level"]).alias("experience"), "mean_usd"
            ),
            "by_company_size": self._means("company_size").select(
                decode("company_size", labels["company_size"]).alias("company_size"), "mean_usd"
            ),
            "remote_share": with_share(modes.agg(F.sum("n").alias("n_rows"))),
            "detail": c.filter(row_matches(c, self.search)) if self.search is not None else c,
        }

    def long_form(self) -> DataFrame:
        """All panels stacked as ``panel, key, metric, value, row``.

        ``row`` is null but for detail rows: there it holds the whole row as
        JSON, with its ``response_id`` as ``key``.
        """
        p = self.panels()
        parts = []

        def melt(name: str, df: DataFrame, key: str, metrics: list[str]) -> DataFrame:
            return df.select(
                F.lit(name).alias("panel"),
                F.col(key).cast("string").alias("key"),
                F.explode(
                    F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
                ).alias("_m"),
            ).select("panel", "key", "_m.metric", "_m.value", F.lit(None).cast("string").alias("row"))

        kpis = p["kpis"].withColumn("_key", F.lit(None).cast("string"))
        parts.append(melt("kpis", kpis, "_key", [c for c in kpis.columns if c != "_key"]))
        parts.append(melt("map", p["map"].withColumn("_key", F.concat_ws("/", COUNTRY, "iso_alpha")), "_key", ["mean_usd"]))
        parts.append(melt("yearly_trend", p["yearly_trend"], "work_year", ["mean_usd"]))
        parts.append(melt("histogram", p["histogram"], "bin_start", ["bin_end", "n_values"]))
        rank_key = "job_title" if self.category is not None else CATEGORY
        parts.append(melt("ranking", p["ranking"], rank_key, ["rank", "mean_usd"]))
        parts.append(melt("by_experience", p["by_experience"], "experience", ["mean_usd"]))
        parts.append(melt("by_company_size", p["by_company_size"], "company_size", ["mean_usd"]))
        parts.append(melt("remote_share", p["remote_share"], "mode", ["n_rows", "share"]))
        detail = p["detail"].agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_key", F.lit(None).cast("string"))
        parts.append(melt("detail", detail, "_key", ["n_rows"]))
        rows = p["detail"].select(
            F.lit("detail").alias("panel"),
            F.col("response_id").cast("string").alias("key"),
            F.lit("row").alias("metric"),
            F.lit(None).cast("double").alias("value"),
            F.to_json(F.struct("*")).alias("row"),
        )
        parts.append(rows)
        return reduce(lambda a, b: a.unionByName(b), parts)


def salary_report(spark: SparkSession, root: str) -> DataFrame:
    """All panels of the unfiltered dashboard, stacked in long form."""
    return SalaryReport(spark, root).long_form()
