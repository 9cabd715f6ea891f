"""The full report's panels agree with the single-panel jobs."""

from paysight.plans import dashboard as d
from paysight.plans.report import SalaryReport


def test_report_panels_match_the_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = SalaryReport(spark, folder)
    panels = report.panels()
    assert sorted(map(tuple, panels["kpis"].collect())) == sorted(map(tuple, d.salary_kpis(spark, folder).collect()))
    ranking = [(r.rank, r.job_category) for r in panels["ranking"].orderBy("rank").collect()]
    assert ranking == [(r.rank, r.job_category) for r in d.top_paid_categories(spark, folder).orderBy("rank").collect()]
    assert panels["detail"].count() == d.clean_salaries(spark, folder).count()
    long = report.long_form()
    kpi_rows = {r.metric: r.value for r in long.filter("panel = 'kpis'").collect()}
    assert kpi_rows["mean_usd"] == panels["kpis"].first().mean_usd
    assert set(r.panel for r in long.select("panel").distinct().collect()) >= {
        "kpis", "map", "yearly_trend", "histogram", "ranking", "by_experience", "detail"}
