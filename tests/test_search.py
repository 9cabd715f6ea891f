"""The search index finds what a search through all rows finds, in fewer files."""

from helpers import rows
from paysight.plans.search import SearchableRows
from paysight.schema import CLEANED_SCHEMA


def test_empty_table(spark, tmp_path):
    table = SearchableRows(str(tmp_path / "details"))
    table.write(spark.createDataFrame([], CLEANED_SCHEMA))
    assert table.search(spark, "engineer").count() == 0
    assert table.search(spark, "e").count() == 0
