"""The detail table with a search index, so that rare terms open few files.

The index knows in which files each run of three characters occurs. A file can
hold a term only if it has all of the term's runs; the files that do are read
and searched as usual, so the result is that of a search through all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.text import display_text, row_matches
from paysight.plans.dashboard import SEARCH_TERM
from paysight.plans.salaries import read_cleaned
from paysight.schema import CLEANED_SCHEMA, COUNTRY
from paysight.session import new_shared_path

RUN = 3
FILE_ROWS = 100_000


def runs(text: Column) -> Column:
    """The different runs of three characters in ``text``; none if it is shorter or NULL."""
    starts = F.sequence(F.lit(1), F.length(text) - (RUN - 1))
    found = F.array_distinct(F.transform(starts, lambda start: F.substring(text, start, F.lit(RUN))))
    return F.when(F.length(text) >= RUN, found).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class SearchableRows:
    """Cleaned rows under ``path``, and beside them the files of each run of characters."""

    path: str

    def write(self, rows: DataFrame, file_rows: int = FILE_ROWS) -> None:
        """Store ``rows`` with similar titles together, then index the files."""
        spark = rows.sparkSession
        # The id spreads a frequent title over several files.
        rows = rows.select(*CLEANED_SCHEMA.names).repartitionByRange("job_title", COUNTRY, "response_id")
        rows = rows.sortWithinPartitions("job_title", COUNTRY, "response_id")
        rows.write.option("maxRecordsPerFile", file_rows).parquet(f"{self.path}/rows")
        stored = spark.read.schema(CLEANED_SCHEMA).parquet(f"{self.path}/rows")
        texts = F.array(*(F.lower(display_text(F.col(f.name), f.dataType)) for f in CLEANED_SCHEMA.fields))
        file = F.col("_metadata.file_name").alias("file")
        # Columns repeat few values in a file, so each value is cut into runs once.
        values = stored.select(file, F.explode(texts).alias("text")).filter("text IS NOT NULL").distinct()
        found = values.select("file", F.explode(runs(F.col("text"))).alias("run")).distinct()
        found.repartitionByRange("run", "file").sortWithinPartitions("run").write.parquet(f"{self.path}/runs")

    def files(self, spark: SparkSession, term: str) -> list[str] | None:
        """Names of the files that can hold ``term``; None if it is too short to tell."""
        wanted = spark.range(1).select(runs(F.lower(F.lit(term)))).first()[0]
        if not wanted:
            return None
        found = spark.read.parquet(f"{self.path}/runs").filter(F.col("run").isin(wanted))
        found = found.groupBy("file").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == len(wanted))
        return sorted(r.file for r in found.collect())

    def search(self, spark: SparkSession, term: str) -> DataFrame:
        """Rows whose text, in any column, contains ``term`` in any case."""
        files = self.files(spark, term)
        if files == []:
            return spark.createDataFrame([], CLEANED_SCHEMA)
        paths = [f"{self.path}/rows"] if files is None else [f"{self.path}/rows/{name}" for name in files]
        rows = spark.read.schema(CLEANED_SCHEMA).parquet(*paths)
        return rows.filter(row_matches(rows, term))


def search_stored_details(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Store the detail table with its index and search it for ``term``."""
    table = SearchableRows(new_shared_path(spark, "searchable"))
    table.write(read_cleaned(spark, root))
    return table.search(spark, term)
