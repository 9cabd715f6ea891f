"""The detail table stored in pages, so that opening one never sorts the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.plans.insights import DETAIL_ROWS_SORTED_SQL, detail_rows_sorted
from paysight.schema import CLEANED_SCHEMA, MEASURE
from paysight.session import new_shared_path

PAGE_ROWS = 1_000
# Pages in one folder; opening a page reads files of that folder only.
BOOK_PAGES = 100
_LONG = [T.StructField(name, T.LongType()) for name in ("position", "page", "book")]
STORED_SCHEMA = T.StructType([_LONG[0], *CLEANED_SCHEMA.fields, *_LONG[1:]])


@dataclass(frozen=True)
class DetailPages:
    """Rows with their ``position``, in folders ``book=...`` of consecutive pages."""

    path: str
    page_rows: int = PAGE_ROWS

    def write(self, rows: DataFrame) -> None:
        page = F.floor((F.col("position") - 1) / self.page_rows) + 1
        rows = rows.withColumn("page", page).withColumn("book", F.floor((page - 1) / BOOK_PAGES))
        rows = rows.repartitionByRange("page").sortWithinPartitions("book", "position")
        rows.write.partitionBy("book").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def page(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows of one page in order; only its folder is read."""
        rows = self.read(spark).filter((F.col("book") == (number - 1) // BOOK_PAGES) & (F.col("page") == number))
        return rows.drop("book", "page").orderBy("position")

    def directory(self, spark: SparkSession) -> DataFrame:
        """One row a page: its rows, and the response and amount of its first and last one."""
        ends = F.struct("response_id", MEASURE)
        pages = self.read(spark).groupBy("page").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min_by(ends, "position").alias("first"),
            F.max_by(ends, "position").alias("last"),
        )
        return pages.select(
            "page", "n_rows",
            F.col("first.response_id").alias("first_response_id"), F.col(f"first.{MEASURE}").alias("first_usd"),
            F.col("last.response_id").alias("last_response_id"), F.col(f"last.{MEASURE}").alias("last_usd"),
        )


def publish_detail_pages(spark: SparkSession, root: str, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Store the detail table, sorted by salary, in pages; returns their directory."""
    pages = DetailPages(new_shared_path(spark, "detail-pages"), page_rows)
    pages.write(detail_rows_sorted(spark, root))
    return pages.directory(spark)


PUBLISH_DETAIL_PAGES_SQL = f"""
SELECT (position - 1) // {PAGE_ROWS} + 1 AS page, count(*) AS n_rows,
       first(response_id ORDER BY position) AS first_response_id,
       first(salary_in_usd ORDER BY position) AS first_usd,
       last(response_id ORDER BY position) AS last_response_id,
       last(salary_in_usd ORDER BY position) AS last_usd
FROM ({DETAIL_ROWS_SORTED_SQL}) GROUP BY page"""
