"""Turn a folder of raw documents into a training mix.

Each stage takes ``(spark, docs, root)`` and returns documents. Its result is
written to the shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import duplicates, language, leaks, mixing, personal
from paysight.llm.storage import numbered, stored, stored_alone
from paysight.sources.tables import read_table

# Near copies share this percentage of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a text in some language; those without a letter go."""
    model = language.language_model(docs)
    whole = docs.select(F.struct("*").alias("document"), "text")
    labelled = language.label_languages(whole, model, ("document",))
    return labelled.filter("has_letters").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near copies only the row with the smallest id, once.

    Rows are told apart by a number of their own, so different texts that share
    an id, or have none, are kept or dropped each for itself. A row without an
    id stays only if its copies have none either. Texts without words are
    copies only of those with the same id.
    """
    rows = numbered(docs, "rows")
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    # Tables of shingles are gone before whole documents are shuffled.
    groups = stored_alone(lambda: duplicates.near_duplicates(texts, COPY_WORDS, COPY_PERCENT), "copies")
    groups = groups.withColumnRenamed("doc_id", "row")
    ids = rows.select("row", "document.doc_id", F.xxhash64("document.text").alias("code"))
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "code"))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "code", "row")
    first = groups.join(ids, "row").groupBy(group.alias("group"), wordless.alias("wordless"))
    first = first.agg(F.min(order)["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal.redacted(docs, personal.span_model(docs))


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, numbered by ``copy``.

    Each row is taken for itself, whatever its id. A column ``copy`` that is
    already there is replaced.
    """
    rows = numbered(docs.drop("copy"), "rows")
    # Chance comes from id and text, so that rows without an id differ in it.
    chance = F.xxhash64("document.doc_id", "document.text").alias("doc_id")
    texts = rows.select("row", chance, "document.source", "document.text")
    copies = mixing.mix_sources(texts, row="row").filter("copies > 0").select("row", "copies")
    taken = rows.join(copies, "row")
    return taken.select("document.*", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
