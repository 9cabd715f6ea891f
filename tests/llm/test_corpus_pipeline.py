"""Stages of the corpus pipeline on rows with odd ids. All rows are made up for the tests."""

import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from paysight.llm import mixing
from paysight.session import checkpoint_dir

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id bigint, text string, lang string, source string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_a_copy_with_a_fifth_more_text_goes(spark):
    # 96 of 117 runs of five words are shared: a similarity of 0.82.
    rows = [(1, prose(1, 100), "xx", "s"), (2, f"{prose(1, 100)} {prose(2, 21)}", "xx", "s")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_tables_of_shingles_are_gone_before_documents_are_joined(spark):
    shared = Path(checkpoint_dir(spark))
    before = {p.name for p in shared.glob("*")}
    rows = [(1, prose(1, 100), "xx", "s"), (2, prose(1, 100), "xx", "s")]
    corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    left = {p.name.partition("-")[0] for p in shared.glob("*-*") if p.name not in before}
    assert left == {"rows", "copies"}


def test_texts_stay_where_no_language_is_labelled(spark):
    rows = [(1, "clean text", None, "s"), (2, None, None, "s"), (3, "12 34", None, "s"), (4, "жук", None, "s")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(seed, 100) for seed in range(4))
    texts = [
        (5, a), (1, a), (5, b), (None, f"{a} more"), (None, c), (None, f"{c} more"),
        (7, d), (7, f"{d} more"), (8, None), (8, None), (9, None),
    ]
    docs = spark.createDataFrame([(i, t, "xx", "s") for i, t in texts], DOCS).repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    found = Counter((r.doc_id, r.text and r.text.removesuffix(" more")) for r in kept)
    assert found == Counter([(1, a), (5, b), (None, c), (7, d), (8, None), (9, None)])


def test_rows_without_id_are_taken_to_their_targets(spark):
    rows = [(None, prose(k, 20 + k % 30), "xx", f"s{k % 3}") for k in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    targets = {r.source: r.target for r in mixing.source_targets(mixing.document_sizes(docs)).collect()}
    taken = Counter()
    for r in corpus_pipeline.mixed_by_source(spark, docs, "").collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[source] - target) <= 50 for source, target in targets.items()), (taken, targets)


def test_rare_numbers_are_redacted_in_a_large_corpus(spark):
    """The only phone numbers are in the documents that come last by their hash."""
    code = F.xxhash64("doc_id", "text") / 2.0**63
    phones = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("call 555 010 9999 now").alias("text"))
    others = spark.range(20_000, 80_000).select(F.col("id").alias("doc_id"), F.lit("order 12345678901 sent").alias("text"))
    docs = phones.filter(code > 0.95).union(others.filter(code < 0.95))
    redacted = corpus_pipeline.without_personal_data(spark, docs, "")
    texts = {r.text for r in redacted.filter("doc_id < 20000").select("text").distinct().collect()}
    assert texts == {"call <number> now"}
