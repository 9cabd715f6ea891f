"""Text quality, learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning needs no examples of bad text. The unlabelled
texts are a mix of good and bad ones in a known share, so the loss on bad texts
is what remains of the loss on unlabelled ones after the good share is taken
away. That remainder is kept from going below zero, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.samples import bounded_sample, held_out
from paysight.llm.storage import stored
from paysight.llm.words import NON_SPACE, slices, text_bytes, words_of
from paysight.sources.tables import read_table

# The most trusted and the most unlabelled rows that a model is fitted on.
SAMPLE_ROWS = 10_000
BINS = 16
STEPS = 400
THRESHOLD = 0.7

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SENTENCE = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"])
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~(_UPPER | _LOWER | _DIGIT | _SENTENCE)
FEATURES = [
    "words", "word_length", "upper", "digits", "sentence_marks", "symbols",
    "repeated_next", "distinct", "symbol_words", "lines",
]


def quality_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text, all in proportion to its length but the first."""
    data, offsets = text_bytes(texts)
    words = words_of(texts, NON_SPACE)
    counts, document = words.counts, words.document
    n = np.maximum(counts, 1)
    size = np.maximum(np.diff(offsets), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    def per_word(value: np.ndarray) -> np.ndarray:
        return np.bincount(document, value, len(counts)) / n

    same = np.zeros(len(words.code), bool)
    same[1:] = (words.code[1:] == words.code[:-1]) & (document[1:] == document[:-1])
    pair = (document.astype(np.uint64) << np.uint64(40)) | (words.code >> np.uint64(24))
    distinct = np.bincount((np.unique(pair) >> np.uint64(40)).astype(int), minlength=len(counts))
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    return np.column_stack(
        [
            np.log1p(counts), per_word(words.end - words.begin), share(_UPPER), share(_DIGIT),
            share(_SENTENCE), share(_SYMBOL), per_word(same), distinct / np.sqrt(n),
            per_word(symbols[words.end] > symbols[words.begin]), share(_BYTES == 0x0A),
        ]
    )


def with_features(docs: DataFrame, features_of, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row and ``features``, numbers that describe its text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = list(features_of(batch.column("text")))
            yield pa.RecordBatch.from_pydict(
                {"kept": batch.column("kept"), "features": pa.array(rows, pa.list_(pa.float64()))}
            )

    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    empty = F.expr("CAST(array() AS array<double>)").alias("features")
    return rows.mapInArrow(describe, rows.select("kept", empty).schema).select("kept.*", "features")


@dataclass
class Model:
    """A logistic model that is additive over ranges of each feature."""

    edges: np.ndarray  # feature, range
    weights: np.ndarray  # feature, range
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights.ravel()[_ranges(features, self.edges)].sum(1) - self.bias))


def _ranges(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each feature, the position of its range in a flat table of weights."""
    columns = [
        np.searchsorted(e, x, "right") + k * (len(e) + 1) for k, (e, x) in enumerate(zip(edges, features.T))
    ]
    return np.column_stack(columns)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk of a logistic loss by gradient descent."""
    both = np.concatenate([positive, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    size = edges.shape[0] * BINS
    places = [_ranges(x, edges) for x in (positive, unlabelled)]
    weights, bias = np.zeros(size), 0.0
    speed, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-weights[x].sum(axis=1) - bias)) for x in places)
        as_bad = -np.log(np.maximum(1 - u, 1e-12)).mean() + prior * np.log(np.maximum(1 - p, 1e-12)).mean()
        good, bad_p, bad_u = prior * (p - 1) / len(p), -prior * p / len(p), u / len(u)
        if as_bad >= 0:
            slopes = good + bad_p, bad_u
        else:  # undo the overfitting before anything else
            slopes = -bad_p, -bad_u
        slope = np.zeros(size)
        for place, x in zip(places, slopes):
            slope += np.bincount(place.ravel(), np.repeat(x, place.shape[1]), size)
        slope = np.append(slope + 1e-4 * weights, sum(x.sum() for x in slopes))
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(edges, weights.reshape(len(edges), BINS), bias)


def quality_model(features: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on texts labelled 1 and on texts without a label.

    The share of good texts among unlabelled ones is estimated by their share
    among labelled ones. Without a labelled text of each kind, or without any
    unlabelled text, all labelled texts stand in for the unlabelled ones.
    """
    labels = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = stored(features.join(labels, "doc_id", "left").select("doc_id", "features", "quality"), "labelled")
    share = rows.agg(F.avg("quality")).first()[0]
    prior = min(max(share if share is not None else 0.5, 0.01), 0.99)

    def sample(condition: str) -> np.ndarray:
        some = bounded_sample(rows.filter(condition), ["doc_id", "features"], most_rows)
        return np.array(some.select("features").toPandas()["features"].tolist()).reshape(-1, len(FEATURES))

    positive, unlabelled = sample("quality = 1"), sample("quality IS NULL")
    unlabelled = unlabelled if len(unlabelled) else sample("quality IS NOT NULL")
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros((len(FEATURES), BINS - 1)), np.zeros((len(FEATURES), BINS)), 0.0)
    return fit(positive, unlabelled, prior)


def score_quality(features: DataFrame, model: Model) -> DataFrame:
    """``features`` with a ``score`` from 0 to 1 in place of the features."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("features").to_pylist()).reshape(-1, len(FEATURES))
            rest = batch.drop_columns(["features"])
            yield rest.append_column("score", pa.array(model.score(rows)))

    schema = features.drop("features").withColumn("score", F.lit(0.0)).schema
    return features.mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of them.

    Columns: ``doc_id``, ``held_out`` (not learned from), ``score`` and
    ``predicted`` (1 from a score of 0.7). Null and empty texts are scored
    like any other text, by their features, which are all zero.
    """
    features = stored(with_features(read_table(spark, root, "documents"), quality_features), "features")
    outside = held_out("doc_id", 4, 2)
    model = quality_model(features.filter(~outside), read_table(spark, root, "labels"))
    return score_quality(features, model).select(
        "doc_id", outside.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
