"""Toxic text, found by boosted trees over a few dense features.

The features count insults, how near they stand to a second person, capitals,
punctuation and insults disguised with digits or symbols. Insults are a short
list and words that occur almost only in texts labelled toxic. The lexicon, the
trees and their calibration by isotonic regression are each fitted on labelled
texts that the others haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.quality import with_features
from paysight.llm.samples import bounded_sample, held_out
from paysight.llm.storage import stored
from paysight.llm.words import (
    LETTERS_AND_DIGITS, Words, find_words, slices, text_bytes, word_codes, words_of,
)
from paysight.sources.tables import read_table

# Labelled rows that all parts of the model are fitted on.
SAMPLE_ROWS = 40_000
# A word is learned as an insult from so many toxic texts, if so many of the
# labelled texts with it are toxic. The most frequent ones are kept.
LEAST_TOXIC_TEXTS = 4
LEAST_TOXIC_SHARE = 0.8
MOST_LEARNED = 20_000
THRESHOLD = 0.7
NEAR_WORDS = 5

INSULTS = """
    arschloch bastard bitch clown connard cretin cunt degenerate disgusting dumb dumbass fool
    fuck fucking garbage gilipollas hate idiot idiota idiotic imbecile imbécile jerk loser lowlife
    miststück moron pathetic pendejo pig retard salaud scum scumbag shit slut stupid trash ugly
    vermin whore worthless
"""
SECOND_PERSON = """
    you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tú usted
"""
# Digits and symbols that stand in for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_INSULTS = np.unique(word_codes(INSULTS, LETTERS_AND_DIGITS))
_SECOND_PERSON = np.unique(word_codes(SECOND_PERSON, LETTERS_AND_DIGITS))
_BYTES = np.arange(256)
_PLAIN = np.arange(256, dtype=np.uint8)
for _symbol, _letter in DISGUISES.items():
    _PLAIN[ord(_symbol)] = ord(_letter)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_PUNCTUATION = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~LETTERS_AND_DIGITS


def _near(words: Words, places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether one of ``others`` stands within a few words of each place, in its document."""
    if not len(others):
        return np.zeros(len(places), bool)
    after = np.searchsorted(others, places)
    found = np.zeros(len(places), bool)
    for k in (after - 1, after):
        other = others[np.clip(k, 0, len(others) - 1)]
        found |= (np.abs(other - places) <= NEAR_WORDS) & (words.document[other] == words.document[places])
    return found


def learned_insults(texts: DataFrame) -> np.ndarray:
    """Sorted codes of words that occur almost only in toxic texts.

    ``texts`` has ``text`` and ``toxic``, 1 or 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), LETTERS_AND_DIGITS)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            sets = [np.unique(words.code[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            codes = np.concatenate([np.zeros(0, np.uint64), *sets])
            kinds = np.repeat(toxic, [len(x) for x in sets])
            codes, place = np.unique(codes, return_inverse=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "word": codes.astype(np.int64),
                    "toxic": np.bincount(place, kinds, len(codes)).astype(np.int64),
                    "texts": np.bincount(place, minlength=len(codes)),
                }
            )

    words = texts.select("text", "toxic").mapInArrow(count, "word bigint, toxic bigint, texts bigint")
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    words = words.filter((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (F.col("toxic") >= LEAST_TOXIC_SHARE * F.col("texts")))
    words = words.orderBy(F.desc("toxic"), "word").limit(MOST_LEARNED)
    return np.unique(words.select("word").toPandas()["word"].to_numpy(np.int64).astype(np.uint64))


def toxicity_features(lexicon: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """The features of texts, with the sorted word codes of a lexicon of insults."""
    return lambda texts: _features(texts, lexicon)


def _features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """For each text: insults (number, different ones, share of words), those near
    a second person, disguised insults, and shares of capitals and punctuation."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, LETTERS_AND_DIGITS)
    plain = find_words(_PLAIN[data], offsets, LETTERS_AND_DIGITS)
    n_texts = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def per_text(words: Words, places: np.ndarray) -> np.ndarray:
        return np.bincount(words.document[places], minlength=n_texts)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    insults = np.flatnonzero(np.isin(words.code, lexicon))
    persons = np.flatnonzero(np.isin(words.code, _SECOND_PERSON))
    number = per_text(words, insults)
    which = words.document[insults] * len(lexicon) + np.searchsorted(lexicon, words.code[insults])
    different = np.bincount(np.unique(which) // len(lexicon), minlength=n_texts)
    # Insults in the plain reading that are none as written.
    hidden = np.flatnonzero(np.isin(plain.code, lexicon))
    hidden = hidden[~np.isin(plain.begin[hidden], words.begin[insults])]
    return np.column_stack(
        [
            number, different, number / np.maximum(words.counts, 1),
            per_text(words, insults[_near(words, insults, persons)]),
            per_text(plain, hidden), share(_UPPER), share(_PUNCTUATION),
        ]
    ).astype(float)


def score_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id`` and a calibrated ``score`` from 0 to 1 for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``, 1 or 0; up to ``SAMPLE_ROWS`` of
    its rows are used. If their texts are all alike, or missing, every text
    gets the share of toxic ones among them, 0 without any. Null and empty
    texts are scored by their features, which are all zero. Repeated rows are
    scored alone. Only ``doc_id`` and ``text`` are read.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    sample = stored(bounded_sample(labels, ["doc_id"], SAMPLE_ROWS).withColumn("part", part), "labels")
    # The sample's size is bounded, so it is sent to the texts.
    known = docs.select("doc_id", "text").join(F.broadcast(sample.filter("part IN (0, 2)")), "doc_id")
    lexicon = np.union1d(_INSULTS, learned_insults(known))
    features = stored(with_features(docs, toxicity_features(lexicon)), "features")

    vector = array_to_vector("features").alias("vector")
    rows = features.join(F.broadcast(sample.filter("part IN (1, 3)")), "doc_id")
    rows = rows.select(vector, F.col("toxic").cast("double"), (F.col("part") == 1).alias("late"))
    rows = stored(rows, "labelled")
    mixed = rows.groupBy("late").agg(F.count_distinct("toxic").alias("n")).filter("n = 2").count()
    if mixed < 2:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return features.select("doc_id", F.lit(float(share)).alias("score"))
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=15, maxDepth=3, seed=seed)
    trees = trees.fit(rows.filter("NOT late"))
    raw = vector_to_array("probability")[1].alias("raw")
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score")
    curve = curve.fit(trees.transform(rows.filter("late")).select(raw, "toxic"))
    scored = trees.transform(features.select("doc_id", vector)).select("doc_id", raw)
    return curve.transform(scored).select("doc_id", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of them.

    Columns: ``doc_id``, ``held_out`` (not learned from), ``score`` and
    ``predicted`` (1 from a score of 0.7).
    """
    outside = held_out("doc_id", 3, 1)
    labels = read_table(spark, root, "labels").filter(~outside)
    return score_toxicity(read_table(spark, root, "documents"), labels).select(
        "doc_id", outside.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
