"""Licence notices in text, found through a positional index of rare words.

The index lists where each word stands in the known notices. A notice is
looked up by the rarest word of its key phrase, judged by how many documents
hold the word. That gives the place where the notice would begin; its other
words are then compared at their relative positions, and the key phrase must
stand there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.words import LETTERS_AND_DIGITS, Words, slices, word_codes, words_of
from paysight.sources.tables import read_table

# (label, key phrase, notice around it)
PHRASES = [
    ("mit", "mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
]
NOTICES = [
    ("agpl", "affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification"),
    ("cc-by", "cc by 4", "licensed under cc by 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0", "cc0 1 0 universal"),
    ("isc", "permission to use copy modify and or distribute",
     "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl", "lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("proprietary", "all rights reserved", "all rights reserved"),
    ("unlicense", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
]


@dataclass
class Notice:
    label: str
    base: bool
    words: np.ndarray
    key: slice  # the key phrase within the words
    anchor: int  # its rarest word
    weight: np.ndarray  # rarity of each word, summing to 1


def _documents_with(docs: DataFrame, codes: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted ``codes``; the last value counts all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(codes) + 1, np.int64)
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), LETTERS_AND_DIGITS)
            place = np.minimum(np.searchsorted(codes, words.code), len(codes) - 1)
            known = np.flatnonzero(codes[place] == words.code)
            pairs = np.unique(words.document[known] * len(codes) + place[known])
            total[:-1] += np.bincount(pairs % len(codes), minlength=len(codes))
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(total)), "documents": total})

    counted = docs.select("text").mapInArrow(count, "word bigint, documents bigint")
    found = np.zeros(len(codes) + 1)
    for word, n in counted.groupBy("word").agg(F.sum("documents")).collect():
        found[word] = n
    return found


def notice_index(docs: DataFrame) -> list[Notice]:
    """Known notices with the rarity of their words in ``docs``."""
    split = lambda text: word_codes(text, LETTERS_AND_DIGITS)
    known = [(True, *x) for x in PHRASES] + [(False, *x) for x in NOTICES]
    codes = np.unique(np.concatenate([split(text) for *_, text in known]))
    found = _documents_with(docs, codes)
    rarity = np.log((1 + found[-1]) / (1 + found[:-1])) + 0.01
    notices = []
    for base, label, phrase, text in known:
        words, key = split(text), split(phrase)
        start = next(i for i in range(len(words)) if (words[i : i + len(key)] == key).all())
        weight = rarity[np.searchsorted(codes, words)]
        anchor = start + int(np.argmax(weight[start : start + len(key)]))
        part = slice(start, start + len(key))
        notices.append(Notice(label, base, words, part, anchor, weight / weight.sum()))
    return notices


def find_notice(words: Words, anchors: np.ndarray, notice: Notice) -> tuple[np.ndarray, np.ndarray]:
    """Where the key phrase stands, and what part of the whole notice stands around it."""
    document = np.searchsorted(words.first, anchors, "right") - 1
    low, high = words.first[document], words.first[document + 1]
    at = (anchors - notice.anchor)[:, None] + np.arange(len(notice.words))
    inside = (at >= low[:, None]) & (at < high[:, None])
    equal = inside & (words.code[np.clip(at, 0, len(words.code) - 1)] == notice.words)
    whole = equal[:, notice.key].all(axis=1)
    return at[whole, notice.key.start], equal[whole] @ notice.weight


def _scan(notices: list[Notice]):
    anchors = np.unique([n.words[n.anchor] for n in notices])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), LETTERS_AND_DIGITS)
            rare = np.flatnonzero(np.isin(words.code, anchors))
            places: list[list[int]] = [[] for _ in words.counts]
            labels: list[list[set]] = [[set(), set()] for _ in words.counts]
            score = np.zeros(len(places))
            for notice in notices:
                own = rare[words.code[rare] == notice.words[notice.anchor]]
                for at, part in zip(*find_notice(words, own, notice)):
                    d = int(np.searchsorted(words.first, at, "right")) - 1
                    labels[d][1].add(notice.label)
                    score[d] = max(score[d], min(part, 1.0))
                    if notice.base:
                        labels[d][0].add(notice.label)
                        places[d].append(int(at - words.first[d]))
            yield pa.RecordBatch.from_pydict(
                {
                    "kept": batch.column("kept"),
                    "n_words": pa.array(words.counts, pa.int64()),
                    "places": pa.array([sorted(x) for x in places], pa.list_(pa.int64())),
                    "base_labels": pa.array([sorted(x) for x, _ in labels], pa.list_(pa.string())),
                    "labels": pa.array([sorted(x) for _, x in labels], pa.list_(pa.string())),
                    "score": pa.array(score),
                }
            )

    return scan


def find_licences(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licence notices of each text.

    Words are runs of digits, letters and characters outside ASCII, with A-Z
    lower-cased. Returns for each row of ``docs`` the columns ``keep`` and
    ``n_words``, ``places`` (first word of each phrase of ``PHRASES``),
    ``base_labels`` (of those phrases), ``labels`` (of all notices) and
    ``score`` (0 to 1: the largest part of a notice that was found). Null and
    empty texts have no words and no labels. Columns other than ``keep`` and
    ``text`` are not read.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    schema = rows.select(
        "kept",
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("CAST(array() AS array<bigint>)").alias("places"),
        F.expr("CAST(array() AS array<string>)").alias("base_labels"),
        F.expr("CAST(array() AS array<string>)").alias("labels"),
        F.lit(0.0).alias("score"),
    ).schema
    found = rows.mapInArrow(_scan(notice_index(docs)), schema)
    return found.select("kept.*", *schema.names[1:])


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of all documents.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of the phrases "mit
    license", "apache license" and "general public license"), ``first_word``
    and ``last_word`` (smallest and largest of them, null if none),
    ``base_labels`` and ``labels`` (comma-joined) and ``score``.
    """
    found = find_licences(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
