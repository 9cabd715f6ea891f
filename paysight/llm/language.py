"""Language of whole texts, from spans of words in one language each.

Every word gets a score in each language from its letter triples. The scripts
of its letters leave only languages written in them. The Viterbi algorithm then
finds the best sequence of languages, where each change costs a penalty, so
that single odd words don't break a span but longer quotations do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.samples import held_out, sample_of_each
from paysight.llm.storage import stored
from paysight.llm.words import LETTERS_AND_DIGITS, Words, slices, words_of
from paysight.sources.tables import read_table

UNDETERMINED = "und"
# The model is fitted on so many rows of each language, and on the middle of longer texts.
SAMPLE_ROWS = 1_000
SAMPLE_CHARS = 50_000
SWITCH_PENALTY = 8.0
TRIPLES = 1 << 16

# Scripts by the first byte of their characters in UTF-8.
SCRIPTS = [
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xCA), ("greek", 0xCE, 0xCF),
    ("cyrillic", 0xD0, 0xD3), ("armenian", 0xD4, 0xD5), ("hebrew", 0xD6, 0xD7),
    ("arabic", 0xD8, 0xDB), ("indic", 0xE0, 0xE0), ("asian", 0xE3, 0xE9), ("hangul", 0xEA, 0xED),
]
SCRIPT_NAMES = list(dict.fromkeys(name for name, *_ in SCRIPTS))
_SCRIPT_BITS = np.zeros(256, np.uint16)
for _name, _low, _high in SCRIPTS:
    _SCRIPT_BITS[_low : _high + 1] = 1 << SCRIPT_NAMES.index(_name)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # language, letter triple
    scripts: np.ndarray  # bits of the scripts that each language uses


def _triples(words: Words) -> np.ndarray:
    """A number for the three bytes that end at each byte; separators count as one."""
    letters = np.where(LETTERS_AND_DIGITS[words.data], words.data, 32).astype(np.uint32)
    letters = np.concatenate([np.full(2, 32, np.uint32), letters])
    mixed = letters[2:] * 0x9E3779B1 + letters[1:-1] * 0x85EBCA6B + letters[:-2] * 0xC2B2AE35
    return (mixed.astype(np.uint32) >> np.uint32(16)).astype(np.uint16)


def _word_scripts(words: Words) -> np.ndarray:
    return np.bitwise_or.reduceat(_SCRIPT_BITS[words.data], words.begin)


def count_features(texts: pa.Array) -> np.ndarray:
    """How often each letter triple, and then each script, occurs in the words of texts."""
    words = words_of(texts, LETTERS_AND_DIGITS)
    if not len(words.begin):
        return np.zeros(TRIPLES + len(SCRIPT_NAMES), np.int64)
    bits = _word_scripts(words)
    scripts = [int((bits >> s & 1).sum()) for s in range(len(SCRIPT_NAMES))]
    return np.append(np.bincount(_triples(words), minlength=TRIPLES), scripts)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        for name in batch.column("lang").unique().to_pylist():
            own = count_features(batch.column("text").filter(pc.equal(batch.column("lang"), name)))
            found[name] = found.get(name, 0) + own
    for name, counts in found.items():
        yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [counts.astype(np.int64).tobytes()]})


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
    return pd.DataFrame({"lang": rows["lang"][:1], "counts": [total.tobytes()]})


def fit(counts: dict[str, np.ndarray]) -> Model:
    """A model from the :func:`count_features` of each language."""
    names = sorted(counts) or [UNDETERMINED]
    table = np.array([counts.get(name, np.zeros(TRIPLES + len(SCRIPT_NAMES))) for name in names])
    triples, scripts = table[:, :TRIPLES] + 0.5, table[:, TRIPLES:]
    scores = np.log(triples / triples.sum(axis=1, keepdims=True))
    used = scripts >= np.maximum(0.01 * scripts.sum(axis=1, keepdims=True), 1)
    bits = (used << np.arange(len(SCRIPT_NAMES))).sum(axis=1).astype(np.uint16)
    return Model(names, (scores - scores.max(axis=0)).astype(np.float32), bits)


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Log likelihood of each word in each language, up to a constant for each word."""
    triples = _triples(words)
    scores = np.empty((len(words.begin), len(model.languages)), np.float32)
    for k, table in enumerate(model.scores):
        sums = np.concatenate([[0.0], np.cumsum(table[triples], dtype=np.float64)])
        scores[:, k] = sums[words.end] - sums[words.begin]
    bits = _word_scripts(words)[:, None]
    other = (bits != 0) & (bits & model.scripts == 0)
    scores[other & ~other.all(axis=1, keepdims=True)] -= 100
    return scores


def best_languages(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The Viterbi path of every document at once: a language for each word."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    # Documents with more than t words come first in `order`.
    active = np.searchsorted(-counts, -np.arange(longest), "left")
    kind = np.min_scalar_type(scores.shape[1])
    came_from = np.zeros(scores.shape, kind)
    own = np.arange(scores.shape[1], dtype=kind)
    total = np.zeros((len(counts), scores.shape[1]))
    for t in range(longest):
        n = active[t]
        at, now = start[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            change = now[np.arange(n), best][:, None] - penalty
            moved = change > now
            came_from[at] = np.where(moved, best[:, None], own)
            now = np.where(moved, change, now)
        total[:n] = now + scores[at]
    path = np.zeros(len(scores), kind)
    language = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        path[at] = language[:n]
        language[:n] = came_from[at, language[:n]]
    return path


def _labeller(model: Model, penalty: float):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            words = words_of(texts, LETTERS_AND_DIGITS)
            path = np.zeros(0, np.uint8)
            if len(words.begin):
                path = best_languages(word_scores(words, model), words.first, penalty)
            size = len(model.languages)
            key = words.document * size + path
            shares = np.bincount(key, words.end - words.begin, len(texts) * size).reshape(-1, size)
            total = np.maximum(shares.sum(axis=1), 1)
            best = shares.argmax(axis=1)
            named = letters.to_numpy(zero_copy_only=False)
            names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, named)]
            changed = np.diff(path.astype(int), prepend=0) != 0
            changed[words.first[:-1][words.counts > 0]] = True
            spans = np.bincount(words.document, changed, len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "kept": batch.column("kept"),
                    "language": pa.array(names, pa.string()),
                    "score": pa.array(np.where(named, shares.max(axis=1) / total, 0.0)),
                    "n_spans": pa.array(spans),
                    "has_letters": letters,
                }
            )

    return label


def language_model(docs: DataFrame, most_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on the rows of ``docs`` that have a ``text`` and a ``lang``.

    Up to ``most_rows`` rows of each language are read, so that rare languages
    are learned from tables of any size. The driver sees only their counts.
    """
    usable = docs.filter("lang IS NOT NULL AND text != ''").select("doc_id", "text", "lang")
    middle = F.greatest(F.lit(1), ((F.length("text") - SAMPLE_CHARS) / 2).cast("int"))
    rows = sample_of_each(usable, "lang", ["doc_id", "text"], most_rows)
    rows = rows.select("lang", F.substring("text", middle, F.lit(SAMPLE_CHARS)).alias("text"))
    schema = "lang string, counts binary"
    counted = rows.mapInArrow(_count_by_language, schema).groupBy("lang").applyInPandas(_add_counts, schema)
    return fit({r.lang: np.frombuffer(r.counts, np.int64) for r in stored(counted, "languages").toLocalIterator()})


def label_languages(
    docs: DataFrame,
    model: Model,
    keep: tuple[str, ...] = ("doc_id",),
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """The main language of each text, by the length of its spans.

    Returns for each row of ``docs`` the columns ``keep`` and ``language``,
    ``score`` (the share of the text in that language), ``n_spans`` and
    ``has_letters``. A null text, or one without any letter, is ``und`` with
    score 0; so is every language, with its own score, if the model knows none.
    Ties go to the first language by name. Columns other than ``keep`` and
    ``text`` are not read.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    schema = rows.select(
        "kept", F.lit("").alias("language"), F.lit(0.0).alias("score"),
        F.lit(0).cast("bigint").alias("n_spans"), F.lit(False).alias("has_letters"),
    ).schema
    labelled = rows.mapInArrow(_labeller(model, penalty), schema)
    return labelled.select("kept.*", "language", "score", "n_spans", "has_letters")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Columns: ``doc_id``, ``held_out`` (not learned from), ``lang_pred``,
    ``score`` and ``n_spans``.
    """
    docs = read_table(spark, root, "documents")
    model = language_model(docs.filter(~held_out("doc_id", 4, 2)))
    found = label_languages(docs, model)
    return found.select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "n_spans",
    )
