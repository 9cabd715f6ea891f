"""Exact token counts, with equal pieces of text encoded once.

A text is cut where the tokenizer surely begins a new word, and words are merged
each for itself, so the counts of the pieces add up to that of the text. Most
pieces occur many times, and only different ones are encoded.

An encoding needs many times the memory of its text, so a huge piece is encoded
in overlapping chunks. Their counts are spliced where two chunks agree.

Why that is exact: the tokenizer splits a text into words from left to right. It
looks ahead but never back, and merges letters within words only. So if a word
begins at a position of the whole text, and one also begins there in a chunk,
both have the same words from there on. Only near the end of a chunk are
beginnings unsure, as a word or special string may be cut off there. If a chunk
shares no sure beginning with the one before, it is encoded again with a wider
overlap.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.words import slices, text_bytes
from paysight.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MOST_TOKENS = 1_024
# Characters that each chunk adds, and that it repeats of the one before.
CHUNK = 32_768
OVERLAP = 256
# The tokenizer looks no further ahead than this, special strings aside.
LOOK_AHEAD = 8
# Bytes of text whose pieces are compared at once, and pieces whose counts a task remembers.
SLICE_BYTES = 1 << 23
MAX_KNOWN = 500_000

_BYTES = np.arange(256)
_ASCII = _BYTES < 0x80
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_LETTER = ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) & _ASCII
# Bytes that begin a character other than white space. Some characters outside
# ASCII that begin with one of the last four bytes are white space.
_VISIBLE = (_BYTES > 0x20) & (_BYTES != 0x7F) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def splits_words(tokenizer_json: str) -> bool:
    """Whether the tokenizer splits texts by the rule that :func:`pieces` relies on."""
    rule = json.loads(tokenizer_json)
    split = rule.get("pre_tokenizer") or {}
    by_bytes = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return bool(by_bytes) and not rule.get("normalizer")


def pieces(texts: pa.Array, whole: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Pieces of the texts, and how many pieces lie before each text.

    A word begins behind the last letter or digit of a run, and at a space before
    a visible character. Texts marked in ``whole`` are one piece.
    """
    data, offsets = text_bytes(texts)
    last, here = data[:-1], data[1:]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _ASCII[here] & ((_LETTER[last] & ~_LETTER[here]) | (_DIGIT[last] & ~_DIGIT[here]))
    begins[:-2] |= (last == 0x20) & _VISIBLE[here]
    for k in np.flatnonzero(whole):
        begins[offsets[k] : offsets[k + 1]] = False
    begins[offsets] = True
    at = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]
    found = pa.Array.from_buffers(pa.large_string(), len(at) - 1, buffers)
    return found, np.searchsorted(at, offsets)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoded a chunk at a time."""
    special = [len(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
    unsure = LOOK_AHEAD + max(special, default=0)

    def encoded(start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words begin in text[start:end], with which token, and all tokens."""
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
        offsets = found.offsets
        return np.array([start + offsets[k][0] for k in first], np.int64), first, len(found)

    total, begin, end = 0, 0, chunk  # tokens before the word at begin are counted
    at, token, n_tokens = encoded(0, end)
    while end < len(text):
        sure = (at == begin) | ((at > begin) & (at < end - unsure))
        at, token = at[sure], token[sure]
        # A word longer than a chunk doubles the next one, so the work stays linear.
        new_end = end + (chunk if end - begin < 2 * chunk else end - begin)
        back, common = overlap, ()
        while not len(common):
            start = max(begin, end - back)
            new_at, new_token, n_tokens = encoded(start, new_end)
            common, old, new = np.intersect1d(at, new_at, return_indices=True)
            back *= 4
        total += int(token[old[-1]] - token[0])
        begin, end = int(common[-1]), new_end
        at, token = new_at[new[-1] :], new_token[new[-1] :]
    return total + n_tokens - (int(token[0]) if len(token) else 0)


def _counts(tokenizer_json: str):
    by_words = splits_words(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        known: dict[str, int] = {}

        def learn(new: list[str]) -> None:
            short = [x for x in new if len(x) <= CHUNK]
            found = tokenizer.encode_batch_fast(short, add_special_tokens=False)
            known.update(zip(short, map(len, found)))
            known.update((x, count_in_chunks(tokenizer, x)) for x in new if len(x) > CHUNK)

        for batch in slices(batches, "text", SLICE_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            whole = np.full(len(texts), not by_words)
            for content in special:
                whole |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
            found, first = pieces(texts, whole)
            coded = found.dictionary_encode()
            different = coded.dictionary.to_pylist()
            if len(known) > MAX_KNOWN:
                known.clear()
            learn([x for x in different if x not in known])
            n = np.array([known[x] for x in different], np.int64)[coded.indices.to_numpy()]
            up_to = np.concatenate([[0], np.cumsum(n)])
            n_bytes = np.diff(text_bytes(texts)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(np.diff(up_to[first]))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_json`` is the content of a tokenizer file with a byte-level
    vocabulary. Special strings in a text count as their tokens; none are added
    around it. A null text counts as empty, and repeated rows each give a row.
    Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select("doc_id", "text")
    ids = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_counts(tokenizer_json), f"doc_id {ids}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a model's window.

    ``tokenizers`` is the folder of tokenizer files, ``$TOKENIZER_DIR`` if not
    given. Only the driver reads it. Columns: ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``over_limit``.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        found = count_tokens(read_table(spark, root, "documents"), file.read())
    return found.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
