"""Token counts in chunks against whole encodings. All texts are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paysight.llm import tokens

PIECES = [
    "word", " and", "'re", "'s", "'", " ", "  ", "\n\n", "\t", "12", " 345", "é", "日本語", "🙂", "👩‍👩‍👧", "!?", " ...",
    "<|endoftext|>", "<|endo", "oftext|>", "<|", " ", "x" * 90, "\x00", "=" * 40,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def whole(tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (7, 3), (40, 25), (200, 20)])
def test_chunks_count_as_the_whole(tokenizer, chunk, overlap):
    random_ = random.Random(chunk)
    for _ in range(150):
        text = "".join(random_.choices(PIECES, k=random_.randrange(60)))
        assert tokens.count_in_chunks(tokenizer, text, chunk, overlap) == whole(tokenizer, text), repr(text)


@pytest.mark.parametrize("text", ["a" * 50_000, " " * 50_000 + "a", "<|endoftext|>" * 3_000, "ab cd " * 9_000])
def test_long_runs(tokenizer, text):
    assert tokens.count_in_chunks(tokenizer, text, 1_000, 50) == whole(tokenizer, text)


def test_equal_pieces_are_encoded_once(path, tokenizer, monkeypatch):
    random_ = random.Random(5)
    spaces = ["\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "\r\n", "слово", " ²", "_", "-"]
    texts = ["".join(random_.choices(PIECES + spaces, k=random_.randrange(60))) for _ in range(2_000)]
    with open(path, encoding="utf-8") as file:
        count = tokens._counts(file.read())
    encoded = []

    class Watched:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer.from_str", lambda _: Watched(), raising=False)
    batch = pa.record_batch({"doc_id": range(4_000), "text": [*texts, *["The same words, again. "] * 2_000]})
    found = pa.Table.from_batches(count(iter([batch])))["n_tokens"].to_pylist()
    assert found == [whole(tokenizer, x) for x in batch["text"].to_pylist()]
    assert len(encoded) == len(set(encoded)) and "The same words, again. " not in encoded


def test_every_row_is_counted(spark, path, tokenizer):
    long = " ".join(random.Random(1).choices(PIECES, k=20_000))
    texts = [(1, "Hello world"), (2, None), (3, ""), (3, ""), (None, "é<|endoftext|>"), (5, long), (1, "Hello world")]
    rows = [(i, t, -1, "clash") for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, n_bytes string").repartition(2)
    with open(path, encoding="utf-8") as file:
        found = tokens.count_tokens(docs, file.read())
    want = sorted((str(i), len((t or "").encode()), whole(tokenizer, t or "")) for i, t in texts)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found.collect()) == want
    with open(path, encoding="utf-8") as file:
        assert tokens.count_tokens(docs.limit(0), file.read()).count() == 0
