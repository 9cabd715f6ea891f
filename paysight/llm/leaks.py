"""Benchmark passages in training text, found with suffix arrays.

Each task splits its documents into shards of a few megabytes and sorts the
word suffixes of a shard. Every suffix of a benchmark item is then looked up
by binary search, which gives all places where the item's next words stand
verbatim. The benchmark is sent to the tasks in blocks of bounded size, so
documents are never shuffled and neither table has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.words import LETTERS_AND_DIGITS, Words, slices, word_codes, words_of
from paysight.sources.tables import read_table

WINDOW = 10
# Suffixes are sorted by so many words; longer matches are extended word by word.
SORTED_WORDS = 12
BLOCK_WORDS = 200_000
MATCH = "struct<item_id: bigint, item_word: int, document_word: int, n_words: int>"


class Block:
    """Words and suffixes of some benchmark items."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        self.ids = [item_id for item_id, _ in items]
        starts, depths, owners = [], [], []
        at = 0
        for k, (_, codes) in enumerate(items):
            depth = min(window, len(codes))
            n = len(codes) - depth + 1 if len(codes) else 0
            starts.append(at + np.arange(n))
            depths.append(np.full(n, depth))
            owners.append(np.full(n, k))
            at += len(codes)
        self.first = np.cumsum([0] + [len(codes) for _, codes in items])
        self.codes = np.concatenate([np.zeros(0, np.uint64)] + [c for _, c in items])
        self.start = np.concatenate([np.zeros(0, int)] + starts)
        self.depth = np.concatenate([np.zeros(0, int)] + depths)
        self.owner = np.concatenate([np.zeros(0, int)] + owners)
        small = _padded(_short(self.codes))
        index = np.minimum(self.start[:, None] + np.arange(SORTED_WORDS), len(small) - 1)
        free = np.arange(SORTED_WORDS) >= self.depth[:, None]
        self.low = _keys(np.where(free, 0, small[index]))
        self.high = _keys(np.where(free, 0xFFFF, small[index]))


def _short(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(48)).astype(np.uint16)


def _padded(short: np.ndarray) -> np.ndarray:
    return np.concatenate([short, np.zeros(SORTED_WORDS, np.uint16)])


def _keys(short: np.ndarray) -> np.ndarray:
    """Rows of twelve short codes as rows of three values that sort alike."""
    parts = short.astype(np.uint64).reshape(len(short), 3, 4)
    return (parts << np.array([48, 32, 16, 0], np.uint64)).sum(axis=2, dtype=np.uint64)


def suffix_array(short: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word positions sorted by the ``SORTED_WORDS`` words that begin there.

    Also returns the sorted keys, four words in each 64-bit value.
    """
    pad = _padded(short).astype(np.uint64)
    n = len(short)
    four = np.zeros(n + SORTED_WORDS, np.uint64)
    for k in range(4):
        four[: len(pad) - k] |= pad[k:] << np.uint64(48 - 16 * k)
    order = np.argsort(four[:n])
    first = four[order]
    tied = np.zeros(n, bool)
    tied[1:] = first[1:] == first[:-1]
    tied[:-1] |= tied[1:]
    places = np.flatnonzero(tied)
    some = order[places]
    order[places] = some[np.lexsort((four[some + 8], four[some + 4], four[some]))]
    return order, [first, four[order + 4], four[order + 8]]


def _search(keys: list[np.ndarray], wanted: np.ndarray, side: str) -> np.ndarray:
    """Binary search over keys of three parts, for all wanted keys at once."""
    x, y, z = wanted.T
    low, high = np.zeros(len(wanted), int), np.full(len(wanted), len(keys[0]))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        a, b, c = (k[middle] for k in keys)
        equal = c <= z if side == "right" else c < z
        below = (a < x) | ((a == x) & ((b < y) | ((b == y) & equal)))
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def find_matches(words: Words, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (document word, benchmark suffix) where a whole window is equal."""
    none = np.zeros(0, int), np.zeros(0, int)
    if not len(words.code) or not len(block.start):
        return none
    order, keys = suffix_array(_short(words.code))
    low, high = _search(keys, block.low, "left"), _search(keys, block.high, "right")
    n = high - low
    if not n.sum():
        return none
    suffix = np.repeat(np.arange(len(n)), n)
    place = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)]
    document_end = words.first[np.searchsorted(words.first, place, "right")]
    good = place + block.depth[suffix] <= document_end
    place, suffix = place[good], suffix[good]
    for k in range(int(block.depth.max())):
        wanted = block.codes[np.minimum(block.start[suffix] + k, len(block.codes) - 1)]
        found = words.code[np.minimum(place + k, len(words.code) - 1)]
        good = (k >= block.depth[suffix]) | (wanted == found)
        place, suffix = place[good], suffix[good]
    return place, suffix


def longest_matches(words: Words, block: Block, place: np.ndarray, suffix: np.ndarray):
    """Join windows that continue each other: (document word, suffix, length) of each run."""
    if not len(place):
        return place, suffix, place
    shift = place - block.start[suffix]
    order = np.lexsort((place, shift, block.owner[suffix]))
    place, suffix, shift = place[order], suffix[order], shift[order]
    new = np.ones(len(place), bool)
    new[1:] = (
        (np.diff(place) != 1) | (np.diff(shift) != 0) | (np.diff(block.owner[suffix]) != 0)
    )
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(place)) - 1
    return place[begin], suffix[begin], place[end] - place[begin] + block.depth[suffix[begin]]


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Block]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words; at least one."""
    items: list[tuple[int | None, np.ndarray]] = []
    size = 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        items.append((item_id, word_codes(text or "", LETTERS_AND_DIGITS)))
        size += len(items[-1][1])
        if size >= BLOCK_WORDS:
            yield Block(items, window)
            items, size = [], 0
    yield Block(items, window)


def _match_lists(words: Words, block: Block, place: np.ndarray, suffix: np.ndarray) -> list[list]:
    at, begins, lengths = longest_matches(words, block, place, suffix)
    found: list[list] = [[] for _ in words.counts]
    documents = np.searchsorted(words.first, at, "right") - 1
    for d, word, begin, n in zip(documents.tolist(), at.tolist(), begins.tolist(), lengths.tolist()):
        k = int(block.owner[begin])
        found[d].append(
            {
                "item_id": block.ids[k],
                "item_word": int(block.start[begin] - block.first[k]),
                "document_word": int(word - words.first[d]),
                "n_words": n,
            }
        )
    return found


def _marked(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
    """Add one block's passages to what earlier blocks have marked."""
    words = words_of(batch.column("text"), LETTERS_AND_DIGITS)
    place, suffix = find_matches(words, block)
    edges = np.bincount(place, minlength=len(words.code) + 1)
    edges -= np.bincount(place + block.depth[suffix], minlength=len(edges))
    inside = np.cumsum(edges) > 0
    marks, n_hit = [], []
    for k, earlier in enumerate(batch.column("marks").to_pylist()):
        own = np.packbits(inside[words.first[k] : words.first[k + 1]])
        if earlier:
            own = own | np.frombuffer(earlier, np.uint8)
        marks.append(own.tobytes() if own.any() else b"")
        n_hit.append(int(np.bitwise_count(own).sum()))
    matches = [
        old + new
        for old, new in zip(
            batch.column("matches").to_pylist(), _match_lists(words, block, place, suffix)
        )
    ]
    columns = {
        "kept": batch.column("kept"),
        "text": batch.column("text"),
        "marks": pa.array(marks, pa.binary()),
        "n_words": pa.array(words.counts, pa.int64()),
        "n_hit": pa.array(n_hit, pa.int64()),
        "matches": pa.array(matches, batch.schema.field("matches").type),
    }
    return pa.RecordBatch.from_pydict(columns)


def _marker(block: Block, last: bool):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            done = _marked(batch, block)
            yield done.drop_columns(["text", "marks"]) if last else done

    return mark


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    window: int = WINDOW,
) -> DataFrame:
    """Mark verbatim benchmark passages in documents.

    A word is a run of digits, letters and characters outside ASCII, with A-Z
    lower-cased. A passage is ``window`` consecutive words of an item, 12 at
    most; a shorter item is one passage. Returns one row for each row of
    ``docs``: the columns ``keep`` and

    * ``n_words``, ``n_hit``: words, and words inside any passage;
    * ``matches``: the longest verbatim matches, with the item, its first
      matching word, where that stands in the document, and the length.

    Null and empty texts have no words, and items without words match nothing.
    Repeated documents and repeated items are each handled alone. Columns of
    ``docs`` other than ``keep`` and ``text`` are not read, so their names
    don't matter.
    """
    if not 1 <= window <= SORTED_WORDS:
        raise ValueError(f"window must be 1 to {SORTED_WORDS}")
    found = docs.select(
        F.struct(*keep).alias("kept"),
        "text",
        F.lit(b"").alias("marks"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"),
        F.expr(f"CAST(array() AS array<{MATCH}>)").alias("matches"),
    )
    blocks = _blocks(benchmark, window)
    block = next(blocks)
    for following in blocks:
        found = found.mapInArrow(_marker(block, last=False), found.schema)
        block = following
    result = found.drop("text", "marks")
    return found.mapInArrow(_marker(block, last=True), result.schema).select(
        "kept.*", "n_words", "n_hit", "matches"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    clean = find_leaks(whole, benchmark, ("document",), window).filter("n_hit = 0")
    return clean.select("document.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how much of it is benchmark text and of which items.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark
    passages), ``n_items``, ``items_sha256`` (SHA-256 of the item ids, sorted
    as text and joined by commas), ``contaminated`` and ``longest`` (words of
    the longest verbatim match). Items without an id are not counted.
    """
    found = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.expr(
        "array_sort(array_distinct(transform("
        "filter(matches, m -> m.item_id IS NOT NULL), m -> CAST(m.item_id AS string))))"
    )
    return found.withColumn("items", items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest"),
    )
