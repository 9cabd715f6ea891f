"""Near-duplicate documents: an exact Jaccard join of word shingles.

Each document sorts its shingles from rare to frequent. Two documents that are
alike enough must share some of their rarest shingles, so only a prefix of each
is compared. How many they must share is chosen by document: a longer prefix
costs more entries to read, but asks for more shared shingles and so leaves
fewer pairs to verify.

Documents with equal shingles are merged first. Then every prefix shingle
links its documents to one of them, the most typical, which joins most groups
of near copies with few comparisons. Only pairs that are still in different
groups are compared after that, so a group of many copies never meets itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.components import connected_components
from paysight.llm.storage import stored, stored_alone
from paysight.llm.words import NON_SPACE, mixed, slices, words_of
from paysight.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
# Shingles are counted in so many buckets; the table of counts has a fixed size.
COUNT_BITS = 22
_COUNT_PARTS = 64
_PARTS_AT_ONCE = 64
MOST_SHARED = 8
# Verifying a pair costs as much as reading so many prefix entries.
VERIFYING = 50


def shingle_codes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and where each text's begin; a short text is one shingle."""
    words = words_of(texts, NON_SPACE)
    short = (words.counts > 0) & (words.counts < n_words)
    last = np.where(short, words.first[:-1] + 1, np.maximum(words.first[1:] - n_words + 1, words.first[:-1]))
    counts = last - words.first[:-1]
    starts = np.cumsum(np.append(0, counts))
    at = np.arange(starts[-1]) + np.repeat(words.first[:-1] - starts[:-1], counts)
    end = np.repeat(words.first[1:], counts)
    codes = np.zeros(len(at), np.uint64)
    padded = np.append(words.code, np.zeros(n_words, np.uint64))
    for k in range(n_words):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < end, padded[at + k], 1)
    return mixed(codes), starts


def _adder(kind: type, level=None):
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, kind).astype(np.uint64) for x in rows["counts"])
        total = level(total).astype(np.uint8) if level else np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pd.DataFrame(
            {"slice": rows["slice"][:1], "part": rows["part"][:1], "counts": [total.tobytes()]}
        )

    return add


def bucket_levels(rows: DataFrame, codes_of, bits: int, level) -> np.ndarray:
    """How full each of 2**bits buckets is with the codes of all rows.

    ``codes_of`` turns a batch into arrays of 64-bit codes, and ``level`` turns
    counts into one byte each, so that the driver gets a small table. Tasks count for
    themselves, up to 255 in a bucket; their tables are added up in two steps
    of bounded groups.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for codes in codes_of(batch):
                np.add.at(counts, codes >> np.uint64(64 - bits), np.uint32(1))
        if counts.any():
            counts = np.minimum(counts, 255).astype(np.uint8)
            part = TaskContext.get().partitionId() // _PARTS_AT_ONCE
            for k, piece in enumerate(np.split(counts, _COUNT_PARTS)):
                yield pa.RecordBatch.from_pydict(
                    {
                        "slice": pa.array([k], pa.int32()),
                        "part": pa.array([part], pa.int32()),
                        "counts": pa.array([piece.tobytes()], pa.binary()),
                    }
                )

    schema = "slice int, part int, counts binary"
    counted = rows.mapInArrow(count, schema)
    counted = counted.groupBy("slice", "part").applyInPandas(_adder(np.uint8), schema)
    counted = stored(counted.groupBy("slice").applyInPandas(_adder(np.uint32, level), schema), "counts")
    levels = np.zeros((_COUNT_PARTS, (1 << bits) // _COUNT_PARTS), np.uint8)
    for k, counts in counted.select("slice", "counts").collect():
        levels[k] = np.frombuffer(counts, np.uint8)
    return levels.ravel()


def least_overlap(n: np.ndarray | int, percent: int):
    """Shingles that a set of n shares at least with any set it links with."""
    return -(-percent * n // 100)


def prefix_length(counts: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """Prefix length of a set, and how many of its entries a partner must share.

    ``counts`` estimates how many documents hold each of the rarest shingles.
    At most sum / k documents share k entries of a prefix, and each of them
    has to be verified.
    """
    overlap = int(least_overlap(n, percent))
    shared = np.arange(1, min(MOST_SHARED, overlap) + 1)
    read = np.cumsum(counts)[n - overlap + shared - 1]
    best = int(np.argmin(read * (1 + VERIFYING / shared)))
    return n - overlap + best + 1, best + 1


def _sorted_sets(levels: np.ndarray, n_words: int, percent: int):
    """Each text's number of shingles, identity and prefix of rare shingles."""
    usual = int(np.median(levels))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, starts = shingle_codes(batch.column("text"), n_words)
            level = levels[codes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64)
            keys = (level << np.uint64(56)) | (codes >> np.uint64(8))
            out = {"n": [], "set_id": [], "shared": [], "prefix": []}
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                own = np.unique(keys[a:b])
                n, length, shared = len(own), 0, 0
                if n:
                    rare = own[: n - int(least_overlap(n, percent)) + MOST_SHARED]
                    above = np.maximum((rare >> np.uint64(56)).astype(float) - usual, 0)
                    length, shared = prefix_length(2 ** (above / 8), n, percent)
                out["n"].append(n)
                out["set_id"].append(mixed(own).sum(dtype=np.uint64).astype(np.int64) if n else None)
                out["shared"].append(shared)
                out["prefix"].append(own[:length].astype(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_code": batch.column("text_code"),
                    "n": pa.array(out["n"], pa.int64()),
                    "set_id": pa.array(out["set_id"], pa.int64()),
                    "shared": pa.array(out["shared"], pa.int32()),
                    "prefix": pa.array(out["prefix"], pa.list_(pa.int64())),
                }
            )

    return rows


def _could_link(a: str, b: str, percent: int) -> Column:
    """Whether two entries of a shared shingle leave room for a linked pair.

    The sets share at most ``rank`` shingles up to this one, and at most those
    that are left after it. The last two tests hold for the last three of the
    shared entries that the pair needs: the k-th of them has at least rank k.
    """
    left = f"least({a}.n - {a}.pos, {b}.n - {b}.pos)"
    enough = f"* {100 + percent} >= {percent} * ({a}.n + {b}.n)"
    return F.expr(
        f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
        f" AND ({left} + least({a}.rank, {b}.rank)) {enough}"
        f" AND ({left} + least({a}.shared, {b}.shared)) {enough}"
        f" AND least({a}.rank, {b}.rank) >= least({a}.shared, {b}.shared) - 2"
    )


def _counted_pairs(entries: DataFrame) -> DataFrame:
    """Pairs that share as many prefix entries as the less demanding of them asks for.

    Of these the last three are counted, or all if it asks for fewer.
    """
    pair = entries.select(
        F.least("a.set_id", "b.set_id").alias("a"),
        F.greatest("a.set_id", "b.set_id").alias("b"),
        F.least("a.shared", "b.shared").alias("shared"),
    )
    counted = pair.groupBy("a", "b", "shared").count()
    return counted.filter("count >= least(shared, 3)").select("a", "b")


def verified(
    pairs: DataFrame, docs: DataFrame, sets: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """The pairs of sets whose Jaccard similarity is at least ``percent``.

    Only texts that occur in a pair are read into sets again: a table of
    fixed size, built from all pairs, tells most others apart before any
    shuffle.
    """
    pairs = stored(pairs, "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    texts = sets.join(wanted, "set_id").groupBy("set_id").agg(F.min("text_code").alias("text_code"))
    texts = stored(texts, "wanted")
    known = bucket_levels(texts.select("text_code"), lambda x: [_text_codes(x)], COUNT_BITS, np.sign).astype(bool)

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known[_text_codes(batch) >> np.uint64(64 - COUNT_BITS)]))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, starts = shingle_codes(batch.column("text"), n_words)
            each = [np.unique(codes[a:b]).astype(np.int64) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_pydict(
                {"set_id": batch.column("set_id"), "codes": pa.array(each, pa.list_(pa.int64()))}
            )

    found = docs.select(F.xxhash64("text").alias("text_code"), "text")
    found = found.mapInArrow(some, found.schema).dropDuplicates(["text_code"])
    found = found.join(texts, "text_code").select("set_id", "text")
    found = stored(found.mapInArrow(whole, "set_id bigint, codes array<bigint>"), "shingles")
    joined = pairs.join(found.toDF("a", "codes_a"), "a").join(found.toDF("b", "codes_b"), "b")
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    either = F.size("codes_a") + F.size("codes_b") - both
    return joined.filter(both * 100 >= either * percent).select("a", "b")


def _text_codes(batch: pa.RecordBatch) -> np.ndarray:
    return mixed(batch.column("text_code").to_numpy(zero_copy_only=False).astype(np.uint64))


def near_duplicates(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of non-space characters with A-Z lower-cased; a text of
    fewer than ``n_words`` words is one shingle. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    lead to, for each row of ``docs``. A text without words, or null, links
    with nothing and is its own component. A null ``doc_id`` takes the
    smallest id of its component, null if there is none. Repeated rows, and
    texts that share an id, are compared as separate documents. Only
    ``doc_id`` and ``text`` are read.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_code"), "text")

    def codes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (shingle_codes(x.column("text"), n_words)[0] for x in slices([batch], "text"))

    def level(counts: np.ndarray) -> np.ndarray:
        return np.minimum(np.round(8 * np.log2(1.0 + counts)), 255)

    levels = bucket_levels(texts.select("text"), codes_of, COUNT_BITS, level)
    schema = "doc_id bigint, text_code bigint, n bigint, set_id bigint, shared int, prefix array<bigint>"
    sets = stored(texts.mapInArrow(_sorted_sets(levels, n_words, percent), schema), "sets")
    known = sets.filter("set_id IS NOT NULL")

    prefixes = known.select("set_id", "n", "shared", "prefix").dropDuplicates(["set_id"])
    entries = prefixes.select("set_id", "n", "shared", F.posexplode("prefix").alias("pos", "token"))
    entries = entries.withColumn("pos", F.col("pos") + 1)
    frequent = entries.groupBy("token").count().filter("count > 1").select("token")
    # Only shingles that others have too count for the rank within a set.
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("pos")).alias("rank")
    entries = stored(entries.join(frequent, "token").select("*", rank), "entries")

    # The most typical document has the fewest rarer shingles before a shared one.
    order = F.col("pos").cast("bigint") * F.lit(1 << 40) + F.pmod("set_id", F.lit(1 << 40))
    first = entries.groupBy("token").agg(F.min(order).alias("first"))
    typical = entries.join(first, "token").filter(order == F.col("first"))
    near = typical.alias("a").join(
        entries.alias("b"),
        F.expr("a.token = b.token AND a.set_id != b.set_id") & _could_link("a", "b", percent),
    )
    groups = stored_alone(
        lambda: connected_components(verified(_counted_pairs(near), docs, known, n_words, percent)), "groups"
    )

    named = entries.join(groups.toDF("set_id", "component"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    by_group = named.groupBy("token", "component").count().groupBy("token")
    largest = by_group.agg(
        F.count("*").alias("groups"), F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    named = stored(named.join(largest.filter("groups > 1"), "token"), "apart")
    apart = named.filter("component != largest").alias("a").join(
        named.alias("b"),
        F.expr(
            "a.token = b.token AND a.component != b.component"
            " AND (b.component = b.largest OR a.set_id < b.set_id)"
        )
        & _could_link("a", "b", percent),
    )

    def between_groups() -> DataFrame:
        """Links between documents of different groups join these, so groups are nodes now."""
        links = verified(_counted_pairs(apart), docs, known, n_words, percent)
        for end in ("a", "b"):
            links = links.join(groups.toDF(end, "component"), end, "left")
            links = links.withColumn(end, F.coalesce("component", end)).drop("component")
        return connected_components(links.select("a", "b"))

    joined = stored_alone(between_groups, "joined")

    named = sets.join(groups.toDF("set_id", "component"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    named = named.join(joined.toDF("component", "joined"), "component", "left")
    named = named.withColumn("component", F.coalesce("joined", "component")).drop("joined")
    lowest = named.filter("component IS NOT NULL").groupBy("component")
    lowest = lowest.agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "component", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of four words) and
    ``component_id`` (the smallest ``doc_id`` of the group).
    """
    return near_duplicates(read_table(spark, root, "documents"))
