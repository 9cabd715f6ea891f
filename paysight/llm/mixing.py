"""Mix sources to target weights by pivotal dependent rounding.

A source that should give 1.7 times its words takes every document once or
twice. Which ones is settled in pairs: a document exchanges fractions of a copy
with the bundle of all shorter ones of its group, at random and without changing
their sum in words, until it has a whole number of copies. The shortest document
of each group stays open, and the open ones meet in a tree of further groups. So
each source ends within about one short document of its target, and no group
grows with the data. Every document keeps its expected number of copies, unless
it is so long that the others could not make up for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.storage import stored
from paysight.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Large enough that no single text outweighs the others of its group.
GROUP_ROWS = 20_000
FAN_IN = 64
ROUNDED = "source string, doc_id bigint, row bigint, size bigint, part bigint, copies bigint, wanted double"


def document_sizes(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """``doc_id``, ``source``, ``keep`` and ``size``: the runs of non-space characters in the text."""
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++"))
    return docs.select("doc_id", "source", *keep, F.coalesce(size, F.lit(0)).cast("bigint").alias("size"))


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words.

    Sources in code point order, null last, take the weights in turn and share
    the words of all sources. No target exceeds ``most_copies`` times its
    source; the excess goes to the others by weight.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(by_source) - 1) % len(weights)) + 1
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight.cast("double"))
    # Sources reach their limit in the order of limit / weight. With those
    # before a source at their limits, `level` words a unit of weight are left.
    sources = sources.withColumn("limit", F.col("source_size") * float(most_copies))
    sources = sources.withColumn("ratio", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / rest
    sources = sources.withColumn("level", level)
    level = F.min_by("level", F.struct("ratio", "level")).over(everything)
    open_ = sources.withColumn("level", F.when(F.col("ratio") >= F.col("level"), F.col("level")))
    first = F.min(F.when(F.col("level").isNotNull(), F.struct("ratio", "level"))).over(everything)
    return open_.select(
        "source",
        "source_size",
        F.least("limit", F.col("weight") * F.coalesce(first["level"], F.lit(0.0))).alias("target"),
    )


def settle_copies(
    sizes: np.ndarray, wanted: np.ndarray, luck: np.ndarray, most: int = MOST_COPIES
) -> tuple[np.ndarray, float]:
    """Whole copies of all documents but the last, which makes up for the others.

    ``sizes`` are positive and falling, ``wanted`` are fractional copies. Returned
    are the copies and what the last document should then have, so that the sum
    in words is kept.
    """
    copies = np.zeros(len(sizes) - 1, np.int64)
    words = sizes * wanted
    later = np.cumsum(sizes[::-1])[::-1] - sizes
    later_words = np.cumsum(words[::-1])[::-1] - words
    owed = 0.0  # words that the documents so far leave to the later ones
    for i in range(len(copies)):
        share = wanted[i] + owed / (sizes[i] + later[i])
        low = min(max(int(np.floor(share)), 0), most)
        high = min(low + 1, most)
        # Words that the later documents could not give, or not leave out.
        left = later_words[i] + owed + words[i]
        beyond = [max(0.0, left - c * sizes[i] - most * later[i], c * sizes[i] - left) for c in (low, high)]
        up = luck[i] < share - low if beyond[0] == beyond[1] else beyond[1] < beyond[0]
        copies[i] = high if up else low
        owed += words[i] - copies[i] * sizes[i]
    return copies, float(wanted[-1] + owed / sizes[-1])


def _settler(most: int):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        # From long to short, so that the one left open is a short document.
        rows = rows.sort_values(["size", "luck", "doc_id"], ascending=[False, True, True])
        copies, rest = settle_copies(
            rows["size"].to_numpy(float), rows["wanted"].to_numpy(float), rows["luck"].to_numpy(), most
        )
        rows["copies"] = pd.array([*copies.tolist(), None], "Int64")
        rows["wanted"] = [*[0.0] * len(copies), rest]
        return rows[["source", "doc_id", "row", "size", "part", "copies", "wanted"]]

    return settle


def round_copies(rows: DataFrame, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Turn ``wanted``, a fractional number, into ``copies`` for every document.

    Each round settles groups of one source and leaves one document of each
    group open; the next round joins ``FAN_IN`` groups.
    """
    parts = max(1, -(-rows.count() // GROUP_ROWS))
    luck = (F.xxhash64(F.lit(seed), "doc_id", "size") / 2.0**64 + 0.5).alias("luck")
    part = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.lit(parts)).alias("part")
    kept = ["source", "doc_id", "row", "size"]
    result = rows.filter("size = 0").select(*kept, F.lit(0).cast("bigint").alias("copies"))
    open_ = rows.filter("size > 0").select(*kept, "wanted", part)
    while True:
        step = open_.select("*", luck).groupBy("source", "part").applyInPandas(_settler(most_copies), ROUNDED)
        step = stored(step, "mixing")
        result = result.union(step.filter("copies IS NOT NULL").select(*kept, "copies"))
        open_ = step.filter("copies IS NULL").drop("copies")
        if parts == 1:
            break
        parts = -(-parts // FAN_IN)
        open_ = open_.withColumn("part", F.col("part") % parts)
    whole = F.floor("wanted")
    last = F.least(F.greatest(whole + (luck < F.col("wanted") - whole).cast("bigint"), F.lit(0)), F.lit(most_copies))
    return result.union(open_.select(*kept, last.cast("bigint").alias("copies")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    row: str | None = None,
) -> DataFrame:
    """How many copies of each document a mix by source weights takes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` for each row of ``docs``. A null or empty text has size 0 and is
    taken 0 times; a null source is a source of its own. The same rows always
    give the same mix: chance comes from hashes of ``doc_id`` and ``size``, and
    rows that share both are interchangeable. To tell those apart, name a
    bigint column ``row``; it is returned as ``row``. Other columns are not read.
    """
    number = (F.col(row) if row else F.lit(None)).cast("bigint").alias("row")
    sizes = stored(document_sizes(docs, number), "sizes")
    targets = stored(source_targets(sizes, weights, most_copies), "targets")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
    wanted = F.least(F.coalesce(wanted, F.lit(0.0)), F.lit(float(most_copies)))
    joined = sizes.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    )
    rounded = round_copies(joined.select("d.*", wanted.alias("wanted")), most_copies, seed)
    mix = rounded.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    ).select("d.*", "t.source_size", "t.target")
    return mix if row else mix.drop("row")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents, with the words each of them gives.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (words, of the
    document's source), ``taken`` (words, repeats counted), ``copies`` and
    ``source``.
    """
    mix = mix_sources(read_table(spark, root, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "copies", "source")
