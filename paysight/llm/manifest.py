"""A Merkle tree over a table of documents, with a proof for each of them.

Every document is a leaf. The leaves of a source form a tree in the order of
their ids, and the roots of the sources form one more tree above them.

Leaves find their places without being sorted. Each source has a compressed
bitmap of its ids: one row for every 64 ids of which at least one occurs. A
directory of popcounts above the bitmap tells how many ids come before such a
row, and the bits within it tell the rest. Only rows whose 64 ids aren't unique
are ranked by sorting. The places are keys, so each level of the tree is one
aggregation of small arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.storage import stored
from paysight.operators.facets import rank_within
from paysight.sources.tables import read_table

# Nodes under one parent. Two levels are built at once, so a group has the square of it.
FAN = 16
# Each row of a directory sums up so many rows below it: 2 to the power of this.
DIRECTORY_BITS = 10


def digest_of(*fields: Column) -> Column:
    """SHA-256 of some values, each written with its length, or as ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*written), 256)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _directory(words: DataFrame, spread: int) -> DataFrame:
    """Add ``start``, the rows of a tree before each word, and ``total``, all of them.

    ``spread`` is the difference between the largest and smallest word.
    """
    above = F.shiftright("word", DIRECTORY_BITS).alias("word")
    parents = None
    group = Window.partitionBy("tree")
    if spread >> DIRECTORY_BITS:
        parents = stored(words.groupBy("tree", above).agg(F.sum("n").alias("n")), "directory")
        parents = _directory(parents, spread >> DIRECTORY_BITS)
        group = Window.partitionBy("tree", F.shiftright("word", DIRECTORY_BITS))
    before = F.sum("n").over(group.orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    words = words.withColumn("start", F.coalesce(before, F.lit(0)))
    if parents is None:
        return words.withColumn("total", F.sum("n").over(group))
    parents = parents.select("tree", F.col("word").alias("parent"), F.col("start").alias("first"), "total")
    words = words.withColumn("parent", F.shiftright("word", DIRECTORY_BITS)).join(parents, ["tree", "parent"])
    return words.withColumn("start", F.col("start") + F.col("first")).drop("parent", "first")


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, each leaf's place in its tree from 0, and ``total``, the tree's leaves.

    ``leaves`` is a stored table with ``tree``, ``doc_id``, ``digest`` and a
    unique ``row``. Leaves go by id, those without one first; leaves of equal id
    by their digest.
    """
    number = F.shiftright("doc_id", 6)
    low, high = leaves.agg(F.min(number), F.max(number)).first()
    low, high = (low or 0) - 1, high or 0
    leaves = leaves.withColumn("word", F.coalesce(number, F.lit(low)))
    bit = F.expr("shiftleft(1L, CAST(doc_id & 63 AS INT))")
    words = leaves.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n"))
    words = _directory(stored(words, "bitmaps"), high - low)
    unique = F.coalesce(F.bit_count("bits") == F.col("n"), F.lit(False))
    words = stored(words.select("tree", "word", "bits", "start", "total", unique.alias("unique")), "words")

    found = leaves.join(words, ["tree", "word"])
    smaller = F.expr("~shiftleft(-1L, CAST(doc_id & 63 AS INT))")
    rank = F.bit_count(F.col("bits").bitwiseAND(smaller))
    placed = found.filter("unique").withColumn("slot", F.col("start") + rank)
    if not words.filter("NOT unique").isEmpty():
        rest = found.filter("NOT unique").withColumn("group", F.struct("tree", "word"))
        rest = rank_within(rest, "group", [F.col("doc_id"), F.col("digest"), F.col("row")], "place")
        rest = rest.withColumn("slot", F.col("start") + F.col("place") - 1)
        placed = placed.unionByName(rest.drop("group", "place"))
    return placed.drop("word", "bits", "start", "unique")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Reduce trees to their roots, two levels at a time.

    ``nodes`` has ``tree``, ``total``, ``slot`` and ``digest``; other columns stay
    with the members of the first groups. A tree with one node has no group.
    """
    levels = []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        member = F.struct("slot", *(c for c in nodes.columns if c not in ("tree", "total", "slot")))
        groups = nodes.filter("total > 1").groupBy(
            "tree", F.col("total").alias("below"), F.shiftright("slot", 8).alias("slot")
        )
        groups = groups.agg(F.sort_array(F.collect_list(member)).alias("members"))
        runs = F.expr(
            f"transform(sequence(0, (size(members) - 1) DIV {FAN}), i ->"
            f" sha2(array_join(slice(members.digest, {FAN} * i + 1, {FAN}), ''), 256))"
        )
        whole = F.sha2(F.array_join("runs", ""), 256)
        groups = groups.withColumn("runs", runs).withColumn(
            "digest", F.when(F.col("below") > FAN, whole).otherwise(F.col("runs")[0])
        )
        total = F.ceil(F.col("below") / FAN**2).alias("total")
        levels.append(stored(groups.select("*", total), "level"))
        nodes = levels[-1].select("tree", "total", "slot", "digest")
        most = -(-most // FAN**2)
    return levels


def _tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    tops = nodes.filter("total = 1").select("tree", "digest")
    for groups in levels:
        tops = tops.union(groups.filter("total = 1").select("tree", "digest"))
    return tops


def _paths(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``path`` to each node: the digests beside it, level by level.

    A step holds the digests ``before`` and ``after`` the node, joined.
    ``above`` has the ``path`` that each ``tree`` goes on with.
    """
    steps = F.expr(
        f"""transform(sequence(0, size(members) - 1), k -> struct(members[k] AS node, concat(
            array(struct(
                array_join(slice(members.digest, k - k % {FAN} + 1, k % {FAN}), '') AS before,
                array_join(slice(members.digest, k + 2, {FAN - 1} - k % {FAN}), '') AS after)),
            CASE WHEN below > {FAN} THEN array(struct(
                array_join(slice(runs, 1, CAST(k DIV {FAN} AS INT)), '') AS before,
                array_join(slice(runs, CAST(k DIV {FAN} AS INT) + 2, {FAN}), '') AS after))
            ELSE array() END) AS steps))"""
    )
    found = None
    for groups in reversed(levels):
        paths = groups.filter("total = 1").join(above, "tree")
        if found is not None:
            higher = found.select("tree", "node.slot", "path")
            paths = paths.unionByName(groups.filter("total > 1").join(higher, ["tree", "slot"]))
        found = paths.select("tree", "path", F.explode(steps).alias("step"))
        found = found.select("tree", "step.node", F.concat("step.steps", "path").alias("path"))
    lone = nodes.filter("total = 1").join(above, "tree")
    own = [c for c in nodes.columns if c not in ("tree", "total")]
    lone = lone.select("tree", *own, "path")
    return lone if found is None else lone.unionByName(found.select("tree", "node.*", "path"))


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and prove each of them.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (a digest) and any further
    columns. Added are ``subroot`` (of the source), ``root`` (of all) and
    ``path``, which :func:`folded` turns back into the root. Documents without a
    source form a source of their own, the first. In a source, leaves without id
    come first, and leaves of equal id go by their digest; repeated rows are
    leaves of their own. An empty table has no rows.
    """
    # A key that isn't null and keeps the order of the sources.
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    row = F.monotonically_increasing_id().alias("row")
    leaves = stored(leaves.select(tree, "doc_id", F.col("leaf").alias("digest"), row, F.struct("*").alias("own")), "leaves")
    nodes = stored(with_places(leaves).select("tree", "total", "slot", "digest", "own"), "places")
    levels = _levels(nodes)

    sources = _tops(nodes, levels).select(F.lit("").alias("all"), "tree", "digest")
    sources = stored(rank_within(sources, "all", [F.col("tree")], "place"), "sources")
    slot = (F.col("place") - 1).alias("slot")
    sources = sources.select(
        F.col("all").alias("tree"), F.lit(sources.count()).alias("total"), slot, "digest", F.col("tree").alias("source")
    )
    upper = _levels(sources)
    root = _tops(sources, upper).first()
    step = "array<struct<before:string,after:string>>"
    start = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(step).alias("path"))
    above = _paths(sources, upper, start)
    above = stored(above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path"), "proofs")

    found = _paths(nodes, levels, above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    return found.select("own.*", "subroot", F.lit(root and root.digest).alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, tried with some texts changed.

    Every fifth document by a hash of its id is checked with its text in lower
    case, so its proof must fail if that changes the text. Columns: ``doc_id``,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and
    ``verified``.
    """
    docs = read_table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, digest_of(*fields, ascii_lower(F.col("text"))))
    leaves = docs.select("source", "doc_id", digest_of(*fields, F.col("text")).alias("leaf"), changed.alias("changed"))
    found = with_proofs(leaves)
    siblings = F.flatten(F.transform("path", lambda step: F.array(step.before, step.after)))
    again = folded(F.coalesce("changed", "leaf"), F.col("path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        again.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
