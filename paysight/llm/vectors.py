"""Near-duplicate embeddings: cells of spherical k-means, compared in blocks.

Every vector belongs to the cell of its nearest centre. Near a border it also
visits the lower-numbered cells that are almost as near, so that close pairs
meet in exactly one cell. A cell with many vectors is cut into blocks, and each
pair of blocks is one small matrix product in a task of its own. Equal vectors
are merged first, and a block reports one link for each vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.components import connected_components
from paysight.llm.storage import stored
from paysight.sources.tables import read_table

COSINE = 0.93
CELL_ROWS = 5_000
MOST_CELLS = 4_096
BLOCK_ROWS = 2_000
# The centres are fitted on about so many vectors.
SAMPLE_ROWS = 50_000
# A vector also visits cells whose centre is less near by so much, in cosine.
# Vectors that differ in random directions are then missed in less than one
# pair of a thousand.
MARGIN = 0.2


def cell_centres(vectors: DataFrame, seed: int = 0) -> np.ndarray:
    """Unit centres of spherical k-means, about one for every ``CELL_ROWS`` vectors."""
    n = vectors.count()
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return np.zeros((1, 1))
    cells = min(MOST_CELLS, -(-n // CELL_ROWS))
    share = int(min(1.0, SAMPLE_ROWS / n) * 1_000_000)
    some = vectors.filter(F.size("vector") == usual["n"])
    some = some.filter(F.pmod("node", F.lit(1_000_000)) < share)
    if cells == 1 or some.count() < cells:
        return np.zeros((1, usual["n"]))
    points = stored(some.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features")), "sample")
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=seed).fit(points)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _visits(centres: np.ndarray, margin: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("vector")])
            found: list = [None] * len(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                d = min(size, centres.shape[1])
                near = _unit(batch.column("vector").take(pa.array(rows)))[:, :d] @ centres[:, :d].T
                home = near.argmax(axis=1)
                best = near[np.arange(len(rows)), home]
                open_ = (near >= best[:, None] - margin) & (np.arange(len(centres)) <= home[:, None])
                for row, own, cell in zip(rows, home, open_):
                    found[row] = [int(own), *(int(c) for c in np.flatnonzero(cell) if c != own)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "cells"],
            )

    return cells


def linked(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have at least this cosine."""
    return left @ right.T >= cosine


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row and column of a table of links, the first row of its component."""
    rows = np.arange(len(links))
    while True:
        columns = np.where(links, rows[:, None], len(links)).min(axis=0)
        lower = np.minimum(rows, np.where(links, columns[None, :], len(links)).min(axis=1))
        if (lower == rows).all():
            return np.concatenate([rows, columns])
        rows = lower


def _compare(cosine: float):
    def block_pair(rows: pd.DataFrame) -> pd.DataFrame:
        one = rows["low"].iloc[0] == rows["high"].iloc[0]
        left = rows if one else rows[rows["block"] == rows["low"]]
        right = rows if one else rows[rows["block"] != rows["low"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        units = [np.array(x["vector"].tolist(), dtype=np.float64) for x in (left, right)]
        units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in units]
        links = linked(*units, cosine)
        home = [x["home"].to_numpy(bool) for x in (left, right)]
        links &= home[0][:, None] | home[1][None, :]  # visitors don't meet each other here
        if one:
            np.fill_diagonal(links, False)
        copies = [x["copies"].to_numpy() for x in (left, right)]
        counts = np.concatenate([links @ copies[1], copies[0] @ links])
        nodes = np.concatenate([left["node"], right["node"]])
        # In a block of its own, each vector is both a row and a column.
        joined = links | np.eye(len(links), dtype=bool) if one else links
        roots = np.append(left["node"].to_numpy(), 0)[_roots(joined)]
        found = counts > 0
        found[len(left) :] &= not one
        return pd.DataFrame({"node": nodes, "links": counts, "root": roots})[found]

    return block_pair


def near_vectors(vectors: DataFrame, cosine: float = COSINE, margin: float = MARGIN) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest ``vec_id`` that links lead to) for each row of
    ``vectors``. Null or zero vectors, vectors with null, infinite or NaN
    parts, and null labels link with nothing. Vectors of different lengths
    don't link. Repeated rows count as separate vectors; a null ``vec_id``
    takes the smallest id of its component. Only ``vec_id``, ``embedding`` and
    ``label`` are read.
    """
    usable = F.expr(
        "label IS NOT NULL AND size(embedding) > 0"
        " AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
        " AND exists(embedding, x -> x != 0)"
    )
    rows = vectors.select(
        "vec_id",
        F.when(usable, F.xxhash64("label", "embedding")).alias("node"),
        "label",
        F.col("embedding").alias("vector"),
    )
    rows = stored(rows, "vectors")
    copies = rows.filter("node IS NOT NULL").groupBy("node")
    sizes = stored(copies.agg(F.count("*").alias("copies")), "copies")
    single = rows.filter("node IS NOT NULL").dropDuplicates(["node"]).join(sizes, "node")
    single = stored(single.select("node", "label", "vector", "copies"), "single")

    schema = single.withColumn("cells", F.expr("CAST(array() AS array<int>)")).schema
    placed = single.mapInArrow(_visits(cell_centres(single), margin), schema)
    placed = placed.select("*", F.posexplode("cells").alias("visit", "cell")).drop("cells")
    length = F.size("vector").alias("length")
    placed = stored(placed.select("*", length, (F.col("visit") == 0).alias("home")), "placed")
    cell = ["label", "length", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    cut = placed.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = cut.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    pairs = pairs.select(
        *cell, "node", "vector", "copies", "home", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    found = pairs.groupBy(*cell, "low", "high").applyInPandas(
        _compare(cosine), "node bigint, links bigint, root bigint"
    )
    found = stored(found, "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root")).toDF("node", "component")

    named = rows.select("vec_id", "node").join(groups, "node", "left").join(links, "node", "left")
    named = named.join(sizes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.filter("component IS NOT NULL").groupBy("component")
    lowest = lowest.agg(F.min("vec_id").alias("component_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return named.join(lowest, "component", "left").select(
        "vec_id",
        n_links.cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings, with one vector of each group kept.

    Columns: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    found = near_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
