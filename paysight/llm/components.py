"""Connected components of a graph too large for one machine.

Links are rewritten until every node points at the smallest node of its
component: each node first hands its smallest neighbour to its larger ones,
then to its smaller ones. The number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    code = F.xxhash64("node", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(code), F.bit_xor(F.xxhash64(code))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node.

    ``links`` has two bigint columns of nodes. Nodes without links, or linked
    with themselves or null only, are not returned.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "links")
    state = _state(links)
    if not state[0]:
        return links.toDF("node", "component")
    while True:
        both = links.union(links.select("low", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        up = both.join(least, "node").filter("other > node").select("other", "low")
        up = up.distinct().toDF("node", "other")
        least = up.groupBy("node").agg(F.min("other").alias("low"))
        down = up.join(least, "node").filter("other > low").select("other", "low")
        links = stored(down.union(least).distinct().toDF("node", "low"), "links")
        before, state = state, _state(links)
        if state == before:
            roots = links.select(F.col("low").alias("node"), "low").distinct()
            return links.union(roots).toDF("node", "component")
