"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.store import save


def _to_smallest(pairs: DataFrame, forward: bool) -> DataFrame:
    """Link every node's larger (``forward``) or smaller neighbours to the smallest one around it."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = pairs.join(least, "a")
    if forward:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where(F.col("a") != F.col("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that has a link.

    ``links`` has two columns of node ids, in any order and with repeats;
    links to itself or with a null are ignored.  Each round hangs larger
    neighbours, then smaller ones, under the smallest node around them, so
    stars form in logarithmically many rounds, and no task needs a whole
    component.  The smallest node of a component isn't listed itself.
    """
    x, y = (F.col(c).cast("long") for c in links.columns[:2])
    state = save(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                 .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct(), "links")
    mark = None
    while True:
        now = tuple(state.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first())
        if now == mark or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, forward=True).distinct()
        state = save(_to_smallest(larger, forward=False).distinct(), "links")
