"""Connected components of a graph given as pairs, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in the pairs ``a``, ``b``.

    Every round first links each node's larger neighbours to the smallest node
    it sees, then each node and its smaller neighbours to the smallest of them,
    until nothing changes.  The number of rounds grows with the logarithm of
    the graph.  Minima are combined before the shuffle and neighbours are never
    gathered into lists, so a node may have any number of them.
    """
    links = materialize(
        pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low).where("u <> v").distinct()
        links = materialize(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()
    )
