"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their principal components after a
rotation learned to lose little in rounding.  A code is split into substrings
and each substring has its own index.  Two codes that differ in at most ``R``
bits differ in at most ``R / substrings`` bits of one substring, so probing
every index within that small radius retrieves every code within ``R``.  The
radius grows until a query has enough codes, whose vectors are then ranked by
exact distance.

The index is cut into shards of bounded size.  Queries visit every shard in
blocks, and only each shard's nearest go on to the final ranking.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import materialize

BITS, SUBSTRINGS = 64, 4
# Vectors the rotation is fitted on, about.
SAMPLE = 20_000
SHARD_VECTORS, BLOCK_QUERIES = 8192, 1024
# Codes a query retrieves from a shard at least, as far as there are so many.
CANDIDATES = 1200
_ONES = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


def usable(vector: Column) -> Column:
    """True for a vector with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codes(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x ``BITS``) whose signs are the code."""
    mean = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[:BITS].T
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    flat = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return mean, axes @ turn


def _codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One 16-bit substring per column."""
    return np.packbits((vectors - mean) @ projection > 0, axis=1).view(np.uint16)


class MultiIndex:
    """Buckets of row numbers by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.buckets = [np.unique(codes[:, j], return_counts=True) for j in range(SUBSTRINGS)]

    def near(self, code: np.ndarray, enough: int) -> np.ndarray:
        """All rows within the smallest probed radius that holds ``enough`` of them."""
        apart = [_ONES[values ^ code[j]] for j, (values, _) in enumerate(self.buckets)]
        for reach in range(BITS // SUBSTRINGS + 1):
            hit = np.zeros(len(self.codes), bool)
            for j, (_, counts) in enumerate(self.buckets):
                hit[self.rows[np.repeat(apart[j] <= reach, counts), j]] = True
            rows = np.flatnonzero(hit)
            if len(rows) < min(enough, len(self.codes)):
                continue
            within = _ONES[self.codes[rows] ^ code].sum(axis=1) <= SUBSTRINGS * (reach + 1) - 1
            if within.sum() >= min(enough, len(self.codes)):
                return rows[within]
        return np.arange(len(self.codes))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest found of every query among all other rows, by Euclidean distance, ties to the smaller id.

    Unusable vectors (see ``usable``), rows without an id and vectors of
    another length than most take no part.  Of equal vectors only the ``k + 1``
    smallest ids are indexed, since no others can be among the nearest.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query")
    )
    schema = "query_id long, vec_id long, score double"
    result = lambda df: df.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias(id_col), "score")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return result(vectors.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0)))
    rows = rows.where(F.size("vector") == length["n"])
    share = min(1.0, SAMPLE / length["count"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).select("vector").toPandas()
    if not len(sample):
        sample = rows.select("vector").limit(SAMPLE).toPandas()
    mean, projection = fit_codes(np.stack(sample["vector"].to_numpy()))

    copies = Window.partitionBy("vector").orderBy("id")
    indexed = materialize(
        rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"), "vectors"
    )
    queries = materialize(rows.where("query").select("id", "vector"), "queries")
    shards = -(-indexed.count() // SHARD_VECTORS)
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        )

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(asked):
            stored, ids = np.stack(index["vector"].to_numpy()), index["id"].to_numpy()
            wanted = np.stack(asked["vector"].to_numpy())
            lookup = MultiIndex(_codes(stored, mean, projection))
            for query, vector, code in zip(asked["id"], wanted, _codes(wanted, mean, projection)):
                found = lookup.near(code, CANDIDATES)
                found = found[ids[found] != query]
                score = np.sqrt(((stored[found] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = (
        dealt(indexed, "shard", shards, "block", blocks).groupBy("shard", "block")
        .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInPandas(search, schema)
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return result(near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
