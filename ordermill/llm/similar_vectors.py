"""Near duplicates among vectors, found through the reference points they have in common.

Some vectors serve as pivots.  Every vector is described by its nearest
pivots, in order of nearness; vectors that are almost equal have most of them
in common.  An inverted list per label and pivot holds the vectors described
by that pivot.  Two vectors are compared when they share at least ``SHARED``
pivots, and their cosine then decides.  Two sets of ``NEAREST`` pivots that
share so many also share one of their first ``NEAREST - SHARED + 1`` in any
fixed order, so a vector enters only so many lists, and a pair is handled once,
in the list of the first pivot it shares.

A long list is cut into parts, and each two parts meet in a task of their own.
Tasks return the number of links of each vector and one link that joins it to
its group, never all pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.llm.vectors import finite, of_common_length, stacked
from ordermill.operators.joins import lookup
from ordermill.session import materialize

COSINE = 0.98
# Pivots that describe a vector, and those that two vectors must share to be compared.
NEAREST, SHARED = 8, 3
# Pivots for so many vectors, growing with the square root of their number, within these limits.
PIVOTS_PER_ROOT, PIVOTS = 8, (64, 8192)
# Pivots are less alike than this, so that a crowded region does not take them all.
PIVOT_COSINE = 0.8
# Vectors of one part of a list, and rows that meet in one task, about.
PART, TASK_ROWS = 2048, 16_384


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, first scaled by their largest component so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` vectors of the sample, each unlike those chosen before it."""
    kept = np.zeros((0, sample.shape[1]))
    for at in range(0, len(sample), 256):
        some = sample[at : at + 256]
        some = some[~(some @ kept.T >= PIVOT_COSINE).any(axis=1)] if len(kept) else some
        alike = some @ some.T >= PIVOT_COSINE
        own = []
        for i in range(len(some)):
            if not alike[i, own].any():
                own.append(i)
        kept = np.concatenate([kept, some[own]])
    return kept[:most]


def _describe(pivots: np.ndarray):
    """Adds each vector's nearest pivots and a digest that equal vectors share."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = stacked(batch["vector"]) + 0.0
            same = [xxhash.xxh3_128_digest(v.tobytes()) for v in vectors]
            near = np.argsort(-(units(vectors) @ pivots.T), axis=1, kind="stable")[:, :NEAREST] if len(batch) else []
            yield batch[["id", "label"]].assign(same=same, vector=[v.tobytes() for v in vectors], pivots=list(near))

    return describe


def _links(meeting: pd.DataFrame, pivot: int, within: bool, shared: int) -> pd.DataFrame:
    """Links between the vectors of two parts of one list, or within one part: a count and a joining link for each."""
    nearest = np.stack(meeting["pivots"].to_numpy())
    # Shared pivots are counted by a product of incidence rows; one that comes before this list's pivot outweighs all.
    names, column = np.unique(nearest, return_inverse=True)
    has = np.zeros((len(meeting), len(names)), np.float32)
    has[np.arange(len(meeting))[:, None], column.reshape(nearest.shape)] = 1
    has[:, names < pivot] *= 100
    vectors = units(np.stack([np.frombuffer(v) for v in meeting["vector"]]))
    copies, part = meeting["copies"].to_numpy(), meeting["part"].to_numpy()
    pairs = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(meeting), 512):
        common = has[at : at + 512] @ has.T
        a, b = np.nonzero((common >= shared) & (common < 10_000))
        a += at
        counted = (a < b) if within else (part[a] < part[b])
        for i, j in zip(*(np.array_split(side[counted], 1 + len(a) // 100_000) for side in (a, b))):
            near = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= COSINE
            pairs.append(np.stack([i[near], j[near]]))
    a, b = np.concatenate(pairs, axis=1)
    links, group, before = np.zeros(len(meeting), np.int64), np.arange(len(meeting)), None
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    ids, found = meeting["id"].to_numpy(), links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "joined": ids[group[found]]})


def _meetings(distinct: DataFrame, nearest: int, shared: int) -> DataFrame:
    """Each vector once for every part of every list that it has to meet, with the task where they meet."""
    listed = distinct.select("*", F.explode(F.slice(F.array_sort("pivots"), 1, nearest - shared + 1)).alias("pivot"))
    sizes = distinct.select("label", F.explode(F.slice(F.array_sort("pivots"), 1, nearest - shared + 1)).alias("pivot"))
    sizes = materialize(sizes.groupBy("label", "pivot").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "list-sizes")
    parts = F.ceil(F.col("n") / PART)
    met = sizes.agg(F.coalesce(F.sum(F.col("n") * parts), F.lit(0))).first()[0]
    dealt = lookup(listed, sizes, ["label", "pivot"], salt_by="id").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    pair = other.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    tasks = 1 + met // TASK_ROWS
    return pair.withColumn("task", F.pmod(F.xxhash64("label", "pivot", "low", "high"), F.lit(tasks))).drop("n", "other")


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per row: ``n_links`` (other vectors of its label at a cosine of 0.98 or more), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the row that has it.  Vectors that are null, zero or hold null or
    non-finite components, vectors of another length than most, and rows
    without a label link with nothing and stand for themselves.  Repeated
    rows are linked like other equal vectors.  Ids are whole numbers; a row
    without an id has no component and is not kept.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    usable = finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    able, count, length = of_common_length(rows.where(usable), "vector")
    alone = rows.where(~F.coalesce(usable & (F.size("vector") == length), F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    result = lambda df: df.select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
    if not count:
        return result(alone)
    most = min(max(PIVOTS[0], int(PIVOTS_PER_ROOT * count**0.5)), PIVOTS[1])
    sample = able.select("vector").orderBy(F.xxhash64("id"), "id").limit(2 * most).toPandas()
    pivots = choose_pivots(units(stacked(sample["vector"])), most)
    nearest = min(NEAREST, len(pivots))
    shared = min(SHARED, nearest)

    label = rows.schema["label"].dataType.simpleString()
    schema = f"id long, label {label}, same binary, vector binary, pivots array<int>"
    described = materialize(able.mapInPandas(_describe(pivots), schema), "described-vectors")
    one = F.min(F.struct("id", "vector", "pivots")).alias("one")
    distinct = described.groupBy("label", "same").agg(one, F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct.select("label", "same", "one.*", "copies"), "distinct-vectors")

    def search(task: pd.DataFrame) -> pd.DataFrame:
        found = [
            _links(meeting, pivot, low == high, shared)
            for (_, pivot, low, high), meeting in task.groupby(["label", "pivot", "low", "high"], sort=False)
        ]
        return pd.concat(found)

    meetings = _meetings(distinct.drop("same"), nearest, shared)
    linked = materialize(meetings.groupBy("task").applyInPandas(search, "id long, links long, joined long"), "vector-links")
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("joined").alias("b")).where("a <> b").distinct())
    found = (
        distinct.select("label", "same", "copies", F.col("id").alias("node"))
        .join(linked.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select(
            "label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    found = materialize(found, "vector-groups")
    grouped = lookup(described.select("id", "label", "same"), found, ["label", "same"], salt_by="id")
    return result(grouped.select("id", "n_links", "component_id").union(alone))
