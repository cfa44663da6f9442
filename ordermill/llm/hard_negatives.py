"""Hard negatives: for an anchor and a row like it, the closest rows of other labels within a score window.

Rows are stored in blocks along a Hilbert curve, so a block holds vectors from
one region, and each block knows the least and the largest value of every
dimension.  Interval arithmetic on those gives bounds for an anchor's inner
product with any row of the block.  A block is scored for an anchor only if the
bounds overlap what the anchor still looks for: rows better than the positives
found so far, then rows inside the score windows that the positives open and
better than the negatives found so far.  Bounds never exclude a row wrongly, so
the results are exact.

Blocks stay where they are.  Anchors visit them in waves of bounded size, and
each task passes on only its best rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.vectors import LARGEST, finite, of_common_length, products, stacked
from ordermill.session import materialize, shuffle_partitions

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these shares of the positive's, in percent.
WINDOW = (30, 90)
# Dimensions that order the blocks, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
BLOCK_ROWS = 2048
# Anchors sent to the blocks at a time, and scored at a time.
WAVE, SLICE = 32_768, 1024
_LEAST = np.iinfo(np.int64).min


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each integer point (a row of coordinates below ``2**bits``) along the Hilbert curve."""
    x = cells.astype(np.int64).copy()
    for b in range(bits - 1, 0, -1):
        q = 1 << b
        for i in range(x.shape[1]):
            upper = (x[:, i] & q) != 0
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, 0] ^= np.where(upper, q - 1, swap)
            x[:, i] ^= swap
    for i in range(1, x.shape[1]):
        x[:, i] ^= x[:, i - 1]
    turned = np.zeros(len(x), np.int64)
    for b in range(bits - 1, 0, -1):
        turned ^= np.where((x[:, -1] >> b) & 1, (1 << b) - 1, 0)
    x ^= turned[:, None]
    keys = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(x.shape[1]):
            keys = (keys << 1) | ((x[:, i] >> b) & 1)
    return keys


class _Best:
    """The ``k`` best rows of every slot: highest score first, ties by smaller id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.rows = [np.zeros(0, np.int64)] * 3
        # A row must reach this score to be among the best.
        self.bar = np.full(slots, _LEAST)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slot, score, row = (np.concatenate(p) for p in zip(self.rows, (slots, scores, ids)))
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        first = np.searchsorted(slot, slot)
        rank = np.arange(len(slot)) - first
        last = rank == self.k - 1
        self.bar[slot[last]] = score[last]
        kept = rank < self.k
        self.rows = [slot[kept], score[kept], row[kept]]


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    least = products(up, low[None]) + products(down, high[None])
    most = products(up, high[None]) + products(down, low[None])
    return least[:, 0], most[:, 0]


def _blocks(batches: Iterator[pd.DataFrame]):
    """Ids, labels, vectors and the ranges of each stored block."""
    for batch in batches:
        for ids, labels, low, high, data in zip(*(batch[c] for c in ("ids", "labels", "low", "high", "data"))):
            yield np.asarray(ids), np.asarray(labels), np.frombuffer(data, "<i4").reshape(len(ids), -1).astype(np.int64), low, high


def _find_positives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(len(ids), POSITIVES)
        for row_ids, row_labels, rows, low, high in _blocks(batches):
            wanted = np.flatnonzero(_bounds(vectors, low, high)[1] >= best.bar)
            for at in range(0, len(wanted), SLICE):
                some = wanted[at : at + SLICE]
                scores = products(vectors[some], rows)
                fits = (labels[some, None] == row_labels) & (ids[some, None] != row_ids) & (scores >= best.bar[some, None])
                a, r = np.nonzero(fits)
                best.add(some[a], scores[a, r], row_ids[r])
        slot, score, row = best.rows
        yield pd.DataFrame({"anchor": slot, "positive_id": row, "positive_score": score})

    return search


def _find_negatives(labels: np.ndarray, vectors: np.ndarray, anchor: np.ndarray, place: np.ndarray, score: np.ndarray):
    """Searches the window of each positive; positives are given by their anchor and place among its own."""
    window = np.full((len(labels), POSITIVES), -1)
    window[anchor, place] = np.arange(len(anchor))
    lowest, highest = -((-WINDOW[0] * score) // 100), WINDOW[1] * score // 100

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(len(anchor), NEGATIVES)
        for row_ids, row_labels, rows, low, high in _blocks(batches):
            least, most = _bounds(vectors, low, high)
            bar = np.maximum(lowest, best.bar)
            open_windows = (most[anchor] >= bar) & (least[anchor] <= highest) & (bar <= highest)
            wanted = np.unique(anchor[open_windows])
            from_score, to_score = np.full(len(labels), np.iinfo(np.int64).max), np.full(len(labels), _LEAST)
            np.minimum.at(from_score, anchor[open_windows], bar[open_windows])
            np.maximum.at(to_score, anchor[open_windows], highest[open_windows])
            for at in range(0, len(wanted), SLICE):
                some = wanted[at : at + SLICE]
                scores = products(vectors[some], rows)
                fits = (labels[some, None] != row_labels) & (scores >= from_score[some, None]) & (scores <= to_score[some, None])
                a, r = np.nonzero(fits)
                found = scores[a, r]
                for slots in window[some[a]].T:
                    inside = (slots >= 0) & (found >= bar[slots]) & (found <= highest[slots])
                    best.add(slots[inside], found[inside], row_ids[r[inside]])
        slot, found, row = best.rows
        yield pd.DataFrame({"window": slot, "negative_id": row, "negative_score": found})

    return search


def stored_blocks(rows: DataFrame, length: int) -> DataFrame:
    """Rows (id, label, vector) written as blocks along the Hilbert curve, one block per row, with their ranges."""
    component = [F.get("vector", F.lit(i)) for i in range(length)]
    spread = rows.agg(*[f(c) for c in component for f in (F.stddev_pop, F.min, F.max)]).first()
    widest = sorted(range(length), key=lambda i: (-spread[3 * i], i))[:CURVE_DIMENSIONS]
    low, high = (np.array([spread[3 * i + n] for i in widest], np.float64) for n in (1, 2))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                share = (stacked(batch["vector"])[:, widest] - low) / np.maximum(high - low, 1)
                yield batch.assign(key=hilbert_keys((share * (2**CURVE_BITS - 1)).astype(np.int64), CURVE_BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def block() -> pd.DataFrame:
            whole = pd.concat(held)
            data = stacked(whole["vector"]).astype(np.int64)
            return pd.DataFrame({
                "ids": [whole["id"].to_numpy()], "labels": [whole["label"].to_numpy()],
                "low": [data.min(axis=0)], "high": [data.max(axis=0)], "data": [data.astype("<i4").tobytes()],
            })

        for batch in batches:
            while len(batch):
                room = BLOCK_ROWS - sum(map(len, held))
                held.append(batch[:room])
                batch = batch[room:]
                if sum(map(len, held)) == BLOCK_ROWS:
                    yield block()
                    held.clear()
        if held:
            yield block()

    label = rows.schema["label"].dataType.simpleString()
    keyed = materialize(rows.mapInPandas(place, f"id long, label {label}, vector array<long>, key long"), "curve-keys")
    along = keyed.repartitionByRange(shuffle_partitions(rows.sparkSession), "key", "id").sortWithinPartitions("key", "id")
    schema = f"ids array<long>, labels array<{label}>, low array<long>, high array<long>, data binary"
    return materialize(along.mapInPandas(pack, schema), "vector-blocks")


def _best_of(found: DataFrame, group: str, score: str, row: str, k: int) -> DataFrame:
    """The best rows of each group over all tasks, ranked from 1."""
    order = Window.partitionBy(group).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels inside the score window.

    Scores are inner products of vectors scaled to integers.  An anchor's
    positives are its five best other rows of the same label.  Rows with a
    null id, label or vector, with null or non-finite components or components
    of 262144 or more, and vectors of another length than most take no part.
    An anchor without positives, or a window without rows, gives no result.
    """
    integers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(finite(F.col(vector_col), LARGEST) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), integers.alias("vector")]
    stored = materialize(usable.select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "integer-vectors")
    rows, count, length = of_common_length(stored, "vector")
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    if not count:
        return result
    blocks = stored_blocks(rows.drop("anchor"), length)
    anchors = materialize(rows.where("anchor").drop("anchor").dropDuplicates(["id"]), "anchors")
    waves = -(-anchors.count() // WAVE)
    for wave in range(waves):
        mine = anchors.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave).toPandas()
        if not len(mine):
            continue
        ids, labels, wanted = mine["id"].to_numpy(), mine["label"].to_numpy(), stacked(mine["vector"]).astype(np.int64)
        positives = blocks.mapInPandas(_find_positives(ids, labels, wanted), "anchor long, positive_id long, positive_score long")
        known = _best_of(positives, "anchor", "positive_score", "positive_id", POSITIVES).toPandas()
        if not len(known):
            continue
        search = _find_negatives(labels, wanted, known["anchor"].to_numpy(), known["rank"].to_numpy() - 1, known["positive_score"].to_numpy())
        negatives = blocks.mapInPandas(search, "window long, negative_id long, negative_score long")
        windows = known.assign(window=np.arange(len(known)), anchor_id=ids[known["anchor"]])[["window", "anchor_id", "positive_id", "positive_score"]]
        described = F.broadcast(spark.createDataFrame(windows, "window long, anchor_id long, positive_id long, positive_score long"))
        best = _best_of(negatives, "window", "negative_score", "negative_id", NEGATIVES).join(described, "window")
        result = result.union(materialize(best.select(*result.columns), "hard-negatives"))
    return result
