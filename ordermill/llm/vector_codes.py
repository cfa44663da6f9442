"""Short codes for vectors: each quarter of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds over vectors scaled to integers, so
every machine computes the same.  Parts live with the entry they belong to:
they are stored by position, entry and a salt that splits an entry with very
many members.  In a round each owner compares its resident members with the
entries and adds them up where they are; of the parts, only those that change
their entry are shuffled to their new owner.  The driver sees one sum per
entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.vectors import LARGEST, finite, of_common_length, products, stacked
from ordermill.operators.joins import lookup
from ordermill.session import materialize, shuffle_partitions

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Tasks that the members of one entry are spread over.
SALTS = 8


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each integer part its nearest entry, the first on a tie, and the squared distance."""
    apart = (entries**2).sum(axis=1) - 2 * products(parts, entries)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(parts)), best] + (parts**2).sum(axis=1)


def _moves(codebooks: np.ndarray):
    """Adds to each part the entry it belongs to now."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, position = stacked(batch["part"]).astype(np.int64), batch["position"].to_numpy()
            to = np.zeros(len(batch), np.int32)
            for p in np.unique(position):
                to[position == p] = nearest_entries(parts[position == p], codebooks[p])[0]
            yield batch.assign(to=to)

    return assign


def learn_codebooks(vectors: DataFrame, id_col: str, vector_col: str, length: int) -> np.ndarray:
    """Codebooks of whole vectors of integers, as an array (position, entry, component).

    They start as the parts of the vectors with the smallest ids.  An entry
    without members stays as it is.
    """
    width = length // PARTS
    first = vectors.select(id_col, vector_col).orderBy(id_col, vector_col).limit(ENTRIES).toPandas()
    codebooks = stacked(first[vector_col]).astype(np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2).copy()
    spark, tasks = vectors.sparkSession, shuffle_partitions(vectors.sparkSession)
    pieces = F.array(*[
        F.struct(F.lit(p).alias("position"), F.slice(vector_col, p * width + 1, width).alias("part")) for p in range(PARTS)
    ])
    salt = F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int").alias("salt")
    resident = vectors.select(salt, F.inline(pieces), F.lit(-1).alias("entry"))
    schema = "salt int, position int, part array<long>, entry int, to int"
    for _ in range(ROUNDS):
        judged = materialize(resident.mapInPandas(_moves(codebooks), schema), "judged-parts")
        sums = judged.groupBy("position", "to").agg(F.count(F.lit(1)), *[F.sum(F.get("part", F.lit(i))) for i in range(width)])
        for position, entry, members, *total in sums.collect():
            codebooks[position, entry] = np.array(total, np.int64) // members
        settled = judged.where("entry = to")
        moving = judged.where("entry <> to").repartition(tasks, "position", "to", "salt")
        resident = materialize(settled.union(moving).select("salt", "position", "part", F.col("to").alias("entry")), "resident-parts")
    return codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Code, squared error, the error of all rows with the same label, and the codebooks' digest of every vector.

    Vectors that are null, hold null or non-finite components or components of
    262144 or more, and vectors of another length than most, are left out.
    The common length must be a multiple of four.  With fewer than 256
    vectors, the codebooks have as many entries.  Repeated rows are coded one
    by one; null labels count as one label.
    """
    integers = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(finite(F.col(vector_col), LARGEST)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), integers.alias("vector")
    )
    rows, _, length = of_common_length(materialize(usable, "integer-vectors"), "vector")
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    codebooks = learn_codebooks(rows, "id", "vector", length) if length else np.zeros((PARTS, 0, 0), np.int64)
    width = length // PARTS

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = stacked(batch["vector"]).astype(np.int64)
            found = [nearest_entries(whole[:, p * width : (p + 1) * width], codebooks[p]) for p in range(PARTS)] if len(batch) else []
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8) if found else np.zeros((0, PARTS), np.uint8)
            errors = sum((apart for _, apart in found), np.zeros(len(batch), np.int64))
            yield batch[["id", "label"]].assign(code=[c.tobytes().hex() for c in codes], error=errors)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    coded = materialize(rows.mapInPandas(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    return _with_label_error(coded).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )


def _with_label_error(coded: DataFrame) -> DataFrame:
    """Adds the error summed over all rows with the row's label, null labels together."""
    key: list[Column] = [F.col("label").isNull().alias("unlabelled"), F.coalesce("label", F.lit(0)).alias("known")]
    keyed = coded.select("*", *key)
    sums = keyed.groupBy("unlabelled", "known").agg(F.sum("error").alias("label_error"))
    return lookup(keyed, sums, ["unlabelled", "known"], salt_by="id")
