"""What the vector jobs share: which vectors take part, and exact integer products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components stay below 2**28, so sums of their squares fit 64 bits.
LARGEST = float(2**18)


def finite(vector: Column, largest: float = float("inf")) -> Column:
    """True for a vector that is not null and whose components are all finite and below ``largest`` in size."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)), F.lit(False))


def of_common_length(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """The rows whose vector has the most frequent length (the shorter on a tie), how many, and that length."""
    sizes = rows.groupBy(F.size(vector_col).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    top = sizes.where("length > 0").orderBy(F.desc("n"), "length").first()
    if top is None:
        return rows.limit(0), 0, 0
    return rows.where(F.size(vector_col) == top["length"]), top["n"], top["length"]


def stacked(column) -> np.ndarray:
    """A column of equally long arrays as a matrix of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, as 64-bit integers; in doubles where those are exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T
