"""Exact order statistics of a decimal column without sorting it.

A decimal is a bounded integer number of its smallest units.  Each pass cuts
the range that still holds a wanted rank into ``BINS`` equal parts, counts the
values per part, and keeps the part where the rank falls.  That fixes the
leading digits group by group, so the number of passes is bounded by the
column's precision, whatever the values are.  Counts combine on the map side,
ties collapse with them, and the driver sees one number per part.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.joins import lookup
from ordermill.schema import MONEY

# Parts a range is cut into per pass, and so counts sent to the driver per wanted rank.
BINS = 10_000
# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the rows.
ACCURACY = 10_000
MEDIAN_TYPE = T.DecimalType(38, 7)
_UNIT = Decimal(1).scaleb(-MONEY.scale)


def kth_smallest(df: DataFrame, column: str, ranks: Sequence[int]) -> list[Decimal | None]:
    """Values at the given 1-based ranks of the non-NULL values, repeats counted; None past the last.

    The column is read as DECIMAL(28,6).
    """
    values = df.select(F.col(column).cast(MONEY).alias("x")).where(F.col("x").isNotNull())
    total, low, high = values.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    # Per wanted rank: the least value of its range, the range's width in units, and the values below it.
    with localcontext() as exact:
        exact.prec = 60
        width = int((high - low) / _UNIT) + 1 if total else 0
        open_ranks = {k: (low, width, 0) for k in ranks if 1 <= k <= total}
        while any(width > 1 for _, width, _ in open_ranks.values()):
            ranges = sorted({r for r in open_ranks.values() if r[1] > 1})
            parts = {r: -(-r[1] // BINS) for r in ranges}
            inside, part = [], F.lit(None)
            for n, r in enumerate(ranges):
                within = F.col("x").between(F.lit(r[0]).cast(MONEY), F.lit(r[0] + (r[1] - 1) * _UNIT).cast(MONEY))
                step = F.lit(parts[r] * _UNIT).cast("decimal(29,6)")
                inside.append(within)
                part = F.when(within, F.struct(F.lit(n).alias("range"), F.call_function("div", F.col("x") - F.lit(r[0]), step).alias("part"))).otherwise(part)
            wanted = inside[0] if len(inside) == 1 else inside[0] | inside[1]
            for more in inside[2:]:
                wanted = wanted | more
            counts = values.where(wanted).groupBy(part.alias("at")).agg(F.count(F.lit(1)).alias("n")).select("at.*", "n").collect()
            for k, r in open_ranks.items():
                if r[1] == 1:
                    continue
                below = r[2]
                for _, at, n in sorted(c for c in counts if c["range"] == ranges.index(r)):
                    if below + n >= k:
                        step = parts[r]
                        open_ranks[k] = (r[0] + at * step * _UNIT, min(step, r[1] - at * step), below)
                        break
                    below += n
        return [open_ranks[k][0] if k in open_ranks else None for k in ranks]


def median_parts(orders: DataFrame) -> tuple[int, Decimal | None, Decimal | None]:
    """(n, lower middle value, upper middle value) of the non-NULL order totals."""
    n = orders.agg(F.count("order_total_amount")).first()[0]
    if n == 0:
        return 0, None, None
    lower, upper = kth_smallest(orders, "order_total_amount", [(n + 1) // 2, n // 2 + 1])
    return n, lower, upper


def median_order_total(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """One row: the count of non-NULL totals and their exact median."""
    n, lower, upper = median_parts(orders)
    median = None
    if lower is not None:
        with localcontext() as ctx:
            ctx.prec = 60
            median = (lower + upper) / 2
    schema = T.StructType([T.StructField("total_count", T.LongType()), T.StructField("median_total", MEDIAN_TYPE)])
    return spark.createDataFrame([(n, median)], schema)


def nearest_to_median(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """One row: the existing total nearest the exact median, the lower on a tie.

    Both middle values are equally near the mean of the two, so the nearest
    existing total is always the lower middle value, rank (n + 1) div 2.
    """
    _, lower, _ = median_parts(orders)
    return spark.createDataFrame([(lower,)], T.StructType([T.StructField("nearest_total", MONEY)]))


def approx_median_order_total(orders: DataFrame) -> DataFrame:
    """One row: the exact count and an approximate median within 1/10000 of the rank range."""
    return orders.agg(
        F.count("order_total_amount").cast("long").alias("total_count"),
        F.percentile_approx("order_total_amount", 0.5, ACCURACY).cast(MONEY).alias("approx_median"),
    )


def first_order_at_amount(orders: DataFrame, suppliers: DataFrame, amount: Decimal | None) -> DataFrame:
    """The lowest-id order whose total equals ``amount`` and whose supplier exists."""
    if amount is None:
        return orders.limit(0)
    matching = orders.where(F.col("order_total_amount") == F.lit(amount).cast(MONEY))
    present = suppliers.select("supplier_id").distinct()
    with_supplier = lookup(matching, present, "supplier_id", "left_semi", salt_by="order_id")
    return with_supplier.orderBy("order_id").limit(1)
