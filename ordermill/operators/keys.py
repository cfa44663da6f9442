"""Dense surrogate keys in a given row order, computed without a global sort task.

A global ``row_number()`` funnels every row through one task, and
``monotonically_increasing_id`` alone is neither dense nor stable across
partitionings.  ``number_along`` instead cuts an integer order key into
segments of bounded width, so that no segment holds more than so many rows
whatever the gaps in the key.  A small aggregate counts the rows of every
segment, its running sum gives each segment its first id, and one window per
segment numbers the rows inside it.  Several ids can be given in that one
window: each counts only the rows that meet its own condition, which is how
items and invoices get their ids from the order of their orders.

``dense_ids`` takes any order (texts, descending columns) at the price of a
range partitioning and a written copy.

Ids depend only on the ordering key, never on how Spark split the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import materialize, shuffle_partitions

_BUCKET = "_id_bucket"
_POSITION = "_id_position"
_OFFSET = "_id_offset"
_SEGMENT = "_id_segment"
_PLACE = "_id_place"

# Rows of one segment at most, and segments per shuffle partition aimed at for smaller inputs.
SEGMENT_ROWS = 1 << 20
SEGMENTS_PER_PARTITION = 4
# Segments whose first ids are broadcast; an order key with more gaps than that is numbered densely first.
MAX_SEGMENTS = 250_000


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order_by``.

    ``order_by`` must order the rows totally (a unique key, or keys that end
    in one); otherwise ties are broken arbitrarily.  The numbered frame is
    written once to the work root, so later actions on it never renumber.
    """
    n = buckets or shuffle_partitions(df.sparkSession)
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(
            _POSITION,
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    ranged = materialize(ranged, "ids")
    sizes = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        ranged.join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, F.lit(start).cast("long") + F.col(_OFFSET) + F.col(_POSITION))
        .drop(_BUCKET, _POSITION, _OFFSET)
    )


def number_along(
    df: DataFrame, order_by: Sequence[str], ids: Mapping[str, tuple[Column | None, int]]
) -> DataFrame:
    """Number the rows of ``df`` by several counts along one order.

    ``order_by`` ends in an integer column that is unique among equal values
    of the columns before it.  ``ids`` maps each new column to a condition and
    a first id: rows that meet the condition (all, for None) get that id and
    the following ones, other rows get NULL.  ``df`` is read twice, so it
    should be a stored frame.
    """
    *groups, key = order_by
    rows, low, high = df.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    aimed = -(-rows // (SEGMENTS_PER_PARTITION * shuffle_partitions(df.sparkSession)))
    width = max(1, min(SEGMENT_ROWS, aimed))

    def cut(frame: DataFrame, by: str) -> DataFrame:
        return frame.withColumn(_SEGMENT, F.floor(F.col(by) / F.lit(width)))

    segmented = cut(df, key)
    few = not rows or key == _PLACE or (not groups and (high - low) // width < MAX_SEGMENTS)
    if not few and segmented.select(*groups, _SEGMENT).distinct().count() > MAX_SEGMENTS:
        placed = dense_ids(df, order_by, _PLACE)
        return number_along(placed, [_PLACE], ids).drop(_PLACE)

    met = {name: F.lit(True) if condition is None else condition for name, (condition, _) in ids.items()}
    place = [*groups, _SEGMENT]
    sizes = segmented.groupBy(*place).agg(*[F.count_if(c).alias(name) for name, c in met.items()])
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(
        *[F.col(c).alias(f"_at_{c}") for c in place],
        *[(F.coalesce(F.sum(name).over(before), F.lit(0)) + F.lit(ids[name][1])).alias(f"_first_{name}") for name in ids],
    )
    inside = Window.partitionBy(*place).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = segmented.select("*", *[F.count_if(c).over(inside).alias(f"_count_{name}") for name, c in met.items()])
    joined = counted.join(F.broadcast(firsts), [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in place])
    return joined.select(
        *df.columns,
        *[F.when(c, F.col(f"_first_{name}") + F.col(f"_count_{name}") - 1).cast("long").alias(name) for name, c in met.items()],
    )


def max_key(df: DataFrame, column: str) -> int:
    """The largest value of a key column, 0 when the frame is empty."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
