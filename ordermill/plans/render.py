"""Report rows as labelled text lines, numbered in report order and written as text.

Lines are numbered with the same range-partitioned dense numbering as the
load, so a long report is never funnelled through one task to get its line
numbers.  NULL prints as nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.keys import dense_ids

# Labels of the order summary line, in field order.
ORDER_SUMMARY_LABELS = (
    ("Region", "region"),
    ("Order Reference", "order_reference"),
    ("Order Period", "order_period"),
    ("Supplier", "supplier_name"),
    ("Order Total", "order_total_amount"),
    ("Order Status", "order_status"),
    ("Invoice Reference", "invoice_reference"),
    ("Invoice Total", "invoice_total_amount"),
    ("Action", "action_status"),
)
# Labels of the supplier summary line, in field order.
SUPPLIER_SUMMARY_LABELS = (
    ("Month", "order_month"),
    ("Supplier Name", "supplier_name"),
    ("Supplier Contact Name", "contact_name"),
    ("Contact No. 1", "contact_no_1"),
    ("Contact No. 2", "contact_no_2"),
    ("Total Orders", "total_orders"),
    ("Order Total Amount", "order_total_amount"),
)
# Labels of the six median order lines, one per line.
MEDIAN_LABELS = (
    ("Order Reference", "order_reference"),
    ("Order Date", "order_date"),
    ("Supplier Name", "supplier_name"),
    ("Order Total Amount", "order_total_amount"),
    ("Order Status", "order_status"),
    ("Invoice References", "invoice_references"),
)
NO_MEDIAN_ORDER = "No order found near the median order total amount."
FIELD_SEPARATOR = " | "

LINES = T.StructType([T.StructField("line_no", T.LongType(), False), T.StructField("line", T.StringType(), False)])


def _field(label: str, column: str) -> list[Column]:
    return [F.lit(f"{label}: "), F.coalesce(F.col(column).cast("string"), F.lit(""))]


def labelled_line(labels: Sequence[tuple[str, str]]) -> Column:
    parts: list[Column] = []
    for i, (label, column) in enumerate(labels):
        if i:
            parts.append(F.lit(FIELD_SEPARATOR))
        parts.extend(_field(label, column))
    return F.concat(*parts)


def report_lines(
    rows: DataFrame,
    sort: Sequence[Column],
    formatter: Callable[..., DataFrame],
    labels: Sequence[tuple[str, str]],
) -> DataFrame:
    """Number unsorted report ``rows`` in ``sort`` order, format them, render a line each.

    ``formatter(frame, keep=[...])`` turns raw rows into report columns and
    passes the ``keep`` columns through.
    """
    numbered = dense_ids(rows, list(sort), "line_no")
    shown = formatter(numbered, keep=["line_no"])
    return shown.select("line_no", labelled_line(labels).alias("line"))


def median_lines(spark: SparkSession, details: DataFrame) -> DataFrame:
    """Six labelled lines of the median order, or the no-order line."""
    if not details.limit(1).collect():
        return spark.createDataFrame([(1, NO_MEDIAN_ORDER)], LINES)
    exploded = details.select(
        F.posexplode(F.array(*[F.concat(*_field(label, column)) for label, column in MEDIAN_LABELS])).alias("pos", "line")
    )
    return exploded.select((F.col("pos") + 1).cast("long").alias("line_no"), "line")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the lines, in line order, as text files in ``folder``."""
    lines.orderBy("line_no").select("line").write.text(folder)
