"""The three reports over loaded suppliers, orders and invoices.

Each report first aggregates, then sorts the (much smaller) groups, and only
then formats, so the run-by-run title casing and amount printing touch one row
per group rather than one per order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import cleaning as C
from ordermill.functions import formatting as FMT
from ordermill.operators import aggregates as AGG
from ordermill.operators import median as MED
from ordermill.operators import projections as P
from ordermill.operators.joins import DEFAULT_PERIOD, orders_in_period

NO_INVOICES = "No Invoices"
NOT_AVAILABLE = "N/A"


def order_summary_sort(amount_col: str = "order_total_amount") -> list[Column]:
    """Region first (NULL last), largest total first (NULL first), then the other keys."""
    return [
        F.col("town").asc_nulls_last(),
        F.col(amount_col).desc_nulls_first(),
        F.col("order_ref").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
        F.col("supplier_name").asc_nulls_last(),
        F.col("order_status").asc_nulls_last(),
        F.col("invoice_reference").asc_nulls_last(),
    ]


def order_summary_rows(orders: DataFrame, suppliers: DataFrame, invoice_sums: DataFrame) -> DataFrame:
    """Unsorted report rows, keeping the raw group keys needed to sort them."""
    groups = AGG.summary_groups(orders, suppliers, invoice_sums)
    return groups.select(
        *AGG.SUMMARY_KEYS,
        "invoice_total",
        AGG.action_status(F.col("pending"), F.col("unstated")).alias("action_status"),
    )


def format_order_summary(rows: DataFrame, fixed_width: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    amount = FMT.amount_fixed if fixed_width else FMT.amount_text
    return rows.select(
        *keep,
        F.col("town").alias("region"),
        C.order_reference("order_ref").alias("order_reference"),
        FMT.date_text("order_date", FMT.YEAR_MONTH).alias("order_period"),
        C.title_case("supplier_name").alias("supplier_name"),
        amount("order_total_amount").alias("order_total_amount"),
        "order_status",
        "invoice_reference",
        amount("invoice_total").alias("invoice_total_amount"),
        "action_status",
    )


def order_summary_report(orders: DataFrame, suppliers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders by region with invoice totals and a follow-up action, largest orders first."""
    rows = order_summary_rows(orders, suppliers, AGG.invoice_groups(invoices))
    return format_order_summary(rows.orderBy(*order_summary_sort()))


def supplier_summary_sort() -> list[Column]:
    return [
        F.col("total_orders").desc(),
        F.col("order_month").asc_nulls_last(),
        F.col("supplier_name").asc_nulls_last(),
        F.col("contact_name").asc_nulls_last(),
        F.col("contact_number").asc_nulls_last(),
    ]


def supplier_summary_rows(
    orders: DataFrame, suppliers: DataFrame, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    return AGG.supplier_month_totals(orders_in_period(orders, start, end), suppliers)


def format_supplier_summary(rows: DataFrame, fixed_width: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    shown = rows.select(
        *keep,
        (FMT.month_label_fixed if fixed_width else FMT.month_label)("order_month").alias("order_month"),
        "supplier_name",
        "contact_name",
        C.phone_3_4("contact_number").alias("contact_no_1"),
        C.phone_4_4("contact_number").alias("contact_no_2"),
        "total_orders",
        (FMT.amount_fixed if fixed_width else FMT.amount_text)("order_total").alias("order_total_amount"),
    )
    return P.fill_placeholders(shown, {"contact_no_1": NOT_AVAILABLE, "contact_no_2": NOT_AVAILABLE})


def supplier_order_summary(
    orders: DataFrame, suppliers: DataFrame, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """Monthly order count and total per supplier in a period, busiest first."""
    rows = supplier_summary_rows(orders, suppliers, start, end)
    return format_supplier_summary(rows.orderBy(*supplier_summary_sort()))


MEDIAN_DETAILS = T.StructType(
    [
        T.StructField("order_reference", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("order_total_amount", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("invoice_references", T.StringType()),
    ]
)


def median_order_details(spark: SparkSession, orders: DataFrame, suppliers: DataFrame, invoices: DataFrame) -> DataFrame:
    """The one order nearest the exact median total, with its invoice references.

    The nearest total is the lower middle value; the chosen order is the
    lowest order id with that total and a known supplier.  Its invoices are
    narrowed to that one order before they are listed.
    """
    _, nearest, _ = MED.median_parts(orders)
    chosen = MED.first_order_at_amount(orders, suppliers, nearest)
    one = chosen.limit(1).collect()
    if not one:
        return spark.createDataFrame([], MEDIAN_DETAILS)
    order = one[0]
    supplier = suppliers.where(F.col("supplier_id") == F.lit(order["supplier_id"])).select("supplier_name").limit(1)
    refs = (
        invoices.where(F.col("order_id") == F.lit(order["order_id"]))
        .agg(F.expr("listagg(invoice_reference, '|') WITHIN GROUP (ORDER BY invoice_reference)").alias("refs"))
    )
    # All three frames hold at most one row, so they are joined on a constant.
    row = chosen.select("order_ref", "order_date", "order_total_amount", "order_status").withColumn("_one", F.lit(1))
    row = row.join(F.broadcast(supplier.withColumn("_one", F.lit(1))), "_one", "left").join(
        F.broadcast(refs.withColumn("_one", F.lit(1))), "_one", "left"
    )
    shown = row.select(
        C.order_reference("order_ref").alias("order_reference"),
        FMT.date_text("order_date", FMT.DAY_MON_YEAR).alias("order_date"),
        C.title_case("supplier_name").alias("supplier_name"),
        FMT.amount_text("order_total_amount").alias("order_total_amount"),
        "order_status",
        F.col("refs").alias("invoice_references"),
    )
    return P.fill_placeholders(shown, {"invoice_references": NO_INVOICES})
