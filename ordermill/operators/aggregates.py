"""Aggregations behind the reports.

Invoices are first reduced per (order, invoice reference) so that an order
with very many invoices becomes a handful of rows before any join, and orders
are reduced per (supplier, month) before suppliers are attached.  Order-level
rows reach suppliers through ``lookup``, which spreads a hot supplier.  Each
``groupBy`` aggregates partially on the map side, so hot keys never reach one
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.formatting import month_start
from ordermill.operators.joins import lookup
from ordermill.schema import MONEY_SUM

# Columns that define one order summary group, in report order.
SUMMARY_KEYS = ("town", "order_ref", "order_date", "supplier_name", "order_total_amount", "order_status", "invoice_reference")
MONTH_KEYS = ("order_month", "supplier_name", "contact_name", "contact_number")

PENDING = "Pending"
FOLLOW_UP = "To follow up"
VERIFY = "To verify"
NO_ACTION = "No Action"


def invoice_groups(invoices: DataFrame) -> DataFrame:
    """Per order and invoice reference: summed amount and status counts."""
    return invoices.groupBy("order_id", "invoice_reference").agg(
        F.sum("invoice_amount").cast(MONEY_SUM).alias("invoice_total"),
        F.count_if(F.col("invoice_status") == PENDING).alias("pending"),
        F.count_if(F.col("invoice_status").isNull()).alias("unstated"),
    )


def summary_groups(orders: DataFrame, suppliers: DataFrame, invoice_sums: DataFrame) -> DataFrame:
    """Order summary groups with invoice totals and status counts.

    Orders without a supplier drop out; an order without invoices forms one
    group with a NULL reference whose missing status counts as unstated.
    Orders of equal reference, date, total, status and supplier merge.
    """
    o = orders.select("order_id", "supplier_id", "order_ref", "order_date", "order_total_amount", "order_status")
    s = suppliers.select("supplier_id", "town", "supplier_name")
    with_invoices = o.join(invoice_sums, "order_id", "left").withColumn(
        "unstated", F.coalesce(F.col("unstated"), F.lit(1))
    )
    attached = lookup(with_invoices, s, "supplier_id", salt_by="order_id")
    return attached.groupBy(*SUMMARY_KEYS).agg(
        F.sum("invoice_total").cast(MONEY_SUM).alias("invoice_total"),
        F.sum("pending").alias("pending"),
        F.sum("unstated").alias("unstated"),
    )


def action_status(pending: Column, unstated: Column) -> Column:
    return F.when(pending > 0, F.lit(FOLLOW_UP)).when(unstated > 0, F.lit(VERIFY)).otherwise(F.lit(NO_ACTION))


def invoice_totals(orders: DataFrame, suppliers: DataFrame, invoices: DataFrame) -> DataFrame:
    groups = summary_groups(orders, suppliers, invoice_groups(invoices))
    return groups.select(*SUMMARY_KEYS, "invoice_total")


def order_action_status(orders: DataFrame, suppliers: DataFrame, invoices: DataFrame) -> DataFrame:
    groups = summary_groups(orders, suppliers, invoice_groups(invoices))
    return groups.select(*SUMMARY_KEYS, action_status(F.col("pending"), F.col("unstated")).alias("action_status"))


def supplier_month_totals(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order count and summed total per month, supplier name, contact and phone text."""
    per_supplier = orders.groupBy("supplier_id", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("order_total_amount").alias("order_total")
    )
    s = suppliers.select("supplier_id", "supplier_name", "contact_name", "contact_number")
    attached = per_supplier.join(s, "supplier_id")
    return attached.groupBy(*MONTH_KEYS).agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("order_total").cast(MONEY_SUM).alias("order_total"),
    )


def invoice_reference_lists(invoices: DataFrame) -> DataFrame:
    """Per order: invoice rows and the references sorted by code point, joined by ``|``."""
    return invoices.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.expr("listagg(invoice_reference, '|') WITHIN GROUP (ORDER BY invoice_reference)").alias("invoice_references"),
    )


def supplier_orders(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each supplier with its orders counted and totalled."""
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total_amount").cast(MONEY_SUM).alias("order_total")
    )
    return suppliers.join(per_supplier, "supplier_id", "left").select(
        *suppliers.columns, F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "order_total"
    )


def supplier_contents(suppliers: DataFrame, orders: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each supplier with the orders, items and invoices that belong to it, counted, and its order total."""
    per_order = orders.select("order_id", "supplier_id", "order_total_amount")
    for name, rows in (("items", items), ("invoices", invoices)):
        per_order = per_order.join(rows.groupBy("order_id").agg(F.count(F.lit(1)).alias(name)), "order_id", "left")
    per_supplier = per_order.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("invoices").alias("invoices"),
        F.sum("order_total_amount").cast(MONEY_SUM).alias("order_total"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "items", "invoices")]
    return suppliers.join(per_supplier, "supplier_id", "left").select(*suppliers.columns, *counts, "order_total")
