"""A load that makes one order per purchase order instead of one per staging row.

Rows that were sent again are loaded once.  The remaining rows of one purchase
order share a digest of its values; the lowest row id of each digest stands for
the order.  One pass along the row ids then numbers orders, items and invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators import staging as S
from ordermill.operators import suppliers as SUP
from ordermill.operators.joins import lookup
from ordermill.operators.keys import number_along
from ordermill.plans import load as L
from ordermill.schema import MONEY_SUM, STAGING_CONTENT_COLUMNS, conform_table
from ordermill.session import materialize

# Cleaned values that all lines of a purchase order share.
ORDER_VALUES = ("supplier_name", "clean_order_ref", "order_day", "order_total", "order_status")


def _digest(columns: tuple[str, ...]) -> Column:
    """16 bytes that are equal for equal values, NULLs included: each value follows its length."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])))


def _line_ids(accepted: DataFrame) -> DataFrame:
    """Order, item and invoice ids of every row that was not sent before, by ``row_id``.

    Only digests and ids are shuffled and stored here, never the rows' texts.
    """
    # Equal content means equal values, so the other columns split no group.
    of_content = ["content", "purchase_order", "has_item", "has_invoice"]
    values = accepted.select(
        "row_id", "content", "purchase_order",
        F.col("line_amount").isNotNull().alias("has_item"), F.col("invoice_reference").isNotNull().alias("has_invoice"),
    )
    once = materialize(values.groupBy(*of_content).agg(F.min("row_id").alias("row_id")).drop("content"), "lines-sent-once")
    heads = once.groupBy("purchase_order").agg(F.min("row_id").alias("head"))
    lines = lookup(once, heads, "purchase_order", salt_by="row_id").drop("purchase_order")
    ids = {
        "own_order_id": (F.col("row_id") == F.col("head"), 1),
        "item_id": (F.col("has_item"), 1),
        "invoice_id": (F.col("has_invoice"), 1),
    }
    numbered = number_along(materialize(lines, "purchase-order-lines"), ["row_id"], ids).drop("has_item", "has_invoice")
    numbered = materialize(numbered, "numbered-lines")
    order_ids = numbered.where(F.col("own_order_id").isNotNull()).select("head", F.col("own_order_id").alias("order_id"))
    return lookup(numbered, order_ids, "head", salt_by="row_id").drop("head")


def purchase_order_tables(staging: DataFrame) -> dict[str, DataFrame]:
    """Suppliers, orders, items, invoices, rejects, errors, and which staging rows each order took (``order_rows``)."""
    prepared = L.clean(staging, content=_digest(STAGING_CONTENT_COLUMNS), purchase_order=_digest(ORDER_VALUES))
    accepted = S.accepted(prepared)
    # A supplier's first row was never sent before, so re-sent rows change no supplier.
    suppliers = materialize(SUP.first_seen_suppliers(accepted), "suppliers")
    rows = accepted.drop("content", "purchase_order", S.REASONS, S.FAILURES, *SUP.ATTRIBUTES, *SUP.RAW_ATTRIBUTES)
    values = materialize(rows.join(_line_ids(accepted), "row_id"), "keyed-lines")
    orders = values.where(F.col("own_order_id").isNotNull())
    named = lookup(orders, suppliers.select("supplier_name", "supplier_id"), "supplier_name", salt_by="row_id")
    return {
        "suppliers": conform_table(suppliers, "suppliers"),
        "orders": L.load_orders(named),
        "order_items": L.load_order_items(values),
        "invoices": L.load_invoices(values),
        "rejects": conform_table(S.staging_rejects(prepared), "rejects"),
        "errors": conform_table(S.conversion_errors(prepared), "errors"),
        "order_rows": conform_table(values, "order_rows"),
    }


def loaded_purchase_orders(
    orders: DataFrame, suppliers: DataFrame, items: DataFrame, invoices: DataFrame, order_rows: DataFrame
) -> DataFrame:
    """One row per order with its supplier's name and its lines, items and invoices counted and summed."""
    lines = order_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    item_sums = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.sum("item_amount").alias("item_total"))
    invoice_sums = invoices.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("invoice_amount").alias("invoice_total")
    )
    named = lookup(orders, suppliers.select("supplier_id", "supplier_name"), "supplier_id", salt_by="order_id")
    return (
        named.join(lines, "order_id")
        .join(item_sums, "order_id", "left")
        .join(invoice_sums, "order_id", "left")
        .select(
            "order_id",
            "supplier_name",
            "order_ref",
            "order_date",
            "order_total_amount",
            "order_status",
            "lines",
            F.coalesce("items", F.lit(0)).cast("long").alias("items"),
            F.col("item_total").cast(MONEY_SUM).alias("item_total"),
            F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
            F.col("invoice_total").cast(MONEY_SUM).alias("invoice_total"),
        )
    )
