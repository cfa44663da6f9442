"""Purchase orders put together again from the order lines that a load stored.

A load makes one order row per staging row, so a purchase order with five
lines is stored five times, each time with the whole order's total.  The jobs
here group those rows and count each purchase order once.

Items and invoices are summed up or listed per order row before they meet, so
they never multiply each other, and rows of one busy order are combined before
any shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.aggregates import PENDING
from ordermill.operators.joins import DEFAULT_PERIOD, lookup
from ordermill.schema import INVOICES, MONEY_SUM, ORDER_ITEMS

# Order rows that agree in all of these, NULLs being equal, are lines of one purchase order.
PURCHASE_ORDER = ("supplier_id", "order_ref", "order_date", "order_total_amount", "order_status")

# Columns of a supplier that a purchase order document carries.
DOCUMENT_SUPPLIER = ("supplier_name", "contact_name", "town", "country")

# Ageing columns: first and last number of days since the invoice date.
AGE_BANDS = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}


def single_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices without the copies that were stored under the same id."""
    return invoices.dropDuplicates(["invoice_id"])


def purchase_order_balances(orders: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each purchase order's total beside the sums of its items and invoices, and what is still open."""
    per_order = {
        "item_total": items.groupBy("order_id").agg(F.sum("item_amount").alias("item_total")),
        "invoice_total": invoices.select("invoice_id", "order_id", "invoice_amount")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("invoice_amount").alias("invoice_total")),
    }
    lines = orders.select("order_id", *PURCHASE_ORDER)
    for sums in per_order.values():
        lines = lines.join(sums, "order_id", "left")
    totals = lines.groupBy(*PURCHASE_ORDER).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(name).cast(MONEY_SUM).alias(name) for name in per_order]
    )
    invoiced = F.coalesce("invoice_total", F.lit(Decimal(0)).cast(MONEY_SUM))
    return totals.withColumn("open_amount", (F.col("order_total_amount") - invoiced).cast(MONEY_SUM))


def spend_by_region(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Purchase orders and their totals per supplier, town and country, and over all.

    Purchase orders are summed per supplier before suppliers are attached, so
    the levels are added up from one row per supplier.  Without any purchase
    order there are no rows.
    """
    per_supplier = (
        orders.select(*PURCHASE_ORDER)
        .distinct()
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("purchase_orders"), F.sum("order_total_amount").alias("order_total"))
    )
    named = lookup(
        per_supplier, suppliers.select("supplier_id", "supplier_name", "town", "country"), "supplier_id", unique_facts=True
    )
    levels = {
        "supplier": ("country", "town", "supplier_id", "supplier_name"),
        "town": ("country", "town"),
        "country": ("country",),
        "all": (),
    }
    finest = levels["supplier"]
    # The bit of a column is set in the grouping id when its values are added up.
    ids = {name: sum(1 << i for i, c in enumerate(reversed(finest)) if c not in kept) for name, kept in levels.items()}
    summed = named.groupingSets([[F.col(c) for c in kept] for kept in levels.values()], *finest).agg(
        F.grouping_id().alias("_level"),
        F.sum("purchase_orders").cast("long").alias("purchase_orders"),
        F.sum("order_total").cast(MONEY_SUM).alias("order_total"),
    )
    level = F.coalesce(*[F.when(F.col("_level") == i, F.lit(name)) for name, i in ids.items()])
    return summed.select(level.alias("level"), *finest, "purchase_orders", "order_total")


def payables_ageing(
    invoices: DataFrame, orders: DataFrame, suppliers: DataFrame, as_of: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """Pending invoices of each supplier on a day, by how long ago they were written.

    Invoices without a date are pending too, in a column of their own; later
    ones are not yet.  Amounts are summed per order, then per supplier id.
    """
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    pending = (
        invoices.where((F.col("invoice_status") == PENDING) & (F.col("invoice_date").isNull() | (F.col("invoice_date") <= F.lit(as_of))))
        .select("invoice_id", "order_id", "invoice_date", "invoice_amount")
        .distinct()
    )
    bands = {name: age >= low if high is None else age.between(low, high) for name, (low, high) in AGE_BANDS.items()}
    bands["undated"] = F.col("invoice_date").isNull()
    amounts = ("amount_pending", *bands)
    per_order = pending.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("invoice_amount").alias("amount_pending"),
        *[F.sum(F.when(inside, F.col("invoice_amount"))).alias(name) for name, inside in bands.items()],
    )
    per_supplier = (
        per_order.join(orders.select("order_id", "supplier_id"), "order_id")
        .groupBy("supplier_id")
        .agg(
            F.sum("invoices").cast("long").alias("invoices"),
            *[F.coalesce(F.sum(a), F.lit(Decimal(0))).cast(MONEY_SUM).alias(a) for a in amounts],
        )
    )
    named = lookup(per_supplier, suppliers.select("supplier_id", "supplier_name"), "supplier_id", unique_facts=True)
    return named.select("supplier_id", "supplier_name", "invoices", *amounts)


def purchase_order_documents(orders: DataFrame, suppliers: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """One nested document per purchase order: its supplier, lines, items and invoices, each list by id.

    A document holds everything its purchase order has, so it is as large as that.
    """
    def listed(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
        return rows.groupBy("order_id").agg(F.collect_list(F.struct(*columns)).alias(name))

    supplied = lookup(
        orders.select("order_id", "order_description", *PURCHASE_ORDER),
        suppliers.select("supplier_id", *DOCUMENT_SUPPLIER),
        "supplier_id",
        "left",
        salt_by="order_id",
    )
    lines = supplied.join(listed(items, ORDER_ITEMS.fieldNames(), "items"), "order_id", "left").join(
        listed(single_invoices(invoices), INVOICES.fieldNames(), "invoices"), "order_id", "left"
    )
    return lines.groupBy(*PURCHASE_ORDER, *DOCUMENT_SUPPLIER).agg(
        F.sort_array(F.collect_list(F.struct("order_id", "order_description"))).alias("lines"),
        F.sort_array(F.flatten(F.collect_list("items"))).alias("items"),
        F.sort_array(F.flatten(F.collect_list("invoices"))).alias("invoices"),
    )


def stored_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write documents as JSON, one per line, and read them back.

    Amounts are written digit by digit as JSON numbers; a reader that wants
    them exact must take them as decimals, as the schema used here does.
    """
    documents.write.json(folder)
    return documents.sparkSession.read.schema(documents.schema).json(folder)
