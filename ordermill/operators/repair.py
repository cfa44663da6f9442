"""Making loaded tables satisfy their keys without losing a row silently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.schema import LINKED_TABLES, MONEY, MONEY_SUM, PRIMARY_KEYS
from ordermill.session import materialize
from ordermill.sources.tables import Tables

SET_ASIDE = "set_aside"
AMOUNTS = {"orders": "order_total_amount", "order_items": "item_amount", "invoices": "invoice_amount"}


def _with_parents(rows: DataFrame, parents: DataFrame, key: str, own_key: str) -> DataFrame:
    """Mark the rows whose ``key`` names no parent."""
    known = parents.select(key, F.lit(True).alias("_known"))
    return lookup(rows, known, key, "left", salt_by=own_key).withColumn(SET_ASIDE, F.col("_known").isNull()).drop("_known")


def repaired_tables(tables: Tables) -> dict[str, DataFrame]:
    """The four tables with one row per primary key, each row marked ``set_aside`` when it has lost its parent.

    An order that is set aside is no parent either, so its items and invoices go with it.
    """
    single = {t: df.dropDuplicates([PRIMARY_KEYS[t]]) for t, df in tables.as_dict().items()}
    orders = materialize(_with_parents(single["orders"], single["suppliers"], "supplier_id", "order_id"), "checked-orders")
    kept = orders.where(~F.col(SET_ASIDE))
    return {
        "suppliers": single["suppliers"].withColumn(SET_ASIDE, F.lit(False)),
        "orders": orders,
        "order_items": _with_parents(single["order_items"], kept, "order_id", "item_id"),
        "invoices": _with_parents(single["invoices"], kept, "order_id", "invoice_id"),
    }


def repair_summary(before: Tables, repaired: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: the rows read, dropped as copies, set aside and kept, and the amount kept."""
    counted = None
    for table in LINKED_TABLES:
        amount = F.col(AMOUNTS[table]) if table in AMOUNTS else F.lit(None)
        rows = repaired[table].select(F.lit(table).alias("table_name"), SET_ASIDE, amount.cast(MONEY).alias("amount"))
        # Rows as they were read have no mark.
        rows = rows.unionByName(before.as_dict()[table].select(F.lit(table).alias("table_name")), allowMissingColumns=True)
        counted = rows if counted is None else counted.unionByName(rows)
    kept = ~F.col(SET_ASIDE)
    summary = counted.groupBy("table_name").agg(
        F.count_if(F.col(SET_ASIDE).isNull()).alias("rows_read"),
        F.count_if(F.col(SET_ASIDE)).alias("rows_set_aside"),
        F.count_if(kept).alias("rows_kept"),
        F.sum(F.when(kept, F.col("amount"))).cast(MONEY_SUM).alias("amount_kept"),
    )
    dropped = F.col("rows_read") - F.col("rows_set_aside") - F.col("rows_kept")
    return summary.select("table_name", "rows_read", dropped.alias("copies_dropped"), "rows_set_aside", "rows_kept", "amount_kept")
