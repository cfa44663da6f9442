"""Declared schemas of the staging table and the four loaded tables.

The staging table is all text apart from its three landing columns.  The
loaded tables use BIGINT keys, DATE days and DECIMAL(28,6) money, never a
double.  ``WIDTHS`` holds each text column's declared maximum length in
characters, which the quality checks enforce because Parquet does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 6)
MONEY_SUM = T.DecimalType(38, 6)

STAGING_TEXT_COLUMNS = (
    "source_file",
    "order_ref",
    "order_date",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)

# Every staging column but the three landing ones: what a re-sent row repeats.
STAGING_CONTENT_COLUMNS = tuple(c for c in STAGING_TEXT_COLUMNS if c != "source_file")

STAGING = T.StructType(
    [T.StructField("row_id", T.LongType(), False), T.StructField("received_at", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in STAGING_TEXT_COLUMNS]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.LongType(), False),
        T.StructField("supplier_name", T.StringType(), False),
        T.StructField("contact_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("town", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("contact_number", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("supplier_id", T.LongType(), False),
        T.StructField("order_ref", T.StringType(), False),
        T.StructField("order_date", T.DateType(), False),
        T.StructField("order_total_amount", MONEY, True),
        T.StructField("order_description", T.StringType(), True),
        T.StructField("order_status", T.StringType(), True),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("item_description", T.StringType(), True),
        T.StructField("item_amount", MONEY, True),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("invoice_reference", T.StringType(), True),
        T.StructField("invoice_date", T.DateType(), True),
        T.StructField("invoice_status", T.StringType(), True),
        T.StructField("invoice_hold_reason", T.StringType(), True),
        T.StructField("invoice_amount", MONEY, True),
        T.StructField("invoice_description", T.StringType(), True),
    ]
)

REJECTS = T.StructType(
    [T.StructField("row_id", T.LongType(), False), T.StructField("reasons", T.ArrayType(T.StringType(), True), False)]
)

CONVERSION_ERRORS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("raw_value", T.StringType(), True),
        T.StructField("message", T.StringType(), False),
    ]
)

# Which staging row each loaded order came from.
ORDER_ROWS = T.StructType(
    [T.StructField("order_id", T.LongType(), False), T.StructField("row_id", T.LongType(), False)]
)

TABLES = {
    "suppliers": SUPPLIERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "invoices": INVOICES,
    "rejects": REJECTS,
    "errors": CONVERSION_ERRORS,
    "order_rows": ORDER_ROWS,
}

# The four linked tables and the key that numbers each of them.
LINKED_TABLES = ("suppliers", "orders", "order_items", "invoices")
PRIMARY_KEYS = {"suppliers": "supplier_id", "orders": "order_id", "order_items": "item_id", "invoices": "invoice_id"}

# Declared maximum lengths, in characters, of the text columns of each table.
WIDTHS = {
    "suppliers": {
        "supplier_name": 255,
        "contact_name": 255,
        "address": 500,
        "town": 100,
        "country": 100,
        "contact_number": 50,
        "email": 255,
    },
    "orders": {"order_ref": 50, "order_description": 500, "order_status": 100},
    "order_items": {"item_description": 500},
    "invoices": {
        "invoice_reference": 100,
        "invoice_status": 100,
        "invoice_hold_reason": 255,
        "invoice_description": 500,
    },
}

# NOT NULL columns of each table, apart from keys assigned by the load.
REQUIRED = {"suppliers": ("supplier_name",), "orders": ("order_ref", "order_date")}


def conform_table(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Give a frame the column order and types of one of the tables, followed by the columns to keep."""
    schema = TABLES[table]
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *keep)
