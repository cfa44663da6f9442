"""Readers for the landed staging table and the four loaded tables.

Every reader applies the declared schema instead of inferring one, so a
malformed file fails at the scan rather than changing column types.  Column
pruning and filters reach the Parquet scan because nothing here is eager.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.cleaning import blank_as_null
from ordermill.session import spread
from ordermill.schema import INVOICES, ORDER_ITEMS, ORDERS, STAGING, STAGING_TEXT_COLUMNS, SUPPLIERS

# File names of the tables inside a data folder.
STAGING_FILE = "po_staging.parquet"
TABLE_FILES = {
    "suppliers": "po_suppliers.parquet",
    "orders": "po_orders.parquet",
    "order_items": "po_order_items.parquet",
    "invoices": "po_invoices.parquet",
}
_SCHEMAS = {"suppliers": SUPPLIERS, "orders": ORDERS, "order_items": ORDER_ITEMS, "invoices": INVOICES}


@dataclass(frozen=True)
class Tables:
    """The four linked tables of one load (or of several, read together)."""

    suppliers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    invoices: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "suppliers": self.suppliers,
            "orders": self.orders,
            "order_items": self.order_items,
            "invoices": self.invoices,
        }


def blanks_as_nulls(df: DataFrame) -> DataFrame:
    """Empty text becomes NULL in every text column; other text is kept exactly."""
    return df.select(
        *[
            blank_as_null(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def scan_staging(spark: SparkSession, path: str) -> DataFrame:
    """The landed staging rows with their declared schema, empty text as NULL.

    Input that arrives in fewer splits than there are cores is spread first,
    so the row-wise cleaning that follows never runs in a single task.
    """
    raw = spread(spark.read.schema(STAGING).parquet(path), by="row_id")
    return raw.select(
        "row_id", "received_at", *[blank_as_null(c).alias(c) for c in STAGING_TEXT_COLUMNS]
    )


def read_raw_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The landed staging rows exactly as stored, empty text included."""
    return spark.read.schema(STAGING).parquet(staging_path(folder))


def staging_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{STAGING_FILE}"


def stream_path(folder: str, table: str | None = None) -> str:
    """A path pattern a file stream reads: exactly one table file of a data folder.

    File streams list a directory or a glob; ``[.]`` matches the literal dot,
    so the pattern names that single file.
    """
    name = STAGING_FILE if table is None else TABLE_FILES[table]
    stem, _, ext = name.rpartition(".")
    return f"{folder.rstrip('/')}/{stem}[.]{ext}"


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return scan_staging(spark, staging_path(folder))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the four loaded tables from a data folder, with its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{folder.rstrip('/')}/{TABLE_FILES[table]}")


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(**{t: read_table(spark, folder, t) for t in TABLE_FILES})


def empty_tables(spark: SparkSession) -> Tables:
    return Tables(**{t: spark.createDataFrame([], _SCHEMAS[t]) for t in TABLE_FILES})
