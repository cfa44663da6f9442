"""Data-quality jobs over staging and over loaded tables.

All of them are aggregations that combine partially on the map side; key
checks count the rows of each key value in every column at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import cleaning as C
from ordermill.operators import staging as S
from ordermill.operators.projections import AMOUNT_COLUMNS
from ordermill.schema import STAGING_CONTENT_COLUMNS
from ordermill.sources.tables import Tables

# Checked key columns of the loaded tables, by their stored table names, and
# the table whose keys each of them takes its values from: its own for a
# primary key, the parent's for a foreign key.
KEY_COLUMNS = (
    ("po_suppliers", "supplier_id", "po_suppliers"),
    ("po_orders", "order_id", "po_orders"),
    ("po_orders", "supplier_id", "po_suppliers"),
    ("po_order_items", "item_id", "po_order_items"),
    ("po_order_items", "order_id", "po_orders"),
    ("po_invoices", "invoice_id", "po_invoices"),
    ("po_invoices", "order_id", "po_orders"),
)
_TABLE_ATTR = {
    "po_suppliers": "suppliers",
    "po_orders": "orders",
    "po_order_items": "order_items",
    "po_invoices": "invoices",
}


def rejects_by_source_file(staging: DataFrame) -> DataFrame:
    """Per landing file: rows, rejected rows, failed conversions and receipt times."""
    prepared = S.prepare(staging)
    per_row = prepared.select(
        "source_file",
        "received_at",
        (F.size(S.REASONS) > 0).alias("rejected"),
        F.size(S.failures(prepared)).alias("errors"),
    )
    return per_row.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("rejected").alias("rejected_rows"),
        F.sum("errors").cast("long").alias("error_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def silently_changed_amounts(staging: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Amounts that load without an error although more than commas and spaces was dropped from their text."""

    def change(column: str) -> Column:
        dropped = F.regexp_replace(column, "[0-9., ]", "")
        value = C.amount(column)
        found = F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
            dropped.alias("dropped"),
            value.alias("loaded_value"),
        )
        return F.when((dropped != "") & value.isNotNull(), found)

    return staging.select("row_id", F.inline(F.array_compact(F.array(*[change(c) for c in columns]))))


def repeated_staging_content(staging: DataFrame) -> DataFrame:
    """Groups of staging rows whose seventeen content columns are equal.

    Each row's content is fingerprinted with SHA-256 of its JSON form (NULLs
    are left out of the JSON, and empty text is already NULL, so equal
    fingerprints mean equal content barring a SHA-256 collision).  Only
    (fingerprint, row_id) pairs are ever shuffled: first counted per
    fingerprint, combining on the map side, then the rows of repeated
    fingerprints are grouped.  Each group reports its row ids, so the list is
    as long as the group.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in STAGING_CONTENT_COLUMNS])), 256)
    pairs = staging.select("row_id", fingerprint.alias("_content"))
    repeated = pairs.groupBy("_content").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        pairs.join(repeated.select("_content"), "_content", "left_semi")
        .groupBy("_content")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("first_row_id", "row_ids", "copies")
    )


def order_ref_collisions(staging: DataFrame) -> DataFrame:
    """Order numbers reached from two or more distinct raw references."""
    per_text = (
        staging.select("order_ref", C.order_reference("order_ref").alias("order_reference"))
        .where(F.col("order_reference").isNotNull())
        .groupBy("order_reference", "order_ref")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_text.groupBy("order_reference")
        .agg(F.sort_array(F.collect_list("order_ref")).alias("raw_refs"), F.sum("n").cast("long").alias("rows"))
        .where(F.size("raw_refs") > 1)
    )


def check_keys(tables: Tables) -> DataFrame:
    """NULL or repeated primary keys and foreign keys without a parent.

    Parent and child keys go into one aggregate, each row marked with the
    column it comes from.  So every table is read once, a hot foreign key is
    counted before the shuffle, and a key's count among its parents sits
    beside its counts among their children.
    """
    keys = None
    for table, attr in _TABLE_ATTR.items():
        marked = F.array(*[
            F.struct(F.lit(domain).alias("domain"), F.col(column).cast("long").alias("key_value"), F.lit(n).alias("origin"))
            for n, (owner, column, domain) in enumerate(KEY_COLUMNS) if owner == table
        ])
        rows = getattr(tables, attr).select(F.inline(marked))
        keys = rows if keys is None else keys.unionByName(rows)
    held = keys.groupBy("domain", "key_value").agg(
        *[F.count_if(F.col("origin") == n).alias(f"rows_{n}") for n in range(len(KEY_COLUMNS))]
    )
    missing = F.col("key_value").isNull()
    primary = {table: F.col(f"rows_{n}") for n, (table, _, domain) in enumerate(KEY_COLUMNS) if table == domain}

    def finding(n: int, table: str, column: str, domain: str) -> Column:
        rows = F.col(f"rows_{n}")
        if table == domain:
            problem = F.when(missing, "null key").when(rows > 1, "duplicate key")
        else:
            problem = F.when(missing, "null key").when(primary[domain] == 0, "orphan")
        described = F.struct(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), problem.alias("problem"), "key_value", rows.alias("rows")
        )
        return F.when((rows > 0) & problem.isNotNull(), described)

    return held.select(F.inline(F.array_compact(F.array(*[finding(n, *k) for n, k in enumerate(KEY_COLUMNS)]))))


# Days after the order date from which a landed row counts as late.
LATE_AFTER_DAYS = 30


def late_staging_rows(staging: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing file: rows with a readable order date, and those received ``days`` or more after it.

    A file without any readable date is listed with zero counts and no delay.
    """
    dated = staging.select(
        "source_file",
        F.datediff(F.to_date("received_at"), C.parse_date("order_date")).alias("delay_days"),
    )
    return dated.groupBy("source_file").agg(
        F.count("delay_days").alias("dated_rows"),
        F.count_if(F.col("delay_days") >= days).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
    )


def invoice_status_variants(staging: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice status spellings that differ from a canonical status only by case or spaces.

    The follow-up rule matches ``Pending`` exactly, so ``pending`` or
    `` Pending `` leave an invoice unflagged; this lists each such spelling
    with where it was seen and how often.
    """
    def variants(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("invoice_status").isNotNull())
            .groupBy("invoice_status")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "invoice_status", "rows")
        )

    found = variants(staging, "po_staging").unionByName(variants(invoices, "po_invoices"))
    canonical = F.initcap(F.trim(F.lower(F.col("invoice_status"))))
    return found.select(
        "source",
        "invoice_status",
        canonical.alias("canonical_status"),
        F.col("rows").cast("long").alias("rows"),
    ).where(F.col("invoice_status") != F.col("canonical_status"))
