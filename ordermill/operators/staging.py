"""Cleaning and validation of staging rows in one narrow pass.

``prepare`` adds every converted value a load needs, plus the list of rules a
row breaks.  It is a projection only: no shuffle, and all of it runs in the
scan's code-generated stage.  Rejected rows are set aside *before* suppliers
are formed, so an invalid row never creates a supplier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import cleaning as C
from ordermill.schema import WIDTHS

REASONS = "reasons"
FAILURES = "failures"
FAILURE_LIST = "array<struct<column_name:string,raw_value:string,message:string>>"
# Landed texts that nothing reads once they are converted and their failures listed.
CONVERTED = (
    "received_at", "source_file", "order_ref", "order_date", "order_total_amount", "order_line_amount", "supp_address",
    "invoice_date", "invoice_amount", "order_reference",
)


def _too_long(value: Column, width: int) -> Column:
    # Text has no more characters than bytes, and only characters must be counted.
    return (F.octet_length(value) > width) & (F.length(value) > width)


def prepare(staging: DataFrame) -> DataFrame:
    """Staging rows (empty text already NULL) with cleaned values and ``reasons``.

    Added columns: ``order_reference`` (BIGINT), ``clean_order_ref`` (its
    decimal text), ``order_day`` and ``invoice_day`` (DATE), ``order_total``,
    ``line_amount`` and ``invoice_value`` (DECIMAL(28,6)), ``address``,
    ``town``, ``country`` and ``reasons`` (sorted, empty when accepted).
    """
    s = WIDTHS["suppliers"]
    o = WIDTHS["orders"]
    i = WIDTHS["invoices"]
    df = staging.select(
        "*",
        C.order_reference("order_ref").alias("order_reference"),
        C.parse_date("order_date").alias("order_day"),
        C.parse_date("invoice_date").alias("invoice_day"),
        C.amount("order_total_amount").alias("order_total"),
        C.amount("order_line_amount").alias("line_amount"),
        C.amount("invoice_amount").alias("invoice_value"),
        C.street_address("supp_address").alias("address"),
        C.town("supp_address").alias("town"),
        C.country("supp_address").alias("country"),
    ).withColumn("clean_order_ref", F.col("order_reference").cast("string"))
    has_invoice = F.col("invoice_reference").isNotNull()
    rules = [
        (F.col("supplier_name").isNull(), "supplier_name is null"),
        (F.col("clean_order_ref").isNull(), "order_ref is null"),
        (F.col("order_day").isNull(), "order_date is null"),
        (_too_long(F.col("supplier_name"), s["supplier_name"]), "supplier_name too long"),
        (_too_long(F.col("supp_contact_name"), s["contact_name"]), "supp_contact_name too long"),
        (_too_long(F.col("supp_email"), s["email"]), "supp_email too long"),
        (_too_long(F.col("address"), s["address"]), "address too long"),
        (_too_long(F.col("town"), s["town"]), "town too long"),
        (_too_long(F.col("country"), s["country"]), "country too long"),
        (_too_long(F.col("supp_contact_number"), s["contact_number"]), "supp_contact_number too long"),
        (_too_long(F.col("clean_order_ref"), o["order_ref"]), "order_ref too long"),
        (_too_long(F.col("order_description"), o["order_description"]), "order_description too long"),
        (_too_long(F.col("order_status"), o["order_status"]), "order_status too long"),
        (has_invoice & _too_long(F.col("invoice_reference"), i["invoice_reference"]), "invoice_reference too long"),
        (has_invoice & _too_long(F.col("invoice_status"), i["invoice_status"]), "invoice_status too long"),
        (has_invoice & _too_long(F.col("invoice_hold_reason"), i["invoice_hold_reason"]), "invoice_hold_reason too long"),
        (has_invoice & _too_long(F.col("invoice_description"), i["invoice_description"]), "invoice_description too long"),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in rules])))
    # Most rows break no rule, and building their list costs more than testing the rules.
    broken = reduce(or_, [cond for cond, _ in rules])
    return df.withColumn(REASONS, F.when(broken, reasons).otherwise(F.array().cast("array<string>")))


def accepted(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.size(REASONS) == 0)


def rejected(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.size(REASONS) > 0)


def staging_rejects(prepared: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per staging row a load sets aside, with every rule it breaks and the columns to keep."""
    # A filter on the reasons would be pushed down and clean every row twice.
    row = F.array(F.struct("row_id", REASONS, *keep))
    return prepared.select(F.inline(F.filter(row, lambda r: F.size(r[REASONS]) > 0)))


def required_violations(prepared: DataFrame) -> DataFrame:
    """Each NOT NULL or length rule of a target column that a staging row would break."""
    s = WIDTHS["suppliers"]
    o = WIDTHS["orders"]
    i = WIDTHS["invoices"]
    has_item = F.col("line_amount").isNotNull()
    has_invoice = F.col("invoice_reference").isNotNull()
    checks = [("suppliers", "supplier_name", F.col("supplier_name"), s["supplier_name"], True)]
    checks += [
        ("suppliers", "contact_name", F.col("supp_contact_name"), s["contact_name"], False),
        ("suppliers", "address", F.col("address"), s["address"], False),
        ("suppliers", "town", F.col("town"), s["town"], False),
        ("suppliers", "country", F.col("country"), s["country"], False),
        ("suppliers", "contact_number", F.col("supp_contact_number"), s["contact_number"], False),
        ("suppliers", "email", F.col("supp_email"), s["email"], False),
        ("orders", "order_ref", F.col("clean_order_ref"), o["order_ref"], True),
        ("orders", "order_date", F.col("order_day"), None, True),
        ("orders", "order_description", F.col("order_description"), o["order_description"], False),
        ("orders", "order_status", F.col("order_status"), o["order_status"], False),
    ]
    found: list[Column] = []

    def rule(table: str, column: str, condition: Column, name: str) -> Column:
        return F.when(condition, F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(name).alias("rule")))

    for table, column, value, width, required in checks:
        if required:
            found.append(rule(table, column, value.isNull(), "not null"))
        if width is not None:
            found.append(rule(table, column, _too_long(value, width), "too long"))
    found.append(rule("order_items", "item_description", has_item & _too_long(F.col("order_description"), WIDTHS["order_items"]["item_description"]), "too long"))
    for column in ("invoice_reference", "invoice_status", "invoice_hold_reason", "invoice_description"):
        found.append(rule("invoices", column, has_invoice & _too_long(F.col(column), i[column]), "too long"))
    return prepared.select("row_id", F.inline(F.array_compact(F.array(*found))))


def _failure(column: str, what: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.col(column).alias("raw_value"),
        F.concat(F.lit(f"Invalid {what}: "), F.col(column)).alias("message"),
    )


def failures(staging: DataFrame) -> Column:
    """Array of (column_name, raw_value, message) for each failed conversion of a row.

    Values already converted by :func:`prepare` are reused: only those that
    became NULL are looked at again.
    """
    cols = set(staging.columns)

    def failed(converted: str, condition: Column) -> Column:
        return F.col(converted).isNull() & condition if converted in cols else condition

    order_bad = (
        F.coalesce(F.col("order_date").isNotNull() & F.col("order_day").isNull(), F.lit(False))
        if "order_day" in cols
        else C.date_unparsable("order_date")
    )
    invoice_bad = (
        F.coalesce(F.col("invoice_date").isNotNull() & F.col("invoice_day").isNull(), F.lit(False))
        if "invoice_day" in cols
        else C.date_unparsable("invoice_date")
    )
    names_invoice = F.coalesce(F.col("invoice_reference").isNotNull() & (F.col("invoice_reference") != ""), F.lit(False))
    checks = [
        (failed("order_reference", C.order_reference_overflows("order_ref")), _failure("order_ref", "Order Reference")),
        (failed("order_total", C.amount_malformed("order_total_amount")), _failure("order_total_amount", "Order Total Amount")),
        (failed("line_amount", C.amount_malformed("order_line_amount")), _failure("order_line_amount", "Order Line Amount")),
        (failed("invoice_value", C.amount_malformed("invoice_amount")), _failure("invoice_amount", "Invoice Amount")),
        (order_bad, _failure("order_date", "Date Format")),
        (names_invoice & invoice_bad, _failure("invoice_date", "Date Format")),
    ]
    found = F.array_compact(F.array(*[F.when(condition, failure) for condition, failure in checks]))
    # Most rows convert without a failure, and building their list costs more than testing for one.
    return F.when(reduce(or_, [condition for condition, _ in checks]), found).otherwise(F.array().cast(FAILURE_LIST))


def conversion_errors(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every value a load fails to convert, rejected rows included, with the columns to keep."""
    found = F.col(FAILURES) if FAILURES in staging.columns else failures(staging)
    return staging.select("row_id", F.inline(found), *keep)
