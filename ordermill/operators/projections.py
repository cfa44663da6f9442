"""Row-wise cleaning and formatting jobs over whole tables.

Each is a single projection of native expressions: no shuffle, fully inside
the scan's code-generated stage (title casing aside, whose per-run rewrite is
a higher-order function).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import cleaning as C
from ordermill.functions import formatting as FMT

AMOUNT_COLUMNS = ("order_total_amount", "order_line_amount", "invoice_amount")
DATE_COLUMNS = ("order_date", "invoice_date")


def clean_order_refs(staging: DataFrame) -> DataFrame:
    return staging.select("row_id", "order_ref", C.order_reference("order_ref").alias("order_reference"))


def clean_amounts(staging: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    return staging.select("row_id", *[C.amount(c).alias(c) for c in columns])


def parse_dates(staging: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    return staging.select("row_id", *[C.parse_date(c).alias(c) for c in columns])


def format_order_dates(orders: DataFrame, styles: Sequence[str] = FMT.DATE_STYLES) -> DataFrame:
    """Order dates in named styles; output columns follow the styles given."""
    names = {FMT.DAY_MON_YEAR: "order_date_text", FMT.YEAR_MONTH: "order_period"}
    return orders.select(
        "order_id",
        "order_date",
        *[FMT.date_text("order_date", style).alias(names.get(style, style)) for style in styles],
    )


def format_amounts(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "order_total_amount",
        FMT.amount_text("order_total_amount").alias("total_text"),
        FMT.amount_fixed("order_total_amount").alias("total_fixed"),
    )


def split_addresses(staging: DataFrame) -> DataFrame:
    return staging.select(
        "row_id",
        "supp_address",
        C.street_address("supp_address").alias("address"),
        C.town("supp_address").alias("town"),
        C.country("supp_address").alias("country"),
    )


def extract_phones(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id",
        "contact_number",
        C.phone_3_4("contact_number").alias("contact_no_1"),
        C.phone_4_4("contact_number").alias("contact_no_2"),
    )


def title_case_names(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", "supplier_name", C.title_case("supplier_name").alias("supplier_name_title"))


def month_labels(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "order_date",
        FMT.month_start("order_date").alias("order_month"),
        FMT.month_label("order_date").alias("month_label"),
        FMT.month_label_fixed("order_date").alias("month_label_fixed"),
    )


def fill_placeholders(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULL in the named columns by fixed text, as the reports print them."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns]
    )


def sql_conversions(staging_view: str) -> str:
    """SQL applying the registered helper functions to every row of a staging view."""
    return (
        "SELECT row_id, format_order_reference(order_ref) AS order_reference,"
        " format_total_amount(order_total_amount) AS total_text,"
        " convert_any_date(order_date, 'DD-MON-YYYY') AS order_date_text,"
        " convert_any_date(order_date, 'YYYY-MM') AS order_period"
        f" FROM {staging_view}"
    )


def staging_quality_profile(staging: DataFrame) -> DataFrame:
    """Missing, unusable and usable value counts for each converted staging column.

    One aggregation pass computes every count; ``stack`` then turns the one
    wide row into a row per column.
    """
    converted = {
        "supplier_name": None,
        "order_ref": C.order_reference("order_ref"),
        "order_date": C.parse_date("order_date"),
        "order_total_amount": C.amount("order_total_amount"),
        "order_line_amount": C.amount("order_line_amount"),
        "invoice_date": C.parse_date("invoice_date"),
        "invoice_amount": C.amount("invoice_amount"),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, value in converted.items():
        missing = F.col(name).isNull() | (F.col(name) == "")
        aggs.append(F.count_if(missing).alias(f"{name}__null"))
        bad = F.lit(False) if value is None else (~missing & value.isNull())
        aggs.append(F.count_if(bad).alias(f"{name}__invalid"))
    wide = staging.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__null`, `{n}__invalid`" for n in converted)
    tall = wide.selectExpr("rows", f"stack({len(converted)}, {stack}) AS (column_name, null_rows, invalid_rows)")
    return tall.select(
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("invalid_rows").cast("long").alias("invalid_rows"),
        (F.col("rows") - F.col("null_rows") - F.col("invalid_rows")).cast("long").alias("valid_rows"),
    )
