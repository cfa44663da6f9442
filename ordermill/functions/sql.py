"""The three helper conversions as SQL functions of the session.

They are SQL functions with native bodies (``CREATE TEMPORARY FUNCTION ...
RETURN <expression>``), so calls inline into the query plan like built-ins and
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermill.functions import cleaning

# A plain number: optional sign, digits and at most one dot, nothing else.
PLAIN_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\\\z"

FORMAT_ORDER_REFERENCE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION format_order_reference(order_ref STRING)"
    " RETURNS BIGINT RETURN " + cleaning.fill(cleaning.ORDER_REFERENCE_SQL, "order_ref")
)

FORMAT_TOTAL_AMOUNT_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION format_total_amount(amount STRING)"
    " RETURNS STRING RETURN CASE WHEN regexp_like(trim(amount), '" + PLAIN_NUMBER + "')"
    " THEN format_number(round(try_cast(trim(amount) AS DECIMAL(38,12)), 2), 2) END"
)

CONVERT_ANY_DATE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION convert_any_date(date_text STRING, style STRING)"
    " RETURNS STRING RETURN CASE style"
    " WHEN 'DD-MON-YYYY' THEN upper(date_format(" + cleaning.fill(cleaning.PARSE_DATE_SQL, "date_text") + ", 'dd-MMM-yyyy'))"
    " WHEN 'YYYY-MM' THEN date_format(" + cleaning.fill(cleaning.PARSE_DATE_SQL, "date_text") + ", 'yyyy-MM')"
    " END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Make format_order_reference, format_total_amount and convert_any_date callable in SQL."""
    for statement in (FORMAT_ORDER_REFERENCE_SQL, FORMAT_TOTAL_AMOUNT_SQL, CONVERT_ANY_DATE_SQL):
        spark.sql(statement)
