"""Single-value behaviour of the cleaning and formatting expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import cleaning as C
from ordermill.functions import formatting as FMT
from ordermill.functions.sql import register_sql_functions


def one(spark, column, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text, expected",
    [("PO123", 123), ("PO001-1", 11), ("PO011", 11), ("PO", None), ("REF/7/A", 7), (None, None), ("", None),
     ("PO99999999999999999999", None), ("po 0042 ", 42), ("PO٣٤", None)],
)
def test_order_reference(spark, text, expected):
    assert one(spark, C.order_reference("x"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2,500.50", Decimal("2500.5")), ("-100", Decimal("100")), ("1O0", Decimal("10")), ("Rs. 500", Decimal("0.5")),
     ("USD 12.00", Decimal("12")), ("1.2.3", None), ("n/a", None), (".", None), ("", None), (None, None),
     ("123.", Decimal("123")), (".5", Decimal("0.5")), ("1.1234565", Decimal("1.123457")),
     ("12345678901234567890123", None)],
)
def test_amount(spark, text, expected):
    assert one(spark, C.amount("x"), text) == expected


@pytest.mark.parametrize(
    "text, malformed",
    [("1.2.3", True), (".", True), ("Rs.", True), ("Rs. 502.53", True), ("n/a", False), ("PO", False), ("10", False), (None, False)],
)
def test_amount_malformed(spark, text, malformed):
    assert one(spark, C.amount_malformed("x"), text) is malformed


@pytest.mark.parametrize(
    "text, expected",
    [("06-07-2024", dt.date(2024, 7, 6)), ("6-7-2024", dt.date(2024, 7, 6)), ("06-jul-2024", dt.date(2024, 7, 6)),
     ("06-JUL-2024", dt.date(2024, 7, 6)), ("6 July 2024", dt.date(2024, 7, 6)), ("06/07/2024", dt.date(2024, 7, 6)),
     ("06.07.2024", dt.date(2024, 7, 6)), ("2024-07-06", dt.date(2024, 7, 6)), ("  2024/7/6 ", dt.date(2024, 7, 6)),
     ("31-02-2024", None), ("06-07-24", None), ("O6-07-2024", None), ("unknown", None), ("", None), (None, None),
     ("06  07 2024", None), ("2024-jul-06", None), ("29-02-2024", dt.date(2024, 2, 29)), ("29-02-2023", None),
     ("06-sept-2024", None), ("6-07-02024", None), ("2024-07-06\n", None), ("06-07-2024\n", None)],
)
def test_parse_date(spark, text, expected):
    assert one(spark, C.parse_date("x"), text) == expected


def test_date_styles(spark):
    d = dt.date(2024, 7, 6)
    assert one(spark, FMT.date_text("x", "DD-MON-YYYY"), d, "x date") == "06-JUL-2024"
    assert one(spark, FMT.date_text("x", "YYYY-MM"), d, "x date") == "2024-07"
    assert one(spark, FMT.date_text("x", "MM/YYYY"), d, "x date") is None
    assert one(spark, FMT.month_label("x"), dt.date(2024, 5, 6), "x date") == "May 2024"
    assert one(spark, FMT.month_label_fixed("x"), dt.date(2024, 5, 6), "x date") == "May       2024"
    assert one(spark, FMT.month_label_fixed("x"), dt.date(2024, 9, 6), "x date") == "September 2024"


@pytest.mark.parametrize(
    "value, text, fixed",
    [("10000", "10,000.00", "      10,000.00"), ("0.5", "0.50", "           0.50"), ("1.005", "1.01", "           1.01"),
     ("-12.5", "-12.50", "         -12.50"), ("1234567890", "1,234,567,890.00", "#" * 15),
     ("999999999.994", "999,999,999.99", " 999,999,999.99"), ("999999999.995", "1,000,000,000.00", "#" * 15),
     (None, None, None)],
)
def test_amount_formats(spark, value, text, fixed):
    df = spark.createDataFrame([(value,)], "x string").select(F.col("x").cast("decimal(28,6)").alias("x"))
    row = df.select(FMT.amount_text("x").alias("t"), FMT.amount_fixed("x").alias("f")).first()
    assert (row["t"], row["f"]) == (text, fixed)


@pytest.mark.parametrize(
    "text, address, town, country",
    [("12, -, Mill Road, Northtown, Utopia", "12  Mill Road", "Northtown", "Utopia"),
     ("3, Hill St, Old-Town, Southtown, Utopia", "3 Hill St OldTown", "Southtown", "Utopia"),
     ("a,,b,c,d,e", None, "d", "e"), ("Main St, Westtown", None, None, None), (None, None, None, None),
     (" 308 , Old-Seldra Way , Block B ,  Crekaton , Estoria ", "308  OldSeldra Way  Block B", "Crekaton", "Estoria"),
     ("1, a, b, , c", "1 a b", None, "c")],
)
def test_split_address(spark, text, address, town, country):
    df = spark.createDataFrame([(text,)], "x string")
    row = df.select(C.street_address("x").alias("a"), C.town("x").alias("t"), C.country("x").alias("c")).first()
    assert (row["a"], row["t"], row["c"]) == (address, town, country)


@pytest.mark.parametrize(
    "text, first, second",
    [("5701-2345", "701-2345", "5701-2345"), ("210-3456, 5701-2345", "210-3456", "5701-2345"), ("2103456", None, None),
     ("336 6135", None, None), (None, None, None), ("+99 (0)2306-4695 ext. 0", "306-4695", "2306-4695")],
)
def test_phones(spark, text, first, second):
    df = spark.createDataFrame([(text,)], "x string")
    row = df.select(C.phone_3_4("x").alias("a"), C.phone_4_4("x").alias("b")).first()
    assert (row["a"], row["b"]) == (first, second)


@pytest.mark.parametrize(
    "name, title",
    [("ACME-TOOLS co.ltd", "Acme-Tools Co.Ltd"), ("CO-OP LTD", "Co-Op Ltd"), ("Ørnvik Stålverk AS", "Ørnvik Stålverk As"),
     ("bolt co", "Bolt Co"), ("a&b 3m", "A&B 3m"), ("", ""), (None, None)],
)
def test_title_case(spark, name, title):
    assert one(spark, C.title_case("x"), name) == title


def test_title_case_ignores_case_of_input(spark):
    names = ["DUNNI MERPEL FASTENERS & SONS", "dunni merpel fasteners & sons", "Dunni Merpel Fasteners & Sons"]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    assert {r["y"] for r in df.select(C.title_case("x").alias("y")).collect()} == {"Dunni Merpel Fasteners & Sons"}


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT format_order_reference('PO123') AS a, format_total_amount('10000') AS b,"
        " format_total_amount('10,000') AS c, format_total_amount(' -1.005 ') AS d,"
        " convert_any_date('06-07-2024', 'DD-MON-YYYY') AS e, convert_any_date('06-07-2024', 'YYYY-MM') AS f,"
        " convert_any_date('06-07-2024', 'MM/YYYY') AS g"
    ).first()
    assert tuple(row) == (123, "10,000.00", None, "-1.01", "06-JUL-2024", "2024-07", None)


def test_title_case_lowers_final_sigma_alike(spark):
    assert one(spark, C.title_case("x"), "ΟΔΟΣ") == one(spark, C.title_case("x"), "Οδοσ") == "Οδοσ"


def test_amount_with_a_line_feed_is_no_plain_number(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT format_total_amount(concat('100', chr(10))) AS a, format_total_amount('100') AS b").first()
    assert tuple(row) == (None, "100.00")


@pytest.mark.parametrize(
    "text, town, country",
    [("1 A St, Unit 2, B, Town, Land", "Town", "Land"), (",,1,,2,3,, Town ,,Land,x", "Town", "Land"), ("1,2,3,4", "4", None),
     ("1,2,3, ,5", None, "5"), ("1,2,3", None, None), ("", None, None), (None, None, None)],
)
def test_town_and_country(spark, text, town, country):
    assert (one(spark, C.town("x"), text), one(spark, C.country("x"), text)) == (town, country)
