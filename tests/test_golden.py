"""Six invented staging rows through the load and all three reports."""

from decimal import Decimal

import pytest

from ordermill.operators import aggregates as AGG
from ordermill.plans import load as L
from ordermill.plans import reports as REP
from rows import staging

# Invented supplier lines: duplicates by name, a hyphen piece, a two-piece address.
GOLDEN = [
    dict(row_id=1, supplier_name="ACME-TOOLS LTD", supp_address="12, -, Mill Road, Northtown, Utopia",
         supp_contact_number="210-3456, 5701-2345", order_ref="PO001", order_date="06-07-2024",
         order_total_amount="10,000", order_status="Closed", order_line_amount="4,000", invoice_reference="INV-1",
         invoice_date="10-JUL-2024", invoice_status="Paid", invoice_amount="4,000"),
    dict(row_id=2, supplier_name="ACME-TOOLS LTD", supp_address="9, Dock Lane, Bay, Easttown, Utopia",
         supp_contact_number="999-9999", order_ref="PO001", order_date="06-07-2024", order_total_amount="10,000",
         order_status="Closed", order_line_amount="6,000", invoice_reference="INV-1", invoice_date="2024-07-11",
         invoice_status="Pending", invoice_amount="6,000"),
    dict(row_id=3, supplier_name="bolt co", supp_address="3, Hill St, Old-Town, Southtown, Utopia",
         supp_contact_number="5701-2345", order_ref="PO002", order_date="31-AUG-2024", order_total_amount="2,500.50",
         order_status="Open"),
    dict(row_id=4, supplier_name="bolt co", order_ref="PO002-1", order_date="2024-09-01", order_total_amount="1.2.3",
         order_status="Open", order_line_amount="1O0", invoice_reference="INV-2", invoice_date="31-02-2024",
         invoice_amount="-100"),
    dict(row_id=5, supplier_name="Cog Inc", supp_address="Main St, Westtown", order_ref="PO003",
         order_date="01-01-2024", order_total_amount="500", order_status="Closed", order_line_amount="500",
         invoice_reference="INV-3", invoice_date="02-01-2024", invoice_status="Paid", invoice_amount="500"),
    dict(row_id=6, supplier_name="Dud Ltd", order_ref="PO", order_date="05-05-2024", order_total_amount="100",
         order_status="Open", order_line_amount="100"),
]


@pytest.fixture(scope="module")
def loaded(spark):
    return L.migrate(staging(spark, GOLDEN), on_invalid="quarantine")


def test_fail_fast_names_the_invalid_row(spark):
    with pytest.raises(L.RejectedRowsError, match="6"):
        L.migrate(staging(spark, GOLDEN), on_invalid="fail")


def test_rejects_and_errors(loaded):
    assert [tuple(r) for r in loaded.rejects.collect()] == [(6, ["order_ref is null"])]
    errors = sorted((r["row_id"], r["column_name"], r["message"]) for r in loaded.errors.collect())
    assert errors == [(4, "invoice_date", "Invalid Date Format: 31-02-2024"),
                      (4, "order_total_amount", "Invalid Order Total Amount: 1.2.3")]


def test_suppliers(loaded):
    rows = sorted(loaded.suppliers.collect(), key=lambda r: r["supplier_id"])
    assert [(r["supplier_id"], r["supplier_name"], r["address"], r["town"]) for r in rows] == [
        (1, "ACME-TOOLS LTD", "12  Mill Road", "Northtown"),
        (2, "bolt co", "3 Hill St OldTown", "Southtown"),
        (3, "Cog Inc", None, None),
    ]
    assert rows[0]["contact_number"] == "210-3456, 5701-2345"


def test_orders_items_invoices(loaded):
    orders = sorted(loaded.orders.collect(), key=lambda r: r["order_id"])
    assert [(r["order_id"], r["supplier_id"], r["order_ref"], r["order_total_amount"]) for r in orders] == [
        (1, 1, "1", Decimal("10000")), (2, 1, "1", Decimal("10000")), (3, 2, "2", Decimal("2500.5")),
        (4, 2, "21", None), (5, 3, "3", Decimal("500")),
    ]
    items = sorted((r["item_id"], r["order_id"], r["item_amount"]) for r in loaded.order_items.collect())
    assert items == [(1, 1, Decimal("4000")), (2, 2, Decimal("6000")), (3, 4, Decimal("10")), (4, 5, Decimal("500"))]
    invoices = sorted((r["invoice_id"], r["order_id"], r["invoice_amount"], r["invoice_date"]) for r in loaded.invoices.collect())
    assert [i[:3] for i in invoices] == [(1, 1, Decimal("4000")), (2, 2, Decimal("6000")), (3, 4, Decimal("100")), (4, 5, Decimal("500"))]
    assert invoices[2][3] is None


def test_order_summary_report(loaded):
    report = REP.order_summary_report(loaded.orders, loaded.suppliers, loaded.invoices)
    assert [tuple(r) for r in report.collect()] == [
        ("Northtown", 1, "2024-07", "Acme-Tools Ltd", "10,000.00", "Closed", "INV-1", "10,000.00", "To follow up"),
        ("Southtown", 21, "2024-09", "Bolt Co", None, "Open", "INV-2", "100.00", "To verify"),
        ("Southtown", 2, "2024-08", "Bolt Co", "2,500.50", "Open", None, None, "To verify"),
        (None, 3, "2024-01", "Cog Inc", "500.00", "Closed", "INV-3", "500.00", "No Action"),
    ]


def test_invoice_totals(loaded):
    totals = AGG.invoice_totals(loaded.orders, loaded.suppliers, loaded.invoices)
    assert sorted((r["order_ref"], r["supplier_name"], r["invoice_reference"], r["invoice_total"]) for r in totals.collect()) == [
        ("1", "ACME-TOOLS LTD", "INV-1", Decimal("10000")), ("2", "bolt co", None, None),
        ("21", "bolt co", "INV-2", Decimal("100")), ("3", "Cog Inc", "INV-3", Decimal("500")),
    ]


def test_median_order_details(spark, loaded):
    details = REP.median_order_details(spark, loaded.orders, loaded.suppliers, loaded.invoices)
    assert [tuple(r) for r in details.collect()] == [(2, "31-AUG-2024", "Bolt Co", "2,500.50", "Open", "No Invoices")]


def test_supplier_order_summary(loaded):
    report = REP.supplier_order_summary(loaded.orders, loaded.suppliers)
    assert [tuple(r) for r in report.collect()] == [
        ("July 2024", "ACME-TOOLS LTD", None, "210-3456", "5701-2345", 2, "20,000.00"),
        ("January 2024", "Cog Inc", None, "N/A", "N/A", 1, "500.00"),
        ("August 2024", "bolt co", None, "701-2345", "5701-2345", 1, "2,500.50"),
    ]


def test_laws(loaded):
    assert loaded.orders.count() + loaded.rejects.count() == len(GOLDEN)
    assert loaded.order_items.join(loaded.orders, "order_id", "left_anti").count() == 0
    assert loaded.invoices.join(loaded.orders, "order_id", "left_anti").count() == 0
    assert loaded.orders.join(loaded.suppliers, "supplier_id", "left_anti").count() == 0


def test_salted_joins_give_the_same_load_and_report(spark, loaded):
    from ordermill.operators.joins import BROADCAST_MAX_BYTES_KEY

    spark.conf.set(BROADCAST_MAX_BYTES_KEY, "1")
    try:
        salted = L.migrate(staging(spark, GOLDEN), on_invalid="quarantine")
        pairs = [(salted.orders, loaded.orders), (salted.suppliers, loaded.suppliers), (salted.invoices, loaded.invoices)]
        for a, b in pairs:
            assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
        report = REP.order_summary_report(salted.orders, salted.suppliers, salted.invoices).collect()
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_KEY)
    assert report == REP.order_summary_report(loaded.orders, loaded.suppliers, loaded.invoices).collect()
