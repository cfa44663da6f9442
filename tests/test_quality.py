"""Quality jobs on small invented tables with planted problems."""

import datetime as dt
from decimal import Decimal

from ordermill.operators import quality as Q
from ordermill.operators import staging as S
from ordermill.operators import suppliers as SUP
from ordermill.plans import load as L
from ordermill.schema import INVOICES, ORDER_ITEMS, ORDERS, SUPPLIERS
from ordermill.sources.tables import Tables
from rows import staging

DAY = dt.date(2024, 7, 6)


def test_check_keys_finds_planted_problems(spark):
    suppliers = spark.createDataFrame([(1, "A", None, None, None, None, None, None), (1, "B", None, None, None, None, None, None)], SUPPLIERS)
    orders = spark.createDataFrame(
        [(10, 1, "5", DAY, Decimal("1"), None, None), (11, 7, "6", DAY, None, None, None), (12, 7, "6", DAY, None, None, None)], ORDERS
    )
    items = spark.createDataFrame([(100, 10, None, None), (101, 99, None, None)], ORDER_ITEMS)
    invoices = spark.createDataFrame(
        [(5, 10, "INV-1", None, None, None, None, None), (5, 10, "INV-1", None, None, None, None, None), (6, 42, None, None, None, None, None, None)],
        INVOICES,
    )
    found = sorted(tuple(r) for r in Q.check_keys(Tables(suppliers, orders, items, invoices)).collect())
    assert found == [
        ("po_invoices", "invoice_id", "duplicate key", 5, 2),
        ("po_invoices", "order_id", "orphan", 42, 1),
        ("po_order_items", "order_id", "orphan", 99, 1),
        ("po_orders", "supplier_id", "orphan", 7, 2),
        ("po_suppliers", "supplier_id", "duplicate key", 1, 2),
    ]


def test_supplier_names_match_exactly(spark):
    # Invented spellings of one supplier: case, a trailing space and a decomposed accent.
    names = ["Bolt Co", "BOLT CO", "Bolt Co ", "Z\u00e9na AS", "Ze\u0301na AS"]
    rows = [dict(row_id=i + 1, supplier_name=n, order_ref=f"PO{i}", order_date="06-07-2024") for i, n in enumerate(names)]
    accepted = S.accepted(S.prepare(staging(spark, rows)))
    first = SUP.first_seen_suppliers(accepted).orderBy("supplier_id").collect()
    assert [(r["supplier_id"], r["supplier_name"]) for r in first] == list(enumerate(names, start=1))
    variants = {r["name_key"]: (r["spellings"], r["rows"]) for r in SUP.supplier_name_variants(staging(spark, rows)).collect()}
    assert variants == {"bolt co": (sorted(names[:3]), 3), "z\u00e9na as": (sorted(names[3:]), 2)}


def test_merge_keeps_known_suppliers_and_numbers_new_ones(spark):
    rows = [dict(row_id=r, supplier_name=n, order_ref="PO1", order_date="06-07-2024") for r, n in ((5, "New B"), (2, "Known"), (3, "New A"))]
    cands = SUP.candidates(S.accepted(S.prepare(staging(spark, rows))))
    known = spark.createDataFrame([(40, "Known", None, None, None, None, None, None), (41, "Known", None, None, None, None, None, None)], SUPPLIERS)
    merged = sorted((r["supplier_id"], r["supplier_name"]) for r in SUP.merge_suppliers(cands, known).collect())
    assert merged == [(42, "New A"), (43, "New B")]


def test_rejects_list_every_rule_sorted(spark):
    # Invented row breaking several rules at once.
    rows = [dict(row_id=1, supplier_name="x" * 256, order_ref="PO", order_date="31-02-2024", order_status="s" * 101,
                 invoice_reference="INV", invoice_description="d" * 501)]
    rejects = S.staging_rejects(S.prepare(staging(spark, rows))).collect()
    assert rejects[0]["reasons"] == [
        "invoice_description too long", "order_date is null", "order_ref is null", "order_status too long", "supplier_name too long",
    ]


def test_a_load_keeps_failed_conversions_but_not_the_texts_it_converted(spark):
    # Made-up rows: every kind of value fails once.
    bad = dict(order_ref="9" * 30, order_date="soon", order_total_amount="1.2.3", order_line_amount=".", invoice_amount="1..2")
    rows = [dict(bad, row_id=1, invoice_reference="I1", invoice_date="later"), dict(row_id=2, order_ref="PO1", order_date="06-07-2024")]
    raw = staging(spark, rows)
    cleaned = L.clean(raw)
    assert not set(bad) & set(cleaned.columns)
    found = sorted(tuple(r) for r in S.conversion_errors(cleaned).collect())
    assert len(found) == 6
    assert found == sorted(tuple(r) for r in S.conversion_errors(raw).collect())


def test_widths_count_characters_not_bytes(spark):
    rows = [dict(row_id=n, supplier_name="é" * n, order_ref="1", order_date="2024-07-06") for n in (255, 256)]
    assert [r["row_id"] for r in S.staging_rejects(S.prepare(staging(spark, rows))).collect()] == [256]
