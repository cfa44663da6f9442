"""The follow-up rule of the order summary, on hand-written rows."""

import datetime as dt

from ordermill.operators.aggregates import order_action_status
from ordermill.schema import INVOICES, ORDERS, SUPPLIERS


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_each_action(spark):
    # Made-up orders 1 to 5 of one supplier; order 6 has no supplier.
    orders = frame(spark, ORDERS, [dict(order_id=i, supplier_id=1 if i < 6 else 9, order_ref=str(i), order_date=dt.date(2024, 1, i)) for i in range(1, 7)])
    suppliers = frame(spark, SUPPLIERS, [dict(supplier_id=1, supplier_name="A", town="T")])
    statuses = [(1, "Paid"), (1, "Pending"), (2, "Paid"), (2, None), (3, "Paid"), (4, "pending")]
    invoices = frame(spark, INVOICES, [dict(invoice_id=n, order_id=o, invoice_reference="R", invoice_status=s) for n, (o, s) in enumerate(statuses)])
    found = {r["order_ref"]: r["action_status"] for r in order_action_status(orders, suppliers, invoices).collect()}
    assert found == {"1": "To follow up", "2": "To verify", "3": "No Action", "4": "No Action", "5": "To verify"}
