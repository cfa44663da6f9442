"""Tables of a fresh load built on their own."""

import pytest

from ordermill.plans import jobs
from ordermill.plans import load as L
from ordermill.sources.tables import read_staging

# Columns that one table needs of the cleaned rows, besides those every table needs.
NEEDED = {
    "orders": {"clean_order_ref", "order_day", "order_total", "order_description", "order_status"},
    "order_items": {"order_description", "line_amount"},
    "invoices": {
        "invoice_reference", "invoice_day", "invoice_status", "invoice_hold_reason", "invoice_value", "invoice_description",
    },
}


@pytest.mark.parametrize("table", NEEDED)
def test_one_table_keeps_only_its_columns_and_equals_that_of_the_whole_load(spark, sf0001, monkeypatch, table):
    whole = sorted(map(repr, getattr(L.migrate(read_staging(spark, sf0001), on_invalid="quarantine"), table).collect()))
    written = {}
    materialize = L.materialize

    def noted(df, purpose):
        written[purpose] = set(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr(L, "materialize", noted)
    assert sorted(map(repr, getattr(jobs, f"load_{table}")(spark, sf0001).collect())) == whole
    assert written == {"prepared-staging": NEEDED[table] | {"row_id", "supplier_name", "reasons"}}
