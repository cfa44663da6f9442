"""The load: staging rows into linked suppliers, orders, order items and invoices.

Plan of one load:

1. ``clean`` converts every value and lists the rules each row breaks (narrow),
   and the result is written once to the work root; every later step reads
   only the columns it needs from it.
2. Rejected rows are set aside; conversion errors are listed for all rows.
3. Suppliers: one row per exact name from its first accepted row (a
   partial-aggregating ``groupBy``), known names reused, new ones numbered
   after the largest known id.
4. One pass along the arrival order gives every accepted row its order id and,
   where it has an item or an invoice, their ids too.  With its supplier id
   (size-checked broadcast or salted join) the row is written once.
5. Orders, items and invoices are projections of that written frame.

Every staging row becomes its own order; a load never merges rows with equal
references, and running it again appends the orders once more.

Staging with a column ``load_no`` (1, 2, ...) is loaded as so many loads in a
row, each appending to the tables left by those before it, in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators import staging as S
from ordermill.operators import suppliers as SUP
from ordermill.operators.joins import lookup
from ordermill.operators.keys import max_key, number_along
from ordermill.schema import LINKED_TABLES, PRIMARY_KEYS, conform_table
from ordermill.session import materialize
from ordermill.sources.store import LOAD_NO
from ordermill.sources.tables import Tables


# Values of the cleaned rows that each table takes, apart from ids.
TABLE_VALUES = {
    "orders": ("clean_order_ref", "order_day", "order_total", "order_description", "order_status"),
    "order_items": ("order_description", "line_amount"),
    "invoices": (
        "invoice_reference", "invoice_day", "invoice_status", "invoice_hold_reason", "invoice_value", "invoice_description",
    ),
}


class RejectedRowsError(ValueError):
    """A load without quarantine met an invalid staging row."""


@dataclass(frozen=True)
class LoadOutput:
    """What a load adds (``added``, with ``load_no``), its loads, and the suppliers it appends to."""

    added: Mapping[str, DataFrame]
    loads: DataFrame
    known_suppliers: DataFrame | None = None

    def _table(self, name: str) -> DataFrame:
        return self.added[name].drop(LOAD_NO)

    @property
    def suppliers(self) -> DataFrame:
        """All suppliers after the load, known ones included."""
        new = self._table("suppliers")
        return new if self.known_suppliers is None else conform_table(self.known_suppliers, "suppliers").unionByName(new)

    @property
    def orders(self) -> DataFrame:
        return self._table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self._table("order_items")

    @property
    def invoices(self) -> DataFrame:
        return self._table("invoices")

    @property
    def rejects(self) -> DataFrame:
        return self._table("rejects")

    @property
    def errors(self) -> DataFrame:
        return self._table("errors")

    @property
    def order_rows(self) -> DataFrame:
        return self._table("order_rows")


def clean(staging: DataFrame, **digests: Column) -> DataFrame:
    """Staging rows (empty text already NULL) with converted values, broken rules and failed conversions, written once.

    Texts that have been converted are not kept.  ``digests`` are further
    columns, which may be made of them.
    """
    prepared = S.prepare(staging)
    listed = prepared.withColumns({S.FAILURES: S.failures(prepared), **digests})
    return materialize(listed.drop(*S.CONVERTED), "prepared-staging")


def _keyed_rows(
    accepted: DataFrame,
    names: DataFrame,
    order_by: list[str],
    starts: Mapping[str, int],
    tables: Sequence[str] = tuple(TABLE_VALUES),
) -> DataFrame:
    """Accepted rows with the ids of their supplier and order, and the ids and values that ``tables`` take."""
    values = dict.fromkeys(value for table in tables for value in TABLE_VALUES[table])
    met = {"orders": None, "order_items": F.col("line_amount").isNotNull(), "invoices": F.col("invoice_reference").isNotNull()}
    ids = {PRIMARY_KEYS[t]: (condition, starts[t]) for t, condition in met.items() if t == "orders" or t in tables}
    rows = accepted.select(*order_by, "supplier_name", *values)
    return lookup(number_along(rows, order_by, ids), names, "supplier_name", salt_by="row_id")


def numbered_rows(staging: DataFrame, table: str) -> DataFrame:
    """Accepted rows of a fresh load with their ids and the values of one table, from which that table is built.

    Only what the table needs is kept of the cleaned rows.
    """
    kept = dict.fromkeys(["row_id", "supplier_name", *TABLE_VALUES[table], S.REASONS])
    accepted = S.accepted(materialize(S.prepare(staging).select(*kept), "prepared-staging"))
    return _keyed_rows(accepted, SUP.first_seen_ids(accepted), ["row_id"], dict.fromkeys(LINKED_TABLES, 1), [table])


def load_orders(keyed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One order per accepted row."""
    renamed = keyed.withColumnsRenamed(
        {"clean_order_ref": "order_ref", "order_day": "order_date", "order_total": "order_total_amount"}
    )
    return conform_table(renamed, "orders", keep)


def load_order_items(keyed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One item per row whose cleaned line amount is not NULL."""
    renamed = keyed.withColumnsRenamed({"order_description": "item_description", "line_amount": "item_amount"})
    return conform_table(renamed.where(F.col("item_id").isNotNull()), "order_items", keep)


def load_invoices(keyed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One invoice per row that names one; a bad date or amount is stored as NULL."""
    renamed = keyed.withColumnsRenamed({"invoice_day": "invoice_date", "invoice_value": "invoice_amount"})
    return conform_table(renamed.where(F.col("invoice_id").isNotNull()), "invoices", keep)


def _load_records(
    prepared: DataFrame, new_suppliers: DataFrame, tags: DataFrame, starts: Mapping[str, int], first_load: int
) -> DataFrame:
    """One row per load with its number, tag and the largest key of each table after it.

    ``tags`` lists every load, those without an accepted row too.  The running
    sums go over one row per load.
    """
    counted = S.accepted(prepared).groupBy(LOAD_NO).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("line_amount").alias("order_items"),
        F.count("invoice_reference").alias("invoices"),
    )
    suppliers = new_suppliers.groupBy(LOAD_NO).agg(F.count(F.lit(1)).alias("suppliers"))
    # Only sums of loads meet the tags: the largest text of a group is found by sorting.
    parts = tags.unionByName(counted, allowMissingColumns=True).unionByName(suppliers, allowMissingColumns=True)
    brought = parts.groupBy(LOAD_NO).agg(
        F.max("tag").alias("tag"), *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in LINKED_TABLES]
    )
    so_far = Window.orderBy(LOAD_NO).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    largest = [x for t in LINKED_TABLES for x in (F.lit(t), F.sum(t).over(so_far) + F.lit(starts[t] - 1))]
    return brought.select((F.col(LOAD_NO) + F.lit(first_load - 1)).alias(LOAD_NO), "tag", F.create_map(*largest).alias("max_ids"))


def number(
    prepared: DataFrame,
    existing: Tables | None = None,
    max_ids: Mapping[str, int] | None = None,
    first_load: int = 1,
    tags: DataFrame | None = None,
) -> LoadOutput:
    """Turn cleaned rows into the rows that a load adds to ``existing`` tables, or to empty ones.

    ``max_ids`` gives the largest existing key of each linked table when it is
    known (a load store records them); otherwise the tables are scanned for
    it.  ``first_load`` is the number of the first load, and ``tags`` names
    the loads (``load_no`` from 1, ``tag``).
    """
    order_by = [LOAD_NO, "row_id"] if LOAD_NO in prepared.columns else ["row_id"]
    if LOAD_NO not in prepared.columns:
        prepared = prepared.withColumn(LOAD_NO, F.lit(1))
    if tags is None:
        tags = prepared.sparkSession.createDataFrame([(1, None)], f"{LOAD_NO} int, tag string")
    accepted = S.accepted(prepared)
    cands = SUP.candidates(accepted, order_by)
    tops = dict(max_ids or {})
    if existing is not None:
        if max_ids is None:
            tops = {t: max_key(getattr(existing, t), k) for t, k in PRIMARY_KEYS.items()}
        cands = materialize(cands, "suppliers-met")
        known = SUP.known_names(cands, existing.suppliers)
        cands = lookup(cands, known, "supplier_name", "left_anti", unique_facts=True)
    starts = {t: tops.get(t, 0) + 1 for t in LINKED_TABLES}
    new_suppliers = SUP.number_suppliers(cands, order_by, starts["suppliers"])
    names = new_suppliers.select("supplier_name", "supplier_id")
    if existing is not None:
        names = names.unionByName(known)
    if LOAD_NO not in order_by:
        new_suppliers = new_suppliers.withColumn(LOAD_NO, F.lit(1))
    keyed = materialize(_keyed_rows(accepted, names, order_by, starts), "keyed-rows")
    if LOAD_NO not in order_by:
        keyed = keyed.withColumn(LOAD_NO, F.lit(1))

    keep = (LOAD_NO,)
    added = {
        "suppliers": conform_table(new_suppliers, "suppliers", keep),
        "orders": load_orders(keyed, keep),
        "order_items": load_order_items(keyed, keep),
        "invoices": load_invoices(keyed, keep),
        "rejects": conform_table(S.staging_rejects(prepared, keep), "rejects", keep),
        "errors": conform_table(S.conversion_errors(prepared, keep), "errors", keep),
        "order_rows": conform_table(keyed, "order_rows", keep),
    }
    numbered = (F.col(LOAD_NO) + F.lit(first_load - 1)).cast("long")
    return LoadOutput(
        added={t: df.withColumn(LOAD_NO, numbered) for t, df in added.items()},
        loads=_load_records(prepared, new_suppliers, tags, starts, first_load),
        known_suppliers=None if existing is None else existing.suppliers,
    )


def migrate(
    staging: DataFrame,
    existing: Tables | None = None,
    on_invalid: str = "fail",
    max_ids: Mapping[str, int] | None = None,
) -> LoadOutput:
    """The whole load of a staging frame (empty text already NULL).

    ``existing`` holds the tables the load appends to; without it the load
    starts from empty tables.  ``on_invalid='fail'`` raises
    :class:`RejectedRowsError` naming an invalid row before anything is
    computed further; ``'quarantine'`` sets such rows aside.
    """
    prepared = clean(staging)
    check_rows(prepared, on_invalid)
    return number(prepared, existing, max_ids)


def check_rows(prepared: DataFrame, on_invalid: str) -> None:
    """Raise :class:`RejectedRowsError` for an invalid row unless such rows are set aside."""
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    bad = S.staging_rejects(prepared).first() if on_invalid == "fail" else None
    if bad is not None:
        raise RejectedRowsError(f"staging row {bad['row_id']} is invalid; nothing was loaded")


def assign_order_ids(staging: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Accepted rows numbered as orders in landing order after the largest existing id."""
    accepted = materialize(S.accepted(S.prepare(staging)).select("row_id"), "accepted-rows")
    return number_along(accepted, ["row_id"], {"order_id": (None, max_key(existing_orders, "order_id") + 1)})
