"""Named jobs over a data folder holding the staging table and an earlier load.

Each job takes the session and the folder and returns a DataFrame.  Jobs that
write (loads, text renderings) write under a fresh folder of the session's
work root (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.sql import register_sql_functions
from ordermill.operators import aggregates as AGG
from ordermill.operators import joins as J
from ordermill.operators import median as MED
from ordermill.operators import projections as P
from ordermill.operators import purchase_orders as PO
from ordermill.operators import quality as Q
from ordermill.operators import repair as FIX
from ordermill.operators import staging as S
from ordermill.operators import supplier_upkeep as UP
from ordermill.operators import suppliers as SUP
from ordermill.plans import load as L
from ordermill.plans import migrations as M
from ordermill.plans import purchase_order_load as POL
from ordermill.plans import render as R
from ordermill.plans import reports as REP
from ordermill.schema import LINKED_TABLES, MONEY_SUM
from ordermill.session import fresh_folder, materialize, scratch
from ordermill.sources.store import LoadStore
from ordermill.sources.table_set import TableSet
from ordermill.sources.tables import Tables, read_raw_staging, read_staging, read_table, read_tables, stream_path
from ordermill.streaming import jobs as STREAM

# ---------------------------------------------------------------- cleaning


def clean_order_refs(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_order_refs(read_raw_staging(spark, folder))


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_amounts(read_staging(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_dates(read_staging(spark, folder))


def split_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return P.split_addresses(read_raw_staging(spark, folder))


def format_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.format_order_dates(read_table(spark, folder, "orders"))


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return P.format_amounts(read_table(spark, folder, "orders"))


def extract_phones(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_phones(read_table(spark, folder, "suppliers"))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return P.title_case_names(read_table(spark, folder, "suppliers"))


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    return P.month_labels(read_table(spark, folder, "orders"))


def scan_staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_staging(spark, folder)


def sql_functions_over_staging(spark: SparkSession, folder: str) -> DataFrame:
    register_sql_functions(spark)
    view = "ordermill_staging"
    read_staging(spark, folder).createOrReplaceTempView(view)
    return spark.sql(P.sql_conversions(view))


# ---------------------------------------------------------------- quality


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return S.staging_rejects(S.prepare(read_staging(spark, folder)))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return S.required_violations(S.prepare(read_staging(spark, folder)))


def conversion_errors(spark: SparkSession, folder: str) -> DataFrame:
    return S.conversion_errors(read_staging(spark, folder))


def staging_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.staging_quality_profile(read_staging(spark, folder))


def rejects_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return Q.rejects_by_source_file(read_staging(spark, folder))


def repeated_staging_content(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_staging_content(read_staging(spark, folder))


def order_ref_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.order_ref_collisions(read_staging(spark, folder))


def late_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_staging_rows(read_staging(spark, folder))


def silently_changed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.silently_changed_amounts(read_staging(spark, folder))


def invoice_status_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.invoice_status_variants(read_staging(spark, folder), read_table(spark, folder, "invoices"))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_keys(read_tables(spark, folder))


def repair_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables without copies, rows that lost their parent apart, and count both."""
    tables = read_tables(spark, folder)
    store = TableSet(spark, fresh_folder(spark, "repaired"))
    store.publish(FIX.repaired_tables(tables), split_by=FIX.SET_ASIDE)
    return FIX.repair_summary(tables, {t: store.read(t) for t in LINKED_TABLES})


# ---------------------------------------------------------------- suppliers


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows with the columns the supplier jobs read, cleaned and written once."""
    prepared = S.prepare(read_staging(spark, folder)).select(
        "row_id", "received_at", "supplier_name", *SUP.RAW_ATTRIBUTES, "address", "town", "country", S.REASONS
    )
    return S.accepted(materialize(prepared, "supplier-rows"))


def first_seen_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return SUP.first_seen_suppliers(_accepted(spark, folder))


def merge_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    cands = SUP.candidates(_accepted(spark, folder))
    return SUP.merge_suppliers(cands, read_table(spark, folder, "suppliers"))


def resolve_supplier_ids(spark: SparkSession, folder: str) -> DataFrame:
    return SUP.resolve_supplier_ids(_accepted(spark, folder), read_table(spark, folder, "suppliers"))


def duplicate_supplier_names(spark: SparkSession, folder: str) -> DataFrame:
    return SUP.duplicate_supplier_names(read_table(spark, folder, "suppliers"))


def supplier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return SUP.supplier_name_variants(read_staging(spark, folder))


def discarded_supplier_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return SUP.discarded_supplier_attributes(_accepted(spark, folder))


def supplier_history(spark: SparkSession, folder: str) -> DataFrame:
    return UP.supplier_history(_accepted(spark, folder))


def refresh_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the earlier load's suppliers with the newest details found in staging."""
    store = TableSet(spark, fresh_folder(spark, "refreshed"))
    store.publish({"suppliers": UP.refreshed_suppliers(read_table(spark, folder, "suppliers"), _accepted(spark, folder))})
    return store.read("suppliers")


def consolidate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish suppliers without repeated names and the orders moved to them, and total those orders."""
    store = TableSet(spark, fresh_folder(spark, "consolidated"))
    suppliers, orders = UP.merged_suppliers(read_table(spark, folder, "suppliers"), read_table(spark, folder, "orders"))
    store.publish({"suppliers": suppliers, "orders": orders})
    return AGG.supplier_orders(store.read("suppliers"), store.read("orders"))


# ---------------------------------------------------------------- load pieces


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.assign_order_ids(read_staging(spark, folder), read_table(spark, folder, "orders"))


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_orders(L.numbered_rows(read_staging(spark, folder), "orders"))


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_order_items(L.numbered_rows(read_staging(spark, folder), "order_items"))


def load_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_invoices(L.numbered_rows(read_staging(spark, folder), "invoices"))


# ---------------------------------------------------------------- joins and aggregates


def orders_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return J.orders_in_period(read_table(spark, folder, "orders"))


def orders_with_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return J.orders_with_suppliers(read_table(spark, folder, "orders"), read_table(spark, folder, "suppliers"))


def orders_with_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return J.orders_with_invoices(read_table(spark, folder, "orders"), read_table(spark, folder, "invoices"))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return AGG.invoice_totals(t.orders, t.suppliers, t.invoices)


def order_action_status(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return AGG.order_action_status(t.orders, t.suppliers, t.invoices)


def supplier_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return AGG.supplier_month_totals(read_table(spark, folder, "orders"), read_table(spark, folder, "suppliers"))


def invoice_reference_lists(spark: SparkSession, folder: str) -> DataFrame:
    return AGG.invoice_reference_lists(read_table(spark, folder, "invoices"))


def median_order_total(spark: SparkSession, folder: str) -> DataFrame:
    return MED.median_order_total(spark, read_table(spark, folder, "orders"))


def nearest_to_median(spark: SparkSession, folder: str) -> DataFrame:
    return MED.nearest_to_median(spark, read_table(spark, folder, "orders"))


def approx_median_order_total(spark: SparkSession, folder: str) -> DataFrame:
    return MED.approx_median_order_total(read_table(spark, folder, "orders"))


def first_order_at_amount(spark: SparkSession, folder: str, amount: Decimal | None = None) -> DataFrame:
    orders = read_table(spark, folder, "orders")
    if amount is None:
        _, amount, _ = MED.median_parts(orders)
    return MED.first_order_at_amount(orders, read_table(spark, folder, "suppliers"), amount)


# ---------------------------------------------------------------- purchase orders


def purchase_order_balances(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return PO.purchase_order_balances(t.orders, t.order_items, t.invoices)


def spend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return PO.spend_by_region(read_table(spark, folder, "orders"), read_table(spark, folder, "suppliers"))


def payables_ageing(spark: SparkSession, folder: str, as_of: dt.date = J.DEFAULT_PERIOD[1]) -> DataFrame:
    t = read_tables(spark, folder)
    return PO.payables_ageing(t.invoices, t.orders, t.suppliers, as_of)


def purchase_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    documents = PO.purchase_order_documents(t.orders, t.suppliers, t.order_items, t.invoices)
    return PO.stored_documents(documents, fresh_folder(spark, "documents"))


# ---------------------------------------------------------------- reports


def order_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return REP.order_summary_report(t.orders, t.suppliers, t.invoices)


def median_order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return REP.median_order_details(spark, t.orders, t.suppliers, t.invoices)


def supplier_order_summary(
    spark: SparkSession, folder: str, start: dt.date = J.DEFAULT_PERIOD[0], end: dt.date = J.DEFAULT_PERIOD[1]
) -> DataFrame:
    return REP.supplier_order_summary(read_table(spark, folder, "orders"), read_table(spark, folder, "suppliers"), start, end)


def _written(spark: SparkSession, lines: DataFrame, purpose: str) -> DataFrame:
    R.write_lines(lines, fresh_folder(spark, purpose))
    return lines


def _order_summary_lines(tables: Tables, fixed_width: bool) -> DataFrame:
    rows = REP.order_summary_rows(tables.orders, tables.suppliers, AGG.invoice_groups(tables.invoices))
    return R.report_lines(
        rows,
        REP.order_summary_sort(),
        lambda df, keep: REP.format_order_summary(df, fixed_width, keep),
        R.ORDER_SUMMARY_LABELS,
    )


def _supplier_summary_lines(tables: Tables, fixed_width: bool) -> DataFrame:
    rows = REP.supplier_summary_rows(tables.orders, tables.suppliers)
    return R.report_lines(
        rows,
        REP.supplier_summary_sort(),
        lambda df, keep: REP.format_supplier_summary(df, fixed_width, keep),
        R.SUPPLIER_SUMMARY_LABELS,
    )


def order_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, _order_summary_lines(read_tables(spark, folder), False), "order-summary-text")


def order_summary_text_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, _order_summary_lines(read_tables(spark, folder), True), "order-summary-fixed")


def supplier_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, _supplier_summary_lines(read_tables(spark, folder), False), "supplier-summary-text")


def supplier_summary_text_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, _supplier_summary_lines(read_tables(spark, folder), True), "supplier-summary-fixed")


def median_order_text(spark: SparkSession, folder: str) -> DataFrame:
    details = median_order_details(spark, folder)
    return _written(spark, R.median_lines(spark, details), "median-order-text")


# ---------------------------------------------------------------- whole loads

LOAD_SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), False),
        T.StructField("amount_total", MONEY_SUM, True),
    ]
)
AMOUNT_COLUMN = {"orders": "order_total_amount", "order_items": "item_amount", "invoices": "invoice_amount"}


def load_summary(spark: SparkSession, store: LoadStore) -> DataFrame:
    """Row count and amount sum of every published output of a store."""
    parts = []
    for table in ("suppliers", "orders", "order_items", "invoices", "rejects", "errors"):
        df = store.read(table)
        amount = F.sum(AMOUNT_COLUMN[table]) if table in AMOUNT_COLUMN else F.lit(None)
        parts.append(
            df.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_written"),
                amount.cast(MONEY_SUM).alias("amount_total"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_fresh_load(spark: SparkSession, folder: str, on_invalid: str = "quarantine") -> LoadStore:
    """Load the staging table of ``folder`` into a new store and publish it."""
    store = LoadStore(spark, fresh_folder(spark, "load"))
    M.load_into(store, read_staging(spark, folder), on_invalid=on_invalid)
    return store


def migrate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return load_summary(spark, publish_fresh_load(spark, folder))


def migrate_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    store = publish_fresh_load(spark, folder, on_invalid="fail")
    return load_summary(spark, store).where(F.col("table_name").isin("suppliers", "orders", "order_items", "invoices")).drop(
        "amount_total"
    )


def load_then_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = publish_fresh_load(spark, folder).tables()
    return REP.order_summary_report(t.orders, t.suppliers, t.invoices)


def load_then_median_order(spark: SparkSession, folder: str) -> DataFrame:
    t = publish_fresh_load(spark, folder).tables()
    return REP.median_order_details(spark, t.orders, t.suppliers, t.invoices)


def load_then_supplier_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = publish_fresh_load(spark, folder).tables()
    return REP.supplier_order_summary(t.orders, t.suppliers)


def migrate_into_existing(spark: SparkSession, folder: str) -> DataFrame:
    return M.migrate_into_existing(spark, read_staging(spark, folder), read_tables(spark, folder), fresh_folder(spark, "append"))


def migrate_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging with one order per purchase order and publish all tables together."""
    store = TableSet(spark, fresh_folder(spark, "purchase-orders"))
    with scratch(spark):
        store.publish(POL.purchase_order_tables(read_staging(spark, folder)))
    tables = [store.read(t) for t in ("orders", "suppliers", "order_items", "invoices", "order_rows")]
    return POL.loaded_purchase_orders(*tables)


def migrate_rerun_appends(spark: SparkSession, folder: str) -> DataFrame:
    return M.migrate_rerun_appends(spark, read_staging(spark, folder), fresh_folder(spark, "rerun"))


def migrate_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    store = M.migrate_restart_after_stop(spark, read_staging(spark, folder), fresh_folder(spark, "restart"))
    return load_summary(spark, store)


def migrate_batches_in_sequence(spark: SparkSession, folder: str) -> DataFrame:
    store = M.migrate_batches_in_sequence(spark, read_staging(spark, folder), fresh_folder(spark, "by-file"))
    return store.read("suppliers")


def tables_after_each_file(spark: SparkSession, folder: str) -> DataFrame:
    """What the tables held after the load of each landing file."""
    store = M.migrate_batches_in_sequence(spark, read_staging(spark, folder), fresh_folder(spark, "by-file"))
    return M.tables_after_each_file(store)


def migrate_concurrently(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that two loads running at the same time brought into the same tables."""
    return M.loaded_lines(M.migrate_concurrently(spark, read_staging(spark, folder), fresh_folder(spark, "two-loads")))


def compact_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the tables of many small loads, one of them stopped, into few files, and count the files."""
    staging = read_staging(spark, folder)
    store = M.migrate_batches_in_sequence(spark, staging, fresh_folder(spark, "upkeep"))
    M.stopped_load(store, staging)
    before = {t: store.file_count(t) for t in LINKED_TABLES}
    store.compact()
    store.remove_leftovers()
    files = spark.createDataFrame(
        [(t, before[t], store.file_count(t)) for t in LINKED_TABLES], "table_name string, files_before long, files_after long"
    )
    summary = load_summary(spark, store).withColumnRenamed("rows_written", "rows_kept")
    return summary.join(F.broadcast(files), "table_name")


# ---------------------------------------------------------------- streaming


def stream_load_staging(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-load")
    store = LoadStore(spark, f"{root}/tables")
    STREAM.stream_load(spark, stream_path(folder), store, f"{root}/_checkpoint")
    return STREAM.loaded_rows(store)


def stream_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the streaming load inside its batch after the orders are written, then restart it."""
    from pyspark.errors import StreamingQueryException

    root = fresh_folder(spark, "stream-restart")
    store = LoadStore(spark, f"{root}/tables")

    def stop(table: str) -> None:
        if table == "orders":
            raise M.LoadStopped("stopped inside the batch")

    try:
        STREAM.stream_load(spark, stream_path(folder), store, f"{root}/_checkpoint", on_written=stop)
    except (StreamingQueryException, M.LoadStopped):
        pass
    STREAM.stream_load(spark, stream_path(folder), store, f"{root}/_checkpoint")
    return STREAM.loaded_rows(store)


def stream_backfill_and_live(spark: SparkSession, folder: str, live_from: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Stream an archive feed and a live feed of staging rows into one store, each with its own progress."""
    root = fresh_folder(spark, "two-feeds")
    store = LoadStore(spark, f"{root}/tables")
    live = F.col("received_at") >= F.lit(live_from).cast("timestamp_ntz")
    for feed, rows in (("archive", ~live), ("live", live)):
        STREAM.stream_load(spark, stream_path(folder), store, f"{root}/_checkpoint-{feed}", rows=rows)
    t = store.tables()
    return AGG.supplier_contents(t.suppliers, t.orders, t.order_items, t.invoices).select(
        "supplier_name", "orders", "items", "invoices", "order_total"
    )


def stream_conversion_errors(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-errors")
    return STREAM.stream_conversion_errors(spark, stream_path(folder), f"{root}/errors", f"{root}/_checkpoint")


def stream_supplier_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return STREAM.stream_supplier_month_totals(
        spark, stream_path(folder, "orders"), read_table(spark, folder, "suppliers"), fresh_folder(spark, "stream-months")
    )


def stream_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return STREAM.stream_order_summary(
        spark,
        stream_path(folder, "invoices"),
        read_table(spark, folder, "orders"),
        read_table(spark, folder, "suppliers"),
        fresh_folder(spark, "stream-summary"),
    )
