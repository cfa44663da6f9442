"""Streaming versions of the load and of the running summaries.

* ``stream_load``: staging files as a stream; each micro-batch is loaded onto
  the tables published so far and published under the tag of its feed and
  epoch.  A feed is a checkpoint: its id survives a restart, and another feed
  into the same store has another one.  If
  the query stops inside a batch, Spark replays that epoch on restart; a batch
  whose tag is already recorded is skipped, one that never got recorded is
  loaded again from scratch, so nothing is lost or written twice.
* ``stream_conversion_errors``: failed conversions appended per batch to a
  Parquet sink, whose commit log gives exactly-once output.
* ``stream_supplier_month_totals`` and ``stream_order_summary``: each
  micro-batch is summed alone and written as a small layer of sums, which are
  merged in the background.  No group is held in streaming state, and rows for
  an old month or order count whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.formatting import month_start
from ordermill.operators import aggregates as AGG
from ordermill.operators import staging as S
from ordermill.operators.joins import lookup
from ordermill.plans import migrations as M
from ordermill.plans import reports as REP
from ordermill.schema import INVOICES, MONEY_SUM, ORDERS, STAGING, STAGING_TEXT_COLUMNS
from ordermill.session import spread
from ordermill.sources.store import LoadStore
from ordermill.sources.tables import blank_as_null
from ordermill.streaming.layers import LayeredSums

BATCH_TAG = "feed-{}-epoch-{:012d}"


def read_staging_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Staging files as a stream with the declared schema, empty text as NULL."""
    reader = spark.readStream.schema(STAGING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(path)
    return raw.select("row_id", "received_at", *[blank_as_null(c).alias(c) for c in STAGING_TEXT_COLUMNS])


def feed_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made this checkpoint."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def load_batch(
    store: LoadStore, checkpoint: str, on_written: Callable[[str], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function loading each micro-batch onto the store's tables."""

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = BATCH_TAG.format(feed_id(store.spark, checkpoint), epoch)
        if store.has_tag(tag):
            return
        M.load_into(store, spread(batch, by="row_id"), tag=tag, on_written=on_written)

    return apply


def stream_load(
    spark: SparkSession,
    source: str,
    store: LoadStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    on_written: Callable[[str], None] | None = None,
    rows: Column | None = None,
) -> None:
    """Run the streaming load over every file now in ``source`` and stop.

    ``rows`` is a condition on the staging rows that belong to this feed.
    """
    stream = read_staging_stream(spark, source, files_per_batch)
    if rows is not None:
        stream = stream.where(rows)
    query = (
        stream.writeStream.foreachBatch(load_batch(store, checkpoint, on_written))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loaded_rows(store: LoadStore) -> DataFrame:
    """One row per loaded staging row: its order's values and whether it got an item and invoice."""
    orders = store.read("orders")
    sources = store.read("order_rows")
    names = store.read("suppliers").select("supplier_id", "supplier_name")
    items = store.read("order_items").select("order_id").distinct().withColumn("has_item", F.lit(True))
    invoices = store.read("invoices").select("order_id").distinct().withColumn("has_invoice", F.lit(True))
    rows = sources.join(orders, "order_id")
    rows = lookup(rows, names, "supplier_id", salt_by="order_id")
    rows = rows.join(items, "order_id", "left").join(invoices, "order_id", "left")
    return rows.select(
        "row_id",
        "supplier_name",
        "order_ref",
        "order_date",
        "order_total_amount",
        F.coalesce("has_item", F.lit(False)).alias("has_item"),
        F.coalesce("has_invoice", F.lit(False)).alias("has_invoice"),
    )


def stream_conversion_errors(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append the failed conversions of every landed row to a Parquet sink; returns the sink's rows."""
    stream = read_staging_stream(spark, source)
    errors = S.conversion_errors(stream)
    query = (
        errors.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


MONTH_STATE = T.StructType(
    [
        T.StructField("supplier_id", T.LongType(), False),
        T.StructField("order_month", T.DateType(), True),
        T.StructField("total_orders", T.LongType(), False),
        T.StructField("order_total", MONEY_SUM, True),
    ]
)


def stream_supplier_month_totals(
    spark: SparkSession, orders_source: str, suppliers: DataFrame, root: str
) -> DataFrame:
    """Monthly order counts and totals per supplier, kept current as order rows arrive."""
    orders = spark.readStream.schema(ORDERS).parquet(orders_source)

    def per_supplier(batch: DataFrame) -> DataFrame:
        return batch.groupBy("supplier_id", month_start("order_date").alias("order_month")).agg(
            F.count(F.lit(1)).alias("total_orders"), F.sum("order_total_amount").cast(MONEY_SUM).alias("order_total")
        )

    with LayeredSums(spark, f"{root}/supplier_months", MONTH_STATE, ["supplier_id", "order_month"]) as table:
        query = (
            orders.writeStream.foreachBatch(lambda batch, epoch: table.add(per_supplier(batch), epoch))
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    state = table.read()
    s = suppliers.select("supplier_id", "supplier_name", "contact_name", "contact_number")
    return (
        state.join(s, "supplier_id")
        .groupBy(*AGG.MONTH_KEYS)
        .agg(
            F.sum("total_orders").cast("long").alias("total_orders"),
            F.sum("order_total").cast(MONEY_SUM).alias("order_total"),
        )
    )


INVOICE_STATE = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("invoice_reference", T.StringType(), True),
        T.StructField("invoice_total", MONEY_SUM, True),
        T.StructField("pending", T.LongType(), False),
        T.StructField("unstated", T.LongType(), False),
    ]
)


def stream_order_summary(
    spark: SparkSession, invoices_source: str, orders: DataFrame, suppliers: DataFrame, root: str
) -> DataFrame:
    """The order summary by region, kept current as invoices arrive for loaded orders.

    The stream maintains per (order, invoice reference) sums and status
    counts; the report is the batch report over that table, so an order shows
    as one unverified group until its first invoice arrives.
    """
    invoices = spark.readStream.schema(INVOICES).parquet(invoices_source)
    with LayeredSums(spark, f"{root}/invoice_groups", INVOICE_STATE, ["order_id", "invoice_reference"]) as table:
        query = (
            invoices.writeStream.foreachBatch(lambda batch, epoch: table.add(AGG.invoice_groups(batch), epoch))
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    rows = REP.order_summary_rows(orders, suppliers, table.read())
    return REP.format_order_summary(rows)
