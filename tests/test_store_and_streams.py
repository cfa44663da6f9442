"""All-or-nothing publishing, reruns, restarts and the streaming load."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.plans import load as L
from ordermill.sources.store import LoadStore
from ordermill.streaming import jobs as STREAM
from ordermill.streaming import layers
from ordermill.schema import TABLES
from rows import staging
from test_golden import GOLDEN


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"ordermill-{prefix}-")


def snapshot(store: LoadStore, as_of: int | None = None) -> dict:
    return {t: sorted(tuple(r) for r in store.read(t, as_of).collect()) for t in ("suppliers", "orders", "order_items", "invoices", "rejects", "errors")}


def three_files() -> list[dict]:
    """Invented landing files: the same rows split over three files received in turn."""
    received = {"a.csv": dt.datetime(2024, 9, 1), "b.csv": dt.datetime(2024, 9, 2), "c.csv": dt.datetime(2024, 9, 3)}
    files = {1: "c.csv", 2: "a.csv", 3: "a.csv", 4: "b.csv", 5: "c.csv", 6: "b.csv"}
    return [dict(r, source_file=files[r["row_id"]], received_at=received[files[r["row_id"]]]) for r in GOLDEN]


def land(spark, rows, folder: str, files: int) -> None:
    df = staging(spark, rows)
    for i in range(files):
        df.where(df.row_id % files == i).coalesce(1).write.parquet(f"{folder}/part-{i}")


def test_layers_of_sums_merge_and_count_each_batch_once(spark, monkeypatch):
    monkeypatch.setattr(layers, "LAYERS_PER_LEVEL", 2)
    root, expected = fresh("layers"), {}
    for run in range(2):
        with layers.LayeredSums(spark, root, "k long, v long", ["k"]) as table:
            for turn, epoch in enumerate([0, 0, 1, 2] if run == 0 else [2, 3, 4]):
                # Invented sums; a repeated epoch is a replayed batch.
                batch = [(epoch, 1), (7, epoch), (None, 2)]
                table.add(spark.createDataFrame(batch, table.schema), epoch)
                if turn != 1 - run:
                    for k, v in batch:
                        expected[k] = expected.get(k, 0) + v
        assert {r["k"]: r["v"] for r in table.read().collect()} == expected
    assert table.layers().count() < 5
    assert len(list(Path(root, "layers").glob("layer=*"))) < 5 + 2


def test_two_feeds_into_one_store_lose_nothing(spark):
    store = LoadStore(spark, fresh("two-feeds"))
    checkpoints = [fresh("feed-a"), fresh("feed-b")]
    sources = []
    for n in range(2):
        source = fresh("feed-source")
        # Invented lines, under other row ids in the second feed.
        land(spark, [dict(r, row_id=r["row_id"] + 100 * n) for r in GOLDEN], source, 1)
        sources.append(f"{source}/*")
    for source, checkpoint in zip(sources, checkpoints):
        STREAM.stream_load(spark, source, store, checkpoint)
    assert store.read("orders").count() == 10
    STREAM.stream_load(spark, sources[0], store, checkpoints[0])
    assert store.read("orders").count() == 10


def test_scratch_folders_go_when_the_block_ends(spark):
    from pathlib import Path

    from ordermill.session import materialize, scratch, work_root

    def folders():
        return {p.name for p in Path(work_root(spark).removeprefix("file:")).iterdir()}

    before = folders()
    with pytest.raises(ZeroDivisionError), scratch(spark):
        materialize(spark.range(3), "inside")
        assert folders() > before
        1 / 0
    assert folders() == before


def test_a_recorded_load_with_a_missing_table_is_an_error(spark):
    from pyspark.errors import AnalysisException

    store = LoadStore(spark, fresh("partial"))
    orders = spark.createDataFrame([], TABLES["orders"]).withColumn("load_no", F.lit(1))
    store.publish({"orders": orders}, spark.createDataFrame([(1,)], "load_no int"), store.state())
    with pytest.raises(AnalysisException):
        store.read("suppliers")


def test_summaries_stay_current_over_three_landings(spark):
    """Late rows for an old month, and an order whose first invoice arrives in the last landing."""
    from ordermill.operators import aggregates as AGG
    from ordermill.plans import reports as REP

    loaded = L.migrate(staging(spark, GOLDEN), on_invalid="quarantine")
    orders_in, invoices_in, months, summary = (fresh(p) for p in ("orders-in", "invoices-in", "months", "summary"))
    # Order 1 lands after order 2 of the same month and supplier; invoice 4 is the first of order 5.
    for order_ids, invoice_ids in (((2, 3), (1,)), ((4, 5), (2, 3)), ((1,), (4,))):
        loaded.orders.where(loaded.orders.order_id.isin(*order_ids)).write.mode("append").parquet(orders_in)
        loaded.invoices.where(loaded.invoices.invoice_id.isin(*invoice_ids)).write.mode("append").parquet(invoices_in)
        totals = STREAM.stream_supplier_month_totals(spark, orders_in, loaded.suppliers, months)
        expected = AGG.supplier_month_totals(spark.read.parquet(orders_in), loaded.suppliers)
        assert sorted(map(str, totals.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
        report = STREAM.stream_order_summary(spark, invoices_in, loaded.orders, loaded.suppliers, summary)
        expected = REP.order_summary_report(loaded.orders, loaded.suppliers, spark.read.parquet(invoices_in))
        assert sorted(map(str, report.collect())) == sorted(map(str, expected.collect()))
