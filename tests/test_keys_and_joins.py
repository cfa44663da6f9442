"""Dense ids, skew-safe lookups and exact order statistics."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.operators import median as MED
from ordermill.operators.joins import BROADCAST_MAX_BYTES_KEY, lookup
from ordermill.operators import keys
from ordermill.operators.keys import dense_ids, number_along


def test_dense_ids_follow_the_key_not_the_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7 + (F.col("id") % 3) * 100000).alias("k"))
    expected = {k: i + 10 for i, k in enumerate(sorted(r["k"] for r in base.collect()))}
    for parts in (1, 3, 17):
        got = dense_ids(base.repartition(parts), ["k"], "id", start=10).collect()
        assert {r["k"]: r["id"] for r in got} == expected


def test_dense_ids_with_composite_descending_order(spark):
    rows = [("a", 3), ("a", 1), (None, 2), ("b", 5), ("b", 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = dense_ids(df, [F.col("g").asc_nulls_last(), F.col("v").desc()], "n").collect()
    assert sorted((r["n"], r["g"], r["v"]) for r in got) == [(1, "a", 3), (2, "a", 1), (3, "b", 5), (4, "b", 4), (5, None, 2)]


@pytest.mark.parametrize("max_segments", [250_000, 3])
def test_several_ids_count_along_one_order(spark, monkeypatch, max_segments):
    """Gaps, negative keys and one far outlier; with few segments allowed, the keys are first numbered densely."""
    monkeypatch.setattr(keys, "MAX_SEGMENTS", max_segments)
    numbers = [*range(-50, 900, 3), 10**15]
    rows = [(g, k * (g + 1), (k * 7) % 5 == 0) for g in (1, 2) for k in numbers]
    df = spark.createDataFrame(rows, "load_no int, row_id long, invoiced boolean").repartition(5)
    got = number_along(df, ["load_no", "row_id"], {"order_id": (None, 1), "invoice_id": (F.col("invoiced"), 100)}).collect()
    assert len(got) == len(rows)
    expected, orders, invoices = {}, 0, 99
    for g, k, invoiced in sorted(rows):
        orders, invoices = orders + 1, invoices + invoiced
        expected[g, k] = (orders, invoices if invoiced else None)
    assert {(r["load_no"], r["row_id"]): (r["order_id"], r["invoice_id"]) for r in got} == expected
    assert number_along(df.limit(0), ["row_id"], {"order_id": (None, 1)}).count() == 0


def test_salted_lookup_matches_broadcast(spark):
    # A third of the facts share one key.
    facts = spark.range(0, 3000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).alias("k"))
    keyed = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    small = sorted(tuple(r) for r in lookup(facts, keyed, "k", salt_by="row_id").collect())
    spark.conf.set(BROADCAST_MAX_BYTES_KEY, "1")
    try:
        salted = sorted(tuple(r) for r in lookup(facts, keyed, "k", salt_by="row_id").collect())
        left = sorted(tuple(r) for r in lookup(facts, keyed, "k", "left", salt_by="row_id").collect())
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_KEY)
    assert salted == small
    assert left == small
    assert len(small) == 3000


@pytest.mark.parametrize(
    "values, median, nearest",
    [(["0.10", "0.20", None], Decimal("0.15"), Decimal("0.10")),
     (["5", "1", "3"], Decimal("3"), Decimal("3")),
     (["2", "2", "2", "9"], Decimal("2"), Decimal("2")),
     ([None], None, None),
     (["10000", "10000", "2500.5", "500"], Decimal("6250.25"), Decimal("2500.5"))],
)
def test_median_edge_cases(spark, values, median, nearest):
    df = spark.createDataFrame([(v,) for v in values], "x string").select(F.col("x").cast("decimal(28,6)").alias("order_total_amount"))
    m = MED.median_order_total(spark, df).first()
    n = MED.nearest_to_median(spark, df).first()
    assert m["total_count"] == sum(v is not None for v in values)
    assert m["median_total"] == median
    assert n["nearest_total"] == nearest


@pytest.mark.parametrize("bins", [3, 10_000])
def test_ranks_of_a_column_with_ties_and_extremes(spark, monkeypatch, bins):
    monkeypatch.setattr(MED, "BINS", bins)
    # A third of the rows hold the same value; the rest are distinct, from the least to the largest decimal.
    values = [Decimal("777.000001") if n % 3 == 0 else Decimal(n * n).scaleb(-6) - 5 for n in range(900)]
    values += [Decimal("9" * 28).scaleb(-6), -Decimal("9" * 28).scaleb(-6)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "order_total_amount decimal(28,6)")
    n, ordered = len(values), sorted(values)
    ranks = [(n + 1) // 2, n // 2 + 1, 1, 2, n, n + 1, 0, 620]
    assert MED.kth_smallest(df, "order_total_amount", ranks) == [ordered[k - 1] if 1 <= k <= n else None for k in ranks]
    assert MED.kth_smallest(df, "order_total_amount", []) == []


def test_only_hot_keys_are_replicated(spark):
    from ordermill.operators.joins import hot_keys

    # Key 1 holds a third of the rows; every other key a handful.
    facts = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50 + 100).alias("k"))
    assert [r["k"] for r in hot_keys(facts, ["k"]).collect()] == [1]


def test_unique_fact_keys_join_without_salting(spark):
    facts = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    keyed = spark.range(0, 500, 3).select(F.col("id").alias("k"))
    spark.conf.set(BROADCAST_MAX_BYTES_KEY, "1")
    try:
        got = sorted(r["k"] for r in lookup(facts, keyed, "k", "left_semi", unique_facts=True).collect())
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_KEY)
    assert got == list(range(0, 500, 3))


def test_size_in_bytes_counts_long_texts(spark):
    from ordermill.operators.joins import size_in_bytes

    short = spark.createDataFrame([(1, "a"), (2, None)], "k long, t string")
    assert size_in_bytes(short) == 2 * 32 + 1
    assert size_in_bytes(short.where("k > 5")) == 0
    assert size_in_bytes(spark.createDataFrame([(1, "a" * 1000)], "k long, t string")) == 1032
