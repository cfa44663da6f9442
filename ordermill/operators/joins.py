"""Joins between orders, suppliers and invoices, and the skew-safe lookup they share.

Supplier keys are skewed: one supplier may hold a large share of all orders.
``lookup`` therefore broadcasts the keyed side only after measuring that it is
small, and otherwise salts the hot keys of the join so that each is spread
over several tasks instead of landing in one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import shuffle_partitions

# Largest keyed side, in bytes, that is broadcast to every task.
BROADCAST_MAX_BYTES = 64_000_000
# Session setting that overrides the limit.
BROADCAST_MAX_BYTES_KEY = "ordermill.broadcast.maxBytes"
# Tasks a single key of a large keyed side is spread over.
SALTS = 32
_SALT = "_salt"
_HOT = "_hot_key"

DEFAULT_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 8, 31))


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_MAX_BYTES_KEY, None)
    return int(value) if value else BROADCAST_MAX_BYTES


def size_in_bytes(df: DataFrame) -> int:
    """Rows times a fixed width plus the bytes of all texts, as one aggregate that is combined per partition."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    width = F.lit(16 * len(df.columns)).cast("long")
    return df.agg(F.coalesce(F.sum(sum(texts, width)), F.lit(0))).first()[0]


def hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys holding more than 1/(2 x shuffle partitions) of the fact rows.

    Counting per key combines on the map side.  At most 2 x partitions keys
    can pass the threshold, so the result has a proven size bound and may be
    broadcast.
    """
    parts = shuffle_partitions(facts.sparkSession)
    total = facts.count()
    threshold = max(1, total // (2 * parts))
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > threshold).select(*keys, F.lit(True).alias(_HOT))


def lookup(
    facts: DataFrame,
    keyed: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt_by: str | Column | None = None,
    unique_facts: bool = False,
) -> DataFrame:
    """Join many facts to a side with one row per key.

    Small keyed sides are broadcast.  For large ones the hot keys of the facts
    are found first; a fact row of a hot key picks one of ``SALTS`` replicas
    of its keyed row from a hash of ``salt_by``, so no task receives more than
    a fraction of one hot key's facts, while cold keys are joined as they are.
    Only the keyed rows of hot keys are replicated.  ``unique_facts`` says the
    join key is unique among the facts, so no key can be hot and the join is
    planned as it is.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        columns = list(facts.columns)
    else:
        columns = list(facts.columns) + [c for c in keyed.columns if c not in keys]
    if size_in_bytes(keyed) <= broadcast_limit(facts):
        return facts.join(F.broadcast(keyed), keys, how).select(*columns)
    if unique_facts:
        return facts.join(keyed, keys, how).select(*columns)
    if salt_by is None:
        salt_source = F.xxhash64(*[F.col(c) for c in facts.columns])
    else:
        salt_source = F.xxhash64(F.col(salt_by) if isinstance(salt_by, str) else salt_by)
    hot = F.broadcast(hot_keys(facts, keys))
    salted_facts = facts.join(hot, keys, "left").withColumn(
        _SALT, F.when(F.col(_HOT), F.pmod(salt_source, F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    ).drop(_HOT)
    replicas = F.when(
        F.col(_HOT), F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_keyed = keyed.join(hot, keys, "left").withColumn(_SALT, F.explode(replicas)).drop(_HOT)
    return salted_facts.join(salted_keyed, keys + [_SALT], how).select(*columns)


def orders_in_period(orders: DataFrame, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Orders dated from ``start`` to ``end``, both included; the filter reaches the scan."""
    return orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))


def orders_with_suppliers(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each order with its supplier's name, contact, town and phone text; orphans drop out."""
    supplier_cols = suppliers.select("supplier_id", "supplier_name", "contact_name", "town", "contact_number")
    return lookup(
        orders.select(
            "order_id", "supplier_id", "order_ref", "order_date", "order_total_amount", "order_status"
        ),
        supplier_cols,
        "supplier_id",
        salt_by="order_id",
    )


def orders_with_invoices(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each order paired with each of its invoice rows; orders without invoices kept once."""
    return orders.select("order_id", "order_ref", "order_total_amount").join(
        invoices.select("order_id", "invoice_id", "invoice_reference", "invoice_status", "invoice_amount"),
        "order_id",
        "left",
    )
