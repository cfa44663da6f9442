"""Supplier jobs: first-seen attributes, merging into known suppliers, name lookups.

Names are matched exactly, as the load does.  The per-name work is a
``groupBy`` whose partial aggregation collapses a dominant supplier to one row
per task before the shuffle, so a name that holds a third of all rows costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.joins import lookup
from ordermill.operators.keys import max_key, number_along
from ordermill.session import materialize

ATTRIBUTES = ("contact_name", "address", "town", "country", "contact_number", "email")
# Raw staging columns compared by discarded_supplier_attributes, in report order.
RAW_ATTRIBUTES = ("supp_contact_name", "supp_address", "supp_contact_number", "supp_email")
FIRST = "_first"


class DuplicateSupplierNameError(ValueError):
    """A supplier name used by a load is held by two or more known suppliers."""


def first_rows(accepted: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """The first accepted row of each exact supplier name, in ``order_by`` order.

    The first key per name is found by an aggregate that combines on the map
    side (a hash aggregate when the order is ``row_id`` alone); the rows
    themselves are then kept by a semi join on their unique ``row_id``, so no
    step sorts or shuffles whole rows by supplier name.
    """
    keys = list(order_by)
    if "row_id" not in keys:
        raise ValueError("the arrival order must end in the unique row_id")
    if keys == ["row_id"]:
        firsts = accepted.groupBy("supplier_name").agg(F.min("row_id").alias("row_id"))
    else:
        first = F.min(F.struct(*[F.col(k) for k in keys])).alias(FIRST)
        firsts = (
            accepted.select("supplier_name", *keys)
            .groupBy("supplier_name")
            .agg(first)
            .select(F.col(f"{FIRST}.row_id").alias("row_id"))
        )
    return lookup(accepted, firsts.select("row_id"), "row_id", "left_semi", unique_facts=True)


def candidates(accepted: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row per exact supplier name: its first row's ordering key and attributes.

    ``accepted`` is a prepared staging frame (see ``operators.staging``).
    """
    return first_rows(accepted, order_by).select(
        "supplier_name",
        *order_by,
        F.col("supp_contact_name").alias("contact_name"),
        "address",
        "town",
        "country",
        F.col("supp_contact_number").alias("contact_number"),
        F.col("supp_email").alias("email"),
    )


def number_suppliers(cands: DataFrame, order_by: Sequence[str] = ("row_id",), start: int = 1) -> DataFrame:
    """Suppliers table rows numbered in order of each name's first row, followed by the order's other columns."""
    stored = materialize(cands, "new-suppliers")
    numbered = number_along(stored, list(order_by), {"supplier_id": (None, start)})
    return numbered.select("supplier_id", "supplier_name", *ATTRIBUTES, *[c for c in order_by if c != "row_id"])


def first_seen_suppliers(accepted: DataFrame) -> DataFrame:
    """The suppliers table of a fresh load."""
    return number_suppliers(candidates(accepted))


def first_seen_ids(accepted: DataFrame) -> DataFrame:
    """Names and ids of the suppliers of a fresh load, from names and row ids alone."""
    firsts = materialize(first_rows(accepted.select("supplier_name", "row_id")), "new-suppliers")
    return number_along(firsts, ["row_id"], {"supplier_id": (None, 1)}).select("supplier_name", "supplier_id")


def known_names(used: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The used names that known suppliers hold, with the id of each.

    ``used`` has each name once.  While the used names are few, they are sent
    to the known suppliers, which are scanned where they lie and never
    shuffled; only the suppliers found are grouped.  Raises
    :class:`DuplicateSupplierNameError` when two suppliers hold a used name.
    """
    known = suppliers.select("supplier_name", "supplier_id")
    found = lookup(known, used.select("supplier_name"), "supplier_name", "left_semi", unique_facts=True)
    held = found.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("holders"), F.min("supplier_id").alias("supplier_id"))
    held = materialize(held, "known-suppliers")
    clash = held.where(F.col("holders") > 1).first()
    if clash is not None:
        raise DuplicateSupplierNameError(f"supplier name {clash['supplier_name']!r} is held by more than one supplier")
    return held.select("supplier_name", "supplier_id")


def merge_suppliers(cands: DataFrame, existing: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Candidates whose exact name no known supplier holds, numbered after the largest known id."""
    names = cands.select("supplier_name")
    held = lookup(existing.select("supplier_name"), names, "supplier_name", "left_semi", unique_facts=True).distinct()
    unknown = lookup(cands, held, "supplier_name", "left_anti", unique_facts=True)
    return number_suppliers(unknown, order_by, max_key(existing, "supplier_id") + 1)


def resolve_supplier_ids(accepted: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each accepted row's known supplier id by exact name, NULL when unknown."""
    ids = known_names(accepted.select("supplier_name").distinct(), suppliers)
    return lookup(accepted.select("row_id", "supplier_name"), ids, "supplier_name", "left", salt_by="row_id")


def duplicate_supplier_names(suppliers: DataFrame) -> DataFrame:
    """Names held by more than one supplier, with their ids ascending."""
    return (
        suppliers.groupBy("supplier_name")
        .agg(F.sort_array(F.collect_list("supplier_id")).alias("supplier_ids"), F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > 1)
    )


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, trimmed, inner white space collapsed to one space."""
    import unicodedata

    return names.map(lambda s: " ".join(unicodedata.normalize("NFKC", s).casefold().split()) if s is not None else None)


def supplier_name_variants(staging: DataFrame) -> DataFrame:
    """Spellings that differ only in case, white space or compatibility form.

    Rows are first counted per exact spelling (partial aggregation), so the
    Python normalisation runs once per distinct spelling, not per row.
    """
    spellings = (
        staging.where(F.col("supplier_name").isNotNull() & (F.col("supplier_name") != ""))
        .groupBy("supplier_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keyed = spellings.withColumn("name_key", name_key("supplier_name"))
    return (
        keyed.groupBy("name_key")
        .agg(F.sort_array(F.collect_list("supplier_name")).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.size("spellings") > 1)
    )


def discarded_supplier_attributes(accepted: DataFrame) -> DataFrame:
    """Accepted rows whose raw supplier details differ from those kept for their name."""
    kept = first_rows(accepted).select(
        "supplier_name", *[F.col(c).alias(f"kept_{c}") for c in RAW_ATTRIBUTES]
    )
    rows = accepted.select("row_id", "supplier_name", *RAW_ATTRIBUTES)
    joined = lookup(rows, kept, "supplier_name", salt_by="row_id")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"kept_{c}")), F.lit(c)) for c in RAW_ATTRIBUTES])
    )
    return joined.select("row_id", "supplier_name", differing.alias("differing")).where(F.size("differing") > 0)
