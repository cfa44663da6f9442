"""Keeping suppliers right after loads, which never change a known supplier.

* ``supplier_history`` lists every dated version of a supplier's details.
* ``refreshed_suppliers`` brings known suppliers up to date.
* ``merged_suppliers`` joins suppliers that are one name spelled differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.suppliers import ATTRIBUTES, RAW_ATTRIBUTES, name_key
from ordermill.schema import ORDERS, SUPPLIERS
from ordermill.session import materialize, shuffle_partitions

_SEGMENT = "_segment"
_ARRIVAL = ("received_at", "row_id")


def supplier_history(accepted: DataFrame) -> DataFrame:
    """Versions of each supplier's contact details in order of arrival.

    A missing value changes nothing: each detail holds its latest text.  A
    supplier may have a large share of all rows, so rows are cut into segments
    of arrival time, and windows run over one supplier's rows of one segment.
    What the segments hand on to later ones (details held, rows and versions so
    far) is one row per supplier and segment.
    """
    by_segment = ["supplier_name", _SEGMENT]
    rows = accepted.select("supplier_name", *_ARRIVAL, *RAW_ATTRIBUTES)
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *_ARRIVAL)
    cut = materialize(ranged.withColumn(_SEGMENT, F.spark_partition_id()), "supplier-arrivals")

    arrival = F.struct(*_ARRIVAL)
    segments = materialize(
        cut.groupBy(*by_segment).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.max_by(c, F.when(F.col(c).isNotNull(), arrival)).alias(c) for c in RAW_ATTRIBUTES],
        ),
        "supplier-segments",
    )
    order = Window.partitionBy("supplier_name").orderBy(_SEGMENT)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select(
        *by_segment,
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"carried_{c}") for c in RAW_ATTRIBUTES],
    )

    inside = Window.partitionBy(*by_segment).orderBy(*_ARRIVAL)

    def held(column: str, last_row: int) -> Column:
        latest = F.last(column, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, last_row))
        return F.coalesce(latest, F.col(f"carried_{column}"))

    placed = cut.join(carried, by_segment).select(
        *by_segment,
        "received_at",
        (F.col("rows_before") + F.row_number().over(inside)).alias("place"),
        *[held(c, Window.currentRow).alias(c) for c in RAW_ATTRIBUTES],
        *[held(c, -1).alias(f"before_{c}") for c in RAW_ATTRIBUTES],
    )
    changed = F.col("place") == 1
    for c in RAW_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"before_{c}"))
    starts = materialize(placed.where(changed).drop(*[f"before_{c}" for c in RAW_ATTRIBUTES]), "supplier-versions")

    begun = starts.groupBy(*by_segment).agg(
        F.count(F.lit(1)).alias("versions"), F.min(F.struct("place", "received_at")).alias("first_start")
    )
    later = order.rowsBetween(1, Window.unboundedFollowing)
    ends = (
        segments.select(*by_segment, "rows")
        .join(begun, by_segment, "left")
        .select(
            *by_segment,
            F.coalesce(F.sum("versions").over(earlier), F.lit(0)).alias("versions_before"),
            F.first("first_start", ignorenulls=True).over(later).alias("later_start"),
            F.sum("rows").over(Window.partitionBy("supplier_name")).alias("all_rows"),
        )
    )
    sequence = Window.partitionBy(*by_segment).orderBy("place")
    following = F.coalesce(F.lead(F.struct("place", "received_at")).over(sequence), F.col("later_start"))
    return (
        starts.join(ends, by_segment)
        .withColumn("version", F.col("versions_before") + F.row_number().over(sequence))
        .withColumn("next", following)
        .select(
            "supplier_name",
            "version",
            *RAW_ATTRIBUTES,
            F.col("received_at").alias("valid_from"),
            F.col("next.received_at").alias("valid_to"),
            (F.coalesce("next.place", F.col("all_rows") + 1) - F.col("place")).alias("staging_rows"),
        )
    )


def refreshed_suppliers(suppliers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Suppliers with the newest details that staging has for their exact name, and which columns ``changed``.

    Address, town and country are taken together, since they are parts of one
    text.  Details without a newer value stay.  A name that two suppliers hold
    says nothing about either, so both stay as they are.
    """
    sources = {
        "contact_name": {"contact_name": "supp_contact_name"},
        "place": {"address": "address", "town": "town", "country": "country"},
        "contact_number": {"contact_number": "supp_contact_number"},
        "email": {"email": "supp_email"},
    }

    def newest(columns: dict[str, str]) -> Column:
        values = F.struct(*[F.col(source).alias(name) for name, source in columns.items()])
        stated = F.coalesce(*columns.values()).isNotNull()
        return F.max_by(values, F.when(stated, F.struct(*_ARRIVAL)))

    found = accepted.groupBy("supplier_name").agg(*[newest(columns).alias(f"new_{name}") for name, columns in sources.items()])
    single = suppliers.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("holders")).where("holders = 1").select("supplier_name")
    usable = materialize(found.join(single, "supplier_name", "left_semi"), "newest-details")
    joined = lookup(suppliers, usable, "supplier_name", "left", unique_facts=True)
    after = {
        column: F.when(F.col(f"new_{name}").isNotNull(), F.col(f"new_{name}")[column]).otherwise(F.col(column))
        for name, columns in sources.items()
        for column in columns
    }
    changed = F.array_compact(F.array(*[F.when(~after[c].eqNullSafe(F.col(c)), F.lit(c)) for c in ATTRIBUTES]))
    return joined.select("supplier_id", "supplier_name", *[after[c].alias(c) for c in ATTRIBUTES], changed.alias("changed"))


def merged_suppliers(suppliers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Suppliers without repeated names, and the orders moved to those that stay.

    Names that differ only in case, white space or Unicode compatibility form
    are one supplier, the one with the lowest id; ``merged_ids`` lists the
    others.  Blank names are never merged.
    """
    keyed = suppliers.select("supplier_id", name_key("supplier_name").alias("name_key"))
    own = F.when(F.coalesce(F.col("name_key"), F.lit("")) == "", F.col("supplier_id"))
    groups = keyed.groupBy("name_key", own.alias("own")).agg(F.sort_array(F.collect_list("supplier_id")).alias("ids"))
    groups = materialize(
        groups.select(F.col("ids")[0].alias("supplier_id"), F.slice("ids", 2, F.greatest(F.size("ids") - 1, F.lit(0))).alias("merged_ids")),
        "supplier-groups",
    )
    moves = groups.select(F.col("supplier_id").alias("survivor"), F.explode("merged_ids").alias("supplier_id"))
    moved = lookup(orders, moves, "supplier_id", "left", salt_by="order_id").withColumn(
        "supplier_id", F.coalesce("survivor", "supplier_id")
    )
    kept = lookup(suppliers, groups, "supplier_id", unique_facts=True)
    return kept.select(*SUPPLIERS.fieldNames(), "merged_ids"), moved.select(*ORDERS.fieldNames())
