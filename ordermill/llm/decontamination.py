"""Benchmark items inside longer documents, found by a size-partitioned MinHash search in native Spark SQL.

An item counts as contained when a document holds at least ``containment`` of
its distinct five-word shingles.  Items are partitioned by their number of
shingles.  The MinHash signature of an item is its lowest shingle hashes, one
more than an item of its partition may miss, so a document that contains the
item always shares at least one of them: the search loses nothing, however
long the document.  Documents are joined with the signatures alone; only for
the pairs found are the item's other shingles counted in the document.

Most shingles of a corpus are in no item.  A filter of fixed size, built from
the items' shingles, drops them inside the row, before anything is shuffled;
a larger benchmark only lets more of them through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import once
from ordermill.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Bytes of the filter over the items' shingles, whatever the input.  Each holds seven
# slots, since only ASCII characters are read back as numbers.
FILTER_BYTES_LOG2 = 16
FILTER_BYTES = 1 << FILTER_BYTES_LOG2
FILTER_SLOTS = 7 * FILTER_BYTES


def _words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{M}\\p{N}]+"), lambda w: w != "")


def _hash_at(words: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(words, i + n) for n in range(SHINGLE_WORDS)])


def _starts(words: Column) -> Column:
    """Positions at which a shingle starts; none in a text of fewer words than a shingle has."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _shingles(words: Column, starts: Column) -> Column:
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")))


def _item_shingles(items: DataFrame, containment: float) -> DataFrame:
    """The shingles of each distinct set of them, with the set's size and whether its signature holds them."""
    distinct = (
        items.dropDuplicates(["set"])
        .withColumn("n_shingles", F.size("shingles"))
        .withColumn("partition_size", F.pow(F.lit(2), F.ceil(F.log2("n_shingles"))))
        .withColumn("signature", F.floor(F.col("partition_size") * F.lit(1 - containment) + F.lit(1e-9)) + 1)
    )
    by_hash = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("hash"), s.alias("shingle"))))
    return distinct.select("set", "n_shingles", "signature", F.posexplode(by_hash).alias("place", "entry")).select(
        "set", "n_shingles", "entry.shingle", (F.col("place") < F.col("signature")).alias("in_signature")
    )


def _slot(words: Column, i: Column) -> Column:
    return F.pmod(_hash_at(words, i), F.lit(FILTER_SLOTS)).cast("int")


def _filter_bytes(item_shingles: DataFrame) -> Column:
    """A constant of ``FILTER_BYTES`` bytes with the bit of every shingle's slot set.

    It passes the driver once, as at most ``FILTER_SLOTS`` small numbers.  The
    bits are packed because Spark prints constants in full into every
    description of a plan, and keeps those in the driver's memory.
    """
    packed = bytearray(FILTER_BYTES)
    for row in item_shingles.select(_slot(F.split("shingle", " "), F.lit(0)).alias("slot")).distinct().collect():
        bit, place = divmod(row["slot"], FILTER_BYTES)
        packed[place] |= 1 << bit
    return F.lit(packed)


def _is_set(packed: Column, slot: Column) -> Column:
    """Whether the filter has the slot's bit set."""
    byte = F.substring(packed, slot % FILTER_BYTES + 1, F.lit(1))
    return F.getbit(F.ascii(byte.cast("string")), F.shiftright(slot, FILTER_BYTES_LOG2)) == 1


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and an item it contains, with the exact share of the item's shingles found.

    Items with the same shingles are searched once and all reported.  Items
    without an id are left out.  Null texts and texts of fewer than five
    words have no shingle, contain nothing and are contained nowhere.
    Documents that share an id are judged as one.
    """
    shingled = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), once(_words(F.col(item_text_col)), lambda words: _shingles(words, _starts(words))).alias("shingles")
    )
    named = F.sha2(F.to_json(F.array_sort("shingles")), 256).alias("set")
    known = materialize(shingled.where(F.size("shingles") > 0).select("*", named), "items")
    wanted = materialize(_item_shingles(known, containment), "item-shingles")
    taken = _filter_bytes(wanted)

    def maybe_wanted(words: Column):
        return lambda i: once(_slot(words, i), lambda slot: _is_set(taken, slot))

    def possible(words: Column) -> Column:
        return _shingles(words, F.filter(_starts(words), maybe_wanted(words)))

    # explode_outer, since a filter for explode would be pushed down and split every text twice.
    found = materialize(
        docs.select(F.col(id_col).alias("id"), F.explode_outer(once(_words(F.col(text_col)), possible)).alias("shingle"))
        .where(F.col("shingle").isNotNull())
        .distinct(),
        "document-shingles",
    )
    candidates = found.join(wanted.where("in_signature").select("shingle", "set"), "shingle").select("id", "set").distinct()
    return (
        candidates.join(wanted.drop("in_signature"), "set")
        .join(found, ["id", "shingle"])
        .groupBy("id", "set", "n_shingles")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") >= F.col("n_shingles") * F.lit(containment) - F.lit(1e-9))
        .join(known.select("set", "item"), "set")
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_col),
            "n_shingles",
            (F.col("n_found") / F.col("n_shingles")).alias("containment"),
        )
    )


def without_contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item, with their own columns."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    boxed = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    narrow = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    leaks = contained_items(narrow, items, id_col="doc", **options).select("doc").distinct()
    return boxed.join(leaks, "doc", "left_anti").select("row.*")
