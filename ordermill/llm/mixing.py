"""Mixing sources to target weights by systematic sampling, in native Spark SQL.

Sources share a total number of words by weight.  No source gives more than
``max_repeats`` times its own size; what such a source cannot use goes to the
others by weight.  Within a source every document has the same expected number
of copies.  The expected copies are summed along the documents in order of
size, one random offset per source is added, and a document is taken once for
every whole number that its stretch of the sum crosses.  Going by size keeps
the words taken near the target.  Of ``OFFSETS`` random offsets the one whose
words come nearest the target is used; offsets depend only on the source and
the seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.keys import dense_ids

OFFSETS = 64
_WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``source``, ``source_size``, ``first`` (rows of earlier sources) and ``target`` per source.

    Sources in code-point order, null last, take the weights in turn.  Raising
    one common level, every source gets its weight times the level until it
    reaches its cap; the level at which all is shared out follows from running
    sums over the sources in the order in which they reach their caps.  The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("first", F.sum("rows").over(by_name) - F.col("rows"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    remaining = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = named.withColumn("place", F.row_number().over(by_cap)).withColumn("level", (F.col("total") - ahead) / remaining)
    below_cap = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("place", "level"))
    return (
        levels.withColumn("common", F.min(below_cap).over(everything)["level"])
        .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "first", "target")
    )


def _copies(offset: Column) -> Column:
    """Whole numbers crossed by a document's stretch of the summed expected copies."""
    before, after = (F.col("place") - 1) * F.col("expected"), F.col("place") * F.col("expected")
    return (F.floor(after + offset) - F.floor(before + offset)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 17,
    keys: Sequence[str] = ("doc_id",),
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``keys``, its size in words, its source's size and target, and its copies.

    Null texts have size 0; a null source is a source of its own; repeated
    rows are sampled as separate documents.  Texts are only counted, never
    shuffled, and a source of any size is ranked over all tasks.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        F.struct(*[F.col(k) for k in keys]).alias("key"), F.col(source_col).alias("source"), word_count(text_col).alias("size")
    ).withColumn("shuffled", F.xxhash64("key", F.lit(seed)))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("shuffled"), F.col("key")]
    ranked = dense_ids(sizes, order, "rank")
    targets = source_targets(ranked.select("source", "size"), weights, share, max_repeats)
    placed = (
        ranked.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("place", F.col("rank") - F.col("first"))
        .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    )

    def offset(n: int) -> Column:
        return F.pmod(F.xxhash64(F.col("source"), F.lit(seed + n)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    misses = placed.groupBy("its_source").agg(
        *[F.abs(F.sum(_copies(offset(n)) * F.col("size")) - F.first("target")).alias(f"miss_{n}") for n in range(OFFSETS)]
    )
    nearest = F.array_min(F.array(*[F.struct(F.col(f"miss_{n}").alias("miss"), offset(n).alias("offset")) for n in range(OFFSETS)]))
    chosen = misses.withColumn("source", F.col("its_source")).select(
        F.col("its_source").alias("chosen_source"), nearest["offset"].alias("offset")
    )
    return placed.join(chosen, F.col("source").eqNullSafe(F.col("chosen_source"))).select(
        "key.*", "size", "source_size", "target", _copies(F.col("offset")).alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with their own columns.

    Rows alike in id, source and text are given the same number of copies.
    """
    id_col, source_col, text_col = (options.pop(k, d) for k, d in (("id_col", "doc_id"), ("source_col", "source"), ("text_col", "text")))
    key = F.struct(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text")
    )
    boxed = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    narrow = docs.select(key.alias("doc"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    copies = mix_sources(narrow, keys=["doc"], **options).groupBy("doc").agg(F.min("copies").alias("copies"))
    return (
        boxed.join(copies.where("copies > 0"), "doc")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
