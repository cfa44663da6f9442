"""Near-duplicate documents by weighted MinHash signatures made of darts.

A document is a weighted set: its five-word shingles, each weighing as often
as it occurs.  Every unit of weight is a region into which darts are thrown at
random ranks that depend only on the shingle and the unit, so equal regions of
two documents hold equal darts.  Each dart also has one of the signature's
coordinates, and the earliest dart of a coordinate becomes its value.  Only
darts up to a rank that fits the document's total weight are thrown, about the
same number for a short and a long text; the few documents left with an empty
coordinate are thrown at again up to a later rank.  Two documents agree in a
coordinate with a chance equal to their weighted Jaccard similarity.

Bands of coordinates are then joined.  Documents with equal words are first
reduced to one.  In a bucket every document is paired with the first one, and
pairs are verified on the whole texts, which settles copies of one original.
Where documents of different groups are left in a bucket, as among the many
texts of one template, the buckets that share documents form a family, and
every two documents of a family are compared.  A family is cut into parts of
bounded size, each two parts meet in one task, and shared shingles are counted
for all their documents at once, so pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.llm.tokenizer import slices
from ordermill.llm.words import mix, shingle_hashes, word_hashes
from ordermill.operators.joins import lookup
from ordermill.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair shares no band with a chance of 0.00007.
BANDS, ROWS = 24, 5
# Bytes of text of one part of a family, and documents of one.
PART_BYTES, PART_DOCS = 8_000_000, 1024
# Bytes of text that meet in one task, about.
TASK_BYTES = 16_000_000
_TO_UNIT = 2.0**-53


def weighted_units(shingles: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One hash per unit of weight: the n-th occurrence of a shingle in its text gets the n-th region."""
    order = np.lexsort((shingles, text))
    s, t = shingles[order], text[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (t[1:] != t[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))
    units = np.empty(len(s), np.uint64)
    units[order] = mix(s + (np.arange(len(s)) - first).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return units


def dart_signatures(units: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates, one row per text; zeros for a text without units."""
    signature = np.zeros(texts * size, np.uint64)
    weight = np.bincount(text, minlength=texts)
    reach = size * (np.log(size) + 2) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[text]
        region, owner = units[mine], text[mine]
        rank = np.zeros(len(region))
        earliest = np.full(texts * size, np.inf)
        thrown = 0
        while len(region):
            thrown += 1
            dart = mix(region + np.uint64(thrown * 0x9E3779B97F4A7C15 % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * _TO_UNIT)
            near = rank < reach[owner]
            region, owner, rank, dart = region[near], owner[near], rank[near], dart[near]
            name = mix(dart)
            slot = owner * size + (name % np.uint64(size)).astype(np.int64)
            order = np.argsort(-rank, kind="stable")
            order = order[rank[order] < earliest[slot[order]]]
            # Of several darts in a slot the last one written, the earliest, stays.
            earliest[slot[order]] = rank[order]
            signature[slot[order]] = name[order]
        missing = np.isinf(earliest.reshape(texts, size)).any(axis=1)
        open_texts &= missing
        reach[open_texts] *= 2
    return signature.reshape(texts, size)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for a, b in slices(texts, 1_000_000):
            hashes, sizes = word_hashes(texts[a:b])
            shingles, text = shingle_hashes(hashes, sizes, SHINGLE_WORDS)
            found = dart_signatures(weighted_units(shingles, text), text, b - a, BANDS * ROWS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (b - a, 1))
            for row in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + found[:, row::ROWS])
            ends = np.cumsum(sizes)
            same = [xxhash.xxh3_128_digest(hashes[e - n : e].tobytes()) if n else None for e, n in zip(ends, sizes)]
            yield pd.DataFrame({"id": batch["id"].iloc[a:b].to_numpy(), "words": same, "bands": list(bands.view(np.int64))})


def _weights(text: str) -> tuple[np.ndarray, int]:
    hashes, sizes = word_hashes([text])
    shingles, owner = shingle_hashes(hashes, sizes, SHINGLE_WORDS)
    return np.sort(weighted_units(shingles, owner)), len(shingles)


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted Jaccard similarity of each pair; equal hubs in a row are read once."""
    hub_text, hub = None, (np.zeros(0, np.uint64), 0)
    for batch in batches:
        keep = []
        for text, other in zip(batch["a_text"], batch["b_text"]):
            if other != hub_text:
                hub_text, hub = other, _weights(other)
            mine = _weights(text)
            both = len(np.intersect1d(mine[0], hub[0], assume_unique=True))
            keep.append(both >= SIMILARITY * (mine[1] + hub[1] - both) - 1e-9)
        yield batch.loc[keep, ["a", "b"]]


def _mixed(buckets: DataFrame) -> DataFrame:
    """The rows of buckets that hold several classes, with the smallest id of their bucket."""
    mixed = (
        buckets.groupBy("bucket")
        .agg(F.min("id").alias("first"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low <> high")
    )
    return buckets.join(mixed, "bucket").select("id", "bucket", "class", "first")


def similar_groups(texts: list[str], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join each text to its group, from all similar pairs across parts, or within the only part."""
    hashes, sizes = word_hashes(texts)
    shingles, text = shingle_hashes(hashes, sizes, SHINGLE_WORDS)
    weight = np.bincount(text, minlength=len(texts))
    _, unit, holders = np.unique(weighted_units(shingles, text), return_inverse=True, return_counts=True)
    shared = holders[unit] > 1
    # A text that shares too little with all others together is like none of them.
    able = np.bincount(text[shared], minlength=len(texts)) >= SIMILARITY * weight - 1e-9
    held = shared & able[text]
    rows, row = np.unique(text[held], return_inverse=True)
    _, column = np.unique(unit[held], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(rows), len(rows)), np.float32)
    width = max(1, 4_000_000 // max(1, len(rows)))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + width + 1, width)) if len(column) else []
    for n, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        has = np.zeros((len(rows), width), np.float32)
        has[row[start:end], column[start:end] - n * width] = 1
        both += has @ has.T
    heavy, part = weight[rows], parts[rows]
    a, b = np.nonzero(both >= SIMILARITY * (heavy[:, None] + heavy - both) - 1e-6)
    counted = (a < b) & ((part[a] != part[b]) | (len(np.unique(parts)) == 1))
    a, b = a[counted], b[counted]
    group, before = np.arange(len(rows)), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    joined = np.flatnonzero(group != np.arange(len(rows)))
    return rows[joined], rows[group[joined]]


def _family_links(rest: DataFrame, texts: DataFrame, id_type: str) -> DataFrame:
    """Links between the documents left in mixed buckets, each family of buckets compared in full."""
    families = materialize(connected_components(rest.select(F.col("id").alias("a"), F.col("first").alias("b"))), "families")
    sized = families.join(texts.select(F.col("id").alias("node"), F.octet_length("text").alias("bytes")), "node")
    parts = F.greatest(F.ceil(F.sum("bytes") / PART_BYTES), F.ceil(F.count(F.lit(1)) / PART_DOCS))
    cut = materialize(sized.groupBy("component").agg(parts.alias("parts"), F.sum("bytes").alias("bytes")), "family-sizes")
    total = cut.agg(F.coalesce(F.sum(F.col("bytes") * F.col("parts")), F.lit(0))).first()[0]
    dealt = lookup(families, cut.select("component", "parts"), "component", salt_by="node")
    meeting = (
        dealt.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(1 + total // TASK_BYTES)))
    )
    met = meeting.select("node", F.xxhash64("component").alias("family"), "part", "low", "high", "task").join(
        texts.select(F.col("id").alias("node"), "text"), "node"
    )

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = [task.iloc[:0][["node", "node"]].set_axis(["a", "b"], axis=1)]
        for (_, low, high), docs in task.groupby(["family", "low", "high"], sort=False):
            if low == high or docs["part"].nunique() == 2:
                a, b = similar_groups(docs["text"].tolist(), docs["part"].to_numpy())
                found.append(pd.DataFrame({"a": docs["node"].iloc[a].to_numpy(), "b": docs["node"].iloc[b].to_numpy()}))
        return pd.concat(found)

    return materialize(met.groupBy("task").applyInPandas(compare, f"a {id_type}, b {id_type}"), "family-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (smallest id of its group) and ``n_links``.

    ``n_links`` counts the verified links of the document's words to different
    ones; documents already known to be in one group are not compared, so it is
    not the number of all similar documents.  Texts with equal words are always
    one class.  Null texts and texts without words are a class each, keeping
    their id.  Null ids come back with a null class.  ``id_col`` may be any
    sortable column, struct columns too, and names one text: where an id may
    occur with different texts, add a hash of the text to it, as
    ``one_of_each`` does.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    signed = materialize(rows.mapInPandas(_sign, f"id {id_type}, words binary, bands array<long>"), "signatures")
    known = signed.where("words is not null and id is not null")
    distinct = materialize(known.groupBy("words").agg(F.min(F.struct("id", "bands")).alias("one")).select("words", "one.*"), "distinct")
    spread = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = materialize(spread.join(shared, "bucket"), "buckets")
    involved = buckets.select("id").distinct()
    texts = materialize(
        rows.join(involved, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")), "texts"
    )
    # Every document of a bucket meets the bucket's first one.
    first = buckets.groupBy("bucket").agg(F.min("id").alias("b"))
    pairs = buckets.join(first, "bucket").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    compared = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
    )
    links = materialize(compared.mapInPandas(_similar, f"a {id_type}, b {id_type}"), "similar")
    classes = materialize(connected_components(links), "classes")
    others = buckets.join(first, "bucket").where("id <> b").select("id", "bucket")
    by_class = others.join(classes.withColumnRenamed("node", "id"), "id", "left")
    rest = materialize(_mixed(by_class.select("id", "bucket", F.coalesce("component", "id").alias("class"))), "mixed-buckets")
    if not rest.isEmpty():
        links = links.union(_family_links(rest, texts, id_type))
        classes = connected_components(links)
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    by_words = (
        distinct.select("words", F.col("id").alias("node"))
        .join(classes, "node", "left")
        .join(ends, "node", "left")
        .select("words", F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    return signed.select("id", "words").join(by_words, "words", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per group of near duplicates, with its own columns.

    The row with the smallest id stays; rows with a null id are kept apart by
    their text, and of rows alike in id and text one stays.  Rows without
    words all stay.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    stand_in = F.lit("" if kind == "string" else 0).cast(kind)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.coalesce(id_col, stand_in).alias("id"), F.xxhash64(text_col).alias("text"))
    boxed = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    narrow = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    judged = near_duplicates(narrow, id_col="doc").groupBy("doc").agg(F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    judged = materialize(judged.where("doc <> class_id or n > 1"), "surplus")
    rest = boxed.join(judged.where("doc <> class_id"), "doc", "left_anti")
    # Repeated rows are rare: only they are grouped.
    repeated = judged.where("doc = class_id").select("doc")
    once = rest.join(repeated, "doc", "left_semi").groupBy("doc").agg(F.first("row").alias("row"))
    return rest.join(repeated, "doc", "left_anti").select("row.*").union(once.select("row.*"))
