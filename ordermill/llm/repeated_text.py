"""Removal of long repeated passages, by sorting truncated suffixes bucket by bucket.

Every byte is removed that lies in a ``length``-byte string that also starts
elsewhere.  This needs the order of suffixes only as far as ``length`` bytes,
and only for suffixes that tie.  Which ones can tie is found first from a
sample: positions whose place modulo 273 is in a difference cover.  For any
two positions some distance below 273 leads from both into the sample, so two
equal strings hold two equal sampled strings at the same place.  Sampled
strings are sorted, one bucket of their hashes at a time, and those that occur
once drop out.  The suffixes that start shortly before a recurring sample are
then sorted in the same way by all their ``length`` bytes.

A bucket is one task's work; texts stay in blocks of a bucketed table, so only
hashes and places are shuffled.  Neighbouring suffixes share a few buckets, so
that their places pack well and most places inside a long repeat need not be
reported.  Strings that recur within a block are tied there; one of each is
sent to find its ties with other blocks, which keeps frequent passages small.
Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.words import mix
from ordermill.session import materialize, shuffle_partitions

LENGTH = 400
# Every number below 273 is the difference of two of these, modulo 273.
PERIOD = 273
COVER = (0, 1, 3, 7, 15, 31, 63, 90, 116, 127, 136, 181, 194, 204, 233, 238, 255)
# Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000
# Bytes of text per bucket of suffixes.
BUCKET_BYTES = 32_000_000
# Bytes of the short strings that choose a long string's buckets, and how many buckets those are.
SHORT, SPLIT = 32, 8
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position that has so many."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * power[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1])


def _places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of a block, its place in its text and the bytes left from it."""
    ends = np.cumsum(sizes)
    place = np.arange(int(ends[-1])) - np.repeat(ends - sizes, sizes)
    return place, np.repeat(sizes, sizes) - place


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from every place that has so many."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[: n - width + 1], from_left[width - 1 : n])


def _outermost(places: np.ndarray, reach: int) -> np.ndarray:
    """True for the first and last of the ascending places in every ``reach`` bytes.

    Strings of ``reach`` bytes that start at the other places cover nothing more.
    """
    edge = np.ones(len(places) + 1, bool)
    cell = places // reach
    edge[1:-1] = cell[1:] != cell[:-1]
    return edge[:-1] | edge[1:]


def _by_bucket(block: str, hashes: np.ndarray, places: np.ndarray, bucket: np.ndarray, reach: int) -> pd.DataFrame:
    """Hashes and the steps between their places in the block, one row per bucket.

    Every distinct string is sent once, so that other blocks find it.  Strings
    that recur inside the block are marked as tied, and of all their places
    those are sent that matter for what is covered.
    """
    _, first, string, copies = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    tied = copies[string] > 1
    sent = np.zeros(len(hashes), bool)
    sent[first] = True
    recurring = np.flatnonzero(tied)
    sent[recurring[_outermost(places[recurring], reach)]] = True
    hashes, places, tied, bucket = hashes[sent], places[sent], tied[sent], bucket[sent].astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    hashes, places, tied, bucket = hashes[order], places[order], tied[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    first = bucket[np.concatenate([[0], cuts])] if len(bucket) else []
    return pd.DataFrame(
        {
            "bucket": np.asarray(first, np.int64),
            "block": block,
            "hashes": [h.tobytes() for h in np.split(hashes, cuts)] if len(bucket) else [],
            "steps": [np.diff(p, prepend=0).astype("<u4").tobytes() for p in np.split(places, cuts)] if len(bucket) else [],
            "tied": [np.packbits(t).tobytes() for t in np.split(tied, cuts)] if len(bucket) else [],
        }
    )


_SUFFIXES = "bucket long, block string, hashes binary, steps binary, tied binary"


def _ties(suffixes: DataFrame, reach: int, purpose: str) -> DataFrame:
    """Places of strings that occur more than once, by block, as far as they matter for what is covered."""

    def recurring(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for h in rows["hashes"]])
        order = np.argsort(hashes)
        tied = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), bool)
        again[order[1:][tied]] = True
        again[order[:-1][tied]] = True
        blocks, found, end = [], [], 0
        for block, steps, in_block in zip(rows["block"], rows["steps"], rows["tied"]):
            places = np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.int64)
            end += len(places)
            known = np.unpackbits(np.frombuffer(in_block, np.uint8), count=len(places)).astype(bool)
            places = places[again[end - len(places) : end] | known]
            if len(places):
                blocks.append(block)
                found.append(places[_outermost(places, reach)].astype("<u4").tobytes())
        # Without a type, empty columns would count as numbers.
        return pd.DataFrame({"block": blocks, "places": found}, dtype=object)

    found = suffixes.groupBy("bucket").applyInPandas(recurring, "block string, places binary")
    # A block's places are bounded by its bytes.
    return materialize(found.groupBy("block").agg(F.collect_list("places").alias("places")), purpose)


def _covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """True for every byte within ``length`` bytes from a start."""
    change = np.zeros(size + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:size] > 0


def _joined(places) -> np.ndarray:
    return np.frombuffer(b"".join(places), "<u4").astype(np.int64) if places is not None else np.zeros(0, np.int64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """What is left of each text once repeated passages are gone, for every row of ``docs``.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256``.  Texts are UTF-8 bytes, null ones empty, and a passage
    never runs from one text into the next.  ``length`` must exceed 273.
    Equal texts are searched once; each copy then repeats the others.
    """
    spark = docs.sparkSession
    sample_length = length - PERIOD + 1
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("bytes"))
    keyed = materialize(rows.select("id", F.sha2("bytes", 256).alias("key"), F.length("bytes").cast("long").alias("n_bytes")), "keys")
    total = keyed.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    buckets = max(shuffle_partitions(spark), total // BUCKET_BYTES)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, data in zip(batch["key"], batch["bytes"]):
                if keys and size + len(data) > BLOCK_BYTES:
                    yield pd.DataFrame({"block": [uuid.uuid4().hex], "keys": [keys], "sizes": [[len(t) for t in texts]], "data": [b"".join(texts)]})
                    keys, texts, size = [], [], 0
                keys.append(key)
                texts.append(data)
                size += len(data)
        if keys:
            yield pd.DataFrame({"block": [uuid.uuid4().hex], "keys": [keys], "sizes": [[len(t) for t in texts]], "data": [b"".join(texts)]})

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampled = np.isin(np.arange(PERIOD), COVER)
        for batch in batches:
            for block, sizes, data, firsts in zip(batch["block"], batch["sizes"], batch["data"], batch["firsts"]):
                hashes = window_hashes(np.frombuffer(data, np.uint8), sample_length)
                place, left = _places(np.asarray(sizes))
                searched = np.repeat(np.isin(np.arange(len(sizes)), firsts), sizes)
                at = np.flatnonzero(searched & sampled[place % PERIOD] & (left >= sample_length))
                yield _by_bucket(block, hashes[at], at, (hashes[at] >> np.uint64(40)) % np.uint64(buckets), PERIOD)

    def tied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, sizes, data, places in zip(batch["block"], batch["sizes"], batch["data"], batch["places"]):
                size = len(data)
                # Starts at most 272 bytes before a recurring sample.
                before = _covered(size - 1 - _joined(places), size, PERIOD)[::-1]
                _, left = _places(np.asarray(sizes))
                at = np.flatnonzero(before & (left >= length))
                raw = np.frombuffer(data, np.uint8)
                hashes = window_hashes(raw, length)[at]
                # Neighbours mostly share their lowest short string, and so a few buckets.
                shared = mix(_lowest(window_hashes(raw, SHORT), length - SHORT + 1)[at])
                yield _by_bucket(block, hashes, at, ((shared >> np.uint64(8)) + hashes % np.uint64(SPLIT)) % np.uint64(buckets), length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, sizes, data, firsts, places in zip(*(batch[c] for c in ("keys", "sizes", "data", "firsts", "places"))):
                gone = _covered(_joined(places), len(data), length)
                raw, ends, out = np.frombuffer(data, np.uint8), np.cumsum(sizes), []
                for i in firsts:
                    mine = gone[ends[i] - sizes[i] : ends[i]]
                    runs = int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum())
                    kept = raw[ends[i] - sizes[i] : ends[i]][~mine].tobytes()
                    out.append((keys[i], int(mine.sum()), runs, hashlib.sha256(kept).hexdigest()))
                yield pd.DataFrame(out, columns=["key", "n_removed", "n_spans", "kept_sha256"])

    table = f"text_blocks_{uuid.uuid4().hex}"
    packed = rows.select(F.sha2("bytes", 256).alias("key"), "bytes").mapInPandas(pack, "block string, keys array<string>, sizes array<long>, data binary")
    packed.write.option("compression", "zstd").bucketBy(shuffle_partitions(spark), "block").saveAsTable(table)
    try:
        blocks = spark.table(table)
        # Of equal texts only one is searched, found by keys so that no text is shuffled.
        firsts = blocks.select("block", F.posexplode("keys").alias("at", "key")).groupBy("key").agg(F.min(F.struct("block", "at")).alias("first"))
        firsts = materialize(firsts.groupBy("first.block").agg(F.collect_list("first.at").alias("firsts")), "distinct-texts")
        searched = blocks.join(firsts, "block")
        samples = _ties(searched.select("block", "sizes", "data", "firsts").mapInPandas(sample, _SUFFIXES), PERIOD, "recurring-samples")
        starts = _ties(blocks.join(samples, "block").select("block", "sizes", "data", "places").mapInPandas(tied, _SUFFIXES), length, "recurring-starts")
        whole = searched.join(starts, "block", "left").select("keys", "sizes", "data", "firsts", "places")
        results = materialize(whole.mapInPandas(cut, "key string, n_removed long, n_spans long, kept_sha256 string"), "kept-texts")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    copies = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    results = results.join(copies, "key")
    all_gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return keyed.join(results, "key").select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.when(all_gone, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(all_gone, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(all_gone, F.sha2(F.lit(b""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
    )
