"""Secrets in texts, by pattern and by character models, in native Spark SQL.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  A pair of character Markov models finds the rest: one of
random strings, one of ordinary identifiers, both counted from labelled
samples.  A long string without spaces counts as a secret when it is likelier,
by its log-likelihood ratio per character, under the model of random strings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import once

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
ASSIGNED_CHARS = 8
# Strings the models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
# Characters told apart; all others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Weight of a character's own frequency, in occurrences of the one before it.
BACKOFF = 5.0
# Log-likelihood ratio per character from which a string counts as random.
RANDOM_FROM = 0.5


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """(start, kind, end) of each match in code points, from the lengths of the matches and of the text between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def locate(matches: Column) -> Column:
        between = F.split(text, pattern, -1)

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["between"])
            end = start + F.length(pair["match"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            kept = F.array(span) if keep is None else F.when(keep(pair["match"]), F.array(span)).otherwise(none)
            return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

        pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("between"), matches.alias("match"))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(none)

    return once(found, locate)


def pattern_spans(text: Column) -> Column:
    """Spans that the three patterns find, in order of start."""
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= ASSIGNED_CHARS
    return F.array_sort(
        F.concat(_spans(text, ASSIGNED, 0, long_enough), _spans(text, ACCESS_KEY, 1), _spans(text, HEXADECIMAL, 2))
    )


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value`` and ``secret`` from all documents: what the patterns find, and ordinary identifiers."""
    sample = docs.select(F.col(text_col).alias("text"))
    secret = F.concat(
        F.filter(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(2)), lambda v: F.length(v) >= ASSIGNED_CHARS),
        F.regexp_extract_all("text", F.lit(ACCESS_KEY), F.lit(0)),
        F.regexp_extract_all("text", F.lit(HEXADECIMAL), F.lit(0)),
    )
    ordinary = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{6,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    both = F.concat(
        F.transform(secret, lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))),
        F.transform(ordinary, lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret"))),
    )
    return sample.select(F.explode_outer(both).alias("sample")).where(F.col("sample").isNotNull()).select("sample.*")


def _symbol(char: Column) -> Column:
    """Place of a character in the alphabet, 0 for any other."""
    return F.instr(F.lit(ALPHABET), char)


def transition_ratios(samples: DataFrame) -> Column:
    """A constant array with the log ratio of each transition's chances in random and ordinary strings.

    It has one number per pair of symbols, so it passes the driver whole.
    Equal strings are counted first and taken apart once.
    """
    n = len(ALPHABET) + 1
    places = F.sequence(F.lit(1), F.length("value") - 1)
    counts = (
        samples.where(F.length("value") > 1)
        .groupBy("secret", "value").agg(F.count(F.lit(1)).alias("n"))
        .select("secret", "n", F.explode(F.transform(places, lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
        .groupBy("secret", "pair").agg(F.sum("n").alias("count"))
        .select("secret", _symbol(F.substring("pair", 1, 1)).alias("a"), _symbol(F.substring("pair", 2, 1)).alias("b"), "count")
        .groupBy("secret", "a", "b").agg(F.sum("count").alias("count"))
        .collect()
    )
    seen = {(r["secret"], r["a"], r["b"]): r["count"] for r in counts}
    rows = {(s, a): sum(seen.get((s, a, b), 0) for b in range(n)) for s in (True, False) for a in range(n)}
    single = {(s, b): sum(seen.get((s, a, b), 0) for a in range(n)) for s in (True, False) for b in range(n)}
    total = {s: sum(rows[s, a] for a in range(n)) for s in (True, False)}

    def chance(s: bool, a: int, b: int) -> float:
        """Rare first characters lean on how common the second one is."""
        alone = (single[s, b] + 1) / (total[s] + n)
        return (seen.get((s, a, b), 0) + BACKOFF * alone) / (rows[s, a] + BACKOFF)

    ratios = [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(n) for b in range(n)]
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")


def scan_secrets(docs: DataFrame, samples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets of every row: ``base`` by pattern, ``spans`` with those of the models added.

    A span is (start, kind, end) in code points, end exclusive; ``kind``
    indexes ``KINDS``.  A string that overlaps a pattern's span is left to the
    pattern.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ratios, n = transition_ratios(samples), len(ALPHABET) + 1

    def random(value: Column) -> Column:
        def step(i: Column) -> Column:
            a, b = (_symbol(F.substring(value, i + k, F.lit(1))) for k in (0, 1))
            return F.get(ratios, a * n + b)

        places = F.sequence(F.lit(1), F.length(value) - 1)
        return F.aggregate(places, F.lit(0.0), lambda total, i: total + step(i)) >= RANDOM_FROM * (F.length(value) - 1)

    found = docs.select(F.col(id_col).alias("id"), pattern_spans(text).alias("base"), _spans(text, CANDIDATE, 3, random).alias("more"))
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (m["start"] < b["end"]) & (b["start"] < m["end"])))
    return found.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", free)).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")
