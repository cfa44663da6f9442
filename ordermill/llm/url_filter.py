"""URL filter: host and path rules first, character language models for the rest, in native Spark SQL.

URLs that a rule settles are the labelled examples.  From them two smoothed
character models are counted, one of accepted and one of rejected URLs.  Their
order varies: the chance of a character given the two before it leans on the
chance given one, and that on the chance given none, the more so the rarer the
context is.  A URL that no rule settles is judged by the difference of its
log-likelihoods per character.  The threshold is calibrated on labelled URLs
that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import materialize

# Characters told apart; all others count as one more.  A model therefore has
# at most (len + 2) ** 3 rows, whatever the input, and may be broadcast.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./:-_?=&%#~+"
# Weight of the shorter context, in occurrences.
BACKOFF = 2.0
# One labelled URL in this many is kept back for the threshold.
HELD_BACK = 4
# Width of the score bins among which the threshold is chosen.
BIN = 0.01
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    checks = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        checks.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*checks)


def _trigrams(urls: DataFrame) -> DataFrame:
    """Each character of a URL with the two before it; ``^`` stands before the start."""
    plain = F.regexp_replace(F.lower("url"), "[^" + ALPHABET.replace("-", "\\-") + "]", "@")
    padded = F.concat(F.lit("^^"), plain)
    grams = F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3)))
    return urls.where(F.length("url") > 0).withColumn("gram", F.explode(grams)).drop("url")


def _log_ratios(labelled: DataFrame) -> DataFrame:
    """For every possible trigram, the log ratio of its smoothed chances in allowed and blocked URLs."""
    kinds = ("allow", "block")
    counts = materialize(
        _trigrams(labelled).groupBy("gram").agg(*[F.count_if(F.col("verdict") == k).cast("double").alias(k) for k in kinds]),
        "url-trigrams",
    )

    def characters(more: str) -> Column:
        return F.explode(F.filter(F.split(F.lit(ALPHABET + more), ""), lambda c: c != ""))

    every = (
        labelled.sparkSession.range(1)
        .select(characters("@^").alias("first"))
        .select("first", characters("@^").alias("near"))
        .select("*", characters("@").alias("last"))
        .select("near", "last", F.concat("near", "last").alias("pair"), F.concat("first", "near").alias("before"), F.concat("first", "near", "last").alias("gram"))
    )

    def with_counts(df: DataFrame, name: str, start: int, length: int) -> DataFrame:
        key = F.substring("gram", start, length).alias(name)
        found = counts.groupBy(key).agg(*[F.sum(k).alias(f"{name}_{k}") for k in kinds])
        return df.join(F.broadcast(found), name, "left")

    joined = with_counts(with_counts(with_counts(every, "before", 1, 2), "pair", 2, 2), "near", 2, 1)
    joined = with_counts(with_counts(joined, "last", 3, 1), "gram", 1, 3)
    totals = {k: counts.agg(F.sum(k)).scalar() for k in kinds}

    def chance(kind: str) -> Column:
        p = F.lit(1.0 / (len(ALPHABET) + 1))
        steps = [(f"last_{kind}", totals[kind]), (f"pair_{kind}", F.col(f"near_{kind}")), (f"gram_{kind}", F.col(f"before_{kind}"))]
        for seen, among in steps:
            p = (F.coalesce(F.col(seen), F.lit(0.0)) + BACKOFF * p) / (F.coalesce(among, F.lit(0.0)) + BACKOFF)
        return p

    return materialize(joined.select("gram", F.log(chance("allow") / chance("block")).alias("ratio")), "url-ratios")


def _scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Mean log ratio per character of each distinct URL."""
    return _trigrams(urls.select("url", F.col("url").alias("scored"))).join(F.broadcast(ratios), "gram").groupBy("scored").agg(F.avg("ratio").alias("score"))


def _threshold(scored: DataFrame) -> Column:
    """The score that best separates held-back allowed and blocked URLs, both kinds weighing alike."""
    bins = scored.groupBy(F.floor(F.col("score") / BIN).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    # One row per score bin; scores are bounded by the smoothing.
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    lost = F.coalesce(F.sum("allowed").over(below), F.lit(0)) / F.greatest(F.sum("allowed").over(whole), F.lit(1))
    let_in = 1 - F.coalesce(F.sum("blocked").over(below), F.lit(0)) / F.greatest(F.sum("blocked").over(whole), F.lit(1))
    best = bins.select((lost + let_in).alias("error"), F.abs("bin").alias("far"), "bin").agg(F.min(F.struct("error", "far", "bin")).alias("best"))
    return F.coalesce(best.select(F.col("best.bin") * F.lit(BIN)).scalar(), F.lit(0.0))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, rule, verdict and score of the URL of every row of ``pages``.

    ``rules`` are pairs such as ``("example.com/en/", "block")``: they fit the
    host, all its subdomains and every path that starts alike; the longest
    wins.  Null and empty URLs have no score and are allowed, as is every URL
    when no rule settles any.  Ids are passed on as they are.
    """
    url = F.col(url_col)
    rows = (
        pages.select(F.col(id_col).alias("id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
        .withColumn("found", _by_rule(F.col("host"), F.col("path"), rules))
    )
    distinct = materialize(rows.where(F.col("url").isNotNull()).select("url", F.col("found.verdict").alias("verdict")).distinct(), "urls")
    labelled = distinct.where(F.col("verdict").isNotNull())
    held_back = F.pmod(F.xxhash64("url"), F.lit(HELD_BACK)) == 0
    ratios = _log_ratios(labelled.where(~held_back))
    scores = materialize(_scores(distinct, ratios), "url-scores")
    threshold = _threshold(labelled.where(held_back).join(scores, F.col("url") == F.col("scored")))
    by_model = F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")
    return (
        rows.join(scores, F.col("url") == F.col("scored"), "left")
        .withColumn("threshold", threshold)
        .select(
            F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", by_model).alias("verdict"), "score",
        )
    )
