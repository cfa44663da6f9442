"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every weight has its own learning
rate, which falls as the feature recurs, and an L1 penalty keeps most weights
at exactly zero, so the model stays small enough to send to every task.
Features are words, pairs of neighbours and pairs with one word left out, as
far as a text holds them at all.  Only the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tokenizer import slices
from ordermill.llm.words import mix, word_hashes

# Features share this many weights, which bounds the model.
WEIGHTS = 1 << 20
# Labelled documents the model is fitted on, about; more are sampled down to it.
TRAINING_DOCUMENTS = 12_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1
# A toxic document counts as this many others, since it is rarer.
TOXIC_WEIGHT = 3.0


def features(texts: list[str]) -> list[np.ndarray]:
    """Distinct feature numbers of each text."""
    out = []
    hashes, sizes = word_hashes(texts)
    step = np.uint64(0x9E3779B97F4A7C15)
    neighbours = mix(hashes[:-1] * step + hashes[1:])
    skips = mix(hashes[:-2] * step + hashes[2:] + np.uint64(1))
    top = np.uint64(WEIGHTS - 1)
    ends = np.cumsum(sizes)
    for a, b in zip(ends - sizes, ends):
        found = np.concatenate([mix(hashes[a:b]), neighbours[a : max(a, b - 1)], skips[a : max(a, b - 2)]]) % top
        out.append(found.astype(np.int64) + 1)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that are not zero; number 0 is the constant term."""

    places: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is toxic; a null text scores as an empty one."""
        places, weights = self.places, self.weights

        @F.pandas_udf("double")
        def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            dense = np.zeros(WEIGHTS + 1)
            dense[places] = weights
            for batch in batches:
                texts = batch.fillna("").tolist()
                sums = [_margin(dense, f) for a, b in slices(texts, 1_000_000) for f in features(texts[a:b])]
                yield pd.Series(1 / (1 + np.exp(-np.array(sums, float))))

        return chance(text)


def _margin(dense: np.ndarray, found: np.ndarray) -> float:
    """Sum of the weights of a text's distinct features."""
    held = found[dense[found] != 0]
    return float(np.clip(dense[0] + dense[np.unique(held)].sum(), -30, 30))


def _fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    rows = [np.concatenate([[0], np.unique(r)]) for r in rows]
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at = rows[i]
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            penalty = np.full(len(at), L1)
            penalty[0] = 0
            w = np.where(np.abs(zi) > penalty, (np.sign(zi) * penalty - zi) / ((BETA + root) / ALPHA + L2), 0.0)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            g *= TOXIC_WEIGHT if labels[i] else 1.0
            z[at] = zi + g - (np.sqrt(ni + g * g) - root) / ALPHA * w
            n[at] = ni + g * g
    penalty = np.full(WEIGHTS + 1, L1)
    penalty[0] = 0
    w = np.where(np.abs(z) > penalty, (np.sign(z) * penalty - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)
    places = np.flatnonzero(w)
    return places, w[places]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit the model on about ``documents`` of the labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 are left out.  Without labels every text scores
    one half.  Training is sequential, so it runs in one task over the features
    of the sample; only that bounded sample's texts leave the scan.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    share = min(1.0, documents / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["id"])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            found = [np.unique(f).astype("<u4").tobytes() for a, b in slices(texts, 1_000_000) for f in features(texts[a:b])]
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "features": found})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "label": [], "features": []}), *batches]).sort_values(["id", "features"])
        places, weights = _fit([np.frombuffer(f, "<u4").astype(np.int64) for f in rows["features"]], rows["label"].to_numpy(float))
        yield pd.DataFrame({"place": places, "weight": weights})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = (
        texts.join(F.broadcast(sample), "id")  # the sample's ids are bounded by ``documents``
        .mapInPandas(describe, "id string, label int, features binary")
        .repartition(1)
        .mapInPandas(fit, "place long, weight double")
        .toPandas()
    )
    return ToxicityModel(model["place"].to_numpy(np.int64), model["weight"].to_numpy(float))
