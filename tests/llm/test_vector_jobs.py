"""Vector codes, similar vectors and hard negatives against brute force, and on odd rows.  All vectors are made up."""

import collections
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import hard_negatives, similar_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, part int, score double"


def vectors(seed: int, n: int, copies: int = 0) -> np.ndarray:
    """Random vectors, the last ones near copies of the first."""
    draw = np.random.default_rng(seed)
    v = draw.standard_normal((n, 16))
    if copies:
        v[-copies:] = v[np.arange(copies) % 5] + draw.normal(0, 0.12, (copies, 16))
    return v.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark):
    """Near copies, exact copies, unusable vectors, null ids and labels, a repeated row, and clashing column names."""
    v = vectors(1, 400, 150)
    v[20:40] = v[3]
    rows = [(i, [float(x) for x in row], None if i % 50 == 9 else i % 3, "i", "v", 1, 0.5) for i, row in enumerate(v)]
    good = rows[0][1]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + good[1:], good[:8]]
    rows += [(500 + n, bad, 1, None, None, None, None) for n, bad in enumerate(odd)] + [rows[4], (None, good, 0, "", "", 0, 0.0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def usable(table, zeros: bool = True):
    """Ids, labels and vectors that take part."""
    rows = [r for r in table.collect() if r["embedding"] and len(r["embedding"]) == 16]
    rows = [r for r in rows if all(x is not None and np.isfinite(x) for x in r["embedding"]) and (zeros or any(r["embedding"]))]
    return [r["vec_id"] for r in rows], [r["label"] for r in rows], np.array([r["embedding"] for r in rows], np.float64)


def test_vector_codes(table):
    kept = table.where("vec_id is not null")
    ids, labels, v = usable(kept)
    order = np.argsort(ids, kind="stable")
    parts = np.floor(v * 1024).astype(np.int64).reshape(-1, 4, 4)
    books = parts[order[:256]].transpose(1, 0, 2).copy()
    apart = lambda: ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(4):
        entry = apart().argmin(axis=2)
        for p, e in {(p, e) for row in entry for p, e in enumerate(row)}:
            members = parts[entry[:, p] == e, p]
            books[p, e] = members.sum(axis=0) // len(members)
    entry, error = apart().argmin(axis=2), apart().min(axis=2).sum(axis=1)
    by_label = collections.Counter()
    for label, e in zip(labels, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = [(i, "".join(f"{e:02x}" for e in row), int(x), by_label[lab], digest) for i, row, x, lab in zip(ids, entry, error, labels)]
    assert sorted(tuple(r) for r in vector_codes.encode_vectors(kept).collect()) == sorted(expected)


def test_vector_codes_of_few_and_no_vectors(spark, table):
    few = vector_codes.encode_vectors(table.where("vec_id < 3")).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in few) == [(n, f"0{n}" * 4, 0) for n in range(3)]
    assert vector_codes.encode_vectors(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="4 equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1)], "vec_id long, embedding array<double>, label int"))


@pytest.mark.parametrize("part", [2048, 20])
def test_similar_vectors(table, monkeypatch, part):
    monkeypatch.setattr(similar_vectors, "PART", part)
    ids, labels, v = usable(table, zeros=False)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.98) & np.array([[a == b and a is not None for b in labels] for a in labels])
    member = [i is not None for i in ids]
    alike &= np.outer(member, member)
    np.fill_diagonal(alike, False)
    least = np.array([-1 if i is None else i for i in ids])
    for _ in range(20):
        least = np.array([min([own, *least[near]]) for own, near in zip(least, alike)])
    expected = collections.Counter((i, int(n), None if i is None else int(c)) for i, n, c in zip(ids, alike.sum(axis=1), least))
    known = {i for i in ids}
    for r in table.collect():
        if r["vec_id"] not in known:
            expected[r["vec_id"], 0, r["vec_id"]] += 1
    rows = similar_vectors.similar_vectors(table).collect()
    assert collections.Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in rows) == expected
    assert sum(n for _, n, _ in expected.elements()) > 1000
    assert all(r["kept"] == (r["vec_id"] is not None and r["vec_id"] == r["component_id"]) for r in rows)


def test_similar_vectors_without_usable_rows(table):
    rows = similar_vectors.similar_vectors(table.where("vec_id >= 500 and vec_id < 506")).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in rows} == {(n, 0, n, True) for n in range(500, 506)}
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_over_many_blocks_and_waves(table, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "WAVE", 20)
    rows = table.where("vec_id is not null and label is not null").dropDuplicates(["vec_id"])
    ids, labels, v = usable(rows)
    ids, labels, v = np.array(ids), np.array(labels), np.floor(v * 256).astype(np.int64)
    expected = []
    for a in np.flatnonzero(ids % 9 == 0):
        score = v @ v[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(inside[:10])]
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 9 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 9 == 0).count() > 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
