"""Every corpus operator on small rows: against plain Python, and on odd input.

All texts, URLs and keys here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import decontamination, jobs, mixing, near_duplicates, neighbours, repeated_text
from ordermill.llm import secret_scan, token_counts, token_files, toxicity, url_filter
from ordermill.llm.components import connected_components
from ordermill.llm.tokenizer import WholeTextTokenizer

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, row string, id long, doc string, words string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, nulls in every column, repeated rows, and columns with the operators' own names."""
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = [(1, base), (2, base), (3, near), (4, prose(2, 150)), (5, None), (6, ""), (7, "Two words"), (8, "two words!"), (None, prose(3, 60)), (None, None), (4, prose(2, 150))]
    rows = [(i, t, None if n % 4 == 0 else f"s{n % 3}", "r", None, "d", "w") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(corpus):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(corpus).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, None: None}
    kept = near_duplicates.one_of_each(corpus)
    assert kept.columns == corpus.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 6, 7]


def test_near_duplicates_among_many_documents_of_one_template(spark):
    """Most documents are less than 0.8 similar, so no few of them lead to all the pairs that are."""
    template, texts = prose(30, 400).split(), []
    for pair in range(80):
        draw = random.Random(pair)
        places = draw.sample(range(2, 398, 5), 10)
        for own in (places[2:6], places[6:]):
            words = list(template)
            for at in places[:2]:
                words[at] = f"pair{pair}at{at}"
            for at in own:
                words[at] = f"own{len(texts)}at{at}"
            texts.append(" ".join(words))
    draw.shuffle(texts)
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(shingles[a] & shingles[b])
            if both >= 0.8 * (len(shingles[a]) + len(shingles[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))
    named = docs.select(F.format_string("text %03d", "doc_id").alias("doc_id"), "text")
    assert {r["doc_id"] for r in near_duplicates.one_of_each(named).collect()} == {f"text {g:03d}" for g in group}


@pytest.mark.parametrize("parts", [1, 3])
def test_similar_groups_equal_brute_force(parts):
    draw = random.Random(4)
    texts = []
    for n in range(60):
        words = prose(500 + n % 6, 90).split()
        for at in draw.sample(range(90), draw.randint(0, 4)):
            words[at] = f"changed{n}"
        texts.append(" ".join(words))
    part = np.arange(60) // 6 % parts
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]

    def grouped(pairs):
        group = list(range(60))
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        return group

    alike = lambda a, b: len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    pairs = [(a, b) for b in range(60) for a in range(b) if (parts == 1 or part[a] != part[b]) and alike(a, b)]
    assert 0 < len(set(grouped(pairs))) < 60
    assert grouped(zip(*near_duplicates.similar_groups(texts, part))) == grouped(pairs)


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    a = draw.integers(1, 2**63, 500).astype(np.uint64)
    b = np.concatenate([a[:400], draw.integers(1, 2**63, 100).astype(np.uint64)])
    text = np.repeat([0, 1], 500)
    signatures = near_duplicates.dart_signatures(near_duplicates.weighted_units(np.concatenate([a, b]), text), text, 2, 2000)
    assert abs((signatures[0] == signatures[1]).mean() - 400 / 600) < 0.05


def test_components(spark):
    pairs = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(pairs).collect()} == {(5, 2), (4, 2), (3, 2), (2, 2), (9, 8), (8, 8)}


def test_url_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.com/en/x?q=1", "https://example.com", "http://www.example.com/en/", "http://x.net/es/1#a", "http://b.org/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[3])], "page_id long, url string")
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    rows = url_filter.judge_urls(pages, rules).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == 9
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[3] == found[None] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[4][:3] == ("example.com", "", None)
    assert found[5][2:] == ("www.example.com/en/", "allow")
    assert found[6] == ("x.net", "/es/1", "net/es/", "block")


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in draw.standard_normal((300, 16))]
    rows = list(enumerate(vectors)) + [(300 + n, vectors[7]) for n in range(20)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, vectors[0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 7 == 0)
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    real = rows[:320]
    for query in range(0, 320, 7):
        apart = sorted((float(np.sqrt(((np.array(v) - np.array(real[query][1])) ** 2).sum())), i) for i, v in real if i != query)
        assert got[query] == [i for _, i in apart[:10]]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_token_files_and_counts(corpus, nothing):
    index = token_files.write_token_files(corpus, BYTE_BPE, 2, length=16)
    back = token_files.read_token_files(index).orderBy("start").collect()
    plain = WholeTextTokenizer(BYTE_BPE)
    at = 0
    texts = collections.Counter((r["doc_id"], tuple([*plain.encode_plain([r["text"] or ""])[0], 2])) for r in corpus.collect())
    read = collections.Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in back)
    assert read == texts
    for r in back:
        assert r["start"] == at
        at += r["n_tokens"]
    counts = token_counts.token_counts(corpus, BYTE_BPE, 100, chunk=300, overlap=20).collect()
    assert sorted(r["n_tokens"] for r in counts) == sorted(len(ids) - 1 for _, ids in texts.elements())
    assert token_files.write_token_files(nothing, BYTE_BPE, 2).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunks_and_segments_count_as_the_whole_text(name):
    model = WholeTextTokenizer(os.path.join(TOKENIZERS, name))
    odd = ["", " a", "a  b", "a\n\nb", "it's", "don't. x", "A.B", "a.\nb", "é.", "<|endoftext|>.", "\0a b", "x" * 3000 + " y", prose(5, 900), "a  b" * 400]
    whole = [len(ids) for ids in model.encode_plain(odd)]
    assert model.count(odd).tolist() == whole
    assert [token_counts.spliced_count(model, t, 400, 30) for t in odd] == whole


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_tokens_of_any_spacing_are_those_of_the_library():
    model, draw = WholeTextTokenizer(BYTE_BPE), random.Random(5)
    spaces = [" "] * 12 + ["\n", "\n", "\t", "\r\n", "\n\n\n", "  ", "\u00a0", "\u2003", "\x1c", ""]
    texts = ["a\n\n\nb\tc\td"] + ["".join(draw.choice("abc.,!é1") * draw.randint(0, 2) + draw.choice(spaces) for _ in range(draw.randint(1, 12))) for _ in range(4000)]
    assert [ids.tolist() for ids in model.encode(texts)] == model.encode_plain(texts)


def test_toxicity_on_held_out_texts(spark):
    bad = ["horrid", "vile", "rotten"]
    rows = [(i, prose(i, 30) + (" " + bad[i % 3] + " " + bad[(i + 1) % 3] if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 450] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.train_toxicity(docs, labels).score(F.col("text")).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows if i >= 450]) > 0.95
    assert scores[None] < 0.5
    assert toxicity.train_toxicity(docs, labels.limit(0)).places.size == 0


def test_secrets(spark, corpus, nothing):
    key = "Zk3vQ9xT1mB7rW5yLp2c"
    text = f'é password: secret: abcdefghij API-KEY token = "abc12345" AKIA{"A1" * 6} {"0f" * 16}g {key}'
    docs = spark.createDataFrame([(1, text), (2, None), (2, "")], "doc_id long, text string")
    random_keys = ["".join(random.Random(n).choices(secret_scan.ALPHABET[:62], k=24)) for n in range(200)]
    samples = spark.createDataFrame([(v, True) for v in random_keys] + [(w, False) for w in prose(4, 500).split()], "value string, secret boolean")
    rows = secret_scan.scan_secrets(docs, samples).select("doc_id", secret_scan.written(F.col("spans")).alias("spans")).collect()
    spans = [s.split(":") for s in rows[0]["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("assign", 'token = "abc12345'), ("access", "AKIA" + "A1" * 6), ("hex", "0f" * 16), ("random", key),
    ]
    assert [r["spans"] for r in rows[1:]] == ["", ""]
    assert secret_scan.scan_secrets(corpus, secret_scan.labelled_samples(corpus)).count() == 11
    assert secret_scan.scan_secrets(nothing, secret_scan.labelled_samples(nothing)).count() == 0


def test_secrets_of_documents_equal_plain_regular_expressions(spark, tmp_path):
    """Credentials and texts are made up for this test."""
    draw = random.Random(9)
    parts = ["password: hunter22", 'API_KEY="abcd', "token=zz9-plural/z.alpha", "AKIA" + "Q7" * 8, "AKIA123", "0f" * 20, "0f" * 9, "é", "secret"]
    texts = [" ".join(draw.choice([*parts, prose(n, 4)]) for _ in range(n % 12)) for n in range(80)] + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {
        "assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        "access": r"AKIA[A-Z0-9]+()()",
        "hex": r"[0-9a-f]+()()",
    }
    for r in jobs.document_secrets(spark, str(tmp_path)).collect():
        spans = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, texts[r["doc_id"]] or ""):
                if len(m[2]) >= 8 if kind == "assign" else len(m[0]) >= {"access": 16, "hex": 32}[kind]:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        written = [s for _, _, s in sorted(spans)]
        counts = collections.Counter(s.split(":")[0] for s in written)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(counts[k] for k in patterns)
        assert r["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(filter(None, written)) <= set(r["spans"].split(","))


def test_random_keys_without_digits_are_found(spark):
    """All keys are made up for this test."""
    keys = ["".join(random.Random(n).choices(secret_scan.ALPHABET[:52], k=18)) for n in range(300)]
    words = [w for n in range(40) for w in prose(n, 50).split()]
    samples = spark.createDataFrame([(k, True) for k in keys[:200]] + [(w, False) for w in words], "value string, secret boolean")
    docs = spark.createDataFrame([(n, f"the {k} end") for n, k in enumerate(keys[200:])] + [(-1, "abcdefghijabcdefghij bad_decade_faced")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(docs, samples).select("doc_id", secret_scan.written(F.col("spans")).alias("spans")).collect()}
    assert sum(found[n] == "random:4:22" for n in range(100)) >= 95
    assert found[-1] == ""


def test_secret_samples_come_from_all_documents(spark):
    """The one key, made up for this test, counts however many documents surround it."""
    text = F.when(F.col("id") % 10_000 == 0, "password: abcd1234efgh").otherwise("ordinary")
    samples = secret_scan.labelled_samples(spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert samples.where("secret").count() == 6
    assert samples.where("value = 'ordinary'").count() == 59_994


def test_repeated_passages(spark, corpus, nothing):
    shared = prose(8, 110)
    assert len(shared) > 420
    texts = [prose(9, 50) + shared + prose(10, 90), shared[5:410] + "é" + prose(11, 80), "ab" * 400, None, "", shared[:390]]
    docs = spark.createDataFrame([*enumerate(texts), (None, prose(12, 100))], "doc_id long, text string")
    data = {i: (t or "").encode() for i, t in [*enumerate(texts), (None, prose(12, 100))]}
    seen = collections.Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    for r in repeated_text.remove_repeats(docs).collect():
        d = data[r["doc_id"]]
        gone = {k for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(d), len(gone), hashlib.sha256(kept).hexdigest())
        assert r["n_spans"] == sum(k - 1 not in gone for k in gone)
    assert repeated_text.remove_repeats(corpus).count() == 11
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_texts_without_repeats_stay_whole(spark):
    texts = [prose(300 + n, 150) for n in range(5)]
    found = repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == {
        (n, 0, 0, hashlib.sha256(t.encode()).hexdigest()) for n, t in enumerate(texts)
    }


def test_repeated_passages_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5_000)
    shared = [prose(40 + i, 120 + 40 * i) for i in range(4)]
    texts = [prose(i, i % 60) + shared[i % 4][i % 90 :] + shared[i % 3] + prose(99 + i, 30) for i in range(60)]
    data = [t.encode() for t in [*texts, texts[7], texts[7], "a" * 3000]]
    seen = collections.Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    docs = spark.createDataFrame([(i, d.decode()) for i, d in enumerate(data)], "doc_id long, text string")
    for r in repeated_text.remove_repeats(docs.repartition(4)).collect():
        d = data[r["doc_id"]]
        gone = {k for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        assert (r["n_removed"], r["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_repeated_passages_of_overlapping_near_copies_in_one_block(spark):
    data = []
    for n in range(12):
        whole = prose(200 + n, 700)[:3000]
        first = 1000 + 31 * n
        data += [(whole[:at] + "#" + whole[at + 1 :]).encode() for at in (first, first + 100 + 25 * n)] + [whole.encode()]
    seen = collections.Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    docs = spark.createDataFrame([(i, d.decode()) for i, d in enumerate(data)], "doc_id long, text string").coalesce(1)
    for r in repeated_text.remove_repeats(docs).collect():
        d = data[r["doc_id"]]
        gone = {k for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        assert (r["n_removed"], r["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_mix(spark, corpus, nothing):
    rows = [(i, prose(i, 5 + i % 40), f"s{min(i % 9, 5)}" if i % 11 else None) for i in range(900)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), keys=["doc_id", "source"]).collect()
    assert len(mix) == 900 and all(r["copies"] <= 2 for r in mix)
    taken, target = collections.Counter(), {}
    for r in mix:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mix))
    assert all(abs(taken[s] - t) < 0.03 * t for s, t in target.items())
    mixed = mixing.mixed_documents(corpus)
    assert mixed.columns == corpus.columns and mixed.count() > 0
    assert mixing.mixed_documents(nothing).count() == 0


def test_benchmark_items_in_long_documents(spark, corpus, nothing):
    item = prose(20, 30)
    changed = " ".join(item.split()[:27]) + " other words here"
    docs = spark.createDataFrame(
        [(1, prose(21, 500) + " " + item.upper() + ". " + prose(22, 500)), (2, prose(23, 90) + " " + changed), (3, prose(24, 400) + " " + " ".join(item.split()[:15])), (4, None), (5, "a b")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, item), (8, item), (9, "too short"), (None, None)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], round(r["containment"], 3)) for r in decontamination.contained_items(docs, items).collect())
    assert found == [(1, 7, 1.0), (1, 8, 1.0), (2, 7, round(23 / 26, 3)), (2, 8, round(23 / 26, 3))]
    assert sorted(r["doc_id"] for r in decontamination.without_contained_items(docs, items).collect()) == [3, 4, 5]
    kept = decontamination.without_contained_items(corpus, items)
    assert kept.columns == corpus.columns and kept.count() == 11
    assert decontamination.contained_items(nothing, items.limit(0)).count() == 0


def test_contained_items_equal_brute_force(spark):
    """Items of all lengths, some cut short, changed or spread inside longer texts."""
    draw = random.Random(6)
    items = [prose(700 + n, draw.randint(3, 60)) for n in range(40)]
    texts = []
    for n in range(120):
        words = draw.choice(items).split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join([prose(800 + n, draw.randint(0, 80)), *words[draw.randint(0, 4) :], prose(900 + n, draw.randint(0, 80))]))
    cut = lambda text: {tuple(w[i : i + 5]) for w in [text.split()] for i in range(len(w) - 4)}
    expected = {
        (d, i): len(wanted & held) / len(wanted)
        for d, held in enumerate(map(cut, texts)) for i, wanted in enumerate(map(cut, items))
        if wanted and len(wanted & held) >= 0.8 * len(wanted) - 1e-9
    }
    frames = [spark.createDataFrame(list(enumerate(rows)), schema) for rows, schema in ((texts, "doc_id long, text string"), (items, "item_id long, text string"))]
    assert len(expected) > 20
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contained_items(*frames).collect()} == expected


def test_shingle_filter_stays_short_in_plan_descriptions(spark):
    shingles = spark.createDataFrame([(" ".join(prose(n, 5).split()),) for n in range(50)], "shingle string")
    plan = spark.range(1).select(decontamination._filter_bytes(shingles))._jdf.queryExecution().analyzed().toString()
    assert len(plan) < 500_000


def test_every_pipeline_stage_takes_odd_and_no_rows(spark, corpus, nothing):
    assert near_duplicates.one_of_each(nothing).count() == near_duplicates.near_duplicates(nothing).count() == 0
    assert re.fullmatch("0", str(neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count()))
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("com/", "allow")]).count() == 0
