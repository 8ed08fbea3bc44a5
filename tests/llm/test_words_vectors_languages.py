"""Spelling variants and whitening against brute force, and language identification on held-out texts."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from armwatch.llm import language_id, spelling_variants, whitening
from armwatch.llm.jobs import document_languages

# Made-up words: families of misspellings, swapped letters, repeated letters and accents.
BASES = ["letters", "lettres", "aaaaaaa", "über", "überall", "überalles", "counted", "discount", "Straße", "éééééé"]


def _texts(seed):
    rng = random.Random(seed)
    words = []
    for base in BASES:
        words += [base] * 40
        for _ in range(25):
            at = rng.randrange(len(base))
            new = rng.choice([base[:at] + base[at + 1:], base[:at] + rng.choice("abtÀß") + base[at:],
                              base[:at] + rng.choice("abtéÉ") + base[at + 1:]])
            words += [new] * rng.choice([4, 5, 8, 9])
    rng.shuffle(words)
    lines = [rng.choice([" ", "\n", "1", "-", "日"]).join(words[i:i + 50]) for i in range(0, len(words), 50)]
    return [*lines, *lines[:3], None, "", "x" * 200_000, "12 ..."]


def _edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(texts):
    low = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(low)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if v != w and _edit(v, w)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= 5 * words[w]}
    found = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        found.add((w, n, len(near[w]), form.get(w), words.get(form.get(w)), root))
    return found


@pytest.mark.parametrize("cell_words", [10_000, 12])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    texts = _texts(cell_words)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling_variants.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root")
    want = _variants(texts)
    assert {tuple(r) for r in found.collect()} == want
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_chains_of_forms_end_at_the_most_usual_word(spark):
    texts = [" ".join(["abcdefgh"] * 130 + ["abcdefg"] * 26 + ["bcdefg"] * 5)]
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word: (r.form, r.root) for r in found.collect()} == {
        "bcdefg": ("abcdefg", "abcdefgh"), "abcdefg": ("abcdefgh", "abcdefgh"), "abcdefgh": (None, "abcdefgh")}


def test_small_leaves_find_the_same_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (400, 6)).astype(np.int8)
    points = points[points.sum(axis=1) == 6]
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 4)
    got = {(int(a), int(b)) for v, p in spelling_variants.close_points(points, points, 1, 1) for a, b in zip(v, p)}
    apart = np.abs(points[:, None].astype(int) - points[None]).sum(axis=2)
    assert got == set(zip(*map(np.ndarray.tolist, (apart == 2).nonzero())))


ODD_VECTORS = [None, [], [1.0, None, 0.5], [math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0], [1.0, 2.0]]


def _whitened(spark, vectors, **options):
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")
    found = whitening.whiten(rows, **options)
    assert found.columns == ["vec_id", "n", "whitening"]
    return found.select("vec_id", "whitening.*").orderBy("vec_id", "component").collect()


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 3)) @ np.array([[2, 1, 0], [0, 1, 0.3], [0, 0, 0.2]]) - 1).astype(np.float32).tolist()
    vectors += vectors[:40] + [[-0.0, 0.0, -0.001]] * 50
    found = _whitened(spark, vectors + ODD_VECTORS, components=2)
    assert len(found) == 2 * len(vectors)
    steps = [tuple(math.floor(256 * c) for c in v) for v in vectors]
    fit = sorted(set(steps))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(c - Fraction(s, n)) for c, s in zip(x, sums)] for x in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for k in (1, 2):
        rows = [r for r in found if r.component == k]
        assert [int(r.deviation) for r in rows] == [sum((n * c - s) ** 2 for c, s in zip(x, sums)) for x in steps]
        want = (np.array(steps) - np.array(sums) / n) @ directions[:, -k] / np.sqrt(values[-k])
        got = np.array([r.whitened for r in rows])
        assert np.allclose(got, want * np.sign(got @ want), atol=1e-9)
        assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
        assert np.allclose([r.explained for r in rows], values[-k] / values.sum())


def test_whitening_without_usable_vectors_or_variance(spark):
    assert _whitened(spark, ODD_VECTORS[:5]) == []
    assert _whitened(spark, [[1.0, 2.0]] * 3) == []
    assert len(_whitened(spark, [[1.0, 2.0], [1.0, 3.0]])) == 2


def test_bit_planes_give_exact_products_of_huge_entries():
    rng = np.random.default_rng(7)
    rows = np.column_stack([rng.integers(-(1 << 40), 1 << 40, 130), rng.integers(-3, 3, 130), np.full(130, 9)])
    ones = np.column_stack([rows, np.ones(130, np.int64)]).astype(object)
    assert (whitening.products(rows) == ones.T @ ones).all()
    n, sums = 130, [int(s) for s in rows.astype(object).sum(axis=0)]
    assert whitening.deviations(rows, n, sums) == [sum((n * int(c) - s) ** 2 for c, s in zip(x, sums)) for x in rows]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_root}/sf0.01")
    assert found.count() == docs.count()
    judged = found.where("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert judged.first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    learned = [(1, "the cat and the dog are in the house", "en"), (2, "der Hund und die Katze sind im Haus", "de"),
               (3, "no language", None), (4, None, "fr"), (5, "123", "fr")]
    model = language_id.train(spark.createDataFrame(learned, "id long, text string, lang string"))
    assert model.names == ["de", "en"]
    texts = [None, "", "42 !?", "x", "the the", "und die Katze " * 50_000, "漢字かな交じり文"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    found = rows.select("id", language_id.language(model, F.col("text")).alias("f")).orderBy("id").select("f.*").collect()
    assert [r.lang for r in found[:3]] == ["und"] * 3 and [r.lang for r in found[4:6]] == ["en", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.train(spark.createDataFrame([], "id long, text string, lang string"))
    assert {r.f.lang for r in rows.select(language_id.language(nothing, F.col("text")).alias("f")).collect()} == {"und"}
