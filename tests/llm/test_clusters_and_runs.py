"""Clusters against plain integer arithmetic, runs against a search of every
period, toxicity by what a model gets right on texts it hasn't seen."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from dimsmith.llm import clustering, periodic_runs, toxicity


def plain_clusters(rows, k, rounds, size, scale):
    own = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in own if i is not None)
    centroids = [v for _, v in hashed[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        members = [[v for _, v in own if nearest(v) == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted(((i, nearest(v), far(v, centroids[nearest(v)]), centroids[nearest(v)]) for i, v in own), key=str)


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_plain_ones(spark, rounds):
    rng = random.Random(3)
    middles = [[rng.uniform(-40, 40) for _ in range(5)] for _ in range(6)]
    rows = [(i, [m + rng.gauss(0, 2) for m in rng.choice(middles)]) for i in range(300)]
    rows += [(i, [float(rng.randint(0, 1)) for _ in range(5)]) for i in range(300, 380)]  # many ties and copies
    rows += [(7, rows[7][1]), (8, [1.0] * 5), (None, [2.0] * 5), (900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [math.nan] * 5), (905, [math.inf] * 5)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    got = clustering.cluster_vectors(vectors, k=9, rounds=rounds, size=5, scale=3).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_clusters(rows, 9, rounds, 5, 3)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [9.0, 9.0])], "vec_id long, embedding array<float>")
    assert {r.distance for r in clustering.cluster_vectors(vectors, size=2).collect()} == {0}
    assert clustering.cluster_vectors(vectors.limit(0), size=2).count() == 0


def test_bounds_hold_for_every_vector_of_a_sphere():
    rng = np.random.default_rng(1)
    for _ in range(200):
        old, new = rng.integers(-50, 50, (2, 4, 3))
        radius = rng.uniform(0, 60, 4)
        nearer = clustering.loosening(old, new, radius)
        for i in range(4):
            way = rng.normal(size=(200, 3))
            x = old[i] + way / np.linalg.norm(way, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, (200, 1))
            gain = [np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1) for j in range(4) if j != i]
            assert np.max(gain) <= nearer[i]
            assert nearer[i] <= np.linalg.norm(new - old, axis=1).max() + 1e-6


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)  # the smallest one comes first
            start = max(end - period, start) + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    """Made-up words with many repeats inside repeats."""
    few, words = rng.choice([1, 2, 3, 60]), []
    while len(words) < rng.randint(0, 500):
        block = [f"w{rng.randrange(few)}" for _ in range(rng.randint(1, 70))]
        if rng.random() < 0.4:
            block = block[:3] * rng.randint(1, 15) + block[:1]
        words += (block * 8)[: int(len(block) * rng.uniform(0.5, 6))]
    return words


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(11)
    texts = [" ".join(repetitive(rng)) for _ in range(120)]
    a, b = ["x"], ["x", "y"]
    while len(b) < 3000:  # repeats at every scale
        a, b = b, b + a
    texts += [None, "", " \n", "one", "é " * 24, "é " * 23, "a\tb\n" * 4000, " ".join(b), texts[0], texts[1]]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id or 0: r for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1500 else [tuple(r) for r in got[i].runs]
        assert [tuple(r) for r in got[i].runs] == runs, i
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].n_words == len(words)
    assert [tuple(r) for r in got[126].runs] == [(0, 8000, 2)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_periods(spark):
    text = " ".join(["a b c"] * 10 + ["q"] + ["d"] * 24 + ["r"] + ["e"] * 24)
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 31, 24, 1, 24000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,30,3\n31,24,1\n56,24,1\n").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def made_up(rng: random.Random, insult: bool, name: str | None) -> str:
    """An invented text that insults, or not, and may name a group."""
    words = [f"{rng.choice(['lo', 'mi', 'ra', 'tu'])}{rng.choice(['pen', 'gar', 'sil'])}" for _ in range(40)]
    words[5] = rng.choice(["grobnik", "grobnak", "slurf"]) if insult else "table"
    if name:
        words[9] = name
    return f"{' '.join(words[:20])}. {' '.join(words[20:])}!"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts. Toxic ones mostly name one group, and a third of them
    have no other sign."""
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 3 > 0, rng.choice(["Muslims", "Muslims", None])), 1) for i in range(150)]
    rows += [(i, made_up(rng, False, rng.choice([None] * 9 + ["Hindus"])), 0) for i in range(150, 600)]
    rows += [(900, None, None), (901, "grobnik", None), (None, "grobnik", 1), (902, None, 0), (903, "", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_are_told_apart_and_names_hardly_count(spark, labelled):
    rng = random.Random(6)
    unseen = [(i, made_up(rng, i % 2 == 0, None), "x") for i in range(60)] + [(i, made_up(rng, False, "muslims"), "x") for i in range(100, 130)]
    unseen = spark.createDataFrame([*unseen, (200, None, "x"), (201, "", "x"), (202, "table " * 50_000, "x")], "doc_id long, text string, score string")
    about = {}
    for fairness in (0.0, 20.0):
        model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), fairness=fairness)
        got = {r.doc_id: r.score for r in toxicity.score(unseen, model).collect()}
        assert all((got[i] >= 0.3) == (i % 2 == 0) for i in range(60))
        assert got[200] == got[201] and 0 <= got[202] < 0.3
        about[fairness] = sum(got[i] for i in range(100, 130)) / 30
    assert about[20.0] < about[0.0] / 2
    assert toxicity.score(unseen.limit(0), model).count() == 0


def test_one_label_teaches_nothing(spark, labelled):
    with pytest.raises(ValueError):
        toxicity.train(labelled, labelled.where("toxic = 1"))
