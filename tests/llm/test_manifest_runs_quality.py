"""Manifests, periodic runs and the additive quality model on made-up rows, against plain versions."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import merkle
from salesflow.llm.additive import FEATURES, fit_additive, learn_quality, score_quality, text_features
from salesflow.llm.periodic import find_runs, text_runs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes):
    """The top of a tree and the siblings on each node's way to it."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, at):
            low = k // 3 * 3
            way.append((k - low, [nodes[j] for j in range(low, min(low + 3, len(nodes))) if j != k]))
        at = [k // 3 for k in at]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [2, 6])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 2, "": 1, "a": 11, "b": 28, "é": 3}
    rows = [(i if i else None, s, f"text {i}" if i % 5 else None, "r", "g", 1) for s, n in sizes.items() for i in range(n)]
    rows += rows[-2:]  # repeated rows are leaves of their own
    df = spark.createDataFrame(rows, "doc_id int, source string, text string, root string, group string, rank int")
    df = df.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    manifest = merkle.merkle_manifest(df)
    assert manifest.columns == ["doc_id", "source", "text", "group", "rank", "leaf", "subroot", "root", "proof"]
    got = manifest.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()

    def leaf(i, text):
        return digest(*("-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)))
    expected, subroots, ways = [], [], []
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    for s in order:
        own = sorted(((i, leaf(i, t)) for i, q, t, *_ in rows if q == s), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        top, found = tree_by_hand([x[1] for x in own])
        subroots.append(top)
        ways.append([(s, *x, way) for x, way in zip(own, found)])
    root, above = tree_by_hand(subroots)
    for own, top, way in zip(ways, subroots, above):
        expected += [(s, i, x, top, root, low + way) for s, i, x, low in own]
    assert sorted(map(repr, expected)) == sorted(
        repr((r.source, r.doc_id, r.leaf, r.subroot, r.root, [(s.place, s.others) for s in r.proof])) for r in got)
    assert all(r.folded == root for r in got)


def test_manifest_of_nothing_and_of_one_row(spark):
    df = spark.createDataFrame([(1, "s", "ab")], "doc_id int, source string, leaf string")
    assert [tuple(r) for r in merkle.merkle_manifest(df).collect()] == [(1, "s", "ab", "ab", "ab", [])]
    assert merkle.merkle_manifest(df.limit(0)).count() == 0


def runs_by_hand(w):
    runs = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q), q)
            i = max(j, i + 1)
    found = sorted(((s, e - s, q) for (s, e), q in runs.items()), key=lambda r: (r[0], r[2]))
    gone = {k for s, n, q in found for k in range(s + q, s + n)}
    return found, " ".join(x for i, x in enumerate(w) if i not in gone)


def test_runs_match_a_search_at_all_distances():
    rng = random.Random(3)
    for _ in range(2000):
        words, kinds = [], rng.choice([1, 2, 3, 20])
        while len(words) < rng.choice([5, 20, 60]):
            block = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 6))]
            words += (block * 9)[:rng.randint(1, len(block) * 7)]
        assert text_runs(" ".join(words)) == runs_by_hand(words)


def test_runs_of_odd_and_very_long_texts(spark):
    rows = [(1, None, 5), (2, "", 5), (3, " \n", 5), (4, "é\ta " * 4 + "b", 5), (4, "é\ta " * 4 + "b", 5), (5, "a b " * 100_000, 5)]
    got = find_runs(spark.createDataFrame(rows, "doc_id int, text string, runs int"), keep=["doc_id", "runs"]).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, [], ""), (2, [], ""), (3, [], ""), *[(4, [(0, 8, 2)], "é a b")] * 2, (5, [(0, 200_000, 2)], "a b")]
    assert find_runs(spark.createDataFrame([], "text string")).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)

    def text(good):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 8))) for _ in range(60)]
        return " ".join(w if good else rng.choice([w.upper(), w + "$$$"]) for w in words)
    rows = [(i, text(i % 3 > 0), i % 3 > 0, "x") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id int, text string, good boolean, quality string").repartition(4)
    labels = df.where("doc_id < 400").select("doc_id", F.col("good").cast("int").alias("quality")).union(
        spark.createDataFrame([(None, 1), (7, None)], "doc_id int, quality int"))
    model = learn_quality(df, labels)
    odd = spark.createDataFrame([(900, None, None, "x"), (901, " ", None, "x"), (902, text(True) * 500, True, "x")], df.schema)
    got = {r.doc_id: r.quality for r in score_quality(df.where("doc_id >= 400").union(odd), model).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)) and got[900] == got[901] == 0 and got[902] > 0.5
    assert learn_quality(df, labels).score(np.zeros((1, len(FEATURES)))) == model.score(np.zeros((1, len(FEATURES))))
    assert score_quality(df.limit(0), learn_quality(df.limit(0), labels)).count() == 0


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.5)).astype(float)
    model = fit_additive(x[:2000], y[:2000], rounds=20)
    assert (1, 3) in model.pairs and ((model.score(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.95
    assert fit_additive(np.zeros((3, 2)), np.ones(3)).score(np.zeros((1, 2)))[0] > 0.5


def test_features_of_a_text():
    found = dict(zip(FEATURES, text_features("Ab ab\nab\n\nab #1")))
    assert found["upper"] == 1 / 15 and found["symbols"] == 1 / 15 and found["repeated_lines"] == 1 - 3 / 3 and found["commonest_word"] == 3 / 5
    assert text_features(None) == text_features(" ") == [0.0] * len(FEATURES)
