"""Manifests, periodic runs and nearest neighbours against plain versions of their rules.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewise.llm import manifest, neighbours, periods


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the bottom up."""
    paths, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = range(0, len(level), 2)
        for at in runs:
            for own, other in ((at, at + 1), (at + 1, at)):
                for leaf in members[own] if own < len(level) else []:
                    paths[leaf] += [level[other]] if other < len(level) else []
        members = [sum(members[at : at + 2], []) for at in runs]
        level = [digest(*level[at : at + 2]) for at in runs]
    return level[0], paths


@pytest.mark.parametrize("block", [4, 256])
def test_manifest(spark, block, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", block)
    trees = {None: 1, "": 2, "de": 37, "en": 65, "é": 5}
    rows = [(tree, 10 * at + (tree == "en"), f"{tree}{at}", "clash") for tree, size in trees.items() for at in range(size)]
    random.Random(1).shuffle(rows)
    made = spark.createDataFrame(rows, "tree string, item long, value string, position string").repartition(3)
    proofs = manifest.merkle_proofs(made.withColumn("leaf", manifest.row_digest(F.col("value"))))
    got = {(r.leaf, r.item): r for r in proofs.withColumn("text", manifest.proof_text(F.col("siblings")))
           .withColumn("folded", manifest.folded(F.col("leaf"), F.col("siblings")))
           .withColumn("wrong", manifest.folded(F.sha2("leaf", 256), F.col("siblings"))).collect()}
    built = []
    for tree in sorted(trees, key=lambda t: (t is not None, (t or "").encode())):
        own = sorted((item, digest(f"{len(v.encode())}:{v}")) for t, item, v, _ in rows if t == tree)
        built.append((own, *plain_tree([leaf for _, leaf in own])))
    root, upper = plain_tree([subroot for _, subroot, _ in built])
    assert len(got) == len(rows)
    for (own, subroot, paths), above in zip(built, upper):
        for (item, leaf), path in zip(own, paths):
            r = got[leaf, item]
            assert (r.subroot, r.root, r.folded) == (subroot, root, root)
            assert r.text == "".join(path + above)
            assert r.wrong != root


def test_manifest_of_equal_rows_and_of_none(spark):
    made = spark.createDataFrame([("a", None, digest("x"))] * 3, "tree string, item long, leaf string")
    assert {r.folded == r.root for r in manifest.merkle_proofs(made).withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("siblings"))).collect()} == {True}
    assert manifest.merkle_proofs(made.limit(0)).count() == 0


def test_digest_tells_null_from_empty(spark):
    row = spark.range(1).select(manifest.row_digest(F.lit(None), F.lit("é"), F.lit(""), F.lit(12)).alias("d")).first()
    assert row.d == digest("-", "2:é", "0:", "2:12")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            root, length = words[at : at + period], end + period - at
            if end > at and length >= max(24, 3 * period) and not any(
                    period % p == 0 and root == root[:p] * (period // p) for p in range(1, period)):
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "la " * 23, "la " * 24, "é\tè " * 30, ("a b " * 12 + "c ") * 5]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 4)):
            letters = rng.choice(["ab", "abc", "abcdefghijklmnop"])
            root = [rng.choice(letters) for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 24, 25, 36, 37, 60]))]
            words += (root * 6)[: rng.randint(0, 6 * len(root))] + [rng.choice(letters) for _ in range(rng.randint(0, 9))]
        texts.append("  ".join(words))
    return texts + texts[-3:]


def test_runs(spark):
    texts = looping_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in periods.find_runs(docs.withColumn("runs", F.lit("clash"))).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[doc_id].n_words == len(words)
        assert [(r.start, r.length, r.period) for r in got[doc_id].runs] == runs
        assert got[doc_id].collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periods.find_runs(docs.limit(0)).count() == 0


def test_rows_without_id_have_runs_too(spark):
    docs = spark.createDataFrame([(None, "x y " * 20), (None, "x y " * 20)], "doc_id long, text string")
    assert [(r.doc_id, len(r.runs), r.collapsed_text) for r in periods.find_runs(docs).collect()] == [(None, 1, "x y")] * 2


def plain_neighbours(rows, wanted: int) -> dict[int, list[int]]:
    sound = [(i, v) for i, v in rows if i is not None and v and len(v) == 8 and any(v) and all(
        x is not None and math.isfinite(x) for x in v)]
    return {i: [b for _, b in sorted((-float(np.dot(np.float64(v), np.float64(w))), j) for j, w in sound if j != i)[:wanted]]
            for i, v in sound if i % 5 == 0}


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-3, 4, (90, 8)))]
    # A third of all vectors are copies of one; some take no part.
    rows += [(200 + i, rows[1][1]) for i in range(60)]
    rows += [(300, None), (305, []), (310, [0.0] * 8), (315, [math.nan] * 8), (320, [math.inf] * 8), (325, [1.0] * 3),
             (330, [None] + [1.0] * 7), (None, [1.0] * 8)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).withColumn("score", F.lit("x"))
    found = neighbours.nearest_neighbours(made, F.col("vec_id") % 5 == 0, 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == plain_neighbours(rows, 10)
    assert all(r.score == sum(a * b for a, b in zip(dict(rows)[r.query_id], dict(rows)[r.vec_id])) for r in found)
    assert neighbours.nearest_neighbours(made.limit(0), F.lit(True)).count() == 0
    few = neighbours.nearest_neighbours(made.where("vec_id < 4"), F.col("vec_id") == 0, 10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]


def test_neighbours_by_many_lists(spark, monkeypatch):
    """With lists and cells so small that queries read a part of them, nine in ten neighbours are found."""
    for name, value in (("LIST_ROWS", 20), ("WALKED", 40), ("CELL_ROWS", 100)):
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    vectors = (centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 0.5).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(made, F.col("vec_id") % 20 == 0, 10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors.astype(np.float64) @ vectors.T.astype(np.float64)
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores[::20], axis=1)[:, :10]
    assert np.mean([len(got[20 * i] & set(own)) / 10 for i, own in enumerate(nearest.tolist())]) >= 0.9
