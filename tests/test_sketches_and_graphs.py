"""Approximate answers within their stated bounds, and identity components
equal to a plain union-find, over the sf0.01 and odd tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pagewise.operators.identity import user_identity_components
from pagewise.operators.sketches import (
    approx_distinct_readers_per_brochure,
    approx_views_per_click_quantiles,
    heavy_hitter_clicks,
    views_per_click,
)
from pagewise.sources.tables import load_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_readers_within_bound(spark, folder):
    inp = load_inputs(spark, folder)
    got = {r.brochure_id: r.readers_estimate for r in approx_distinct_readers_per_brochure(inp.clicks).collect()}
    readers = defaultdict(set)
    for r in pq.read_table(os.path.join(folder, "brochure_clicks.parquet"), columns=["brochure_id", "user_ident"]).to_pylist():
        readers[r["brochure_id"]]
        if r["user_ident"] is not None:
            readers[r["brochure_id"]].add(r["user_ident"])
    assert set(got) == set(readers)
    for b, users in readers.items():
        exact = len(users)
        assert abs(got[b] - exact) <= (0.05 * exact if exact >= 100 else 5)


def test_quantiles_within_rank_bound(spark, folder):
    inp = load_inputs(spark, folder)
    per_click = views_per_click(inp.clicks, inp.page_turns).collect()
    values = defaultdict(list)
    for r in per_click:
        values[r.brochure_id].append(r.views)
    for r in approx_views_per_click_quantiles(inp.clicks, inp.page_turns).collect():
        v = sorted(values[r.brochure_id])
        n = len(v)
        assert r.clicks == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_within_bound(spark, folder):
    inp = load_inputs(spark, folder)
    got = {r.brochure_click_uuid: r.turns_estimate for r in heavy_hitter_clicks(inp.page_turns).collect()}
    keys = pq.read_table(os.path.join(folder, "page_turns.parquet"), columns=["brochure_click_uuid"]).column(0).to_pylist()
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.0005 * n


def test_heavy_hitters_with_few_counters(spark):
    # Made-up keys: one session dominates, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 997}",) for i in range(20000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "brochure_click_uuid string").repartition(8)
    got = {r.brochure_click_uuid: r.turns_estimate for r in heavy_hitter_clicks(df, 0.01, tracked=200).collect()}
    n = len(rows)
    assert "hot" in got and abs(got["hot"] - 3000) <= n / 50


def test_identity_components_match_union_find(spark, folder):
    inp = load_inputs(spark, folder)
    got = {r.user_ident: (r.component, r.size) for r in user_identity_components(inp.clicks).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_visit = defaultdict(list)
    for r in pq.read_table(os.path.join(folder, "brochure_clicks.parquet"), columns=["user_ident", "visit_id"]).to_pylist():
        if r["user_ident"] is not None and r["visit_id"] is not None:
            by_visit[r["visit_id"]].append(r["user_ident"])
    for users in by_visit.values():
        for u in users:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in list(parent):
        groups[find(u)].append(u)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            smallest = min(members, key=lambda s: s.encode())
            for u in members:
                want[u] = (smallest, len(members))
    assert got == want


@pytest.mark.parametrize("order", ["ascending", "descending", "random"])
def test_identity_long_chain(spark, order):
    # Made-up idents linked in a 200-step chain through shared visits.
    names = [f"u{i:03d}" for i in range(201)]
    if order == "descending":
        names.reverse()
    if order == "random":
        random.Random(5).shuffle(names)
    rows = [(names[i], i) for i in range(200)] + [(names[i + 1], i) for i in range(200)]
    from pagewise.schemas import CLICK_SCHEMA

    full = []
    for user, visit in rows:
        rec = {f.name: None for f in CLICK_SCHEMA.fields}
        rec.update(user_ident=user, visit_id=visit, brochure_click_id=visit)
        full.append(tuple(rec[f.name] for f in CLICK_SCHEMA.fields))
    got = user_identity_components(spark.createDataFrame(full, CLICK_SCHEMA)).collect()
    assert len(got) == 201 and {(r.component, r.size) for r in got} == {("u000", 201)}
