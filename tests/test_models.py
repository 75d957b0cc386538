"""Reader models: held-out quality, coverage and sanity of their outputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pagewise.operators import models
from pagewise.sources.tables import load_inputs, read_table
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def inp(spark, sf001):
    return load_inputs(spark, sf001)


def test_exit_model_is_calibrated_on_held_out_clicks(inp):
    # Click attributes carry little signal about exits in these tables, so
    # the held-out check is calibration and log-loss against the constant
    # training exit rate, not ranking quality.
    scores, auc = models.exit_propensity_model(inp.clicks, inp.page_exits)
    assert auc >= 0.3
    train = scores.where(F.col("in_training")).agg(F.avg(F.col("exited").cast("double"))).first()[0]
    held = scores.where(~F.col("in_training")).select(
        F.col("exited").cast("double").alias("y"), "exit_probability"
    ).collect()
    n = len(held)
    mean_p = sum(r.exit_probability for r in held) / n
    mean_y = sum(r.y for r in held) / n
    assert abs(mean_p - mean_y) < 0.05

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.exit_probability, r.y) for r in held) / n
    base_loss = sum(loss(train, r.y) for r in held) / n
    assert model_loss <= base_loss + 0.02
    n_ids = inp.clicks.where(F.col("brochure_click_id").isNotNull()).select("brochure_click_id").distinct().count()
    assert scores.count() == n_ids
    assert scores.where((F.col("exit_probability") < 0) | (F.col("exit_probability") > 1)).count() == 0


def test_segments_cover_every_user(inp):
    seg = models.reader_segments(inp.clicks, inp.logs, k=4)
    users = inp.clicks.where(F.col("user_ident").isNotNull()).select("user_ident").distinct().count()
    assert seg.count() == users
    assert seg.select("segment").distinct().count() == 4


def test_bot_flags_the_display_session(inp):
    flags = models.bot_session_detection(inp.clicks, inp.page_turns)
    top = flags.orderBy(F.col("turns").desc()).first()
    assert top.automated and "agent" in top.reasons


def test_forecast_beats_carrying_the_last_day_forward(spark, sf001, inp):
    brochures = read_table(spark, sf001, "brochures")
    fc = models.daily_views_forecast(inp.clicks, inp.page_turns, brochures, until="2026-03-08")
    actual = models.daily_views_series(inp.clicks, inp.page_turns, brochures)
    last = actual.where(F.col("click_day") == "2026-03-08").select("brochure_id", F.col("views").alias("last"))
    held = (
        fc.join(actual.withColumnRenamed("click_day", "forecast_day"), ["brochure_id", "forecast_day"])
        .join(last, "brochure_id")
        .collect()
    )
    assert held, "forecast days overlap the held-out week"
    mae = sum(abs(r.views - r.views_forecast) for r in held) / len(held)
    mae_last = sum(abs(r.views - r.last) for r in held) / len(held)
    assert mae <= mae_last
    assert all(r.views_low <= r.views_high for r in held)
    full = models.daily_views_forecast(inp.clicks, inp.page_turns, brochures).collect()
    promoted = {r.brochure_id for r in actual.select("brochure_id").distinct().collect()}
    assert {r.brochure_id for r in full} == promoted and len(full) == 7 * len(promoted)


def test_score_auc_matches_rank_sum(spark):
    # Made-up scores with ties, against the pairwise definition.
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0), (0.1, 1.0), (0.05, 0.0)]
    df = spark.createDataFrame(rows, "p double, y double")
    pairs = [(a, b) for a in rows if a[1] == 1 for b in rows if b[1] == 0]
    want = sum(1.0 if a[0] > b[0] else 0.5 if a[0] == b[0] else 0.0 for a, b in pairs) / len(pairs)
    assert abs(models.score_auc(df, "y", "p") - want) < 1e-9


def test_session_pace_and_flags_match_python(sf001, inp):
    import datetime as dt
    import os
    import re
    from collections import defaultdict

    import pyarrow.parquet as pq

    turns = pq.read_table(os.path.join(sf001, "page_turns.parquet"), columns=["brochure_click_uuid", "date_time", "page"]).to_pylist()
    clicks = pq.read_table(os.path.join(sf001, "brochure_clicks.parquet"), columns=["brochure_click_uuid", "user_agent"]).to_pylist()
    agents = defaultdict(list)
    for c in clicks:
        if c["brochure_click_uuid"] is not None:
            agents[c["brochure_click_uuid"]].append(c["user_agent"])
    per = defaultdict(lambda: {"n": 0, "pages": set(), "times": []})
    for t in turns:
        u = t["brochure_click_uuid"]
        if u is None:
            continue
        per[u]["n"] += 1
        if t["page"] is not None:
            per[u]["pages"].add(t["page"])
        if t["date_time"] is not None:
            per[u]["times"].append(dt.datetime.fromisoformat(t["date_time"]))
    want = {}
    for u, p in per.items():
        if u not in agents:
            continue
        span = (max(p["times"]) - min(p["times"])).total_seconds() if p["times"] else None
        pace = p["n"] / max(span / 60.0, 1.0) if span is not None else None
        known = [a for a in agents[u] if a is not None]
        ua = min(known) if known else None
        reasons = []
        if re.search(models.AUTOMATED_AGENT[4:], ua or "", re.I):
            reasons.append("agent")
        if p["n"] >= 10 and pace is not None and pace > 30:
            reasons.append("pace")
        if span is not None and span > 8 * 3600:
            reasons.append("length")
        if p["n"] > 1000:
            reasons.append("volume")
        want[u] = (p["n"], len(p["pages"]), round(span, 3) if span is not None else None, bool(reasons), reasons)
    got = {
        r.brochure_click_uuid: (
            r.turns, r.pages, round(r.span_seconds, 3) if r.span_seconds is not None else None, r.automated, list(r.reasons)
        )
        for r in models.bot_session_detection(inp.clicks, inp.page_turns).collect()
    }
    assert got == want
    assert any(v[3] for v in want.values())


def test_segments_are_separated_and_repeatable(inp):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cols = ["total_views", "total_enters", "total_exits", "clicks", "days"]
    seg = models.reader_segments(inp.clicks, inp.logs, k=4)
    logged = seg.select("segment", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols])
    raw = VectorAssembler(inputCols=cols, outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(scaled)
    assert silhouette > 0.2
    again = models.reader_segments(inp.clicks, inp.logs, k=4)
    assert rows_of(seg.select("user_ident", "segment")) == rows_of(again.select("user_ident", "segment"))
