from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagewise.operators import events as E
from pagewise.operators import quality as DQ
from pagewise.operators import summaries as S
from pagewise.sources.tables import load_inputs
from tests.conftest import duck_for, rows_of, sorted_rows
from tests.fixtures import EXPECTED_SUMMARY, click_frame, log_frames


@pytest.fixture(scope="module")
def small(spark):
    return click_frame(spark), log_frames(spark)


def test_user_engagement_edge_cases(small):
    clicks, logs = small
    assert rows_of(S.user_engagement(clicks, logs)) == sorted_rows(EXPECTED_SUMMARY)


def test_user_engagement_matches_sql(spark, sf001):
    inp = load_inputs(spark, sf001)
    got = rows_of(S.user_engagement(inp.clicks, inp.logs))
    want = sorted_rows(duck_for(sf001).sql(S.USER_ENGAGEMENT_SQL).fetchall())
    assert got == want


def test_chain_equals_flagship(small):
    clicks, logs = small
    merged = S.merge_summaries(S.partial_summaries(clicks, logs))
    assert rows_of(merged) == rows_of(S.user_engagement(clicks, logs))


def test_merge_is_idempotent(small):
    clicks, logs = small
    turns_only = S.partial_summaries(clicks, logs).where(F.col("log") == "page_turns").drop("log")
    twice = S.merge_summaries(turns_only, turns_only)
    u1 = [r for r in twice.collect() if r.user_ident == "u1"][0]
    assert u1.total_views == 5


def test_merge_needs_input():
    with pytest.raises(ValueError):
        S.merge_summaries()


def test_mixed_log_goes_to_smallest_kind(spark, small):
    clicks, logs = small
    mixed = {"page_turns": logs["page_turns"].unionByName(logs["page_enters"].drop("screen_size"))}
    parts = S.partial_summaries(clicks, mixed)
    u1 = [r for r in parts.collect() if r.user_ident == "u1"][0]
    assert (u1.total_views, u1.total_enters) == (0, 8)


def test_unknown_kind_gives_no_rows(spark, small):
    clicks, logs = small
    zoom = {"page_turns": logs["page_turns"].withColumn("event", F.lit("ZOOM"))}
    assert S.partial_summaries(clicks, zoom).count() == 0


def test_empty_exit_log_gives_zeros(spark, small):
    clicks, logs = small
    emptied = dict(logs, page_exits=logs["page_exits"].limit(0))
    rows = {r.user_ident: r for r in S.user_engagement(clicks, emptied).collect()}
    assert len(rows) == 7 and all(r.total_exits == 0 for r in rows.values())


def test_joined_variant_drops_null_user_and_strict_fails(spark, small):
    clicks, logs = small
    strict = E.weigh_events(logs, strict=True)
    with pytest.raises(PySparkException):
        strict.collect()
    joined = rows_of(S.user_engagement_joined(clicks, logs))
    assert len(joined) == 6
    assert all(r[0] is not None for r in joined)
    assert ("u1", 5, 3, 2) in joined


def test_detect_log_kind(small):
    clicks, logs = small
    assert sorted(tuple(r) for r in E.detect_log_kind(clicks, logs).collect()) == [
        ("page_enters", "ENTER_VIEW"),
        ("page_exits", "EXIT_VIEW"),
        ("page_turns", "PAGE_TURN"),
    ]


def test_attribute_events_sentinels(small):
    clicks, logs = small
    rows = E.attribute_events(clicks, logs).collect()
    sentinels = [r for r in rows if r.event == "UNDEFINED"]
    # per log, unmatched click rows: turns 3 (c4, null key, c7), enters 4 (c4, c6 twice, null key), exits 7
    by_log = {}
    for r in sentinels:
        by_log[r.log] = by_log.get(r.log, 0) + 1
    assert by_log == {"page_turns": 3, "page_enters": 4, "page_exits": 7}
    assert all(r.page_view_mode == "None" for r in sentinels)
    # matched pairs: the repeated c6 click doubles its one turn
    matched_turns = [r for r in rows if r.log == "page_turns" and r.event != "UNDEFINED"]
    assert len(matched_turns) == 8


def test_distinct_users_counts_null(small):
    clicks, _ = small
    assert S.distinct_users(clicks).collect()[0].users == 7


def test_preview_orders_bytes_null_first(small):
    clicks, logs = small
    rows = S.preview_summary(S.user_engagement(clicks, logs), 3).collect()
    assert [r.user_ident for r in rows] == [None, "U1", "u1"]


def test_lookup_exact(small):
    clicks, logs = small
    summary = S.user_engagement(clicks, logs)
    assert S.user_lookup(summary, "u1").count() == 1
    assert S.user_lookup(summary, "U1 ").count() == 0
    assert S.user_lookup(summary, None).count() == 0


def test_joined_variant_equals_literal_joins(small):
    clicks, logs = small
    known = {n: df.where(F.col("page_view_mode").isin("DOUBLE_PAGE_MODE", "SINGLE_PAGE_MODE", "None")) for n, df in logs.items()}
    per_log = S.events_per_user(clicks, logs)
    views, enters, exits = (
        per_log.where(F.col("log") == n).select("user_ident", F.col("total_events").alias(m))
        for n, m in (("page_turns", "total_views"), ("page_enters", "total_enters"), ("page_exits", "total_exits"))
    )
    joined = S.join_user_totals(views, enters, exits)
    assert rows_of(joined) == rows_of(S.user_engagement_joined(clicks, known))


def test_hourly_buckets_ignore_session_time_zone(spark, sf001):
    from pagewise.operators.clicks import hourly_page_turns

    turns = load_inputs(spark, sf001).page_turns
    utc = rows_of(hourly_page_turns(turns))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows_of(hourly_page_turns(turns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


@pytest.mark.parametrize("query", [
    lambda c, l: E.filter_defined_events(E.weighted_events(c, l)),
    E.attribute_events,
    E.weighted_events,
    E.join_clicks_events,
    DQ.events_before_click,
    DQ.keyless_or_orphan_rows,
])
def test_events_are_not_sorted_to_join_their_clicks(spark, query):
    """A hot click's events all fall into one task, whose memory a sort would fill."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = query(click_frame(spark), log_frames(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    joined = [line for line in plan.splitlines() if "Join [" in line and "date_time" not in line]
    assert any("ShuffledHashJoin [" in line for line in joined), plan
    assert not any("SortMergeJoin [" in line and line.endswith("Inner") for line in joined), plan
