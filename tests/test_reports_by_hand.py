"""Reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from pagewise.functions.columns import is_known_mode
from pagewise.operators import brochures, catalogue, clicks, events, summaries
from pagewise.schemas import CLICK_SCHEMA
from pagewise.sources.tables import read_clicks
from pagewise.sources.tracking import late_tracking_lines, tracking_field_coverage
from tests.conftest import rows_of
from tests.fixtures import click_frame, log_frames


def test_clicks_are_read_with_the_declared_columns(spark, tmp_path):
    stored = click_frame(spark).drop("user_agent").selectExpr("*", "'x' AS unknown_column")
    stored.write.parquet(str(tmp_path / "brochure_clicks.parquet"))
    got = read_clicks(spark, str(tmp_path))
    assert got.columns == CLICK_SCHEMA.fieldNames()
    assert sorted(r.brochure_click_id for r in got.collect()) == list(range(100, 109))
    assert {r.user_agent for r in got.collect()} == {None}


def test_top_users(spark):
    rows = [("b", 5, 0), ("a", 5, 9), (None, 99, 0), ("c", 7, 0), ("d", 1, 0)]
    summary = spark.createDataFrame(rows, "user_ident string, total_views long, total_enters long")
    got = [tuple(r) for r in brochures.top_users_by_views(summary, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 7), (2, "a", 5), (3, "b", 5)]


def test_strict_weights_equal_the_others_on_known_modes(spark):
    logs = {name: df.where(is_known_mode()) for name, df in log_frames(spark).items()}
    strict = rows_of(events.weigh_events(logs, strict=True))
    assert len(strict) == 15 and strict == rows_of(events.weigh_events(logs))


def test_one_user(spark):
    def of(ident):
        return rows_of(summaries.one_user_engagement(click_frame(spark), log_frames(spark), ident))

    assert of("u1") == [("u1", 5, 3, 2, 0)]
    assert of("u3") == [("u3", 0, 0, 0, 0)]
    assert of("nobody") == of(None) == []


V1 = (7, 1, "U", "2026-03-01 00:00:00", "2026-02-01 00:00:00", "2026-03-01 00:00:00")
V2 = (7, 2, "D", "2026-03-02 10:00:00", "2026-03-01 00:00:00", None)
V3 = (7, 3, "U", "2026-03-02 10:00:01", "2026-03-01 00:00:00", None)
OTHER = (8, 9, "U", "2026-03-02 09:00:00", "2026-03-01 00:00:00", None)


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([V3, V1, V2, V2, OTHER], [(100, 7, 2, "D", False)]),
        ([V1, V3], [(100, 7, 1, "U", True)]),
        ([V3, OTHER], []),
    ],
)
def test_version_in_force_at_a_click(spark, history, expected):
    columns = "id long, version long, operation string, history_timestamp string, valid_from string, valid_until string"
    got = catalogue.clicks_outside_validity(click_frame(spark, [("c1", "u1")]), spark.createDataFrame(history, columns))
    assert rows_of(got) == expected


def test_co_readers(spark):
    rows = [("u1", 1), ("u1", 2), ("u1", 3), ("u1", 1), ("u2", 1), ("u2", 2), ("u3", 3), ("u3", 4), (None, 1), (None, 3)]
    reads = spark.createDataFrame(rows, "user_ident string, brochure_id long")
    assert rows_of(brochures.brochure_co_readers(reads)) == [(1, 2, 2)]
    assert len(brochures.brochure_co_readers(reads, min_shared=1).collect()) == 4


def test_event_paths(spark):
    got = {r.brochure_click_uuid: (r.path, r.events) for r in clicks.click_event_paths(log_frames(spark)).collect()}
    assert got["c1"] == (["E", "T", "T"], 3)
    assert got["c2"] == (["E", "T", "X"], 3)
    assert got["c3"] == (["E", "T", "T", "X", "X"], 5)
    assert None not in got


def test_hourly_turns(spark):
    got = rows_of(clicks.hourly_page_turns(log_frames(spark)["page_turns"]))
    assert got == [(datetime(2026, 3, 2, 10), 9, 10)]


def test_screen_sizes(spark):
    rows = [("320x480", "c1"), ("320x480", "c1"), ("320x480\n", "c2"), ("wide", "c3"), (None, "c4")]
    got = clicks.screen_size_distribution(spark.createDataFrame(rows, "screen_size string, brochure_click_uuid string"))
    assert {tuple(r) for r in got.collect()} == {
        ("320x480", 320, 480, 2, 1), ("320x480\n", None, None, 1, 1), ("wide", None, None, 1, 1)}


def test_feed_fields_and_late_lines(spark):
    texts = ['{"event": "A", "x": null}', '{"event": "A", "x": 1}', '{"x": [2]}', "{}", "junk",
             '{"event": "B", "date_time": "2026-03-01 00:00:00.0"}', '{"event": "B", "date_time": "soon"}']
    lines = spark.createDataFrame(
        [(i, datetime(2026, 3, 3, 0, 0, 1), text) for i, text in enumerate(texts)],
        "line_id long, received_at timestamp, line string")
    assert {tuple(r) for r in tracking_field_coverage(lines).collect()} == {
        ("A", "event", 2, 2), ("A", "x", 2, 1), (None, "x", 2, 1), ("B", "event", 2, 2), ("B", "date_time", 2, 2)}
    assert [(r.line_id, r.event_time) for r in late_tracking_lines(lines).collect()] == [(5, datetime(2026, 3, 1))]
