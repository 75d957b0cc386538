"""The raw collector feed: parsing, routing and reports, against plain
Python over the same lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pagewise.plans.ingest import ingest_feed
from pagewise.sources.tracking import (
    conform_page_events,
    ingest_routes,
    late_tracking_lines,
    tracking_field_coverage,
)
from tests import brute

FEED = "line_id bigint, received_at timestamp, source string, line string"


@pytest.fixture(scope="module")
def feed(spark, sf001):
    path = os.path.join(sf001, "tracking_lines.parquet")
    return spark.read.parquet(path), pq.read_table(path).to_pylist()


def made_up_lines(spark):
    # Made-up collector lines for the test: one per awkward case.
    texts = [
        '{"event": "PAGE_TURN", "brochure_click_uuid": "a", "page": 3, "page_view_mode": "SINGLE_PAGE_MODE"}',
        '﻿{"event": "PAGE_TURN", "brochure_click_uuid": "a", "page": 3, "page_view_mode": "SINGLE_PAGE_MODE"}  ',
        '{"event": "PAGE_TURN", "brochure_click_uuid": "b", "page": "3"}',
        '{"event": "PAGE_TURN", "brochure_click_uuid": "b", "page": 3.5}',
        '{"event": "ENTER_VIEW", "brochure_click_uuid": "c", "ip_address": 17}',
        '{"event": "ZOOM", "brochure_click_uuid": "d"}',
        '{"event": "EXIT_VIEW", "brochure_click_uuid": null}',
        '{"event": "EXIT_VIEW", "brochure_click_uuid": "e", "user_agent": "caf\\u00e9", "extra": [1]}',
        '{"event": "EXIT_VIEW", "brochure_',
        "",
        "[1, 2]",
        '{"brochure_click_uuid": "f", "event": "brochure_click", "no_profile": "false"}',
        '{"brochure_click_uuid": "g", "event": "brochure_click", "location_device_lat": 52, "brochure_id": 7}\r',
    ]
    now = dt.datetime(2026, 3, 3)
    rows = [(i + 1, now, "made-up", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FEED), [{"line_id": r[0], "received_at": r[1], "line": r[3]} for r in rows]


def test_conform_matches_python(feed):
    df, rows = feed
    got = {r[0]: tuple(r[1:]) for r in conform_page_events(df).collect()}
    want = {r["line_id"]: brute.conform(r["line"]) for r in rows}
    assert got == want


def test_routes_match_python(feed):
    df, rows = feed
    got = {r.line_id: (r.route, r.reason) for r in ingest_routes(df).collect()}
    assert got == brute.routes(rows)


def test_routes_of_awkward_lines(spark):
    df, rows = made_up_lines(spark)
    got = {r.line_id: (r.route, r.reason) for r in ingest_routes(df).collect()}
    assert got == brute.routes(rows)
    assert got[2] == ("duplicate", None)
    assert got[3] == ("quarantine", "bad_type") and got[4] == ("quarantine", "bad_type")
    assert got[8] == ("page_exits", None)
    assert got[12] == ("quarantine", "bad_type") and got[13] == ("brochure_clicks", None)


def test_escapes_decoded_and_numbers_not_converted(spark):
    df, _ = made_up_lines(spark)
    rows = {r.line_id: r for r in conform_page_events(df).collect()}
    assert rows[8].user_agent == "café"
    assert rows[5].ip_address is None and rows[3].page is None and rows[1].page == 3
    assert rows[10].malformed and rows[11].malformed and not rows[8].malformed


def test_late_lines_match_python(feed):
    df, rows = feed
    got = {r.line_id: round(r.delay_hours, 6) for r in late_tracking_lines(df).collect()}
    want = {}
    for r in rows:
        c = brute.conform(r["line"])
        if c[0] or c[2] is None:
            continue
        try:
            t = dt.datetime.fromisoformat(c[2]).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        hours = (r["received_at"] - t).total_seconds() / 3600
        if hours > 48:
            want[r["line_id"]] = round(hours, 6)
    assert got == want and len(got) > 0


def test_field_coverage_matches_python(feed):
    df, rows = feed
    got = {(r.kind, r.field): (r.lines, r.present) for r in tracking_field_coverage(df).collect()}
    lines, present, seen = Counter(), Counter(), set()
    for r in rows:
        obj = brute.parse(r["line"])
        if obj is None:
            continue
        ev = obj.get("event")
        kind = None if ev is None else (ev if isinstance(ev, str) else str(ev))
        lines[kind] += 1
        for k, v in obj.items():
            seen.add((kind, k))
            present[(kind, k)] += v is not None
    assert got == {key: (lines[key[0]], present[key]) for key in seen}


def test_batch_ingest_appends_once_and_spots_earlier_texts(spark, feed):
    import tempfile

    from pyspark.sql import functions as F

    df, rows = feed
    out = tempfile.mkdtemp(prefix="pagewise-ingest-")
    first = df.where(F.col("line_id") <= 700)
    routes = {r.line_id: (r.route, r.reason) for r in ingest_feed(spark, first, out).collect()}
    again = {r.line_id: (r.route, r.reason) for r in ingest_feed(spark, first, out).collect()}
    assert routes == again
    everything = {r.line_id: (r.route, r.reason) for r in ingest_feed(spark, df, out).collect()}
    assert everything == brute.routes(rows)
    written = 0
    for table in ("brochure_clicks", "page_turns", "page_enters", "page_exits"):
        t = spark.read.parquet(f"{out}/{table}")
        assert t.count() == t.select("line_id").distinct().count()
        assert {r.line_id for r in t.select("line_id").collect()} == {k for k, v in everything.items() if v[0] == table}
        written += t.count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == sum(1 for v in everything.values() if v[0] == "quarantine")
    assert written + quarantine.count() + sum(1 for v in everything.values() if v[0] == "duplicate") == len(rows)


def test_later_batch_repeating_an_earlier_text_is_a_duplicate(spark):
    import tempfile

    df, _ = made_up_lines(spark)
    out = tempfile.mkdtemp(prefix="pagewise-ingest-")
    ingest_feed(spark, df, out)
    # Made-up redelivery: line 1's text again under a new line id.
    text = df.where("line_id = 1").first().line
    redelivered = spark.createDataFrame([(99, df.first().received_at, "made-up", text)], FEED)
    (row,) = ingest_feed(spark, redelivered, out).collect()
    assert row.route == "duplicate"


def test_text_after_the_object_is_malformed(spark):
    # Made-up lines: one good object, then the same with something behind it.
    good = '{"event": "PAGE_TURN", "page": 3}'
    texts = [good, good + " x", good + "}", good + "]", good + " " + good, good + "," + good, good + '], "w": [1']
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    got = {r.line_id: r.malformed for r in conform_page_events(lines).collect()}
    assert got == {i: i > 0 for i in range(len(texts))}


def test_ingest_goes_on_after_a_write_that_left_an_empty_folder(spark, feed, tmp_path):
    for table in ("brochure_clicks", "_routed_texts", "quarantine"):
        (tmp_path / "out" / table).mkdir(parents=True)
    assert ingest_feed(spark, feed[0].limit(50), str(tmp_path / "out")).count() == 50


def test_a_batch_reads_only_the_texts_of_its_own_buckets(spark, feed, tmp_path):
    from pagewise.plans import ingest

    out = str(tmp_path / "out")
    ingest_feed(spark, feed[0], out)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "out").rglob("*.parquet")}
    small = feed[0].orderBy("line_id").limit(3)
    assert {r.route for r in ingest_feed(spark, small, out, "again").collect()} <= {"brochure_clicks", "page_turns", "page_enters",
                                                                                    "page_exits", "quarantine"}
    read = ingest.earlier_texts(spark, f"{out}/_texts", [3, 5], "again").inputFiles()
    assert read and all("/bucket=3/" in name or "/bucket=5/" in name for name in read)
    # Nothing of the first batch is written anew, and no line twice.
    assert all(p.stat().st_mtime_ns == at for p, at in before.items())
    for table in ("brochure_clicks", "page_turns", "page_enters", "page_exits", "quarantine"):
        ids = [r.line_id for r in spark.read.parquet(f"{out}/{table}").select("line_id").collect()]
        assert len(ids) == len(set(ids))
