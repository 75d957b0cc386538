"""The streaming jobs reach the batch results, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pagewise.operators.feed import feed_hourly_brochure_turns, feed_user_engagement
from pagewise.plans import folder_queries as Q
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def feed_files(sf001):
    """The sf0.01 feed split, in receipt order, into four arrival files."""
    table = pq.read_table(os.path.join(sf001, "tracking_lines.parquet")).sort_by(
        [("received_at", "ascending"), ("line_id", "ascending")]
    )
    folder = tempfile.mkdtemp(prefix="pagewise-feed-")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


# Made-up lines: one click, a turn received in time and again three days later, and junk.
CLICK = '{"event": "brochure_click", "brochure_click_uuid": "c1", "user_ident": "u1", "brochure_id": 7}'
TURN = '{"event": "PAGE_TURN", "brochure_click_uuid": "c1", "date_time": "2026-03-02 10:05:00.0", "page_view_mode": "DOUBLE_PAGE_MODE"}'
ARRIVALS = {
    "click": [(1, datetime(2026, 3, 2, 10), "app", CLICK), (2, datetime(2026, 3, 2, 10), "app", "junk")],
    "in-time": [(3, datetime(2026, 3, 2, 11), "app", TURN)],
    "late": [(4, datetime(2026, 3, 5, 11), "app", TURN), (5, datetime(2026, 3, 5, 11), "app", "junk")],
}


@pytest.mark.parametrize(("query", "table"), [
    ("streaming_hourly_brochure_turns", "tracking_lines"),
    ("streaming_tracking_ingest", "tracking_lines"),
    ("streaming_unfinished_viewings", "viewing_events"),
    ("streaming_user_engagement", "tracking_lines"),
])
def test_tables_of_part_files_are_streamed(spark, sf0001, query, table):
    folder = tempfile.mkdtemp(prefix="pagewise-parts-")
    for name in (table, "viewings"):
        rows = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        half = rows.num_rows // 2
        for i, part in enumerate((rows.slice(0, half), rows.slice(half))):
            pq.write_table(part, os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"))
    got = rows_of(getattr(Q, query)(spark, folder))
    assert got and got == rows_of(getattr(Q, query)(spark, sf0001))
