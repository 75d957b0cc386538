"""The app viewer's reports and models, publisher statements and erasure, on made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pagewise.operators.clicks import reader_retention
from pagewise.operators.publishers import publisher_statement
from pagewise.operators.viewing_models import brochure_recommendations, exit_propensity_by_behaviour, placed
from pagewise.operators.viewings import page_attention_by_brochure, reading_depth_by_brochure
from pagewise.plans.erasure import TABLES, erase_users
from pagewise.plans.upserts import read_latest, write_publisher_statements
from pagewise.schemas import CLICK_SCHEMA, PAGE_TURN_SCHEMA
from pagewise.session import scratch_folder
from pagewise.streaming import viewings as V
from tests.conftest import rows_of

START = datetime(2026, 3, 2, 10)
VIEWINGS = "viewing_id long, install_id long, user_ident string, brochure_id long, opened_at timestamp"
HISTORY = "id long, history_timestamp string, page_count long, publisher_id long"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(viewing, seconds, kind, page=None):
    return (viewing, at(seconds), kind, page, None)


def records(spark, schema, rows):
    """Rows of a declared record, given as the fields that aren't null."""
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_depth_uses_the_record_in_force(spark):
    viewings = spark.createDataFrame(
        [(1, 1, None, 7, at(0)), (2, 1, None, 7, at(0)), (3, 1, None, 7, at(-9000)), (4, 1, None, 8, at(0))], VIEWINGS)
    history = spark.createDataFrame(
        [(7, "2026-03-02 09:00:00", 10, 1), (7, "2026-03-02 09:00:00", 20, 1), (7, "2026-03-02 11:00:00", 5, 1),
         (8, "2026-03-01 00:00:00", 0, 1)], HISTORY)
    events = spark.createDataFrame([event(1, 5, "PAGE_TURN", 5), event(1, 5, "PAGE_TURN", 5), event(2, 9, "EXIT_VIEW", 9)],
                                   V.EVENT_SCHEMA)
    # Viewing 1 reached page 5 of 20, viewing 2 turned no page, 3 came too early and 4 has no pages.
    assert rows_of(reading_depth_by_brochure(viewings, events, history)) == [(7, START.date(), 2, 0.125)]


def test_a_page_stays_until_the_next_event(spark):
    viewings = spark.createDataFrame([(1, 1, None, 7, at(0)), (2, 1, None, None, at(0))], VIEWINGS)
    events = spark.createDataFrame(
        [event(1, 0, "PAGE_TURN", 1), event(1, 0, "PAGE_TURN", 2), event(1, 2.5, "PAGE_TURN"), event(1, 6, "PAGE_TURN", 3),
         event(2, 0, "PAGE_TURN", 1), event(9, 0, "PAGE_TURN", 1)], V.EVENT_SCHEMA)
    assert rows_of(page_attention_by_brochure(viewings, events)) == [(7, 2, 1, 2.5), (7, 3, 1, 0.0)]


def test_retention_counts_each_reader_once_a_day(spark):
    days = [("a", "2026-03-01 10:00:00"), ("a", "2026-03-01 11:00:00"), ("a", "2026-03-04 10:00:00"),
            ("b", "2026-03-01 10:00:00"), ("A", "2026-03-04 10:00:00"), (None, "2026-03-01 10:00:00"), ("c", "soon")]
    clicks = records(spark, CLICK_SCHEMA, [{"user_ident": u, "date_time": t} for u, t in days])
    got = [(str(r.cohort_day), r.days_later, r.cohort_size, r.users, r.share) for r in reader_retention(clicks).collect()]
    assert sorted(got) == [("2026-03-01", 0, 2, 2, 1.0), ("2026-03-01", 3, 2, 1, 0.5), ("2026-03-04", 0, 1, 1, 1.0)]


def test_clicks_are_credited_to_the_publisher_at_click_time(spark):
    def click(number, brochure, time, user="u", uuid=None):
        return {"brochure_click_id": number, "brochure_id": brochure, "date_time": time, "user_ident": user,
                "brochure_click_uuid": uuid}

    id_type = type(CLICK_SCHEMA["brochure_click_id"].dataType).__name__
    first, second, third, fourth = (str(i) if id_type == "StringType" else i for i in range(1, 5))
    clicks = records(spark, CLICK_SCHEMA, [
        click(first, 7, "2026-03-01 00:00:00"),  # before the first record
        click(second, 7, "2026-03-05 00:00:00", "v", "x"), click(second, 7, "2026-03-05 00:00:00", "v", "x"),
        click(third, 7, "soon"), click(fourth, 99, "2026-03-05 00:00:00")])
    turns = records(spark, PAGE_TURN_SCHEMA, [{"brochure_click_uuid": "x", "page_view_mode": "DOUBLE_PAGE_MODE"}] * 2)
    history = spark.createDataFrame([(7, "2026-03-02 00:00:00", 1, 10), (7, "2026-03-04 00:00:00", 1, 20),
                                     (7, "2026-03-04 00:00:00", 1, 30)], HISTORY)
    assert rows_of(publisher_statement(clicks, turns, history)) == [(None, 1, 1, 1, 0), (10, 1, 2, 1, 0), (30, 1, 1, 1, 4)]


def test_exit_model_learns_from_reading(spark):
    viewings = spark.createDataFrame([(i, i, None, 1, at(0)) for i in range(400)], VIEWINGS)
    # Made up: those who turn many pages close the viewer, and every tenth has no event at all.
    rows = [event(i, s, "PAGE_TURN", s) for i in range(400) if i % 10 for s in range(1, 12 if i % 2 else 3)]
    rows += [event(i, 99, "EXIT_VIEW") for i in range(400) if i % 2]
    got = exit_propensity_by_behaviour(viewings, spark.createDataFrame(rows, V.EVENT_SCHEMA)).collect()
    assert len(got) == 400 and 40 <= sum(r.held_out for r in got) <= 160
    assert min(r.exit_probability for r in got if r.exited) > max(r.exit_probability for r in got if not r.exited)
    assert exit_propensity_by_behaviour(viewings.limit(0), spark.createDataFrame(rows, V.EVENT_SCHEMA)).count() == 0


def test_recommendations_follow_taste(spark):
    # Made up: even installs open brochures 0 to 19, odd ones 100 to 119, each all but a few of them.
    pairs = [(u, 100 * (u % 2) + b) for u in range(60) for b in range(20) if (u // 2 + b) % 4]
    pairs += [(1000, b) for b in {b for _, b in pairs}]  # has opened everything
    viewings = spark.createDataFrame([(i, u, None, b, at(0)) for i, (u, b) in enumerate(pairs)], VIEWINGS)
    got = brochure_recommendations(viewings, "2026-03-14 00:00:00", n=3, tastes=2).collect()
    assert {(r.install_id, r.rank) for r in got} == {(u, k) for u in range(60) for k in (1, 2, 3)}
    assert all(r.brochure_id // 100 == r.install_id % 2 for r in got)
    assert not {(r.install_id, r.brochure_id) for r in got} & set(pairs)
    assert brochure_recommendations(viewings, "2026-03-01 00:00:00").count() == 0
    one = brochure_recommendations(viewings.where("viewing_id IN (0, 20)"), "2026-03-14 00:00:00")
    assert one.count() <= 2


@pytest.fixture
def stored_about_users(spark):
    """Made-up rows of two users who share the click uuid x."""
    clicks = [("Ann", "x"), ("bob", "x"), ("bob", "y"), (None, None)]
    log = [{"brochure_click_uuid": u} for u in ("x", "x", "y", None)]
    lines = ['{"user_ident": "ANN", "brochure_click_uuid": "p"}', '{"brochure_click_uuid": "p"}', '{"brochure_click_uuid": "q"}',
             '{"user_ident": "ann ", "brochure_click_uuid": "r"}', "cut off: aNN", '{"note": "ann"}']
    tables = {name: records(spark, PAGE_TURN_SCHEMA, log) for name in ("page_turns", "page_enters", "page_exits")}
    tables["brochure_clicks"] = records(
        spark, CLICK_SCHEMA, [{"user_ident": user, "brochure_click_uuid": uuid} for user, uuid in clicks])
    tables["viewings"] = spark.createDataFrame([(1, 1, "ann", 1, at(0)), (2, 1, None, 1, at(0))], VIEWINGS)
    tables["viewing_events"] = spark.createDataFrame([event(1, 0, "PAGE_TURN"), event(2, 0, "PAGE_TURN")], V.EVENT_SCHEMA)
    tables["tracking_lines"] = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    return tables


ERASED = {"page_turns": 2, "page_enters": 2, "page_exits": 2, "viewing_events": 1, "brochure_clicks": 1, "viewings": 1,
          "tracking_lines": 3}


def test_erasure_counts_and_repeats(spark, stored_about_users):
    out = scratch_folder(spark, "erasure")
    first = {r.table_name: (r.rows_before, r.rows_erased, r.rows_kept) for r in erase_users(spark, stored_about_users, ["aNn"], out).collect()}
    assert {name: counts[1] for name, counts in first.items()} == ERASED
    assert all(before == erased + kept for before, erased, kept in first.values())
    assert [r.line_id for r in read_latest(spark, f"{out}/tracking_lines").orderBy("line_id").collect()] == [2, 3, 5]
    assert all(r.rows_erased == 0 for r in erase_users(spark, stored_about_users, ["aNn"], out).collect())


@pytest.mark.parametrize("stop_at", TABLES)
def test_a_stopped_erasure_is_completed(spark, stored_about_users, stop_at, monkeypatch):
    from pagewise.plans import erasure

    out, write = scratch_folder(spark, "erasure"), erasure.write_next

    def stopping(spark, table, rows):
        if table.endswith(f"/{stop_at}"):
            raise KeyboardInterrupt
        return write(spark, table, rows)

    monkeypatch.setattr(erasure, "write_next", stopping)
    with pytest.raises(KeyboardInterrupt):
        erase_users(spark, stored_about_users, ["ann"], out)
    monkeypatch.setattr(erasure, "write_next", write)
    erase_users(spark, stored_about_users, ["ann"], out)
    left = {name: stored_about_users[name].count() - read_latest(spark, f"{out}/{name}").count() for name in TABLES}
    assert left == ERASED


def test_statements_are_replaced_whole(spark, tmp_path):
    columns = "publisher_id long, brochures long, clicks long, readers long, views long"
    for publishers in ([1, 2, None], [2]):
        rows = [(p, 1, 10, 5, 20) for p in publishers]
        stored = write_publisher_statements(spark, str(tmp_path / "statements"), spark.createDataFrame(rows, columns))
        assert rows_of(stored) == rows_of(read_latest(spark, str(tmp_path / "statements")).select(*stored.columns))
        assert {r.publisher_id for r in stored.collect()} == set(publishers)


def test_places_run_through_all_ranges(spark):
    rows = spark.range(3000).select((F.col("id") % 7 % 2).alias("list"), (F.col("id") % 11).alias("opens"), "id")
    got = placed(rows.repartition(5), "list", F.desc("opens"), "id").collect()
    for group in (0, 1):
        own = sorted((r for r in got if r.list == group), key=lambda r: (-r.opens, r.id))
        assert [r.place for r in own] == list(range(1, len(own) + 1))
    assert len(got) == 3000
