"""The file-to-file job, the JSON sink and the stored tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pagewise.operators import summaries as S
from pagewise.operators.brochures import daily_user_engagement
from pagewise.operators.clicks import screen_size_distribution, user_sessions
from pagewise.operators.events import (
    click_uuid_daily_totals,
    click_uuid_stats,
    click_uuid_stats_and_kinds,
    stats_from_daily_totals,
)
from pagewise.plans.job import JobSettings, run_engagement_job
from pagewise.plans.review import validate_and_quarantine
from pagewise.plans.upserts import latest_version, upsert_catalogue, upsert_summary, write_daily_partitions, write_next
from pagewise.schemas import CLICK_SCHEMA, PAGE_EVENT_SCHEMA, SUMMARY_SCHEMA
from pagewise.sources.files import data_files, write_json_lines
from pagewise.sources.tables import load_inputs
from tests.conftest import rows_of, sorted_rows
from tests.fixtures import CLICKS, EVENTS, EXPECTED_SUMMARY, KIND_TABLE


def _write_jsonl(path, records):
    with open(path, "w") as fh:
        for rec in records:
            fh.write(json.dumps({k: v for k, v in rec.items() if v is not None}) + "\n")


@pytest.fixture(scope="module")
def json_inputs():
    """The made-up edge-case rows as JSON Lines files, with screen_size
    absent from every enter and one malformed line among the exits."""
    base = tempfile.mkdtemp(prefix="pagewise-json-") + "/"
    _write_jsonl(base + "clicks.json", [{"brochure_click_uuid": u, "user_ident": i, "brochure_click_id": n}
                                         for n, (u, i) in enumerate(CLICKS)])
    for table in ("page_turns", "page_enters", "page_exits"):
        recs = [{"brochure_click_uuid": u, "event": e, "page_view_mode": m, "page": 1}
                for u, e, m in EVENTS if KIND_TABLE[e] == table]
        _write_jsonl(base + f"{table}.json", recs)
    with open(base + "page_exits.json", "a") as fh:
        fh.write('{"brochure_click_uuid": "c3", "event": \n')
    return base


def _settings(base, out="out/summary"):
    return JobSettings(base=base, clicks="clicks.json", page_turns="page_turns.json",
                       page_enters="page_enters.json", page_exits="page_exits.json", output=out)


def test_job_json_to_json(spark, json_inputs):
    result, report = run_engagement_job(spark, _settings(json_inputs))
    assert rows_of(result) == sorted_rows(EXPECTED_SUMMARY)
    assert len(data_files(spark, json_inputs + "out/summary")) == 1
    assert report.inputs["page_exits"]["rows"] == 4 and report.inputs["page_exits"]["keys"] == 3
    assert report.inputs["brochure_clicks"] == {"rows": 9, "keys": 8}


def test_job_missing_input_fails_and_keeps_output(spark, json_inputs):
    run_engagement_job(spark, _settings(json_inputs, "out/kept"))
    before = sorted(os.listdir(json_inputs + "out/kept"))
    broken = JobSettings(base=json_inputs, clicks="nowhere.json", page_turns="page_turns.json",
                         page_enters="page_enters.json", page_exits="page_exits.json", output="out/kept")
    with pytest.raises(AnalysisException):
        run_engagement_job(spark, broken)
    assert sorted(os.listdir(json_inputs + "out/kept")) == before


def test_job_stopped_while_writing_leaves_the_old_output(spark, json_inputs, monkeypatch):
    from pagewise.sources import files

    settings = _settings(json_inputs, "out/stopped")
    before = rows_of(run_engagement_job(spark, settings)[0])
    out = settings.location(settings.output)

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("write_json_lines", "rename_folder"):
        with monkeypatch.context() as patched:
            patched.setattr(files, step, stop)
            with pytest.raises(KeyboardInterrupt):
                run_engagement_job(spark, settings)
        assert rows_of(spark.read.schema(SUMMARY_SCHEMA).json(out)) == before
    # Stopped between two renames, the old output is set aside; the next run goes on from there.
    os.rename(out, f"{out}_replaced")
    assert rows_of(run_engagement_job(spark, settings)[0]) == before
    assert len(data_files(spark, out)) == 1 and not os.path.exists(f"{out}_replaced")


def test_job_warns_on_logs_without_keys(spark, json_inputs):
    _write_jsonl(json_inputs + "keyless.json", [{"click_uuid": "c1", "page_view_mode": "SINGLE_PAGE_MODE"}])
    settings = JobSettings(base=json_inputs, clicks="clicks.json", page_turns="keyless.json",
                           page_enters="page_enters.json", page_exits="page_exits.json", output="out/warned")
    _, report = run_engagement_job(spark, settings)
    assert any("page_turns" in w for w in report.warnings)


def test_json_round_trip_one_file(spark, sf001):
    inp = load_inputs(spark, sf001)
    summary = S.user_engagement(inp.clicks, inp.logs)
    out = tempfile.mkdtemp(prefix="pagewise-sink-")
    write_json_lines(summary, out)
    write_json_lines(summary, out)
    back = spark.read.schema(summary.schema).json(out)
    assert len(data_files(spark, out)) == 1
    assert rows_of(back) == rows_of(summary)
    assert back.where(F.col("user_ident").isNull()).count() == 1


def test_summary_upsert_is_idempotent_and_order_free(spark, sf001):
    inp = load_inputs(spark, sf001)
    early = inp.clicks.where(F.col("date_time") < "2026-03-09")
    late = inp.clicks.where(~(F.col("date_time") < "2026-03-09"))
    a, b = S.user_engagement(early, inp.logs), S.user_engagement(late, inp.logs)
    t1, t2 = tempfile.mkdtemp(prefix="pagewise-t1-"), tempfile.mkdtemp(prefix="pagewise-t2-")
    upsert_summary(spark, t1, a)
    first = rows_of(upsert_summary(spark, t1, b))
    assert rows_of(upsert_summary(spark, t1, b)) == first
    upsert_summary(spark, t2, b)
    assert rows_of(upsert_summary(spark, t2, a)) == first


def test_catalogue_upsert_keeps_newest_and_deletes(spark):
    # Made-up catalogue change records.
    cols = ["id", "version", "publisher_id", "title", "state", "page_count", "valid_from", "valid_until",
            "max_distance", "history_timestamp", "operation"]
    schema = "id long, version long, publisher_id long, title string, state string, page_count long, " \
             "valid_from string, valid_until string, max_distance double, history_timestamp string, operation string"

    def rec(i, v, ts, op):
        return (i, v, 1, f" t{v} ", "PUBLISHED", 10, None, None, 5.0, ts, op)

    table = tempfile.mkdtemp(prefix="pagewise-cat-")
    first = spark.createDataFrame([rec(1, 2, "2026-03-05 10:00:00.00", "U"), rec(2, 1, "2026-03-05 10:00:00.0", "I")], schema)
    upsert_catalogue(spark, table, first)
    late_old = spark.createDataFrame([rec(1, 1, "2026-03-04 10:00:00.000", "I"),
                                      rec(2, 2, "2026-03-06 09:00:00.0", "D")], schema)
    current = {r.id: r for r in upsert_catalogue(spark, table, late_old).collect()}
    assert set(current) == {1} and current[1].version == 2 and current[1].title == " t2 "
    resurrect = spark.createDataFrame([rec(2, 1, "2026-03-05 11:00:00.0", "U")], schema)
    again = {r.id for r in upsert_catalogue(spark, table, resurrect).collect()}
    assert again == {1}
    assert list(current[1].asDict()) == cols[:-1]


def test_daily_partitions_replace_one_day(spark, sf001):
    inp = load_inputs(spark, sf001)
    daily = daily_user_engagement(inp.clicks, inp.logs)
    path = os.path.join(tempfile.mkdtemp(prefix="pagewise-daily-"), "t")
    stored = write_daily_partitions(spark, daily, path)
    days = sorted(d for d in os.listdir(path) if d.startswith("click_day="))
    assert len(days) == daily.select("click_day").distinct().count()
    one = daily.select("click_day").where(F.col("click_day").isNotNull()).first()[0]
    halved = daily.withColumn("total_views", F.col("total_views") * 0)
    write_daily_partitions(spark, halved, path, days=[one])
    after = spark.read.schema(daily.schema).parquet(path)
    assert after.where(F.col("click_day") == one).agg(F.sum("total_views")).first()[0] == 0
    others = after.where(F.col("click_day") != one).agg(F.sum("total_views")).first()[0]
    assert others == stored.where(F.col("click_day") != one).agg(F.sum("total_views")).first()[0]
    per_user = daily.groupBy("user_ident").agg(F.sum("total_views").alias("v"))
    summary = S.user_engagement(inp.clicks, inp.logs).select("user_ident", F.col("total_views").alias("v"))
    assert rows_of(per_user) == rows_of(summary)


def test_stored_uuid_totals_serve_the_per_uuid_stats(spark, sf001):
    inp = load_inputs(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="pagewise-uuid-totals-"), "t")
    stored = write_daily_partitions(spark, click_uuid_daily_totals(inp.logs), path, day_column="event_day")
    assert rows_of(stats_from_daily_totals(stored, inp.logs)) == rows_of(click_uuid_stats(inp.logs))


def test_uuid_daily_totals_split_days_and_keep_odd_rows(spark):
    def ev(uuid, t, event, mode):
        return (uuid, t, event, None, 1, mode, None, None)

    turns = spark.createDataFrame(
        [
            ev("a", "2026-03-02 23:59:59.0", "PAGE_TURN", "DOUBLE_PAGE_MODE"),
            ev("a", "2026-03-03 00:00:00.0", "PAGE_TURN", "SINGLE_PAGE_MODE"),
            ev("a", "2026-03-03 00:00:01.0", "PAGE_TURN", "SCROLL_MODE"),
            ev("a", "not a time", "PAGE_TURN", "SINGLE_PAGE_MODE"),
            ev(None, "2026-03-03 00:00:00.0", "PAGE_TURN", "DOUBLE_PAGE_MODE"),
        ],
        PAGE_EVENT_SCHEMA,
    )
    exits = spark.createDataFrame(
        [ev("a", "2026-03-03 01:00:00.0", "UNDEFINED", None), ev("a", "2026-03-03 01:00:00.0", None, None)],
        PAGE_EVENT_SCHEMA,
    )
    got = {
        (str(r.event_day), r.w_t, r.n_t, r.k_t, r.n_x, r.k_x)
        for r in click_uuid_daily_totals({"t": turns, "x": exits}).collect()
    }
    assert got == {
        ("2026-03-02", 2, 1, "PAGE_TURN", 0, None),
        ("2026-03-03", 1, 2, "PAGE_TURN", 2, None),
        ("None", 1, 1, "PAGE_TURN", 0, None),
    }


def test_sessions_split_only_on_longer_gaps(spark):
    def click(i, user, t):
        rec = {f.name: None for f in CLICK_SCHEMA.fields}
        rec.update(brochure_click_id=i, user_ident=user, date_time=t)
        return tuple(rec[f.name] for f in CLICK_SCHEMA.fields)

    rows = [
        click(1, "u", "2026-03-02 10:00:00.00"),
        click(2, "u", "2026-03-02 10:30:00.00"),   # exactly the gap: same session
        click(2, "u", "2026-03-02 10:30:00.00"),   # repeated click row
        click(3, "u", "2026-03-02 11:00:00.001"),  # just over the gap: new session
        click(4, "u", "2026-03-02 11:00:00.001"),  # equal time never splits
        click(5, "v", "2026-03-02 10:00:00.00"),
    ]
    got = sorted((r.user_ident, r.clicks) for r in user_sessions(spark.createDataFrame(rows, CLICK_SCHEMA)).collect())
    assert got == [("u", 2), ("u", 2), ("v", 1)]


def test_review_writes_quarantine(spark, sf001):
    inp = load_inputs(spark, sf001)
    out = tempfile.mkdtemp(prefix="pagewise-review-")
    report, warnings = validate_and_quarantine(spark, inp.clicks, inp.logs, out)
    (run,) = os.listdir(out)
    quarantined = spark.read.parquet(os.path.join(out, run, "quarantine"))
    totals = report.agg(F.sum("null_keys"), F.sum("orphans")).first()
    assert quarantined.count() == totals[0] + totals[1]
    assert warnings == []


def test_sessions_match_brute_force_across_buckets(spark):
    import datetime as dt
    import random

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    gap = dt.timedelta(minutes=30)
    times = {"hot": [], "u2": [], "u3": []}
    for user in times:
        t = base
        for _ in range(400 if user == "hot" else 40):
            step = rng.choice([gap, gap + dt.timedelta(milliseconds=1), gap - dt.timedelta(milliseconds=1),
                               dt.timedelta(0), dt.timedelta(minutes=rng.randint(0, 90)),
                               dt.timedelta(milliseconds=rng.randint(0, 5000))])
            t = t + step
            times[user].append(t)

    def click(i, user, t):
        rec = {f.name: None for f in CLICK_SCHEMA.fields}
        rec.update(brochure_click_id=i, user_ident=user, date_time=t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3])
        return tuple(rec[f.name] for f in CLICK_SCHEMA.fields)

    rows, i = [], 0
    for user, ts in times.items():
        for t in ts:
            rows.append(click(i, user, t))
            i += 1
    got = sorted((r.user_ident, r.session_start, r.session_end, r.clicks)
                 for r in user_sessions(spark.createDataFrame(rows, CLICK_SCHEMA)).collect())
    want = []
    for user, ts in times.items():
        ts = sorted(ts)
        start, prev, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - prev > gap:
                want.append((user, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((user, start, prev, n))
    assert got == sorted(want)


def test_absent_field_reads_null_and_malformed_line_modes(spark, json_inputs):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from pagewise.schemas import PAGE_ENTER_SCHEMA, PAGE_EXIT_SCHEMA
    from pagewise.sources.files import read_records

    enters = read_records(spark, json_inputs + "page_enters.json", PAGE_ENTER_SCHEMA)
    assert enters.where(F.col("screen_size").isNotNull()).count() == 0 and enters.count() == 5
    exits = read_records(spark, json_inputs + "page_exits.json", PAGE_EXIT_SCHEMA)
    assert exits.count() == 4
    assert exits.where(F.col("brochure_click_uuid").isNull() & F.col("event").isNull()).count() == 1
    with pytest.raises((PySparkException, Py4JJavaError), match="page_exits.json|MALFORMED"):
        read_records(spark, json_inputs + "page_exits.json", PAGE_EXIT_SCHEMA, mode="FAILFAST").collect()


def test_review_warns_on_a_log_without_keys(spark):
    from tests.fixtures import click_frame, log_frames

    logs = log_frames(spark)
    logs["page_exits"] = logs["page_exits"].withColumn("brochure_click_uuid", F.lit(None).cast("string"))
    out = tempfile.mkdtemp(prefix="pagewise-review-")
    _, warnings = validate_and_quarantine(spark, click_frame(spark), logs, out)
    assert len(warnings) == 1 and "page_exits" in warnings[0]


def test_unfinished_version_is_neither_read_nor_in_the_way(spark, tmp_path):
    table = str(tmp_path / "summary")
    row = spark.createDataFrame([("u", 1)], "user_ident string, views long")
    write_next(spark, table, row)
    (tmp_path / "summary" / "version=1").mkdir()
    assert latest_version(spark, table) == 0
    assert rows_of(write_next(spark, table, row)) == [("u", 1)]
    assert latest_version(spark, table) == 2


def test_a_day_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "daily")
    both = spark.createDataFrame([("u", "2026-03-02"), ("v", "2026-03-03")], "user_ident string, day string")
    both = both.withColumn("click_day", F.to_date("day")).drop("day")
    write_daily_partitions(spark, both, path)
    stored = write_daily_partitions(spark, both.where("user_ident = 'v'"), path, days=["2026-03-02"])
    assert [r.user_ident for r in stored.collect()] == ["v"]


def test_screen_size_with_a_line_break_has_no_width(spark):
    sizes = spark.createDataFrame([("a", "320x480"), ("b", "320x480\n")], "brochure_click_uuid string, screen_size string")
    got = {r.screen_size: r.width for r in screen_size_distribution(sizes).collect()}
    assert got == {"320x480": 320, "320x480\n": None}


def test_kinds_are_found_without_sorting_events(spark, sf001):
    inp = load_inputs(spark, sf001)
    stats = click_uuid_stats_and_kinds(inp.logs)
    assert rows_of(stats) == rows_of(click_uuid_stats(inp.logs))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    first = plan[plan.rindex("Exchange hashpartitioning") :]  # what runs over the events themselves
    assert "HashAggregate" in first and "SortAggregate" not in first
