"""Every query as a function of (spark, folder).

`folder` holds the tracking tables as `<name>.parquet`.  Each function reads
what it needs with the declared schemas and returns a lazy DataFrame; nothing
runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import events as E
from pagewise.operators import summaries as S
from pagewise.sources.tables import load_inputs


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.user_engagement(inp.clicks, inp.logs)


def attribute_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return E.attribute_events(inp.clicks, inp.logs)


def page_weight(spark: SparkSession, folder: str) -> DataFrame:
    return E.weigh_events(load_inputs(spark, folder).logs)


def page_weight_strict(spark: SparkSession, folder: str) -> DataFrame:
    return E.weigh_events(load_inputs(spark, folder).logs, strict=True)


def weighted_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return E.weighted_events(inp.clicks, inp.logs)


def filter_defined_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return E.filter_defined_events(E.weighted_events(inp.clicks, inp.logs))


def detect_log_kind(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return E.detect_log_kind(inp.clicks, inp.logs)


def join_clicks_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return E.join_clicks_events(inp.clicks, inp.logs)


def partial_summaries(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.partial_summaries(inp.clicks, inp.logs)


def merge_summaries(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    parts = S.partial_summaries(inp.clicks, inp.logs)
    return S.merge_summaries(parts)


def events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.events_per_user(inp.clicks, inp.logs)


def user_engagement_joined(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.user_engagement_joined(inp.clicks, inp.logs)


def user_lookup(spark: SparkSession, folder: str, ident: str = "000000000000000") -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.one_user_engagement(inp.clicks, inp.logs, ident)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    tables = {"brochure_clicks": inp.clicks, **inp.logs}
    tables["user_engagement"] = S.user_engagement(inp.clicks, inp.logs)
    return S.row_counts(tables)


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_users(load_inputs(spark, folder).clicks)


def preview_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.preview_summary(user_engagement(spark, folder))


# --- sources, sinks and the file-to-file job -------------------------------

def scan_clicks(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tables import read_clicks

    return read_clicks(spark, folder)


def scan_page_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.tag_logs(load_inputs(spark, folder).logs)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tables import read_table
    from pagewise.sources.tracking import conform_page_events

    return conform_page_events(read_table(spark, folder, "tracking_lines"))


def sink_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.schemas import SUMMARY_SCHEMA
    from pagewise.session import scratch_folder
    from pagewise.sources.files import write_json_lines

    out = scratch_folder(spark, "user-engagement-json")
    write_json_lines(user_engagement(spark, folder), out, files=1)
    return spark.read.schema(SUMMARY_SCHEMA).json(out)


def engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file-to-file job over the folder's tables, output to a scratch folder.

    The base is empty and each path is a full location, so nothing is written
    next to the inputs.
    """
    from pagewise.plans.job import JobSettings, run_engagement_job
    from pagewise.session import scratch_folder

    root = folder.rstrip("/")
    settings = JobSettings(
        base="",
        clicks=f"{root}/brochure_clicks.parquet",
        page_turns=f"{root}/page_turns.parquet",
        page_enters=f"{root}/page_enters.parquet",
        page_exits=f"{root}/page_exits.parquet",
        output=scratch_folder(spark, "engagement-output"),
        input_format="parquet",
    )
    result, _ = run_engagement_job(spark, settings)
    return result


def ingest_tracking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route the feed into typed tables and a quarantine under a scratch
    folder; return the routing of every line."""
    from pagewise.plans.ingest import ingest_feed
    from pagewise.session import scratch_folder
    from pagewise.sources.tables import read_table

    return ingest_feed(spark, read_table(spark, folder, "tracking_lines"), scratch_folder(spark, "feed-ingest"))


# --- data quality -----------------------------------------------------------

def dedup_clicks(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.quality import dedup_clicks as op

    return op(load_inputs(spark, folder).clicks)


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.quality import dedup_events as op

    return op(load_inputs(spark, folder).logs)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.quality import orphan_events as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.logs)


def clicks_without_events(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.quality import clicks_without_events as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.logs)


def events_before_click(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.quality import events_before_click as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.logs)


def user_ident_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.quality import user_ident_case_variants as op

    return op(load_inputs(spark, folder).clicks)


def validate_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.plans.review import validate_and_quarantine
    from pagewise.session import scratch_folder

    inp = load_inputs(spark, folder)
    report, _ = validate_and_quarantine(spark, inp.clicks, inp.logs, scratch_folder(spark, "event-quarantine"))
    return report


# --- per click and per user ---------------------------------------------------

def click_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import click_engagement as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.logs)


def max_page_per_click(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import max_page_per_click as op

    return op(load_inputs(spark, folder).page_turns)


def dwell_time_per_click(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import dwell_time_per_click as op

    inp = load_inputs(spark, folder)
    return op(inp.page_enters, inp.page_exits)


def click_event_paths(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import click_event_paths as op

    return op(load_inputs(spark, folder).logs)


def hourly_page_turns(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import hourly_page_turns as op

    return op(load_inputs(spark, folder).page_turns)


def screen_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import screen_size_distribution as op

    return op(load_inputs(spark, folder).page_enters)


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import user_activity_span as op

    return op(load_inputs(spark, folder).clicks)


def user_sessions(spark: SparkSession, folder: str, gap_minutes: float = 30.0) -> DataFrame:
    from pagewise.operators.clicks import user_sessions as op

    return op(load_inputs(spark, folder).clicks, gap_minutes)


def reader_retention(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.clicks import reader_retention as op

    return op(load_inputs(spark, folder).clicks)


# --- per brochure -------------------------------------------------------------

def brochure_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import brochure_engagement as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.logs)


def brochure_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import brochure_daily_engagement as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def top_brochures_per_day(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import top_brochures_per_day as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def top_users_by_views(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import top_users_by_views as op

    return op(user_engagement(spark, folder))


def engagement_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import engagement_by_origin as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def mode_share_by_brochure(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import mode_share_by_brochure as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def zip_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import zip_engagement as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def brochure_co_readers(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import brochure_co_readers as op

    return op(load_inputs(spark, folder).clicks)


# --- catalogue ----------------------------------------------------------------

def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tables import read_table

    return read_table(spark, folder, "brochures")


def brochure_catalogue_current(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.plans.upserts import upsert_catalogue
    from pagewise.session import scratch_folder

    return upsert_catalogue(spark, scratch_folder(spark, "catalogue-current"), _catalogue(spark, folder))


def clicks_outside_validity(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.catalogue import clicks_outside_validity as op

    return op(load_inputs(spark, folder).clicks, _catalogue(spark, folder))


def clicks_beyond_max_distance(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.catalogue import clicks_beyond_max_distance as op

    return op(load_inputs(spark, folder).clicks, _catalogue(spark, folder))


def publisher_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the statements with a folder for each publisher, in a table of its own, and returns them."""
    from pagewise.operators.publishers import publisher_statement as op
    from pagewise.plans.upserts import write_publisher_statements
    from pagewise.session import scratch_folder

    inp = load_inputs(spark, folder)
    statement = op(inp.clicks, inp.page_turns, _catalogue(spark, folder))
    return write_publisher_statements(spark, scratch_folder(spark, "publisher-statement"), statement)


def catalogue_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the catalogue's history as periods and returns them."""
    from pagewise.plans.upserts import upsert_catalogue_periods
    from pagewise.session import scratch_folder

    return upsert_catalogue_periods(spark, scratch_folder(spark, "catalogue-periods"), _catalogue(spark, folder))


def ad_tracking_calls(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.advertising import ad_tracking_calls as op

    inp = load_inputs(spark, folder)
    return op(inp.page_enters, inp.clicks, _catalogue(spark, folder))


def treatment_effect(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.experiments import treatment_effect as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def brochure_reader_map(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.reader_map import brochure_reader_map as op

    return op(load_inputs(spark, folder).clicks)


# --- the app viewer -------------------------------------------------------------

def _viewings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    from pagewise.sources.tables import read_table

    return read_table(spark, folder, "viewings"), read_table(spark, folder, "viewing_events")


def peak_concurrent_viewings(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.viewings import peak_concurrent_viewings as op

    return op(*_viewings(spark, folder))


def ad_reach_plan(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.advertising import ad_reach_plan as op

    return op(_viewings(spark, folder)[0])


def reading_depth_by_brochure(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.viewings import reading_depth_by_brochure as op

    return op(*_viewings(spark, folder), _catalogue(spark, folder))


def page_attention_by_brochure(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.viewings import page_attention_by_brochure as op

    return op(*_viewings(spark, folder))


def exit_propensity_by_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.viewing_models import exit_propensity_by_behaviour as op

    return op(*_viewings(spark, folder))


def brochure_recommendations(spark: SparkSession, folder: str, cutoff: str = "2026-03-14 00:00:00") -> DataFrame:
    from pagewise.operators.viewing_models import brochure_recommendations as op

    return op(_viewings(spark, folder)[0], cutoff)


def streaming_unfinished_viewings(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tables import stream_table
    from pagewise.streaming import viewings as V
    from pagewise.streaming.feed import read_report

    out, ckpt = _stream_folders(spark, "unfinished-viewings-stream")
    events = stream_table(spark, folder, "viewing_events", V.EVENT_SCHEMA)
    V.start_unfinished_viewings(events, _viewings(spark, folder)[0], out, ckpt).awaitTermination()
    return read_report(spark, out)


def user_data_erasure(
    spark: SparkSession, folder: str, idents: tuple[str, ...] = ("000000000000000", "KIOSK-0017")
) -> DataFrame:
    """Writes the tables without the users `idents` to a scratch folder and returns the count per table."""
    from pagewise.plans.erasure import TABLES, erase_users
    from pagewise.session import scratch_folder
    from pagewise.sources.tables import read_table

    sources = {name: read_table(spark, folder, name) for name in TABLES}
    return erase_users(spark, sources, idents, scratch_folder(spark, "user-data-erasure"))


# --- sketches -------------------------------------------------------------------

def approx_distinct_readers_per_brochure(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.sketches import approx_distinct_readers_per_brochure as op

    return op(load_inputs(spark, folder).clicks)


def approx_views_per_click_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.sketches import approx_views_per_click_quantiles as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def heavy_hitter_clicks(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.sketches import heavy_hitter_clicks as op

    return op(load_inputs(spark, folder).page_turns)


# --- the raw collector feed -------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tables import read_table

    return read_table(spark, folder, "tracking_lines")


def late_tracking_lines(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tracking import late_tracking_lines as op

    return op(_lines(spark, folder))


def tracking_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tracking import tracking_field_coverage as op

    return op(_lines(spark, folder))


# --- stored tables --------------------------------------------------------------------

def daily_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.brochures import daily_user_engagement as op
    from pagewise.plans.upserts import write_daily_partitions
    from pagewise.session import scratch_folder

    inp = load_inputs(spark, folder)
    return write_daily_partitions(spark, op(inp.clicks, inp.logs), scratch_folder(spark, "daily-user-engagement"))


def click_uuid_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stores per-uuid weighted totals of the three logs by event day and
    returns the stored rows."""
    from pagewise.plans.upserts import write_daily_partitions
    from pagewise.session import scratch_folder

    inp = load_inputs(spark, folder)
    daily = E.click_uuid_daily_totals(inp.logs)
    return write_daily_partitions(spark, daily, scratch_folder(spark, "click-uuid-totals"), day_column="event_day")


def user_summary_upsert(spark: SparkSession, folder: str, cutoff: str = "2026-03-09 00:00:00") -> DataFrame:
    from pagewise.plans.upserts import split_clicks_at, upsert_summary
    from pagewise.session import scratch_folder

    inp = load_inputs(spark, folder)
    before, after = split_clicks_at(inp.clicks, cutoff)
    table = scratch_folder(spark, "user-summary")
    upsert_summary(spark, table, S.user_engagement(before, inp.logs))
    return upsert_summary(spark, table, S.user_engagement(after, inp.logs))


# --- streaming over the collector feed --------------------------------------------------

def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from pagewise.session import scratch_folder

    base = scratch_folder(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.sources.tables import stream_table
    from pagewise.streaming.feed import FEED_SCHEMA

    return stream_table(spark, folder, "tracking_lines", FEED_SCHEMA)


def streaming_tracking_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Route the feed as a stream until it is drained; return the routes."""
    from pagewise.streaming import feed as S_

    out, ckpt = _stream_folders(spark, "tracking-ingest-stream")
    S_.start_ingest(_line_stream(spark, folder), out, ckpt).awaitTermination()
    return S_.read_routes(spark, out)


def streaming_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import feed as S_

    out, ckpt = _stream_folders(spark, "engagement-stream")
    S_.start_engagement(_line_stream(spark, folder), out, ckpt).awaitTermination()
    return S_.read_report(spark, out)


def streaming_hourly_brochure_turns(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import feed as S_

    out, ckpt = _stream_folders(spark, "hourly-turns-stream")
    S_.start_hourly_turns(_line_stream(spark, folder), out, ckpt).awaitTermination()
    return S_.read_report(spark, out)


# --- identity, models and forecasts ---------------------------------------------------------

def user_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.identity import user_identity_components as op

    return op(load_inputs(spark, folder).clicks)


def exit_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.models import exit_propensity_model as op

    inp = load_inputs(spark, folder)
    scores, _ = op(inp.clicks, inp.page_exits)
    return scores


def reader_segments(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.models import reader_segments as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.logs)


def bot_session_detection(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.models import bot_session_detection as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


def daily_views_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.models import daily_views_forecast as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns, _catalogue(spark, folder))


# --- batch reports over the routed feed -------------------------------------------------------

def feed_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.feed import feed_user_engagement as op

    return op(_lines(spark, folder))


def feed_hourly_brochure_turns(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.feed import feed_hourly_brochure_turns as op

    return op(_lines(spark, folder))


def session_pace(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.operators.models import session_pace as op

    inp = load_inputs(spark, folder)
    return op(inp.clicks, inp.page_turns)


# --- the original job's operators one by one ----------------------------------------------------

def views_per_user(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.metric_per_user(inp.clicks, inp.page_turns, "total_views")


def enters_per_user(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.metric_per_user(inp.clicks, inp.page_enters, "total_enters")


def exits_per_user(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.metric_per_user(inp.clicks, inp.page_exits, "total_exits")


def union_partials(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.union_partials(S.partial_summaries(inp.clicks, inp.logs))


def join_views_enters(spark: SparkSession, folder: str) -> DataFrame:
    inp = load_inputs(spark, folder)
    return S.join_views_enters(inp.clicks, inp.logs)


def unknown_log_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """The summary merged from the three logs plus a fourth log of an
    unknown kind: the zoom events the collector feed carries.  The unknown
    log yields no partial summary, so the merge equals the plain summary."""
    from pagewise.sources.tracking import conform_page_events

    inp = load_inputs(spark, folder)
    zoom = conform_page_events(_lines(spark, folder)).where(
        ~F.col("malformed") & (F.col("event") == "ZOOM")
    ).drop("line_id", "malformed")
    logs = {**inp.logs, "zoom_events": zoom}
    return S.merge_summaries(S.partial_summaries(inp.clicks, logs))


def available() -> dict:
    """Every report of this module by name: public functions of (spark, folder)."""
    import inspect

    out = {}
    for name, fn in globals().items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != __name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Command line: run one report over a folder of tables and write it.

    `python -m pagewise.plans.folder_queries user_engagement /data/tracking /data/out/ue`
    """
    import argparse

    reports = available()
    parser = argparse.ArgumentParser(description="Run one report over a folder of tracking tables.")
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pagewise-{args.report}").config("spark.ui.enabled", "false").getOrCreate()
    df = reports[args.report](spark, args.folder)
    df.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
