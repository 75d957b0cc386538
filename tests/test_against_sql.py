"""Each query over the sf0.01 tables equals its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from pagewise.operators import advertising, brochures, catalogue, clicks, events, experiments, publishers, quality
from pagewise.operators import reader_map, summaries, viewings
from pagewise.plans import folder_queries as q
from pagewise.streaming import viewings as unfinished
from tests.conftest import duck_for

CASES = {
    "ad_tracking_calls": (q.ad_tracking_calls, advertising.AD_TRACKING_CALLS_SQL),
    "treatment_effect": (q.treatment_effect, experiments.TREATMENT_EFFECT_SQL),
    "brochure_reader_map": (q.brochure_reader_map, reader_map.BROCHURE_READER_MAP_SQL),
    "peak_concurrent_viewings": (q.peak_concurrent_viewings, viewings.PEAK_CONCURRENT_VIEWINGS_SQL),
    "catalogue_periods": (q.catalogue_periods, catalogue.CATALOGUE_PERIODS_SQL),
    "user_engagement": (q.user_engagement, summaries.USER_ENGAGEMENT_SQL),
    "attribute_events": (q.attribute_events, events.ATTRIBUTE_EVENTS_SQL),
    "page_weight": (q.page_weight, events.PAGE_WEIGHT_SQL),
    "weighted_events": (q.weighted_events, events.WEIGHTED_EVENTS_SQL),
    "filter_defined_events": (q.filter_defined_events, events.FILTER_DEFINED_EVENTS_SQL),
    "detect_log_kind": (q.detect_log_kind, events.DETECT_LOG_KIND_SQL),
    "join_clicks_events": (q.join_clicks_events, events.JOIN_CLICKS_EVENTS_SQL),
    "scan_page_events": (q.scan_page_events, events.SCAN_PAGE_EVENTS_SQL),
    "partial_summaries": (q.partial_summaries, summaries.PARTIAL_SUMMARIES_SQL),
    "merge_summaries": (q.merge_summaries, summaries.MERGE_SUMMARIES_SQL),
    "events_per_user": (q.events_per_user, summaries.EVENTS_PER_USER_SQL),
    "user_engagement_joined": (q.user_engagement_joined, summaries.USER_ENGAGEMENT_JOINED_SQL),
    "user_lookup": (q.user_lookup, summaries.USER_LOOKUP_SQL),
    "row_counts": (q.row_counts, summaries.ROW_COUNTS_SQL),
    "distinct_users": (q.distinct_users, summaries.DISTINCT_USERS_SQL),
    "preview_summary": (q.preview_summary, summaries.PREVIEW_SUMMARY_SQL),
    "sink_json_roundtrip": (q.sink_json_roundtrip, summaries.USER_ENGAGEMENT_SQL),
    "engagement_job": (q.engagement_job, summaries.USER_ENGAGEMENT_SQL),
    "dedup_clicks": (q.dedup_clicks, quality.DEDUP_CLICKS_SQL),
    "dedup_events": (q.dedup_events, quality.DEDUP_EVENTS_SQL),
    "orphan_events": (q.orphan_events, quality.ORPHAN_EVENTS_SQL),
    "clicks_without_events": (q.clicks_without_events, quality.CLICKS_WITHOUT_EVENTS_SQL),
    "events_before_click": (q.events_before_click, quality.EVENTS_BEFORE_CLICK_SQL),
    "user_ident_case_variants": (q.user_ident_case_variants, quality.USER_IDENT_CASE_VARIANTS_SQL),
    "validate_event_logs": (q.validate_event_logs, quality.VALIDATE_EVENT_LOGS_SQL),
    "click_engagement": (q.click_engagement, clicks.CLICK_ENGAGEMENT_SQL),
    "max_page_per_click": (q.max_page_per_click, clicks.MAX_PAGE_PER_CLICK_SQL),
    "dwell_time_per_click": (q.dwell_time_per_click, clicks.DWELL_TIME_PER_CLICK_SQL),
    "click_event_paths": (q.click_event_paths, clicks.CLICK_EVENT_PATHS_SQL),
    "hourly_page_turns": (q.hourly_page_turns, clicks.HOURLY_PAGE_TURNS_SQL),
    "screen_size_distribution": (q.screen_size_distribution, clicks.SCREEN_SIZE_DISTRIBUTION_SQL),
    "user_activity_span": (q.user_activity_span, clicks.USER_ACTIVITY_SPAN_SQL),
    "user_sessions": (q.user_sessions, clicks.USER_SESSIONS_SQL),
    "brochure_engagement": (q.brochure_engagement, brochures.BROCHURE_ENGAGEMENT_SQL),
    "brochure_daily_engagement": (q.brochure_daily_engagement, brochures.BROCHURE_DAILY_ENGAGEMENT_SQL),
    "top_brochures_per_day": (q.top_brochures_per_day, brochures.TOP_BROCHURES_PER_DAY_SQL),
    "daily_user_engagement": (q.daily_user_engagement, brochures.DAILY_USER_ENGAGEMENT_SQL),
    "click_uuid_totals": (q.click_uuid_totals, events.CLICK_UUID_DAILY_TOTALS_SQL),
    "engagement_by_origin": (q.engagement_by_origin, brochures.ENGAGEMENT_BY_ORIGIN_SQL),
    "mode_share_by_brochure": (q.mode_share_by_brochure, brochures.MODE_SHARE_BY_BROCHURE_SQL),
    "zip_engagement": (q.zip_engagement, brochures.ZIP_ENGAGEMENT_SQL),
    "brochure_co_readers": (q.brochure_co_readers, brochures.BROCHURE_CO_READERS_SQL),
    "brochure_catalogue_current": (q.brochure_catalogue_current, catalogue.BROCHURE_CATALOGUE_CURRENT_SQL),
    "clicks_outside_validity": (q.clicks_outside_validity, catalogue.CLICKS_OUTSIDE_VALIDITY_SQL),
    "clicks_beyond_max_distance": (q.clicks_beyond_max_distance, catalogue.CLICKS_BEYOND_MAX_DISTANCE_SQL),
    "views_per_user": (q.views_per_user, summaries.VIEWS_PER_USER_SQL),
    "enters_per_user": (q.enters_per_user, summaries.ENTERS_PER_USER_SQL),
    "exits_per_user": (q.exits_per_user, summaries.EXITS_PER_USER_SQL),
    "union_partials": (q.union_partials, summaries.UNION_PARTIALS_SQL),
    "join_views_enters": (q.join_views_enters, summaries.JOIN_VIEWS_ENTERS_SQL),
    "unknown_log_ignored": (q.unknown_log_ignored, summaries.USER_ENGAGEMENT_SQL),
    "user_summary_upsert": (q.user_summary_upsert, summaries.USER_SUMMARY_UPSERT_SQL),
    "publisher_statement": (q.publisher_statement, publishers.PUBLISHER_STATEMENT_SQL),
    "reader_retention": (q.reader_retention, clicks.READER_RETENTION_SQL),
    "reading_depth_by_brochure": (q.reading_depth_by_brochure, viewings.READING_DEPTH_BY_BROCHURE_SQL),
    "page_attention_by_brochure": (q.page_attention_by_brochure, viewings.PAGE_ATTENTION_BY_BROCHURE_SQL),
    "streaming_unfinished_viewings": (q.streaming_unfinished_viewings, unfinished.UNFINISHED_VIEWINGS_SQL),
}


def normalise(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v != v.to_integral_value() else int(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    got = canon(fn(spark, path).collect())
    want = canon(duck_for(path).sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
