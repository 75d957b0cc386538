"""Batch reports over the raw collector feed, computed on the lines the
ingest routes to the typed tables (duplicates and quarantined lines left
out).  The streaming jobs keep the same results up to date incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import hour_start, page_weight, utc_time
from pagewise.operators.events import UUID
from pagewise.operators.summaries import user_engagement
from pagewise.session import checkpoint_root
from pagewise.sources.tracking import EVENT_ROUTE, mark_duplicates, route_lines, typed_rows


def routed_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The four typed tables the feed routes to, bound to their records, with
    line_id and received_at kept.

    The routed lines are checkpointed to the shared checkpoint folder before
    they are split: a filter on the route over the lazy plan would be pushed
    down to the scan with the whole parse inlined into it once per
    reference, and each table would parse the feed again.
    """
    checkpoint_root(lines.sparkSession)
    routed = mark_duplicates(route_lines(lines))
    routed = routed.select("line_id", "received_at", "route", "doc", "types").checkpoint()
    return {table: typed_rows(routed, table, ("line_id", "received_at")) for table in EVENT_ROUTE.values()}


def feed_user_engagement(lines: DataFrame) -> DataFrame:
    """The per-user summary over the clicks and events routed from the feed."""
    t = routed_tables(lines)
    return user_engagement(
        t["brochure_clicks"], {k: t[k] for k in ("page_turns", "page_enters", "page_exits")}
    )


def feed_hourly_brochure_turns(lines: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Weighted page turns per (brochure, event hour) from the feed.

    A turn counts when its uuid matches a routed click and it was received at
    most `late_hours` after its event time; it counts once per matching
    click, for that click's brochure.  Per-uuid turn totals by hour are
    formed before the join, so a long display session joins as a few rows.
    """
    t = routed_tables(lines)
    event_time = utc_time("date_time")
    late_us = int(late_hours * 3600 * 1_000_000)
    turns = (
        t["page_turns"]
        .where((F.unix_micros("received_at") - F.unix_micros(event_time)) <= F.lit(late_us))
        .groupBy(UUID, hour_start(event_time).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("turns"), F.sum(page_weight()).cast("long").alias("views"))
    )
    clicks = t["brochure_clicks"].select(UUID, "brochure_id")
    return (
        clicks.join(turns, UUID, "inner")
        .groupBy("brochure_id", "hour_start")
        .agg(F.sum("turns").cast("long").alias("turns"), F.sum("views").cast("long").alias("views"))
    )
