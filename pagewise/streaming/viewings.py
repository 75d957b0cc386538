"""Readers who left a brochure in the app without closing it, from the app viewer's
events read as a stream.

The stream keeps, per viewing, when the reader was last seen and the furthest page,
and a row for each time of an exit.  All of it only grows, so events count however
late they arrive: each micro-batch merges what changed into stored totals and renews
their part of the report, which drops a viewing whose exit came late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.schemas import ENTER_VIEW, EXIT_VIEW, PAGE_TURN
from pagewise.streaming.feed import start_report

EVENT_SCHEMA = "viewing_id bigint, event_time timestamp, event string, page bigint, page_view_mode string"
WAIT_MINUTES = 30


def read_event_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Event files of `folder` matching `pattern` as a stream, oldest first."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def viewing_totals(events: DataFrame) -> DataFrame:
    """Per viewing, with exit_time null: last_seen and furthest_page; and a row per time of an exit."""
    exit_time = F.when(F.col("event") == EXIT_VIEW, F.col("event_time"))
    return (
        events.where(F.col("event").isin(ENTER_VIEW, PAGE_TURN, EXIT_VIEW))
        .groupBy("viewing_id", exit_time.alias("exit_time"))
        .agg(
            F.max(F.when(F.col("event") != EXIT_VIEW, F.col("event_time"))).alias("last_seen"),
            F.max(F.when(F.col("event") == PAGE_TURN, F.col("page"))).alias("furthest_page"),
        )
    )


def unfinished_viewings(totals: DataFrame, viewings: DataFrame, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """Viewings without an exit from last_seen to `wait_minutes` after it: viewing_id, install_id,
    brochure_id, last_seen and furthest_page, with the bucket of their totals."""
    seen = totals.where("exit_time IS NULL").drop("exit_time")
    exits = totals.where("exit_time IS NOT NULL").select("viewing_id", "exit_time")
    latest = F.col("last_seen") + F.make_dt_interval(mins=F.lit(wait_minutes))
    closed = (
        seen.join(exits, "viewing_id")
        .where((F.col("exit_time") >= F.col("last_seen")) & (F.col("exit_time") <= latest))
        .select("viewing_id")
    )
    return (
        seen.join(closed, "viewing_id", "left_anti")
        .join(viewings.select("viewing_id", "install_id", "brochure_id"), "viewing_id")
        .select("bucket", "viewing_id", "install_id", "brochure_id", "last_seen", "furthest_page")
    )


def start_unfinished_viewings(
    events: DataFrame,
    viewings: DataFrame,
    out: str,
    checkpoint: str,
    wait_minutes: int = WAIT_MINUTES,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Keep the unfinished viewings up to date; `pagewise.streaming.feed.read_report` gives their latest state."""
    return start_report(
        viewing_totals(events),
        ["last_seen", "furthest_page"],
        lambda totals: unfinished_viewings(totals, viewings, wait_minutes),
        out,
        checkpoint,
        available_now,
        processing_time,
    )


# Reference SQL (DuckDB over views named after the tables).

UNFINISHED_VIEWINGS_SQL = """
WITH s AS (
  SELECT viewing_id, MAX(event_time) AS last_seen, MAX(page) FILTER (WHERE event = 'PAGE_TURN') AS furthest_page
  FROM viewing_events WHERE event IN ('ENTER_VIEW', 'PAGE_TURN') GROUP BY viewing_id
)
SELECT s.viewing_id, v.install_id, v.brochure_id, CAST(s.last_seen AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen, s.furthest_page
FROM s JOIN viewings v USING (viewing_id)
WHERE NOT EXISTS (SELECT 1 FROM viewing_events x WHERE x.viewing_id = s.viewing_id AND x.event = 'EXIT_VIEW'
                  AND x.event_time BETWEEN s.last_seen AND s.last_seen + INTERVAL 30 MINUTE)
"""
