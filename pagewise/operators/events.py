"""Page events: loading the three logs as one family, weighting them and
attributing them to the user of the click that started them.

Events carry no user; the click uuid is their only link to one.  Pair-level
outputs (one row per click and event) are built as an inner join plus the
clicks that matched nothing, never as a left outer join: adaptive execution
can split a hot uuid (an in-store display session holds a tenth of all turns)
on either side of an inner join, but only on the preserved side of an outer
join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import click_day, page_weight, strict_page_weight
from pagewise.schemas import (
    LOG_TABLES,
    NO_MODE,
    PAGE_EVENT_SCHEMA,
    UNDEFINED,
)

UUID = "brochure_click_uuid"


def tag_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the event logs by column name, tagged with the log they came from.

    Columns a log lacks (only enters carry `screen_size`) read as null.  The
    stored `event` column is kept as it is; `log` alone says where a row came
    from.
    """
    parts = []
    for name, df in logs.items():
        cols = [
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in PAGE_EVENT_SCHEMA.fields
        ]
        parts.append(df.select(F.lit(name).alias("log"), *cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def weigh_events(logs: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Every event row with its page weight: log, uuid, mode, weight.

    `strict` uses the weighting that fails on any mode other than double,
    single or the text None.
    """
    tagged = tag_logs(logs)
    weight = strict_page_weight() if strict else page_weight()
    return tagged.select("log", UUID, "page_view_mode", weight.alias("weight"))


def click_uuid_stats(logs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per non-null click uuid found in any log.

    Per log name `<log>`: `w_<log>` the summed page weight, `n_<log>` the row
    count and `k_<log>` the smallest defined event value (not null, not
    UNDEFINED).  For callers that leave out `k_<log>` this is a single hash
    aggregate with map-side partial aggregation, so a uuid holding a large share
    of the events shrinks to one row per task before the shuffle.  Those that
    want it use `click_uuid_stats_and_kinds`.
    """
    tagged = tag_logs(logs).where(F.col(UUID).isNotNull())
    return tagged.groupBy(UUID).agg(*_uuid_stat_aggs(logs))


def click_uuid_stats_and_kinds(logs: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of `click_uuid_stats`, in two steps.

    Spark sorts its input to take the minimum of a text.  Events are therefore
    first summed per uuid, log and event value, which hashes, and only the few
    rows left per uuid are sorted.
    """
    tagged = tag_logs(logs).where(F.col(UUID).isNotNull())
    summed = tagged.groupBy(UUID, "log", "event").agg(F.sum(page_weight()).alias("w"), F.count(F.lit(1)).alias("n"))
    defined = F.col("event").isNotNull() & (F.col("event") != UNDEFINED)
    aggs = []
    for name in logs:
        in_log = F.col("log") == name
        aggs += [
            F.sum(F.when(in_log, F.col("w")).otherwise(0)).cast("long").alias(f"w_{name}"),
            F.sum(F.when(in_log, F.col("n")).otherwise(0)).alias(f"n_{name}"),
            F.min(F.when(in_log & defined, F.col("event"))).alias(f"k_{name}"),
        ]
    return summed.groupBy(UUID).agg(*aggs)


def _uuid_stat_aggs(logs) -> list:
    w = page_weight()
    defined = F.col("event").isNotNull() & (F.col("event") != UNDEFINED)
    aggs = []
    for name in logs:
        in_log = F.col("log") == name
        aggs += [
            F.sum(F.when(in_log, w).otherwise(0)).cast("long").alias(f"w_{name}"),
            F.count(F.when(in_log, F.lit(1))).alias(f"n_{name}"),
            F.min(F.when(in_log & defined, F.col("event"))).alias(f"k_{name}"),
        ]
    return aggs


def click_uuid_daily_totals(logs: Mapping[str, DataFrame]) -> DataFrame:
    """The columns of `click_uuid_stats` per (click uuid, event_day).

    `event_day` is the calendar date of the event's own time text (null when
    unreadable).  Every column merges exactly across days (sums and a
    minimum), so a table of these rows, stored partitioned by day, serves the
    per-uuid totals without rescanning the logs, and a day of late events
    is refreshed by rewriting that day alone.  The in-store session's uuid
    splits into one row per day, and partial aggregation shrinks it per task
    before the shuffle.
    """
    tagged = tag_logs(logs).where(F.col(UUID).isNotNull())
    return tagged.groupBy(UUID, click_day().alias("event_day")).agg(*_uuid_stat_aggs(logs))


def stats_from_daily_totals(daily: DataFrame, log_names) -> DataFrame:
    """Per-uuid totals, as `click_uuid_stats` gives them, merged from stored
    daily rows: weights and counts summed, kinds by their minimum."""
    aggs = []
    for name in log_names:
        aggs += [
            F.sum(f"w_{name}").cast("long").alias(f"w_{name}"),
            F.sum(f"n_{name}").cast("long").alias(f"n_{name}"),
            F.min(f"k_{name}").alias(f"k_{name}"),
        ]
    return daily.groupBy(UUID).agg(*aggs)


def pair_clicks_with_logs(
    clicks: DataFrame, logs: Mapping[str, DataFrame], click_cols: list[str], event_cols: list[str]
) -> DataFrame:
    """Rows of `clicks LEFT JOIN <log> ON uuid` for every log at once.

    Matched pairs come from one inner join of the clicks with the tagged
    logs.  It hashes the clicks, a few rows per uuid, so the events of a hot uuid
    stream past them and are never sorted in one task.  Each click row whose uuid is null or absent from a log gives one
    row for that log with null event columns.  Which logs a uuid appears in
    comes from one small aggregate, not from an anti join per log.  Output:
    log, the click columns, the event columns (names of `tag_logs`
    columns) and `matched`.
    """
    tagged = tag_logs(logs).where(F.col(UUID).isNotNull())
    c = clicks.select(F.col(UUID).alias("__k"), *click_cols)
    events = tagged.select(F.col(UUID).alias("__k"), "log", *event_cols)
    pairs = c.hint("shuffle_hash").join(events, "__k", "inner").select(
        "log", *click_cols, *event_cols, F.lit(True).alias("matched")
    )
    present = tagged.groupBy(F.col(UUID).alias("__k")).agg(
        *[F.max(F.col("log") == name).alias(f"has_{i}") for i, name in enumerate(logs)]
    )
    missing = F.filter(
        F.array(
            *[
                F.when(F.coalesce(F.col(f"has_{i}"), F.lit(False)), F.lit(None)).otherwise(F.lit(name))
                for i, name in enumerate(logs)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    types = {f.name: f.dataType for f in PAGE_EVENT_SCHEMA.fields}
    lonely = c.join(present, "__k", "left").select(
        F.explode(missing).alias("log"),
        *click_cols,
        *[F.lit(None).cast(types[n]).alias(n) for n in event_cols],
        F.lit(False).alias("matched"),
    )
    return pairs.unionByName(lonely)


def join_clicks_events(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Left join from clicks to each log on the click uuid, one log at a time.

    Columns: log, brochure_click_id, brochure_click_uuid, user_ident,
    event_date_time, event, page_view_mode.  Events of no click give no row;
    repeated rows on either side multiply.
    """
    rows = pair_clicks_with_logs(
        clicks, logs, ["brochure_click_id", UUID, "user_ident"], ["date_time", "event", "page_view_mode"]
    )
    return rows.select(
        "log",
        "brochure_click_id",
        UUID,
        "user_ident",
        F.col("date_time").alias("event_date_time"),
        "event",
        "page_view_mode",
    )


def attribute_events(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Each event of each log attributed to the user of its click.

    One row per (click row, event row) pair with equal uuid, carrying the
    click's user and the event's own mode and kind, nulls kept; each click row
    without an event in a log gives one sentinel row (mode `None`, event
    `UNDEFINED`).  Columns: log, user_ident, page_view_mode, event.
    """
    rows = pair_clicks_with_logs(clicks, logs, ["user_ident"], ["page_view_mode", "event"])
    return rows.select(
        "log",
        "user_ident",
        F.when(F.col("matched"), F.col("page_view_mode")).otherwise(F.lit(NO_MODE)).alias("page_view_mode"),
        F.when(F.col("matched"), F.col("event")).otherwise(F.lit(UNDEFINED)).alias("event"),
    )


def weighted_events(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Attributed events with their page weight as `event_count`.

    Columns: log, user_ident, event_count, event.  Sentinel rows weigh 0.
    """
    return attribute_events(clicks, logs).select(
        "log", "user_ident", page_weight().alias("event_count"), "event"
    )


def filter_defined_events(weighted: DataFrame) -> DataFrame:
    """Keep rows whose event is not null and not exactly `UNDEFINED`."""
    return weighted.where(F.col("event").isNotNull() & (F.col("event") != UNDEFINED))


def detect_log_kind(
    clicks: DataFrame, logs: Mapping[str, DataFrame], stats: DataFrame | None = None
) -> DataFrame:
    """The kind of event each log holds: its smallest defined event value.

    Only events attributed to a click count.  Deterministic (a minimum, not
    the first row seen); null for a log with no such event.  Columns: log,
    kind.  `stats` may pass in an already computed `click_uuid_stats(logs)`.
    """
    stats = click_uuid_stats_and_kinds(logs) if stats is None else stats
    click_keys = clicks.where(F.col(UUID).isNotNull()).select(UUID)
    matched = stats.join(click_keys, UUID, "left_semi")
    kinds = matched.agg(*[F.min(f"k_{name}").alias(f"k_{name}") for name in logs])
    names = F.array(*[F.struct(F.lit(n).alias("log"), F.col(f"k_{n}").alias("kind")) for n in logs])
    return kinds.select(F.inline(names))


__all__ = [
    "LOG_TABLES",
    "attribute_events",
    "click_uuid_daily_totals",
    "click_uuid_stats",
    "click_uuid_stats_and_kinds",
    "detect_log_kind",
    "filter_defined_events",
    "join_clicks_events",
    "pair_clicks_with_logs",
    "stats_from_daily_totals",
    "tag_logs",
    "weigh_events",
    "weighted_events",
]


# Reference SQL (DuckDB over views named after the tables), written as the
# plain per-log joins the operators above compute.

PAGE_WEIGHT_SQL = """
SELECT 'page_turns' AS log, brochure_click_uuid, page_view_mode,
       CAST(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                                WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS INTEGER) AS weight
FROM page_turns
UNION ALL
SELECT 'page_enters', brochure_click_uuid, page_view_mode,
       CAST(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                                WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS INTEGER)
FROM page_enters
UNION ALL
SELECT 'page_exits', brochure_click_uuid, page_view_mode,
       CAST(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                                WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS INTEGER)
FROM page_exits
"""

SCAN_PAGE_EVENTS_SQL = """
SELECT log, brochure_click_uuid, date_time, event, ip_address, page, page_view_mode,
       CAST(screen_size AS VARCHAR) AS screen_size, user_agent
FROM (SELECT 'page_turns' AS log, *, NULL AS screen_size FROM page_turns
      UNION ALL BY NAME SELECT 'page_enters' AS log, * FROM page_enters
      UNION ALL BY NAME SELECT 'page_exits' AS log, *, NULL AS screen_size FROM page_exits)
"""

ATTRIBUTE_EVENTS_SQL = """
SELECT 'page_turns' AS log, c.user_ident,
       CASE WHEN e.brochure_click_uuid IS NULL THEN 'None' ELSE e.page_view_mode END AS page_view_mode,
       CASE WHEN e.brochure_click_uuid IS NULL THEN 'UNDEFINED' ELSE e.event END AS event
FROM brochure_clicks c LEFT JOIN page_turns e ON c.brochure_click_uuid = e.brochure_click_uuid
UNION ALL
SELECT 'page_enters', c.user_ident,
       CASE WHEN e.brochure_click_uuid IS NULL THEN 'None' ELSE e.page_view_mode END,
       CASE WHEN e.brochure_click_uuid IS NULL THEN 'UNDEFINED' ELSE e.event END
FROM brochure_clicks c LEFT JOIN page_enters e ON c.brochure_click_uuid = e.brochure_click_uuid
UNION ALL
SELECT 'page_exits', c.user_ident,
       CASE WHEN e.brochure_click_uuid IS NULL THEN 'None' ELSE e.page_view_mode END,
       CASE WHEN e.brochure_click_uuid IS NULL THEN 'UNDEFINED' ELSE e.event END
FROM brochure_clicks c LEFT JOIN page_exits e ON c.brochure_click_uuid = e.brochure_click_uuid
"""

WEIGHTED_EVENTS_SQL = f"""
SELECT log, user_ident,
       CAST(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                                WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS INTEGER) AS event_count,
       event
FROM ({ATTRIBUTE_EVENTS_SQL})
"""

FILTER_DEFINED_EVENTS_SQL = f"""
SELECT * FROM ({WEIGHTED_EVENTS_SQL}) WHERE event IS NOT NULL AND event <> 'UNDEFINED'
"""

DETECT_LOG_KIND_SQL = f"""
SELECT l.log, k.kind
FROM (VALUES ('page_turns'), ('page_enters'), ('page_exits')) AS l(log)
LEFT JOIN (SELECT log, MIN(event) AS kind FROM ({FILTER_DEFINED_EVENTS_SQL}) GROUP BY log) k
  ON k.log = l.log
"""

JOIN_CLICKS_EVENTS_SQL = """
SELECT 'page_turns' AS log, c.brochure_click_id, c.brochure_click_uuid, c.user_ident,
       e.date_time AS event_date_time, e.event, e.page_view_mode
FROM brochure_clicks c LEFT JOIN page_turns e ON c.brochure_click_uuid = e.brochure_click_uuid
UNION ALL
SELECT 'page_enters', c.brochure_click_id, c.brochure_click_uuid, c.user_ident,
       e.date_time, e.event, e.page_view_mode
FROM brochure_clicks c LEFT JOIN page_enters e ON c.brochure_click_uuid = e.brochure_click_uuid
UNION ALL
SELECT 'page_exits', c.brochure_click_id, c.brochure_click_uuid, c.user_ident,
       e.date_time, e.event, e.page_view_mode
FROM brochure_clicks c LEFT JOIN page_exits e ON c.brochure_click_uuid = e.brochure_click_uuid
"""

CLICK_UUID_DAILY_TOTALS_SQL = """
WITH t AS (
  SELECT 'page_turns' AS log, brochure_click_uuid, date_time, event, page_view_mode FROM page_turns
  UNION ALL SELECT 'page_enters', brochure_click_uuid, date_time, event, page_view_mode FROM page_enters
  UNION ALL SELECT 'page_exits', brochure_click_uuid, date_time, event, page_view_mode FROM page_exits
), w AS (
  SELECT log, brochure_click_uuid, TRY_CAST(substr(date_time, 1, 10) AS DATE) AS event_day,
         CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2 WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS weight,
         CASE WHEN event IS NOT NULL AND event <> 'UNDEFINED' THEN event END AS defined
  FROM t WHERE brochure_click_uuid IS NOT NULL
)
SELECT brochure_click_uuid, event_day,
  CAST(COALESCE(SUM(weight) FILTER (WHERE log = 'page_turns'), 0) AS BIGINT) AS w_page_turns,
  COUNT(*) FILTER (WHERE log = 'page_turns') AS n_page_turns,
  MIN(defined) FILTER (WHERE log = 'page_turns') AS k_page_turns,
  CAST(COALESCE(SUM(weight) FILTER (WHERE log = 'page_enters'), 0) AS BIGINT) AS w_page_enters,
  COUNT(*) FILTER (WHERE log = 'page_enters') AS n_page_enters,
  MIN(defined) FILTER (WHERE log = 'page_enters') AS k_page_enters,
  CAST(COALESCE(SUM(weight) FILTER (WHERE log = 'page_exits'), 0) AS BIGINT) AS w_page_exits,
  COUNT(*) FILTER (WHERE log = 'page_exits') AS n_page_exits,
  MIN(defined) FILTER (WHERE log = 'page_exits') AS k_page_exits
FROM w GROUP BY brochure_click_uuid, event_day
"""
