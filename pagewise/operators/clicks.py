"""Per-click and per-user reading reports: depth, dwell time, paths, pace,
sessions and activity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.columns import click_day, hour_start, page_weight, utc_time
from pagewise.operators.events import UUID, click_uuid_stats, tag_logs
from pagewise.operators.quality import click_keys, dedup_clicks

# Letters for the viewer events of a click path, by the log a row came from.
PATH_LETTER = {"page_enters": "E", "page_turns": "T", "page_exits": "X"}
# Tie order at equal times: enter before turn before exit.
PATH_RANK = {"page_enters": 0, "page_turns": 1, "page_exits": 2}


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def click_engagement(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per distinct non-null click uuid: weighted views, enters, exits and the
    number of page-turn rows; repeated click rows do not multiply."""
    stats = click_uuid_stats(logs)
    joined = click_keys(clicks).join(stats, UUID, "left")
    return joined.select(
        UUID,
        _zero("w_page_turns").alias("views"),
        _zero("w_page_enters").alias("enters"),
        _zero("w_page_exits").alias("exits"),
        _zero("n_page_turns").alias("turn_rows"),
    )


def max_page_per_click(turns: DataFrame) -> DataFrame:
    """How deep each click got: largest non-null page turned to, and turns."""
    return (
        turns.where(F.col(UUID).isNotNull())
        .groupBy(UUID)
        .agg(F.max("page").alias("max_page"), F.count(F.lit(1)).alias("turns"))
    )


def dwell_time_per_click(enters: DataFrame, exits: DataFrame) -> DataFrame:
    """Seconds from a click's first viewer opening to its last closing."""
    first = (
        enters.select(UUID, utc_time().alias("t"))
        .where(F.col(UUID).isNotNull() & F.col("t").isNotNull())
        .groupBy(UUID)
        .agg(F.min("t").alias("first_enter"))
    )
    last = (
        exits.select(UUID, utc_time().alias("t"))
        .where(F.col(UUID).isNotNull() & F.col("t").isNotNull())
        .groupBy(UUID)
        .agg(F.max("t").alias("last_exit"))
    )
    seconds = F.floor((F.unix_micros("last_exit") - F.unix_micros("first_enter")) / F.lit(1_000_000))
    return first.join(last, UUID, "inner").select(
        UUID, "first_enter", "last_exit", seconds.cast("long").alias("dwell_seconds")
    )


def click_event_paths(logs: Mapping[str, DataFrame]) -> DataFrame:
    """The ordered viewer events of each click as letters E, T and X.

    Order: time (nulls last), then enter, turn, exit, then page (nulls
    last).  Rows are first gathered per (uuid, hour), so a display session
    running for days is sorted in many small pieces by many tasks; only the
    letters of each hour, already in order, are joined per click.
    """
    letter = F.create_map(*[x for k, v in PATH_LETTER.items() for x in (F.lit(k), F.lit(v))])
    rank = F.create_map(*[x for k, v in PATH_RANK.items() for x in (F.lit(k), F.lit(v))])
    t = utc_time()
    ev = tag_logs(logs).where(F.col(UUID).isNotNull()).select(
        UUID,
        hour_start(t).alias("hour"),
        F.struct(
            t.isNull().alias("t_null"),
            t.alias("t"),
            rank[F.col("log")].alias("r"),
            F.col("page").isNull().alias("p_null"),
            F.col("page").alias("p"),
            letter[F.col("log")].alias("letter"),
        ).alias("e"),
    )
    pieces = ev.groupBy(UUID, "hour").agg(F.array_sort(F.collect_list("e")).alias("events")).select(
        UUID, "hour", F.transform("events", lambda e: e["letter"]).alias("piece")
    )
    ordered = pieces.groupBy(UUID).agg(
        F.array_sort(
            F.collect_list(
                F.struct(F.col("hour").isNull().alias("h_null"), F.col("hour").alias("h"), F.col("piece"))
            )
        ).alias("pieces")
    )
    path = F.flatten(F.transform("pieces", lambda x: x["piece"]))
    return ordered.select(UUID, path.alias("path")).select(UUID, "path", F.size("path").cast("long").alias("events"))


def hourly_page_turns(turns: DataFrame) -> DataFrame:
    """Page turns and weighted views per hour they were stamped (UTC)."""
    return (
        turns.select(hour_start(utc_time()).alias("hour_start"), page_weight().alias("w"))
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("turns"), F.sum("w").cast("long").alias("views"))
    )


def screen_size_distribution(enters: DataFrame) -> DataFrame:
    """Viewer openings per reported screen size, with width and height parsed
    from `WxH` text (null when the text is not digits, x, digits)."""
    size = F.col("screen_size")
    shaped = size.rlike(r"\A[0-9]+x[0-9]+\z")
    return (
        enters.where(size.isNotNull())
        .groupBy("screen_size")
        .agg(F.count(F.lit(1)).alias("enters"), F.countDistinct(UUID).alias("clicks"))
        .select(
            "screen_size",
            F.when(shaped, F.regexp_extract(size, r"^([0-9]+)x", 1).try_cast("int")).alias("width"),
            F.when(shaped, F.regexp_extract(size, r"x([0-9]+)$", 1).try_cast("int")).alias("height"),
            "enters",
            "clicks",
        )
    )


def user_activity_span(clicks: DataFrame) -> DataFrame:
    """Per user: first and last click time, clicks and active days, over one
    row per click id."""
    once = dedup_clicks(clicks).where(F.col("user_ident").isNotNull())
    return once.groupBy("user_ident").agg(
        F.min(utc_time()).alias("first_click"),
        F.max(utc_time()).alias("last_click"),
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct(click_day()).alias("days"),
    )


def user_sessions(clicks: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Each user's clicks grouped into sessions split by gaps longer than
    `gap_minutes`; equal times never split.  One row per session:
    user_ident, session_start, session_end, clicks (distinct click ids).

    Time is cut into buckets one gap wide.  Clicks of one bucket are never more
    than a gap apart, so a bucket lies in one session, and only one row per active
    bucket (its first and last click and their number) is ordered per user.  A
    placeholder ident with a large share of all clicks is summed up by every task
    before it is ordered.
    """
    gap_us = int(round(gap_minutes * 60 * 1_000_000))
    once = dedup_clicks(clicks).select("user_ident", F.unix_micros(utc_time()).alias("us"))
    once = once.where(F.col("user_ident").isNotNull() & F.col("us").isNotNull())
    buckets = once.groupBy("user_ident", F.floor(F.col("us") / F.lit(gap_us)).alias("bucket")).agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("n")
    )
    in_time = Window.partitionBy("user_ident").orderBy("bucket")
    opens = F.coalesce(F.col("first_us") - F.lag("last_us").over(in_time) > gap_us, F.lit(True))
    numbered = buckets.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_time))
    return (
        numbered.groupBy("user_ident", "session")
        .agg(F.min("first_us").alias("s"), F.max("last_us").alias("e"), F.sum("n").alias("clicks"))
        .select(
            "user_ident",
            F.timestamp_micros("s").alias("session_start"),
            F.timestamp_micros("e").alias("session_end"),
            "clicks",
        )
    )


def reader_retention(clicks: DataFrame) -> DataFrame:
    """Per cohort_day (the first active day of its readers) and days_later: the readers
    active again on that day, and their share of the cohort.

    Clicks shrink to one row per reader and day before anything is gathered by reader.
    """
    active = (
        clicks.where(F.col("user_ident").isNotNull())
        .select("user_ident", click_day().alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    first = F.min("day").over(Window.partitionBy("user_ident"))
    counted = (
        active.withColumn("cohort_day", first)
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Everyone is active on day 0, so the cohort's largest count is its size.
    size = F.max("users").over(Window.partitionBy("cohort_day"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_day", "days_later", "cohort_size", "users", (F.col("users") / F.col("cohort_size")).alias("share")
    )


# Reference SQL (DuckDB over views named after the tables).

CLICK_ENGAGEMENT_SQL = """
WITH w AS (
  SELECT 't' AS k, brochure_click_uuid, page_view_mode FROM page_turns
  UNION ALL SELECT 'e', brochure_click_uuid, page_view_mode FROM page_enters
  UNION ALL SELECT 'x', brochure_click_uuid, page_view_mode FROM page_exits
)
SELECT u.brochure_click_uuid,
  CAST(COALESCE(SUM(CASE WHEN k = 't' THEN CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
       WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END END), 0) AS BIGINT) AS views,
  CAST(COALESCE(SUM(CASE WHEN k = 'e' THEN CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
       WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END END), 0) AS BIGINT) AS enters,
  CAST(COALESCE(SUM(CASE WHEN k = 'x' THEN CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
       WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END END), 0) AS BIGINT) AS exits,
  COUNT(*) FILTER (WHERE k = 't') AS turn_rows
FROM (SELECT DISTINCT brochure_click_uuid FROM brochure_clicks WHERE brochure_click_uuid IS NOT NULL) u
LEFT JOIN w ON w.brochure_click_uuid = u.brochure_click_uuid
GROUP BY u.brochure_click_uuid
"""

MAX_PAGE_PER_CLICK_SQL = """
SELECT brochure_click_uuid, MAX(page) AS max_page, COUNT(*) AS turns
FROM page_turns WHERE brochure_click_uuid IS NOT NULL GROUP BY brochure_click_uuid
"""

DWELL_TIME_PER_CLICK_SQL = """
WITH f AS (SELECT brochure_click_uuid, MIN(TRY_CAST(date_time AS TIMESTAMP)) AS first_enter FROM page_enters
           WHERE brochure_click_uuid IS NOT NULL AND TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL GROUP BY 1),
     l AS (SELECT brochure_click_uuid, MAX(TRY_CAST(date_time AS TIMESTAMP)) AS last_exit FROM page_exits
           WHERE brochure_click_uuid IS NOT NULL AND TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL GROUP BY 1)
SELECT f.brochure_click_uuid, first_enter, last_exit,
       CAST(floor((epoch_us(last_exit) - epoch_us(first_enter)) / 1e6) AS BIGINT) AS dwell_seconds
FROM f JOIN l ON f.brochure_click_uuid = l.brochure_click_uuid
"""

CLICK_EVENT_PATHS_SQL = """
WITH ev AS (
  SELECT brochure_click_uuid, TRY_CAST(date_time AS TIMESTAMP) AS t, 0 AS r, page, 'E' AS letter FROM page_enters
  UNION ALL SELECT brochure_click_uuid, TRY_CAST(date_time AS TIMESTAMP), 1, page, 'T' FROM page_turns
  UNION ALL SELECT brochure_click_uuid, TRY_CAST(date_time AS TIMESTAMP), 2, page, 'X' FROM page_exits
)
SELECT brochure_click_uuid, list(letter ORDER BY t ASC NULLS LAST, r, page ASC NULLS LAST) AS path,
       COUNT(*) AS events
FROM ev WHERE brochure_click_uuid IS NOT NULL GROUP BY brochure_click_uuid
"""

HOURLY_PAGE_TURNS_SQL = """
SELECT date_trunc('hour', TRY_CAST(date_time AS TIMESTAMP)) AS hour_start, COUNT(*) AS turns,
       CAST(SUM(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END) AS BIGINT) AS views
FROM page_turns WHERE TRY_CAST(date_time AS TIMESTAMP) IS NOT NULL GROUP BY 1
"""

SCREEN_SIZE_DISTRIBUTION_SQL = """
SELECT screen_size,
       CASE WHEN regexp_full_match(screen_size, '[0-9]+x[0-9]+')
            THEN TRY_CAST(split_part(screen_size, 'x', 1) AS INTEGER) END AS width,
       CASE WHEN regexp_full_match(screen_size, '[0-9]+x[0-9]+')
            THEN TRY_CAST(split_part(screen_size, 'x', 2) AS INTEGER) END AS height,
       COUNT(*) AS enters, COUNT(DISTINCT brochure_click_uuid) AS clicks
FROM page_enters WHERE screen_size IS NOT NULL GROUP BY screen_size
"""

USER_ACTIVITY_SPAN_SQL = """
WITH once AS (
  SELECT * FROM brochure_clicks WHERE brochure_click_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
)
SELECT user_ident, MIN(TRY_CAST(date_time AS TIMESTAMP)) AS first_click,
       MAX(TRY_CAST(date_time AS TIMESTAMP)) AS last_click, COUNT(*) AS clicks,
       COUNT(DISTINCT TRY_CAST(substr(date_time, 1, 10) AS DATE)) AS days
FROM once WHERE user_ident IS NOT NULL GROUP BY user_ident
"""

USER_SESSIONS_SQL = """
WITH once AS (
  SELECT user_ident, TRY_CAST(date_time AS TIMESTAMP) AS t FROM brochure_clicks
  WHERE brochure_click_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
), marked AS (
  SELECT user_ident, t,
         CASE WHEN LAG(t) OVER (PARTITION BY user_ident ORDER BY t) IS NULL
                OR t - LAG(t) OVER (PARTITION BY user_ident ORDER BY t) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM once WHERE user_ident IS NOT NULL AND t IS NOT NULL
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_ident ORDER BY t ROWS UNBOUNDED PRECEDING) AS s FROM marked
)
SELECT user_ident, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS clicks
FROM numbered GROUP BY user_ident, s
"""

READER_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT user_ident, TRY_CAST(substr(date_time, 1, 10) AS DATE) AS day
  FROM brochure_clicks WHERE user_ident IS NOT NULL AND TRY_CAST(substr(date_time, 1, 10) AS DATE) IS NOT NULL
), f AS (SELECT user_ident, MIN(day) AS cohort_day FROM d GROUP BY user_ident),
s AS (SELECT cohort_day, COUNT(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_size, COUNT(*) AS users,
       COUNT(*) / cohort_size AS share
FROM d JOIN f USING (user_ident) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
