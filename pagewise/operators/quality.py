"""Data-quality operators: redeliveries, orphans, keyless rows and the like.

Counts are taken per (log, uuid) first and joined afterwards, so a uuid that
holds many rows costs one row per task before any shuffle or join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import utc_time
from pagewise.operators.events import UUID, click_uuid_stats, tag_logs
from pagewise.schemas import DOUBLE_PAGE_MODE, LOG_KIND, SINGLE_PAGE_MODE

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def dedup_clicks(clicks: DataFrame) -> DataFrame:
    """One click row per non-null brochure_click_id (rows sharing an id are
    redelivered copies, so any one of them is kept)."""
    return clicks.where(F.col("brochure_click_id").isNotNull()).dropDuplicates(["brochure_click_id"])


def dedup_events(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per log, one row per distinct row over all its columns (nulls equal)."""
    return tag_logs(logs).distinct()


def click_keys(clicks: DataFrame) -> DataFrame:
    """The distinct non-null click uuids."""
    return clicks.where(F.col(UUID).isNotNull()).select(UUID).distinct()


def orphan_events(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per (log, uuid) whose non-null uuid matches no click: rows, first and
    last date_time text."""
    per_uuid = (
        tag_logs(logs)
        .where(F.col(UUID).isNotNull())
        .groupBy("log", UUID)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )
    orphans = per_uuid.join(click_keys(clicks), UUID, "left_anti")
    return orphans.select("log", UUID, "rows", "first_time", "last_time")


def clicks_without_events(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct click uuids lacking an enter, a turn or an exit."""
    stats = click_uuid_stats(logs).select(
        UUID,
        (F.col("n_page_enters") > 0).alias("has_enter"),
        (F.col("n_page_turns") > 0).alias("has_turn"),
        (F.col("n_page_exits") > 0).alias("has_exit"),
    )
    flags = click_keys(clicks).join(stats, UUID, "left").select(
        UUID,
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_enter", "has_turn", "has_exit")],
    )
    return flags.where(~(F.col("has_enter") & F.col("has_turn") & F.col("has_exit")))


def events_before_click(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Event rows stamped strictly before the earliest click with their uuid.

    Columns: log, brochure_click_uuid, event_time, click_time, seconds_before.
    The per-uuid click time is unique on its side, so the join cannot fan out.  It is
    the side that is hashed, so the events of a hot uuid are never sorted in one task.
    """
    click_time = (
        clicks.where(F.col(UUID).isNotNull())
        .select(UUID, utc_time().alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(UUID)
        .agg(F.min("t").alias("click_time"))
    )
    events = tag_logs(logs).select("log", UUID, utc_time().alias("event_time")).where(
        F.col("event_time").isNotNull() & F.col(UUID).isNotNull()
    )
    joined = events.join(click_time.hint("shuffle_hash"), UUID, "inner").where(F.col("event_time") < F.col("click_time"))
    seconds = (F.unix_micros("click_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return joined.select("log", UUID, "event_time", "click_time", seconds.alias("seconds_before"))


def fold_ascii_case(c) -> F.Column:
    """ASCII letters lowered; every other character kept as it is."""
    return F.translate(c, UPPER, LOWER)


def user_ident_case_variants(clicks: DataFrame) -> DataFrame:
    """Idents that differ only in ASCII letter case: folded, spellings, clicks."""
    folded = clicks.where(F.col("user_ident").isNotNull()).select(
        fold_ascii_case(F.col("user_ident")).alias("folded"), "user_ident"
    )
    per_spelling = folded.groupBy("folded", "user_ident").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("clicks"))
        .where(F.col("spellings") >= 2)
    )


def _row_digest(df: DataFrame) -> F.Column:
    """Half of the SHA-256 of a row's values, each with its length: 16 bytes to compare rows by."""
    texts = [F.col(name).cast("string") for name in df.columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def validate_event_logs(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Data-quality report, one row per log.

    rows, null_keys, orphans (non-null uuid of no click), bad_modes (null or
    anything but exactly single or double), null_events, wrong_events
    (non-null event other than the log's own) and repeats (rows minus
    distinct rows).
    """
    tagged = tag_logs(logs)
    own = F.create_map(*[x for n in logs for x in (F.lit(n), F.lit(LOG_KIND.get(n)))])
    mode = F.col("page_view_mode")
    per_uuid = tagged.groupBy("log", UUID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(mode.isNull() | ~mode.isin(SINGLE_PAGE_MODE, DOUBLE_PAGE_MODE), 1)).alias("bad_modes"),
        F.count(F.when(F.col("event").isNull(), 1)).alias("null_events"),
        F.count(F.when(F.col("event").isNotNull() & (F.col("event") != own[F.col("log")]), 1)).alias(
            "wrong_events"
        ),
    )
    keys = click_keys(clicks).withColumn("__clicked", F.lit(True))
    flagged = per_uuid.join(keys, UUID, "left")
    counts = flagged.groupBy("log").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col(UUID).isNull(), F.col("rows")).otherwise(0)).alias("null_keys"),
        F.sum(
            F.when(F.col(UUID).isNotNull() & F.col("__clicked").isNull(), F.col("rows")).otherwise(0)
        ).alias("orphans"),
        F.sum("bad_modes").alias("bad_modes"),
        F.sum("null_events").alias("null_events"),
        F.sum("wrong_events").alias("wrong_events"),
    )
    distinct_rows = tagged.select("log", _row_digest(tagged).alias("row")).distinct().groupBy("log").agg(F.count(F.lit(1)).alias("distinct_rows"))
    names = tagged.sparkSession.createDataFrame([(n,) for n in logs], "log string")
    report = names.join(counts, "log", "left").join(distinct_rows, "log", "left")
    cols = ["rows", "null_keys", "orphans", "bad_modes", "null_events", "wrong_events"]
    return report.select(
        "log",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
        .cast("long")
        .alias("repeats"),
    )


def keyless_or_orphan_rows(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Event rows to set aside for review: null uuid, or a uuid of no click.
    Adds `problem` (null_key or orphan).  The click uuids are hashed, so events are not sorted."""
    tagged = tag_logs(logs)
    keys = click_keys(clicks).withColumn("__clicked", F.lit(True))
    joined = tagged.join(keys.hint("shuffle_hash"), UUID, "left")
    problem = F.when(F.col(UUID).isNull(), F.lit("null_key")).when(
        F.col("__clicked").isNull(), F.lit("orphan")
    )
    return joined.withColumn("problem", problem).where(F.col("problem").isNotNull()).drop("__clicked")


# Reference SQL (DuckDB over views named after the tables).

EVENT_ROWS_SQL = """
SELECT 'page_turns' AS log, brochure_click_uuid, date_time, event, ip_address, page, page_view_mode,
       CAST(NULL AS VARCHAR) AS screen_size, user_agent FROM page_turns
UNION ALL
SELECT 'page_enters', brochure_click_uuid, date_time, event, ip_address, page, page_view_mode,
       screen_size, user_agent FROM page_enters
UNION ALL
SELECT 'page_exits', brochure_click_uuid, date_time, event, ip_address, page, page_view_mode,
       CAST(NULL AS VARCHAR), user_agent FROM page_exits
"""

DEDUP_CLICKS_SQL = """
SELECT * FROM brochure_clicks WHERE brochure_click_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
"""

DEDUP_EVENTS_SQL = f"SELECT DISTINCT * FROM ({EVENT_ROWS_SQL})"

ORPHAN_EVENTS_SQL = f"""
SELECT log, brochure_click_uuid, COUNT(*) AS rows, MIN(date_time) AS first_time, MAX(date_time) AS last_time
FROM ({EVENT_ROWS_SQL}) e
WHERE brochure_click_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM brochure_clicks c WHERE c.brochure_click_uuid = e.brochure_click_uuid)
GROUP BY log, brochure_click_uuid
"""

CLICKS_WITHOUT_EVENTS_SQL = """
SELECT * FROM (
  SELECT u.brochure_click_uuid,
         EXISTS (SELECT 1 FROM page_enters e WHERE e.brochure_click_uuid = u.brochure_click_uuid) AS has_enter,
         EXISTS (SELECT 1 FROM page_turns e WHERE e.brochure_click_uuid = u.brochure_click_uuid) AS has_turn,
         EXISTS (SELECT 1 FROM page_exits e WHERE e.brochure_click_uuid = u.brochure_click_uuid) AS has_exit
  FROM (SELECT DISTINCT brochure_click_uuid FROM brochure_clicks WHERE brochure_click_uuid IS NOT NULL) u
) WHERE NOT (has_enter AND has_turn AND has_exit)
"""

EVENTS_BEFORE_CLICK_SQL = f"""
WITH ct AS (
  SELECT brochure_click_uuid, MIN(TRY_CAST(date_time AS TIMESTAMP)) AS click_time
  FROM brochure_clicks WHERE brochure_click_uuid IS NOT NULL GROUP BY brochure_click_uuid
), ev AS (
  SELECT log, brochure_click_uuid, TRY_CAST(date_time AS TIMESTAMP) AS event_time FROM ({EVENT_ROWS_SQL})
)
SELECT ev.log, ev.brochure_click_uuid, ev.event_time, ct.click_time,
       (epoch_us(ct.click_time) - epoch_us(ev.event_time)) / 1e6 AS seconds_before
FROM ev JOIN ct ON ev.brochure_click_uuid = ct.brochure_click_uuid
WHERE ev.event_time < ct.click_time
"""

USER_IDENT_CASE_VARIANTS_SQL = """
SELECT translate(user_ident, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
       COUNT(DISTINCT user_ident) AS spellings, COUNT(*) AS clicks
FROM brochure_clicks WHERE user_ident IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT user_ident) >= 2
"""

VALIDATE_EVENT_LOGS_SQL = f"""
WITH ev AS ({EVENT_ROWS_SQL}),
keys AS (SELECT DISTINCT brochure_click_uuid FROM brochure_clicks WHERE brochure_click_uuid IS NOT NULL),
d AS (SELECT log, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ev) GROUP BY log)
SELECT ev.log,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE ev.brochure_click_uuid IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE ev.brochure_click_uuid IS NOT NULL AND k.brochure_click_uuid IS NULL) AS orphans,
       COUNT(*) FILTER (WHERE page_view_mode IS NULL
                          OR page_view_mode NOT IN ('SINGLE_PAGE_MODE', 'DOUBLE_PAGE_MODE')) AS bad_modes,
       COUNT(*) FILTER (WHERE event IS NULL) AS null_events,
       COUNT(*) FILTER (WHERE event IS NOT NULL AND event <> CASE ev.log WHEN 'page_turns' THEN 'PAGE_TURN'
                          WHEN 'page_enters' THEN 'ENTER_VIEW' ELSE 'EXIT_VIEW' END) AS wrong_events,
       COUNT(*) - MAX(d.distinct_rows) AS repeats
FROM ev LEFT JOIN keys k ON ev.brochure_click_uuid = k.brochure_click_uuid
JOIN d ON d.log = ev.log
GROUP BY ev.log
"""
