"""Per-user reading summaries.

The flagship, `user_engagement`, is one plan: the three logs are tagged and
summed per click uuid (one aggregate, partially combined before its shuffle),
clicks are left-joined to those per-uuid totals (unique on the right, so the
join cannot fan out), and the result is summed per user (again partially
combined, so a placeholder ident holding many clicks costs one row per task).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import is_known_mode
from pagewise.operators.events import UUID, click_uuid_stats, click_uuid_stats_and_kinds, detect_log_kind
from pagewise.schemas import KIND_METRIC, LOG_KIND, METRICS
from pagewise.session import checkpoint_root

LOG_METRIC = {log: KIND_METRIC[kind] for log, kind in LOG_KIND.items()}


def user_log_totals(clicks: DataFrame, logs: Mapping[str, DataFrame], stats: DataFrame | None = None) -> DataFrame:
    """Per distinct user of the clicks, the summed page weight of each log.

    Columns: user_ident, then `w_<log>` per log (0 without matches).  Every
    click row counts, so a repeated click counts its events again; null user
    is one group; events match clicks by equal non-null uuid.  `stats` may
    pass in an already computed `click_uuid_stats(logs)`.
    """
    stats = (click_uuid_stats(logs) if stats is None else stats).select(UUID, *[f"w_{n}" for n in logs])
    joined = clicks.select(UUID, "user_ident").join(stats, UUID, "left")
    return joined.groupBy("user_ident").agg(
        *[F.coalesce(F.sum(f"w_{n}"), F.lit(0)).cast("long").alias(f"w_{n}") for n in logs]
    )


def user_engagement(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """The per-user reading summary.

    total_views, total_enters and total_exits sum the page weights of the
    page-turn, enter and exit logs (chosen by table, never by the event
    column); total_undefined is always 0.  Every clicking user appears.
    """
    totals = user_log_totals(clicks, logs)
    metric_cols = {m: F.lit(0).cast("long") for m in METRICS}
    for name in logs:
        metric_cols[LOG_METRIC[name]] = F.col(f"w_{name}")
    return totals.select("user_ident", *[metric_cols[m].alias(m) for m in METRICS])


def events_per_user(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Weighted total per user for each log, as the notebook computes it.

    Events whose mode the strict weighting does not know (anything but
    double, single or the text None) are set aside first.  One row per log
    and distinct clicking user.  Columns: log, user_ident, total_events.
    """
    known = {name: df.where(is_known_mode()) for name, df in logs.items()}
    totals = user_log_totals(clicks, known)
    rows = F.array(
        *[F.struct(F.lit(n).alias("log"), F.col(f"w_{n}").alias("total_events")) for n in logs]
    )
    return totals.select("user_ident", F.inline(rows)).select("log", "user_ident", "total_events")


def join_user_totals(views: DataFrame, enters: DataFrame, exits: DataFrame) -> DataFrame:
    """Inner-join three per-user totals on user_ident.

    Inputs have columns (user_ident, total_views), (user_ident, total_enters)
    and (user_ident, total_exits).  Equality drops the null user.
    """
    return views.join(enters, "user_ident", "inner").join(exits, "user_ident", "inner")


def user_engagement_joined(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Notebook variant of the summary: three per-log totals joined on user.

    Rows with modes the strict weighting rejects are set aside; there is no
    total_undefined column and the null user is lost to the inner joins.

    Each per-log total holds every clicking user (a user without events has
    0), so the three inner joins on user_ident keep exactly the non-null
    users.  The plan therefore computes the totals once and drops the null
    user, instead of computing them three times and joining them; use
    `join_user_totals` to join totals that come from different clicks.
    """
    known = {name: df.where(is_known_mode()) for name, df in logs.items()}
    totals = user_log_totals(clicks, known).where(F.col("user_ident").isNotNull())
    return totals.select(
        "user_ident", *[F.col(f"w_{name}").alias(LOG_METRIC[name]) for name in logs]
    ).select("user_ident", "total_views", "total_enters", "total_exits")


def partial_summaries(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """One partial summary per log, its metric chosen by the log's detected kind.

    The kind is the log's smallest defined event value among attributed rows,
    or the table's own kind when there is none; an unknown kind gives no rows.
    For a known kind, each clicking user gets that metric's weighted total and
    0 in the other three.  Columns: log, user_ident and the four totals.
    """
    # The per-uuid totals feed both the user totals and the kind detection;
    # they are computed once and checkpointed to the shared checkpoint
    # folder (one narrow row per click uuid), not aggregated from the event
    # logs twice.
    checkpoint_root(clicks.sparkSession)
    stats = click_uuid_stats_and_kinds(logs).checkpoint()
    totals = user_log_totals(clicks, logs, stats)
    kinds = detect_log_kind(clicks, logs, stats)
    defaults = F.create_map(*[x for n in logs for x in (F.lit(n), F.lit(LOG_KIND.get(n)))])
    kinds = kinds.select("log", F.coalesce("kind", defaults[F.col("log")]).alias("kind"))
    long = totals.select(
        "user_ident",
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("log"), F.col(f"w_{n}").alias("total")) for n in logs])
        ),
    )
    # `kinds` has exactly one row per log, so broadcasting it is bounded.
    routed = long.join(F.broadcast(kinds), "log", "inner").where(
        F.col("kind").isin(*KIND_METRIC)
    )
    metric = {
        m: F.when(F.col("kind") == kind, F.col("total")).otherwise(F.lit(0)).cast("long")
        for kind, m in KIND_METRIC.items()
    }
    metric["total_undefined"] = F.lit(0).cast("long")
    return routed.select("log", "user_ident", *[metric[m].alias(m) for m in METRICS])


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge summaries by name: per user, the maximum of each of the four totals.

    The maximum makes the merge commutative, associative and idempotent, so it
    can combine overlapping partial results; it does not add them.  All inputs
    are unioned once and grouped once.
    """
    if not summaries:
        raise ValueError("merge_summaries needs at least one summary")
    union = summaries[0].select("user_ident", *METRICS)
    for s in summaries[1:]:
        union = union.unionByName(s.select("user_ident", *METRICS))
    return union.groupBy("user_ident").agg(
        *[F.max(m).cast("long").alias(m) for m in METRICS]
    )


def user_lookup(summary: DataFrame, ident) -> DataFrame:
    """The summary rows whose user_ident equals `ident` exactly (null matches nothing)."""
    return summary.where(F.col("user_ident") == F.lit(ident).cast("string"))


def one_user_engagement(clicks: DataFrame, logs: Mapping[str, DataFrame], ident) -> DataFrame:
    """The summary row of one user, from that user's clicks and their events alone."""
    own = clicks.where(F.col("user_ident") == F.lit(ident).cast("string"))
    uuids = own.select(UUID).distinct()
    return user_engagement(own, {name: df.join(uuids, UUID, "left_semi") for name, df in logs.items()})


def preview_summary(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` rows by user_ident in byte order, the null user first."""
    return summary.orderBy(F.col("user_ident").asc_nulls_first()).limit(n)


def distinct_users(clicks: DataFrame) -> DataFrame:
    """Number of distinct user idents among clicks, a null user counting as one."""
    return clicks.select("user_ident").distinct().agg(F.count(F.lit(1)).alias("users"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named DataFrame, repeated rows included: name, rows."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB or Spark SQL over views named after the tables):
# the per-user summary written as the plain pair-level join it defines.
USER_ENGAGEMENT_SQL = """
WITH weighted AS (
  SELECT 'page_turns' AS log, brochure_click_uuid, page_view_mode FROM page_turns
  UNION ALL
  SELECT 'page_enters', brochure_click_uuid, page_view_mode FROM page_enters
  UNION ALL
  SELECT 'page_exits', brochure_click_uuid, page_view_mode FROM page_exits
), pairs AS (
  SELECT c.user_ident, w.log,
         CASE w.page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                               WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS weight
  FROM brochure_clicks c
  LEFT JOIN weighted w ON c.brochure_click_uuid = w.brochure_click_uuid
)
SELECT user_ident,
       CAST(COALESCE(SUM(CASE WHEN log = 'page_turns' THEN weight END), 0) AS BIGINT) AS total_views,
       CAST(COALESCE(SUM(CASE WHEN log = 'page_enters' THEN weight END), 0) AS BIGINT) AS total_enters,
       CAST(COALESCE(SUM(CASE WHEN log = 'page_exits' THEN weight END), 0) AS BIGINT) AS total_exits,
       CAST(0 AS BIGINT) AS total_undefined
FROM pairs
GROUP BY user_ident
"""

# Per-user weighted totals of each log after setting aside the modes the
# strict weighting rejects (anything but double, single or the text None).
KNOWN_MODE_TOTALS_SQL = """
WITH known AS (
  SELECT 'page_turns' AS log, brochure_click_uuid, page_view_mode FROM page_turns
  UNION ALL SELECT 'page_enters', brochure_click_uuid, page_view_mode FROM page_enters
  UNION ALL SELECT 'page_exits', brochure_click_uuid, page_view_mode FROM page_exits
), kept AS (
  SELECT * FROM known WHERE page_view_mode IN ('DOUBLE_PAGE_MODE', 'SINGLE_PAGE_MODE', 'None')
), pairs AS (
  SELECT c.user_ident, k.log,
         CASE k.page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2 WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS w
  FROM brochure_clicks c LEFT JOIN kept k ON c.brochure_click_uuid = k.brochure_click_uuid
)
SELECT user_ident,
       CAST(COALESCE(SUM(CASE WHEN log = 'page_turns' THEN w END), 0) AS BIGINT) AS t_turns,
       CAST(COALESCE(SUM(CASE WHEN log = 'page_enters' THEN w END), 0) AS BIGINT) AS t_enters,
       CAST(COALESCE(SUM(CASE WHEN log = 'page_exits' THEN w END), 0) AS BIGINT) AS t_exits
FROM pairs GROUP BY user_ident
"""

EVENTS_PER_USER_SQL = f"""
WITH t AS ({KNOWN_MODE_TOTALS_SQL})
SELECT 'page_turns' AS log, user_ident, t_turns AS total_events FROM t
UNION ALL SELECT 'page_enters', user_ident, t_enters FROM t
UNION ALL SELECT 'page_exits', user_ident, t_exits FROM t
"""

USER_ENGAGEMENT_JOINED_SQL = f"""
WITH t AS ({KNOWN_MODE_TOTALS_SQL})
SELECT v.user_ident, v.t_turns AS total_views, e.t_enters AS total_enters, x.t_exits AS total_exits
FROM t v JOIN t e ON v.user_ident = e.user_ident JOIN t x ON v.user_ident = x.user_ident
"""

PARTIAL_SUMMARIES_SQL = f"""
WITH u AS ({USER_ENGAGEMENT_SQL})
SELECT 'page_turns' AS log, user_ident, total_views, CAST(0 AS BIGINT) AS total_enters,
       CAST(0 AS BIGINT) AS total_exits, CAST(0 AS BIGINT) AS total_undefined FROM u
UNION ALL
SELECT 'page_enters', user_ident, 0, total_enters, 0, 0 FROM u
UNION ALL
SELECT 'page_exits', user_ident, 0, 0, total_exits, 0 FROM u
"""

MERGE_SUMMARIES_SQL = f"""
SELECT user_ident, MAX(total_views) AS total_views, MAX(total_enters) AS total_enters,
       MAX(total_exits) AS total_exits, MAX(total_undefined) AS total_undefined
FROM ({PARTIAL_SUMMARIES_SQL}) GROUP BY user_ident
"""

USER_LOOKUP_SQL = f"""
SELECT * FROM ({USER_ENGAGEMENT_SQL}) WHERE user_ident = '000000000000000'
"""

ROW_COUNTS_SQL = f"""
SELECT 'brochure_clicks' AS name, COUNT(*) AS rows FROM brochure_clicks
UNION ALL SELECT 'page_turns', COUNT(*) FROM page_turns
UNION ALL SELECT 'page_enters', COUNT(*) FROM page_enters
UNION ALL SELECT 'page_exits', COUNT(*) FROM page_exits
UNION ALL SELECT 'user_engagement', COUNT(*) FROM ({USER_ENGAGEMENT_SQL})
"""

DISTINCT_USERS_SQL = """
SELECT COUNT(*) AS users FROM (SELECT DISTINCT user_ident FROM brochure_clicks)
"""

PREVIEW_SUMMARY_SQL = f"""
SELECT * FROM ({USER_ENGAGEMENT_SQL}) ORDER BY user_ident ASC NULLS FIRST LIMIT 20
"""


def metric_per_user(clicks: DataFrame, log: DataFrame, metric: str) -> DataFrame:
    """Weighted total of one log per clicking user, named `metric`
    (user_ident, <metric>); 0 for users without matching events."""
    totals = user_log_totals(clicks, {"log": log})
    return totals.select("user_ident", F.col("w_log").alias(metric))


def union_partials(partials: DataFrame) -> DataFrame:
    """The partial summaries stacked by column name, repeated rows kept and
    the log column dropped: the input of the max-merge."""
    return partials.select("user_ident", *METRICS)


def join_views_enters(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """First step of the notebook summary: view and enter totals (strict
    modes only) inner-joined on user, exits still 0.  As in
    `user_engagement_joined`, every total covers every clicking user, so the
    join keeps exactly the non-null users."""
    known = {name: df.where(is_known_mode()) for name, df in logs.items() if name != "page_exits"}
    totals = user_log_totals(clicks, known).where(F.col("user_ident").isNotNull())
    return totals.select(
        "user_ident",
        F.col("w_page_turns").alias("total_views"),
        F.col("w_page_enters").alias("total_enters"),
        F.lit(0).cast("long").alias("total_exits"),
    )


VIEWS_PER_USER_SQL = f"SELECT user_ident, total_views FROM ({USER_ENGAGEMENT_SQL})"
ENTERS_PER_USER_SQL = f"SELECT user_ident, total_enters FROM ({USER_ENGAGEMENT_SQL})"
EXITS_PER_USER_SQL = f"SELECT user_ident, total_exits FROM ({USER_ENGAGEMENT_SQL})"
UNION_PARTIALS_SQL = f"""
SELECT user_ident, total_views, total_enters, total_exits, total_undefined FROM ({PARTIAL_SUMMARIES_SQL})
"""
JOIN_VIEWS_ENTERS_SQL = f"""
WITH t AS ({KNOWN_MODE_TOTALS_SQL})
SELECT user_ident, t_turns AS total_views, t_enters AS total_enters, CAST(0 AS BIGINT) AS total_exits
FROM t WHERE user_ident IS NOT NULL
"""

# The stored summary (clicks before 2026-03-09) merged with the new batch
# (clicks from that day on, or without a time) by the per-user maximum.
USER_SUMMARY_UPSERT_SQL = """
WITH weighted AS (
  SELECT 'page_turns' AS log, brochure_click_uuid, page_view_mode FROM page_turns
  UNION ALL
  SELECT 'page_enters', brochure_click_uuid, page_view_mode FROM page_enters
  UNION ALL
  SELECT 'page_exits', brochure_click_uuid, page_view_mode FROM page_exits
), pairs AS (
  SELECT c.user_ident, COALESCE(c.date_time < '2026-03-09', FALSE) AS stored, w.log,
         CASE w.page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
                               WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END AS weight
  FROM brochure_clicks c
  LEFT JOIN weighted w ON c.brochure_click_uuid = w.brochure_click_uuid
), sides AS (
  SELECT user_ident, stored,
         COALESCE(SUM(CASE WHEN log = 'page_turns' THEN weight END), 0) AS v,
         COALESCE(SUM(CASE WHEN log = 'page_enters' THEN weight END), 0) AS e,
         COALESCE(SUM(CASE WHEN log = 'page_exits' THEN weight END), 0) AS x
  FROM pairs GROUP BY user_ident, stored
)
SELECT user_ident, CAST(MAX(v) AS BIGINT) AS total_views, CAST(MAX(e) AS BIGINT) AS total_enters,
       CAST(MAX(x) AS BIGINT) AS total_exits, CAST(0 AS BIGINT) AS total_undefined
FROM sides GROUP BY user_ident
"""
