"""Reports on the app viewer: how deep readers get into a brochure and how long
each page holds them.

A viewing is one brochure opened in the app; its events carry the viewing's id.
Events are first reduced per viewing, so repeated rows change nothing and the
joins with the viewings and the catalogue see one row per viewing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.columns import utc_day
from pagewise.operators.catalogue import record_periods
from pagewise.schemas import PAGE_TURN


def furthest_pages(events: DataFrame) -> DataFrame:
    """Per viewing with page turns: viewing_id and `reached`, the largest page turned to (or null)."""
    turns = events.where(F.col("event") == PAGE_TURN)
    return turns.groupBy("viewing_id").agg(F.max("page").alias("reached"))


def reading_depth_by_brochure(viewings: DataFrame, events: DataFrame, history: DataFrame) -> DataFrame:
    """Per brochure_id and open_day (UTC): viewings, and mean_depth, the mean share of pages reached.

    Pages are those of the catalogue record in force when the viewing was opened.
    Viewings before the first record, or whose record has no pages, are left out.
    A viewing without a page turn has depth 0, and no depth is above 1.
    """
    opened = viewings.where(F.col("brochure_id").isNotNull()).select("viewing_id", "brochure_id", "opened_at")
    records = record_periods(history, "page_count")
    in_force = (F.col("since") <= F.col("opened_at")) & (F.col("until").isNull() | (F.col("opened_at") < F.col("until")))
    paged = opened.join(records, "brochure_id").where(in_force & (F.col("page_count") >= 1))
    reached = F.greatest(F.coalesce("reached", F.lit(0)), F.lit(0))
    depth = F.least(reached / F.col("page_count"), F.lit(1.0))
    return (
        paged.join(furthest_pages(events), "viewing_id", "left")
        .groupBy("brochure_id", utc_day("opened_at").alias("open_day"))
        .agg(F.count(F.lit(1)).alias("viewings"), F.avg(depth).alias("mean_depth"))
    )


def page_attention_by_brochure(viewings: DataFrame, events: DataFrame) -> DataFrame:
    """Per brochure_id and page that came on screen: distinct viewings, and seconds on screen.

    A page turned to stays on screen until the next time at which the viewing has any
    event; the last one adds no time.  Of pages turned to at the same time, the largest
    counts.  Turns without a page show none.
    """
    turned_to = F.when(F.col("event") == PAGE_TURN, F.col("page"))
    moments = events.groupBy("viewing_id", "event_time").agg(F.max(turned_to).alias("page"))
    following = F.lead("event_time").over(Window.partitionBy("viewing_id").orderBy("event_time"))
    shown = moments.withColumn("until", following).where(F.col("page").isNotNull())
    micros = F.coalesce(F.unix_micros("until") - F.unix_micros("event_time"), F.lit(0))
    per_viewing = shown.groupBy("viewing_id", "page").agg(F.sum(micros).alias("micros"))
    opened = viewings.where(F.col("brochure_id").isNotNull()).select("viewing_id", "brochure_id")
    return (
        per_viewing.join(opened, "viewing_id")
        .groupBy("brochure_id", "page")
        .agg(F.count(F.lit(1)).alias("viewings"), (F.sum("micros") / F.lit(1_000_000.0)).alias("seconds"))
    )


def peak_concurrent_viewings(viewings: DataFrame, events: DataFrame) -> DataFrame:
    """Per hour (UTC) in which a viewing was open: the largest number open at once, and the first moment of it.

    A viewing is open from its opening to its last event, both included.  Openings and closings are
    summed per moment and counted on within each minute, from the number open when the minute began.
    Only the minutes' sums are put in order in one task, and there are no more of them than minutes.
    """
    last = events.groupBy("viewing_id").agg(F.max("event_time").alias("last"))
    spans = viewings.join(last, "viewing_id", "left").select(
        F.unix_micros("opened_at").alias("from"), F.unix_micros(F.greatest("opened_at", F.coalesce("last", "opened_at"))).alias("to"))
    hour, minute = 3_600_000_000, 60_000_000
    changes = spans.select(F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change")), F.struct((F.col("to") + 1).alias("at"), F.lit(-1).alias("change")))))
    # Each hour's first moment counts too, as viewings of earlier hours may still be open.
    hours = spans.agg(F.floor(F.min("from") / hour).alias("a"), F.floor(F.max("to") / hour).alias("b")).where("a IS NOT NULL")
    starts = hours.select(F.explode(F.sequence("a", "b")).alias("h")).select((F.col("h") * hour).alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(starts).groupBy("at").agg(F.sum("change").alias("change")).withColumn(
        "minute", F.floor(F.col("at") / minute))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("minute").orderBy("at")
    counted = moments.join(before, "minute").select(
        "at", F.floor(F.col("at") / hour).alias("h"), (F.col("before") + F.sum("change").over(within)).alias("open"))
    peaks = counted.groupBy("h").agg(F.max(F.struct("open", (-F.col("at")).alias("sooner"))).alias("top"))
    return peaks.where("top.open > 0").select(
        F.timestamp_micros(F.col("h") * hour).alias("hour"), F.col("top.open").alias("peak"),
        F.timestamp_micros(-F.col("top.sooner")).alias("peak_at"))


# Reference SQL (DuckDB over views named after the tables).

READING_DEPTH_BY_BROCHURE_SQL = """
WITH m AS (
  SELECT v.viewing_id, v.brochure_id, v.opened_at, b.page_count
  FROM viewings v JOIN brochures b
    ON b.id = v.brochure_id AND TRY_CAST(b.history_timestamp || '+00' AS TIMESTAMPTZ) <= v.opened_at
  QUALIFY ROW_NUMBER() OVER (PARTITION BY v.viewing_id
    ORDER BY TRY_CAST(b.history_timestamp AS TIMESTAMP) DESC, b.page_count DESC NULLS LAST) = 1
), r AS (
  SELECT viewing_id, MAX(page) AS reached FROM viewing_events WHERE event = 'PAGE_TURN' GROUP BY viewing_id
)
SELECT brochure_id, CAST(opened_at AT TIME ZONE 'UTC' AS DATE) AS open_day, COUNT(*) AS viewings,
       AVG(LEAST(GREATEST(COALESCE(reached, 0), 0) / page_count, 1.0)) AS mean_depth
FROM m LEFT JOIN r USING (viewing_id) WHERE page_count >= 1 GROUP BY ALL
"""

PAGE_ATTENTION_BY_BROCHURE_SQL = """
WITH m AS (
  SELECT viewing_id, event_time, MAX(page) FILTER (WHERE event = 'PAGE_TURN') AS page
  FROM viewing_events GROUP BY viewing_id, event_time
), s AS (
  SELECT *, LEAD(event_time) OVER (PARTITION BY viewing_id ORDER BY event_time) AS until FROM m
)
SELECT v.brochure_id, s.page, COUNT(DISTINCT s.viewing_id) AS viewings,
       CAST(COALESCE(SUM(epoch_us(s.until) - epoch_us(s.event_time)), 0) / 1e6 AS DOUBLE) AS seconds
FROM s JOIN viewings v USING (viewing_id)
WHERE s.page IS NOT NULL AND v.brochure_id IS NOT NULL GROUP BY v.brochure_id, s.page
"""

PEAK_CONCURRENT_VIEWINGS_SQL = """
WITH v AS (
  SELECT opened_at AS a, greatest(opened_at, COALESCE(last, opened_at)) AS b
  FROM viewings LEFT JOIN (SELECT viewing_id, MAX(event_time) AS last FROM viewing_events GROUP BY 1) USING (viewing_id)
), h AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour FROM v
), m AS (
  SELECT hour, hour AS t FROM h UNION SELECT date_trunc('hour', a), a FROM v
), n AS (
  SELECT hour, t, (SELECT COUNT(*) FROM v WHERE a <= t AND b >= t) AS peak FROM m
)
SELECT hour, peak, t AS peak_at FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY hour ORDER BY peak DESC, t) = 1
"""
