"""Advertising in brochures: calls that ad servers should have counted, and where an
advertiser's page would reach the most readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import utc_time
from pagewise.operators.catalogue import record_periods
from pagewise.operators.events import UUID
from pagewise.session import checkpoint_root


def ad_tracking_calls(enters: DataFrame, clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Per tracking_url and call_day (UTC): calls, one for each time a reader entered a brochure with that URL.

    The URL is that of the catalogue record in force at the enter; the first record also covers
    all time before it.  Repeated enters count once.  Enters are counted per brochure and second
    before they meet the catalogue, so a busy brochure or display reaches the join as few rows.
    """
    opened = clicks.where(F.col(UUID).isNotNull()).groupBy(UUID).agg(F.min("brochure_id").alias("brochure_id"))
    entered = enters.where(F.col(UUID).isNotNull()).distinct().groupBy(UUID, "date_time").agg(F.count(F.lit(1)).alias("n"))
    counted = entered.join(opened, UUID).groupBy("brochure_id", utc_time().alias("at")).agg(F.sum("n").alias("n"))
    url = "external_tracking_url_on_enter"
    in_force = (F.col("is_first") | (F.col("since") <= F.col("at"))) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    called = counted.join(record_periods(history, url), "brochure_id").where(in_force & (F.col(url) != ""))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("at") / 86400).cast("int"))
    return called.groupBy(F.col(url).alias("tracking_url"), day.alias("call_day")).agg(F.sum("n").alias("calls"))


def ad_reach_plan(viewings: DataFrame, places: int = 10) -> DataFrame:
    """The `places` brochures that together reach the most app installs, chosen one after the other.

    Each place goes to the brochure that reaches the most installs no earlier one does, ties to the
    smallest id.  Installs reached leave the table before the next choice, so every round reads less.
    """
    spark = viewings.sparkSession
    checkpoint_root(spark)
    left = viewings.where(F.col("brochure_id").isNotNull()).select("install_id", "brochure_id").distinct().checkpoint()
    plan, total = [], 0
    for place in range(1, places + 1):
        reach = left.groupBy("brochure_id").agg(F.count(F.lit(1)).alias("n"))
        best = reach.orderBy(F.desc("n"), "brochure_id").first()
        if best is None:
            break
        total += best["n"]
        plan.append((place, best["brochure_id"], best["n"], total))
        reached = left.where(F.col("brochure_id") == best["brochure_id"]).select("install_id")
        left = left.join(reached, "install_id", "left_anti").checkpoint()
    return spark.createDataFrame(plan, "place int, brochure_id bigint, new_installs bigint, total_installs bigint")


# Reference SQL (DuckDB over views named after the tables).

AD_TRACKING_CALLS_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM page_enters WHERE brochure_click_uuid IS NOT NULL
), m AS (
  SELECT row_number() OVER () AS enter, TRY_CAST(e.date_time AS TIMESTAMP) AS t, c.brochure_id
  FROM e JOIN (SELECT brochure_click_uuid, MIN(brochure_id) AS brochure_id FROM brochure_clicks GROUP BY 1) c
  USING (brochure_click_uuid)
), r AS (
  SELECT m.*, external_tracking_url_on_enter AS url
  FROM m JOIN (SELECT *, TRY_CAST(history_timestamp AS TIMESTAMP) AS ht FROM brochures) b ON b.id = m.brochure_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY enter ORDER BY ht <= t DESC, CASE WHEN ht <= t THEN ht END DESC, ht) = 1
)
SELECT url AS tracking_url, CAST(t AS DATE) AS call_day, COUNT(*) AS calls FROM r WHERE url <> '' GROUP BY ALL
"""
