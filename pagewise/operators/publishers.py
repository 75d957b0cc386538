"""What publishers get: clicks, readers and weighted views of their brochures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import utc_time
from pagewise.operators.catalogue import record_periods
from pagewise.operators.events import UUID, click_uuid_stats
from pagewise.operators.quality import dedup_clicks


def publisher_statement(clicks: DataFrame, turns: DataFrame, history: DataFrame) -> DataFrame:
    """Per publisher_id (null one group): brochures, clicks, readers and weighted views.

    A click is credited to the publisher of the catalogue record in force at click
    time; the first record also covers all time before it.  Clicks whose brochure has
    no record have no publisher.  Redelivered clicks count once, repeated page turns
    each time.
    """
    credited = dedup_clicks(clicks).select("brochure_id", "user_ident", UUID, utc_time().alias("click_time"))
    records = record_periods(history, "publisher_id")
    after_start = F.col("is_first") | F.coalesce(F.col("since") <= F.col("click_time"), F.lit(False))
    # A click without a readable time belongs to the first record.
    before_end = F.col("until").isNull() | (F.col("click_time") < F.col("until"))
    in_force = after_start & F.coalesce(before_end, F.col("is_first"))
    owned = credited.alias("c").join(records.alias("r"), (F.col("c.brochure_id") == F.col("r.brochure_id")) & in_force, "left")
    views = click_uuid_stats({"page_turns": turns}).select(UUID, "w_page_turns")
    return (
        owned.select("c.brochure_id", "user_ident", UUID, "publisher_id")
        .join(views, UUID, "left")
        .groupBy("publisher_id")
        .agg(
            F.countDistinct("brochure_id").alias("brochures"),
            F.count(F.lit(1)).alias("clicks"),
            F.countDistinct("user_ident").alias("readers"),
            F.coalesce(F.sum("w_page_turns"), F.lit(0)).cast("long").alias("views"),
        )
    )


# Reference SQL (DuckDB over views named after the tables).

PUBLISHER_STATEMENT_SQL = """
WITH c AS (
  SELECT * FROM brochure_clicks QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
), m AS (
  SELECT c.*, b.publisher_id
  FROM c LEFT JOIN (SELECT *, TRY_CAST(history_timestamp AS TIMESTAMP) AS ht FROM brochures) b ON b.id = c.brochure_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.brochure_click_id ORDER BY
    COALESCE(ht <= TRY_CAST(date_time AS TIMESTAMP), FALSE) DESC,
    CASE WHEN ht <= TRY_CAST(date_time AS TIMESTAMP) THEN ht END DESC, ht, publisher_id DESC NULLS LAST) = 1
), t AS (
  SELECT brochure_click_uuid, SUM(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
    WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END) AS v FROM page_turns GROUP BY 1
)
SELECT publisher_id, COUNT(DISTINCT brochure_id) AS brochures, COUNT(*) AS clicks,
       COUNT(DISTINCT user_ident) AS readers, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS views
FROM m LEFT JOIN t USING (brochure_click_uuid) GROUP BY publisher_id
"""
