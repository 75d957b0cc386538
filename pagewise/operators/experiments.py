"""Web experiments: do readers who are shown one treatment read more than others?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators.events import UUID, click_uuid_stats
from pagewise.operators.quality import dedup_clicks


def treatment_effect(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Per pair of treatments: readers and mean weighted views of each, their difference and its 95% interval.

    Readers who saw several treatments are left out.  Pairs are made from one row per treatment.
    """
    shown = dedup_clicks(clicks).where(F.col("treatment").isNotNull() & F.col("user_ident").isNotNull())
    views = click_uuid_stats({"page_turns": turns}).select(UUID, "w_page_turns")
    readers = (shown.select("user_ident", "treatment", UUID).join(views, UUID, "left").groupBy("user_ident")
               .agg(F.min("treatment").alias("treatment"), F.max("treatment").alias("other"),
                    F.coalesce(F.sum("w_page_turns"), F.lit(0)).alias("views"))
               .where(F.col("treatment") == F.col("other")))
    arms = readers.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("readers"), F.avg("views").alias("mean"),
        F.when(F.count(F.lit(1)) > 1, F.var_samp("views")).alias("variance"))
    # An experiment has few treatments, so all of them fit into one row.
    together = arms.agg(F.array_sort(F.collect_list(F.struct("treatment", "readers", "mean", "variance"))).alias("arms"))
    pairs = (together.select("arms", F.posexplode("arms").alias("at", "a"))
             .select("a", F.explode(F.slice("arms", F.col("at") + 2, F.size("arms"))).alias("b")))
    difference = F.col("b.mean") - F.col("a.mean")
    margin = 1.96 * F.sqrt(F.col("a.variance") / F.col("a.readers") + F.col("b.variance") / F.col("b.readers"))
    return pairs.select(
        F.col("a.treatment").alias("treatment_a"), F.col("b.treatment").alias("treatment_b"),
        F.col("a.readers").alias("readers_a"), F.col("b.readers").alias("readers_b"), F.col("a.mean").alias("mean_a"),
        F.col("b.mean").alias("mean_b"), difference.alias("difference"), (difference - margin).alias("low"),
        (difference + margin).alias("high"))


# Reference SQL (DuckDB over views named after the tables).

TREATMENT_EFFECT_SQL = """
WITH c AS (
  SELECT * FROM brochure_clicks QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
), t AS (
  SELECT brochure_click_uuid, SUM(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
    WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END) AS v FROM page_turns GROUP BY 1
), r AS (
  SELECT user_ident, MIN(treatment) AS treatment, COALESCE(SUM(v), 0) AS views FROM c LEFT JOIN t USING (brochure_click_uuid)
  WHERE treatment IS NOT NULL AND user_ident IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT treatment) = 1
), g AS (
  SELECT treatment, COUNT(*) AS n, AVG(views) AS m, VAR_SAMP(views) AS s FROM r GROUP BY 1
)
SELECT a.treatment AS treatment_a, b.treatment AS treatment_b, a.n AS readers_a, b.n AS readers_b, a.m AS mean_a, b.m AS mean_b,
       b.m - a.m AS difference, b.m - a.m - 1.96 * sqrt(a.s / a.n + b.s / b.n) AS low,
       b.m - a.m + 1.96 * sqrt(a.s / a.n + b.s / b.n) AS high
FROM g a JOIN g b ON a.treatment < b.treatment
"""
