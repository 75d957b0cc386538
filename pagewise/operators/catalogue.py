"""The brochure catalogue: current state from its change history, the
version in force at a click, and distance checks against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.columns import great_circle_km, utc_time
from pagewise.operators.quality import dedup_clicks
from pagewise.schemas import CATALOGUE_COLUMNS

DELETE = "D"


def latest_records(history: DataFrame, columns=CATALOGUE_COLUMNS) -> DataFrame:
    """Per brochure id, the record with the latest history_timestamp (read as
    a time; row order is not time order), delete records included.

    `max_by` is an ordinary aggregate, partially combined per task, so an id
    with a long history never gathers in one place.  Records equal in id and
    time are copies, so which one wins a tie does not matter.
    """
    keep = [c for c in dict.fromkeys([*columns, "operation"]) if c != "id"]
    rec = F.struct(*[F.col(c) for c in keep])
    return (
        history.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(rec, utc_time("history_timestamp")).alias("r"))
        .select("id", *[F.col(f"r.{c}").alias(c) for c in keep])
    )


def brochure_catalogue_current(history: DataFrame) -> DataFrame:
    """Current state of each brochure; ids whose latest record is a delete
    are removed.  Fields are kept as stored."""
    latest = latest_records(history)
    return latest.where(F.col("operation").isNull() | (F.col("operation") != DELETE)).select(*CATALOGUE_COLUMNS)


def record_periods(history: DataFrame, value: str) -> DataFrame:
    """When each record of a brochure was in force: brochure_id, since, until (null for the
    last record), is_first and `value`, the largest one of records that share their time."""
    order = Window.partitionBy("brochure_id").orderBy("since")
    records = (
        history.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("brochure_id"), utc_time("history_timestamp").alias("since"))
        .agg(F.max(value).alias(value))
        .where(F.col("since").isNotNull())
    )
    return records.select(
        "*", F.lead("since").over(order).alias("until"), F.lag("since").over(order).isNull().alias("is_first")
    )


PERIOD_COLUMNS = ("version", "publisher_id", "title", "state", "page_count", "valid_from", "valid_until", "max_distance")


def catalogue_periods(history: DataFrame) -> DataFrame:
    """What held for each brochure when: id, held_from, held_until (null if it still holds) and the fields that held.

    A record holds until the next one of its id; a delete ends what held and starts nothing.
    Neighbouring records that agree in all fields form one period.
    """
    order = Window.partitionBy("id").orderBy("at")
    fields = F.struct(*PERIOD_COLUMNS)
    records = (history.where(F.col("id").isNotNull())
               .select("id", utc_time("history_timestamp").alias("at"), fields.alias("fields"),
                       F.coalesce(F.col("operation") == DELETE, F.lit(False)).alias("deleted"))
               .where(F.col("at").isNotNull()).dropDuplicates(["id", "at"]))
    goes_on = ~F.lag("deleted", 1, True).over(order) & F.lag("fields").over(order).eqNullSafe(F.col("fields"))
    numbered = (records.withColumn("starts", (~goes_on).cast("int")).withColumn("next", F.lead("at").over(order))
                .withColumn("period", F.sum("starts").over(order)).where(~F.col("deleted")))
    return numbered.groupBy("id", "period").agg(
        F.min("at").alias("held_from"), F.max_by("next", "at").alias("held_until"), F.first("fields").alias("fields")).select(
        "id", "held_from", "held_until", "fields.*")


def clicks_outside_validity(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """For each click id, whether its time falls outside the validity period
    of the catalogue record in force at click time (the latest record for its
    brochure not after the click).

    Each record is in force until the next of its brochure, so a click meets
    exactly one of them and nothing is regrouped after the join.
    """
    c = dedup_clicks(clicks).select(
        "brochure_click_id", "brochure_id", utc_time().alias("click_time")
    ).where(F.col("brochure_id").isNotNull() & F.col("click_time").isNotNull())
    following = Window.partitionBy("brochure_id").orderBy("ht")
    h = history.where(F.col("id").isNotNull()).select(
        F.col("id").alias("brochure_id"),
        utc_time("history_timestamp").alias("ht"),
        "version",
        "operation",
        utc_time("valid_from").alias("vf"),
        utc_time("valid_until").alias("vu"),
    )
    h = h.where(F.col("ht").isNotNull()).dropDuplicates(["brochure_id", "ht"]).withColumn("until", F.lead("ht").over(following))
    in_force = (F.col("ht") <= F.col("click_time")) & (F.col("until").isNull() | (F.col("click_time") < F.col("until")))
    before = F.coalesce(F.col("click_time") < F.col("vf"), F.lit(False))
    after = F.coalesce(F.col("click_time") > F.col("vu"), F.lit(False))
    return c.join(h, "brochure_id").where(in_force).select(
        "brochure_click_id", "brochure_id", "version", "operation", (before | after).alias("outside")
    )


def clicks_beyond_max_distance(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Clicks whose device lay farther from the intended location than the
    brochure's current maximum distance (great-circle km, radius 6371)."""
    coords = ["location_device_lat", "location_device_lng", "location_intended_lat", "location_intended_lng"]
    c = dedup_clicks(clicks).where(
        F.col("brochure_id").isNotNull() & F.col(coords[0]).isNotNull() & F.col(coords[1]).isNotNull()
        & F.col(coords[2]).isNotNull() & F.col(coords[3]).isNotNull()
    )
    current = brochure_catalogue_current(history).where(F.col("max_distance").isNotNull()).select(
        F.col("id").alias("brochure_id"), "max_distance"
    )
    dist = great_circle_km(*coords)
    return (
        c.join(current, "brochure_id", "inner")
        .select("brochure_click_id", "brochure_id", dist.alias("distance_km"), "max_distance")
        .where(F.col("distance_km") > F.col("max_distance"))
    )


# Reference SQL (DuckDB over views named after the tables).

BROCHURE_CATALOGUE_CURRENT_SQL = """
SELECT id, version, publisher_id, title, state, page_count, valid_from, valid_until, max_distance,
       history_timestamp
FROM (SELECT * FROM brochures WHERE id IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY TRY_CAST(history_timestamp AS TIMESTAMP) DESC) = 1)
WHERE operation IS DISTINCT FROM 'D'
"""

CLICKS_OUTSIDE_VALIDITY_SQL = """
WITH c AS (
  SELECT brochure_click_id, brochure_id, TRY_CAST(date_time AS TIMESTAMP) AS t FROM brochure_clicks
  WHERE brochure_click_id IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
), m AS (
  SELECT c.brochure_click_id, c.brochure_id, c.t, b.version, b.operation,
         TRY_CAST(b.valid_from AS TIMESTAMP) AS vf, TRY_CAST(b.valid_until AS TIMESTAMP) AS vu
  FROM c JOIN brochures b ON b.id = c.brochure_id AND TRY_CAST(b.history_timestamp AS TIMESTAMP) <= c.t
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.brochure_click_id
                             ORDER BY TRY_CAST(b.history_timestamp AS TIMESTAMP) DESC) = 1
)
SELECT brochure_click_id, brochure_id, version, operation,
       COALESCE(t < vf, FALSE) OR COALESCE(t > vu, FALSE) AS outside
FROM m
"""

CLICKS_BEYOND_MAX_DISTANCE_SQL = f"""
WITH c AS (
  SELECT * FROM brochure_clicks WHERE brochure_click_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY brochure_click_id) = 1
), cur AS ({BROCHURE_CATALOGUE_CURRENT_SQL}), d AS (
  SELECT c.brochure_click_id, c.brochure_id, cur.max_distance,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(location_intended_lat - location_device_lat) / 2), 2)
           + cos(radians(location_device_lat)) * cos(radians(location_intended_lat))
             * pow(sin(radians(location_intended_lng - location_device_lng) / 2), 2)))) AS distance_km
  FROM c JOIN cur ON cur.id = c.brochure_id
  WHERE location_device_lat IS NOT NULL AND location_device_lng IS NOT NULL
    AND location_intended_lat IS NOT NULL AND location_intended_lng IS NOT NULL
    AND cur.max_distance IS NOT NULL
)
SELECT brochure_click_id, brochure_id, distance_km, max_distance FROM d WHERE distance_km > max_distance
"""

CATALOGUE_PERIODS_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(history_timestamp AS TIMESTAMP) AS t,
         hash(version, publisher_id, title, state, page_count, valid_from, valid_until, max_distance) AS f
  FROM brochures WHERE id IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY id, t) = 1
), n AS (
  SELECT *, LEAD(t) OVER w AS until, operation IS NOT DISTINCT FROM 'D' AS gone, LAG(f) OVER w IS DISTINCT FROM f
         OR LAG(operation) OVER w IS NOT DISTINCT FROM 'D' AS fresh FROM r WINDOW w AS (PARTITION BY id ORDER BY t)
), p AS (
  SELECT *, SUM(CAST(fresh OR gone AS INT)) OVER (PARTITION BY id ORDER BY t) AS k FROM n
)
SELECT id, MIN(t) AS held_from, CASE WHEN BOOL_OR(until IS NULL) THEN NULL ELSE MAX(until) END AS held_until, ANY_VALUE(version) AS version,
       ANY_VALUE(publisher_id) AS publisher_id, ANY_VALUE(title) AS title, ANY_VALUE(state) AS state,
       ANY_VALUE(page_count) AS page_count, ANY_VALUE(valid_from) AS valid_from, ANY_VALUE(valid_until) AS valid_until,
       ANY_VALUE(max_distance) AS max_distance
FROM p WHERE NOT gone GROUP BY id, k
"""
