"""Where the readers of a brochure live, without pointing to few people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZIP_DIGITS = 5


def brochure_reader_map(clicks: DataFrame, k: int = 20) -> DataFrame:
    """Per brochure_id and area, the first digits of a postal code: readers and clicks; no area has fewer than `k` readers.

    An area is divided by its next digit if every part that has clicks keeps `k` readers.
    Readers and clicks are counted for every possible area at once; each postal code then
    belongs to the first area on its way down that isn't divided.
    """
    code = F.regexp_extract(F.coalesce("user_zip", F.lit("")), r"^\s*([0-9]{5})\s*$", 1)
    rows = (clicks.where(F.col("brochure_id").isNotNull() & F.col("user_ident").isNotNull())
            .select("brochure_id", "user_ident", "brochure_click_id", code.alias("zip")).where(F.col("zip") != "").distinct())
    areas = F.transform(F.sequence(F.lit(0), F.lit(ZIP_DIGITS)), lambda n: F.substring("zip", F.lit(1), n))
    people = rows.select("brochure_id", "user_ident", "zip").distinct().select("brochure_id", "user_ident", F.explode(areas).alias("area"))
    readers = people.distinct().groupBy("brochure_id", "area").agg(F.count(F.lit(1)).alias("readers"))
    per_zip = rows.select("brochure_id", "zip", "brochure_click_id").distinct().groupBy("brochure_id", "zip").agg(
        F.count(F.lit(1)).alias("clicks"))

    parent = F.substring("area", F.lit(1), F.length("area") - 1)
    divided = readers.where(F.col("area") != "").groupBy("brochure_id", parent.alias("area")).agg(
        (F.min("readers") >= k).alias("divided"))
    known = readers.join(divided, ["brochure_id", "area"], "left")
    way_down = per_zip.select("brochure_id", "zip", "clicks", F.explode(areas).alias("area")).join(known, ["brochure_id", "area"])
    kept = F.when(~F.coalesce("divided", F.lit(False)), F.struct(F.length("area"), "area", "readers"))
    own = way_down.groupBy("brochure_id", "zip").agg(F.first("clicks").alias("clicks"), F.min(kept).alias("own"))
    return own.groupBy("brochure_id", "own.area").agg(
        F.first("own.readers").alias("readers"), F.sum("clicks").alias("clicks")).where(F.col("readers") >= k)


# Reference SQL (DuckDB over views named after the tables).

BROCHURE_READER_MAP_SQL = r"""
WITH c AS (
  SELECT brochure_id AS b, user_ident AS u, brochure_click_id AS i, regexp_extract(user_zip, '^\s*([0-9]{5})\s*$', 1) AS zip
  FROM brochure_clicks WHERE brochure_id IS NOT NULL AND user_ident IS NOT NULL AND regexp_matches(user_zip, '^\s*[0-9]{5}\s*$')
), s AS (
  SELECT b, left(zip, n) AS area, COUNT(DISTINCT u) AS readers, COUNT(DISTINCT i) AS clicks
  FROM c, (SELECT unnest(range(6)) AS n) GROUP BY ALL
), whole AS (
  SELECT * FROM s WHERE len(area) = 5
    OR EXISTS (SELECT 1 FROM s p WHERE p.b = s.b AND len(p.area) = len(s.area) + 1 AND starts_with(p.area, s.area) AND p.readers < 20)
)
SELECT b AS brochure_id, area, readers, clicks FROM whole
WHERE readers >= 20 AND NOT EXISTS (SELECT 1 FROM whole w WHERE w.b = whole.b AND len(w.area) < len(whole.area) AND starts_with(whole.area, w.area))
"""
