"""Erasing everything stored about given users.

Every table is written anew, without the erased rows, as the next version of a
stored table under the output folder.  A version counts only once its write has
completed, so a stopped run leaves each table old or new.  Events are found through
the clicks, viewings or lines of a user, so these are written last: a rerun still
finds whatever a stopped run left.

Neither the tables read nor earlier versions are deleted.  Their owner does that
once the counts are checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pagewise.operators.events import UUID
from pagewise.operators.quality import LOWER, UPPER
from pagewise.plans.upserts import read_latest, write_next
from pagewise.schemas import LOG_TABLES
from pagewise.session import scratch_folder
from pagewise.sources.tracking import parse_lines, strict_field

TABLES = (*LOG_TABLES, "viewing_events", "brochure_clicks", "viewings", "tracking_lines")


def _lower(text: Column) -> Column:
    """Text with the ASCII letters in lower case and all else unchanged."""
    return F.translate(text, UPPER, LOWER)


def _named(column: str, idents: Sequence[str]) -> Column:
    """Whether the column is one of the idents, in any case of its ASCII letters."""
    wanted = [_lower(F.lit(i)) for i in idents]
    return F.coalesce(_lower(F.col(column)).isin(*wanted), F.lit(False))


def lines_to_erase(lines: DataFrame, idents: Sequence[str]) -> DataFrame:
    """The line_id of each feed line about the users: lines that name one as user_ident, lines with
    the click uuid of such a line, and malformed lines that hold an ident anywhere."""
    spark = lines.sparkSession
    anywhere = reduce(Column.__or__, [F.contains(_lower(F.col("line")), _lower(F.lit(i))) for i in idents])
    found = parse_lines(lines).select(
        "line_id",
        F.when(F.col("is_object"), strict_field(UUID, StringType())).alias(UUID),
        F.when(F.col("is_object"), strict_field("user_ident", StringType())).alias("user_ident"),
        (~F.col("is_object") & anywhere).alias("holds_ident"),
    )
    # Written once, as the parsed lines are needed for the uuids and again to find their other lines.
    path = scratch_folder(spark, "lines-to-erase")
    found.select("line_id", UUID, "holds_ident", _named("user_ident", idents).alias("names_user")).write.parquet(path)
    found = spark.read.parquet(path)
    clicks = found.where("names_user").where(F.col(UUID).isNotNull()).select(UUID).distinct()
    return (
        found.where("names_user OR holds_ident").select("line_id")
        .unionByName(found.join(clicks, UUID, "left_semi").select("line_id"))
        .distinct()
    )


def kept_rows(name: str, tables: Mapping[str, DataFrame], idents: Sequence[str]) -> DataFrame:
    """The rows of table `name` that have nothing to do with the users."""
    rows = tables[name]
    if name == "tracking_lines":
        return rows.join(lines_to_erase(rows, idents), "line_id", "left_anti").select(*rows.columns)
    if name in ("brochure_clicks", "viewings"):
        return rows.where(~_named("user_ident", idents))
    source, key = ("viewings", "viewing_id") if name == "viewing_events" else ("brochure_clicks", UUID)
    erased = tables[source].where(_named("user_ident", idents)).select(key).distinct()
    return rows.join(erased, key, "left_anti").select(*rows.columns)


def erase_users(spark: SparkSession, sources: Mapping[str, DataFrame], idents: Sequence[str], out: str) -> DataFrame:
    """Erase the users `idents` from the tables and return table_name, rows_before, rows_erased and rows_kept.

    Each table is read from its latest version under `out`, or from `sources` if it has none.
    """
    if not idents:
        raise ValueError("name at least one user to erase")
    tables = {name: read_latest(spark, f"{out}/{name}") or sources[name] for name in TABLES}
    report = []
    for name in TABLES:
        before = tables[name].count()
        kept = write_next(spark, f"{out}/{name}", kept_rows(name, tables, idents)).count()
        report.append((name, before, before - kept, kept))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_kept long")


# Reference SQL (DuckDB over views named after the tables), without the raw feed.

USER_DATA_ERASURE_SQL = """
WITH u AS (SELECT unnest(['000000000000000', 'kiosk-0017']) AS ident),
c AS (SELECT DISTINCT brochure_click_uuid AS k FROM brochure_clicks
      WHERE lower(user_ident) IN (SELECT ident FROM u) AND brochure_click_uuid IS NOT NULL),
v AS (SELECT viewing_id AS k FROM viewings WHERE lower(user_ident) IN (SELECT ident FROM u)),
t AS (
  SELECT 'brochure_clicks' AS table_name, COALESCE(lower(user_ident) IN (SELECT ident FROM u), FALSE) AS gone FROM brochure_clicks
  UNION ALL SELECT 'viewings', COALESCE(lower(user_ident) IN (SELECT ident FROM u), FALSE) FROM viewings
  UNION ALL SELECT 'page_turns', COALESCE(brochure_click_uuid IN (SELECT k FROM c), FALSE) FROM page_turns
  UNION ALL SELECT 'page_enters', COALESCE(brochure_click_uuid IN (SELECT k FROM c), FALSE) FROM page_enters
  UNION ALL SELECT 'page_exits', COALESCE(brochure_click_uuid IN (SELECT k FROM c), FALSE) FROM page_exits
  UNION ALL SELECT 'viewing_events', COALESCE(viewing_id IN (SELECT k FROM v), FALSE) FROM viewing_events
)
SELECT table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE gone) AS rows_erased,
       COUNT(*) FILTER (WHERE NOT gone) AS rows_kept
FROM t GROUP BY table_name
"""
