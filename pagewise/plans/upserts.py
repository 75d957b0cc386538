"""Stored tables kept up to date by merging new batches.

A stored table is a folder of numbered versions (`version=<n>`).  An upsert
reads the latest complete version, merges the batch into it and writes the
next version; readers always see a complete version, a failed run leaves the
previous one in place, and nothing is ever overwritten in place.  Merges are
idempotent, so replaying a batch writes a version equal to the last.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.columns import utc_time
from pagewise.operators.catalogue import DELETE, PERIOD_COLUMNS, catalogue_periods, latest_records
from pagewise.operators.summaries import merge_summaries
from pagewise.schemas import CATALOGUE_COLUMNS, METRICS
from pagewise.sources.files import _fs

VERSION = re.compile(r"^version=(\d+)$")


def versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Whether the write of each version of `table` completed."""
    fs, path = _fs(spark, table)
    found = {}
    for status in fs.listStatus(path) if fs.exists(path) else ():
        if m := VERSION.match(status.getPath().getName()):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(m.group(1))] = fs.exists(done)
    return found


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest version of `table` whose write completed, or None."""
    return max((n for n, done in versions(spark, table).items() if done), default=None)


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    v = latest_version(spark, table)
    return None if v is None else spark.read.parquet(f"{table}/version={v}")


def write_next(spark: SparkSession, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as the next version of `table`, with a folder for each value of
    `partition_by`, and return it read back.

    The number follows the highest that any write began, so what a stopped write
    left behind is neither read nor in the way.
    """
    target = f"{table}/version={max(versions(spark, table), default=-1) + 1}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def split_clicks_at(clicks: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Clicks stamped before `cutoff` (UTC), and all others (later, or with a
    missing or unreadable time)."""
    before = utc_time() < F.to_timestamp(F.lit(cutoff + " +0000"), "yyyy-MM-dd HH:mm:ss Z")
    flag = F.coalesce(before, F.lit(False))
    return clicks.where(flag), clicks.where(~flag)


def upsert_summary(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch's per-user summary into the stored one: per user and
    metric the larger value, a missing side counting as 0 (totals are never
    negative, so the per-user maximum over both is exactly that)."""
    current = read_latest(spark, table)
    merged = merge_summaries(batch) if current is None else merge_summaries(current, batch)
    return write_next(spark, table, merged.select("user_ident", *METRICS))


def upsert_catalogue(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Apply catalogue change records to the stored state keyed by id and
    return the current catalogue (deleted brochures removed).

    The state keeps, per id, the record with the latest history_timestamp,
    deletes included: a delete stays as a tombstone, so an older record that
    arrives late can never bring a deleted brochure back or overwrite a
    newer one.
    """
    keep = list(dict.fromkeys([*CATALOGUE_COLUMNS, "operation"]))
    current = read_latest(spark, table)
    incoming = changes.select(*keep)
    both = incoming if current is None else current.select(*keep).unionByName(incoming)
    state = write_next(spark, table, latest_records(both).select(*keep))
    return state.where(F.col("operation").isNull() | (F.col("operation") != DELETE)).select(*CATALOGUE_COLUMNS)


def upsert_catalogue_periods(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Add change records to the stored catalogue history and return the periods that follow from it.

    `<table>/records` keeps the records that periods are made of, so one that arrives late splits or
    shortens the periods it falls into; `<table>/periods` keeps the periods.  A replay changes nothing.
    """
    keep = ["id", "history_timestamp", "operation", *PERIOD_COLUMNS]
    current, incoming = read_latest(spark, f"{table}/records"), changes.select(*keep)
    both = incoming if current is None else current.select(*keep).unionByName(incoming)
    records = write_next(spark, f"{table}/records", both.dropDuplicates(["id", "history_timestamp"]))
    return write_next(spark, f"{table}/periods", catalogue_periods(records))


def write_publisher_statements(spark: SparkSession, table: str, statement: DataFrame) -> DataFrame:
    """Store the statements in `table` with a folder for each publisher, and return them.

    They replace the stored statements whole, those of publishers that no longer occur included;
    `read_latest` gives either the old or the new ones.
    """
    return write_next(spark, table, statement, ("publisher_id",))


def write_daily_partitions(
    spark: SparkSession, daily: DataFrame, path: str, days=None, day_column: str = "click_day", files_per_day: int = 8
) -> DataFrame:
    """Write per-day rows with one partition folder per `day_column` value.

    Only the partitions present in the written rows are replaced (dynamic
    partition overwrite), so rerunning one day, or passing `days`, rewrites
    that day alone.  A day of `days` without rows is emptied.  The rows of a
    day go to at most `files_per_day` tasks, and so to as many files.  Returns
    the stored rows with the day as a date.
    """
    rows = daily if days is None else daily.where(F.col(day_column).isin(list(days)))
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != day_column]), F.lit(files_per_day))
    (
        rows.repartition(day_column, part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(path)
    )
    if days is not None:
        present = {str(r[0]) for r in rows.select(day_column).distinct().collect()}
        for day in {str(d) for d in days} - present:
            daily.limit(0).drop(day_column).write.mode("overwrite").parquet(f"{path}/{day_column}={day}")
    stored = spark.read.schema(daily.schema).parquet(path)
    return stored.select(*daily.columns)
