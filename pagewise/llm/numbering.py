"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered by one task at a time, roughly.
ROWS_PER_GROUP = 200_000


def number_within(df: DataFrame, key: str, by: list[str], name: str) -> DataFrame:
    """Numbers the rows of each key from 0 without gaps, in any order.

    Rows are dealt into groups by a hash of `by`, so that a key with a third of
    all rows is numbered by many tasks; the group sizes give each group's start.
    """
    spark = df.sparkSession
    total = df.count()
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_GROUP))
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*by), F.lit(groups)))
    before = Window.partitionBy(key).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(key, "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(key, "_group").orderBy(*by)
    return (dealt.withColumn("_row", F.row_number().over(own) - 1)
            .join(starts, [key, "_group"])
            .withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_group", "_row", "_start"))
