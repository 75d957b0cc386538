"""A stream's totals and the report that follows from them, stored in hash buckets.

`<out>/totals` and `<out>/report` hold numbered versions.  A micro-batch reads only the
buckets that its own keys fall into, merges its totals into them and writes these buckets
as a new version, so its cost follows the batch, not history.  A version counts once its
report is written, which comes last.  Each bucket is read from the newest version that has it.

Totals only grow: merging takes the larger value, so a replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.plans.upserts import versions
from pagewise.schemas import METRICS
from pagewise.sources.files import data_files, remove_own_folder

BUCKETS = 256
#: Measures of a report that several buckets may have a share in.
SHARED = (*METRICS, "turns", "views")


def live_buckets(spark: SparkSession, out: str) -> dict[int, int]:
    """The version that each bucket is read from."""
    live = {}
    for version, done in sorted(versions(spark, f"{out}/report").items()):
        if done:
            for name in data_files(spark, f"{out}/totals/version={version}"):
                if name.startswith("bucket="):
                    live[int(name.removeprefix("bucket="))] = version
    return live


def read_totals(spark: SparkSession, out: str, live: dict[int, int]) -> DataFrame | None:
    """The totals of the given buckets, or None without any."""
    paths = [f"{out}/totals/version={version}/bucket={bucket}" for bucket, version in sorted(live.items())]
    return spark.read.option("basePath", f"{out}/totals").parquet(*paths).drop("version") if paths else None


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The latest state of the report under `out`."""
    live = live_buckets(spark, out)
    written = [version for version, done in versions(spark, f"{out}/report").items() if done]
    if not written:
        raise ValueError(f"no micro-batch has been written to {out} yet")
    paths = [f"{out}/report/version={version}" for version in sorted(set(live.values()) or {max(written)})]
    newest = F.array(*[F.lit(live.get(bucket, -1)) for bucket in range(BUCKETS)])
    rows = spark.read.option("basePath", f"{out}/report").parquet(*paths)
    rows = rows.where(F.get(newest, F.col("bucket")) == F.col("version")).drop("bucket", "version")
    shared = [c for c in rows.columns if c in SHARED]
    if not shared:
        return rows
    summed = rows.groupBy(*[c for c in rows.columns if c not in shared]).agg(*[F.sum(c).alias(c) for c in shared])
    return summed.select(*rows.columns)


class BucketedReport:
    """Keeps totals and their report under `out`, micro-batch by micro-batch.

    All keys with the same first key column share a bucket.  `report` takes totals with a column
    `bucket` and keeps it; it may join rows by the first key only.  Versions that this object wrote are
    removed once no bucket is read from them, a micro-batch later, so that readers can finish.
    """

    def __init__(self, out: str, measures: list[str], report: Callable[[DataFrame], DataFrame]):
        self.out, self.measures, self.report = out, measures, report
        self.written: set[int] = set()
        self.replaced: set[int] = set()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark, totals, report = batch.sparkSession, f"{self.out}/totals", f"{self.out}/report"
        keys = [c for c in batch.columns if c not in self.measures]
        bucket = F.pmod(F.xxhash64(keys[0]), F.lit(BUCKETS)).cast("int")
        dealt = batch.withColumn("bucket", bucket).persist()
        touched = {r.bucket for r in dealt.select("bucket").distinct().collect()}
        live, reports = live_buckets(spark, self.out), versions(spark, report)
        if touched or not any(reports.values()):
            before = read_totals(spark, self.out, {b: version for b, version in live.items() if b in touched})
            both = dealt if before is None else before.unionByName(dealt)
            merged = both.repartition("bucket").groupBy("bucket", *keys).agg(*[F.max(m).alias(m) for m in self.measures])
            version = max([*versions(spark, totals), *reports], default=-1) + 1
            merged.write.partitionBy("bucket").parquet(f"{totals}/version={version}")
            stored = spark.read.schema(merged.schema).parquet(f"{totals}/version={version}")
            self.report(stored).write.parquet(f"{report}/version={version}")
            self._clean(spark, version, {**live, **dict.fromkeys(touched, version)})
        dealt.unpersist()

    def _clean(self, spark: SparkSession, version: int, live: dict[int, int]) -> None:
        for old in self.replaced:
            remove_own_folder(spark, f"{self.out}/report/version={old}")
            remove_own_folder(spark, f"{self.out}/totals/version={old}")
        self.written = (self.written - self.replaced) | {version}
        self.replaced = self.written - set(live.values()) - {version}
