"""Batch ingestion of the raw collector feed into the four typed tables.

Lines are parsed and routed (see `pagewise.sources.tracking`); routed lines go to
`<out>/<table>` bound to the table's record, quarantined lines to `<out>/quarantine`
with their text and reason.  Each batch has a folder of its own in every table, so a
rerun after a stop replaces what the stopped run wrote.

`<out>/_texts` remembers the digest of every text written, in buckets by digest.  A batch
reads only the buckets that its own lines fall into.  A line whose text an earlier batch
wrote under another line_id is a duplicate; under the same line_id it isn't written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.session import checkpoint_root
from pagewise.sources.files import data_files, path_exists
from pagewise.sources.tracking import (
    DUPLICATE,
    EVENT_ROUTE,
    QUARANTINE,
    mark_duplicates,
    route_lines,
    typed_rows,
)

TEXT_BUCKETS = 256
TEXTS = "bucket int, batch string, digest binary, line_id long"


def batch_name(lines: DataFrame) -> str:
    """A name that the same lines always get."""
    seen = lines.agg(F.count("line_id"), F.min("line_id"), F.max("line_id"), F.bit_xor(F.xxhash64("line_id"))).first()
    return "-".join("none" if v is None else format(v % 2**64, "x") for v in seen)


def earlier_texts(spark: SparkSession, texts: str, buckets: list[int], batch: str) -> DataFrame:
    """What batches other than `batch` wrote, from the given buckets only."""
    stored = set(data_files(spark, texts)) if path_exists(spark, texts) else set()
    paths = [f"{texts}/bucket={b}" for b in sorted(buckets) if f"bucket={b}" in stored]
    if not paths:
        return spark.createDataFrame([], TEXTS)
    return spark.read.schema(TEXTS).option("basePath", texts).parquet(*paths).where(F.col("batch") != batch)


def ingest_feed(spark: SparkSession, lines: DataFrame, out: str, batch: str | None = None) -> DataFrame:
    """Route `lines` and write them to the tables under `out`.

    `batch` names the batch's folders; by default the name follows from the lines.  Returns the
    routing of this batch (line_id, route, reason).  The batch is routed once and checkpointed to
    the shared checkpoint folder, so the writes read it back instead of parsing the feed again.
    """
    checkpoint_root(spark)
    batch = batch or batch_name(lines)
    routed = route_lines(lines).withColumn("digest", F.unhex(F.sha2(F.coalesce("stripped", F.lit("")), 256)))
    # Bad lines can share a text without being duplicates (blank ones do), so these are dealt by their ids.
    dealt = F.when(F.col("route") == QUARANTINE, F.xxhash64("line_id")).otherwise(F.xxhash64("digest"))
    routed = mark_duplicates(routed).withColumn("bucket", F.pmod(dealt, F.lit(TEXT_BUCKETS)).cast("int")).checkpoint()
    buckets = [r.bucket for r in routed.select("bucket").distinct().collect()]

    texts = f"{out}/_texts"
    earlier = earlier_texts(spark, texts, buckets, batch)
    lines_written = earlier.select("digest", "line_id", F.lit(True).alias("known")).distinct()
    texts_written = earlier.groupBy("digest").agg(F.lit(True).alias("repeated"))
    repeated = F.col("repeated") & F.col("known").isNull() & (F.col("route") != QUARANTINE)
    routed = (routed.join(lines_written, ["digest", "line_id"], "left").join(texts_written, "digest", "left")
              .withColumn("route", F.when(repeated, F.lit(DUPLICATE)).otherwise(F.col("route"))).checkpoint())

    new = routed.where("known IS NULL")
    for table in EVENT_ROUTE.values():
        typed_rows(new, table).write.mode("overwrite").parquet(f"{out}/{table}/batch={batch}")
    new.where(F.col("route") == QUARANTINE).select("line_id", "received_at", "source", "line", "reason").write.mode(
        "overwrite").parquet(f"{out}/quarantine/batch={batch}")
    written = new.where(F.col("route") != DUPLICATE).select("bucket", F.lit(batch).alias("batch"), "digest", "line_id")
    (written.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch").parquet(texts))
    return routed.select("line_id", "route", "reason")
