"""File helpers: reading records with a declared schema and writing results
so that a failed run never leaves a half-written output behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_malformed_line"


def read_records(
    spark: SparkSession, path: str, schema, fmt: str = "json", mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read `path` against a declared schema, never inferring one.

    For JSON Lines a field absent from every line reads as null, extra fields
    are ignored and, under the default PERMISSIVE mode, a malformed line
    becomes an all-null row (not the partial values the JSON reader would
    otherwise keep from a cut-off line); pass mode="FAILFAST" to reject it
    instead.
    """
    if fmt != "json":
        return spark.read.schema(schema).format(fmt).load(path)
    if mode != "PERMISSIVE":
        return spark.read.schema(schema).option("mode", mode).json(path)
    flagged = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    raw = spark.read.schema(flagged).option("mode", mode).option("columnNameOfCorruptRecord", CORRUPT).json(path)
    ok = F.col(CORRUPT).isNull()
    return raw.select(*[F.when(ok, F.col(f.name)).alias(f.name) for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _fs(spark, source)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot rename {source} to {target}")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (not markers or checksums)."""
    fs, hpath = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def write_json_lines(df: DataFrame, path: str, files: int = 1) -> None:
    """Overwrite `path` with the rows as JSON Lines in `files` part files.

    `repartition` (not `coalesce`) keeps the upstream plan parallel; only the
    final write runs in `files` tasks.
    """
    df.repartition(files).write.mode("overwrite").json(path)


def publish_json_lines(
    spark: SparkSession, df: DataFrame, path: str, staging: str, files: int = 1
) -> None:
    """Replace the folder `path` by the rows as JSON Lines; a stop at any point leaves the old or the new output.

    The result is computed into `staging` by many tasks, written beside the old output as
    `<path>_standby`, and takes its place by renaming.  The output before it becomes the standby,
    which the next run overwrites.  The staging folder is the caller's own and is removed after.
    """
    path = path.rstrip("/")
    standby, aside = f"{path}_standby", f"{path}_replaced"
    if path_exists(spark, aside):  # an earlier run stopped while it was renaming
        rename_folder(spark, aside, standby if path_exists(spark, path) else path)
    df.write.parquet(staging)
    write_json_lines(spark.read.schema(df.schema).parquet(staging), standby, files)
    replaces = path_exists(spark, path)
    if replaces:
        rename_folder(spark, path, aside)
    rename_folder(spark, standby, path)
    if replaces:
        rename_folder(spark, aside, standby)
    remove_own_folder(spark, staging)
