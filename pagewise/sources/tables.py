"""Reading the tracking tables from a folder of Parquet files.

Each table is `<folder>/<name>.parquet` (a file or a folder of part files).
The click and event logs are read with their declared record schemas, so a
column the files lack reads as null and no schema is ever inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagewise.schemas import CLICK_SCHEMA, LOG_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """One table of the folder; with `schema`, read against that declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """One table of the folder as a stream.

    A stream takes a folder or a pattern, not a file.  The dot in brackets makes the
    path a pattern that matches the table whether it is a file or a folder of part files.
    """
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, name).removesuffix('.parquet')}[.]parquet")


def read_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "brochure_clicks", CLICK_SCHEMA)


def read_log(spark: SparkSession, folder: str, log: str) -> DataFrame:
    return read_table(spark, folder, log, LOG_SCHEMA[log])


@dataclass(frozen=True)
class EngagementInputs:
    """The clicks and the three event logs the engagement queries read."""

    clicks: DataFrame
    page_turns: DataFrame
    page_enters: DataFrame
    page_exits: DataFrame

    @property
    def logs(self) -> dict[str, DataFrame]:
        return {
            "page_turns": self.page_turns,
            "page_enters": self.page_enters,
            "page_exits": self.page_exits,
        }


def load_inputs(spark: SparkSession, folder: str) -> EngagementInputs:
    return EngagementInputs(
        clicks=read_clicks(spark, folder),
        page_turns=read_log(spark, folder, "page_turns"),
        page_enters=read_log(spark, folder, "page_enters"),
        page_exits=read_log(spark, folder, "page_exits"),
    )
