"""Materialising intermediate results in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagewise.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: whatever reads the result more than once, or after an
    executor is lost, reads files instead of computing the input again.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
