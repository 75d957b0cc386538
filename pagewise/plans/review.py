"""Event-log review: the data-quality report plus a quarantine of the rows
that cannot be attributed (null or orphan click uuid)."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pagewise.operators.quality import keyless_or_orphan_rows, validate_event_logs

log = logging.getLogger(__name__)


def validate_and_quarantine(
    spark: SparkSession, clicks: DataFrame, logs: Mapping[str, DataFrame], out: str
) -> tuple[DataFrame, list[str]]:
    """Write the quarantined rows and the report under `out/run=<id>`.

    Returns the report read back and the warnings raised: one per non-empty
    log in which no row carries a click uuid (a misspelled key column would
    otherwise make every total silently zero).
    """
    run = f"{out}/run={uuid.uuid4().hex}"
    keyless_or_orphan_rows(clicks, logs).write.parquet(f"{run}/quarantine")
    validate_event_logs(clicks, logs).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    warnings = []
    for row in report.collect():
        if row["rows"] > 0 and row["null_keys"] == row["rows"]:
            msg = f"log {row['log']} has {row['rows']} rows but no brochure_click_uuid"
            warnings.append(msg)
            log.warning(msg)
    return report, warnings
