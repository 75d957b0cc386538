"""The file-to-file engagement job.

Reads clicks and the three event logs with their declared schemas, computes
the per-user summary and writes it as JSON Lines.  Locations are a base
followed directly by a relative path (no separator is added), as the job's
settings have always been written.  Errors propagate: a missing input fails
the run before anything is written, and the previous output stays as it was
until a complete new result replaces it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagewise.operators.summaries import user_engagement
from pagewise.schemas import CLICK_SCHEMA, LOG_SCHEMA, SUMMARY_SCHEMA
from pagewise.session import scratch_folder
from pagewise.sources.files import publish_json_lines, read_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Base location and the five relative paths of the job."""

    base: str
    clicks: str
    page_turns: str
    page_enters: str
    page_exits: str
    output: str
    input_format: str = "json"
    output_files: int = 1

    def location(self, relative: str) -> str:
        return f"{self.base}{relative}"


@dataclass
class JobReport:
    """Rows and non-null click uuids seen per input, filled when the job runs."""

    inputs: dict = field(default_factory=dict)
    warnings: list = field(default_factory=list)


def run_engagement_job(spark: SparkSession, settings: JobSettings) -> tuple[DataFrame, JobReport]:
    """Run the job; return the written rows read back, and the input report.

    The job runs in a child session of `spark` (same cluster, own
    observation registry): observed metrics registered on a session make
    later ML pipelines in that session fail to serialize, so they are kept
    away from the caller's session.
    """
    caller, spark = spark, spark.newSession()
    for key, value in caller.conf.getAll.items():
        if key.startswith("spark.sql.") and not key.startswith("spark.sql.catalogImplementation"):
            try:
                spark.conf.set(key, value)
            except PySparkException:
                log.debug("setting %s is not copied to the job session", key)
    report = JobReport()
    observed = {}
    frames = {}
    specs = {
        "brochure_clicks": (settings.clicks, CLICK_SCHEMA),
        "page_turns": (settings.page_turns, LOG_SCHEMA["page_turns"]),
        "page_enters": (settings.page_enters, LOG_SCHEMA["page_enters"]),
        "page_exits": (settings.page_exits, LOG_SCHEMA["page_exits"]),
    }
    for name, (relative, schema) in specs.items():
        df = read_records(spark, settings.location(relative), schema, settings.input_format)
        obs = Observation(f"input_{name}")
        frames[name] = df.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count("brochure_click_uuid").alias("keys"),
        )
        observed[name] = obs

    summary = user_engagement(
        frames["brochure_clicks"],
        {k: frames[k] for k in ("page_turns", "page_enters", "page_exits")},
    )
    out = settings.location(settings.output)
    publish_json_lines(spark, summary, out, scratch_folder(spark, "engagement-staging"), settings.output_files)

    for name, obs in observed.items():
        metrics = obs.get
        report.inputs[name] = metrics
        if metrics.get("rows", 0) > 0 and metrics.get("keys", 0) == 0:
            msg = f"input {name} has {metrics['rows']} rows but no brochure_click_uuid"
            report.warnings.append(msg)
            log.warning(msg)
    return caller.read.schema(SUMMARY_SCHEMA).json(out), report


def main(argv: list[str] | None = None) -> int:
    """Command line: `spark-submit pagewise/plans/job.py --base <uri> ...`."""
    import argparse

    parser = argparse.ArgumentParser(description="Per-user reading summary, file to file.")
    parser.add_argument("--base", required=True, help="prefix every path is appended to, as is")
    parser.add_argument("--clicks", required=True)
    parser.add_argument("--page-turns", required=True)
    parser.add_argument("--page-enters", required=True)
    parser.add_argument("--page-exits", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--input-format", default="json", choices=["json", "parquet"])
    parser.add_argument("--output-files", type=int, default=1)
    args = parser.parse_args(argv)
    settings = JobSettings(
        base=args.base,
        clicks=args.clicks,
        page_turns=args.page_turns,
        page_enters=args.page_enters,
        page_exits=args.page_exits,
        output=args.output,
        input_format=args.input_format,
        output_files=args.output_files,
    )
    spark = SparkSession.builder.appName("user-engagement-job").config("spark.ui.enabled", "false").getOrCreate()
    _, report = run_engagement_job(spark, settings)
    for name, metrics in report.inputs.items():
        log.info("input %s: %s", name, metrics)
    return 1 if report.warnings else 0


if __name__ == "__main__":
    raise SystemExit(main())
