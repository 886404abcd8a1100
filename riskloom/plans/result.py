"""Job results and reporting helpers."""

from __future__ import annotations

import json
import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from riskloom.sources import storage

log = logging.getLogger("riskloom.jobs")

# The leading underscore makes Spark ignore the file when the output directory is read as a table.
REPORT_FILE = "_report.json"


class JobResult(NamedTuple):
    """A job's main output table and its reported metrics."""

    table: DataFrame
    report: dict[str, Any]


def publish_result(table: DataFrame, output: str, **report: Any) -> JobResult:
    """Write the job report to the output directory, log it and return the job result."""
    storage.write_json(table.sparkSession, f"{output}/{REPORT_FILE}", report)
    log.info("%s: %s", output, json.dumps(report, default=str))
    return JobResult(table, report)


def collect_as_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small DataFrame (one row per column, class or model) as dicts for a report."""
    return [row.asDict() for row in df.collect()]
