"""Run reports: job metrics and small summary tables, logged and saved as JSON."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import files

log = logging.getLogger("quayside")


def write_report(
    spark: SparkSession, output_path: str, name: str, **report_fields: Any
) -> None:
    """Log the fields and write them to ``reports/<name>.json`` in the job's output folder."""
    for key, value in report_fields.items():
        log.info("%s: %s = %s", name, key, json.dumps(value, default=str))
    files.write_json(spark, f"{output_path}/reports/{name}.json", report_fields)


def read_report(spark: SparkSession, output_path: str, name: str) -> dict[str, Any]:
    """Return the latest report with this name, or an empty dict if it is missing or incomplete."""
    path = f"{output_path}/reports/{name}.json"
    try:
        return files.read_json(spark, path) if files.exists(spark, path) else {}
    except json.JSONDecodeError:
        log.warning("ignoring the unfinished report %s", path)
        return {}


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts. The row count must be bounded by a schema or limit, not data size."""
    return [row.asDict() for row in df.collect()]
