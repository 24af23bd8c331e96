"""The report that a job returns, and helpers for building it."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.sources.warehouse import JSON_OPTIONS


@dataclass(frozen=True)
class JobReport:
    """A job's success status, summary rows and named output DataFrames."""

    job: str
    ok: bool
    lines: list[dict]
    outputs: dict[str, DataFrame] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the report as a single line of JSON, excluding its outputs."""
        return json.dumps({"job": self.job, "ok": self.ok, "lines": self.lines})


def collect_summary_rows(summary_df: DataFrame) -> list[dict]:
    """Collect a summary (one row per poll, hour or model type) as dicts with string timestamps."""
    json_rows = summary_df.select(F.to_json(F.struct("*"), JSON_OPTIONS)).collect()
    return [json.loads(json_str) for (json_str,) in sorted(json_rows)]


def build_job_report(
    job_name: str,
    summary_df: DataFrame,
    is_successful: Callable[[list[dict]], bool] = lambda rows: True,
    /,
    **outputs: DataFrame,
) -> JobReport:
    """Build a report from the summary rows, applying `is_successful` to them to set its status."""
    summary_rows = collect_summary_rows(summary_df)
    return JobReport(job_name, is_successful(summary_rows), summary_rows, outputs)
