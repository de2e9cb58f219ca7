"""The result type returned by jobs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("centwise.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``rows`` and its ``report`` of metrics."""

    rows: DataFrame
    report: dict[str, Any]

    @classmethod
    def logged(cls, job_name: str, rows: DataFrame, /, **report: Any) -> JobResult:
        """Create a result and log its report."""
        result = cls(rows, report)
        log.info("%s: %s", job_name, result.report_as_json())
        return result

    def report_as_json(self) -> str:
        """Serialize the report as single-line JSON, with decimals as strings to preserve precision."""
        return json.dumps(self.report, default=str)
