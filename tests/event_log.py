"""Read executed physical plans and per-task row counts from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def build_event_log_conf(folder: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [
                "SparkListenerTaskStart",
                "SparkListenerJobStart",
                "SparkListenerStageSubmitted",
                "SparkListenerStageCompleted",
                "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
            ]
        ),
        "spark.sql.ui.explainMode": "simple",
    }


@dataclass
class ExecutionMetrics:
    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_written: int = 0
    shuffled_per_task: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )

    def note(self, event: dict) -> None:
        if plan := event.get("physicalPlanDescription"):
            self.plans.append(plan)
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            self.shuffled_per_task[event["Stage ID"]].append(shuffle_rows_read)

    @property
    def largest_task(self) -> int:
        """The maximum number of shuffle rows read by a single task."""
        return max(map(max, self.shuffled_per_task.values()))


@contextmanager
def record_metrics(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for the enclosed block. The result is populated on exit."""

    def flush() -> None:
        spark.sparkContext.parallelize([], 1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    (log_path,), metrics = folder.glob("*.inprogress"), ExecutionMetrics()
    flush()
    start_offset = log_path.stat().st_size
    yield metrics
    flush()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event"') and line.endswith(b"\n"):
                metrics.note(json.loads(line))
