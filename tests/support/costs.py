"""Capture physical plans and row counts for a block of code from Spark's status stores."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_SORT_UNDER_WRITE = re.compile(r"WriteFiles \(\d+\)\n[ :+*-]*Sort \(")


@dataclass
class ExecutionMetrics:
    """Executed physical ``plans`` and the per-stage row counts of their ``scans`` and ``shuffles``."""

    plans: list[str] = field(default_factory=list)
    scans: list[int] = field(default_factory=list)
    shuffles: list[int] = field(default_factory=list)

    def sorted_writes(self, table: str) -> list[bool]:
        """Return whether each write to a path ending in ``table`` sorted its rows."""
        path_pattern = re.compile(rf"Arguments: file:\S*{re.escape(table)}, ")
        return [
            bool(_SORT_UNDER_WRITE.search(plan))
            for plan in self.plans
            if path_pattern.search(plan)
        ]


@contextmanager
def recorded_costs(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    metrics = ExecutionMetrics()
    start_id = run_marker_query()
    yield metrics
    stage_ids = set()
    for execution_id in range(start_id + 1, run_marker_query()):
        if (execution := status_store.execution(execution_id)).isDefined():
            metrics.plans.append(execution.get().physicalPlanDescription())
            stage_ids.update(map(int, execution.get().stages().mkString(" ").split()))
    for stage_id in stage_ids:
        scanned_rows, shuffled_rows = _get_stage_row_counts(spark, stage_id)
        metrics.scans.append(scanned_rows)
        metrics.shuffles.append(shuffled_rows)


def _get_stage_row_counts(spark: SparkSession, stage_id: int) -> tuple[int, int]:
    """Return a stage's input and shuffle-write row counts.

    Long-running sessions evict skipped stages from the status store immediately. They process
    no rows, so a missing stage counts as zero.
    """
    try:
        attempt = spark._jsc.sc().statusStore().lastStageAttempt(stage_id)
        return attempt.inputRecords(), attempt.shuffleWriteRecords()
    except Py4JJavaError as error:
        if "No stage with id" not in str(error):
            raise
        return 0, 0
