"""Durable record of completed stages, so an interrupted run can resume from its output folder alone."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from reelmill.sources import files

log = logging.getLogger(__name__)


class UnfinishedStageError(RuntimeError):
    """Raised when the output of an unfinished stage is required."""


class RunJournal:
    """Tracks progress in one folder per run, with a marker file for each completed stage.

    A resumed run uses all markers since the last fresh run. A fresh run ignores earlier markers and reruns every stage.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False) -> None:
        self._spark, self.folder = spark, folder
        previous_runs = files.list_names(spark, folder)
        self.run_no = len(previous_runs) + 1
        runs = [
            *previous_runs,
            f"{self.run_no:08d}-{'resumed' if resume and previous_runs else 'fresh'}",
        ]
        last_fresh_index = max(
            index for index, run in enumerate(runs) if run.endswith("fresh")
        )
        self._runs = runs[last_fresh_index:]
        files.make_folder(spark, f"{folder}/{runs[-1]}")

    def finished_in(self, stage: str) -> int | None:
        """Return the number of the run that completed ``stage``, or None if it is unfinished."""
        return self._marker(stage).get("run_no")

    def require(self, *stages: str) -> None:
        """Raise if any stage is unfinished. Call before reading, since an interrupted run can leave partial output."""
        for stage in stages:
            if self.finished_in(stage) is None:
                raise UnfinishedStageError(f"stage {stage} has not finished")

    def run(
        self,
        stage: str,
        stage_fn: Callable[[], dict | None],
        after: tuple[str, ...] = (),
    ) -> dict | None:
        """Run ``stage_fn``, which must overwrite its own output, unless ``stage`` has already completed.

        Returns the metrics from ``stage_fn``, either from this run or from the run that completed the stage.
        """
        if marker := self._marker(stage):
            log.info("keeping %s from run %d", stage, marker["run_no"])
            return marker["figures"]
        self.require(*after)
        metrics = stage_fn()
        self.record(stage, metrics)
        return metrics

    def record(self, stage: str, metrics: dict | None = None) -> None:
        marker = json.dumps({"run_no": self.run_no, "figures": metrics})
        files.write_text(self._spark, f"{self.folder}/{self._runs[-1]}/{stage}", marker)
        log.info("finished %s %s", stage, metrics or "")

    def _marker(self, stage: str) -> dict:
        """Read the stage's marker. An empty file left by an interrupted run is treated as missing."""
        contents = (
            files.read_text(self._spark, f"{self.folder}/{run}/{stage}")
            for run in self._runs
        )
        return json.loads(next(filter(None, contents), "{}"))
