"""Checkpoint a job's completed steps so that a restart can skip them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from doseledger import files


class ProgressTracker:
    """Writes one marker file per attempt and per completed step to the job's output folder."""

    def __init__(self, spark: SparkSession, job_folder: str):
        self._spark = spark
        self._attempts = f"{job_folder}/progress/attempts"
        self._steps = f"{job_folder}/progress/finished"

    def begin_attempt(self) -> int:
        """Record a new job attempt and return its 1-based number."""
        attempt = len(files.list_names(self._spark, self._attempts)) + 1
        self._mark(self._attempts, str(attempt))
        return attempt

    def finished(self) -> set[str]:
        """Return the steps completed by any attempt."""
        return set(files.list_names(self._spark, self._steps))

    def finish(self, step: str) -> None:
        """Mark a step as completed. Call this only after all of its output is written."""
        self._mark(self._steps, step)

    def _mark(self, folder: str, name: str) -> None:
        files.write_text_atomically(
            self._spark, folder, name, datetime.now(UTC).isoformat()
        )
