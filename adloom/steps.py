"""A step log that lets a restarted job resume where the previous attempt stopped."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.files import HadoopDirectory

logger = logging.getLogger(__name__)

STARTED, SUCCEEDED, FAILED = "I", "S", "F"

_LOG_ENTRY_SCHEMA = "entry int, step string, status string, started_at timestamp_ntz, ended_at timestamp_ntz, rows long"


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


class StepLog:
    """The step history of one run, stored as a directory of single-line JSON files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._entries = [
            json.loads(self._folder.read_text(name)) for name in self._folder.entries()
        ]

    def run(self, step: str, action: Callable[[], int]) -> int:
        """Run the step unless it has already succeeded, and return the number of rows it processed.

        The job can stop after an action completes but before it is logged, so actions must be idempotent.
        """
        for entry in self._entries:
            if entry["step"] == step and entry["status"] == SUCCEEDED:
                logger.info("step %s is already done", step)
                return entry["rows"]
        started_at = _utc_now_iso()
        self._add(step=step, status=STARTED, started_at=started_at)
        try:
            row_count = action()
        except Exception:
            self._add(
                step=step, status=FAILED, started_at=started_at, ended_at=_utc_now_iso()
            )
            raise
        self._add(
            step=step,
            status=SUCCEEDED,
            started_at=started_at,
            ended_at=_utc_now_iso(),
            rows=row_count,
        )
        logger.info("step %s handled %d rows", step, row_count)
        return row_count

    def entries(self) -> DataFrame:
        """Return all step start and end events, numbered sequentially."""
        return self._spark.read.schema(_LOG_ENTRY_SCHEMA).json(self._folder.uri)

    def _add(self, **entry) -> None:
        entry["entry"] = len(self._entries) + 1
        self._folder.write_text(f"{entry['entry']:06d}.json", json.dumps(entry))
        self._entries.append(entry)
