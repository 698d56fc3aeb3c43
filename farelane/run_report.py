"""Results and metrics of a completed job run."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("farelane")


@dataclass(frozen=True)
class RunReport:
    """A job's output, named row counts (such as ``accepted`` and ``failed``) and duration."""

    job: str
    result: DataFrame
    counts: Mapping[str, int]
    seconds: float

    def per_second(self, name: str) -> float:
        """Return the throughput of the named count in rows per second, averaged over the run."""
        return self.counts.get(name, 0) / self.seconds if self.seconds else 0.0

    def __str__(self) -> str:
        counts = [
            f"{name} {count:,} ({self.per_second(name):,.0f}/s)"
            for name, count in self.counts.items()
        ]
        return (
            f"{self.job}: {', '.join(counts) or 'nothing new'} in {self.seconds:.1f} s"
        )


class RunTimer:
    """Measures a job's elapsed time from construction until ``finish`` is called."""

    def __init__(self, job: str):
        self._job = job
        self._started = time.monotonic()

    def finish(self, result: DataFrame, **counts: int) -> RunReport:
        """Log and return the run's report."""
        report = RunReport(self._job, result, counts, time.monotonic() - self._started)
        log.info("%s", report)
        return report
