"""Run streaming queries with exactly-once semantics across restarts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelane.run_report import RunTimer, RunReport, log
from farelane.session import with_settings

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

# With map-side aggregation, a few state rows per hour need only a few state store partitions on any cluster size.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


@dataclass
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    ``write_batch`` takes a batch and a write ID, and returns named row counts. After a restart, Spark replays
    the uncommitted batch with the same rows and ID, which ``Table.append`` handles idempotently. If
    ``complete`` is set, ``rows`` is a small aggregate that is emitted in full in every batch (complete output mode).

    ``result`` reads the current output, even while the job is running, and ``totals`` holds the running counts.
    ``settle`` compacts the output at the end of a bounded run. The checkpoint is stored under ``folder``.
    """

    name: str
    rows: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, str], Mapping[str, int]]
    result: Callable[[], DataFrame]
    settle: Callable[[], None] | None = None
    complete: bool = False
    totals: Counter[str] = field(default_factory=Counter, init=False)

    def run(self) -> RunReport:
        """Process all data that has arrived since the last run, then stop."""
        timer = RunTimer(self.name)
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            # Stop the query even if the caller is interrupted, so a retry does not run alongside a second writer.
            query.stop()
        if self.settle:
            self.settle()
        return timer.finish(self.result(), **self.totals)

    def start(self, every: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
        """Process micro-batches in the background until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        self.totals.clear()
        stream_df = (
            with_settings(self.rows, _SMALL_STATE_SETTINGS)
            if self.complete
            else self.rows
        )
        return (
            stream_df.writeStream.outputMode("complete" if self.complete else "append")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batches from a new checkpoint are not mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.totals.update(self.write_batch(batch_df, f"{query_id}.{batch_id}"))
        log.info("%s after batch %d: %s", self.name, batch_id, dict(self.totals))
