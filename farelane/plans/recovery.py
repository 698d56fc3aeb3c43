"""Job that reprocesses messages quarantined by the warehouse consumer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import col

from farelane.functions.times import time_literal
from farelane.operators.repair import OUTCOMES, RECOVERED, repair_messages
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import MESSAGE_POSITION_COLUMNS
from farelane.sources.table import Table
from farelane.workspace import materialize


def recover_messages(
    quarantine: Table, trips_table: Table, clock: datetime
) -> RunReport:
    """Move repairable messages from the quarantine to the trip table. Run only while the consumer is stopped.

    Trips are appended before they are removed from the quarantine, skipping message positions already stored, so an
    interrupted run loses no data and a retry writes no duplicates. The result is every message's outcome.
    """
    timer = RunTimer("recover_messages")
    join_keys = list(MESSAGE_POSITION_COLUMNS)
    outcomes = materialize(repair_messages(quarantine.read()), "repaired-messages")
    recovered = outcomes.where(col("outcome") == RECOVERED)
    existing_trips = trips_table.read().join(recovered, join_keys, "left_semi")
    trips_table.append(
        recovered.join(existing_trips, join_keys, "left_anti").withColumn(
            "ingestion_timestamp", time_literal(clock)
        )
    )
    quarantine.replace(outcomes.where(col("outcome") != RECOVERED))
    return timer.finish(
        outcomes,
        **dict.fromkeys(OUTCOMES, 0)
        | dict(outcomes.groupBy("outcome").count().collect()),
    )
