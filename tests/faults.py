"""Fault injection helpers that simulate executor or cluster failure at a specific point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farelane.sources.storage import JsonStateStore


@contextmanager
def stopped_before_commit(table: str, commits_first: int = 0) -> Iterator[None]:
    """Inject a failure between writing rows to ``table`` and committing them, and assert that the block raises."""
    original_write = JsonStateStore.write
    allowed_commits = iter(range(commits_first))

    def failing_write(state_store: JsonStateStore, state: dict) -> None:
        if (
            state_store.folder.name == table
            and state_store.read()
            and next(allowed_commits, None) is None
        ):
            raise OSError("stopped on purpose")
        original_write(state_store, state)

    with patch.object(JsonStateStore, "write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has yielded all its batches."""

    def fail_once(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost on purpose")

    return df.mapInArrow(fail_once, df.schema)
