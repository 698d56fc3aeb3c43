"""Running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod

from farelane.operators.adapters import union_by_name


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    block_size: int,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    *,
    before_only: bool = False,
) -> DataFrame:
    """Add ``running_<column>`` for each column in ``agg_funcs``, which maps it to ``F.sum``, ``F.max`` or ``F.min``.

    Each aggregate covers the group's rows up to the current value of the integer ``order_column``, ties included,
    or only the preceding rows if ``before_only`` is set. A plain window would sort a whole group in one task, so
    rows are partitioned into blocks that are sorted separately, each seeded with a synthetic row holding the
    aggregate of all preceding blocks.
    """
    block_keys = [*keys, "block"]
    rows_with_block = df.withColumns(
        {
            "block": col(order_column) - pmod(order_column, block_size),
            "is_real": lit(True),
        }
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        rows_with_block.groupBy(*block_keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn("is_real", lit(False))
    )

    running_window = Window.partitionBy(*block_keys).orderBy("is_real", order_column)
    if before_only:
        running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    running_columns = {
        f"running_{name}": agg_func(name).over(running_window)
        for name, agg_func in agg_funcs.items()
    }
    return (
        union_by_name([rows_with_block, seed_rows])
        .withColumns(running_columns)
        .where("is_real")
        .drop("block", "is_real")
    )
