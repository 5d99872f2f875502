"""Positions in a global order, without a window over all rows in one task.

Rows are cut into key ranges, each range is sorted by one task, and a row's
position is its place in the range plus the rows of all earlier ranges. The
sorted rows are stored once, so positions never change when a task is
repeated after an executor loss. The work is the same at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.session import materialize

# monotonically_increasing_id() holds the task's number above this bit and
# the row's place in the task below it.
_PLACE_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    keep: Sequence[str] | None = None,
    range_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending
    ``order_by`` order (nulls first, text in binary order).

    Tied rows get distinct consecutive positions, in no fixed order.
    ``keep`` names the columns to return (default: all). ``range_by`` gives
    shorter keys that sort the same way, for columns with very long values:
    a sample of them is gathered to choose the ranges.
    """
    cols = [F.col(c) for c in order_by]
    kept = list(keep) if keep is not None else df.columns
    stored = materialize(
        df.repartitionByRange(*(range_by or cols))
        .sortWithinPartitions(*cols)
        .select(*kept, F.monotonically_increasing_id().alias("_place"))
    )
    task = F.shiftright("_place", _PLACE_BITS)
    # One row for each task that sorted rows.
    sizes = sorted(tuple(r) for r in stored.groupBy(task.alias("task")).count().collect())
    before, offsets = 0, []
    for number, size in sizes:
        offsets.append((number, before - (number << _PLACE_BITS) + 1))
        before += size
    shifts = df.sparkSession.createDataFrame(offsets, "_task long, _shift long")
    return (
        stored.withColumn("_task", task)
        .join(F.broadcast(shifts), "_task")
        .select(*kept, (F.col("_place") + F.col("_shift")).alias(name))
    )
