"""Surrogate keys: ``high_water + 1, 2, ...`` in ascending natural-key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.operators.ranks import with_position


def assign_surrogate_keys(new: DataFrame, order_by: Sequence[str] | str, high_water: int, key: str) -> DataFrame:
    """Add ``key = high_water + rank`` where rank is the 1-based position of
    the row in ascending ``order_by`` order (binary order for text).

    Rows tied on ``order_by`` get distinct consecutive keys; which tied row
    gets which key is not fixed. The rows are evaluated and stored once, so
    the keys depend neither on partitioning nor on repeated tasks.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    ranked = with_position(new, cols, "_rank")
    return ranked.withColumn(key, F.col("_rank") + high_water).drop("_rank")


def high_water_mark(dim: DataFrame, key: str, carried: int | None = None) -> int:
    """Greatest key ever issued: the larger of the table's greatest key and a
    mark carried from earlier loads (keys of deleted rows are never reused)."""
    row = dim.agg(F.max(key).alias("m")).first()
    current = row["m"] if row and row["m"] is not None else 0
    return max(current, carried or 0)
