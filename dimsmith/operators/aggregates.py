"""Aggregations that survive skewed keys.

Survivorship and "best row per key" are written as ordinary aggregates
(``max``/``min`` over a struct) instead of ranking windows. An aggregate
combines partially on the map side, so a key holding a third of all rows
never has to be sorted inside one task; a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_flag(condition: Column) -> Column:
    """Aggregate: 1 when any row of the group satisfies ``condition``, else 0."""
    return F.max(F.when(condition, 1).otherwise(0))


def accumulate_count(
    batch: DataFrame,
    dim: DataFrame,
    key: str,
    count: str,
    stored: str,
    indicator: str = "current_row_indicator",
    current: str = "Current",
) -> DataFrame:
    """Add the ``stored`` count of the key's current dimension version (0
    when there is none) to the batch's ``count``. A key with several current
    versions yields one row per version."""
    cur = dim.where(F.col(indicator) == current).select(key, F.col(stored).alias("_stored"))
    return (
        batch.join(cur, key, "left")
        .withColumn(count, F.col(count) + F.coalesce(F.col("_stored"), F.lit(0)))
        .drop("_stored")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (NULLs compare equal)."""
    return df.distinct()


def sort_key(col: str | Column, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Struct fields that order ``col`` ascending or descending with NULLs placed
    first or last when used inside ``min(struct(...))``.

    Numbers are negated for descending order; text can only be ordered
    ascending this way.
    """
    c = F.col(col) if isinstance(col, str) else col
    null_flag = c.isNull() if nulls_last else c.isNotNull()
    return [null_flag, -c if descending else c]


def best_row_per_key(
    df: DataFrame,
    key: Sequence[str] | str,
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row that sorts first by ``order``.

    ``order`` lists struct fields compared left to right, smallest first
    (build them with ``sort_key``). Implemented as ``min(struct(order...,
    values...))`` so it aggregates partially before the shuffle. Remaining
    ties resolve to the smallest values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(v).alias(v) for v in values]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def dedupe_by_key(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """One row per key: the smallest remaining columns, NULLs last, in column order."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order = [part for c in rest for part in sort_key(c)]
    return best_row_per_key(df, keys, order, rest).select(*df.columns)


def gap_stats(events: DataFrame, key: str, t: str, bucket_width: int = 86400) -> DataFrame:
    """Per key: event count, first and last time, and the longest gap between
    consecutive events (0 for equal times; NULL with one event).

    Rows are first cut into (key, time bucket) cells. The longest gap inside
    a cell comes from a window over that cell alone, and the gaps between
    cells from a window over the per-cell summaries, so a key holding a
    third of all events is still spread over one task per bucket.
    """
    b = F.floor(F.col(t) / bucket_width).alias("_b")
    w_in = Window.partitionBy(key, "_b").orderBy(t)
    inner = events.select(key, t, b).withColumn("_gap", F.col(t) - F.lag(t).over(w_in))
    cells = inner.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_lo"), F.max(t).alias("_hi"), F.max("_gap").alias("_inner")
    )
    w_b = Window.partitionBy(key).orderBy("_b")
    cells = cells.withColumn("_between", F.col("_lo") - F.lag("_hi").over(w_b))
    return cells.groupBy(key).agg(
        F.sum("_n").alias("events"),
        F.min("_lo").alias("first"),
        F.max("_hi").alias("last"),
        F.greatest(F.max("_inner"), F.max("_between")).alias("max_gap"),
    )
