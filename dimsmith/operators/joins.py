"""Dimension lookups.

Lookups are left joins that keep every fact row. Spark chooses the join
algorithm from table statistics; adaptive execution turns a join into a
broadcast at run time when the dimension side proves small, and splits
skewed partitions (the carrier-bag SKU, the anonymous customer) otherwise.
Only dimensions whose size is bounded by construction are broadcast
explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_order_lines(items: DataFrame, orders: DataFrame, keys: Sequence[str] = ("orderid", "storenr")) -> DataFrame:
    """Inner join of lines to their orders; orphans on either side drop out.

    Repeated order rows repeat their lines.
    """
    return items.join(orders, list(keys), "inner")


def lookup_key_or_default(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    key: str,
    default: int = 0,
    dim_on: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add ``key`` from ``dim`` matched on ``on``; a miss or NULL gives ``default``.

    A row that matches several dimension rows appears once per match.
    """
    return _lookup(df, dim, on, key, dim_on).withColumn(
        key, F.coalesce(F.col(key), F.lit(default).cast("bigint"))
    )


def lookup_key_required(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    key: str,
    dim_on: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add ``key`` from ``dim`` matched on ``on``; a miss stays NULL."""
    return _lookup(df, dim, on, key, dim_on)


def lookup_smallest_key(df: DataFrame, dim: DataFrame, on: str, dim_on: str, key: str, default: int | None = None) -> DataFrame:
    """Add ``key`` so that every row of ``df`` stays one row: where several
    dimension rows match, the smallest key counts; a miss gives ``default``."""
    one = dim.groupBy(F.col(dim_on).alias("_on")).agg(F.min(key).alias(key))
    found = df.join(one, df[on] == one["_on"], "left").drop("_on")
    return found.withColumn(key, F.coalesce(key, F.lit(default).cast("bigint")))


def lookup_version_at(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    day: str,
    key: str,
    valid_from: str = "row_effective_date",
    valid_to: str = "row_expiration_date",
    default: int | None = None,
) -> DataFrame:
    """Add the ``key`` of the version of ``on`` that was valid on ``day``.

    A version is valid from its first day up to, not including, its last. A
    row that matches several appears once per match; a miss gives ``default``.

    Versions are looked up once for each key and day, and rows find the answer
    by both. So the rows of one frequent key are spread over its days instead
    of meeting its versions in one task.
    """
    asked = df.select(F.col(on).alias("_asked_key"), F.col(day).alias("_asked_day")).distinct()
    known = versions.select(F.col(on).alias("_key_on"), F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"), key)
    valid = asked.join(
        known, (F.col("_asked_key") == F.col("_key_on")) & (F.col("_from") <= F.col("_asked_day")) & (F.col("_asked_day") < F.col("_to"))
    ).select("_asked_key", "_asked_day", key)
    found = df.join(valid, (F.col(on) == F.col("_asked_key")) & (F.col(day) == F.col("_asked_day")), "left").drop("_asked_key", "_asked_day")
    return found.withColumn(key, F.coalesce(key, F.lit(default).cast("bigint")))


def lookup_junk_key(df: DataFrame, dim: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Resolve a junk-dimension key on all of its attributes.

    The junk dimension is the product of a few fixed label domains, so its
    size is bounded by construction and it is broadcast.
    """
    return _lookup(df, F.broadcast(dim), list(attributes), key, None)


def _lookup(df, dim, on, key, dim_on):
    left = [on] if isinstance(on, str) else list(on)
    right = left if dim_on is None else ([dim_on] if isinstance(dim_on, str) else list(dim_on))
    aliases = [f"_lk{i}" for i in range(len(right))]
    d = dim.select(*[F.col(r).alias(a) for r, a in zip(right, aliases)], F.col(key))
    cond = None
    for lcol, a in zip(left, aliases):
        c = df[lcol] == d[a]
        cond = c if cond is None else cond & c
    return df.join(d, cond, "left").drop(*aliases)
