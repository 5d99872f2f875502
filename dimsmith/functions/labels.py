"""Descriptive labels: flags, count bands, discount bands and voucher classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_APPLICABLE = "Not Applicable"

# Order-count bands of the customer dimension: (low, high, label), closed.
ORDER_COUNT_BANDS = [
    (1, 5, "1-5 Orders"),
    (6, 10, "6-10 Orders"),
]
ORDER_COUNT_OPEN_BAND = (10, "More than 10 Orders")

# Voucher discount bands in percent: (low, high, label), closed, with gaps
# between them (10.5 falls in no band).
DISCOUNT_BANDS = [
    (1, 10, "1-10 %"),
    (11, 25, "11-25 %"),
    (26, 50, "26-50 %"),
    (51, 100, "51-100 %"),
]
# The same bands without gaps: each begins right above the one before it.
CONTIGUOUS_DISCOUNT_BANDS = [
    (1, 10, "1-10 %"),
    (10, 25, "11-25 %"),
    (25, 50, "26-50 %"),
    (50, 100, "51-100 %"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_flag(condition: Column, yes: str, no: str) -> Column:
    """Two-way label; a NULL condition gives ``no``."""
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def band(value: Column | str, bands: Sequence[tuple[float, float, str]], default: str = NOT_APPLICABLE) -> Column:
    """Label ``value`` by the first closed band ``[low, high]`` containing it."""
    v = _col(value)
    expr = None
    for lo, hi, label in bands:
        cond = (v >= lo) & (v <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def band_order_count(n: Column | str) -> Column:
    """``1-5 Orders``, ``6-10 Orders``, ``More than 10 Orders``, else Not Applicable."""
    v = _col(n)
    over, over_label = ORDER_COUNT_OPEN_BAND
    expr = band(v, ORDER_COUNT_BANDS)
    return F.when(v > over, F.lit(over_label)).otherwise(expr)


def band_discount(pct: Column | str, contiguous: bool = False) -> Column:
    """Voucher discount range of a percentage (gaps kept unless ``contiguous``)."""
    return band(pct, CONTIGUOUS_DISCOUNT_BANDS if contiguous else DISCOUNT_BANDS)


def classify_promotion(
    code: Column | str,
    name: Column | str,
    voucher_id: Column | str,
    provider: str,
) -> tuple[Column, Column]:
    """Classify one order line's voucher as (external, internal) booleans.

    External when the code equals the provider exactly. Otherwise internal
    when the line carries a voucher name, a code or a non-zero voucher id.
    Both results are never NULL.
    """
    c, n, i = _col(code), _col(name), _col(voucher_id)
    external = F.coalesce(c == F.lit(provider), F.lit(False))
    internal = ~external & (
        n.isNotNull() | c.isNotNull() | F.coalesce(i != 0, F.lit(False))
    )
    return external, internal
