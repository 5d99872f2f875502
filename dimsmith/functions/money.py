"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_zero(c: Column | str) -> Column:
    """NULL for a zero divisor, the value otherwise."""
    v = _col(c)
    return F.when(v != 0, v)


def round_money(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero to ``scale`` places, typed ``decimal(18, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal(18,{scale})")
