"""Column expressions shared by the warehouse jobs.

Every helper returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so expressions stay inside whole-stage code generation
and never cross into Python at run time.
"""

from dimsmith.functions.labels import (
    NOT_APPLICABLE,
    band,
    band_discount,
    band_order_count,
    classify_promotion,
    label_flag,
)
from dimsmith.functions.money import (
    null_if_zero,
    round_money,
)
from dimsmith.functions.text import (
    composite_id,
    lower_email,
    split_once,
    strip_suffix,
    title_case,
)
from dimsmith.functions.timefmt import (
    date_key,
    date_key_to_date,
    day_serial_to_date,
    epoch_seconds,
    epoch_to_local,
    month_key,
    time_of_day,
)

__all__ = [
    "NOT_APPLICABLE",
    "band",
    "band_discount",
    "band_order_count",
    "classify_promotion",
    "composite_id",
    "date_key",
    "date_key_to_date",
    "day_serial_to_date",
    "epoch_seconds",
    "epoch_to_local",
    "label_flag",
    "lower_email",
    "month_key",
    "null_if_zero",
    "round_money",
    "split_once",
    "strip_suffix",
    "time_of_day",
    "title_case",
]
