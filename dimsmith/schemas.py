"""Declared schemas of the operational extract and of the warehouse tables.

Warehouse text columns are ``VARCHAR(100)`` in the published model; Spark
strings carry no length, so ``MAX_TEXT_LENGTH`` is checked by the staging
validation instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_TEXT_LENGTH = 100

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
D = T.DateType()
RAW_MONEY = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 0)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Operational tables, as extracted.
SHOP_ORDERS = _struct(
    ("orderid", L), ("storenr", I), ("orderdate", L),
    ("namefirst", S), ("namelast", S), ("email", S),
)
ORDER_ITEMS = _struct(
    ("orderid", L), ("storenr", I), ("sku", S), ("productname", S), ("quantity", I),
    ("moneynetpriceperunit", RAW_MONEY), ("moneyoriginalprice", RAW_MONEY),
    ("moneydiscount", RAW_MONEY),
    ("vouchercode", S), ("voucherid", I), ("vouchername", S),
)
STORES = _struct(("storenr", I), ("area", S), ("inmall", I))
PAYMENTS = _struct(
    ("payment_id", L), ("orderid", L), ("storenr", I), ("method", S),
    ("amount", T.DecimalType(18, 2)), ("paid_at", T.TimestampType()), ("status", S),
)

# The calendar file: day numbers instead of dates in three columns.
CALENDAR_DAYS = _struct(
    ("date_key", I), ("full_date", I), ("day_of_week", I), ("day_num_in_month", I),
    ("day_num_overall", I), ("day_name", S), ("day_abbrev", S), ("weekday_flag", S),
    ("week_num_in_year", I), ("week_num_overall", I), ("week_begin_date", I),
    ("week_begin_date_key", I), ("month", I), ("month_num_overall", I), ("month_name", S),
    ("month_abbrev", S), ("quarter", I), ("year", I), ("yearmo", I), ("fiscal_month", I),
    ("fiscal_quarter", I), ("fiscal_year", I), ("last_day_in_month_flag", S),
    ("same_day_year_ago", I),
)
CALENDAR_DATE_COLUMNS = ("full_date", "week_begin_date", "same_day_year_ago")

RAW_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "stores": STORES,
    "payments": PAYMENTS,
}

# Warehouse dimensions and fact.
PRODUCT_DIM = _struct(("product_key", L), ("sku", S), ("product_name", S))
CUSTOMER_STAGING = _struct(
    ("customer_first_name", S), ("customer_last_name", S), ("customer_email", S),
    ("customer_registered", S), ("customer_recurring", S),
    ("customer_number_of_orders", I), ("customer_number_of_orders_group", S),
    ("customer_active", S),
)
CUSTOMER_DIM = T.StructType(
    [T.StructField("customer_key", L, True)]
    + CUSTOMER_STAGING.fields
    + [
        T.StructField("row_effective_date", D, True),
        T.StructField("row_expiration_date", D, True),
        T.StructField("current_row_indicator", S, True),
    ]
)
DATE_DIM = T.StructType(
    [
        T.StructField(f.name, D if f.name in CALENDAR_DATE_COLUMNS else f.dataType, True)
        for f in CALENDAR_DAYS.fields
    ]
)
STORE_STAGING = _struct(
    ("store_number", I), ("store_name", S), ("store_area_name", S),
    ("store_area_description", S), ("store_shared_area", S), ("store_placement", S),
)
STORE_DIM = T.StructType(
    [T.StructField("store_key", L, True)]
    + STORE_STAGING.fields
    + [T.StructField("store_in_operation", S, True)]
)
VOUCHER_ATTRIBUTES = (
    "voucher_used", "voucher_discount_range", "external_voucher_provider", "part_of_promotion",
)
VOUCHER_DIM = _struct(("voucher_key", L), *[(a, S) for a in VOUCHER_ATTRIBUTES])

MONEY_COLUMNS = (
    "unit_price", "discount_amount", "net_unit_price",
    "extended_discount_amount", "extended_sales_amount", "total_sales",
)
SALES_STAGING = _struct(
    ("date_key", I), ("sku", S), ("store_number", I), ("customer_email", S),
    ("voucher_discount_range", S), ("voucher_used", S), ("part_of_promotion", S),
    ("external_voucher_provider", S), ("order_id", S), ("time_of_day", S),
    ("sales_quantity", I), *[(m, MONEY) for m in MONEY_COLUMNS],
)
# Every sales staging column is required except the raw SKU.
SALES_STAGING_NULLABLE = ("sku",)
SALES_FACT = _struct(
    ("date_key", I), ("product_key", L), ("store_key", L), ("customer_key", L),
    ("voucher_key", L), ("order_id", S), ("time_of_day", S), ("sales_quantity", I),
    *[(m, MONEY) for m in MONEY_COLUMNS],
)

# Unknown-member rows (key 0).
UNKNOWN_PRODUCT = (0, "Not Applicable", "Not Applicable")
UNKNOWN_VOUCHER = (0, "No", "Not Applicable", "Not Applicable", "Not Applicable")
