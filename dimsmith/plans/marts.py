"""Tables that analysts query without joins or history logic of their own.

The wide sales table, customer scores, cohorts and monthly snapshots, and the
settlement of orders. Tables that are kept are published in a ``TableStore``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import date_key_to_date, epoch_to_local
from dimsmith.operators.ranks import with_position
from dimsmith.plans import staging as stg
from dimsmith.plans.customers import SUM28, distinct_orders
from dimsmith.plans.facts import VOUCHER_DIMENSION_SQL
from dimsmith.session import materialize, run_concurrently, work_folder
from dimsmith.sources.store import TableStore
from dimsmith.sources.tables import SourceTables

ORDER_KEY = list(stg.ORDER_KEY)
MONEY = "decimal(38,2)"
SCORES = 5

_DATE_COLUMNS = ("full_date", "day_name", "weekday_flag", "yearmo", "fiscal_year", "fiscal_quarter")
_STORE_COLUMNS = ("store_number", "store_name", "store_area_name", "store_placement", "store_in_operation")
_PRODUCT_COLUMNS = ("sku", "product_name")
_CUSTOMER_COLUMNS = ("customer_email", "customer_recurring", "customer_number_of_orders_group")
_VOUCHER_COLUMNS = ("voucher_used", "voucher_discount_range", "external_voucher_provider", "part_of_promotion")
_MEASURES = (
    "sales_quantity", "unit_price", "discount_amount", "net_unit_price", "extended_discount_amount",
    "extended_sales_amount", "total_sales",
)
WIDE_COLUMNS = (
    "order_id", "date_key", "time_of_day", *_DATE_COLUMNS, *_STORE_COLUMNS, *_PRODUCT_COLUMNS, *_CUSTOMER_COLUMNS,
    *_VOUCHER_COLUMNS, *_MEASURES,
)


def _months(day: Column | str) -> Column:
    """Months since year 0, so that a difference counts calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_key(months: Column) -> Column:
    return (F.floor(months / 12) * 100 + months % 12 + 1).cast("int")


def sales_wide_table(
    fact: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame, dates: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Every fact row, with the attributes of the five dimensions that it
    names (NULL where a dimension lacks the key)."""
    wide = fact
    for dimension, key, columns in (
        (dates.dropDuplicates(["date_key"]), "date_key", _DATE_COLUMNS),
        (stores, "store_key", _STORE_COLUMNS),
        (products, "product_key", _PRODUCT_COLUMNS),
        (customers, "customer_key", _CUSTOMER_COLUMNS),
        (vouchers, "voucher_key", _VOUCHER_COLUMNS),
    ):
        wide = wide.join(dimension.select(key, *columns), key, "left")
    return wide.select(*WIDE_COLUMNS)


def _score_bounds(customers: DataFrame, value: str, rows: int) -> list:
    """The values that begin the second to fifth score: a value's score grows
    with each fifth of all customers whose value is less than it."""
    at = {-(-rows * part // SCORES) for part in range(1, SCORES)}
    found = with_position(customers.select(value), [value], "position").where(F.col("position").isin(sorted(at)))
    by_position = {r["position"]: r[value] for r in found.collect()}
    return [by_position[-(-rows * part // SCORES)] for part in range(1, SCORES)] if rows else []


def customer_rfm_scores(sales: DataFrame, load_date: str) -> DataFrame:
    """Recency, frequency and money spent of each named customer, scored from
    1 to 5 against all others; equal values get equal scores.

    Four order statistics of each measure decide, read off sorted ranges of
    the customers, so neither a window over all rows nor a join is needed.
    """
    named = sales.where(F.col("customer_email") != stg.NOT_PROVIDED)
    customers = materialize(named.groupBy("customer_email").agg(
        F.datediff(F.lit(load_date).cast("date"), date_key_to_date(F.max("date_key"))).alias("recency_days"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_sales").cast(SUM28).alias("total_sales"),
    ).withColumn("nearness", -F.col("recency_days")))
    rows = customers.count()
    measures = {"recency_score": "nearness", "frequency_score": "orders", "monetary_score": "total_sales"}
    bounds = run_concurrently({s: lambda v=v: _score_bounds(customers, v, rows) for s, v in measures.items()})
    score = lambda name: sum(((F.col(measures[name]) > F.lit(b)).cast("int") for b in bounds[name]), F.lit(1))
    return customers.select(
        "customer_email", "recency_days", "orders", "total_sales", *[score(s).cast("int").alias(s) for s in measures])


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month ordered in later months."""
    named = distinct_orders(orders).where(F.col("customer_email").isNotNull())
    customers = named.groupBy("customer_email").agg(F.collect_set(_months(epoch_to_local("t"))).alias("months"))
    active = customers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Every customer ordered in the first month of their cohort.
    size = F.max("customers").over(Window.partitionBy("first"))
    return counts.select(
        _month_key(F.col("first")).alias("cohort_month"), F.col("months_since").cast("int"), "customers",
        size.alias("cohort_size"), (F.col("customers") / size).alias("share"))


def customer_monthly_snapshot(sales: DataFrame, last_day: str) -> DataFrame:
    """One row per named customer and month, from the first order's month to
    that of ``last_day``, with the month's and all earlier activity."""
    last = F.lit(last_day).cast("date")
    day = date_key_to_date("date_key")
    orders = sales.where((F.col("customer_email") != stg.NOT_PROVIDED) & (day <= last)).groupBy(
        "customer_email", "order_id", _months(day).alias("at")).agg(F.sum("total_sales").alias("total_sales"))
    # An order can have rows in two months; to date it counts once.
    first = F.min("at").over(Window.partitionBy("customer_email", "order_id"))
    months = orders.withColumn("new", F.col("at") == first).groupBy("customer_email", "at").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("new").alias("new_orders"), F.sum("total_sales").alias("total_sales"))
    by_month = Window.partitionBy("customer_email").orderBy("at")
    to_date = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.select(
        "*", F.sum("new_orders").over(to_date).alias("orders_to_date"),
        F.sum("total_sales").over(to_date).cast(SUM28).alias("sales_to_date"),
        F.coalesce(F.lead("at").over(by_month), _months(last) + 1).alias("next"))
    filled = running.select("*", F.explode(F.sequence(F.lit(0), F.col("next") - F.col("at") - 1)).alias("silent"))
    now = F.col("silent") == 0
    return filled.select(
        "customer_email", _month_key(F.col("at") + F.col("silent")).alias("month"),
        F.when(now, F.col("orders")).otherwise(0).alias("orders"),
        F.when(now, F.col("total_sales")).otherwise(0).cast(SUM28).alias("total_sales"),
        "orders_to_date", "sales_to_date", F.col("silent").cast("int").alias("months_since_order"))


def order_settlement(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order from placing to full payment; see the columns' names.

    An order is settled at the first moment when its captured payments reach
    what its distinct lines cost. Orders that cost nothing are settled when
    they are placed.
    """
    placed = orders.groupBy(*ORDER_KEY).agg(F.timestamp_seconds(F.min("orderdate")).alias("ordered_at"))
    line = F.col("quantity") * F.coalesce("moneynetpriceperunit", F.lit(0).cast("decimal(18,4)"))
    due = items.distinct().groupBy(*ORDER_KEY).agg(F.round(F.sum(line), 2).cast(MONEY).alias("due"))
    # One row for each moment of an order, whatever the number of payments.
    amount = lambda status: F.sum(F.when(F.col("status") == status, F.col("amount")))
    moments = payments.groupBy(*ORDER_KEY, "paid_at").agg(
        amount("captured").alias("captured"), amount("refunded").alias("refunded"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    so_far = Window.partitionBy(*ORDER_KEY).orderBy("paid_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("paid", F.sum("captured").over(so_far)).join(due, ORDER_KEY, "left")
    reached = F.col("captured").isNotNull() & (F.col("paid") >= F.coalesce("due", F.lit(0)))
    paid = running.groupBy(*ORDER_KEY).agg(
        F.sum("captured").alias("captured"), F.sum("refunded").alias("refunded"), F.sum("failed").alias("failed"),
        F.min(F.when(reached, F.col("paid_at"))).alias("reached_at"))
    rows = placed.join(due, ORDER_KEY, "left").join(paid, ORDER_KEY, "left")
    money = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY)
    settled = F.when(money("due") <= 0, F.col("ordered_at")).otherwise(F.col("reached_at"))
    seconds = F.unix_micros("settled_at") - F.unix_micros("ordered_at")
    return rows.withColumn("settled_at", settled).select(
        *ORDER_KEY, "ordered_at", money("due").alias("due"), money("captured").alias("captured"),
        money("refunded").alias("refunded"), F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed_payments"),
        "settled_at", (seconds / 86_400_000_000).cast("int").alias("days_to_settle"))


# ------------------------------------------------------- jobs over a folder

def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    store = TableStore(spark, work_folder(spark, "marts"))
    store.replace({name: rows}, stage=name)
    return store.read(name)


def run_sales_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return _published(spark, "sales_wide", sales_wide_table(
        t.wh_sales_fact, t.wh_product, t.wh_store, t.wh_customer, stg.date_staging(t.calendar_days),
        stg.voucher_dimension(spark)))


def run_customer_rfm_scores(spark: SparkSession, source_dir: str, load_date: str = "2025-01-01") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return customer_rfm_scores(stg.sales_staging(t.order_items, t.shop_orders), load_date)


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(SourceTables(spark, source_dir).shop_orders)


def run_customer_monthly_snapshot(spark: SparkSession, source_dir: str, last_day: str = "2024-12-31") -> DataFrame:
    t = SourceTables(spark, source_dir)
    sales = stg.sales_staging(t.order_items, t.shop_orders)
    return _published(spark, "customer_months", customer_monthly_snapshot(sales, last_day))


def run_order_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return _published(spark, "order_settlement", order_settlement(t.shop_orders, t.order_items, t.payments))


# ------------------------------------------ reference SQL (DuckDB dialect)

SALES_WIDE_TABLE_SQL = f"""
SELECT {', '.join(WIDE_COLUMNS)}
FROM wh_sales_fact
LEFT JOIN (SELECT DISTINCT * FROM ({stg.DATE_STAGING_SQL})) USING (date_key)
LEFT JOIN wh_store USING (store_key) LEFT JOIN wh_product USING (product_key)
LEFT JOIN wh_customer USING (customer_key) LEFT JOIN ({VOUCHER_DIMENSION_SQL}) USING (voucher_key)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_email, DATE '2025-01-01' - strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d')::DATE AS recency_days,
         count(DISTINCT order_id) AS orders, sum(total_sales) AS total_sales
  FROM ({stg.SALES_STAGING_SQL}) WHERE customer_email <> 'Not Provided' GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS monetary_score
FROM c
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT lower(min(email)) AS email, date_trunc('month', make_timestamp(min(orderdate) * 1000000)) AS m
           FROM shop_orders GROUP BY orderid, storenr),
f AS (SELECT email, min(m) AS first FROM o WHERE email IS NOT NULL GROUP BY 1),
s AS (SELECT first, count(*) AS n FROM f GROUP BY 1)
SELECT CAST(strftime(first, '%Y%m') AS INT) AS cohort_month, date_diff('month', first, m) AS months_since,
       count(DISTINCT email) AS customers, n AS cohort_size, count(DISTINCT email) / n AS share
FROM o JOIN f USING (email) JOIN s USING (first) GROUP BY first, m, n
"""

CUSTOMER_MONTHLY_SNAPSHOT_SQL = f"""
WITH s AS (SELECT *, strptime(CAST(date_key // 100 AS VARCHAR), '%Y%m') AS m FROM ({stg.SALES_STAGING_SQL})
           WHERE customer_email <> 'Not Provided' AND date_key <= 20241231),
g AS (SELECT customer_email, unnest(generate_series(min(m), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS mon FROM s GROUP BY 1)
SELECT g.customer_email, CAST(strftime(mon, '%Y%m') AS INT) AS month,
       count(DISTINCT order_id) FILTER (m = mon) AS orders, coalesce(sum(total_sales) FILTER (m = mon), 0) AS total_sales,
       count(DISTINCT order_id) AS orders_to_date, sum(total_sales) AS sales_to_date,
       date_diff('month', max(m), mon) AS months_since_order
FROM g JOIN s ON s.customer_email = g.customer_email AND m <= mon GROUP BY g.customer_email, mon
"""

ORDER_SETTLEMENT_SQL = """
WITH o AS (SELECT orderid, storenr, make_timestamp(min(orderdate) * 1000000) AS ordered_at FROM shop_orders GROUP BY ALL),
d AS (SELECT orderid, storenr, round(sum(quantity * coalesce(moneynetpriceperunit, 0)), 2) AS due
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL),
p AS (SELECT orderid, storenr, sum(amount) FILTER (status = 'captured') AS captured,
             sum(amount) FILTER (status = 'refunded') AS refunded, count(*) FILTER (status = 'failed') AS failed
      FROM payments GROUP BY ALL),
r AS (SELECT orderid, storenr, CAST(paid_at AS TIMESTAMP) AS moment, sum(amount) OVER (
        PARTITION BY orderid, storenr ORDER BY paid_at RANGE UNBOUNDED PRECEDING) AS paid
      FROM payments WHERE status = 'captured'),
f AS (SELECT orderid, storenr, min(moment) AS reached FROM r LEFT JOIN d USING (orderid, storenr)
      WHERE paid >= coalesce(due, 0) GROUP BY ALL),
x AS (SELECT orderid, storenr, ordered_at, coalesce(due, 0) AS due, coalesce(captured, 0) AS captured,
             coalesce(refunded, 0) AS refunded, coalesce(failed, 0) AS failed_payments,
             CASE WHEN coalesce(due, 0) <= 0 THEN ordered_at ELSE reached END AS settled_at
      FROM o LEFT JOIN d USING (orderid, storenr) LEFT JOIN p USING (orderid, storenr) LEFT JOIN f USING (orderid, storenr))
SELECT *, CAST(trunc((epoch_us(settled_at) - epoch_us(ordered_at)) / 86400000000) AS INT) AS days_to_settle FROM x
"""
