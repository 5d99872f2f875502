"""Customer behaviour and type 2 history.

Behaviour reports work on orders de-duplicated to one row per
(orderid, storenr). History reports read the stored customer dimension,
whose versions are valid on the half-open range [effective, expiration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.functions import (
    band_order_count,
    date_key_to_date,
    epoch_seconds,
    epoch_to_local,
    label_flag,
    lower_email,
    month_key,
    title_case,
)
from dimsmith.functions.timefmt import HIGHEST_DATE
from dimsmith.operators.aggregates import gap_stats
from dimsmith.operators.keys import assign_surrogate_keys
from dimsmith.plans import staging as stg
from dimsmith.plans.dimensions import seeded_customer_dimension
from dimsmith.sources.tables import SourceTables

ORDER_KEY = list(stg.ORDER_KEY)
SUM28 = "decimal(28,0)"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per (orderid, storenr): its smallest order time ``t`` and the
    lower-cased smallest raw e-mail (NULL when the order has none)."""
    return orders.groupBy(*ORDER_KEY).agg(
        F.min("orderdate").alias("t"), lower_email(F.min("email")).alias("customer_email")
    )


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Per e-mail with two or more orders: orders, mean and longest gap in days."""
    o = distinct_orders(orders).where(F.col("customer_email").isNotNull())
    s = gap_stats(o, "customer_email", "t").where(F.col("events") >= 2)
    return s.select(
        "customer_email",
        F.col("events").cast("bigint").alias("orders"),
        ((F.col("last") - F.col("first")) / (F.col("events") - 1) / 86400.0).alias("mean_gap_days"),
        (F.col("max_gap") / 86400.0).alias("max_gap_days"),
    )


def new_vs_returning_by_month(orders: DataFrame) -> DataFrame:
    o = distinct_orders(orders).withColumn("month", month_key(epoch_to_local("t")))
    named = o.where(F.col("customer_email").isNotNull())
    first = named.groupBy("customer_email").agg(F.min("month").alias("first_month"))
    active = named.select("customer_email", "month").distinct().join(first, "customer_email")
    per_month = active.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning_customers"),
    )
    anonymous = o.groupBy("month").agg(F.count_if(F.col("customer_email").isNull()).alias("anonymous_orders"))
    return anonymous.join(per_month, "month", "left").select(
        "month",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce("returning_customers", F.lit(0)).cast("bigint").alias("returning_customers"),
        F.col("anonymous_orders").cast("bigint"),
    )


def dormant_customers(orders: DataFrame, load_date: str, days: int = 180) -> DataFrame:
    """E-mails whose latest order (UTC date) is more than ``days`` before the load date."""
    load = F.lit(load_date).cast("date")
    g = orders.where(F.col("email").isNotNull()).groupBy(lower_email("email").alias("customer_email")).agg(
        F.to_date(epoch_to_local(F.max("orderdate"))).alias("last_order_date"),
        F.count_distinct(*ORDER_KEY).alias("orders"),
    )
    return g.where(F.col("last_order_date") < F.date_sub(load, days)).select(
        "customer_email", "last_order_date", "orders", F.datediff(load, "last_order_date").alias("days_since")
    )


def customer_lifetime_value(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Sales, orders and first/last purchase per stored e-mail over all versions."""
    keyed = customer_dim.select("customer_key", "customer_email").where(F.col("customer_key") != 0)
    g = fact.where(F.col("customer_key") != 0).join(keyed, "customer_key").groupBy("customer_email").agg(
        F.sum("total_sales").cast(SUM28).alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    versions = customer_dim.groupBy("customer_email").agg(F.count(F.lit(1)).alias("versions"))
    return g.join(versions, "customer_email")


def valid_versions(customer_dim: DataFrame, on: F.Column) -> F.Column:
    """Condition: the version is valid on date ``on`` (half-open validity)."""
    return (F.col("row_effective_date") <= on) & (on < F.col("row_expiration_date"))


def customer_version_as_of(customer_dim: DataFrame, as_of: str) -> DataFrame:
    d = F.lit(as_of).cast("date")
    return customer_dim.where(valid_versions(customer_dim, d)).select(
        "customer_key", "customer_email", "customer_number_of_orders", "customer_recurring",
        "customer_active", "row_effective_date", "row_expiration_date",
    )


def customer_history_summary(customer_dim: DataFrame) -> DataFrame:
    cur = F.col("current_row_indicator") == "Current"
    return customer_dim.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(cur).alias("current_versions"),
        F.max(F.when(cur, F.col("customer_key"))).alias("current_key"),
        F.min("row_effective_date").alias("first_effective"),
        F.max(F.col("customer_active") == "Inactive").alias("inactive"),
        F.max("customer_number_of_orders").alias("max_orders"),
    )


def sales_with_version_at_order_time(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Sales attributed to the customer version valid on the order date.

    The fact reaches the versions through its stored key's e-mail, then an
    equi-join on e-mail with the validity range as a join filter (a few
    versions per e-mail, so the range filter stays cheap).
    """
    f = fact.where(F.col("customer_key") != 0).select("customer_key", "date_key", "total_sales")
    emails = customer_dim.select(F.col("customer_key"), F.col("customer_email").alias("_email"))
    versions = customer_dim.select(
        F.col("customer_key").alias("_vkey"), F.col("customer_email").alias("_vemail"),
        "customer_recurring", "row_effective_date", "row_expiration_date",
    )
    d = date_key_to_date("date_key")
    j = f.join(emails, "customer_key", "left").join(
        versions,
        (F.col("_email") == F.col("_vemail")) & (F.col("row_effective_date") <= d) & (d < F.col("row_expiration_date")),
        "left",
    )
    return j.groupBy(F.col("_vkey").alias("customer_key"), "customer_recurring").agg(
        F.sum("total_sales").cast(SUM28).alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )


def replay_customer_history(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Customer dimension after loading each day of orders in [start, end)
    one day at a time, from a dimension holding only the unknown member.

    Computed in one pass instead of one merge per day. For day batches
    d1 < d2 < ... the daily load gives, per e-mail with order days
    e1 < ... < ek: version i effective e_i + 1, expiring e_(i+1) + 1 (the
    last one open and current); its order count is the running sum of
    distinct orders per day; its names are that day's greatest names. A
    version ends ``Inactive`` when some later batch day lacks the e-mail,
    because each such load flags every version of an absent e-mail. Keys
    follow load order, then e-mail order. The unknown member is flagged
    inactive by the first batch.
    """
    spark = orders.sparkSession
    lo, hi = epoch_seconds(start), epoch_seconds(end)
    batch = orders.where((F.col("orderdate") >= lo) & (F.col("orderdate") < hi)).withColumn(
        "day", F.to_date(epoch_to_local("orderdate"))
    )
    days = batch.select("day").distinct()
    per_day = batch.where(F.col("email").isNotNull()).groupBy(lower_email("email").alias("customer_email"), "day").agg(
        F.max(title_case("namefirst")).alias("first"),
        F.max(title_case("namelast")).alias("last"),
        F.count_distinct(*ORDER_KEY).alias("n"),
    )
    # Batch days after each e-mail day: one row per day, so a small table.
    day_rank = days.withColumn("_after", F.count(F.lit(1)).over(Window.orderBy(F.col("day").desc())) - 1)
    w = Window.partitionBy("customer_email").orderBy("day")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = per_day.join(F.broadcast(day_rank), "day").select(
        "*",
        F.sum("n").over(w_all).cast("int").alias("count"),
        F.lead("day").over(w).alias("next_day"),
        (F.count(F.lit(1)).over(Window.partitionBy("customer_email")) - F.row_number().over(w)).alias("own_after"),
    )
    n = F.col("count")
    rows = versions.select(
        F.coalesce("first", F.lit(stg.NOT_PROVIDED)).alias("customer_first_name"),
        F.coalesce("last", F.lit(stg.NOT_PROVIDED)).alias("customer_last_name"),
        "customer_email",
        F.lit("Registered Customer").alias("customer_registered"),
        label_flag(n > 1, "Recurring Customer", "Not Recurring Customer").alias("customer_recurring"),
        n.alias("customer_number_of_orders"),
        band_order_count(n).alias("customer_number_of_orders_group"),
        label_flag(F.col("own_after") == F.col("_after"), "Active", "Inactive").alias("customer_active"),
        F.date_add("day", 1).alias("row_effective_date"),
        F.coalesce(F.date_add("next_day", 1), F.lit(HIGHEST_DATE)).alias("row_expiration_date"),
        label_flag(F.col("next_day").isNull(), "Current", "Expired").alias("current_row_indicator"),
        "day",
    )
    keyed = assign_surrogate_keys(rows, ["day", "customer_email"], 0, "customer_key").drop("day")
    unknown = seeded_customer_dimension(spark)
    has_batches = days.limit(1).count() > 0
    if has_batches:
        unknown = unknown.withColumn("customer_active", F.lit("Inactive"))
    return unknown.unionByName(keyed.select(*schemas.CUSTOMER_DIM.fieldNames()))


# ------------------------------------------------------- jobs over a folder

def run_repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_interval(SourceTables(spark, source_dir).shop_orders)


def run_new_vs_returning_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_by_month(SourceTables(spark, source_dir).shop_orders)


def run_dormant_customers(spark: SparkSession, source_dir: str, load_date: str = "2025-01-01") -> DataFrame:
    return dormant_customers(SourceTables(spark, source_dir).shop_orders, load_date)


def run_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return customer_lifetime_value(t.wh_sales_fact, t.wh_customer)


def run_customer_version_as_of(spark: SparkSession, source_dir: str, as_of: str = "2024-03-15") -> DataFrame:
    return customer_version_as_of(SourceTables(spark, source_dir).wh_customer, as_of)


def run_customer_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history_summary(SourceTables(spark, source_dir).wh_customer)


def run_sales_with_version_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sales_with_version_at_order_time(t.wh_sales_fact, t.wh_customer)


def run_replay_daily_loads(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Customer history rebuilt by loading each order day of ``year`` in turn."""
    dim = replay_customer_history(SourceTables(spark, source_dir).shop_orders, f"{year}-01-01", f"{year + 1}-01-01")
    return dim.select(
        "customer_key", "customer_email", "customer_number_of_orders", "customer_active",
        "row_effective_date", "row_expiration_date", "current_row_indicator",
    )



# ------------------------------------------ reference SQL (DuckDB dialect)

_ORDERS = """orders AS (
  SELECT orderid, storenr, min(orderdate) AS t, lower(min(email)) AS customer_email
  FROM shop_orders GROUP BY 1, 2
)"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH {_ORDERS},
g AS (SELECT customer_email, t - lag(t) OVER (PARTITION BY customer_email ORDER BY t) AS gap
      FROM orders WHERE customer_email IS NOT NULL)
SELECT customer_email, count(*) AS orders, avg(gap) / 86400.0 AS mean_gap_days, max(gap) / 86400.0 AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""
WITH {_ORDERS},
m AS (SELECT *, CAST(strftime(make_timestamp(t * 1000000), '%Y%m') AS INTEGER) AS month FROM orders),
f AS (SELECT customer_email, min(month) AS first_month FROM m WHERE customer_email IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT customer_email, month FROM m WHERE customer_email IS NOT NULL)
SELECT month,
       (SELECT count(*) FROM a JOIN f USING (customer_email) WHERE a.month = x.month AND f.first_month = x.month) AS new_customers,
       (SELECT count(*) FROM a JOIN f USING (customer_email) WHERE a.month = x.month AND f.first_month < x.month) AS returning_customers,
       count(*) FILTER (WHERE customer_email IS NULL) AS anonymous_orders
FROM m x GROUP BY month
"""

DORMANT_CUSTOMERS_SQL = """
WITH c AS (SELECT lower(email) AS customer_email, CAST(make_timestamp(max(orderdate) * 1000000) AS DATE) AS last_order_date,
                  count(DISTINCT (orderid, storenr)) AS orders
           FROM shop_orders WHERE email IS NOT NULL GROUP BY 1)
SELECT customer_email, last_order_date, orders, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS days_since
FROM c WHERE last_order_date < DATE '2024-07-05'
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH g AS (SELECT c.customer_email, sum(total_sales) AS total_sales, count(DISTINCT order_id) AS orders,
                  min(date_key) AS first_date_key, max(date_key) AS last_date_key
           FROM wh_sales_fact f JOIN wh_customer c USING (customer_key) WHERE f.customer_key <> 0 GROUP BY 1),
v AS (SELECT customer_email, count(*) AS versions FROM wh_customer GROUP BY 1)
SELECT * FROM g JOIN v USING (customer_email)
"""

CUSTOMER_HISTORY_SUMMARY_SQL = """
SELECT customer_email, count(*) AS versions, count(*) FILTER (WHERE current_row_indicator = 'Current') AS current_versions,
       max(customer_key) FILTER (WHERE current_row_indicator = 'Current') AS current_key,
       min(row_effective_date) AS first_effective, bool_or(customer_active = 'Inactive') AS inactive,
       max(customer_number_of_orders) AS max_orders
FROM wh_customer GROUP BY 1
"""

SALES_WITH_VERSION_AT_ORDER_TIME_SQL = """
WITH f AS (SELECT f.*, c.customer_email AS email, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d
           FROM wh_sales_fact f LEFT JOIN wh_customer c USING (customer_key) WHERE f.customer_key <> 0)
SELECT v.customer_key, v.customer_recurring, sum(total_sales) AS total_sales, count(*) AS lines
FROM f LEFT JOIN wh_customer v ON v.customer_email = f.email AND v.row_effective_date <= f.d AND f.d < v.row_expiration_date
GROUP BY 1, 2
"""

CUSTOMER_VERSION_AS_OF_SQL = """
SELECT customer_key, customer_email, customer_number_of_orders, customer_recurring, customer_active,
       row_effective_date, row_expiration_date
FROM wh_customer WHERE row_effective_date <= DATE '2024-03-15' AND DATE '2024-03-15' < row_expiration_date
"""
