"""Sales reports over the staged data and over the warehouse star.

Every report is one declarative plan: joins to small dimensions, partial
aggregates, and windows only over pre-aggregated daily or monthly rows
(one row per store and day), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.functions import date_key, date_key_to_date
from dimsmith.plans import staging as stg
from dimsmith.sources.tables import SourceTables

SUM28 = "decimal(28,0)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM28)


def calendar_dates(calendar: DataFrame) -> DataFrame:
    """Date dimension rows of the calendar file, exact repeats removed."""
    return stg.date_staging(calendar).distinct()


def voucher_labels(fact: DataFrame, spark: SparkSession, provider: str = stg.DEFAULT_PROVIDER) -> DataFrame:
    """Fact rows with the four voucher labels of their voucher key (inner join
    to the 40-row voucher dimension, broadcast)."""
    return fact.join(F.broadcast(stg.voucher_dimension(spark, provider)), "voucher_key")


# --------------------------------------------------------- staged reports

def sales_by_area_month(staging: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales, quantity and orders per store area and month (yyyyMM)."""
    joined = staging.join(stores.select("store_number", "store_area_name"), "store_number")
    return joined.groupBy("store_area_name", (F.col("date_key") / 100).cast("int").alias("month")).agg(
        _sum("total_sales").alias("total_sales"),
        F.sum("sales_quantity").cast("bigint").alias("sales_quantity"),
        F.count_distinct("order_id").alias("orders"),
    )


# ------------------------------------------------------ warehouse reports

def store_day_sales(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Daily total sales per store number (fact inner join store dimension)."""
    return (
        fact.join(store_dim.select("store_key", "store_number"), "store_key")
        .groupBy("store_number", "date_key")
        .agg(_sum("total_sales").alias("daily_sales"))
    )


def store_daily_sales(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    return (
        fact.join(store_dim.select("store_key", "store_number"), "store_key")
        .groupBy("store_number", "date_key")
        .agg(
            _sum("total_sales").alias("total_sales"),
            F.sum("sales_quantity").cast("bigint").alias("sales_quantity"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def rolling_store_sales(fact: DataFrame, store_dim: DataFrame, days: int = 28) -> DataFrame:
    """Sales over the ``days`` calendar days ending on each sales day."""
    daily = store_day_sales(fact, store_dim).withColumn("_day", F.unix_date(date_key_to_date("date_key")))
    w = Window.partitionBy("store_number").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "store_number", "date_key", "daily_sales",
        F.sum("daily_sales").over(w).cast(SUM28).alias(f"rolling_{days}"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
    )


def cumulative_sales_ytd(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    daily = store_day_sales(fact, store_dim)
    w = (
        Window.partitionBy("store_number", (F.col("date_key") / 10000).cast("int"))
        .orderBy("date_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select("store_number", "date_key", "daily_sales", F.sum("daily_sales").over(w).cast(SUM28).alias("ytd_sales"))


def same_day_last_year(fact: DataFrame, store_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = store_day_sales(fact, store_dim)
    dates = calendar_dates(calendar).select("date_key", date_key("same_day_year_ago").alias("prior_date_key"))
    cur = daily.join(dates, "date_key")
    prior = daily.select(
        "store_number", F.col("date_key").alias("prior_date_key"), F.col("daily_sales").alias("prior_sales")
    )
    return cur.join(prior, ["store_number", "prior_date_key"], "left").select(
        "store_number", "date_key", F.col("daily_sales").alias("total_sales"), "prior_date_key", "prior_sales"
    )


def fiscal_quarter_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    dates = calendar_dates(calendar).select("date_key", "fiscal_year", "fiscal_quarter")
    q = fact.join(dates, "date_key").groupBy("fiscal_year", "fiscal_quarter").agg(
        _sum("total_sales").alias("total_sales"), F.count_distinct("order_id").alias("orders")
    )
    prev = q.select(
        (F.col("fiscal_year") + 1).alias("fiscal_year"), "fiscal_quarter", F.col("total_sales").alias("_prev")
    )
    return q.join(prev, ["fiscal_year", "fiscal_quarter"], "left").select(
        "fiscal_year", "fiscal_quarter", "total_sales", "orders",
        F.when(F.col("_prev") != 0, F.col("total_sales").cast("double") / F.col("_prev").cast("double") - 1).alias("growth"),
    )


def top_products_per_month(fact: DataFrame, product_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the greatest extended sales of each month."""
    per = fact.groupBy((F.col("date_key") / 100).cast("int").alias("month"), "product_key").agg(
        _sum("extended_sales_amount").alias("amount")
    )
    w = Window.partitionBy("month").orderBy(F.col("amount").desc(), F.col("product_key").asc())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(product_dim.select("product_key", "sku", "product_name"), "product_key", "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "product_key", "sku", "product_name", "amount"
    )


def voucher_usage_summary(fact: DataFrame, spark: SparkSession) -> DataFrame:
    return voucher_labels(fact, spark).groupBy("voucher_used", "part_of_promotion", "external_voucher_provider").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _sum("total_sales").alias("total_sales"),
        _sum("extended_discount_amount").alias("discount"),
    )


def discount_band_by_year(fact: DataFrame, spark: SparkSession) -> DataFrame:
    g = voucher_labels(fact, spark).groupBy(
        "voucher_discount_range", (F.col("date_key") / 10000).cast("int").alias("year")
    ).agg(
        F.sum("sales_quantity").cast("bigint").alias("sales_quantity"),
        _sum("total_sales").alias("total_sales"),
        _sum("extended_discount_amount").alias("discount"),
        F.sum("extended_sales_amount").alias("_gross"),
    )
    return g.select(
        "voucher_discount_range", "year", "sales_quantity", "total_sales", "discount",
        F.when(F.col("_gross") != 0, F.col("discount").cast("double") / F.col("_gross").cast("double")).alias("share"),
    )


def placement_sales(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    g = fact.join(store_dim, "store_key").groupBy("store_placement", "store_in_operation").agg(
        F.count_distinct("store_key").alias("stores"), _sum("total_sales").alias("total_sales")
    )
    return g.withColumn("per_store", F.col("total_sales").cast("double") / F.col("stores"))


def weekday_weekend_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    dates = calendar_dates(calendar).select("date_key", "weekday_flag", "day_of_week", "day_name")
    g = fact.join(dates, "date_key").groupBy("weekday_flag", "day_of_week", "day_name").agg(
        _sum("total_sales").alias("total_sales"), F.count_distinct("date_key").alias("days")
    )
    return g.withColumn("per_day", F.col("total_sales").cast("double") / F.col("days"))


def sales_rollup_area_store(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Store, area and grand-total rows in one rollup."""
    g = (
        fact.join(store_dim.select("store_key", "store_area_name", "store_number"), "store_key")
        .rollup("store_area_name", "store_number")
        .agg(
            _sum("total_sales").alias("total_sales"),
            F.count_distinct("order_id").alias("orders"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "area").otherwise("total")
    return g.select(level.alias("level"), "store_area_name", "store_number", "total_sales", "orders")


def sales_cube_band_promotion(fact: DataFrame, spark: SparkSession) -> DataFrame:
    """Every grouping set over discount band and promotion; ``ALL`` marks a
    rolled-up dimension."""
    g = voucher_labels(fact, spark).cube("voucher_discount_range", "part_of_promotion").agg(
        _sum("total_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping("voucher_discount_range").alias("_gb"),
        F.grouping("part_of_promotion").alias("_gp"),
    )
    return g.select(
        F.when(F.col("_gb") == 1, F.lit("ALL")).otherwise(F.col("voucher_discount_range")).alias("voucher_discount_range"),
        F.when(F.col("_gp") == 1, F.lit("ALL")).otherwise(F.col("part_of_promotion")).alias("part_of_promotion"),
        "total_sales",
        "lines",
    )


# ------------------------------------------------------- jobs over a folder

def run_sales_by_area_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sales_by_area_month(stg.sales_staging(t.order_items, t.shop_orders), stg.store_staging(t.stores))


def run_store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return store_daily_sales(t.wh_sales_fact, t.wh_store)


def run_rolling_28_day_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return rolling_store_sales(t.wh_sales_fact, t.wh_store, 28)


def run_cumulative_sales_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return cumulative_sales_ytd(t.wh_sales_fact, t.wh_store)


def run_same_day_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return same_day_last_year(t.wh_sales_fact, t.wh_store, t.calendar_days)


def run_fiscal_quarter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return fiscal_quarter_sales(t.wh_sales_fact, t.calendar_days)


def run_top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return top_products_per_month(t.wh_sales_fact, t.wh_product)


def run_voucher_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return voucher_usage_summary(SourceTables(spark, source_dir).wh_sales_fact, spark)


def run_discount_band_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_band_by_year(SourceTables(spark, source_dir).wh_sales_fact, spark)


def run_placement_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return placement_sales(t.wh_sales_fact, t.wh_store)


def run_weekday_weekend_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return weekday_weekend_sales(t.wh_sales_fact, t.calendar_days)


def run_sales_rollup_area_store(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sales_rollup_area_store(t.wh_sales_fact, t.wh_store)


def run_sales_cube_band_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_cube_band_promotion(SourceTables(spark, source_dir).wh_sales_fact, spark)


# ------------------------------------------ reference SQL (DuckDB dialect)

SALES_BY_AREA_MONTH_SQL = f"""
WITH staged AS ({stg.SALES_STAGING_SQL}), st AS ({stg.STORE_STAGING_SQL})
SELECT st.store_area_name, CAST(staged.date_key // 100 AS INTEGER) AS month,
       CAST(sum(total_sales) AS DECIMAL(28, 0)) AS total_sales,
       CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity,
       count(DISTINCT order_id) AS orders
FROM staged JOIN st USING (store_number)
GROUP BY 1, 2
"""

_DAILY = """
daily AS (
  SELECT s.store_number, f.date_key, sum(f.total_sales) AS daily_sales
  FROM wh_sales_fact f JOIN wh_store s USING (store_key) GROUP BY 1, 2
)"""

STORE_DAILY_SALES_SQL = """
SELECT s.store_number, f.date_key, CAST(sum(total_sales) AS DECIMAL(28, 0)) AS total_sales,
       CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM wh_sales_fact f JOIN wh_store s USING (store_key) GROUP BY 1, 2
"""

ROLLING_28_DAY_STORE_SALES_SQL = f"""
WITH {_DAILY}
SELECT a.store_number, a.date_key, a.daily_sales, sum(b.daily_sales) AS rolling_28, count(*) AS days_with_sales
FROM daily a JOIN daily b ON a.store_number = b.store_number
 AND strptime(CAST(b.date_key AS VARCHAR), '%Y%m%d') BETWEEN strptime(CAST(a.date_key AS VARCHAR), '%Y%m%d') - INTERVAL 27 DAY
                                                     AND strptime(CAST(a.date_key AS VARCHAR), '%Y%m%d')
GROUP BY 1, 2, 3
"""

CUMULATIVE_SALES_YTD_SQL = f"""
WITH {_DAILY}
SELECT store_number, date_key, daily_sales,
       sum(daily_sales) OVER (PARTITION BY store_number, date_key // 10000 ORDER BY date_key) AS ytd_sales
FROM daily
"""

_DATES = f"dates AS (SELECT DISTINCT * FROM ({stg.DATE_STAGING_SQL}))"

FISCAL_QUARTER_SALES_SQL = f"""
WITH {_DATES},
q AS (
  SELECT fiscal_year, fiscal_quarter, sum(total_sales) AS total_sales, count(DISTINCT order_id) AS orders
  FROM wh_sales_fact JOIN dates USING (date_key) GROUP BY 1, 2
)
SELECT a.fiscal_year, a.fiscal_quarter, a.total_sales, a.orders,
       CASE WHEN b.total_sales <> 0 THEN CAST(a.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) - 1 END AS growth
FROM q a LEFT JOIN q b ON b.fiscal_year = a.fiscal_year - 1 AND b.fiscal_quarter = a.fiscal_quarter
"""

SAME_DAY_LAST_YEAR_SQL = f"""
WITH {_DAILY}, {_DATES}
SELECT d.store_number, d.date_key, d.daily_sales AS total_sales,
       CAST(strftime(c.same_day_year_ago, '%Y%m%d') AS INTEGER) AS prior_date_key, p.daily_sales AS prior_sales
FROM daily d JOIN dates c USING (date_key)
LEFT JOIN daily p ON p.store_number = d.store_number
 AND p.date_key = CAST(strftime(c.same_day_year_ago, '%Y%m%d') AS INTEGER)
"""

TOP_PRODUCTS_PER_MONTH_SQL = """
WITH per AS (
  SELECT date_key // 100 AS month, product_key, sum(extended_sales_amount) AS amount
  FROM wh_sales_fact GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount DESC, product_key) AS rank FROM per
)
SELECT CAST(month AS INTEGER) AS month, CAST(rank AS INTEGER) AS rank, r.product_key, p.sku, p.product_name, amount
FROM r LEFT JOIN wh_product p USING (product_key) WHERE rank <= 10
"""

PLACEMENT_SALES_SQL = """
SELECT store_placement, store_in_operation, count(DISTINCT store_key) AS stores, sum(total_sales) AS total_sales,
       CAST(sum(total_sales) AS DOUBLE) / count(DISTINCT store_key) AS per_store
FROM wh_sales_fact JOIN wh_store USING (store_key) GROUP BY 1, 2
"""

WEEKDAY_WEEKEND_SALES_SQL = f"""
WITH {_DATES}
SELECT weekday_flag, day_of_week, day_name, sum(total_sales) AS total_sales, count(DISTINCT date_key) AS days,
       CAST(sum(total_sales) AS DOUBLE) / count(DISTINCT date_key) AS per_day
FROM wh_sales_fact JOIN dates USING (date_key) GROUP BY 1, 2, 3
"""

SALES_ROLLUP_AREA_STORE_SQL = """
SELECT CASE grouping(store_area_name, store_number) WHEN 0 THEN 'store' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       store_area_name, store_number, sum(total_sales) AS total_sales, count(DISTINCT order_id) AS orders
FROM wh_sales_fact JOIN wh_store USING (store_key)
GROUP BY ROLLUP (store_area_name, store_number)
"""

_VOUCHERS = """vouchers AS (
SELECT CAST(0 AS BIGINT) AS voucher_key, 'No' AS voucher_used, 'Not Applicable' AS voucher_discount_range,
       'Not Applicable' AS external_voucher_provider, 'Not Applicable' AS part_of_promotion
UNION ALL
SELECT row_number() OVER (ORDER BY u, r, p, pr), u, r, p, pr
FROM (VALUES ('No'), ('Yes')) a(u),
     (VALUES ('Not Applicable'), ('1-10 %'), ('11-25 %'), ('26-50 %'), ('51-100 %')) b(r),
     (VALUES ('Not Applicable'), ('Partner')) c(p),
     (VALUES ('Not Applicable'), ('Internal Promotion')) d(pr)
WHERE NOT (u = 'No' AND r = 'Not Applicable' AND p = 'Not Applicable' AND pr = 'Not Applicable')
)"""

VOUCHER_USAGE_SUMMARY_SQL = f"""
WITH {_VOUCHERS}
SELECT voucher_used, part_of_promotion, external_voucher_provider, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(total_sales) AS total_sales, sum(extended_discount_amount) AS discount
FROM wh_sales_fact JOIN vouchers USING (voucher_key) GROUP BY 1, 2, 3
"""

DISCOUNT_BAND_BY_YEAR_SQL = f"""
WITH {_VOUCHERS}
SELECT voucher_discount_range, CAST(date_key // 10000 AS INTEGER) AS year, CAST(sum(sales_quantity) AS BIGINT) AS sales_quantity,
       sum(total_sales) AS total_sales, sum(extended_discount_amount) AS discount,
       CASE WHEN sum(extended_sales_amount) <> 0
            THEN CAST(sum(extended_discount_amount) AS DOUBLE) / CAST(sum(extended_sales_amount) AS DOUBLE) END AS share
FROM wh_sales_fact JOIN vouchers USING (voucher_key) GROUP BY 1, 2
"""

SALES_CUBE_BAND_PROMOTION_SQL = f"""
WITH {_VOUCHERS}
SELECT CASE WHEN grouping(voucher_discount_range) = 1 THEN 'ALL' ELSE voucher_discount_range END AS voucher_discount_range,
       CASE WHEN grouping(part_of_promotion) = 1 THEN 'ALL' ELSE part_of_promotion END AS part_of_promotion,
       sum(total_sales) AS total_sales, count(*) AS lines
FROM wh_sales_fact JOIN vouchers USING (voucher_key)
GROUP BY CUBE (voucher_discount_range, part_of_promotion)
"""
