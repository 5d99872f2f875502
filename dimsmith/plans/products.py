"""Product and basket reports over raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import epoch_to_local, month_key, title_case
from dimsmith.plans import staging as stg
from dimsmith.session import materialize
from dimsmith.sources.tables import SourceTables

ORDER_KEY = list(stg.ORDER_KEY)


def _joined_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    return items.join(orders.select(*ORDER_KEY, "orderdate"), ORDER_KEY)


def basket_size_distribution(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and units by number of distinct line rows per order (0 for
    orders without lines)."""
    keys = orders.select(*ORDER_KEY).distinct()
    per_order = (
        items.distinct()
        .join(keys, ORDER_KEY, "left_semi")
        .groupBy(*ORDER_KEY)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"))
    )
    sized = per_order.groupBy("n_lines").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units")
    )
    empty = keys.join(per_order.select(*ORDER_KEY), ORDER_KEY, "left_anti").agg(
        F.lit(0).alias("n_lines"), F.count(F.lit(1)).alias("orders"), F.lit(0).cast("bigint").alias("units")
    ).where(F.col("orders") > 0)
    return sized.unionByName(empty).select(
        F.col("n_lines").cast("int"), F.col("orders").cast("bigint"), F.col("units").cast("bigint")
    )


def sku_price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines = _joined_lines(items.where(F.col("sku").isNotNull()), orders)
    return lines.groupBy(title_case("sku").alias("sku"), month_key(epoch_to_local("orderdate")).alias("month")).agg(
        F.min("moneyoriginalprice").alias("min_price"),
        F.max("moneyoriginalprice").alias("max_price"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_first_last_sale(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines = _joined_lines(items.where(F.col("sku").isNotNull()), orders)
    return lines.groupBy(title_case("sku").alias("sku")).agg(
        F.to_date(epoch_to_local(F.min("orderdate"))).alias("first_sale"),
        F.to_date(epoch_to_local(F.max("orderdate"))).alias("last_sale"),
        F.count_distinct(*ORDER_KEY).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """In how many orders each pair of SKUs occurs. An order's pairs are made
    one SKU at a time, so a very large order needs memory for its SKUs only."""
    sets = baskets.groupBy(*ORDER_KEY).agg(F.array_sort(F.collect_list("sku")).alias("skus")).where(F.size("skus") > 1)
    firsts = sets.select("skus", F.posexplode("skus").alias("place", "sku_a")).where(F.col("place") < F.size("skus") - 1)
    pairs = firsts.select("sku_a", F.explode(F.expr("slice(skus, place + 2, size(skus))")).alias("sku_b"))
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))


def top_sku_pairs(items: DataFrame, k: int = 100, first_skus: int = 1000) -> DataFrame:
    """The ``k`` SKU pairs bought together in most orders, exactly.

    Pairs among the ``first_skus`` SKUs in most orders give a bound: at least
    k pairs occur in as many orders as the k-th of them. No SKU in fewer
    orders can be part of a better pair, so all others are left out before
    the pairs of every order are counted. With fewer than k pairs in the
    first pass nothing is left out.
    """
    spark = items.sparkSession
    baskets = materialize(items.where(F.col("sku").isNotNull()).select(*ORDER_KEY, title_case("sku").alias("sku")).distinct())
    sku_orders = materialize(baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("orders")))
    best = [F.col("orders").desc(), "sku_a", "sku_b"]
    frequent = sku_orders.orderBy(F.col("orders").desc(), "sku").limit(first_skus).select("sku")
    first = _pair_counts(baskets.join(F.broadcast(frequent), "sku")).orderBy(*best).limit(k).collect()
    bound = first[-1]["orders"] if len(first) == k else 1
    able = sku_orders.where(F.col("orders") >= bound).select("sku")
    top = _pair_counts(baskets.join(able, "sku", "left_semi")).orderBy(*best).limit(k).collect()
    return spark.createDataFrame(
        [(i + 1, r["sku_a"], r["sku_b"], r["orders"]) for i, r in enumerate(top)],
        "rank int, sku_a string, sku_b string, orders bigint",
    )


def heavy_hitter_skus(items: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs on at least ``share`` of all lines with a SKU.

    Counted exactly with one partial aggregate (one row per SKU per
    partition before the shuffle), which is cheaper and more accurate than
    a sketch for a column of this cardinality.
    """
    lines = items.where(F.col("sku").isNotNull()).select(title_case("sku").alias("sku"))
    counts = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"), F.lit(1).alias("_j"))
    return (
        counts.withColumn("_j", F.lit(1))
        .join(F.broadcast(total), "_j")
        .where(F.col("lines") >= F.col("_n") * share)
        .select("sku", "lines")
    )


# ------------------------------------------------------- jobs over a folder

def run_basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return basket_size_distribution(t.order_items, t.shop_orders)


def run_sku_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sku_price_history(t.order_items, t.shop_orders)


def run_product_first_last_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return product_first_last_sale(t.order_items, t.shop_orders)


def run_sku_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_sku_pairs(SourceTables(spark, source_dir).order_items)


def run_approx_top_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_skus(SourceTables(spark, source_dir).order_items)


# ------------------------------------------ reference SQL (DuckDB dialect)

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH k AS (SELECT DISTINCT orderid, storenr FROM shop_orders),
per AS (SELECT orderid, storenr, count(*) AS n, sum(quantity) AS units
        FROM (SELECT DISTINCT * FROM order_items) i SEMI JOIN k USING (orderid, storenr) GROUP BY 1, 2),
sized AS (SELECT CAST(n AS INTEGER) AS n_lines, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units FROM per GROUP BY 1),
empty AS (SELECT 0 AS n_lines, count(*) AS orders, CAST(0 AS BIGINT) AS units FROM k ANTI JOIN per USING (orderid, storenr))
SELECT * FROM sized UNION ALL SELECT * FROM empty WHERE orders > 0
"""

SKU_PRICE_HISTORY_SQL = f"""
SELECT {stg.initcap_sql('sku')} AS sku, CAST(strftime(make_timestamp(orderdate * 1000000), '%Y%m') AS INTEGER) AS month,
       min(moneyoriginalprice) AS min_price, max(moneyoriginalprice) AS max_price, count(*) AS lines
FROM order_items JOIN shop_orders USING (orderid, storenr) WHERE sku IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_FIRST_LAST_SALE_SQL = f"""
SELECT {stg.initcap_sql('sku')} AS sku, CAST(make_timestamp(min(orderdate) * 1000000) AS DATE) AS first_sale,
       CAST(make_timestamp(max(orderdate) * 1000000) AS DATE) AS last_sale,
       count(DISTINCT (orderid, storenr)) AS orders, sum(quantity) AS units
FROM order_items JOIN shop_orders USING (orderid, storenr) WHERE sku IS NOT NULL GROUP BY 1
"""

SKU_PAIR_COOCCURRENCE_SQL = f"""
WITH b AS (SELECT DISTINCT orderid, storenr, {stg.initcap_sql('sku')} AS sku FROM order_items WHERE sku IS NOT NULL),
p AS (SELECT a.sku AS sku_a, c.sku AS sku_b, count(*) AS orders
      FROM b a JOIN b c ON a.orderid = c.orderid AND a.storenr = c.storenr AND a.sku < c.sku GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, sku_a, sku_b) AS INTEGER) AS rank, sku_a, sku_b, orders
FROM p ORDER BY orders DESC, sku_a, sku_b LIMIT 100
"""

APPROX_TOP_SKUS_SQL = f"""
WITH l AS (SELECT {stg.initcap_sql('sku')} AS sku FROM order_items WHERE sku IS NOT NULL)
SELECT sku, count(*) AS lines FROM l GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM l)
"""
