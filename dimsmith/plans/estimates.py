"""Approximate answers: sketches and sampling for cheap, bounded-error reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import epoch_to_local, lower_email, month_key
from dimsmith.plans import staging as stg
from dimsmith.sources.tables import SourceTables

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Buckets of the hash used to pick sampled orders.
SAMPLE_BUCKETS = 10_000


def approx_distinct_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct e-mails per store and month (HyperLogLog++ sketches,
    merged per partition before the shuffle)."""
    named = orders.where(F.col("email").isNotNull())
    return named.groupBy("storenr", month_key(epoch_to_local("orderdate")).alias("month")).agg(
        F.approx_count_distinct(lower_email("email"), rsd).alias("customers")
    )


def order_values(staging: DataFrame) -> DataFrame:
    return staging.groupBy("store_number", "order_id").agg(F.sum("total_sales").cast("decimal(28,0)").alias("value"))


def approx_order_value_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order value per store, from
    mergeable quantile summaries."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = order_values(staging).groupBy("store_number").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select(
        "store_number", "orders",
        *[F.col("q")[i].cast("decimal(28,0)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def sampled_sales_estimate(staging: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each store's sales, estimated from about ``fraction`` of its orders.

    An order is chosen whole, by a seeded hash of its id, independent of its
    values and identical on every recomputation. A store without a chosen
    order is reported with 0.
    """
    chosen = int(round(fraction * SAMPLE_BUCKETS))
    in_sample = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(SAMPLE_BUCKETS)) < chosen
    return staging.groupBy("store_number").agg(
        F.count_distinct(F.when(in_sample, F.col("order_id"))).alias("sampled_orders"),
        F.coalesce(F.sum(F.when(in_sample, F.col("total_sales"))).cast("double") / (chosen / SAMPLE_BUCKETS), F.lit(0.0))
        .alias("estimated_sales"),
    )


# ------------------------------------------------------- jobs over a folder

def run_approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers(SourceTables(spark, source_dir).shop_orders)


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return approx_order_value_quantiles(stg.sales_staging(t.order_items, t.shop_orders))


def run_sampled_sales_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sampled_sales_estimate(stg.sales_staging(t.order_items, t.shop_orders))
