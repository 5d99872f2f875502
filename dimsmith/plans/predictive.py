"""Predictions from the order history: repeat purchase and daily sales.

Features are DataFrame aggregates; the classifier is Spark ML's logistic
regression, trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import date_key, date_key_to_date, epoch_seconds, lower_email
from dimsmith.plans import staging as stg
from dimsmith.session import materialize
from dimsmith.sources.tables import SourceTables

ORDER_KEY = list(stg.ORDER_KEY)
FEATURES = ("orders", "orders_recent", "days_since_last", "days_since_first", "stores", "voucher_lines", "value", "lines")


def repeat_features(orders: DataFrame, staging: DataFrame, cutoff: str, window_start: str) -> DataFrame:
    """Per e-mail seen in [window_start, cutoff): features from orders before
    ``cutoff`` and the label ``1`` when it orders again from ``cutoff`` on."""
    cut, start = epoch_seconds(cutoff), epoch_seconds(window_start)
    o = orders.where(F.col("email").isNotNull()).select(
        lower_email("email").alias("customer_email"), *ORDER_KEY, "orderdate"
    )
    before = o.where(F.col("orderdate") < cut)
    feats = before.groupBy("customer_email").agg(
        F.count_distinct(*ORDER_KEY).alias("orders"),
        F.count_distinct(F.when(F.col("orderdate") >= start, F.struct(*ORDER_KEY))).alias("orders_recent"),
        ((cut - F.max("orderdate")) / 86400.0).alias("days_since_last"),
        ((cut - F.min("orderdate")) / 86400.0).alias("days_since_first"),
        F.count_distinct("storenr").alias("stores"),
    ).where(F.col("orders_recent") > 0)
    cut_key = int(cutoff.replace("-", ""))
    money = staging.where(F.col("date_key") < cut_key).groupBy("customer_email").agg(
        F.sum("total_sales").cast("double").alias("value"),
        F.count_if(F.col("voucher_used") == "Yes").alias("voucher_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    label = o.where(F.col("orderdate") >= cut).select("customer_email").distinct().withColumn("label", F.lit(1))
    return (
        feats.join(money, "customer_email", "left")
        .join(label, "customer_email", "left")
        .fillna(0, subset=["value", "voucher_lines", "lines", "label"])
        .withColumn("label", F.col("label").cast("int"))
    )


def predict_repeat_customer(
    orders: DataFrame, staging: DataFrame, cutoff: str = "2024-07-01", window_start: str = "2024-01-01",
    holdout: float = 0.2, seed: int = 7,
) -> DataFrame:
    """Train on a hashed 80% of customers and score the other 20%.

    The features are stored, as scaling, training and scoring each read them.
    """
    data = materialize(repeat_features(orders, staging, cutoff, window_start))
    logged = data.select(
        "customer_email", "label", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES]
    )
    held = F.pmod(F.xxhash64(F.lit(seed), "customer_email"), F.lit(1000)) < int(holdout * 1000)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(logged)
    train, score = assembled.where(~held), assembled.where(held)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
        scaler.transform(train)
    )
    scored = model.transform(scaler.transform(score))
    return scored.select(
        "customer_email", vector_to_array("probability")[1].alias("probability"), F.col("label").cast("int")
    )


def forecast_daily_sales(daily: DataFrame, start: str, days: int = 28, decay: float = 0.85) -> DataFrame:
    """Forecast ``days`` days from ``start`` per store: for each weekday, the
    weighted mean of that weekday's sales (0 when none) over all weeks of the
    store's history. A week weighs ``decay`` times as much as the next.

    ``daily`` has store_number, date_key and sales.
    """
    s = F.lit(start).cast("date")
    d = daily.withColumn("day", date_key_to_date("date_key"))
    hist = d.where(F.col("day") < s).withColumn("weeks_ago", F.floor((F.datediff(s, "day") - 1) / 7))
    # All weights since the store's first week, those without sales included.
    stores = hist.groupBy("store_number").agg(
        ((1 - F.pow(F.lit(decay), F.max("weeks_ago") + 1)) / (1 - decay)).alias("weights"))
    by_weekday = hist.groupBy("store_number", F.dayofweek("day").alias("dow")).agg(
        F.sum(F.col("sales").cast("double") * F.pow(F.lit(decay), "weeks_ago")).alias("weighted"))
    horizon = stores.select(
        "store_number", "weights", F.explode(F.sequence(s, F.date_add(s, days - 1))).alias("day"))
    f = horizon.withColumn("dow", F.dayofweek("day")).join(by_weekday, ["store_number", "dow"], "left").withColumn(
        "forecast", F.greatest(F.coalesce(F.col("weighted") / F.col("weights"), F.lit(0.0)), F.lit(0.0)))
    actual = d.select("store_number", "day", F.col("sales").alias("actual"))
    return f.join(actual, ["store_number", "day"], "left").select(
        "store_number",
        date_key("day").alias("date_key"),
        "forecast",
        F.coalesce("actual", F.lit(0)).cast("decimal(28,0)").alias("actual"),
    )


def store_daily_staged_sales(staging: DataFrame) -> DataFrame:
    return staging.groupBy("store_number", "date_key").agg(F.sum("total_sales").alias("sales"))


# ------------------------------------------------------- jobs over a folder

def run_predict_repeat_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return predict_repeat_customer(t.shop_orders, stg.sales_staging(t.order_items, t.shop_orders))


def run_forecast_store_daily_sales(spark: SparkSession, source_dir: str, start: str = "2024-12-04") -> DataFrame:
    t = SourceTables(spark, source_dir)
    return forecast_daily_sales(store_daily_staged_sales(stg.sales_staging(t.order_items, t.shop_orders)), start)

