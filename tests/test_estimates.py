"""Estimates and predictions keep to their stated accuracy."""

import pytest
from pyspark.sql import functions as F

from dimsmith.plans import estimates, predictive
from dimsmith.plans import staging as stg
from dimsmith.sources.tables import SourceTables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_forecast_beats_last_week(spark, folder):
    t = SourceTables(spark, folder)
    daily = predictive.store_daily_staged_sales(stg.sales_staging(t.order_items, t.shop_orders))
    got = predictive.run_forecast_store_daily_sales(spark, folder)
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    week_before = daily.select("store_number", F.date_add(day, 7).alias("day"), F.col("sales").alias("before"))
    ours, theirs = got.withColumn("day", day).join(week_before, ["store_number", "day"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))),
        F.sum(F.abs(F.coalesce("before", F.lit(0)) - F.col("actual")).cast("double"))).first()
    assert ours < theirs


def test_sampled_estimate_reports_every_store(spark):
    rows = [(s, f"{i}-{s}", 100) for s in range(40) for i in range(3)] + [(99, f"{i}-99", 10) for i in range(20000)]
    staging = spark.createDataFrame(rows, "store_number int, order_id string, total_sales int")
    got = {r["store_number"]: r for r in estimates.sampled_sales_estimate(staging).collect()}
    assert set(got) == {*range(40), 99}
    assert all((r["sampled_orders"] == 0) == (r["estimated_sales"] == 0) for r in got.values())
    assert abs(got[99]["estimated_sales"] - 200_000) < 20_000


def test_repeat_customers_rank_above_others(spark, folder):
    rows = predictive.run_predict_repeat_customer(spark, folder).select("probability", "label").collect()
    order = sorted(rows, key=lambda r: r["probability"])
    positives = sum(r["label"] for r in rows)
    ranks = sum(i for i, r in enumerate(order, 1) if r["label"])
    auc = (ranks - positives * (positives + 1) / 2) / (positives * (len(rows) - positives))
    assert auc >= 0.6
