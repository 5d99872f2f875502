"""Jobs over the order tables send and hold no more rows than they need."""

import os

from pyspark.sql import functions as F

from dimsmith.operators.merge import same_rows
from dimsmith.plans import facts, loads, predictive, quality, staging
from dimsmith.sources.tables import SourceTables


def test_split_orders_are_found_before_orders_are_joined(spark):
    lines = [(1, 1, "ab"), (1, 1, "AB"), (1, 1, "AB"), (2, 1, "ab"), (3, 1, "ab"), (3, 1, "Ab"), (4, 1, None), (5, 1, "x")]
    items = spark.createDataFrame(lines, "orderid long, storenr int, sku string")
    orders = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (5, 1)], "orderid long, storenr int")
    found = quality.sku_case_conflicts(items, orders)
    assert list(map(tuple, found.collect())) == [("Ab", 3, 6, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("spellings")  # a plan names the last step first


def test_same_rows_counts_repeats_and_nulls(spark):
    df = lambda *rows: spark.createDataFrame(rows, "a int, b string")
    assert same_rows(df((1, None), (1, None), (2, "x")), df((2, "x"), (1, None), (1, None)))
    assert not same_rows(df((1, None), (1, None), (2, "x")), df((1, None), (2, "x"), (2, "x")))


def test_repeated_loads_read_stored_fact_rows(spark, data_root, monkeypatch):
    """Both passes sync the same stored rows instead of joining all lines again."""
    read = []
    sync = facts.sync_sales_fact
    monkeypatch.setattr(facts, "sync_sales_fact", lambda t, rows: read.extend(rows.inputFiles()) or sync(t, rows))
    source = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    report = loads.reload_idempotence(spark, source).where(F.col("merge_name") == "sync_sales_fact").first()
    assert not report["changed"] and report["rows_first"] == report["rows_second"]
    assert read and not [f for f in read if "order_items" in f]


def test_vouchers_are_classified_before_lines_are_joined(spark, data_root):
    source = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    plan = staging.sales_lines(source.order_items, source.shop_orders)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[: plan.index("Join Inner")]  # a plan names the last step first
    assert "external" in joined and "voucher" not in joined


def test_sales_find_small_dimensions_without_a_shuffle(spark, data_root):
    """Their size is known, so Spark broadcasts them from the start."""
    source = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    dimensions = facts.merged_dimensions(source, "2024-07-01")
    limit = int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())
    for name in ("product", "store", "customer"):
        size = getattr(dimensions, name)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        assert size < limit


def test_features_are_stored_before_training(spark, data_root, monkeypatch):
    """Scaling, training and scoring read them instead of joining all sales again."""
    read = []
    transform = predictive.VectorAssembler.transform
    monkeypatch.setattr(predictive.VectorAssembler, "transform", lambda a, df: read.extend(df.inputFiles()) or transform(a, df))
    predictive.run_predict_repeat_customer(spark, os.path.join(data_root, "sf0.01"))
    assert read and not [f for f in read if "order_items" in f or "shop_orders" in f]


def test_customers_at_order_time_are_found_before_lines_are_joined(spark, data_root):
    """An order is sent to find its customer once, not with each of its lines."""
    rows = facts.run_fact_rows_at_order_time(spark, os.path.join(data_root, "sf0.001"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_email" not in plan[: plan.index("Join Inner")]  # a plan names the last step first


def test_customers_of_exact_amounts_are_found_before_lines_are_joined(spark, data_root):
    rows = facts.run_sales_fact_exact_amounts(spark, os.path.join(data_root, "sf0.001"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_email" not in plan[: plan.index("Join Inner")]


def test_customer_versions_of_one_email_each_give_a_row(spark):
    orders = spark.createDataFrame([(1, 1, 0, "A@x"), (1, 1, 0, "A@x"), (2, 1, 0, None)], "orderid long, storenr int, orderdate long, email string")
    versions = [(5, "a@x", "Current", "1970-01-01"), (5, "a@x", "Current", "1970-01-01"), (6, "a@x", "Expired", "1969-01-01")]
    customers = spark.createDataFrame(versions, "customer_key long, customer_email string, current_row_indicator string, day string").select(
        "*", F.to_date("day").alias("row_effective_date"), F.date_add(F.to_date("day"), 9).alias("row_expiration_date"))
    for at_order_time in (False, True):
        found = facts.customers_of_orders(orders, customers, at_order_time).select("orderid", F.coalesce("customers", F.array(F.lit(0))).alias("c"))
        assert sorted((r.orderid, r.c) for r in found.collect()) == [(1, [5, 5]), (1, [5, 5]), (2, [0])]


def test_sync_looks_up_keys_of_new_orders_only(spark, data_root, monkeypatch):
    given = []
    sync = facts.sync_sales_fact
    monkeypatch.setattr(facts, "sync_sales_fact", lambda t, rows, **kw: given.append((t, rows)) or sync(t, rows, **kw))
    facts.run_sync_sales_fact(spark, os.path.join(data_root, "sf0.001"))
    (loaded, rows), = given
    assert not rows.isEmpty() and rows.join(loaded, list(facts.FACT_MATCH), "left_semi").isEmpty()
