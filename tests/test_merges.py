"""Merge scenarios on small hand-built tables, plus merge invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.operators.merge import MergeError
from dimsmith.plans import dimensions as dims
from dimsmith.plans import facts

D = dt.date(2025, 1, 1)
OPEN = dt.date(9999, 12, 31)


def cust(key, email, n, recurring="Not Recurring Customer", group="1-5 Orders", active="Active",
         eff=dt.date(2000, 1, 1), exp=OPEN, ind="Current"):
    return (key, "A", "B", email, "Registered Customer", recurring, n, group, active, eff, exp, ind)


def staged_customer(email, n, recurring, group):
    return ("A", "B", email, "Registered Customer", recurring, n, group, "Active")


def test_customer_type2(spark):
    # Addresses are made up for the test.
    target = spark.createDataFrame(
        [cust(1, "a@example.com", 1), cust(2, "gone@example.com", 1)], schemas.CUSTOMER_DIM
    )
    staging = spark.createDataFrame(
        [staged_customer("a@example.com", 6, "Recurring Customer", "6-10 Orders"),
         staged_customer("new@example.com", 1, "Not Recurring Customer", "1-5 Orders")],
        schemas.CUSTOMER_STAGING,
    )
    result = dims.merge_customers(target, staging, D)
    rows = {r["customer_key"]: r for r in result.table.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["current_row_indicator"] == "Expired" and rows[1]["row_expiration_date"] == D
    assert rows[1]["customer_number_of_orders"] == 1
    assert rows[2]["customer_active"] == "Inactive" and rows[2]["current_row_indicator"] == "Current"
    assert rows[3]["customer_email"] == "a@example.com" and rows[3]["customer_number_of_orders"] == 6
    assert rows[3]["row_effective_date"] == D and rows[3]["row_expiration_date"] == OPEN
    assert rows[4]["customer_email"] == "new@example.com"
    assert result.counts()["INSERT"] == 2


def test_customer_only_expired_rows_get_no_successor(spark):
    target = spark.createDataFrame(
        [cust(5, "old@example.com", 2, ind="Expired", exp=dt.date(2020, 1, 1))], schemas.CUSTOMER_DIM
    )
    staging = spark.createDataFrame(
        [staged_customer("old@example.com", 3, "Recurring Customer", "1-5 Orders")], schemas.CUSTOMER_STAGING
    )
    out = dims.merge_customers(target, staging, D).table.collect()
    assert len(out) == 1 and out[0]["current_row_indicator"] == "Expired"


def test_customer_tracked_columns_version_only_on_change(spark):
    target = spark.createDataFrame([cust(1, "a@example.com", 3)], schemas.CUSTOMER_DIM)
    staging = spark.createDataFrame(
        [staged_customer("a@example.com", 3, "Not Recurring Customer", "1-5 Orders")], schemas.CUSTOMER_STAGING
    )
    out = dims.merge_customers(target, staging, D, tracked=dims.CUSTOMER_TRACKED).table.collect()
    assert len(out) == 1 and out[0]["current_row_indicator"] == "Current"


def test_product_type1(spark):
    target = spark.createDataFrame([(1, "kd-204", "Tejp"), (2, "zz-9", "X")], schemas.PRODUCT_DIM)
    staging = spark.createDataFrame([("kd-204", "Tejp 5 m"), ("mt-77", "Öronproppar")], "sku string, product_name string")
    result = dims.merge_products(target, staging)
    assert sorted(tuple(r) for r in result.table.collect()) == [(1, "kd-204", "Tejp 5 m"), (3, "mt-77", "Öronproppar")]
    # The deleted key 2 is never reused when the high-water mark is carried.
    again = dims.merge_products(result.table, spark.createDataFrame([("qr-5", "Ny")], "sku string, product_name string"),
                                high_water=result.high_water())
    assert [r["product_key"] for r in again.table.collect()] == [4]


def test_product_protect_unknown(spark):
    target = spark.createDataFrame([schemas.UNKNOWN_PRODUCT, (1, "A", "x")], schemas.PRODUCT_DIM)
    staging = spark.createDataFrame([("A", "y")], "sku string, product_name string")
    keys = {r["product_key"] for r in dims.merge_products(target, staging, protect_unknown=True).table.collect()}
    assert keys == {0, 1}


def test_duplicate_staged_keys_rejected(spark):
    target = spark.createDataFrame([(1, "A", "x")], schemas.PRODUCT_DIM)
    staging = spark.createDataFrame([("A", "y"), ("A", "z")], "sku string, product_name string")
    with pytest.raises(MergeError):
        dims.merge_products(target, staging)


def test_store_soft_delete(spark):
    def store(key, nr, name, shared, placement="In Mall", status="In Operation"):
        return (key, nr, name, name.split()[0], name.split()[1], shared, placement, status)

    target = spark.createDataFrame(
        [store(1, 31, "Norrvik Hamnen", "Not Shared"), store(2, 44, "Ekeby Torget", "Not Shared")],
        schemas.STORE_DIM,
    )
    staging = spark.createDataFrame(
        [(31, "Norrvik Hamnen", "Norrvik", "Hamnen", "Shared Area", "In Mall"),
         (58, "Norrvik Backen", "Norrvik", "Backen", "Shared Area", "Outside Mall")],
        schemas.STORE_STAGING,
    )
    rows = {r["store_key"]: r for r in dims.merge_stores(target, staging).table.collect()}
    assert rows[1]["store_shared_area"] == "Shared Area" and rows[1]["store_in_operation"] == "In Operation"
    assert rows[2]["store_in_operation"] == "Out Of Operation"
    assert rows[3]["store_number"] == 58 and rows[3]["store_in_operation"] == "In Operation"


def test_returning_store_stays_closed(spark):
    target = spark.createDataFrame(
        [(1, 5, "A B", "A", "B", "Not Shared", "In Mall", "Out Of Operation")], schemas.STORE_DIM
    )
    staging = spark.createDataFrame([(5, "A B", "A", "B", "Not Shared", "In Mall")], schemas.STORE_STAGING)
    assert dims.merge_stores(target, staging).table.first()["store_in_operation"] == "Out Of Operation"
    assert dims.merge_stores(target, staging, reactivate=True).table.first()["store_in_operation"] == "In Operation"


def _dates(spark, keys):
    rows = []
    for k in keys:
        d = dt.date(k // 10000, k // 100 % 100, k % 100)
        rows.append((k, d, 1, 1, 1, "n", "n", "Weekday", 1, 1, d, k, 1, 1, "m", "m", 1, 2024, 202402, 8, 3, 2024, "Not Month End", d))
    return spark.createDataFrame(rows, schemas.DATE_DIM)


def test_dates_insert_only(spark):
    target = _dates(spark, [20240201, 20240202])
    source = _dates(spark, [20240201, 20240202, 20240203, 20240203])
    first = dims.merge_dates(target, source).table
    assert sorted(r["date_key"] for r in first.collect()) == [20240201, 20240202, 20240203, 20240203]
    second = dims.merge_dates(first, source).table
    assert second.count() == first.count()


def _fact(order_id, date_key, product, store, price):
    p = __import__("decimal").Decimal(price)
    return (date_key, product, store, 0, 0, order_id, "12:00:00", 1, p, p * 0, p, p * 0, p, p)


def test_fact_sync(spark):
    target = spark.createDataFrame(
        [_fact("771-3", 20230405, 17, 1, 1), _fact("772-3", 20230406, 18, 3, 88)], schemas.SALES_FACT
    )
    source = spark.createDataFrame(
        [_fact("772-3", 20230406, 18, 3, 88), _fact("772-3", 20230406, 18, 3, 88),
         _fact("805-9", 20230611, 23, 9, 61)],
        schemas.SALES_FACT,
    )
    out = sorted(r["order_id"] for r in facts.sync_sales_fact(target, source).table.collect())
    assert out == ["772-3", "805-9"]
    empty = spark.createDataFrame([], schemas.SALES_FACT)
    assert facts.sync_sales_fact(target, empty).table.count() == 0
    assert facts.sync_sales_fact(target, empty, delete_missing=False).table.count() == 2


def test_fact_sync_rejects_missing_store_key(spark):
    target = spark.createDataFrame([], schemas.SALES_FACT)
    bad = spark.createDataFrame([_fact("1-1", 20240101, 1, None, 10)], schemas.SALES_FACT)
    result = facts.sync_sales_fact(target, bad)
    with pytest.raises(Exception, match="lacks one of"):
        result.table.collect()


def test_fact_sync_checks_only_inserted_rows(spark):
    loaded = spark.createDataFrame([_fact("1-1", 20240101, 1, 2, 10)], schemas.SALES_FACT)
    staged = spark.createDataFrame([_fact("1-1", 20240101, 1, None, 10), _fact("2-1", 20240101, 1, 2, 5)], schemas.SALES_FACT)
    assert facts.sync_sales_fact(loaded, staged).table.count() == 2
    assert len(facts.sync_sales_fact(loaded, staged).table.collect()) == 2


def test_two_current_versions_are_rejected_before_any_write(spark):
    target = spark.createDataFrame([cust(1, "a@example.com", 1)], schemas.CUSTOMER_DIM)
    row = staged_customer("a@example.com", 2, "Not Recurring Customer", "1-5 Orders")
    with pytest.raises(MergeError):
        dims.merge_customers(target, spark.createDataFrame([row, row], schemas.CUSTOMER_STAGING), D)


def test_voucher_dimension_has_40_rows_in_label_order(spark):
    from dimsmith.plans.staging import voucher_dimension

    rows = voucher_dimension(spark).orderBy("voucher_key").collect()
    assert len(rows) == 40 and rows[0]["voucher_key"] == 0
    labels = [tuple(r)[1:] for r in rows[1:]]
    assert labels == sorted(labels)


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    from dimsmith.operators.keys import assign_surrogate_keys

    keys = spark.range(5000).select(F.format_string("k%05d", F.pmod(F.col("id") * 7919, F.lit(5000))).alias("k"))
    small = assign_surrogate_keys(keys, ["k"], 100, "key").collect()
    ranged = assign_surrogate_keys(keys.repartition(7), ["k"], 100, "key").collect()
    expected = {f"k{i:05d}": 101 + i for i in range(5000)}
    assert {r["k"]: r["key"] for r in small} == expected
    assert {r["k"]: r["key"] for r in ranged} == expected
