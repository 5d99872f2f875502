"""Edge cases of the staging builders on small hand-built rows."""

import datetime as dt
from decimal import Decimal as Dec

from dimsmith import schemas
from dimsmith.plans import staging as stg

T0 = 1531434600  # 2018-07-12 22:30:00 UTC


def order(orderid=1, storenr=101, email="a@example.com", t=T0, first="anna", last="berg"):
    # Names and addresses are made up for the test.
    return (orderid, storenr, t, first, last, email)


def _dec(v):
    return None if v is None else Dec(str(v))


def line(q, price, net, disc, orderid=1, storenr=101, sku="ab-1", name="Salva", code=None, vid=0, vname=None):
    d = _dec
    return (orderid, storenr, sku, name, q, d(net), d(price), d(disc), code, vid, vname)


def staged(spark, lines, orders=None, **kw):
    items = spark.createDataFrame(lines, schemas.ORDER_ITEMS)
    heads = spark.createDataFrame(orders or [order()], schemas.SHOP_ORDERS)
    return stg.sales_staging(items, heads, **kw).collect()


def test_two_lines_one_group(spark):
    rows = staged(spark, [line(1, 100, 80, 20), line(1, 100, 80, 20)])
    assert len(rows) == 1
    r = rows[0]
    assert (r.sales_quantity, r.net_unit_price, r.discount_amount, r.total_sales) == (2, 80, 20, 160)
    assert r.voucher_discount_range == "11-25 %"


def test_net_is_sum_over_quantity(spark):
    r = staged(spark, [line(2, 100, 100, 0)])[0]
    assert r.net_unit_price == 50 and r.voucher_discount_range == "26-50 %" and r.total_sales == 200


def test_band_gap(spark):
    assert staged(spark, [line(1, 200, 179, 21)])[0].voucher_discount_range == "Not Applicable"
    assert staged(spark, [line(1, 200, 179, 21)], contiguous_bands=True)[0].voucher_discount_range == "11-25 %"


def test_exact_eleven_percent(spark):
    assert staged(spark, [line(1, 1, 0.89, 0.11)])[0].voucher_discount_range == "11-25 %"


def test_return_cancels(spark):
    r = staged(spark, [line(1, 100, 100, 0), line(-1, 100, 100, 0)])[0]
    assert (r.sales_quantity, r.net_unit_price, r.total_sales, r.voucher_discount_range) == (0, 0, 0, "Not Applicable")


def test_rounding_last(spark):
    r = staged(spark, [line(1, 10.4, 9.8, 0.6)])[0]
    assert (r.extended_sales_amount, r.discount_amount, r.total_sales) == (10, 1, 10)


def test_zero_price(spark):
    assert staged(spark, [line(1, 0, 0, 0)])[0].voucher_discount_range == "Not Applicable"


def test_voucher_classes(spark):
    ext = staged(spark, [line(1, 10, 10, 0, code="Partner", vid=7, vname="Kampanj")])[0]
    assert (ext.external_voucher_provider, ext.part_of_promotion, ext.voucher_used) == ("Partner", "Not Applicable", "Yes")
    none = staged(spark, [line(1, 10, 10, 0, code=None, vid=None, vname=None)])[0]
    assert (none.external_voucher_provider, none.part_of_promotion, none.voucher_used) == (
        "Not Applicable", "Not Applicable", "No")
    lower = staged(spark, [line(1, 10, 10, 0, code="partner")])[0]
    assert lower.part_of_promotion == "Internal Promotion" and lower.external_voucher_provider == "Not Applicable"


def test_case_variants_split_fact_rows(spark):
    rows = staged(spark, [line(1, 10, 10, 0, sku="ab-1"), line(1, 10, 10, 0, sku="AB-1")])
    assert sorted(r.sku for r in rows) == ["Ab-1", "Ab-1"]


def test_missing_email_and_sku(spark):
    r = staged(spark, [line(1, 10, 10, 0, sku=None)], [order(email=None)])[0]
    assert r.customer_email == "Not Provided" and r.sku is None


def test_time_zone(spark):
    utc = staged(spark, [line(1, 10, 10, 0)])[0]
    assert (utc.date_key, utc.time_of_day) == (20180712, "22:30:00")
    sthlm = staged(spark, [line(1, 10, 10, 0)], tz="Europe/Stockholm")[0]
    assert (sthlm.date_key, sthlm.time_of_day) == (20180713, "00:30:00")


def test_orphan_lines_drop_out(spark):
    assert staged(spark, [line(1, 10, 10, 0, orderid=99)]) == []


def test_product_name_latest_non_null(spark):
    items = spark.createDataFrame(
        [line(1, 1, 1, 0, orderid=1, name="Old"), line(1, 1, 1, 0, orderid=2, name=None)], schemas.ORDER_ITEMS
    )
    heads = spark.createDataFrame([order(orderid=1, t=T0), order(orderid=2, t=T0 + 99)], schemas.SHOP_ORDERS)
    assert [tuple(r) for r in stg.product_staging(items, heads).collect()] == [("Ab-1", "Old")]


def test_store_parsing(spark):
    stores = spark.createDataFrame(
        [(1, "Lund", 1), (2, "Lund City Nord-2", 0), (3, "Lund - x", None), (4, None, 1)], schemas.STORES
    )
    rows = {r.store_number: r for r in stg.store_staging(stores).collect()}
    assert set(rows) == {1, 2, 3}
    assert [rows[i].store_area_description for i in (1, 2, 3)] == ["Not Applicable", "City Nord", ""]
    assert all(rows[i].store_shared_area == "Shared Area" for i in (1, 2, 3))
    assert rows[3].store_placement == "Outside Mall" and rows[1].store_placement == "In Mall"


def test_customer_counts_accumulate(spark):
    orders = spark.createDataFrame([order(orderid=i) for i in (1, 2, 3)], schemas.SHOP_ORDERS)
    first = stg.customer_staging(orders, None).first()
    assert first.customer_number_of_orders == 3
    existing = spark.createDataFrame(
        [(1, "Anna", "Berg", "a@example.com", "Registered Customer", "Recurring Customer", 3, "1-5 Orders", "Active",
          dt.date(2024, 1, 1), dt.date(9999, 12, 31), "Current")],
        schemas.CUSTOMER_DIM,
    )
    again = stg.customer_staging(orders, existing).first()
    assert again.customer_number_of_orders == 6 and again.customer_number_of_orders_group == "6-10 Orders"
    assert stg.customer_staging(orders, existing, accumulate=False).first().customer_number_of_orders == 3


def test_store_area_normalisation_option(spark):
    stores = spark.createDataFrame([(1, "LUND  Syd", 1), (2, " lund city", 0)], schemas.STORES)
    plain = {r.store_number: r.store_shared_area for r in stg.store_staging(stores).collect()}
    assert plain == {1: "Not Shared", 2: "Not Shared"}
    norm = {r.store_number: r for r in stg.store_staging(stores, normalize_area=True).collect()}
    assert {r.store_shared_area for r in norm.values()} == {"Shared Area"}
    assert norm[1].store_area_description == "Syd"
