"""Loads that change parts of a warehouse, on small rows built here."""

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from dimsmith import schemas
from dimsmith.operators.joins import lookup_smallest_key, lookup_version_at
from dimsmith.operators.merge import MergeError
from dimsmith.plans import dimensions as dims
from dimsmith.plans import loads
from dimsmith.sources.store import TableStore
from dimsmith.sources.tables import SourceTables


def sale(order, day, customer=5, store=1, quantity=1, voucher=0):
    return (day, 7, store, customer, voucher, order, "10:00:00", quantity, *[Decimal(quantity)] * 6)


@pytest.fixture
def warehouse(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    loads.init_warehouse(store)
    return store


def put_sales(store, rows):
    new = store.spark.createDataFrame(rows, schemas.SALES_FACT)
    store.commit(loads.change_fact(store, new))


def fact(store):
    return sorted(tuple(r) for r in loads.read_fact(store).collect())


def test_a_load_rewrites_only_the_months_it_touches(warehouse):
    put_sales(warehouse, [sale("1-1", 20240105), sale("2-1", 20240210)])
    before = warehouse.head().tables
    put_sales(warehouse, [sale("3-1", 20240220), sale("4-1", 20240301)])
    after = warehouse.head().tables
    assert after["sales_fact@202401"] == before["sales_fact@202401"]
    assert after["sales_fact@202402"] != before["sales_fact@202402"]
    assert len(fact(warehouse)) == 4 and warehouse.read("sales_fact", [202402]).count() == 2


def test_rows_without_required_keys_publish_nothing(warehouse):
    put_sales(warehouse, [sale("1-1", 20240105)])
    with pytest.raises(MergeError):
        put_sales(warehouse, [sale("2-1", 20240105, store=None)])
    assert fact(warehouse) == [sale("1-1", 20240105)]


def test_corrected_orders_replace_only_what_differs(warehouse):
    twice = [sale("1-1", 20240105)] * 2
    put_sales(warehouse, [*twice, sale("2-1", 20240105), sale("3-1", 20240106), sale("4-1", 20240107)])
    source = [
        *[sale("1-1", 20240105, customer=9)] * 2,  # only another customer version
        *[sale("2-1", 20240105)] * 2,  # repeated once more
        sale("3-1", 20240206),  # another day
        sale("5-1", 20240107),  # not loaded yet
    ]
    source = warehouse.spark.createDataFrame(source, schemas.SALES_FACT)
    expected = sorted([*twice, *[sale("2-1", 20240105)] * 2, sale("3-1", 20240206), sale("4-1", 20240107)])
    loads.correct_loaded_orders(warehouse, source)
    assert fact(warehouse) == expected
    tables = warehouse.head().tables
    loads.correct_loaded_orders(warehouse, source)
    assert fact(warehouse) == expected and warehouse.head().tables == tables


def test_a_commit_cut_off_while_written_is_written_anew(spark, warehouse):
    number = warehouse.head().number + 1
    # What a load leaves that is killed between writing and publishing the file.
    left = Path(warehouse.root, "_commits", f"commit={number}.1a2b", "_temporary", "0", "task_1")
    left.mkdir(parents=True)
    (left / "part-00000.json").write_text('{"run_id": "x", "tab')
    again = TableStore(spark, warehouse.root)
    assert again.head().number == number - 1
    put_sales(again, [sale("1-1", 20240105)])
    assert TableStore(spark, warehouse.root).head().number == number and len(fact(again)) == 1


def test_a_run_can_be_rolled_back_and_started_anew(spark, warehouse):
    product = lambda name: spark.createDataFrame([(1, "A-1", name)], schemas.PRODUCT_DIM)
    warehouse.replace({"product": product("old")}, run_id="before", stage="dimensions")
    warehouse.replace({"product": product("new"), "extra": product("x")}, run_id="run", stage="dimensions")
    warehouse.roll_back("run", ["product", "extra"])
    assert warehouse.read("product").first()["product_name"] == "old" and "extra" not in warehouse.tables()
    assert warehouse.finished("run") == {}
    warehouse.replace({"product": product("newer")}, run_id="run", stage="dimensions")
    assert warehouse.finished("run") == {"dimensions": 0}


def test_rejected_night_can_be_repeated_with_a_corrected_source(spark, data_root, monkeypatch):
    """The first extract, made up for the test, has no stores at all."""
    src = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-wh-")
    good = SourceTables.table
    hidden = lambda self, name: good(self, name).where("false") if name == "stores" else good(self, name)
    with monkeypatch.context() as m:
        m.setattr(SourceTables, "table", hidden)
        with pytest.raises(MergeError):
            loads.nightly_load(spark, src, root)
    store = TableStore(spark, root)
    assert loads.read_fact(store).count() == 0 and store.read("rejected_sales").count() > 0
    assert store.read("customer").count() == 1
    loads.nightly_load(spark, src, root)
    once = tempfile.mkdtemp(prefix="run-wh-")
    loads.nightly_load(spark, src, once)
    a, b = (loads.read_fact(TableStore(spark, r)).select("order_id", "date_key", "time_of_day", "total_sales") for r in (root, once))
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_full_load_changes_nothing_the_second_time(spark, data_root):
    t = SourceTables(spark, f"{data_root}/odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    loads.init_warehouse(store, t)
    raw = {n: t.table(n) for n in loads.RAW}
    first = loads.load_dimensions(store, raw, t.calendar_days, loads.LoadSettings.repeated_full_loads())
    second = loads.load_dimensions(store, raw, t.calendar_days, loads.LoadSettings.repeated_full_loads("2025-02-01"))
    assert [r[2:] for r in second] == [(0, 0, 0)] * 5 and [r[1] for r in first] == [r[1] for r in second]


def test_unversioned_customer_values_change_in_place(spark):
    row = lambda key, mail, first, recurring, n, active="Active": (
        key, first, "L", mail, "Registered Customer", recurring, n, "1-2", active, dt.date(2024, 1, 1), dt.date(9999, 12, 31), "Current")
    target = spark.createDataFrame(
        [row(0, "Not Provided", "Not Provided", "No", 0), row(1, "a@x", "Ann", "No", 1), row(2, "b@x", "Bo", "No", 1), row(3, "c@x", "Cy", "No", 1)],
        schemas.CUSTOMER_DIM)
    staged = spark.createDataFrame(
        [row(0, "a@x", "Anna", "No", 1)[1:9], row(0, "b@x", "Bo", "Yes", 2)[1:9]], schemas.CUSTOMER_STAGING)
    result = dims.merge_customers(target, staged, "2025-01-01", protect_unknown=True, tracked=("customer_recurring",),
                                  update_in_place=True, flag_missing=False)
    rows = {r["customer_key"]: r for r in result.table.collect()}
    assert rows[1]["customer_first_name"] == "Anna" and rows[1]["current_row_indicator"] == "Current"
    assert rows[2]["current_row_indicator"] == "Expired" and rows[4]["customer_recurring"] == "Yes"
    assert rows[3]["customer_active"] == "Active" and rows[0]["customer_active"] == "Active" and len(rows) == 5


def test_version_valid_on_the_day(spark):
    day = dt.date
    versions = spark.createDataFrame(
        [(1, "a", day(2024, 1, 1), day(2024, 2, 1)), (2, "a", day(2024, 2, 1), day(2024, 2, 1)), (3, "a", day(2024, 2, 1), day(9999, 12, 31))],
        "key long, mail string, row_effective_date date, row_expiration_date date")
    rows = [("a", day(2024, 1, 31)), ("a", day(2024, 2, 1)), ("a", day(2023, 12, 31)), ("b", day(2024, 1, 5)), (None, day(2024, 1, 5)), ("a", None)]
    found = lookup_version_at(spark.createDataFrame(rows * 2, "mail string, day date"), versions, "mail", "day", "key", default=0)
    expected = {rows[0]: 1, rows[1]: 3}
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(str((*r, expected.get(r, 0))) for r in rows * 2)


def test_smallest_key_keeps_one_row_each(spark):
    dim = spark.createDataFrame([(4, "a"), (2, "a"), (3, "b")], "key long, name string")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("c", 2), (None, 3)], "who string, n int")
    found = lookup_smallest_key(rows, dim, "who", "name", "key", default=0).collect()
    assert sorted((r["n"], r["key"]) for r in found) == [(1, 2), (1, 2), (2, 0), (3, 0)]


def test_erased_customers_do_not_return(spark, data_root):
    from dimsmith.plans.staging import customer_staging

    t = SourceTables(spark, f"{data_root}/odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    loads.init_warehouse(store, t)
    store.replace({"raw_shop_orders": t.shop_orders})
    before, known = loads.read_fact(store).collect(), {r[0] for r in store.read("customer").select("customer_email").collect()}
    loads.erase_expired_customers(store, "2023-01-01")
    after, left = loads.read_fact(store).collect(), {r[0] for r in store.read("customer").select("customer_email").collect()}
    assert len(after) == len(before) and sum(r["total_sales"] for r in after) == sum(r["total_sales"] for r in before)
    staged = {r["customer_email"] for r in customer_staging(store.read("raw_shop_orders"), store.read("customer")).collect()}
    assert known - left and not (known - left) & staged
    loads.erase_expired_customers(store, "2023-01-01")
    assert sorted(map(str, loads.read_fact(store).collect())) == sorted(map(str, after))
