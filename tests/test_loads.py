"""Whole loads: publication, restart without double application."""

import tempfile

from dimsmith.plans import loads
from dimsmith.sources.store import TableStore


def test_restart_skips_finished_stages_and_matches_one_run(spark, data_root):
    src = f"{data_root}/sf0.001"
    settings = loads.LoadSettings()
    one = tempfile.mkdtemp(prefix="run-wh-")
    full = loads.nightly_load(spark, src, one, settings, previous_state_dir=src).collect()
    assert [r["status"] for r in full] == ["done"] * 4

    two = tempfile.mkdtemp(prefix="run-wh-")
    loads.nightly_load(spark, src, two, settings, previous_state_dir=src, stop_after="dimensions")
    resumed = loads.nightly_load(spark, src, two, settings, previous_state_dir=src).collect()
    assert [r["status"] for r in resumed] == ["skipped", "skipped", "skipped", "done"]
    again = loads.nightly_load(spark, src, two, settings, previous_state_dir=src).collect()
    assert [r["status"] for r in again] == ["skipped"] * 4

    a, b = TableStore(spark, one), TableStore(spark, two)
    for table in ("product", "customer", "store", "date", "voucher"):
        x, y = a.read(table), b.read(table)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, table
    fx, fy = loads.read_fact(a), loads.read_fact(b)
    assert fx.count() > 0 and fx.exceptAll(fy).count() == 0 and fy.exceptAll(fx).count() == 0
    assert loads.read_staging(b, "staging_sales").count() == 0


def test_drop_dimensions_and_clear_staging(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    loads.init_warehouse(store)
    assert {"product", "customer", "sales_fact"} <= set(store.tables())
    assert store.read("product").count() == 1 and store.read("customer").count() == 1
    loads.drop_dimensions(store)
    assert "product" not in store.tables() and "sales_fact" in store.tables()
    loads.clear_staging(store, "staging_sales")
    assert loads.read_staging(store, "staging_sales").count() == 0


def test_repeated_full_loads_preset_keeps_counts_stable(spark, data_root):
    src = f"{data_root}/sf0.001"
    settings = loads.LoadSettings.repeated_full_loads("2025-01-01")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    loads.init_warehouse(store)
    t = __import__("dimsmith.sources.tables", fromlist=["SourceTables"]).SourceTables(spark, src)
    raw = {n: t.table(n) for n in loads.RAW}
    loads.load_dimensions(store, raw, t.calendar_days, settings)
    first = store.read("customer").count()
    again = loads.LoadSettings.repeated_full_loads("2025-01-02")
    loads.load_dimensions(store, raw, t.calendar_days, again)
    # Unchanged customers get no new version; the unknown member stays.
    assert store.read("customer").count() == first
    assert store.read("customer").where("customer_key = 0").count() == 1


def test_repeating_merges_with_the_same_staging_changes_nothing(spark, data_root):
    from dimsmith.sources.tables import SourceTables

    rows = loads.reload_idempotence(spark, SourceTables(spark, f"{data_root}/sf0.001")).collect()
    assert [r["merge_name"] for r in rows] == [
        "merge_dates_insert_only", "merge_vouchers_junk", "merge_products_scd1",
        "merge_stores_soft_delete", "sync_sales_fact",
    ]
    assert all(not r["changed"] and r["rows_first"] == r["rows_second"] > 0 for r in rows)


def test_restart_after_staging_does_not_stage_twice(spark, data_root):
    from dimsmith import schemas
    from dimsmith.plans import staging as stg
    from dimsmith.sources.tables import SourceTables

    src = f"{data_root}/sf0.001"
    t = SourceTables(spark, src)
    raw = {n: t.table(n) for n in loads.RAW}
    settings = loads.LoadSettings()

    def fresh():
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
        loads.init_warehouse(store, t)
        loads.load_dimensions(store, raw, t.calendar_days, settings)
        return store

    once = fresh()
    loads.load_sales_fact(once, raw, settings)
    # Simulate a run that stopped right after committing its staged batch.
    stopped = fresh()
    batch = stg.sales_staging(raw["order_items"], raw["shop_orders"])
    path = stopped.write("staging_sales", batch.select(*schemas.SALES_STAGING.fieldNames()))
    stopped.commit({"staging_sales": path}, run_id=settings.run_id, stage="sales_staged")
    loads.load_sales_fact(stopped, raw, settings)
    a, b = loads.read_fact(once), loads.read_fact(stopped)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
