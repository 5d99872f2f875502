"""Invariants of the merges on generated inputs (property-based)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimsmith import schemas
from dimsmith.plans import dimensions as dims

EMAILS = st.sampled_from([f"u{i}@example.com" for i in range(8)])  # made-up addresses
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
OPEN = dt.date(9999, 12, 31)

staged_sets = st.lists(st.tuples(EMAILS, st.integers(1, 20)), max_size=8, unique_by=lambda r: r[0])


def _staging(spark, rows):
    return spark.createDataFrame(
        [("A", "B", e, "Registered Customer", "x", n, "g", "Active") for e, n in rows], schemas.CUSTOMER_STAGING
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=staged_sets, second=staged_sets)
def test_type2_history_invariants(spark, first, second):
    dim = dims.seeded_customer_dimension(spark)
    dim = spark.createDataFrame(dims.merge_customers(dim, _staging(spark, first), D1).table.collect(), schemas.CUSTOMER_DIM)
    rows = dims.merge_customers(dim, _staging(spark, second), D2).table.collect()
    keys = [r.customer_key for r in rows]
    assert len(keys) == len(set(keys))
    by_email = {}
    for r in rows:
        by_email.setdefault(r.customer_email, []).append(r)
    for email, versions in by_email.items():
        assert sum(v.current_row_indicator == "Current" for v in versions) <= 1
        for v in versions:
            assert v.row_effective_date <= v.row_expiration_date
            if v.current_row_indicator == "Current":
                assert v.row_expiration_date == OPEN
    staged_now = {e for e, _ in second}
    for email, versions in by_email.items():
        if email in staged_now:
            current = [v for v in versions if v.current_row_indicator == "Current"]
            assert len(current) == 1 and current[0].row_effective_date == D2
        elif email != "Not Provided":
            assert all(v.customer_active == "Inactive" for v in versions)
    # Existing keys never change.
    before = {r.customer_key: r.customer_email for r in dim.collect()}
    after = {r.customer_key: r.customer_email for r in rows}
    assert all(after[k] == e for k, e in before.items())


skus = st.lists(st.tuples(st.sampled_from(["A-1", "B-2", "C-3", "D-4", "E-5"]), st.text("xyz", min_size=1, max_size=3)),
                max_size=5, unique_by=lambda r: r[0])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=skus, second=skus)
def test_type1_idempotent_and_keys_stable(spark, first, second):
    empty = spark.createDataFrame([], schemas.PRODUCT_DIM)
    a = dims.merge_products(empty, spark.createDataFrame(first or [("Z-0", "z")], "sku string, product_name string"))
    t1 = spark.createDataFrame(a.table.collect(), schemas.PRODUCT_DIM)
    src = spark.createDataFrame(second or [("Z-0", "z")], "sku string, product_name string")
    r1 = dims.merge_products(t1, src, high_water=a.high_water())
    t2 = spark.createDataFrame(r1.table.collect(), schemas.PRODUCT_DIM)
    r2 = dims.merge_products(t2, src, high_water=r1.high_water())
    assert sorted(map(tuple, r2.table.collect())) == sorted(map(tuple, t2.collect()))
    old = {r.sku: r.product_key for r in t1.collect()}
    for r in t2.collect():
        if r.sku in old:
            assert r.product_key == old[r.sku]
        else:
            assert r.product_key > max(old.values(), default=0)
