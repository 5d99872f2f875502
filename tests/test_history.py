"""Customer history: the one-pass replay equals one merge per day."""

import datetime as dt

from dimsmith import schemas
from dimsmith.plans import dimensions as dims
from dimsmith.plans import staging as stg
from dimsmith.plans.customers import replay_customer_history


def _t(day, hour=12):
    return int(dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc).timestamp())


def test_replay_equals_daily_merges(spark):
    # Customers and addresses are made up for the test.
    orders = [
        (1, 101, _t(1), "anna", "berg", "a@example.com"),
        (2, 101, _t(1), "bo", "ek", "B@example.com"),
        (2, 101, _t(1), "bo", "ek", "B@example.com"),
        (3, 102, _t(2), "ANNA", "Berg", "a@example.com"),
        (4, 101, _t(2), None, None, None),
        (5, 101, _t(4), "cia", None, "c@example.com"),
        (6, 101, _t(4, 23), "Bo", "Ek", "b@example.com"),
        (7, 103, _t(5), "anna", "berg", "a@example.com"),
        (8, 103, _t(5), "anna", "berg", "a@example.com"),
    ]
    df = spark.createDataFrame(orders, schemas.SHOP_ORDERS)
    dim = dims.seeded_customer_dimension(spark)
    for day in (1, 2, 4, 5):
        lo, hi = _t(day, 0), _t(day, 0) + 86400
        batch = df.where(f"orderdate >= {lo} AND orderdate < {hi}")
        staged = stg.customer_staging(batch, dim)
        dim = dims.merge_customers(dim, staged, dt.date(2024, 1, day + 1)).table
        dim = spark.createDataFrame(dim.collect(), schemas.CUSTOMER_DIM)
    expected = sorted(tuple(r) for r in dim.collect())
    got = sorted(tuple(r) for r in replay_customer_history(df, "2024-01-01", "2025-01-01").collect())
    assert got == expected
    versions = [r for r in got if r[3] == "a@example.com"]
    assert len(versions) == 3 and sum(r[11] == "Current" for r in versions) == 1
