"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "shop_orders", "order_items", "stores", "payments", "calendar_days", "calendar_export",
    "wh_customer", "wh_product", "wh_store", "wh_sales_fact",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(records, float_digits: int) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in records)


def compare(df, con, sql: str, float_digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only Spark returns, rows only DuckDB returns), as multisets.

    Columns are matched by name in the Spark column order.
    """
    cols = df.columns
    spark_rows = rows_of([tuple(r) for r in df.collect()], float_digits)
    rel = con.sql(sql)
    quoted = ", ".join(f'"{c}"' for c in cols)
    duck_rows = rows_of(con.sql(f"SELECT {quoted} FROM rel").fetchall(), float_digits)
    return spark_rows - duck_rows, duck_rows - spark_rows
