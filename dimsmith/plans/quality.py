"""Data-quality checks on the operational extract and the stored warehouse.

These reports expose what the loads silently absorb: repeated rows,
case and white-space variants that split or merge keys, orphans that the
inner joins drop, and amounts that do not reconcile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.functions import composite_id, epoch_to_local, month_key, title_case
from dimsmith.functions.timefmt import date_key, epoch_seconds
from dimsmith.plans import staging as stg
from dimsmith.plans.reports import SUM28
from dimsmith.sources.tables import SourceTables

RAW_TABLES = ("shop_orders", "order_items", "stores", "payments")
# Natural keys of the raw tables; order lines have none.
NATURAL_KEYS = {
    "shop_orders": ("orderid", "storenr"),
    "order_items": None,
    "stores": ("storenr",),
    "payments": ("payment_id",),
    "calendar_days": ("date_key",),
}
ORDER_KEY = list(stg.ORDER_KEY)
BLANK = r"(?U)^\s*$"
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank text values and distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and aggregated on them,
    so every column is profiled in one pass and a frequent value is combined
    per partition before the shuffle.
    """
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    stack = ", ".join(
        f"'{c}', cast(`{c}` as string), {'true' if c in text else 'false'}" for c in df.columns
    )
    long = df.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, value, is_text)")
    per_value = long.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").isNotNull() & F.regexp_like("value", F.lit(BLANK))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    return per_col.select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
    )


def duplicate_report(df: DataFrame, table_name: str, key: tuple[str, ...] | None) -> DataFrame:
    """Rows, distinct rows, distinct keys and keys held by several distinct rows."""
    distinct = df.distinct()
    rows = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(1).alias("_j"))
    drows = distinct.agg(F.count(F.lit(1)).alias("distinct_rows"), F.lit(1).alias("_j"))
    if key:
        per_key = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
        kstats = per_key.agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("versions") >= 2).alias("conflicting_keys"),
            F.lit(1).alias("_j"),
        )
    else:
        kstats = df.sparkSession.range(1).select(
            F.lit(None).cast("bigint").alias("keys"),
            F.lit(None).cast("bigint").alias("conflicting_keys"),
            F.lit(1).alias("_j"),
        )
    return rows.join(drows, "_j").join(kstats, "_j").select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        F.col("keys").cast("bigint"), F.col("conflicting_keys").cast("bigint"),
    )


def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order keys present on only one side of the lines-to-orders join."""
    lines = items.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("line_rows"))
    heads = orders.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("order_rows"))
    j = lines.join(heads, ORDER_KEY, "full_outer").where(
        F.col("line_rows").isNull() | F.col("order_rows").isNull()
    )
    return j.select(
        *ORDER_KEY,
        F.when(F.col("order_rows").isNull(), "line_without_order").otherwise("order_without_lines").alias("kind"),
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
    )


def email_variant_conflicts(orders: DataFrame) -> DataFrame:
    e = orders.where(F.col("email").isNotNull())
    g = e.groupBy(F.lower(F.regexp_replace("email", SURROUNDING_SPACE, "")).alias("email_key")).agg(
        F.count_distinct("email").alias("raw_variants"),
        F.count_distinct(F.lower("email")).alias("staged_variants"),
        F.count_distinct(*ORDER_KEY).alias("orders"),
    )
    return g.where(F.col("raw_variants") >= 2)


def sku_case_conflicts(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines = items.where(F.col("sku").isNotNull()).select(*ORDER_KEY, "sku", title_case("sku").alias("sku_key"))
    per_sku = lines.groupBy("sku_key").agg(
        F.count_distinct("sku").alias("raw_variants"), F.count(F.lit(1)).alias("lines")
    )
    # Few orders hold two spellings, so they are found before the orders are joined.
    split = (
        lines.distinct().groupBy("sku_key", *ORDER_KEY)
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") >= 2)
        .join(orders.select(*ORDER_KEY), ORDER_KEY, "left_semi")
        .groupBy("sku_key")
        .agg(F.count(F.lit(1)).alias("split_orders"))
    )
    return (
        per_sku.where(F.col("raw_variants") >= 2)
        .join(split, "sku_key", "left")
        .select(
            F.col("sku_key").alias("sku"), "raw_variants", "lines",
            F.coalesce("split_orders", F.lit(0)).cast("bigint").alias("split_orders"),
        )
    )


def fact_dimension_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per key column: rows, unknown-member rows, and keys with no dimension row."""
    frames = []
    for key, dim in dims.items():
        known = dim.select(F.col(key).alias("_k")).distinct().withColumn("_found", F.lit(True))
        j = fact.select(F.col(key).alias("_k")).join(known, "_k", "left")
        dangling = F.col("_found").isNull()
        frames.append(
            j.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_k") == 0).alias("zero_keys"),
                F.count_if(dangling).alias("dangling"),
                F.count_distinct(F.when(dangling, F.col("_k"))).alias("dangling_distinct"),
            ).select(F.lit(key).alias("key_column"), *[F.col(c).cast("bigint") for c in ("rows", "zero_keys", "dangling", "dangling_distinct")])
        )
    return _union(frames)


def daily_totals_reconciliation(items: DataFrame, orders: DataFrame, staging: DataFrame) -> DataFrame:
    lines = items.join(orders.select(*ORDER_KEY, "orderdate"), ORDER_KEY)
    zero = F.lit(0).cast("decimal(18,4)")
    raw = lines.groupBy(date_key(epoch_to_local("orderdate")).alias("date_key")).agg(
        F.sum(F.col("quantity") * F.coalesce("moneyoriginalprice", zero)).alias("raw_gross"),
        F.sum(F.coalesce("moneydiscount", zero)).alias("raw_discount"),
    )
    staged = staging.groupBy("date_key").agg(
        F.sum("extended_sales_amount").alias("staged_gross"),
        F.sum("extended_discount_amount").alias("staged_discount"),
        F.sum("total_sales").alias("_staged_total"),
    )
    j = raw.join(staged, "date_key", "full_outer")
    z = F.lit(0)
    return j.select(
        "date_key",
        F.coalesce("raw_gross", z).cast("decimal(38,4)").alias("raw_gross"),
        F.coalesce("raw_discount", z).cast("decimal(38,4)").alias("raw_discount"),
        F.coalesce("staged_gross", z).cast(SUM28).alias("staged_gross"),
        F.coalesce("staged_discount", z).cast(SUM28).alias("staged_discount"),
        (F.coalesce("raw_gross", z) - F.coalesce("raw_discount", z) - F.coalesce("_staged_total", z))
        .cast("decimal(38,4)").alias("gap"),
    )


def payments_reconciliation(payments: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    paid = payments.groupBy(*ORDER_KEY).agg(
        F.sum(F.when(F.col("status") == "captured", F.col("amount")).otherwise(F.lit(0))).alias("paid")
    )
    zero = F.lit(0).cast("decimal(18,4)")
    due = items.distinct().groupBy(*ORDER_KEY).agg(
        F.round(F.sum(F.col("quantity") * F.coalesce("moneynetpriceperunit", zero)), 2).alias("due")
    )
    known = orders.select(*ORDER_KEY).distinct().withColumn("in_orders", F.lit(True))
    j = paid.join(due, ORDER_KEY, "full_outer").select(
        *ORDER_KEY,
        F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
        F.coalesce("due", F.lit(0)).cast("decimal(38,2)").alias("due"),
    ).where(F.col("paid") != F.col("due"))
    return j.join(known, ORDER_KEY, "left").withColumn("in_orders", F.coalesce("in_orders", F.lit(False)))


def late_arriving_orders(orders: DataFrame, fact: DataFrame, previous_load: str = "2024-07-01") -> DataFrame:
    first = orders.groupBy(*ORDER_KEY).agg(F.min("orderdate").alias("t")).where(F.col("t") < epoch_seconds(previous_load))
    loaded = fact.select("order_id").distinct()
    missing = first.withColumn("order_id", composite_id(*ORDER_KEY)).join(loaded, "order_id", "left_anti")
    d = F.to_date(epoch_to_local("t"))
    return missing.select(*ORDER_KEY, d.alias("order_date"), F.datediff(F.lit(previous_load).cast("date"), d).alias("age_days"))


def store_master_conflicts(stores: DataFrame, orders: DataFrame) -> DataFrame:
    versions = stores.select("storenr", "area", "inmall").distinct().groupBy("storenr").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.max(F.col("area").isNull()).alias("null_area")
    )
    per_store = orders.groupBy("storenr").agg(F.count_distinct(*ORDER_KEY).alias("orders"))
    j = versions.join(per_store, "storenr", "full_outer")
    return j.select(
        "storenr",
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce("null_area", F.lit(False)).alias("null_area"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    ).where((F.col("distinct_rows") != 1) | F.col("null_area") | (F.col("orders") == 0))


def voucher_code_profile(items: DataFrame, provider: str = stg.DEFAULT_PROVIDER) -> DataFrame:
    code = F.col("vouchercode")
    g = items.groupBy("vouchercode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("vouchername").alias("named_lines"),
        F.count_if(F.col("voucherid").isNotNull() & (F.col("voucherid") != 0)).alias("id_lines"),
    )
    cls = F.when(code == provider, "external").when(code.isNotNull(), "internal").otherwise("none")
    near = F.coalesce(
        (code != provider) & (F.lower(F.regexp_replace(code, SURROUNDING_SPACE, "")) == provider.lower()), F.lit(False)
    )
    return g.select(
        "vouchercode", *[F.col(c).cast("bigint") for c in ("lines", "named_lines", "id_lines")],
        cls.alias("class"), near.alias("near_provider"),
    )


def line_anomalies(items: DataFrame, orders: DataFrame) -> DataFrame:
    lines = items.join(orders.select(*ORDER_KEY, "orderdate"), ORDER_KEY)
    money = ("moneynetpriceperunit", "moneyoriginalprice", "moneydiscount")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in money])
    return lines.groupBy("storenr", month_key(epoch_to_local("orderdate")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") < 0).alias("negative_qty"),
        F.count_if(F.col("quantity") == 0).alias("zero_qty"),
        F.count_if(F.col("moneyoriginalprice") == 0).alias("zero_price"),
        F.count_if(missing).alias("missing_price"),
        F.count_if(F.col("moneynetpriceperunit") > F.col("moneyoriginalprice")).alias("net_above_list"),
    )


def unknown_member_share_by_month(fact: DataFrame) -> DataFrame:
    """Per month: fact rows and sales that fell back to the unknown product
    or customer (key 0), to watch how much of the fact cannot be attributed.
    """
    month = (F.col("date_key") / 100).cast("int").alias("month")
    unknown_p, unknown_c = F.col("product_key") == 0, F.col("customer_key") == 0
    g = fact.groupBy(month).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(unknown_p).alias("unknown_product_lines"),
        F.count_if(unknown_c).alias("unknown_customer_lines"),
        F.sum("total_sales").cast(SUM28).alias("total_sales"),
        F.sum(F.when(unknown_p, F.col("total_sales"))).cast(SUM28).alias("unknown_product_sales"),
        F.sum(F.when(unknown_c, F.col("total_sales"))).cast(SUM28).alias("unknown_customer_sales"),
    )
    return g.select(
        "*",
        (F.col("unknown_product_lines") / F.col("lines")).alias("unknown_product_share"),
        (F.col("unknown_customer_lines") / F.col("lines")).alias("unknown_customer_share"),
    )


# ------------------------------------------------------- jobs over a folder

def run_raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return _union([null_profile(t.table(n), n) for n in RAW_TABLES])


def run_duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return _union([duplicate_report(t.table(n), n, k) for n, k in NATURAL_KEYS.items()])


def run_orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return orphan_order_lines(t.order_items, t.shop_orders)


def run_email_variant_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return email_variant_conflicts(SourceTables(spark, source_dir).shop_orders)


def run_sku_case_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sku_case_conflicts(t.order_items, t.shop_orders)


def run_fact_dimension_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return fact_dimension_integrity(
        t.wh_sales_fact,
        {
            "product_key": t.wh_product,
            "customer_key": t.wh_customer,
            "store_key": t.wh_store,
            "voucher_key": stg.voucher_dimension(spark),
        },
    )


def run_daily_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return daily_totals_reconciliation(t.order_items, t.shop_orders, stg.sales_staging(t.order_items, t.shop_orders))


def run_payments_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return payments_reconciliation(t.payments, t.order_items, t.shop_orders)


def run_late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return late_arriving_orders(t.shop_orders, t.wh_sales_fact)


def run_store_master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return store_master_conflicts(t.stores, t.shop_orders)


def run_voucher_code_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return voucher_code_profile(SourceTables(spark, source_dir).order_items)


def run_unknown_member_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_member_share_by_month(SourceTables(spark, source_dir).wh_sales_fact)


def run_line_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return line_anomalies(t.order_items, t.shop_orders)


# ------------------------------------------ reference SQL (DuckDB dialect)

ORPHAN_ORDER_LINES_SQL = """
WITH l AS (SELECT orderid, storenr, count(*) AS line_rows FROM order_items GROUP BY 1, 2),
o AS (SELECT orderid, storenr, count(*) AS order_rows FROM shop_orders GROUP BY 1, 2)
SELECT coalesce(l.orderid, o.orderid) AS orderid, coalesce(l.storenr, o.storenr) AS storenr,
       CASE WHEN o.orderid IS NULL THEN 'line_without_order' ELSE 'order_without_lines' END AS kind,
       coalesce(line_rows, 0) AS line_rows, coalesce(order_rows, 0) AS order_rows
FROM l FULL OUTER JOIN o ON l.orderid = o.orderid AND l.storenr = o.storenr
WHERE l.orderid IS NULL OR o.orderid IS NULL
"""

EMAIL_VARIANT_CONFLICTS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, count(DISTINCT email) AS raw_variants,
       count(DISTINCT lower(email)) AS staged_variants, count(DISTINCT (orderid, storenr)) AS orders
FROM shop_orders WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""

SKU_CASE_CONFLICTS_SQL = f"""
WITH l AS (SELECT orderid, storenr, sku, {stg.initcap_sql('sku')} AS k FROM order_items WHERE sku IS NOT NULL),
per AS (SELECT k, count(DISTINCT sku) AS raw_variants, count(*) AS lines FROM l GROUP BY 1),
split AS (
  SELECT k, count(*) AS split_orders FROM (
    SELECT k, orderid, storenr FROM l WHERE (orderid, storenr) IN (SELECT (orderid, storenr) FROM shop_orders)
    GROUP BY 1, 2, 3 HAVING count(DISTINCT sku) >= 2) GROUP BY 1
)
SELECT per.k AS sku, raw_variants, lines, coalesce(split_orders, 0) AS split_orders
FROM per LEFT JOIN split USING (k) WHERE raw_variants >= 2
"""

LINE_ANOMALIES_SQL = """
SELECT storenr, CAST(strftime(make_timestamp(orderdate * 1000000), '%Y%m') AS INTEGER) AS month, count(*) AS lines,
       count(*) FILTER (WHERE quantity < 0) AS negative_qty, count(*) FILTER (WHERE quantity = 0) AS zero_qty,
       count(*) FILTER (WHERE moneyoriginalprice = 0) AS zero_price,
       count(*) FILTER (WHERE moneynetpriceperunit IS NULL OR moneyoriginalprice IS NULL OR moneydiscount IS NULL) AS missing_price,
       count(*) FILTER (WHERE moneynetpriceperunit > moneyoriginalprice) AS net_above_list
FROM order_items JOIN shop_orders USING (orderid, storenr) GROUP BY 1, 2
"""

VOUCHER_CODE_PROFILE_SQL = """
SELECT vouchercode, count(*) AS lines, count(vouchername) AS named_lines,
       count(*) FILTER (WHERE voucherid IS NOT NULL AND voucherid <> 0) AS id_lines,
       CASE WHEN vouchercode = 'Partner' THEN 'external' WHEN vouchercode IS NOT NULL THEN 'internal' ELSE 'none' END AS class,
       coalesce(vouchercode <> 'Partner' AND lower(regexp_replace(vouchercode, '^\\s+|\\s+$', '', 'g')) = 'partner', false) AS near_provider
FROM order_items GROUP BY vouchercode
"""

PAYMENTS_RECONCILIATION_SQL = """
WITH p AS (SELECT orderid, storenr, sum(CASE WHEN status = 'captured' THEN amount ELSE 0 END) AS paid FROM payments GROUP BY 1, 2),
d AS (SELECT orderid, storenr, round(sum(quantity * coalesce(moneynetpriceperunit, 0)), 2) AS due
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2),
j AS (SELECT coalesce(p.orderid, d.orderid) AS orderid, coalesce(p.storenr, d.storenr) AS storenr,
             CAST(coalesce(paid, 0) AS DECIMAL(38, 2)) AS paid, CAST(coalesce(due, 0) AS DECIMAL(38, 2)) AS due
      FROM p FULL OUTER JOIN d ON p.orderid = d.orderid AND p.storenr = d.storenr)
SELECT j.*, (orderid, storenr) IN (SELECT (orderid, storenr) FROM shop_orders) AS in_orders FROM j WHERE paid <> due
"""

LATE_ARRIVING_ORDERS_SQL = """
WITH f AS (SELECT orderid, storenr, min(orderdate) AS t FROM shop_orders GROUP BY 1, 2)
SELECT orderid, storenr, CAST(make_timestamp(t * 1000000) AS DATE) AS order_date,
       CAST(DATE '2024-07-01' - CAST(make_timestamp(t * 1000000) AS DATE) AS INTEGER) AS age_days
FROM f WHERE t < epoch(TIMESTAMP '2024-07-01')
  AND CAST(orderid AS VARCHAR) || '-' || CAST(storenr AS VARCHAR) NOT IN (SELECT order_id FROM wh_sales_fact)
"""

STORE_MASTER_CONFLICTS_SQL = """
WITH v AS (SELECT storenr, count(*) AS distinct_rows, bool_or(area IS NULL) AS null_area
           FROM (SELECT DISTINCT storenr, area, inmall FROM stores) GROUP BY 1),
o AS (SELECT storenr, count(DISTINCT (orderid, storenr)) AS orders FROM shop_orders GROUP BY 1),
j AS (SELECT coalesce(v.storenr, o.storenr) AS storenr, coalesce(distinct_rows, 0) AS distinct_rows,
             coalesce(null_area, false) AS null_area, coalesce(orders, 0) AS orders
      FROM v FULL OUTER JOIN o ON v.storenr = o.storenr)
SELECT * FROM j WHERE distinct_rows <> 1 OR null_area OR orders = 0
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(DISTINCT (orderid, storenr)) FROM shop_orders) AS keys,
       (SELECT count(*) FROM (SELECT orderid, storenr FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1, 2 HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)), NULL, NULL
UNION ALL
SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)),
       (SELECT count(DISTINCT storenr) FROM stores),
       (SELECT count(*) FROM (SELECT storenr FROM (SELECT DISTINCT * FROM stores) GROUP BY 1 HAVING count(*) >= 2))
UNION ALL
SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
       (SELECT count(DISTINCT payment_id) FROM payments),
       (SELECT count(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payments) GROUP BY 1 HAVING count(*) >= 2))
UNION ALL
SELECT 'calendar_days', (SELECT count(*) FROM calendar_days), (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_days)),
       (SELECT count(DISTINCT date_key) FROM calendar_days),
       (SELECT count(*) FROM (SELECT date_key FROM (SELECT DISTINCT * FROM calendar_days) GROUP BY 1 HAVING count(*) >= 2))
"""

FACT_DIMENSION_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{key}' AS key_column, count(*) AS rows, count(*) FILTER (WHERE f.{key} = 0) AS zero_keys,
       count(*) FILTER (WHERE d.k IS NULL) AS dangling, count(DISTINCT CASE WHEN d.k IS NULL THEN f.{key} END) AS dangling_distinct
FROM wh_sales_fact f LEFT JOIN (SELECT DISTINCT {key} AS k FROM {dim}) d ON d.k = f.{key}"""
    for key, dim in (
        ("product_key", "wh_product"),
        ("customer_key", "wh_customer"),
        ("store_key", "wh_store"),
        ("voucher_key", "(SELECT range AS voucher_key FROM range(0, 40))"),
    )
)

DAILY_TOTALS_RECONCILIATION_SQL = f"""
WITH raw AS (
  SELECT CAST(strftime(make_timestamp(orderdate * 1000000), '%Y%m%d') AS INTEGER) AS date_key,
         sum(quantity * coalesce(moneyoriginalprice, 0)) AS raw_gross, sum(coalesce(moneydiscount, 0)) AS raw_discount
  FROM order_items JOIN shop_orders USING (orderid, storenr) GROUP BY 1
), staged AS (
  SELECT date_key, sum(extended_sales_amount) AS staged_gross, sum(extended_discount_amount) AS staged_discount,
         sum(total_sales) AS staged_total
  FROM ({stg.SALES_STAGING_SQL}) GROUP BY 1
)
SELECT date_key, raw_gross, raw_discount, staged_gross, staged_discount, raw_gross - raw_discount - staged_total AS gap
FROM raw JOIN staged USING (date_key)
"""


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        text = f.dataType.typeName() == "string"
        blank = f"count(*) FILTER (WHERE regexp_full_match(\"{f.name}\", '\\s*'))" if text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, {blank} AS blanks, "
            f"count(DISTINCT \"{f.name}\") AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, schemas.RAW_SCHEMAS[t]) for t in RAW_TABLES)

UNKNOWN_MEMBER_SHARE_BY_MONTH_SQL = """
SELECT CAST(date_key // 100 AS INTEGER) AS month, count(*) AS lines,
       count(*) FILTER (WHERE product_key = 0) AS unknown_product_lines,
       count(*) FILTER (WHERE customer_key = 0) AS unknown_customer_lines,
       sum(total_sales) AS total_sales,
       sum(total_sales) FILTER (WHERE product_key = 0) AS unknown_product_sales,
       sum(total_sales) FILTER (WHERE customer_key = 0) AS unknown_customer_sales,
       count(*) FILTER (WHERE product_key = 0) / count(*) AS unknown_product_share,
       count(*) FILTER (WHERE customer_key = 0) / count(*) AS unknown_customer_share
FROM wh_sales_fact GROUP BY 1
"""
