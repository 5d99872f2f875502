"""Staging builders of the retail star: one pure function per staging table.

Each builder takes raw DataFrames and returns the staging rows the matching
merge applies. Nothing is collected; all work is joins, aggregates and
column expressions that Catalyst plans and prunes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.functions import (
    NOT_APPLICABLE,
    band_discount,
    band_order_count,
    classify_promotion,
    composite_id,
    date_key,
    day_serial_to_date,
    epoch_seconds,
    epoch_to_local,
    label_flag,
    lower_email,
    round_money,
    split_once,
    strip_suffix,
    time_of_day,
    title_case,
)
from dimsmith.operators.aggregates import accumulate_count, any_flag, dedupe_by_key
from dimsmith.operators.joins import join_order_lines
from dimsmith.sources.tables import SourceTables

NOT_PROVIDED = "Not Provided"
DEFAULT_PROVIDER = "Partner"
ORDER_KEY = ("orderid", "storenr")

# Voucher label domains of the junk dimension, and its unknown combination.
VOUCHER_USED = ("No", "Yes")
VOUCHER_RANGES = ("Not Applicable", "1-10 %", "11-25 %", "26-50 %", "51-100 %")
VOUCHER_PROMOTION = ("Not Applicable", "Internal Promotion")


# ---------------------------------------------------------------- customers

def customer_staging(orders: DataFrame, existing: DataFrame | None = None, accumulate: bool = True) -> DataFrame:
    """One row per lower-cased (untrimmed) e-mail of ``orders``.

    Names are the greatest title-cased name over the e-mail's orders, first
    and last chosen independently. The order count is the number of distinct
    (orderid, storenr) plus, when ``accumulate``, the stored count of the
    e-mail's current version in ``existing``.
    """
    per_email = (
        orders.where(F.col("email").isNotNull())
        .groupBy(lower_email("email").alias("customer_email"))
        .agg(
            F.max(title_case("namefirst")).alias("first"),
            F.max(title_case("namelast")).alias("last"),
            F.count_distinct(*ORDER_KEY).alias("batch_orders"),
        )
    )
    if accumulate and existing is not None:
        per_email = accumulate_count(per_email, existing, "customer_email", "batch_orders", "customer_number_of_orders")
    n = F.col("batch_orders").cast("int")
    return per_email.select(
        F.coalesce("first", F.lit(NOT_PROVIDED)).alias("customer_first_name"),
        F.coalesce("last", F.lit(NOT_PROVIDED)).alias("customer_last_name"),
        "customer_email",
        F.lit("Registered Customer").alias("customer_registered"),
        label_flag(n > 1, "Recurring Customer", "Not Recurring Customer").alias("customer_recurring"),
        n.alias("customer_number_of_orders"),
        band_order_count(n).alias("customer_number_of_orders_group"),
        F.lit("Active").alias("customer_active"),
    )


# ----------------------------------------------------------------- products

def product_staging(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per title-cased SKU with its most recent non-NULL name.

    Lines without an order drop out. Ties on the order time resolve to the
    smallest name; a SKU seen only without names gets ``Not Applicable``.
    Implemented as one partial aggregate, so a SKU on a tenth of all lines
    is combined per partition before the shuffle.
    """
    lines = join_order_lines(
        items.select(*ORDER_KEY, "sku", "productname"), orders.select(*ORDER_KEY, "orderdate")
    ).where(F.col("sku").isNotNull())
    best = (
        lines.groupBy(title_case("sku").alias("sku"))
        .agg(F.min(F.struct(F.col("productname").isNull().alias("no_name"),
                            (-F.col("orderdate")).alias("newest"),
                            F.col("productname").alias("name"))).alias("b"))
    )
    return best.select("sku", F.coalesce(F.col("b.name"), F.lit(NOT_APPLICABLE)).alias("product_name"))


# ------------------------------------------------------------------- stores

def store_staging(stores: DataFrame, keep_null_area: bool = False, normalize_area: bool = False) -> DataFrame:
    """Parse store name, area word and description from the free-text area.

    Repeated store numbers keep the smallest area, then the smallest mall
    flag (NULLs last). Name is the text before the first hyphen; the area
    word is the name's text before its first space and the description the
    rest (``Not Applicable`` without a space). An area word held by several
    stores (compared exactly, before title-casing) is ``Shared Area``.
    ``normalize_area`` trims and collapses spaces first and compares area
    words without regard to case.
    """
    one = dedupe_by_key(stores.select("storenr", "area", "inmall"), "storenr")
    if not keep_null_area:
        one = one.where(F.col("area").isNotNull())
    if normalize_area:
        one = one.withColumn("area", F.trim(F.regexp_replace("area", " +", " ")))
    name = strip_suffix("area")
    parts = split_once(name)
    parsed = one.select(
        "storenr",
        "inmall",
        name.alias("name"),
        parts.getItem(0).alias("word"),
        F.when(F.size(parts) > 1, parts.getItem(1)).otherwise(F.lit(NOT_APPLICABLE)).alias("rest"),
    )
    # The store master is small, but the count is still an aggregate joined
    # back rather than a window, so it holds for any number of stores.
    if normalize_area:
        parsed = parsed.withColumn("_word_key", F.lower("word"))
    else:
        parsed = parsed.withColumn("_word_key", F.col("word"))
    shared = parsed.groupBy("_word_key").agg(F.count(F.lit(1)).alias("stores_with_word"))
    return parsed.join(shared, "_word_key", "left").select(
        F.col("storenr").alias("store_number"),
        title_case("name").alias("store_name"),
        title_case("word").alias("store_area_name"),
        title_case("rest").alias("store_area_description"),
        label_flag(F.col("stores_with_word") > 1, "Shared Area", "Not Shared").alias("store_shared_area"),
        label_flag(F.col("inmall") == 1, "In Mall", "Outside Mall").alias("store_placement"),
    )


# -------------------------------------------------------------------- dates

def date_staging(calendar: DataFrame, epoch: str = "1900-01-01") -> DataFrame:
    """Calendar rows with headers cleaned and the three day numbers as dates.

    Every row is kept, repeats included.
    """
    cleaned = calendar.toDF(*[c.strip().replace(" ", "_") for c in calendar.columns])
    return cleaned.select(
        *[
            (day_serial_to_date(c, epoch) if c in schemas.CALENDAR_DATE_COLUMNS else F.col(c)).alias(c)
            for c in schemas.DATE_DIM.fieldNames()
        ]
    )


# ----------------------------------------------------------------- vouchers

def voucher_staging(spark: SparkSession, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Every combination of the four voucher labels except the unknown one.

    The domains are fixed (2 x 5 x 2 x 2), so the result has 39 rows; it is
    generated by exploding literal arrays, without a join.
    """
    providers = (NOT_APPLICABLE, provider)
    df = spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in VOUCHER_USED])).alias("voucher_used"))
    for name, values in (
        ("voucher_discount_range", VOUCHER_RANGES),
        ("external_voucher_provider", providers),
        ("part_of_promotion", VOUCHER_PROMOTION),
    ):
        df = df.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
    unknown = schemas.UNKNOWN_VOUCHER[1:]
    is_unknown = None
    for a, v in zip(schemas.VOUCHER_ATTRIBUTES, unknown):
        c = F.col(a) == v
        is_unknown = c if is_unknown is None else is_unknown & c
    return df.where(~is_unknown)


def voucher_dimension(spark: SparkSession, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The full voucher dimension: key 0 for the unknown combination and keys
    1 to 39 in ascending binary order of the four labels. Bounded at 40 rows."""
    seed = spark.createDataFrame([schemas.UNKNOWN_VOUCHER], schemas.VOUCHER_DIM)
    labels = list(schemas.VOUCHER_ATTRIBUTES)
    keyed = voucher_staging(spark, provider).withColumn(
        "voucher_key", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*labels)).cast("bigint"))
    return seed.unionByName(keyed.select(*schemas.VOUCHER_DIM.fieldNames()))


# -------------------------------------------------------------------- sales

GRAIN_PREFIX = "grain_"
SALES_GRAIN = ("orderdate", "orderid", "storenr", "sku", "productname", "email")
LINE_COLUMNS = (
    "orderid", "storenr", "sku", "productname", "quantity",
    "moneynetpriceperunit", "moneyoriginalprice", "moneydiscount",
)


def sales_lines(
    items: DataFrame, orders: DataFrame, provider: str = DEFAULT_PROVIDER, also: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines with their order's time and e-mail (inner join; repeated
    orders repeat their lines). ``also`` names more order columns to take along.

    Vouchers are classified before the join, which then sends two flags with
    each line instead of the voucher's texts.
    """
    external, internal = classify_promotion("vouchercode", "vouchername", "voucherid", provider)
    lines = items.select(*LINE_COLUMNS, external.alias("external"), internal.alias("internal"))
    return join_order_lines(lines, orders.select(*ORDER_KEY, "orderdate", "email", *also))


def sales_line_aggregates(lines: DataFrame, weighted_net_price: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Per raw grain: quantity, sums of net and discount, highest list price,
    and whether any line is external or internal promotion.

    Every measure is a sum or a maximum, so the aggregate also runs
    incrementally on a stream. The grain contains the join key, so after
    the join Spark reuses its hash partitioning and adds no shuffle. ``also``
    names columns that depend on the grain and are kept.
    """
    if weighted_net_price:
        net_sum = F.sum(F.col("quantity") * F.col("moneynetpriceperunit"))
    else:
        net_sum = F.sum("moneynetpriceperunit")
    return lines.groupBy(*SALES_GRAIN, *also).agg(
        F.sum("quantity").alias("q"),
        net_sum.alias("net_sum"),
        F.sum("moneydiscount").alias("discount_sum"),
        F.max("moneyoriginalprice").alias("price"),
        any_flag(F.col("external")).alias("external"),
        any_flag(F.col("internal")).alias("internal"),
    )


def finish_sales_staging(
    g: DataFrame,
    provider: str = DEFAULT_PROVIDER,
    tz: str = "UTC",
    money_scale: int = 0,
    contiguous_bands: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Staging columns from the per-grain aggregates.

    Net and discount are per-unit sums divided by the quantity; the discount
    percentage is computed before NULL measures become 0; extended amounts
    use unrounded values and every money column is rounded (half away from
    zero) last. ``keep`` passes aggregate columns through, prefixed ``grain_``.
    """
    qd = F.when(F.col("q") != 0, F.col("q")).cast("decimal(20,0)")
    net = F.try_divide(F.col("net_sum"), qd)
    discount = F.try_divide(F.col("discount_sum"), qd)
    price = F.col("price")
    # Narrow the per-unit net so the exact division keeps 16 decimals.
    pct = F.lit(100) * (F.lit(1) - F.try_divide(net.cast("decimal(32,14)"), F.when(price != 0, price)))
    zero = F.lit(0).cast("decimal(18,4)")
    measured = g.select(
        "*",
        F.coalesce(net, zero).alias("net0"),
        F.coalesce(discount, zero).alias("discount0"),
        F.coalesce(price, zero).alias("price0"),
        F.coalesce(pct, F.lit(0)).alias("pct0"),
    )
    qty = F.col("q")
    ext_discount = qty * F.col("discount0")
    ext_sales = qty * F.col("price0")
    local = epoch_to_local("orderdate", tz)
    used = (F.col("external") == 1) | (F.col("internal") == 1)
    return measured.select(
        date_key(local).alias("date_key"),
        title_case("sku").alias("sku"),
        F.col("storenr").alias("store_number"),
        F.coalesce(lower_email("email"), F.lit(NOT_PROVIDED)).alias("customer_email"),
        band_discount(F.col("pct0"), contiguous_bands).alias("voucher_discount_range"),
        label_flag(used, "Yes", "No").alias("voucher_used"),
        label_flag(F.col("internal") == 1, "Internal Promotion", NOT_APPLICABLE).alias("part_of_promotion"),
        label_flag(F.col("external") == 1, provider, NOT_APPLICABLE).alias("external_voucher_provider"),
        composite_id("orderid", "storenr").alias("order_id"),
        time_of_day(local).alias("time_of_day"),
        qty.cast("int").alias("sales_quantity"),
        round_money("price0", money_scale).alias("unit_price"),
        round_money("discount0", money_scale).alias("discount_amount"),
        round_money("net0", money_scale).alias("net_unit_price"),
        round_money(ext_discount, money_scale).alias("extended_discount_amount"),
        round_money(ext_sales, money_scale).alias("extended_sales_amount"),
        round_money(ext_sales - ext_discount, money_scale).alias("total_sales"),
        *[F.col(c).alias(GRAIN_PREFIX + c) for c in keep],
    )


def sales_staging(
    items: DataFrame,
    orders: DataFrame,
    provider: str = DEFAULT_PROVIDER,
    tz: str = "UTC",
    money_scale: int = 0,
    weighted_net_price: bool = False,
    contiguous_bands: bool = False,
) -> DataFrame:
    """Sales staging: lines joined to orders, one row per raw grain.

    The grain is (order time, order number, store, raw SKU, raw product
    name, raw e-mail), NULLs equal. See ``sales_line_aggregates`` and
    ``finish_sales_staging`` for the measures.
    """
    g = sales_line_aggregates(sales_lines(items, orders, provider), weighted_net_price)
    return finish_sales_staging(g, provider, tz, money_scale, contiguous_bands)


# ------------------------------------------------------- jobs over a folder

def run_customer_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return customer_staging(t.shop_orders, t.wh_customer)


def run_product_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return product_staging(t.order_items, t.shop_orders)


def run_store_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_staging(SourceTables(spark, source_dir).stores)


def run_date_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_staging(SourceTables(spark, source_dir).calendar_days)


def run_sales_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sales_staging(t.order_items, t.shop_orders)


def run_customer_counts_incremental(
    spark: SparkSession, source_dir: str, since: str = "2024-07-01"
) -> DataFrame:
    """Customer staging over only the orders since the previous load, so the
    stored count of the current version is added to new orders only."""
    t = SourceTables(spark, source_dir)
    batch = t.shop_orders.where(F.col("orderdate") >= epoch_seconds(since))
    return customer_staging(batch, t.wh_customer).select(
        "customer_email", "customer_number_of_orders", "customer_recurring", "customer_number_of_orders_group"
    )


# ------------------------------------------ reference SQL (DuckDB dialect)
# Independent statements of what the builders return, over tables
# registered under their own names; the tests compare both.

def initcap_sql(expr: str) -> str:
    """DuckDB expression for title case of ``expr``."""
    return (
        f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


CUSTOMER_STAGING_SQL = f"""
WITH per_email AS (
  SELECT lower(email) AS customer_email,
         max({initcap_sql('namefirst')}) AS first,
         max({initcap_sql('namelast')}) AS last,
         count(DISTINCT (orderid, storenr)) AS n
  FROM shop_orders WHERE email IS NOT NULL GROUP BY 1
), counted AS (
  SELECT p.*, CAST(p.n + coalesce(c.customer_number_of_orders, 0) AS INTEGER) AS total
  FROM per_email p LEFT JOIN wh_customer c
    ON c.customer_email = p.customer_email AND c.current_row_indicator = 'Current'
)
SELECT coalesce(first, 'Not Provided') AS customer_first_name,
       coalesce(last, 'Not Provided') AS customer_last_name,
       customer_email,
       'Registered Customer' AS customer_registered,
       CASE WHEN total > 1 THEN 'Recurring Customer' ELSE 'Not Recurring Customer' END AS customer_recurring,
       total AS customer_number_of_orders,
       CASE WHEN total BETWEEN 1 AND 5 THEN '1-5 Orders' WHEN total BETWEEN 6 AND 10 THEN '6-10 Orders'
            WHEN total > 10 THEN 'More than 10 Orders' ELSE 'Not Applicable' END AS customer_number_of_orders_group,
       'Active' AS customer_active
FROM counted
"""

PRODUCT_STAGING_SQL = f"""
WITH lines AS (
  SELECT {initcap_sql('i.sku')} AS sku, i.productname, o.orderdate
  FROM order_items i JOIN shop_orders o USING (orderid, storenr)
  WHERE i.sku IS NOT NULL
), ranked AS (
  SELECT sku, productname,
         row_number() OVER (PARTITION BY sku ORDER BY productname IS NULL, orderdate DESC, productname) AS rn
  FROM lines
)
SELECT sku, coalesce(productname, 'Not Applicable') AS product_name FROM ranked WHERE rn = 1
"""

STORE_STAGING_SQL = f"""
WITH one AS (
  SELECT storenr, area, inmall,
         row_number() OVER (PARTITION BY storenr ORDER BY area ASC NULLS LAST, inmall ASC NULLS LAST) AS rn
  FROM stores
), kept AS (
  SELECT storenr, inmall, split_part(area, '-', 1) AS name FROM one WHERE rn = 1 AND area IS NOT NULL
), parsed AS (
  SELECT storenr, inmall, name,
         CASE WHEN strpos(name, ' ') > 0 THEN name[1:strpos(name, ' ') - 1] ELSE name END AS word,
         CASE WHEN strpos(name, ' ') > 0 THEN name[strpos(name, ' ') + 1:] ELSE 'Not Applicable' END AS rest
  FROM kept
)
SELECT storenr AS store_number,
       {initcap_sql('name')} AS store_name,
       {initcap_sql('word')} AS store_area_name,
       {initcap_sql('rest')} AS store_area_description,
       CASE WHEN count(*) OVER (PARTITION BY word) > 1 THEN 'Shared Area' ELSE 'Not Shared' END AS store_shared_area,
       CASE WHEN inmall = 1 THEN 'In Mall' ELSE 'Outside Mall' END AS store_placement
FROM parsed
"""


def _in_band(lo: int, hi: int) -> str:
    # 100 * (1 - (n / q) / p) within [lo, hi], compared without division.
    qp = "(q * p)"
    ge = f"(CASE WHEN {qp} > 0 THEN 100 * n <= (100 - {lo}) * {qp} ELSE 100 * n >= (100 - {lo}) * {qp} END)"
    le = f"(CASE WHEN {qp} > 0 THEN 100 * n >= (100 - {hi}) * {qp} ELSE 100 * n <= (100 - {hi}) * {qp} END)"
    return f"({ge} AND {le})"


SALES_STAGING_SQL = f"""
WITH lines AS (
  SELECT i.*, o.orderdate, o.email FROM order_items i JOIN shop_orders o USING (orderid, storenr)
), g AS (
  SELECT orderdate, orderid, storenr, sku, productname, email,
         sum(quantity) AS q,
         sum(moneynetpriceperunit) AS n,
         sum(moneydiscount) AS d,
         max(moneyoriginalprice) AS p,
         max(CASE WHEN vouchercode = 'Partner' THEN 1 ELSE 0 END) AS ext,
         max(CASE WHEN vouchercode = 'Partner' THEN 0
                  WHEN vouchername IS NOT NULL OR vouchercode IS NOT NULL OR coalesce(voucherid <> 0, false) THEN 1
                  ELSE 0 END) AS intl
  FROM lines GROUP BY ALL
), m AS (
  SELECT *,
         CASE WHEN q <> 0 AND n IS NOT NULL THEN CAST(n AS DECIMAL(38, 10)) / q ELSE 0 END AS net0,
         CASE WHEN q <> 0 AND d IS NOT NULL THEN CAST(d AS DECIMAL(38, 10)) / q ELSE 0 END AS disc0,
         coalesce(p, 0) AS price0,
         CASE WHEN q = 0 OR n IS NULL OR p IS NULL OR p = 0 THEN 'Not Applicable'
              WHEN {_in_band(1, 10)} THEN '1-10 %'
              WHEN {_in_band(11, 25)} THEN '11-25 %'
              WHEN {_in_band(26, 50)} THEN '26-50 %'
              WHEN {_in_band(51, 100)} THEN '51-100 %'
              ELSE 'Not Applicable' END AS band
  FROM g
)
SELECT CAST(strftime(make_timestamp(orderdate * 1000000), '%Y%m%d') AS INTEGER) AS date_key,
       {initcap_sql('sku')} AS sku,
       storenr AS store_number,
       coalesce(lower(email), 'Not Provided') AS customer_email,
       band AS voucher_discount_range,
       CASE WHEN ext = 1 OR intl = 1 THEN 'Yes' ELSE 'No' END AS voucher_used,
       CASE WHEN intl = 1 THEN 'Internal Promotion' ELSE 'Not Applicable' END AS part_of_promotion,
       CASE WHEN ext = 1 THEN 'Partner' ELSE 'Not Applicable' END AS external_voucher_provider,
       CAST(orderid AS VARCHAR) || '-' || CAST(storenr AS VARCHAR) AS order_id,
       strftime(make_timestamp(orderdate * 1000000), '%H:%M:%S') AS time_of_day,
       CAST(q AS INTEGER) AS sales_quantity,
       CAST(round(price0, 0) AS DECIMAL(18, 0)) AS unit_price,
       CAST(round(CAST(disc0 AS DECIMAL(38, 10)), 0) AS DECIMAL(18, 0)) AS discount_amount,
       CAST(round(CAST(net0 AS DECIMAL(38, 10)), 0) AS DECIMAL(18, 0)) AS net_unit_price,
       CAST(round(CAST(q * disc0 AS DECIMAL(38, 10)), 0) AS DECIMAL(18, 0)) AS extended_discount_amount,
       CAST(round(q * price0, 0) AS DECIMAL(18, 0)) AS extended_sales_amount,
       CAST(round(CAST(q * price0 - q * disc0 AS DECIMAL(38, 10)), 0) AS DECIMAL(18, 0)) AS total_sales
FROM m
"""

# Cents, net prices weighted by quantity, and bands that meet.
SALES_STAGING_EXACT_SQL = (
    SALES_STAGING_SQL.replace("sum(moneynetpriceperunit)", "sum(quantity * moneynetpriceperunit)")
    .replace(", 0) AS DECIMAL(18, 0))", ", 2) AS DECIMAL(18, 2))")
    .replace(_in_band(11, 25), _in_band(10, 25))
    .replace(_in_band(26, 50), _in_band(25, 50))
    .replace(_in_band(51, 100), _in_band(50, 100))
)

DATE_STAGING_SQL = """
SELECT date_key, DATE '1900-01-01' + full_date AS full_date, day_of_week, day_num_in_month, day_num_overall,
       day_name, day_abbrev, weekday_flag, week_num_in_year, week_num_overall,
       DATE '1900-01-01' + week_begin_date AS week_begin_date, week_begin_date_key, month, month_num_overall,
       month_name, month_abbrev, quarter, year, yearmo, fiscal_month, fiscal_quarter, fiscal_year,
       last_day_in_month_flag, DATE '1900-01-01' + same_day_year_ago AS same_day_year_ago
FROM calendar_days
"""

CUSTOMER_COUNTS_INCREMENTAL_SQL = CUSTOMER_STAGING_SQL.replace(
    "FROM shop_orders WHERE email IS NOT NULL",
    "FROM shop_orders WHERE email IS NOT NULL AND orderdate >= epoch(TIMESTAMP '2024-07-01')",
)
