"""Sales fact: staging validation, key resolution and the order-level sync."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.operators.constraints import conform_schema
from dimsmith.functions import composite_id, date_key, epoch_seconds, epoch_to_local, lower_email, title_case
from dimsmith.operators.joins import lookup_junk_key, lookup_key_or_default, lookup_key_required, lookup_version_at
from dimsmith.operators.merge import MergeError, MergeResult, merge_fact_snapshot
from dimsmith.plans import dimensions as dims
from dimsmith.plans import staging as stg
from dimsmith.session import materialize, run_concurrently
from dimsmith.sources.tables import SourceTables

FACT_MATCH = ("order_id", "date_key")
REQUIRED_FACT_KEYS = ("store_key", "voucher_key")


class ValidationError(MergeError):
    """Staged rows break the declared warehouse types."""


def validate_staging(staging: DataFrame, nullable: tuple[str, ...] = schemas.SALES_STAGING_NULLABLE,
                     max_length: int = schemas.MAX_TEXT_LENGTH) -> DataFrame:
    """One row per staging column: NULL count, over-long text count and
    violations against the declared sales staging types, from a single
    aggregate pass."""
    return conform_schema(staging, schemas.SALES_STAGING, nullable, max_length)[1]


def assert_valid(report: DataFrame) -> None:
    """Raise ``ValidationError`` when the validation report has violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise ValidationError("staging violates declared types: " + ", ".join(
            f"{r['column_name']} ({r['violations']})" for r in bad))


def sales_fact_rows(
    staging: DataFrame,
    product_dim: DataFrame,
    store_dim: DataFrame,
    customer_dim: DataFrame,
    voucher_dim: DataFrame,
) -> DataFrame:
    """Swap natural keys for surrogate keys.

    Product by exact SKU (0 on a miss or NULL), store by number whatever its
    status (NULL on a miss), customer by e-mail among current versions (0 on
    a miss: the version current at load time), voucher on all four labels.
    """
    current = customer_dim.where(F.col("current_row_indicator") == "Current")
    rows = _other_keys(staging, product_dim, store_dim, voucher_dim)
    rows = lookup_key_or_default(rows, current, "customer_email", "customer_key")
    return rows.select(*schemas.SALES_FACT.fieldNames())


def _other_keys(rows: DataFrame, product_dim: DataFrame, store_dim: DataFrame, voucher_dim: DataFrame) -> DataFrame:
    """All keys but the customer's. The smallest dimensions come first: they
    need no shuffle, and later ones no longer carry their labels."""
    return lookup_key_or_default(_small_keys(rows, store_dim, voucher_dim), product_dim, "sku", "product_key")


def _small_keys(rows: DataFrame, store_dim: DataFrame, voucher_dim: DataFrame) -> DataFrame:
    rows = lookup_junk_key(rows, voucher_dim, list(schemas.VOUCHER_ATTRIBUTES), "voucher_key")
    return lookup_key_required(rows, store_dim, "store_number", "store_key")


def sync_sales_fact(
    target: DataFrame, fact_rows: DataFrame, delete_missing: bool = True, staged: DataFrame | None = None,
) -> MergeResult:
    """Order-level sync on (order_id, date_key); fails on NULL store or voucher
    keys. With ``staged``, the keys of all orders of the batch, ``fact_rows``
    need only hold the orders that ``target`` lacks."""
    return merge_fact_snapshot(
        target.select(*schemas.SALES_FACT.fieldNames()),
        fact_rows,
        FACT_MATCH,
        delete_missing=delete_missing,
        required=REQUIRED_FACT_KEYS,
        staged=staged,
    )


@dataclass
class DimensionSet:
    product: DataFrame
    store: DataFrame
    customer: DataFrame
    voucher: DataFrame


def merged_dimensions(t: SourceTables, load_date: str, provider: str = stg.DEFAULT_PROVIDER) -> DimensionSet:
    """The dimensions a dimension load with ``load_date`` produces from ``t``.

    The staging inputs that scan the large order tables are computed once
    and kept in the checkpoint folder, and so are the merged dimensions: their
    stored size tells Spark which of them to broadcast, so that the sales need
    no shuffle to look those up.
    """
    spark = t.spark
    staged = run_concurrently({
        "product": lambda: materialize(stg.product_staging(t.order_items, t.shop_orders)),
        "customer": lambda: materialize(stg.customer_staging(t.shop_orders, t.wh_customer)),
    })
    merged = run_concurrently({
        "product": lambda: materialize(dims.merge_products(t.wh_product, staged["product"], check_unique=False).table),
        "store": lambda: materialize(dims.merge_stores(t.wh_store, stg.store_staging(t.stores), check_unique=False).table),
        "customer": lambda: materialize(dims.merge_customers(t.wh_customer, staged["customer"], load_date).table),
    })
    return DimensionSet(
        product=merged["product"],
        store=merged["store"],
        customer=merged["customer"],
        voucher=stg.voucher_dimension(spark, provider),
    )


def customers_of_orders(orders: DataFrame, customer_dim: DataFrame, at_order_time: bool = False) -> DataFrame:
    """Orders with ``customers``, the keys of all current versions of their
    e-mail, or of those valid on the day of the order; NULL where none is."""
    asked = orders.select(
        *stg.ORDER_KEY, "orderdate", "email",
        F.coalesce(lower_email("email"), F.lit(stg.NOT_PROVIDED)).alias("customer_email"),
        F.to_date(epoch_to_local("orderdate")).alias("_day"))
    on = ["customer_email"]
    if at_order_time:
        on.append("_day")
        versions = lookup_version_at(asked.select(*on).distinct(), customer_dim, *on, "customer_key", default=0)
    else:
        versions = customer_dim.where(F.col("current_row_indicator") == "Current")
    keys = F.collect_list(F.coalesce("customer_key", F.lit(0).cast("bigint")))
    return lookup_key_required(asked, versions.groupBy(*on).agg(F.sort_array(keys).alias("customers")), on, "customers")


def order_fact_rows(
    items: DataFrame, orders: DataFrame, d: DimensionSet, provider: str = stg.DEFAULT_PROVIDER,
    weighted_net_price: bool = False, at_order_time: bool = False, **measures,
) -> DataFrame:
    """The rows that ``sales_fact_rows`` gives for the sales staging of ``items``
    and ``orders``; ``measures`` go to ``finish_sales_staging``. With
    ``at_order_time`` each sale names the customer version that was valid on
    the day of its order (0 where none was).

    Customers are looked up for each order, before its lines are joined, and
    products before the measures are worked out: so each line is sent twice,
    and without texts that follow from its numbers.
    """
    also = ("customers",)
    known = customers_of_orders(orders, d.customer, at_order_time)
    g = stg.sales_line_aggregates(stg.sales_lines(items, known, provider, also), weighted_net_price, also)
    g = g.withColumn("customer_key", F.explode(F.coalesce("customers", F.array(F.lit(0).cast("bigint")))))
    g = lookup_key_or_default(g.withColumn("_sku", title_case("sku")), d.product, "_sku", "product_key", dim_on="sku")
    keys = ("product_key", "customer_key")
    rows = stg.finish_sales_staging(g, provider, keep=keys, **measures)
    rows = rows.withColumnsRenamed({stg.GRAIN_PREFIX + k: k for k in keys})
    return _small_keys(rows, d.store, d.voucher).select(*schemas.SALES_FACT.fieldNames())


def with_fact_match(orders: DataFrame) -> DataFrame:
    """Orders with the columns by which the fact knows them."""
    return orders.select(
        "*", composite_id("orderid", "storenr").alias("order_id"), date_key(epoch_to_local("orderdate")).alias("date_key"))


def orders_with_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct fact keys of the orders that give fact rows."""
    sold = orders.join(items.select(*stg.ORDER_KEY).distinct(), list(stg.ORDER_KEY), "left_semi")
    return with_fact_match(sold).select(*FACT_MATCH).distinct()


def resolved_fact_rows(t: SourceTables, load_date: str = dims.DEFAULT_LOAD_DATE, provider: str = stg.DEFAULT_PROVIDER,
                       since: str | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """Fact rows of all orders, or of those from ``since`` (midnight UTC) on,
    without the orders of the fact ``loaded``."""
    d = merged_dimensions(t, load_date, provider)
    orders = t.shop_orders if since is None else t.shop_orders.where(F.col("orderdate") >= epoch_seconds(since))
    if loaded is not None:
        match = list(FACT_MATCH)
        orders = with_fact_match(orders).join(loaded.select(*match).distinct(), match, "left_anti")
    return order_fact_rows(t.order_items, orders, d, provider=provider)


def exact_fact_rows(t: SourceTables, load_date: str = dims.DEFAULT_LOAD_DATE) -> DataFrame:
    """Fact rows with cents, net prices weighted by quantity, and discount
    bands without gaps between them."""
    d = merged_dimensions(t, load_date)
    return order_fact_rows(
        t.order_items, t.shop_orders, d, money_scale=2, weighted_net_price=True, contiguous_bands=True)


# ------------------------------------------------------- jobs over a folder

def run_sales_fact_exact_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_fact_rows(SourceTables(spark, source_dir))


def run_validate_staging_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return validate_staging(stg.sales_staging(t.order_items, t.shop_orders))


def run_sales_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolved_fact_rows(SourceTables(spark, source_dir))


def run_fact_rows_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return order_fact_rows(t.order_items, t.shop_orders, merged_dimensions(t, dims.DEFAULT_LOAD_DATE), at_order_time=True)


def run_sync_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    staged = materialize(orders_with_lines(t.order_items, t.shop_orders))
    added = materialize(resolved_fact_rows(t, loaded=t.wh_sales_fact))
    return sync_sales_fact(t.wh_sales_fact, added, staged=staged).table


def run_sync_sales_fact_incremental(spark: SparkSession, source_dir: str, since: str = "2024-07-01") -> DataFrame:
    """Add the orders dated since the previous load; delete nothing."""
    t = SourceTables(spark, source_dir)
    batch = materialize(resolved_fact_rows(t, since=since, loaded=t.wh_sales_fact))
    return sync_sales_fact(t.wh_sales_fact, batch, delete_missing=False).table


# ------------------------------------------ reference SQL (DuckDB dialect)

VOUCHER_DIMENSION_SQL = """
SELECT CAST(0 AS BIGINT) AS voucher_key, 'No' AS voucher_used, 'Not Applicable' AS voucher_discount_range,
       'Not Applicable' AS external_voucher_provider, 'Not Applicable' AS part_of_promotion
UNION ALL
SELECT row_number() OVER (ORDER BY u, r, p, pr), u, r, p, pr
FROM (VALUES ('No'), ('Yes')) a(u),
     (VALUES ('Not Applicable'), ('1-10 %'), ('11-25 %'), ('26-50 %'), ('51-100 %')) b(r),
     (VALUES ('Not Applicable'), ('Partner')) c(p),
     (VALUES ('Not Applicable'), ('Internal Promotion')) d(pr)
WHERE NOT (u = 'No' AND r = 'Not Applicable' AND p = 'Not Applicable' AND pr = 'Not Applicable')
"""

_FACT_COLUMNS = (
    "date_key, product_key, store_key, customer_key, voucher_key, order_id, time_of_day, sales_quantity, "
    "unit_price, discount_amount, net_unit_price, extended_discount_amount, extended_sales_amount, total_sales"
)

SALES_FACT_ROWS_SQL = f"""
WITH s AS ({stg.SALES_STAGING_SQL}),
p AS ({dims.MERGE_PRODUCTS_SCD1_SQL}),
st AS ({dims.MERGE_STORES_SOFT_DELETE_SQL}),
c AS (SELECT * FROM ({dims.MERGE_CUSTOMER_SCD2_SQL}) WHERE current_row_indicator = 'Current'),
v AS ({VOUCHER_DIMENSION_SQL})
SELECT s.date_key, coalesce(p.product_key, 0) AS product_key, st.store_key, coalesce(c.customer_key, 0) AS customer_key,
       v.voucher_key, s.order_id, s.time_of_day, s.sales_quantity, s.unit_price, s.discount_amount, s.net_unit_price,
       s.extended_discount_amount, s.extended_sales_amount, s.total_sales
FROM s
LEFT JOIN p ON p.sku = s.sku
LEFT JOIN st ON st.store_number = s.store_number
LEFT JOIN c ON c.customer_email = s.customer_email
LEFT JOIN v ON v.voucher_used = s.voucher_used AND v.voucher_discount_range = s.voucher_discount_range
            AND v.external_voucher_provider = s.external_voucher_provider AND v.part_of_promotion = s.part_of_promotion
"""

SALES_FACT_EXACT_AMOUNTS_SQL = SALES_FACT_ROWS_SQL.replace(stg.SALES_STAGING_SQL, stg.SALES_STAGING_EXACT_SQL)

FACT_ROWS_AT_ORDER_TIME_SQL = SALES_FACT_ROWS_SQL.replace(" WHERE current_row_indicator = 'Current'", "").replace(
    "LEFT JOIN c ON c.customer_email = s.customer_email",
    "LEFT JOIN c ON c.customer_email = s.customer_email"
    " AND CAST(strptime(CAST(s.date_key AS VARCHAR), '%Y%m%d') AS DATE) >= c.row_effective_date"
    " AND CAST(strptime(CAST(s.date_key AS VARCHAR), '%Y%m%d') AS DATE) < c.row_expiration_date",
)

SYNC_SALES_FACT_SQL = f"""
WITH src AS ({SALES_FACT_ROWS_SQL})
SELECT {_FACT_COLUMNS} FROM wh_sales_fact t
WHERE (t.order_id, t.date_key) IN (SELECT (order_id, date_key) FROM src)
UNION ALL
SELECT {_FACT_COLUMNS} FROM src
WHERE (src.order_id, src.date_key) NOT IN (SELECT (order_id, date_key) FROM wh_sales_fact)
"""

SYNC_SALES_FACT_INCREMENTAL_SQL = f"""
WITH src AS (SELECT * FROM ({SALES_FACT_ROWS_SQL}) WHERE date_key >= 20240701)
SELECT {_FACT_COLUMNS} FROM wh_sales_fact
UNION ALL
SELECT {_FACT_COLUMNS} FROM src
WHERE (src.order_id, src.date_key) NOT IN (SELECT (order_id, date_key) FROM wh_sales_fact)
"""

VALIDATE_STAGING_CONSTRAINTS_SQL = f"""
WITH s AS ({stg.SALES_STAGING_SQL})
SELECT column_name, null_count, overlong_count,
       overlong_count + CASE WHEN column_name = 'sku' THEN 0 ELSE null_count END AS violations
FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE length(\"{f.name}\") > 100)" if f.dataType.typeName() == "string" else "0")
    + " AS overlong_count FROM s"
    for f in schemas.SALES_STAGING.fields
) + "\n)\n"
