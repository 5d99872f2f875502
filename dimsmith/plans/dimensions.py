"""Dimension merges of the retail star, bound to its tables and columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.operators.merge import (
    MergeResult,
    merge_changes,
    merge_insert_only,
    merge_junk_dimension,
    merge_scd1,
    merge_scd1_soft_delete,
    merge_scd2,
)
from dimsmith.plans import staging as stg
from dimsmith.session import materialize
from dimsmith.sources.tables import SourceTables

# Load date of the packaged jobs, which replay the load after the one that
# left the stored warehouse state.
DEFAULT_LOAD_DATE = "2025-01-01"

CUSTOMER_TRACKED = (
    "customer_first_name", "customer_last_name", "customer_registered", "customer_recurring",
    "customer_number_of_orders", "customer_number_of_orders_group", "customer_active",
)


def merge_customers(
    target: DataFrame,
    staging: DataFrame,
    load_date: dt.date | str,
    high_water: int | None = None,
    protect_unknown: bool = False,
    tracked: tuple[str, ...] | None = None,
    check_unique: bool = True,
    update_in_place: bool = False,
    flag_missing: bool = True,
) -> MergeResult:
    """Type 2 customer merge on the exact e-mail (see ``merge_scd2``).
    ``check_unique=False`` skips the duplicate check for staging built by
    ``customer_staging``, which is unique by construction."""
    protect = (F.col("t_customer_key") == 0) if protect_unknown else None
    return merge_scd2(
        target.select(*schemas.CUSTOMER_DIM.fieldNames()),
        staging,
        key="customer_email",
        surrogate="customer_key",
        load_date=load_date,
        tracked=tracked,
        high_water=high_water,
        protect=protect,
        check_unique=check_unique,
        update_in_place=update_in_place,
        flag_missing=flag_missing,
    )


def merge_products(
    target: DataFrame,
    staging: DataFrame,
    high_water: int | None = None,
    protect_unknown: bool = False,
    check_unique: bool = True,
    delete_missing: bool = True,
) -> MergeResult:
    """Type 1 product merge on the exact SKU; absent SKUs are deleted unless
    ``delete_missing`` is off."""
    protect = (F.col("t_product_key") == 0) if protect_unknown else None
    return merge_scd1(
        target.select(*schemas.PRODUCT_DIM.fieldNames()),
        staging.select("sku", "product_name"),
        key="sku",
        update=["product_name"],
        surrogate="product_key",
        high_water=high_water,
        delete_missing=delete_missing,
        protect=protect,
        check_unique=check_unique,
    )


def merge_stores(
    target: DataFrame,
    staging: DataFrame,
    high_water: int | None = None,
    reactivate: bool = False,
    update: tuple[str, ...] = ("store_shared_area",),
    check_unique: bool = True,
    protect_unknown: bool = False,
) -> MergeResult:
    """Store merge: only ``update`` columns change, absent stores are marked
    ``Out Of Operation``, new stores start ``In Operation``."""
    return merge_scd1_soft_delete(
        target.select(*schemas.STORE_DIM.fieldNames()),
        staging.select(*schemas.STORE_STAGING.fieldNames()),
        key="store_number",
        update=list(update),
        surrogate="store_key",
        status="store_in_operation",
        active="In Operation",
        inactive="Out Of Operation",
        high_water=high_water,
        reactivate=reactivate,
        check_unique=check_unique,
        protect=(F.col("t_store_key") == 0) if protect_unknown else None,
    )


def merge_dates(target: DataFrame, staging: DataFrame) -> MergeResult:
    """Insert-only date merge on ``date_key``."""
    cols = schemas.DATE_DIM.fieldNames()
    return merge_insert_only(target.select(*cols), staging.select(*cols), "date_key")


def merge_vouchers(target: DataFrame, staging: DataFrame, high_water: int | None = None) -> MergeResult:
    """Junk-dimension merge on all four voucher labels."""
    return merge_junk_dimension(
        target.select(*schemas.VOUCHER_DIM.fieldNames()),
        staging,
        list(schemas.VOUCHER_ATTRIBUTES),
        "voucher_key",
        high_water,
    )


def product_change_actions(target: DataFrame, staging: DataFrame) -> DataFrame:
    """The product merge as a reviewable change list (INSERT/UPDATE/DELETE)."""
    ch = merge_changes(target.select(*schemas.PRODUCT_DIM.fieldNames()), staging.select("sku", "product_name"), ["sku"])
    return ch.select(
        "action",
        F.col("t_product_key").alias("product_key"),
        F.coalesce("s_sku", "t_sku").alias("sku"),
        F.col("s_product_name").alias("source_product_name"),
        F.col("t_product_name").alias("target_product_name"),
    )


def customer_change_actions(target: DataFrame, staging: DataFrame) -> DataFrame:
    """What the type 2 customer merge will do to each row, before it runs.

    One row per stored version and per newly staged e-mail: ``INSERT`` (a
    new customer), ``EXPIRE`` (a current version replaced by a successor),
    ``KEEP`` (an expired version of a staged customer) or ``INACTIVATE``
    (every version of a customer no longer staged), with the stored and
    staged order counts side by side.
    """
    ch = merge_changes(
        target.select("customer_key", "customer_email", "customer_number_of_orders", "current_row_indicator"),
        staging.select("customer_email", "customer_number_of_orders"),
        ["customer_email"],
    )
    action = (
        F.when(F.col("action") == "INSERT", "INSERT")
        .when(F.col("action") == "DELETE", "INACTIVATE")
        .when(F.col("t_current_row_indicator") == "Current", "EXPIRE")
        .otherwise("KEEP")
    )
    return ch.select(
        action.alias("action"),
        F.col("t_customer_key").alias("customer_key"),
        F.coalesce("s_customer_email", "t_customer_email").alias("customer_email"),
        F.col("t_customer_number_of_orders").alias("stored_orders"),
        F.col("s_customer_number_of_orders").alias("staged_orders"),
    )


def empty_date_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.DATE_DIM)


def seeded_voucher_dimension(spark: SparkSession) -> DataFrame:
    """A voucher dimension holding only the unknown member."""
    return spark.createDataFrame([schemas.UNKNOWN_VOUCHER], schemas.VOUCHER_DIM)


def seeded_customer_dimension(spark: SparkSession) -> DataFrame:
    """A customer dimension holding only the unknown member (key 0)."""
    row = (
        0, "Not Provided", "Not Provided", "Not Provided", "Unregistered Customer", "Not Applicable", 0,
        "Not Applicable", "Not Applicable", dt.date(1753, 1, 1), dt.date(9999, 12, 31), "Current",
    )
    return spark.createDataFrame([row], schemas.CUSTOMER_DIM)


# ------------------------------------------------------- jobs over a folder

def run_merge_customer_scd2(spark: SparkSession, source_dir: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    t = SourceTables(spark, source_dir)
    staged = materialize(stg.customer_staging(t.shop_orders, t.wh_customer))
    return merge_customers(t.wh_customer, staged, load_date).table


def run_merge_products_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    staged = materialize(stg.product_staging(t.order_items, t.shop_orders))
    return merge_products(t.wh_product, staged, check_unique=False).table


def run_merge_stores_soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return merge_stores(t.wh_store, materialize(stg.store_staging(t.stores)), check_unique=False).table


def run_merge_change_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return product_change_actions(t.wh_product, stg.product_staging(t.order_items, t.shop_orders))


def run_customer_change_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return customer_change_actions(t.wh_customer, stg.customer_staging(t.shop_orders, t.wh_customer))


def run_assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys for e-mails the customer dimension has never seen."""
    from dimsmith.functions import lower_email
    from dimsmith.operators.keys import assign_surrogate_keys, high_water_mark

    t = SourceTables(spark, source_dir)
    emails = (
        t.shop_orders.where(F.col("email").isNotNull())
        .select(lower_email("email").alias("customer_email"))
        .distinct()
        .join(t.wh_customer.select("customer_email"), "customer_email", "left_anti")
    )
    h = high_water_mark(t.wh_customer, "customer_key")
    return assign_surrogate_keys(emails, ["customer_email"], h, "customer_key")


# ------------------------------------------ reference SQL (DuckDB dialect)

MERGE_PRODUCTS_SCD1_SQL = f"""
WITH s AS ({stg.PRODUCT_STAGING_SQL}),
h AS (SELECT max(product_key) AS h FROM wh_product),
upd AS (SELECT t.product_key, t.sku, s.product_name FROM wh_product t JOIN s USING (sku)),
ins AS (
  SELECT (SELECT h FROM h) + row_number() OVER (ORDER BY s.sku) AS product_key, s.sku, s.product_name
  FROM s WHERE s.sku NOT IN (SELECT sku FROM wh_product)
)
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

MERGE_STORES_SOFT_DELETE_SQL = f"""
WITH s AS ({stg.STORE_STAGING_SQL}),
h AS (SELECT max(store_key) AS h FROM wh_store)
SELECT t.store_key, t.store_number, t.store_name, t.store_area_name, t.store_area_description,
       coalesce(s.store_shared_area, t.store_shared_area) AS store_shared_area, t.store_placement,
       CASE WHEN s.store_number IS NULL THEN 'Out Of Operation' ELSE t.store_in_operation END AS store_in_operation
FROM wh_store t LEFT JOIN s USING (store_number)
UNION ALL
SELECT (SELECT h FROM h) + row_number() OVER (ORDER BY s.store_number), s.store_number, s.store_name,
       s.store_area_name, s.store_area_description, s.store_shared_area, s.store_placement, 'In Operation'
FROM s WHERE s.store_number NOT IN (SELECT store_number FROM wh_store)
"""

MERGE_CUSTOMER_SCD2_SQL = f"""
WITH s AS ({stg.CUSTOMER_STAGING_SQL}),
h AS (SELECT max(customer_key) AS h FROM wh_customer),
kept AS (
  SELECT t.customer_key, t.customer_first_name, t.customer_last_name, t.customer_email, t.customer_registered,
         t.customer_recurring, t.customer_number_of_orders, t.customer_number_of_orders_group,
         CASE WHEN t.customer_email NOT IN (SELECT customer_email FROM s) THEN 'Inactive' ELSE t.customer_active END
           AS customer_active,
         t.row_effective_date,
         CASE WHEN t.customer_email IN (SELECT customer_email FROM s) AND t.current_row_indicator = 'Current'
              THEN DATE '2025-01-01' ELSE t.row_expiration_date END AS row_expiration_date,
         CASE WHEN t.customer_email IN (SELECT customer_email FROM s) AND t.current_row_indicator = 'Current'
              THEN 'Expired' ELSE t.current_row_indicator END AS current_row_indicator
  FROM wh_customer t
),
new_rows AS (
  SELECT s.* FROM s WHERE s.customer_email NOT IN (SELECT customer_email FROM wh_customer)
  UNION ALL
  SELECT s.* FROM s JOIN wh_customer t
    ON t.customer_email = s.customer_email AND t.current_row_indicator = 'Current'
)
SELECT * FROM kept
UNION ALL
SELECT (SELECT h FROM h) + row_number() OVER (ORDER BY customer_email), customer_first_name, customer_last_name,
       customer_email, customer_registered, customer_recurring, customer_number_of_orders,
       customer_number_of_orders_group, customer_active, DATE '2025-01-01', DATE '9999-12-31', 'Current'
FROM new_rows
"""

MERGE_CHANGE_ACTIONS_SQL = f"""
WITH s AS ({stg.PRODUCT_STAGING_SQL})
SELECT CASE WHEN t.sku IS NULL THEN 'INSERT' WHEN s.sku IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       t.product_key, coalesce(s.sku, t.sku) AS sku, s.product_name AS source_product_name,
       t.product_name AS target_product_name
FROM wh_product t FULL OUTER JOIN s ON t.sku = s.sku
"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH e AS (
  SELECT DISTINCT lower(email) AS customer_email FROM shop_orders WHERE email IS NOT NULL
  EXCEPT SELECT customer_email FROM wh_customer
)
SELECT customer_email, (SELECT max(customer_key) FROM wh_customer) + row_number() OVER (ORDER BY customer_email) AS customer_key
FROM e
"""

CUSTOMER_CHANGE_ACTIONS_SQL = f"""
WITH s AS ({stg.CUSTOMER_STAGING_SQL})
SELECT CASE WHEN t.customer_email IS NULL THEN 'INSERT' WHEN s.customer_email IS NULL THEN 'INACTIVATE'
            WHEN t.current_row_indicator = 'Current' THEN 'EXPIRE' ELSE 'KEEP' END AS action,
       t.customer_key, coalesce(s.customer_email, t.customer_email) AS customer_email,
       t.customer_number_of_orders AS stored_orders, s.customer_number_of_orders AS staged_orders
FROM wh_customer t FULL OUTER JOIN s ON t.customer_email = s.customer_email
"""
