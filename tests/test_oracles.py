"""Every job with reference SQL returns exactly the rows DuckDB returns."""

import pytest

import oracle
from dimsmith.plans import customers, dimensions, facts, loads, marts, products, quality, reports, staging

CASES = [
    (staging.run_customer_staging, staging.CUSTOMER_STAGING_SQL),
    (staging.run_product_staging, staging.PRODUCT_STAGING_SQL),
    (staging.run_store_staging, staging.STORE_STAGING_SQL),
    (staging.run_date_staging, staging.DATE_STAGING_SQL),
    (staging.run_sales_staging, staging.SALES_STAGING_SQL),
    (dimensions.run_merge_customer_scd2, dimensions.MERGE_CUSTOMER_SCD2_SQL),
    (dimensions.run_merge_products_scd1, dimensions.MERGE_PRODUCTS_SCD1_SQL),
    (dimensions.run_merge_stores_soft_delete, dimensions.MERGE_STORES_SOFT_DELETE_SQL),
    (dimensions.run_merge_change_actions, dimensions.MERGE_CHANGE_ACTIONS_SQL),
    (dimensions.run_assign_surrogate_keys, dimensions.ASSIGN_SURROGATE_KEYS_SQL),
    (reports.run_sales_by_area_month, reports.SALES_BY_AREA_MONTH_SQL),
    (reports.run_store_daily_sales, reports.STORE_DAILY_SALES_SQL),
    (reports.run_rolling_28_day_store_sales, reports.ROLLING_28_DAY_STORE_SALES_SQL),
    (reports.run_cumulative_sales_ytd, reports.CUMULATIVE_SALES_YTD_SQL),
    (reports.run_fiscal_quarter_sales, reports.FISCAL_QUARTER_SALES_SQL),
    (reports.run_same_day_last_year, reports.SAME_DAY_LAST_YEAR_SQL),
    (reports.run_top_products_per_month, reports.TOP_PRODUCTS_PER_MONTH_SQL),
    (reports.run_placement_sales, reports.PLACEMENT_SALES_SQL),
    (reports.run_weekday_weekend_sales, reports.WEEKDAY_WEEKEND_SALES_SQL),
    (reports.run_sales_rollup_area_store, reports.SALES_ROLLUP_AREA_STORE_SQL),
    (quality.run_duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (quality.run_orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL),
    (quality.run_email_variant_conflicts, quality.EMAIL_VARIANT_CONFLICTS_SQL),
    (quality.run_sku_case_conflicts, quality.SKU_CASE_CONFLICTS_SQL),
    (quality.run_payments_reconciliation, quality.PAYMENTS_RECONCILIATION_SQL),
    (quality.run_late_arriving_orders, quality.LATE_ARRIVING_ORDERS_SQL),
    (quality.run_store_master_conflicts, quality.STORE_MASTER_CONFLICTS_SQL),
    (quality.run_voucher_code_profile, quality.VOUCHER_CODE_PROFILE_SQL),
    (quality.run_line_anomalies, quality.LINE_ANOMALIES_SQL),
    (customers.run_repeat_purchase_interval, customers.REPEAT_PURCHASE_INTERVAL_SQL),
    (customers.run_new_vs_returning_by_month, customers.NEW_VS_RETURNING_BY_MONTH_SQL),
    (customers.run_dormant_customers, customers.DORMANT_CUSTOMERS_SQL),
    (customers.run_customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.run_customer_history_summary, customers.CUSTOMER_HISTORY_SUMMARY_SQL),
    (customers.run_sales_with_version_at_order_time, customers.SALES_WITH_VERSION_AT_ORDER_TIME_SQL),
    (products.run_basket_size_distribution, products.BASKET_SIZE_DISTRIBUTION_SQL),
    (products.run_sku_price_history, products.SKU_PRICE_HISTORY_SQL),
    (products.run_product_first_last_sale, products.PRODUCT_FIRST_LAST_SALE_SQL),
    (products.run_sku_pair_cooccurrence, products.SKU_PAIR_COOCCURRENCE_SQL),
    (products.run_approx_top_skus, products.APPROX_TOP_SKUS_SQL),
    (staging.run_customer_counts_incremental, staging.CUSTOMER_COUNTS_INCREMENTAL_SQL),
    (facts.run_sales_fact_rows, facts.SALES_FACT_ROWS_SQL),
    (facts.run_sync_sales_fact, facts.SYNC_SALES_FACT_SQL),
    (facts.run_sync_sales_fact_incremental, facts.SYNC_SALES_FACT_INCREMENTAL_SQL),
    (facts.run_validate_staging_constraints, facts.VALIDATE_STAGING_CONSTRAINTS_SQL),
    (facts.run_fact_rows_at_order_time, facts.FACT_ROWS_AT_ORDER_TIME_SQL),
    (loads.run_nightly_incremental_load, loads.NIGHTLY_INCREMENTAL_LOAD_SQL),
    (loads.run_correct_loaded_orders, loads.CORRECT_LOADED_ORDERS_SQL),
    (loads.run_erase_expired_customers, loads.ERASE_EXPIRED_CUSTOMERS_SQL),
    (loads.run_load_payments_fact, loads.LOAD_PAYMENTS_FACT_SQL),
    (loads.run_load_calendar_export, loads.LOAD_CALENDAR_EXPORT_SQL),
    (reports.run_voucher_usage_summary, reports.VOUCHER_USAGE_SUMMARY_SQL),
    (reports.run_discount_band_by_year, reports.DISCOUNT_BAND_BY_YEAR_SQL),
    (reports.run_sales_cube_band_promotion, reports.SALES_CUBE_BAND_PROMOTION_SQL),
    (quality.run_fact_dimension_integrity, quality.FACT_DIMENSION_INTEGRITY_SQL),
    (quality.run_daily_totals_reconciliation, quality.DAILY_TOTALS_RECONCILIATION_SQL),
    (quality.run_raw_null_profile, quality.RAW_NULL_PROFILE_SQL),
    (customers.run_customer_version_as_of, customers.CUSTOMER_VERSION_AS_OF_SQL),
    (dimensions.run_customer_change_actions, dimensions.CUSTOMER_CHANGE_ACTIONS_SQL),
    (quality.run_unknown_member_share_by_month, quality.UNKNOWN_MEMBER_SHARE_BY_MONTH_SQL),
    (facts.run_sales_fact_exact_amounts, facts.SALES_FACT_EXACT_AMOUNTS_SQL),
    (marts.run_sales_wide_table, marts.SALES_WIDE_TABLE_SQL),
    (marts.run_customer_rfm_scores, marts.CUSTOMER_RFM_SCORES_SQL),
    (marts.run_customer_cohort_retention, marts.CUSTOMER_COHORT_RETENTION_SQL),
    (marts.run_customer_monthly_snapshot, marts.CUSTOMER_MONTHLY_SNAPSHOT_SQL),
    (marts.run_order_settlement, marts.ORDER_SETTLEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    src = f"{data_root}/{folder}"
    only_spark, only_duck = oracle.compare(job(spark, src), oracle.duck(src), sql)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
