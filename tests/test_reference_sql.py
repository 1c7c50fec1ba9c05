"""Each job against its reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from compare import assert_same, duck, rows_of_duck, rows_of_spark
from conftest import data_dir
from orderflow.plans import (
    approx, audit, customers, delivery, erasure, fact, graphs, ingest, loads, orders, reviews, sales, star,
)

CASES = {
    "erase_customers": (erasure.erase_customers, erasure.ERASE_CUSTOMERS_SQL),
    "sales_star_schema": (star.sales_star_schema, star.SALES_STAR_SCHEMA_SQL),
    "review_complaint_words": (reviews.review_complaint_words, reviews.REVIEW_COMPLAINT_WORDS_SQL),
    "next_purchase_curve": (customers.next_purchase_curve, customers.NEXT_PURCHASE_CURVE_SQL),
    "unusual_sales_days": (sales.unusual_sales_days, sales.UNUSUAL_SALES_DAYS_SQL),
    "city_typing_errors": (audit.city_typing_errors, audit.CITY_TYPING_ERRORS_SQL),
    "order_fact": (fact.order_fact, fact.ORDER_FACT_SQL),
    "item_rollup": (fact.item_rollup, fact.ITEM_ROLLUP_SQL),
    "valid_reviews": (fact.valid_reviews, fact.VALID_REVIEWS_SQL),
    "item_branch": (fact.item_branch, fact.ITEM_BRANCH_SQL),
    "order_branch": (fact.order_branch, fact.ORDER_BRANCH_SQL),
    "fact_with_date_fill": (fact.fact_with_date_fill, fact.FACT_WITH_DATE_FILL_SQL),
    "fact_by_purchase_date": (fact.fact_by_purchase_date, fact.FACT_BY_PURCHASE_DATE_SQL),
    "required_column_report": (fact.required_column_report, fact.REQUIRED_COLUMN_REPORT_SQL),
    "fact_fanout_check": (fact.fact_fanout_check, fact.FACT_FANOUT_CHECK_SQL),
    "monthly_sales": (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    "category_sales": (sales.category_sales, sales.CATEGORY_SALES_SQL),
    "state_sales": (sales.state_sales, sales.STATE_SALES_SQL),
    "seller_scorecard": (sales.seller_scorecard, sales.SELLER_SCORECARD_SQL),
    "payment_type_mix": (sales.payment_type_mix, sales.PAYMENT_TYPE_MIX_SQL),
    "installment_profile": (sales.installment_profile, sales.INSTALLMENT_PROFILE_SQL),
    "top_products_by_revenue": (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_sellers_per_state": (sales.top_sellers_per_state, sales.TOP_SELLERS_PER_STATE_SQL),
    "top_categories_per_month": (sales.top_categories_per_month,
                                 sales.TOP_CATEGORIES_PER_MONTH_SQL),
    "sales_cube": (sales.sales_cube, sales.SALES_CUBE_SQL),
    "seller_monthly_growth": (sales.seller_monthly_growth, sales.SELLER_MONTHLY_GROWTH_SQL),
    "payment_type_by_month": (sales.payment_type_by_month, sales.PAYMENT_TYPE_BY_MONTH_SQL),
    "daily_revenue_running": (sales.daily_revenue_running, sales.DAILY_REVENUE_RUNNING_SQL),
    "customer_order_history": (customers.customer_order_history,
                               customers.CUSTOMER_ORDER_HISTORY_SQL),
    "rfm_scores": (customers.rfm_scores, customers.RFM_SCORES_SQL),
    "cohort_retention": (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    "purchase_intervals": (customers.purchase_intervals, customers.PURCHASE_INTERVALS_SQL),
    "first_vs_repeat_revenue": (customers.first_vs_repeat_revenue,
                                customers.FIRST_VS_REPEAT_REVENUE_SQL),
    "delivery_time_by_state": (delivery.delivery_time_by_state,
                               delivery.DELIVERY_TIME_BY_STATE_SQL),
    "late_delivery_by_month": (delivery.late_delivery_by_month,
                               delivery.LATE_DELIVERY_BY_MONTH_SQL),
    "order_status_funnel": (delivery.order_status_funnel, delivery.ORDER_STATUS_FUNNEL_SQL),
    "route_matrix": (delivery.route_matrix, delivery.ROUTE_MATRIX_SQL),
    "freight_by_weight_band": (delivery.freight_by_weight_band,
                               delivery.FREIGHT_BY_WEIGHT_BAND_SQL),
    "timeline_anomalies": (delivery.timeline_anomalies, delivery.TIMELINE_ANOMALIES_SQL),
    "delivery_estimate_accuracy": (delivery.delivery_estimate_accuracy,
                                   delivery.DELIVERY_ESTIMATE_ACCURACY_SQL),
    "review_score_distribution": (reviews.review_score_distribution,
                                  reviews.REVIEW_SCORE_DISTRIBUTION_SQL),
    "review_score_by_delay": (reviews.review_score_by_delay, reviews.REVIEW_SCORE_BY_DELAY_SQL),
    "review_response_time": (reviews.review_response_time, reviews.REVIEW_RESPONSE_TIME_SQL),
    "payment_reconciliation": (audit.payment_reconciliation, audit.PAYMENT_RECONCILIATION_SQL),
    "orphan_reference_report": (audit.orphan_reference_report,
                                audit.ORPHAN_REFERENCE_REPORT_SQL),
    "duplicate_row_report": (audit.duplicate_row_report, audit.DUPLICATE_ROW_REPORT_SQL),
    "order_level_fact": (audit.order_level_fact, audit.ORDER_LEVEL_FACT_SQL),
    "parse_extract_lines": (ingest.parse_extract_lines, ingest.PARSE_EXTRACT_LINES_SQL),
    "order_fact_from_lines": (ingest.order_fact_from_lines, ingest.ORDER_FACT_FROM_LINES_SQL),
    "extract_line_validation": (ingest.extract_line_validation,
                                ingest.EXTRACT_LINE_VALIDATION_SQL),
    "order_updates_merge": (ingest.order_updates_merge, ingest.ORDER_UPDATES_MERGE_SQL),
    "seller_dimension_upsert": (ingest.seller_dimension_upsert,
                                ingest.SELLER_DIMENSION_UPSERT_SQL),
    "load_order_fact": (loads.load_order_fact, fact.ORDER_FACT_SQL),
    "reload_rerun_check": (loads.reload_rerun_check, loads.RELOAD_RERUN_CHECK_SQL),
    "export_fact_csv": (loads.export_fact_csv, loads.EXPORT_FACT_CSV_SQL),
    "load_fact_csv_strict": (loads.load_fact_csv_strict, fact.ORDER_FACT_SQL),
    "approx_heavy_sellers": (approx.approx_heavy_sellers, approx.APPROX_HEAVY_SELLERS_SQL),
    "item_group_keys": (orders.item_group_keys, orders.ITEM_GROUP_KEYS_SQL),
    "orders_missing_from_fact": (orders.orders_missing_from_fact,
                                 orders.ORDERS_MISSING_FROM_FACT_SQL),
    "daily_order_backlog": (orders.daily_order_backlog, orders.DAILY_ORDER_BACKLOG_SQL),
    "payment_split_by_seller": (orders.payment_split_by_seller,
                                orders.PAYMENT_SPLIT_BY_SELLER_SQL),
    "order_version_history": (orders.order_version_history, orders.ORDER_VERSION_HISTORY_SQL),
    "seller_delivery_sla": (delivery.seller_delivery_sla, delivery.SELLER_DELIVERY_SLA_SQL),
    "city_spelling_variants": (audit.city_spelling_variants, audit.CITY_SPELLING_VARIANTS_SQL),
    "sum_item_price": (fact.sum_item_price, fact.SUM_ITEM_PRICE_SQL),
    "count_items": (fact.count_items, fact.COUNT_ITEMS_SQL),
    "sum_item_freight": (fact.sum_item_freight, fact.SUM_ITEM_FREIGHT_SQL),
    "join_items_sellers": (fact.join_items_sellers, fact.JOIN_ITEMS_SELLERS_SQL),
    "join_orders_reviews": (fact.join_orders_reviews, fact.JOIN_ORDERS_REVIEWS_SQL),
    "join_orders_payments": (fact.join_orders_payments, fact.JOIN_ORDERS_PAYMENTS_SQL),
    "project_dimensions": (fact.project_dimensions, fact.PROJECT_DIMENSIONS_SQL),
    "basket_category_pairs": (graphs.basket_category_pairs, graphs.BASKET_CATEGORY_PAIRS_SQL),
    "buyer_seller_components": (graphs.buyer_seller_components,
                                graphs.BUYER_SELLER_COMPONENTS_SQL),
}


# Loads reject batches with a NULL required value (tested in test_loads.py).
LOADS = {"load_order_fact", "reload_rerun_check"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf, name):
    if sf == "odd" and name in LOADS:
        pytest.skip("the odd tables hold NULL required values; the load must fail there")
    fn, sql = CASES[name]
    folder = data_dir(sf)
    assert_same(rows_of_spark(fn(spark, folder)), rows_of_duck(duck(folder), sql))
