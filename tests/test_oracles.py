"""Every job with a fixed definition against an independent DuckDB formulation over the same tables."""

from __future__ import annotations

import pytest

from cartwise.plans import carts, customers, mining, reports, storefront, warehouse
from support import assert_same_rows, duck

CASES = {
    # warehouse
    "read_purchases": (warehouse.read_purchases, warehouse),
    "product_catalog": (warehouse.product_catalog, warehouse),
    "categorize_products": (warehouse.categorize_products, warehouse),
    "dim_time": (warehouse.dim_time, warehouse),
    "load_facts": (warehouse.load_facts, warehouse),
    "catalog_refresh": (warehouse.catalog_refresh, warehouse),
    "price_restatement_run": (warehouse.price_restatement_run, warehouse),
    "customer_dimension_upsert": (warehouse.customer_dimension_upsert, warehouse),
    "warehouse_full_load": (warehouse.warehouse_full_load, warehouse),
    "incremental_load": (warehouse.incremental_load, warehouse),
    "etl_history": (warehouse.etl_history, warehouse),
    "daily_sales_refresh": (warehouse.daily_sales_refresh, warehouse),
    "daily_sales_late_update": (warehouse.daily_sales_late_update, warehouse),
    # storefront
    "list_products": (storefront.list_products, storefront),
    "products_by_popularity": (storefront.products_by_popularity, storefront),
    "distinct_categories": (storefront.distinct_categories, storefront),
    "search_products": (storefront.search_products, storefront),
    "resolve_cart_items": (storefront.resolve_cart_items, storefront),
    "co_purchase_lookup": (storefront.co_purchase_lookup, storefront),
    "co_purchase_refresh": (storefront.co_purchase_refresh, storefront),
    "olap_rollup": (storefront.olap_rollup, storefront),
    "olap_drilldown": (storefront.olap_drilldown, storefront),
    "olap_slice_dice": (storefront.olap_slice_dice, storefront),
    "sales_cube_refresh": (storefront.sales_cube_refresh, storefront),
    "dq_negative_prices": (storefront.dq_negative_prices, storefront),
    "dq_null_customers": (storefront.dq_null_customers, storefront),
    "dq_duplicates": (storefront.dq_duplicates, storefront),
    "dq_orphans": (storefront.dq_orphans, storefront),
    "quality_check_run": (storefront.quality_check_run, storefront),
    # mining
    "baskets_by_visit": (mining.baskets_by_visit, mining),
    "baskets_by_customer": (mining.baskets_by_customer, mining),
    "frequent_items": (mining.frequent_items, mining),
    "pair_counts": (mining.pair_counts, mining),
    "association_rules_by_customer": (mining.association_rules_by_customer, mining),
    "rule_mining_job": (mining.rule_mining_job, mining),
    "top_rules": (mining.top_rules, mining),
    "also_bought": (mining.also_bought, mining),
    # carts
    "recommend": (carts.recommend, carts),
    "cart_recommendation_batch": (carts.cart_recommendation_batch, carts),
    "rule_release_run": (carts.rule_release_run, carts),
    "recommendation_tiers": (carts.recommendation_tiers, carts),
    "recommendation_summary": (carts.recommendation_summary, carts),
    "recommendation_graph": (carts.recommendation_graph, carts),
    "cart_state": (carts.cart_state, carts),
    "cart_metrics": (carts.cart_metrics, carts),
    "cart_segment": (carts.cart_segment, carts),
    "cart_age_group": (carts.cart_age_group, carts),
    "cart_age_reason": (carts.cart_age_reason, carts),
    "cart_intent": (carts.cart_intent, carts),
    "cart_scoring_run": (carts.cart_scoring_run, carts),
    # customers
    "customer_features": (customers.customer_features, customers),
    "standardize_features": (customers.standardize_features, customers),
    "silhouette_by_segment": (customers.silhouette_by_segment, customers),
    "rfm_metrics": (customers.rfm_metrics, customers),
    "rfm_segmentation_run": (customers.rfm_segmentation_run, customers),
    "rfm_migration_run": (customers.rfm_migration_run, customers),
    "rfm_summary": (customers.rfm_summary, customers),
    "demographic_category_counts": (customers.demographic_category_counts, customers),
    "category_naive_bayes": (customers.category_naive_bayes, customers),
    "category_naive_bayes_weighted": (customers.category_naive_bayes_weighted, customers),
    # reports
    "dataset_summary": (reports.dataset_summary, reports),
    "basket_size_histogram": (reports.basket_size_histogram, reports),
    "basket_size_density": (reports.basket_size_density, reports),
    "top_items": (reports.top_items, reports),
    "weekday_activity": (reports.weekday_activity, reports),
    "monthly_trend": (reports.monthly_trend, reports),
    "monthly_cart_size": (reports.monthly_cart_size, reports),
    "rule_histograms": (reports.rule_histograms, reports),
    "rule_bands": (reports.rule_bands, reports),
    "rule_summary": (reports.rule_summary, reports),
    "rule_threshold_sweep": (reports.rule_threshold_sweep, reports),
    "item_importance": (reports.item_importance, reports),
    "rule_network": (reports.rule_network, reports),
    "recommendation_flow": (reports.recommendation_flow, reports),
    "recommendation_holdout": (reports.recommendation_holdout, reports),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, small_dir, name):
    job, module = CASES[name]
    got = job(spark, small_dir)
    want = duck(small_dir).execute(module.oracle(name)).fetchall()
    assert_same_rows(got, want, rel=1e-9)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_odd_rows(spark, odd_dir, name):
    job, module = CASES[name]
    got = job(spark, odd_dir)
    want = duck(odd_dir).execute(module.oracle(name)).fetchall()
    assert_same_rows(got, want, rel=1e-9)
