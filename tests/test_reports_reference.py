"""Every report against its reference SQL, on the small scale and on the odd tables."""

from __future__ import annotations

import os

import pytest

from shopfloor.plans.reports import customers, inventory, products, staff
from shopfloor.plans.reports import reference_sql as ref
from tests.reference import assert_same, duck

CASES = {
    "sales_cube": (products.sales_cube, ref.SALES_CUBE_SQL),
    "category_leaders": (products.category_leaders, ref.CATEGORY_LEADERS_SQL),
    "products_sold_in_year": (products.products_sold_in_year, ref.PRODUCTS_SOLD_IN_YEAR_SQL),
    "products_growing_yoy": (products.products_growing_yoy, ref.PRODUCTS_GROWING_YOY_SQL),
    "product_price_spread": (products.product_price_spread, ref.PRODUCT_PRICE_SPREAD_SQL),
    "extreme_products_top_buyer": (products.extreme_products_top_buyer, ref.EXTREME_PRODUCTS_TOP_BUYER_SQL),
    "family_sales": (products.family_sales, ref.FAMILY_SALES_SQL),
    "product_buyers_and_stock": (products.product_buyers_and_stock, ref.PRODUCT_BUYERS_AND_STOCK_SQL),
    "bundle_price_vs_components": (products.bundle_price_vs_components, ref.BUNDLE_PRICE_VS_COMPONENTS_SQL),
    "product_pairs": (products.product_pairs, ref.PRODUCT_PAIRS_SQL),
    "monthly_product_yoy": (products.monthly_product_yoy, ref.MONTHLY_PRODUCT_YOY_SQL),
    "category_quarter_stats": (products.category_quarter_stats, ref.CATEGORY_QUARTER_STATS_SQL),
    "top_bundle_by_year": (products.top_bundle_by_year, ref.TOP_BUNDLE_BY_YEAR_SQL),
    "top_family_by_year": (products.top_family_by_year, ref.TOP_FAMILY_BY_YEAR_SQL),
    "packaging_year_stats": (products.packaging_year_stats, ref.PACKAGING_YEAR_STATS_SQL),
    "large_family_product_sales": (products.large_family_product_sales, ref.LARGE_FAMILY_PRODUCT_SALES_SQL),
    "family_pairs": (products.family_pairs, ref.FAMILY_PAIRS_SQL),
    "top_product_components": (products.top_product_components, ref.TOP_PRODUCT_COMPONENTS_SQL),
    "mixed_category_invoices": (products.mixed_category_invoices, ref.MIXED_CATEGORY_INVOICES_SQL),
    "product_year_stats": (products.product_year_stats, ref.PRODUCT_YEAR_STATS_SQL),
    "popular_products": (products.popular_products, ref.POPULAR_PRODUCTS_SQL),
    "bundles_by_shape": (products.bundles_by_shape, ref.BUNDLES_BY_SHAPE_SQL),
    "large_category_profile": (products.large_category_profile, ref.LARGE_CATEGORY_PROFILE_SQL),
    "product_composition_labels": (products.product_composition_labels, ref.PRODUCT_COMPOSITION_LABELS_SQL),
    "extreme_products_yoy": (products.extreme_products_yoy, ref.EXTREME_PRODUCTS_YOY_SQL),
    "suggest_product_family": (products.suggest_product_family, ref.SUGGEST_PRODUCT_FAMILY_SQL),
    "product_stock_totals": (inventory.product_stock_totals, ref.PRODUCT_STOCK_TOTALS_SQL),
    "well_stocked_products": (inventory.well_stocked_products, ref.WELL_STOCKED_PRODUCTS_SQL),
    "category_stock_above_reference": (inventory.category_stock_above_reference, ref.CATEGORY_STOCK_ABOVE_REFERENCE_SQL),
    "products_in_all_warehouses": (inventory.products_in_all_warehouses, ref.PRODUCTS_IN_ALL_WAREHOUSES_SQL),
    "stockouts_with_surplus": (inventory.stockouts_with_surplus, ref.STOCKOUTS_WITH_SURPLUS_SQL),
    "zone_coverage": (inventory.zone_coverage, ref.ZONE_COVERAGE_SQL),
    "zone_leaders": (inventory.zone_leaders, ref.ZONE_LEADERS_SQL),
    "reorder_suggestions": (inventory.reorder_suggestions, ref.REORDER_SUGGESTIONS_SQL),
    "monthly_credit_usage": (customers.monthly_credit_usage, ref.MONTHLY_CREDIT_USAGE_SQL),
    "customers_by_credit": (customers.customers_by_credit, ref.CUSTOMERS_BY_CREDIT_SQL),
    "customer_last_year_stats": (customers.customer_last_year_stats, ref.CUSTOMER_LAST_YEAR_STATS_SQL),
    "low_spend_customers": (customers.low_spend_customers, ref.LOW_SPEND_CUSTOMERS_SQL),
    "misbilled_invoices_by_year": (customers.misbilled_invoices_by_year, ref.MISBILLED_INVOICES_BY_YEAR_SQL),
    "returning_customers": (customers.returning_customers, ref.RETURNING_CUSTOMERS_SQL),
    "top_multi_seller_customers": (customers.top_multi_seller_customers, ref.TOP_MULTI_SELLER_CUSTOMERS_SQL),
    "even_year_customers": (customers.even_year_customers, ref.EVEN_YEAR_CUSTOMERS_SQL),
    "all_category_customers": (customers.all_category_customers, ref.ALL_CATEGORY_CUSTOMERS_SQL),
    "diverse_even_year_customers": (customers.diverse_even_year_customers, ref.DIVERSE_EVEN_YEAR_CUSTOMERS_SQL),
    "boss_employee_warehouses": (staff.boss_employee_warehouses, ref.BOSS_EMPLOYEE_WAREHOUSES_SQL),
    "employee_scores": (staff.employee_scores, ref.EMPLOYEE_SCORES_SQL),
    "boss_team_sales": (staff.boss_team_sales, ref.BOSS_TEAM_SALES_SQL),
    "employee_ranking": (staff.employee_ranking, ref.EMPLOYEE_RANKING_SQL),
    "seller_year_stats": (staff.seller_year_stats, ref.SELLER_YEAR_STATS_SQL),
    "employees_of_the_year": (staff.employees_of_the_year, ref.EMPLOYEES_OF_THE_YEAR_SQL),
    "declining_sellers": (staff.declining_sellers, ref.DECLINING_SELLERS_SQL),
    "sellers_with_fewest_customers": (staff.sellers_with_fewest_customers, ref.SELLERS_WITH_FEWEST_CUSTOMERS_SQL),
    "seller_top_family": (staff.seller_top_family, ref.SELLER_TOP_FAMILY_SQL),
    "top_commission_seller_bundles": (staff.top_commission_seller_bundles, ref.TOP_COMMISSION_SELLER_BUNDLES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same(job(spark, path), duck(path), sql)


VARIANTS = {
    "returning_customers_last": (
        lambda s, p: customers.returning_customers(s, p, gap="last"),
        ref.RETURNING_CUSTOMERS_SQL.replace(
            "min(d) FILTER (WHERE rn = 2) AS d2", "max(d) FILTER (WHERE rn >= 2) AS d2"
        ),
    ),
    "top_product_components_bundles_only": (
        lambda s, p: products.top_product_components(s, p, bundles_only=True),
        ref.TOP_PRODUCT_COMPONENTS_SQL.replace(
            "tp AS (SELECT product_id FROM ys GROUP BY",
            "tp AS (SELECT product_id FROM ys WHERE product_id IN (SELECT product_id FROM bundles) GROUP BY",
        ),
    ),
    # Lower thresholds so that the comparison is made on rows, not on two empty results.
    "product_pairs_low": (
        lambda s, p: products.product_pairs(s, p, more_than=20),
        ref.PRODUCT_PAIRS_SQL.replace("HAVING count(*) > 500", "HAVING count(*) > 20"),
    ),
    "large_family_product_sales_low": (
        lambda s, p: products.large_family_product_sales(s, p, more_than=2),
        ref.LARGE_FAMILY_PRODUCT_SALES_SQL.replace("HAVING count(*) > 20", "HAVING count(*) > 2"),
    ),
    "bundles_by_shape_three_three": (
        lambda s, p: products.bundles_by_shape(s, p, components=3, categories=3),
        ref.BUNDLES_BY_SHAPE_SQL.replace(
            "count(DISTINCT component_id) = 3 AND count(DISTINCT category_id) = 2",
            "count(DISTINCT component_id) = 3 AND count(DISTINCT category_id) = 3",
        ),
    ),
    "large_category_profile_low": (
        lambda s, p: products.large_category_profile(s, p, more_than=5),
        ref.LARGE_CATEGORY_PROFILE_SQL.replace("HAVING count(*) > 100", "HAVING count(*) > 5"),
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(VARIANTS))
def test_report_variant_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    job, sql = VARIANTS[name]
    assert sql not in (
        ref.RETURNING_CUSTOMERS_SQL, ref.TOP_PRODUCT_COMPONENTS_SQL, ref.PRODUCT_PAIRS_SQL,
        ref.LARGE_FAMILY_PRODUCT_SALES_SQL, ref.BUNDLES_BY_SHAPE_SQL, ref.LARGE_CATEGORY_PROFILE_SQL,
    )
    assert assert_same(job(spark, path), duck(path), sql) > 0
