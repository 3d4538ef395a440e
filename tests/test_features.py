"""Catalogue feature jobs against their DuckDB statements, on sf0.01 and the odd tables."""

import pytest

from shelfstat.plans import features as plans
from tests.oracle import assert_same

CASES = [
    ("product_ratings", plans.product_ratings, plans.PRODUCT_RATINGS_SQL),
    ("product_ratings_summary", plans.product_ratings_summary, plans.PRODUCT_RATINGS_SUMMARY_SQL),
    ("flatten_catalog", plans.flatten_catalog, plans.FLATTEN_CATALOG_SQL),
    ("flatten_catalog_summary", plans.flatten_catalog_summary, plans.FLATTEN_CATALOG_SUMMARY_SQL),
    ("related_prices", plans.related_prices, plans.RELATED_PRICES_SQL),
    ("related_prices_summary", plans.related_prices_summary, plans.RELATED_PRICES_SUMMARY_SQL),
    ("related_prices_unlisted_summary", plans.related_prices_unlisted_summary,
     plans.RELATED_PRICES_UNLISTED_SUMMARY_SQL),
    ("related_prices_by_relation", plans.related_prices_by_relation, plans.RELATED_PRICES_BY_RELATION_SQL),
    ("related_price_gap", plans.related_price_gap, plans.RELATED_PRICE_GAP_SQL),
    ("related_edges", plans.related_edges, plans.RELATED_EDGES_SQL),
    ("sales_rank_entries", plans.sales_rank_entries, plans.SALES_RANK_ENTRIES_SQL),
    ("category_paths", plans.category_paths, plans.CATEGORY_PATHS_SQL),
    ("impute_catalog", plans.impute_catalog, plans.IMPUTE_CATALOG_SQL),
    ("impute_catalog_summary", plans.impute_catalog_summary, plans.IMPUTE_CATALOG_SUMMARY_SQL),
    ("processed_products", plans.processed_products, plans.PROCESSED_PRODUCTS_SQL),
    ("product_feature_table", plans.product_feature_table, plans.PRODUCT_FEATURE_TABLE_SQL),
    ("feature_reports", plans.feature_reports, plans.FEATURE_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)
