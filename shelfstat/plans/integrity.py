"""Referential-integrity jobs over a data folder.

The ``*_SQL`` constants state the same results as DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import integrity as ops
from shelfstat.sources.tables import read_catalog_text, read_product_catalog, read_user_reviews


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products that no review names."""
    return ops.unreviewed_products(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))


def reviews_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids named by reviews but missing from the catalogue, with review counts."""
    return ops.reviews_without_product(read_user_reviews(spark, data_dir), read_product_catalog(spark, data_dir))


def dangling_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-product ids of the typed catalogue that name no product."""
    return ops.dangling_related(read_product_catalog(spark, data_dir))


def dangling_related_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-product ids found by the text rule on the export that name no exported product."""
    return ops.dangling_related_token(read_catalog_text(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

UNREVIEWED_PRODUCTS_SQL = """
SELECT p.asin FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM user_reviews r WHERE r.asin = p.asin)
"""

REVIEWS_WITHOUT_PRODUCT_SQL = """
SELECT r.asin, count(*) AS review_count FROM user_reviews r
WHERE r.asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.asin = r.asin)
GROUP BY r.asin
"""

DANGLING_RELATED_SQL = """
SELECT DISTINCT id AS asin
FROM (SELECT unnest(flatten(map_values(related))) AS id FROM product_catalog WHERE related IS NOT NULL)
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.asin = id)
"""

RELATED_TOKENS_SQL = """
SELECT DISTINCT translate(piece, '[]{}''', '') AS asin
FROM (SELECT unnest(string_split(replace(related, ':', ','), ', ')) AS piece
      FROM catalog_text WHERE related IS NOT NULL)
WHERE regexp_matches(piece, '[0-9]')
"""

DANGLING_RELATED_TOKEN_SQL = f"""
SELECT t.asin FROM ({RELATED_TOKENS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM catalog_text c WHERE c.asin = t.asin)
"""
