"""Jobs over the graph of related products and over two versions of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import graph as ops
from shelfstat.plans.ingest import decode_and_write
from shelfstat.sources.tables import read_product_catalog, read_user_reviews


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from and to every product, and its PageRank: how central it is among the related products."""
    return ops.product_centrality(read_product_catalog(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each reviewer, from the also-viewed lists of those that they reviewed."""
    return ops.recommend_products(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What loading the text export would change in the typed catalogue."""
    fresh, unreadable = decode_and_write(spark, data_dir, out_dir)
    return ops.catalog_changes(read_product_catalog(spark, data_dir), fresh, unreadable)


# DuckDB statement of the recommendations, over views named after the tables.
RECOMMEND_PRODUCTS_SQL = f"""
WITH own AS (SELECT DISTINCT reviewerID, asin FROM user_reviews JOIN product_catalog USING (asin) WHERE reviewerID IS NOT NULL),
listed AS (SELECT DISTINCT asin AS lister, unnest(related['{ops.ALSO_VIEWED}']) AS asin FROM product_catalog),
counts AS (SELECT asin, count(*) AS n FROM user_reviews GROUP BY asin),
candidates AS (
    SELECT own.reviewerID, listed.asin, count(*) AS support FROM own JOIN listed ON own.asin = listed.lister JOIN product_catalog p ON p.asin = listed.asin
    WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.reviewerID = own.reviewerID AND o.asin = listed.asin) GROUP BY 1, 2)
SELECT reviewerID, CAST(row_number() OVER (PARTITION BY reviewerID ORDER BY support DESC, coalesce(n, 0) DESC, asin) AS INTEGER) AS rank, asin, support
FROM candidates LEFT JOIN counts USING (asin) QUALIFY rank <= {ops.RECOMMENDED}
"""
