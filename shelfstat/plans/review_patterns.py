"""Jobs over the clean reviews of each product: bursts, shared reviewers and shop pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import pages
from shelfstat.operators import review_patterns as ops
from shelfstat.plans.review_text import CLEAN_REVIEWS_SQL, clean_reviews
from shelfstat.sources.sinks import new_run_dir, write_json
from shelfstat.sources.tables import read_product_catalog


def review_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each product's busiest week of reviews and how it rates against the rest, to spot bought or hostile reviews."""
    return ops.review_bursts(clean_reviews(spark, data_dir, out_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products that the same people review, how much more often than by chance, and whether the catalogue links them."""
    return ops.co_reviewed_products(clean_reviews(spark, data_dir, out_dir), read_product_catalog(spark, data_dir))


def product_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a shop page shows about each product, written as JSON records under ``pages``."""
    found = pages.product_pages(read_product_catalog(spark, data_dir), clean_reviews(spark, data_dir, out_dir))
    return write_json(found, new_run_dir(spark, "product_pages", out_dir), "pages")


# ---------------------------------------------------------------- DuckDB statements

REVIEW_BURSTS_SQL = f"""
WITH c AS (SELECT asin, review_date, overall FROM ({CLEAN_REVIEWS_SQL}) WHERE review_date IS NOT NULL),
weeks AS (SELECT s.asin, s.review_date AS start, count(*) AS n, avg(overall) AS mean
          FROM (SELECT DISTINCT asin, review_date FROM c) s JOIN c ON c.asin = s.asin AND c.review_date BETWEEN s.review_date AND s.review_date + 6 GROUP BY 1, 2),
burst AS (SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY asin ORDER BY n DESC, start) = 1)
SELECT asin, count(*) AS reviews, any_value(start) AS burst_start, any_value(n) AS burst_reviews, any_value(mean) AS burst_mean_rating,
       avg(overall) FILTER (review_date NOT BETWEEN start AND start + 6) AS other_mean_rating
FROM c JOIN burst USING (asin) GROUP BY asin
"""

CO_REVIEWED_PRODUCTS_SQL = f"""
WITH c AS (SELECT DISTINCT reviewerID, asin FROM ({CLEAN_REVIEWS_SQL}) WHERE reviewerID IS NOT NULL),
everyone AS (SELECT count(DISTINCT reviewerID) AS n FROM c),
sizes AS (SELECT asin, count(*) AS n FROM c GROUP BY asin),
links AS (SELECT asin, unnest(flatten(map_values(related))) AS listed FROM product_catalog),
pairs AS (SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n FROM c a JOIN c b ON a.reviewerID = b.reviewerID AND a.asin < b.asin GROUP BY 1, 2)
SELECT asin_a, asin_b, a.n AS reviewers_a, b.n AS reviewers_b, pairs.n AS reviewers_both, pairs.n * everyone.n / (a.n * b.n) AS lift,
       EXISTS (SELECT 1 FROM links WHERE asin = asin_a AND listed = asin_b) OR EXISTS (SELECT 1 FROM links WHERE asin = asin_b AND listed = asin_a) AS listed
FROM pairs JOIN sizes a ON a.asin = asin_a JOIN sizes b ON b.asin = asin_b, everyone
WHERE pairs.n >= 2 AND pairs.n * {ops.MIN_SHARE.denominator} >= everyone.n * {ops.MIN_SHARE.numerator}
"""
