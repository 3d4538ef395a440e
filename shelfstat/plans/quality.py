"""Review data-quality and activity jobs over a data folder.

The ``*_SQL`` constants state the same results as DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import quality as ops
from shelfstat.sources.tables import read_product_catalog, read_user_reviews


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows delivered more than once, with their number of copies."""
    return ops.duplicate_reviews(read_user_reviews(spark, data_dir))


def review_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per agreement status of the epoch-seconds and text dates."""
    return ops.review_date_consistency(read_user_reviews(spark, data_dir))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers, products and mean rating per calendar month."""
    return ops.monthly_review_volume(read_user_reviews(spark, data_dir))


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most reviewed catalogue products with their mean rating."""
    return ops.top_reviewed_products(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))


def rating_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per rating value within each main category."""
    return ops.rating_distribution_by_category(
        read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir)
    )


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: rated reviews and mean rating above the reviewed products' means."""
    return ops.reviewer_rating_bias(read_user_reviews(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_COLUMNS = ", ".join(ops.REVIEW_COLUMNS)

DUPLICATE_REVIEWS_SQL = f"""
SELECT {_COLUMNS}, count(*) AS copies FROM user_reviews GROUP BY {_COLUMNS} HAVING count(*) > 1
"""

_TEXT_DATE = (
    r"TRY_CAST(regexp_extract(reviewTime, '^(\d{2}) (\d{1,2}), (\d{4})$', 3) || '-' || "
    r"regexp_extract(reviewTime, '^(\d{2}) (\d{1,2}), (\d{4})$', 1) || '-' || "
    r"regexp_extract(reviewTime, '^(\d{2}) (\d{1,2}), (\d{4})$', 2) AS DATE)"
)

REVIEW_DATE_CONSISTENCY_SQL = f"""
SELECT status, count(*) AS rows FROM (
    SELECT CASE
        WHEN {_TEXT_DATE} IS NULL THEN 'unparsed_text'
        WHEN DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) = {_TEXT_DATE} THEN 'consistent'
        WHEN DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400000) AS INTEGER) = {_TEXT_DATE}
            THEN 'milliseconds'
        ELSE 'mismatch' END AS status
    FROM user_reviews
) GROUP BY status
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers, count(DISTINCT asin) AS products,
       avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS mean_rating
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(unixReviewTime / CASE WHEN unixReviewTime >= {ops.MILLISECONDS_FROM}
                                                                     THEN 86400000 ELSE 86400 END) AS INTEGER) AS d FROM user_reviews)
GROUP BY 1, 2
"""

TOP_REVIEWED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.countRating DESC, r.asin) AS INTEGER) AS rank,
       r.asin, p.title, r.countRating AS reviews, r.meanRating AS mean_rating
FROM (
    SELECT asin, count(*) AS countRating,
           avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS meanRating
    FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
) r JOIN product_catalog p ON r.asin = p.asin
ORDER BY r.countRating DESC, r.asin LIMIT {ops.TOP_PRODUCTS}
"""

RATING_DISTRIBUTION_BY_CATEGORY_SQL = """
SELECT category, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY category) AS share FROM (
    SELECT nullif(p.categories[1][1], '') AS category,
           CASE WHEN isnan(r.overall) THEN NULL ELSE r.overall END AS rating,
           count(*) AS reviews
    FROM user_reviews r JOIN product_catalog p ON r.asin = p.asin
    GROUP BY 1, 2
)
"""

REVIEWER_RATING_BIAS_SQL = """
WITH r AS (
    SELECT reviewerID, asin, overall AS x FROM user_reviews
    WHERE asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
),
pm AS (SELECT asin, avg(x) AS m FROM r GROUP BY asin)
SELECT r.reviewerID, count(*) AS rated_reviews, avg(r.x - pm.m) AS bias
FROM r JOIN pm ON r.asin = pm.asin WHERE r.reviewerID IS NOT NULL GROUP BY r.reviewerID
"""
