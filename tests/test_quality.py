"""Review data-quality and activity jobs against their DuckDB statements."""

import pytest

from shelfstat.plans import quality
from tests.oracle import assert_same

CASES = [
    ("duplicate_reviews", quality.duplicate_reviews, quality.DUPLICATE_REVIEWS_SQL),
    ("review_date_consistency", quality.review_date_consistency, quality.REVIEW_DATE_CONSISTENCY_SQL),
    ("monthly_review_volume", quality.monthly_review_volume, quality.MONTHLY_REVIEW_VOLUME_SQL),
    ("top_reviewed_products", quality.top_reviewed_products, quality.TOP_REVIEWED_PRODUCTS_SQL),
    ("rating_distribution_by_category", quality.rating_distribution_by_category,
     quality.RATING_DISTRIBUTION_BY_CATEGORY_SQL),
    ("reviewer_rating_bias", quality.reviewer_rating_bias, quality.REVIEWER_RATING_BIAS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_date_statuses_cover_every_row(spark, data_dir):
    rows = {r["status"]: r["rows"] for r in quality.review_date_consistency(spark, data_dir).collect()}
    total = spark.read.parquet(f"{data_dir}/user_reviews.parquet").count()
    assert sum(rows.values()) == total and rows.get("consistent", 0) > 0.9 * total
