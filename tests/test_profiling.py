"""Profiling, integrity, ingest and exploration jobs against their DuckDB statements."""

import json

import pytest
from pyspark.sql import functions as F

from shelfstat.plans import exploration, ingest, integrity, profiling
from shelfstat.sources.schemas import TYPED_REVIEWS
from tests.oracle import assert_same

CASES = [
    ("reviewer_profile", profiling.reviewer_profile, profiling.REVIEWER_PROFILE_SQL),
    ("reviewer_profile_summary", profiling.reviewer_profile_summary, profiling.REVIEWER_PROFILE_SUMMARY_SQL),
    ("missing_values_reviews", profiling.missing_values_reviews, profiling.MISSING_VALUES_REVIEWS_SQL),
    ("missing_values_catalog", profiling.missing_values_catalog, profiling.MISSING_VALUES_CATALOG_SQL),
    ("missing_values_catalog_text", profiling.missing_values_catalog_text,
     profiling.MISSING_VALUES_CATALOG_TEXT_SQL),
    ("price_stats", profiling.price_stats, profiling.PRICE_STATS_SQL),
    ("price_stats_by_category", profiling.price_stats_by_category, profiling.PRICE_STATS_BY_CATEGORY_SQL),
    ("category_counts", profiling.category_counts, profiling.CATEGORY_COUNTS_SQL),
    ("category_counts_token", profiling.category_counts_token, profiling.CATEGORY_COUNTS_TOKEN_SQL),
    ("rating_price_correlation", profiling.rating_price_correlation, profiling.RATING_PRICE_CORRELATION_SQL),
    ("rating_price_correlation_by_category", profiling.rating_price_correlation_by_category,
     profiling.RATING_PRICE_CORRELATION_BY_CATEGORY_SQL),
    ("unreviewed_products", integrity.unreviewed_products, integrity.UNREVIEWED_PRODUCTS_SQL),
    ("reviews_without_product", integrity.reviews_without_product, integrity.REVIEWS_WITHOUT_PRODUCT_SQL),
    ("dangling_related", integrity.dangling_related, integrity.DANGLING_RELATED_SQL),
    ("dangling_related_token", integrity.dangling_related_token, integrity.DANGLING_RELATED_TOKEN_SQL),
    ("brand_summary", profiling.brand_summary, profiling.BRAND_SUMMARY_SQL),
    ("exploration_report", exploration.exploration_report, exploration.EXPLORATION_REPORT_SQL),
    ("exploration_report_parsed", exploration.exploration_report_parsed,
     exploration.EXPLORATION_REPORT_PARSED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir, rel=1e-8)


def test_load_user_reviews(spark, data_dir):
    # Reviews dated in milliseconds become timestamps far past year 9999, which
    # Python datetimes cannot hold, so both sides compare epoch microseconds.
    typed = ingest.load_user_reviews(spark, data_dir)
    assert [(f.name, f.dataType) for f in typed.schema.fields] == [
        (f.name, f.dataType) for f in TYPED_REVIEWS.fields
    ]
    got = typed.withColumn("review_time", F.unix_micros("review_time"))
    sql = f"SELECT * REPLACE (epoch_us(review_time) AS review_time) FROM ({ingest.LOAD_USER_REVIEWS_SQL})"
    assert_same(got, sql, data_dir)
    assert typed.count() == spark.read.parquet(f"{data_dir}/user_reviews.parquet").count()


def saved_report(spark, out_dir: str, job: str, report: str) -> dict:
    (row,) = spark.read.text(f"{out_dir}/{job}/*/{report}").collect()
    return json.loads(row["value"])


def test_saved_profile_description(spark, sf0001, tmp_path):
    rows = profiling.reviewer_profile_summary(spark, sf0001, str(tmp_path)).collect()
    report = saved_report(spark, str(tmp_path), "reviewer_profile_summary", "results_1A")
    assert {(c, s, v) for c, stats in report.items() for s, v in stats.items()} == {tuple(r) for r in rows}


def test_saved_exploration_report(spark, sf0001, tmp_path):
    rows = exploration.exploration_report(spark, sf0001, str(tmp_path)).collect()
    report = saved_report(spark, str(tmp_path), "exploration_report", "results_1B")
    assert list(report) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    value = {(r["question"], r["item"]): r["value"] for r in rows}
    for table in ("products", "reviews"):
        assert report["q1"][table] == {i.split(".", 1)[1]: v for (q, i), v in value.items() if q == "q1" and i.startswith(table)}
    assert report["q3"] == {i: v for (q, i), v in value.items() if q == "q3"}
    assert report["q4"] == {"null" if i is None else i: v for (q, i), v in value.items() if q == "q4"}
    assert [report[q] for q in ("q2", "q5", "q6")] == [value[q, ""] for q in ("q2", "q5", "q6")]
