"""Plan checks: no Python UDFs, no Cartesian products or nested-loop joins, and
scans that read only the columns a job needs."""

import contextlib
import io

import pytest

from shelfstat.jobs import JOBS
from shelfstat.operators import features, profiling
from shelfstat.sources.tables import read_product_catalog, read_user_reviews

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs whose result DataFrame is built lazily (the others write tables, fit
# models or run streams before returning, and their result is a plain scan).
LAZY = [
    name
    for name in JOBS
    if not name.endswith(("_stream", "_summary", "_summary_approx", "_reports", "_report", "_report_parsed"))
    and name
    not in {
        "load_user_reviews",
        "decode_catalog_text",
        "catalog_text_quarantine",
        "product_feature_table",
        "title_word_vectors",
        "embed_titles",
        "title_synonyms",
        "category_index",
        "category_onehot_mean",
        "category_pca",
        "category_pca_variance",
        "fit_rating_tree",
        "rating_tree_predictions",
        "tune_rating_tree",
    }
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_feature_table_plan(spark, sf0001):
    products, reviews = read_product_catalog(spark, sf0001), read_user_reviews(spark, sf0001)
    plan = plan_text(features.product_feature_table(products, reviews))
    assert not [f for f in FORBIDDEN if f in plan]
    # The review scan reads only the columns the ratings need.
    assert "ReadSchema: struct<asin:string,overall:double>" in plan


def test_correlation_has_one_means_subquery(spark, sf0001):
    products, reviews = read_product_catalog(spark, sf0001), read_user_reviews(spark, sf0001)
    plan = plan_text(profiling.rating_price_correlation(reviews, products))
    assert plan.count("Subquery:") == 1, plan


def test_flagging_broadcasts_a_hinted_id_table(spark, sf0001):
    from pyspark.sql import functions as F

    from shelfstat.streaming.reviews import flag_unknown_products

    from tests.test_skew import session_conf

    ids = read_product_catalog(spark, sf0001).select("asin").distinct()
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hinted = plan_text(flag_unknown_products(read_user_reviews(spark, sf0001), F.broadcast(ids)))
        plain = plan_text(flag_unknown_products(read_user_reviews(spark, sf0001), ids))
    assert "BroadcastHashJoin" in hinted and "LeftAnti" in hinted, hinted
    assert "BroadcastHashJoin" not in plain, plain


def test_synonym_top_k_is_limited_before_the_shuffle(spark):
    from shelfstat.operators.embedding import title_synonyms

    # Made-up word vectors.
    vectors = spark.createDataFrame(
        [(f"w{i}", [float(i % 7), float(i % 5), 1.0]) for i in range(200)], "word string, vector array<double>"
    )
    plan = plan_text(title_synonyms(vectors, ["w1", "w2"], k=10))
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan
    assert not [f for f in FORBIDDEN if f in plan]


def test_two_pass_statistics_do_not_read_the_reviews_again(spark, sf0001):
    products, reviews = read_product_catalog(spark, sf0001), read_user_reviews(spark, sf0001)
    assert "user_reviews.parquet" in plan_text(profiling.reviewer_profile(reviews))
    for df in (profiling.rating_price_correlation(reviews, products), profiling.rating_price_correlation_by_category(reviews, products)):
        assert "user_reviews.parquet" not in plan_text(df)
