"""Unit tests on a six-product, seven-review fixture whose expected values are worked out by hand.

The fixture rows are made up for the tests. Maps are built with from_json so
that their stored entry order is the written one.
"""

import math

import pytest
from pyspark.sql import functions as F

from shelfstat.operators import exploration, features, integrity, profiling
from shelfstat.operators.embedding import title_tokens
from shelfstat.sources.reviews import typed_reviews

PRODUCT_TEXT = [
    # asin, title, price, brand, categories, salesRank, related
    ("P1", "Red Ring", "10", "Acme", "[['Books', 'Fiction']]", "{'Books': 5}",
     "{'also_viewed': ['P2', 'P3', 'X9'], 'also_bought': ['P4']}"),
    ("P2", "", "20", None, "[['Clothing, Shoes', 'Men']]", "{'Toys': 30, 'Books': 7}",
     "{'also_viewed': ['P1', 'P4', 'P4']}"),
    ("P3", None, None, None, "[['']]", "{}", "{'also_bought': ['P1']}"),
    ("P4", "unknown", "40", "Acme", "[[]]", None, "{'also_viewed': []}"),
    ("P5", "Blue  Bolt", "90", "Zed", None, "{'': 10}", None),
    ("P6", "Kid's Gear", None, None, "[['Books']]", "{'Books': 15}", "{'also_viewed': ['X9']}"),
]

REVIEWS = [
    ("U1", "P1", 5.0, 1356998399, "[2, 3]"),
    ("U1", "P1", 3.0, 1356998400, "[0, 0]"),
    ("U1", "P2", 4.0, 1400000000, "[1, 4]"),
    ("U2", "P2", None, 1400000000, "[0, 1]"),
    ("U2", "P4", 1.0, 1300000000, "[10, 12]"),
    ("U3", "X9", 2.0, 1400000000, "[0, 0]"),
    (None, "P3", 5.0, 1400000000, "[1, 1]"),
]


@pytest.fixture(scope="module")
def text(spark):
    cols = "asin string, title string, price string, brand string, categories string, salesRank string, related string"
    return spark.createDataFrame(PRODUCT_TEXT, cols)


@pytest.fixture(scope="module")
def products(text):
    opts = {"allowSingleQuotes": "true"}
    return text.select(
        "asin",
        "title",
        F.col("price").cast("double").alias("price"),
        "brand",
        F.from_json("categories", "array<array<string>>", opts).alias("categories"),
        F.from_json("salesRank", "map<string,int>", opts).alias("salesRank"),
        F.from_json("related", "map<string,array<string>>", opts).alias("related"),
    )


@pytest.fixture(scope="module")
def reviews(spark):
    cols = "reviewerID string, asin string, overall double, unixReviewTime bigint, helpful string"
    return spark.createDataFrame(REVIEWS, cols)


def _one(df):
    return df.collect()[0].asDict()


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_reviewer_profile(reviews):
    got = {r["reviewerID"]: tuple(r)[1:] for r in profiling.reviewer_profile(reviews).collect()}
    assert got == {"U1": (3, 4.0, 2012, 3, 7), "U2": (2, 1.0, 2011, 10, 13), "U3": (1, 2.0, 2014, 0, 0)}


def test_missing_values(products, reviews):
    got = {r["column_name"]: round(r["pct_missing"], 2) for r in profiling.missing_values(products).collect()}
    assert got == {"title": 16.67, "price": 33.33, "brand": 50.0, "categories": 16.67,
                   "salesRank": 16.67, "related": 16.67}
    got = {r["column_name"]: round(r["pct_missing"], 2) for r in profiling.missing_values(reviews).collect()}
    assert got["overall"] == 14.29 and got["asin"] == 0.0


def test_correlation_and_price_stats(products, reviews):
    corr = _one(profiling.rating_price_correlation(reviews, products))
    assert corr["n_pairs"] == 4 and _close(corr["corr"], -0.828079)
    stats = _one(profiling.price_stats(products))
    assert stats["n_priced"] == 4 and stats["mean"] == 40 and stats["median"] == 30
    assert _close(stats["std"], 35.590261) and (stats["min"], stats["max"]) == (10, 90)


def test_category_counts(products, text):
    parsed = {r["category"]: r["product_count"] for r in profiling.category_counts(products).collect()}
    assert parsed == {"Books": 2, "Clothing, Shoes": 1, None: 2}
    token = {r["category"]: r["product_count"] for r in profiling.category_counts_token(text).collect()}
    assert token == {"Books": 2, "Clothing": 1, "": 2}


def test_integrity(products, reviews, text):
    assert {r[0] for r in integrity.unreviewed_products(products, reviews).collect()} == {"P5", "P6"}
    assert [tuple(r) for r in integrity.reviews_without_product(reviews, products).collect()] == [("X9", 1)]
    assert [r[0] for r in integrity.dangling_related(products).collect()] == ["X9"]
    assert [r[0] for r in integrity.dangling_related_token(text).collect()] == ["X9"]


def test_product_ratings(products, reviews):
    report = _one(features.product_ratings_summary(features.product_ratings(products, reviews)))
    assert report["count_total"] == 6
    assert report["mean_meanRating"] == 3.5 and _close(report["variance_meanRating"], 3.0)
    assert report["numNulls_meanRating"] == 2
    assert report["mean_countRating"] == 1.5 and _close(report["variance_countRating"], 1 / 3)
    assert report["numNulls_countRating"] == 2


def test_flatten_catalog(products):
    flat = {r["asin"]: tuple(r)[1:] for r in features.flatten_catalog(products).collect()}
    assert flat["P2"] == ("Clothing, Shoes", "Toys", 30)
    assert flat["P5"] == (None, None, 10)
    report = _one(features.flatten_catalog_summary(features.flatten_catalog(products)))
    assert report["mean_bestSalesRank"] == 15 and _close(report["variance_bestSalesRank"], 116.666667)
    assert (report["numNulls_category"], report["countDistinct_category"]) == (3, 2)
    assert (report["numNulls_bestSalesCategory"], report["countDistinct_bestSalesCategory"]) == (3, 2)


def test_related_prices(products):
    rel = features.related_prices(products)
    got = {r["asin"]: (r["countAlsoViewed"], r["meanPriceAlsoViewed"]) for r in rel.collect()}
    assert got == {"P1": (3, 20.0), "P2": (3, 30.0), "P3": (None, None), "P4": (0, None),
                   "P5": (None, None), "P6": (1, None)}
    report = _one(features.related_prices_summary(rel))
    assert (report["mean_meanPriceAlsoViewed"], report["variance_meanPriceAlsoViewed"]) == (25, 50)
    assert report["numNulls_meanPriceAlsoViewed"] == 4
    assert (report["mean_countAlsoViewed"], report["variance_countAlsoViewed"]) == (1.75, 2.25)
    unlisted = _one(features.related_prices_unlisted_summary(products, rel))
    assert _close(unlisted["mean_meanPriceAlsoViewed"], 46.666667)
    assert _close(unlisted["variance_meanPriceAlsoViewed"], 1433.333333)
    assert unlisted["numNulls_meanPriceAlsoViewed"] == 3 and unlisted["numNulls_countAlsoViewed"] == 2


def test_related_edges_and_entries(products):
    edges = features.related_edges(products).where("asin = 'P2'").orderBy("position").collect()
    assert [(r["target"], r["position"], r["known"]) for r in edges] == [("P1", 0, True), ("P4", 1, True), ("P4", 2, True)]
    entries = features.sales_rank_entries(products).where("asin = 'P2'").orderBy("position").collect()
    assert [(r["rank_category"], r["sales_rank"]) for r in entries] == [("Toys", 30), ("Books", 7)]
    paths = features.category_paths(products).where("asin = 'P1'").orderBy("level").collect()
    assert [r["category_name"] for r in paths] == ["Books", "Fiction"]


def test_impute(products):
    imputed = features.impute_catalog(products)
    report = _one(features.impute_catalog_summary(imputed))
    assert (report["mean_meanImputedPrice"], report["variance_meanImputedPrice"]) == (40, 760)
    assert _close(report["mean_medianImputedPrice"], 33.333333)
    assert _close(report["variance_medianImputedPrice"], 866.666667)
    assert report["numNulls_meanImputedPrice"] == report["numNulls_medianImputedPrice"] == 0
    assert report["numUnknowns_unknownImputedTitle"] == 3


def test_title_tokens_keep_empty_tokens(products):
    processed = products.select("asin", F.lit("x").alias("category"), F.coalesce("title", F.lit("unknown")).alias("title"))
    tokens = {r["asin"]: r["titleArray"] for r in title_tokens(processed).collect()}
    assert tokens["P5"] == ["blue", "", "bolt"]


def test_exploration_flags(products, reviews):
    rows = {(r["question"], r["item"]): r["value"] for r in exploration.exploration_parsed(reviews, products).collect()}
    assert rows[("q5", "")] == 1.0 and rows[("q6", "")] == 1.0
    assert rows[("q2", "")] == -0.83 and rows[("q3", "50%")] == 30.0


def test_typed_reviews_votes(spark):
    # Made-up vote texts, well formed and malformed.
    votes = ["[2, 5]", "[2,5]", "", "[]", "[2, ]", None, "[12, 30]"]
    df = spark.createDataFrame(
        [("R", "P1", None, None, None, float("nan"), None, 1300000000, None, h) for h in votes],
        "reviewerID string, asin string, reviewerName string, reviewText string, summary string, "
        "overall double, reviewTime string, unixReviewTime bigint, x string, helpful string",
    )
    got = [(r["helpful_votes"], r["total_votes"], r["helpful_valid"], r["overall"]) for r in typed_reviews(df).collect()]
    assert got == [(2, 5, True, None), (None, None, False, None), (None, None, False, None),
                   (None, None, False, None), (None, None, False, None), (None, None, False, None),
                   (12, 30, True, None)]
