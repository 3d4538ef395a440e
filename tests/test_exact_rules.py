"""Exact rules that rounding or a trailing newline could break."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfstat.functions.columns import HELPFUL_PATTERN, PRICE_TEXT_PATTERN
from shelfstat.functions.selection import nth_largest
from shelfstat.operators import encoding
from shelfstat.operators.exploration import report_shape
from shelfstat.operators.profiling import rating_price_correlation_by_category


def test_a_constant_side_has_no_correlation(spark):
    rows = [(f"B{c}{p}", 0.1 + c / 7, [[f"c{c}"]]) for c in range(60) for p in range(2)]
    products = spark.createDataFrame(rows, "asin string, price double, categories array<array<string>>")
    reviews = spark.createDataFrame([(asin, float(1 + i % 5)) for i, (asin, _, _) in enumerate(rows * 3)], "asin string, overall double")
    found = rating_price_correlation_by_category(reviews, products).collect()
    assert len(found) == 60 and all(r["corr"] is None and r["n_pairs"] == 6 for r in found)


def test_patterns_end_with_the_text(spark):
    text = spark.createDataFrame([("[2, 5]", "12"), ("[2, 5]\n", "12\n")], "votes string, price string")
    rows = text.select(F.col("votes").rlike(HELPFUL_PATTERN), F.col("price").rlike(PRICE_TEXT_PATTERN)).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]


def test_nth_largest_narrows_to_the_exact_value(spark):
    values = spark.range(50_000).select((F.pmod(F.xxhash64("id"), F.lit(20_000)) / 7).alias("v"))
    ordered = sorted((r["v"] for r in values.collect()), reverse=True)
    assert [nth_largest(values, "v", n) for n in (1, 777, 25_000, 50_000)] == [ordered[n - 1] for n in (1, 777, 25_000, 50_000)]
    assert nth_largest(values, "v", 50_001) is None


def test_a_category_named_null_shares_the_key_of_no_category(spark):
    rows = [("q4", None, 2.0), ("q4", "null", 3.0), ("q4", "Toys", 1.0), ("q2", "", None), ("q5", "", 1.0), ("q6", "", 0.0)]
    report = report_shape(spark.createDataFrame(rows, "question string, item string, value double")).first()
    assert report["q4"] == {"null": 5.0, "Toys": 1.0}
    assert (report["q2"], report["q5"], report["q6"]) == (None, 1, 0)


def test_encoding_without_any_category(spark):
    found = encoding.encode_categories(spark.createDataFrame([], "asin string, title string, category string"))
    assert encoding.category_pca(found).collect() == encoding.category_pca_variance(found).collect() == []
    assert tuple(encoding.encoding_summary(found).first()) == (0, [], [])
