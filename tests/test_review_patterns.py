"""Bursts, shared reviewers and product pages against DuckDB statements, plain Python and small made-up rows."""

import datetime
import json
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shelfstat.operators import pages as page_ops
from shelfstat.operators import review_patterns as ops
from shelfstat.plans import review_patterns
from tests.oracle import assert_same
from tests.test_graph import products


def test_bursts_match_statement(spark, data_dir):
    assert_same(review_patterns.review_bursts(spark, data_dir), review_patterns.REVIEW_BURSTS_SQL, data_dir)


def test_shared_reviewers_match_statement(spark, data_dir):
    assert_same(review_patterns.co_reviewed_products(spark, data_dir), review_patterns.CO_REVIEWED_PRODUCTS_SQL, data_dir)


def test_equal_bursts_and_missing_ratings(spark):
    day = datetime.date(2020, 1, 1)
    rows = [("A", 0, 5.0), ("A", 6, None), ("A", 7, 1.0), ("A", 20, None), ("B", 3, None), ("C", None, 4.0)]
    clean = spark.createDataFrame([(a, None if d is None else day + datetime.timedelta(d), r) for a, d, r in rows], "asin string, review_date date, overall double")
    found = {r["asin"]: tuple(r)[1:] for r in ops.review_bursts(clean).collect()}
    # Days 0 to 6 and 6 to 12 hold two reviews each; the earlier week counts.
    assert found == {"A": (4, day, 2, 5.0, 1.0), "B": (1, day + datetime.timedelta(3), 1, None, None)}


def test_pairs_at_the_exact_share(spark):
    """Made-up reviewers: 100 review HOT, 3 of them P too, 2 of them Q; one person reviews everything."""
    catalogue = products(spark, {"HOT": {"related": {"a": None, "b": ["P", None]}}, "P": {}, "Q": {}, "R": {}})
    rows = [(f"R{i}", "HOT") for i in range(99)] * 2 + [("R0", "P"), ("R1", "P"), ("R2", "Q"), (None, "P"), (None, "HOT")] + [("ALL", x) for x in ("HOT", "P", "Q", "R")]
    clean = spark.createDataFrame(rows, "reviewerID string, asin string")
    both = {share: {(r["asin_a"], r["asin_b"]): (r["reviewers_both"], r["lift"], r["listed"]) for r in ops.co_reviewed_products(clean, catalogue, share).collect()}
            for share in (Fraction(1, 1000), "0.03", "0.031")}
    assert both["0.03"] == {("HOT", "P"): (3, 1.0, True)} and both["0.031"] == {}
    assert both[Fraction(1, 1000)] == {("HOT", "P"): (3, 1.0, True), ("HOT", "Q"): (2, 1.0, False)}


def expected_pages(catalogue: list, clean: list) -> dict:
    """The pages by plain Python."""
    cards = {p["asin"]: (p["asin"], p["title"] or "unknown", None if p["price"] != p["price"] else p["price"]) for p in catalogue}
    reviews = defaultdict(list)
    for r in clean:
        reviews[r["asin"]].append(r)
    found = {}
    for p in catalogue:
        own = reviews[p["asin"]]
        rated = [r["overall"] for r in own if r["overall"] is not None]
        texts = [tuple(r[c] for c in ("review_date", "reviewerName", "overall", "summary", "reviewText")) for r in own]
        texts.sort(key=lambda t: (t[0] is None, -t[0].toordinal() if t[0] else 0, *((x is not None, x or 0 if isinstance(x, float) or x is None else x.encode()) for x in t[1:])))
        listed = dict.fromkeys(x for x in (p["related"] or {}).get("also_viewed") or [] if x in cards)
        found[p["asin"]] = (*cards[p["asin"]], len(own), sum(rated) / len(rated) if rated else None, sorted(Counter(rated).items()), texts[:5], [cards[x] for x in listed])
    return found


def test_page_without_anything(spark):
    clean = spark.createDataFrame([], "asin string, review_date date, reviewerName string, overall double, summary string, reviewText string")
    assert tuple(page_ops.product_pages(products(spark, {"A": {}}), clean).first()) == ("A", "unknown", None, 0, None, [], [], [])
