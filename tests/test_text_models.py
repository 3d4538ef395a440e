"""Suggested categories and text ratings against exact solutions in plain Python and numpy."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shelfstat.operators import text_ratings, title_categories
from shelfstat.plans import text_models
from shelfstat.sources.tables import read_product_catalog


def suggested(known: list, titles: dict) -> dict:
    """Category and probability per title, in exact fractions; ``known`` holds (title, category)."""
    words, products = defaultdict(Counter), Counter()
    for title, category in known:
        products[category] += 1
        words[category].update(w for w in (title or "").lower().split(" ") if w)
    vocabulary = {w for counts in words.values() for w in counts}
    found = {}
    for key, title in titles.items():
        used = [w for w in (title or "").lower().split(" ") if w in vocabulary]
        scores = {c: Fraction(n, len(known)) * math.prod(Fraction(words[c][w] + 1, words[c].total() + len(vocabulary)) for w in used) for c, n in products.items()}
        best = min(scores, key=lambda c: (-scores[c], c.encode()), default=None)
        found[key] = (best, float(scores[best] / sum(scores.values())) if scores else None)
    return found


def assert_suggested(found, expected: dict) -> None:
    got = {r["asin"]: (r["category"], r["probability"]) for r in found.collect()}
    assert {k: c for k, (c, _) in got.items()} == {k: c for k, (c, _) in expected.items()}
    assert all(p == (expected[k][1] and pytest.approx(expected[k][1], rel=1e-9)) for k, (_, p) in got.items())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_missing_categories_match_exact_scores(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = read_product_catalog(spark, data_dir).collect()
    given = {r["asin"]: r["categories"][0][0] if r["categories"] and r["categories"][0] and r["categories"][0][0] else None for r in rows}
    expected = suggested([(r["title"], given[r["asin"]]) for r in rows if given[r["asin"]]], {r["asin"]: r["title"] for r in rows if not given[r["asin"]]})
    found = text_models.fill_missing_categories(spark, data_dir)
    assert_suggested(found.where("filled"), expected)
    assert {r["asin"]: (r["category"], r["probability"]) for r in found.where("NOT filled").collect()} == {k: (c, None) for k, c in given.items() if c}


def test_ties_long_titles_and_no_categories(spark):
    # Made-up titles: b and a use mirrored words; z is large but shares no word; "lamp " * 300 underflows plain products.
    known = [("red lamp", "b"), ("red bulb", "a"), *[("x", "z")] * 9, (None, "n")]
    titles = {"tie": "RED", "unknown": "blue", "none": None, "empty": "  ", "long": "lamp " * 300, "both": "bulb  red lamp", "large": "red x x"}
    rows = spark.createDataFrame([("k", *row) for row in known], "asin string, title string, category string")
    others = spark.createDataFrame(list(titles.items()), "asin string, title string")
    assert_suggested(title_categories.suggest_categories(title_categories.fit_title_categories(rows), others), suggested(known, titles))
    assert_suggested(title_categories.suggest_categories(title_categories.fit_title_categories(rows.limit(0)), others), dict.fromkeys(titles, (None, None)))


def test_trial_suggests_most_categories_of_telling_titles(spark):
    rows = [(f"B{i}", f"item {i} {'lamp' if i % 2 else 'book'}", [["Light" if i % 2 else "Read"]]) for i in range(200)]
    trial = title_categories.trial_accuracy(spark.createDataFrame(rows, "asin string, title string, categories array<array<string>>")).first()
    assert 20 < trial["products"] < 90 and trial["share_right"] == 1.0


def solved(rated: list) -> tuple[dict, float]:
    """Weights and constant of the penalised least squares, from the linear system itself."""
    texts = [set(re.findall(r"[^\W_]+", (text or "").lower())) for text, _ in rated]
    at = {w: i for i, w in enumerate(sorted(set().union(*texts)))}
    x, y = np.zeros((len(rated), len(at))), np.array([r for _, r in rated])
    for i, words in enumerate(texts):
        x[i, [at[w] for w in words]] = 1
    centred = x - x.mean(axis=0)
    # The same solution in as many unknowns as there are rows.
    weights = centred.T @ np.linalg.solve(centred @ centred.T + np.eye(len(rated)), y - y.mean())
    return dict(zip(at, weights)), y.mean() - x.mean(axis=0) @ weights


def test_text_ratings_without_words_or_ratings(spark):
    reviews = text_ratings.with_words(spark.createDataFrame([("?!", 2.0), (None, 5.0), ("good", None)], "reviewText string, overall double"))
    for rated, expected in ((reviews.where("overall IS NOT NULL"), 3.5), (reviews.limit(0), None)):
        model = text_ratings.fit_text_ratings(rated)
        assert [r["text_rating"] for r in text_ratings.rate_texts(model, reviews, rated).collect()] == [expected] * 3
