"""A target listed by a third of all related lists: the join is split, and the result stays exact."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shelfstat.operators import features

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@contextlib.contextmanager
def session_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up catalogue: 3000 products, each listing 9 ids; a third of all
    # listed ids are the hot product P0, the rest spread over the catalogue.
    n = 3000
    rows = []
    for i in range(n):
        ids = [f"P{(i * 7 + j * 13) % n}" if j % 3 else "P0" for j in range(9)]
        price = None if i % 11 == 0 else float(i % 97)
        rows.append((f"P{i}", price, ids))
    df = spark.createDataFrame(rows, "asin string, price double, ids array<string>")
    return df.select("asin", "price", F.create_map(F.lit("also_viewed"), "ids").alias("related")), rows


def test_hot_target_join_is_split_and_exact(spark, skewed):
    products, rows = skewed
    prices = {a: p for a, p, _ in rows}
    with session_conf(spark, SKEW_CONF):
        result = features.related_prices(products)
        got = {r["asin"]: (r["countAlsoViewed"], r["meanPriceAlsoViewed"]) for r in result.collect()}
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            result.explain()
    assert "skew=true" in out.getvalue(), out.getvalue()
    for asin, _, ids in rows:
        known = [prices[t] for t in ids if prices.get(t) is not None]
        want = sum(known) / len(known) if known else None
        count, mean = got[asin]
        assert count == len(ids)
        assert (mean is None and want is None) or abs(mean - want) < 1e-9


def test_hot_product_and_prolific_reviewer_match_brute_force(spark):
    import math
    import random

    from shelfstat.operators import features, profiling

    # Made-up reviews: product H holds a third of all rows, reviewer R0 writes
    # a quarter of them; ratings include NULL and NaN, votes include bad text.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        asin = "H" if i % 3 == 0 else f"P{rng.randrange(200)}"
        reviewer = "R0" if i % 4 == 0 else f"R{rng.randrange(1, 400)}"
        rating = rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, None, float("nan")])
        votes = rng.choice(["[1, 2]", "[0, 0]", "[3,4]", None, "[5, 9]"])
        rows.append((reviewer, asin, rating, 1300000000 + i * 1000, votes))
    reviews = spark.createDataFrame(
        rows, "reviewerID string, asin string, overall double, unixReviewTime bigint, helpful string"
    )
    price_rows = [("H", 10.0)] + [(f"P{i}", float(i % 50) if i % 9 else None) for i in range(200)]
    prices = dict(price_rows)
    products = spark.createDataFrame(price_rows, "asin string, price double")

    def valid(r):
        return r is not None and not math.isnan(r)

    got = {r["asin"]: (r["meanRating"], r["countRating"]) for r in features.product_ratings(products, reviews).collect()}
    for asin in got:
        mine = [r for r in rows if r[1] == asin]
        ratings = [r[2] for r in mine if valid(r[2])]
        want_mean = sum(ratings) / len(ratings) if ratings else None
        mean, count = got[asin]
        assert count == (len(mine) or None)
        assert (mean is None and want_mean is None) or math.isclose(mean, want_mean, rel_tol=1e-12)

    profile = {r["reviewerID"]: r for r in profiling.reviewer_profile(reviews).collect()}
    r0 = [r for r in rows if r[0] == "R0"]
    good = [r[4] for r in r0 if r[4] in ("[1, 2]", "[0, 0]", "[5, 9]")]
    assert profile["R0"]["number_products_rated"] == len(r0)
    assert profile["R0"]["helpful_votes"] == sum(int(v[1]) for v in good)
    assert profile["R0"]["total_votes"] == sum(int(v.split(", ")[1][:-1]) for v in good)

    pairs = [(r[2], prices.get(r[1])) for r in rows]
    pairs = [(x, y) for x, y in pairs if valid(x) and y is not None]
    n = len(pairs)
    mx, my = sum(x for x, _ in pairs) / n, sum(y for _, y in pairs) / n
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    corr = profiling.rating_price_correlation(reviews, products).collect()[0]
    assert corr["n_pairs"] == n and math.isclose(corr["corr"], sxy / math.sqrt(sxx * syy), rel_tol=1e-9)
