"""Patterns over who reviewed what and when.

* ``review_bursts``: each product's busiest week, and how it rates against the rest.
* ``co_reviewed_products``: products that the same people review more often than by chance.

Both take the clean reviews (see ``operators.review_text``).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import listed_ids
from shelfstat.sources.sinks import write_intermediate

WEEK_DAYS = 7
# Reviewers that two products must share: so many, and this share of all reviewers.
MIN_SHARED = 2
MIN_SHARE = Fraction(1, 1000)


def review_bursts(clean: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Per product with a dated review: its ``days`` busiest consecutive days and the mean ratings inside and outside them.

    Reviews are added up per product and day first, so the window of a much reviewed product holds
    its days and not its reviews. The earliest of equally busy weeks counts. Ratings are whole
    numbers or halves, so their sums are exact in any order.
    """
    by_day = clean.where("review_date IS NOT NULL").groupBy("asin", "review_date").agg(
        F.count("*").alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("total"))
    week = Window.partitionBy("asin").orderBy(F.unix_date("review_date")).rangeBetween(0, days - 1)
    weeks = by_day.select("*", F.struct(F.sum("n").over(week).alias("n"), F.sum("rated").over(week).alias("rated"),
                                        F.sum("total").over(week).alias("total"), F.col("review_date").alias("start")).alias("week"))
    found = weeks.groupBy("asin").agg(
        F.sum("n").alias("reviews"), F.sum("rated").alias("rated"), F.sum("total").alias("total"),
        F.min_by("week", F.struct(-F.col("week.n"), "week.start")).alias("burst"))
    rest = F.coalesce("total", F.lit(0.0)) - F.coalesce("burst.total", F.lit(0.0))
    return found.select(
        "asin", "reviews", F.col("burst.start").alias("burst_start"), F.col("burst.n").alias("burst_reviews"),
        F.try_divide("burst.total", "burst.rated").alias("burst_mean_rating"),
        F.try_divide(rest, F.col("rated") - F.col("burst.rated")).alias("other_mean_rating"))


def co_reviewed_products(clean: DataFrame, products: DataFrame, min_share: Fraction | str = MIN_SHARE) -> DataFrame:
    """Pairs of products that share at least ``min_share`` of all reviewers (and two), with their lift.

    Both products of such a pair have that many reviewers themselves. All reviewers together have a fixed number of
    reviews each on average, so however large the input, at most (that average / ``min_share``) products are left to pair up; the
    long tail never enters the join. Pairs are counted in each task before the shuffle.
    """
    reviewed = write_intermediate(clean.where("reviewerID IS NOT NULL").select("reviewerID", "asin").distinct(), "co_reviewed_products", "reviewed")
    everyone = reviewed.select("reviewerID").distinct().count()
    least = max(MIN_SHARED, math.ceil(Fraction(min_share) * everyone))
    sizes = write_intermediate(reviewed.groupBy("asin").agg(F.count("*").alias("reviewers")).where(F.col("reviewers") >= least), "co_reviewed_products", "sizes")
    popular = reviewed.join(sizes, "asin", "left_semi")
    first, second = (popular.select("reviewerID", F.col("asin").alias(f"asin_{x}")) for x in "ab")
    pairs = first.join(second, "reviewerID").where("asin_a < asin_b").groupBy("asin_a", "asin_b").agg(F.count("*").alias("reviewers_both"))
    pairs = pairs.where(F.col("reviewers_both") >= least)
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("asin").alias(f"asin_{x}"), F.col("reviewers").alias(f"reviewers_{x}")), f"asin_{x}")
    links = products.join(sizes, "asin", "left_semi").select("asin", F.explode(listed_ids()).alias("listed"))
    links = links.select(F.least("asin", "listed").alias("asin_a"), F.greatest("asin", "listed").alias("asin_b"), F.lit(True).alias("linked")).distinct()
    lift = F.col("reviewers_both") * F.lit(float(everyone)) / (F.col("reviewers_a").cast("double") * F.col("reviewers_b"))
    return pairs.join(links, ["asin_a", "asin_b"], "left").select(
        "asin_a", "asin_b", "reviewers_a", "reviewers_b", "reviewers_both", lift.alias("lift"), F.coalesce("linked", F.lit(False)).alias("listed"))
