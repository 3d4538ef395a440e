"""What was known before each review: labelled examples for rating models.

Histories are running totals by day. Reviews are first added up per key and day, so
a much reviewed product is a few thousand rows there and not all of its reviews; the
reviews then look up the totals of their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.operators.features import product_feature_table

PRODUCT_VALUES = ("medianImputedPrice", "category", "bestSalesRank", "countAlsoViewed")


def totals_before(reviews: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and day with a review: the number and the mean rating of the reviews of earlier days.

    Ratings are whole numbers or halves, so their sums are exact in any order.
    """
    days = reviews.where(F.col(key).isNotNull()).groupBy(key, "review_date").agg(F.count("overall").alias("n"), F.sum("overall").alias("total"))
    earlier = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    number = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    return days.select(key, "review_date", number.alias("reviews_before"), F.try_divide(F.sum("total").over(earlier), number).alias("mean_before"))


def with_history(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """``reviews`` with ``<prefix>_reviews_before`` (0 without history) and ``<prefix>_mean_before`` (NULL without).

    Reviews of a popular product share one key per day; adaptive execution splits what is left of a hot day.
    """
    totals = totals_before(reviews, key).select(key, "review_date", F.col("reviews_before").alias(f"{prefix}_reviews_before"), F.col("mean_before").alias(f"{prefix}_mean_before"))
    named = reviews.where(F.col(key).isNotNull()).join(totals, [key, "review_date"]).select(*reviews.columns, *totals.columns[2:])
    return named.union(reviews.where(F.col(key).isNull()).select("*", F.lit(0).cast("long"), F.lit(None).cast("double")))


def rating_training_set(clean: DataFrame, products: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """One labelled example per clean review with a rating and a date.

    It has the history of the product and of the reviewer before that day, and the product's features.
    """
    rated = clean.where("overall IS NOT NULL AND review_date IS NOT NULL").select("reviewerID", "asin", "review_date", "overall")
    known = with_history(with_history(rated, "asin", "product"), "reviewerID", "reviewer")
    values = product_feature_table(products, raw_reviews).select("asin", *PRODUCT_VALUES)
    return known.join(values, "asin", "left").select(
        "reviewerID", "asin", "review_date", "overall", "product_reviews_before", "product_mean_before",
        "reviewer_reviews_before", "reviewer_mean_before", *PRODUCT_VALUES)
