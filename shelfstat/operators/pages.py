"""What a shop page shows about a product, as one nested record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import nan_to_null, related_list
from shelfstat.operators.features import ALSO_VIEWED, imputed_title

LATEST_REVIEWS = 5
RATINGS = "array<struct<rating: double, reviews: bigint>>"
REVIEWS = "array<struct<review_date: date, reviewerName: string, overall: double, summary: string, reviewText: string>>"
LISTED = "array<struct<asin: string, title: string, price: double>>"


def rating_spread(clean: DataFrame) -> DataFrame:
    """Per reviewed product: number of reviews, mean rating, and the reviews per rating value, ascending."""
    counts = clean.groupBy("asin", F.col("overall").alias("rating")).agg(F.count("*").alias("reviews"))
    rated = F.when(F.col("rating").isNotNull(), F.col("reviews"))
    return counts.groupBy("asin").agg(
        F.sum("reviews").alias("reviews"), F.try_divide(F.sum(F.col("rating") * F.col("reviews")), F.sum(rated)).alias("mean_rating"),
        F.array_sort(F.collect_list(F.when(F.col("rating").isNotNull(), F.struct("rating", "reviews")))).alias("ratings"))


def latest_reviews(clean: DataFrame, k: int = LATEST_REVIEWS) -> DataFrame:
    """Per reviewed product its ``k`` latest reviews, newest first; each task keeps only ``k`` a product before the shuffle."""
    shown = ("review_date", "reviewerName", "overall", "summary", "reviewText")
    newest = Window.partitionBy("asin").orderBy(F.desc_nulls_last("review_date"), *(F.asc_nulls_first(c) for c in shown[1:]))
    latest = clean.select("asin", *shown, F.row_number().over(newest).alias("place")).where(F.col("place") <= k)
    listed = F.array_sort(F.collect_list(F.struct("place", F.struct(*shown).alias("review"))))
    return latest.groupBy("asin").agg(F.transform(listed, lambda x: x["review"]).alias("latest_reviews"))


def product_pages(products: DataFrame, clean: DataFrame, relation: str = ALSO_VIEWED) -> DataFrame:
    """One record per product: title, price, rating spread, latest reviews and the catalogue products in its ``relation`` list.

    Lists without content are empty. An id that is listed twice stands at its first place.
    """
    cards = products.select("asin", imputed_title().alias("title"), nan_to_null("price").alias("price"))
    listed = products.select(F.col("asin").alias("page"), F.posexplode(F.array_distinct(related_list(relation))).alias("place", "asin"))
    shown = F.array_sort(F.collect_list(F.struct("place", F.struct("asin", "title", "price").alias("card"))))
    also = listed.join(cards, "asin").groupBy(F.col("page").alias("asin")).agg(F.transform(shown, lambda x: x["card"]).alias("listed"))
    pages = cards.join(rating_spread(clean), "asin", "left").join(latest_reviews(clean), "asin", "left").join(also, "asin", "left")

    def filled(name: str, kind: str):
        return F.coalesce(name, F.array().cast(kind)).cast(kind)

    return pages.select("asin", "title", "price", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "mean_rating", filled("ratings", RATINGS).alias("ratings"),
                        filled("latest_reviews", REVIEWS).alias("latest_reviews"), filled("listed", LISTED).alias(relation))
