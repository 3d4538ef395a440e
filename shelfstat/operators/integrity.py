"""Referential-integrity jobs between reviews, catalogue and related-product lists.

Set differences are anti-joins. The side that can hold a hot key (review
rows of the most reviewed product, links to a popular product) is reduced
to distinct keys first, with partial aggregation, so the anti-join sees one
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.columns import digit_bearing, listed_ids

# Characters deleted from each related-id token of the text export.
RELATED_TOKEN_DELETE = "[]{}'"


def unreviewed_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue ids that no review names (exact comparison)."""
    reviewed = reviews.where(F.col("asin").isNotNull()).select("asin").distinct()
    return products.select("asin").join(reviewed, "asin", "left_anti")


def reviews_without_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review product ids absent from the catalogue, with the number of review rows naming each."""
    counts = (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return counts.join(products.select("asin"), "asin", "left_anti")


def related_ids(products: DataFrame) -> DataFrame:
    """Distinct ids listed under any relation of the typed ``related`` maps."""
    ids = products.select(F.explode(listed_ids()).alias("asin"))
    return ids.where(F.col("asin").isNotNull()).distinct()


def dangling_related(products: DataFrame) -> DataFrame:
    """Listed related ids that name no catalogue product."""
    return related_ids(products).join(products.select("asin"), "asin", "left_anti")


def related_id_tokens(catalog_text: DataFrame) -> DataFrame:
    """Distinct related-id tokens of the text export, by the text rule.

    ':' becomes ',', the text is split on ', ', pieces holding a digit are
    kept and the characters []{}' are deleted from them.
    """
    pieces = catalog_text.where(F.col("related").isNotNull()).select(
        F.explode(F.split(F.replace(F.col("related"), F.lit(":"), F.lit(",")), ", ")).alias("piece")
    )
    return (
        pieces.where(digit_bearing("piece"))
        .select(F.translate("piece", RELATED_TOKEN_DELETE, "").alias("asin"))
        .distinct()
    )


def dangling_related_token(catalog_text: DataFrame) -> DataFrame:
    """Related-id tokens of the text export that equal no exported asin."""
    return related_id_tokens(catalog_text).join(catalog_text.select("asin"), "asin", "left_anti")
