"""Profiling jobs: reviewer profiles, missing values, price statistics, category
counts and the rating-price correlation.

All statistics of a report are folded into one aggregation, so each report is
one scan with partial aggregation. Group keys that can be hot (a prolific
reviewer, the most reviewed product, the largest category) only ever meet
partial aggregation before a shuffle, never a per-row join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.functions.columns import (
    first_token,
    helpful_part,
    main_category,
    nan_to_null,
    strip_chars_in_order,
    utc_year,
)
from shelfstat.functions.stats import (
    APPROX_ACCURACY,
    describe_long,
    exact_percentile_scalar,
    exact_percentiles,
    missing_percentages,
    pearson_from_groups,
    rating_groups,
)
from shelfstat.sources.sinks import write_intermediate

PROFILE_COLUMNS = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)

# Characters stripped, in this order, from both ends of the first category
# token of the text export.
CATEGORY_TOKEN_STRIP = "[]'\""


# ---------------------------------------------------------------- reviewers


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: reviews with a product, mean rating, first year, votes.

    Malformed vote text adds no votes instead of failing the job.
    """
    return (
        reviews.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID")
        .agg(
            F.count("asin").alias("number_products_rated"),
            F.avg(nan_to_null("overall")).alias("avg_ratings"),
            F.min("unixReviewTime").alias("_first"),
            F.coalesce(F.sum(helpful_part(1)), F.lit(0)).cast("bigint").alias("helpful_votes"),
            F.coalesce(F.sum(helpful_part(2)), F.lit(0)).cast("bigint").alias("total_votes"),
        )
        .select(
            "reviewerID",
            "number_products_rated",
            "avg_ratings",
            utc_year("_first").alias("reviewing_since"),
            "helpful_votes",
            "total_votes",
        )
    )


def reviewer_profile_summary(profile: DataFrame, approximate: bool = False) -> DataFrame:
    """count, mean, std, min, quartiles, max of each profile column, 2 places."""
    return describe_long(profile, PROFILE_COLUMNS, approximate=approximate, places=2)


# ---------------------------------------------------------------- missing values


def missing_values(df: DataFrame, exclude: Sequence[str] | None = None) -> DataFrame:
    """Percentage of missing values per column, skipping ``exclude`` (default: the first column).

    Floating-point columns also count NaN as missing.
    """
    skip = set(df.columns[:1] if exclude is None else exclude)
    columns = [c for c in df.columns if c not in skip]
    floats = [
        f.name
        for f in df.schema.fields
        if f.name in columns and isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return missing_percentages(df, columns, floats)


# ---------------------------------------------------------------- prices


def price_aggregates(price: Column, approximate: bool = False) -> list[Column]:
    """n_priced, mean, std, (approximate median,) min and max of a price column."""
    aggs = [F.count(price).alias("n_priced"), F.avg(price).alias("mean"), F.stddev_samp(price).alias("std")]
    if approximate:
        aggs.append(F.percentile_approx(price, 0.5, APPROX_ACCURACY).cast("double").alias("median"))
    return aggs + [F.min(price).alias("min"), F.max(price).alias("max")]


PRICE_COLUMNS = ("n_priced", "mean", "std", "median", "min", "max")


def price_stats(
    products: DataFrame, approximate: bool = False, price: Column | None = None
) -> DataFrame:
    """n_priced, mean, std, median, min and max of the prices that are not NULL or NaN.

    The exact median interpolates between the middle values and comes from
    ``exact_percentiles``.
    """
    p = nan_to_null("price") if price is None else price
    stats = products.agg(*price_aggregates(p, approximate))
    if not approximate:
        median = F.get(exact_percentile_scalar(products, p, [0.5]), 0)
        stats = stats.select("*", median.alias("median"))
    return stats.select(*PRICE_COLUMNS)


def price_stats_by_category(products: DataFrame) -> DataFrame:
    """Price statistics per main category, the NULL category included."""
    p = nan_to_null("price")
    cat = main_category().alias("category")
    stats = products.groupBy(cat).agg(F.count(F.lit(1)).alias("products"), *price_aggregates(p))
    medians = exact_percentiles(products.select(cat, p.alias("p")), F.col("p"), [0.5], ["category"])
    s, m = stats.alias("s"), medians.alias("m")
    joined = s.join(m, F.col("s.category").eqNullSafe(F.col("m.category")), "left")
    return joined.select(
        "s.category", "products", "n_priced", "mean", "std", F.get("_q", 0).alias("median"), "min", "max"
    )


# ---------------------------------------------------------------- categories


def category_counts(products: DataFrame) -> DataFrame:
    """Products per main category (typed categories); rows without categories are dropped."""
    return (
        products.where(F.col("categories").isNotNull())
        .groupBy(main_category().alias("category"))
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def category_token(text: str | Column = "categories") -> Column:
    """First category token of the exported text, cut at the first ', '."""
    token = strip_chars_in_order(first_token(text, ", "), CATEGORY_TOKEN_STRIP)
    return F.replace(token, F.lit("\\"), F.lit(""))


def category_counts_token(catalog_text: DataFrame) -> DataFrame:
    """Rows per first category token of the text export, every exported row counted."""
    return (
        catalog_text.where(F.col("categories").isNotNull())
        .groupBy(category_token("categories").alias("category"))
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


# ---------------------------------------------------------------- correlation


def rating_price_groups(
    reviews: DataFrame, priced: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Per catalogue product: its price and the moments of its ratings, for ``pearson_from_groups``.

    ``priced`` holds one row per product id: ``asin``, ``y`` (price, NULL when
    missing), ``copies`` (how many catalogue rows carry that id) and the
    group ``keys``. Reviews are reduced to per-product rating moments before
    the join, so the join and the grouping see one row per product.
    """
    groups = rating_groups(reviews, nan_to_null("overall"))
    joined = groups.join(priced, "asin")
    paired = F.col("y").isNotNull() & (F.col("n") > 0)
    return joined.select(
        *keys,
        F.when(paired, F.col("n") * F.col("copies")).otherwise(F.lit(0)).alias("w"),
        F.when(paired, F.col("x_mean")).alias("x_mean"),
        F.when(paired, F.col("x_m2") * F.col("copies")).alias("x_m2"),
        F.when(paired, F.col("y")).alias("y"),
        "x_min",
        "x_max",
    )


def correlation_from_prices(
    reviews: DataFrame, priced: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Pearson correlation of review rating and product price over joined review rows.

    Both passes of the correlation read the written groups, so the reviews are read once.
    """
    groups = write_intermediate(rating_price_groups(reviews, priced, keys), "rating_price_correlation", "groups")
    return pearson_from_groups(groups, keys)


def catalogue_prices(products: DataFrame, price: Column | None = None) -> DataFrame:
    """(asin, y, copies) for a catalogue whose rows with one id are identical copies."""
    p = nan_to_null("price") if price is None else price
    return products.groupBy("asin").agg(
        F.first(p, ignorenulls=True).alias("y"), F.count(F.lit(1)).alias("copies")
    )


def rating_price_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """corr and n_pairs of (overall, price) over reviews joined to unique-key products."""
    priced = products.select("asin", nan_to_null("price").alias("y"), F.lit(1).alias("copies"))
    return correlation_from_prices(reviews, priced).select("corr", "n_pairs")


def rating_price_correlation_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The rating-price correlation within each main category (NULL category included)."""
    priced = products.select(
        "asin",
        nan_to_null("price").alias("y"),
        F.lit(1).alias("copies"),
        main_category().alias("category"),
    )
    return correlation_from_prices(reviews, priced, ["category"]).select(
        "category", "n_pairs", "corr"
    )


# ---------------------------------------------------------------- brands


def normalised_brand(brand: str | Column = "brand") -> Column:
    """The brand trimmed and lower-cased; NULL when missing or blank."""
    b = F.col(brand) if isinstance(brand, str) else brand
    return F.nullif(F.lower(F.trim(b)), F.lit(""))


def brand_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per normalised brand (NULL for none): products, distinct spellings, priced
    products, mean price, review rows and mean rating of its products.

    Reviews are reduced to one row per product before the catalogue join.
    """
    rating = nan_to_null("overall")
    per_product = (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("rating_count"),
        )
    )
    catalogue = products.select(
        "asin", "brand", normalised_brand().alias("brand_key"), nan_to_null("price").alias("p")
    )
    joined = catalogue.join(per_product, "asin", "left")
    return joined.groupBy(F.col("brand_key").alias("brand")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("brand").alias("spellings"),
        F.count("p").alias("n_priced"),
        F.avg("p").alias("mean_price"),
        F.coalesce(F.sum("review_rows"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
    )
