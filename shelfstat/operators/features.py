"""Product features derived from reviews and from the nested catalogue columns.

Every per-product job keeps exactly one row per catalogue product. Review
aggregates are computed on their own first, with partial aggregation, and
then left-joined on ``asin``; the aggregated side has at most one row per
key, so a product holding a large share of all reviews never becomes a hot
join key. Related-list features scan the catalogue once and group the
priced listings by the listing product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.columns import (
    best_sales_category,
    best_sales_rank,
    main_category,
    nan_to_null,
    related_list,
)
from shelfstat.functions.stats import APPROX_ACCURACY, exact_percentile_scalar, moment_columns

ALSO_VIEWED = "also_viewed"
UNKNOWN_TITLE = "unknown"


# ---------------------------------------------------------------- reports

# The four catalogue feature reports and their keys, in report order.
SUMMARY_REPORTS = {
    "mcr": ["count_total", "mean_meanRating", "variance_meanRating", "numNulls_meanRating",
            "mean_countRating", "variance_countRating", "numNulls_countRating"],
    "fcs": ["count_total", "mean_bestSalesRank", "variance_bestSalesRank", "numNulls_category",
            "countDistinct_category", "numNulls_bestSalesCategory", "countDistinct_bestSalesCategory"],
    "fr": ["count_total", "mean_meanPriceAlsoViewed", "variance_meanPriceAlsoViewed",
           "numNulls_meanPriceAlsoViewed", "mean_countAlsoViewed", "variance_countAlsoViewed",
           "numNulls_countAlsoViewed"],
    "d": ["count_total", "mean_meanImputedPrice", "variance_meanImputedPrice", "numNulls_meanImputedPrice",
          "mean_medianImputedPrice", "variance_medianImputedPrice", "numNulls_medianImputedPrice",
          "numUnknowns_unknownImputedTitle"],
}


def _summary(df: DataFrame, columns: Callable[[Column], list[Column]]) -> DataFrame:
    total = F.count(F.lit(1))
    return df.agg(total.alias("count_total"), *columns(total))


def feature_summaries(table: DataFrame) -> DataFrame:
    """All four feature reports as one row, from one aggregation over the feature table.

    Every statistic of the mcr, fcs, fr and d reports is an aggregate of a
    per-product column, so one pass over ``product_feature_table`` serves
    them all; select ``SUMMARY_REPORTS[name]`` for one report.
    """
    total = F.count(F.lit(1))
    return table.agg(
        total.alias("count_total"),
        *ratings_summary_columns(total),
        *flatten_summary_columns(total),
        *related_summary_columns(total),
        *impute_summary_columns(total),
    )


# ---------------------------------------------------------------- ratings


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: meanRating (NULL and NaN skipped) and countRating (all rows)."""
    return (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.avg(nan_to_null("overall")).alias("meanRating"),
            F.count(F.lit(1)).alias("countRating"),
        )
    )


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with the mean and count of its reviews' ratings.

    Products without a review get NULL for both; reviews of unknown products
    are ignored.
    """
    return products.select("asin").join(rating_stats(reviews), "asin", "left")


def ratings_summary_columns(total: Column) -> list[Column]:
    return [*moment_columns("meanRating", total), *moment_columns("countRating", total)]


def product_ratings_summary(ratings: DataFrame) -> DataFrame:
    """count_total, then mean, sample variance and NULL count of meanRating and countRating."""
    return _summary(ratings, ratings_summary_columns)


# ---------------------------------------------------------------- flattening


def flatten_columns() -> dict[str, Column]:
    return {
        "category": main_category("categories"),
        "bestSalesCategory": best_sales_category("salesRank"),
        "bestSalesRank": best_sales_rank("salesRank"),
    }


def flatten_catalog(products: DataFrame) -> DataFrame:
    """Main category and the first sales-rank entry (stored order) of each product."""
    return products.select("asin", *[c.alias(n) for n, c in flatten_columns().items()])


def flatten_summary_columns(total: Column) -> list[Column]:
    rank = F.col("bestSalesRank").cast("double")
    return [
        F.avg(rank).alias("mean_bestSalesRank"),
        F.var_samp(rank).alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    ]


def flatten_catalog_summary(flat: DataFrame) -> DataFrame:
    """count_total, mean and variance of the first sales rank, NULL and distinct counts of the categories."""
    return _summary(flat, flatten_summary_columns)


# ---------------------------------------------------------------- related products


def known_prices(products: DataFrame) -> DataFrame:
    """(target, target_price) for products whose price is neither NULL nor NaN."""
    return products.select(
        F.col("asin").alias("target"), nan_to_null("price").alias("target_price")
    ).where(F.col("target_price").isNotNull())


def _priced_lists(rows: DataFrame, products: DataFrame, keys: list[str], length: str) -> DataFrame:
    """Per ``keys``: the list length and the mean price of the listed products.

    ``rows`` holds one row per listed id (``target``), and one row with a
    NULL target for an empty or missing list, so the catalogue is scanned
    once. Rows without a target get a join key derived from the listing
    product that matches no product id: they spread over the join
    partitions instead of piling up in one the way NULL keys would. The
    price side has one row per product; adaptive execution broadcasts it
    when small and splits skewed partitions of popular targets otherwise.
    Every listing of a product counts once in the mean.
    """
    no_target = F.concat(F.lit("\u0000"), F.col("asin"))
    keyed = rows.withColumn("_key", F.coalesce(F.col("target"), no_target))
    prices = known_prices(products).withColumnRenamed("target", "_key")
    return (
        keyed.join(prices, "_key", "left")
        .groupBy(*keys)
        .agg(F.max(length).alias(length), F.avg("target_price").alias("mean_price"))
    )


def related_prices(products: DataFrame, relation: str = ALSO_VIEWED) -> DataFrame:
    """Per product: length of the ``relation`` list and the mean price of its products.

    countAlsoViewed is NULL when the map is NULL or lacks the key, 0 for an
    empty list; unknown ids and unpriced products are left out of the mean.
    """
    listed = related_list(relation)
    rows = products.select(
        "asin", F.array_size(listed).alias("countAlsoViewed"), F.explode_outer(listed).alias("target")
    )
    return _priced_lists(rows, products, ["asin"], "countAlsoViewed").select(
        "asin", "countAlsoViewed", F.col("mean_price").alias("meanPriceAlsoViewed")
    )


def related_price_gap(products: DataFrame, relation: str = ALSO_VIEWED) -> DataFrame:
    """Per product: its price (NaN as NULL), the mean price of its ``relation``
    products, and the gap between them (NULL when either is missing).

    Both inputs have one row per product and the related side is already
    partitioned by asin, so the join moves the catalogue prices only.
    """
    prices = products.select("asin", nan_to_null("price").alias("price"))
    rel = related_prices(products, relation)
    return prices.join(rel, "asin", "left").select(
        "asin",
        "price",
        "meanPriceAlsoViewed",
        (F.col("price") - F.col("meanPriceAlsoViewed")).alias("price_gap"),
    )


def related_summary_columns(total: Column) -> list[Column]:
    return [*moment_columns("meanPriceAlsoViewed", total), *moment_columns("countAlsoViewed", total)]


def related_prices_summary(rel: DataFrame) -> DataFrame:
    """count_total, then mean, sample variance and NULL count of both related-price columns."""
    return _summary(rel, related_summary_columns)


def never_listed_mean_price(products: DataFrame, relation: str = ALSO_VIEWED) -> DataFrame:
    """One row: the mean price of the products that no ``relation`` list names."""
    listed = products.select(F.explode(related_list(relation)).alias("asin")).distinct()
    unlisted = products.join(listed, "asin", "left_anti")
    return unlisted.agg(F.avg(nan_to_null("price")).alias("meanPriceAlsoViewed"))


def related_prices_unlisted_summary(
    products: DataFrame, rel: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """The related-products report where never-listed products add one extra value.

    The never-listed products are treated as one more group whose mean price
    enters the meanPriceAlsoViewed statistics (when it exists).
    """
    per_product = rel.select(
        "meanPriceAlsoViewed", "countAlsoViewed", F.lit(1).alias("_product")
    )
    extra = never_listed_mean_price(products, relation).select(
        "meanPriceAlsoViewed",
        F.lit(None).cast("int").alias("countAlsoViewed"),
        F.lit(0).alias("_product"),
    )
    total = F.sum("_product")
    return (
        per_product.unionByName(extra)
        .agg(
            total.cast("bigint").alias("count_total"),
            *moment_columns("meanPriceAlsoViewed", total),
            *moment_columns("countAlsoViewed", total),
        )
        .select(
            "count_total",
            "mean_meanPriceAlsoViewed",
            "variance_meanPriceAlsoViewed",
            F.col("numNulls_meanPriceAlsoViewed").cast("bigint"),
            "mean_countAlsoViewed",
            "variance_countAlsoViewed",
            F.col("numNulls_countAlsoViewed").cast("bigint"),
        )
    )


def related_prices_by_relation(products: DataFrame) -> DataFrame:
    """List length and mean listed price for every relation key of every product."""
    lists = products.select("asin", F.explode("related").alias("relation", "ids"))
    rows = lists.select(
        "asin", "relation", F.array_size("ids").alias("list_length"), F.explode_outer("ids").alias("target")
    )
    return _priced_lists(rows, products, ["asin", "relation"], "list_length").select(
        "asin", "relation", "list_length", "mean_price"
    )


def related_edges(products: DataFrame) -> DataFrame:
    """The product graph: one row per listed id, with relation, position and known flag."""
    lists = products.select("asin", F.explode("related").alias("relation", "ids"))
    edges = lists.select("asin", "relation", F.posexplode("ids").alias("position", "target"))
    catalogue = products.select(F.col("asin").alias("target"), F.lit(True).alias("known"))
    return edges.join(catalogue, "target", "left").select(
        "asin",
        "relation",
        F.col("position").cast("int").alias("position"),
        "target",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def sales_rank_entries(products: DataFrame) -> DataFrame:
    """One row per salesRank entry, keeping the stored entry order."""
    entries = products.select(
        "asin", F.posexplode(F.map_entries("salesRank")).alias("position", "entry")
    )
    return entries.select(
        "asin",
        F.col("position").cast("int").alias("position"),
        F.col("entry.key").alias("rank_category"),
        F.col("entry.value").alias("sales_rank"),
    )


def category_paths(products: DataFrame) -> DataFrame:
    """One row per element of every category path, with path index and depth."""
    paths = products.select("asin", F.posexplode("categories").alias("path_index", "path"))
    return paths.select(
        "asin",
        F.col("path_index").cast("int").alias("path_index"),
        F.posexplode("path").alias("level", "category_name"),
    ).select("asin", "path_index", F.col("level").cast("int").alias("level"), "category_name")


# ---------------------------------------------------------------- imputation


def narrowed_price(price: str = "price") -> Column:
    return F.col(price).cast("float")


def price_fills(products: DataFrame, approximate: bool = False) -> Column:
    """One scalar subquery: struct(mean_fill, median_fill) of the 32-bit prices.

    The mean is taken in double and then narrowed; the median is an observed
    price, the one at rank ceil(n/2), found exactly by ``exact_percentiles``.
    ``approximate`` uses percentile_approx instead, in one pass.
    """
    priced = products.select(nan_to_null(narrowed_price()).alias("p"))
    if approximate:
        median = F.percentile_approx("p", 0.5, APPROX_ACCURACY)
    else:
        median = F.get(exact_percentile_scalar(priced, F.col("p"), [0.5], observed=True), 0)
    fills = F.struct(F.avg("p").cast("float").alias("mean_fill"), median.cast("float").alias("median_fill"))
    return priced.agg(fills.alias("fills")).scalar()


def imputed_title(title: str = "title") -> Column:
    return F.coalesce(F.nullif(F.col(title), F.lit("")), F.lit(UNKNOWN_TITLE))


def with_price_fills(products: DataFrame, approximate: bool = False) -> DataFrame:
    """The catalogue with a ``_fills`` struct column (the subquery is evaluated once)."""
    return products.select("*", price_fills(products, approximate).alias("_fills"))


def impute_columns() -> dict[str, Column]:
    """Imputed columns over a frame carrying ``_fills`` (see ``with_price_fills``)."""
    p = nan_to_null(narrowed_price())
    return {
        "meanImputedPrice": F.coalesce(p, F.col("_fills.mean_fill")),
        "medianImputedPrice": F.coalesce(p, F.col("_fills.median_fill")),
        "unknownImputedTitle": imputed_title(),
    }


def impute_catalog(products: DataFrame, approximate: bool = False) -> DataFrame:
    """Fill missing prices with the mean and with the median, missing titles with 'unknown'."""
    filled = with_price_fills(products, approximate)
    return filled.select("asin", *[c.alias(n) for n, c in impute_columns().items()])


def impute_summary_columns(total: Column) -> list[Column]:
    aggs = []
    for c in ("meanImputedPrice", "medianImputedPrice"):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"mean_{c}"),
            F.var_samp(x).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    aggs.append(
        F.count_if(F.col("unknownImputedTitle") == F.lit(UNKNOWN_TITLE)).alias(
            "numUnknowns_unknownImputedTitle"
        )
    )
    return aggs


def impute_catalog_summary(imputed: DataFrame) -> DataFrame:
    """count_total, mean, variance and NULL count of both imputed prices, and 'unknown' titles."""
    return _summary(imputed, impute_summary_columns)


# ---------------------------------------------------------------- combined tables


def processed_products(products: DataFrame) -> DataFrame:
    """Imputed title and main category of every product that has a main category."""
    return products.select(
        "asin", imputed_title().alias("title"), main_category().alias("category")
    ).where(F.col("category").isNotNull())


def product_feature_table(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per product: rating, flattening, related-price and imputation features.

    The projections (flattening, imputation) ride along with the catalogue
    scan; the two aggregates are joined on ``asin``, and after the first
    join the output is already partitioned by ``asin``, so the second join
    does not shuffle the catalogue again.
    """
    base = with_price_fills(products).select(
        "asin",
        *[c.alias(n) for n, c in flatten_columns().items()],
        *[c.alias(n) for n, c in impute_columns().items()],
    )
    rel = related_prices(products)
    return (
        base.join(rating_stats(reviews), "asin", "left")
        .join(rel, "asin", "left")
        .select(
            "asin",
            "meanRating",
            "countRating",
            "category",
            "bestSalesCategory",
            "bestSalesRank",
            "countAlsoViewed",
            "meanPriceAlsoViewed",
            "meanImputedPrice",
            "medianImputedPrice",
            "unknownImputedTitle",
        )
    )
