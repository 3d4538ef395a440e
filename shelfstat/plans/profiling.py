"""Profiling jobs over a data folder: reviewer profiles, missing values, price
statistics, category counts and rating-price correlations.

The ``*_SQL`` constants state the same results as DuckDB SQL over views named
after the tables; the tests compare each job with its statement. Jobs whose
result is approximate by design have no statement; their tests check the
allowed rank error instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators import profiling as ops
from shelfstat.sources.sinks import new_run_dir, save_report, write_intermediate, write_table
from shelfstat.sources.tables import read_catalog_text, read_product_catalog, read_user_reviews


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reviewer counts, mean rating, first review year and vote sums."""
    return ops.reviewer_profile(read_user_reviews(spark, data_dir))


def profile_report(long: DataFrame) -> DataFrame:
    """The description as one JSON-ready row: {column: {statistic: value}}."""
    stats = long.groupBy("column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("statistic", "value"))).alias("stats")
    )
    return stats.agg(
        *[
            F.first(F.when(F.col("column_name") == c, F.col("stats")), ignorenulls=True).alias(c)
            for c in ops.PROFILE_COLUMNS
        ]
    )


def _reviewer_profile_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None, approximate: bool, job: str
) -> DataFrame:
    # Every column's quartiles read the profile again, so it is written once.
    profile = reviewer_profile(spark, data_dir)
    if not approximate:
        profile = write_intermediate(profile, job, "profile")
    long = ops.reviewer_profile_summary(profile, approximate=approximate)
    run = new_run_dir(spark, job, out_dir)
    saved = write_table(long, run, "description")
    save_report(profile_report(saved), run, "results_1A")
    return saved


def reviewer_profile_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Description of the reviewer profile (exact quartiles), saved as ``results_1A``."""
    return _reviewer_profile_summary(spark, data_dir, out_dir, False, "reviewer_profile_summary")


def reviewer_profile_summary_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Description of the reviewer profile with bounded-memory approximate quartiles."""
    return _reviewer_profile_summary(spark, data_dir, out_dir, True, "reviewer_profile_summary_approx")


def missing_values_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage missing per review column except the first (NaN ratings count as missing)."""
    return ops.missing_values(read_user_reviews(spark, data_dir))


def missing_values_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage missing per typed catalogue column except the first (NaN prices count)."""
    return ops.missing_values(read_product_catalog(spark, data_dir))


def missing_values_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of NULL per column of the text export except the first, every row counted."""
    return ops.missing_values(read_catalog_text(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price statistics with the exact interpolated median."""
    return ops.price_stats(read_product_catalog(spark, data_dir))


def price_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price statistics with a bounded-memory approximate median."""
    return ops.price_stats(read_product_catalog(spark, data_dir), approximate=True)


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per main category."""
    return ops.price_stats_by_category(read_product_catalog(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per main category of the typed categories."""
    return ops.category_counts(read_product_catalog(spark, data_dir))


def category_counts_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first category token of the text export."""
    return ops.category_counts_token(read_catalog_text(spark, data_dir))


def rating_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of rating and price over reviews joined to products."""
    return ops.rating_price_correlation(
        read_user_reviews(spark, data_dir), read_product_catalog(spark, data_dir)
    )


def rating_price_correlation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating-price correlation within each main category."""
    return ops.rating_price_correlation_by_category(
        read_user_reviews(spark, data_dir), read_product_catalog(spark, data_dir)
    )


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, spellings, prices, review volume and mean rating per normalised brand."""
    return ops.brand_summary(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

HELPFUL_REGEX = r"\[([0-9]+), ([0-9]+)\]"


def _vote_sql(group: int) -> str:
    return (
        f"CASE WHEN regexp_full_match(helpful, '{HELPFUL_REGEX}') "
        f"THEN TRY_CAST(regexp_extract(helpful, '{HELPFUL_REGEX}', {group}) AS BIGINT) END"
    )


REVIEWER_PROFILE_SQL = f"""
SELECT reviewerID,
       count(asin) AS number_products_rated,
       avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_ratings,
       CAST(year(DATE '1970-01-01' + CAST(floor(min(unixReviewTime) / 86400) AS INTEGER)) AS INTEGER)
           AS reviewing_since,
       CAST(coalesce(sum({_vote_sql(1)}), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum({_vote_sql(2)}), 0) AS BIGINT) AS total_votes
FROM user_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


def _describe_sql(source: str, columns: tuple[str, ...]) -> str:
    parts = []
    for c in columns:
        x = f"CAST({c} AS DOUBLE)"
        stats = {
            "count": f"CAST(count({x}) AS DOUBLE)",
            "mean": f"avg({x})",
            "std": f"stddev_samp({x})",
            "min": f"min({x})",
            "25%": f"quantile_cont({x}, 0.25)",
            "50%": f"quantile_cont({x}, 0.5)",
            "75%": f"quantile_cont({x}, 0.75)",
            "max": f"max({x})",
        }
        names = ", ".join(f"'{s}'" for s in stats)
        values = ", ".join(f"round_even({e} * 100, 0) / 100" for e in stats.values())
        parts.append(
            f"SELECT '{c}' AS column_name, unnest([{names}]) AS statistic, "
            f"unnest([{values}]) AS value FROM ({source})"
        )
    return "\nUNION ALL\n".join(parts)


REVIEWER_PROFILE_SUMMARY_SQL = _describe_sql(REVIEWER_PROFILE_SQL, ops.PROFILE_COLUMNS)

REVIEW_COLUMNS = (
    "asin", "reviewerName", "helpful", "reviewText", "overall", "summary", "unixReviewTime", "reviewTime",
)
CATALOG_COLUMNS = (
    "title", "price", "imUrl", "brand", "categories", "salesRank", "related", "description",
)


def _missing_sql(table: str, columns: tuple[str, ...], nan_columns: tuple[str, ...] = ()) -> str:
    exprs = []
    for c in columns:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in nan_columns else "")
        exprs.append(f"CAST(100 * count(*) FILTER (WHERE {cond}) AS DOUBLE) / count(*)")
    names = ", ".join(f"'{c}'" for c in columns)
    aliases = ", ".join(f"{e} AS m{i}" for i, e in enumerate(exprs))
    values = ", ".join(f"m{i}" for i in range(len(exprs)))
    return (
        f"SELECT unnest([{names}]) AS column_name, unnest([{values}]) AS pct_missing "
        f"FROM (SELECT {aliases} FROM {table})"
    )


MISSING_VALUES_REVIEWS_SQL = _missing_sql("user_reviews", REVIEW_COLUMNS, ("overall",))
MISSING_VALUES_CATALOG_SQL = _missing_sql("product_catalog", CATALOG_COLUMNS, ("price",))
MISSING_VALUES_CATALOG_TEXT_SQL = _missing_sql("catalog_text", CATALOG_COLUMNS)

PRICE_AGGS_SQL = """count(p) AS n_priced, avg(p) AS "mean", stddev_samp(p) AS std,
       median(p) AS median, min(p) AS "min", max(p) AS "max\""""

PRICE_STATS_SQL = f"""
SELECT {PRICE_AGGS_SQL}
FROM (SELECT CASE WHEN isnan(price) THEN NULL ELSE price END AS p FROM product_catalog)
"""

PRICE_STATS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS products, {PRICE_AGGS_SQL}
FROM (
    SELECT nullif(categories[1][1], '') AS category,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS p
    FROM product_catalog
) GROUP BY category
"""

CATEGORY_COUNTS_SQL = """
SELECT nullif(categories[1][1], '') AS category, count(*) AS product_count
FROM product_catalog WHERE categories IS NOT NULL GROUP BY 1
"""

CATEGORY_TOKEN_SQL = (
    "replace(trim(trim(trim(trim(split_part(categories, ', ', 1), '['), ']'), ''''), '\"'), '\\', '')"
)

CATEGORY_COUNTS_TOKEN_SQL = f"""
SELECT {CATEGORY_TOKEN_SQL} AS category, count(*) AS product_count
FROM catalog_text WHERE categories IS NOT NULL GROUP BY 1
"""

_PAIRS_FILTER = "x IS NOT NULL AND y IS NOT NULL"
CORRELATION_AGGS_SQL = f"""count(*) FILTER (WHERE {_PAIRS_FILTER}) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE {_PAIRS_FILTER}) >= 2
             AND var_pop(x) FILTER (WHERE {_PAIRS_FILTER}) > 0
             AND var_pop(y) FILTER (WHERE {_PAIRS_FILTER}) > 0
            THEN corr(x, y) END AS corr"""

_JOINED_REVIEWS = """
    SELECT CASE WHEN isnan(r.overall) THEN NULL ELSE r.overall END AS x,
           CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS y,
           nullif(p.categories[1][1], '') AS category
    FROM user_reviews r JOIN product_catalog p ON r.asin = p.asin
"""

RATING_PRICE_CORRELATION_SQL = f"""
SELECT corr, n_pairs FROM (SELECT {CORRELATION_AGGS_SQL} FROM ({_JOINED_REVIEWS}))
"""

RATING_PRICE_CORRELATION_BY_CATEGORY_SQL = f"""
SELECT category, {CORRELATION_AGGS_SQL} FROM ({_JOINED_REVIEWS}) GROUP BY category
"""

BRAND_SUMMARY_SQL = """
WITH r AS (
    SELECT asin, count(*) AS review_rows,
           sum(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_sum,
           count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_count
    FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
)
SELECT nullif(lower(trim(p.brand)), '') AS brand, count(*) AS products,
       count(DISTINCT p.brand) AS spellings,
       count(CASE WHEN isnan(p.price) THEN NULL ELSE p.price END) AS n_priced,
       avg(CASE WHEN isnan(p.price) THEN NULL ELSE p.price END) AS mean_price,
       CAST(coalesce(sum(r.review_rows), 0) AS BIGINT) AS reviews,
       sum(r.rating_sum) / sum(r.rating_count) AS mean_rating
FROM product_catalog p LEFT JOIN r ON p.asin = r.asin
GROUP BY 1
"""
