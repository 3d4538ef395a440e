"""Catalogue feature jobs over a data folder, with their reports.

Each job takes ``(spark, data_dir)`` (plus an optional output folder), reads
``product_catalog`` / ``user_reviews`` with declared schemas and returns a
DataFrame. Report jobs save their report as JSON under the report's name in a
new run folder (see ``shelfstat.sources.sinks``).

The ``*_SQL`` constants state the same results as DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators import features as ops
from shelfstat.sources.sinks import new_run_dir, save_flat_report, save_report, write_intermediate, write_table
from shelfstat.sources.tables import read_product_catalog, read_user_reviews


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of review ratings for every catalogue product."""
    return ops.product_ratings(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))


def product_ratings_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rating-features report, saved as ``mcr``."""
    report = ops.product_ratings_summary(product_ratings(spark, data_dir))
    return save_flat_report(report, new_run_dir(spark, "product_ratings_summary", out_dir), "mcr")


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main category and first sales-rank entry of every product."""
    return ops.flatten_catalog(read_product_catalog(spark, data_dir))


def flatten_catalog_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flattening report, saved as ``fcs``."""
    report = ops.flatten_catalog_summary(flatten_catalog(spark, data_dir))
    return save_flat_report(report, new_run_dir(spark, "flatten_catalog_summary", out_dir), "fcs")


def related_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of also-viewed products and their mean price, per product."""
    return ops.related_prices(read_product_catalog(spark, data_dir))


def related_prices_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The related-products report, saved as ``fr``."""
    report = ops.related_prices_summary(related_prices(spark, data_dir))
    return save_flat_report(report, new_run_dir(spark, "related_prices_summary", out_dir), "fr")


def related_prices_unlisted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The related-products report with never-listed products as one extra price group."""
    products = read_product_catalog(spark, data_dir)
    return ops.related_prices_unlisted_summary(products, ops.related_prices(products))


def related_prices_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List length and mean listed price for every relation of every product."""
    return ops.related_prices_by_relation(read_product_catalog(spark, data_dir))


def related_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price against the mean price of its also-viewed products."""
    return ops.related_price_gap(read_product_catalog(spark, data_dir))


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The related-product graph as an edge table."""
    return ops.related_edges(read_product_catalog(spark, data_dir))


def sales_rank_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales-rank entry as its own row."""
    return ops.sales_rank_entries(read_product_catalog(spark, data_dir))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every category path as its own row."""
    return ops.category_paths(read_product_catalog(spark, data_dir))


def impute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean- and median-filled prices and 'unknown'-filled titles."""
    return ops.impute_catalog(read_product_catalog(spark, data_dir))


def impute_catalog_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As impute_catalog, with an approximate (bounded-memory) median fill."""
    return ops.impute_catalog(read_product_catalog(spark, data_dir), approximate=True)


def impute_catalog_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The imputation report, saved as ``d``."""
    report = ops.impute_catalog_summary(impute_catalog(spark, data_dir))
    return save_flat_report(report, new_run_dir(spark, "impute_catalog_summary", out_dir), "d")


def processed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed title and main category of every categorised product."""
    return ops.processed_products(read_product_catalog(spark, data_dir))


def product_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide per-product feature table, written as Parquet and returned from the written table."""
    table = ops.product_feature_table(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))
    return write_table(table, new_run_dir(spark, "product_feature_table", out_dir), "product_features")


def feature_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the four catalogue feature reports, save each under its name, and list their values.

    All four come from one aggregation over the per-product feature table
    (one scan of each input), written once as a one-row intermediate table
    under the shared checkpoint folder; the reports
    mcr, fcs, fr and d are then saved from that row. Returns one row per
    (report, name) with the value as a double.
    """
    run = new_run_dir(spark, "feature_reports", out_dir)
    table = ops.product_feature_table(read_product_catalog(spark, data_dir), read_user_reviews(spark, data_dir))
    summaries = write_intermediate(ops.feature_summaries(table), "feature_reports", "feature_summaries")
    entries = []
    for name, columns in ops.SUMMARY_REPORTS.items():
        save_report(summaries.select(*columns), run, name)
        entries += [
            F.struct(F.lit(name).alias("report"), F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
            for c in columns
        ]
    return summaries.select(F.explode(F.array(*entries)).alias("e")).select("e.report", "e.name", "e.value")


# ---------------------------------------------------------------- DuckDB statements

PRODUCT_RATINGS_SQL = """
SELECT p.asin, r.meanRating, r.countRating
FROM product_catalog p
LEFT JOIN (
    SELECT asin,
           avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS meanRating,
           count(*) AS countRating
    FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
) r ON p.asin = r.asin
"""

PRODUCT_RATINGS_SUMMARY_SQL = f"""
WITH r AS ({PRODUCT_RATINGS_SQL})
SELECT count(*) AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       count(*) - count(meanRating) AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       count(*) - count(countRating) AS numNulls_countRating
FROM r
"""

FLATTEN_CATALOG_SQL = """
SELECT asin,
       nullif(categories[1][1], '') AS category,
       nullif(map_keys(salesRank)[1], '') AS bestSalesCategory,
       map_values(salesRank)[1] AS bestSalesRank
FROM product_catalog
"""

FLATTEN_CATALOG_SUMMARY_SQL = f"""
WITH f AS ({FLATTEN_CATALOG_SQL})
SELECT count(*) AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
       count(*) - count(category) AS numNulls_category,
       count(DISTINCT category) AS countDistinct_category,
       count(*) - count(bestSalesCategory) AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM f
"""

_PRICES_CTE = """
prices AS (
    SELECT asin AS target, price AS target_price FROM product_catalog
    WHERE price IS NOT NULL AND NOT isnan(price)
)"""

RELATED_PRICES_SQL = f"""
WITH {_PRICES_CTE},
lists AS (SELECT asin, related['also_viewed'] AS ids FROM product_catalog),
edges AS (SELECT asin, unnest(ids) AS target FROM lists WHERE ids IS NOT NULL),
means AS (
    SELECT e.asin, avg(target_price) AS mean_price
    FROM edges e JOIN prices p ON e.target = p.target GROUP BY e.asin
)
SELECT l.asin, CAST(len(l.ids) AS INTEGER) AS countAlsoViewed, m.mean_price AS meanPriceAlsoViewed
FROM lists l LEFT JOIN means m ON l.asin = m.asin
"""

RELATED_PRICE_GAP_SQL = f"""
WITH rp AS ({RELATED_PRICES_SQL})
SELECT p.asin, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, rp.meanPriceAlsoViewed,
       CASE WHEN isnan(p.price) THEN NULL ELSE p.price END - rp.meanPriceAlsoViewed AS price_gap
FROM product_catalog p LEFT JOIN rp ON p.asin = rp.asin
"""

RELATED_PRICES_SUMMARY_SQL = f"""
WITH r AS ({RELATED_PRICES_SQL})
SELECT count(*) AS count_total,
       avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
       var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
       count(*) - count(meanPriceAlsoViewed) AS numNulls_meanPriceAlsoViewed,
       avg(countAlsoViewed) AS mean_countAlsoViewed,
       var_samp(countAlsoViewed) AS variance_countAlsoViewed,
       count(*) - count(countAlsoViewed) AS numNulls_countAlsoViewed
FROM r
"""

RELATED_PRICES_UNLISTED_SUMMARY_SQL = f"""
WITH r AS ({RELATED_PRICES_SQL}),
listed AS (
    SELECT DISTINCT unnest(related['also_viewed']) AS asin FROM product_catalog
    WHERE related['also_viewed'] IS NOT NULL
),
extra AS (
    SELECT avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS v
    FROM product_catalog WHERE asin NOT IN (SELECT asin FROM listed WHERE asin IS NOT NULL)
),
vals AS (SELECT meanPriceAlsoViewed AS v FROM r UNION ALL SELECT v FROM extra)
SELECT (SELECT count(*) FROM r) AS count_total,
       (SELECT avg(v) FROM vals) AS mean_meanPriceAlsoViewed,
       (SELECT var_samp(v) FROM vals) AS variance_meanPriceAlsoViewed,
       (SELECT count(*) FROM r) - (SELECT count(v) FROM vals) AS numNulls_meanPriceAlsoViewed,
       (SELECT avg(countAlsoViewed) FROM r) AS mean_countAlsoViewed,
       (SELECT var_samp(countAlsoViewed) FROM r) AS variance_countAlsoViewed,
       (SELECT count(*) - count(countAlsoViewed) FROM r) AS numNulls_countAlsoViewed
"""

RELATED_PRICES_BY_RELATION_SQL = f"""
WITH {_PRICES_CTE},
lists AS (
    SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS ids
    FROM product_catalog WHERE related IS NOT NULL
),
edges AS (SELECT asin, relation, unnest(ids) AS target FROM lists),
means AS (
    SELECT e.asin, e.relation, avg(target_price) AS mean_price
    FROM edges e JOIN prices p ON e.target = p.target GROUP BY e.asin, e.relation
)
SELECT l.asin, l.relation, CAST(len(l.ids) AS INTEGER) AS list_length, m.mean_price
FROM lists l LEFT JOIN means m ON l.asin = m.asin AND l.relation = m.relation
"""

RELATED_EDGES_SQL = """
WITH lists AS (
    SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS ids
    FROM product_catalog WHERE related IS NOT NULL
),
edges AS (
    SELECT asin, relation, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS position,
           unnest(ids) AS target
    FROM lists
)
SELECT e.asin, e.relation, e.position, e.target,
       e.target IN (SELECT asin FROM product_catalog) AS known
FROM edges e
"""

SALES_RANK_ENTRIES_SQL = """
SELECT asin, CAST(generate_subscripts(map_keys(salesRank), 1) - 1 AS INTEGER) AS position,
       unnest(map_keys(salesRank)) AS rank_category,
       unnest(map_values(salesRank)) AS sales_rank
FROM product_catalog WHERE salesRank IS NOT NULL
"""

CATEGORY_PATHS_SQL = """
WITH paths AS (
    SELECT asin, CAST(generate_subscripts(categories, 1) - 1 AS INTEGER) AS path_index,
           unnest(categories) AS path
    FROM product_catalog WHERE categories IS NOT NULL
)
SELECT asin, path_index, CAST(generate_subscripts(path, 1) - 1 AS INTEGER) AS level,
       unnest(path) AS category_name
FROM paths
"""

_IMPUTE_CTE = """
narrowed AS (SELECT asin, title, CAST(price AS FLOAT) AS p FROM product_catalog),
priced AS (SELECT p FROM narrowed WHERE p IS NOT NULL AND NOT isnan(p)),
ranked AS (SELECT p, row_number() OVER (ORDER BY p) AS rn, count(*) OVER () AS n FROM priced),
fills AS (
    SELECT (SELECT CAST(avg(CAST(p AS DOUBLE)) AS FLOAT) FROM priced) AS mean_fill,
           (SELECT p FROM ranked WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_fill
)"""

IMPUTE_CATALOG_SQL = f"""
WITH {_IMPUTE_CTE}
SELECT asin,
       CASE WHEN p IS NULL OR isnan(p) THEN mean_fill ELSE p END AS meanImputedPrice,
       CASE WHEN p IS NULL OR isnan(p) THEN median_fill ELSE p END AS medianImputedPrice,
       coalesce(nullif(title, ''), 'unknown') AS unknownImputedTitle
FROM narrowed, fills
"""

IMPUTE_CATALOG_SUMMARY_SQL = f"""
WITH i AS ({IMPUTE_CATALOG_SQL})
SELECT count(*) AS count_total,
       avg(CAST(meanImputedPrice AS DOUBLE)) AS mean_meanImputedPrice,
       var_samp(CAST(meanImputedPrice AS DOUBLE)) AS variance_meanImputedPrice,
       count(*) - count(meanImputedPrice) AS numNulls_meanImputedPrice,
       avg(CAST(medianImputedPrice AS DOUBLE)) AS mean_medianImputedPrice,
       var_samp(CAST(medianImputedPrice AS DOUBLE)) AS variance_medianImputedPrice,
       count(*) - count(medianImputedPrice) AS numNulls_medianImputedPrice,
       count(*) FILTER (WHERE unknownImputedTitle = 'unknown') AS numUnknowns_unknownImputedTitle
FROM i
"""

PROCESSED_PRODUCTS_SQL = """
SELECT asin, coalesce(nullif(title, ''), 'unknown') AS title, nullif(categories[1][1], '') AS category
FROM product_catalog WHERE nullif(categories[1][1], '') IS NOT NULL
"""

PRODUCT_FEATURE_TABLE_SQL = f"""
WITH r AS ({PRODUCT_RATINGS_SQL}), f AS ({FLATTEN_CATALOG_SQL}),
rp AS ({RELATED_PRICES_SQL}), i AS ({IMPUTE_CATALOG_SQL})
SELECT f.asin, r.meanRating, r.countRating, f.category, f.bestSalesCategory, f.bestSalesRank,
       rp.countAlsoViewed, rp.meanPriceAlsoViewed,
       i.meanImputedPrice, i.medianImputedPrice, i.unknownImputedTitle
FROM f JOIN r ON f.asin = r.asin JOIN rp ON f.asin = rp.asin JOIN i ON f.asin = i.asin
"""

def _long_rows_sql(report: str) -> str:
    names = ", ".join(f"'{c}'" for c in ops.SUMMARY_REPORTS[report])
    values = ", ".join(f"CAST({c} AS DOUBLE)" for c in ops.SUMMARY_REPORTS[report])
    return f"SELECT '{report}' AS report, unnest([{names}]) AS name, unnest([{values}]) AS value FROM {report}"


FEATURE_REPORTS_SQL = f"""
WITH mcr AS ({PRODUCT_RATINGS_SUMMARY_SQL}), fcs AS ({FLATTEN_CATALOG_SUMMARY_SQL}),
fr AS ({RELATED_PRICES_SUMMARY_SQL}), d AS ({IMPUTE_CATALOG_SUMMARY_SQL})
{_long_rows_sql("mcr")}
UNION ALL {_long_rows_sql("fcs")}
UNION ALL {_long_rows_sql("fr")}
UNION ALL {_long_rows_sql("d")}
"""
