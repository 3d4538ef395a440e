"""The exploration report jobs, q1 to q6, saved as JSON.

The ``*_SQL`` constants state the same results as DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import exploration as ops
from shelfstat.plans import integrity as integrity_sql
from shelfstat.plans import profiling as profiling_sql
from shelfstat.sources.sinks import new_run_dir, save_report, write_table
from shelfstat.sources.tables import read_catalog_text, read_product_catalog, read_user_reviews


def _save(spark: SparkSession, rows: DataFrame, job: str, report: str, out_dir: str | None) -> DataFrame:
    run = new_run_dir(spark, job, out_dir)
    saved = write_table(rows, run, f"{report}_rows")
    save_report(ops.report_shape(saved), run, report)
    return saved


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report over raw reviews and the text export, saved as ``results_1B``."""
    rows = ops.exploration_text(read_user_reviews(spark, data_dir), read_catalog_text(spark, data_dir))
    return _save(spark, rows, "exploration_report", "results_1B", out_dir)


def exploration_report_parsed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report over the typed tables, saved as ``results_1B_parsed``."""
    rows = ops.exploration_parsed(read_user_reviews(spark, data_dir), read_product_catalog(spark, data_dir))
    return _save(spark, rows, "exploration_report_parsed", "results_1B_parsed", out_dir)


# ---------------------------------------------------------------- DuckDB statements

_TEXT_PRICE = r"CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END"


def _price_rows_sql(stats_sql: str) -> str:
    return f"""SELECT 'q3' AS question, unnest(['mean', 'std', '50%', 'min', 'max']) AS item,
       unnest([round_even("mean" * 100, 0) / 100, round_even(std * 100, 0) / 100, round_even(median * 100, 0) / 100,
               round_even("min" * 100, 0) / 100, round_even("max" * 100, 0) / 100]) AS value
FROM ({stats_sql})"""


def _flag_sql(question: str, rows_sql: str) -> str:
    return (
        f"SELECT '{question}' AS question, '' AS item, "
        f"CASE WHEN EXISTS (SELECT 1 FROM ({rows_sql})) THEN 1.0 ELSE 0.0 END AS value"
    )


_TEXT_CORRELATION_SQL = f"""
SELECT {profiling_sql.CORRELATION_AGGS_SQL} FROM (
    SELECT CASE WHEN isnan(r.overall) THEN NULL ELSE r.overall END AS x,
           {_TEXT_PRICE.replace("price", "c.price")} AS y
    FROM user_reviews r JOIN catalog_text c ON r.asin = c.asin
)"""

_TEXT_PRICE_STATS_SQL = f"""
SELECT {profiling_sql.PRICE_AGGS_SQL} FROM (SELECT {_TEXT_PRICE} AS p FROM catalog_text)
"""

_UNREVIEWED_EXPORT_SQL = """
SELECT c.asin FROM catalog_text c
WHERE NOT EXISTS (SELECT 1 FROM user_reviews r WHERE r.asin = c.asin)
"""

EXPLORATION_REPORT_SQL = f"""
SELECT 'q1' AS question, 'reviews.' || column_name AS item, round_even(pct_missing * 100, 0) / 100 AS value
FROM ({profiling_sql.MISSING_VALUES_REVIEWS_SQL})
UNION ALL
SELECT 'q1', 'products.' || column_name, round_even(pct_missing * 100, 0) / 100
FROM ({profiling_sql.MISSING_VALUES_CATALOG_TEXT_SQL})
UNION ALL
SELECT 'q2', '', round_even(corr * 100, 0) / 100 FROM ({_TEXT_CORRELATION_SQL})
UNION ALL
{_price_rows_sql(_TEXT_PRICE_STATS_SQL)}
UNION ALL
SELECT 'q4', category, round_even(CAST(product_count AS DOUBLE) * 100, 0) / 100
FROM ({profiling_sql.CATEGORY_COUNTS_TOKEN_SQL})
UNION ALL
{_flag_sql("q5", _UNREVIEWED_EXPORT_SQL)}
UNION ALL
{_flag_sql("q6", integrity_sql.DANGLING_RELATED_TOKEN_SQL)}
"""

EXPLORATION_REPORT_PARSED_SQL = f"""
SELECT 'q1' AS question, 'reviews.' || column_name AS item, round_even(pct_missing * 100, 0) / 100 AS value
FROM ({profiling_sql.MISSING_VALUES_REVIEWS_SQL})
UNION ALL
SELECT 'q1', 'products.' || column_name, round_even(pct_missing * 100, 0) / 100
FROM ({profiling_sql.MISSING_VALUES_CATALOG_SQL})
UNION ALL
SELECT 'q2', '', round_even(corr * 100, 0) / 100 FROM ({profiling_sql.RATING_PRICE_CORRELATION_SQL})
UNION ALL
{_price_rows_sql(profiling_sql.PRICE_STATS_SQL)}
UNION ALL
SELECT 'q4', category, round_even(CAST(product_count AS DOUBLE) * 100, 0) / 100
FROM ({profiling_sql.CATEGORY_COUNTS_SQL})
UNION ALL
{_flag_sql("q5", integrity_sql.UNREVIEWED_PRODUCTS_SQL)}
UNION ALL
{_flag_sql("q6", integrity_sql.DANGLING_RELATED_SQL)}
"""
