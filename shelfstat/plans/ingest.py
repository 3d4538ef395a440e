"""Ingest jobs: typed reviews and the decoded text export of the catalogue.

Both write their tables into a new run folder and return the written table,
so later use scans the table instead of repeating the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.functions.columns import nan_to_null
from shelfstat.plans.profiling import HELPFUL_REGEX
from shelfstat.sources import catalog_text as decoder
from shelfstat.sources import csv
from shelfstat.sources.reviews import typed_reviews
from shelfstat.sources.sinks import new_run_dir, write_intermediate, write_table
from shelfstat.sources.tables import read_catalog_text, read_user_reviews


def load_user_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw reviews with a declared schema and write the typed reviews table."""
    typed = typed_reviews(read_user_reviews(spark, data_dir))
    return write_table(typed, new_run_dir(spark, "load_user_reviews", out_dir), "typed_reviews")


def import_csv_exports(spark: SparkSession, reviews_path: str, catalog_path: str, out_dir: str | None = None) -> DataFrame:
    """Read the review and catalogue exports from CSV files and write them as tables; returns the reviews.

    The run folder then holds ``user_reviews.parquet`` and ``catalog_text.parquet``, so
    it is a data folder for the other jobs. Text comes back unchanged, except that
    an empty field is NULL; the catalogue stays text in every column.
    """
    run = new_run_dir(spark, "import_csv_exports", out_dir)
    write_table(csv.read_catalog_csv(spark, catalog_path, multi_line=True), run, "catalog_text.parquet")
    reviews = csv.read_user_reviews_csv(spark, reviews_path)
    return write_table(reviews.withColumn("overall", nan_to_null("overall")), run, "user_reviews.parquet")


def decode_and_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Decode the text export once and write both the typed and the quarantine table.

    The decoded rows feed two tables, so they are written once under the
    shared checkpoint folder and both tables are filtered from there.
    """
    decoded = decoder.decode_catalog_text(read_catalog_text(spark, data_dir))
    staged = write_intermediate(decoded, "decode_catalog_text", "decoded")
    run = new_run_dir(spark, "decode_catalog_text", out_dir)
    quarantine = write_table(decoder.quarantined_rows(staged), run, "quarantine")
    typed = write_table(decoder.typed_rows(staged), run, "typed_catalog")
    return typed, quarantine


def decode_catalog_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed catalogue rows decoded from the text export (one per asin)."""
    return decode_and_write(spark, data_dir, out_dir)[0]


def catalog_text_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported rows whose nested text does not decode, with the failing columns."""
    return decode_and_write(spark, data_dir, out_dir)[1]


# ---------------------------------------------------------------- DuckDB statements

LOAD_USER_REVIEWS_SQL = f"""
SELECT reviewerID, asin, reviewerName, reviewText, summary,
       CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
       make_timestamp(unixReviewTime * 1000000) AS review_time,
       CASE WHEN regexp_full_match(helpful, '{HELPFUL_REGEX}')
            THEN TRY_CAST(regexp_extract(helpful, '{HELPFUL_REGEX}', 1) AS BIGINT) END AS helpful_votes,
       CASE WHEN regexp_full_match(helpful, '{HELPFUL_REGEX}')
            THEN TRY_CAST(regexp_extract(helpful, '{HELPFUL_REGEX}', 2) AS BIGINT) END AS total_votes,
       coalesce(regexp_full_match(helpful, '{HELPFUL_REGEX}'), false) AS helpful_valid
FROM user_reviews
"""
