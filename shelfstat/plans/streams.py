"""Streaming jobs over a data folder, each run to completion over the available input.

Every run uses a new checkpoint folder (under ``spark.checkpoint.dir``) and a
new output folder. To keep a job running incrementally, call the
``shelfstat.streaming`` runners with fixed ``StreamLocations`` instead: each
call then consumes only the files added since the last one.

After the stream is consumed, each job writes a snapshot of its output table
and returns it. The ``*_SQL`` constants state what the snapshot holds, which
is the batch job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.plans.features import PRODUCT_RATINGS_SQL
from shelfstat.plans.profiling import REVIEWER_PROFILE_SQL
from shelfstat.sources import catalog_text as decoder
from shelfstat.sources.sinks import new_checkpoint_dir, new_run_dir, write_table
from shelfstat.sources.tables import read_product_catalog, table_path
from shelfstat.streaming import catalog, reviews
from shelfstat.streaming.runner import StreamLocations


def _locations(spark: SparkSession, job: str, run: str, output: str) -> StreamLocations:
    return StreamLocations(checkpoint=new_checkpoint_dir(spark, job), output=f"{run}/{output}")


def reviewer_profile_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviewer profiles maintained from the review stream."""
    run = new_run_dir(spark, "reviewer_profile_stream", out_dir)
    loc = _locations(spark, "reviewer_profile_stream", run, "profile_changes")
    reviews.run_reviewer_profile_stream(spark, table_path(data_dir, "user_reviews"), loc)
    return write_table(reviews.reviewer_profile_table(spark, loc), run, "reviewer_profile")


def product_ratings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-product rating mean and count maintained from the review stream."""
    products = read_product_catalog(spark, data_dir)
    run = new_run_dir(spark, "product_ratings_stream", out_dir)
    loc = _locations(spark, "product_ratings_stream", run, "rating_changes")
    reviews.run_product_ratings_stream(spark, table_path(data_dir, "user_reviews"), loc)
    return write_table(reviews.product_ratings_table(spark, products, loc), run, "product_ratings")


def reviews_without_product_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review rows naming no catalogue product, flagged as they arrive."""
    products = read_product_catalog(spark, data_dir)
    run = new_run_dir(spark, "reviews_without_product_stream", out_dir)
    loc = _locations(spark, "reviews_without_product_stream", run, "flagged_reviews")
    reviews.run_reviews_without_product_stream(spark, table_path(data_dir, "user_reviews"), products, loc)
    return reviews.flagged_reviews_table(spark, loc)


def decode_catalog_text_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The text export decoded as it streams in, upserted by asin; failing rows quarantined.

    After the stream, the change log is compacted once into a snapshot of the
    latest decoded row per asin; its clean rows are written as the table
    ``catalog`` and its failing rows as ``quarantine``, both in the run folder.
    """
    run = new_run_dir(spark, "decode_catalog_text_stream", out_dir)
    loc = _locations(spark, "decode_catalog_text_stream", run, "decoded_changes")
    catalog.run_decode_catalog_text_stream(spark, table_path(data_dir, "catalog_text"), loc)
    snapshot = write_table(catalog.latest_decoded(spark, loc), run, "decoded_snapshot")
    write_table(decoder.quarantined_rows(snapshot), run, "quarantine")
    return write_table(decoder.typed_rows(snapshot), run, "catalog")


# ---------------------------------------------------------------- DuckDB statements

REVIEWER_PROFILE_STREAM_SQL = REVIEWER_PROFILE_SQL
PRODUCT_RATINGS_STREAM_SQL = PRODUCT_RATINGS_SQL
REVIEWS_WITHOUT_PRODUCT_STREAM_SQL = """
SELECT r.reviewerID, r.asin, r.unixReviewTime FROM user_reviews r
WHERE r.asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.asin = r.asin)
"""
