"""Streaming review jobs: reviewer profiles, product ratings and unknown-product flags.

Reviews are read as an append-only file stream with the declared schema.
Running state (per-reviewer and per-product sums) lives in the streaming
state store under the query's checkpoint, so a stopped job resumes where it
left off. Late rows count like any other row: there is no watermark, because
nothing may be dropped for lateness.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.functions.columns import helpful_part, nan_to_null, utc_year
from shelfstat.sources.schemas import USER_REVIEWS
from shelfstat.sources.sinks import write_intermediate
from shelfstat.sources.tables import stream_glob
from shelfstat.streaming.changelog import (
    append_batch,
    ensure_changelog,
    latest_by_key,
    read_changelog,
)
from shelfstat.streaming.runner import StreamLocations, run_available_now


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review files under ``source`` (a folder or a single file) as a stream, oldest first."""
    reader = spark.readStream.schema(USER_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(source))


# ---------------------------------------------------------------- reviewer profile

PROFILE_STATE = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("number_products_rated", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("first_review", T.LongType()),
        T.StructField("helpful_votes", T.LongType()),
        T.StructField("total_votes", T.LongType()),
    ]
)


def reviewer_state(reviews: DataFrame) -> DataFrame:
    """Per-reviewer running sums; valid for a stream and for a batch alike."""
    rating = nan_to_null("overall")
    return (
        reviews.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID")
        .agg(
            F.count("asin").alias("number_products_rated"),
            F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("rating_count"),
            F.min("unixReviewTime").alias("first_review"),
            F.coalesce(F.sum(helpful_part(1)), F.lit(0)).cast("bigint").alias("helpful_votes"),
            F.coalesce(F.sum(helpful_part(2)), F.lit(0)).cast("bigint").alias("total_votes"),
        )
    )


def reviewer_profile_writer(
    spark: SparkSession, source: str, locations: StreamLocations, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """The profile stream, ready to start: running state per reviewer, changes appended per batch."""
    ensure_changelog(spark, locations.output, PROFILE_STATE)
    state = reviewer_state(review_stream(spark, source, max_files_per_trigger))
    return state.writeStream.outputMode("update").foreachBatch(append_batch(locations.output, ["reviewerID"]))


def run_reviewer_profile_stream(
    spark: SparkSession, source: str, locations: StreamLocations, max_files_per_trigger: int | None = None
) -> None:
    """Consume every review file available now, updating the profile change log.

    For a long-running job, pass ``reviewer_profile_writer(...)`` to
    ``runner.start_continuous`` instead.
    """
    run_available_now(reviewer_profile_writer(spark, source, locations, max_files_per_trigger), locations)


def reviewer_profile_table(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """The current reviewer profile: the latest state of every reviewer."""
    latest = latest_by_key(read_changelog(spark, locations.output, PROFILE_STATE), ["reviewerID"])
    return latest.select(
        "reviewerID",
        "number_products_rated",
        F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("avg_ratings"),
        utc_year("first_review").alias("reviewing_since"),
        "helpful_votes",
        "total_votes",
    )


# ---------------------------------------------------------------- product ratings

RATING_STATE = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("review_rows", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
    ]
)


def rating_state(reviews: DataFrame) -> DataFrame:
    """Per reviewed product id: review rows, and sum and count of the valid ratings.

    The catalogue is applied when the table is read (a left join from the
    catalogue), not per micro-batch, so batches never rescan the catalogue;
    ids that name no product only add their small share of state.
    """
    rating = nan_to_null("overall")
    named = reviews.where(F.col("asin").isNotNull())
    return named.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum(rating).alias("rating_sum"),
        F.count(rating).alias("rating_count"),
    )


def run_product_ratings_stream(
    spark: SparkSession, source: str, locations: StreamLocations, max_files_per_trigger: int | None = None
) -> None:
    """Consume every review file available now, updating the per-product change log."""
    ensure_changelog(spark, locations.output, RATING_STATE)
    state = rating_state(review_stream(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").foreachBatch(append_batch(locations.output, ["asin"]))
    run_available_now(writer, locations)


def product_ratings_table(spark: SparkSession, products: DataFrame, locations: StreamLocations) -> DataFrame:
    """Every catalogue product with its current mean and count of ratings (NULL when unreviewed)."""
    latest = latest_by_key(read_changelog(spark, locations.output, RATING_STATE), ["asin"])
    return products.select("asin").join(latest, "asin", "left").select(
        "asin",
        F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("meanRating"),
        F.col("review_rows").alias("countRating"),
    )


# ---------------------------------------------------------------- unknown products

FLAGGED_COLUMNS = ("reviewerID", "asin", "unixReviewTime")
FLAGGED_SCHEMA = T.StructType([f for f in USER_REVIEWS.fields if f.name in FLAGGED_COLUMNS])
# ``finished`` is set in the one row without a review that follows the last row of an attempt.
ATTEMPT_SCHEMA = T.StructType([*FLAGGED_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
                               T.StructField("finished", T.BooleanType())])


def flag_unknown_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows whose product id is set but names no catalogue product.

    ``products`` may be a table of ids alone (kept as given, with any join
    hint it carries) or a wider catalogue.
    """
    named = reviews.where(F.col("asin").isNotNull())
    ids = products if products.columns == ["asin"] else products.select("asin")
    return named.join(ids, "asin", "left_anti").select(*FLAGGED_COLUMNS)


def run_reviews_without_product_stream(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    locations: StreamLocations,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the flagged review rows of every micro-batch, tagged with the batch and the attempt that wrote them.

    The distinct catalogue ids are written once per run under the shared
    checkpoint folder. Each batch is joined with them inside ``foreachBatch``,
    where the planner sees both sizes and adaptive execution splits a hot
    product id. A replayed batch is a further attempt. An attempt that was cut
    off may have left some of its rows, so each one is marked when all of its
    rows are in place, and readers take one finished attempt per batch.
    """
    spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("append").parquet(locations.output)
    ids = write_intermediate(products.select("asin").distinct(), "reviews_without_product_stream", "ids")

    def write(batch: DataFrame, batch_id: int) -> None:
        tags = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(f"{time.time_ns():020d}")}
        flag_unknown_products(batch, ids).withColumns(tags).write.mode("append").parquet(locations.output)
        # One row in one file: the mark is there as a whole or not at all.
        mark = spark.range(0, 1, 1, 1).select(*(value.alias(name) for name, value in tags.items()), F.lit(True).alias("finished"))
        mark.write.mode("append").parquet(locations.output)

    run_available_now(review_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write), locations)


def flagged_reviews_table(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """The flagged rows, each batch as its last finished attempt wrote it (or its last one, if none is marked)."""
    rows = spark.read.schema(ATTEMPT_SCHEMA).parquet(locations.output)
    last = F.max(F.struct(F.coalesce("finished", F.lit(False)).alias("finished"), "attempt"))
    chosen = rows.groupBy("batch_id").agg(last.alias("last")).select("batch_id", "last.attempt")
    return rows.where("finished IS NULL").join(chosen, ["batch_id", "attempt"], "left_semi").select(*FLAGGED_COLUMNS)
