"""Typed reviews: the raw review rows with parsed votes, timestamps and clean ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.columns import helpful_part, helpful_valid, nan_to_null

# Largest epoch-seconds magnitude a Spark timestamp (microseconds in 64 bits) holds.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def review_timestamp(epoch_seconds: str | Column = "unixReviewTime") -> Column:
    """Epoch seconds as a timestamp; values beyond the timestamp range give NULL."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.when(F.abs(c) <= F.lit(MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(c))


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """One output row per input row (repeats kept), with:

    * overall: NaN as NULL;
    * review_time: unixReviewTime read as epoch seconds (values given in
      milliseconds are not corrected);
    * helpful_votes / total_votes: the two numbers of well-formed vote text
      '[a, b]', else NULL; helpful_valid says whether the text was well formed.
    """
    return reviews.select(
        "reviewerID",
        "asin",
        "reviewerName",
        "reviewText",
        "summary",
        nan_to_null("overall").alias("overall"),
        review_timestamp("unixReviewTime").alias("review_time"),
        helpful_part(1).alias("helpful_votes"),
        helpful_part(2).alias("total_votes"),
        helpful_valid().alias("helpful_valid"),
    )
