"""Models over titles and review texts that fill in what the tables lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators import text_ratings, title_categories
from shelfstat.operators.models import rmse
from shelfstat.plans.review_text import clean_reviews
from shelfstat.sources.sinks import new_run_dir, save_report, write_intermediate, write_table
from shelfstat.sources.tables import read_product_catalog


def fill_missing_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main categories, completed from the titles and written as ``categories``; saves the trial's accuracy as ``category_trial``."""
    products = read_product_catalog(spark, data_dir)
    run = new_run_dir(spark, "fill_missing_categories", out_dir)
    save_report(title_categories.trial_accuracy(products), run, "category_trial")
    return write_table(title_categories.fill_missing_categories(products), run, "categories")


def ratings_from_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings of the reviews without one, estimated from their words.

    Saves the fitted ``model`` (a ``PipelineModel``; apply it with ``operators.text_ratings``) and, as ``text_rating_trial``,
    the error on a quarter of the rated reviews that a trial fit left out.
    """
    reviews = write_intermediate(text_ratings.with_words(clean_reviews(spark, data_dir, out_dir)), "ratings_from_text", "words")
    run = new_run_dir(spark, "ratings_from_text", out_dir)
    rated = reviews.where("overall IS NOT NULL")
    left_out = F.pmod(F.xxhash64("reviewerID", "asin", "review_date", "reviewText"), F.lit(4)) == 0
    trial = text_ratings.fit_text_ratings(rated.where(~left_out))
    tested = text_ratings.rate_texts(trial, rated.where(left_out), rated.where(~left_out))
    save_report(rmse(tested.withColumnRenamed("text_rating", "prediction")), run, "text_rating_trial")
    model = text_ratings.fit_text_ratings(rated)
    if model is not None:
        model.write().save(f"{run}/model")
    found = text_ratings.rate_texts(model, reviews.where("overall IS NULL"), rated)
    return found.select("reviewerID", "asin", "review_date", "reviewText", "text_rating")
