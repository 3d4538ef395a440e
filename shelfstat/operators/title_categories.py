"""Main categories suggested by product titles (multinomial naive Bayes with add-one smoothing).

``fit_title_categories`` counts the words of the categorised titles, ``suggest_categories``
scores other titles. A category that shares no word with a title differs from the
others only by its size and the number of words in the title, so such scores are added up once
per title length. Only categories that do share a word are scored product by product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import main_category
from shelfstat.sources.sinks import write_intermediate

# Scores are logarithms; those that agree in so many decimals are equal.
SCORE_DECIMALS = 9
JOB = "title_categories"


@dataclass(frozen=True)
class TitleCategories:
    """``words``: occurrences per word and category. ``categories``: log share and log of (number of words + vocabulary) of each."""

    words: DataFrame
    categories: DataFrame


def title_words(title: str = "title") -> Column:
    """The lower-cased words between single spaces; none for NULL."""
    return F.filter(F.split(F.lower(title), " ", -1), lambda word: word != "")


def fit_title_categories(products: DataFrame) -> TitleCategories:
    """Count the words of products with ``title`` and ``category``."""
    words = products.select("category", F.explode(title_words()).alias("word")).groupBy("category", "word").agg(F.count("*").alias("n"))
    words = write_intermediate(words, JOB, "words")
    vocabulary = words.select("word").distinct().count()
    sizes = products.groupBy("category").agg(F.count("*").alias("products"))
    sizes = sizes.join(words.groupBy("category").agg(F.sum("n").alias("n_words")), "category", "left")
    # Without any words no title has a known one, so the value 1 is never used.
    length = F.log((F.coalesce("n_words", F.lit(0)) + F.lit(max(1, vocabulary))).cast("double"))
    share = F.log(F.col("products") / products.select(F.count("*")).scalar())
    return TitleCategories(words, write_intermediate(sizes.select("category", share.alias("share"), length.alias("length")), JOB, "categories"))


def _first_best(score: str) -> Column:
    """Orders the highest score first, and equal ones by category."""
    return F.struct(-F.round(score, SCORE_DECIMALS), "category")


def suggest_categories(model: TitleCategories, products: DataFrame) -> DataFrame:
    """asin, category and probability for every row of ``products`` (asin, title); both NULL if the model has no category."""
    used = products.select("asin", F.explode(title_words()).alias("word")).groupBy("asin", "word").agg(F.count("*").alias("times"))
    known = model.words.groupBy("word").agg(F.collect_list(F.struct("category", "n")).alias("uses"))
    used = write_intermediate(used.join(known, "word"), JOB, "used")
    lengths = products.select("asin").join(used.groupBy("asin").agg(F.sum("times").alias("known_words")), "asin", "left").na.fill(0)
    lengths = write_intermediate(lengths, JOB, "lengths")

    # For every title length: the best category by size alone, and the sum of all such scores relative to it.
    every_length = lengths.select(F.collect_set("known_words")).scalar()
    plain = model.categories.select("category", F.explode(every_length).alias("known_words"), "share", "length")
    plain = plain.withColumn("plain", F.col("share") - F.col("known_words") * F.col("length"))
    of_length = Window.partitionBy("known_words")
    plain = plain.withColumn("top", F.max("plain").over(of_length)).groupBy("known_words", "top").agg(
        F.min_by("category", _first_best("plain")).alias("top_category"), F.sum(F.exp(F.col("plain") - F.col("top"))).alias("all_plain"))

    gains = used.select("asin", "times", F.explode("uses").alias("use")).groupBy("asin", F.col("use.category").alias("category")).agg(
        F.sum(F.col("times") * F.log(F.col("use.n") + F.lit(1.0))).alias("gain"))
    scores = gains.join(lengths, "asin").join(model.categories, "category")
    scores = scores.withColumn("plain", F.col("share") - F.col("known_words") * F.col("length")).withColumn("score", F.col("plain") + F.col("gain"))
    best = F.max("score").over(Window.partitionBy("asin"))
    scores = scores.withColumn("best", best).groupBy("asin", "best").agg(
        F.min_by("category", _first_best("score")).alias("best_category"),
        F.sum(F.exp(F.col("score") - F.col("best")) - F.exp(F.col("plain") - F.col("best"))).alias("gained"))

    # A category with a common word may still lose to a larger one without any.
    found = lengths.join(plain, "known_words", "left").join(scores, "asin", "left")
    ahead = F.round("best", SCORE_DECIMALS) - F.round("top", SCORE_DECIMALS)
    wins = F.coalesce((ahead > 0) | ((ahead == 0) & (F.col("best_category") < F.col("top_category"))), F.lit(False))
    highest = F.greatest("best", "top")
    total = F.col("all_plain") * F.exp(F.col("top") - highest) + F.coalesce(F.col("gained") * F.exp(F.col("best") - highest), F.lit(0.0))
    return found.select("asin", F.when(wins, F.col("best_category")).otherwise(F.col("top_category")).alias("category"), (1 / total).alias("probability"))


def fill_missing_categories(products: DataFrame) -> DataFrame:
    """asin, category, filled, probability: the main category, or the one that the title suggests where there is none."""
    rows = products.select("asin", "title", main_category().alias("category"))
    suggested = suggest_categories(fit_title_categories(rows.where("category IS NOT NULL")), rows.where("category IS NULL"))
    given = rows.where("category IS NOT NULL").select("asin", "category", F.lit(False).alias("filled"), F.lit(None).cast("double").alias("probability"))
    return given.union(suggested.select("asin", "category", F.lit(True), "probability"))


def trial_accuracy(products: DataFrame) -> DataFrame:
    """One row: products left out of a trial fit (a quarter of those with a category, by a hash of the id) and the share suggested rightly."""
    rows = products.select("asin", "title", main_category().alias("category")).where("category IS NOT NULL")
    left_out = F.pmod(F.xxhash64("asin"), F.lit(4)) == 0
    suggested = suggest_categories(fit_title_categories(rows.where(~left_out)), rows.where(left_out))
    both = rows.where(left_out).select("asin", F.col("category").alias("given")).join(suggested, "asin")
    right = F.coalesce(F.col("given") == F.col("category"), F.lit(False))
    return both.agg(F.count("*").alias("products"), F.avg(right.cast("double")).alias("share_right"))
