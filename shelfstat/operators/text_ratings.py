"""Which rating a review text expresses: least squares over its distinct words, with a penalty on the weights."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.operators.review_text import distinct_words

MAX_STEPS = 1000
TOLERANCE = 1e-10


def with_words(reviews: DataFrame) -> DataFrame:
    """``reviews`` with the distinct ``words`` of each text; none for NULL."""
    return reviews.withColumn("words", F.coalesce(distinct_words("reviewText"), F.array().cast("array<string>")))


def fit_text_ratings(rated: DataFrame, penalty: float = 1.0) -> PipelineModel | None:
    """Weights of all words and a constant that minimise the squared errors plus ``penalty`` times the squared weights.

    ``rated`` comes from ``with_words``. None without any word. Every word has a weight, however rare, so the driver
    holds one number per distinct word, as ``pyspark.ml`` does for linear models.
    """
    rows, spread = rated.select(F.count("*"), F.coalesce(F.stddev_samp("overall"), F.lit(0.0))).first()
    n_words = rated.select(F.explode("words")).distinct().count()
    if not n_words:
        return None
    words = CountVectorizer(inputCol="words", outputCol="word_vector", binary=True, minDF=1, vocabSize=n_words)
    # The estimator minimises half the mean squared error plus half of regParam times the squared weights, after it has
    # divided regParam by the standard deviation of the ratings.
    weights = LinearRegression(featuresCol="word_vector", labelCol="overall", predictionCol="text_rating", regParam=penalty * spread / rows,
                               standardization=False, solver="l-bfgs", maxIter=MAX_STEPS, tol=TOLERANCE)
    return Pipeline(stages=[words, weights]).fit(rated)


def rate_texts(model: PipelineModel | None, reviews: DataFrame, rated: DataFrame) -> DataFrame:
    """``reviews`` (from ``with_words``) with ``text_rating``; without a model it is the mean of ``rated``, or NULL."""
    if model is None:
        return reviews.withColumn("text_rating", rated.select(F.avg("overall")).scalar())
    return model.transform(reviews).drop("word_vector")
