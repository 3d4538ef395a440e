"""Title embeddings: tokens, token counts, the word-vector vocabulary, skip-gram
word vectors (``pyspark.ml.feature.Word2Vec``), title vectors and synonyms.

Sizes: the vocabulary (tokens seen at least ``min_count`` times) is what
Word2Vec keeps on the driver and broadcasts; everything data-sized (titles,
tokens, counts) stays distributed. Title vectors come from the fitted model's
own transform, which maps each partition against the broadcast vocabulary
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_SIZE = 16
MIN_COUNT = 100
WINDOW_SIZE = 5
MAX_ITER = 1
STEP_SIZE = 0.025
SEED = 102
# Training tasks: at least so many, and one more for every so many tokens.
MIN_PARTITIONS = 4
TOKENS_PER_PARTITION = 5_000_000
SYNONYMS = 10
# Words whose nearest neighbours the embedding report lists.
QUERY_WORDS = ("red", "bolt", "widget")


def title_tokens(processed: DataFrame) -> DataFrame:
    """asin and titleArray: the lower-cased title split at every single space.

    Empty tokens are kept, so a title with s spaces has s + 1 tokens.
    """
    return processed.select("asin", F.split(F.lower("title"), " ", -1).alias("titleArray"))


def title_token_counts(tokens: DataFrame) -> DataFrame:
    """Per distinct token: total occurrences and the number of titles holding it.

    One explode and one aggregation: a token counts towards ``titles`` at its
    first position within a title only.
    """
    exploded = tokens.select("titleArray", F.posexplode("titleArray").alias("pos", "token"))
    first = F.array_position("titleArray", F.col("token")) == F.col("pos") + 1
    return exploded.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(first).alias("titles")
    )


def title_vocabulary(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens frequent enough to receive a word vector: (word, occurrences)."""
    return counts.where(F.col("occurrences") >= min_count).select(
        F.col("token").alias("word"), "occurrences"
    )


@dataclass
class TitleEmbedding:
    """A fitted embedding run: the model (None for an empty vocabulary) and its size."""

    model: Word2VecModel | None
    vocabulary_size: int


def fit_word_vectors(
    tokens: DataFrame,
    min_count: int = MIN_COUNT,
    vector_size: int = VECTOR_SIZE,
    seed: int = SEED,
    num_partitions: int | None = None,
) -> TitleEmbedding:
    """Train skip-gram vectors on the titles, each title one sentence.

    The vocabulary is counted first (one distributed aggregation) so that an
    input with no frequent token yields an empty embedding instead of a
    failed fit. The number of training tasks grows with the number of tokens,
    unless ``num_partitions`` sets it.
    """
    size, total = title_vocabulary(title_token_counts(tokens), min_count).agg(F.count("*"), F.sum("occurrences")).first()
    if size == 0:
        return TitleEmbedding(None, 0)
    w2v = Word2Vec(
        vectorSize=vector_size,
        minCount=min_count,
        windowSize=WINDOW_SIZE,
        maxIter=MAX_ITER,
        stepSize=STEP_SIZE,
        seed=seed,
        numPartitions=num_partitions or max(MIN_PARTITIONS, total // TOKENS_PER_PARTITION),
        inputCol="titleArray",
        outputCol="titleVectorML",
    )
    return TitleEmbedding(w2v.fit(tokens), size)


def word_vectors(embedding: TitleEmbedding, tokens: DataFrame) -> DataFrame:
    """(word, vector) for every vocabulary word, vectors as arrays of doubles."""
    if embedding.model is None:
        return tokens.sparkSession.createDataFrame([], "word string, vector array<double>")
    vectors = embedding.model.getVectors()
    return vectors.select("word", vector_to_array("vector").alias("vector"))


def embed_titles(embedding: TitleEmbedding, tokens: DataFrame, vector_size: int = VECTOR_SIZE) -> DataFrame:
    """asin, titleArray and titleVector: the sum of the vocabulary words' vectors
    over all of a title's tokens (unknown and empty ones included) divided by
    the token count; all zeros when no token is in the vocabulary."""
    if embedding.model is None:
        zeros = F.array_repeat(F.lit(0.0), vector_size)
        return tokens.select("asin", "titleArray", zeros.alias("titleVector"))
    out = embedding.model.transform(tokens)
    return out.select("asin", "titleArray", vector_to_array("titleVectorML").alias("titleVector"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    return F.try_divide(_dot(a, b), F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b)))


def title_synonyms(
    vectors: DataFrame, words: Sequence[str] = QUERY_WORDS, k: int = SYNONYMS
) -> DataFrame:
    """The ``k`` vocabulary words closest to each query word by cosine similarity.

    Every vocabulary word is scored against each query word: the vocabulary
    is fanned out once per query word and joined, on the query word, to the
    query words' vectors (at most ``len(words)`` rows, broadcast). The top
    ``k`` per query word use a ranking window whose limit Spark applies
    before the shuffle, so each query word's group carries at most ``k`` rows
    per partition. Ties go to the alphabetically first word; query words
    outside the vocabulary give no rows.
    """
    queries = vectors.where(F.col("word").isin(list(words))).select(
        F.col("word").alias("query_word"), F.col("vector").alias("query_vector")
    )
    fanned = vectors.select(
        "word", "vector", F.explode(F.array(*[F.lit(w) for w in words])).alias("query_word")
    )
    scored = (
        fanned.join(F.broadcast(queries), "query_word")
        .where(F.col("word") != F.col("query_word"))
        .select("query_word", "word", cosine(F.col("vector"), F.col("query_vector")).alias("similarity"))
    )
    order = Window.partitionBy("query_word").orderBy(F.desc_nulls_last("similarity"), F.asc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_word", F.col("rank").cast("int").alias("rank"), "word", "similarity")


def embedding_summary(processed: DataFrame, embedding: TitleEmbedding) -> DataFrame:
    """count_total (processed products) and size_vocabulary."""
    return processed.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.lit(embedding.vocabulary_size).cast("bigint").alias("size_vocabulary"),
    )
