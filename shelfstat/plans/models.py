"""Model jobs over a data folder: title embeddings, category encoding and
rating trees, with their reports (etw, ohecp, tdtrm, htdtrm).

Learned results (vectors, components, trees) are not fixed value by value;
their tests check the relations they must satisfy. The deterministic parts
(tokens, counts, vocabulary, category index and shares, the baseline) have
DuckDB statements in the ``*_SQL`` constants.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators import embedding as emb
from shelfstat.operators import encoding as enc
from shelfstat.operators import models as mdl
from shelfstat.operators.features import processed_products
from shelfstat.plans.features import PROCESSED_PRODUCTS_SQL
from shelfstat.sources.sinks import new_run_dir, save_flat_report, save_report
from shelfstat.sources.tables import read_product_catalog, read_rating_examples


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_products(read_product_catalog(spark, data_dir))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return emb.title_tokens(_processed(spark, data_dir))


# ---------------------------------------------------------------- embedding


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased single-space tokens of every processed product title."""
    return _tokens(spark, data_dir)


def title_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and title counts of every title token."""
    return emb.title_token_counts(_tokens(spark, data_dir))


def title_vocabulary(spark: SparkSession, data_dir: str, min_count: int = emb.MIN_COUNT) -> DataFrame:
    """Title tokens seen at least ``min_count`` times: the word-vector vocabulary."""
    return emb.title_vocabulary(emb.title_token_counts(_tokens(spark, data_dir)), min_count)


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """16-dimensional skip-gram vectors of the vocabulary words."""
    tokens = _tokens(spark, data_dir)
    return emb.word_vectors(emb.fit_word_vectors(tokens), tokens)


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed title as the average of its tokens' word vectors."""
    tokens = _tokens(spark, data_dir)
    return emb.embed_titles(emb.fit_word_vectors(tokens), tokens)


def title_synonyms(
    spark: SparkSession, data_dir: str, words: Sequence[str] = emb.QUERY_WORDS, k: int = emb.SYNONYMS
) -> DataFrame:
    """The ``k`` nearest vocabulary words of each query word."""
    tokens = _tokens(spark, data_dir)
    return emb.title_synonyms(emb.word_vectors(emb.fit_word_vectors(tokens), tokens), words, k)


def embedding_report(
    processed: DataFrame, words: Sequence[str] = emb.QUERY_WORDS
) -> tuple[DataFrame, DataFrame]:
    """(summary row, report row): the report adds word_i_synonyms lists of (word, similarity)."""
    tokens = emb.title_tokens(processed)
    embedding = emb.fit_word_vectors(tokens)
    summary = emb.embedding_summary(processed, embedding)
    synonyms = emb.title_synonyms(emb.word_vectors(embedding, tokens), words)
    lists = []
    for i, w in enumerate(words):
        ranked = synonyms.where(F.col("query_word") == w).agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "similarity"))).alias("l")
        )
        entries = ranked.select(F.transform("l", lambda s: F.struct(s["word"], s["similarity"])))
        lists.append(entries.scalar().alias(f"word_{i}_synonyms"))
    return summary, summary.select("count_total", "size_vocabulary", *lists)


def embed_titles_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Processed product count and vocabulary size; the ``etw`` report also lists synonyms."""
    summary, report = embedding_report(_processed(spark, data_dir))
    save_report(report, new_run_dir(spark, "embed_titles_summary", out_dir), "etw")
    return summary


# ---------------------------------------------------------------- encoding


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each processed product's main category."""
    return enc.category_index(_processed(spark, data_dir))


def category_onehot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of processed products per category: the mean one-hot vector."""
    return enc.category_onehot_mean(_processed(spark, data_dir))


def category_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, one-hot vector and principal-component projection of each category."""
    return enc.category_pca(enc.encode_categories(_processed(spark, data_dir)))


def category_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio of each principal component of the one-hot vectors."""
    return enc.category_pca_variance(enc.encode_categories(_processed(spark, data_dir)))


def encode_categories_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product count and mean one-hot / PCA vectors, saved as ``ohecp``."""
    summary = enc.encoding_summary(enc.encode_categories(_processed(spark, data_dir)))
    return save_flat_report(summary, new_run_dir(spark, "encode_categories_summary", out_dir), "ohecp")


# ---------------------------------------------------------------- rating trees


def constant_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of predicting the mean training rating."""
    return mdl.constant_rating_baseline(read_rating_examples(spark, data_dir))


def _tree_error(examples: DataFrame) -> DataFrame:
    model = mdl.fit_rating_tree(mdl.train_rows(examples))
    err = mdl.rmse(mdl.predict(model, mdl.test_rows(examples)))
    return err.select(F.col("n").alias("n_test"), F.col("rmse").alias("test_rmse"))


def fit_rating_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test error of a depth-5 regression tree, saved as ``tdtrm``."""
    err = _tree_error(read_rating_examples(spark, data_dir))
    return save_flat_report(err, new_run_dir(spark, "fit_rating_tree", out_dir), "tdtrm")


def rating_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test example: the depth-5 tree's prediction."""
    examples = read_rating_examples(spark, data_dir)
    model = mdl.fit_rating_tree(mdl.train_rows(examples))
    return mdl.predict(model, mdl.test_rows(examples))


def rating_split(spark: SparkSession, data_dir: str, seed: int = mdl.SEED) -> DataFrame:
    """Seeded 75/25 fit/validation split of the training examples."""
    return mdl.rating_split(mdl.train_rows(read_rating_examples(spark, data_dir)), seed)


def tuning_results(examples: DataFrame, depths: Sequence[int] = mdl.DEPTH_GRID) -> tuple[DataFrame, DataFrame]:
    """(one row per depth, the htdtrm report row) of a depth search."""
    tuning = mdl.tune_rating_tree(mdl.train_rows(examples), depths)
    test_err = mdl.rmse(mdl.predict(tuning.model, mdl.test_rows(examples))).select("rmse").first()[0]
    spark = examples.sparkSession
    rows = spark.createDataFrame(
        [
            (d, tuning.valid_rmse[d], d == tuning.chosen_depth, test_err if d == tuning.chosen_depth else None)
            for d in depths
        ],
        "max_depth int, valid_rmse double, chosen boolean, test_rmse double",
    )
    report = rows.agg(
        F.max("test_rmse").alias("test_rmse"),
        *[F.max(F.when(F.col("max_depth") == d, F.col("valid_rmse"))).alias(f"valid_rmse_depth_{d}") for d in depths],
    )
    return rows, report


def tune_rating_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation error per depth, the chosen depth and its test error, saved as ``htdtrm``."""
    rows, report = tuning_results(read_rating_examples(spark, data_dir))
    save_report(report, new_run_dir(spark, "tune_rating_tree", out_dir), "htdtrm")
    return rows


def model_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the embedding, encoding, tree and tuning jobs; save etw, ohecp, tdtrm and htdtrm.

    The four jobs are independent, so they run as concurrent Spark jobs.
    Returns one row per report: its name and its JSON text as saved.
    """
    run = new_run_dir(spark, "model_reports", out_dir)
    processed = _processed(spark, data_dir)
    examples = read_rating_examples(spark, data_dir)
    reports = {
        "etw": lambda: embedding_report(processed)[1],
        "ohecp": lambda: enc.encoding_summary(enc.encode_categories(processed)),
        "tdtrm": lambda: _tree_error(examples),
        "htdtrm": lambda: tuning_results(examples)[1],
    }
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = {name: pool.submit(lambda n=name, f=build: save_report(f(), run, n)) for name, build in reports.items()}
        paths = {name: future.result() for name, future in futures.items()}
    out = None
    for name, path in paths.items():
        part = spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("content"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- DuckDB statements

TITLE_TOKENS_SQL = f"""
SELECT asin, string_split(lower(title), ' ') AS titleArray FROM ({PROCESSED_PRODUCTS_SQL})
"""

TITLE_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT asin) AS titles
FROM (SELECT asin, unnest(titleArray) AS token FROM ({TITLE_TOKENS_SQL})) GROUP BY token
"""

TITLE_VOCABULARY_SQL = f"""
SELECT token AS word, occurrences FROM ({TITLE_TOKEN_COUNTS_SQL}) WHERE occurrences >= {emb.MIN_COUNT}
"""

EMBED_TITLES_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({PROCESSED_PRODUCTS_SQL})) AS count_total,
       (SELECT count(*) FROM ({TITLE_VOCABULARY_SQL})) AS size_vocabulary
"""

_CATEGORY_RANKS = f"""
counts AS (SELECT category, count(*) AS n FROM ({PROCESSED_PRODUCTS_SQL}) GROUP BY category),
ranks AS (
    SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category ASC) - 1 AS DOUBLE) AS categoryIndex
    FROM counts
)"""

CATEGORY_INDEX_SQL = f"""
WITH {_CATEGORY_RANKS}
SELECT p.asin, p.category, r.categoryIndex FROM ({PROCESSED_PRODUCTS_SQL}) p JOIN ranks r ON p.category = r.category
"""

CATEGORY_ONEHOT_MEAN_SQL = f"""
WITH {_CATEGORY_RANKS}
SELECT category, categoryIndex, n / (SELECT sum(n) FROM counts) AS share FROM ranks
"""

CONSTANT_RATING_BASELINE_SQL = """
WITH m AS (SELECT avg(overall) AS mu FROM rating_examples WHERE subset = 'train')
SELECT count(*) FILTER (WHERE subset = 'train') AS n_train,
       count(*) FILTER (WHERE subset = 'test') AS n_test,
       (SELECT mu FROM m) AS train_mean,
       sqrt(avg(CASE WHEN subset = 'test' THEN (overall - (SELECT mu FROM m)) * (overall - (SELECT mu FROM m)) END))
           AS test_rmse
FROM rating_examples
"""
