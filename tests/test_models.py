"""Embedding, encoding and tree jobs: statements for the deterministic parts,
relations for the learned ones."""

import math

import numpy as np
import pytest

from shelfstat.operators import embedding as emb
from shelfstat.operators import encoding as enc
from shelfstat.operators import models as mdl
from shelfstat.operators.features import processed_products
from shelfstat.plans import models as plans
from shelfstat.sources.tables import read_product_catalog, read_rating_examples
from tests.oracle import assert_same

CASES = [
    ("title_tokens", plans.title_tokens, plans.TITLE_TOKENS_SQL),
    ("title_token_counts", plans.title_token_counts, plans.TITLE_TOKEN_COUNTS_SQL),
    ("title_vocabulary", plans.title_vocabulary, plans.TITLE_VOCABULARY_SQL),
    ("embed_titles_summary", plans.embed_titles_summary, plans.EMBED_TITLES_SUMMARY_SQL),
    ("category_index", plans.category_index, plans.CATEGORY_INDEX_SQL),
    ("category_onehot_mean", plans.category_onehot_mean, plans.CATEGORY_ONEHOT_MEAN_SQL),
    ("constant_rating_baseline", plans.constant_rating_baseline, plans.CONSTANT_RATING_BASELINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.replace("sf0.01", "sf0.1")


@pytest.fixture(scope="module")
def embedding_run(spark, sf01):
    tokens = emb.title_tokens(processed_products(read_product_catalog(spark, sf01)))
    fitted = emb.fit_word_vectors(tokens)
    vectors = {r["word"]: np.array(r["vector"]) for r in emb.word_vectors(fitted, tokens).collect()}
    return tokens, fitted, vectors


def test_word_vectors_cover_the_vocabulary(spark, sf01, embedding_run):
    tokens, fitted, vectors = embedding_run
    vocab = {r["word"] for r in plans.title_vocabulary(spark, sf01).collect()}
    assert set(vectors) == vocab and fitted.vocabulary_size == len(vocab) > 0
    assert all(v.shape == (16,) and np.isfinite(v).all() for v in vectors.values())


def test_title_vectors_average_word_vectors(embedding_run):
    tokens, fitted, vectors = embedding_run
    for r in emb.embed_titles(fitted, tokens).collect():
        words = r["titleArray"]
        want = sum((vectors[w] for w in words if w in vectors), np.zeros(16)) / len(words)
        assert np.allclose(r["titleVector"], want, rtol=1e-6, atol=1e-9)


def test_synonyms_rank_by_recomputed_cosine(embedding_run):
    tokens, fitted, vectors = embedding_run
    words = ["red", "bolt", "widget", "not-a-word"]
    rows = emb.title_synonyms(emb.word_vectors(fitted, tokens), words, k=10).collect()
    by_query = {}
    for r in rows:
        by_query.setdefault(r["query_word"], []).append(r)
    assert "not-a-word" not in by_query
    for q, got in by_query.items():
        got.sort(key=lambda r: r["rank"])
        qv = vectors[q]
        scores = {
            w: float(v @ qv / (np.linalg.norm(v) * np.linalg.norm(qv))) for w, v in vectors.items() if w != q
        }
        want = sorted(scores, key=lambda w: (-scores[w], w))[:10]
        assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
        assert [r["word"] for r in got] == want
        for r in got:
            assert math.isclose(r["similarity"], scores[r["word"]], rel_tol=1e-6, abs_tol=1e-9)


def test_empty_vocabulary_gives_zero_vectors(spark, sf0001):
    tokens = emb.title_tokens(processed_products(read_product_catalog(spark, sf0001)))
    fitted = emb.fit_word_vectors(tokens)
    assert fitted.model is None and fitted.vocabulary_size == 0
    rows = emb.embed_titles(fitted, tokens).collect()
    assert rows and all(r["titleVector"] == [0.0] * 16 for r in rows)
    assert emb.word_vectors(fitted, tokens).count() == 0


def test_pca_components_are_covariance_eigenvectors(spark, data_dir):
    processed = processed_products(read_product_catalog(spark, data_dir))
    encoding = enc.encode_categories(processed)
    rows = enc.category_pca(encoding).collect()
    onehot = np.array([r["categoryOneHot"] for r in rows])
    projected = np.array([r["categoryPCA"] for r in rows])
    c = onehot.shape[1]
    k = min(15, c)
    assert projected.shape == (len(rows), k)
    assert all(r["categoryOneHot"][int(r["categoryIndex"])] == 1.0 and sum(r["categoryOneHot"]) == 1.0 for r in rows)

    cov = np.cov(onehot, rowvar=False)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    ratios = [r["explained_variance"] for r in enc.category_pca_variance(encoding).collect()]
    assert np.allclose(ratios, eig[:k] / eig.sum(), atol=1e-6)

    v = np.zeros((c, k))
    for r in rows:
        v[int(r["categoryIndex"])] = r["categoryPCA"]
    assert np.allclose(v.T @ v, np.eye(k), atol=1e-6)
    assert np.allclose(cov @ v, v * eig[:k], atol=1e-6)
    assert np.allclose(onehot @ v, projected, atol=1e-9)

    summary = enc.encoding_summary(encoding).collect()[0]
    assert summary["count_total"] == len(rows)
    assert np.allclose(summary["meanVector_categoryOneHot"], onehot.mean(axis=0), atol=1e-9)
    assert np.allclose(summary["meanVector_categoryPCA"], projected.mean(axis=0), atol=1e-6)


@pytest.mark.parametrize("counts", [[5, 5, 5, 3, 3, 1], [7], [4, 4], [9, 8, 7, 6], [1000, 1, 1, 1, 1]])
def test_share_components_with_ties(counts):
    onehot = np.repeat(np.eye(len(counts)), counts, axis=0)
    cov = np.cov(onehot, rowvar=False, bias=True).reshape(len(counts), -1)
    sizes, repeats = np.unique(counts, return_counts=True)
    found = enc.share_components(sizes[::-1], repeats[::-1], len(counts))
    np.testing.assert_allclose([c.variance for c in found], np.sort(np.linalg.eigvalsh(cov))[::-1], atol=1e-12)


def test_components_of_a_hundred_thousand_categories():
    sizes = np.arange(700, 0, -1)
    found = enc.share_components(sizes, np.full(700, 150), 15)
    assert len(found) == 15 and all(a.variance >= b.variance > 0 for a, b in zip(found, found[1:]))


def test_tree_beats_the_constant_baseline(spark, data_dir):
    tree = plans.fit_rating_tree(spark, data_dir).collect()[0]
    base = plans.constant_rating_baseline(spark, data_dir).collect()[0]
    preds = plans.rating_tree_predictions(spark, data_dir).collect()
    assert tree["n_test"] == base["n_test"] == len(preds)
    assert tree["test_rmse"] < base["test_rmse"]
    errs = [(r["prediction"] - r["overall"]) ** 2 for r in preds]
    assert math.isclose(math.sqrt(sum(errs) / len(errs)), tree["test_rmse"], rel_tol=1e-9)
    values = {r["prediction"] for r in preds}
    assert len(values) <= 32 and all(1.0 <= p <= 5.0 for p in values)


def test_split_is_seeded_and_near_three_quarters(spark, data_dir):
    first = {r["example_id"]: r["part"] for r in plans.rating_split(spark, data_dir).collect()}
    again = {r["example_id"]: r["part"] for r in plans.rating_split(spark, data_dir).collect()}
    other = {r["example_id"]: r["part"] for r in plans.rating_split(spark, data_dir, seed=7).collect()}
    train = mdl.train_rows(read_rating_examples(spark, data_dir)).count()
    assert first == again and len(first) == train and first != other
    share = sum(p == "fit" for p in first.values()) / train
    assert abs(share - 0.75) <= max(0.01, 3 * math.sqrt(0.1875 / train))
    assert set(first.values()) == {"fit", "valid"}


def test_tuning_picks_the_smallest_validation_error(spark, data_dir):
    rows = plans.tune_rating_tree(spark, data_dir).collect()
    assert [r["max_depth"] for r in rows] == [5, 7, 9, 12]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    best = min(rows, key=lambda r: (r["valid_rmse"], r["max_depth"]))
    assert chosen[0]["max_depth"] == best["max_depth"]
    assert chosen[0]["test_rmse"] is not None and all(r["test_rmse"] is None for r in rows if not r["chosen"])


def test_model_reports_save_all_four(spark, data_dir):
    import json

    reports = {r["report"]: json.loads(r["content"]) for r in plans.model_reports(spark, data_dir).collect()}
    assert set(reports) == {"etw", "ohecp", "tdtrm", "htdtrm"}
    etw = reports["etw"]
    assert {"count_total", "size_vocabulary", "word_0_synonyms", "word_1_synonyms", "word_2_synonyms"} <= set(etw)
    assert all(len(etw[f"word_{i}_synonyms"]) <= 10 for i in range(3))
    ohecp = reports["ohecp"]
    assert math.isclose(sum(ohecp["meanVector_categoryOneHot"]), 1.0, rel_tol=1e-9)
    assert ohecp["count_total"] == etw["count_total"]
    tuned = {r["max_depth"]: r for r in plans.tune_rating_tree(spark, data_dir).collect()}
    htdtrm = reports["htdtrm"]
    for d, row in tuned.items():
        assert math.isclose(htdtrm[f"valid_rmse_depth_{d}"], row["valid_rmse"], rel_tol=1e-9)
    chosen = next(r for r in tuned.values() if r["chosen"])
    assert math.isclose(htdtrm["test_rmse"], chosen["test_rmse"], rel_tol=1e-9)
    tree = plans.fit_rating_tree(spark, data_dir).collect()[0]
    assert math.isclose(reports["tdtrm"]["test_rmse"], tree["test_rmse"], rel_tol=1e-9)
