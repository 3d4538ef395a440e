"""The catalogue of runnable jobs: name -> function of (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstat.plans import (
    exploration,
    features,
    graph,
    ingest,
    integrity,
    models,
    profiling,
    quality,
    rating_models,
    review_patterns,
    review_text,
    streams,
    text_models,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # ingest
    "load_user_reviews": ingest.load_user_reviews,
    "decode_catalog_text": ingest.decode_catalog_text,
    "catalog_text_quarantine": ingest.catalog_text_quarantine,
    # catalogue features
    "product_ratings": features.product_ratings,
    "product_ratings_summary": features.product_ratings_summary,
    "flatten_catalog": features.flatten_catalog,
    "flatten_catalog_summary": features.flatten_catalog_summary,
    "related_prices": features.related_prices,
    "related_prices_summary": features.related_prices_summary,
    "related_prices_unlisted_summary": features.related_prices_unlisted_summary,
    "related_prices_by_relation": features.related_prices_by_relation,
    "related_price_gap": features.related_price_gap,
    "related_edges": features.related_edges,
    "sales_rank_entries": features.sales_rank_entries,
    "category_paths": features.category_paths,
    "impute_catalog": features.impute_catalog,
    "impute_catalog_approx": features.impute_catalog_approx,
    "impute_catalog_summary": features.impute_catalog_summary,
    "processed_products": features.processed_products,
    "product_feature_table": features.product_feature_table,
    "feature_reports": features.feature_reports,
    # product graph and catalogue versions
    "product_centrality": graph.product_centrality,
    "recommend_products": graph.recommend_products,
    "catalog_changes": graph.catalog_changes,
    # rating models from raw reviews
    "rating_training_set": rating_models.rating_training_set,
    "rating_model_from_reviews": rating_models.rating_model_from_reviews,
    "compare_rating_models": rating_models.compare_rating_models,
    "taste_model_from_ratings": rating_models.taste_model_from_ratings,
    # review patterns, pages and text models
    "review_bursts": review_patterns.review_bursts,
    "co_reviewed_products": review_patterns.co_reviewed_products,
    "product_pages": review_patterns.product_pages,
    "fill_missing_categories": text_models.fill_missing_categories,
    "ratings_from_text": text_models.ratings_from_text,
    # profiling
    "reviewer_profile": profiling.reviewer_profile,
    "reviewer_profile_summary": profiling.reviewer_profile_summary,
    "reviewer_profile_summary_approx": profiling.reviewer_profile_summary_approx,
    "missing_values_reviews": profiling.missing_values_reviews,
    "missing_values_catalog": profiling.missing_values_catalog,
    "missing_values_catalog_text": profiling.missing_values_catalog_text,
    "price_stats": profiling.price_stats,
    "price_stats_approx": profiling.price_stats_approx,
    "price_stats_by_category": profiling.price_stats_by_category,
    "category_counts": profiling.category_counts,
    "category_counts_token": profiling.category_counts_token,
    "rating_price_correlation": profiling.rating_price_correlation,
    "rating_price_correlation_by_category": profiling.rating_price_correlation_by_category,
    "brand_summary": profiling.brand_summary,
    # integrity
    "unreviewed_products": integrity.unreviewed_products,
    "reviews_without_product": integrity.reviews_without_product,
    "dangling_related": integrity.dangling_related,
    "dangling_related_token": integrity.dangling_related_token,
    # review quality and activity
    "duplicate_reviews": quality.duplicate_reviews,
    "review_date_consistency": quality.review_date_consistency,
    "monthly_review_volume": quality.monthly_review_volume,
    "top_reviewed_products": quality.top_reviewed_products,
    "rating_distribution_by_category": quality.rating_distribution_by_category,
    "reviewer_rating_bias": quality.reviewer_rating_bias,
    "review_helpfulness_by_rating": review_text.review_helpfulness_by_rating,
    "review_words": review_text.review_words,
    "clean_reviews": review_text.clean_reviews,
    # exploration reports
    "exploration_report": exploration.exploration_report,
    "exploration_report_parsed": exploration.exploration_report_parsed,
    # title embedding
    "title_tokens": models.title_tokens,
    "title_token_counts": models.title_token_counts,
    "title_vocabulary": models.title_vocabulary,
    "title_word_vectors": models.title_word_vectors,
    "embed_titles": models.embed_titles,
    "embed_titles_summary": models.embed_titles_summary,
    "title_synonyms": models.title_synonyms,
    # category encoding
    "category_index": models.category_index,
    "category_onehot_mean": models.category_onehot_mean,
    "category_pca": models.category_pca,
    "category_pca_variance": models.category_pca_variance,
    "encode_categories_summary": models.encode_categories_summary,
    # rating models
    "constant_rating_baseline": models.constant_rating_baseline,
    "fit_rating_tree": models.fit_rating_tree,
    "rating_tree_predictions": models.rating_tree_predictions,
    "rating_split": models.rating_split,
    "tune_rating_tree": models.tune_rating_tree,
    "model_reports": models.model_reports,
    # streaming
    "reviewer_profile_stream": streams.reviewer_profile_stream,
    "product_ratings_stream": streams.product_ratings_stream,
    "reviews_without_product_stream": streams.reviews_without_product_stream,
    "decode_catalog_text_stream": streams.decode_catalog_text_stream,
}
