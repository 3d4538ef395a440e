"""Jobs over whole tables: each applies one operator and reports its result per row.

Every job takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm import (
    boilerplate,
    bpe,
    collocations,
    jaccard,
    language,
    lattice,
    licenses,
    mixing,
    pii,
    resampling,
    sharding,
    warc,
    whitening,
)
from shelfstat.sources.sinks import new_run_dir

SHARDS = 40


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw as large a share of the documents as is labelled good, by their likeness to good documents."""
    docs, labels = _documents(spark, data_dir), _labels(spark, data_dir).where("quality IS NOT NULL AND doc_id IS NOT NULL")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    targets = resampling.target_sample(labels.where("quality = 1"))
    flagged = docs.join(F.broadcast(targets), "doc_id", "left").select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    return resampling.resample(docs, resampling.fit_log_ratios(flagged, "is_target"), share)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    path = bpe.default_vocabulary_path()
    coded = bpe.decode(bpe.encode(_documents(spark, data_dir).select("doc_id", "text"), path).drop("text"), path)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(bpe.packed_ids("token_ids"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def contextual_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers of every document: counts and digest of those of a sure form, and all spans."""
    found = pii.find_identifiers(_documents(spark, data_dir))
    counts = [F.expr(f"size(filter(sure, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in pii.SEEDS]
    every = found.withColumn("every", F.array_sort(F.concat("sure", "discovered")))
    return every.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed("sure"), 256).alias("base_sha256"), _listed("every").alias("spans"))


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return jaccard.similar_documents(_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or announces, the latter with a bounded number of errors."""
    scanned = licenses.scan_licenses(_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licenses.*")
    names = F.filter("findings", lambda f: f["name"])
    starts = F.transform(names, lambda f: f["first_word"])

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")

    score = F.coalesce(F.array_max(F.transform("findings", lambda f: f["similarity"])), F.lit(0.0))
    return scanned.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("findings")).alias("labels"),
                          score.alias("score"))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 shards that all match the mixture of sources, with equal row counts."""
    rows = _documents(spark, data_dir).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.interleave(rows, SHARDS, key_cols=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def hypergeometric_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes, repeats counted."""
    planned = mixing.plan_mix(_documents(spark, data_dir), carry=["doc_id"])
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken"), F.col("mix.shards").alias("shards"))


def rank_order_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with profiles from three quarters of them; the rest measures the accuracy."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2)
    profiles = language.fit_profiles(docs.where(~F.col("held_out")))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def lattice_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return lattice.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def line_labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic rules and the share of content lines of every document, with the verdict."""
    docs = _documents(spark, data_dir)
    field = boilerplate.fit_line_field(docs, _labels(spark, data_dir))
    return boilerplate.assess_quality(docs.select("doc_id", "text"), field).select("doc_id", "quality_rules.*")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that occur most above the chance of their parts."""
    return collocations.collocations(_documents(spark, data_dir))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as a web archive, read it back, and report the record of every page."""
    path = new_run_dir(spark, "page_archive")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path, date)
    records = warc.read_archive(spark, path)
    revisit = F.col("type") == "revisit"

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), F.when(revisit, F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                          F.when(revisit, F.col("declared_digest")).otherwise(F.col("digest")).alias("payload_digest"), F.col("type").alias("record_type"),
                          page("refers_to").alias("refers_to"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
