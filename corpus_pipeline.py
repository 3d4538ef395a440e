"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns a DataFrame; ``run`` writes every result under the
shared checkpoint folder and reads it back for the next stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.llm import boilerplate, bpe, jaccard, mixing, pii
from shelfstat.sources.sinks import write_intermediate


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are mostly boilerplate lines."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdict = "quality" + "_" * max(map(len, docs.columns))  # longer than any other column's name
    assessed = boilerplate.assess_quality(docs, boilerplate.fit_line_field(docs, labels), out_col=verdict)
    return assessed.where(f"{verdict}.kept").drop(verdict)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_per_group(docs)


def redact_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    return pii.redact_identifiers(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights; shuffle them shard by shard."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.default_vocabulary_path()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_identifiers),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, data_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
