"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_reviews")


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_text")


def read_rating_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_examples")


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (a file or a folder).

    The streaming file source treats a plain path as the partition base and
    therefore needs a folder; a glob also lets a single exported file be
    streamed.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    if any(ch in tail for ch in "*?[{"):
        return path
    return f"{head}/{{{tail}}}"
