"""Streaming decode of the catalogue's text export, upserted by asin.

Each micro-batch is decoded with the batch decoder and appended to one
change log that holds both the typed columns and ``bad_columns``; the typed
table is the latest clean row per asin and the quarantine table the latest
failing row per asin. Copies of a row that arrive far apart (or a batch
replayed after a restart) therefore replace rather than add a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfstat.sources import catalog_text as decoder
from shelfstat.sources.schemas import CATALOG_TEXT, PRODUCT_CATALOG
from shelfstat.sources.tables import stream_glob
from shelfstat.streaming.changelog import append_batch, ensure_changelog, latest_by_key, read_changelog
from shelfstat.streaming.runner import StreamLocations, run_available_now

DECODED = T.StructType(
    [*PRODUCT_CATALOG.fields, T.StructField("bad_columns", T.ArrayType(T.StringType()))]
)


def catalog_text_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(CATALOG_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(source))


def _decode_batch(path: str):
    write = append_batch(path, ["asin"])

    def decode(batch: DataFrame, batch_id: int) -> None:
        write(decoder.decode_catalog_text(batch), batch_id)

    return decode


def run_decode_catalog_text_stream(
    spark: SparkSession, source: str, locations: StreamLocations, max_files_per_trigger: int | None = None
) -> None:
    ensure_changelog(spark, locations.output, DECODED)
    stream = catalog_text_stream(spark, source, max_files_per_trigger)
    run_available_now(stream.writeStream.foreachBatch(_decode_batch(locations.output)), locations)


def latest_decoded(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """The latest decoded row per asin, with ``bad_columns`` (one aggregation)."""
    return latest_by_key(read_changelog(spark, locations.output, DECODED), ["asin"])


def typed_catalog_table(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """The current typed catalogue: one clean decoded row per asin."""
    return decoder.typed_rows(latest_decoded(spark, locations))


def quarantine_table(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """The current quarantine: one row per asin whose latest copy failed to decode."""
    return decoder.quarantined_rows(latest_decoded(spark, locations))

