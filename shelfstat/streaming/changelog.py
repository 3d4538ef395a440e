"""Keyed output tables for streaming jobs, as a change log with snapshots.

Each micro-batch appends its changed rows, tagged with the batch id, through
``foreachBatch``. The current table is the latest row per key. A batch that
is replayed after a failure (``foreachBatch`` is at-least-once) appends rows
identical to the first attempt's, so reading the latest row per key is
unaffected: restarts neither lose nor double count. Nothing is ever deleted.

Every ``SNAPSHOT_EVERY`` batches the latest rows are written as a snapshot.
Readers take the last finished one and the batches after it, so what they read
grows with the number of keys and not with the time that the stream has run.
The log folder holds ``changes`` (one partition per batch), ``snapshots`` and
``finished``, which names each snapshot once all of its rows are in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
SNAPSHOT_EVERY = 20
FINISHED_SCHEMA = "through long, snapshot string"


def changelog_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def ensure_changelog(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the folders of the change log (no rows) so it can be read before the first batch."""
    spark.createDataFrame([], changelog_schema(schema)).write.mode("append").partitionBy(BATCH_COLUMN).parquet(f"{path}/changes")
    spark.createDataFrame([], FINISHED_SCHEMA).write.mode("append").parquet(f"{path}/finished")


def append_batch(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that appends the batch's rows with their batch id, and takes a snapshot when it is time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy(BATCH_COLUMN).parquet(f"{path}/changes")
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            take_snapshot(batch.sparkSession, path, batch.schema, keys, batch_id)

    return write


def take_snapshot(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], through: int) -> None:
    """Write the latest row per key of all batches up to ``through``, which must be complete.

    A snapshot that is cut off is never named as finished; a repeated one gets a folder of its own.
    """
    snapshot = f"{path}/snapshots/{through}-{uuid.uuid4().hex}"
    changes = read_changelog(spark, path, schema).where(F.col(BATCH_COLUMN) <= through)
    latest_by_key(changes, keys).select(*schema.names, F.lit(through).cast("bigint").alias(BATCH_COLUMN)).write.parquet(snapshot)
    # One row in one file: the name is there as a whole or not at all.
    spark.range(0, 1, 1, 1).select(F.lit(through).cast("bigint").alias("through"), F.lit(snapshot).alias("snapshot")).write.mode("append").parquet(f"{path}/finished")


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the last finished snapshot and of the batches after it; older batches are pruned, not read."""
    reader = spark.read.schema(changelog_schema(schema))
    changes = reader.parquet(f"{path}/changes")
    last = spark.read.schema(FINISHED_SCHEMA).parquet(f"{path}/finished").agg(F.max(F.struct("through", "snapshot")).alias("last")).first()["last"]
    if last is None:
        return changes
    return reader.parquet(last["snapshot"]).union(changes.where(F.col(BATCH_COLUMN) > last["through"]))


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row with the highest batch id per key (one aggregation, partial before the shuffle)."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
