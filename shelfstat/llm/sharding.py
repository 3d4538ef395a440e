"""Shards that all have the mixture of the whole: proportional stratified interleaving.

Rows are shuffled by a seeded hash within their source and ranked there. Sorted
by fractional rank, every stretch of rows holds each source in proportion, so
cutting the sequence into equal stretches gives shards whose row counts differ
by at most one and whose sources match the mixture.

Defined cases: NULL is a source of its own; repeated rows are dealt out like
any others; with fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.ranking import numbered

PARTS = 2048


def interleave(docs: DataFrame, shards: int, source_col: str = "source", key_cols: tuple[str, ...] = ("doc_id",), seed: int = 23) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    ``key_cols`` identify a row; they are hashed to shuffle it. All columns go
    through the shuffles, so select what the shards need before. Columns named shard or slot are replaced.
    """
    order = F.xxhash64(F.lit(seed), *key_cols)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), order.alias("order"), F.struct(*key_cols).alias("key"))
    rows = numbered(rows, F.col("source"), F.pmod("order", F.lit(PARTS)), [F.col("order"), F.col("key")], "rank")
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("rank_of"))
    rows = numbered(rows, F.lit(0), F.floor(F.col("fraction") * PARTS), [F.col("fraction"), F.col("source"), F.col("rank")], "place")
    shard = F.expr(f"place * {shards} div place_of")
    first = F.expr(f"(shard * place_of + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
