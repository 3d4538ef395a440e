"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of rows in a seeded random order. Its target
says how many blocks the mix takes: whole passes over the source, then blocks
up to the target, the last one in part, and one row that fills the gap. A tree of shards then deals out the
blocks: at every fork the blocks of all sources are split between the two
halves as a random draw without replacement would split them, so quotas stay exact
and every shard gets close to the mixture. Each shard takes its own blocks and
shuffles its rows locally.

Defined cases: NULL is a source of its own, the last one; rows without words
(or with NULL text) have size 0 and follow their block; repeated rows are
taken alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 16
BLOCKS = 2048
SEED = 41
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[float], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight; what a source cannot take beyond ``max_repeats`` times its size goes to the others."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > max_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal the blocks of each source (``quotas``) to shards: one row per shard, columns adding up to the quotas."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate((split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)))


def plan_mix(docs: DataFrame, shards: int = SHARDS, weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
             max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = SEED, carry: Sequence[str] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) and ``mix``: size in words, source_size, target and ``shards``.

    ``shards`` names the shard of every copy that the mix takes of the row, at
    most ``max_repeats``. Sources take the weights in turn, in the order of
    their names. Only totals per source come to the driver.
    """
    spark = docs.sparkSession
    # The seeded hash of a row gives its block within the source, and its place within the block.
    order = F.xxhash64(F.lit(seed), id_col, text_col)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("row"), F.col(source_col).alias("source"),
                       size.alias("size"), order.alias("order"), F.pmod(order, F.lit(BLOCKS)).alias("block"))
    sizes = write_intermediate(rows.select("source", "size", "order", "block"), "mix", "sizes")
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    sources = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([s["size"] for s in sources], [weights[i % len(weights)] for i in range(len(sources))],
                             total_share * sum(s["size"] for s in sources), max_repeats)
    known = spark.createDataFrame([(s["source"], s["size"], t, int(t // s["size"]) if s["size"] else 0) for s, t in zip(sources, targets, strict=True)],
                                  "source string, source_size long, target double, passes int")

    # Blocks are taken in order: all of them in every whole pass, then as many as still have room below the target.
    in_order = Window.partitionBy("b.source").orderBy("block")
    room = F.col("target") - F.col("passes") * F.col("source_size") - F.sum("block_size").over(in_order) + F.col("block_size")
    blocks = blocks.alias("b").join(known.alias("k"), F.expr("b.source <=> k.source")).select(
        "k.*", "block", "block_size", room.alias("room"), (F.row_number().over(in_order) - 1).alias("number"),
        F.count("*").over(Window.partitionBy("b.source")).alias("n_blocks"))
    blocks = write_intermediate(blocks.withColumn("copies", F.col("passes") + F.when(F.col("room") > 0, 1).otherwise(0)), "mix", "blocks")

    quotas = {r["source"]: r["quota"] for r in blocks.groupBy("source").agg(F.sum("copies").alias("quota")).collect()}
    dealt = split_quotas(np.array([quotas[s["source"]] for s in sources], np.int64), shards, np.random.default_rng(seed))
    ends = spark.createDataFrame([(s["source"], np.cumsum(dealt[:, i]).tolist()) for i, s in enumerate(sources)], "source string, ends array<long>")

    # The last block of a source is taken in part, up to the target; the one row left over that best fills the gap joins it.
    part = blocks.where("room > 0 AND room < block_size").select("source", F.col("block").alias("last_block"), "room")
    so_far = F.sum("size").over(Window.partitionBy("s.source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0))
    inside = sizes.alias("s").join(part.alias("p"), F.expr("s.source <=> p.source AND s.block = p.last_block")).select("s.source", "last_block", "room", "order", "size", so_far.alias("so_far"))
    fits = F.col("so_far") <= F.col("room")
    ends_at = inside.groupBy("source", "last_block", "room").agg(F.coalesce(F.max(F.when(fits, F.col("order"))), F.lit(-(2**63))).alias("last"),
                                                                  F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.lit(0)).alias("filled"))
    gap = F.col("room") - F.col("filled")
    left = sizes.alias("s").join(ends_at.alias("c"), F.expr("s.source <=> c.source AND (s.block > last_block OR s.block = last_block AND s.order > last)"))
    filler = left.where(F.abs(F.col("size") - gap) < gap).groupBy("s.source").agg(F.min_by("order", F.struct(F.abs(F.col("size") - gap), "order")).alias("filler"))
    cut = write_intermediate(ends_at.alias("c").join(filler.alias("f"), F.expr("c.source <=> f.source"), "left").select("c.source", "last_block", "last", "filler"), "mix", "cut")

    placed = blocks.alias("b").join(ends.alias("e"), F.expr("b.source <=> e.source")).join(cut.alias("c"), F.expr("b.source <=> c.source"), "left")
    dealt = "transform(slice(array_repeat(0, copies), 1, copies), (x, i) -> size(filter(ends, e -> e <= i * n_blocks + number)))"
    placed = placed.select("b.*", "last_block", "last", "filler", F.expr(dealt).alias("dealt"))
    spare = F.max(F.when(F.col("block") == F.col("last_block"), F.element_at("dealt", -1))).over(Window.partitionBy("source"))
    mixed = rows.alias("r").join(placed.withColumn("spare", spare).alias("p"), F.expr("r.source <=> p.source AND r.block = p.block"))
    whole = F.slice("dealt", 1, F.col("passes"))
    taken = F.when(F.col("order") == F.col("filler"), F.concat(whole, F.array("spare"))).when(
        (F.col("p.block") == F.col("last_block")) & (F.col("order") > F.col("last")), whole).otherwise(F.col("dealt"))
    return mixed.select("row.*", F.struct("size", "source_size", "target", taken.alias("shards")).alias("mix"))


def mix(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, shard after shard and shuffled within each.

    Tasks take ranges of that order, so a large shard is sorted and written by several of them. Columns may have any names.
    """
    keys = {"doc_id": id_col, "text": text_col, "source": source_col}
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(F.col(f"`{c}`").alias(name) for name, c in keys.items()))
    planned = plan_mix(rows, shards, seed=seed, carry=("row", "doc_id"), **options)
    copies = planned.select("row", "doc_id", F.posexplode("mix.shards").alias("copy", "shard"))
    order = ("shard", F.xxhash64(F.lit(seed + 1), "copy", "doc_id"))
    return copies.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
