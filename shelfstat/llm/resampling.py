"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over target texts
(documents known to be good), one over all texts. A document's importance is
the ratio of its likelihoods under the two. Adding Gumbel noise to the log ratio
and keeping the largest sums draws documents without replacement, each in
proportion to its importance.

Defined cases: NULL and empty texts have importance 1 (log ratio 0); rows with
the same id and text share their noise; ties at the limit are all kept; without
target texts both models agree and the draw is uniform.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.selection import nth_largest
from shelfstat.llm.words import LOWER, each_text, ngram_hashes
from shelfstat.sources.sinks import write_intermediate

BUCKETS = 1 << 14
NGRAMS = (1, 2)
# Good documents that the target model is fitted to (their ids are broadcast).
TARGET_DOCUMENTS = 20_000
SEED = 17


def hashed_ngrams(text: bytes) -> np.ndarray:
    """The buckets of a text's words and word pairs, with repeats."""
    text = text.translate(LOWER)
    return np.concatenate([ngram_hashes(text, size) % np.uint64(BUCKETS) for size in NGRAMS]).astype(np.int64)


def fit_log_ratios(docs: DataFrame, is_target: str, text_col: str = "text") -> np.ndarray:
    """Per bucket: log of its probability in target texts over that in all texts (each count one more than found)."""

    def counted(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for target, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
                found = np.bincount(hashed_ngrams(text), minlength=BUCKETS)
                counts[1] += found
                if target:
                    counts[0] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], ["bucket", "target", "raw"])

    rows = docs.select(is_target, F.col(text_col).cast("binary")).mapInArrow(counted, "bucket long, target long, raw long")
    sums = rows.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).orderBy("bucket").toArrow()
    if not sums.num_rows or not sum(target := sums["target"].to_pylist()):
        return np.zeros(BUCKETS)
    target, raw = np.array(target) + 1.0, sums["raw"].to_numpy() + 1.0
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def resample(docs: DataFrame, log_ratios: np.ndarray, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: its id, log importance ratio, the ratio with Gumbel noise, and whether it is drawn.

    ``share`` of all rows is drawn. The scores are written once to the shared
    checkpoint folder, so the limit and the result come from the same values.
    """
    weights = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("double")
    def log_ratio(column: pa.Array) -> pa.Array:
        return pa.array([float(weights.value[hashed_ngrams(text)].sum()) for text in each_text(column)], pa.float64())

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) + 0.5) / 2.0**53
    scored = docs.select(F.col(id_col), log_ratio(F.col(text_col).cast("binary")).alias("log_ratio"), (-F.log(-F.log(uniform))).alias("noise"))
    scored = write_intermediate(scored.select(id_col, "log_ratio", (F.col("log_ratio") + F.col("noise")).alias("noisy_ratio")), "resample", "scores")
    limit = nth_largest(scored, "noisy_ratio", round(share * scored.count()))
    return scored.withColumn("kept", F.lit(False) if limit is None else F.col("noisy_ratio") >= limit)


def target_sample(good: DataFrame, id_col: str = "doc_id", limit: int = TARGET_DOCUMENTS) -> DataFrame:
    """The ids of at most ``limit`` good documents, picked by hash, flagged as ``is_target``."""
    return good.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(limit).withColumn("is_target", F.lit(True))
