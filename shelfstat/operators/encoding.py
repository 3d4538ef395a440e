"""Category encoding: frequency index, one-hot vectors (every level kept) and
their principal components.

The fitted index holds one label per distinct category on the driver; the
per-product rows stay distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate

PCA_COMPONENTS = 15


def fit_category_index(processed: DataFrame) -> StringIndexerModel:
    """Index categories by product count, most frequent first, ties alphabetical."""
    indexer = StringIndexer(
        inputCol="category", outputCol="categoryIndex", stringOrderType="frequencyDesc"
    )
    return indexer.fit(processed)


def category_index(processed: DataFrame, index: StringIndexerModel | None = None) -> DataFrame:
    """asin, category and its 0-based frequency rank as a double."""
    index = index or fit_category_index(processed)
    return index.transform(processed).select("asin", "category", "categoryIndex")


def category_onehot_mean(processed: DataFrame, index: StringIndexerModel | None = None) -> DataFrame:
    """Per category: its index and its share of products (the mean one-hot vector)."""
    indexed = category_index(processed, index)
    counts = indexed.groupBy("category", "categoryIndex").agg(F.count(F.lit(1)).alias("n"))
    total = processed.select(F.count(F.lit(1))).scalar()
    return counts.select("category", "categoryIndex", (F.col("n") / total).alias("share"))


@dataclass
class Component:
    """An eigenvector of the covariance of one-hot rows.

    Its entry for a category with n products is ``scale`` * n / (n - ``size`` + ``gap``). If ``place`` is set,
    it only tells categories of ``size`` products apart: those before ``place`` from the one at it.
    """

    variance: float
    size: int
    gap: float = 0.0
    scale: float = 1.0
    place: int | None = None

    def entry(self, n: Column, place: Column) -> Column:
        if self.place is None:
            return F.lit(self.scale) * n / (n - self.size + F.lit(self.gap))
        step = 1 / math.sqrt(self.place * (self.place + 1))
        return F.when((n != self.size) | (place > self.place), 0.0).when(place < self.place, step).otherwise(-self.place * step)


def share_components(sizes: np.ndarray, repeats: np.ndarray, k: int) -> list[Component]:
    """The ``k`` leading components when ``repeats[i]`` categories have ``sizes[i]`` products each, largest first.

    With shares p the covariance is diag(p) - p p', a diagonal less a rank-one matrix.
    Categories of equal share p give one eigenvalue less than their number that is exactly p. One
    more lies below each share and above the next: there the sum of p_i^2 / (p_i - x) is 1.
    """
    total, components = float((sizes * repeats).sum()), []
    for i, size in enumerate(sizes.tolist()):
        components += [Component(size / total, size, place=place) for place in range(1, min(int(repeats[i]), k - len(components) + 1))]
        if len(components) >= k:
            break
        apart = (sizes - size).astype(float)
        low, gap = 0.0, float(size)
        if i + 1 < len(sizes):
            high = float(size - sizes[i + 1])
            for _ in range(200):
                gap = (low + high) / 2
                if not low < gap < high:
                    break
                low, high = (gap, high) if (repeats * sizes / total * (sizes / (apart + gap))).sum() > 1 else (low, gap)
        norm = math.sqrt((repeats * (sizes / (apart + gap)) ** 2).sum())
        components.append(Component((size - gap) / total, size, gap, 1 / norm))
    return components


@dataclass
class CategoryEncoding:
    """The fitted index and components of one encoding run, the explained share of each, and the encoded rows."""

    index: StringIndexerModel
    explained: list[float]
    rows: DataFrame


def encode_categories(processed: DataFrame, k: int = PCA_COMPONENTS) -> CategoryEncoding:
    """Index, one-hot encode (no level dropped) and project on the top principal components.

    Uses min(k, C) components; rows are projected without centring. The
    components follow from the numbers of products per category: the driver
    only gets how many categories have each number, never a C-by-C matrix.
    Without any category there is no component and no row.
    """
    index = fit_category_index(processed)
    indexed = index.transform(processed)
    if not index.labels:
        return CategoryEncoding(index, [], indexed.limit(0).select("*", F.lit(None).cast(VectorUDT()).alias("categoryOneHotML"), F.array().cast("array<double>").alias("categoryPCA")))
    encoded = OneHotEncoder(inputCols=["categoryIndex"], outputCols=["categoryOneHotML"], dropLast=False).fit(indexed).transform(indexed)
    categories = write_intermediate(indexed.groupBy("categoryIndex").agg(F.count("*").alias("n")), "encode_categories", "sizes")
    alike = categories.groupBy("n").agg(F.min("categoryIndex").alias("first"), F.count("*").alias("repeats"))
    found = alike.orderBy(F.desc("n")).toArrow()
    sizes, repeats = found["n"].to_numpy(), found["repeats"].to_numpy()
    components = share_components(sizes, repeats, min(k, len(index.labels)))
    entries = F.array(*(c.entry(F.col("n"), F.col("categoryIndex") - F.col("first")).cast("double") for c in components))
    vectors = categories.join(alike.select("n", "first"), "n").select("categoryIndex", entries.alias("categoryPCA"))
    trace = 1 - float((repeats * (sizes / (sizes * repeats).sum()) ** 2).sum())
    explained = [c.variance / trace if trace > 0 else math.nan for c in components]
    return CategoryEncoding(index, explained, encoded.join(vectors, "categoryIndex"))


def category_pca(encoding: CategoryEncoding) -> DataFrame:
    return encoding.rows.select(
        "asin",
        "category",
        "categoryIndex",
        vector_to_array("categoryOneHotML").alias("categoryOneHot"),
        "categoryPCA",
    )


def category_pca_variance(encoding: CategoryEncoding) -> DataFrame:
    """(component, explained_variance): eigenvalue j over the sum of all eigenvalues."""
    spark = encoding.rows.sparkSession
    return spark.createDataFrame(
        [(j + 1, r) for j, r in enumerate(encoding.explained)], "component int, explained_variance double"
    )


def encoding_summary(encoding: CategoryEncoding) -> DataFrame:
    """count_total, the mean one-hot vector and the mean principal-component projection."""
    rows = encoding.rows
    if not encoding.explained:
        none = F.array().cast("array<double>")
        return rows.agg(F.count(F.lit(1)).alias("count_total"), none.alias("meanVector_categoryOneHot"), none.alias("meanVector_categoryPCA"))
    return rows.agg(
        F.count(F.lit(1)).alias("count_total"),
        vector_to_array(Summarizer.mean(F.col("categoryOneHotML"))).alias("meanVector_categoryOneHot"),
        vector_to_array(Summarizer.mean(array_to_vector("categoryPCA"))).alias("meanVector_categoryPCA"),
    )
