"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions and rounded to the
nearest point of the E8 lattice, the densest packing of that space, so close
vectors mostly share a point. Several tables with own projections, and the
lattice points next to a vector's own, make it unlikely that a close pair never
meets; every pair that meets is verified by its cosine in double precision.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite
components, and rows with a NULL label, have no links; equal vectors of one
label are one class, compared once and counted as often as they occur; vectors
of different length are compared with none but their own length.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from shelfstat.llm.graph import connected_components
from shelfstat.llm.words import mixed
from shelfstat.sources.sinks import write_intermediate

MIN_COSINE = 0.98
TABLES = 8
# Lattice points per table that a vector looks at: its own and the closest neighbours.
PROBES = 8
# Projections for each table, each to one lattice point; all must agree.
BLOCKS = 2
SCALE = 1.0
SEED = 5
JOB = "near_vectors"


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a lattice point to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1.0, 1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(signs) / 2 for signs in product((-1.0, 1.0), repeat=8) if np.prod(signs) > 0]
    return np.array(steps)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The closest E8 lattice point to each row of an (n, 8) array."""

    def nearest_even(x: np.ndarray) -> np.ndarray:
        # Integer points with an even sum: where the sum is odd, round the worst coordinate the other way.
        rounded = np.rint(x)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(x[odd] - rounded[odd]).argmax(axis=1)
        rounded[odd, worst] += np.where(x[odd, worst] >= rounded[odd, worst], 1.0, -1.0)
        return rounded

    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cell_hashes(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> np.ndarray:
    """(n, tables, probes) hashes of the cells that unit vectors look at; the first one is their own cell."""
    n, size = vectors.shape
    rng, roots = np.random.default_rng(seed), _roots()
    found = np.empty((n, tables, probes), np.uint64)
    codes = np.random.default_rng(seed + 1).integers(1, 2**62, (BLOCKS, 8), dtype=np.int64) * 2 + 1
    for table in range(tables):
        own, steps = np.zeros(n, np.int64), []
        for block in range(BLOCKS):
            points = vectors @ rng.standard_normal((size, 8)) / SCALE
            cell = nearest_e8(points)
            own += (2 * cell).astype(np.int64) @ codes[block]
            # Going to a neighbour adds |step|^2 - 2 step.(point - cell) to the squared distance.
            cost = 2 - 2 * (points - cell) @ roots.T
            near = np.argpartition(cost, probes, axis=1)[:, :probes]
            steps.append((np.take_along_axis(cost, near, axis=1), ((2 * roots).astype(np.int64) @ codes[block])[near]))
        cost = np.concatenate([np.zeros((n, 1)), *(c for c, _ in steps)], axis=1)
        move = np.concatenate([np.zeros((n, 1), np.int64), *(m for _, m in steps)], axis=1)
        best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        found[:, table] = mixed((own[:, None] + np.take_along_axis(move, best, axis=1)).view(np.uint64) + np.uint64(table))
    return found


@F.arrow_udf(ArrayType(LongType()))
def _cells(column: pa.Array) -> pa.Array:
    sizes = np.diff(column.offsets.to_numpy())
    rows: list = [None] * len(column)
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        vectors = np.array([column[int(i)].values.to_numpy() for i in members], np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        for start in range(0, len(members), 1000):
            for i, cells in zip(members[start : start + 1000], cell_hashes(vectors[start : start + 1000]), strict=True):
                rows[i] = cells.ravel().view(np.int64)
    return pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    x, y = (np.array([row.values.to_numpy() for row in column], np.float64) for column in (left, right))
    if not len(x):
        return pa.array([], pa.float64())
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
    return pa.array(np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y)))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``."""
    usable = F.expr(f"`{label_col}` IS NOT NULL AND size(`{vector_col}`) > 0 AND exists(`{vector_col}`, x -> x != 0)"
                    f" AND forall(`{vector_col}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.coalesce(usable, F.lit(False)), F.struct(F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))).alias("key"))
    classes = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = write_intermediate(classes.select(F.monotonically_increasing_id().alias("node"), "key", "id", "copies"), JOB, "classes")
    looks = classes.select("node", F.col("key.label").alias("label"), F.size("key.v").alias("size"), F.posexplode(_cells("key.v")).alias("at", "cell"))
    looks = looks.withColumn("table", F.expr(f"at div {PROBES}"))
    own = looks.where(f"at % {PROBES} = 0")
    met = looks.alias("x").join(own.alias("y"), ["label", "size", "table", "cell"]).where("x.node != y.node")
    pairs = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    sides = [classes.select(F.col("node").alias(n), F.col("key.v").alias(f"v{n}")) for n in ("a", "b")]
    links = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", _cosine("va", "vb").alias("cosine"))
    links = write_intermediate(links.where(F.col("cosine") >= min_cosine).select("a", "b"), JOB, "links")
    copies = classes.select(F.col("node").alias("b"), "copies")
    linked = links.union(links.select("b", "a")).join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    groups = classes.join(linked, "node", "left").join(connected_components(links, JOB), "node", "left").select(
        "key", "id", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    found = groups.join(smallest, "component").select("key", "n_links", "component_id")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(found, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
