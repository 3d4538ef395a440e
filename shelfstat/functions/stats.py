"""Aggregate helpers: report statistics, descriptions, missing-value shares and
a numerically stable Pearson correlation over pre-aggregated groups.

Each helper folds all of its statistics into a single ``agg``, so a report
costs one scan with partial (map-side) aggregation, whatever the number of
statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import col

# Quartile probabilities of a description, and their report labels.
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_LABELS = ("25%", "50%", "75%")

# Relative rank error of approximate quantiles (percentile_approx accuracy).
APPROX_ACCURACY = 10000
# Distance of a percentile's bounds from it, as a share of all ranks: more than the bounds can be off.
RANK_MARGIN = 3 / APPROX_ACCURACY


def moment_columns(column: str, count_total: Column) -> list[Column]:
    """mean_, variance_ (sample) and numNulls_ of one column, as aggregate columns."""
    c = F.col(column).cast("double")
    return [
        F.avg(c).alias(f"mean_{column}"),
        F.var_samp(c).alias(f"variance_{column}"),
        (count_total - F.count(c)).alias(f"numNulls_{column}"),
    ]


def exact_percentiles(
    df: DataFrame, value: Column, probabilities: Sequence[float], keys: Sequence[str] = (), observed: bool = False
) -> DataFrame:
    """keys + ``_q``: exact percentiles (linear interpolation at p * (n - 1)) of ``value``.

    With ``observed`` they are values that occur, the lower of the two neighbours.
    The first pass takes approximate bounds around each percentile, in bounded
    memory. The second counts the values between a percentile's bounds one by one
    and all others as a few large groups. So no task sorts or holds the distinct
    values of a group, only the small share of them that is close to a percentile.
    """
    values = df.where(value.isNotNull()).select(*keys, value.cast("double").alias("_v"))
    around = [max(0.0, p - RANK_MARGIN) for p in probabilities] + [min(1.0, p + RANK_MARGIN) for p in probabilities]
    bounds = values.groupBy(*keys).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", around, APPROX_ACCURACY).alias("_b"))
    if keys:
        v, b = values.alias("v"), bounds.alias("b")
        values = v.join(b, [F.col(f"v.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]).select("v.*", "_n", "_b")
    else:
        values = values.select("_v", bounds.select(F.struct("_n", "_b")).scalar().alias("_bounds")).select("_v", "_bounds.*")
    x, count = F.col("_v"), len(probabilities)
    low, high = ([F.get("_b", i + side) for i in range(count)] for side in (0, count))
    near = reduce(or_, [x.between(a, b) for a, b in zip(low, high, strict=True)])
    passed = reduce(add, [(x > b).cast("int") for b in high])
    groups = values.groupBy(*keys, "_n", passed.alias("_passed"), F.when(near, x).alias("_near")).agg(F.max("_v").alias("_v"), F.count("*").alias("_c"))
    reached = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v"))
    groups = groups.withColumn("_reached", reached)

    def percentile(p: float) -> Column:
        at = F.lit(float(p)) * (F.col("_n") - 1)
        lower, upper = (F.min(F.when(F.col("_reached") > rank, x)) for rank in (F.floor(at), F.ceil(at)))
        part = F.max(at - F.floor(at))
        return lower if observed else F.when(part == 0, lower).otherwise((1 - part) * lower + part * upper)

    return groups.groupBy(*keys).agg(F.array(*map(percentile, probabilities)).alias("_q"))


def exact_percentile_scalar(df: DataFrame, value: Column, probabilities: Sequence[float], observed: bool = False) -> Column:
    """The array of exact percentiles of a whole column, as one scalar subquery."""
    return exact_percentiles(df, value, probabilities, observed=observed).select("_q").scalar()


def rounded(value: Column, places: int) -> Column:
    """``value`` times a power of ten, to the nearest whole number (halves to even), divided by it again.

    As in numerical libraries, the product decides: 0.575 * 100 lies below 57.5, so it gives 0.57.
    """
    return F.rint(value * 10.0**places) / 10.0**places


def describe_long(
    df: DataFrame, columns: Sequence[str], approximate: bool = False, places: int | None = 2
) -> DataFrame:
    """count, mean, std, min, quartiles and max of each column, one row per statistic.

    Exact quartiles interpolate linearly between the sorted values at position
    p * (n - 1); those of all columns come from one ``exact_percentiles``.
    Approximate ones come from ``percentile_approx``. Values are ``rounded``
    to ``places`` decimals when ``places`` is set.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}\u0001count"),
            F.avg(x).alias(f"{c}\u0001mean"),
            F.stddev_samp(x).alias(f"{c}\u0001std"),
            F.min(x).alias(f"{c}\u0001min"),
            F.max(x).alias(f"{c}\u0001max"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(x, list(QUARTILES), APPROX_ACCURACY).alias(f"{c}\u0001q"))
    wide = df.agg(*aggs)
    if not approximate:
        named = F.explode(F.array(*(F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in columns))).alias("s")
        quartiles = exact_percentiles(df.select(named).select("s.*"), F.col("x"), QUARTILES, ["c"])
        by_column = quartiles.agg(F.map_from_entries(F.collect_list(F.struct("c", "_q")))).scalar()
        wide = wide.select("*", by_column.alias("_quartiles"))
        wide = wide.select("*", *[F.try_element_at("_quartiles", F.lit(c)).alias(f"{c}\u0001q") for c in columns])
    flat = []
    for c in columns:
        for stat in ("count", "mean", "std", "min"):
            flat.append(F.col(f"`{c}\u0001{stat}`").alias(f"{c}\u0001{stat}"))
        for i, label in enumerate(QUARTILE_LABELS):
            flat.append(F.get(F.col(f"`{c}\u0001q`"), i).cast("double").alias(f"{c}\u0001{label}"))
        flat.append(F.col(f"`{c}\u0001max`").alias(f"{c}\u0001max"))
    wide = wide.select(*flat)
    long = wide.unpivot([], wide.columns, "key", "value")
    value = F.col("value").cast("double")
    if places is not None:
        value = rounded(value, places)
    parts = F.split(F.col("key"), "\u0001")
    return long.select(
        F.get(parts, 0).alias("column_name"),
        F.get(parts, 1).alias("statistic"),
        value.alias("value"),
    )


def missing_percentages(
    df: DataFrame, columns: Sequence[str], nan_columns: Sequence[str] = ()
) -> DataFrame:
    """Percentage of missing values per column: (column_name, pct_missing).

    Missing means NULL, and also NaN for the columns in ``nan_columns``.
    """
    total = F.count(F.lit(1))
    aggs = []
    for c in columns:
        missing = F.col(c).isNull()
        if c in nan_columns:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.try_divide(F.count_if(missing) * F.lit(100.0), total).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], list(columns), "column_name", "pct_missing").select(
        "column_name", F.col("pct_missing").cast("double")
    )


def pearson_from_groups(
    groups: DataFrame,
    keys: Sequence[str],
    weight: str = "w",
    x_mean: str = "x_mean",
    x_m2: str = "x_m2",
    x_min: str = "x_min",
    x_max: str = "x_max",
    y: str = "y",
) -> DataFrame:
    """Pearson correlation of (x, y) pairs summarised per group of constant y.

    Each input row stands for ``weight`` pairs sharing one y value, whose x
    values have mean ``x_mean``, centred sum of squares ``x_m2`` and extremes ``x_min`` and ``x_max``. This is
    the shape of reviews pre-aggregated per product against the product's
    price, which keeps the per-review rows out of the shuffle.

    Two passes keep it stable when the correlation is near zero: the first
    finds the means of x and y (per ``keys``), the second sums centred
    products. Returns ``keys`` + (n_pairs, corr); corr is NULL under two
    pairs or when either side has no variance.
    """
    w, xm, m2, yv = F.col(weight), F.col(x_mean), F.col(x_m2), F.col(y)
    first = [
        F.sum(w).alias("_n"),
        F.try_divide(F.sum(w * xm), F.sum(w)).alias("_mx"),
        F.try_divide(F.sum(w * yv), F.sum(w)).alias("_my"),
    ]

    def second(mx: Column, my: Column) -> list[Column]:
        return [
            F.sum(w).alias("n_pairs"),
            F.sum(w * (xm - mx) * (yv - my)).alias("_sxy"),
            F.sum(m2 + w * (xm - mx) * (xm - mx)).alias("_sxx"),
            F.sum(w * (yv - my) * (yv - my)).alias("_syy"),
            # Rounding can leave a sum of squares just above 0; unequal extremes prove that a side varies.
            ((F.min(F.when(w > 0, F.col(x_min))) < F.max(F.when(w > 0, F.col(x_max))))
             & (F.min(F.when(w > 0, yv)) < F.max(F.when(w > 0, yv)))).alias("_varies"),
        ]

    if keys:
        means = groups.groupBy(*keys).agg(*first)
        g, m = groups.alias("g"), means.alias("m")
        on = [F.col(f"g.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
        centred = g.join(m, on).select("g.*", "m._mx", "m._my")
        sums = centred.groupBy(*keys).agg(*second(F.col("_mx"), F.col("_my")))
    else:
        means = groups.agg(F.struct(*first).alias("_means")).select("_means").scalar()
        centred = groups.select("*", means.alias("_means"))
        sums = centred.agg(*second(F.col("_means._mx"), F.col("_means._my")))
    denom = F.sqrt(F.col("_sxx") * F.col("_syy"))
    corr = F.when(
        (F.col("n_pairs") >= 2) & F.col("_varies") & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_sxy") / denom)),
    )
    n_pairs = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint")
    return sums.select(*keys, n_pairs.alias("n_pairs"), corr.alias("corr"))


def rating_groups(reviews: DataFrame, rating: str | Column, key: str = "asin") -> DataFrame:
    """Per-key count, mean and centred sum of squares of the non-missing ratings.

    Keys whose ratings are all missing keep a row with n = 0.

    Partial aggregation before the shuffle makes a product that holds a large
    share of all reviews as cheap as any other.
    """
    r = col(rating)
    return (
        reviews.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(r).alias("n"),
            F.avg(r).alias("x_mean"),
            (F.var_pop(r) * F.count(r)).alias("x_m2"),
            F.min(r).alias("x_min"),
            F.max(r).alias("x_max"),
        )
    )
