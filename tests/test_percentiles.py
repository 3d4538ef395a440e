"""Exact percentiles and rounding on made-up values with many distinct values, ties and groups of very different size."""

import numpy as np
from pyspark.sql import functions as F

from shelfstat.functions import stats

SHARES = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)


def test_percentiles_of_many_distinct_values(spark):
    rng = np.random.default_rng(6)
    groups = {"many": rng.lognormal(0, 3, 60_000), "ties": rng.integers(0, 3, 30_000).astype(float), "two": np.array([1.0, 2.0]), None: np.array([-0.5])}
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("many", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    found = {r["k"]: r["_q"] for r in stats.exact_percentiles(df, F.col("v"), SHARES, ["k"]).collect()}
    lower = {r["k"]: r["_q"] for r in stats.exact_percentiles(df, F.col("v"), SHARES, ["k"], observed=True).collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        np.testing.assert_allclose(found[key], np.quantile(values, SHARES), rtol=1e-12)
        assert lower[key] == np.quantile(values, SHARES, method="lower").tolist()
    whole = stats.exact_percentiles(df, F.col("v"), SHARES).first()["_q"]
    np.testing.assert_allclose(whole, np.quantile(np.concatenate(list(groups.values())), SHARES), rtol=1e-12)


def test_rounding_follows_the_product(spark):
    values = [0.575, 2.675, 1.005, -0.575, 0.125, 0.135, None, 7.0]
    found = spark.createDataFrame([(v,) for v in values], "v double").select(stats.rounded(F.col("v"), 2)).collect()
    assert [r[0] for r in found] == [0.57, 2.68, 1.0, -0.57, 0.12, 0.14, None, 7.0] == [None if v is None else float(np.round(v * 100) / 100) for v in values]
