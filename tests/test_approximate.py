"""Approximate-quantile jobs: exact parts equal the exact jobs, quantiles fall
inside the allowed rank window."""

import math

import duckdb
import numpy as np

from shelfstat.plans import features, profiling


def _sorted_prices(data_dir, narrow=False):
    cast = "CAST(price AS FLOAT)" if narrow else "price"
    rows = duckdb.sql(
        f"SELECT {cast} FROM read_parquet('{data_dir}/product_catalog.parquet') "
        f"WHERE price IS NOT NULL AND NOT isnan(price) ORDER BY 1"
    ).fetchall()
    return [r[0] for r in rows]


def test_price_stats_approx(spark, data_dir):
    approx = profiling.price_stats_approx(spark, data_dir).collect()[0]
    exact = profiling.price_stats(spark, data_dir).collect()[0]
    for c in ("n_priced", "mean", "std", "min", "max"):
        assert approx[c] == exact[c] or math.isclose(approx[c], exact[c], rel_tol=1e-12)
    p = _sorted_prices(data_dir)
    n = len(p)
    lo = p[math.floor((0.5 - 0.001) * (n - 1))]
    hi = p[math.ceil((0.5 + 0.001) * (n - 1))]
    assert lo <= approx["median"] <= hi


def test_impute_catalog_approx(spark, data_dir):
    approx = {r["asin"]: r for r in features.impute_catalog_approx(spark, data_dir).collect()}
    exact = {r["asin"]: r for r in features.impute_catalog(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    p = np.array(_sorted_prices(data_dir, narrow=True), dtype=np.float32)
    n = len(p)
    target = math.ceil(n / 2)
    fills = set()
    for asin, row in approx.items():
        want = exact[asin]
        assert row["meanImputedPrice"] == want["meanImputedPrice"]
        assert row["unknownImputedTitle"] == want["unknownImputedTitle"]
        if want["medianImputedPrice"] != row["medianImputedPrice"]:
            fills.add(row["medianImputedPrice"])
    assert len(fills) <= 1
    for d in fills:
        ranks = np.nonzero(p == np.float32(d))[0] + 1
        assert ranks.size and min(abs(int(r) - target) for r in ranks) <= 0.001 * n


def test_reviewer_profile_summary_approx(spark, data_dir):
    approx = {
        (r["column_name"], r["statistic"]): r["value"]
        for r in profiling.reviewer_profile_summary_approx(spark, data_dir).collect()
    }
    exact = {
        (r["column_name"], r["statistic"]): r["value"]
        for r in profiling.reviewer_profile_summary(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys() and len(approx) == 40
    profile = profiling.reviewer_profile(spark, data_dir)
    for (column, stat), value in approx.items():
        if stat not in ("25%", "50%", "75%"):
            assert value == exact[(column, stat)]
            continue
        values = sorted(r[0] for r in profile.select(column).collect() if r[0] is not None)
        n = len(values)
        q = {"25%": 0.25, "50%": 0.5, "75%": 0.75}[stat]
        lo = values[max(0, math.floor((q - 0.01) * (n - 1)))]
        hi = values[min(n - 1, math.ceil((q + 0.01) * (n - 1)))]
        assert round(lo, 2) - 0.005 <= value <= round(hi, 2) + 0.005
