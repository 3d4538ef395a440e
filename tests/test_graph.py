"""The product graph and catalogue versions against direct solutions and small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstat.operators import graph as ops
from shelfstat.plans import graph
from shelfstat.sources.schemas import PRODUCT_CATALOG
from shelfstat.sources.sinks import write_intermediate
from shelfstat.sources.tables import read_product_catalog
from tests.oracle import assert_same


def products(spark, rows: dict):
    """Catalogue rows from the given columns by id."""
    return spark.createDataFrame([[key, *(columns.get(c) for c in PRODUCT_CATALOG.names[1:])] for key, columns in rows.items()], PRODUCT_CATALOG)


def solved(rows: dict, damping: float) -> dict:
    """Links in and out and the PageRank of each product, from the linear system itself."""
    ids = sorted(rows)
    at, n = {key: i for i, key in enumerate(ids)}, len(ids)
    moves, links = np.zeros((n, n)), {}
    for key, related in rows.items():
        links[key] = {x for listed in (related or {}).values() for x in listed or [] if x in at and x != key}
        moves[[at[x] for x in links[key]], at[key]] = 1 / max(1, len(links[key]))
        if not links[key]:
            moves[:, at[key]] = 1 / n
    scores = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
    return {key: (sum(key in x for x in links.values()), len(links[key]), scores[at[key]]) for key in ids}


def assert_central(found, rows: dict, damping: float = 0.85) -> None:
    expected = solved(rows, damping)
    got = {r["asin"]: (r["links_in"], r["links_out"], r["score"]) for r in found.collect()}
    assert set(got) == set(expected)
    assert all(got[key][:2] == expected[key][:2] for key in expected)
    np.testing.assert_allclose([got[key][2] for key in expected], [x[2] for x in expected.values()], rtol=1e-3)


def test_centrality_matches_the_linear_system(spark, sf0001):
    catalogue = read_product_catalog(spark, sf0001)
    assert_central(graph.product_centrality(spark, sf0001), {r["asin"]: r["related"] for r in catalogue.collect()})


def test_centrality_of_a_star_a_cycle_and_odd_lists(spark):
    rows = {f"S{i}": {"a": ["HUB", "HUB"], "b": ["HUB", "?"]} for i in range(40)} | {"HUB": None, "X": {"a": ["Y"]}, "Y": {"a": ["X"]}, "Z": {"a": ["Z", None, "X"], "b": None}}
    catalogue = products(spark, {key: {"related": related} for key, related in rows.items()})
    assert_central(ops.product_centrality(catalogue, damping=0.4), rows, damping=0.4)
    assert ops.product_centrality(products(spark, {})).collect() == []


def test_centrality_takes_no_more_steps_for_a_larger_catalogue(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ops, "write_intermediate", lambda df, job, name: written.append(name) or write_intermediate(df, job, name))

    def steps(copies: int) -> int:
        rows = {f"{x}{i}": {"a": [f"{y}{i}" for y in listed]} for i in range(copies) for x, listed in {"A": "BC", "B": "C", "C": "AD", "D": ""}.items()}
        written.clear()
        assert_central(ops.product_centrality(products(spark, {key: {"related": related} for key, related in rows.items()}), damping=0.4), rows, damping=0.4)
        return written.count("scores")

    assert steps(1) == steps(100)


def test_recommendations_match_statement(spark, data_dir):
    assert_same(graph.recommend_products(spark, data_dir), graph.RECOMMEND_PRODUCTS_SQL, data_dir)


def test_catalogue_changes_of_every_kind(spark):
    base = {"title": "t", "price": 1.0, "categories": [["a"]], "salesRank": {"x": 1, "y": 2}, "related": {"r": []}}
    old = {"same": base, "empty": base | {"title": None, "price": float("nan")}, "gone": base, "text": base, "order": base, "list": base | {"related": None}, "bad": base, "several": base}
    new = {"same": base, "empty": base | {"title": "", "price": None}, "new": base, "text": base | {"title": "T"}, "order": base | {"salesRank": {"y": 2, "x": 1}},
           "list": base | {"related": {}}, "several": base | {"price": None, "categories": [["a"], []], "brand": "b"}}
    # Python's maps reach Spark in any order.
    turned = F.when(F.col("asin") == "order", F.expr("map('y', 2, 'x', 1)")).when(F.col("salesRank").isNotNull(), F.expr("map('x', 1, 'y', 2)"))
    before, after = products(spark, old).withColumn("salesRank", F.expr("map('x', 1, 'y', 2)")), products(spark, new).withColumn("salesRank", turned)
    unreadable = spark.createDataFrame([("bad",), ("worse",)], "asin string")
    found = {r["asin"]: (r["change"], r["changed_columns"]) for r in ops.catalog_changes(before, after, unreadable).collect()}
    assert found == {"gone": ("removed", []), "new": ("added", []), "text": ("changed", ["title"]), "order": ("changed", ["salesRank"]), "list": ("changed", ["related"]),
                     "bad": ("unreadable", []), "worse": ("unreadable", []), "several": ("changed", ["price", "brand", "categories"])}


@pytest.mark.parametrize("k", [1, 3])
def test_recommendations_with_a_hot_product(spark, k):
    """Made-up reviews: everyone reviewed HOT, one person reviewed everything but one product."""
    catalogue = products(spark, {"HOT": {"related": {"also_viewed": ["A", "B", "HOT", "A", "?"]}}, "A": {"related": {"also_viewed": ["B", "C"]}}, "B": {}, "C": {}})
    rows = [(f"R{i}", "HOT") for i in range(300)] + [("R0", "A")] * 3 + [("ALL", x) for x in ("HOT", "A", "C", "?")] + [(None, "A")]
    found = ops.recommend_products(catalogue, spark.createDataFrame(rows, "reviewerID string, asin string").selectExpr("*", "5D AS overall"), k=k)
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r["reviewerID"], []).append((r["asin"], r["support"]))
    assert got["ALL"] == [("B", 2)] and got["R0"] == [("B", 2), ("C", 1)][:k] and got["R7"] == [("A", 1), ("B", 1)][:k] and len(got) == 301
