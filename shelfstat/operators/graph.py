"""The graph of related products: how central each product is, what to recommend, and what changed.

* ``product_centrality``: PageRank over the products that list one another.
* ``recommend_products``: products listed by those that a reviewer already reviewed.
* ``catalog_changes``: differences between two versions of the catalogue.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.functions.columns import listed_ids, nan_to_null, related_list
from shelfstat.operators.features import ALSO_VIEWED, rating_stats
from shelfstat.sources.sinks import write_intermediate

DAMPING = 0.85
# Largest relative error of a centrality score.
SCORE_ERROR = 5e-4
RECOMMENDED = 10


def product_links(products: DataFrame, ids: DataFrame) -> DataFrame:
    """id, targets: every product that lists other catalogue products, with the number of each of them once.

    ``ids`` numbers the products (id, asin).
    """
    listed = products.select(F.col("asin").alias("source"), F.explode(F.array_distinct(listed_ids())).alias("asin")).where("source != asin")
    targets = listed.join(ids, "asin").groupBy(F.col("source").alias("asin")).agg(F.collect_set("id").alias("targets"))
    return targets.join(ids, "asin").select("id", "targets")


def product_centrality(products: DataFrame, damping: float = DAMPING, error: float = SCORE_ERROR) -> DataFrame:
    """asin, links_in, links_out and score: the PageRank of every product.

    A score is (1 - damping) / n plus the damped shares of the scores of the
    products that list it; what products without links hold is dealt out evenly.
    ``pending`` is what this sum exceeds a score by. Each step moves it into the score and
    passes its shares on. Pending changes up to ``error`` * (1 - damping) / n stay where they
    are: as the solution is what the same steps make of (1 - damping) / n for each product, they
    can change no score by more than ``error`` times its solution, and making the sum 1 by no more
    than that again. So later steps send less and less, and a larger catalogue needs no more of them.

    Products are numbered, which keeps the shuffled rows short; the links stay where they are,
    and popular targets are added up in each task before the shuffle.
    """
    spark = products.sparkSession
    ids = write_intermediate(products.select("asin", F.monotonically_increasing_id().alias("id")), "product_centrality", "ids")
    links = write_intermediate(product_links(products, ids), "product_centrality", "links")
    outgoing = links.select("id", F.size("targets").cast("long").alias("links_out"))
    incoming = links.select(F.explode("targets").alias("id")).groupBy("id").agg(F.count("*").alias("links_in"))
    counts = ids.join(outgoing, "id", "left").join(incoming, "id", "left").na.fill(0, ["links_in", "links_out"])
    nodes = write_intermediate(counts, "product_centrality", "nodes")
    n = nodes.count()
    if not n:
        return nodes.select("asin", "links_in", "links_out", F.lit(None).cast("double").alias("score"))
    lowest = (1 - damping) / n
    links = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").persist(StorageLevel.MEMORY_AND_DISK)
    scores = nodes.select("id", (F.col("links_out") == 0).alias("idle"), F.lit(0.0).alias("score"), F.lit(lowest).alias("pending"), F.lit(1.0 / n).alias("sent"))
    while True:
        shares = links.join(scores.where("sent != 0 AND NOT idle").select("id", "sent"), "id").select(F.explode("targets").alias("id"), (F.col("sent") / F.size("targets")).alias("share"))
        gained = shares.groupBy("id").agg(F.sum("share").alias("gained"))
        idle = scores.where("idle").agg(F.sum("sent")).first()[0] or 0.0
        pending = F.col("pending") - F.col("sent") + damping * (F.coalesce("gained", F.lit(0.0)) + idle / n)
        scores = scores.join(gained, "id", "left").select("id", "idle", (F.col("score") + F.col("sent")).alias("score"), pending.alias("pending"))
        scores = scores.withColumn("sent", F.when(F.abs("pending") > error * lowest, F.col("pending")).otherwise(0.0))
        scores = write_intermediate(scores, "product_centrality", "scores")
        moving, total = scores.agg(F.count_if(F.col("sent") != 0), F.sum(F.col("score") + F.col("pending"))).first()
        if not moving:
            links.unpersist()
            return nodes.join(scores, "id").select("asin", "links_in", "links_out", ((F.col("score") + F.col("pending")) / total).alias("score"))


def recommend_products(products: DataFrame, reviews: DataFrame, relation: str = ALSO_VIEWED, k: int = RECOMMENDED) -> DataFrame:
    """reviewerID, rank, asin, support: up to ``k`` products for each reviewer that they have not reviewed.

    A product's support is the number of the reviewer's products whose ``relation`` list
    holds it; the more reviewed product and then the smaller id come first among equals.
    Repeated reviews are merged before the lists are attached, and candidates are counted in
    each task, so a much reviewed product costs one row per reviewer and listed id.
    """
    catalogue = products.select("asin")
    own = reviews.where("reviewerID IS NOT NULL").select("reviewerID", "asin").distinct().join(catalogue, "asin", "left_semi")
    own = write_intermediate(own, "recommend_products", "reviewed")
    lists = products.select("asin", F.explode(F.array_distinct(related_list(relation))).alias("listed"))
    lists = lists.join(catalogue.withColumnRenamed("asin", "listed"), "listed", "left_semi")
    support = own.join(lists, "asin").groupBy("reviewerID", F.col("listed").alias("asin")).agg(F.count("*").alias("support"))
    new = support.join(own, ["reviewerID", "asin"], "left_anti")
    ranked = new.join(rating_stats(reviews).select("asin", "countRating"), "asin", "left")
    order = Window.partitionBy("reviewerID").orderBy(F.desc("support"), F.desc(F.coalesce("countRating", F.lit(0))), "asin")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("reviewerID", "rank", "asin", "support")


# Columns in which an export cannot tell empty text from NULL.
_TEXTS = ("title", "imUrl", "brand", "description")


def _comparable(column: T.StructField) -> Column:
    """A value that is equal exactly when the column counts as unchanged; maps compare by their entries in order."""
    if column.name in _TEXTS:
        return F.nullif(F.col(column.name), F.lit(""))
    if isinstance(column.dataType, T.MapType):
        return F.map_entries(column.name)
    return nan_to_null(column.name) if isinstance(column.dataType, T.DoubleType) else F.col(column.name)


def catalog_changes(old: DataFrame, new: DataFrame, unreadable: DataFrame) -> DataFrame:
    """asin, change and changed_columns of every product that differs between two catalogues.

    ``change`` is added, removed, changed, or unreadable for the ids in ``unreadable``. NULL equals NULL.
    """
    compared = [c for c in old.schema.fields if c.name != "asin"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("asin", F.struct(*(_comparable(c).alias(c.name) for c in compared)).alias(name))

    both = side(old, "old").join(side(new, "new"), "asin", "full_outer").join(unreadable.select("asin").distinct().withColumn("unreadable", F.lit(True)), "asin", "full_outer")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c.name}").eqNullSafe(F.col(f"new.{c.name}")), c.name) for c in compared)))
    change = F.when(F.col("unreadable"), "unreadable").when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("differing") > 0, "changed")
    found = both.withColumn("differing", differing).withColumn("change", change).where("change IS NOT NULL")
    return found.select("asin", "change", F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
