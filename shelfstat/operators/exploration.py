"""The exploration report: questions q1 to q6 over reviews and catalogue.

q1 missing-value percentages (reviews and products), q2 rating-price
correlation, q3 price statistics, q4 products per main category, q5 whether
some product has no review, q6 whether some related id names no product.

Two variants share the shape: ``text`` works on the catalogue's text export
with the text-token rules, ``parsed`` works on the typed catalogue. Every
value is rounded half to even to two places. Each question is its own small
aggregate; the report is their union, a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.columns import price_from_text
from shelfstat.functions.stats import rounded
from shelfstat.operators import integrity, profiling

PRICE_ITEMS = (("mean", "mean"), ("std", "std"), ("50%", "median"), ("min", "min"), ("max", "max"))
PLACES = 2


def _rows(df: DataFrame, question: str, item: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        item.cast("string").alias("item"),
        rounded(value.cast("double"), PLACES).alias("value"),
    )


def _flag(df: DataFrame, question: str) -> DataFrame:
    """1 when ``df`` has a row, else 0; stops at the first row found."""
    return _rows(df.limit(1).agg(F.count(F.lit(1)).alias("n")), question, F.lit(""), F.col("n"))


def _price_rows(stats: DataFrame) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(label).alias("k"), F.col(c).alias("v")) for label, c in PRICE_ITEMS]
    )
    exploded = stats.select(F.explode(entries).alias("e"))
    return _rows(exploded, "q3", F.col("e.k"), F.col("e.v"))


def _missing_rows(missing: DataFrame, prefix: str) -> DataFrame:
    return _rows(
        missing, "q1", F.concat(F.lit(prefix), F.col("column_name")), F.col("pct_missing")
    )


def exploration_text(reviews: DataFrame, catalog_text: DataFrame) -> DataFrame:
    """The report over raw reviews and the text export, with the text-token rules."""
    price = price_from_text("price")
    parts = [
        _missing_rows(profiling.missing_values(reviews), "reviews."),
        _missing_rows(profiling.missing_values(catalog_text), "products."),
        _rows(
            profiling.correlation_from_prices(
                reviews, profiling.catalogue_prices(catalog_text, price)
            ),
            "q2",
            F.lit(""),
            F.col("corr"),
        ),
        _price_rows(profiling.price_stats(catalog_text, price=price)),
        _rows(profiling.category_counts_token(catalog_text), "q4", F.col("category"), F.col("product_count")),
        _flag(integrity.unreviewed_products(catalog_text, reviews), "q5"),
        _flag(integrity.dangling_related_token(catalog_text), "q6"),
    ]
    return _union(parts)


def exploration_parsed(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The report over the typed tables, with parsed nested columns."""
    parts = [
        _missing_rows(profiling.missing_values(reviews), "reviews."),
        _missing_rows(profiling.missing_values(products), "products."),
        _rows(profiling.rating_price_correlation(reviews, products), "q2", F.lit(""), F.col("corr")),
        _price_rows(profiling.price_stats(products)),
        _rows(profiling.category_counts(products), "q4", F.col("category"), F.col("product_count")),
        _flag(integrity.unreviewed_products(products, reviews), "q5"),
        _flag(integrity.dangling_related(products), "q6"),
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_shape(rows: DataFrame) -> DataFrame:
    """One row shaped {q1: {products: {...}, reviews: {...}}, q2: v, q3: {...}, q4: {...}, q5, q6}.

    A NULL q4 item (the NULL category) is keyed "null", as JSON keys must be
    text; products of a category of that name are added to it.
    """
    rows = rows.groupBy("question", F.when(F.col("question") == "q4", F.coalesce("item", F.lit("null"))).otherwise(F.col("item")).alias("item")).agg(
        F.sum("value").alias("value"))
    q, item, value = F.col("question"), F.col("item"), F.col("value")

    def entries(cond: Column, key: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(cond, F.struct(key.alias("k"), value.alias("v")))))

    def scalar(name: str) -> Column:
        return F.max(F.when(q == name, value))

    after_prefix = F.regexp_replace(item, r"^[^.]*\.", "")
    return rows.agg(
        F.struct(
            entries((q == "q1") & item.startswith("products."), after_prefix).alias("products"),
            entries((q == "q1") & item.startswith("reviews."), after_prefix).alias("reviews"),
        ).alias("q1"),
        scalar("q2").alias("q2"),
        entries(q == "q3", item).alias("q3"),
        entries(q == "q4", item).alias("q4"),
        scalar("q5").cast("int").alias("q5"),
        scalar("q6").cast("int").alias("q6"),
    )
