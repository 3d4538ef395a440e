"""Declared schemas of the input tables and of the typed outputs.

Reading with a declared schema (instead of inferring it) keeps jobs stable when
an input file is missing a column or carries an unexpected type, and lets the
Parquet scan prune columns from the first stage.
"""

from pyspark.sql import types as T

CATEGORIES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
SALES_RANK_TYPE = T.MapType(T.StringType(), T.IntegerType())
RELATED_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

USER_REVIEWS = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", CATEGORIES_TYPE),
        T.StructField("salesRank", SALES_RANK_TYPE),
        T.StructField("related", RELATED_TYPE),
        T.StructField("description", T.StringType()),
    ]
)

# The CSV-style export of the catalogue: every column is text, and the nested
# columns hold Python literal text such as "[['Books', 'Fiction']]".
CATALOG_TEXT = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in PRODUCT_CATALOG.fields]
)

RATING_EXAMPLES = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("overall", T.DoubleType()),
        T.StructField("subset", T.StringType()),
    ]
)

TYPED_REVIEWS = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("helpful_votes", T.LongType()),
        T.StructField("total_votes", T.LongType()),
        T.StructField("helpful_valid", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "user_reviews": USER_REVIEWS,
    "product_catalog": PRODUCT_CATALOG,
    "catalog_text": CATALOG_TEXT,
    "rating_examples": RATING_EXAMPLES,
}
