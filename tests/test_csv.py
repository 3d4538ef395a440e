"""CSV exports round-trip to the Parquet tables through the declared-schema readers."""

import glob
import math
import tempfile

from pyspark.sql import functions as F

from shelfstat.plans import ingest
from shelfstat.sources import csv
from shelfstat.sources.schemas import CATALOG_TEXT, USER_REVIEWS
from shelfstat.sources.tables import read_catalog_text, read_user_reviews

NULL_MARK = "\\N"


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def _empty_as_null(df):
    return df.select(
        *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
          for f in df.schema.fields]
    )


def test_reviews_round_trip(spark, data_dir):
    original = read_user_reviews(spark, data_dir)
    exact = tempfile.mkdtemp(prefix="csv-") + "/reviews"
    csv.write_csv(original, exact, null_value=NULL_MARK)
    back = csv.read_user_reviews_csv(spark, exact, null_value=NULL_MARK)
    assert back.schema == original.schema
    assert _rows(back) == _rows(original)

    plain = tempfile.mkdtemp(prefix="csv-") + "/reviews"
    csv.write_csv(original, plain)
    assert _rows(csv.read_user_reviews_csv(spark, plain)) == _rows(_empty_as_null(original))


def test_catalog_export_round_trip(spark, data_dir):
    original = read_catalog_text(spark, data_dir)
    path = tempfile.mkdtemp(prefix="csv-") + "/catalog"
    csv.write_csv(original, path)
    assert _rows(csv.read_catalog_csv(spark, path)) == _rows(original)


def test_every_kind_of_text_comes_back(spark):
    """Made-up texts with all line breaks, quotes, backslashes and edge spaces, imported as the other jobs read them."""
    texts = ["a\rb", "a\r\nb", "\r", "\n", "\n\n x", "a\u2028b\x0b\x0c\x85c", '"', '""', 'say "hi", ok', "\\", 'a\\"b', '\\"', ",", " edge ", "\ttab\t", "007", "NA", "null", "NaN", "#x", "'", "é🙂", ""]
    reviews = spark.createDataFrame([(str(i), None, t, t[::-1], t, float("nan") if i % 2 else 4.0, t, 2**40 + i, t) for i, t in enumerate(texts)], USER_REVIEWS)
    catalog = spark.createDataFrame([[str(i), *[t] * (len(CATALOG_TEXT) - 1)] for i, t in enumerate(texts)], CATALOG_TEXT)
    files = tempfile.mkdtemp(prefix="csv-")
    csv.write_csv(reviews, f"{files}/reviews")
    csv.write_csv(catalog, f"{files}/catalog")
    found = ingest.import_csv_exports(spark, f"{files}/reviews", f"{files}/catalog", f"{files}/out")
    assert _rows(found) == _rows(_empty_as_null(reviews).withColumn("overall", F.nanvl("overall", F.lit(None))))
    tables, = glob.glob(f"{files}/out/import_csv_exports/*")
    assert _rows(read_user_reviews(spark, tables)) == _rows(found)
    assert _rows(read_catalog_text(spark, tables)) == _rows(_empty_as_null(catalog))
