"""CSV exports of the review and catalogue tables, read with declared schemas.

Review text holds newlines inside quoted fields, so review exports need
``multi_line=True``; that makes each file one split (Spark cannot start a
task in the middle of a multi-line CSV file), so large exports should come
as many files. The catalogue export has no embedded newlines and stays
splittable. Quotes inside fields are escaped by doubling, as CSV writers do,
and edge spaces are kept.

NULL: by default an empty field, quoted or not, reads as NULL, which is how
most exports write missing values (so '' and NULL are not told apart). Pass
the same ``null_value`` marker (e.g. ``\\N``) to the writer and the reader to
keep them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.sources.schemas import CATALOG_TEXT, USER_REVIEWS


def csv_options(multi_line: bool, null_value: str = "") -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "mode": "PERMISSIVE",
        "nullValue": null_value,
        # Given, not detected: a line break in a text could be taken for that of the file.
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_user_reviews_csv(
    spark: SparkSession, path: str, multi_line: bool = True, null_value: str = ""
) -> DataFrame:
    """Raw reviews from CSV, typed as the review table (rating double, epoch seconds bigint)."""
    return spark.read.schema(USER_REVIEWS).options(**csv_options(multi_line, null_value)).csv(path)


def read_catalog_csv(
    spark: SparkSession, path: str, multi_line: bool = False, null_value: str = ""
) -> DataFrame:
    """The catalogue's CSV export with every column as text (decode it with ``catalog_text``)."""
    return spark.read.schema(CATALOG_TEXT).options(**csv_options(multi_line, null_value)).csv(path)


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write a flat table as CSV with a header, in the form the readers expect."""
    options = {k: v for k, v in csv_options(False, null_value).items() if k not in ("multiLine", "mode")}
    df.write.mode("errorifexists").options(**options, quoteAll="true").csv(path)
