"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all of them work with ANSI mode on or off: indexing uses
``get``/``try_element_at`` (NULL when out of range) and casts of raw text use
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vote text that counts: '[', digits, ', ', digits, ']', e.g. "[2, 5]".
HELPFUL_PATTERN = r"^\[([0-9]+), ([0-9]+)\]\z"
# Price text that reads as a number: digits, optionally '.' and digits.
PRICE_TEXT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def main_category(categories: str | Column = "categories") -> Column:
    """The first element of the first category path; NULL when absent or ''."""
    return F.nullif(F.get(F.get(col(categories), 0), 0), F.lit(""))


def best_sales_category(sales_rank: str | Column = "salesRank") -> Column:
    """Key of the first salesRank entry in stored order; NULL when absent or ''."""
    return F.nullif(F.get(F.map_keys(col(sales_rank)), 0), F.lit(""))


def best_sales_rank(sales_rank: str | Column = "salesRank") -> Column:
    """Value of the first salesRank entry in stored order (kept when its key is '')."""
    return F.get(F.map_values(col(sales_rank)), 0)


def related_list(relation: str, related: str | Column = "related") -> Column:
    """The id list stored under ``relation``; NULL for a NULL map or a missing key."""
    return F.try_element_at(col(related), F.lit(relation))


def listed_ids(related: str | Column = "related") -> Column:
    """All ids of all relations in one array; relations without a list are skipped."""
    return F.flatten(F.filter(F.map_values(col(related)), lambda ids: ids.isNotNull()))


def helpful_valid(helpful: str | Column = "helpful") -> Column:
    """True exactly when the vote text is well formed; NULL text gives False.

    A match always has a non-empty first number, so the extract stands for
    the match and no second regex pass is needed.
    """
    return F.coalesce(F.regexp_extract(col(helpful), HELPFUL_PATTERN, 1) != F.lit(""), F.lit(False))


def helpful_part(index: int, helpful: str | Column = "helpful", pattern: str = HELPFUL_PATTERN) -> Column:
    """Vote number ``index`` (1 = helpful, 2 = total) of well-formed text, else NULL."""
    digits = F.regexp_extract(col(helpful), pattern, index)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def utc_year(epoch_seconds: str | Column) -> Column:
    """Calendar year, in UTC, of an epoch-seconds value; independent of the session zone."""
    days = F.floor(col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.year(F.date_from_unix_date(days))


def price_from_text(price: str | Column = "price") -> Column:
    """Price text of the form digits[.digits] as a double; other text gives NULL."""
    c = col(price)
    return F.when(c.rlike(PRICE_TEXT_PATTERN), c.try_cast("double"))


def first_token(text: str | Column, separator: str = ", ") -> Column:
    """Text before the first ``separator`` (the whole text if there is none)."""
    return F.substring_index(col(text), separator, 1)


def strip_chars_in_order(text: str | Column, chars: str) -> Column:
    """Strip each character of ``chars`` from both ends, one character after another."""
    out = col(text)
    for ch in chars:
        out = F.btrim(out, F.lit(ch))
    return out


def digit_bearing(text: str | Column) -> Column:
    return col(text).rlike("[0-9]")
