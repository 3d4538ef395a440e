"""Rating models from raw reviews: histories by brute force, the kept model, and the choice among kinds."""

import datetime
import glob
import json
import math

import pytest

from shelfstat.operators import history


def test_later_reviews_change_no_history(spark):
    """Made-up reviews, several on one day, one product with most of them, and one reviewer without an id."""
    day = datetime.date(2010, 1, 1)
    rows = [(None if i % 11 == 0 else f"R{i % 7}", "HOT" if i % 3 else f"P{i % 5}", day + datetime.timedelta(i * 37 % 50), float(i % 5 + 1)) for i in range(300)]
    columns = "reviewerID string, asin string, review_date date, overall double"

    def known(rows):
        df = spark.createDataFrame(rows, columns)
        return sorted(map(tuple, history.with_history(history.with_history(df, "asin", "product"), "reviewerID", "reviewer").collect()), key=str)

    def before(column, row):
        found = [r[3] for r in rows if row[column] is not None and r[column] == row[column] and r[2] < row[2]]
        return len(found), sum(found) / len(found) if found else None

    assert known(rows) == sorted(((*row, *before(1, row), *before(0, row)) for row in rows), key=str)
    later = [("R1", "HOT", day + datetime.timedelta(60), 5.0)]
    assert [r for r in known(rows + later) if r[2] < later[0][2]] == known(rows)
