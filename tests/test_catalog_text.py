"""The text-export decoder against Python's own literal parser, row by row."""

import ast
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.plans import ingest
from shelfstat.sources import catalog_text as decoder
from shelfstat.sources.schemas import CATALOG_TEXT

INT32 = (-(2**31), 2**31 - 1)


def _is_str_list(v):
    return isinstance(v, list) and all(isinstance(x, str) for x in v)


def py_decode(text, kind):
    """(ok, value) by ast.literal_eval plus the expected shape of the column."""
    if text is None:
        return True, None
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return False, None
    if kind == "categories":
        ok = isinstance(v, list) and all(_is_str_list(p) for p in v)
    elif kind == "salesRank":
        ok = isinstance(v, dict) and all(
            isinstance(k, str) and type(x) is int and INT32[0] <= x <= INT32[1] for k, x in v.items()
        )
    else:
        ok = isinstance(v, dict) and all(isinstance(k, str) and _is_str_list(x) for k, x in v.items())
    return (True, v) if ok else (False, None)


def py_price(text):
    if text is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return float(text)
    return None


def _ordered(v):
    if isinstance(v, dict):
        if set(v) == {"key", "value"}:
            return (v["key"], _ordered(v["value"]))
        return [(k, _ordered(x)) for k, x in v.items()]
    if isinstance(v, list):
        return [_ordered(x) for x in v]
    return v


def with_entries(df):
    """Maps as arrays of (key, value) entries, so stored order survives collection."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    return df.select(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def expected(rows):
    typed, bad = {}, {}
    for r in rows:
        if r["asin"] in typed or r["asin"] in bad:
            continue
        out = dict(r)
        failing = []
        for kind in ("categories", "salesRank", "related"):
            ok, v = py_decode(r[kind], kind)
            out[kind] = v
            if not ok:
                failing.append(kind)
        out["price"] = py_price(r["price"])
        if failing:
            bad[r["asin"]] = failing
        else:
            typed[r["asin"]] = out
    return typed, bad


def test_decoder_matches_python_literals(spark, data_dir):
    con = duckdb.connect()
    rows = con.sql(f"SELECT * FROM read_parquet('{data_dir}/catalog_text.parquet')").fetchall()
    names = [f.name for f in CATALOG_TEXT.fields]
    want_typed, want_bad = expected([dict(zip(names, r)) for r in rows])

    typed, quarantine = ingest.decode_and_write(spark, data_dir)
    got_typed = {r["asin"]: r.asDict(recursive=True) for r in with_entries(typed).collect()}
    got_bad = {r["asin"]: r["bad_columns"] for r in quarantine.collect()}

    assert got_bad == want_bad
    assert set(got_typed) == set(want_typed)
    for asin, want in want_typed.items():
        got = got_typed[asin]
        for c in names:
            assert _ordered(got[c]) == _ordered(want[c]), (asin, c, got[c], want[c])
    assert typed.columns == list(decoder.TYPED_COLUMNS)


# Made-up literal texts covering escapes, quoting and malformed shapes.
EDGE_TEXTS = [
    ("categories", "[['Books', 'Fiction'], [\"Kid's\", 'Toys']]"),
    ("categories", "[['caf\\xe9', 'it\\'s', 'a\\\\b']]"),
    ("categories", "[['\\u00e9t\\u00e9']]"),
    ("categories", "[[]]"),
    ("categories", "[['']]"),
    ("categories", "[['a', 1]]"),
    ("categories", "[['a', None]]"),
    ("categories", "[['a']]]"),
    ("categories", "[['Books', 'Fic"),
    ("categories", "[]"),
    ("categories", "[[['x']]]"),
    ("categories", "['x']"),
    ("categories", "[['a',], ['b, ]', 'c' , ] , ]"),
    ("categories", "[[,]]"),
    ("categories", r"[['a\U0001F600b', 'a\101b\1\0', 'a\db\/', '\a\v\t\n', 'a\\101\\', '\"q\"', '\'']]"),
    ("categories", r"[['\x4']]"),
    ("categories", r"[['ok'], ['\U00110000']]"),
    ("salesRank", "{'Books': 5, 'Toys': 3}"),
    ("salesRank", "{'': 10}"),
    ("salesRank", "{}"),
    ("salesRank", "{'a': 1.5}"),
    ("salesRank", "{'a': 'x'}"),
    ("salesRank", "{'a': null}"),
    ("salesRank", "{'a': 1, 'a': 2}"),
    ("salesRank", "{'Books': 12"),
    ("related", "{'also_viewed': ['P2', 'P3', 'P2'], 'also_bought': []}"),
    ("related", "{'also_viewed': [5]}"),
    ("related", "{'a': [['x']]}"),
    ("related", r"{'a': ['x'], 'b': ['\x4']}"),
    ("related", "{'also_viewed': ['P2'], 'also_bo"),
    ("related", "{'also_viewed': ['P2']}}"),
]


@pytest.mark.parametrize("kind,text", EDGE_TEXTS)
def test_edge_literals(spark, kind, text):
    data_type = dict((n, t) for n, t, _ in decoder.NESTED_COLUMNS)[kind]
    skeleton = dict((n, s) for n, _, s in decoder.NESTED_COLUMNS)[kind]
    df = spark.createDataFrame([(text,)], T.StructType([T.StructField("t", T.StringType())]))
    value, ok = decoder.decode_literal(df["t"], data_type, skeleton)
    row = with_entries(df.select(value.alias("v"), ok.alias("ok"))).collect()[0]
    want_ok, want_value = py_decode(text, kind)
    assert row["ok"] == want_ok
    if want_ok:
        got = [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in row["v"]]
        assert _ordered(got) == _ordered(want_value)


# Made-up literals that only Python writes, and texts that are no literal of the column's shape.
UNUSUAL_TEXTS = [
    "[['a\tb\x01']]", "[['a\\\nb']]", r"[['\N{BULLET} point']]", "[['a' 'b' \"c\"]]", r"[[u'a', r'\n', '\'\'']]", "[['''a\nb''']]", "[('a',)]",
    r"[['\ud800']]", r"[['\ud83d\ude00']]", r"[['\\ud800']]", "[['a'] + ['b']]", "[['a', b'b']]", "[" * 300, "open('x')",
]


def test_unusual_literals_match_python(spark):
    rows = [{"asin": str(i), "categories": text, "related": "{'a': " + text[1:-1] + "}"} for i, text in enumerate(UNUSUAL_TEXTS)]
    rows += [{"asin": "n", "salesRank": "{'a' 'b': +5, 'c': 1_000}"}, {"asin": "t", "salesRank": "{'a': True}"}, {"asin": "big", "salesRank": "{'a': 5000000000}"}]
    df = spark.createDataFrame([[r.get(c) for c in CATALOG_TEXT.names] for r in rows], CATALOG_TEXT)
    found = {r["asin"]: r.asDict(recursive=True) for r in with_entries(decoder.decode_rows(df)).collect()}
    for row in rows:
        for kind in ("categories", "salesRank", "related"):
            ok, value = py_decode(row.get(kind), kind)
            ok = ok and "\\ud8" not in (row.get(kind) or "").replace("\\\\", "")  # half characters are no text
            assert (kind not in found[row["asin"]]["bad_columns"]) == ok, (row, kind)
            assert not ok or _ordered(found[row["asin"]][kind]) == _ordered(value), (row, kind)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_decoded_export_equals_the_typed_catalogue(spark, sf001, size):
    """The export renders the typed catalogue as text; decoding gives the typed nested values back.

    (The odd tables inject NULLs into each table separately, so they are left out here.)
    """
    from shelfstat.sources.tables import read_product_catalog

    data_dir = sf001.replace("sf0.01", size)
    typed, _ = ingest.decode_and_write(spark, data_dir)
    nested = ["categories", "salesRank", "related"]
    got = {r["asin"]: r.asDict(recursive=True) for r in with_entries(typed.select("asin", *nested)).collect()}
    want = {
        r["asin"]: r.asDict(recursive=True)
        for r in with_entries(read_product_catalog(spark, data_dir).select("asin", *nested)).collect()
    }
    assert got and set(got) <= set(want)
    for asin, row in got.items():
        for c in nested:
            assert _ordered(row[c]) == _ordered(want[asin][c]), (asin, c)
