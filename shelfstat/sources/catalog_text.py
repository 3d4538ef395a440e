"""Decode the text export of the catalogue into typed nested rows.

The export holds ``categories``, ``salesRank`` and ``related`` as Python
literal text: strings in single quotes, or in double quotes when they hold an
apostrophe, e.g. ``{'also_bought': ['B0...'], 'also_viewed': []}``. Spark's
JSON reader accepts single-quoted strings, so ``from_json`` decodes them
natively, per row and inside code generation.

Python's escapes are rewritten to JSON's first. With every quoted string replaced by a
mark, the text must have exactly the expected shape: its nesting depth, no bare
numbers in string lists, no ``null``/``None`` and nothing after the value.

Few literals fail this way, most of them because they are cut short. They alone go to
Python's literal parser, which also reads what JSON has no form for: adjacent,
prefixed and triple-quoted strings, ``\\N{...}`` names and line breaks after a backslash. A row
whose non-NULL nested text fails there, too, is set aside with the names of the failing
columns.
"""

from __future__ import annotations

import ast
import warnings
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.functions.columns import price_from_text
from shelfstat.sources.schemas import CATEGORIES_TYPE, RELATED_TYPE, SALES_RANK_TYPE

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}

# A quoted Python string (single or double quotes, backslash escapes inside).
QUOTED_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
# Escapes whose character is computed: octal codes and eight-digit code points.
CODE_ESCAPE = r"\\(?:[0-7]{1,3}|U(?:000[0-9a-fA-F]|0010)[0-9a-fA-F]{4})"
# Python's other escapes and what stands for them in JSON, once no escaped backslash is left.
ESCAPES = (
    (r"\\x([0-9a-fA-F]{2})", r"\\u00$1"),
    (r"\\'", r"\\u0027"),
    (r"\\a", r"\\u0007"),
    (r"\\v", r"\\u000b"),
    (r"\\\n", ""),
    (r"\\(?=[^bfnrtuxUN0-7\"])", r"\\u005c"),
)
# A comma that ends a list or dict, or a quoted string (kept).
LAST_COMMA = rf"({QUOTED_STRING})|,(?=\s*[\]}}])"

# Shape of each nested column, without white space and with a quote for every string.
STRING_LIST = r"\[(?:'(?:,')*+,?)?\]"
NESTED_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("categories", CATEGORIES_TYPE, rf"^\[(?:{STRING_LIST}(?:,{STRING_LIST})*+,?)?\]\z"),
    ("salesRank", SALES_RANK_TYPE, r"^\{(?:':-?[0-9]+(?:,':-?[0-9]+)*+,?)?\}\z"),
    ("related", RELATED_TYPE, rf"^\{{(?:':{STRING_LIST}(?:,':{STRING_LIST})*+,?)?\}}\z"),
)

TYPED_COLUMNS = (
    "asin",
    "title",
    "price",
    "imUrl",
    "brand",
    "categories",
    "salesRank",
    "related",
    "description",
)


def _unicode_escape(code: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.hex(code), 4, "0"))


def _escape_of_code(escape: Column) -> Column:
    """The JSON escape of an octal or eight-digit one; code points beyond 16 bits need two."""
    octal = F.conv(F.substring(escape, 2, 3), 8, 10)
    code = F.when(escape.startswith("\\U"), F.conv(F.substring(escape, 3, 8), 16, 10)).otherwise(octal).cast("int")
    pair = F.concat(_unicode_escape(F.lit(0xD7C0) + F.shiftright(code, 10)), _unicode_escape(F.lit(0xDC00) + code.bitwiseAND(0x3FF)))
    return F.when(code < 0x10000, _unicode_escape(code)).otherwise(pair)


def json_escapes(text: Column) -> Column:
    """Literal text with Python's string escapes written as JSON's."""
    plain = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))
    # Longer octal codes come before those that they begin with.
    codes = F.sort_array(F.array_distinct(F.regexp_extract_all(plain, F.lit(CODE_ESCAPE), F.lit(0))), asc=False)
    rewritten = F.aggregate(codes, plain, lambda done, escape: F.replace(done, escape, _escape_of_code(escape)))
    for pattern, replacement in ESCAPES:
        rewritten = F.regexp_replace(rewritten, pattern, replacement)
    return F.when(F.contains(text, F.lit("\\")), rewritten).otherwise(text)


def last_value_wins(m: Column) -> Column:
    """A map whose repeated keys keep the last value, at the first key's position.

    That is how a dict literal resolves a repeated key; the JSON reader keeps
    every entry. Maps without repeated keys are returned as they are.
    """
    keys, values = F.map_keys(m), F.map_values(m)
    distinct = F.array_distinct(keys)
    last = F.transform(
        distinct,
        lambda k: F.element_at(
            values, (F.size(keys) - F.array_position(F.reverse(keys), k) + 1).cast("int")
        ),
    )
    return F.when(F.size(distinct) == F.size(keys), m).otherwise(F.map_from_arrays(distinct, last))


def parse_literal(text: Column, data_type: T.DataType) -> Column:
    """The literal text parsed into ``data_type`` (NULL when it does not parse)."""
    return F.from_json(F.regexp_replace(json_escapes(text), LAST_COMMA, "$1"), data_type, JSON_OPTIONS)


def outside_strings(text: Column) -> Column:
    """The literal text without white space and with a quote for every string: its skeleton."""
    return F.regexp_replace(F.regexp_replace(text, QUOTED_STRING, "'"), r"\s+", "")


def literal_ok(text: Column, parsed: Column, outside: Column, skeleton: str) -> Column:
    """True when the text is NULL, or parsed and of the expected shape."""
    fits = parsed.isNotNull() & outside.rlike(skeleton) & ~text.rlike(HALF_CHARACTER)
    return text.isNull() | F.coalesce(fits, F.lit(False))


# Half of a character beyond 16 bits, written as an escape: JSON readers replace it when its other half is missing.
HALF_CHARACTER = r"\\(?:u|U0000)[dD][89a-fA-F]"


def _is_strings(value: Any) -> bool:
    return type(value) is list and all(type(item) is str for item in value)


def _is_text_map(value: Any, fits) -> bool:
    return type(value) is dict and all(type(key) is str and fits(item) for key, item in value.items())


LITERAL_SHAPES = {
    "categories": (pa.list_(pa.list_(pa.string())), lambda v: type(v) is list and all(map(_is_strings, v))),
    "salesRank": (pa.map_(pa.string(), pa.int32()), lambda v: _is_text_map(v, lambda n: type(n) is int and -(2**31) <= n < 2**31)),
    "related": (pa.map_(pa.string(), pa.list_(pa.string())), lambda v: _is_text_map(v, _is_strings)),
}


def read_literal(text: str | None, column: str) -> Any:
    """The value of a literal of the column's shape; None for other text."""
    if text is None:
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            value = ast.literal_eval(text)
        return value if LITERAL_SHAPES[column][1](value) and _encodable(value) else None
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def _encodable(value: Any) -> bool:
    """Whether all strings are valid Unicode text; half a character makes ``encode`` fail."""
    if isinstance(value, str):
        return value.encode() is not None
    if isinstance(value, dict):
        return all(_encodable(key) and _encodable(item) for key, item in value.items())
    return not isinstance(value, list) or all(map(_encodable, value))


def literal_reader(column: str, data_type: T.DataType):
    """UDF of ``read_literal``; NULL, the usual input, costs next to nothing."""

    @F.arrow_udf(data_type)
    def read(texts: pa.Array) -> pa.Array:
        kind = LITERAL_SHAPES[column][0]
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), kind)
        values = [read_literal(text, column) for text in texts.to_pylist()]
        return pa.array([list(v.items()) if isinstance(v, dict) else v for v in values], kind)

    return read


def decoded_value(parsed: Column, ok: Column, data_type: T.DataType) -> Column:
    value = last_value_wins(parsed) if isinstance(data_type, T.MapType) else parsed
    return F.when(ok, value)


def decode_literal(text: Column, data_type: T.DataType, skeleton: str) -> tuple[Column, Column]:
    """(decoded value, ok flag) of one nested literal column; NULL text is ok.

    A single expression for one column; ``decode_rows`` stages the same
    steps over several projections so each literal is parsed only once.
    """
    parsed = parse_literal(text, data_type)
    ok = literal_ok(text, parsed, outside_strings(text), skeleton)
    return decoded_value(parsed, ok, data_type), ok


def decode_rows(catalog_text: DataFrame) -> DataFrame:
    """Typed columns of every text row plus ``bad_columns`` (failing nested columns, in order).

    Stacked projections: parse each literal and strip its strings, then check
    each, read those that failed, and assemble the values and the failing names. The
    parse results are referenced several times, and Spark keeps a projection
    of expensive expressions apart rather than repeating them, so every
    literal is parsed once.
    """
    nested = [name for name, _, _ in NESTED_COLUMNS]
    plain = [c for c in TYPED_COLUMNS if c not in nested and c != "price"]
    parsed = catalog_text.select(
        *plain,
        price_from_text("price").alias("price"),
        *[F.col(n).alias(f"{n}_text") for n in nested],
        *[parse_literal(F.col(n), t).alias(f"{n}_parsed") for n, t, _ in NESTED_COLUMNS],
        *[outside_strings(F.col(n)).alias(f"{n}_outside") for n in nested],
    )
    checked = parsed.select(
        *plain,
        "price",
        *[f"{n}_parsed" for n in nested],
        *[
            literal_ok(F.col(f"{n}_text"), F.col(f"{n}_parsed"), F.col(f"{n}_outside"), skel).alias(f"{n}_ok")
            for n, _, skel in NESTED_COLUMNS
        ],
        *[f"{n}_text" for n in nested],
    )
    checked = checked.select("*", *[literal_reader(n, t)(F.when(~F.col(f"{n}_ok"), F.col(f"{n}_text"))).alias(f"{n}_read") for n, t, _ in NESTED_COLUMNS])
    values = {n: F.coalesce(decoded_value(F.col(f"{n}_parsed"), F.col(f"{n}_ok"), t), F.col(f"{n}_read")) for n, t, _ in NESTED_COLUMNS}
    bad = [F.when(~F.col(f"{n}_ok") & F.col(f"{n}_read").isNull(), F.lit(n)) for n in nested]
    return checked.select(
        *[values[c].alias(c) if c in values else F.col(c) for c in TYPED_COLUMNS],
        F.array_compact(F.array(*bad)).alias("bad_columns"),
    )


def decode_catalog_text(catalog_text: DataFrame) -> DataFrame:
    """One decoded row per asin (copies share an asin and are identical), with ``bad_columns``."""
    return decode_rows(catalog_text.dropDuplicates(["asin"]))


def typed_rows(decoded: DataFrame) -> DataFrame:
    """The rows that decoded cleanly, shaped like the typed catalogue."""
    return decoded.where(F.size("bad_columns") == 0).select(*TYPED_COLUMNS)


def quarantined_rows(decoded: DataFrame) -> DataFrame:
    """The rows that failed to decode: asin and the failing column names."""
    return decoded.where(F.size("bad_columns") > 0).select("asin", "bad_columns")
