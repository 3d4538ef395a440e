"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word
edges) of a language in order of frequency. A document's own list is compared
with each profile: every n-gram adds how far it is out of place, and the
closest profile names the language.

Defined cases: a NULL text or one without a letter is ``und``, with score 0;
equally distant languages are decided by name; equally frequent n-grams rank
by their letters.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.words import each_text

PROFILE_LENGTH = 400
UNDETERMINED = "und"
_NO_LETTER = np.uint64(0x1FFFFF)
_SHIFTS = np.array([42, 21], np.uint64)
# N-grams that a task holds, of all languages together, before it adds them up.
GRAMS_AT_ONCE = 2_000_000


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the one- to three-letter n-grams of a text, lower-cased, words padded by one edge."""
    codes = np.frombuffer(text.decode().lower().encode("utf-32-le"), np.uint32)
    letters = np.concatenate(([0], np.where(_is_letter()[codes], codes, 0), [0])).astype(np.uint64)
    letters = letters[np.append(True, (letters[1:] | letters[:-1]) != 0)]
    high, low = _SHIFTS
    ones = letters[letters != 0]
    pairs = letters[:-1] << high | letters[1:] << low | _NO_LETTER
    inner = letters[1:-1] != 0
    triples = (letters[:-2] << high | letters[1:-1] << low | letters[2:])[inner]
    return np.unique(np.concatenate((ones << high | _NO_LETTER << low | _NO_LETTER, pairs if len(ones) else ones, triples)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams, the most frequent first."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


def fit_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """The ranked n-grams of each language, counted over all rows whose language is not NULL."""

    def counted(batches):
        def summed(lang, parts):
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                                              ["lang", "gram", "n"])

        parts, held = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
                parts.setdefault(lang, []).append(letter_grams(text))
                held += len(parts[lang][-1][0])
                if held > GRAMS_AT_ONCE:
                    yield from map(summed, parts.keys(), parts.values())
                    parts, held = {}, 0
        yield from map(summed, parts.keys(), parts.values())

    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("binary"))
    counts = labelled.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")).alias("place")
    rows = counts.select("lang", "gram", place).where(F.col("place") <= length).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def out_of_place(grams: np.ndarray, profile: np.ndarray, order: np.ndarray, length: int) -> int:
    """How far the ranked n-grams of a document are from their places in a profile; missing ones count ``length``."""
    at = np.minimum(np.searchsorted(profile, grams, sorter=order), len(profile) - 1)
    places = order[at]
    return int(np.where(profile[places] == grams, np.abs(places - np.arange(len(grams))), length).sum())


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", out_col: str = "language",
                      length: int = PROFILE_LENGTH) -> DataFrame:
    """``docs`` with ``out_col``: the closest profile's language and a score from 0 (nothing in common) to 1."""
    known = [(lang, profile, np.argsort(profile)) for lang, profile in sorted(profiles.items()) if len(profile)]

    @F.arrow_udf("struct<lang: string, score: double>")
    def closest(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in each_text(column):
            grams = ranked(*letter_grams(text), length)
            far = [out_of_place(grams, profile, order, length) for _, profile, order in known] if len(grams) else []
            best = int(np.argmin(far)) if far else -1
            langs.append(known[best][0] if far else UNDETERMINED)
            scores.append(1 - far[best] / (length * len(grams)) if far else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(out_col, closest(F.col(text_col).cast("binary")))
