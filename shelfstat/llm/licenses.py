"""License scan: short notices found with a bounded number of typing errors.

A notice with at most ``k`` errors holds one of its ``k + 1`` parts unchanged.
All parts of all notices are therefore sought exactly, in one pass, and only
around their places does the regex library match the notice with bounded
errors and report its span and edits.

Texts are compared as words: A-Z lower-cased, everything in ASCII but letters
and digits a separator. Defined cases: NULL and empty texts have no words and
no findings; overlapping findings of one notice count once (the best first).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.words import LOWER, each_text

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class Notice:
    """Words that announce a license, and how many characters may be wrong, missing or added."""

    label: str
    words: str
    max_errors: int = 0


# License names, sought word by word without errors.
NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# The wording of common short notices.
NOTICES = (
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-sa", "licensed under cc by sa", 1),
    Notice("proprietary", "all rights reserved", 1),
)

FINDING = "struct<label: string, first_word: bigint, last_word: bigint, errors: int, similarity: double, name: boolean>"


def word_text(text: bytes) -> bytes:
    return b" ".join(text.translate(LOWER).translate(_TO_WORDS).split())


class NoticeFinder:
    """Seeds and patterns of a list of notices; ``find`` scans one text of space-joined words."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.patterns = [
            regex.compile(rb"(?be)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (n.words.encode(), n.max_errors)) if n.max_errors
            else regex.compile(rb"(?<![^ ])%s(?![^ ])" % n.words.encode())
            for n in notices
        ]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            parts = notice.max_errors + 1
            cuts = [len(notice.words) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                seeds.setdefault(notice.words[start:end], []).append((number, start))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def find(self, words: bytes) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, errors) of every finding, in bytes of ``words``."""
        windows: dict[int, list[list[int]]] = {}
        # Latin-1 gives every byte one character, so positions stay byte positions.
        for last, (length, uses) in self.seeds.iter(words.decode("latin-1")):
            for number, offset in uses:
                notice, start = self.notices[number], last + 1 - length - offset
                low = max(0, start - notice.max_errors)
                # One character more, so that the pattern sees whether the last word ends there.
                high = min(len(words), start + len(notice.words) + notice.max_errors + 1)
                known = windows.setdefault(number, [])
                if known and low <= known[-1][1]:
                    known[-1][0], known[-1][1] = min(low, known[-1][0]), max(high, known[-1][1])
                else:
                    known.append([low, high])
        found = []
        for number, places in windows.items():
            for low, high in places:
                found.extend((number, *place) for place in self._places(number, words, low, high))
        return sorted(found, key=lambda f: (f[1], f[0]))

    def _places(self, number: int, words: bytes, low: int, high: int) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of the best match between two positions, and of those before and after it."""
        shortest = len(self.notices[number].words) - self.notices[number].max_errors
        parts = [(low, high)]
        while parts:
            low, high = parts.pop()
            if high - low >= shortest and (match := self.patterns[number].search(words, low, high)):
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                # The part before ends at the space before the match, the part after starts at the space behind it.
                parts += [(low, match.start() - 1), (match.end(), high)]


def scan_licenses(docs: DataFrame, text_col: str = "text", out_col: str = "licenses",
                  names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` with ``out_col``: the number of words of the text and its license findings.

    A finding has its label, its first and last word (counted from 0), its
    errors, its similarity (1 less errors by length) and whether it is a
    license name rather than a longer notice.
    """
    searched = (*names, *notices)

    @F.arrow_udf(f"struct<n_words: bigint, findings: array<{FINDING}>>")
    def scanned(column: pa.Array) -> pa.Array:
        finder, rows = NoticeFinder(searched), []
        for text in each_text(column):
            words = word_text(text)
            rows.append({"n_words": words.count(b" ") + 1 if words else 0, "findings": [
                {
                    "label": searched[number].label,
                    "first_word": words.count(b" ", 0, start), "last_word": words.count(b" ", 0, end),
                    "errors": errors, "similarity": 1 - errors / len(searched[number].words), "name": number < len(names),
                }
                for number, start, end, errors in finder.find(words)
            ]})
        finding = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                             ("errors", pa.int32()), ("similarity", pa.float64()), ("name", pa.bool_())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("findings", pa.list_(finding))]))

    return docs.withColumn(out_col, scanned(F.col(text_col).cast("binary")))
