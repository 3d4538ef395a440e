"""Phrase collocations against a brute-force count, on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from shelfstat.llm import collocations

COLUMNS = "doc_id long, text string, lang string, n long, phrase string"


def brute_force(rows, min_count: int, top: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            sizes[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                score, k = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    words = "New York city the of, and. a\tb Ünï x!y über hot dog".split(" ")
    weights = np.linspace(3, 1, len(words))
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=weights / weights.sum())) for _ in range(120)]
    texts += ["kind regards from us all"] * 9 + ["we send kind  regards"] * 3 + [None, "", " . , ", "one", "end of line\nkind regards\r\nfrom"]
    return [(i, text, ("en", "de", None)[i % 3] if i < 120 else "en", i, "x") for i, text in enumerate(texts)]


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    expected = brute_force([(r[1], r[2]) for r in rows], 8, 50)
    assert len(expected) > 60
    assert sorted(map(tuple, collocations.collocations(docs, min_count=8, top=50).collect())) == expected
    # Small parts, short summaries and a crowded bitmap change the work, not the result.
    for name, value in {"TEXT_AT_ONCE": 500, "SLACK": 1, "BINS": 2, "FILTER_BITS": 64}.items():
        monkeypatch.setattr(collocations, name, value)
    assert sorted(map(tuple, collocations.collocations(docs, min_count=8, top=50).collect())) == expected


def test_lowered_counters_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([np.repeat([7, 8], 60), rng.integers(100, 5000, 4000)]).astype(np.uint32)
    rng.shuffle(keys)
    capacity, lowered = len(keys) // 50 + 1, 0
    state = np.empty(0, np.uint32), np.empty(0, np.int64)
    for part in np.array_split(keys, 20):
        state = np.concatenate((state[0], part)), np.concatenate((state[1], np.ones(len(part), np.int64)))
        *state, cut = collocations.merged_counters(*state, capacity)
        lowered += cut
    assert 0 < lowered < 50 and len(state[0]) <= capacity
    assert {7, 8} <= set(state[0][state[1] + lowered >= 60].tolist())


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).collect() == []
