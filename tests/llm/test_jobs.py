"""The corpus jobs and the whole pipeline over small made-up tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shelfstat.llm import bpe, queries, resampling

WORDS = "stone river cloud tree house light wind field night sun moon road hill lake bird leaf".split()
# Made-up contacts and numbers: no real person's data.
CONTACTS = ["write to ann.b@example.org, or bob@mail.example.", "at 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5", "pay 4111 1111 1111 1111 not 4111 1111 1111 1112",
            "ring +1 (555) 010-9999 or +12 34", "café \U0001f600 x@y.z +44 20 7946 0000"]
NOTICES = ["Under the MIT License. MIT, license", "the apache license and the General  Public-License", "mité license, licence", "mit license"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def sentences(seed: int) -> str:
    return "\n".join(prose(100 * seed + i, 12).capitalize() + "." for i in range(6))


def menu(seed: int) -> str:
    return "\n".join("HOME | $$$ | " + prose(100 * seed + i, 3).upper() + " ###" for i in range(6))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents (odd ones included) and labels, and the documents by id."""
    texts = [sentences(i) if i % 4 else menu(i) for i in range(60)]
    texts += [sentences(1), sentences(1) + " more", sentences(2).upper()]
    texts += [f"{prose(500 + i, 25)} {t}" for i, t in enumerate((*CONTACTS, *NOTICES))]
    texts += [None, "", " \n\t ", "one", "same words again and again " * 30, "a\n\na\n a\nb\na", "　   x", "x" * 20000, " ".join(["y"] * 9)]
    rows = [(i, text, None if i % 13 == 5 else ("en", "de")[i % 2], None if i % 11 == 3 else "abc"[i % 3]) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, texts[i], int(i % 4 > 0)) for i in range(40)], "doc_id long, text string, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: text or "" for i, text in enumerate(texts)}


def by_id(df):
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits))) % 10 == 0


def test_identifiers_of_a_sure_form(spark, corpus):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = by_id(queries.contextual_identifiers(spark, corpus[0]))
    assert found.keys() == corpus[1].keys()
    for i, text in corpus[1].items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if valid(m.group())]
        assert found[i]["base_sha256"] == sha(",".join(s for *_, s in sorted(spans)))
        assert [found[i][f"n_{kind}"] for kind in kinds] == [sum(order == n for _, order, _ in spans) for n in range(4)]
        assert {s for *_, s in spans} <= set(found[i]["spans"].split(","))
    assert sum(row["n_phone"] + row["n_card"] + row["n_ip"] + row["n_email"] for row in found.values()) >= 6


def test_names_of_licenses(spark, corpus):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = by_id(queries.license_notices(spark, corpus[0]))
    assert found.keys() == corpus[1].keys()
    for i, text in corpus[1].items():
        lower = text.translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at : at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        row = found[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_shards_hold_every_document_once(spark, corpus):
    found = by_id(queries.stratified_shards(spark, corpus[0]))
    for i, text in corpus[1].items():
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
    shards = Counter(row["shard"] for row in found.values())
    assert set(shards) <= set(range(queries.SHARDS)) and max(shards.values()) - min(shards[s] for s in range(queries.SHARDS)) <= 1
    assert {(row["shard"], row["slot"]) for row in found.values()} == {(s, slot) for s, n in shards.items() for slot in range(n)}


def test_mix_takes_no_document_more_than_twice(spark, corpus):
    found = by_id(queries.hypergeometric_mix(spark, corpus[0]))
    again = by_id(queries.hypergeometric_mix(spark, corpus[0]))
    assert found.keys() == corpus[1].keys() and found == again
    for i, text in corpus[1].items():
        assert found[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert found[i]["taken"] in (0, found[i]["size"], 2 * found[i]["size"])
    total = sum(row["size"] for row in found.values())
    assert sum({row["source_size"]: row["target"] for row in found.values()}.values()) == pytest.approx(1.5 * total)


def test_every_document_has_a_language(spark, corpus):
    found = by_id(queries.rank_order_language(spark, corpus[0]))
    for i, text in corpus[1].items():
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert found[i]["lang_pred"] in (("en", "de") if any(map(str.isalpha, text)) else ("und",)) and 0 <= found[i]["score"] <= 1


def test_basic_quality_rules(spark, corpus):
    found = by_id(queries.line_labelled_quality(spark, corpus[0]))
    for i, text in corpus[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
        assert not (failed and found[i]["kept"])


def test_importance_is_the_ratio_of_two_models(spark):
    """Few words, so that no two of them share a bucket."""
    texts = {i: " ".join(np.random.default_rng(i).choice(["red", "green", "blue"] if i % 2 else ["red", "spam"], 10)) for i in range(30)} | {30: "", 31: "new"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")

    def grams(text):
        words = text.split()
        return words + list(zip(words, words[1:])) + (words if len(words) == 1 else [])  # one word alone is its own pair, too

    models = [Counter(g for i, t in texts.items() if wanted(i) for g in grams(t)) for wanted in (lambda i: i % 4 == 1, lambda i: True)]
    sizes = [sum(m.values()) + resampling.BUCKETS for m in models]
    drawn = by_id(resampling.resample(docs, resampling.fit_log_ratios(docs.selectExpr("text", "doc_id % 4 = 1 AS target"), "target"), 0.5))
    for i in range(31):
        expected = sum(math.log((models[0][g] + 1) / sizes[0]) - math.log((models[1][g] + 1) / sizes[1]) for g in grams(texts[i]))
        assert drawn[i]["log_ratio"] == pytest.approx(expected, abs=1e-9)
    best = sorted(drawn.values(), key=lambda row: -row["noisy_ratio"])[:16]
    assert {row["doc_id"] for row in best} == {i for i, row in drawn.items() if row["kept"]}


def test_quality_stage_keeps_columns_of_any_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").selectExpr("*", "doc_id AS _quality", "1 AS quality")
    kept = corpus_pipeline.keep_content(spark, docs, corpus[0])
    assert kept.columns == docs.columns and all(row["_quality"] == row["doc_id"] for row in kept.collect())


def test_the_whole_pipeline(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus[0])
    rows = bpe.decode(tokens, bpe.default_vocabulary_path()).collect()
    texts = {row["doc_id"]: bytes(row["decoded"]).decode() for row in rows}
    plain = [i for i in range(60) if i % 4]
    taken = [i for i in plain if i in texts]
    assert len(taken) > len(plain) / 2 and all(texts[i] == corpus[1][i] for i in taken)
    assert not any(i in texts for i in (*range(0, 60, 4), 60, 61, 62, *range(72, 81)))
    assert not any("@example" in text or "4111 1111 1111 1111" in text for text in texts.values())
