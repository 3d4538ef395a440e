"""The corpus operators against brute force, libraries and exact round trips, on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import regex

from shelfstat.llm import boilerplate, bpe, jaccard, language, lattice, licenses, mixing, pii, resampling, sharding

WORDS = "red green blue stone river cloud tree house light wind field night sun moon road".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up rows: prose, copies, odd texts, a repeated row, a NULL id and an extra column."""
    base = prose(1, 60)
    near = " ".join(base.split()[:-4] + ["other", "end", "of", "text"])
    texts = [base, base.upper(), near, prose(2, 60), prose(3, 40), None, "", "one two", "one  two", "x" * 5000, "a\n\n b \t" + base]
    rows = [(i, t, "ab"[i % 2], i) for i, t in enumerate(texts)] + [(3, texts[3], "b", 3), (None, "lonely text", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component int")


def test_near_duplicates_match_brute_force(documents):
    rows = [(r["doc_id"], (r["text"] or "").lower().split()) for r in documents.collect()]
    sets = [(i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    groups = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                groups = [groups[b] if g == groups[a] else g for g in groups]
    expected = sorted((str(i), len(s), str(min((sets[k][0] for k in range(len(sets)) if groups[k] == groups[n] and sets[k][0] is not None), default=None)))
                      for n, (i, s) in enumerate(sets))
    found = jaccard.similar_documents(documents).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == expected
    kept = jaccard.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "3", "4", "5", "6", "7", "9", "None"]


def test_group_with_a_missing_id_keeps_one_document(spark):
    base = prose(1, 60)
    docs = spark.createDataFrame([(None, base + " end"), (7, base), (8, base + " other end")], "doc_id long, text string")
    assert [r["doc_id"] for r in jaccard.keep_one_per_group(docs).collect()] == [7]


def test_tokens_match_the_tokenizer_library(spark, documents):
    tiktoken = pytest.importorskip("tiktoken")
    path = bpe.default_vocabulary_path()
    library = tiktoken.Encoding("same", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_vocabulary(path).ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(documents, path), path).collect():
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_long_texts_are_encoded_in_parts(spark, monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    path = bpe.default_vocabulary_path()
    library = tiktoken.Encoding("same", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_vocabulary(path).ranks, special_tokens={})
    odd = "it's  5,000 \n\n  they'll 's x. 'd\u3000\u00e9t\u00e9 , ; a"
    for text in ("", " ", odd, odd * 9, "x" * 99, " " * 99, prose(5, 99)):
        for size in (1, 7, 40):
            parts = list(bpe.text_parts(text.encode(), size))
            assert b"".join(parts) == text.encode()
            assert [i for part in parts for i in library.encode_ordinary(part.decode())] == library.encode_ordinary(text)
    monkeypatch.setattr(bpe, "TEXT_AT_ONCE", 50)
    docs = spark.createDataFrame([(odd * 9,), (None,), ("",), (prose(5, 99),)], "text string")
    for row in bpe.encode(docs, path).collect():
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")


def test_identifiers_by_form_and_context(spark):
    # Made-up contacts: no real person's data.
    texts = [f"please call me at +1 555 010 {n:04d} today" for n in range(8)] + [
        "please call me at 555-010-9999 today", "mail a.b@example.org or 10.0.0.1 not 300.1.1.1", "card 4111 1111 1111 1111", "card 4111 1111 1111 1112", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["id"]: [(s["kind"], s["value"]) for s in (*r["sure"], *r["discovered"])] for r in pii.find_identifiers(docs).collect()}
    assert found[0] == [("phone", "+1 555 010 0000")]
    assert found[8] == [("phone", "555-010-9999")]
    assert found[9] == [("email", "a.b@example.org"), ("ip", "10.0.0.1")]
    assert found[10] == [("card", "4111 1111 1111 1111")]
    assert found[11] == found[12] == []
    clean = {r["doc_id"]: r["text"] for r in pii.redact_identifiers(docs).collect()}
    assert clean[8] == "please call me at [PHONE] today"
    assert clean[9] == "mail [EMAIL] or [IP] not 300.1.1.1"
    assert clean[12] is None


def test_context_finds_numbers_written_in_groups(spark):
    # Made-up contacts: no real person's data.
    numbers = ["555 010 9999", "1 (743) 555-3824", "(743) 555-3824", "+49 30 1234", "555-010-9999"]
    texts = [f"please call me at +1 555 010 {n:04d} today" for n in range(30)] + [f"please call me at {n} today" for n in numbers]
    texts += ["please call me at 555-010-9998 12 times", "please call me at 555 010 9997.", "card no 4111 1111 1111 1112 thanks"]
    texts += [f"card no {n} thanks" for n in ("4111 1111 1111 1111", "4242 4242 4242 4242", "5555 5555 5555 4444", "5105 1051 0510 5100", "4012 8888 8888 1881",
                                              "6011 1111 1111 1117", "6011 0009 9013 9424")]
    clean = [r["text"] for r in pii.redact_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()]
    assert clean[:35] == ["please call me at [PHONE] today"] * 35
    assert clean[35:37] == ["please call me at [PHONE] 12 times", "please call me at [PHONE]."]
    assert clean[37:] == ["card no [CARD] thanks"] * 8


def test_confidence_spreads_as_far_as_patterns_reach(spark):
    # Made-up numbers. Each context but the first is sure only once the one before it is.
    rows = [(f"context {c}", f"+1 555 01{c} {n:04d}", "phone") for c in range(7) for n in range(10)]
    rows += [(f"context {c + k}", f"555-01{c}-{n:04d}", "candidate") for c in range(6) for n in range(2) for k in (0, 1)]
    patterns = pii.confident_patterns(spark.createDataFrame(rows, "context string, value string, kind string"))
    assert sorted(r["context"] for r in patterns.collect()) == [f"context {c}" for c in range(7)]


def test_context_reaches_over_other_identifiers(spark):
    # Made-up contacts: no real person's data.
    texts = [f"mail x{n}@example.org phone +1 555 010 {n:04d}" for n in range(18)] + ["mail y@example.org phone 555-010-9999", "mail z7@example.org phone 555 010 9998"]
    clean = pii.redact_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [r["text"] for r in clean.collect()] == ["mail [EMAIL] phone [PHONE]"] * 20


def test_many_identifiers_in_one_text(spark):
    # Made-up contacts: no real person's data. Blocks of spans end within the text, and spans of two kinds overlap.
    words = [f"u{i}@example.org +1 555 {i % 1000:03d} 4111 1111 1111 1111 x{i} \u00e9" for i in range(700)]
    text = " ".join(words)
    docs = spark.createDataFrame([(1, text), (2, words[0]), (3, None), (4, "")], "doc_id int, text string")
    found = {r["id"]: r for r in pii.find_identifiers(docs).collect()}
    emails = [(m.start(), m.end(), m.group()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [(s["start"], s["stop"], s["value"]) for s in found[1]["sure"] if s["kind"] == "email"] == emails and len(emails) == 700
    assert all(text[s["start"]:s["stop"]] == s["value"] and text[max(0, s["start"] - 60):s["start"]] == s["before"] for s in found[1]["sure"])
    expected, at = [], 0
    for s in sorted((*found[1]["sure"], *found[1]["discovered"])):
        if s["start"] >= at:
            expected += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["stop"])
    clean = {r["doc_id"]: r["text"] for r in pii.redact_identifiers(docs).collect()}
    assert clean[1] == "".join(expected) + text[at:] and (clean[3], clean[4]) == (None, "")


def test_candidates_that_touch_no_sure_span(spark):
    rng = random.Random(5)
    for _ in range(3):
        rows = []
        for i in range(40):
            spans, at = {"sure": [], "candidate": []}, 0
            for _ in range(rng.choice((0, 3, 600))):
                at += rng.randrange(4)
                spans["candidate"].append((at, 4, at + rng.randrange(1, 5), "candidate", "", ""))
                at = spans["candidate"][-1][2]
            spans["sure"] = sorted((a, rng.randrange(4), a + rng.randrange(1, 9), "ip", "", "") for a in (rng.randrange(at + 1) for _ in range(rng.choice((0, 2, at // 9)))))
            rows.append((i, spans["sure"], spans["candidate"]))
        found = spark.createDataFrame(rows, f"id int, sure array<{pii.SPAN}>, candidate array<{pii.SPAN}>").select("id", pii._untouched().alias("left")).collect()
        for row in found:
            _, sure, candidates = rows[row["id"]]
            assert [tuple(c) for c in row["left"]] == [c for c in candidates if not any(s[0] < c[2] and c[0] < s[2] for s in sure)]


def test_columns_may_have_any_names(spark):
    # A made-up address.
    names = ["spans", "hash", "_hash", "row", "key", "mix", "_shard", "_copy", "shard", "copy", "size", "a.b"]
    docs = spark.createDataFrame([(1, "mail a@example.org now", "web", *names)], ["doc_id", "text", "source", *names])
    assert [tuple(r) for r in pii.redact_identifiers(docs).collect()] == [(1, "mail [EMAIL] now", "web", *names)]
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == {tuple(r) for r in docs.collect()}


def test_licenses_with_typing_errors(spark):
    texts = ["Released under the MIT License.", "Licensd under teh Apache-License, version 2.0", "nothing here", None, "mit licensed"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    found = [[(f["label"], f["name"], f["errors"]) for f in r["licenses"]["findings"]] for r in rows]
    assert ("mit", True, 0) in found[0] and ("mit", False, 0) in found[0]
    assert ("apache", False, 3) in found[1] or any(label == "apache" and not name and errors <= 4 for label, name, errors in found[1])
    assert found[2:] == [[], [], []]


def test_every_notice_of_a_text_is_found():
    finder = licenses.NoticeFinder(licenses.NOTICES[:1])
    exact, wrong = b"released under the mit license", b"relased under the mit license"
    for texts in ([wrong, exact], [exact, wrong], [wrong, exact, wrong, wrong, exact]):
        found = finder.find(b" and ".join(texts))
        assert [errors for *_, errors in found] == [int(text == wrong) for text in texts]
        assert [b" and ".join(texts)[start:end] for _, start, end, _ in found] == texts


def test_shards_are_even_and_match_the_mixture(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "if(id % 10 < 7, 'big', if(id % 10 = 7, NULL, 'small')) AS source", "id AS slot")
    rows = sharding.interleave(docs, 7).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == 1000 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert ((rows["source"] == "big").groupby(rows["shard"]).sum() - sizes * 0.7).abs().max() <= 2


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 20), "abc"[i % 3] if i % 7 else None) for i in range(900)], "doc_id int, text string, source string")
    planned = mixing.plan_mix(docs).selectExpr("source", "mix.target", "mix.shards", "mix.size * size(mix.shards) AS taken").toPandas()
    per_source = planned.groupby(planned["source"].fillna("-")).agg({"taken": "sum", "target": "first"})
    assert ((per_source["taken"] - per_source["target"]).abs() <= 3).all()
    assert mixing.mix(docs).count() == planned["shards"].apply(len).sum()
    assert mixing.source_targets([10, 100], [5, 1], 110, 2) == [20.0, 90.0]
    dealt = mixing.split_quotas(np.array([50, 7, 0]), 6, np.random.default_rng(0))
    assert dealt.sum(axis=0).tolist() == [50, 7, 0] and dealt.shape == (6, 3)


def test_several_tasks_write_one_shard_in_order(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'two words' AS text", "'a' AS source")
    shards = {r["doc_id"]: r["shards"] for r in mixing.plan_mix(docs, shards=2).select("doc_id", "mix.shards").collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = [[r["doc_id"] for r in part] for part in mixing.mix(docs, shards=2).rdd.glom().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(map(bool, parts)) > 2
    mixed, first = [i for part in parts for i in part], sum(s.count(0) for s in shards.values())
    assert sorted(mixed[:first]) == sorted(i for i, s in shards.items() for shard in s if shard == 0)
    assert mixed[:first] != sorted(mixed[:first])


def test_language_of_held_out_texts(spark):
    # Made-up sentences from each language's common words.
    words = {"en": "the of and to in is that it was for".split(), "de": "der die und in den von zu das mit sich".split(), "fr": "de la le et les des en un du une".split()}

    def pick(lang: str, seed: int, n: int) -> str:
        return " ".join(np.random.default_rng(seed).choice(words[lang], n))

    docs = spark.createDataFrame([(pick(lang, s, 60), lang) for lang in words for s in range(5)], "text string, lang string")
    tests = spark.createDataFrame([(pick(lang, 99, 25), lang) for lang in words] + [(None, "und"), ("12 !", "und")], "text string, truth string")
    for row in language.identify_language(tests, language.fit_profiles(docs)).collect():
        assert row["language"]["lang"] == row["truth"] and 0 <= row["language"]["score"] <= 1


def test_lattice_finds_close_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 32))
    y = x + 0.15 * rng.standard_normal(x.shape)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate((x, y)))]
    odd = [(600, None, 1), (601, [0.0] * 32, 1), (602, [float("nan")] * 32, 1), (603, x[0].tolist(), None), (604, x[1].tolist(), 2), (605, x[2].tolist(), 1)]
    found = {r["vec_id"]: r for r in lattice.near_vectors(spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (np.triu(unit @ unit.T, 1) >= 0.98).sum()
    assert sum(found[i]["n_links"] for i in range(600) if i not in (2, 302)) >= 0.9 * 2 * (links - 1)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(600, 605))
    assert found[605]["component_id"] == 2


def test_line_labels_and_rules(spark):
    good = "\n".join(prose(i, 12).capitalize() + "." for i in range(6))
    junk = "\n".join("HOME | $$$ | " + prose(i, 3).upper() + " ###" for i in range(6))
    docs = spark.createDataFrame([(i, good if i % 2 else junk) for i in range(20)] + [(20, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id int, quality int")
    field = boilerplate.fit_line_field(docs, labels)
    verdicts = {r["doc_id"]: r["quality_rules"]["kept"] for r in boilerplate.assess_quality(docs, field).collect()}
    assert verdicts == {i: bool(i % 2) for i in range(20)} | {20: False}
    features = boilerplate.document_lines((good + "\n" + junk).encode())[0]
    assert field.decode(features).tolist() == [True] * 6 + [False] * 6
    assert boilerplate.repeated_words(b"a b c d e f g h x a b c d e f g h") == 16


def test_resampling_prefers_target_like_texts(spark):
    docs = spark.createDataFrame([(i, prose(i, 30) if i % 2 else "junk spam " * 15) for i in range(200)] + [(200, None)], "doc_id int, text string")
    flagged = docs.selectExpr("text", "doc_id % 4 = 1 AS target")
    drawn = resampling.resample(docs, resampling.fit_log_ratios(flagged, "target"), 0.5).collect()
    kept = [r["doc_id"] for r in drawn if r["kept"]]
    assert len(kept) == round(0.5 * 201) and sum(i % 2 for i in kept) >= 98


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert jaccard.similar_documents(none).count() == mixing.mix(none).count() == sharding.interleave(none, 4).count() == 0
    assert pii.redact_identifiers(none).count() == 0
    assert not language.fit_profiles(none.withColumnRenamed("source", "lang"))


def test_near_duplicates_around_a_large_group(spark):
    """Made-up variants of one text on both sides of the limit, some of which are alike only in what the text lacks."""
    rng = np.random.default_rng(7)
    base, texts = [f"w{i}" for i in range(120)], []
    for changes in [1] * 60 + [3] * 30 + [4] * 30 + [5] * 30:
        words = list(base)
        for at in rng.choice(120, changes, replace=False):
            words[at] = f"v{rng.integers(3)}"
        texts.append(words)
        if changes >= 4 and len(texts) % 5 == 0:
            texts.append([*words[:60], "more", *words[61:]])
    rows = [(i, " ".join(words)) for i, words in enumerate([base] * 5 + texts)]
    sets = [{tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for _, text in rows]
    groups = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if groups[a] != groups[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]
    assert len(set(groups)) > 10
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == list(enumerate(groups))


def test_split_into_pieces_matches_the_pattern():
    rng = np.random.default_rng(5)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "a", "é", "中", "1", "²", "!", "\u3000", "\u0301", "🙂"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    begins = np.cumsum([0, *map(len, texts)])
    expected = [begin + piece.start() for begin, text in zip(begins, texts) for piece in regex.finditer(bpe.SPLIT_PATTERN, text)]
    assert bpe.piece_starts(codes, begins[:-1]).tolist() == expected


def test_repetitive_words_are_told_apart(spark):
    """Made-up words of a and b that polynomial hashes cannot tell apart, whatever their constants."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, word), (2, other), (3, f"{word} {other}")], "doc_id long, text string").coalesce(1)
    assert {r["component_id"] for r in jaccard.similar_documents(docs).collect()} == {1, 2, 3}
    path = bpe.default_vocabulary_path()
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [r["text"] for r in rows]
    line = " ".join("x" * 8)
    assert boilerplate.repeated_words(f"{line[:-1]}{word} {line[:-1]}{other}".encode()) == 0
    assert boilerplate.repeated_words(f"{line[:-1]}{word} {line[:-1]}{word}".encode()) == 16


def test_near_duplicates_move_texts_once_and_no_shingle_sets(spark, documents, monkeypatch):
    """Each text goes through Python once per step, and pairs are compared from less than whole shingle sets on the wire."""
    plans, write = {}, jaccard.write_intermediate

    def kept(df, job, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return write(df, job, name)

    monkeypatch.setattr(jaccard, "write_intermediate", kept)
    rows = jaccard.keep_one_per_group(documents)
    assert plans["classes"].count("ArrowEvalPython") == 1
    assert "shingles" not in plans["compared"] and plans["compared"].count("ArrowEvalPython") == 3
    assert "ArrowEvalPython" not in rows._jdf.queryExecution().executedPlan().toString()
