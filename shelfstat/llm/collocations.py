"""Phrase collocations: word sequences that occur far more often than their parts suggest.

Only phrases with a minimum number of occurrences count, and few of a corpus'
n-grams have it. A first pass finds them with Misra-Gries summaries: n-grams are
dealt by hash over many bins, every piece of the corpus is summed up per bin, and
the summaries of a bin are merged. Whenever a bin holds more counters than its
capacity, all of them are lowered until the surplus is gone. As the capacity
exceeds the bin's n-grams divided by the wanted number, no frequent n-gram can
disappear. The second pass counts the n-grams that are left exactly, by their text.

The summaries know n-grams by short hashes: two that share one look more frequent,
which costs time but no phrase. What survives is passed on as one bitmap of fixed
size (``FILTER_BITS``); in a corpus with more survivors than it can tell apart, more
n-grams are counted, with the same result.

Defined cases: NULL and empty texts have no words; a NULL language is ``und``;
repeated rows count again; texts of any length are read in parts that end between
phrases; only the two named columns are read, so other columns cannot clash; a table without
rows gives none.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.words import LOWER, each_text, longer_runs, mixed, span_codes, span_values
from shelfstat.sources.sinks import write_intermediate

LONGEST_PHRASE = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
UNDETERMINED = "und"

# Bytes of text that are counted at once.
TEXT_AT_ONCE = 4_000_000
# Bins of the first pass, and how many n-grams a bin gets at most on average; larger inputs have more bins.
BINS = 512
NGRAMS_PER_BIN = 1 << 27
# Counters of a bin, as a multiple of the fewest that keep every frequent n-gram.
SLACK = 4
FILTER_BITS = 1 << 28
KEY_BITS = 24
JOB = "collocations"

_BREAKS = re.compile(rb"[.,;:!?\n\v\f\r]")
# Phrases end at the characters of _BREAKS, which all become a full stop; a tab separates words as a space does.
_MARKED = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")


def text_parts(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes; no phrase crosses from one to the next."""
    start = 0
    while len(text) - start > size and (cut := _BREAKS.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def text_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[str, bytes]]:
    """The texts of the (language, text) batches, joined into blocks of one language and about ``size`` bytes."""
    waiting: dict[str, list[bytes]] = {}
    total = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
            for part in text_parts(text, size):
                waiting.setdefault(lang, []).append(part)
                total += len(part) + 1
                if total > size:
                    yield from ((key, b".".join(parts)) for key, parts in waiting.items())
                    waiting, total = {}, 0
    yield from ((key, b".".join(parts)) for key, parts in waiting.items())


class Phrases:
    """All runs of up to ``longest`` words within the pieces of a text, by length."""

    def __init__(self, lang: str, text: bytes):
        self.text = text.translate(LOWER).translate(_MARKED)
        data = np.frombuffer(self.text, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & (data != 46)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        # The number of full stops before a word tells its piece.
        self.piece = np.cumsum(data == 46, dtype=np.int32)[self.starts] if len(self.starts) else np.empty(0, np.int32)
        self.codes = span_codes(*span_values(self.text, self.starts, self.ends))
        self.lang = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))

    def by_length(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length: the first word of each run within one piece, and the run's hash."""
        runs = self.codes
        for length in range(1, longest + 1):
            if length > 1:
                runs = longer_runs(runs, self.codes, length - 1)
            first = np.flatnonzero(self.piece[length - 1 :] == self.piece[: max(0, len(self.piece) - length + 1)])
            yield length, first, mixed(runs[first] + self.lang)

    def words(self, first: int, length: int) -> bytes:
        return b" ".join(self.text[self.starts[first] : self.ends[first + length - 1]].split())


def merged_counters(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Counters of equal keys added up; if more than ``capacity`` remain, all are lowered by the returned number."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    return keys[counts > cut], counts[counts > cut] - cut, cut


def _probes(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places of a bin's share of the bitmap for each key."""
    spread = mixed(keys.astype(np.uint64))
    return (spread % np.uint64(bits)).astype(np.int64), (spread // np.uint64(bits) % np.uint64(bits)).astype(np.int64)


def _bin_and_key(hashes: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(bins)).astype(np.int64), (hashes >> np.uint64(64 - KEY_BITS)).astype(np.uint32)


def _packed_keys(keys: np.ndarray) -> bytes:
    return keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _unpacked_keys(packed: bytes) -> np.ndarray:
    keys = np.zeros((len(packed) // 3, 4), np.uint8)
    keys[:, :3] = np.frombuffer(packed, np.uint8).reshape(-1, 3)
    return keys.view("<u4").ravel()


def frequent_filter(texts: DataFrame, min_count: int, longest: int, bins: int) -> np.ndarray:
    """A bitmap that holds every n-gram with ``min_count`` occurrences or more, and few others.

    ``texts`` has a language and a text column. Summaries travel as one row per
    bin and block of text. The bins' sizes come first in each partition, so the
    capacity is known before the counters arrive.
    """
    bits, size, slack = max(1, FILTER_BITS // bins), TEXT_AT_ONCE, SLACK

    def summed_up(batches):
        mass = np.zeros(bins, np.int64)
        names = ["bin", "mass", "single", "several", "counts"]
        for lang, text in text_blocks(batches, size):
            found = np.sort(np.concatenate([_order_by_bin(hashes, bins) for _, _, hashes in Phrases(lang, text).by_length(longest)]))
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.empty(0, np.int64)
            counts, found = np.diff(np.append(first, len(found))), found[first]
            place, keys, one = (found >> np.uint64(KEY_BITS)).astype(np.int64), found.astype(np.uint32) & np.uint32((1 << KEY_BITS) - 1), counts == 1
            mass += np.bincount(place, counts, bins).astype(np.int64)
            edges = np.searchsorted(place, np.arange(bins + 1)).tolist()
            parts = [slice(*edge) for edge in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(bins), pa.int32()), pa.nulls(bins, pa.int64()), pa.array([_packed_keys(keys[p][one[p]]) for p in parts], pa.binary()),
                pa.array([_packed_keys(keys[p][~one[p]]) for p in parts], pa.binary()),
                pa.array([counts[p][~one[p]].astype("<u4").tobytes() for p in parts], pa.binary())], names)
        nothing = pa.nulls(bins, pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(range(bins), pa.int32()), pa.array(mass), nothing, nothing, nothing], names)

    def survivors(batches):
        def finished(place, state, lowered):
            keys, counts, more = merged_counters(*map(np.concatenate, zip(*state, strict=True)), capacity)
            share = np.zeros(bits, bool)
            for places in _probes(keys[counts + lowered + more >= min_count], bits):
                share[places] = True
            return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([np.packbits(share).tobytes()], pa.binary())], ["bin", "share"])

        now, mass, state, held, lowered, capacity = None, 0, [], 0, 0, 0
        for batch in batches:
            for row in (row for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist()):
                if row["bin"] != now:
                    if state:
                        yield finished(now, state, lowered)
                    now, mass, state, held, lowered = row["bin"], 0, [], 0, 0
                if row["mass"] is not None:
                    mass += row["mass"]
                    capacity = slack * (mass // min_count + 1)
                    continue
                single, several = _unpacked_keys(row["single"]), _unpacked_keys(row["several"])
                state += [(single, np.ones(len(single), np.int64)), (several, np.frombuffer(row["counts"], "<u4").astype(np.int64))]
                held += len(single) + len(several)
                if held > 2 * capacity + (1 << 16):
                    keys, counts, cut = merged_counters(*map(np.concatenate, zip(*state, strict=True)), capacity)
                    state, held, lowered = [(keys, counts)], len(keys), lowered + cut
        if state:
            yield finished(now, state, lowered)

    summaries = texts.mapInArrow(summed_up, "bin int, mass long, single binary, several binary, counts binary")
    ordered = summaries.repartition("bin").sortWithinPartitions("bin", F.col("mass").isNull())
    shares = ordered.mapInArrow(survivors, "bin int, share binary").toArrow()
    bitmap = np.zeros((bins, (bits + 7) // 8), np.uint8)
    for place, share in zip(shares["bin"].to_pylist(), shares["share"].to_pylist(), strict=True):
        bitmap[place] = np.frombuffer(share, np.uint8)
    return bitmap


def _order_by_bin(hashes: np.ndarray, bins: int) -> np.ndarray:
    """Bin and key of each hash in one number."""
    place, keys = _bin_and_key(hashes, bins)
    return place.astype(np.uint64) << np.uint64(KEY_BITS) | keys


def _in_filter(bitmap: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    place, keys = _bin_and_key(hashes, len(bitmap))
    found = np.ones(len(hashes), bool)
    for at in _probes(keys, bits):
        found &= (bitmap[place, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return found


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  longest: int = LONGEST_PHRASE) -> DataFrame:
    """lang, phrase, length and n of every run of up to ``longest`` words that occurs ``min_count`` times or more.

    The phrase '' (length 0) has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED)), F.col(text_col).cast("binary"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bins = BINS
    while size * longest / 2 / bins > NGRAMS_PER_BIN:
        bins *= 2
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_filter(texts, min_count, longest, bins))

    at_once, bits = TEXT_AT_ONCE, max(1, FILTER_BITS // bins)

    def counted(batches):
        names = ["lang", "bin", "phrases", "counts"]
        for lang, text in text_blocks(batches, at_once):
            phrases = Phrases(lang, text)
            places, found, numbers = [np.zeros(1, np.int64)], [b""], [np.array([len(phrases.starts)])]
            for length, first, hashes in phrases.by_length(longest):
                kept = _in_filter(bitmap.value, bits, hashes)
                one_each, one, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                places.append(_bin_and_key(one_each, bins)[0])
                found += [phrases.words(i, length) for i in first[kept][one].tolist()]
                numbers.append(counts)
            places, numbers = np.concatenate(places), np.concatenate(numbers)
            order = np.argsort(places, kind="stable")
            edges = np.flatnonzero(np.diff(places[order], prepend=-1, append=bins))
            parts = [order[a:b].tolist() for a, b in itertools.pairwise(edges.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(parts), pa.string()), pa.array(places[order][edges[:-1]].astype(np.int32)),
                pa.array([b"\n".join(found[i] for i in part) for part in parts], pa.binary()),
                pa.array([numbers[part].astype("<i8").tobytes() for part in parts], pa.binary())], names)

    def added_up(batches):
        def frequent(lang, totals):
            rows = [(phrase, n) for phrase, n in totals.items() if n >= min_count or not phrase]
            lengths = [phrase.count(b" ") + 1 if phrase else 0 for phrase, _ in rows]
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array([phrase for phrase, _ in rows], pa.binary()),
                                               pa.array(lengths, pa.int32()), pa.array([n for _, n in rows], pa.int64())], ["lang", "phrase", "length", "n"])

        now, totals = None, {}
        for batch in batches:
            for row in (row for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist()):
                if (row["lang"], row["bin"]) != now:
                    if totals:
                        yield frequent(now[0], totals)
                    now, totals = (row["lang"], row["bin"]), {}
                for phrase, n in zip(row["phrases"].split(b"\n"), np.frombuffer(row["counts"], "<i8").tolist(), strict=True):
                    totals[phrase] = totals.get(phrase, 0) + n
        if totals:
            yield frequent(now[0], totals)

    blocks = texts.mapInArrow(counted, "lang string, bin int, phrases binary, counts binary")
    counts = blocks.repartition("lang", "bin").sortWithinPartitions("lang", "bin").mapInArrow(added_up, "lang string, phrase binary, length int, n long")
    return write_intermediate(counts.withColumn("phrase", F.col("phrase").cast("string")), JOB, "counts")


def _part(words: str, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP_PHRASES,
                 longest: int = LONGEST_PHRASE, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase occurs ``a`` times, the two parts of its weakest cut ``l`` and ``r``
    times, among ``n`` words; its score is 1000 * a * n / (l * r), rounded down.
    Phrases that stand within a longer one in ``covered_percent`` of their
    occurrences or more are left out.
    """
    counts = phrase_counts(docs, text_col, lang_col, min_count, longest)
    phrases = counts.where("length >= 2").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    # Every shorter phrase of two words or more within a longer one, with the most frequent longer one.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: _part("words", start, size))))
    covers = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer"))
    open_phrases = phrases.join(covers, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered_percent} * a"))
    cuts = open_phrases.select("lang", "phrase", "length", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("head"), _part("words", F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
    parts = counts.where("length > 0")
    scored = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(
        counts.where("length = 0").select("lang", "n"), "lang")
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alrn"}
    score = F.expr("1000BD") * (wide["a"] * wide["n"])
    scored = scored.select("*", score.alias("over"), (wide["l"] * wide["r"]).alias("under")).withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("b")).select("lang", "phrase", "b.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
