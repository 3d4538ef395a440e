"""Byte-level BPE encoding and decoding on padded numpy matrices.

Texts are split as the tokenizer's pattern does, by the classes of neighbouring
characters; the distinct pieces of some documents are encoded together. Pieces
of similar length form one matrix of token ids, and in every round each row
merges its leftmost pair of the lowest rank, found in a hash table of all
mergeable pairs. Rows close the gap that a merge leaves and drop out when
nothing merges any more.

Defined cases: NULL and empty texts have no tokens; ids that are not in the
vocabulary raise an error when decoded.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfstat.llm.words import each_text, mixed, span_codes, span_values

# How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, OTHER = range(4)
NONE = np.iinfo(np.int32).max
# Pieces up to this many bytes are merged row by row in matrices, longer ones one at a time.
LONGEST_ROW = 64
# Rows of one matrix; small enough for the processor's cache.
ROWS_AT_ONCE = 8192
# Bytes of text whose pieces are encoded together, which bounds the memory of a task; longer texts are cut.
TEXT_AT_ONCE = 500_000
# A space after a word always begins a new piece, so a text can be cut there.
SAFE_CUT = re.compile(rb"(?<=[0-9A-Za-z.,;]) ")


class Vocabulary:
    """Token bytes by rank, and the hash table of all pairs of tokens that merge into a third."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        ends = np.cumsum([len(token) for token in ranks])
        self.token_values = np.stack(span_values(b"".join(ranks), np.append(0, ends[:-1]), ends))
        codes = span_codes(*self.token_values)
        order = np.argsort(codes)
        self.token_codes, self.token_values, self.token_ranks = codes[order], self.token_values[:, order], np.array(list(ranks.values()), np.int32)[order]
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.keys = np.full(1 << (4 * max(1, len(pairs)) - 1).bit_length(), -1, np.int64)
        self.merged = np.full(len(self.keys), NONE, np.int32)
        waiting = np.array(pairs, np.int64).reshape(-1, 2)
        slots = self._slots(waiting[:, 0])
        while len(waiting):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = waiting[free, 0]
            placed = self.keys[slots] == waiting[:, 0]
            self.merged[slots[placed]] = waiting[placed, 1]
            waiting, slots = waiting[~placed], (slots[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys.view(np.uint64)) % np.uint64(len(self.keys))).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair; NONE where the two tokens do not merge or one is padding."""
        keys = (left.astype(np.int64) << 32) | right
        found = np.full(keys.shape, NONE, np.int32)
        open_at = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys.ravel()[open_at]
        slots = self._slots(keys)
        while len(open_at):
            there = self.keys[slots]
            hit = there == keys
            found.ravel()[open_at[hit]] = self.merged[slots[hit]]
            on = ~hit & (there != -1)
            open_at, keys, slots = open_at[on], keys[on], (slots[on] + 1) % len(self.keys)
        return found

    def encode_pieces(self, text: bytes, starts: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of pieces of ``text``, given with their ``span_values`` and ``span_codes``: all ids, and where those of each piece begin and how many they are."""
        data, lengths = np.frombuffer(text, np.uint8), values[0].astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        ids, counts = np.empty(int(lengths.sum()), np.int32), np.ones(len(starts), np.int64)
        at = np.minimum(np.searchsorted(self.token_codes, codes), len(self.token_codes) - 1)
        whole = (self.token_values[:, at] == values).all(axis=0)
        ids[offsets[whole]] = self.token_ranks[at[whole]]
        for i in np.flatnonzero(~whole & (lengths > LONGEST_ROW)).tolist():
            merged = self._merge_long(self.byte_ranks[data[starts[i] : starts[i] + lengths[i]]])
            ids[offsets[i] : offsets[i] + len(merged)], counts[i] = merged, len(merged)
        widths = np.where(whole | (lengths > LONGEST_ROW), 0, (lengths + 3) // 4 * 4)
        for width in range(4, LONGEST_ROW + 4, 4):
            members = np.flatnonzero(widths == width)
            for first in range(0, len(members), ROWS_AT_ONCE):
                rows = members[first : first + ROWS_AT_ONCE]
                places = np.minimum(starts[rows, None] + np.arange(width), len(data) - 1)
                line = np.where(np.arange(width) < lengths[rows, None], self.byte_ranks[data[places]], -1)
                self._merge_rows(line, rows, offsets, ids, counts)
        return ids, offsets, counts

    def _merge_rows(self, lines: np.ndarray, rows: np.ndarray, offsets: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Merge the padded ``lines`` of the pieces ``rows`` to the end; write their tokens to ``ids`` and ``counts``."""

        def finish(lines, rows):
            filled = lines >= 0
            row, column = np.nonzero(filled)
            ids[offsets[rows][row] + column] = lines[filled]
            counts[rows] = filled.sum(axis=1)

        ranks = self.pair_ranks(lines[:, :-1], lines[:, 1:])
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NONE
            finish(lines[over], rows[over])
            rows, lines, ranks, at, best = rows[~over], lines[~over], ranks[~over], at[~over], best[~over]
            every = np.arange(len(rows))
            lines[every, at] = best
            keep = np.ones(lines.shape, bool)
            keep[every, at + 1] = False
            lines = lines[keep].reshape(len(rows), keep.shape[1] - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), keep.shape[1] - 2)
            if ranks.shape[1]:
                for near in (np.maximum(at - 1, 0), np.minimum(at, ranks.shape[1] - 1)):
                    ranks[every, near] = self.pair_ranks(lines[every, near], lines[every, near + 1])
        finish(lines, rows)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """As a row of the matrix, but with all places of the lowest pair at once where that changes nothing."""
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            runs = np.cumsum(np.diff(at, prepend=at[0]) != 1)
            first = at[np.searchsorted(runs, runs)]
            at = at[(at - first) % 2 == 0]
            merged = _merged_at(ids, at, best)
            if len(at) > 1 and self.pair_ranks(merged[:-1], merged[1:]).min() < best:
                merged = _merged_at(ids, at[:1], best)
            ids = merged
        return ids


def _merged_at(ids: np.ndarray, at: np.ndarray, rank: int) -> np.ndarray:
    merged = ids.copy()
    merged[at] = rank
    return np.delete(merged, at + 1)


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})


def default_vocabulary_path() -> str:
    """The 50,000-token vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def _character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern tells them apart."""
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = kind
    return classes


def piece_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of ``SPLIT_PATTERN`` start in joined texts, given as code points and the texts' starts."""
    classes = _character_classes()[codes]
    first = np.zeros(len(codes), bool)
    first[texts[texts < len(codes)]] = True
    starts = first.copy()
    starts[1:] |= classes[1:] != classes[:-1]
    # The last white space before a word stands alone, or begins the word's piece if it is a plain space.
    after = np.flatnonzero(starts[1:] & ~first[1:] & (classes[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after[codes[after - 1] == 32]] = False
    # Contractions: an apostrophe that begins a piece takes the letters of its ending with it.
    padded = np.append(codes, [0, 0, 0])
    inside = np.append(~first, [False, False, False])
    marks = np.flatnonzero(starts & (codes == ord("'")))
    marks = marks[inside[marks + 1]]
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        found = marks[padded[marks + 1] == ord(ending[0])]
        if len(ending) == 2:
            found = found[inside[found + 2] & (padded[found + 2] == ord(ending[1]))]
        starts[found + 1] = False
        rest = found + 1 + len(ending)
        starts[rest[rest < len(codes)]] = True
    return np.flatnonzero(starts)


def _encode_texts(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, one after the other, and the number of ids of each."""
    joined = b"".join(texts)
    if not joined:
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    data = np.frombuffer(joined, np.uint8)
    begins = np.cumsum([0, *map(len, texts)])
    if joined.isascii():
        starts = piece_starts(data, begins[:-1])
    else:
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
        starts = characters[piece_starts(codes, np.searchsorted(characters, begins[:-1]))]
    ends = np.append(starts[1:], len(data))
    values = np.stack(span_values(joined, starts, ends))
    codes = span_codes(*values)
    _, one, piece = np.unique(codes, return_index=True, return_inverse=True)
    if (values != values[:, one[piece]]).any():  # pieces that differ share a hash
        _, one, piece = np.unique(values, axis=1, return_index=True, return_inverse=True)
    ids, offsets, counts = vocabulary.encode_pieces(joined, starts[one], values[:, one], codes[one])
    lengths = counts[piece]
    before = np.append(0, np.cumsum(lengths))
    places = np.repeat(offsets[piece] - before[:-1], lengths) + np.arange(before[-1])
    return ids[places], np.diff(before[np.searchsorted(starts, begins)])


def text_parts(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes that can be encoded on their own; at least one part."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``out_col`` (array of int)."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    @F.arrow_udf("array<int>")
    def tokens(column: pa.Array) -> pa.Array:
        encoded, parts, size, firsts, n_parts = [], [], 0, [], 0
        for text in each_text(column):
            firsts.append(n_parts)
            for part in text_parts(text, TEXT_AT_ONCE):
                parts.append(part)
                n_parts += 1
                size += len(part)
                if size > TEXT_AT_ONCE:
                    encoded.append(_encode_texts(shared.value, parts))
                    parts, size = [], 0
        ids, lengths = zip(*encoded, _encode_texts(shared.value, parts), strict=True)
        before = np.append(0, np.cumsum(np.concatenate(lengths)))
        offsets = before[[*firsts, n_parts]].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    # Spark runs a UDF anew inside each UDF that takes its bare result; any expression around it has the texts encoded once.
    return docs.withColumn(out_col, F.coalesce(tokens(F.col(text_col).cast("binary")), F.array().cast("array<int>")))


def decode(docs: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for in ``out_col`` (binary; NULL ids: no bytes)."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path).tokens)

    @F.arrow_udf("binary")
    def text_of(column: pa.Array) -> pa.Array:
        tokens = shared.value
        return pa.array((b"".join(tokens[row.values.to_numpy()]) if row.is_valid else b"" for row in column), pa.binary())

    return docs.withColumn(out_col, text_of(ids_col))


@F.arrow_udf(BinaryType())
def _packed(column: pa.Array) -> pa.Array:
    return pa.array((row.values.to_numpy().astype("<u4").tobytes() for row in column), pa.binary())


def packed_ids(ids: str) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the usual form of training files."""
    return _packed(ids)
