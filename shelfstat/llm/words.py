"""Word and shingle helpers on UTF-8 bytes, shared by the text operators.

Runs of words are hashed by the hashes of their words. The helpers run inside Arrow UDFs, one document at a time, so memory is bounded by the
longest document rather than by a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# The first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def each_text(column: pa.Array) -> Iterator[bytes]:
    """The texts of a binary Arrow column in small steps; NULL becomes an empty text."""
    for start in range(0, len(column), 64):
        for text in column.slice(start, 64).to_pylist():
            yield text or b""


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is pseudo-random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` (runs without ASCII white space) start and end."""
    inside = np.zeros(len(text) + 2, bool)
    np.not_equal(np.frombuffer(text.translate(_SPACED), np.uint8), 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_values(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three numbers that tell the byte runs from ``starts`` to ``ends`` apart.

    They are the length, the first eight bytes and the last eight; in runs of
    more than 16 bytes, the xxHash of all bytes stands for the last.
    """
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    lengths = ends - starts
    first = eights[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]
    last = eights[np.maximum(starts, ends - 8)]
    last[lengths <= 8] = 0
    for i in np.flatnonzero(lengths > 16).tolist():
        last[i] = xxhash.xxh3_64_intdigest(text[starts[i] : ends[i]])
    return lengths.astype(np.uint64), first, last


def span_codes(lengths: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each three numbers of ``span_values``."""
    return mixed(mixed(first + lengths * np.uint64(0x9E3779B97F4A7C15)) + last)


def longer_runs(runs: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """From the hashes of all runs of ``size`` words, and the words' codes, those of all runs of one word more."""
    runs = runs[: max(0, len(codes) - size)]
    return (runs ^ (runs >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + codes[size:]


def ngram_hashes(text: bytes, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words of ``text``, in text order.

    With fewer words the whole sequence is the only run; without words there is none.
    """
    codes = runs = span_codes(*span_values(text, *word_spans(text)))
    for length in range(1, min(size, len(codes))):
        runs = longer_runs(runs, codes, length)
    return mixed(runs)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased."""
    return distinct(ngram_hashes(text.translate(LOWER), size))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; faster than numpy.unique for the few hundred values of a document."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one array of ``parts`` per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(part) for part in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype(), copy=False), kind))
