"""Quality rules: lines are labelled as content or boilerplate, and the share of content decides.

A linear-chain conditional random field scores each line by its form (symbols,
capitals, lengths, repetition) and each change between the two labels; Viterbi
decoding finds the best labelling of all lines of a document. The field is fitted to
documents of known quality: lines of good ones are content, lines of bad ones
boilerplate, and good and bad passages are joined to learn the changes.

Defined cases: NULL and empty texts have no words, fail the basic rules and are
rejected; without labelled documents of both kinds every line is content; a
document whose share is exactly the limit is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.words import each_text, ngram_hashes

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
# Documents of each quality that the field is fitted to.
FITTED_DOCUMENTS = 400
# Lines of a fitted passage; longer documents give several passages.
PASSAGE_LINES = 16

SYMBOLS = b"#*$%&|<>"
_MARKS = b"!#*$%&|<>=_{}[]\\^~@+"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_ENDS = (b".", b"!", b"?", b":", b'"', b")")
N_FEATURES = 9


def line_features(line: bytes, words: list[bytes], seen: bool) -> list[float]:
    """The form of one line, each feature from 0 to about 1."""
    length, n = max(1, len(line)), len(words)

    def share(marks: bytes) -> float:
        return (len(line) - len(line.translate(None, marks))) / length

    return [
        1.0, min(1.0, 5 * share(_MARKS)), share(_CAPITALS), share(_DIGITS), min(1.0, n / 20),
        min(1.0, length / max(1, n) / 20), 1 - len(set(words)) / max(1, n), float(seen), float(line.rstrip().endswith(_ENDS)),
    ]


def document_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word counts of all lines with a word, and how many of them equal an earlier line."""
    features, counts, seen, again = [], [], set(), 0
    for line in text.split(b"\n"):
        if words := line.split():
            features.append(line_features(line, words, line in seen))
            counts.append(len(words))
            again += line in seen
            seen.add(line)
    return np.array(features, np.float32).reshape(-1, N_FEATURES), np.array(counts, np.int64), again


class LineField:
    """A chain of two labels, 1 for content: ``weights`` score content per feature, ``changes`` each pair of labels."""

    def __init__(self, weights: np.ndarray | None = None, changes: np.ndarray | None = None):
        self.weights = np.eye(1, N_FEATURES)[0] if weights is None else weights
        self.changes = np.zeros((2, 2)) if changes is None else changes

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of a document's lines, by the Viterbi algorithm."""
        (aa, ab), (ba, bb) = self.changes.tolist()
        bad, good, came_from = 0.0, 0.0, []
        for score in (features @ self.weights).tolist():
            came_from.append((ba + good > aa + bad, bb + good >= ab + bad))
            bad, good = max(aa + bad, ba + good), max(ab + bad, bb + good) + score
        labels, at = np.zeros(len(came_from), bool), good >= bad
        for i in range(len(came_from) - 1, -1, -1):
            labels[i] = at
            at = came_from[i][at]
        return labels

    @classmethod
    def fit(cls, passages: list[np.ndarray], labels: list[np.ndarray], steps: int = 300, rate: float = 0.3, decay: float = 1e-3) -> LineField:
        """Maximise the likelihood of the labels, all passages at once; ``decay`` keeps the weights small."""
        longest = max(map(len, passages))
        x = np.zeros((len(passages), longest, N_FEATURES))
        y = np.zeros((len(passages), longest), np.int64)
        inside = np.zeros((len(passages), longest), bool)
        for i, (passage, label) in enumerate(zip(passages, labels, strict=True)):
            x[i, : len(passage)], y[i, : len(passage)], inside[i, : len(passage)] = passage, label, True
        steps_inside = inside[:, 1:]
        seen = np.array([[np.sum(steps_inside & (y[:, :-1] == a) & (y[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
        theta, speed = np.zeros(N_FEATURES + 4), np.full(N_FEATURES + 4, 1e-8)
        total = inside.sum()
        for _ in range(steps):
            weights, changes = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
            score = np.stack([np.zeros(y.shape), x @ weights], axis=2)
            forward, backward = [score[:, 0]], [np.zeros((len(y), 2))]
            for t in range(1, longest):
                ahead = np.logaddexp.reduce(forward[-1][:, :, None] + changes, axis=1) + score[:, t]
                forward.append(np.where(inside[:, t, None], ahead, forward[-1]))
            for t in range(longest - 1, 0, -1):
                back = np.logaddexp.reduce(changes + (score[:, t] + backward[-1])[:, None, :], axis=2)
                backward.append(np.where(inside[:, t, None], back, backward[-1]))
            forward, backward = np.stack(forward, 1), np.stack(backward[::-1], 1)
            norm = np.logaddexp.reduce(forward[:, -1], axis=1)
            content = np.exp(forward[:, :, 1] + backward[:, :, 1] - norm[:, None]) * inside
            pairs = np.exp(forward[:, :-1, :, None] + changes + (score + backward)[:, 1:, None, :] - norm[:, None, None, None])
            gradient = np.concatenate((
                np.einsum("ij,ijk->k", (y - content) * inside, x), (seen - (pairs * steps_inside[:, :, None, None]).sum((0, 1))).ravel(),
            )) / total - decay * theta
            speed += gradient**2
            theta = theta + rate * gradient / np.sqrt(speed)
        return cls(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def fit_line_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   documents: int = FITTED_DOCUMENTS) -> LineField:
    """Fit the field to at most ``documents`` documents of each quality (column ``quality`` of ``labels``: 1 good, 0 bad)."""
    place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64(id_col), id_col)).alias("place")
    known = labels.where(f"quality IN (0, 1) AND {id_col} IS NOT NULL").groupBy(id_col).agg(F.min("quality").alias("quality"))
    known = known.select(id_col, "quality", place).where(F.col("place") <= documents).drop("place")

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([document_lines(text)[0].ravel() for text in each_text(column)], pa.list_(pa.float32()))

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("text")).join(F.broadcast(known), id_col).select("quality", features("text").alias("f"))
    passages: tuple[list, list] = ([], [])
    for row in rows.orderBy("quality", F.xxhash64("f")).collect():
        lines = np.array(row["f"], np.float64).reshape(-1, N_FEATURES)
        passages[row["quality"]].extend(lines[i : i + PASSAGE_LINES] for i in range(0, len(lines), PASSAGE_LINES))
    bad, good = passages
    if not bad or not good:
        return LineField()
    joined, marks = [], []
    for i in range(max(len(bad), len(good))):
        parts = [(good[i % len(good)], 1), (bad[i % len(bad)], 0)]
        parts = parts[:: 1 if i % 2 else -1]
        joined.append(np.concatenate([p for p, _ in parts]))
        marks.append(np.concatenate([np.full(len(p), label) for p, label in parts]))
    return LineField.fit(joined, marks)


def repeated_words(text: bytes, window: int = REPEAT_WINDOW) -> int:
    """How many of a text's words lie in a run of ``window`` words that occurs twice or more."""
    _, at, counts = np.unique(ngram_hashes(text, window), return_inverse=True, return_counts=True)
    edges = np.zeros(len(at) + window, np.int64)
    starts = np.flatnonzero(counts[at] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "content_share": pa.float64(), "kept": pa.bool_()}


def assess(text: bytes, field: LineField) -> tuple:
    """The values of FIELDS for one text."""
    features, counts, again = document_lines(text)
    n, repeats = int(counts.sum()), repeated_words(text)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    share = float(counts[field.decode(features)].sum() / n) if n else 0.0
    return (n, len(b"".join(text.split()).decode()), len(text) - len(text.translate(None, SYMBOLS)), again, repeats,
            failed, share, not failed and share >= MIN_CONTENT_SHARE)


def assess_quality(docs: DataFrame, field: LineField, text_col: str = "text", out_col: str = "quality_rules") -> DataFrame:
    """``docs`` with ``out_col``: counts of the basic rules, the share of words in content lines, and the verdict ``kept``."""

    @F.arrow_udf("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
                 " base_failed: boolean, content_share: double, kept: boolean>")
    def assessed(column: pa.Array) -> pa.Array:
        rows = [assess(text, field) for text in each_text(column)]
        columns = zip(*rows, strict=True) if rows else ((),) * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, FIELDS.values(), strict=True)], list(FIELDS))

    return docs.withColumn(out_col, assessed(F.col(text_col).cast("binary")))
