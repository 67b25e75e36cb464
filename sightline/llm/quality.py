"""Score text quality with histogram gradient-boosted trees over document statistics.

The trees are grown in numpy on binned statistics of a bounded sample of labelled
texts, and kept as flat arrays: complete binary trees whose node i has the
children 2i + 1 and 2i + 2, so all documents step down a level at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import SPACE, span_hashes, text_slices, word_spans

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
HOLD_OUT = (5, 0)

_UPPER, _LOWER, _DIGIT, _SIGN, _HIGH = range(1, 6)
_KINDS = np.zeros(256, np.uint8)
for _byte in range(33, 256):
    _character = chr(_byte)
    _KINDS[_byte] = (_HIGH if _byte > 127 else _UPPER if _character.isupper() else _LOWER if _character.islower()
                     else _DIGIT if _character.isdigit() else _SIGN)
STATISTICS = (
    "bytes", "words", "lines", "upper", "lower", "digit", "sign", "high", "blank", "word_length", "distinct_words",
    "distinct_pairs", "repeated_word", "signed_words", "lone_signs", "short_words", "long_words", "capital_words",
    "full_stops", "commas",
)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a slice; shares of an empty text are 0."""
    n = len(offsets) - 1
    size = np.diff(offsets)

    def per_row(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    row = np.repeat(np.arange(n), words)
    length = ends - starts

    def words_where(marks: np.ndarray) -> np.ndarray:
        return np.bincount(row, marks, n)

    def distinct(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, rows))
        keys, rows = keys[order], rows[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        return np.bincount(rows[new], minlength=n)

    kinds = _KINDS[data]
    hashes = span_hashes(data, starts, ends)
    next_to = row[1:] == row[:-1]
    ends_with = kinds[ends - 1]
    starts_with = kinds[starts]
    some_words, some_bytes = np.maximum(words, 1), np.maximum(size, 1)
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    return np.column_stack([
        np.log1p(size), np.log1p(words), per_row(data == 10) / some_words,
        *(per_row(kinds == k) / some_bytes for k in (_UPPER, _LOWER, _DIGIT, _SIGN, _HIGH)),
        per_row(SPACE[data]) / some_bytes,
        words_where(length) / some_words, distinct(hashes, row) / some_words,
        distinct(pairs[next_to], row[1:][next_to]) / np.maximum(words - 1, 1),
        np.bincount(row[1:], next_to & (hashes[1:] == hashes[:-1]), n) / some_words,
        words_where(ends_with == _SIGN) / some_words, words_where((length == 1) & (starts_with == _SIGN)) / some_words,
        words_where(length <= 2) / some_words, words_where(length >= 12) / some_words,
        words_where(starts_with == _UPPER) / some_words,
        per_row(data == ord(".")) / some_words, per_row(data == ord(",")) / some_words,
    ]).astype(np.float32)


@dataclass
class BoostedTrees:
    """A fitted ensemble: bin edges of each statistic, and one row of nodes for each tree."""

    edges: list[np.ndarray]
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    depth: int
    base: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)]).astype(np.uint8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        binned, total, every = self.bins(rows), np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, values in zip(self.features, self.cuts, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[every, features[node]] > cuts[node])
            total += values[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least_weight: float = 2.0, shrink: float = 1.0) -> BoostedTrees:
    """Boost trees on the log loss; each split is the best cut in the histograms of gradients.

    Without labels, or with one kind only, the score is nearly constant.
    """
    n, width = rows.shape
    mean = (labels.sum() + 0.5) / (n + 1)
    inner = 2 ** depth - 1
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
             for i in range(width)]
    model = BoostedTrees(edges, np.zeros((trees, inner), np.int64), np.full((trees, inner), 255, np.uint8),
                         np.zeros((trees, inner + 1)), depth, float(np.log(mean / (1 - mean))))
    if not n:
        return model
    binned = model.bins(rows).astype(np.int64)
    total = np.full(n, model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            best = np.full(nodes, 1e-6)
            for feature in range(width):
                cell = (node - first) * bins + binned[:, feature]
                g = np.bincount(cell, gradient, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                h = np.bincount(cell, weight, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + shrink) + right_g ** 2 / (right_h + shrink) - g[:, -1:] ** 2 / (h[:, -1:] + shrink)
                gain[(h < least_weight) | (right_h < least_weight)] = 0
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(nodes), cut] > best)
                best[better] = gain[better, cut[better]]
                model.features[tree, first + better], model.cuts[tree, first + better] = feature, cut[better]
            node = 2 * node + 1 + (binned[np.arange(n), model.features[tree, node]] > model.cuts[tree, node])
        leaf = node - inner
        model.values[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + shrink)
        total += model.values[tree][leaf]
    return model


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % parts == part


def known_labels(labels: DataFrame, label: str, hold_out: tuple[int, int]) -> DataFrame:
    """doc_id and label (0 or 1) of every document that may be learned from."""
    return (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
            .filter(F.col("label").isin(0, 1) & ~held_out(*hold_out))
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, hold_out: tuple[int, int], rows: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most ``rows`` documents that may be learned from, picked by a hash of their id."""
    known = known_labels(labels, label, hold_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")


def _sample_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            found = statistics(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(found)), batch.column(2).slice(row, len(found)),
                 pa.array(list(found), pa.list_(pa.float32()))], names=["doc_id", "label", "statistics"])


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                hold_out: tuple[int, int] = HOLD_OUT) -> BoostedTrees:
    """Fit the trees on the statistics of at most ``sample_rows`` labelled documents, whatever the corpus' size."""
    sample = labelled_sample(documents, labels, "quality", hold_out, sample_rows)
    found: pd.DataFrame = sample.select("doc_id", "text", "label").mapInArrow(
        _sample_statistics, "doc_id long, label int, statistics array<float>").toPandas().sort_values("doc_id")
    rows = np.array(found["statistics"].tolist(), np.float32).reshape(len(found), len(STATISTICS))
    return fit_trees(rows, found["label"].to_numpy(float))


def text_scores(score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A job that appends ``score`` to all columns of its rows; the first column must be the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                own = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[1:], pa.array(score(data, offsets), pa.float64())], names=[*batch.schema.names[1:], "score"])
    return run


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                  hold_out: tuple[int, int] = HOLD_OUT, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score from 0 to 1, and predicted (1 from ``threshold``).

    Only the text is scored. Null texts count as empty and get a score too; ids
    without a label, and labels that are null or neither 0 nor 1, are not learned
    from; repeated rows give repeated results; other columns are ignored.
    """
    model = fit_quality(documents, labels, sample_rows, hold_out)
    rows = documents.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    scored = rows.mapInArrow(text_scores(lambda data, offsets: model.score(statistics(data, offsets))),
                             "doc_id long, score double")
    return scored.select("doc_id", held_out(*hold_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
