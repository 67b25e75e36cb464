"""Score toxicity with a small convolutional text classifier trained in numpy.

Every word has the sum of hashed embeddings: two of the word itself, so that two
words are alike only if both of their hashes meet, and two of its beginnings, so
that unseen forms of a known stem are recognised. Filters over one, two and three
words are pooled to their greatest response in the text, wherever it stands.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.quality import held_out, known_labels, text_scores
from sightline.llm.words import LOWER_CODES, span_hashes, text_slices, word_spans
from sightline.session import materialise

PART_ROWS = 12_000  # labelled texts that learn together between two averages
THRESHOLD = 0.7
HOLD_OUT = (3, 1)
BITS = 16
WIDTHS = (1, 2, 3)
BEGINNINGS = (4, 6)  # in bytes
TABLES = 2 + len(BEGINNINGS)
_PAD = max(WIDTHS) - 1
# Words are runs of ASCII letters and of bytes above ASCII; signs glued to a word don't hide it.
_APART = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each word in every table, and each row's first word; every row ends with blank words."""
    starts, ends, first = word_spans(data, offsets, _APART)
    stops = np.concatenate([ends, *(np.minimum(ends, starts + n) for n in BEGINNINGS)])
    hashes = span_hashes(data, np.tile(starts, TABLES - 1), stops, LOWER_CODES).reshape(TABLES - 1, -1)
    codes = np.vstack([hashes[:1] >> np.uint64(32), hashes]).T & np.uint64((1 << BITS) - 1)
    codes = np.maximum(codes.astype(np.uint16), 1)  # bucket 0 is the blank word
    rows = np.arange(len(offsets))
    return np.insert(codes, np.repeat(first[1:], _PAD), 0, axis=0), first + _PAD * rows


@dataclass
class TextNetwork:
    """Embeddings, filters and output weights; ``filters`` has one row of weights per word in reach."""

    embeddings: np.ndarray  # tables x buckets x dimensions
    filters: list[np.ndarray]  # per width: width x dimensions x filters
    bias: np.ndarray  # widths x filters
    output: np.ndarray
    constant: float

    @classmethod
    def start(cls, seed: int, dimensions: int = 16, filters: int = 8) -> TextNetwork:
        random = np.random.default_rng(seed)
        embeddings = random.normal(0, 0.1, (TABLES, 1 << BITS, dimensions)).astype(np.float32)
        embeddings[:, 0] = 0
        return cls(embeddings, [random.normal(0, 0.4, (w, dimensions, filters)).astype(np.float32) for w in WIDTHS],
                   np.zeros((len(WIDTHS), filters), np.float32),
                   random.normal(0, 0.4, len(WIDTHS) * filters).astype(np.float32), -1.0)

    def copy(self) -> TextNetwork:
        return TextNetwork(self.embeddings.copy(), [f.copy() for f in self.filters], self.bias.copy(), self.output.copy(), self.constant)

    def dense_rows(self) -> np.ndarray:
        """All weights but the embeddings, in rows of an embedding's length."""
        flat = np.concatenate([*(f.ravel() for f in self.filters), self.bias.ravel(), self.output, [self.constant]])
        width = self.embeddings.shape[2]
        return np.append(flat, np.zeros(-len(flat) % width)).reshape(-1, width)

    def set_dense(self, rows: np.ndarray) -> None:
        """Take the weights from :meth:`dense_rows`."""
        flat, at = rows.ravel(), 0
        for weights in (*self.filters, self.bias, self.output):
            weights[...] = flat[at: at + weights.size].reshape(weights.shape)
            at += weights.size
        self.constant = float(flat[at])

    def responses(self, words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Response of every filter of each width from each word on, within the rows that end before ``ends``."""
        closing = np.concatenate([ends - i for i in range(1, _PAD + 1)])
        found = []
        for filters, bias in zip(self.filters, self.bias, strict=True):
            response = words @ filters[0] + bias
            for j in range(1, len(filters)):
                response[:-j] += words[j:] @ filters[j]
            response[closing] = bias  # only blanks follow a row's closing blanks, not the next row's words
            found.append(response)
        return found

    def embed(self, codes: np.ndarray) -> np.ndarray:
        return sum(table[codes[:, i]] for i, table in enumerate(self.embeddings))

    def score(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        responses = self.responses(self.embed(codes), first[1:])
        pooled = np.hstack([np.maximum.reduceat(r, first[:-1], axis=0) for r in responses])
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.output + self.constant).astype(float)))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket of each table, the texts and the texts of label 1 that have a word in it."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(0)):
            codes, first = word_codes(data, offsets)
            labels = batch.column(1).slice(row, len(offsets) - 1).to_numpy()
            texts = np.repeat(np.arange(len(labels)), np.diff(first))
            for table in range(TABLES):
                seen = np.unique((texts << BITS) | codes[:, table])
                bucket, at = np.unique(seen & ((1 << BITS) - 1), return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(bucket), table, np.int32)), pa.array(bucket.astype(np.int32)), pa.array(np.bincount(at)),
                    pa.array(np.bincount(at, labels[seen >> BITS]).astype(np.int64))], names=["table", "bucket", "texts", "ones"])


def telling_buckets(known: DataFrame, deviations: float = 4.0) -> np.ndarray:
    """Which buckets of each table are in labelled texts (text, label) far more or far less often than chance.

    The others keep a zero embedding: with few labels the network would learn
    texts by heart from words that occur once. With many labels even the most
    common words differ from chance, so the difference must also be a large one.
    """
    total = known.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
    found = np.zeros((TABLES, 1 << BITS), bool)
    if total.n:
        chance = F.col("texts") * total.rate
        telling = (
            known.select("text", "label").mapInArrow(_bucket_counts, "table int, bucket int, texts long, ones long")
            .groupBy("table", "bucket").agg(F.sum("texts").alias("texts"), F.sum("ones").alias("ones"))
            .filter((F.col("bucket") > 0) & (F.abs(F.col("ones") - chance) > F.greatest(
                deviations * F.sqrt(chance * (1 - total.rate)) + 1, chance * (1 - total.rate) / 2)))
            .select("table", "bucket").toPandas())
        found[telling["table"], telling["bucket"]] = True
    return found


class Training:
    """Adam on the log loss for one part of the texts. Only the words that a filter pooled pass a gradient on."""

    def __init__(self, model: TextNetwork, telling: np.ndarray):
        self.model, self.telling, self.step = model, telling, 0
        self.met = np.zeros_like(telling)
        self.dense = [*model.filters, model.bias, model.output]
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (*self.dense, model.embeddings)]
        self.constant = [0.0, 0.0]

    def learn(self, codes: np.ndarray, first: np.ndarray, labels: np.ndarray, order: np.ndarray, pace: float,
              batch: int = 48) -> None:
        """Go once through the texts in the given order."""
        model, constant = self.model, self.constant
        for at in range(0, len(order), batch):
            rows = order[at: at + batch]
            sizes = first[rows + 1] - first[rows]
            own = codes[np.concatenate([np.arange(first[r], first[r + 1]) for r in rows])]
            starts = np.cumsum(sizes) - sizes
            words = model.embed(own)
            responses = model.responses(words, starts + sizes)
            tops = [np.maximum.reduceat(r, starts, axis=0) for r in responses]
            pooled = np.maximum(np.hstack(tops), 0)
            error = (1 / (1 + np.exp(-(pooled @ model.output + model.constant))) - labels[rows]).astype(np.float32) / len(rows)
            back = np.outer(error, model.output) * (pooled > 0)
            slopes, bias_slope = [], np.zeros_like(model.bias)
            touched, passed = [], []
            for i, (filters, response, top) in enumerate(zip(model.filters, responses, tops, strict=True)):
                count = filters.shape[2]
                bias_slope[i] = back[:, i * count: (i + 1) * count].sum(axis=0)
                # Words without an embedding leave the bias alone, and tie with each other.
                word, column = np.nonzero((response == np.repeat(top, sizes, axis=0)) & (response != model.bias[i]))
                row = np.searchsorted(starts, word, "right") - 1
                slope = back[row, i * count + column]
                active = slope != 0
                word, column, slope = word[active], column[active], slope[active]
                filter_slope = np.zeros_like(filters)
                for j in range(len(filters)):
                    reached = np.minimum(word + j, len(own) - 1)
                    np.add.at(filter_slope[j].T, column, slope[:, None] * words[reached])
                    touched.append(reached)
                    passed.append(slope[:, None] * filters[j].T[column])
                slopes.append(filter_slope)
            self.step += 1
            decay = np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
            for parameter, slope, (mean, square) in zip(
                    self.dense, [*slopes, bias_slope, error @ pooled], self.moments, strict=False):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                parameter -= pace * decay * mean / (np.sqrt(square) + 1e-8)
            slope = float(error.sum())
            constant[:] = 0.9 * constant[0] + 0.1 * slope, 0.999 * constant[1] + 0.001 * slope ** 2
            model.constant -= pace * decay * constant[0] / (constant[1] ** 0.5 + 1e-8)
            word, passed_on = np.concatenate(touched), np.concatenate(passed)
            for table in range(TABLES):
                bucket, inverse = np.unique(own[word, table], return_inverse=True)
                slope = np.zeros((len(bucket), words.shape[1]), np.float32)
                np.add.at(slope, inverse, passed_on)
                slope[~self.telling[table, bucket]] = 0
                self.met[table, bucket] = True
                mean, square = (m[table] for m in self.moments[-1])
                mean[bucket] += 0.1 * (slope - mean[bucket])
                square[bucket] += 0.001 * (slope ** 2 - square[bucket])
                model.embeddings[table][bucket] -= pace * decay * mean[bucket] / (np.sqrt(square[bucket]) + 1e-8)


def _code_rows(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all words of a batch, and each row's first word."""
    own = [np.frombuffer(c, np.uint16).reshape(-1, TABLES) for c in packed.to_pylist()]
    return np.concatenate(own), np.append(0, np.cumsum([len(c) for c in own])).astype(np.int64)


def _learn_part(shared: Broadcast, pace: float, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Learn from the texts of one part, then give the weights that changed, in rows of an embedding's length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, telling = shared.value
        training, random = Training(model.copy(), telling), np.random.default_rng(seed)
        for batch in batches:
            if batch.num_rows:
                codes, first = _code_rows(batch.column("codes"))
                training.learn(codes, first, batch.column("label").to_numpy().astype(float), random.permutation(batch.num_rows), pace)
        if training.step:
            place = np.flatnonzero(training.met & telling)
            dense = training.model.dense_rows()
            rows = np.vstack([training.model.embeddings.reshape(-1, dense.shape[1])[place], dense])
            place = np.append(place, telling.size + np.arange(len(dense)))
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), *(pa.array(c.astype(np.float32)) for c in rows.T)],
                                             names=["place", *(f"w{i}" for i in range(rows.shape[1]))])
    return run


def fit_network(texts: DataFrame, telling: np.ndarray, epochs: int = 5, rate: float = 0.01, seed: int = 5) -> TextNetwork:
    """Train on all ``texts`` (label, codes): every partition learns by itself, and after each pass their weights are averaged.

    A word's embedding is averaged over the partitions that learned about the word.
    """
    model = TextNetwork.start(seed)
    model.embeddings[~telling] = 0
    columns = [f"w{i}" for i in range(model.embeddings.shape[2])]
    for epoch in range(epochs):
        shared = texts.sparkSession.sparkContext.broadcast((model, telling))
        found = (texts.select("label", "codes")
                 .mapInArrow(_learn_part(shared, rate * (1 - epoch / epochs), seed + epoch),
                             "place int, " + ", ".join(f"{c} float" for c in columns))
                 .groupBy("place").agg(*(F.avg(c).alias(c) for c in columns)).toPandas().sort_values("place"))
        shared.unpersist()
        if found.empty:
            break
        place, rows = found["place"].to_numpy(), found[columns].to_numpy(np.float32)
        words = place < telling.size
        model.embeddings.reshape(-1, len(columns))[place[words]] = rows[words]
        model.set_dense(rows[~words])
    return model


def language_thresholds(scored: DataFrame) -> dict[str, float]:
    """For each language the threshold that tells most of its rows (lang, label, score) right; among equals that nearest the default."""
    grid = np.round(np.arange(0.3, 0.96, 0.05), 2)
    right = [F.count_if((F.col("score") >= float(t)) == (F.col("label") == 1)) for t in grid]
    found = {}
    for language, counts in scored.filter("lang is not null").groupBy("lang").agg(F.array(*right)).orderBy("lang").collect():
        best = grid[np.array(counts) == max(counts)]
        found[language] = float(best[np.abs(best - THRESHOLD).argmin()])
    return found


def telling_words(codes: np.ndarray, first: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the words in a telling bucket and those that share a window with one; the others can't move a response.

    Enough words stay between two telling ones that no new window holds both.
    """
    near = np.any([own[codes[:, i]] for i, own in enumerate(telling)], axis=0)
    kept = near.copy()
    for i in range(1, _PAD + 1):
        kept[i:] |= near[:-i]
        kept[:-i] |= near[i:]
        kept[first[1:] - i] = True  # the closing blanks
    return codes[kept], np.append(0, np.cumsum(kept))[first]


def _text_codes(telling: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                codes, first = telling_words(*word_codes(data, offsets), telling)
                packed = [codes[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(packed)) for i in (0, 2, 3)] + [pa.array(packed, pa.binary())],
                    names=["doc_id", "label", "lang", "codes"])
    return run


def _code_scores(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                own = batch.slice(row, 256)
                yield pa.RecordBatch.from_arrays([own.column("lang"), own.column("label"), pa.array(
                    shared.value.score(*_code_rows(own.column("codes"))))], names=["lang", "label", "score"])
    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 hold_out: tuple[int, int] = HOLD_OUT) -> tuple[TextNetwork, dict[str, float]]:
    """Train on all labelled documents that aren't held out; returns the network and the thresholds by language."""
    # Labels grow with the documents, so they are merged, not sent whole to every task.
    texts = materialise(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                         F.col("lang").cast("string").alias("lang"))
        .filter(~held_out(*hold_out)).join(known_labels(labels, "toxic", hold_out).hint("merge"), "doc_id")
        .select("doc_id", "text", "label", "lang"), "toxicity_texts")
    telling = telling_buckets(texts)
    parts = max(1, math.ceil(texts.count() / PART_ROWS))
    # Every pass reads the same parts in the same order.
    codes = (texts.mapInArrow(_text_codes(telling), "doc_id long, label int, lang string, codes binary")
             .repartition(parts).sortWithinPartitions("doc_id").persist(StorageLevel.DISK_ONLY))
    model = fit_network(codes, telling)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    thresholds = language_thresholds(codes.mapInArrow(_code_scores(shared), "lang string, label int, score double"))
    codes.unpersist()
    return model, thresholds


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   hold_out: tuple[int, int] = HOLD_OUT) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score from 0 to 1, predicted and flagged.

    ``predicted`` is 1 from ``threshold``; ``flagged`` applies the threshold that
    was calibrated for the document's language, or ``threshold`` where there is
    none. Only the text is scored. Null and empty texts get the score of a text
    without words; ids without a label, and labels that are null or neither 0 nor
    1, are not learned from; repeated rows give repeated results.
    """
    model, thresholds = fit_toxicity(documents, labels, hold_out)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("lang").cast("string").alias("lang"))
    scored = rows.mapInArrow(text_scores(lambda data, offsets: shared.value.score(*word_codes(data, offsets))),
                             "doc_id long, lang string, score double")
    least = F.lit(threshold)
    for language, own in thresholds.items():
        least = F.when(F.col("lang") == language, own).otherwise(least)
    return scored.select(
        "doc_id", held_out(*hold_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), (F.col("score") >= least).cast("int").alias("flagged"))
