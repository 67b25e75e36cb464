"""Near-duplicate texts by b-bit MinHash, confirmed on their full shingle sets.

Texts with the same set are one text from the start. The others meet in bands of
minima; the low bits of all minima, packed, then estimate how alike a candidate
pair is, and the full sets decide. Members of a band's bucket are first compared
with one of them, which settles most groups. Texts that buckets bring together,
but that are still in several components, are then compared in tiles: a tile
counts the shingles that its texts have in common and returns only the links that
join components, so no link is missed and no group is expanded into its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import spanning
from sightline.llm.words import mix, text_slices, word_hashes
from sightline.operators.components import components
from sightline.session import materialise

ROWS = 4
BANDS = 24
LOW_BITS = 2
# Six deviations of the estimate below the limit of 0.8.
LEAST_ESTIMATE = 0.5
TILE_TEXTS = 1000
TILE_SHINGLES = 1_000_000
MOST_BITS = 1 << 26
_FREQUENT = 16

_MULTIPLIERS = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)
_PRINTS = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, low_bits array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``size``-word shingles; shorter texts are one shingle."""
    words, first = word_hashes(data, offsets)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        runs += words[i: i + len(runs)] * _PLACES[i]
    runs = mix(runs)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(runs[start: end - size + 1])
        elif end > start:
            yield mix((words[start:end] * _PLACES[: end - start]).sum(keepdims=True) + np.uint64(end - start))
        else:
            yield runs[:0]


def _signature(shingles: np.ndarray) -> tuple[list[int], list[int]]:
    """Band keys, and the low bits of all minima as one row of 64-bit words for each bit."""
    minima = np.full(ROWS * BANDS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(minima, (shingles[start: start + 4096, None] * _MULTIPLIERS).min(axis=0), out=minima)
    bands = mix((mix(minima).reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    planes = [np.packbits((minima >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little") for b in range(LOW_BITS)]
    padded = np.zeros((LOW_BITS, -(-len(minima) // 64) * 8), np.uint8)
    padded[:, : len(planes[0])] = planes
    return bands.view(np.int64).tolist(), padded.view(np.int64).ravel().tolist()


def _printer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                rows = []
                for doc_id, shingles in zip(batch.column(0).slice(row).to_pylist(), shingle_sets(data, offsets, size)):
                    keys = np.array([shingles.sum(), mix(shingles ^ _PLACES[0]).sum()], np.uint64).view(np.int64).tolist()
                    rows.append((doc_id, len(shingles), *keys, *(_signature(shingles) if len(shingles) else ([], []))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2)],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "low_bits"])
    return run


def _set_reader(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found = [s.view(np.int64) for s in shingle_sets(data, offsets, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), pa.array(found, pa.list_(pa.int64())),
                     *(c.slice(row, len(found)) for c in batch.columns[2:])],
                    names=["doc_id", "shingles", *batch.schema.names[2:]])
    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Frequent shingles go through a matrix product, the others pair by pair.
    frequent = np.flatnonzero(count > _FREQUENT)
    place = np.full(len(count), -1)
    place[frequent] = np.arange(len(frequent))
    for start in range(0, len(frequent), 2048):
        own = (place[column] >= start) & (place[column] < start + 2048)
        marks = np.zeros((len(sets), 2048), np.float32)
        marks[row[own], place[column[own]] - start] = 1
        common += marks @ marks.T
    order = np.argsort(column, kind="stable")
    order = order[(count[column[order]] > 1) & (count[column[order]] <= _FREQUENT)]
    row, column = row[order], column[order]
    for step in range(1, _FREQUENT):
        same = np.flatnonzero(column[step:] == column[:-step])
        if not len(same):
            break
        found = np.bincount(row[same] * len(sets) + row[same + step], minlength=common.size).reshape(common.shape)
        common += found + found.T
    np.fill_diagonal(common, sizes)
    return common


def _tile_comparer(percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = rows["doc_id"].to_numpy(), rows["shingles"].map(len).to_numpy()
        common = common_shingles(rows["shingles"].tolist())
        linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
        a, b = np.nonzero(np.triu(linked, 1))
        root = spanning(a, b, len(ids))
        joined = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[root[joined]], "b": ids[joined]})
    return run


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for low bits that agree by chance."""
    words = -(-ROWS * BANDS // 64)
    differ = sum(F.bit_count(_any_bit(a, b, w, words)) for w in range(words))
    agree = 1 - differ / (ROWS * BANDS)
    by_chance = 0.5 ** LOW_BITS
    return (agree - by_chance) / (1 - by_chance)


def _any_bit(a: Column, b: Column, word: int, words: int) -> Column:
    """Set bits where any of the low bits of two signatures differ."""
    found = a[word].bitwiseXOR(b[word])
    for plane in range(1, LOW_BITS):
        found = found.bitwiseOR(a[plane * words + word].bitwiseXOR(b[plane * words + word]))
    return found


def texts_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``ids``, and a few others, without a shuffle of texts.

    A bitmap of hashed ids with 16 or more bits for each, up to ``MOST_BITS`` in all,
    goes to every task; beyond that size it lets more of the others through. Only
    ids pass through Python.
    """
    bits = 1 << min(max(16 * ids.count(), 64).bit_length(), MOST_BITS.bit_length() - 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = ids.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, CAST(pmod(xxhash64(doc_id), 64L) AS INT))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(bits >> 6, np.int64)
    table[found["word"]] = found["bits"]
    shared = texts.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def present(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return texts.filter(present(place))


def _confirmed(pairs: DataFrame, prints: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` % alike."""
    bits = prints.select("doc_id", "low_bits", "n_shingles")
    likely = materialise(
        pairs.join(bits.select(F.col("doc_id").alias("a"), F.col("low_bits").alias("x"), F.col("n_shingles").alias("n")), "a")
        .join(bits.select(F.col("doc_id").alias("b"), F.col("low_bits").alias("y"), F.col("n_shingles").alias("m")), "b")
        .filter((estimate(F.col("x"), F.col("y")) >= LEAST_ESTIMATE)
                & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
        .select("a", "b"), "near_text_pairs")
    wanted = materialise(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near_text_wanted")
    sets = materialise(texts_among(texts, wanted).join(wanted, "doc_id", "left_semi").mapInArrow(
        _set_reader(size), "doc_id long, shingles array<long>"), "near_text_sets")
    common = F.size(F.array_intersect("p", "q"))
    return (likely.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("q")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("p")), "a")
            .filter(100 * common >= percent * (F.size("p") + F.size("q") - common))
            .select("a", "b"))


def near_duplicate_texts(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of word shingles are at least ``percent`` % alike, directly or over others.

    Returns for each row doc_id, n_shingles (size of its set), component_id (the
    least doc_id that links reach, itself included) and kept (whether that is its
    own). Words are parted by ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; null texts and those without words
    have an empty set and link with nothing. Repeated doc_ids should not occur; if
    they do, their rows share one component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialise(texts.mapInArrow(_printer(shingle_words), _PRINTS), "near_text_prints")
    filled = prints.filter("n_shingles > 0")
    # One text stands for all with the same set.
    same = (filled.groupBy("key_a", "key_b", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.min_by(F.struct("bands", "low_bits"), "doc_id").alias("signature")))
    distinct = materialise(same.select(
        F.col("first").alias("doc_id"), "n_shingles", "key_a", "key_b", "signature.*"), "near_text_distinct")
    buckets = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = materialise(buckets.join(
        buckets.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).filter("n > 1"), "band")
        .select("band", "lead", "doc_id"), "near_text_buckets")
    tested = shared.filter("lead != doc_id").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialise(_confirmed(tested, distinct, texts, shingle_words, percent), "near_text_links")
    groups = components(links)

    near = components(tested).withColumnRenamed("component", "cluster")
    labelled = materialise(
        near.join(groups, "node", "left").select("cluster", F.col("node").alias("doc_id"), F.coalesce("component", "node").alias("part"))
        .join(distinct.select("doc_id", "n_shingles"), "doc_id"), "near_text_clusters")
    # A cluster of two was settled by its one comparison.
    open_clusters = (labelled.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("part").alias("least"), F.max("part").alias("most"))
        .filter("n > 2 AND least != most")
        .select("cluster", F.greatest(F.ceil(F.col("n") / TILE_TEXTS), F.ceil(F.col("size") / TILE_SHINGLES)).cast("int").alias("tiles")))
    members = materialise(labelled.join(open_clusters, "cluster").select(
        "doc_id", "cluster", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int").alias("tile"), "tiles"), "near_text_members")
    sets = texts_among(texts, members).join(members, "doc_id").select(
        "doc_id", "text", "cluster", "tile", "tiles").mapInArrow(
        _set_reader(shingle_words), "doc_id long, shingles array<long>, cluster long, tile int, tiles int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
        F.least(t, F.col("tile")).alias("first"), F.greatest(t, F.col("tile")).alias("second")))
    more = materialise(
        sets.withColumn("pair", F.explode(meetings)).select("cluster", "pair.*", "tile", "doc_id", "shingles")
        .groupBy("cluster", "first", "second").applyInPandas(_tile_comparer(percent), "a long, b long"), "near_text_links")
    if not more.isEmpty():
        groups = components(links.union(more))

    of_set = distinct.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key_a", "key_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    found = filled.select("doc_id", "n_shingles", "key_a", "key_b").join(of_set, ["key_a", "key_b", "n_shingles"]).select(
        "doc_id", "n_shingles", "component_id")
    alone = prints.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
