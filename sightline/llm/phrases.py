"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted by length. A phrase holds two shorter ones: its head (all but
the last word) and its tail (all but the first). The counts of each length are
merged with those of the length below, once in the order of heads and once in the
order of tails, which carries the counts of all beginnings and endings along, and
tells each shorter phrase how often its most frequent extension occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.words import LOWER, span_hashes, text_slices, word_spans
from sightline.session import materialise

_BUCKET_BYTES = 16 << 20
_FAN_BITS = 8  # buckets part in 2**8 at each pass
_PACKED = "lang string, length int, bucket long, phrases string, counts binary"
_BREAK = np.zeros(256, bool)
_BREAK[[*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True
_SEPARATOR = "\n"  # a break, so no phrase holds it


def slice_counts(langs: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                 longest: int) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray]]:
    """Count the phrases of a slice of texts: for each length, arrays of language codes, phrases and counts.

    ``langs`` has a small number for each text. Phrases stay within a piece of text between breaks and come
    in the order of their words. Length 0 counts all words.
    """
    starts, ends, first = word_spans(data, offsets, _APART)
    if not len(starts):
        return
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    lang, count = np.unique(langs[row], return_counts=True)
    yield 0, lang, pa.array([""] * len(lang), pa.large_string()), count

    piece = np.cumsum(_BREAK[data])[starts]
    goes_on = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    letters = LOWER[data[~_APART[data]]]
    borders = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(letters)).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    found, own, count = np.unique(
        langs[row] * len(order) + rank[words.indices.to_numpy()], return_inverse=True, return_counts=True)
    vocabulary, lang = words.dictionary.take(pa.array(order[found % len(order)])), found // len(order)
    yield 1, lang, vocabulary, count

    at, number, phrases = np.arange(len(own)), own, vocabulary
    for length in range(2, longest + 1):
        last = at + length - 1
        whole = last < len(own)
        whole[whole] = goes_on[last[whole] - 1]
        at, last = at[whole], last[whole]
        if not len(at):
            return
        found, number, count = np.unique(
            number[whole] * len(vocabulary) + own[last], return_inverse=True, return_counts=True)
        head, word = found // len(vocabulary), found % len(vocabulary)
        phrases = pc.binary_join_element_wise(
            phrases.take(pa.array(head)), vocabulary.take(pa.array(word)), pa.scalar(" ", pa.large_string()))
        yield length, lang[word], phrases, count


def _packed(langs: pa.Array, lang: np.ndarray, length: int, bucket: int, phrases: pa.Array, count: np.ndarray,
            step: int) -> pa.RecordBatch:
    """Pack counted phrases into one row for each language and part of ``bucket``, by the next bits of their hash."""
    _, borders, letters = phrases.buffers()
    borders = np.frombuffer(borders, np.int64)[: len(phrases) + 1]
    letters = np.frombuffer(letters, np.uint8) if letters is not None else np.zeros(0, np.uint8)
    hashes = span_hashes(letters[: borders[-1]], borders[:-1], borders[1:])
    fan = 1 << _FAN_BITS
    part = lang * fan + ((hashes >> np.uint64(step * _FAN_BITS)) & np.uint64(fan - 1)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    filled, starts = np.unique(part[order], return_index=True)
    runs = np.append(starts, len(order))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(runs, pa.int32()), phrases.take(pa.array(order))),
                            pa.scalar(_SEPARATOR, pa.large_string()))
    counts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(filled), [None, pa.py_buffer(runs * 8), pa.py_buffer(count[order].astype(np.int64))])
    return pa.RecordBatch.from_arrays([
        langs.take(pa.array(filled // fan)), pa.array(np.full(len(filled), length, np.int32)),
        pa.array(bucket * fan + filled % fan), joined.cast(pa.string()), counts.cast(pa.binary()),
    ], names=["lang", "length", "bucket", "phrases", "counts"])


def _merged(phrases: pa.Array, counts: list[bytes]) -> pa.Table:
    """Unpack rows of one bucket and add up the counts of equal phrases."""
    single = pc.split_pattern(phrases.cast(pa.large_string()), _SEPARATOR).flatten()
    return pa.table({"phrase": single, "n": np.frombuffer(b"".join(counts), np.int64)}).group_by("phrase").aggregate([("n", "sum")])


def _counter(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy().astype(np.int64)
            for row, data, offsets in text_slices(batch.column(1)):
                for length, lang, phrases, count in slice_counts(codes[row: row + len(offsets) - 1], data, offsets, longest):
                    yield _packed(langs.dictionary, lang, length, 0, phrases, count, 0)
    return run


def _splitter(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge rows of a bucket that stand together, a bounded part at a time, and split it further."""
    def split(key: tuple, phrases: list[str], counts: list[bytes]) -> pa.RecordBatch:
        sums = _merged(pa.array(phrases, pa.large_string()), counts).combine_chunks()
        return _packed(pa.array([key[0]]), np.zeros(len(sums), np.int64), key[1], key[2],
                       sums["phrase"].chunk(0), sums["n_sum"].to_numpy(), step)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, phrases, counts, size = None, [], [], 0
        for batch in batches:
            for *own, text, count in zip(*(c.to_pylist() for c in batch.columns)):
                if phrases and (own != key or size > _BUCKET_BYTES):
                    yield split(key, phrases, counts)
                    phrases, counts, size = [], [], 0
                key, size = own, size + len(text) + len(count)
                phrases.append(text)
                counts.append(count)
        if phrases:
            yield split(key, phrases, counts)
    return run


def _frequent(least: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lang, length, _ = (k.as_py() for k in key)
        sums = _merged(rows["phrases"].combine_chunks(), rows["counts"].to_pylist())
        if length:
            sums = sums.filter(pc.greater_equal(sums["n_sum"], least))
        return pa.table({"lang": pa.array([lang] * len(sums), pa.string()), "length": pa.array([length] * len(sums), pa.int32()),
                         "phrase": sums["phrase"].cast(pa.string()), "n": sums["n_sum"]})
    return run


def frequent_phrases(texts: DataFrame, longest: int, least: int, bucket_bytes: int = _BUCKET_BYTES) -> DataFrame:
    """All phrases of ``texts`` (lang, text) that occur at least ``least`` times: lang, length, phrase and n.

    A row of length 0 for each language counts all its words. Phrases are parted
    into 256 buckets, and each of those again until a bucket holds the phrases of
    about ``bucket_bytes`` of text. So a task's memory and the rows for each byte
    of text stay the same at any size.
    """
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    keys = ["lang", "length", "bucket"]
    packed, step = texts.mapInArrow(_counter(longest), _PACKED), 1
    while size >> (step * _FAN_BITS) > bucket_bytes:
        packed = packed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_splitter(step), _PACKED)
        step += 1
    return packed.groupBy(*keys).applyInArrow(_frequent(least), "lang string, length int, phrase string, n long")


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    million = F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", a * a * million, left * right)


def _with_parts(counted: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Merge phrases with their heads and tails: the counts of their beginnings and endings, and the weakest cut."""
    heads = shorter.select("lang", F.col("phrase").alias("head"), F.col("a").alias("head_a"), "lefts")
    tails = shorter.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("tail_a"), "rights")
    merged = (
        counted.select("lang", "phrase", F.col("n").alias("a"),
                       F.substring_index("phrase", " ", length - 1).alias("head"),
                       F.substring_index("phrase", " ", 1 - length).alias("tail"))
        .join(heads.hint("merge"), ["lang", "head"])
        .join(tails.hint("merge"), ["lang", "tail"])
        .select("lang", "phrase", "a", "head", "tail",
                F.concat("lefts", F.array("head_a")).alias("lefts"), F.concat(F.array("tail_a"), "rights").alias("rights")))
    cuts = [F.struct(association(F.col("a"), F.col("lefts")[i], F.col("rights")[i]).alias("score"), F.lit(i).alias("after"),
                     F.col("lefts")[i].alias("l"), F.col("rights")[i].alias("r")) for i in range(length - 1)]
    return merged.withColumn("cut", F.array_min(F.array(*cuts)))


def _not_covered(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Phrases without an extension by one word that has ``percent`` % of their occurrences; longer ones have fewer."""
    extended = (longer.select("lang", F.col("head").alias("phrase"), F.col("a").alias("most"))
                .union(longer.select("lang", "tail", "a")).groupBy("lang", "phrase").agg(F.max("most").alias("most")))
    return (phrases.join(extended.hint("merge"), ["lang", "phrase"], "left")
            .filter(F.col("most").isNull() | (100 * F.col("most") < percent * F.col("a"))))


def mine_phrases(documents: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language by the association of their parts.

    A-Z are lower-cased; phrases don't reach over ``. , ; : ! ?`` or line breaks;
    words are parted by spaces and tabs. Every occurrence counts, also overlapping
    ones. A phrase of a occurrences (at least ``least``) is cut in two where its
    score floor(1000000 * a * a / (l * r)) is lowest, with l and r the counts of
    the parts; the earliest of equal cuts serves. Phrases that lie in a longer one
    with at least ``covered_percent`` % of their occurrences are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score; equal scores are ranked by a, then by the phrase's bytes. A null
    language is ``und``; null and empty texts have no words; repeated rows count
    as often as they occur; other columns are ignored.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    # All parts of a frequent phrase are as frequent, so the rare ones can go.
    counts = materialise(frequent_phrases(texts, longest, least), "phrase_counts")

    shorter = counts.filter("length = 1").select(
        "lang", "phrase", F.col("n").alias("a"), *(F.array().cast("array<long>").alias(c) for c in ("lefts", "rights")))
    kept = []
    for length in range(2, longest + 1):
        phrases = materialise(_with_parts(counts.filter(F.col("length") == length), shorter, length), "phrase_parts")
        if length > 2:
            kept.append(_not_covered(shorter, phrases, covered_percent))
        shorter = phrases
    kept.append(shorter)

    scored = reduce(DataFrame.union, [rows.select("lang", "phrase", "a", "cut.*") for rows in kept])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = counts.filter("length = 0").select("lang", "n")
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
