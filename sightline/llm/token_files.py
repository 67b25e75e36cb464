"""Token ids in files of fixed-width integers, packed to the bits the vocabulary needs.

A token table is a Parquet table with one row per block of whole documents:
``shard`` (blocks of one writing task, in order), ``first_id`` (ids before the
block in its shard), ``doc_ids``, ``offsets`` (where each document's ids start
in the block, and the end) and ``payload``. Id i of a block stands at bit
i * width of the payload, so any span of ids is read without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.byte_bpe import ship_file
from sightline.llm.words import LOWER_CODES, IdStore, span_hashes, text_slices, word_spans
from sightline.session import materialise

BLOCK_IDS = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[0x20] = True
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_ASCII_SIGN = np.array([0x20 < b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
_JOINED_WORDS = 4096
_BLOCKS = "shard int, first_id long, doc_ids array<long>, offsets array<long>, width int, payload binary"


def width_of(vocabulary_size: int) -> int:
    """The least number of bits that holds every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive little-endian bit fields; eight ids fill ``width`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[: (len(ids) * width + 7) // 8]


def unpack(payload: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a payload; touches only the bytes that hold them."""
    first = start // 8
    groups = -(-end // 8) - first
    raw = np.zeros(groups * width, np.uint8)
    part = np.frombuffer(payload, np.uint8)[first * width: (first + groups) * width]
    raw[: len(part)] = part
    raw = raw.reshape(groups, width)
    ids = np.empty((groups, 8), np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = np.zeros(groups, np.uint64)
        for k in range((shift + width + 7) // 8):
            value |= raw[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        ids[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return ids.ravel()[start - 8 * first: end - 8 * first]


class WordEncoder:
    """Encodes texts with a tokenizer file that lower-cases and whose pieces never hold white space.

    Texts are cut at spaces and between an ASCII letter and a sign other than the
    apostrophe, where no piece of this tokenizer goes on. The library encodes each
    distinct part once and its ids are reused.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)).encode() or b"(?!)", re.IGNORECASE)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>")
                                    for i in range(self.vocabulary_size)])
        self._store = IdStore()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice in turn, and where each row's ids start and end."""
        starts, ends, _ = word_spans(data, offsets, _SPACE)
        cuts = np.flatnonzero(_ASCII_LETTER[data[:-1]] & _ASCII_SIGN[data[1:]]) + 1
        cuts = cuts[~np.isin(cuts, offsets)]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        keys, first, inverse = np.unique(
            span_hashes(data, starts, ends, LOWER_CODES), return_index=True, return_inverse=True)
        new = self._store.missing(keys)
        if new.any():
            self._encode_parts(data.tobytes(), keys[new], starts[first[new]], ends[first[new]])
        ids, sizes = self._store.ids_of(keys, inverse)
        return self._with_special_tokens(
            data.tobytes(), offsets, ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)])

    def _with_special_tokens(self, raw: bytes, offsets: np.ndarray, ids: np.ndarray,
                             ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Let the library encode texts that spell out a special token as a whole, since it has one id of its own."""
        places = np.array([m.start() for m in self._special.finditer(raw)], np.int64)
        if not len(places):
            return ids, ends
        rows = [ids[a:b] for a, b in zip(ends, ends[1:])]
        self._tokenizer.encode_special_tokens = False
        for row in np.unique(np.searchsorted(offsets, places, "right") - 1).tolist():
            text = raw[offsets[row]: offsets[row + 1]].decode("utf-8")
            rows[row] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ids.dtype)
        self._tokenizer.encode_special_tokens = True
        return np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows]))

    def _encode_parts(self, raw: bytes, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new parts and store their ids; parts of letters only are one piece each and go in one text."""
        parts = [raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        letters = np.fromiter(map(str.isalpha, parts), bool, len(parts))
        words = np.flatnonzero(letters)
        for at in (words[i: i + _JOINED_WORDS] for i in range(0, len(words), _JOINED_WORDS)):
            ids = np.array(self._tokenizer.encode(" ".join([parts[i] for i in at]), add_special_tokens=False).ids)
            sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            if len(sizes) == len(at):
                self._store.add(keys[at], sizes, ids)
            else:  # a letter that the library's Unicode tables don't know
                letters[at] = False
        rest = np.flatnonzero(~letters)
        found = [e.ids for e in self._tokenizer.encode_batch_fast([parts[i] for i in rest], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._store.add(keys[rest], sizes, np.fromiter((i for ids in found for i in ids), np.int64, int(sizes.sum())))


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(file_name))


def _block_writer(file_name: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = _encoder(file_name), TaskContext.get().partitionId(), 0
        width = width_of(max(encoder.vocabulary_size, end_id + 1))
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids, ends = encoder.encode(data, offsets)
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                doc_ids = batch.column(0).slice(row, len(ends) - 1).to_numpy(zero_copy_only=False)
                start = 0
                while start < len(doc_ids):
                    end = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_IDS, "right")) - 1)
                    block = ids[ends[start]: ends[end]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([shard], pa.int32()), pa.array([written], pa.int64()),
                        pa.array([doc_ids[start:end]], pa.list_(pa.int64())),
                        pa.array([ends[start: end + 1] - ends[start]], pa.list_(pa.int64())),
                        pa.array([width], pa.int32()), pa.array([pack(block, width)], pa.binary()),
                    ], names=["shard", "first_id", "doc_ids", "offsets", "width", "payload"])
                    written += len(block)
                    start = end
    return run


def write_token_table(documents: DataFrame, tokenizer_path: str, end_id: int, path: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending doc_id order; returns the written blocks.

    Each document's ids end with ``end_id``; null and empty texts consist of it
    alone. Repeated doc_ids stay beside each other. Other columns are ignored.
    """
    file_name = ship_file(documents, tokenizer_path)
    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialise(ordered.mapInArrow(_block_writer(file_name, end_id), _BLOCKS), "token_table", path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            offsets = block["offsets"]
            ids = unpack(block["payload"], block["width"], 0, offsets[-1]).astype("<u4")
            yield pa.RecordBatch.from_arrays([
                pa.array(block["doc_ids"], pa.int64()),
                pa.array([block["base"] + o for o in offsets[:-1]], pa.int64()),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])], pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_table(blocks: DataFrame) -> DataFrame:
    """One row per document of a token table: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the unpacked ids as little-endian unsigned 32-bit integers.
    """
    totals = blocks.groupBy("shard").agg(F.sum(F.element_at("offsets", -1)).alias("n"))
    # One row per writing task, so a single ordered window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    return (blocks.join(F.broadcast(bases), "shard")
            .select("doc_ids", "offsets", "width", "payload", (F.col("shard_start") + F.col("first_id")).alias("base"))
            .mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
