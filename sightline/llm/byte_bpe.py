"""Byte-level BPE encoding and decoding with a public rank file.

Each match of the split pattern is encoded by itself. A segment tree over its
byte positions holds the rank of the pair that starts at each live position, so
its root names the leftmost pair of least rank. A merge changes three leaves:
the merged pair, the pair before it and the position that it swallowed. Many
pieces are merged side by side, one tree per row of a numpy array, and pieces
that recur are merged once.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import IdStore, runs, span_hashes, text_slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NONE = np.int64(1) << 62
_TREE_CELLS = 1 << 19
_DECODED_ROWS = 256
_SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The class that the split pattern sees in each code point, by the Unicode tables of the public library."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        # With single bytes as tokens, what the pattern matches is all that remains of a text.
        matcher = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matcher.encode_ordinary(points)).decode("utf-8")
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the matches of the split pattern start, in all rows of a slice."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _character_classes()[points]
    n = len(points)
    first = np.zeros(n + 1, bool)  # the first character of a row
    first[np.searchsorted(at, offsets)] = True
    turn = first[:n].copy()
    turn[1:] |= kind[1:] != kind[:-1]
    blank = kind == _SPACE
    # A space goes with what follows it; of a longer run of white space only the last character stands apart.
    starts = turn.copy()
    starts[1:] &= blank[1:] | first[1:n] | (points[:-1] != 0x20)
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~first[1:n]
    # 's 't 'm 'd 're 've 'll end a piece of their own where the apostrophe starts one.
    quote = np.flatnonzero(starts & (points == ord("'")))
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    inner = np.concatenate([~first[:n], np.zeros(3, bool)])
    one, two = padded[quote + 1], padded[quote + 2]
    short = inner[quote + 1] & np.isin(one, [ord(c) for c in "stmd"])
    long = inner[quote + 1] & inner[quote + 2] & (
        ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    starts[quote[short | long] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long] + 3])
    starts[after[after < n]] = True
    return at[starts]


class TokenBytes:
    """The bytes of all tokens of a rank file, which is what decoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return self.data[runs(self.starts[ids], self.sizes[ids])]


class BytePairEncoder:
    """Encoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._bits = np.int64(max(ranks.values()).bit_length())
        pairs = {
            (ranks[token[:cut]] << int(self._bits)) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pair_keys = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[k] for k in self._pair_keys.tolist()], np.int64)
        # A piece that is a token as a whole gets that id without merging.
        ids, tokens = np.array(sorted(ranks.values()), np.int64), TokenBytes(ranks)
        self._whole = span_hashes(tokens.data, tokens.starts[ids], tokens.starts[ids] + tokens.sizes[ids]), ids
        self._store = IdStore()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice in turn, and the positions at which each row's ids start and end."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self._store.missing(keys)
        if new.any():
            self._encode_pieces(data, keys[new], starts[first[new]], ends[first[new]])
        ids, sizes = self._store.ids_of(keys, inverse)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)]

    def _encode_pieces(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces and store their ids."""
        order = np.argsort(self._whole[0])
        at = order[np.minimum(np.searchsorted(self._whole[0], keys, sorter=order), len(order) - 1)]
        whole = self._whole[0][at] == keys
        self._store.add(keys[whole], np.ones(int(whole.sum()), np.int64), self._whole[1][at[whole]])
        keys, starts, sizes = keys[~whole], starts[~whole], (ends - starts)[~whole]
        order = np.argsort(sizes, kind="stable")
        keys, starts, sizes = keys[order], starts[order], sizes[order]
        done = 0
        while done < len(keys):
            width = 1 << int(sizes[done] - 1).bit_length()
            end = min(int(np.searchsorted(sizes, width, "right")), done + max(1, _TREE_CELLS // width))
            own = slice(done, end)
            self._store.add(keys[own], *self._merge(data[runs(starts[own], sizes[own])], sizes[own], width))
            done = end

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or a value above all ranks where the two don't merge."""
        keys = (left << self._bits) | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where((self._pair_keys[at] == keys) & (left >= 0) & (right >= 0), self._pair_ranks[at], _NONE)

    def _merge(self, data: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes, a power of two; returns their numbers of ids, and the ids.

        A tree node holds rank * width + position of the best pair below it, so
        the lesser of two nodes is also the leftmost among equal ranks.
        """
        n, shift = len(sizes), np.int64(width.bit_length() - 1)
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][np.arange(width) < sizes[:, None]] = self._byte_ids[data]
        tree = np.full((n, 2 * width), _NONE, np.int64)
        ranks = self._rank_of(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(ranks < _NONE, (ranks << shift) | np.arange(width), _NONE)
        level = width
        while level > 1:
            tree[:, level // 2: level] = np.minimum(tree[:, level: 2 * level: 2], tree[:, level + 1: 2 * level: 2])
            level //= 2

        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1)).ravel()
        before = np.tile(np.arange(-1, width), (n, 1)).ravel()
        flat, tree_ = ids.ravel(), tree.ravel()
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            row, node = live * (width + 1), live * (2 * width)
            best = tree_[node + 1]
            merged, at = best >> shift, best & (width - 1)
            eaten = after[row + at]
            right = after[row + eaten]
            left = before[row + at]
            flat[row + at] = merged
            flat[row + eaten] = -1
            after[row + at] = right
            before[row + right] = at
            self._set_leaf(tree_, node, width, eaten, np.full(len(live), _NONE))
            rank = self._rank_of(merged, flat[row + right])
            self._set_leaf(tree_, node, width, at, np.where(rank < _NONE, (rank << shift) | at, _NONE))
            has = np.flatnonzero(left >= 0)
            rank = self._rank_of(flat[row[has] + left[has]], merged[has])
            self._set_leaf(tree_, node[has], width, left[has], np.where(rank < _NONE, (rank << shift) | left[has], _NONE))
            live = live[tree_[node + 1] < _NONE]
        kept = ids >= 0
        return kept.sum(axis=1), ids[kept]

    @staticmethod
    def _set_leaf(tree: np.ndarray, node: np.ndarray, width: int, leaf: np.ndarray, value: np.ndarray) -> None:
        """Write one leaf in each tree and renew the nodes above it."""
        at = leaf + width
        tree[node + at] = value
        while width > 1:
            at = at >> 1
            tree[node + at] = np.minimum(tree[node + 2 * at], tree[node + 2 * at + 1])
            width //= 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ship_file(df: DataFrame, path: str) -> str:
    """Send a small local file to all executors and return the name to ask ``SparkFiles`` for."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(SparkFiles.get(file_name)))


@lru_cache(maxsize=2)
def _decoder(file_name: str) -> TokenBytes:
    return TokenBytes(read_ranks(SparkFiles.get(file_name)))


def encode_job(file_name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of doc_id and text to doc_id and ids, with a shipped rank file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file_name)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                ids, ends = encoder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(ends) - 1),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                ], names=["doc_id", "ids"])
    return run


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text: returns doc_id and ids, the text's token ids in order.

    A null text counts as empty and has no ids; repeated rows give repeated
    results; other columns are ignored.
    """
    job = encode_job(ship_file(documents, ranks_path))
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        job, "doc_id long, ids array<int>")


def decode_job(file_name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the text to batches of doc_id and ids, with a shipped rank file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _decoder(file_name)
        for batch in batches:
            for at in range(0, batch.num_rows, _DECODED_ROWS):
                rows = batch.slice(at, _DECODED_ROWS)
                texts = [tokens.decode(ids.values.to_numpy()).tobytes().decode("utf-8", "replace") if ids.is_valid else None
                         for ids in rows.column(1)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
    return run


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add to each row of doc_id and ids the text that the ids stand for.

    Ids that were cut within a character give U+FFFD in its place; null ids give
    a null text.
    """
    job = decode_job(ship_file(encoded, ranks_path))
    return encoded.select("doc_id", "ids").mapInArrow(job, "doc_id long, ids array<int>, text string")
