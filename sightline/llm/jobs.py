"""The corpus operators as jobs over the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.byte_bpe import decode_job, encode_job, ship_file
from sightline.llm.chat import repair_conversations
from sightline.llm.fingerprints import fingerprint_documents
from sightline.llm.licenses import scan_licenses
from sightline.llm.mixing import mix_documents
from sightline.llm.near_text import near_duplicate_texts
from sightline.llm.near_vectors import near_duplicate_vectors
from sightline.llm.phrases import mine_phrases
from sightline.llm.quality import score_quality
from sightline.llm.shards import slots, write_shards
from sightline.llm.token_files import read_token_table, write_token_table
from sightline.llm.toxicity import score_toxicity
from sightline.llm.whitening import whiten_vectors
from sightline.session import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Syncmer fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of 150 % of all words takes each document."""
    return mix_documents(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, and read them back."""
    return read_token_table(write_token_table(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicate_texts(read_table(spark, folder, "documents"), shingle_words=4)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return repair_conversations(read_table(spark, folder, "conversations"))


def _token_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [row.values.to_numpy() for row in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([len(i) for i in ids], pa.int64()),
            pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
            pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in batch.column(2)], pa.string()),
        ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to byte-level BPE ids and decoded again, as digests of both.

    ``ids_sha256`` is taken of the ids as little-endian unsigned 32-bit integers.
    """
    documents = read_table(spark, folder, "documents")
    ranks = ship_file(documents, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    encode, decode = encode_job(ranks), decode_job(ranks)
    # One worker takes all three steps, so a task holds one copy of the tables.
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _token_digests(decode(encode(batches))),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words whose words belong together most, for each language."""
    return mine_phrases(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in eight shards of nearly equal size, and list what the shards hold."""
    text = F.coalesce("document.text", F.lit(""))
    return slots(write_shards(read_table(spark, folder, "documents"), 8)).select(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 leading principal axes, with unit variance."""
    found = whiten_vectors(read_table(spark, folder, "embeddings"), 16)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
