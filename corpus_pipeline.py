"""Prepare a document table for training: filter, deduplicate, mix and encode.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns each document's token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.byte_bpe import encode_documents
from sightline.llm.mixing import mix_documents
from sightline.llm.near_text import near_duplicate_texts
from sightline.llm.quality import score_quality
from sightline.llm.toxicity import score_toxicity
from sightline.session import materialise, read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality trees accept."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.filter("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents under the toxicity threshold of their language."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.filter("flagged = 0").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicate_texts(docs)
    return docs.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix does: not at all, once or twice."""
    taken = mix_documents(docs).filter("copies > 0").select("doc_id", "copies")
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(taken, "doc_id")
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix with the rank file in the folder TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it.

    Null texts count as empty ones and are judged like any other text. Rows that
    repeat a doc_id share one fate. Columns of any name pass through all stages
    but the last, which returns doc_id and ids. Without documents the result is
    empty.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
