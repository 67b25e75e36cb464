"""Mix sources to target weights by systematic sampling.

Within a source every document is expected as often as its target exceeds its
size. The documents stand in order of size, their expected copies are summed,
one random offset is added to all sums, and a document is taken once for each
whole number that its part of the sum crosses. Order by size spreads the taken
documents evenly over short and long ones, which keeps the words near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import materialise

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
_OFFSET_STEPS = 1 << 20


def sized_documents(documents: DataFrame) -> DataFrame:
    """doc_id, source and number of words between white space; a null text has none."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            words.cast("long").alias("size"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """One row per source with its documents' size and the words to take from it.

    Sources in code-point order, null last, get the weights in turn, and share
    ``share`` of all words by them. No target exceeds ``most_copies`` times its
    source's size; what is above goes to the others by weight until none is above.
    """
    # These windows see one row per source, never the documents.
    ranked = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
              .withColumn("most", most_copies * F.col("source_size")))
    # Sources fill up in order of most / weight. With the first i of them full, the others share the rest by
    # weight. The level of the first source that this doesn't fill holds for it and all after it.
    by_turn = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, everything = by_turn.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(by_turn.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    unfilled = F.when(F.col("rest") * F.col("weight") < F.col("most"), F.col("turn"))
    return (ranked.withColumn("rest", rest).withColumn("turn", F.row_number().over(by_turn))
            .withColumn("level", F.min_by("rest", unfilled).over(everything))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def mix_documents(documents: DataFrame, seed: int = 17, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  most_copies: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies and taken words.

    The same rows and seed give the same mix. Documents without words are counted
    like others and take no words; a source without words has target 0. Rows with
    a repeated doc_id are drawn one by one. Other columns are ignored.
    """
    sized = materialise(sized_documents(documents), "mix_sizes")
    targets = source_targets(sized, weights, share, most_copies)
    # Ranks within a source come from sorted ranges, so a source may be of any size.
    ranges = materialise(
        sized.repartitionByRange("source", "size", "doc_id").withColumn("part", F.spark_partition_id()), "mix_order")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("source", "part").agg(F.count("*").alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    # One row per source and range.
    rates = offsets.alias("o").join(F.broadcast(targets).alias("t"), F.expr("o.source <=> t.source")).select(
        "o.source", "o.part", "o.before", "t.source_size", "t.target")
    places = ranges.withColumn(
        "place", F.row_number().over(Window.partitionBy("source", "part").orderBy("size", "doc_id")))
    joined = places.alias("d").join(
        F.broadcast(rates).alias("r"), F.expr("d.source <=> r.source AND d.part = r.part")).select(
        "d.doc_id", "d.size", "d.source", "d.place", "r.before", "r.source_size", "r.target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    last = F.col("before") + F.col("place")
    copies = F.floor(offset + rate * last) - F.floor(offset + rate * (last - 1))
    return joined.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
