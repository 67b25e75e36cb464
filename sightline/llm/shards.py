"""Shards of nearly equal size that never part equal texts.

Texts stand in the order of their content's hash, so equal ones stand together.
Cutting that order into a given number of runs, the largest run is smallest when
its capacity is the least that works: each run takes what fits and the next one
goes on. That capacity is found by binary search on the running sums of the
groups' sizes. One pass over the sums serves twelve halvings at once, as it
answers for thousands of capacities where their next run ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import fresh_path, materialise

_TRIED = 1 << 12


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes to running sums within a task."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            sums = np.cumsum(batch.column(2).to_numpy()) + total
            total = int(sums[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sums)], names=["part", "content", "end"])


def _last_ends(points: np.ndarray, starts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The greatest group end of a task up to each of the sorted points and after the one before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(len(points) + 1, np.int64)
        for batch in batches:
            ends = batch.column(1).to_numpy() + starts[batch.column(0).to_numpy()]
            np.maximum.at(best, np.searchsorted(points, ends), ends)
        found = np.flatnonzero(best[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(best[found])], names=["point", "end"])
    return run


class GroupOrder:
    """Running sums over groups (content, size) in the order of their content's hash; sizes are above 0."""

    def __init__(self, groups: DataFrame):
        ordered = groups.orderBy("content").select(F.spark_partition_id().alias("part"), "content", "size")
        self._sums = materialise(ordered.mapInArrow(_running_sums, "part int, content string, end long"), "group_sums")
        # One row per task of the sort.
        parts = self._sums.groupBy("part").agg(F.max("end").alias("size")).toPandas()
        sizes = np.zeros(int(parts["part"].max()) + 1 if len(parts) else 1, np.int64)
        sizes[parts["part"]] = parts["size"]
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        self.total = int(self._ends[-1])
        self.largest = groups.agg(F.max("size")).first()[0] or 0

    def last_ends(self, points: np.ndarray) -> np.ndarray:
        """For each point the sum up to the last group that ends there or before."""
        distinct, inverse = np.unique(points, return_inverse=True)
        found: pd.DataFrame = (
            self._sums.select("part", "end").mapInArrow(_last_ends(distinct, self._starts), "point long, end long")
            .groupBy("point").agg(F.max("end").alias("end")).toPandas())
        ends = np.zeros(len(distinct), np.int64)
        ends[found["point"]] = found["end"]
        return np.maximum.accumulate(ends)[inverse]

    def contents_at(self, ends: list[int]) -> list[str]:
        """The groups that end at the given sums."""
        parts = np.searchsorted(self._ends, ends)
        wanted = [(F.col("part") == int(p)) & (F.col("end") == int(e - self._starts[p])) for p, e in zip(parts, ends)]
        return [row.content for row in self._sums.filter(reduce(Column.__or__, wanted, F.lit(False))).collect()]


def least_capacity(order: GroupOrder, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity with which ``shards`` runs take all groups, and the sums at which all but the last end."""
    low = max(order.largest, -(-order.total // shards)) - 1
    high = low + 1 + order.largest  # enough, as every full run then holds the average or more
    while True:
        tried = np.unique(np.linspace(low + 1, high, min(_TRIED, high - low)).astype(np.int64))
        cuts = np.zeros((shards, len(tried)), np.int64)
        for i in range(1, shards):
            cuts[i] = order.last_ends(cuts[i - 1] + tried)
        best = int(np.argmax(order.total - cuts[-1] <= tried))
        low, high = int(tried[best - 1]) if best else low, int(tried[best])
        if high - low == 1:
            return high, sorted({c for c in cuts[1:, best].tolist() if c < order.total})


def write_shards(documents: DataFrame, shards: int = 8, path: str | None = None) -> DataFrame:
    """Write all documents to ``shards`` folders of nearly equal size and return the written rows.

    A document weighs the UTF-8 bytes of its text and 1 more. Documents with equal
    texts stay together, so a text with more copies than fit makes its shard that
    much larger; no other cut of the order has a smaller largest shard. A null text
    counts as an empty one. Repeated rows are kept. With fewer texts than shards,
    the last shards are empty. Returns shard, place (see :func:`slots`) and
    document, which holds all columns.
    """
    content = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("content")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    groups = documents.select(content, size).groupBy("content").agg(F.sum("size").alias("size"))
    order = GroupOrder(materialise(groups, "text_groups"))
    cuts = order.contents_at(least_capacity(order, shards)[1]) if order.total else []
    shard = reduce(Column.__add__, ((F.col("content") > cut).cast("int") for cut in cuts), F.lit(0))
    # The id ends the order, so that a text with very many copies is still spread over tasks.
    placed = (documents.select(content, F.struct("*").alias("document"))
              .select(shard.alias("shard"), "content", "document").orderBy("shard", "content", "document.doc_id")
              .select("shard", F.monotonically_increasing_id().alias("place"), "document"))
    target = path or fresh_path(documents.sparkSession, "shards")
    placed.write.mode("errorifexists").partitionBy("shard").parquet(target)
    return documents.sparkSession.read.schema(placed.schema).parquet(target)


def slots(written: DataFrame) -> DataFrame:
    """Add to written shards the ``slot`` of each row: its position in its shard, without gaps from 0 on.

    ``place`` has the writing task in its upper bits and the row's position there in the lower 33.
    """
    task = F.shiftright("place", 33).alias("task")
    runs = written.groupBy("shard", task).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    # One row for each shard and task that wrote to it.
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return written.select("*", task).join(F.broadcast(starts), ["shard", "task"]).select(
        "shard", (F.col("place") + F.col("shift")).alias("slot"), "document")
