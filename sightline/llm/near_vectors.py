"""Near-duplicate vectors by tiled comparison along their principal axes.

Vectors are turned to their principal axes, so the first products carry most of a
cosine. For a pair of tiles the leading axes are summed first; what the others can
add is at most the product of the two remaining norms. Only pairs that can still
reach the limit are finished, and each is decided on the original values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import spanning
from sightline.operators.components import components
from sightline.session import materialise

TILE_ROWS = 4096
_LEADING_SHARE = 4  # the first quarter of the axes decides most pairs
_CHUNK_ROWS = 256
_SLACK = 1e-9


def _unit_scale(vectors: np.ndarray) -> np.ndarray:
    """Bring the greatest component of each row near 1 by a power of two, which keeps every cosine."""
    _, powers = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -powers)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the outer products of the unit vectors in each batch."""
    for batch in batches:
        if batch.num_rows:
            rows = _unit_scale(np.stack(batch.column(0).to_numpy(zero_copy_only=False)).astype(float))
            rows /= np.linalg.norm(rows, axis=1)[:, None]
            yield pa.RecordBatch.from_arrays([pa.array([(rows.T @ rows).ravel()], pa.list_(pa.float64()))], names=["sums"])


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Axes of the unit vectors as columns, by falling variance; only sums of dimensions**2 numbers are gathered."""
    sums = (vectors.select("vector").mapInArrow(_moments, "sums array<double>")
            .select(F.posexplode("sums").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).toPandas())
    square = np.zeros(dimensions * dimensions)
    square[sums["i"]] = sums["x"]
    return np.linalg.eigh(square.reshape(dimensions, dimensions))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in a, in b) of all pairs of rows whose cosine is at least ``least``, in chunks of rows of a."""
    norms_a, norms_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    turned_a, turned_b = a / norms_a[:, None] @ axes, b / norms_b[:, None] @ axes
    lead = max(1, a.shape[1] // _LEADING_SHARE)
    rest_a, rest_b = (np.sqrt((t[:, lead:] ** 2).sum(axis=1)) for t in (turned_a, turned_b))
    for start in range(0, len(a), _CHUNK_ROWS):
        own = slice(start, start + _CHUNK_ROWS)
        sums = turned_a[own, :lead] @ turned_b[:, :lead].T
        i, j = np.nonzero(sums + np.outer(rest_a[own], rest_b) >= least - _SLACK)
        for part in range(0, len(i), 1 << 17):
            x, y = i[part: part + (1 << 17)] + start, j[part: part + (1 << 17)]
            sure = np.einsum("ij,ij->i", a[x], b[y]) / (norms_a[x] * norms_b[y]) >= least
            yield x[sure], y[sure]


def _tile_comparer(axes: np.ndarray, least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = key
        rows = rows.sort_values(["tile", "vec_id"], ignore_index=True)
        ids, weights = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        vectors = _unit_scale(np.stack(rows["vector"].to_numpy()).astype(float))
        split = int((rows["tile"] == first).sum())
        b_from = 0 if first == second else split
        links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))
        for x, y in linked_pairs(vectors[:split], vectors[b_from:], axes, least):
            y = y + b_from
            if first == second:
                x, y = x[x < y], y[x < y]
            links += np.bincount(x, weights[y], len(ids)).astype(np.int64) + np.bincount(y, weights[x], len(ids)).astype(np.int64)
            # Links between rows that others already join add nothing to the components.
            new = root[x] != root[y]
            if new.any():
                root = spanning(np.concatenate([np.arange(len(ids)), x[new]]), np.concatenate([root, y[new]]), len(ids))
        touched = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pd.DataFrame({"vec_id": ids[touched], "links": links[touched], "joined": ids[root[touched]]})
    return run


def _link_vectors(usable: DataFrame, dimensions: int, least: float, tile_rows: int) -> DataFrame:
    """Links and components of usable vectors that all have the same length."""
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    axes = principal_axes(usable, dimensions)
    tiles = max(1, -(-usable.count() // tile_rows))
    placed = materialise(distinct.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")), "vector_tiles")

    # Each tile meets itself and every later one once.
    number = F.col("tile")
    meetings = F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda t: F.struct(
        F.least(t, number).alias("first"), F.greatest(t, number).alias("second")))
    compared = materialise(
        placed.select("*", F.explode(meetings).alias("pair")).select("vec_id", "vector", "copies", "tile", "pair.*")
        .groupBy("first", "second").applyInPandas(
            _tile_comparer(axes, least), "vec_id long, links long, joined long"), "vector_links")
    counts = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(compared.filter("vec_id != joined").select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    of_vector = (placed.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                 .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id")))
    return usable.join(of_vector, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``least``.

    Returns for each row vec_id, n_links (other vectors linked directly),
    component_id (the least vec_id that links reach, itself included) and kept
    (whether that is its own). Vectors that are null, empty, zero or hold a null
    or non-finite component link with nothing; vectors of different lengths don't
    link with each other. Equal vectors are compared once and counted as often as
    they occur. vec_id should not repeat. Other columns are ignored.
    """
    rows = materialise(embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy("n").collect()
    none = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return none
    linked = reduce(DataFrame.union, [
        _link_vectors(usable.filter(F.size("vector") == row.n), row.n, least, tile_rows) for row in lengths])
    return linked.union(none.join(linked.select("vec_id"), "vec_id", "left_anti"))
