"""Saved cluster centres: lookup, nearest-centre assignment and cost.

A cluster model is a handful of centres. The jobs here bring one model's
centres to the driver (with a hard bound on how many) and embed them in the
assignment expression, the same way a fitted MLlib model ships its centres to
executors. The reports themselves never leave the executors and are never
joined against the centres, so assignment is a narrow map at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.geometry import Centre, squared_distance, with_nearest
from sightline.session import materialise

# Most centres one model may have before assignment refuses to embed them.
MAX_CENTRES = 10_000

CENTRE_SCHEMA = T.StructType(
    [
        T.StructField("label", T.IntegerType(), False),
        T.StructField("centre_longitude", T.DoubleType(), True),
        T.StructField("centre_latitude", T.DoubleType(), True),
    ]
)


def unpack_centroids(centroid_sets: DataFrame) -> DataFrame:
    """``model_id, label, longitude, latitude`` from ``centroid [longitude, latitude]``.

    Element 0 is longitude and element 1 latitude, as stored; a missing element
    is NULL.
    """
    return centroid_sets.select(
        "model_id",
        "label",
        F.try_element_at("centroid", F.lit(1)).alias("longitude"),
        F.try_element_at("centroid", F.lit(2)).alias("latitude"),
    )


def model_centres(centroid_sets: DataFrame, model_id: int) -> list[Centre]:
    """The centres of one saved model as ``(label, longitude, latitude)``, by label.

    Copies of a (model_id, label) row count once. Raises when the model has
    more than :data:`MAX_CENTRES` centres or none at all.
    """
    rows = (
        unpack_centroids(centroid_sets)
        .filter(F.col("model_id") == F.lit(model_id))
        .dropDuplicates(["label"])
        .select("label", "longitude", "latitude")
        .limit(MAX_CENTRES + 1)
        .collect()
    )
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"model {model_id} has more than {MAX_CENTRES} centres")
    if not rows:
        raise ValueError(f"no centres for model {model_id}")
    return sorted((int(r.label), float(r.longitude), float(r.latitude)) for r in rows)


def model_ids(centroid_sets: DataFrame, limit: int = 1000) -> list[int]:
    """The model ids present in a centre table (at most ``limit``)."""
    rows = centroid_sets.select("model_id").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} models in the centre table")
    return sorted(int(r.model_id) for r in rows)


def centre_table(spark: SparkSession, centres: Sequence[Centre]) -> DataFrame:
    """A k-row DataFrame ``label, centre_longitude, centre_latitude``."""
    return spark.createDataFrame([tuple(c) for c in centres], CENTRE_SCHEMA)


def assign(
    points: DataFrame,
    centres: Sequence[Centre],
    x: str = "longitude",
    y: str = "latitude",
    label_col: str = "label",
    distance_col: str = "sq_distance",
) -> DataFrame:
    """Add the nearest centre's label and the squared distance to it.

    Ties go to the smaller label. A narrow projection: no shuffle, no join.
    """
    out = with_nearest(points, x, y, centres, label_col, distance_col)
    return out.select(*points.columns, label_col, distance_col)


def cluster_counts(
    assigned: DataFrame,
    centres: Sequence[Centre],
    label_col: str = "label",
    distance_col: str = "sq_distance",
) -> DataFrame:
    """One row per centre: ``label, centre_longitude, centre_latitude, n, sse``.

    Centres with no rows get ``n = 0`` and ``sse = 0``. The aggregation is
    partial per task (k rows each) before its shuffle, so a hot cluster costs
    nothing extra; its k result rows are then matched with the k centres.
    """
    spark = assigned.sparkSession
    sizes = {
        r.label: (r.n, r.sse)
        for r in assigned.groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(distance_col).alias("sse"))
        .collect()
    }
    rows = [
        (lab, cx, cy, int(sizes.get(lab, (0, 0.0))[0]), float(sizes.get(lab, (0, 0.0))[1] or 0.0))
        for lab, cx, cy in centres
    ]
    return spark.createDataFrame(
        rows, "label int, centre_longitude double, centre_latitude double, n bigint, sse double"
    )


def attach_centres(
    labelled: DataFrame,
    centres: Sequence[Centre],
    x: str = "longitude",
    y: str = "latitude",
    label_col: str = "label",
) -> DataFrame:
    """Inner equi-join of labelled rows with their centre, plus the squared distance.

    The centre table has k rows (bounded by :data:`MAX_CENTRES`), so it is
    broadcast and the labelled rows are not shuffled. Rows whose label is NULL
    or has no centre are left out.
    """
    spark = labelled.sparkSession
    table = centre_table(spark, centres).withColumnRenamed("label", label_col)
    joined = labelled.join(F.broadcast(table), label_col, "inner")
    return joined.withColumn(
        "sq_distance",
        squared_distance(
            F.col(x), F.col(y), F.col("centre_longitude"), F.col("centre_latitude")
        ),
    )


def model_costs(
    points: DataFrame,
    models: Iterable[tuple[int, Sequence[Centre]]],
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Cost of several centre sets on the same points, in one pass over the points.

    One output row per model: ``model_id, k, n, sse, mse, rms`` where ``sse`` is
    the sum over points of the squared distance to the nearest centre;
    ``mse`` and ``rms`` are NULL when there are no points.
    """
    spark = points.sparkSession
    models = list(models)
    distances = points.select(x, y)
    for i, (_, centres) in enumerate(models):
        distances = with_nearest(distances, x, y, centres, f"_l{i}", f"_d{i}")
    totals = distances.agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(f"_d{i}").alias(f"_s{i}") for i in range(len(models))),
    )
    info = spark.createDataFrame(
        [(i, int(mid), len(c)) for i, (mid, c) in enumerate(models)],
        "pos int, model_id int, k int",
    )
    stacked = totals.select(
        "n",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("pos"), F.col(f"_s{i}").alias("sse"))
                    for i in range(len(models))
                )
            )
        ).alias("m"),
    ).select("n", "m.pos", "m.sse")
    return (
        stacked.join(F.broadcast(info), "pos")
        .select(
            "model_id",
            "k",
            "n",
            F.coalesce("sse", F.lit(0.0)).alias("sse"),
        )
        .withColumn("mse", F.when(F.col("n") > 0, F.col("sse") / F.col("n")))
        .withColumn("rms", F.sqrt("mse"))
    )


def _silhouette_sums(clusters: dict[int, pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per model, the sum of the scores of a task's points, for ``mapInPandas``.

    The mean squared distance of a point to all points of a cluster is its squared
    distance to their mean plus their own mean squared distance to it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = dict.fromkeys(clusters, 0.0)
        for batch in batches:
            x, y = batch["x"].to_numpy()[:, None], batch["y"].to_numpy()[:, None]
            row = np.arange(len(batch))
            for model, own in clusters.items():
                n, cx, cy, spread = (own[c].to_numpy(float) for c in ("n", "cx", "cy", "spread"))
                apart = (x - cx) ** 2 + (y - cy) ** 2 + spread
                at = np.searchsorted(own["label"].to_numpy(), batch[f"l{model}"].to_numpy())
                inner = apart[row, at] * n[at] / np.maximum(n[at] - 1, 1)
                apart[row, at] = np.inf
                outer = apart.min(axis=1)
                most = np.maximum(inner, outer)
                scored = (n[at] > 1) & (most > 0)
                sums[model] += float(((outer - inner)[scored] / most[scored]).sum())
        yield pd.DataFrame({"model_id": list(sums), "score": list(sums.values())})
    return run


def silhouettes(points: DataFrame, models: Iterable[tuple[int, Sequence[Centre]]], x: str = "longitude",
                y: str = "latitude") -> DataFrame:
    """How well each centre set separates the same points: ``model_id, k_used, n, silhouette``.

    Points belong to their nearest centre. A point compares the mean squared
    distance to the others of its cluster with that to the nearest other cluster;
    the silhouette is the mean of these scores, from -1 to 1. Alone in its cluster
    a point scores 0. With fewer than two clusters in use the silhouette is NULL.
    Every point counts, yet none is compared with another: sizes, means and
    variances of the clusters are enough.
    """
    models = list(models)
    labelled = points.select(F.col(x).alias("x"), F.col(y).alias("y"))
    for model, centres in models:
        labelled = with_nearest(labelled, "x", "y", centres, f"l{model}", "_distance").drop("_distance")
    labelled = materialise(labelled, "silhouette_points")
    labels = F.inline(F.array(*(F.struct(F.lit(m).alias("model_id"), F.col(f"l{m}").alias("label")) for m, _ in models)))
    stats = (labelled.select("x", "y", labels).groupBy("model_id", "label")
             .agg(F.count("*").alias("n"), F.avg("x").alias("cx"), F.avg("y").alias("cy"),
                  (F.var_pop("x") + F.var_pop("y")).alias("spread")).orderBy("model_id", "label").toPandas())
    clusters = {m: own for m, own in stats.groupby("model_id") if len(own) > 1}
    scores = {r.model_id: r.score for r in labelled.mapInPandas(_silhouette_sums(clusters), "model_id int, score double")
              .groupBy("model_id").agg(F.sum("score").alias("score")).collect()} if clusters else {}
    rows = []
    for model, _ in models:
        own = stats[stats["model_id"] == model]
        n = int(own["n"].sum())
        rows.append((model, len(own), n, scores[model] / n if model in scores else None))
    return points.sparkSession.createDataFrame(rows, "model_id int, k_used int, n bigint, silhouette double")
