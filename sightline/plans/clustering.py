"""Clustering jobs: fit k-means on report and point locations, search k, label rows.

Every job materialises its input points once, keeps them persisted for all
fits of the job and releases them at the end. Labelling uses the fitted
centres as literals in a generated expression, so it is a narrow map.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import kmeans
from sightline.operators.centres import model_centres
from sightline.plans.reports import gaps_frame, cleaned
from sightline.session import fresh_path, materialise
from sightline.sources import csv, models, tables

log = logging.getLogger(__name__)

LABELLED_COLUMNS = (
    "report_id", "row_index", "gap_minutes", "longitude", "latitude",
    "label", "centre_longitude", "centre_latitude",
)


def _write_fit(spark: SparkSession, fitted: kmeans.KMeansFit, root: str) -> None:
    """Save a fit: its centres as a table, the model, and a one-row summary."""
    spark.createDataFrame(
        [(lab, x, y, fitted.sizes.get(lab, 0)) for lab, x, y in fitted.centres],
        "label int, centre_longitude double, centre_latitude double, n bigint",
    ).write.parquet(f"{root}/centres")
    models.save_centres(spark, fitted.centres, f"{root}/model")
    spark.createDataFrame(
        [(fitted.k, len(fitted.centres), fitted.n, fitted.sse)],
        "k int, n_centres int, n bigint, sse double",
    ).write.parquet(f"{root}/summary")
    log.info("k-means k=%d: SSE %.6f over %d points", fitted.k, fitted.sse, fitted.n)


def _gap_points(spark: SparkSession, folder: str) -> DataFrame:
    """The report-gap rows, written once so every fit and the labelling read the same rows."""
    return materialise(gaps_frame(spark, folder), "report_gaps")


def cluster_report_locations(spark: SparkSession, folder: str, k: int = 10, max_iter: int = 40,
                             out_dir: str | None = None) -> DataFrame:
    """Cluster the (longitude, latitude) of the reports with gaps and label every report.

    Writes, under one folder: the labelled rows as CSV with a header
    (``labelled/``), the centres as a table (``centres/``), the fitted model
    (``model/``) and a one-row summary with the SSE (``summary/``). Returns the
    labelled rows with each row's centre.
    """
    root = out_dir or fresh_path(spark, "cluster_report_locations")
    rows = _gap_points(spark, folder)
    points = kmeans.prepare_points(rows)
    try:
        fitted = kmeans.fit(points, k, max_iter=max_iter)
    finally:
        points.unpersist()
    labelled = kmeans.label_points(rows, fitted).select(*LABELLED_COLUMNS)
    csv.write_csv(labelled, f"{root}/labelled")
    _write_fit(spark, fitted, root)
    return labelled


def cluster_sizes_k10(spark: SparkSession, folder: str, k: int = 10, max_iter: int = 40) -> DataFrame:
    """Where reports cluster: per fitted cluster its centre, size and SSE.

    Fits k-means (k = 10 by default) on the cleaned reports' locations; labels
    are numbered by centre longitude then latitude. Sizes and costs come from
    the fit's final pass, so no further pass over the reports is needed.
    """
    rows = materialise(cleaned(spark, folder).select("longitude", "latitude"), "report_points")
    points = kmeans.prepare_points(rows)
    try:
        fitted = kmeans.fit(points, k, max_iter=max_iter)
    finally:
        points.unpersist()
    return spark.createDataFrame(
        [
            (lab, x, y, fitted.sizes.get(lab, 0), fitted.label_sse.get(lab, 0.0))
            for lab, x, y in fitted.centres
        ],
        "label int, centre_longitude double, centre_latitude double, n bigint, sse double",
    )


def elbow_search_report_clusters(spark: SparkSession, folder: str, ks: Sequence[int] = (10,),
                                 threshold: float = 0.01, max_iter: int = 40,
                                 out_dir: str | None = None) -> DataFrame:
    """Try k in rising order on report locations; stop at the first SSE gain under ``threshold``.

    One output row per k fitted: ``k, sse, gain, chosen``. When a k is chosen
    its labelled rows (CSV) and model are written under ``out_dir``.
    """
    rows = _gap_points(spark, folder)
    points = kmeans.prepare_points(rows)
    try:
        result = kmeans.elbow_search(points, ks, "sse", threshold, max_iter)
    finally:
        points.unpersist()
    if result.chosen is not None:
        root = out_dir or fresh_path(spark, "elbow_search_report_clusters")
        labelled = kmeans.label_points(rows, result.chosen).select(*LABELLED_COLUMNS)
        csv.write_csv(labelled, f"{root}/labelled")
        _write_fit(spark, result.chosen, root)
    return spark.createDataFrame(
        [(k, cost, gain, chosen) for k, cost, gain, chosen in result.rows],
        "k int, sse double, gain double, chosen boolean",
    )


def kmeans_cost_curve(spark: SparkSession, folder: str, ks: Sequence[int] = tuple(range(2, 21)),
                      max_iter: int = 40) -> DataFrame:
    """Fit k-means on cleaned report locations for every k and return each fit's cost.

    No early stop. The input is materialised once for all fits; all k are
    started in one parallel job.
    """
    rows = materialise(cleaned(spark, folder).select("longitude", "latitude"), "report_points")
    points = kmeans.prepare_points(rows)
    try:
        fits = kmeans.fit_many(points, list(ks), max_iter=max_iter)
    finally:
        points.unpersist()
    return spark.createDataFrame(
        [(k, f.sse, f.mse, f.rms) for k, f in fits.items()],
        "k int, sse double, mse double, rms double",
    )


def refresh_saved_clusters(spark: SparkSession, folder: str, model_id: int = 1, max_iter: int = 40,
                           out_dir: str | None = None) -> DataFrame:
    """Bring a saved centre set up to date with the cleaned reports while every cluster keeps its number.

    Returns for each centre its new place, how far it ``moved`` (in degrees) and
    its number of reports. Writes the refreshed model (``model/``) and a one-row
    summary with the total squared distance before and after (``summary/``). The
    saved labels must be 0..k-1.
    """
    root = out_dir or fresh_path(spark, "refreshed_clusters")
    saved = model_centres(tables.centroid_sets(spark, folder), model_id)
    points = kmeans.prepare_points(materialise(cleaned(spark, folder).select("longitude", "latitude"), "report_points"))
    try:
        fitted, before = kmeans.refresh(points, saved, max_iter)
    finally:
        points.unpersist()
    models.save_centres(spark, fitted.centres, f"{root}/model")
    spark.createDataFrame([(model_id, before, fitted.sse, fitted.iterations)],
                          "model_id int, sse_before double, sse_after double, passes int").write.parquet(f"{root}/summary")
    log.info("model %d: SSE %.6f before, %.6f after %d passes", model_id, before, fitted.sse, fitted.iterations)
    return spark.createDataFrame(
        [(lab, x, y, math.hypot(x - a, y - b), fitted.sizes.get(lab, 0)) for (lab, x, y), (_, a, b) in zip(fitted.centres, saved)],
        "label int, longitude double, latitude double, moved double, n bigint")


# --- point extract --------------------------------------------------------------

def located_points(spark: SparkSession, folder: str) -> DataFrame:
    """Point-extract rows whose latitude and longitude are present and not NaN.

    Column types come from the stored file, as written by the extract.
    """
    pts = tables.geo_points(spark, folder)
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ok = ok & ~F.isnan("latitude") & ~F.isnan("longitude")
    return pts.filter(ok)


def fit_point_centres(spark: SparkSession, folder: str, k: int = 70, max_iter: int = 40) -> DataFrame:
    """Fit k-means on the point extract; one row per centre with its size."""
    rows = materialise(located_points(spark, folder).select("longitude", "latitude"), "points")
    points = kmeans.prepare_points(rows)
    try:
        fitted = kmeans.fit(points, k, max_iter=max_iter)
    finally:
        points.unpersist()
    return spark.createDataFrame(
        [(lab, x, y, fitted.sizes.get(lab, 0)) for lab, x, y in fitted.centres],
        "label int, longitude double, latitude double, n bigint",
    )


def elbow_search_point_clusters_rms(spark: SparkSession, folder: str, start: int = 70, end: int = 101,
                                    threshold: float = 0.01, max_iter: int = 40,
                                    out_dir: str | None = None) -> DataFrame:
    """Search k in ``[start, end)`` on the point extract by root mean squared distance.

    One output row per k fitted: ``k, rms, chosen``. When a k is chosen the
    points are written with a ``cluster`` column (CSV with a header).
    """
    located = located_points(spark, folder)
    rows = materialise(located, "points")
    points = kmeans.prepare_points(rows)
    try:
        result = kmeans.elbow_search(points, range(start, end), "rms", threshold, max_iter)
    finally:
        points.unpersist()
    if result.chosen is not None:
        root = out_dir or fresh_path(spark, "elbow_search_point_clusters_rms")
        labelled = kmeans.label_points(
            rows, result.chosen, label_col="cluster", with_centre=False
        )
        csv.write_csv(labelled, f"{root}/points")
    return spark.createDataFrame(
        [(k, cost, chosen) for k, cost, _, chosen in result.rows],
        "k int, rms double, chosen boolean",
    )
