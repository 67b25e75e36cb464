"""The whole report analysis from one entry point, writing every output.

Order: clean the feed, put it in global time order with gaps, cluster the
report locations with the elbow rule, train and cross-validate the cluster
classifier on labelled reports, then score the reports and the rows given in
feature space. Every intermediate is written once and read back by the next
step, so a failed step can be rerun without recomputing the ones before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import classify, features, kmeans
from sightline.plans import labelled, reports
from sightline.plans.clustering import LABELLED_COLUMNS, _write_fit
from sightline.session import fresh_path
from sightline.sources import csv, tables


def report_analysis_entry(spark: SparkSession, folder: str, ks: Sequence[int] = (10,),
                          threshold: float = 0.01, classes: int = 10, tol: float = 0.1,
                          out_dir: str | None = None) -> DataFrame:
    """Run the full analysis and return one row per written output: name, path, rows.

    When the elbow rule picks no k (a single k never stops), the lowest-cost
    fit of the search labels the reports.
    """
    root = out_dir or fresh_path(spark, "report_analysis")
    written: list[tuple[str, str, int]] = []

    def note(name: str, path: str, df: DataFrame) -> DataFrame:
        written.append((name, path, df.count()))
        return df

    note("cleaned_reports", f"{root}/cleaned",
         reports.clean_report_feed(spark, folder, f"{root}/cleaned"))
    gaps = note("report_gaps", f"{root}/gaps", reports.report_gaps(spark, folder, f"{root}/gaps"))

    points = kmeans.prepare_points(gaps)
    try:
        search = kmeans.elbow_search(points, list(ks), "sse", threshold)
    finally:
        points.unpersist()
    fitted = search.chosen or min(search.fits.values(), key=lambda f: f.sse)
    curve = spark.createDataFrame(search.rows, "k int, sse double, gain double, chosen boolean")
    curve.write.parquet(f"{root}/cost_curve")
    note("cost_curve", f"{root}/cost_curve", curve)
    labelled_rows = kmeans.label_points(gaps, fitted).select(*LABELLED_COLUMNS)
    csv.write_csv(labelled_rows, f"{root}/labelled")
    note("labelled_reports", f"{root}/labelled", labelled_rows)
    _write_fit(spark, fitted, f"{root}/clusters")

    model = labelled.fit_cluster_classifier(spark, folder, classes, tol=tol)
    holdout = classify.predict(model.network, model.holdout).select("row_id", "label", "prediction")
    csv.write_csv(holdout, f"{root}/holdout_predictions")
    note("holdout_predictions", f"{root}/holdout_predictions", holdout)
    model.pipeline().write().save(f"{root}/classifier")

    unknown = features.unknown_shape_index(model.features)
    scored_reports = classify.predict(
        model.network, model.features.transform(gaps.select("report_id", "row_index", "shape",
                                                             "duration", "gap_minutes"))
    ).select(
        "report_id", "row_index",
        F.when(F.col("shape_index") < F.lit(unknown), F.col("prediction")).alias("prediction"),
    )
    scored_reports.write.parquet(f"{root}/report_predictions")
    note("report_predictions", f"{root}/report_predictions", scored_reports)

    score_rows = tables.score_rows(spark, folder)
    assembled = VectorAssembler(
        inputCols=["col1", "col2", "col3"], outputCol=features.FEATURES, handleInvalid="keep"
    ).transform(score_rows)
    complete = F.lit(True)
    for c in ("col1", "col2", "col3"):
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    scored_rows = classify.predict(model.network, assembled).select(
        "request_id", F.when(complete, F.col("prediction")).alias("prediction")
    )
    scored_rows.write.parquet(f"{root}/score_predictions")
    note("score_predictions", f"{root}/score_predictions", scored_rows)

    return spark.createDataFrame(written, "output string, path string, rows bigint")
