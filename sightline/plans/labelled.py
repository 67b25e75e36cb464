"""Jobs over labelled reports: reload, features, the cluster classifier, per-cluster files.

Labelled rows come from an earlier clustering run as text. They are read by
column name and their types restored by name; the classifier then learns each
report's cluster from its shape, duration and time gap.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import parse
from sightline.operators import classify, features
from sightline.operators.medians import exact_medians
from sightline.operators.ordering import sequence_by_time
from sightline.plans._sql import LABELED_CTE
from sightline.plans.points import coerce_point_columns
from sightline.plans.reports import gaps_frame
from sightline.session import fresh_path, materialise
from sightline.sources import csv, tables

log = logging.getLogger(__name__)

# --- reload and describe ----------------------------------------------------

RELOAD_LABELED_REPORTS_SQL = f"""
WITH {LABELED_CTE}
SELECT row_id, state, shape, duration, latitude, longitude, gap_minutes, label FROM labeled
"""


def reload_labeled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with numeric and integer types restored by column name.

    ``prediction`` is dropped and ``diffMins`` becomes ``gap_minutes``; values
    that do not parse become NULL and no row is dropped.
    """
    return tables.labeled_reports(spark, folder)


SHAPE_FREQUENCY_INDEX_SQL = """
SELECT shape, count(*)::BIGINT AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, shape) - 1 AS DOUBLE) AS shape_index
FROM labeled_reports WHERE shape IS NOT NULL GROUP BY shape
"""


def shape_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes encoded by frequency: the most frequent gets 0; ties by text ascending."""
    return features.shape_frequency(tables.labeled_reports_text(spark, folder).select("shape"))


SHAPE_MIX_BY_CLUSTER_SQL = f"""
WITH {LABELED_CTE}
SELECT label, shape, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM labeled WHERE label IS NOT NULL GROUP BY label, shape
"""


def shape_mix_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each shape (NULL as its own group) within each labelled cluster.

    Counts are aggregated first; the per-label totals then come from a window
    over the small (label, shape) table, never over the rows.
    """
    rows = tables.labeled_reports(spark, folder).filter(F.col("label").isNotNull())
    counts = rows.groupBy("label", "shape").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("label"))
    return counts.select("label", "shape", "n", (F.col("n") / total).alias("share"))


SPLIT_LABELED_REPORTS_SQL = """
SELECT row_id,
       ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.6 AS is_train
FROM labeled_reports
"""


def split_labeled_reports(spark: SparkSession, folder: str, fraction: float = 0.6,
                          seed: int = 42) -> DataFrame:
    """Mark each labelled row for training or hold-out, about ``fraction`` to training.

    The side follows from a hash of ``row_id``, so it is reproducible and does
    not depend on partitioning or on the order rows are read.
    """
    rows = tables.labeled_reports_text(spark, folder).select("row_id")
    return rows.select("row_id", classify.is_train(F.col("row_id"), fraction, seed).alias("is_train"))


PREDICTION_AGREEMENT_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(prediction), '[+-]?\\d+') THEN TRY_CAST(trim(prediction) AS INTEGER) END AS p,
         CASE WHEN regexp_full_match(trim(label), '[+-]?\\d+') THEN TRY_CAST(trim(label) AS INTEGER) END AS l
  FROM labeled_reports)
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE p = l)::BIGINT AS matches,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p = l)) / count(*) END AS accuracy
FROM t WHERE p IS NOT NULL AND l IS NOT NULL
"""


def prediction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stored predictions: share of rows whose prediction equals the label."""
    raw = tables.labeled_reports_text(spark, folder)
    typed = raw.select(
        parse.integer("prediction").alias("prediction"), parse.integer("label").alias("label")
    )
    return classify.accuracy(typed)


def write_cluster_location_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write latitude and longitude of labelled rows to one CSV folder per cluster.

    One pass: every task writes its rows into the ``label=<n>`` sub-folders of
    the labels it holds (so a large cluster is written by many tasks). Rows
    with no label are not written. Returns the folder read back, with the
    label taken from the sub-folder name.
    """
    root = out_dir or fresh_path(spark, "cluster_location_files")
    rows = tables.labeled_reports(spark, folder).filter(F.col("label").isNotNull())
    csv.write_csv_by(rows.select("latitude", "longitude", "label"), root, "label")
    back = csv.read_csv_text(spark, root)
    return back.select(
        F.col("label").cast("int").alias("label"),
        parse.decimal("latitude").alias("latitude"),
        parse.decimal("longitude").alias("longitude"),
    )


# --- features and classifier -----------------------------------------------

TRAINING_FEATURE_TABLE_SQL = f"""
WITH {LABELED_CTE},
kept AS (SELECT * FROM labeled WHERE shape IS NOT NULL AND duration IS NOT NULL
                                 AND gap_minutes IS NOT NULL AND label IS NOT NULL),
idx AS (SELECT shape, CAST(row_number() OVER (ORDER BY count(*) DESC, shape) - 1 AS DOUBLE) AS shape_index
        FROM kept GROUP BY shape),
dev AS (SELECT count(*) AS n, stddev_samp(duration) AS sd, stddev_samp(gap_minutes) AS sg FROM kept)
SELECT row_id, shape_index,
       CASE WHEN dev.n > 1 AND dev.sd > 0 THEN duration / dev.sd ELSE 0.0 END AS duration_scaled,
       CASE WHEN dev.n > 1 AND dev.sg > 0 THEN gap_minutes / dev.sg ELSE 0.0 END AS gap_scaled,
       label
FROM kept JOIN idx USING (shape) CROSS JOIN dev
"""


def featured_rows(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature stages on complete labelled rows; return them and the featured rows."""
    rows = features.training_rows(tables.labeled_reports(spark, folder))
    model = features.fit_features(rows)
    return model, model.transform(rows)


def training_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's training rows: shape index, scaled duration and gap, label.

    Shape index by frequency and deviations (sample, not centred) are fitted on
    all complete rows; the three features are assembled into one vector in
    that order and also returned as columns.
    """
    _, featured = featured_rows(spark, folder)
    return features.feature_columns(featured).select(
        "row_id", "shape_index", "duration_scaled", "gap_scaled", "label"
    )


SHAPE_DURATION_BY_CLUSTER_SQL = f"""
WITH {LABELED_CTE}
SELECT label, shape, count(*)::BIGINT AS n, median(duration) AS median_duration, stddev_samp(duration) AS spread
FROM labeled WHERE shape IS NOT NULL AND duration IS NOT NULL AND gap_minutes IS NOT NULL AND label IS NOT NULL
GROUP BY label, shape
"""


def shape_duration_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Median and sample deviation of duration for each shape in each cluster, over the classifier's training rows.

    Shapes whose durations differ between clusters are what the classifier learns from.
    """
    rows = features.training_rows(tables.labeled_reports(spark, folder)).select("label", "shape", "duration")
    spread = rows.groupBy("label", "shape").agg(F.stddev_samp("duration").alias("spread"))
    return exact_medians(rows, ["label", "shape"], "duration").join(spread, ["label", "shape"]).select(
        "label", "shape", "n", F.col("median").alias("median_duration"), "spread")


@dataclass
class ClusterClassifier:
    """Fitted feature stages plus the cross-validated network, and how well they did."""

    features: PipelineModel
    network: PipelineModel
    k: int
    mean_accuracy: list[float]
    hidden_sizes: list[int | None]
    best_index: int
    holdout: DataFrame

    def pipeline(self) -> PipelineModel:
        """Feature stages and network as one model that scores raw labelled columns."""
        return PipelineModel(stages=[*self.features.stages, *self.network.stages])


@dataclass
class SavedClassifier:
    """The two halves of a saved classifier: feature stages with their shape index and deviations, and the network."""

    features: PipelineModel
    network: PipelineModel

    @classmethod
    def load(cls, path: str) -> SavedClassifier:
        """Load what :meth:`ClusterClassifier.pipeline` saved; nothing is fitted."""
        stages = PipelineModel.load(path).stages
        return cls(PipelineModel(stages[:-1]), PipelineModel(stages[-1:]))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``shape_index, duration_scaled, gap_scaled`` and ``prediction`` to rows of shape, duration and gap_minutes.

        The index and the prediction of a shape that training did not see are NULL.
        """
        scored = classify.predict(self.network, self.features.transform(rows).drop("shape_index"))
        known = F.col("shape_index") < features.unknown_shape_index(self.features)
        return features.feature_columns(scored).withColumns(
            {c: F.when(known, F.col(c)) for c in ("prediction", "shape_index")}
        ).select(*rows.columns, "shape_index", "duration_scaled", "gap_scaled", "prediction")


def fit_cluster_classifier(spark: SparkSession, folder: str, k: int = 10,
                           hidden_sizes: Sequence[int] | None = None, folds: int = 5,
                           tol: float = 0.1, max_iter: int = 100, block_size: int = 128,
                           fraction: float = 0.6, seed: int = 42) -> ClusterClassifier:
    """Features fitted on all complete rows, hash split, cross-validated network.

    Rows whose label is outside ``0..k-1`` cannot be learned from; in the hold-out set they stay.
    The featured rows are written once so the folds, the refit and the
    hold-out scoring all read the same rows.
    """
    feature_model, featured = featured_rows(spark, folder)
    featured = featured.select(
        "row_id", "label", features.FEATURES,
        classify.is_train(F.col("row_id"), fraction, seed).alias("is_train"),
    )
    featured = materialise(featured, "featured_labelled")
    train = featured.filter(F.col("is_train") & F.col("label").between(0, k - 1))
    holdout = featured.filter(~F.col("is_train"))
    cv = classify.cross_validate(
        train, k, hidden_sizes, folds, block_size, max_iter, tol, seed
    )
    return ClusterClassifier(
        features=feature_model, network=cv.model, k=k, mean_accuracy=cv.mean_accuracy,
        hidden_sizes=list(hidden_sizes) if hidden_sizes else [None],
        best_index=cv.best_index, holdout=holdout,
    )


def save_cluster_classifier(spark: SparkSession, folder: str, path: str | None = None, k: int = 10,
                            tol: float = 0.1) -> str:
    """Train the cluster classifier and save it with its shape index and deviations; returns its path."""
    path = path or fresh_path(spark, "saved_classifier")
    fit_cluster_classifier(spark, folder, k, tol=tol).pipeline().write().save(path)
    return path


def train_cluster_classifier(spark: SparkSession, folder: str, k: int = 10, tol: float = 0.1,
                             hidden_sizes: Sequence[int] | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Train the cluster classifier and predict the hold-out rows.

    Writes under one folder: hold-out predictions as CSV with a header
    (``predictions/``), the fitted pipeline (``model/``) and a one-row
    summary with mean fold accuracy and hold-out accuracy (``summary/``).
    Returns ``row_id, label, prediction`` for every hold-out row.
    """
    root = out_dir or fresh_path(spark, "cluster_classifier")
    fitted = fit_cluster_classifier(spark, folder, k, hidden_sizes, tol=tol)
    scored = classify.predict(fitted.network, fitted.holdout).select("row_id", "label", "prediction")
    scored = materialise(scored, "holdout_predictions")
    csv.write_csv(scored, f"{root}/predictions")
    fitted.pipeline().write().save(f"{root}/model")
    holdout_acc = classify.accuracy(scored).first()
    mean_fold = float(fitted.mean_accuracy[fitted.best_index])
    spark.createDataFrame(
        [(float(mean_fold), holdout_acc.accuracy, holdout_acc.n)],
        "mean_fold_accuracy double, holdout_accuracy double, holdout_rows bigint",
    ).write.parquet(f"{root}/summary")
    log.info("classifier: mean fold accuracy %.4f, hold-out accuracy %s", mean_fold, holdout_acc.accuracy)
    return scored


def tune_classifier_hidden_size(spark: SparkSession, folder: str,
                                hidden_sizes: Sequence[int] = (4, 6, 8, 12), k: int = 10,
                                tol: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Choose the hidden layer size by 5-fold cross-validated accuracy.

    One row per size with its mean fold accuracy; ``chosen`` marks the best
    (smaller size on ties). The chosen network, refitted on all training rows,
    is saved under ``out_dir``.
    """
    sizes = list(hidden_sizes)
    fitted = fit_cluster_classifier(spark, folder, k, sizes, tol=tol)
    root = out_dir or fresh_path(spark, "tuned_classifier")
    fitted.pipeline().write().save(f"{root}/model")
    best = max(range(len(sizes)), key=lambda i: (fitted.mean_accuracy[i], -sizes[i]))
    return spark.createDataFrame(
        [(h, float(a), i == best) for i, (h, a) in enumerate(zip(sizes, fitted.mean_accuracy))],
        "hidden_size int, mean_accuracy double, chosen boolean",
    )


def score_feature_rows(spark: SparkSession, folder: str, k: int = 10, tol: float = 0.1,
                       model_path: str | None = None) -> DataFrame:
    """Predict the cluster of rows already in feature space with the trained network.

    ``col1, col2, col3`` are the shape index, scaled duration and scaled gap;
    they are not re-indexed or re-scaled. A row with a NULL or NaN feature gets
    a NULL prediction. With ``model_path`` the classifier saved there is used,
    else one is trained and saved first.
    """
    model = SavedClassifier.load(model_path or save_cluster_classifier(spark, folder, k=k, tol=tol))
    rows = tables.score_rows(spark, folder)
    cols = ["col1", "col2", "col3"]
    assembled = VectorAssembler(
        inputCols=cols, outputCol=features.FEATURES, handleInvalid="keep"
    ).transform(rows)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    scored = classify.predict(model.network, assembled)
    return scored.select(
        "request_id", F.when(complete, F.col("prediction")).cast("int").alias("prediction")
    )


def predict_report_clusters(spark: SparkSession, folder: str, k: int = 10, tol: float = 0.1,
                            model_path: str | None = None) -> DataFrame:
    """Predict the cluster of every cleaned report from shape, duration and gap.

    Uses the classifier trained on labelled reports, with its fitted shape
    index and deviations: the one saved at ``model_path``, or one that is trained
    and saved first. A shape never seen in training gets a NULL prediction.
    """
    model = SavedClassifier.load(model_path or save_cluster_classifier(spark, folder, k=k, tol=tol))
    rows = gaps_frame(spark, folder).select("report_id", "row_index", "shape", "duration", "gap_minutes")
    return model.predict(rows).select("report_id", "row_index", "prediction")


def score_points_with_saved_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predict the cluster of raw points with a classifier that was trained and saved before.

    Complete points (no zero duration or latitude) are put in the order of time and
    ``point_id``, which gives each its gap. Scoring loads the classifier and fits
    nothing; only without ``model_path`` is one trained and saved first.
    """
    model = SavedClassifier.load(model_path or save_cluster_classifier(spark, folder))
    rows = coerce_point_columns(spark, folder)
    complete = (F.col("duration") != 0) & (F.col("latitude") != 0) & F.col("shape").isNotNull() & F.col("ts").isNotNull()
    for column in ("duration", "latitude", "longitude"):
        complete = complete & F.col(column).isNotNull() & ~F.isnan(column)
    ordered = sequence_by_time(rows.filter(complete), "ts", ("point_id",))
    return model.predict(ordered.select("point_id", "shape", "duration", "gap_minutes")).select(
        "point_id", "shape_index", "duration_scaled", "gap_scaled", "prediction")


def classifier_quality_by_cluster(spark: SparkSession, folder: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    """Precision and recall of a saved classifier for each cluster, on the hold-out rows.

    One row for each of the ``k`` clusters and for any other label that hold-out
    rows carry: ``n`` rows have that label, ``predicted`` that prediction and
    ``correct`` both. Precision and recall are NULL where nothing was predicted
    or labelled.
    """
    model = SavedClassifier.load(model_path or save_cluster_classifier(spark, folder, k=k))
    rows = features.training_rows(tables.labeled_reports(spark, folder)).filter(~classify.is_train(F.col("row_id")))
    pairs = model.predict(rows).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
    every = spark.range(k).select(F.col("id").cast("int").alias("label"), *(none.alias(c) for c in ("n", "predicted", "correct")))
    counted = every.union(pairs.select("label", "n", none, hit)).union(pairs.select("prediction", none, "n", none))
    return counted.groupBy("label").agg(
        *(F.sum(c).alias(c) for c in ("n", "predicted", "correct"))
    ).withColumns({"precision": F.try_divide("correct", "predicted"), "recall": F.try_divide("correct", "n")})
