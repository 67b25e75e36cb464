"""Cluster classifier: a reproducible split, a multilayer perceptron, cross-validation.

MLlib trains the network and runs the folds; this module fixes the parts
that must be reproducible at any partitioning: the train/hold-out split is a
hash of the row key, not a random draw per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.features import FEATURES


def hash_fraction(key: Column, seed: int = 42) -> Column:
    """A number in [0, 1) from the md5 of ``'<seed>:<key>'``: its first 8 hex digits / 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def is_train(key: Column, fraction: float = 0.6, seed: int = 42) -> Column:
    """True for rows that go to training: the same key always falls on the same side."""
    return hash_fraction(key, seed) < F.lit(fraction)


def layers(k: int, hidden: int | None = None) -> list[int]:
    """Network shape: 3 inputs, a hidden layer ((3 + k) // 2 by default), k outputs."""
    return [3, hidden if hidden is not None else (3 + k) // 2, k]


def network(k: int, hidden: int | None = None, block_size: int = 128, max_iter: int = 100,
            tol: float = 0.1, seed: int = 42) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol=FEATURES, labelCol="label_value", predictionCol="prediction",
        layers=layers(k, hidden), blockSize=block_size, maxIter=max_iter, tol=tol, seed=seed,
    )


@dataclass
class CrossValidated:
    """A cross-validated network: the refitted best model and per-setting fold accuracy."""

    model: PipelineModel
    mean_accuracy: list[float]
    settings: list[dict]
    best_index: int


def cross_validate(train: DataFrame, k: int, hidden_sizes: Sequence[int] | None = None,
                   folds: int = 5, block_size: int = 128, max_iter: int = 100,
                   tol: float = 0.1, seed: int = 42, parallelism: int = 2) -> CrossValidated:
    """k-fold cross-validation of the network on ``features``/``label`` rows.

    ``hidden_sizes`` is the grid of hidden-layer sizes (None: just the default
    size). Folds are disjoint and cover every training row. The best setting
    (highest mean accuracy, earliest on ties) is refitted on all rows.
    """
    mlp = network(k, None, block_size, max_iter, tol, seed)
    grid_builder = ParamGridBuilder()
    if hidden_sizes:
        grid_builder = grid_builder.addGrid(mlp.layers, [layers(k, h) for h in hidden_sizes])
    grid = grid_builder.build()
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label_value", predictionCol="prediction", metricName="accuracy"
    )
    cv = CrossValidator(
        estimator=Pipeline(stages=[mlp]), estimatorParamMaps=grid, evaluator=evaluator,
        numFolds=folds, seed=seed, parallelism=parallelism,
    )
    rows = train.withColumn("label_value", F.col("label").cast("double"))
    fitted: CrossValidatorModel = cv.fit(rows)
    metrics = [float(m) for m in fitted.avgMetrics]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    return CrossValidated(fitted.bestModel, metrics, grid, best)


def predict(model: PipelineModel, featured: DataFrame) -> DataFrame:
    """Apply a fitted network; ``prediction`` becomes an int."""
    return model.transform(featured).withColumn("prediction", F.col("prediction").cast("int"))


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: rows with both values present, matches, and matches / rows (NULL for none)."""
    both = df.filter(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction) == F.col(label)).alias("matches"),
    ).withColumn(
        "accuracy", F.when(F.col("n") > 0, F.col("matches") / F.col("n")).cast("double")
    )
