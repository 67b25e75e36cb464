"""Classifier features: shape index by frequency and durations scaled by deviation.

The features are an MLlib ``Pipeline`` so the fitted vocabulary and deviations
travel with the model: the same fitted stages turn training rows, new reports
and hold-out rows into features. Fitting collects only the shape vocabulary
(distinct shapes with counts) and two deviations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = "features"
REQUIRED = ("shape", "duration", "gap_minutes", "label")


def shape_frequency(rows: DataFrame, column: str = "shape") -> DataFrame:
    """Distinct texts with their counts and a 0-based index by descending count.

    Equal counts are ordered by text ascending (code point order). The ranking
    runs over the distinct values only, never over the rows.
    """
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(column).asc()))
    return counts.select(column, "n", (order - 1).cast("double").alias(f"{column}_index"))


def training_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows that have every value a feature needs."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return labelled.filter(cond)


def feature_stages(handle_invalid: str = "keep") -> Pipeline:
    """Shape index by frequency, then duration and gap divided by their sample deviations.

    Values are not centred; a zero deviation (or a single row) scales to 0.
    ``features`` holds ``[shape_index, duration_scaled, gap_scaled]``. Unseen
    shapes get the index after the last known shape when ``handle_invalid`` is
    ``"keep"``.
    """
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="shape", outputCol="shape_index",
                stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
            ),
            VectorAssembler(inputCols=["duration", "gap_minutes"], outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withStd=True, withMean=False),
            VectorAssembler(inputCols=["shape_index", "_scaled"], outputCol=FEATURES),
        ]
    )


def fit_features(rows: DataFrame) -> PipelineModel:
    """Fit the feature stages on complete labelled rows."""
    return feature_stages().fit(rows)


def unknown_shape_index(model: PipelineModel) -> float:
    """The index the fitted stages give to a shape not seen when fitting."""
    return float(len(model.stages[0].labelsArray[0]))


def feature_columns(featured: DataFrame) -> DataFrame:
    """Split ``features`` into ``shape_index, duration_scaled, gap_scaled``."""
    arr = vector_to_array(F.col(FEATURES))
    return featured.withColumns(
        {"shape_index": arr[0], "duration_scaled": arr[1], "gap_scaled": arr[2]}
    )
