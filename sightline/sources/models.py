"""Saving and loading cluster-centre models.

Centre sets are saved in MLlib's own k-means model format, so any Spark job
can load them with the standard API. The RDD-based ``KMeansModel`` is used
because it can be built straight from a list of centres and keeps their
order, so label i of a loaded model is centre i of the saved set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.mllib.clustering import KMeansModel as CentreModel
from pyspark.mllib.linalg import Vectors
from pyspark.sql import SparkSession

from sightline.functions.geometry import Centre


def save_centres(spark: SparkSession, centres: Sequence[Centre], path: str) -> None:
    """Save centres ``(label, x, y)`` as a k-means model; labels must be 0..k-1."""
    ordered = sorted(centres)
    if [c[0] for c in ordered] != list(range(len(ordered))):
        raise ValueError("centre labels must be 0..k-1 to keep their numbering")
    model = CentreModel([Vectors.dense([c[1], c[2]]) for c in ordered])
    model.save(spark.sparkContext, path)


def load_centres(spark: SparkSession, path: str) -> list[Centre]:
    """Load a saved k-means model's centres as ``(label, x, y)`` in model order."""
    model = CentreModel.load(spark.sparkContext, path)
    return [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters)]
