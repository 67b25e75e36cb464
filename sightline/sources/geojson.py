"""Writing map layers as GeoJSON."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession


def feature(kind: str, coordinates: Sequence, **properties) -> dict:
    """One GeoJSON feature, such as ``feature("Point", [-120.5, 38.1], label=3)``."""
    return {"type": "Feature", "geometry": {"type": kind, "coordinates": coordinates}, "properties": properties}


def outline_feature(ring: Sequence[Sequence[float]], **properties) -> dict:
    """A closed ring of corners as a polygon, or as a line or point if it has no area."""
    corners = [list(p) for p in ring]
    if len(corners) > 3:
        return feature("Polygon", [corners], **properties)
    if len(corners) == 3:
        return feature("LineString", corners[:2], **properties)
    return feature("Point", corners[0], **properties)


def write_geojson(spark: SparkSession, features: Iterable[dict], path: str) -> None:
    """Write features into one new file, on any file system that Spark knows.

    The features pass through the caller's process: this is for map layers of few
    shapes, not for tables of points. An existing file is an error.
    """
    text = json.dumps({"type": "FeatureCollection", "features": list(features)})
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(text.encode())
    finally:
        out.close()
