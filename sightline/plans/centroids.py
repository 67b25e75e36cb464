"""Jobs over saved cluster centres: reshaping, saving and applying them to reports.

Assignment embeds one model's k centres in a generated expression, so
labelling the reports is a narrow map with no join and no shuffle; counts and
costs are then small grouped aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import vectors
from sightline.operators import centres as centre_ops
from sightline.operators.outlines import cluster_outlines
from sightline.plans._sql import CLEAN_CTE, LABELED_CTE, LATEST_CTE, TAGGED_FEED_CTE, nearest_centre_cte
from sightline.plans.reports import cleaned, upsert_latest_reports
from sightline.session import fresh_path, materialise
from sightline.sources import geojson, models, tables

# --- reshaping stored centres -------------------------------------------------

EXPLODE_CENTROID_COORDINATES_SQL = """
SELECT model_id, label, CAST(p - 1 AS INTEGER) AS pos, centroid[p] AS value
FROM centroid_sets, range(1, len(centroid) + 1) AS r(p)
"""


def explode_centroid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per coordinate of each stored centre, with its 0-based position."""
    return vectors.explode_coordinates(
        tables.centroid_sets(spark, folder), "centroid", keep=("model_id", "label")
    )


UNPACK_CENTROID_COORDINATES_SQL = """
SELECT model_id, label, centroid[1] AS longitude, centroid[2] AS latitude FROM centroid_sets
"""


def unpack_centroid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored centre as named ``longitude`` (element 0) and ``latitude`` (element 1)."""
    return centre_ops.unpack_centroids(tables.centroid_sets(spark, folder))


def centroid_coordinates_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored centre as an array of texts that read back as the same doubles."""
    return tables.centroid_sets(spark, folder).select(
        "model_id", "label", vectors.coordinates_as_text("centroid").alias("coords")
    )


def save_load_centroid_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save every stored centre set as a k-means model, load each back, read k and centres.

    One model folder per ``model_id``; label i of a loaded model is the stored
    centre with label i.
    """
    root = out_dir or fresh_path(spark, "centroid_models")
    sets = tables.centroid_sets(spark, folder)
    rows = []
    for model_id in centre_ops.model_ids(sets):
        path = f"{root}/model_id={model_id}"
        models.save_centres(spark, centre_ops.model_centres(sets, model_id), path)
        loaded = models.load_centres(spark, path)
        rows.extend((model_id, len(loaded), label, x, y) for label, x, y in loaded)
    return spark.createDataFrame(
        rows, "model_id int, k int, label int, longitude double, latitude double"
    )


# --- applying a saved model to the cleaned reports ----------------------------

def assigned_reports(spark: SparkSession, folder: str, model_id: int = 1, *extra: str) -> DataFrame:
    """Cleaned reports labelled with the nearest centre of a saved model."""
    centres = centre_ops.model_centres(tables.centroid_sets(spark, folder), model_id)
    return centre_ops.assign(cleaned(spark, folder, *extra), centres)


ASSIGN_GIVEN_CENTROIDS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {nearest_centre_cte(1)}
SELECT report_id, ts, longitude, latitude, label, sq_distance FROM assigned
"""


def assign_given_centroids(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Label every cleaned report with the nearest centre of a saved model.

    Squared planar distance in degrees; ties go to the smaller label. Repeated
    reports stay.
    """
    return assigned_reports(spark, folder, model_id).select(
        "report_id", "ts", "longitude", "latitude", "label", "sq_distance"
    )


REPORT_CLUSTER_COUNTS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {nearest_centre_cte(1)},
sizes AS (SELECT label, count(*) AS n, sum(sq_distance) AS sse FROM assigned GROUP BY label)
SELECT c.label, c.cx AS centre_longitude, c.cy AS centre_latitude,
       coalesce(s.n, 0)::BIGINT AS n, coalesce(s.sse, 0.0) AS sse
FROM centres c LEFT JOIN sizes s USING (label)
"""


def report_cluster_counts(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Per centre of a saved model: its coordinates, reports assigned to it and their cost.

    Centres with no reports are listed with ``n = 0`` and ``sse = 0``.
    """
    centres = centre_ops.model_centres(tables.centroid_sets(spark, folder), model_id)
    assigned = centre_ops.assign(cleaned(spark, folder), centres)
    return centre_ops.cluster_counts(assigned, centres)


STATE_CLUSTER_COUNTS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {nearest_centre_cte(1)}
SELECT state, label, count(*)::BIGINT AS n FROM assigned GROUP BY state, label
"""


def state_cluster_counts(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Cleaned reports per (state text, cluster of a saved model); absent pairs are omitted."""
    return assigned_reports(spark, folder, model_id).groupBy("state", "label").agg(
        F.count(F.lit(1)).alias("n")
    )


YEARLY_CLUSTER_COUNTS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {nearest_centre_cte(1)}
SELECT CAST(year(ts) AS INTEGER) AS year, label, count(*)::BIGINT AS n FROM assigned GROUP BY 1, 2
"""


def yearly_cluster_counts(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Cleaned reports per (event year, cluster of a saved model)."""
    return assigned_reports(spark, folder, model_id).groupBy(
        F.year("ts").alias("year"), "label"
    ).agg(F.count(F.lit(1)).alias("n"))


CLUSTER_DRIFT_BY_YEAR_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {nearest_centre_cte(1)},
means AS (SELECT label, CAST(year(ts) AS INTEGER) AS year, count(*)::BIGINT AS n, avg(longitude) AS x, avg(latitude) AS y
          FROM assigned GROUP BY 1, 2)
SELECT label, year, n, x AS mean_longitude, y AS mean_latitude, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS drift
FROM means WINDOW w AS (PARTITION BY label ORDER BY year)
"""


def cluster_drift_by_year(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Per cluster and event year the mean location of its reports, and how far it moved since the year before.

    ``drift`` is a planar distance in degrees. Years without reports are skipped; a
    cluster's first year has none. Only the yearly means are put in order.
    """
    means = assigned_reports(spark, folder, model_id).groupBy("label", F.year("ts").alias("year")).agg(
        F.count("*").alias("n"), F.avg("longitude").alias("mean_longitude"), F.avg("latitude").alias("mean_latitude"))
    by_year = Window.partitionBy("label").orderBy("year")
    moved = [F.col(c) - F.lag(c).over(by_year) for c in ("mean_longitude", "mean_latitude")]
    return means.withColumn("drift", F.sqrt(moved[0] * moved[0] + moved[1] * moved[1]))


DAILY_CLUSTER_BURSTS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {LATEST_CTE}, {nearest_centre_cte(1, "latest")},
days AS (SELECT label, CAST(ts AS DATE) AS day, count(*)::BIGINT AS n FROM assigned GROUP BY 1, 2),
before AS (SELECT d.label, d.day, d.n, coalesce(b.n, 0) AS m FROM days d CROSS JOIN range(1, 29) AS r(ago)
           LEFT JOIN days b ON b.label = d.label AND b.day = d.day - CAST(ago AS INTEGER))
SELECT label, day, n, avg(m) AS usual, stddev_samp(m) AS spread,
       CASE WHEN max(m) > min(m) THEN (n - avg(m)) / stddev_samp(m) END AS score
FROM before GROUP BY label, day, n
"""


def daily_cluster_bursts(spark: SparkSession, folder: str, model_id: int = 1, days: int = 28) -> DataFrame:
    """Per cluster and day, how far the number of reports exceeds that of the ``days`` days before.

    ``usual`` and ``spread`` are mean and sample deviation of the daily numbers
    before, days without reports counting as 0; ``score`` is the excess in spreads,
    null when there is no spread. A report delivered several times counts once. A
    window sees daily counts only, at most one row per calendar day and cluster.
    """
    centres = centre_ops.model_centres(tables.centroid_sets(spark, folder), model_id)
    counts = centre_ops.assign(upsert_latest_reports(spark, folder), centres).groupBy(
        "label", F.to_date("ts").alias("day")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("label").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    total, squares = (F.coalesce(F.sum(v).over(before), F.lit(0)) for v in (F.col("n"), F.col("n") * F.col("n")))
    # Whole numbers up to the division, so equal days have no spread at all.
    spread = F.sqrt((days * squares - total * total) / (days * (days - 1)))
    return counts.select("label", "day", "n", (total / days).alias("usual"), spread.alias("spread")).withColumn(
        "score", F.when(F.col("spread") > 0, (F.col("n") - F.col("usual")) / F.col("spread")))


def publish_cluster_map(spark: SparkSession, folder: str, model_id: int = 1, share: float = 0.95,
                        out_dir: str | None = None) -> DataFrame:
    """Publish a saved model's clusters as a map layer: outline, centre and number of reports of each.

    An outline holds the ``share`` of a cluster's reports that lie nearest to its
    centre (see :func:`sightline.operators.outlines.cluster_outlines`), so a few
    reports with a wrong sign don't stretch it. Writes the table (``clusters/``) and
    ``clusters.geojson``, which has an outline and a centre for each cluster with its
    label and ``n``.
    """
    root = out_dir or fresh_path(spark, "cluster_map")
    centres = centre_ops.model_centres(tables.centroid_sets(spark, folder), model_id)
    outlines = cluster_outlines(centre_ops.assign(cleaned(spark, folder), centres), share)
    layer = outlines.join(centre_ops.centre_table(spark, centres), "label").select(
        "label", "n", "n_inner", "centre_longitude", "centre_latitude", "area", "outline")
    layer = materialise(layer, "clusters", f"{root}/clusters")
    features = []
    for row in layer.orderBy("label").collect():
        features.append(geojson.outline_feature(row.outline, label=row.label, n=row.n))
        features.append(geojson.feature("Point", [row.centre_longitude, row.centre_latitude], label=row.label, n=row.n))
    geojson.write_geojson(spark, features, f"{root}/clusters.geojson")
    return layer


FARTHEST_REPORTS_FROM_CENTRES_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {nearest_centre_cte(1)}
SELECT CAST(row_number() OVER (ORDER BY sq_distance DESC, report_id, longitude, latitude) AS INTEGER) AS rank,
       report_id, longitude, latitude, label, sq_distance
FROM assigned ORDER BY sq_distance DESC, report_id, longitude, latitude LIMIT 100
"""


def farthest_reports_from_centres(spark: SparkSession, folder: str, model_id: int = 1,
                                  top: int = 100) -> DataFrame:
    """The ``top`` cleaned reports farthest from every centre of a saved model.

    A per-task top-k followed by one small merge; nothing else is sorted.
    """
    order = [
        F.col("sq_distance").desc(), F.col("report_id").asc(),
        F.col("longitude").asc(), F.col("latitude").asc(),
    ]
    best = assigned_reports(spark, folder, model_id).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "report_id", "longitude", "latitude", "label", "sq_distance",
    )


CLUSTER_COST_GIVEN_MODELS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE},
numbered AS (SELECT *, row_number() OVER () AS source_row FROM clean),
centres AS (SELECT DISTINCT model_id, label, centroid[1] AS cx, centroid[2] AS cy FROM centroid_sets),
best AS (
  SELECT c.model_id, n.source_row,
         min((n.longitude - c.cx) * (n.longitude - c.cx) + (n.latitude - c.cy) * (n.latitude - c.cy)) AS d
  FROM numbered n, centres c GROUP BY 1, 2),
ks AS (SELECT model_id, count(*) AS k FROM centres GROUP BY 1),
points AS (SELECT count(*) AS n FROM clean)
SELECT ks.model_id, CAST(ks.k AS INTEGER) AS k, points.n::BIGINT AS n,
       coalesce(sum(best.d), 0.0) AS sse,
       CASE WHEN points.n > 0 THEN coalesce(sum(best.d), 0.0) / points.n END AS mse,
       CASE WHEN points.n > 0 THEN sqrt(coalesce(sum(best.d), 0.0) / points.n) END AS rms
FROM ks CROSS JOIN points LEFT JOIN best ON best.model_id = ks.model_id
GROUP BY ks.model_id, ks.k, points.n
"""


def cluster_cost_given_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score every saved model on the cleaned reports: SSE, mean and root mean squared distance.

    All models are scored in a single pass over the reports.
    """
    sets = tables.centroid_sets(spark, folder)
    models_ = [(m, centre_ops.model_centres(sets, m)) for m in centre_ops.model_ids(sets)]
    return centre_ops.model_costs(cleaned(spark, folder), models_).select(
        F.col("model_id").cast("int"), F.col("k").cast("int"), "n", "sse", "mse", "rms"
    )


SILHOUETTE_GIVEN_MODELS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE},
p AS (SELECT row_number() OVER () AS i, longitude AS x, latitude AS y FROM clean),
c AS (SELECT DISTINCT model_id, label, centroid[1] AS cx, centroid[2] AS cy FROM centroid_sets),
near AS (SELECT model_id, i, x, y, label, row_number() OVER (
           PARTITION BY model_id, i ORDER BY (x - cx) * (x - cx) + (y - cy) * (y - cy), label) AS r FROM p, c),
a AS (SELECT model_id, i, x, y, label FROM near WHERE r = 1),
apart AS (
  SELECT a.model_id, a.i, a.label = b.label AS same, count(*) AS n,
         sum((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS total
  FROM a JOIN a AS b ON a.model_id = b.model_id GROUP BY a.model_id, a.i, a.label, b.label),
scored AS (
  SELECT model_id, i, max(n) FILTER (WHERE same) AS n, max(total) FILTER (WHERE same) AS own, min(total / n) FILTER (WHERE NOT same) AS other
  FROM apart GROUP BY model_id, i)
SELECT model_id, (SELECT count(DISTINCT label) FROM a WHERE a.model_id = s.model_id)::INTEGER AS k_used, count(*)::BIGINT AS n,
  CASE WHEN count(other) > 0 THEN avg(
    CASE WHEN n = 1 OR greatest(own / (n - 1), other) = 0 THEN 0 ELSE (other - own / (n - 1)) / greatest(own / (n - 1), other) END) END
    AS silhouette
FROM scored s GROUP BY model_id
"""


def silhouette_given_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare saved models of different size by how well they separate the cleaned reports.

    Cost always falls with more centres; the silhouette does not (see
    :func:`sightline.operators.centres.silhouettes`).
    """
    sets = tables.centroid_sets(spark, folder)
    models_ = [(m, centre_ops.model_centres(sets, m)) for m in centre_ops.model_ids(sets)]
    return centre_ops.silhouettes(cleaned(spark, folder), models_)


JOIN_REPORT_CENTROIDS_SQL = f"""
WITH {LABELED_CTE},
centres AS (SELECT DISTINCT label, centroid[1] AS cx, centroid[2] AS cy FROM centroid_sets WHERE model_id = 1)
SELECT row_id, l.label, longitude, latitude, cx AS centre_longitude, cy AS centre_latitude,
       (longitude - cx) * (longitude - cx) + (latitude - cy) * (latitude - cy) AS sq_distance
FROM labeled l JOIN centres c ON l.label = c.label
"""


def join_report_centroids(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Attach to each labelled report its cluster's centre and the squared distance to it.

    An inner equi-join on label against the model's k centres (broadcast);
    rows with no label or no such centre are left out.
    """
    centres = centre_ops.model_centres(tables.centroid_sets(spark, folder), model_id)
    labelled = tables.labeled_reports(spark, folder)
    return centre_ops.attach_centres(labelled, centres).select(
        "row_id", "label", "longitude", "latitude",
        "centre_longitude", "centre_latitude", "sq_distance",
    )
