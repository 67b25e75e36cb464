"""Where jobs keep the tables they write.

Every job that materialises data (a lineage cut, an output table, a saved
model) writes below one shared root. The root is the folder the cluster names
in ``spark.checkpoint.dir`` (or a checkpoint directory set on the context), so
all executors see it and lost executors can be replaced without losing
written work. A job never invents a machine-local folder on a cluster; only a
``local[...]`` session with no checkpoint folder gets a private scratch folder,
which is what unit tests and notebooks need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_SUBDIR = "sightline"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's written tables.

    Read from the running context first, then from the ``spark.checkpoint.dir``
    setting. A local-mode session with neither gets a fresh scratch folder that
    also becomes its checkpoint directory; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs write their intermediate and output tables there"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/{_OUTPUT_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    This cuts the lineage: later stages, retries and repeated actions read the
    written files instead of recomputing upstream shuffles, and every consumer
    sees exactly the same rows (which matters when the rows carry partition
    positions or sampled boundaries).
    """
    spark = df.sparkSession
    target = path or fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
