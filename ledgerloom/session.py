"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job expects: UTC times and adaptive execution with
# partition coalescing and skew-join splitting.  (Writes ask for dynamic
# partition overwrite themselves.)
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (safe on a live session)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


WORKSPACE_KEY = "spark.ledgerloom.workspace"


def workspace(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    set on the context); jobs never fall back to a machine-local folder.  A
    session started without either (a laptop run, tests) names one with
    :func:`ensure_workspace`.
    """
    folder = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORKSPACE_KEY, None)
              or spark.sparkContext.getCheckpointDir())
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return folder.rstrip("/")


def ensure_workspace(spark: SparkSession, default_folder: str) -> str:
    """Return the session's checkpoint folder; only when none is set, use ``default_folder``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORKSPACE_KEY, None)
    if not folder:
        folder = default_folder
        spark.conf.set(WORKSPACE_KEY, folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def dataset_folder(spark: SparkSession, source_folder: str, area: str) -> str:
    """Folder for tables a job derives from the tables in ``source_folder``.

    Outputs of different input folders never mix: the folder name carries a
    short digest of the input location.
    """
    source = source_folder.rstrip("/") if "://" in source_folder else os.path.abspath(source_folder)
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{workspace(spark)}/ledgerloom/{digest}/{area}"


def cut_lineage(df):
    """Materialise ``df`` in the shared folder (reliable checkpoint) and return it.

    The checkpoint folder is the session's ``spark.checkpoint.dir``; it is
    set on the context when the context was started without it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(workspace(df.sparkSession))
    return df.checkpoint()
