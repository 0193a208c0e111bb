"""Tables whose rows are replaced by writing new ones beside the old.

A job adds its rows under a version of its own.  Only when all of them are
written does one small file name that version the current one, for each key that
the job covers.  Readers see whole versions only: a job that fails or
stops leaves the table as it was, and one that runs again never adds to its
earlier rows.  Replaced versions stay in the folder until somebody deletes them.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


#: Partitions whose files a task writes at once, and the size of their row groups: together they bound what it buffers.
OPEN_FILES, ROW_GROUP_BYTES = 40, 16 << 20
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def written_as_they_come(spark: SparkSession):
    """Inside, rows go to the files of their partitions as they come.

    Otherwise each task first sorts all its rows by partition, which takes memory and
    disk for everything it writes.  Only rows beyond ``OPEN_FILES`` partitions are still sorted.
    """
    before = spark.conf.get(_OPEN_FILES_KEY, None)
    spark.conf.set(_OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES_KEY)
        else:
            spark.conf.set(_OPEN_FILES_KEY, before)


def new_version() -> str:
    """An id that no other job has; its first letter keeps it text as the name of a partition."""
    return f"run-{uuid.uuid4().hex}"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` with ``schema`` (StructType or DDL text), or an empty frame when
    nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def add_rows(rows: DataFrame, folder: str, partition_by: list[str]) -> None:
    """Write rows beside those of other versions; no reader sees them yet.  They have a column ``run_id``."""
    with written_as_they_come(rows.sparkSession):
        (rows.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy(*partition_by, "run_id").parquet(f"{folder}/rows"))


def make_current(keys: DataFrame, folder: str) -> None:
    """Let the versions in ``run_id`` replace all others for the keys beside them."""
    keys.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/current")


def current_versions(spark: SparkSession, folder: str, keys: T.StructType, where: Column | None = None) -> DataFrame:
    """The version in force of each key (all columns of ``keys``): the keys and run_id.  A row per key."""
    names = keys.fieldNames()
    schema = T.StructType([*keys.fields, T.StructField("run_id", T.StringType()), T.StructField("committed_at", T.TimestampType())])
    commits = read_or_empty(spark, f"{folder}/current", schema)
    commits = commits if where is None else commits.where(where)
    return commits.groupBy(*names).agg(F.max_by("run_id", F.struct("committed_at", "run_id")).alias("run_id"))


def read_current(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], where: Column | None = None) -> DataFrame:
    """Rows of the versions in force, with their run_id; ``where`` is a condition on the keys.

    ``keys`` are columns of ``schema`` by which versions replace each other.
    """
    rows = read_or_empty(spark, f"{folder}/rows", T.StructType([*schema.fields, T.StructField("run_id", T.StringType())]))
    rows = rows if where is None else rows.where(where)
    versions = current_versions(spark, folder, T.StructType([schema[name] for name in keys]), where)
    return rows.join(versions, [*keys, "run_id"], "left_semi")
