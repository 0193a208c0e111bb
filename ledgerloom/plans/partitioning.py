"""Keeping every core busy when an input arrives in too few splits.

A table stored as one small file (or one row group) is read by one task;
every expansion after it (entries per ratio row, lines per file) then runs
on one core.  ``spread`` checks how many splits the scan produces and, only
when that is below the cluster's parallelism, redistributes the rows
round-robin.  Large inputs already have many splits, so on a cluster this
is a no-op and adds no shuffle.  Filters and column pruning are still
pushed below the redistribution into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least the cluster's parallelism in partitions when its scan has fewer.

    Meant for a plain file scan: counting its splits plans the scan but runs
    no job.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
