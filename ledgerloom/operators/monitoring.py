"""Operations monitoring: execution status, skipped steps, latest runs, counts, alerts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVERITY_ORDER = {"danger": 0, "warning": 1, "info": 2}


def status_rollup(steps: DataFrame) -> DataFrame:
    """One status per execution: RUNNING, COMPLETED, FAILED (all failed) or PARTIAL."""
    counts = steps.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
        F.count_if(F.col("status").isin("RUNNING", "PENDING")).alias("running"))
    status = (F.when(F.col("running") > 0, "RUNNING")
              .when(F.col("failed") == 0, "COMPLETED")
              .when(F.col("failed") == F.col("steps"), "FAILED")
              .otherwise("PARTIAL"))
    return counts.select("execution_id", "steps", "failed", "skipped", "running", status.alias("status"))


def expected_skips(steps: DataFrame) -> DataFrame:
    """Per step: the status it should have when a run halts after its first failure.

    A step is SKIPPED when an earlier step (smaller step_order) of its
    execution FAILED and the step does not continue on error.  The window
    is per execution, and an execution holds a bounded list of steps.
    """
    earlier = (Window.partitionBy("execution_id").orderBy("step_order")
               .rangeBetween(Window.unboundedPreceding, -1))
    failed_before = F.coalesce(F.max((F.col("status") == "FAILED").cast("int")).over(earlier), F.lit(0)) == 1
    halts = ~F.coalesce(F.col("continue_on_error"), F.lit(False))
    expected = F.when(failed_before & halts, F.lit("SKIPPED")).otherwise(F.col("status"))
    return steps.select("execution_id", "step_order", "status", expected.alias("expected_status"),
                        (~expected.eqNullSafe(F.col("status"))).alias("mismatch"))


def latest_per_ref(steps: DataFrame) -> DataFrame:
    """Latest step per ref_id by started_at, ties by larger execution_id then step_order.

    ``max_by`` is an aggregate with map-side partial aggregation, so a
    reference with a huge run history is reduced before the shuffle.
    """
    order = F.struct("started_at", "execution_id", "step_order")
    best = F.max_by(F.struct("execution_id", "step_order", "status", "started_at"), order)
    return (steps.where(F.col("started_at").isNotNull()).groupBy("ref_id").agg(best.alias("_b"))
            .select("ref_id", "_b.execution_id", "_b.step_order", "_b.status", "_b.started_at"))


def newest_steps(steps: DataFrame, n: int) -> DataFrame:
    """The n newest steps (distributed top-k: each task keeps n rows, then a final merge)."""
    return (steps.where(F.col("started_at").isNotNull())
            .orderBy(F.col("started_at").desc(), F.col("execution_id").asc(), F.col("step_order").asc())
            .limit(n)
            .select("execution_id", "step_order", "task_type", "ref_id", "status", "started_at",
                    "completed_at"))


def counts_by_status(df: DataFrame, source: str, time_col: str, now: dt.datetime,
                     days: int = 7) -> DataFrame:
    """Rows per status, overall and in the ``days`` before ``now``."""
    start = now - dt.timedelta(days=days)
    recent = (F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(now))
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("total"),
                                    F.count_if(recent).alias("recent")) \
        .select(F.lit(source).alias("source"), "status", "total", "recent")


def rows_on_date(table: DataFrame, name: str, date_col: str, day: dt.date,
                 undated_counts: bool = False) -> DataFrame:
    """Rows of a table on one date (optionally counting undated rows)."""
    cond = F.col(date_col) == F.lit(day)
    if undated_counts:
        cond = cond | F.col(date_col).isNull()
    return table.agg(F.count_if(cond).alias("rows_on_date")).select(
        F.lit(name).alias("table_name"), "rows_on_date")


def freshness(counts: DataFrame) -> DataFrame:
    """Alert flag and severity for tables without rows on the date."""
    alert = F.col("rows_on_date") == 0
    return counts.select("table_name", "rows_on_date", alert.alias("alert"),
                         F.when(alert, F.lit("danger")).alias("severity"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def order_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts ordered danger, warning, info."""
    rank = F.when(F.col("severity") == "danger", 0).when(F.col("severity") == "warning", 1).otherwise(2)
    return alerts.orderBy(rank, "category", "detail")
