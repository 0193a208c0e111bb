"""Batches that keep a journal, so that a stopped one goes on where it was.

Every step is noted when it ends, together with what it counted.  A batch that was
stopped has no closing entry: started again, it takes over the steps that
are done and runs the rest.  One that ended is run again from its first step;
its steps replace what they wrote before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.versions import new_version, read_or_empty


class StepResult(NamedTuple):
    """What a step read and wrote."""
    rows_read: int
    rows_written: int
    debit_total: Decimal | None = None
    status: str = "COMPLETED"


class JournalStep(NamedTuple):
    """A step of a batch: its kind, what it runs, and the function that does it."""
    task_type: str
    ref_id: str
    run: Callable[[], StepResult]


STEPS = ("execution_id string, step_order int, task_type string, ref_id string, as_of_date date, status string, rows_read bigint, "
         "rows_written bigint, debit_total decimal(38,6), error_message string, ended_at timestamp")
EXECUTIONS = "execution_id string, batch_id string, as_of_date date, status string, noted_at timestamp"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _note(spark: SparkSession, folder: str, table: str, schema: str, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def execution_log(spark: SparkSession, folder: str) -> DataFrame:
    """Last status of every execution: RUNNING (also if it was stopped), COMPLETED, PARTIAL or FAILED."""
    last = F.max_by(F.struct("batch_id", "as_of_date", "status", "noted_at"), "noted_at").alias("last")
    return read_or_empty(spark, f"{folder}/executions", EXECUTIONS).groupBy("execution_id").agg(last).select("execution_id", "last.*")


def steps_of(spark: SparkSession, folder: str, execution_id: str) -> DataFrame:
    """Steps that an execution has ended."""
    return read_or_empty(spark, f"{folder}/steps", STEPS).where(F.col("execution_id") == execution_id)


def run_with_journal(spark: SparkSession, batch_id: str, as_of: dt.date, steps: list[JournalStep], folder: str) -> DataFrame:
    """Run the steps of a batch for a date in order; returns their journal.

    A step that fails, or raises an error, is FAILED, and those after it are SKIPPED.
    """
    earlier = execution_log(spark, folder).where((F.col("batch_id") == batch_id) & (F.col("as_of_date") == F.lit(as_of)))
    last = earlier.orderBy(F.desc("noted_at")).first()
    stopped = last is not None and last.status == "RUNNING"
    execution_id = last.execution_id if stopped else new_version()
    done = {row.step_order: row.status for row in steps_of(spark, folder, execution_id).collect()}
    _note(spark, folder, "executions", EXECUTIONS, (execution_id, batch_id, as_of, "RUNNING", _now()))
    for order, step in enumerate(steps, 1):
        if order in done:
            continue
        result, error = StepResult(None, None, None, "SKIPPED"), None
        if not {"FAILED", "SKIPPED"} & set(done.values()):
            try:
                result = step.run()
            except Exception as raised:
                result, error = StepResult(0, 0, Decimal(0), "FAILED"), f"{type(raised).__name__}: {raised}"
        done[order] = result.status
        _note(spark, folder, "steps", STEPS, (execution_id, order, step.task_type, step.ref_id, as_of, result.status, result.rows_read,
                                              result.rows_written, result.debit_total, error, _now()))
    completed = sum(status == "COMPLETED" for status in done.values())
    status = "COMPLETED" if completed == len(steps) else "PARTIAL" if completed else "FAILED"
    _note(spark, folder, "executions", EXECUTIONS, (execution_id, batch_id, as_of, status, _now()))
    return steps_of(spark, folder, execution_id)
