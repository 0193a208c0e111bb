"""Batch definitions: ordered steps over named tables, with a step log.

A step is a function from the tables produced so far (a dict of name ->
DataFrame) to one output DataFrame, published under the step's name for the
steps after it.  Built-in steps (pricing, allocation, import) and
user-supplied transformations are the same kind of thing, so a custom stage
can sit anywhere between built-in ones.

Each step's output is written to the shared folder and read back before the
next step runs: the lineage is cut at every step, and a restarted batch can
see which steps finished.  After a failed step every later step that does
not continue on error is SKIPPED; the execution's status is then COMPLETED,
PARTIAL or FAILED as in :func:`ledgerloom.operators.monitoring.status_rollup`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

StepFunction = Callable[[dict[str, DataFrame]], DataFrame]

LOG_SCHEMA = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("step_order", T.IntegerType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("ref_id", T.StringType()),
    T.StructField("continue_on_error", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])


@dataclass(frozen=True)
class Step:
    """One step of a batch definition: a function from the tables so far to one output."""
    task_type: str
    ref_id: str
    run: StepFunction
    output: str
    continue_on_error: bool = False


def run_batch(spark: SparkSession, execution_id: str, steps: list[Step],
              tables: dict[str, DataFrame], folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run ``steps`` in order; returns (step log, tables including every step output).

    ``folder`` is where step outputs are written (one sub-folder per step).
    """
    tables = dict(tables)
    log, failed = [], False
    for order, step in enumerate(steps, start=1):
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if failed and not step.continue_on_error:
            log.append((execution_id, order, step.task_type, step.ref_id, step.continue_on_error,
                        "SKIPPED", None, None, None, None))
            continue
        try:
            out = step.run(tables)
            path = f"{folder}/{execution_id}/{order:03d}_{step.output}"
            out.write.mode("overwrite").parquet(path)
            tables[step.output] = spark.read.parquet(path)
            rows = tables[step.output].count()
            status, error = "COMPLETED", None
        except Exception as exc:
            failed = True
            status, error, rows = "FAILED", f"{type(exc).__name__}: {exc}", None
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        log.append((execution_id, order, step.task_type, step.ref_id, step.continue_on_error,
                    status, rows, started, finished, error))
    return spark.createDataFrame(log, LOG_SCHEMA), tables
