"""The month-end batch: price instruments, shred them, and reclassify the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import allocation as alloc
from ledgerloom.jobs.pricing import MODEL, price_month, read_priced
from ledgerloom.operators.allocation import INSTRUMENT_SOURCE, LEDGER_GL_SOURCE, AllocationRule
from ledgerloom.operators.lifecycle import processing_date
from ledgerloom.plans.allocation_job import read_totals, run_allocation
from ledgerloom.plans.journal import JournalStep, StepResult, run_with_journal
from ledgerloom.session import dataset_folder
from ledgerloom.sources.tables import read_table


def run_month_end(spark: SparkSession, folder: str, batch_date: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """Run the month-end batch and return its steps.

    It runs on the processing date that the operation variables name, or else on
    ``batch_date``.  Priced instruments are written back first; the shred reads
    them from there.  A batch that was stopped goes on after its last
    finished step, and one that is repeated replaces its earlier output.
    """
    as_of = processing_date(read_table(spark, folder, "operation_variable"), batch_date).first()[0]

    def price() -> StepResult:
        rows = price_month(spark, folder, as_of, MODEL).count()
        return StepResult(rows, rows)

    def allocate(rule: AllocationRule, gl: bool) -> StepResult:
        source = read_table(spark, folder, "proc_gl_data") if gl else read_priced(spark, folder, [as_of])
        totals_path = alloc.totals_path(spark, folder)
        status = run_allocation(spark, rule, source, read_table(spark, folder, rule.lookup_table), as_of,
                                alloc.ledger_path(spark, folder, gl), totals_path, LEDGER_GL_SOURCE if gl else INSTRUMENT_SOURCE)
        totals = read_totals(spark, totals_path, rule.rule_id).where(F.col("as_of_date") == F.lit(as_of)).first()
        return StepResult(totals.source_row_count, totals.output_row_count, totals.output_total, status)

    steps = [JournalStep("FTP", f"MODEL-{MODEL}", price),
             JournalStep("ALLOCATION", alloc.SHRED_BALANCE.rule_id, lambda: allocate(alloc.SHRED_BALANCE, False)),
             JournalStep("ALLOCATION", alloc.GL_RECLASS.rule_id, lambda: allocate(alloc.GL_RECLASS, True))]
    journal = run_with_journal(spark, "MONTH-END", as_of, steps, dataset_folder(spark, folder, "batch_journal"))
    return journal.select("step_order", "task_type", "as_of_date", "status", "rows_read", "rows_written", "debit_total")
