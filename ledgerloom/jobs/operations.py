"""Operations jobs: monitoring, alerts, upload life cycle and batch definitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.jobs import allocation as alloc
from ledgerloom.jobs.pricing import price
from ledgerloom.operators import lifecycle as lc
from ledgerloom.operators import monitoring as mon
from ledgerloom.operators.allocation import MGMT_LEDGER_SOURCE, AllocationRule, shred
from ledgerloom.plans.allocation_job import read_ledger, read_totals, run_allocation, run_allocation_all_dates, write_partitions
from ledgerloom.plans.batch import Step, run_batch
from ledgerloom.plans.versions import add_rows, make_current, new_version, read_or_empty
from ledgerloom.session import cut_lineage, dataset_folder
from ledgerloom.sources import inbox
from ledgerloom.sources.tables import MANAGED_TABLES, read_table

NOW = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
PROCESSING_DATE = dt.date(2026, 1, 31)


def execution_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status per batch execution from its steps."""
    return mon.status_rollup(read_table(spark, folder, "batch_execution_step"))


def halted_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Steps that should be SKIPPED because an earlier step failed, and stored statuses that disagree."""
    return mon.expected_skips(read_table(spark, folder, "batch_execution_step"))


def latest_run_per_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Latest execution step per rule or format reference."""
    return mon.latest_per_ref(read_table(spark, folder, "batch_execution_step"))


def recent_steps(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The newest execution steps, for a monitoring list."""
    return mon.newest_steps(read_table(spark, folder, "batch_execution_step"), n)


def status_counts(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    """Steps and uploads per status, overall and in the seven days before ``now``."""
    steps = mon.counts_by_status(read_table(spark, folder, "batch_execution_step"), "step", "started_at", now)
    uploads = mon.counts_by_status(read_table(spark, folder, "upload_batch"), "upload", "created_at", now)
    return steps.unionByName(uploads)


def freshness_check(spark: SparkSession, folder: str, day: dt.date = PROCESSING_DATE) -> DataFrame:
    """Tables holding no rows for the processing date."""
    counts = mon.union_all([
        mon.rows_on_date(read_table(spark, folder, "proc_inst_data"), "proc_inst_data", "as_of_date", day),
        mon.rows_on_date(read_table(spark, folder, "proc_gl_data"), "proc_gl_data", "as_of_date", day),
        mon.rows_on_date(read_table(spark, folder, "ref_static_allocation"), "ref_static_allocation",
                         "as_of_date", day, undated_counts=True),
    ])
    return mon.freshness(counts)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every managed table (repeats and rows with nulls included)."""
    return mon.union_all([read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(t).alias("table_name"), "row_count") for t in MANAGED_TABLES])


def dashboard(spark: SparkSession, folder: str, now: dt.datetime = NOW,
              processing_date: dt.date = dt.date(2025, 12, 31), stale_days: int = 3) -> DataFrame:
    """Operations alerts, most severe first: (severity, category, detail, item_count).

    * danger: uploads that FAILED in the last 7 days; executions FAILED or
      PARTIAL that started in the last 7 days; data tables without rows for
      the processing date.
    * warning: uploads PENDING approval; instrument data older than the
      processing date by more than ``stale_days``.
    * info: inbox files not yet loaded by any upload.
    """
    week = now - dt.timedelta(days=7)
    ub = read_table(spark, folder, "upload_batch")
    steps = read_table(spark, folder, "batch_execution_step")
    failed_uploads = ub.where((F.col("status") == "FAILED") & (F.col("created_at") >= F.lit(week))).agg(
        F.count(F.lit(1)).alias("item_count")).select(
        F.lit("danger").alias("severity"), F.lit("failed_uploads").alias("category"),
        F.lit("upload batches failed in the last 7 days").alias("detail"), "item_count")
    started = steps.groupBy("execution_id").agg(F.min("started_at").alias("_start"))
    runs = mon.status_rollup(steps).join(started, "execution_id")
    failed_runs = runs.where(F.col("status").isin("FAILED", "PARTIAL") & (F.col("_start") >= F.lit(week))).agg(
        F.count(F.lit(1)).alias("item_count")).select(
        F.lit("danger").alias("severity"), F.lit("failed_runs").alias("category"),
        F.lit("executions failed or partial in the last 7 days").alias("detail"), "item_count")
    pending = ub.where(F.col("status") == "PENDING").agg(F.count(F.lit(1)).alias("item_count")).select(
        F.lit("warning").alias("severity"), F.lit("pending_approval").alias("category"),
        F.lit("upload batches pending checker approval").alias("detail"), "item_count")
    loaded = ub.where(F.col("file_name").isNotNull()).select(F.col("file_name").alias("_loaded")).distinct()
    files = inbox.list_files(read_table(spark, folder, "inbox_lines"))
    waiting = files.join(loaded, files["file_name"] == loaded["_loaded"], "left_anti").agg(
        F.count(F.lit(1)).alias("item_count")).select(
        F.lit("info").alias("severity"), F.lit("inbox_files").alias("category"),
        F.lit("inbox files waiting to be imported").alias("detail"), "item_count")
    latest = read_table(spark, folder, "proc_inst_data").agg(F.max("as_of_date").alias("_latest"))
    stale = latest.where(F.datediff(F.lit(processing_date), F.col("_latest")) > stale_days).select(
        F.lit("warning").alias("severity"), F.lit("stale_data").alias("category"),
        F.concat(F.lit("latest instrument date "), F.col("_latest").cast("string")).alias("detail"),
        F.lit(1).cast("bigint").alias("item_count"))
    missing = freshness_check(spark, folder, processing_date).where("alert").select(
        F.lit("danger").alias("severity"), F.lit("missing_data").alias("category"),
        F.concat(F.col("table_name"), F.lit(" has no rows for the processing date")).alias("detail"),
        F.lit(1).cast("bigint").alias("item_count"))
    counted = mon.union_all([failed_uploads, failed_runs, pending, waiting]).where(F.col("item_count") > 0)
    return mon.order_alerts(mon.union_all([counted, stale, missing]))


BATCH_TO_APPROVE = "UBA-00-000000"
CHECKER = "u_chk_mona"


def four_eyes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose recorded review breaks the four-eyes rule or was done by someone without the right to."""
    return lc.four_eyes_breaches(read_table(spark, folder, "upload_batch"), read_table(spark, folder, "user_group"))


def upload_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """The upload register with the status that the last accepted request gave each upload."""
    stored = read_or_empty(spark, f"{dataset_folder(spark, folder, 'upload_status')}/current",
                           "upload_batch_id string, new_status string, run_id string, committed_at timestamp")
    last = stored.groupBy("upload_batch_id").agg(F.max_by("new_status", F.struct("committed_at", "run_id")).alias("new_status"))
    register = read_table(spark, folder, "upload_batch")
    return register.join(last, "upload_batch_id", "left").withColumn("status", F.coalesce("new_status", "status")).select(register.columns)


def change_statuses(spark: SparkSession, folder: str, requests: DataFrame, order_by: tuple[str, ...] = ("target_status", "actor")) -> DataFrame:
    """Apply status requests by the rights of their actors, store the new statuses, and return the answer to each request."""
    makers = read_table(spark, folder, "ref_static_allocation").select("upload_batch_id", "maker_id").distinct()
    answers = cut_lineage(lc.apply_transitions(spark, upload_statuses(spark, folder), requests, read_table(spark, folder, "user_group"), makers, order_by))
    changed = answers.where("accepted").groupBy("upload_batch_id").agg(F.max_by("to_status", "step").alias("new_status"))
    make_current(changed.withColumn("run_id", F.lit(new_version())), dataset_folder(spark, folder, "upload_status"))
    return answers


def approve_allocation_upload(spark: SparkSession, folder: str, batch_id: str = BATCH_TO_APPROVE,
                              checker: str = CHECKER) -> DataFrame:
    """Approve every ratio row of one upload, stamping the checker, and rewrite the table.

    Approvals are kept in a table of their own, so that earlier ones stay in force.
    Refused (ValueError) when the checker is the upload's maker.
    """
    rows = read_table(spark, folder, "ref_static_allocation")
    register = read_table(spark, folder, "upload_batch")
    if lc.is_maker(checker, batch_id, register, rows):
        raise ValueError(f"{checker} made upload {batch_id} and cannot approve it")
    approvals = dataset_folder(spark, folder, "ratio_approvals")
    schema = "upload_batch_id string, approved_by string"
    write_partitions(spark.createDataFrame([(batch_id, checker)], schema), approvals, ["upload_batch_id"])
    approved = lc.approve_rows(rows, read_or_empty(spark, approvals, schema))
    path = dataset_folder(spark, folder, "ref_static_allocation")
    approved.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "allocation_id", "customer_id", "source_org_unit_id", "target_org_unit_id", "ratio", "as_of_date",
        "status", "maker_id", "checker_id", "upload_batch_id")


def delete_rejected_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Remove rejected and draft uploads from the instrument table; returns the rows that are left.

    Only dates with such rows are written anew; the others are read as they are.
    """
    table, batches = read_table(spark, folder, "proc_inst_data"), read_table(spark, folder, "upload_batch")
    doomed = lc.rows_of_batches(table, lc.deletable_batches(batches), key="_del")
    dates = [row[0] for row in doomed.select("as_of_date").distinct().collect()]  # a row per month-end at most
    affected = F.coalesce(F.col("as_of_date").isin(dates), F.lit(None in dates))
    path, run_id = dataset_folder(spark, folder, "proc_inst_data"), new_version()
    if dates:
        add_rows(lc.without_batches(table.where(affected), batches).withColumn("run_id", F.lit(run_id)), path, ["as_of_date"])
        make_current(spark.createDataFrame([(date, run_id) for date in dates], "as_of_date date, run_id string"), path)
    rewritten = read_or_empty(spark, f"{path}/rows", T.StructType([*table.schema.fields, T.StructField("run_id", T.StringType())])).where(F.col("run_id") == run_id)
    return table.where(~affected).unionByName(rewritten.select(table.columns)).select(
        "upload_batch_id", "as_of_date", "account_id", "customer_id", "balance")


def delete_batches_in_table(spark: SparkSession, table_path: str, batches: DataFrame) -> list:
    """Remove rows of deletable uploads from a table partitioned by as_of_date.

    Only the date partitions holding such rows are rewritten (dynamic
    overwrite); the kept rows are checkpointed first so the rewrite never
    reads the files it replaces.  Returns the rewritten dates.
    """
    table = spark.read.parquet(table_path)
    doomed = lc.rows_of_batches(table, lc.deletable_batches(batches), key="_del")
    dates = [r[0] for r in doomed.select("as_of_date").distinct().collect()]
    if not dates:
        return []
    kept = cut_lineage(lc.without_batches(table.where(F.col("as_of_date").isin(dates)), batches))
    write_partitions(kept, table_path, ["as_of_date"])
    return dates


PROMOTED_COLUMNS = ["upload_batch_id", "as_of_date", "transaction_number", "account_id", "customer_id",
                    "product_code", "org_unit_id", "balance", "interest_income"]


def promote_instrument_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Promote approved instrument uploads from staging to processing, once each.

    Rows are written per upload batch with partition overwrite, then the batch
    is marked PROCESSED in the batch status table; a batch already PROCESSED
    is not promoted again, and a batch interrupted between the two steps is
    promoted again whole (same partition), never twice.
    """
    staging = read_table(spark, folder, "proc_inst_data")
    register = read_table(spark, folder, "upload_batch")
    processing = dataset_folder(spark, folder, "proc_inst_data_promoted")
    status_path = dataset_folder(spark, folder, "upload_batch_status")
    approved = lc.approved_batches(register, "INSTRUMENT")
    done = (read_or_empty(spark, status_path, "upload_batch_id string, status string")
            .where(F.col("status") == "PROCESSED").select(F.col("upload_batch_id").alias("_done")))
    todo = approved.join(done, approved["_ok"] == done["_done"], "left_anti")
    todo = cut_lineage(todo)
    if not todo.isEmpty():
        rows = lc.rows_of_batches(staging, todo)
        write_partitions(rows, processing, ["upload_batch_id"])
        marks = todo.select(F.col("_ok").alias("upload_batch_id"), F.lit("PROCESSED").alias("status"))
        write_partitions(marks, status_path, ["upload_batch_id"])
    promoted = read_or_empty(spark, processing, staging.schema)
    return lc.rows_of_batches(promoted, approved).select(*PROMOTED_COLUMNS)


# Allocation rules run after an instrument upload is approved, in order.
POST_APPROVAL_RULES = ("R-SHRED-BAL", "R-STATIC", "R-FIXDIM")


def post_approval_runs(spark: SparkSession, folder: str) -> DataFrame:
    """After the latest instrument approval, run its configured rules in order and log each.

    Each rule runs once, for every month-end that the approved upload holds.  A rule
    that finds no source rows or stops with an error is FAILED, and the rules after
    it are SKIPPED.
    """
    rules = {r.rule_id: r for r in (alloc.SHRED_BALANCE, alloc.STATIC_FUNDING_SHARE, alloc.SHRED_FIXED_DIMS)}
    register = read_table(spark, folder, "upload_batch")
    latest = (register.where((F.col("data_type") == "INSTRUMENT") & (F.col("status") == "APPROVED"))
              .orderBy(F.col("reviewed_at").desc_nulls_last(), F.col("upload_batch_id").desc()).limit(1)
              .collect())
    if not latest:
        return spark.createDataFrame([], "upload_batch_id string, step_order int, rule_id string, "
                                         "as_of_date date, status string, output_rows bigint")
    batch = latest[0]["upload_batch_id"]
    inst = read_table(spark, folder, "proc_inst_data")
    dates = sorted(r[0] for r in inst.where(F.col("upload_batch_id") == batch)
                   .select("as_of_date").distinct().collect())
    lookup = read_table(spark, folder, "ref_static_allocation")
    path, tpath = alloc.ledger_path(spark, folder), alloc.totals_path(spark, folder)
    log, halted = [], False
    for order, rule_id in enumerate(POST_APPROVAL_RULES, start=1):
        rule = rules[rule_id]
        if halted or not dates:
            log += [(batch, order, rule_id, date, "SKIPPED", None) for date in dates or [None]]
            continue
        try:
            status = run_allocation_all_dates(spark, rule, inst, lookup if rule.lookup_table else None, path, tpath, dates=dates)
            written = {row.as_of_date: row.output_row_count for row in read_totals(spark, tpath, rule_id).collect()}
        except Exception:  # the run and its error are in the ledger's list of runs
            status, written = {}, {}
        log += [(batch, order, rule_id, date, "SUCCESS", written[date]) if status.get(date) == "COMPLETED"
                else (batch, order, rule_id, date, "FAILED", 0) for date in dates]
        halted = any(status.get(date) != "COMPLETED" for date in dates)
    return spark.createDataFrame(log, "upload_batch_id string, step_order int, rule_id string, "
                                      "as_of_date date, status string, output_rows bigint")


def _normalise_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Example custom stage: clean instrument org and product codes (trim, upper case)."""
    inst = tables["priced"]
    return (inst.withColumn("org_unit_id", F.upper(F.trim(F.col("org_unit_id"))))
            .withColumn("product_code", F.upper(F.trim(F.col("product_code")))))


def batch_with_custom_stage(spark: SparkSession, folder: str, as_of=dt.date(2025, 6, 30)) -> DataFrame:
    """A batch of pricing, a user-supplied clean-up stage, then a customer-ratio shred; its step log."""
    lookup = read_table(spark, folder, "ref_static_allocation")
    steps = [
        Step("FTP", "MODEL-1", lambda t: price(spark, folder, as_of), "priced"),
        Step("CUSTOM", "normalise_codes", _normalise_codes, "cleaned"),
        Step("ALLOCATION", alloc.SHRED_BALANCE.rule_id,
             lambda t: shred(alloc.SHRED_BALANCE, t["cleaned"], lookup, as_of=as_of), "ledger"),
    ]
    log, _ = run_batch(spark, "EXEC-CUSTOM", steps, {}, dataset_folder(spark, folder, "batches"))
    return log.select("execution_id", "step_order", "task_type", "ref_id", "status", "row_count")


# Second rule of a chain: redistribute the management ledger of the first rule by headcount.
CHAINED_RULE = AllocationRule(
    "R-CHAIN-HC", method="DISTRIBUTION", driver_name="HEADCOUNT",
    join_keys=(("target_org_unit_id", "org_unit_id"),), target_column="target_dim",
    source_filter={"logic": "AND", "conditions": [{"field": "entry_type", "operator": "eq", "value": "DEBIT"}]},
    nonzero_columns=("allocated_balance", "allocated_income"),
)


def chain_on_ledger(spark: SparkSession, folder: str, as_of=dt.date(2025, 6, 30)) -> DataFrame:
    """Run the balance shred, then a headcount redistribution whose source is that shred's ledger.

    The second rule reads only the first rule's partition, never its own
    earlier output, so running the chain again gives the same ledger.
    """
    path, tpath = alloc.ledger_path(spark, folder), alloc.totals_path(spark, folder)
    first = alloc.SHRED_BALANCE
    run_allocation(spark, first, read_table(spark, folder, "proc_inst_data"),
                   read_table(spark, folder, "ref_static_allocation"), as_of, path, tpath)
    source = read_ledger(spark, path, rule_id=first.rule_id, dates=[as_of])
    run_allocation(spark, CHAINED_RULE, source, read_table(spark, folder, "ref_static_distribution"),
                   as_of, path, tpath, layout=MGMT_LEDGER_SOURCE)
    return read_ledger(spark, path, MGMT_LEDGER_SOURCE, CHAINED_RULE.rule_id, [as_of])


def latest_instrument_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the instrument table of rows that were sent again, so that no balance counts twice.

    Rows of one instrument (account and transaction number) and month-end are
    versions of it, and the last loaded stays.  Rows without a transaction number
    all stay, and so do different versions loaded at the same time.  Of equal rows one stays.
    The superseded versions are stored beside the cleaned table.
    """
    keys = ["as_of_date", "account_id", "transaction_number"]
    rows = read_table(spark, folder, "proc_inst_data")
    latest = rows.where("transaction_number is not null").groupBy(keys).agg(F.max("loaded_at").alias("latest"))
    judged = rows.join(latest, keys, "left").withColumn("superseded", F.coalesce(F.col("loaded_at") < F.col("latest"), F.lit(False))).drop("latest")
    run_id, path = new_version(), dataset_folder(spark, folder, "proc_inst_data_latest")
    for superseded, area in ((True, f"{path}_superseded"), (False, path)):
        part = judged.where(F.col("superseded") == superseded).select(rows.columns)
        add_rows((part if superseded else part.distinct()).withColumn("run_id", F.lit(run_id)), area, ["as_of_date"])
    schema = T.StructType([*rows.schema.fields, T.StructField("run_id", T.StringType())])
    return read_or_empty(spark, f"{path}/rows", schema).where(F.col("run_id") == run_id).select(rows.columns)
