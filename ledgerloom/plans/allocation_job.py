"""Running allocation rules as jobs: ledger versions, control totals, audit trail, restart.

Each run has an id, and writes its entries beside those of earlier runs (see
:mod:`ledgerloom.plans.versions`).  After the entries its control totals and the
row counts of its stages are stored; last, the run is made the current one of
its rule and date.  So a run that fails or stops changes nothing that readers
of the ledger see, and a restarted job over many dates skips those whose run
is current.

A run that finds no source rows for its date, or none that its rule
accepts, is FAILED: it posts nothing, and earlier entries stay in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.allocation import (
    INSTRUMENT_SOURCE, AllocationRule, SourceLayout, ledger_columns, prepare_source, shred,
)
from ledgerloom.plans.versions import (
    ROW_GROUP_BYTES, add_rows, current_versions, make_current, new_version, read_current, read_or_empty, written_as_they_come,
)
from ledgerloom.session import cut_lineage

TOTALS_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("as_of_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("source_row_count", T.LongType()),
    T.StructField("output_row_count", T.LongType()),
    T.StructField("orphan_count", T.LongType()),
    T.StructField("source_total", T.DecimalType(38, 6)),
    T.StructField("output_total", T.DecimalType(38, 6)),
    T.StructField("variance", T.DecimalType(38, 6)),
])
MOST_NAMED_KEYS = 10_000  # partition keys that a plan names one by one
TOTAL = T.DecimalType(38, 6)  # sums of money need more digits than the amounts
TOTALS_COLUMNS = [f.name for f in TOTALS_SCHEMA.fields]
#: What is stored of each run: its totals, the number of earlier entries it replaced, and why it failed.
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), *TOTALS_SCHEMA.fields, T.StructField("replaced_row_count", T.LongType()),
    T.StructField("error", T.StringType()), T.StructField("finished_at", T.TimestampType())])
#: Stages of a run in order, with their phase: counting and extracting the source, then posting.
STAGES = (("SOURCE_COUNT", 5), ("SOURCE_EXTRACT", 5), ("DEBIT_INSERT", 8), ("CREDIT_INSERT", 8), ("ORPHAN_INSERT", 8))
STAGE_SCHEMA = "run_id string, rule_id string, as_of_date date, phase int, event_label string, row_count bigint"
LEDGER_KEYS = T.StructType([T.StructField("as_of_date", T.DateType()), T.StructField("allocation_id", T.StringType())])


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def control_totals(rule: AllocationRule, source_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Control totals per date of a run.

    ``source_rows`` is the prepared source (see ``prepare_source``) and
    ``entries`` the run's output.  Totals count the first element only when
    the rule splits rows into elements, so they compare like with like.
    """
    first = rule.elements[0][0] if rule.elements else None
    counted = F.lit(True) if first is None else (F.col("financial_element") == first)
    src = source_rows.groupBy(F.col("_as_of").alias("as_of_date")).agg(
        F.count(F.lit(1)).alias("source_row_count"),
        F.sum("_e0" if rule.elements else "_bal").alias("source_total"))
    out = entries.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("output_row_count"),
        F.sum(F.when(F.col("is_orphan") & counted, 1).otherwise(0)).cast("bigint").alias("orphan_count"),
        F.sum(F.when((F.col("entry_type") == "DEBIT") & counted, F.col("allocated_balance")))
        .alias("output_total"))
    both = src.join(out, "as_of_date", "full")
    return both.select(
        F.lit(rule.rule_id).alias("rule_id"),
        F.col("as_of_date"),
        F.lit("COMPLETED").alias("status"),
        F.coalesce("source_row_count", F.lit(0)).cast("bigint").alias("source_row_count"),
        F.coalesce("output_row_count", F.lit(0)).cast("bigint").alias("output_row_count"),
        F.coalesce("orphan_count", F.lit(0)).cast("bigint").alias("orphan_count"),
        F.coalesce("source_total", F.lit(0)).cast(TOTAL).alias("source_total"),
        F.coalesce("output_total", F.lit(0)).cast(TOTAL).alias("output_total"),
        (F.coalesce("source_total", F.lit(0)) - F.coalesce("output_total", F.lit(0)))
        .cast(TOTAL).alias("variance"),
    )


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    with written_as_they_come(df.sparkSession):
        (df.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy(*partition_by)
         .parquet(path))


def write_partitions(df: DataFrame, path: str, partition_by: list[str], scope: DataFrame | None = None) -> None:
    """Replace the partitions present in ``df``, and those of every key in ``scope``.

    ``scope`` holds the partition keys that the job covers.  Rows carry the id
    of the job that wrote them; a key of the scope that still holds rows of
    another one got none this time, and is overwritten with a single row of
    nulls.  Readers leave such rows out (see :func:`read_rows`).
    """
    if scope is None:
        _overwrite(df, path, partition_by)
        return
    run_id = new_version()
    _overwrite(df.withColumn("run_id", F.lit(run_id)), path, partition_by)
    columns = T.StructType([df.schema[name] for name in partition_by]).add("run_id", T.StringType())
    keys = cut_lineage(scope.select(*partition_by).distinct())
    written = read_or_empty(df.sparkSession, path, columns)
    few = [row[0] for row in keys.select(partition_by[0]).distinct().limit(MOST_NAMED_KEYS + 1).collect()]
    if len(few) <= MOST_NAMED_KEYS:  # only these partitions are read
        written = written.where(F.col(partition_by[0]).isin(few))
    stale = cut_lineage(written.where(F.col("run_id") != run_id).join(keys, partition_by, "left_semi").select(*partition_by).distinct())
    if not stale.isEmpty():
        _overwrite(stale.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema if f.name not in partition_by),
                                F.lit(None).cast("string").alias("run_id")), path, partition_by)


def read_rows(spark: SparkSession, path: str, schema, never_null: str) -> DataFrame:
    """Rows of a table written with a scope: those where the column ``never_null`` has a value."""
    return read_or_empty(spark, path, schema).where(F.col(never_null).isNotNull())


def ledger_schema(layout: SourceLayout) -> T.StructType:
    """Schema of the management ledger table for a source layout."""
    types = {"as_of_date": T.DateType(), "source_balance": T.DecimalType(18, 6),
             "allocated_balance": T.DecimalType(18, 6), "allocated_income": T.DecimalType(18, 6),
             "ratio_applied": T.DecimalType(10, 6), "is_orphan": T.BooleanType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()))
                         for c in ledger_columns(layout)])


def read_ledger(spark: SparkSession, path: str, layout: SourceLayout = INSTRUMENT_SOURCE,
                rule_id: str | None = None, dates=None, with_run_id: bool = False) -> DataFrame:
    """Ledger entries of current runs, optionally of one rule and some dates (partition pruned)."""
    where = F.lit(True)
    if rule_id is not None:
        where &= F.col("allocation_id") == rule_id
    if dates is not None:
        where &= F.col("as_of_date").isin(*[F.lit(_date(d)) for d in dates])
    entries = read_current(spark, path, ledger_schema(layout), LEDGER_KEYS.fieldNames(), where)
    return entries.select(*ledger_columns(layout), *(["run_id"] if with_run_id else []))


def _entries_of(spark: SparkSession, path: str, layout: SourceLayout, rule_id: str, dates, run_ids=None) -> DataFrame:
    """Entries of a rule and dates as stored, of the given runs or of any."""
    schema = ledger_schema(layout).add("run_id", T.StringType())
    rows = read_or_empty(spark, f"{path}/rows", schema).where((F.col("allocation_id") == rule_id) & F.col("as_of_date").isin(list(dates)))
    return rows if run_ids is None else rows.where(F.col("run_id").isin(list(run_ids)))


def read_runs(spark: SparkSession, totals_path: str, rule_id: str | None = None) -> DataFrame:
    """All runs ever, failed ones too, with their totals, optionally of one rule."""
    runs = read_or_empty(spark, f"{totals_path}/runs", RUN_SCHEMA)
    return runs if rule_id is None else runs.where(F.col("rule_id") == rule_id)


def read_totals(spark: SparkSession, path: str, rule_id: str | None = None) -> DataFrame:
    """Control totals of the last run of each rule and date, optionally of one rule."""
    last = F.max_by(F.struct(*TOTALS_COLUMNS), F.struct("finished_at", "run_id")).alias("last")
    return read_runs(spark, path, rule_id).groupBy("rule_id", "as_of_date").agg(last).select("last.*")


def read_stages(spark: SparkSession, totals_path: str, rule_id: str) -> DataFrame:
    """Row counts of the stages of the last run of each date."""
    last = read_runs(spark, totals_path, rule_id).groupBy("as_of_date").agg(
        F.max_by("run_id", F.struct("finished_at", "run_id")).alias("run_id"))
    stages = read_or_empty(spark, f"{totals_path}/stages", STAGE_SCHEMA).where(F.col("rule_id") == rule_id)
    return stages.join(last, ["as_of_date", "run_id"], "left_semi").select("run_id", "rule_id", "as_of_date", "phase", "event_label", "row_count")


def _store_runs(spark: SparkSession, rule_id: str, runs: dict[dt.date, str], totals_path: str, counted: dict, totals: dict,
                posted: dict, replaced: dict, errors: dict) -> None:
    """Store totals and stages of runs (one per date); all arguments from ``counted`` on are by date."""
    now, zero = dt.datetime.now(dt.timezone.utc), dict.fromkeys(TOTALS_COLUMNS[3:], 0)
    rows, stages = [], []
    for date, run_id in runs.items():
        failed = date in errors
        values = zero if failed else totals[date].asDict()
        rows.append((run_id, rule_id, date, "FAILED" if failed else "COMPLETED", *(values[name] for name in TOTALS_COLUMNS[3:]),
                     replaced.get(date, 0), errors.get(date), now))
        extracted = totals[date].source_row_count if date in totals else 0
        counts = [counted.get(date, 0), extracted, *([] if failed else posted.get(date, (0, 0, 0)))]
        stages += [(run_id, rule_id, date, phase, label, count) for (label, phase), count in zip(STAGES, counts)]
    decimals = [f.name for f in RUN_SCHEMA if isinstance(f.dataType, T.DecimalType)]
    plain = T.StructType([T.StructField(f.name, T.StringType() if f.name in decimals else f.dataType) for f in RUN_SCHEMA])
    at = [RUN_SCHEMA.fieldNames().index(name) for name in decimals]
    rows = [tuple(str(value) if k in at else value for k, value in enumerate(row)) for row in rows]
    spark.createDataFrame(stages, STAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{totals_path}/stages")
    (spark.createDataFrame(rows, plain).withColumns({name: F.col(name).cast(TOTAL) for name in decimals})
     .coalesce(1).write.mode("append").parquet(f"{totals_path}/runs"))


def _run(spark: SparkSession, rule: AllocationRule, source: DataFrame, lookup: DataFrame | None, runs: dict[dt.date, str],
         as_of: dt.date | None, counted: dict, ledger_path: str, totals_path: str, layout: SourceLayout) -> dict[dt.date, str]:
    """Run a rule for the dates of ``runs`` (with their run ids) in one job; returns the status of each."""
    errors = {date: "no source rows for the date" for date in runs if not counted.get(date)}
    totals, posted, replaced = {}, {}, {}
    try:
        if len(errors) < len(runs):
            name = F.element_at(F.create_map(*(F.lit(part) for pair in runs.items() for part in pair)), F.col("as_of_date"))
            entries = shred(rule, source, lookup, layout=layout, as_of=as_of)
            add_rows(entries.withColumn("run_id", name), ledger_path, ["as_of_date", "allocation_id"])
            written = _entries_of(spark, ledger_path, layout, rule.rule_id, runs, runs.values())
            totals = {row.as_of_date: row for row in control_totals(rule, prepare_source(rule, source, layout), written).collect()}
            orphan, debit = F.col("is_orphan"), F.col("entry_type") == "DEBIT"
            posted = {row[0]: row[1:] for row in written.groupBy("as_of_date").agg(
                F.count_if(debit & ~orphan), F.count_if(~debit & ~orphan), F.count_if(orphan)).collect()}
            where = (F.col("allocation_id") == rule.rule_id) & F.col("as_of_date").isin(list(runs))
            earlier = [row.run_id for row in current_versions(spark, ledger_path, LEDGER_KEYS, where).collect()]
            if earlier:
                replaced = {row[0]: row[1] for row in _entries_of(
                    spark, ledger_path, layout, rule.rule_id, runs, earlier).groupBy("as_of_date").count().collect()}
            errors |= {date: "the rule accepts none of the source rows" for date in runs
                       if date not in errors and not (date in totals and totals[date].source_row_count)}
    except Exception as error:
        errors = dict.fromkeys(runs, f"{type(error).__name__}: {error}")
        _store_runs(spark, rule.rule_id, runs, totals_path, counted, {}, {}, {}, errors)
        raise
    _store_runs(spark, rule.rule_id, runs, totals_path, counted, totals, posted, replaced, errors)
    done = [(date, rule.rule_id, run_id) for date, run_id in runs.items() if date not in errors]
    if done:
        make_current(spark.createDataFrame(done, "as_of_date date, allocation_id string, run_id string"), ledger_path)
    return {date: "FAILED" if date in errors else "COMPLETED" for date in runs}


def run_allocation(spark: SparkSession, rule: AllocationRule, source: DataFrame,
                   lookup: DataFrame | None, as_of, ledger_path: str, totals_path: str,
                   layout: SourceLayout = INSTRUMENT_SOURCE) -> str:
    """Run ``rule`` for one date; returns the run status (COMPLETED or FAILED).

    The entries replace those of the rule's earlier run for the date; a failed run leaves them.
    """
    as_of = _date(as_of)
    dated = source.where(F.col("as_of_date") == F.lit(as_of))
    return _run(spark, rule, dated, lookup, {as_of: new_version()}, as_of, {as_of: dated.count()}, ledger_path, totals_path, layout)[as_of]


def completed_dates(spark: SparkSession, ledger_path: str, rule_id: str) -> set[dt.date]:
    """Dates that have a current run of ``rule_id`` (bounded: one row per date)."""
    current = current_versions(spark, ledger_path, LEDGER_KEYS, F.col("allocation_id") == rule_id)
    return {row.as_of_date for row in current.collect()}


def run_allocation_dates(spark: SparkSession, rule: AllocationRule, source: DataFrame,
                         lookup: DataFrame | None, dates, ledger_path: str, totals_path: str,
                         layout: SourceLayout = INSTRUMENT_SOURCE) -> dict[dt.date, str]:
    """Run ``rule`` date by date, skipping dates already completed.

    Safe to stop at any point and start again: a date counts as done only
    when all its rows are written, and an unfinished date is run again whole.
    """
    done = completed_dates(spark, ledger_path, rule.rule_id)
    status = {}
    for d in sorted(_date(x) for x in dates):
        if d in done:
            status[d] = "SKIPPED"
            continue
        status[d] = run_allocation(spark, rule, source, lookup, d, ledger_path, totals_path, layout)
    return status


def run_allocation_all_dates(spark: SparkSession, rule: AllocationRule, source: DataFrame,
                             lookup: DataFrame | None, ledger_path: str, totals_path: str,
                             layout: SourceLayout = INSTRUMENT_SOURCE, date_buckets: int | None = None,
                             dates=None) -> dict[dt.date, str]:
    """Run ``rule`` for every date of ``source``, or for some ``dates``, in one job; returns the status of each date.

    Every date is a run with an id of its own.  Entries of dates that left the
    source since an earlier run are no longer current.

    Each task writes one file per date it holds.  A source stored by date
    gives one date per task; for a source that is not, ``date_buckets``
    first clusters the rows by (as_of_date, one of ``date_buckets`` hash
    buckets) -- one shuffle of the input, before the entries multiply it --
    so every date is written as about ``date_buckets`` files instead of one
    file per task and date.
    """
    source = source.where("as_of_date is not null") if dates is None else source.where(F.col("as_of_date").isin(list(dates)))
    counted = {row[0]: row[1] for row in source.groupBy("as_of_date").count().collect()}
    if date_buckets:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in source.columns]), F.lit(date_buckets))
        source = source.repartition(F.col("as_of_date"), bucket)
    gone = {date for date in completed_dates(spark, ledger_path, rule.rule_id) if dates is None or date in dates} - counted.keys()
    status = {}
    if counted:
        status = _run(spark, rule, source, lookup, {date: new_version() for date in sorted(counted)}, None,
                      counted, ledger_path, totals_path, layout)
    if gone:  # a version without rows
        make_current(spark.createDataFrame([(date, rule.rule_id, new_version()) for date in gone],
                                           "as_of_date date, allocation_id string, run_id string"), ledger_path)
    return status
