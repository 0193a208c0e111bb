"""Allocation jobs over a folder of managed tables.

Each job takes ``(spark, folder)``: the folder holds the managed tables as
parquet files.  Jobs that post ledger entries write them to the management
ledger under the session's shared folder (see :mod:`ledgerloom.session`)
and return the rows as written.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.predicates import any_nonzero, member_filter
from ledgerloom.operators.allocation import (
    INSTRUMENT_SOURCE, LEDGER_GL_SOURCE, MONEY, AllocationRule, Dim, elements_rule, output_dim_pairs,
    prepare_lookup, prepare_source, share_out, shred,
)
from ledgerloom.plans.allocation_job import (
    control_totals, ledger_schema, read_ledger, read_stages, read_totals, run_allocation, run_allocation_all_dates,
    run_allocation_dates,
)
from ledgerloom.plans.joins import lookup_join
from ledgerloom.plans.versions import read_or_empty
from ledgerloom.session import cut_lineage, dataset_folder
from ledgerloom.sources.tables import INSTRUMENT_ELEMENTS, read_table

MONTH_END = dt.date(2025, 6, 30)
OFFSET_ACCOUNT = "GL_OFFSET_9000"

# The allocation rules the jobs below run.
SHRED_BY_ELEMENT = elements_rule(
    "R-SHRED",
    source_filter={"logic": "AND", "conditions": [
        {"field": "product_code", "operator": "in", "value": "LOAN_FIXED,MORTGAGE,DEPOSIT,SAVINGS"}]},
    credit_dims={"account": Dim.fixed(OFFSET_ACCOUNT)},
)
SHRED_BALANCE = AllocationRule("R-SHRED-BAL")
SHRED_CREDIT_ONLY = AllocationRule(
    "R-CREDIT", entry_mode="CREDIT_ONLY",
    source_filter={"logic": "AND", "conditions": [
        {"field": "product_code", "operator": "in", "value": "LOAN_VAR,CREDIT_CARD"}]},
)
SHRED_FIXED_DIMS = AllocationRule(
    "R-FIXDIM", entry_mode="DEBIT_ONLY",
    debit_dims={"account": Dim.fixed("MGMT-POOL"), "product": Dim.fixed("ALL")},
)
DISTRIBUTE_PRODUCT_MIX = AllocationRule(
    "R-DIST", method="DISTRIBUTION", driver_name="PRODUCT_MIX",
    join_keys=(("product_code", "product_code"),), target_column="target_dim",
)
GL_RECLASS = AllocationRule(
    "R-GLRC", method="DISTRIBUTION", driver_name="ORG_RECLASS",
    join_keys=(("org_unit_id", "org_unit_id"),), target_column="target_dim",
    entry_mode="DEBIT_ONLY", nonzero_columns=("balance",),
)
GL_SHRED_BOTH = AllocationRule(
    "R-GLBOTH", method="DISTRIBUTION", driver_name="HEADCOUNT",
    join_keys=(("org_unit_id", "org_unit_id"),), target_column="target_dim",
    source_filter={"logic": "OR", "conditions": [
        {"field": "gl_account", "operator": "starts_with", "value": "4100"},
        {"field": "gl_account", "operator": "starts_with", "value": "6100"}]},
    nonzero_columns=("balance",),
)
STATIC_FUNDING_SHARE = AllocationRule(
    "R-STATIC", method="STATIC", fixed_ratio=Decimal("0.25"), entry_mode="DEBIT_ONLY",
    debit_dims={"org": Dim.fixed("ORG-M08")}, nonzero_columns=("balance",),
)
SHRED_AGGREGATED = AllocationRule(
    "R-AGG", aggregate_by=("customer_id", "product_code", "org_unit_id"),
)
SHRED_CUSTOMER_AND_ORG = AllocationRule(
    "R-MULTI", join_keys=(("customer_id", "customer_id"), ("org_unit_id", "source_org_unit_id")),
)


def ledger_path(spark: SparkSession, folder: str, gl: bool = False) -> str:
    """Management ledger table of a folder (instrument or ledger-account grain)."""
    return dataset_folder(spark, folder, "fct_mgmt_ledger" if gl else "fct_mgmt_instrument")


def totals_path(spark: SparkSession, folder: str) -> str:
    """Control-total table of the allocation runs of a folder."""
    return dataset_folder(spark, folder, "batch_run_totals")


def _run_and_read(spark, folder, rule, as_of, gl=False) -> DataFrame:
    layout = LEDGER_GL_SOURCE if gl else INSTRUMENT_SOURCE
    source = read_table(spark, folder, "proc_gl_data" if gl else "proc_inst_data")
    lookup = read_table(spark, folder, rule.lookup_table) if rule.lookup_table else None
    path = ledger_path(spark, folder, gl)
    status = run_allocation(spark, rule, source, lookup, as_of, path, totals_path(spark, folder), layout)
    if status != "COMPLETED":
        if source.where(F.col("as_of_date") == F.lit(as_of)).isEmpty():
            raise RuntimeError(f"allocation {rule.rule_id} for {as_of} failed: no source rows")
        return spark.createDataFrame([], ledger_schema(layout))  # the rule accepts none of them, so the run posted nothing
    return read_ledger(spark, path, layout, rule.rule_id, [as_of])


def shred_instruments_by_element(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Shred one month of instrument balances per financial element (BAL, II, COF, LP, CLP, BUF)."""
    return _run_and_read(spark, folder, SHRED_BY_ELEMENT, as_of)


def shred_balance_and_income(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Shred one month's balance and income by customer ratios, one entry pair per match."""
    return _run_and_read(spark, folder, SHRED_BALANCE, as_of)


def shred_credit_reversals(spark: SparkSession, folder: str, as_of=dt.date(2025, 3, 31)) -> DataFrame:
    """Post only the credit side of a customer-ratio shred (orphans still debit their own org)."""
    return _run_and_read(spark, folder, SHRED_CREDIT_ONLY, as_of)


def shred_with_fixed_output_dims(spark: SparkSession, folder: str,
                                 as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Debit-only shred writing a pooled account and product code on the debit side."""
    return _run_and_read(spark, folder, SHRED_FIXED_DIMS, as_of)


def distribute_by_product_mix(spark: SparkSession, folder: str,
                              as_of=dt.date(2025, 9, 30)) -> DataFrame:
    """Distribute instrument balances to orgs by the product-mix driver."""
    return _run_and_read(spark, folder, DISTRIBUTE_PRODUCT_MIX, as_of)


def reclass_gl_by_org_driver(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Debit-only reclass of ledger balances from branch orgs by the org-reclass driver."""
    return _run_and_read(spark, folder, GL_RECLASS, as_of, gl=True)


def shred_gl_accounts_both_sides(spark: SparkSession, folder: str,
                                 as_of=dt.date(2025, 12, 31)) -> DataFrame:
    """Shred selected ledger accounts by headcount with debit and offsetting credit."""
    return _run_and_read(spark, folder, GL_SHRED_BOTH, as_of, gl=True)


def move_fixed_share_to_funding_org(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Move a fixed quarter of every instrument balance to the central funding org."""
    return _run_and_read(spark, folder, STATIC_FUNDING_SHARE, as_of)


def shred_aggregated_source(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Aggregate instruments to customer, product and org, then shred by customer ratios."""
    return _run_and_read(spark, folder, SHRED_AGGREGATED, as_of)


def shred_by_customer_and_org(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Shred by ratios keyed on both customer and booking org."""
    return _run_and_read(spark, folder, SHRED_CUSTOMER_AND_ORG, as_of)


def shred_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer-ratio shred for every month-end of the instrument table in one job."""
    source = read_table(spark, folder, "proc_inst_data")
    lookup = read_table(spark, folder, "ref_static_allocation")
    path = ledger_path(spark, folder)
    run_allocation_all_dates(spark, SHRED_BALANCE, source, lookup, path, totals_path(spark, folder))
    return read_ledger(spark, path, INSTRUMENT_SOURCE, SHRED_BALANCE.rule_id)


def postings_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """What each run of the customer-ratio shred and of the funding share posted to each org, for every month-end.

    Both rules post into one ledger, where run_id tells their runs apart.
    """
    source, path = read_table(spark, folder, "proc_inst_data"), ledger_path(spark, folder)
    for rule in (SHRED_BALANCE, STATIC_FUNDING_SHARE):
        lookup = read_table(spark, folder, rule.lookup_table) if rule.lookup_table else None
        run_allocation_all_dates(spark, rule, source, lookup, path, totals_path(spark, folder))
    entries = read_ledger(spark, path, with_run_id=True).where(
        F.col("allocation_id").isin(SHRED_BALANCE.rule_id, STATIC_FUNDING_SHARE.rule_id))
    total = "decimal(38,6)"
    return entries.groupBy("run_id", F.col("allocation_id").alias("rule_id"), "as_of_date",
                           F.col("target_org_unit_id").alias("org_unit_id")).agg(
        F.sum("allocated_balance").cast(total).alias("total_balance"), F.sum("allocated_income").cast(total).alias("total_income"),
        F.count(F.lit(1)).alias("entries"))


def shred_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer-ratio shred for every month-end and list the stages of each run with their row counts.

    A run counts its source, extracts the rows with money, and posts debits,
    credits and orphans.  One that extracts nothing fails after the first two.
    """
    run_allocation_all_dates(spark, SHRED_BALANCE, read_table(spark, folder, "proc_inst_data"),
                             read_table(spark, folder, "ref_static_allocation"), ledger_path(spark, folder), totals_path(spark, folder))
    stages = read_stages(spark, totals_path(spark, folder), SHRED_BALANCE.rule_id)
    return stages.select("run_id", "as_of_date", "phase", "event_label", "row_count")


def _shares(spark: SparkSession, folder: str, rows: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Rows with money joined with the ratios of their customer that count on their date; null ``ratio`` where there is none."""
    ratios = read_table(spark, folder, "ref_static_allocation").where(F.col("status").isin(*statuses)).select(
        F.col("customer_id").alias("_customer"), F.col("as_of_date").alias("_date"), "ratio", F.col("target_org_unit_id").alias("target"))
    return lookup_join(rows.where(F.col("balance") != 0), ratios, [("customer_id", "_customer")], how="left",
                       extra=lambda row, one: one["_date"].isNull() | (one["_date"] == row["as_of_date"]))


def rounding_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Cents that the shares of each instrument row lose or gain because every share is rounded by itself.

    ``residue_cents`` is how many cents the shares still need to add up to the row's
    rounded total, so that a correction can hand them out, largest remainder
    first.  The ratios of a customer and date are few, so a row meets all
    of them at once as a list and needs no key of its own.
    """
    cents = "decimal(38,2)"
    ratios = read_table(spark, folder, "ref_static_allocation").where(F.col("status") == "APPROVED")
    undated = ratios.where("as_of_date is null").groupBy(F.col("customer_id").alias("_any")).agg(F.collect_list("ratio").alias("undated"))
    dated = ratios.where("as_of_date is not null").groupBy(F.col("customer_id").alias("_one"), F.col("as_of_date").alias("_date")).agg(
        F.collect_list("ratio").alias("dated"))
    rows = read_table(spark, folder, "proc_inst_data").where(F.col("balance") != 0)
    rows = lookup_join(lookup_join(rows, undated, [("customer_id", "_any")]), dated, [("customer_id", "_one"), ("as_of_date", "_date")])
    none = F.array().cast("array<decimal(10,6)>")
    shares = rows.withColumn("ratios", F.concat(F.coalesce("undated", none), F.coalesce("dated", none))).where(F.size("ratios") > 0)
    zero = F.lit(0).cast(cents)
    rounded = F.aggregate("ratios", zero, lambda total, ratio: (total + F.round(F.col("balance") * ratio, 2)).cast(cents))
    ratio_sum = F.aggregate("ratios", F.lit(0).cast("decimal(18,6)"), lambda total, ratio: (total + ratio).cast("decimal(18,6)"))
    target = F.round(F.col("balance") * ratio_sum, 2).cast(cents)
    return (shares.withColumns({"rounded_total": rounded, "target_total": target})
            .select("as_of_date", "account_id", "transaction_number", "customer_id", "balance",
                    F.size("ratios").cast("bigint").alias("share_count"), "rounded_total", "target_total",
                    ((F.col("target_total") - F.col("rounded_total")) * 100).cast("bigint").alias("residue_cents")))


def pending_ratio_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What approving all pending customer ratios would move between orgs, for every month-end.

    ``before_balance`` is what each org gets by the approved ratios, and
    ``after_balance`` by the approved and pending ones; balances that no ratio covers stay at their own org.
    """
    total = "decimal(38,6)"
    rows = read_table(spark, folder, "proc_inst_data").select("as_of_date", "customer_id", "org_unit_id", "balance")

    def balances(name: str, *statuses: str) -> DataFrame:
        shares = _shares(spark, folder, rows, statuses)
        amount = F.when(F.col("_customer").isNull(), F.col("balance")).otherwise(F.round(F.col("balance") * F.col("ratio"), 6))
        org = F.when(F.col("_customer").isNull(), F.col("org_unit_id")).otherwise(F.col("target"))
        return shares.groupBy("as_of_date", org.alias("org_unit_id")).agg(F.sum(amount.cast(total)).cast(total).alias(name))

    zero = F.lit(0).cast(total)
    both = balances("before_balance", "APPROVED").join(balances("after_balance", "APPROVED", "PENDING"), ["as_of_date", "org_unit_id"], "full")
    both = both.withColumns({name: F.coalesce(name, zero) for name in ("before_balance", "after_balance")})
    return both.select("as_of_date", "org_unit_id", "before_balance", "after_balance",
                       (F.col("after_balance") - F.col("before_balance")).cast(total).alias("change"))


LAST_BUILD = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _built_path(spark: SparkSession, folder: str) -> str:
    return dataset_folder(spark, folder, "ledger_built_until")


def ledger_built_until(spark: SparkSession, folder: str) -> dt.datetime | None:
    """Load time up to which the ledger holds the instruments, as the last rebuild stored it."""
    stored = read_or_empty(spark, _built_path(spark, folder), "loaded_until timestamp, built_at timestamp")
    micros = stored.agg(F.unix_micros(F.max_by("loaded_until", "built_at"))).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def rebuild_changed_months(spark: SparkSession, folder: str, built_until: dt.datetime | None = LAST_BUILD) -> DataFrame:
    """Redo the customer-ratio shred of the month-ends that got instrument rows since the last build; returns the changes per org.

    Rows loaded at ``built_until`` or later are new; with None, the time that the
    last rebuild stored counts, and without one every row is new.  Ledger entries of other
    month-ends stay as they are.  The latest load time is stored at the end:
    a rebuild that stops is done again, and rows of that very moment count as
    new once more, since others may still arrive with them.
    """
    source = read_table(spark, folder, "proc_inst_data")
    built_until = built_until or ledger_built_until(spark, folder)
    is_new = F.lit(True) if built_until is None else F.coalesce(F.col("loaded_at") >= F.lit(built_until), F.lit(False))
    # A row per month-end, stored before the run, so that rows arriving meanwhile stay new.
    changed = cut_lineage(source.where(is_new).groupBy("as_of_date").agg(F.max("loaded_at").alias("latest")))
    dates = [row.as_of_date for row in changed.select("as_of_date").collect()]
    lookup = read_table(spark, folder, "ref_static_allocation")
    if dates:
        run_allocation_all_dates(spark, SHRED_BALANCE, source, lookup, ledger_path(spark, folder), totals_path(spark, folder), dates=dates)
        (changed.agg(F.max("latest").alias("loaded_until")).withColumn("built_at", F.current_timestamp())
         .write.mode("append").parquet(_built_path(spark, folder)))
    total, zero = "decimal(38,6)", F.lit(0).cast("decimal(38,6)")
    rows = source.where(F.col("as_of_date").isin(dates) & (F.col("balance") != 0)).select(
        "as_of_date", "customer_id", "org_unit_id", "balance", is_new.alias("is_new"))
    shares = share_out(rows, lookup, "customer_id", "target_org_unit_id", ["balance"])
    sums = shares.groupBy("as_of_date", F.col("share_org").alias("org_unit_id")).agg(
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("balance"))).cast(total), zero).alias("previous_balance"),
        F.sum("balance").cast(total).alias("new_balance"))
    return sums.withColumn("change", (F.col("new_balance") - F.col("previous_balance")).cast(total))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month-end dates from ``first`` to ``last`` inclusive."""
    out, year, month = [], first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def shred_months_restartable(spark: SparkSession, folder: str, first=dt.date(2025, 1, 31),
                             last=dt.date(2025, 6, 30)) -> DataFrame:
    """Shred a range of month-ends so that a stopped run can simply be started again.

    Finished months are skipped, a half-written month is rewritten whole;
    the result is the ledger of the completed range.
    """
    dates = month_ends(first, last)
    source = read_table(spark, folder, "proc_inst_data")
    lookup = read_table(spark, folder, "ref_static_allocation")
    path = ledger_path(spark, folder)
    run_allocation_dates(spark, SHRED_BALANCE, source, lookup, dates, path, totals_path(spark, folder))
    return read_ledger(spark, path, INSTRUMENT_SOURCE, SHRED_BALANCE.rule_id, dates)


def shred_control_totals(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Run the balance shred for one date and return its control-total row."""
    source = read_table(spark, folder, "proc_inst_data")
    lookup = read_table(spark, folder, "ref_static_allocation")
    tpath = totals_path(spark, folder)
    run_allocation(spark, SHRED_BALANCE, source, lookup, as_of, ledger_path(spark, folder), tpath)
    totals = read_totals(spark, tpath, SHRED_BALANCE.rule_id).where(F.col("as_of_date") == F.lit(as_of).cast("date"))
    return totals.withColumns({name: F.col(name).cast(MONEY) for name in ("source_total", "output_total", "variance")})


def shred_totals_lazy(spark: SparkSession, folder: str, rule: AllocationRule = SHRED_BALANCE,
                      as_of=MONTH_END) -> DataFrame:
    """Control totals of a run computed without writing it (what-if check)."""
    source = read_table(spark, folder, "proc_inst_data").where(F.col("as_of_date") == F.lit(as_of).cast("date"))
    lookup = read_table(spark, folder, "ref_static_allocation")
    entries = shred(rule, source, lookup, as_of=as_of)
    return control_totals(rule, prepare_source(rule, source, INSTRUMENT_SOURCE), entries)


def shred_conservation_check(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Per financial element: source, debit and credit totals of the element shred.

    ``matched_net`` (debits without orphans plus credits) is zero by
    construction; ``ratio_gap`` (debits minus source) is zero only where the
    customers' approved ratios add up to one.
    """
    rule = SHRED_BY_ELEMENT
    source = read_table(spark, folder, "proc_inst_data").where(F.col("as_of_date") == F.lit(as_of).cast("date"))
    lookup = read_table(spark, folder, "ref_static_allocation")
    entries = shred(rule, source, lookup, as_of=as_of)
    src = prepare_source(rule, source, INSTRUMENT_SOURCE)
    # Per-element source sums: one aggregate row, unpivoted (six rows).
    src_sums = src.agg(*[F.sum(F.coalesce(F.col(f"_e{i}"), F.lit(0))).alias(label)
                         for i, (label, _) in enumerate(rule.elements)])
    src_long = src_sums.unpivot([], [label for label, _ in rule.elements],
                                "financial_element", "source_total")
    out = entries.groupBy("financial_element").agg(
        F.sum(F.when(F.col("entry_type") == "DEBIT", F.col("allocated_balance"))).alias("debit_total"),
        F.sum(F.when(F.col("entry_type") == "CREDIT", F.col("allocated_balance"))).alias("credit_total"),
        F.sum(F.when(F.col("is_orphan"), F.col("allocated_balance"))).alias("orphan_total"))
    zero = F.lit(0)
    money = "decimal(18,6)"
    joined = src_long.join(out, "financial_element", "left")
    debit = F.coalesce("debit_total", zero)
    credit = F.coalesce("credit_total", zero)
    return joined.where(F.col("source_total").isNotNull() | F.col("debit_total").isNotNull()).select(
        "financial_element",
        F.coalesce("source_total", zero).cast(money).alias("source_total"),
        debit.cast(money).alias("debit_total"),
        credit.cast(money).alias("credit_total"),
        (debit - F.coalesce("orphan_total", zero) + credit).cast(money).alias("matched_net"),
        (debit - F.coalesce("source_total", zero)).cast(money).alias("ratio_gap"),
    )


def orphan_rows(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Instrument rows of a date that no approved ratio covers (they stay at their own org)."""
    rule = SHRED_BALANCE
    src = (read_table(spark, folder, "proc_inst_data")
           .where(F.col("as_of_date") == F.lit(as_of).cast("date"))
           .where((F.coalesce("balance", F.lit(0)) != 0) | (F.coalesce("interest_income", F.lit(0)) != 0)))
    lkp = prepare_lookup(rule, read_table(spark, folder, "ref_static_allocation"), as_of)
    keys = lkp.select("_l0").where(F.col("_l0").isNotNull()).distinct()
    return (lookup_join(src, keys, [("customer_id", "_l0")], how="left_anti")
            .select("account_id", "customer_id", "product_code", "org_unit_id",
                    "transaction_number", "balance", "interest_income"))


def element_rows(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """One row per instrument row and financial element, with the element's amount (null as 0)."""
    src = (read_table(spark, folder, "proc_inst_data")
           .where(F.col("as_of_date") == F.lit(as_of).cast("date")))
    ids = ["account_id", "customer_id", "product_code", "org_unit_id", "transaction_number"]
    wide = src.select(*ids, *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,6)").alias(label)
                              for label, c in INSTRUMENT_ELEMENTS])
    return wide.unpivot(ids, [label for label, _ in INSTRUMENT_ELEMENTS], "financial_element", "amount")


def rows_with_money(spark: SparkSession, folder: str, as_of=MONTH_END,
                    columns=("balance", "interest_income", "cost_of_fund")) -> DataFrame:
    """Instrument rows of a date with at least one selected amount not zero (null as 0)."""
    return (read_table(spark, folder, "proc_inst_data")
            .where(F.col("as_of_date") == F.lit(as_of).cast("date"))
            .where(any_nonzero(list(columns)))
            .select("account_id", "customer_id", "org_unit_id", *columns))


def source_members(spark: SparkSession, folder: str, as_of=MONTH_END,
                   members=(("product_code", ("MORTGAGE", "LOAN_FIXED")),
                            ("org_unit_id", tuple(f"ORG-B{i:03d}" for i in range(1, 7))))) -> DataFrame:
    """Instrument rows of a date whose dimensions are all among the chosen members."""
    df = (read_table(spark, folder, "proc_inst_data")
          .where(F.col("as_of_date") == F.lit(as_of).cast("date")))
    pred = member_filter({d: list(v) for d, v in members})
    if pred is not None:
        df = df.where(pred)
    return df.select("account_id", "customer_id", "product_code", "org_unit_id", "balance")


OUTPUT_DIMS_RULE = AllocationRule(
    "R-DIMS",
    debit_dims={"product": Dim.fixed("MGMT")},
    credit_dims={"account": Dim.fixed(OFFSET_ACCOUNT)},
)


def output_dimension_pairs(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Resolved debit and credit dimensions of every matched pair of a date."""
    df = output_dim_pairs(OUTPUT_DIMS_RULE, read_table(spark, folder, "proc_inst_data"),
                          read_table(spark, folder, "ref_static_allocation"), as_of)
    return df.select(
        F.col("debit_account"), F.col("debit_org"), F.col("debit_product"), F.col("debit_customer"),
        F.col("credit_account"), F.col("credit_org"), F.col("credit_product"), F.col("credit_customer"))


def ratios_in_force(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Approved ratio rows in force on a date: undated rows plus rows dated that day."""
    return (read_table(spark, folder, "ref_static_allocation")
            .where((F.col("status") == "APPROVED")
                   & (F.col("as_of_date").isNull() | (F.col("as_of_date") == F.lit(as_of).cast("date"))))
            .select("allocation_id", "customer_id", "source_org_unit_id", "target_org_unit_id",
                    "ratio", "as_of_date"))
