import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import D, SEED_DATE, inst, ratio, seed_instruments, seed_ratios
from ledgerloom.jobs.allocation import shred_balance_and_income
from ledgerloom.operators.allocation import AllocationRule, Dim, elements_rule, shred
from ledgerloom.plans.allocation_job import (
    read_ledger, read_runs, read_stages, read_totals, run_allocation, run_allocation_dates,
)
from ledgerloom.plans.versions import add_rows


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ratio_both_per_element(spark):
    entries = shred(elements_rule("R1"), seed_instruments(spark), seed_ratios(spark), as_of=SEED_DATE)
    got = entries.collect()
    assert len(got) == 12
    debit = {r.financial_element: r for r in got if r.entry_type == "DEBIT"}
    credit = {r.financial_element: r for r in got if r.entry_type == "CREDIT"}
    assert debit["BAL"].allocated_balance == D("20000") and debit["BAL"].target_org_unit_id == "SOUTH"
    assert debit["II"].allocated_balance == D("160")
    assert all(debit[e].allocated_balance == 0 for e in ("COF", "LP", "CLP", "BUF"))
    assert all(credit[e].allocated_balance == -debit[e].allocated_balance for e in debit)
    assert {r.target_org_unit_id for r in credit.values()} == {"NORTH"}


def test_single_balance_column_and_orphan(spark):
    src = seed_instruments(spark, [inst("SAVER-8", "BAKER", 900)])
    entries = shred(AllocationRule("R2"), src, seed_ratios(spark), as_of=SEED_DATE)
    got = rows(entries, "entry_type", "source_account_id", "target_org_unit_id", "allocated_balance",
               "allocated_income", "ratio_applied", "is_orphan")
    assert got == [
        ("CREDIT", "SAVER-7", "NORTH", D("-20000"), D("-160"), D("0.25"), False),
        ("DEBIT", "SAVER-7", "SOUTH", D("20000"), D("160"), D("0.25"), False),
        ("DEBIT", "SAVER-8", "NORTH", D("900"), D("0"), D("1"), True),
    ]


def test_static_fixed_ratio_debit_only(spark):
    rule = AllocationRule("R3", method="STATIC", fixed_ratio=Decimal("0.25"), entry_mode="DEBIT_ONLY")
    got = shred(rule, seed_instruments(spark), None, as_of=SEED_DATE).collect()
    assert len(got) == 1
    assert got[0].allocated_balance == D("20000") and got[0].target_org_unit_id == "NORTH"
    zero = AllocationRule("R4", method="STATIC", fixed_ratio=Decimal("0"), entry_mode="DEBIT_ONLY")
    assert shred(zero, seed_instruments(spark), None, as_of=SEED_DATE).first().allocated_balance == 0


def test_static_rule_rejects_lookup_dims():
    with pytest.raises(ValueError):
        AllocationRule("R5", method="STATIC", debit_dims={"org": Dim.lookup("target_org_unit_id")})


def test_credit_only_keeps_orphans_as_debits(spark):
    src = seed_instruments(spark, [inst("SAVER-8", "BAKER", 900)])
    entries = shred(AllocationRule("R6", entry_mode="CREDIT_ONLY"), src, seed_ratios(spark), as_of=SEED_DATE)
    assert rows(entries, "entry_type", "is_orphan") == [("CREDIT", False), ("DEBIT", True)]


def test_aggregate_keeps_null_keys(spark):
    src = spark.createDataFrame([inst("A1", "CUST-0009", 10, txn=None), inst("A2", "CUST-0009", 20, txn=None)],
                                seed_instruments(spark).schema)
    rule = AllocationRule("R7", aggregate_by=("customer_id", "product_code", "org_unit_id", "transaction_number"))
    got = shred(rule, src, seed_ratios(spark), as_of=SEED_DATE).collect()
    assert len(got) == 1 and got[0].source_balance == D("30") and got[0].is_orphan


def test_repeated_lookup_rows_each_count_and_dates(spark):
    lk = seed_ratios(spark, [ratio("MILL-LTD", "SOUTH", "0.25"),
                             ratio("MILL-LTD", "ORG-003", "0.2", date=SEED_DATE),
                             ratio("MILL-LTD", "ORG-004", "0.2", date=dt.date(2025, 1, 1)),
                             ratio("MILL-LTD", "ORG-005", "0.2", status="PENDING")])
    entries = shred(AllocationRule("R8"), seed_instruments(spark), lk, as_of=SEED_DATE)
    debits = rows(entries.where("entry_type = 'DEBIT'"), "target_org_unit_id")
    assert debits == [("ORG-003",), ("SOUTH",), ("SOUTH",)]


def test_conservation_invariants(spark):
    src = seed_instruments(spark, [inst(f"A{i}", f"C{i % 3}", 1000 + i * 7.123457, i, org=f"ORG-00{i % 4}")
                                   for i in range(30)])
    lk = spark.createDataFrame([ratio("C0", "ORG-100", "0.333333"), ratio("C0", "ORG-101", "0.666667"),
                                ratio("C1", "ORG-102", "1")], seed_ratios(spark).schema)
    e = shred(AllocationRule("R9"), src, lk, as_of=SEED_DATE)
    matched = e.where(~F.col("is_orphan")).agg(F.sum("allocated_balance")).first()[0]
    assert matched == 0
    debit = e.where("entry_type = 'DEBIT'").agg(F.sum("allocated_balance")).first()[0]
    source = src.agg(F.sum("balance")).first()[0]
    assert abs(debit - source) < D("0.0001") * 40


def test_job_writes_idempotently_and_fails_on_empty(spark, scratch):
    src = seed_instruments(spark, [inst("SAVER-8", "BAKER", 900)])
    lk = seed_ratios(spark)
    ledger, totals = f"{scratch}/ledger", f"{scratch}/totals"
    rule = AllocationRule("R10")
    for _ in range(2):
        assert run_allocation(spark, rule, src, lk, SEED_DATE, ledger, totals) == "COMPLETED"
    assert read_ledger(spark, ledger, rule_id="R10").count() == 3
    other = AllocationRule("R11")
    run_allocation(spark, other, src, lk, SEED_DATE, ledger, totals)
    assert read_ledger(spark, ledger).count() == 6
    t = read_totals(spark, totals, "R10").first()
    assert (t.source_row_count, t.output_row_count, t.orphan_count) == (2, 3, 1)
    assert t.source_total == D("80900") and t.output_total == D("20900") and t.variance == D("60000")
    assert run_allocation(spark, rule, src, lk, dt.date(2020, 1, 31), ledger, totals) == "FAILED"
    failed = read_totals(spark, totals, "R10").where(F.col("as_of_date") == dt.date(2020, 1, 31)).first()
    assert failed.status == "FAILED" and failed.source_row_count == 0
    assert read_ledger(spark, ledger, rule_id="R10", dates=[dt.date(2020, 1, 31)]).count() == 0


def test_restart_skips_completed_dates(spark, scratch):
    dates = [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    src = spark.createDataFrame([inst("A1", "MILL-LTD", 100, date=d) for d in dates],
                                seed_instruments(spark).schema)
    lk = seed_ratios(spark)
    ledger, totals = f"{scratch}/ledger", f"{scratch}/totals"
    rule = AllocationRule("R12")
    first = run_allocation_dates(spark, rule, src, lk, dates[:1], ledger, totals)
    assert list(first.values()) == ["COMPLETED"]
    second = run_allocation_dates(spark, rule, src, lk, dates, ledger, totals)
    assert second == {dates[0]: "SKIPPED", dates[1]: "COMPLETED"}
    assert read_ledger(spark, ledger, rule_id="R12").count() == 4


def test_all_dates_clustered_by_date_gives_same_ledger(spark, scratch):
    import glob
    import os

    from ledgerloom.plans.allocation_job import run_allocation_all_dates
    dates = [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    src = spark.createDataFrame([inst(f"A{i}", f"CUST-000{i % 2}", 100 + i, date=dates[i % 3]) for i in range(60)],
                                seed_instruments(spark).schema).repartition(6)
    lk = seed_ratios(spark, [ratio("CUST-0000", "ORG-009", "1")])
    plain, clustered = f"{scratch}/plain", f"{scratch}/clustered"
    run_allocation_all_dates(spark, AllocationRule("R13"), src, lk, plain, f"{scratch}/t1")
    run_allocation_all_dates(spark, AllocationRule("R13"), src, lk, clustered, f"{scratch}/t2", date_buckets=1)
    cols = ("as_of_date", "entry_type", "source_account_id", "target_org_unit_id", "allocated_balance")
    assert rows(read_ledger(spark, plain), *cols) == rows(read_ledger(spark, clustered), *cols)
    for d in dates:
        files = glob.glob(os.path.join(clustered, "rows", f"as_of_date={d}", "*", "*", "*.parquet"))
        assert len(files) == 1


def test_run_without_accepted_rows_fails_and_says_why(spark, scratch):
    src = spark.createDataFrame([inst("A1", "MILL-LTD", 0, 0), inst("A2", "MILL-LTD", 0)],
                                seed_instruments(spark).schema)
    ledger, totals = f"{scratch}/ledger", f"{scratch}/totals"
    assert run_allocation(spark, AllocationRule("R14"), src, seed_ratios(spark), SEED_DATE, ledger, totals) == "FAILED"
    t = read_totals(spark, totals, "R14").first()
    assert (t.status, t.source_row_count, t.output_row_count, t.source_total) == ("FAILED", 0, 0, 0)
    assert "accepts none" in read_runs(spark, totals, "R14").first().error
    assert sorted(row[3:] for row in read_stages(spark, totals, "R14").collect()) == [(5, "SOURCE_COUNT", 2), (5, "SOURCE_EXTRACT", 0)]
    assert read_ledger(spark, ledger, rule_id="R14").count() == 0


def test_stopped_run_never_shows_and_stages_add_up(spark, scratch):
    src, lk = seed_instruments(spark, [inst("SAVER-8", "BAKER", 900), inst("SAVER-9", "BAKER", 0)]), seed_ratios(spark)
    ledger, totals, rule = f"{scratch}/ledger", f"{scratch}/totals", AllocationRule("R15")
    run_allocation(spark, rule, src, lk, SEED_DATE, ledger, totals)
    first = read_ledger(spark, ledger, with_run_id=True)
    run_id = {row.run_id for row in first.collect()}
    # A run that stops before it is made current leaves rows that nobody reads.
    add_rows(first.withColumn("run_id", F.lit("run-stopped")), ledger, ["as_of_date", "allocation_id"])
    assert {row.run_id for row in read_ledger(spark, ledger, with_run_id=True).collect()} == run_id
    with pytest.raises(Exception):
        run_allocation(spark, rule, src, lk.drop("ratio"), SEED_DATE, ledger, totals)
    assert {row.run_id for row in read_ledger(spark, ledger, with_run_id=True).collect()} == run_id
    run_allocation(spark, rule, src, lk, SEED_DATE, ledger, totals)
    runs = read_runs(spark, totals, "R15").orderBy("finished_at").collect()
    assert [(run.status, run.replaced_row_count, bool(run.error)) for run in runs] == [
        ("COMPLETED", 0, False), ("FAILED", 0, True), ("COMPLETED", 3, False)]
    stages = {row.event_label: row.row_count for row in read_stages(spark, totals, "R15").collect()}
    assert stages == {"SOURCE_COUNT": 3, "SOURCE_EXTRACT": 2, "DEBIT_INSERT": 1, "CREDIT_INSERT": 1, "ORPHAN_INSERT": 1}


def test_job_whose_rule_accepts_no_row_returns_no_entries(spark, scratch):
    source = spark.createDataFrame([inst("A1", "MILL-LTD", 0, 0)], seed_instruments(spark).schema)
    source.write.parquet(f"{scratch}/proc_inst_data.parquet")
    seed_ratios(spark).write.parquet(f"{scratch}/ref_static_allocation.parquet")
    assert shred_balance_and_income(spark, scratch, SEED_DATE).count() == 0
    with pytest.raises(RuntimeError, match="no source rows"):
        shred_balance_and_income(spark, scratch, dt.date(2020, 1, 31))
