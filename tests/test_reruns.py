"""A job that runs again replaces all that it covers, also where no rows are left."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import D, SEED_DATE, seed_instruments, seed_ratios
from ledgerloom.operators.allocation import AllocationRule
from ledgerloom.operators.lifecycle import is_maker
from ledgerloom.plans.allocation_job import read_ledger, read_totals, run_allocation, run_allocation_all_dates


def test_failed_run_leaves_the_ledger_and_a_rebuild_clears_dates_that_are_gone(spark, scratch):
    ledger, totals, rule = f"{scratch}/ledger", f"{scratch}/totals", AllocationRule("R20")
    source, ratios = seed_instruments(spark), seed_ratios(spark)
    assert run_allocation(spark, rule, source, ratios, SEED_DATE, ledger, totals) == "COMPLETED"
    assert read_ledger(spark, ledger).count() > 0
    assert run_allocation(spark, rule, source.limit(0), ratios, SEED_DATE, ledger, totals) == "FAILED"
    entries = read_ledger(spark, ledger).count()
    assert entries > 0
    run_allocation_all_dates(spark, rule, source, ratios, ledger, totals)
    assert read_ledger(spark, ledger).count() == entries
    run_allocation_all_dates(spark, rule, source.limit(0), ratios, ledger, totals)
    assert read_ledger(spark, ledger).count() == 0


def test_totals_hold_sums_of_many_digits(spark, scratch):
    source = seed_instruments(spark).withColumn("balance", F.lit(D("900000000000")).cast("decimal(18,6)"))
    source = source.unionByName(source).unionByName(source)
    ledger, totals = f"{scratch}/ledger", f"{scratch}/totals"
    assert run_allocation(spark, AllocationRule("R21"), source, seed_ratios(spark), SEED_DATE, ledger, totals) == "COMPLETED"
    assert read_totals(spark, totals).first().source_total == D("2700000000000")


def test_maker_among_many_is_found(spark):
    rows = spark.createDataFrame([("U1", f"user{k}") for k in range(150)] + [("U1", None)], "upload_batch_id string, maker_id string")
    register = rows.limit(0)
    assert all(is_maker(f"user{k}", "U1", register, rows) for k in (0, 149))
    assert not is_maker("other", "U1", register, rows) and not is_maker("user0", "U2", register, rows)
