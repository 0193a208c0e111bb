"""What the month-end reports store beside their result, on small tables with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import ALLOC_SCHEMA, D, INST_SCHEMA, RATE_SCHEMA, RULE_SCHEMA, inst, ratio
from ledgerloom.jobs import allocation, pricing, reports

JUNE, JULY = dt.date(2025, 6, 30), dt.date(2025, 7, 31)
OLD, NEW = (dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (8, 11))


def store(spark, folder, name, rows, schema):
    df = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schema)
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def loaded(spark, rows_at):
    parts = [spark.createDataFrame(rows, INST_SCHEMA).withColumn("loaded_at", F.lit(at)) for at, rows in rows_at]
    return parts[0].unionByName(parts[1])


def test_rebuild_touches_only_months_with_new_rows_and_remembers_how_far_it_got(spark, scratch):
    store(spark, scratch, "ref_static_allocation", [ratio("C1", "SOUTH", "0.25"), ratio("C1", "EAST", "0.75")], ALLOC_SCHEMA)
    old = [inst("A1", "C1", 100, date=JUNE), inst("A1", "C1", 100, date=JULY), inst("A2", "C2", 8, date=JULY)]
    store(spark, scratch, "proc_inst_data", loaded(spark, [(OLD, old), (NEW, [inst("A3", "C1", 40, date=JULY)] * 2)]), None)
    allocation.shred_all_dates(spark, scratch)
    runs = {row.as_of_date: row.run_id for row in allocation.read_ledger(spark, allocation.ledger_path(spark, scratch), with_run_id=True).collect()}
    got = {row.org_unit_id: tuple(row)[2:] for row in allocation.rebuild_changed_months(spark, scratch).collect()}
    assert got == {"SOUTH": (25, 45, 20), "EAST": (75, 135, 60), "NORTH": (8, 8, 0)}
    after = {row.as_of_date: row.run_id for row in allocation.read_ledger(spark, allocation.ledger_path(spark, scratch), with_run_id=True).collect()}
    assert after[JUNE] == runs[JUNE] and after[JULY] != runs[JULY]
    assert allocation.ledger_built_until(spark, scratch) == NEW
    later = NEW + dt.timedelta(days=1)
    assert allocation.rebuild_changed_months(spark, scratch, later).count() == 0
    assert {row.as_of_date for row in allocation.rebuild_changed_months(spark, scratch, None).collect()} == {JULY}


def test_every_unpriced_instrument_is_logged_with_its_reason(spark, scratch):
    rows = [inst("A1", "C1", 100, product="LOAN", date=JUNE)] * 2 + [inst("A2", "C1", 5, product="CARD", date=JUNE)]
    store(spark, scratch, "proc_inst_data", rows, INST_SCHEMA)
    rules = [(k, 1, "LOAN", part, "MOVING_AVG", code, 1, "Y", 1, "M", active) for k, part, code, active in (
        (1, "COF", "SWAP", True), (2, "LP", "GONE", True), (3, "CLP", "SWAP", False), (4, "BUF", "GONE", True), (5, "BUF", "SWAP", True))]
    store(spark, scratch, "ftp_model_rule", rules, RULE_SCHEMA)
    points = [(JUNE, "SWAP", 1, "Y", D("0.01"), "APPROVED", "m", "c", "R1"), (JUNE, "GONE", 1, "Y", D("0.01"), "PENDING", "m", None, "R1")]
    store(spark, scratch, "ref_interest_rate", points, RATE_SCHEMA)
    gaps = {(row.product_code, row.component): (row.reason, row.rule_id, row.instruments, row.balance)
            for row in pricing.list_pricing_gaps(spark, scratch).collect()}
    none = {("CARD", part): ("NO_RULE", None, 1, D(5)) for part in ("COF", "LP", "CLP", "BUF")}
    assert gaps == {("LOAN", "LP"): ("NO_RATE", 2, 2, D(200)), ("LOAN", "CLP"): ("NO_RULE", None, 2, D(200)), **none}
    logged = sorted((row.account_id, row.component, row.reason) for row in pricing.read_unpriced(spark, scratch).collect())
    assert logged == sorted([("A1", "LP", "NO_RATE"), ("A1", "CLP", "NO_RULE")] * 2 + [("A2", part, "NO_RULE") for part in ("COF", "LP", "CLP", "BUF")])
    pricing.list_pricing_gaps(spark, scratch)
    assert pricing.read_unpriced(spark, scratch).count() == len(logged)


def test_approving_pending_ratios_leaves_other_orphans_as_they_are(spark, scratch):
    customers = ["PENDING", "NOT_APPROVED", "OTHER_DATE", "NO_RATIO", "UNKNOWN_CUSTOMER", "COVERED"]
    store(spark, scratch, "proc_inst_data", [inst("A", one, 10, date=JUNE) for one in customers] + [inst("A", "NO_RATIO", 0, date=JUNE)], INST_SCHEMA)
    store(spark, scratch, "dim_customer", [(one,) for one in customers if one != "UNKNOWN_CUSTOMER"], "customer_id string")
    ratios = [ratio("PENDING", "S", 1, status="PENDING"), ratio("PENDING", "S", 1, status="REJECTED"), ratio("NOT_APPROVED", "S", 1, date=JUNE, status="DRAFT"),
              ratio("OTHER_DATE", "S", 1, date=JULY), ratio("COVERED", "S", 1, status="PENDING"), ratio("COVERED", "S", 1, date=JUNE)]
    store(spark, scratch, "ref_static_allocation", ratios, ALLOC_SCHEMA)
    before = {row.customer_id: row for row in reports.orphan_causes(spark, scratch).collect()}
    assert {key: row.cause for key, row in before.items()} == {one: one for one in customers if one != "COVERED"}
    assert all((row.orphan_rows, row.orphan_balance) == (1, D(10)) for row in before.values())
    approved = [(*row[:6], "APPROVED" if row[6] == "PENDING" else row[6], *row[7:]) for row in ratios]
    store(spark, scratch, "ref_static_allocation", approved, ALLOC_SCHEMA)
    after = {row.customer_id: row for row in reports.orphan_causes(spark, scratch).collect()}
    assert after == {key: row for key, row in before.items() if key != "PENDING"}
