import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators import lifecycle as lc
from ledgerloom.operators import monitoring as mon
from ledgerloom.operators import reports as rep

STEP_SCHEMA = ("execution_id string, step_order int, task_type string, ref_id string, continue_on_error boolean, "
               "status string, started_at timestamp, completed_at timestamp")


def step(ex, order, status, cont=False, ref="R", minute=0):
    t = dt.datetime(2026, 1, 1, 0, minute)
    return (ex, order, "ALLOCATION", ref, cont, status, t, t)


def test_rollup_and_halt(spark):
    steps = spark.createDataFrame([
        step("E1", 1, "COMPLETED"), step("E1", 2, "COMPLETED"),
        step("E2", 1, "FAILED"), step("E2", 2, "SKIPPED"), step("E2", 3, "COMPLETED", cont=True),
        step("E2", 4, "COMPLETED"),
        step("E3", 1, "FAILED"), step("E4", 1, "RUNNING")], STEP_SCHEMA)
    status = dict((r.execution_id, r.status) for r in mon.status_rollup(steps).collect())
    assert status == {"E1": "COMPLETED", "E2": "PARTIAL", "E3": "FAILED", "E4": "RUNNING"}
    halt = {(r.execution_id, r.step_order): (r.expected_status, r.mismatch) for r in mon.expected_skips(steps).collect()}
    assert halt[("E2", 2)] == ("SKIPPED", False)
    assert halt[("E2", 3)] == ("COMPLETED", False)
    assert halt[("E2", 4)] == ("SKIPPED", True)


def test_latest_per_ref_ties(spark):
    steps = spark.createDataFrame([step("E1", 1, "COMPLETED", ref="R1", minute=5),
                                   step("E2", 1, "FAILED", ref="R1", minute=5),
                                   step("E0", 9, "COMPLETED", ref="R1", minute=1)], STEP_SCHEMA)
    r = mon.latest_per_ref(steps).first()
    assert (r.execution_id, r.status) == ("E2", "FAILED")


def test_transitions(spark):
    batches = spark.createDataFrame([("B1", "PENDING", "alice"), ("B2", "DRAFT", "bob"), ("B3", "PROCESSED", "c")],
                                    "upload_batch_id string, status string, maker_id string")
    requests = spark.createDataFrame([("B1", "APPROVED", "alice"), ("B1", "APPROVED", "carol"),
                                      ("B2", "APPROVED", "carol"), ("B3", "PENDING", "x"), ("B9", "PENDING", "x")],
                                     "upload_batch_id string, target_status string, actor string")
    got = sorted((r.upload_batch_id, r.actor, r.accepted) for r in lc.apply_transitions(spark, batches, requests).collect())
    assert got == [("B1", "alice", False), ("B1", "carol", True), ("B2", "carol", False), ("B3", "x", False),
                   ("B9", "x", False)]


def test_hierarchy_rollup(spark):
    orgs = spark.createDataFrame([("ROOT", None), ("R1", "ROOT"), ("B1", "R1"), ("B2", "R1"), ("LOST", "NOPE"),
                                  ("C1", "C2"), ("C2", "C1")], "org_unit_id string, parent_id string")
    bal = spark.createDataFrame([("B1", Decimal(10)), ("B2", Decimal(5)), ("R1", Decimal(1)), ("LOST", Decimal(7)),
                                 ("C1", Decimal(100))], "org_unit_id string, own_balance decimal(28,6)")
    got = {r.org_unit_id: (r.subtree_balance, r.descendants, r.depth) for r in rep.hierarchy_rollup(orgs, bal).collect()}
    assert got["ROOT"] == (Decimal(16), 3, 0)
    assert got["R1"] == (Decimal(16), 2, 1)
    assert got["B1"] == (Decimal(10), 0, 2)
    assert got["LOST"] == (Decimal(7), 0, 0)
    assert got["C1"][2] is None and got["C2"][2] is None


def test_delete_rewrites_only_affected_dates(spark, scratch):
    import glob
    import os

    from ledgerloom.jobs.operations import delete_batches_in_table
    from ledgerloom.plans.allocation_job import write_partitions
    rows = spark.createDataFrame([("B-OK", dt.date(2026, 1, 31), "A1"), ("B-BAD", dt.date(2026, 1, 31), "A2"),
                                  ("B-OK", dt.date(2026, 2, 28), "A3"), ("B-NEW", dt.date(2026, 2, 28), "A4")],
                                 "upload_batch_id string, as_of_date date, account_id string")
    path = f"{scratch}/inst"
    write_partitions(rows, path, ["as_of_date"])
    feb_files = sorted(glob.glob(os.path.join(path, "as_of_date=2026-02-28", "*.parquet")))
    batches = spark.createDataFrame([("B-OK", "APPROVED"), ("B-BAD", "REJECTED")], "upload_batch_id string, status string")
    assert delete_batches_in_table(spark, path, batches) == [dt.date(2026, 1, 31)]
    left = sorted(r.account_id for r in spark.read.parquet(path).collect())
    assert left == ["A1", "A3", "A4"]
    assert sorted(glob.glob(os.path.join(path, "as_of_date=2026-02-28", "*.parquet"))) == feb_files


def test_status_counts_do_not_depend_on_session_time_zone(spark, data_dir):
    import os

    from ledgerloom.jobs.operations import status_counts
    folder = os.path.join(data_dir, "sf0.01")
    utc = sorted(map(tuple, status_counts(spark, folder).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(tuple, status_counts(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_second_approval_keeps_the_first(spark, data_dir):
    import os

    from ledgerloom.jobs.operations import approve_allocation_upload
    folder = os.path.join(data_dir, "sf0.001")
    uploads = [row[0] for row in spark.read.parquet(f"{folder}/ref_static_allocation.parquet")
               .select("upload_batch_id").distinct().orderBy("upload_batch_id").limit(2).collect()]
    for upload in uploads:
        rows = approve_allocation_upload(spark, folder, upload, "checker of the test")
    mine = rows.where(rows["upload_batch_id"].isin(uploads))
    assert mine.count() and mine.where("status = 'APPROVED' and checker_id = 'checker of the test'").count() == mine.count()


def test_of_two_conflicting_requests_the_first_is_accepted(spark):
    batches = spark.createDataFrame([("B1", "PENDING", "alice"), ("B2", "DRAFT", "bob")], "upload_batch_id string, status string, maker_id string")
    groups = spark.createDataFrame([("carol", False, True, True), ("bob", True, False, True), ("dave", True, True, False)],
                                   "user_id string, can_make boolean, can_check boolean, is_active boolean")
    makers = spark.createDataFrame([("B2", "carol"), ("B2", None)], "upload_batch_id string, maker_id string")
    asked = [("B1", 1, "REJECTED", "carol"), ("B1", 2, "APPROVED", "carol"), ("B1", 3, "PENDING", "bob"), ("B1", 4, "APPROVED", "dave"),
             ("B1", 5, "APPROVED", "carol"), ("B2", 1, "PENDING", "bob"), ("B2", 2, "APPROVED", "carol"), (None, 1, "APPROVED", None)]
    requests = spark.createDataFrame(asked, "upload_batch_id string, at int, target_status string, actor string")
    got = {(r.upload_batch_id, r.step): (r.from_status, r.accepted) for r in lc.apply_transitions(spark, batches, requests, groups, makers, ("at",)).collect()}
    assert got == {("B1", 1): ("PENDING", True), ("B1", 2): ("REJECTED", False), ("B1", 3): ("REJECTED", True), ("B1", 4): ("PENDING", False),
                   ("B1", 5): ("PENDING", True), ("B2", 1): ("DRAFT", True), ("B2", 2): ("PENDING", False), (None, 1): (None, False)}


def test_makers_in_the_register_and_in_the_rows_may_not_approve(spark):
    register = spark.createDataFrame([("B1", "anna")], "upload_batch_id string, maker_id string")
    rows = spark.createDataFrame([("B1", "team"), ("B1", None)], "upload_batch_id string, maker_id string")
    assert [lc.is_maker(user, "B1", register, rows) for user in ("anna", "team", "mona")] == [True, True, False]


def test_stopped_batch_goes_on_and_a_finished_one_runs_again(spark, scratch):
    from ledgerloom.plans.journal import JournalStep, StepResult, execution_log, run_with_journal
    ran, day = [], dt.date(2026, 1, 31)

    def step(name, result=StepResult(2, 3), error=None):
        def run():
            ran.append(name)
            if error:
                raise error
            return result
        return JournalStep("TEST", name, run)

    with pytest.raises(KeyboardInterrupt):  # stands for a machine that goes down
        run_with_journal(spark, "B", day, [step("a"), step("b", error=KeyboardInterrupt())], scratch)
    assert [row.status for row in execution_log(spark, scratch).collect()] == ["RUNNING"]
    steps = run_with_journal(spark, "B", day, [step("a"), step("b"), step("c", error=ValueError("no")), step("d")], scratch)
    assert ran == ["a", "b", "b", "c"]
    assert [row.status for row in steps.orderBy("step_order").collect()] == ["COMPLETED", "COMPLETED", "FAILED", "SKIPPED"]
    assert run_with_journal(spark, "B", day, [step("a"), step("b")], scratch).count() == 2 and ran[4:] == ["a", "b"]
    assert sorted(row.status for row in execution_log(spark, scratch).collect()) == ["COMPLETED", "PARTIAL"]
