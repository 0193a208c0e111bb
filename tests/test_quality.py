from decimal import Decimal

from fixtures import ALLOC_SCHEMA, ratio
from ledgerloom.operators import quality as q


def test_ratio_sum_rule(spark):
    rows = [ratio("A", "ORG-1", "0.6", alloc_id="S"), ratio("A", "ORG-2", "0.3", alloc_id="S"),
            ratio("B", "ORG-1", "0.5", alloc_id="S"), ratio("B", "ORG-2", "0.5", alloc_id="S")]
    df = spark.createDataFrame(rows, ALLOC_SCHEMA)
    out = q.ratio_violations(df, q.RatioSum(("allocation_id", "customer_id"))).collect()
    assert [(r.value, r.violation_count) for r in out] == [("S|A", 2)]


def test_rule_set_violations(spark):
    rows = [("B1", "A1", None, Decimal("1")), ("B1", "A1", "X", Decimal("-2")), ("B2", "A2", "ORG-1", None),
            (None, "A3", "ZZZ", Decimal("5"))]
    df = spark.createDataFrame(rows, "upload_batch_id string, account_id string, org_unit_id string, amount decimal(18,6)")
    dims = {"dim_org_unit": spark.createDataFrame([("ORG-1",), ("X",)], "org_unit_id string")}
    rules = (q.NullCheck(("org_unit_id", "amount")), q.UniqueKey("account_id"),
             q.DimensionLookup("org_unit_id", "dim_org_unit", "org_unit_id"),
             q.NumericRange("amount", minimum=Decimal(0), maximum=Decimal(3)))
    got = sorted((r.upload_batch_id or "", r.rule, r.column_name, r.value or "", r.violation_count, r.severity)
                 for r in q.validate(df, rules, dims).collect())
    assert got == [
        ("", "dimension_lookup", "org_unit_id", "ZZZ", 1, "error"),
        ("", "numeric_range", "amount", "", 1, "warning"),
        ("B1", "null_check", "org_unit_id", "", 1, "error"),
        ("B1", "numeric_range", "amount", "", 1, "warning"),
        ("B1", "unique_key", "account_id", "A1", 2, "error"),
        ("B2", "null_check", "amount", "", 1, "error"),
    ]


def test_status_after_validation(spark):
    batches = spark.createDataFrame([("B1", "DRAFT"), ("B2", "DRAFT")], "upload_batch_id string, status string")
    violations = spark.createDataFrame([("B1", "null_check", "x", None, 1, "error")],
                                       "upload_batch_id string, rule string, column_name string, value string, "
                                       "violation_count long, severity string")
    got = dict(q.status_after_validation(batches, violations).select("upload_batch_id", "status").collect())
    assert got == {"B1": "DRAFT", "B2": "PENDING"}
