import datetime as dt
from decimal import Decimal

from ledgerloom.operators.lifecycle import processing_date
from ledgerloom.sources.upload import load_upload, read_upload_csv, upload_outcome


def test_csv_upload_typed_with_defaults_and_stamps(spark, scratch):
    # made-up ratio upload for the test
    path = f"{scratch}/ratios.csv"
    with open(path, "w") as out:
        out.write("allocation_id,customer_id,source_org_unit_id,target_org_unit_id,ratio,as_of_date\n"
                  "S1,C1,ORG-1,ORG-2,0.6,2025-06-30\nS1,C1,ORG-1,ORG-3,0.4,\nS1,C2,ORG-1,ORG-2,abc,2025-06-30\n")
    raw = read_upload_csv(spark, path)
    loaded = load_upload(raw, "ALLOCATION", "UB-T", "maker1")
    rows = sorted(loaded.collect(), key=lambda r: (r.customer_id, r.target_org_unit_id))
    assert rows[0].ratio == Decimal("0.6") and rows[0].as_of_date == dt.date(2025, 6, 30)
    assert rows[1].as_of_date is None and rows[1]._cast_errors == []
    assert rows[2]._cast_errors == ["ratio"]
    assert {(r.status, r.maker_id, r.checker_id) for r in rows} == {("PENDING", "maker1", None)}
    dims = {"dim_customer": spark.createDataFrame([("C1",), ("C2",)], "customer_id string"),
            "dim_org_unit": spark.createDataFrame([("ORG-1",), ("ORG-2",), ("ORG-3",)], "org_unit_id string")}
    violations, status = upload_outcome(spark, loaded, "ALLOCATION", dims)
    rules = sorted((r.rule, r.column_name) for r in violations.collect())
    assert ("cast", "ratio") in rules and ("null_check", "as_of_date") in rules
    assert status.first().status == "DRAFT"


def test_instrument_default_income(spark):
    raw = spark.createDataFrame([("2025-06-30", "A1", "C1", "P", "O", "10.5")],
                                "as_of_date string, account_id string, customer_id string, product_code string, "
                                "org_unit_id string, balance string")
    row = load_upload(raw, "INSTRUMENT", "UB-I", "m").first()
    assert row.interest_income == Decimal(0) and row.balance == Decimal("10.5") and "status" not in row.asDict()


def test_processing_date(spark):
    variables = spark.createDataFrame([("processing_date", "2026-01-31", "date", True),
                                       ("processing_date", "2027-01-01", "date", False),
                                       ("other", "2020-01-01", "date", True)],
                                      "key string, value string, data_type string, is_active boolean")
    assert processing_date(variables, "2025-12-31").first()[0] == dt.date(2026, 1, 31)
    blank = spark.createDataFrame([("processing_date", "  ", "date", True)],
                                  "key string, value string, data_type string, is_active boolean")
    assert processing_date(blank, "2025-12-31").first()[0] == dt.date(2025, 12, 31)
