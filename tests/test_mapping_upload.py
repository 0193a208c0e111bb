"""Raw mapping uploads: what loads, what doesn't, and why.  The uploads are made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerloom.jobs.uploads import load_mapping_uploads, upload_outcomes

UPLOADS = {
    "good": ("ORG_RECLASS", 'note,ratio,as_of_date,target_org_unit_id,source_org_unit_id,reclass_id\n"a, ""b""",,2026-01-31,S,N,R1\n\n,.3333335,2026-01-31,N,S,"R,2"'),
    "keys": ("STATIC_ALLOC", "alloc_id,target_dim,as_of_date,customer_id\nM1,S,2026-02-28,C1\nM1,S,2026-02-28,C1"),
    "no column": ("STATIC_ALLOC", "alloc_id,target_dim\nM1,S"),
    "no value": ("STATIC_ALLOC", "alloc_id,target_dim,as_of_date\nM1,,2026-02-28"),
    "no org": ("ORG_RECLASS", "reclass_id,source_org_unit_id,target_org_unit_id,as_of_date\nR1,N,X,2026-02-28"),
    "no date": ("STATIC_ALLOC", "alloc_id,target_dim,as_of_date\nM1,S,2026-02-30"),
    "no number": ("STATIC_ALLOC", "alloc_id,target_dim,as_of_date,ratio\nM1,S,2026-02-28,half"),
    "too much": ("STATIC_ALLOC", "alloc_id,target_dim,as_of_date,ratio\nM1,S,2026-02-28,1.01"),
    "no lines": ("STATIC_ALLOC", "alloc_id,target_dim,as_of_date"),
    "other": ("SOMETHING", "a\nb"),
}


def _write(spark, folder, uploads):
    rows = [(name, kind, "anna", content) for name, (kind, content) in uploads.items()]
    spark.createDataFrame(rows, "upload_batch_id string, data_type string, maker_id string, content string").write.mode("overwrite").parquet(
        f"{folder}/upload_file.parquet")


def test_uploads_load_whole_or_not_at_all(spark, scratch):
    spark.createDataFrame([("N",), ("S",)], "org_unit_id string").write.parquet(f"{scratch}/dim_org_unit.parquet")
    _write(spark, scratch, UPLOADS)
    day, one = dt.date(2026, 1, 31), Decimal("1.000000")
    for _ in range(2):  # loading again adds nothing
        rows = sorted(tuple(row) for row in load_mapping_uploads(spark, scratch).drop("status", "maker_id").collect())
    assert rows == [
        ("good", 2, "ORG_RECLASS", "R1", None, "N", None, "S", one, day),
        ("good", 4, "ORG_RECLASS", "R,2", None, "S", None, "N", Decimal("0.333334"), day),
        ("keys", 2, "STATIC_ALLOC", "M1", "C1", None, None, "S", one, dt.date(2026, 2, 28)),
        ("keys", 3, "STATIC_ALLOC", "M1", "C1", None, None, "S", one, dt.date(2026, 2, 28))]
    found = {row.upload_batch_id: row for row in upload_outcomes(spark, scratch).collect()}
    assert {name for name, row in found.items() if row.status == "PENDING"} == {"good", "keys", "no lines"}
    assert {name: row.violations[0].rule for name, row in found.items() if row.status == "DRAFT"} == {
        "no column": "required_columns", "no value": "null_check", "no org": "dimension_lookup", "no date": "data_type",
        "no number": "data_type", "too much": "numeric_range"}
    _write(spark, scratch, {"good": ("ORG_RECLASS", "reclass_id\nR1")})  # a corrected upload that is worse
    assert {row.upload_batch_id for row in load_mapping_uploads(spark, scratch).collect()} == {"keys"}
