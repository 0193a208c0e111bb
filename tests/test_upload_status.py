"""Upload status after validation, against the validation reference SQL of each upload type."""

import os

import duckdb

from compare import duckdb_rows
from ledgerloom.jobs import reference_sql
from ledgerloom.jobs.quality import upload_validation_status

TYPES = {"INSTRUMENT": ("proc_inst_data", "validate_instrument_uploads"),
         "GL": ("proc_gl_data", "validate_gl_uploads"),
         "ALLOCATION": ("ref_static_allocation", "validate_allocation_uploads"),
         "INTEREST_RATE": ("ref_interest_rate", "validate_interest_rate_uploads"),
         "DISTRIBUTION": ("ref_static_distribution", "validate_distribution_uploads")}


def test_upload_status_matches_violations(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    expected = {}
    for data_type, (table, sql_name) in TYPES.items():
        batches = duckdb.sql(f"SELECT DISTINCT upload_batch_id FROM read_parquet('{folder}/{table}.parquet')").fetchall()
        _, violations = duckdb_rows(folder, reference_sql(sql_name))
        for (b,) in batches:
            mine = [v for v in violations if v[0] == b]
            errors = sum(1 for v in mine if v[5] == "error")
            expected[(data_type, b)] = (len(mine), errors, "DRAFT" if mine else "PENDING")
    got = {(r.data_type, r.upload_batch_id): (r.violations, r.errors, r.status)
           for r in upload_validation_status(spark, folder).collect()}
    assert got == expected
