import datetime as dt
from decimal import Decimal

from ledgerloom.sources import export as ex

# Made-up inbox files for the test.
FIXED_HEADER = "ACCOUNT_ID          CUSTOMER_ID    PRODUCT   ORG_UNIT_ID    AS_OF_DATEBALANCE_CENTS       INCOME_CENTS"


def fixed(acct, cust, prod, org, date, bal, inc):
    return f"{acct:<20}{cust:<15}{prod:<10}{org:<15}{date:<10}{bal:>20}{inc:>20}"


def lines_df(spark, files):
    rows = [(name, i + 1, line, dt.datetime(2026, 1, 1)) for name, body in files.items()
            for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string, arrived_at timestamp")


def test_exports(spark):
    rows = spark.createDataFrame(
        [("A1", "C,1", "P", "O", dt.date(2025, 6, 30), Decimal("12.345"), None),
         ("A2" * 20, 'C"2', "P", "O", dt.date(2025, 6, 30), Decimal("-0.005"), Decimal("1"))],
        "account_id string, customer_id string, product_code string, org_unit_id string, as_of_date date, "
        "balance decimal(18,6), interest_income decimal(18,6)")
    fixed_lines = [r.line for r in ex.export_lines(spark, rows, ex.INST_FIXED_EXPORT).collect()]
    assert all(len(line) == 110 for line in fixed_lines)
    assert fixed_lines[0].startswith("ACCOUNT_ID          CUSTOMER_ID    PRODUCT_CO")
    assert fixed_lines[1][70:90].strip() == "1234" and fixed_lines[2][70:90].strip() == "0"
    csv_lines = [r.line for r in ex.export_lines(spark, rows, ex.INST_CSV_EXPORT).collect()]
    assert csv_lines[1] == 'A1,"C,1",P,O,2025-06-30,12.34,'
    assert csv_lines[2].endswith(',"C""2",P,O,2025-06-30,0.00,1.00')
