"""Small hand-built tables in the managed tables' schemas (rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

INST_SCHEMA = ("upload_batch_id string, as_of_date date, transaction_number string, account_id string, "
               "customer_id string, product_code string, org_unit_id string, balance decimal(18,6), "
               "interest_income decimal(18,6), lp_rate decimal(18,6), lp_amount decimal(18,6), "
               "clp_rate decimal(18,6), clp_amount decimal(18,6), buffer_rate decimal(18,6), "
               "buffer_amount decimal(18,6), base_rate decimal(18,6), cost_of_fund decimal(18,6), "
               "loaded_at timestamp")
ALLOC_SCHEMA = ("allocation_id string, customer_id string, source_org_unit_id string, target_org_unit_id string, "
                "ratio decimal(10,6), as_of_date date, status string, maker_id string, checker_id string, "
                "upload_batch_id string")
RATE_SCHEMA = ("effective_date date, interest_rate_code string, term int, term_mult string, rate decimal(10,6), "
               "status string, maker_id string, checker_id string, upload_batch_id string")
RULE_SCHEMA = ("id bigint, ftp_model_id bigint, product_code string, component string, method string, "
               "rate_code string, term int, term_mult string, avg_period int, avg_period_mult string, "
               "is_active boolean")

D = Decimal
SEED_DATE = dt.date(2025, 9, 30)


def inst(account, customer, balance, income=None, org="NORTH", product="BRIDGE", date=SEED_DATE, txn=None,
         batch="UB-1"):
    return (batch, date, txn, account, customer, product, org, D(str(balance)),
            None if income is None else D(str(income)), None, None, None, None, None, None, None, None,
            dt.datetime(2026, 1, 2))


def ratio(customer, target, value, source="NORTH", date=None, status="APPROVED", alloc_id="north-south"):
    return (alloc_id, customer, source, target, D(str(value)), date, status, "maker", "checker", "UBA-1")


def seed_instruments(spark, extra=()):
    return spark.createDataFrame([inst("SAVER-7", "MILL-LTD", 80000, 640), *extra], INST_SCHEMA)


def seed_ratios(spark, extra=()):
    return spark.createDataFrame([ratio("MILL-LTD", "SOUTH", "0.25"), *extra], ALLOC_SCHEMA)
