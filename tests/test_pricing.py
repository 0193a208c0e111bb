import datetime as dt

from fixtures import D, INST_SCHEMA, RATE_SCHEMA, RULE_SCHEMA, inst
from ledgerloom.operators.pricing import effective_rules, price_instruments, run_stats


def rate(day, value, code="SWAP_RATE", term=5, mult="Y", status="APPROVED"):
    return (day, code, term, mult, D(str(value)), status, "m", "c", "UBR-1")


def rule(id_, product="BRIDGE", component="COF", active=True, model=1, code="SWAP_RATE", period=1, unit="M"):
    return (id_, model, product, component, "MOVING_AVG", code, 5, "Y", period, unit, active)


def test_cost_of_fund_golden(spark):
    inst_df = spark.createDataFrame([inst("SAVER-7", "MILL-LTD", 80000, 640)], INST_SCHEMA)
    rates = spark.createDataFrame([rate(dt.date(2025, 9, 30), "0.073")], RATE_SCHEMA)
    rules = spark.createDataFrame([rule(1)], RULE_SCHEMA)
    out = price_instruments(inst_df, rules, rates, 1).first()
    assert out.base_rate == D("0.073")
    assert out.cost_of_fund == D("480")
    assert out.lp_rate is None and out.lp_amount is None and out.buffer_amount is None


def test_leap_year_fraction(spark):
    day = dt.date(2024, 2, 10)
    inst_df = spark.createDataFrame([inst("A", "C", 366, date=day)], INST_SCHEMA)
    rates = spark.createDataFrame([rate(day, "1")], RATE_SCHEMA)
    out = price_instruments(inst_df, spark.createDataFrame([rule(1)], RULE_SCHEMA), rates, 1).first()
    assert out.cost_of_fund == D("29")


def test_window_average_and_half_up(spark):
    day = dt.date(2026, 3, 31)
    inst_df = spark.createDataFrame([inst("A", "C", 1000, date=day)], INST_SCHEMA)
    rates = spark.createDataFrame([rate(dt.date(2026, 2, 27), "9"), rate(dt.date(2026, 2, 28), "0.050935"),
                                   rate(dt.date(2026, 3, 31), "0.050936"), rate(dt.date(2026, 3, 30), "5", status="PENDING")],
                                  RATE_SCHEMA)
    out = price_instruments(inst_df, spark.createDataFrame([rule(1)], RULE_SCHEMA), rates, 1).first()
    assert out.base_rate == D("0.050936")


def test_highest_active_id_wins(spark):
    rules = spark.createDataFrame([rule(1, code="A"), rule(5, code="B"), rule(9, code="C", active=False),
                                   rule(7, code="D", model=2)], RULE_SCHEMA)
    got = effective_rules(rules, 1).collect()
    assert [(r.id, r.rate_code) for r in got] == [(5, "B")]


def test_run_stats(spark):
    inst_df = spark.createDataFrame([inst("A", "C", 1), inst("B", "C", 1, product="OTHER"),
                                     inst("A", "C", 1)], INST_SCHEMA)
    rules = spark.createDataFrame([rule(1), rule(2, component="LP")], RULE_SCHEMA)
    r = run_stats(inst_df, rules, 1).first()
    assert (r.processed, r.matched, r.skipped) == (3, 2, 1)


def test_trace_amounts_follow_from_traced_rates(spark, data_dir):
    import calendar
    import os
    from decimal import ROUND_HALF_UP

    from ledgerloom.jobs.pricing import trace_pricing
    rows = trace_pricing(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    for r in rows:
        if r.avg_rate is None:
            assert r.amount is None
            continue
        d = r.as_of_date
        days_month = calendar.monthrange(d.year, d.month)[1]
        days_year = 366 if calendar.isleap(d.year) else 365
        expected = (r.balance * r.avg_rate * days_month / days_year).quantize(D("0.000001"), ROUND_HALF_UP)
        assert r.amount == expected
        assert r.rate_count >= r.points_on_date
