import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.dates import days_in_month, days_in_year, lookback_start, month_fraction


def test_lookback_start_golden(spark):
    cases = [("2026-03-15", 10, "D", "2026-03-05"), ("2026-03-31", 1, "M", "2026-02-28"),
             ("2026-02-15", 3, "M", "2025-11-15"), ("2026-06-30", 1, "Y", "2025-06-30"),
             ("2024-02-29", 1, "Y", "2023-02-28"), ("2025-06-30", 7, "W", "2025-06-23")]
    df = spark.createDataFrame([(dt.date.fromisoformat(a), n, u, dt.date.fromisoformat(e)) for a, n, u, e in cases],
                               "as_of date, n int, unit string, expected date")
    out = df.select((lookback_start(F.col("as_of"), F.col("n"), F.col("unit")) == F.col("expected")).alias("ok"))
    assert all(r.ok for r in out.collect())


def test_day_fraction(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2025, 1, 31),)], "d date")
    rows = df.select(days_in_month("d").alias("m"), days_in_year("d").alias("y"),
                     month_fraction(F.col("d")).alias("f")).collect()
    assert (rows[0].m, rows[0].y) == (29, 366)
    assert (rows[1].m, rows[1].y) == (31, 365)
    assert abs(rows[1].f - 31 / 365) < 1e-12
