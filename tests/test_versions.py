"""Tables whose rows are replaced by newer versions."""

import glob
import time

import pandas as pd

from ledgerloom.plans.versions import OPEN_FILES, add_rows


def test_rows_are_written_before_a_task_has_read_its_last_one(spark, scratch):
    def rows(_):
        for _ in range(3):  # the end of what is sent may wait for more to come
            yield pd.DataFrame({"day": [1, 2] * 50_000, "written": False})
        end = time.monotonic() + 30
        while not (files := glob.glob(f"{scratch}/table/rows/**/*.parquet", recursive=True)) and time.monotonic() < end:
            time.sleep(0.1)
        yield pd.DataFrame({"day": [3], "written": [bool(files)]})

    source = spark.range(1, numPartitions=1).mapInPandas(rows, "day int, written boolean")
    add_rows(source.selectExpr("*", "'run-1' as run_id"), f"{scratch}/table", ["day"])
    assert [row.written for row in spark.read.parquet(f"{scratch}/table/rows").where("day = 3").collect()] == [True]


def test_more_partitions_than_open_files(spark, scratch):
    days = OPEN_FILES + 5
    add_rows(spark.range(0, 1000, numPartitions=1).selectExpr("id", f"id % {days} as day", "'run-1' as run_id"), f"{scratch}/table", ["day"])
    stored = spark.read.parquet(f"{scratch}/table/rows")
    assert sorted((row.id, row.day) for row in stored.collect()) == [(k, k % days) for k in range(1000)]
