"""Compare a Spark DataFrame with a DuckDB SQL text over the same parquet tables.

Rows are compared as multisets after normalising values: decimals and
floats to a fixed number of places, dates and times to ISO text.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, places: int = 4):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)):
        if isinstance(value, float) and value != value:
            return "nan"
        exact = value if isinstance(value, Decimal) else Decimal(repr(value))
        if not exact.is_finite():
            return str(exact)
        six = exact.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        out = six.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
        return format(out if out != 0 else abs(out), "f")
    if isinstance(value, int):
        return format(Decimal(value).quantize(Decimal(1).scaleb(-places)), "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def diff(spark_rows, sql_rows, places: int = 4, show: int = 5) -> str:
    """Empty string when the two row lists are equal as multisets, else a report."""
    a = Counter(tuple(norm(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(norm(v, places) for v in r) for r in sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    lines = [f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
             f"{len(only_a)} only in spark, {len(only_b)} only in sql"]
    lines += ["  spark: " + repr(r) for r in sorted(only_a, key=repr)[:show]]
    lines += ["  sql:   " + repr(r) for r in sorted(only_b, key=repr)[:show]]
    return "\n".join(lines)
