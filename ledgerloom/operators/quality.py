"""Declarative data-quality rules, evaluated per upload batch with Spark aggregations.

Every rule yields violation rows ``(upload_batch_id, rule, column_name,
value, violation_count, severity)``; an upload without violations yields
none.  Rules:

* ``NullCheck(columns)``: per column holding nulls, the count of null rows.
* ``UniqueKey(column)``: per value on more than one row, its row count.
* ``DimensionLookup(column, dim_table, dim_column)``: per distinct non-null
  value absent from the dimension (exact text), its row count.
* ``RatioSum(group, ratio, expected, tolerance)``: per group whose ratio sum
  is off by more than the tolerance, the group's row count; the value is the
  group key joined by '|' (null as '').  Null keys form groups of their own.
* ``NumericRange(column, minimum, maximum)``: count of rows below the
  minimum or above the maximum; nulls never count.

Each rule is one grouped aggregation (partial aggregation on the map side);
dimension checks join the distinct offending values, not the rows, to the
dimension, so a hot batch or value costs a single pre-aggregated row.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.joins import lookup_join

BATCH = "upload_batch_id"
VIOLATION_COLUMNS = ["upload_batch_id", "rule", "column_name", "value", "violation_count", "severity"]


@dataclass(frozen=True)
class NullCheck:
    """Required columns must hold no nulls."""
    columns: tuple[str, ...]
    severity: str = "error"
    name: str = "null_check"


@dataclass(frozen=True)
class UniqueKey:
    """A column value may occur on one row only."""
    column: str
    severity: str = "error"
    name: str = "unique_key"


@dataclass(frozen=True)
class DimensionLookup:
    """Non-null values must exist in a dimension table."""
    column: str
    dim_table: str
    dim_column: str
    severity: str = "error"
    name: str = "dimension_lookup"


@dataclass(frozen=True)
class RatioSum:
    """Ratios of a group must add up to the expected value."""
    group: tuple[str, ...]
    ratio: str = "ratio"
    expected: Decimal = Decimal(1)
    tolerance: Decimal = Decimal("0.001")
    severity: str = "error"
    name: str = "ratio_sum"


@dataclass(frozen=True)
class NumericRange:
    """Values must lie within the bounds (nulls are not checked)."""
    column: str
    minimum: Decimal | None = None
    maximum: Decimal | None = None
    severity: str = "warning"
    name: str = "numeric_range"


def _shape(df: DataFrame, rule, column: str, value, count) -> DataFrame:
    return df.select(F.col(BATCH), F.lit(rule.name).alias("rule"), F.lit(column).alias("column_name"),
                     value.cast("string").alias("value"), count.cast("bigint").alias("violation_count"),
                     F.lit(rule.severity).alias("severity"))


def unique_violations(df: DataFrame, rule: UniqueKey) -> DataFrame:
    """Values of the unique-key column on more than one row, per batch."""
    counts = (df.where(F.col(rule.column).isNotNull()).groupBy(BATCH, rule.column).count()
              .where(F.col("count") > 1))
    return _shape(counts, rule, rule.column, F.col(rule.column), F.col("count"))


def ratio_violations(df: DataFrame, rule: RatioSum) -> DataFrame:
    """Groups whose ratio sum is off by more than the tolerance, per batch."""
    sums = df.groupBy(BATCH, *rule.group).agg(F.sum(rule.ratio).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    bad = sums.where(F.abs(F.col("_sum") - F.lit(rule.expected)) > F.lit(rule.tolerance))
    key = F.concat_ws("|", *[F.coalesce(F.col(g).cast("string"), F.lit("")) for g in rule.group])
    return _shape(bad, rule, rule.ratio, key, F.col("_n"))


def counted_violations(df: DataFrame, rules) -> DataFrame:
    """Null checks and range checks of all columns in one aggregation pass per batch."""
    aggs, shapes = [], []
    for rule in rules:
        if isinstance(rule, NullCheck):
            for c in rule.columns:
                aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{len(aggs)}"))
                shapes.append((rule, c))
        else:
            col = F.col(rule.column)
            parts = ([col < F.lit(rule.minimum)] if rule.minimum is not None else []) + \
                    ([col > F.lit(rule.maximum)] if rule.maximum is not None else [])
            aggs.append(F.count_if(reduce(lambda a, b: a | b, parts)).alias(f"_n{len(aggs)}"))
            shapes.append((rule, rule.column))
    counts = df.groupBy(BATCH).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(c).alias("column_name"),
                                 F.col(f"_n{i}").cast("bigint").alias("violation_count"),
                                 F.lit(r.severity).alias("severity"))
                        for i, (r, c) in enumerate(shapes)])
    return (counts.select(BATCH, F.inline(entries)).where(F.col("violation_count") > 0)
            .select(BATCH, "rule", "column_name", F.lit(None).cast("string").alias("value"),
                    "violation_count", "severity"))


def dimension_violations_all(df: DataFrame, rules, dims: dict[str, DataFrame]) -> DataFrame:
    """All dimension checks in one pass: (column, value) pairs counted per batch, then one anti-join.

    The pairs are pre-aggregated per (batch, column, value) before the join,
    so a hot value costs one row; the known values of every dimension are
    tagged with the checked column and joined together.
    """
    pairs = F.array(*[F.struct(F.lit(r.column).alias("_col"), F.col(r.column).cast("string").alias("_val"))
                      for r in rules])
    counts = (df.select(BATCH, F.inline(pairs)).where(F.col("_val").isNotNull())
              .groupBy(BATCH, "_col", "_val").count())
    known = None
    for r in rules:
        k = dims[r.dim_table].select(F.lit(r.column).alias("_kcol"), F.col(r.dim_column).cast("string").alias("_kval"))
        known = k if known is None else known.unionByName(k)
    unknown = lookup_join(counts, known.distinct(), [("_col", "_kcol"), ("_val", "_kval")], how="left_anti")
    severity = {r.column: r.severity for r in rules}
    sev = F.lit(None).cast("string")
    for column, level in severity.items():
        sev = F.when(F.col("_col") == column, F.lit(level)).otherwise(sev)
    return unknown.select(BATCH, F.lit("dimension_lookup").alias("rule"), F.col("_col").alias("column_name"),
                          F.col("_val").alias("value"), F.col("count").cast("bigint").alias("violation_count"),
                          sev.alias("severity"))


def validate(df: DataFrame, rules, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """All violations of ``rules`` per upload batch of ``df``.

    Null and range rules share one aggregation, dimension rules one join;
    unique-key and ratio-sum rules group by their own keys.
    """
    missing = [c for r in rules for c in _columns_of(r) if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing from the upload: {sorted(set(missing))}")
    outs = []
    counted = [r for r in rules if isinstance(r, (NullCheck, NumericRange))]
    if counted:
        outs.append(counted_violations(df, counted))
    lookups = [r for r in rules if isinstance(r, DimensionLookup)]
    if lookups:
        outs.append(dimension_violations_all(df, lookups, dims or {}))
    for rule in rules:
        if isinstance(rule, UniqueKey):
            outs.append(unique_violations(df, rule))
        elif isinstance(rule, RatioSum):
            outs.append(ratio_violations(df, rule))
        elif not isinstance(rule, (NullCheck, NumericRange, DimensionLookup)):
            raise ValueError(f"unknown rule {rule!r}")
    return reduce(lambda a, b: a.unionByName(b), outs).select(*VIOLATION_COLUMNS)


def _columns_of(rule) -> list[str]:
    if isinstance(rule, NullCheck):
        return list(rule.columns)
    if isinstance(rule, RatioSum):
        return [*rule.group, rule.ratio]
    return [rule.column]


def status_after_validation(batches: DataFrame, violations: DataFrame) -> DataFrame:
    """Upload batches validated: DRAFT when the batch has any violation, else PENDING."""
    flagged = violations.select(F.col(BATCH).alias("_flagged")).distinct()
    joined = lookup_join(batches, flagged.withColumn("_bad", F.lit(True)), [(BATCH, "_flagged")], how="left")
    return joined.withColumn("status", F.when(F.col("_bad"), F.lit("DRAFT")).otherwise(F.lit("PENDING"))) \
        .drop("_flagged", "_bad")


# Rule sets per upload type.
INSTRUMENT_RULES = (
    NullCheck(("as_of_date", "account_id", "customer_id", "product_code", "org_unit_id", "balance")),
    UniqueKey("account_id"),
    DimensionLookup("customer_id", "dim_customer", "customer_id"),
    DimensionLookup("product_code", "dim_product", "product_code"),
    DimensionLookup("org_unit_id", "dim_org_unit", "org_unit_id"),
    NumericRange("interest_income", minimum=Decimal(0)),
)
GL_RULES = (
    NullCheck(("as_of_date", "gl_account", "org_unit_id", "balance")),
    DimensionLookup("org_unit_id", "dim_org_unit", "org_unit_id"),
    NumericRange("debit", minimum=Decimal(0)),
    NumericRange("credit", minimum=Decimal(0)),
)
ALLOCATION_RULES = (
    NullCheck(("allocation_id", "customer_id", "source_org_unit_id", "target_org_unit_id", "ratio",
               "as_of_date")),
    DimensionLookup("customer_id", "dim_customer", "customer_id"),
    DimensionLookup("source_org_unit_id", "dim_org_unit", "org_unit_id"),
    DimensionLookup("target_org_unit_id", "dim_org_unit", "org_unit_id"),
    RatioSum(("allocation_id", "customer_id")),
    NumericRange("ratio", minimum=Decimal(0), maximum=Decimal(1)),
)
INTEREST_RATE_RULES = (
    NullCheck(("effective_date", "interest_rate_code", "term", "term_mult", "rate")),
    NumericRange("term", minimum=Decimal(1)),
    NumericRange("rate", minimum=Decimal(-1), maximum=Decimal(10)),
)
DISTRIBUTION_RULES = (
    NullCheck(("driver_name", "distribution_id", "target_dim", "ratio", "as_of_date")),
    RatioSum(("driver_name", "distribution_id")),
    NumericRange("ratio", minimum=Decimal(0), maximum=Decimal(1)),
)
