"""Rule filters, data-quality checks and upload validation over a folder of managed tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.predicates import apply_filter
from ledgerloom.operators import quality as q
from ledgerloom.plans.joins import lookup_join
from ledgerloom.session import cut_lineage
from ledgerloom.sources.tables import read_table

MONTH_END = dt.date(2025, 6, 30)
FILTERED_COLUMNS = ["account_id", "customer_id", "product_code", "org_unit_id", "balance",
                    "transaction_number"]

# Filter documents of the filter jobs below, as a rule would carry them.
COMPARISON_FILTER = {"logic": "AND", "conditions": [
    {"field": "balance", "operator": "between", "value": "1000,50000"},
    {"field": "interest_income", "operator": "gte", "value": "10"},
    {"field": "product_code", "operator": "neq", "value": "DEPOSIT"}]}
MEMBERSHIP_FILTER = {"logic": "AND", "conditions": [
    {"field": "product_code", "operator": "in", "value": " MORTGAGE, LOAN_FIXED ,CREDIT_CARD"},
    {"field": "org_unit_id", "operator": "not_in", "value": "ORG-B001,ORG-B002"}]}
TEXT_FILTER = {"logic": "OR", "conditions": [
    {"field": "customer_id", "operator": "contains", "value": "corp"},
    {"field": "transaction_number", "operator": "starts_with", "value": "TX0000000001"}]}
LENIENT_OR_FILTER = {"logic": "OR", "conditions": [
    {"field": "product_code", "operator": "eq", "value": "MORTGAGE"},
    {"field": "balance", "operator": "eq", "value": "0"},
    {"field": "org_unit_id", "operator": "eq", "value": "ORG-M08"},
    {"field": "balance", "operator": "between", "value": "5"},
    {"field": "branch_region", "operator": "eq", "value": "NORTH"}]}


def _filtered(spark, folder, doc, as_of=MONTH_END, lenient=False) -> DataFrame:
    rows = (read_table(spark, folder, "proc_inst_data")
            .where(F.col("as_of_date") == F.lit(as_of).cast("date")))
    return apply_filter(rows, doc, lenient=lenient).select(*FILTERED_COLUMNS)


def filter_by_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument rows passing a numeric range, a numeric minimum and a text inequality."""
    return _filtered(spark, folder, COMPARISON_FILTER)


def filter_by_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument rows passing an in-list and a not-in-list condition."""
    return _filtered(spark, folder, MEMBERSHIP_FILTER)


def filter_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument rows whose customer contains 'corp' (any case) or whose transaction has a prefix."""
    return _filtered(spark, folder, TEXT_FILTER)


def filter_lenient_or(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument rows passing any of three equalities; malformed conditions are skipped."""
    return _filtered(spark, folder, LENIENT_OR_FILTER, lenient=True)


def _dims(spark, folder, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def validate_instrument_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the instrument rule set, per upload batch."""
    return q.validate(read_table(spark, folder, "proc_inst_data"), q.INSTRUMENT_RULES,
                      _dims(spark, folder, ("dim_customer", "dim_product", "dim_org_unit")))


def validate_gl_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the ledger rule set, per upload batch."""
    return q.validate(read_table(spark, folder, "proc_gl_data"), q.GL_RULES,
                      _dims(spark, folder, ("dim_org_unit",)))


def validate_allocation_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the customer-ratio rule set, per upload batch."""
    return q.validate(read_table(spark, folder, "ref_static_allocation"), q.ALLOCATION_RULES,
                      _dims(spark, folder, ("dim_customer", "dim_org_unit")))


def validate_interest_rate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the rate-curve rule set, per upload batch."""
    return q.validate(read_table(spark, folder, "ref_interest_rate"), q.INTEREST_RATE_RULES)


def validate_distribution_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the driver-distribution rule set, per upload batch."""
    return q.validate(read_table(spark, folder, "ref_static_distribution"), q.DISTRIBUTION_RULES)


def instrument_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every required instrument column over the whole table (one pass)."""
    cols = ["as_of_date", "account_id", "customer_id", "product_code", "org_unit_id", "balance",
            "interest_income", "transaction_number"]
    df = read_table(spark, folder, "proc_inst_data")
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
                  F.count(F.lit(1)).alias("_rows"))
    return (wide.unpivot(["_rows"], cols, "column_name", "null_count")
            .select("column_name", F.col("null_count").cast("bigint"), F.col("_rows").alias("row_count")))


def duplicate_accounts(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Account ids on more than one instrument row of a date, with their distinct transactions."""
    return (read_table(spark, folder, "proc_inst_data")
            .where((F.col("as_of_date") == F.lit(as_of).cast("date")) & F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("transaction_number").alias("distinct_transactions"))
            .where(F.col("row_count") > 1))


DIMENSION_CHECKS = (("customer_id", "dim_customer", "customer_id"),
                    ("product_code", "dim_product", "product_code"),
                    ("org_unit_id", "dim_org_unit", "org_unit_id"))


def unknown_dimension_values(spark: SparkSession, folder: str, sample: int = 10) -> DataFrame:
    """Per checked column: distinct unknown values, rows holding one, and the smallest few.

    One scan and one join find every unknown (column, value) with its row
    count; the sample is a distributed top-k (ordered limit) per column,
    never a collect of all offending values.
    """
    inst = read_table(spark, folder, "proc_inst_data").withColumn(q.BATCH, F.lit(""))
    rules = [q.DimensionLookup(c, t, k) for c, t, k in DIMENSION_CHECKS]
    bad = cut_lineage(q.dimension_violations_all(inst, rules, _dims(spark, folder, [t for _, t, _ in DIMENSION_CHECKS]))
                      .select("column_name", "value", "violation_count"))
    checks = spark.createDataFrame([(c,) for c, _, _ in DIMENSION_CHECKS], "column_name string")
    stat = checks.join(bad.groupBy("column_name").agg(F.count(F.lit(1)).alias("bad_values"),
                                                       F.sum("violation_count").alias("bad_rows")),
                       "column_name", "left")
    samples = None
    for column, _, _ in DIMENSION_CHECKS:
        top = (bad.where(F.col("column_name") == column).select("column_name", F.col("value").cast("binary").alias("_v"))
               .orderBy("_v").limit(sample))
        samples = top if samples is None else samples.unionByName(top)
    firsts = samples.groupBy("column_name").agg(F.sort_array(F.collect_list("_v")).alias("_b"))
    return (stat.join(firsts, "column_name", "left")
            .select("column_name", F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"),
                    F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                    F.coalesce(F.transform("_b", lambda b: b.cast("string")),
                               F.array().cast("array<string>")).alias("first_values")))


def ratio_sets_off_one(spark: SparkSession, folder: str, tolerance: Decimal = Decimal("0.001")) -> DataFrame:
    """Customer allocation sets whose ratios do not add up to one within the tolerance."""
    return (read_table(spark, folder, "ref_static_allocation")
            .groupBy("allocation_id", "customer_id")
            .agg(F.sum("ratio").cast("decimal(20,6)").alias("ratio_sum"), F.count(F.lit(1)).alias("row_count"))
            .where(F.abs(F.col("ratio_sum") - F.lit(1)) > F.lit(tolerance)))


def rate_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Curve points below or above the allowed term and rate bounds (nulls never count)."""
    r = read_table(spark, folder, "ref_interest_rate")
    wide = r.agg(F.count_if(F.col("term") < 1).alias("term_below"),
                 F.count_if(F.col("rate") < -1).alias("rate_below"),
                 F.count_if(F.col("rate") > 10).alias("rate_above"))
    term = wide.select(F.lit("term").alias("column_name"), F.col("term_below").alias("below_min"),
                       F.lit(0).cast("bigint").alias("above_max"))
    rate = wide.select(F.lit("rate").alias("column_name"), F.col("rate_below").alias("below_min"),
                       F.col("rate_above").alias("above_max"))
    return term.unionByName(rate)


# Upload types: (data type, table, rule set, dimension tables).
UPLOAD_TYPES = (
    ("INSTRUMENT", "proc_inst_data", q.INSTRUMENT_RULES, ("dim_customer", "dim_product", "dim_org_unit")),
    ("GL", "proc_gl_data", q.GL_RULES, ("dim_org_unit",)),
    ("ALLOCATION", "ref_static_allocation", q.ALLOCATION_RULES, ("dim_customer", "dim_org_unit")),
    ("INTEREST_RATE", "ref_interest_rate", q.INTEREST_RATE_RULES, ()),
    ("DISTRIBUTION", "ref_static_distribution", q.DISTRIBUTION_RULES, ()),
)


def upload_validation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every upload after its rule set ran: DRAFT when it has any violation, else PENDING.

    One row per (data type, upload batch) with its violation and error counts.
    """
    parts = []
    for data_type, table, rules, dims in UPLOAD_TYPES:
        rows = read_table(spark, folder, table)
        counts = (q.validate(rows, rules, _dims(spark, folder, dims))
                  .groupBy(F.col("upload_batch_id").alias("_b"))
                  .agg(F.count(F.lit(1)).alias("violations"),
                       F.count_if(F.col("severity") == "error").alias("errors")))
        batches = rows.select("upload_batch_id").distinct()
        joined = batches.join(counts, batches["upload_batch_id"].eqNullSafe(counts["_b"]), "left")
        parts.append(joined.select(
            F.lit(data_type).alias("data_type"), "upload_batch_id",
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
            F.when(F.coalesce("violations", F.lit(0)) > 0, "DRAFT").otherwise("PENDING").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
