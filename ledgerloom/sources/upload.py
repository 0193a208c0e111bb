"""Uploaded tables (CSV with a header): typed load, validation and batch status.

Each upload type maps its columns to a type and an optional default (used
when the column is missing or the cell is empty).  Reference-data uploads
(ratios, reclasses, rates, drivers, static shares) are stamped PENDING with
the maker's id, waiting for a checker.  A cell that cannot be read as its
type is a cast error; any cast error or validation violation leaves the
whole upload in DRAFT.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.transforms import parse_date, strip_all
from ledgerloom.operators import quality as q


@dataclass(frozen=True)
class UploadColumn:
    """One uploaded column: name, type and default."""
    name: str
    kind: str                     # 'date', 'integer', 'amount', 'ratio' or 'string'
    default: object = None


# Column mapping per upload type: name, type and default.
UPLOAD_COLUMNS = {
    "INSTRUMENT": (UploadColumn("as_of_date", "date"), UploadColumn("account_id", "string"),
                   UploadColumn("customer_id", "string"), UploadColumn("product_code", "string"),
                   UploadColumn("org_unit_id", "string"), UploadColumn("balance", "amount"),
                   UploadColumn("interest_income", "amount", Decimal(0))),
    "GL": (UploadColumn("as_of_date", "date"), UploadColumn("gl_account", "string"),
           UploadColumn("org_unit_id", "string"), UploadColumn("debit", "amount", Decimal(0)),
           UploadColumn("credit", "amount", Decimal(0)), UploadColumn("balance", "amount"),
           UploadColumn("financial_element", "string")),
    "ALLOCATION": (UploadColumn("allocation_id", "string"), UploadColumn("customer_id", "string"),
                   UploadColumn("source_org_unit_id", "string"), UploadColumn("target_org_unit_id", "string"),
                   UploadColumn("ratio", "ratio"), UploadColumn("as_of_date", "date")),
    "ORG_RECLASS": (UploadColumn("reclass_id", "string"), UploadColumn("source_org_unit_id", "string"),
                    UploadColumn("target_org_unit_id", "string"), UploadColumn("ratio", "ratio", Decimal(1)),
                    UploadColumn("as_of_date", "date")),
    "INTEREST_RATE": (UploadColumn("effective_date", "date"), UploadColumn("interest_rate_code", "string"),
                      UploadColumn("term", "integer"), UploadColumn("term_mult", "string"),
                      UploadColumn("rate", "ratio")),
    "DISTRIBUTION": (UploadColumn("driver_name", "string"), UploadColumn("distribution_id", "string"),
                     UploadColumn("customer_id", "string"), UploadColumn("org_unit_id", "string"),
                     UploadColumn("product_code", "string"), UploadColumn("target_dim", "string"),
                     UploadColumn("ratio", "ratio"), UploadColumn("as_of_date", "date")),
    "STATIC_ALLOC": (UploadColumn("alloc_id", "string"), UploadColumn("customer_id", "string"),
                     UploadColumn("org_unit_id", "string"), UploadColumn("product_code", "string"),
                     UploadColumn("target_dim", "string"), UploadColumn("ratio", "ratio", Decimal(1)),
                     UploadColumn("as_of_date", "date")),
}
REFERENCE_TYPES = ("ALLOCATION", "ORG_RECLASS", "INTEREST_RATE", "DISTRIBUTION", "STATIC_ALLOC")
RULE_SETS = {"INSTRUMENT": q.INSTRUMENT_RULES, "GL": q.GL_RULES, "ALLOCATION": q.ALLOCATION_RULES,
             "INTEREST_RATE": q.INTEREST_RATE_RULES, "DISTRIBUTION": q.DISTRIBUTION_RULES}
TYPES = {"date": "date", "integer": "bigint", "amount": "decimal(18,6)", "ratio": "decimal(10,6)",
         "string": "string"}


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded CSV file with a header line; every column read as text (no inference)."""
    return spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)


def _typed(raw: Column, col: UploadColumn) -> tuple[Column, Column]:
    """(typed value with default, cast error flag)."""
    text = strip_all(raw.cast("string"))
    blank = raw.isNull() | (text == "")
    if col.kind == "date":
        value = parse_date(text)
    elif col.kind == "string":
        value = raw.cast("string")
    else:
        value = text.try_cast("decimal(38,10)").try_cast(TYPES[col.kind])
    default = F.lit(col.default).cast(TYPES[col.kind])
    return F.when(blank, default).otherwise(value), (~blank) & value.isNull()


def load_upload(raw: DataFrame, data_type: str, batch_id: str, maker_id: str) -> DataFrame:
    """Typed upload rows with ``upload_batch_id``, the reference-data stamps and ``_cast_errors``."""
    cols, errors = [], []
    for col in UPLOAD_COLUMNS[data_type]:
        source = F.col(col.name) if col.name in raw.columns else F.lit(None).cast("string")
        value, bad = _typed(source, col)
        cols.append(value.alias(col.name))
        errors.append(F.when(bad, F.lit(col.name)))
    out = raw.select(F.lit(batch_id).alias("upload_batch_id"), *cols,
                     F.filter(F.array(*errors), lambda e: e.isNotNull()).alias("_cast_errors"))
    if data_type in REFERENCE_TYPES:
        out = out.withColumn("status", F.lit("PENDING")).withColumn("maker_id", F.lit(maker_id)) \
            .withColumn("checker_id", F.lit(None).cast("string"))
    return out


def upload_outcome(spark: SparkSession, loaded: DataFrame, data_type: str,
                   dims: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(violations, batch status row) of one loaded upload.

    Cast errors count as violations (rule 'cast').  Status is DRAFT when
    there is any violation, else PENDING.
    """
    casts = (loaded.select("upload_batch_id", F.explode("_cast_errors").alias("column_name"))
             .groupBy("upload_batch_id", "column_name").count()
             .select("upload_batch_id", F.lit("cast").alias("rule"), "column_name",
                     F.lit(None).cast("string").alias("value"), F.col("count").alias("violation_count"),
                     F.lit("error").alias("severity")))
    rules = RULE_SETS.get(data_type, ())
    checked = q.validate(loaded.drop("_cast_errors"), rules, dims) if rules else casts.limit(0)
    violations = casts.unionByName(checked)
    batches = loaded.select("upload_batch_id").distinct()
    return violations, q.status_after_validation(batches.withColumn("status", F.lit(None).cast("string")),
                                                 violations)
