"""Export files: fixed-width or delimited text built from table rows.

Every line is built by Column expressions (format, pad, cut, quote), so the
export runs in parallel.  The written export is a folder of part files whose
name order is the line order: the header alone is the first part, data lines
follow in the later parts.  Reading the parts in name order gives the whole
file; no single task ever holds all lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.predicates import compile_filter
from ledgerloom.functions.transforms import compile_transform, format_date


@dataclass(frozen=True)
class ExportField:
    """One output field: source column, header text, width (fixed layout) and rendering.

    kind: 'string', 'date', 'decimal' (``decimals`` places, half to even, no
    grouping) or 'cents' (amount x 100 as an integer, half to even).
    """
    source: str
    header: str
    width: int | None = None
    kind: str = "string"
    decimals: int = 2
    date_format: str = "%Y-%m-%d"
    transform: str | None = None


@dataclass(frozen=True)
class ExportFormat:
    """An export file layout: fixed or delimited, fields, header, row filter."""
    export_id: str
    layout: str                       # 'fixed' or 'delimited'
    fields: tuple[ExportField, ...]
    delimiter: str = ","
    quote: str = '"'
    include_header: bool = True
    row_filter: dict | None = None


def render(f: ExportField, col: Column) -> Column:
    """Text of one value; null becomes ''."""
    if f.kind == "date":
        text = format_date(col, f.date_format)
    elif f.kind == "cents":
        text = F.bround(col.cast("decimal(38,6)") * 100, 0).cast("decimal(38,0)").cast("string")
    elif f.kind == "decimal":
        text = F.bround(col.cast("decimal(38,10)"), f.decimals).cast(f"decimal(38,{f.decimals})").cast("string")
    else:
        text = col.cast("string")
    if f.transform:
        text = compile_transform(f.transform, text)
    return F.coalesce(text, F.lit(""))


def fit(text: Column, width: int) -> Column:
    """Pad on the right with spaces to ``width`` or cut to it."""
    return F.rpad(text, width, " ")


def quote_csv(text: Column, delimiter: str, quote: str) -> Column:
    """Enclose in quotes when the value holds the delimiter or a quote; double inner quotes."""
    needs = F.contains(text, F.lit(delimiter)) | F.contains(text, F.lit(quote))
    return F.when(needs, F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
                  ).otherwise(text)


def data_line(fmt: ExportFormat) -> Column:
    """One export line per row, as a Column."""
    if fmt.layout == "fixed":
        return F.concat(*[fit(render(f, F.col(f.source)), f.width) for f in fmt.fields])
    return F.concat_ws(fmt.delimiter, *[quote_csv(render(f, F.col(f.source)), fmt.delimiter, fmt.quote)
                                        for f in fmt.fields])


def header_line(fmt: ExportFormat) -> str:
    """The header line of an export."""
    if fmt.layout == "fixed":
        return "".join(f.header[:f.width].ljust(f.width) for f in fmt.fields)
    return fmt.delimiter.join(f.header for f in fmt.fields)


def export_lines(spark: SparkSession, rows: DataFrame, fmt: ExportFormat) -> DataFrame:
    """The export's lines in one column ``line``: header first (when wanted), then one per row."""
    if fmt.row_filter:
        pred = compile_filter(rows.schema, fmt.row_filter)
        if pred is not None:
            rows = rows.where(pred)
    body = rows.select(data_line(fmt).alias("line"))
    if not fmt.include_header:
        return body
    header = spark.range(1).select(F.lit(header_line(fmt)).alias("line"))
    return header.unionByName(body)


def write_export(spark: SparkSession, rows: DataFrame, fmt: ExportFormat, path: str) -> None:
    """Write the export to ``path`` as ordered part files (header in the first part)."""
    export_lines(spark, rows, fmt).write.mode("overwrite").text(path)


# Processed instruments as a 110-character fixed-width file, amounts in cents.
INST_FIXED_EXPORT = ExportFormat("INST_PROC_EXPORT", "fixed", (
    ExportField("account_id", "ACCOUNT_ID", 20),
    ExportField("customer_id", "CUSTOMER_ID", 15),
    ExportField("product_code", "PRODUCT_CODE", 10),
    ExportField("org_unit_id", "ORG_UNIT_ID", 15),
    ExportField("as_of_date", "AS_OF_DATE", 10, "date"),
    ExportField("balance", "BALANCE", 20, "cents"),
    ExportField("interest_income", "INTEREST_INC", 20, "cents"),
))

# Processed instruments as a comma-separated file, amounts with 2 decimals.
INST_CSV_EXPORT = ExportFormat("INST_CSV_EXPORT", "delimited", (
    ExportField("account_id", "account_id"),
    ExportField("customer_id", "customer_id"),
    ExportField("product_code", "product_code"),
    ExportField("org_unit_id", "org_unit_id"),
    ExportField("as_of_date", "as_of_date", kind="date"),
    ExportField("balance", "balance", kind="decimal"),
    ExportField("interest_income", "interest_income", kind="decimal"),
))

# Debit entries of the management ledger, by the org that receives them.
SHRED_DEBITS_EXPORT = ExportFormat("SHRED_DEBITS", "fixed", (
    ExportField("as_of_date", "MONTH_END", 12, "date"),
    ExportField("target_org_unit_id", "RECEIVING_ORG", 16),
    ExportField("source_account_id", "ACCOUNT", 24),
    ExportField("customer_id", "CUSTOMER", 18),
    ExportField("ratio_applied", "SHARE", 12, "decimal", decimals=6),
    ExportField("allocated_balance", "BALANCE", 24, "decimal"),
    ExportField("allocated_income", "INCOME", 24, "decimal"),
    ExportField("allocation_id", "RULE", 24),
), row_filter={"logic": "AND", "conditions": [{"field": "entry_type", "operator": "eq", "value": "DEBIT"}]})
