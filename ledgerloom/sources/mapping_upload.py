"""Raw uploads of mapping data, each a CSV text that brings its own header.

Columns come in any order, so every upload maps its own header to the columns
that its type has.  An upload loads whole or not at all.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.joins import lookup_join


class MappingType(NamedTuple):
    """A type of upload: its required columns, those that name orgs, and where the loaded columns come from."""
    required: tuple[str, ...]
    org_columns: tuple[str, ...]
    mapping_id: str
    target_id: str
    keys: dict[str, str]


MAPPING_TYPES = {
    "ORG_RECLASS": MappingType(("reclass_id", "source_org_unit_id", "target_org_unit_id", "as_of_date"),
                               ("source_org_unit_id", "target_org_unit_id"), "reclass_id", "target_org_unit_id",
                               {"org_unit_id": "source_org_unit_id"}),
    "STATIC_ALLOC": MappingType(("alloc_id", "target_dim", "as_of_date"), (), "alloc_id", "target_dim",
                                {"customer_id": "customer_id", "org_unit_id": "org_unit_id", "product_code": "product_code"}),
}
_KEYS = ("customer_id", "org_unit_id", "product_code")
_COLUMNS = sorted({"ratio", *_KEYS, *(name for one in MAPPING_TYPES.values() for name in one.required)})
_CELL = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
VIOLATIONS = "upload_batch_id string, rule string, column_name string, value string, violation_count bigint, severity string"


def cells(line: Column) -> Column:
    """Cells of a line of comma-separated text, quotes removed; an empty cell is null."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(0))

    def plain(cell: Column) -> Column:
        value = F.substring(cell, 2, 1 << 30)
        quoted = F.replace(F.regexp_replace(value, '^"|"$', ""), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(value.startswith('"'), quoted).otherwise(value), F.lit(""))

    return F.transform(found, plain)


def _of_type(values) -> Column:
    """For each row what ``values`` gives for its data type."""
    return reduce(lambda so_far, name: so_far.when(F.col("data_type") == name, values(MAPPING_TYPES[name])), MAPPING_TYPES, F)


def read_uploads(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads (upload_batch_id, data_type, maker_id, content) into headers and data lines.

    Returns the uploads with the array ``missing`` of required columns that they lack,
    and their data lines with line_number (the header is line 1) and all known
    columns as text, null where a cell is empty or missing.  Blank lines are left
    out, and so are uploads of other types.
    """
    known = files.where(F.col("data_type").isin(*MAPPING_TYPES)).withColumn("lines", F.split("content", "\r?\n"))
    known = known.withColumn("header", cells(F.col("lines")[0]))
    required = _of_type(lambda one: F.array(*map(F.lit, one.required)))
    uploads = known.select("upload_batch_id", "data_type", "maker_id", F.array_except(required, "header").alias("missing"))
    places = F.struct(*(F.coalesce(F.array_position("header", F.lit(name)), F.lit(0)).cast("int").alias(name) for name in _COLUMNS))
    lines = (known.withColumn("places", places).select("upload_batch_id", "data_type", "maker_id", "places", F.posexplode("lines").alias("place", "line"))
             .where((F.col("place") > 0) & (F.trim("line") != "")).withColumn("cells", cells(F.col("line"))))
    value = {name: F.when(F.col(f"places.{name}") > 0, F.get("cells", F.col(f"places.{name}") - 1)) for name in _COLUMNS}
    return uploads, lines.select("upload_batch_id", "data_type", "maker_id", (F.col("place") + 1).cast("bigint").alias("line_number"),
                                 *(value[name].alias(name) for name in _COLUMNS))


def _in_range(ratio: Column) -> Column:
    """Whether a plain number lies from 0 to 1; null for null and other text."""
    exact = ratio.try_cast("decimal(38,20)")
    return F.when(ratio.rlike(_NUMBER), F.coalesce(exact.between(0, 1), F.lit(False)))


def check_uploads(uploads: DataFrame, lines: DataFrame, orgs: DataFrame) -> DataFrame:
    """Violations of the rules of each upload's type, one row each (see ``VIOLATIONS``).

    required_columns: columns missing from the header; such an upload isn't
    checked further.  null_check: required columns with empty cells.
    dimension_lookup: each org that ``orgs`` lacks.  numeric_range (a warning):
    ratios below 0 or above 1.  Counts are numbers of lines.
    """
    missing = uploads.select("upload_batch_id", F.lit("required_columns").alias("rule"), F.explode("missing").alias("column_name"),
                             F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("violation_count"),
                             F.lit("error").alias("severity"))
    whole = lookup_join(lines, missing.select(F.col("upload_batch_id").alias("_bad")).distinct(), [("upload_batch_id", "_bad")], how="left_anti")
    required = _of_type(lambda one: F.array(*(F.when(F.col(name).isNull(), F.lit(name)) for name in one.required)))
    named = _of_type(lambda one: F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in one.org_columns))
                     if one.org_columns else F.array().cast("array<struct<column_name:string,value:string>>"))
    nulls = (whole.select("upload_batch_id", F.explode(F.array_compact(required)).alias("column_name"))
             .withColumns({"value": F.lit(None).cast("string"), "rule": F.lit("null_check"), "severity": F.lit("error")}))
    members = orgs.select(F.col("org_unit_id").alias("_org")).distinct()
    unknown = lookup_join(whole.select("upload_batch_id", F.explode(named).alias("one")).select("upload_batch_id", "one.*").where("value is not null"),
                          members, [("value", "_org")], how="left_anti").withColumns(
        {"rule": F.lit("dimension_lookup"), "severity": F.lit("error")})
    outside = whole.where(~_in_range(F.col("ratio"))).select("upload_batch_id").withColumns(
        {"column_name": F.lit("ratio"), "value": F.lit(None).cast("string"), "rule": F.lit("numeric_range"), "severity": F.lit("warning")})
    columns = ["upload_batch_id", "rule", "column_name", "value", "severity"]
    found = nulls.select(columns).unionByName(unknown.select(columns)).unionByName(outside.select(columns))
    counted = found.groupBy(columns).agg(F.count("*").alias("violation_count"))
    return missing.unionByName(counted).select("upload_batch_id", "rule", "column_name", "value", "violation_count", "severity")


def unreadable_values(lines: DataFrame) -> DataFrame:
    """Dates that aren't real ones as yyyy-mm-dd, and ratios that aren't plain numbers, as violations of the rule data_type."""
    date, ratio = F.col("as_of_date"), F.col("ratio")
    bad = F.array_compact(F.array(
        F.when(~(date.rlike(_DATE) & F.try_to_date(date, "yyyy-MM-dd").isNotNull()), F.struct(F.lit("as_of_date").alias("column_name"), date.alias("value"))),
        F.when(~ratio.rlike(_NUMBER), F.struct(F.lit("ratio").alias("column_name"), ratio.alias("value")))))
    return (lines.select("upload_batch_id", F.explode(bad).alias("one")).groupBy("upload_batch_id", F.lit("data_type").alias("rule"), "one.column_name", "one.value")
            .agg(F.count("*").alias("violation_count")).withColumn("severity", F.lit("error")))


def mapping_rows(lines: DataFrame) -> DataFrame:
    """Reference rows of checked lines: typed, a missing ratio as 1, waiting for approval."""
    keys = [_of_type(lambda one, name=name: F.col(one.keys[name]) if name in one.keys else F.lit(None).cast("string")).alias(name) for name in _KEYS]
    ratio = F.round(F.coalesce("ratio", F.lit("1")).try_cast("decimal(38,20)"), 6).cast("decimal(10,6)")
    return lines.select("upload_batch_id", "line_number", "data_type", _of_type(lambda one: F.col(one.mapping_id)).alias("mapping_id"), *keys,
                        _of_type(lambda one: F.col(one.target_id)).alias("target_id"), ratio.alias("ratio"),
                        F.try_to_date("as_of_date", "yyyy-MM-dd").alias("as_of_date"), F.lit("PENDING").alias("status"), "maker_id")
