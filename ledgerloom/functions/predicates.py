"""Rule filters: a small JSON document compiled once into a Spark ``Column``.

Document shape::

    {"logic": "AND" | "OR",
     "conditions": [{"field": "balance", "operator": "gt", "value": "1000"}, ...]}

Operators: eq, neq, gt, gte, lt, lte, between ("lo,hi"), in and not_in
(comma lists, items trimmed), contains (literal, case ignored) and
starts_with (case-sensitive).  Numeric and date columns compare by value
('1000' equals 1000.000000), text columns compare exactly.  Comparisons on
null fail, except neq and not_in, where a null value passes (it differs from
any listed value).

The compiled predicate is a plain Catalyst expression, so simple comparisons
on the scan's columns are pushed down to the parquet reader.

Strict mode (the default) raises ``ValueError`` on an unknown operator or
column, or a malformed between value.  Lenient mode skips such conditions;
when none remains the filter keeps every row.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATORS = ("eq", "neq", "gt", "gte", "lt", "lte", "between", "in", "not_in",
             "contains", "starts_with")


class FilterError(ValueError):
    """A filter document that cannot be compiled (strict mode)."""
    pass


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DecimalType, T.IntegralType, T.FloatType, T.DoubleType)):
        return "number"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.TimestampType):
        return "timestamp"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "text"


def _number(text: str):
    try:
        value = Decimal(str(text).strip())
    except (InvalidOperation, ValueError):
        return None
    return value if value.is_finite() else None


def _typed_value(kind: str, text: str) -> Column | None:
    """Literal for ``text`` in the column's kind, or None when it cannot be read."""
    if kind == "number":
        value = _number(text)
        return None if value is None else F.lit(value)
    if kind == "date":
        return F.try_to_date(F.lit(str(text).strip()), "yyyy-M-d")
    if kind == "timestamp":
        return F.try_to_timestamp(F.lit(str(text).strip()))
    if kind == "boolean":
        return F.lit(str(text).strip().lower() in ("true", "1", "t", "y", "yes"))
    return F.lit(str(text))


def _ordered_operand(col: Column, kind: str) -> tuple[Column, str]:
    """Column and kind used by gt/gte/lt/lte/between: text is read as a number."""
    if kind == "text":
        return col.try_cast("decimal(38,10)"), "number"
    return col, kind


def _split_list(text) -> list[str]:
    if isinstance(text, (list, tuple)):
        return [str(v).strip() for v in text]
    return [part.strip() for part in str(text).split(",")]


def condition_column(schema: T.StructType, cond: dict) -> Column:
    """Compile one condition; raises FilterError when it cannot be compiled."""
    field, op, value = cond.get("field"), cond.get("operator"), cond.get("value")
    if not field or not op:
        raise FilterError(f"condition needs field and operator: {cond!r}")
    if field not in schema.fieldNames():
        raise FilterError(f"unknown column {field!r}")
    if op not in OPERATORS:
        raise FilterError(f"unknown operator {op!r}")
    col = F.col(field)
    kind = _kind(schema[field].dataType)
    if op in ("eq", "neq"):
        lit = _typed_value(kind, "" if value is None else value)
        if op == "eq":
            return F.lit(False) if lit is None else (col == lit)
        return F.lit(True) if lit is None else ~col.eqNullSafe(lit)
    if op in ("gt", "gte", "lt", "lte"):
        operand, okind = _ordered_operand(col, kind)
        lit = _typed_value(okind, "" if value is None else value)
        if lit is None:
            return F.lit(False)
        return {"gt": operand > lit, "gte": operand >= lit,
                "lt": operand < lit, "lte": operand <= lit}[op]
    if op == "between":
        parts = _split_list("" if value is None else value)
        if len(parts) != 2:
            raise FilterError(f"between needs 'low,high', got {value!r}")
        operand, okind = _ordered_operand(col, kind)
        low, high = _typed_value(okind, parts[0]), _typed_value(okind, parts[1])
        if low is None or high is None:
            return F.lit(False)
        return operand.between(low, high)
    if op in ("in", "not_in"):
        items = _split_list("" if value is None else value)
        lits = [_typed_value(kind, item) for item in items]
        lits = [lit for lit in lits if lit is not None]
        member = col.isin(*lits) if lits else F.lit(False)
        if op == "in":
            return member
        return F.coalesce(~member, F.lit(True))
    if op == "contains":
        needle = str("" if value is None else value).lower()
        return F.contains(F.lower(col.cast("string")), F.lit(needle))
    # starts_with
    return F.startswith(col.cast("string"), F.lit(str("" if value is None else value)))


def compile_filter(schema: T.StructType, doc, lenient: bool = False) -> Column | None:
    """Compile a filter document (dict or JSON text) to a Column, or None for 'no filter'."""
    if doc is None or doc == "":
        return None
    if isinstance(doc, str):
        try:
            doc = json.loads(doc)
        except json.JSONDecodeError:
            if lenient:
                return None
            raise FilterError("filter is not valid JSON")
    conditions = doc.get("conditions") or []
    logic = str(doc.get("logic", "AND")).upper()
    if logic not in ("AND", "OR"):
        raise FilterError(f"logic must be AND or OR, got {logic!r}")
    compiled = []
    for cond in conditions:
        try:
            compiled.append(condition_column(schema, cond))
        except FilterError:
            if not lenient:
                raise
    if not compiled:
        return None
    combine = (lambda a, b: a & b) if logic == "AND" else (lambda a, b: a | b)
    return reduce(combine, compiled)


def apply_filter(df: DataFrame, doc, lenient: bool = False) -> DataFrame:
    """Rows of ``df`` passing the filter document (all rows when it is empty)."""
    predicate = compile_filter(df.schema, doc, lenient=lenient)
    return df if predicate is None else df.where(predicate)


def member_filter(members: dict[str, list]) -> Column | None:
    """Source-dimension members: every listed dimension must hold one of its values.

    Values compare exactly (case and blanks count); null never matches; a
    dimension with an empty list does not restrict.
    """
    parts = [F.col(dim).isin(*values) for dim, values in members.items() if values]
    return reduce(lambda a, b: a & b, parts) if parts else None


def any_nonzero(columns: list[str]) -> Column:
    """True when at least one of ``columns`` (null read as 0) is not zero."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c), F.lit(0)) != 0 for c in columns])
