import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.predicates import FilterError, apply_filter, compile_filter, member_filter


@pytest.fixture()
def frame(spark):
    rows = [("LOAN", 1000.0, "ORG-001"), ("DEPOSIT", 2000.0, "ORG-002"), ("LOAN", 500.0, "ORG-001")]
    return spark.createDataFrame(rows, "product string, balance double, org string").withColumn(
        "balance", F.col("balance").cast("decimal(18,6)"))


def count(df, doc, lenient=False):
    return apply_filter(df, doc, lenient=lenient).count()


def cond(field, op, value):
    return {"field": field, "operator": op, "value": value}


def test_basic_operators(frame):
    assert count(frame, None) == 3
    assert count(frame, {"logic": "AND", "conditions": [cond("product", "eq", "LOAN")]}) == 2
    assert count(frame, {"logic": "AND", "conditions": [cond("balance", "gt", "900")]}) == 2
    assert count(frame, {"logic": "AND", "conditions": [cond("product", "in", "LOAN,DEPOSIT")]}) == 3
    assert count(frame, {"logic": "OR", "conditions": [cond("product", "eq", "LOAN"),
                                                       cond("org", "eq", "ORG-002")]}) == 3
    assert count(frame, {"logic": "AND", "conditions": [cond("balance", "between", "600,1500")]}) == 1


def test_numbers_compare_as_numbers(frame):
    assert count(frame, {"logic": "AND", "conditions": [cond("balance", "eq", "1000")]}) == 1
    assert count(frame, {"logic": "AND", "conditions": [cond("balance", "eq", "1000.000000")]}) == 1
    assert count(frame, {"logic": "AND", "conditions": [cond("balance", "lte", "1000")]}) == 2


def test_nulls(spark):
    df = spark.createDataFrame([("A",), (None,), ("B",)], "code string")
    assert count(df, {"logic": "AND", "conditions": [cond("code", "neq", "A")]}) == 2
    assert count(df, {"logic": "AND", "conditions": [cond("code", "not_in", "A, C")]}) == 2
    assert count(df, {"logic": "AND", "conditions": [cond("code", "in", "A,B")]}) == 2
    assert count(df, {"logic": "AND", "conditions": [cond("code", "contains", "a")]}) == 1


def test_contains_is_literal_and_case_blind(spark):
    df = spark.createDataFrame([("CORP.1",), ("corpX1",), ("x%y",)], "c string")
    assert count(df, {"logic": "AND", "conditions": [cond("c", "contains", "corp.")]}) == 1
    assert count(df, {"logic": "AND", "conditions": [cond("c", "contains", "%")]}) == 1
    assert count(df, {"logic": "AND", "conditions": [cond("c", "starts_with", "corp")]}) == 1


def test_strict_and_lenient(frame):
    bad = {"logic": "OR", "conditions": [cond("balance", "between", "5"), cond("missing", "eq", "x")]}
    with pytest.raises(FilterError):
        compile_filter(frame.schema, bad)
    assert compile_filter(frame.schema, bad, lenient=True) is None
    assert count(frame, bad, lenient=True) == 3
    assert count(frame, "not json", lenient=True) == 3
    mixed = {"logic": "OR", "conditions": [cond("product", "eq", "DEPOSIT"), cond("balance", "between", "5")]}
    assert count(frame, mixed, lenient=True) == 1


def test_member_filter(frame):
    pred = member_filter({"product": ["LOAN"], "org": ["ORG-001", "ORG-009"], "unused": []})
    assert frame.where(pred).count() == 2
    assert member_filter({"product": []}) is None
