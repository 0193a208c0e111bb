"""Allocation ("shredding") of balances between organisational units.

A rule takes source rows (instrument balances, ledger balances or the
output of an earlier rule), matches each to ratio rows of a lookup table and
posts, per match, a DEBIT at the target org for ``amount x ratio`` and a
balancing CREDIT at the source org for its negation.  Source rows without a
match become *orphans*: one DEBIT keeping the full amount at their own org,
so no money is lost.

Methods:

* RATIO: lookup ``ref_static_allocation`` (customer ratios).
* DISTRIBUTION: lookup ``ref_static_distribution`` restricted to one driver.
* STATIC: no lookup; every row moves ``fixed_ratio`` (missing means 1).

The plan is one pass over the source: scan (date predicate pushed to
parquet) -> filter -> optional aggregate -> join with the lookup (broadcast
when its size allows, see :mod:`ledgerloom.plans.joins`) -> one ``inline``
generating all entries of a row (elements x entry types, or the orphan
entries) at once.  Amounts stay decimal; every money value is rounded half
up to 6 places once, and credits are exact negations of their debits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.predicates import any_nonzero, compile_filter, member_filter
from ledgerloom.plans.joins import DEFAULT_LIMITS, JoinLimits, lookup_join
from ledgerloom.sources.tables import INSTRUMENT_ELEMENTS

MONEY = "decimal(18,6)"
RATIO = "decimal(10,6)"
ENTRY_MODES = ("BOTH", "DEBIT_ONLY", "CREDIT_ONLY")
METHODS = ("RATIO", "DISTRIBUTION", "STATIC")
DIM_NAMES = ("account", "customer", "product", "org")


@dataclass(frozen=True)
class SourceLayout:
    """Which source columns play which part; None means the source has no such column."""
    account: str
    customer: str | None
    product: str | None
    org: str
    transaction: str | None
    balance: str
    income: str | None
    element: str | None


INSTRUMENT_SOURCE = SourceLayout("account_id", "customer_id", "product_code", "org_unit_id",
                                 "transaction_number", "balance", "interest_income", None)
LEDGER_GL_SOURCE = SourceLayout("gl_account", None, None, "org_unit_id", None, "balance", None,
                                "financial_element")
# The management ledger written by a rule, read as the source of a later rule.
MGMT_LEDGER_SOURCE = SourceLayout("source_account_id", "customer_id", "product_code",
                                  "target_org_unit_id", "transaction_number",
                                  "allocated_balance", "allocated_income", "financial_element")


@dataclass(frozen=True)
class Dim:
    """How one output dimension is resolved: from the source, the lookup row, or fixed."""
    mode: str = "source"
    value: str | None = None

    @staticmethod
    def source() -> "Dim":
        return Dim("source")

    @staticmethod
    def lookup(column: str) -> "Dim":
        return Dim("lookup", column)

    @staticmethod
    def fixed(value: str) -> "Dim":
        return Dim("fixed", value)


@dataclass(frozen=True)
class AllocationRule:
    """One allocation rule: method, lookup keys, entry mode, elements, filters and output dimensions."""
    rule_id: str
    method: str = "RATIO"
    # (source column, lookup column) pairs; every pair must be equal.
    join_keys: tuple[tuple[str, str], ...] = (("customer_id", "customer_id"),)
    driver_name: str | None = None
    target_column: str = "target_org_unit_id"
    entry_mode: str = "BOTH"
    # Financial elements to unpivot into: (label, source column); None keeps one row.
    elements: tuple[tuple[str, str], ...] | None = None
    source_filter: dict | None = None
    lenient_filter: bool = False
    members: tuple[tuple[str, tuple[str, ...]], ...] = ()
    # Rows with all these columns 0 (null as 0) are dropped; None: balance and income.
    nonzero_columns: tuple[str, ...] | None = None
    # Aggregate the source to these keys before matching.
    aggregate_by: tuple[str, ...] | None = None
    aggregate_account: str = "AGGREGATED"
    debit_dims: dict = field(default_factory=dict)
    credit_dims: dict = field(default_factory=dict)
    fixed_ratio: Decimal | None = None
    orphans: bool = True
    is_active: bool = True

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(f"unknown allocation method {self.method!r}")
        if self.entry_mode not in ENTRY_MODES:
            raise ValueError(f"unknown entry mode {self.entry_mode!r}")
        if self.method == "DISTRIBUTION" and not self.driver_name:
            raise ValueError("a DISTRIBUTION rule needs a driver_name")
        for side in (self.debit_dims, self.credit_dims):
            for name, dim in side.items():
                if name not in DIM_NAMES:
                    raise ValueError(f"unknown output dimension {name!r}")
                if self.method == "STATIC" and dim.mode == "lookup":
                    raise ValueError("a STATIC rule has no lookup row to map dimensions from")

    @property
    def lookup_table(self) -> str | None:
        return {"RATIO": "ref_static_allocation",
                "DISTRIBUTION": "ref_static_distribution"}.get(self.method)


# The six financial elements of an instrument row: (label, amount column).
ALL_INSTRUMENT_ELEMENTS = INSTRUMENT_ELEMENTS


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def _src_col(name: str | None) -> Column:
    return F.col(name) if name else F.lit(None).cast("string")


def prepare_source(rule: AllocationRule, source: DataFrame, layout: SourceLayout) -> DataFrame:
    """Filtered (and optionally aggregated) source in canonical column names.

    Canonical columns: _as_of, _acct, _cust, _prod, _org, _txn, _elem, _bal,
    _inc and one ``_e{i}`` per unpivot element, plus the join-key columns.
    """
    df = source
    if rule.source_filter:
        pred = compile_filter(df.schema, rule.source_filter, lenient=rule.lenient_filter)
        if pred is not None:
            df = df.where(pred)
    members = member_filter({d: list(v) for d, v in rule.members})
    if members is not None:
        df = df.where(members)

    key_cols = [s for s, _ in rule.join_keys] if rule.method != "STATIC" else []
    if rule.aggregate_by is not None:
        group = ["as_of_date", *rule.aggregate_by]
        group += [k for k in key_cols if k not in group]
        sums = [(layout.balance, "balance")]
        if layout.income:
            sums.append((layout.income, "income"))
        aggs = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY).alias(a) for c, a in sums]
        for label, col in (rule.elements or ()):
            aggs.append(F.sum(F.coalesce(F.col(col), F.lit(0))).cast(MONEY).alias(f"_agg_{label}"))
        df = df.groupBy(*group).agg(*aggs)

        def keep(c):
            return F.col(c) if c in group else F.lit(None).cast("string")

        canon = df.select(
            F.col("as_of_date").alias("_as_of"),
            F.lit(rule.aggregate_account).alias("_acct"),
            (keep(layout.customer) if layout.customer else F.lit(None).cast("string")).alias("_cust"),
            (keep(layout.product) if layout.product else F.lit(None).cast("string")).alias("_prod"),
            keep(layout.org).alias("_org"),
            F.lit(None).cast("string").alias("_txn"),
            (keep(layout.element) if layout.element else F.lit(None).cast("string")).alias("_elem"),
            F.col("balance").alias("_bal"),
            (F.col("income") if layout.income else F.lit(0).cast(MONEY)).alias("_inc"),
            *[F.col(f"_agg_{label}").alias(f"_e{i}") for i, (label, _) in enumerate(rule.elements or ())],
            *[F.col(k).alias(f"_k{i}") for i, k in enumerate(key_cols)],
        )
    else:
        canon = df.select(
            F.col("as_of_date").alias("_as_of"),
            _src_col(layout.account).alias("_acct"),
            _src_col(layout.customer).alias("_cust"),
            _src_col(layout.product).alias("_prod"),
            F.col(layout.org).alias("_org"),
            _src_col(layout.transaction).alias("_txn"),
            _src_col(layout.element).alias("_elem"),
            F.col(layout.balance).cast(MONEY).alias("_bal"),
            (F.col(layout.income).cast(MONEY) if layout.income else F.lit(0).cast(MONEY)).alias("_inc"),
            *[F.col(c).cast(MONEY).alias(f"_e{i}") for i, (_, c) in enumerate(rule.elements or ())],
            *[F.col(k).alias(f"_k{i}") for i, k in enumerate(key_cols)],
        )
    if rule.elements:
        zero_cols = [f"_e{i}" for i in range(len(rule.elements))]
    elif rule.nonzero_columns is not None:
        mapping = {layout.balance: "_bal", layout.income: "_inc"}
        zero_cols = [mapping.get(c, c) for c in rule.nonzero_columns]
    else:
        zero_cols = ["_bal", "_inc"]
    return canon.where(any_nonzero(zero_cols))


def prepare_lookup(rule: AllocationRule, lookup: DataFrame, as_of=None) -> DataFrame:
    """Approved lookup rows in force (undated, or dated ``as_of``), with prefixed columns.

    With ``as_of`` None the dates are left to the join (multi-date runs).
    Repeated rows are kept: every match counts.
    """
    df = lookup.where(F.col("status") == "APPROVED")
    if rule.method == "DISTRIBUTION":
        df = df.where(F.col("driver_name") == rule.driver_name)
    if as_of is not None:
        df = df.where(F.col("as_of_date").isNull() | (F.col("as_of_date") == F.lit(as_of).cast("date")))
    dim_cols = {d.value for d in (*rule.debit_dims.values(), *rule.credit_dims.values())
                if d.mode == "lookup" and d.value != rule.target_column}
    return df.select(
        *[F.col(k).alias(f"_l{i}") for i, (_, k) in enumerate(rule.join_keys)],
        F.col(rule.target_column).alias("_l_target"),
        F.col("ratio").cast(RATIO).alias("_l_ratio"),
        F.col("as_of_date").alias("_l_as_of"),
        *[F.col(c).alias(f"_ld_{c}") for c in sorted(dim_cols)],
        F.lit(True).alias("_hit"),
    )


def match_source(rule: AllocationRule, src: DataFrame, lookup: DataFrame | None,
                 limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Source rows joined to their lookup rows (left join when orphans are kept)."""
    if rule.method == "STATIC":
        ratio = rule.fixed_ratio if rule.fixed_ratio is not None else Decimal(1)
        return (src.withColumn("_l_target", F.lit(None).cast("string"))
                .withColumn("_l_ratio", F.lit(ratio).cast(RATIO))
                .withColumn("_hit", F.lit(True)))
    pairs = [(f"_k{i}", f"_l{i}") for i in range(len(rule.join_keys))]

    def date_match(left, right):
        return right["_l_as_of"].isNull() | (right["_l_as_of"] == left["_as_of"])

    return lookup_join(src, lookup, pairs, how="left" if rule.orphans else "inner",
                       extra=date_match, limits=limits)


def _dim(dim: Dim | None, source_value: Column, target_column: str) -> Column:
    if dim is None or dim.mode == "source":
        return source_value
    if dim.mode == "fixed":
        return F.lit(dim.value)
    if dim.value == target_column:
        return F.col("_l_target")
    return F.col(f"_ld_{dim.value}")


def resolved_dims(rule: AllocationRule) -> dict[str, dict[str, Column]]:
    """Output dimension columns of the DEBIT and CREDIT side of a matched row."""
    src = {"account": F.col("_acct"), "customer": F.col("_cust"),
           "product": F.col("_prod"), "org": F.col("_org")}
    if rule.method == "STATIC":
        debit_org_default = Dim.source()
    else:
        debit_org_default = Dim.lookup(rule.target_column)
    target = rule.target_column
    debit = {n: _dim(rule.debit_dims.get(n), src[n], target) for n in DIM_NAMES}
    if "org" not in rule.debit_dims:
        debit["org"] = _dim(debit_org_default, src["org"], target)
    credit = {n: _dim(rule.credit_dims.get(n), src[n], target) for n in DIM_NAMES}
    return {"DEBIT": {k: _text(v) for k, v in debit.items()},
            "CREDIT": {k: _text(v) for k, v in credit.items()}}


def _entry(entry_type: str, element: Column, dims: dict[str, Column], source_balance: Column,
           balance: Column, income: Column, ratio: Column, orphan: bool) -> Column:
    return F.struct(
        F.lit(entry_type).alias("entry_type"),
        element.cast("string").alias("financial_element"),
        dims["account"].alias("source_account_id"),
        dims["customer"].alias("customer_id"),
        dims["product"].alias("product_code"),
        dims["org"].alias("target_org_unit_id"),
        source_balance.cast(MONEY).alias("source_balance"),
        balance.cast(MONEY).alias("allocated_balance"),
        income.cast(MONEY).alias("allocated_income"),
        ratio.cast(RATIO).alias("ratio_applied"),
        F.lit(orphan).alias("is_orphan"),
    )


def _share(amount: Column, ratio: Column) -> Column:
    return F.round(amount * ratio, 6).cast(MONEY)


def entry_inputs(rule: AllocationRule) -> list[Column]:
    """Per joined row, computed once: resolved output dimensions and every debit share.

    The generator that follows only references these columns, so each
    decimal product is evaluated once per row, not once per entry.
    """
    dims = resolved_dims(rule)
    cols = [dims[side][n].alias(f"_{side[0].lower()}_{n}") for side in ("DEBIT", "CREDIT") for n in DIM_NAMES]
    cols += [_text(F.col(c)).alias(f"_o_{n}") for n, c in
             (("account", "_acct"), ("customer", "_cust"), ("product", "_prod"), ("org", "_org"))]
    ratio = F.col("_l_ratio")
    zero = F.lit(0).cast(MONEY)
    if rule.elements:
        for i in range(len(rule.elements)):
            amount = F.coalesce(F.col(f"_e{i}"), zero)
            cols += [amount.alias(f"_a{i}"), _share(amount, ratio).alias(f"_db{i}")]
    else:
        income = F.coalesce(F.col("_inc"), zero)
        cols += [F.col("_bal").alias("_a0"), income.alias("_i0"),
                 _share(F.col("_bal"), ratio).alias("_db0"), _share(income, ratio).alias("_di0")]
    return cols


def entry_array(rule: AllocationRule) -> Column:
    """Array of entry structs for one joined row: matched entries or orphan entries."""
    side = {s: {n: F.col(f"_{s[0].lower()}_{n}") for n in DIM_NAMES} for s in ("DEBIT", "CREDIT")}
    own = {n: F.col(f"_o_{n}") for n in DIM_NAMES}
    ratio = F.col("_l_ratio")
    zero = F.lit(0).cast(MONEY)
    one = F.lit(1).cast(RATIO)
    if rule.elements:
        parts = [(F.lit(label), F.col(f"_a{i}"), F.col(f"_db{i}"), zero, zero)
                 for i, (label, _) in enumerate(rule.elements)]
    else:
        parts = [(F.col("_elem"), F.col("_a0"), F.col("_db0"), F.col("_di0"), F.col("_i0"))]
    matched, orphans = [], []
    for element, amount, debit_bal, debit_inc, income in parts:
        if rule.entry_mode in ("BOTH", "DEBIT_ONLY"):
            matched.append(_entry("DEBIT", element, side["DEBIT"], amount, debit_bal, debit_inc, ratio, False))
        if rule.entry_mode in ("BOTH", "CREDIT_ONLY"):
            matched.append(_entry("CREDIT", element, side["CREDIT"], amount, -debit_bal, -debit_inc, ratio, False))
        orphans.append(_entry("DEBIT", element, own, amount, amount, income, one, True))
    return F.when(F.col("_hit").isNotNull(), F.array(*matched)).otherwise(F.array(*orphans))


def ledger_columns(layout: SourceLayout) -> list[str]:
    """Columns of the management ledger for a source layout."""
    cols = ["as_of_date", "entry_type", "financial_element", "allocation_id", "source_account_id",
            "customer_id", "product_code", "source_org_unit_id", "target_org_unit_id"]
    if layout.transaction:
        cols.append("transaction_number")
    cols += ["source_balance", "allocated_balance", "allocated_income", "ratio_applied", "is_orphan"]
    return cols


def shred(rule: AllocationRule, source: DataFrame, lookup: DataFrame | None = None,
          layout: SourceLayout = INSTRUMENT_SOURCE, as_of=None,
          limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Management-ledger entries of ``rule`` over ``source``.

    ``as_of`` restricts the source and the lookup to one date (the date
    predicate reaches the parquet scan); None runs every date of the source
    in one job, each row matched to lookup rows undated or of its own date.
    """
    if rule.method != "STATIC" and lookup is None:
        raise ValueError(f"rule {rule.rule_id} needs its lookup table {rule.lookup_table}")
    if not rule.is_active:
        raise ValueError(f"rule {rule.rule_id} is inactive")
    if as_of is not None:
        source = source.where(F.col("as_of_date") == F.lit(as_of).cast("date"))
    src = prepare_source(rule, source, layout)
    lkp = prepare_lookup(rule, lookup, as_of) if rule.method != "STATIC" else None
    joined = match_source(rule, src, lkp, limits)
    txn = [F.coalesce(F.col("_txn"), F.lit("")).alias("transaction_number")] if layout.transaction else []
    joined = joined.select("_as_of", "_org", "_txn", "_elem", "_hit", "_l_ratio", *entry_inputs(rule))
    out = joined.select(
        F.col("_as_of").alias("as_of_date"),
        F.lit(rule.rule_id).alias("allocation_id"),
        _text(F.col("_org")).alias("source_org_unit_id"),
        *txn,
        F.inline(entry_array(rule)),
    )
    return out.select(*ledger_columns(layout))


def elements_rule(rule_id: str, **kwargs) -> AllocationRule:
    """A rule splitting instrument rows into the six financial elements."""
    return AllocationRule(rule_id=rule_id, elements=ALL_INSTRUMENT_ELEMENTS, **kwargs)


def output_dim_pairs(rule: AllocationRule, source: DataFrame, lookup: DataFrame, as_of,
                     layout: SourceLayout = INSTRUMENT_SOURCE,
                     limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Resolved debit and credit dimensions of every matched (source row, lookup row) pair."""
    source = source.where(F.col("as_of_date") == F.lit(as_of).cast("date"))
    key_cols = [s for s, _ in rule.join_keys]
    src = source.select(
        F.col("as_of_date").alias("_as_of"),
        _src_col(layout.account).alias("_acct"), _src_col(layout.customer).alias("_cust"),
        _src_col(layout.product).alias("_prod"), F.col(layout.org).alias("_org"),
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(key_cols)])
    lkp = prepare_lookup(rule, lookup, as_of)
    pairs = [(f"_k{i}", f"_l{i}") for i in range(len(key_cols))]
    joined = lookup_join(src, lkp, pairs, how="inner", limits=limits)
    dims = resolved_dims(rule)
    return joined.select(
        *[dims["DEBIT"][n].alias(f"debit_{n}") for n in DIM_NAMES],
        *[dims["CREDIT"][n].alias(f"credit_{n}") for n in DIM_NAMES],
    )


def share_out(rows: DataFrame, ratios: DataFrame, key: str, target: str, amounts: list[str]) -> DataFrame:
    """Amounts of ``rows`` shared out by the approved ratios with an equal ``key``, undated or of the row's date.

    A share is amount x ratio, half-up to 6 places, and goes to the org in the ratio's
    ``target`` column.  A row that no ratio applies to leaves its full amounts at
    its own org.  The org of each share is in ``share_org``; other columns of
    ``rows`` stay.
    """
    in_force = ratios.where(F.col("status") == "APPROVED").select(
        F.col(key).alias("_key"), F.col("as_of_date").alias("_date"), F.col("ratio").alias("_ratio"), F.col(target).alias("_target"))
    joined = lookup_join(rows, in_force, [(key, "_key")], how="left",
                         extra=lambda row, one: one["_date"].isNull() | (one["_date"] == row["as_of_date"]))
    own = F.col("_key").isNull()
    shares = {name: F.when(own, F.col(name)).otherwise(F.round(F.col(name) * F.col("_ratio"), 6)).cast("decimal(38,6)") for name in amounts}
    return joined.withColumns({**shares, "share_org": F.when(own, F.col("org_unit_id")).otherwise(F.col("_target"))}).drop(
        "_key", "_date", "_ratio", "_target")
