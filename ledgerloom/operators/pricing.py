"""Funds transfer pricing (FTP) by moving-average curve rates.

For each product and pricing component (COF, LP, CLP, BUF) a model's rule
names a curve point (rate code, term, term unit) and an averaging window.
The component's rate for a month-end is the mean of the approved curve rates
in the window; its amount is ``balance x rate x days in month / days in
year``.

Plan shape: the expensive side (instruments) is never shuffled.  Rates are
first averaged per (rule, date) -- rules and month-ends are few, so this is
a small range join of the curve against (rule x date) windows -- and then
pivoted to one row per (product, date) carrying the four component rates.
That small table is broadcast (its size checked) into a single map-side
pass over the instruments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import days_in_month, days_in_year, lookback_start
from ledgerloom.plans.joins import DEFAULT_LIMITS, JoinLimits, lookup_join
from ledgerloom.session import cut_lineage

MONEY = "decimal(18,6)"

# Pricing components and the (rate, amount) instrument columns each fills.
COMPONENT_COLUMNS = (
    ("COF", "base_rate", "cost_of_fund"),
    ("LP", "lp_rate", "lp_amount"),
    ("CLP", "clp_rate", "clp_amount"),
    ("BUF", "buffer_rate", "buffer_amount"),
)

PRICED_COLUMNS = ["upload_batch_id", "as_of_date", "transaction_number", "account_id", "customer_id",
                  "product_code", "org_unit_id", "balance", "interest_income",
                  "base_rate", "cost_of_fund", "lp_rate", "lp_amount", "clp_rate", "clp_amount",
                  "buffer_rate", "buffer_amount"]
_TEXT_COLUMNS = ("upload_batch_id", "transaction_number", "account_id", "customer_id", "product_code", "org_unit_id")
PRICED_SCHEMA = T.StructType([T.StructField(name, T.StringType() if name in _TEXT_COLUMNS else T.DateType() if name == "as_of_date"
                                            else T.DecimalType(18, 6)) for name in PRICED_COLUMNS])


def effective_rules(rules: DataFrame, model_id: int | None = None) -> DataFrame:
    """Active rules of a model (of every model without one), one per (product_code, component): the highest id wins."""
    w = Window.partitionBy("ftp_model_id", "product_code", "component").orderBy(F.col("id").desc())
    return (rules.where(F.col("is_active") if model_id is None else (F.col("ftp_model_id") == model_id) & F.col("is_active"))
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def rule_windows(rules: DataFrame, product_dates: DataFrame) -> DataFrame:
    """Every (rule, as_of_date) that prices something, with its window start.

    ``product_dates`` holds the distinct (product_code, as_of_date) pairs to
    price; both it and the rules are small (products x month-ends); the
    optimizer picks the join strategy from their measured sizes.
    """
    return (rules.join(product_dates, "product_code")
            .withColumn("start_date", lookback_start(F.col("as_of_date"), F.col("avg_period"),
                                                     F.col("avg_period_mult"))))


def window_rates(windows: DataFrame, rates: DataFrame, limits: JoinLimits = DEFAULT_LIMITS,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Mean approved rate per (rule, as_of_date) window, half-up to 6 places.

    Keeps windows without rates (avg_rate null, rate_count 0).  Repeated
    curve rows each count.  ``carry`` names window columns kept in the
    result (they are functions of the rule).
    """
    curve = (rates.where(F.col("status") == "APPROVED")
             .select(F.col("interest_rate_code").alias("_c"), F.col("term").alias("_t"),
                     F.col("term_mult").alias("_m"), F.col("effective_date").alias("_d"),
                     F.col("rate").alias("_r")))

    def in_window(w, c):
        return (c["_d"] >= w["start_date"]) & (c["_d"] <= w["as_of_date"])

    joined = lookup_join(windows, curve, [("rate_code", "_c"), ("term", "_t"), ("term_mult", "_m")],
                         how="left", extra=in_window, limits=limits)
    return (joined.groupBy("id", "as_of_date", "start_date", *carry)
            .agg(F.round(F.avg("_r"), 6).cast(MONEY).alias("avg_rate"),
                 F.count("_r").alias("rate_count")))


def product_rates(rules: DataFrame, rates: DataFrame, product_dates: DataFrame,
                  limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """One row per (product_code, as_of_date) with the four component rates."""
    windows = rule_windows(rules, product_dates)
    averaged = window_rates(windows, rates, limits, carry=("product_code", "component"))
    return averaged.groupBy("product_code", "as_of_date").agg(
        *[F.max(F.when(F.col("component") == comp, F.col("avg_rate"))).alias(f"_rate_{comp}")
          for comp, _, _ in COMPONENT_COLUMNS],
        F.lit(True).alias("_priced"))


def charge(balance: Column, rate: Column, as_of: Column) -> Column:
    """balance x rate x days in month / days in year, exact decimal, half-up to 6 places."""
    exact = (balance.cast("decimal(18,6)") * rate.cast("decimal(12,6)")
             * days_in_month(as_of).cast("decimal(2,0)") / days_in_year(as_of).cast("decimal(3,0)"))
    return F.round(exact, 6).cast(MONEY)


def price_instruments(instruments: DataFrame, rules: DataFrame, rates: DataFrame, model_id: int,
                      limits: JoinLimits = DEFAULT_LIMITS, selected: Column | None = None) -> DataFrame:
    """Instrument rows with the four component rates and amounts set.

    A component without a rule, or whose window holds no rate, gets nulls;
    earlier values of the pricing columns are replaced.  With ``selected``, a
    condition on the instruments, all other rows stay exactly as they are.
    """
    eff = effective_rules(rules, model_id)
    product_dates = instruments.select("product_code", "as_of_date").distinct()
    # The rate table (products x month-ends) is computed once and stored, so
    # sizing it for the broadcast and joining it do not compute it twice.
    table = cut_lineage(product_rates(eff, rates, product_dates, limits).select(
        F.col("product_code").alias("_p_product"), F.col("as_of_date").alias("_p_date"),
        *[F.col(f"_rate_{comp}") for comp, _, _ in COMPONENT_COLUMNS]))
    selected = F.lit(True) if selected is None else F.coalesce(selected, F.lit(False))
    base = instruments.withColumn("_selected", selected).withColumnsRenamed(
        {c: f"_old_{c}" for _, r, a in COMPONENT_COLUMNS for c in (r, a)})
    joined = lookup_join(base, table, [("product_code", "_p_product"), ("as_of_date", "_p_date")],
                         how="left", limits=limits)
    out = joined
    for comp, rate_col, amount_col in COMPONENT_COLUMNS:
        rate = F.col(f"_rate_{comp}")
        new = {rate_col: rate.cast(MONEY), amount_col: charge(F.col("balance"), rate, F.col("as_of_date"))}
        out = out.withColumns({c: F.when(F.col("_selected"), value).otherwise(F.col(f"_old_{c}").cast(MONEY)) for c, value in new.items()})
    return out.select(*PRICED_COLUMNS)


def run_stats(instruments: DataFrame, rules: DataFrame, model_id: int) -> DataFrame:
    """Processed, matched (product has at least one active rule) and skipped rows per date."""
    products = (rules.where((F.col("ftp_model_id") == model_id) & F.col("is_active"))
                .select(F.col("product_code").alias("_rule_product")).distinct())
    joined = lookup_join(instruments.select("as_of_date", "product_code"),
                         products.withColumn("_has_rule", F.lit(True)),
                         [("product_code", "_rule_product")], how="left")
    return (joined.groupBy("as_of_date")
            .agg(F.count(F.lit(1)).alias("processed"),
                 F.count("_has_rule").alias("matched"))
            .withColumn("skipped", F.col("processed") - F.col("matched")))


def pricing_gaps(product_dates: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Products and components that a model can't price on a date, with the reason.

    ``product_dates`` has a row per (as_of_date, product_code) to price.  A
    combination has no rule (NO_RULE), or one whose window holds no approved
    rate (NO_RATE, with its ``rule_id``).  Models, components, products and
    month-ends are few, so the tables here stay small at any number of instruments.
    """
    components = F.array(*(F.lit(name) for name, _, _ in COMPONENT_COLUMNS))
    ids = [row[0] for row in rules.select("ftp_model_id").distinct().collect()]
    models = F.array(*(F.lit(one) for one in ids)).cast("array<bigint>")
    wanted = product_dates.withColumn("ftp_model_id", F.explode(models)).withColumn("component", F.explode(components))
    in_force = effective_rules(rules).withColumnRenamed("id", "rule_id").select(
        "ftp_model_id", "product_code", "component", "rule_id", "rate_code", "term", "term_mult", "avg_period", "avg_period_mult")
    ruled = wanted.join(in_force, ["ftp_model_id", "product_code", "component"], "left")
    start = lookback_start(F.col("as_of_date"), F.col("avg_period"), F.col("avg_period_mult"))
    windows = ruled.where("rule_id is not null").select(
        F.col("rule_id").alias("id"), "as_of_date", "rate_code", "term", "term_mult", start.alias("start_date")).distinct()
    priced = window_rates(windows, rates).where("rate_count > 0").select(F.col("id").alias("rule_id"), "as_of_date")
    return (ruled.join(priced, ["rule_id", "as_of_date"], "left_anti")
            .withColumn("reason", F.when(F.col("rule_id").isNull(), "NO_RULE").otherwise("NO_RATE"))
            .select("ftp_model_id", "component", "reason", "rule_id", *product_dates.columns))
