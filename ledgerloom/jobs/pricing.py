"""Funds-transfer-pricing jobs over a folder of managed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import days_in_month, days_in_year, lookback_start, month_fraction
from ledgerloom.jobs.allocation import ledger_path, totals_path
from ledgerloom.operators.allocation import AllocationRule
from ledgerloom.operators.pricing import (
    PRICED_COLUMNS, PRICED_SCHEMA, effective_rules, price_instruments, pricing_gaps, run_stats, window_rates,
)
from ledgerloom.functions.predicates import compile_filter
from ledgerloom.plans.joins import lookup_join
from ledgerloom.plans.allocation_job import read_ledger, run_allocation, write_partitions
from ledgerloom.plans.versions import add_rows, current_versions, make_current, new_version, read_current
from ledgerloom.session import cut_lineage, dataset_folder
from ledgerloom.sources.tables import read_table

MODEL = 1
MONTH_END = dt.date(2025, 6, 30)


def priced_path(spark: SparkSession, folder: str) -> str:
    """Priced instrument table of a folder, partitioned by as_of_date."""
    return dataset_folder(spark, folder, "proc_inst_data_priced")


def stats_path(spark: SparkSession, folder: str) -> str:
    """Pricing run statistics table of a folder."""
    return dataset_folder(spark, folder, "ftp_run")


def _instruments(spark, folder, as_of=None) -> DataFrame:
    df = read_table(spark, folder, "proc_inst_data")
    if as_of is not None:
        df = df.where(F.col("as_of_date") == F.lit(as_of).cast("date"))
    return df


def price(spark: SparkSession, folder: str, as_of=None, model_id: int = MODEL) -> DataFrame:
    """Priced instrument rows (lazy): one date, or every date when ``as_of`` is None."""
    return price_instruments(_instruments(spark, folder, as_of), read_table(spark, folder, "ftp_model_rule"),
                             read_table(spark, folder, "ref_interest_rate"), model_id)


_PRICED_KEYS = T.StructType([PRICED_SCHEMA["as_of_date"]])


def read_priced(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Rows of the priced instrument table, of some dates or all."""
    where = None if dates is None else F.col("as_of_date").isin(*[F.lit(d).cast("date") for d in dates])
    return read_current(spark, priced_path(spark, folder), PRICED_SCHEMA, ["as_of_date"], where).select(*PRICED_COLUMNS)


def _store_month(spark: SparkSession, folder: str, as_of, model_id: int, priced: DataFrame, counted: DataFrame) -> DataFrame:
    """Replace a month of the priced table and its run statistics (of ``counted``, the rows that were to be priced)."""
    run_id = new_version()
    add_rows(priced.withColumn("run_id", F.lit(run_id)), priced_path(spark, folder), ["as_of_date"])
    stats = run_stats(counted, read_table(spark, folder, "ftp_model_rule"), model_id).withColumn("ftp_model_id", F.lit(model_id))
    write_partitions(stats, stats_path(spark, folder), ["ftp_model_id", "as_of_date"])
    make_current(spark.range(1).select(F.lit(as_of).cast("date").alias("as_of_date"), F.lit(run_id).alias("run_id")),
                 priced_path(spark, folder))
    return read_priced(spark, folder, [as_of])


def price_month(spark: SparkSession, folder: str, as_of=MONTH_END, model_id: int = MODEL) -> DataFrame:
    """Price one month-end and write it back in place of that month of the priced table.

    Also records the run statistics (processed, matched, skipped).
    """
    return _store_month(spark, folder, as_of, model_id, price(spark, folder, as_of, model_id), _instruments(spark, folder, as_of))


#: Loans and mortgages of 100,000 or more, which a pricing process of their own prices.
LARGE_LOANS = {"logic": "AND", "conditions": [
    {"field": "product_code", "operator": "in", "value": "LOAN_FIXED,LOAN_VAR,MORTGAGE"},
    {"field": "balance", "operator": "gte", "value": "100000"}]}


def reprice_selected(spark: SparkSession, folder: str, as_of=MONTH_END, model_id: int = 2, row_filter: dict = LARGE_LOANS) -> DataFrame:
    """Price the instruments of a month that a row filter selects; the month's other rows keep the pricing they have.

    The whole month is written back; the run statistics count selected rows only.
    """
    rows = _instruments(spark, folder, as_of)
    selected = compile_filter(rows.schema, row_filter)
    priced = price_instruments(rows, read_table(spark, folder, "ftp_model_rule"), read_table(spark, folder, "ref_interest_rate"),
                               model_id, selected=selected)
    return _store_month(spark, folder, as_of, model_id, priced, rows.where(selected))


def price_all_months(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Price every month-end in one job, each date with its own look-back window."""
    path, run_id = priced_path(spark, folder), new_version()
    add_rows(price(spark, folder, None, model_id).withColumn("run_id", F.lit(run_id)), path, ["as_of_date"])
    dates = (current_versions(spark, path, _PRICED_KEYS).select("as_of_date")
             .union(_instruments(spark, folder, None).select("as_of_date")).distinct())
    make_current(dates.withColumn("run_id", F.lit(run_id)), path)
    return read_priced(spark, folder)


def rules_in_force(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """The rule in force per (product, component) of a model: the active row with the highest id."""
    return effective_rules(read_table(spark, folder, "ftp_model_rule"), model_id).select(
        "product_code", "component", "id", "rate_code", "term", "term_mult", "avg_period",
        "avg_period_mult", "method")


def lookback_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Averaging-window start of every rule at every month-end of the instrument table.

    The month-ends are a bounded list (one per month of history); they are
    read once and attached to every rule as an array, so no join is needed.
    """
    dates = [r[0] for r in read_table(spark, folder, "proc_inst_data").select("as_of_date").distinct().collect()]
    rules = read_table(spark, folder, "ftp_model_rule").select("id", "avg_period", "avg_period_mult")
    at_dates = rules.withColumn("as_of_date", F.explode(F.array(*[F.lit(d) for d in sorted(dates)]
                                                                  or [F.lit(None).cast("date")])))
    return (at_dates.where(F.col("as_of_date").isNotNull())
            .select("id", "as_of_date",
                    lookback_start(F.col("as_of_date"), F.col("avg_period"), F.col("avg_period_mult"))
                    .alias("start_date")))


def moving_average_rates(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Mean approved curve rate over every rule's window ending ``as_of`` (all rules)."""
    rules = read_table(spark, folder, "ftp_model_rule")
    windows = rules.withColumn("as_of_date", F.lit(as_of).cast("date")).withColumn(
        "start_date", lookback_start(F.col("as_of_date"), F.col("avg_period"), F.col("avg_period_mult")))
    return window_rates(windows, read_table(spark, folder, "ref_interest_rate")).select(
        "id", "start_date", "avg_rate", "rate_count")


def day_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Days in month, days in year and their ratio for every month-end of the instrument table."""
    d = F.col("as_of_date")
    return (read_table(spark, folder, "proc_inst_data").select("as_of_date").distinct()
            .select(d, days_in_month(d).cast("int").alias("days_in_month"),
                    days_in_year(d).cast("int").alias("days_in_year"),
                    month_fraction(d).alias("fraction")))


def pricing_run_stats(spark: SparkSession, folder: str, as_of=MONTH_END, model_id: int = MODEL) -> DataFrame:
    """Processed, matched and skipped instrument rows of a pricing run."""
    return run_stats(_instruments(spark, folder, as_of), read_table(spark, folder, "ftp_model_rule"),
                     model_id).select("as_of_date", "processed", "matched", "skipped")


def trace_pricing(spark: SparkSession, folder: str, account_id: str = "A0000000000001",
                  as_of=MONTH_END, model_id: int = MODEL) -> DataFrame:
    """Trace of a pricing run for one account.

    One row per instrument row of the account and pricing component: the
    source balance, the rule in force, its window, the approved curve points
    on the run date itself (count and mean), the points averaged over the
    window, the resulting rate and the priced amount.
    """
    eff = effective_rules(read_table(spark, folder, "ftp_model_rule"), model_id)
    windows = (eff.withColumn("as_of_date", F.lit(as_of).cast("date"))
               .withColumn("start_date", lookback_start(F.col("as_of_date"), F.col("avg_period"),
                                                        F.col("avg_period_mult"))))
    curve = read_table(spark, folder, "ref_interest_rate")
    rates = window_rates(windows, curve)
    on_day = (curve.where((F.col("status") == "APPROVED") & (F.col("effective_date") == F.lit(as_of).cast("date")))
              .groupBy(F.col("interest_rate_code").alias("rate_code"), "term", "term_mult")
              .agg(F.count(F.lit(1)).alias("points_on_date"), F.avg("rate").alias("rate_on_date")))
    rule_rates = (windows.join(rates, ["id", "as_of_date", "start_date"])
                  .join(on_day, ["rate_code", "term", "term_mult"], "left"))
    priced = price(spark, folder, as_of, model_id).where(F.col("account_id") == account_id)
    comp_amount = F.expr("CASE component WHEN 'COF' THEN cost_of_fund WHEN 'LP' THEN lp_amount "
                         "WHEN 'CLP' THEN clp_amount WHEN 'BUF' THEN buffer_amount END")
    return (priced.join(rule_rates.select("product_code", "component", F.col("id").alias("rule_id"),
                                          "rate_code", "term", "term_mult", "start_date",
                                          F.coalesce("points_on_date", F.lit(0)).alias("points_on_date"),
                                          "rate_on_date", "avg_rate", "rate_count"), "product_code", "left")
            .select("as_of_date", "account_id", "transaction_number", "product_code", "balance",
                    "component", "rule_id", "rate_code", "term", "term_mult", "start_date",
                    "points_on_date", F.col("rate_on_date").cast("decimal(18,6)").alias("rate_on_date"),
                    "rate_count", "avg_rate", comp_amount.alias("amount")))


def price_then_shred(spark: SparkSession, folder: str, as_of=MONTH_END, model_id: int = MODEL) -> DataFrame:
    """Price a month's instruments, then shred the four funding elements by customer ratios.

    The priced rows are written first (the batch's first step) and the shred
    reads them back, as a batch chaining the two steps would.
    """
    priced = price_month(spark, folder, as_of, model_id)
    rule = AllocationRule(
        "R-FTP-SHRED",
        elements=(("COF", "cost_of_fund"), ("LP", "lp_amount"), ("CLP", "clp_amount"),
                  ("BUF", "buffer_amount")))
    lookup = read_table(spark, folder, "ref_static_allocation")
    path = ledger_path(spark, folder)
    run_allocation(spark, rule, priced, lookup, as_of, path, totals_path(spark, folder))
    return read_ledger(spark, path, rule_id=rule.rule_id, dates=[as_of])


def margin_by_product(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Transfer-pricing margin per month-end and product over every month-end.

    income_total is interest income, charge_total the four pricing charges
    (cost of fund, liquidity, contingent liquidity, buffer; a missing charge
    counts 0), margin = income_total - charge_total.
    """
    priced = price(spark, folder, None, model_id)
    zero = F.lit(0)
    charge = sum((F.coalesce(F.col(c), zero) for c in ("cost_of_fund", "lp_amount", "clp_amount",
                                                         "buffer_amount")), zero)
    return (priced.groupBy("as_of_date", "product_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("balance").cast("decimal(28,6)").alias("balance_total"),
                 F.sum(F.coalesce("interest_income", zero)).cast("decimal(28,6)").alias("income_total"),
                 F.sum(charge).cast("decimal(28,6)").alias("charge_total"))
            .withColumn("margin", (F.col("income_total") - F.col("charge_total")).cast("decimal(28,6)")))


#: What the log of unpriced instruments holds: a row per instrument row, model and component without a price.
UNPRICED_SCHEMA = T.StructType([
    PRICED_SCHEMA["as_of_date"], T.StructField("account_id", T.StringType()), T.StructField("transaction_number", T.StringType()),
    T.StructField("product_code", T.StringType()), T.StructField("ftp_model_id", T.LongType()),
    T.StructField("component", T.StringType()), T.StructField("reason", T.StringType())])


def unpriced_path(spark: SparkSession, folder: str) -> str:
    """Log of the instruments that stay unpriced."""
    return dataset_folder(spark, folder, "ftp_unpriced")


def read_unpriced(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments that stayed unpriced when the gaps of their date were last listed."""
    return read_current(spark, unpriced_path(spark, folder), UNPRICED_SCHEMA, ["as_of_date"]).drop("run_id")


def list_pricing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each pricing model can't price at each month-end, why, and how many instruments that leaves unpriced.

    Every unpriced instrument is logged, with its component and the reason.
    """
    instruments = _instruments(spark, folder)
    totals = instruments.groupBy("as_of_date", "product_code").agg(
        F.count(F.lit(1)).alias("instruments"), F.sum("balance").cast("decimal(38,6)").alias("balance"))
    gaps = cut_lineage(pricing_gaps(cut_lineage(totals), read_table(spark, folder, "ftp_model_rule"),
                                    read_table(spark, folder, "ref_interest_rate")))
    run_id, path = new_version(), unpriced_path(spark, folder)
    # One list per date and product, so that the join gives each instrument once.
    reasons = gaps.groupBy(F.col("as_of_date").alias("_date"), F.col("product_code").alias("_product")).agg(
        F.collect_list(F.struct("ftp_model_id", "component", "reason")).alias("_gaps"))
    unpriced = lookup_join(instruments.select("as_of_date", "account_id", "transaction_number", "product_code"), reasons,
                           [("as_of_date", "_date"), ("product_code", "_product")], how="inner")
    add_rows(unpriced.select("as_of_date", "account_id", "transaction_number", "product_code", F.inline("_gaps"))
             .withColumn("run_id", F.lit(run_id)), path, ["as_of_date"])
    dates = current_versions(spark, path, _PRICED_KEYS).select("as_of_date").union(totals.select("as_of_date")).distinct()
    make_current(dates.withColumn("run_id", F.lit(run_id)), path)
    return gaps.select("ftp_model_id", "as_of_date", "product_code", "component", "reason", "rule_id", "instruments", "balance")
