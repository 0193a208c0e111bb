"""Report and trace jobs over a folder of managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.predicates import any_nonzero
from ledgerloom.jobs.allocation import GL_RECLASS, MONTH_END, SHRED_BALANCE, shred_totals_lazy
from ledgerloom.operators import reports as rep
from ledgerloom.operators.allocation import LEDGER_GL_SOURCE, prepare_lookup, share_out, shred
from ledgerloom.plans.joins import lookup_join
from ledgerloom.sources.tables import INSTRUMENT_ELEMENTS, read_table

ACCOUNT = "A0000000000001"


def balance_shred(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Entries of the balance shred of a month, computed without writing them."""
    return shred(SHRED_BALANCE, read_table(spark, folder, "proc_inst_data"),
                 read_table(spark, folder, "ref_static_allocation"), as_of=as_of)


def ledger_by_target_org(spark: SparkSession, folder: str) -> DataFrame:
    """Management ledger report of the balance shred grouped by target org."""
    return rep.ledger_report(balance_shred(spark, folder), "target_org_unit_id")


def ledger_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Balance and income by target org, product and customer with subtotals and a grand total."""
    return rep.ledger_rollup(balance_shred(spark, folder))


def org_subtree_balances(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Every org's own balance and the total of its whole subtree in the org hierarchy."""
    own = (read_table(spark, folder, "proc_inst_data").where(F.col("as_of_date") == F.lit(as_of).cast("date"))
           .groupBy("org_unit_id").agg(F.sum("balance").alias("own_balance")))
    return rep.hierarchy_rollup(read_table(spark, folder, "dim_org_unit"), own)


def _money_rows(spark, folder, as_of):
    return (read_table(spark, folder, "proc_inst_data").where(F.col("as_of_date") == F.lit(as_of).cast("date"))
            .where(any_nonzero(["balance", "interest_income"])))


def trace_source_rows(spark: SparkSession, folder: str, account_id: str = ACCOUNT, as_of=MONTH_END) -> DataFrame:
    """Source panel: instrument rows of one account that fed the shred."""
    return (_money_rows(spark, folder, as_of).where(F.col("account_id") == account_id)
            .select("account_id", "customer_id", "product_code", "org_unit_id", "transaction_number",
                    "balance", "interest_income"))


def trace_driver_rows(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """Driver panel: ratio rows in force whose customer the shred's source actually holds."""
    lookup = (read_table(spark, folder, "ref_static_allocation")
              .where((F.col("status") == "APPROVED")
                     & (F.col("as_of_date").isNull() | (F.col("as_of_date") == F.lit(as_of).cast("date")))))
    used = _money_rows(spark, folder, as_of).select(F.col("customer_id").alias("_used")).distinct()
    return (lookup_join(lookup, used, [("customer_id", "_used")], how="left_semi")
            .select("allocation_id", "customer_id", "source_org_unit_id", "target_org_unit_id", "ratio",
                    "as_of_date"))


def trace_output_rows(spark: SparkSession, folder: str, account_id: str = ACCOUNT) -> DataFrame:
    """Output panel: shred entries of one account ordered by account then entry type."""
    return (balance_shred(spark, folder).where(F.col("source_account_id") == account_id)
            .orderBy("source_account_id", "entry_type")
            .select("entry_type", "source_account_id", "customer_id", "source_org_unit_id",
                    "target_org_unit_id", "source_balance", "allocated_balance", "allocated_income",
                    "ratio_applied", "is_orphan"))


def drill_down_entries(spark: SparkSession, folder: str, account_id: str = ACCOUNT, as_of=MONTH_END) -> DataFrame:
    """From each ledger entry of one account back to its run, rule, first source row and first driver row.

    "First" is by a stated order: source rows by transaction number, driver
    rows by allocation id, target org and ratio.
    """
    rule = SHRED_BALANCE
    entries = balance_shred(spark, folder, as_of).where(F.col("source_account_id") == account_id)
    totals = shred_totals_lazy(spark, folder, rule, as_of).select(
        F.col("rule_id").alias("_run_rule"), F.col("as_of_date").alias("_run_date"),
        F.col("status").alias("run_status"), F.col("source_row_count").alias("run_source_rows"),
        F.col("output_row_count").alias("run_output_rows"))
    with_run = entries.join(F.broadcast(totals), (F.col("allocation_id") == F.col("_run_rule"))
                            & (F.col("as_of_date") == F.col("_run_date")), "left")
    rule_row = spark.createDataFrame(
        [(rule.rule_id, rule.method, rule.entry_mode, ",".join(f"{s}={k}" for s, k in rule.join_keys),
          rule.lookup_table)],
        "_rule_id string, rule_method string, rule_entry_mode string, rule_join_keys string, rule_lookup string")
    with_rule = with_run.join(F.broadcast(rule_row), F.col("allocation_id") == F.col("_rule_id"), "left")
    src = _money_rows(spark, folder, as_of).where(F.col("account_id") == account_id)
    first_src = (src.withColumn("_n", F.row_number().over(
        Window.partitionBy("account_id", "customer_id", "org_unit_id")
        .orderBy(F.col("transaction_number").asc_nulls_last(), F.col("balance"))))
        .where("_n = 1")
        .select(F.col("account_id").alias("_s_acct"), F.col("customer_id").alias("_s_cust"),
                F.col("org_unit_id").alias("_s_org"), F.col("transaction_number").alias("first_source_transaction"),
                F.col("balance").alias("first_source_balance")))
    joined = with_rule.join(first_src, (F.col("source_account_id") == F.col("_s_acct"))
                            & (F.col("customer_id") == F.col("_s_cust"))
                            & (F.col("source_org_unit_id") == F.col("_s_org")), "left")
    lkp = prepare_lookup(rule, read_table(spark, folder, "ref_static_allocation"), as_of)
    first_drv = (lkp.withColumn("_n", F.row_number().over(
        Window.partitionBy("_l0", "_l_target").orderBy("_l_target", "_l_ratio")))
        .where("_n = 1").select(F.col("_l0").alias("_d_cust"), F.col("_l_target").alias("_d_target"),
                                F.col("_l_ratio").alias("first_driver_ratio")))
    out = joined.join(first_drv, (F.col("customer_id") == F.col("_d_cust"))
                      & (F.col("entry_type") == "DEBIT") & (~F.col("is_orphan"))
                      & (F.col("target_org_unit_id") == F.col("_d_target")), "left")
    return out.select("as_of_date", "allocation_id", "entry_type", "source_account_id", "customer_id",
                      "source_org_unit_id", "target_org_unit_id", "allocated_balance", "is_orphan",
                      "run_status", "run_source_rows", "run_output_rows", "rule_method", "rule_entry_mode",
                      "rule_join_keys", "first_source_transaction", "first_source_balance", "first_driver_ratio")


def account_history(spark: SparkSession, folder: str, account_id: str = ACCOUNT) -> DataFrame:
    """Every instrument row of one account, any date or batch."""
    return (read_table(spark, folder, "proc_inst_data").where(F.col("account_id") == account_id)
            .select("as_of_date", "upload_batch_id", "transaction_number", "customer_id", "product_code",
                    "org_unit_id", "balance", "loaded_at"))


def ledger_rows_page(spark: SparkSession, folder: str, page: int = 3, size: int = 50) -> DataFrame:
    """One page of the ledger balances in a stable order (a distributed top-k with offset)."""
    cols = ["as_of_date", "gl_account", "org_unit_id", "financial_element", "upload_batch_id", "loaded_at",
            "balance"]
    ordered = read_table(spark, folder, "proc_gl_data").select(*cols).orderBy(
        F.col("as_of_date").asc(), F.col("gl_account").asc(), F.col("org_unit_id").asc(),
        F.col("financial_element").asc_nulls_first(), F.col("upload_batch_id").asc(), F.col("loaded_at").asc(),
        F.col("balance").asc())
    return ordered.offset((page - 1) * size).limit(size)


def gl_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger debit, credit and balance totals per month, org and financial element."""
    return (read_table(spark, folder, "proc_gl_data")
            .groupBy("as_of_date", "org_unit_id", "financial_element")
            .agg(F.sum("debit").cast(rep.SUM).alias("debit_total"), F.sum("credit").cast(rep.SUM).alias("credit_total"),
                 F.sum("balance").cast(rep.SUM).alias("balance_total"), F.count(F.lit(1)).alias("rows")))


def browse_rates(spark: SparkSession, folder: str, code: str | None = "SWAP_CURVE", term_mult: str | None = "Y",
                 status: str | None = "APPROVED") -> DataFrame:
    """Curve points filtered by code, term unit and status, in the four-key order."""
    df = read_table(spark, folder, "ref_interest_rate")
    for col, value in (("interest_rate_code", code), ("term_mult", term_mult), ("status", status)):
        if value is not None:
            df = df.where(F.col(col) == value)
    return (df.orderBy("interest_rate_code", "term_mult", "term", F.col("effective_date").desc())
            .select("effective_date", "interest_rate_code", "term", "term_mult", "rate", "status"))


def rate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rate codes with the number of distinct (term, term unit) points of each."""
    return (read_table(spark, folder, "ref_interest_rate").groupBy("interest_rate_code")
            .agg(F.count_distinct(F.struct("term", "term_mult")).alias("points")))


def ledger_subtree_balances(spark: SparkSession, folder: str, as_of=MONTH_END) -> DataFrame:
    """The balance shred's management ledger rolled up the org hierarchy.

    Own balance of an org = allocated balance of the shred's entries posted
    to it (debits and credits); subtree balance adds all orgs below it.
    Because matched debits and credits cancel, the root's subtree total is
    the orphan and unmatched-ratio remainder of the run.
    """
    own = (balance_shred(spark, folder, as_of).groupBy(F.col("target_org_unit_id").alias("org_unit_id"))
           .agg(F.sum("allocated_balance").alias("own_balance")))
    return rep.hierarchy_rollup(read_table(spark, folder, "dim_org_unit"), own)


def gl_reclass_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month-end and source org: ledger balance against the reclass debits posted from it.

    Runs the org-reclass rule over every month-end (without writing) and
    compares what left each source org with what the ledger held there;
    ``difference`` is non-zero where the org's driver ratios do not add up
    to one.
    """
    gl = read_table(spark, folder, "proc_gl_data")
    entries = shred(GL_RECLASS, gl, read_table(spark, folder, "ref_static_distribution"), layout=LEDGER_GL_SOURCE)
    posted = (entries.groupBy("as_of_date", "source_org_unit_id")
              .agg(F.sum("allocated_balance").alias("posted_total"), F.count(F.lit(1)).alias("entries")))
    source = (gl.where(F.coalesce(F.col("balance"), F.lit(0)) != 0)
              .groupBy("as_of_date", F.coalesce(F.col("org_unit_id"), F.lit("")).alias("source_org_unit_id"))
              .agg(F.sum("balance").alias("source_total")))
    both = source.join(posted, ["as_of_date", "source_org_unit_id"], "full")
    zero = F.lit(0)
    return both.select("as_of_date", "source_org_unit_id",
                       F.coalesce("source_total", zero).cast(rep.SUM).alias("source_total"),
                       F.coalesce("posted_total", zero).cast(rep.SUM).alias("posted_total"),
                       (F.coalesce("posted_total", zero) - F.coalesce("source_total", zero)).cast(rep.SUM)
                       .alias("difference"),
                       F.coalesce("entries", zero).cast("bigint").alias("entries"))


def balance_movement(spark: SparkSession, folder: str) -> DataFrame:
    """How each org's balance moved from one month-end to the next: new, closed and changed accounts.

    opening + new + closed + changed = closing.  An account that moves to
    another org closes at the one and is new at the other.
    """
    total, zero = "decimal(38,6)", F.lit(0).cast("decimal(38,6)")
    rows = read_table(spark, folder, "proc_inst_data").select("as_of_date", "org_unit_id", "account_id", "balance")
    held = rows.groupBy("as_of_date", "org_unit_id", "account_id").agg(F.sum("balance").cast(total).alias("balance"))
    following = rows.select("as_of_date").distinct().select(  # a row per month-end
        "as_of_date", F.lead("as_of_date").over(Window.orderBy("as_of_date")).alias("next_date"))
    nothing = F.lit(None).cast(total)
    now = held.select("as_of_date", "org_unit_id", "account_id", F.col("balance").alias("now"), nothing.alias("before"))
    before = held.join(F.broadcast(following), "as_of_date").where("next_date is not null").select(
        F.col("next_date").alias("as_of_date"), "org_unit_id", "account_id", nothing.alias("now"), F.col("balance").alias("before"))
    accounts = now.unionByName(before).groupBy("as_of_date", "org_unit_id", "account_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    sums = {"opening_balance": F.col("before"), "new_balance": F.when(F.col("before").isNull(), F.col("now")),
            "closed_balance": F.when(F.col("now").isNull(), -F.col("before")), "changed_balance": F.col("now") - F.col("before"),
            "closing_balance": F.col("now")}
    return accounts.groupBy("as_of_date", "org_unit_id").agg(
        *(F.coalesce(F.sum(value).cast(total), zero).alias(name) for name, value in sums.items()))


def instruments_against_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument amounts against the general ledger for every month-end, org and financial element.

    Both sides are summed before they meet, so the join holds a row per date, org
    and element.  A side without entries has no total, which is not the same as a total of 0.
    """
    keys, total, zero = ["as_of_date", "org_unit_id"], "decimal(38,6)", F.lit(0).cast("decimal(38,6)")
    labels = [label for label, _ in INSTRUMENT_ELEMENTS]
    sums = read_table(spark, folder, "proc_inst_data").groupBy(*keys).agg(
        *(F.sum(column).cast(total).alias(label) for label, column in INSTRUMENT_ELEMENTS))
    instruments = sums.unpivot(keys, labels, "financial_element", "instrument_total").where("instrument_total is not null")
    ledger = (read_table(spark, folder, "proc_gl_data").where(F.col("financial_element").isin(labels) & F.col("balance").isNotNull())
              .groupBy(*keys, "financial_element").agg(F.sum("balance").cast(total).alias("ledger_total")))
    difference = (F.coalesce("instrument_total", zero) - F.coalesce("ledger_total", zero)).cast(total)
    status = (F.when(F.col("ledger_total").isNull(), "ONLY_INSTRUMENTS").when(F.col("instrument_total").isNull(), "ONLY_LEDGER")
              .when(F.col("instrument_total") == F.col("ledger_total"), "MATCHED").otherwise("DIFFERENT"))
    return instruments.join(ledger, [*keys, "financial_element"], "full").select(
        *keys, "financial_element", "instrument_total", "ledger_total", difference.alias("difference"), status.alias("status"))


def orphan_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why instruments of a customer find no approved ratio, for every month-end: what to supply or approve.

    Instruments are summed per date and customer first; ratios and customers are
    looked up for these sums only, so a customer with very many rows costs one lookup.
    """
    ratios = read_table(spark, folder, "ref_static_allocation")
    undated, approved, pending = F.col("as_of_date").isNull(), F.col("status") == "APPROVED", F.col("status") == "PENDING"
    of_customer = ratios.groupBy("customer_id").agg(
        F.max(undated).alias("any_fits"), F.max(undated & approved).alias("any_approved"), F.max(undated & pending).alias("any_pending"))
    of_date = ratios.where(~undated).groupBy("customer_id", "as_of_date").agg(
        F.lit(True).alias("dated_fits"), F.max(approved).alias("dated_approved"), F.max(pending).alias("dated_pending"))
    customers = read_table(spark, folder, "dim_customer").select("customer_id", F.lit(True).alias("known")).distinct()
    held = (read_table(spark, folder, "proc_inst_data").where(any_nonzero(["balance", "interest_income"]))
            .groupBy("as_of_date", "customer_id").agg(F.count(F.lit(1)).alias("orphan_rows"), F.sum("balance").cast("decimal(38,6)").alias("orphan_balance")))
    found = (held.join(of_customer, "customer_id", "left").join(of_date, ["customer_id", "as_of_date"], "left")
             .join(customers, "customer_id", "left"))

    def either(what: str):
        return F.coalesce(f"any_{what}", F.lit(False)) | F.coalesce(f"dated_{what}", F.lit(False))

    cause = (F.when(either("pending"), "PENDING").when(either("fits"), "NOT_APPROVED").when(F.col("any_fits").isNotNull(), "OTHER_DATE")
             .when(F.col("known").isNull(), "UNKNOWN_CUSTOMER").otherwise("NO_RATIO"))
    return found.where(~either("approved")).select("as_of_date", "customer_id", "orphan_rows", "orphan_balance", cause.alias("cause"))


LEDGER_COSTS = ("IE", "FEE", "OPEX")  # financial elements that count as costs of an org


def profit_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of every org for every month-end: interest income, less funding charges, less the ledger costs passed on to it.

    Instruments are shared out by the ratios of their customer, ledger costs by
    the org reclass driver.
    """
    total, zero = "decimal(38,6)", F.lit(0).cast("decimal(38,6)")
    charges = [F.coalesce(name, zero) for name in ("cost_of_fund", "lp_amount", "clp_amount", "buffer_amount")]
    instruments = share_out(
        read_table(spark, folder, "proc_inst_data").withColumns({
            "interest_income": F.coalesce("interest_income", zero).cast("decimal(18,6)"),
            "funding_charge": (charges[0] + charges[1] + charges[2] + charges[3]).cast("decimal(20,6)")}),
        read_table(spark, folder, "ref_static_allocation"), "customer_id", "target_org_unit_id", ["interest_income", "funding_charge"])
    costs = share_out(
        read_table(spark, folder, "proc_gl_data").where(F.col("financial_element").isin(*LEDGER_COSTS))
        .withColumn("ledger_cost", F.coalesce("balance", zero).cast("decimal(18,6)")),
        read_table(spark, folder, "ref_static_distribution").where(F.col("driver_name") == GL_RECLASS.driver_name),
        "org_unit_id", "target_dim", ["ledger_cost"])
    names = ["interest_income", "funding_charge", "ledger_cost"]
    sums = instruments.unionByName(costs, allowMissingColumns=True).groupBy("as_of_date", F.col("share_org").alias("org_unit_id")).agg(
        *(F.coalesce(F.sum(name).cast(total), zero).alias(name) for name in names))
    return sums.withColumn("profit", (F.col(names[0]) - F.col(names[1]) - F.col(names[2])).cast(total))
