"""Reports over the management ledger, the instrument table and the org hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

SUM = "decimal(28,6)"


def ledger_report(entries: DataFrame, dim: str) -> DataFrame:
    """Allocated balance, income and entry count per value of one dimension."""
    return entries.groupBy(dim).agg(F.sum("allocated_balance").cast(SUM).alias("total_balance"),
                                    F.sum("allocated_income").cast(SUM).alias("total_income"),
                                    F.count(F.lit(1)).alias("entries"))


def ledger_rollup(entries: DataFrame, dims: tuple[str, ...] = ("target_org_unit_id", "product_code",
                                                               "customer_id")) -> DataFrame:
    """Totals per dimension combination with subtotals for every prefix and a grand total.

    ``level`` counts the dimensions a row is grouped by (len(dims) = detail,
    0 = grand total); rolled-up dimensions are null in subtotal rows.
    """
    level = F.lit(len(dims)) - F.bit_count(F.col("_gid"))
    return (entries.rollup(*dims)
            .agg(F.sum("allocated_balance").cast(SUM).alias("total_balance"),
                 F.sum("allocated_income").cast(SUM).alias("total_income"),
                 F.grouping_id(*dims).alias("_gid"))
            .select(*dims, level.cast("int").alias("level"), "total_balance", "total_income"))


def ancestor_pairs(orgs: DataFrame) -> DataFrame:
    """(org_unit_id, ancestor_id, distance) for every ancestor of every org.

    Pointer jumping: each round joins the pairs found so far with themselves,
    doubling the reach, so a tree of depth d needs about log2(d) rounds.
    Parents missing from the table end a chain (their child is a root).
    Every round's pairs are checkpointed, which cuts the lineage and keeps
    nothing cached; the loop stops when a round adds no pair.
    """
    known = orgs.select(F.col("org_unit_id").alias("_k"))
    edges = (orgs.where(F.col("parent_id").isNotNull())
             .join(known, F.col("parent_id") == F.col("_k"), "left_semi")
             .select("org_unit_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("distance")))
    pairs = cut_lineage(edges.distinct())
    size = pairs.count()
    while True:
        a = pairs.alias("a")
        b = pairs.alias("b")
        step = (a.join(b, F.col("a.ancestor_id") == F.col("b.org_unit_id"))
                .select(F.col("a.org_unit_id"), F.col("b.ancestor_id"),
                        (F.col("a.distance") + F.col("b.distance")).alias("distance")))
        merged = (pairs.unionByName(step).groupBy("org_unit_id", "ancestor_id")
                  .agg(F.min("distance").alias("distance")))
        merged = cut_lineage(merged)
        merged_size = merged.count()
        if merged_size == size:
            return merged
        pairs, size = merged, merged_size


def hierarchy_rollup(orgs: DataFrame, balances: DataFrame) -> DataFrame:
    """Own and subtree balance, descendant count and depth of every org.

    ``balances``: (org_unit_id, own_balance).  Orgs on a cycle get depth
    null and are left out of their ancestors' sums; so are orgs below a
    cycle, which have no root.
    """
    pairs = ancestor_pairs(orgs)
    cyclic = pairs.where(F.col("org_unit_id") == F.col("ancestor_id")).select(
        F.col("org_unit_id").alias("_cyc")).distinct()
    roots = orgs.join(pairs.select(F.col("org_unit_id").alias("_c")).distinct(),
                      F.col("org_unit_id") == F.col("_c"), "left_anti").select(F.col("org_unit_id").alias("_root"))
    # Nodes that reach a root (nodes with no ancestors are roots themselves).
    rooted_depth = (pairs.join(roots, F.col("ancestor_id") == F.col("_root"))
                    .select("org_unit_id", F.col("distance").alias("depth")))
    depth = rooted_depth.unionByName(roots.select(F.col("_root").alias("org_unit_id"), F.lit(0).alias("depth")))
    good_pairs = (pairs.join(cyclic, F.col("org_unit_id") == F.col("_cyc"), "left_anti")
                  .join(cyclic, F.col("ancestor_id") == F.col("_cyc"), "left_anti")
                  .join(depth.select(F.col("org_unit_id").alias("_r")), F.col("org_unit_id") == F.col("_r"),
                        "left_semi"))
    own = orgs.select("org_unit_id").join(balances, "org_unit_id", "left") \
        .withColumn("own_balance", F.coalesce(F.col("own_balance"), F.lit(0)).cast(SUM))
    below = (good_pairs.join(own.select(F.col("org_unit_id").alias("_d"), F.col("own_balance").alias("_b")),
                             F.col("org_unit_id") == F.col("_d"))
             .groupBy(F.col("ancestor_id").alias("org_unit_id"))
             .agg(F.sum("_b").alias("_below"), F.count(F.lit(1)).alias("_n")))
    return (own.join(below, "org_unit_id", "left").join(depth, "org_unit_id", "left")
            .select("org_unit_id", "own_balance",
                    (F.col("own_balance") + F.coalesce(F.col("_below"), F.lit(0))).cast(SUM).alias("subtree_balance"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("descendants"),
                    F.col("depth").cast("int").alias("depth")))
