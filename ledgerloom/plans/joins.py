"""Join of a large source with a lookup table, safe against hot keys.

A lookup (ratio table, driver table, rate aggregate) usually fits in memory
and is broadcast, so the source is never shuffled and a hot key (one customer
holding a third of all rows) costs nothing extra.  The lookup's size is
checked, not assumed: when it is too large to broadcast the join shuffles
both sides once, and the source rows of the heaviest keys are spread over several
salt buckets while their few lookup rows are copied to every bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinLimits:
    """Size limits of the lookup join (broadcast size, hot-key threshold, salting)."""
    broadcast_rows: int = 2_000_000     # largest lookup that is broadcast
    hot_key_rows: int = 1_000_000       # source rows per key that count as hot, and rows per salt bucket
    salt_buckets: int = 100_000         # most buckets one hot key is split into


DEFAULT_LIMITS = JoinLimits()


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit+1 rows."""
    return df.limit(limit + 1).count() <= limit


def _condition(src: DataFrame, lkp: DataFrame, pairs, extra) -> Column:
    parts = [src[s] == lkp[k] for s, k in pairs]
    if extra is not None:
        parts.append(extra)
    return reduce(lambda a, b: a & b, parts)


def lookup_join(source: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str]],
                how: str = "left", extra=None,
                limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """Join ``source`` to ``lookup`` on ``source[s] == lookup[k]`` for (s, k) in ``pairs``.

    ``extra`` is an optional function ``(source, lookup) -> Column`` adding a
    non-equality condition (for example a date range).  Lookup column names
    must not clash with source column names.
    """
    extra_cond = extra(source, lookup) if extra is not None else None
    if row_count_at_most(lookup, limits.broadcast_rows):
        return source.join(F.broadcast(lookup), _condition(source, lookup, pairs, extra_cond), how)
    return _salted_join(source, lookup, pairs, how, extra, limits)


def _salted_join(source, lookup, pairs, how, extra, limits):
    src_keys = [s for s, _ in pairs]
    lkp_keys = [k for _, k in pairs]
    # Exact per-key counts with map-side partial aggregation; the hot list has
    # at most one key per hot_key_rows source rows, so it is broadcast: else the
    # source would be shuffled and sorted once more only to meet it.  A hot key
    # is split into about one bucket per hot_key_rows rows.
    hot = (source.groupBy(*src_keys).count()
           .where(F.col("count") >= limits.hot_key_rows)
           .select(*src_keys, F.least(F.ceil(F.col("count") / limits.hot_key_rows),
                                      F.lit(limits.salt_buckets)).cast("int").alias("_buckets")))
    row_hash = F.xxhash64(*[F.col(c) for c in source.columns])
    salted_src = (source.join(F.broadcast(hot), src_keys, "left")
                  .withColumn("_salt", F.when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
                              .otherwise(F.lit(0)))
                  .drop("_buckets"))
    hot_l = hot.select(*[F.col(s).alias(k) for s, k in pairs], "_buckets")
    salted_lkp = (lookup.join(F.broadcast(hot_l), lkp_keys, "left")
                  .withColumn("_lkp_salt", F.explode(
                      F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_buckets"))
    cond = _condition(salted_src, salted_lkp, pairs,
                      extra(salted_src, salted_lkp) if extra is not None else None)
    cond = cond & (salted_src["_salt"] == salted_lkp["_lkp_salt"])
    return salted_src.join(salted_lkp, cond, how).drop("_salt", "_lkp_salt")
