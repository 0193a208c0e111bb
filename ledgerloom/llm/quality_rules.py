"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which a share (of symbols, capitals, repeated
words or repeated lines) is above a cutoff.  For every language the cutoff
is one that, by an exact binomial bound on labelled good documents, falsely
rejects at most a given share of them.  Languages with few labels share a
cutoff for which that holds over all languages.  The bounds hold for all
rules, languages and cutoffs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let, words_of

#: Shares that may serve as cutoff.
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.18, 0.25, 0.35, 0.5, 0.7)
#: False rejections of good documents that one rule may cause; chance that any bound fails.
FALSE_REJECTIONS, ERROR = 0.01, 0.05
RULES = ("symbols", "capitals", "repeats", "lines")
#: Words of a window; a document has to have MIN_WORDS, and at most MAX_REPEATED of them in repeated windows.
WINDOW, MIN_WORDS, MAX_REPEATED = 5, 10, 0.2


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more in the text, the first time included."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twice = let(placed, lambda p: F.filter(
            F.transform(p, lambda x, k: F.when(
                (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]), x["k"])), lambda k: k.isNotNull()))
        return let(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda here, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - here, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    windows = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda k: F.xxhash64(*(F.get(w, k + j) for j in range(WINDOW)))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def measures(text: Column) -> Column:
    """Struct of what the rules look at; all 0 for a null text.

    n_words; word_chars (code points in words); n_symbols; n_capitals; n_lines
    (that hold a word); n_dup_lines (of those, equal to an earlier one);
    n_repeat_words (in windows of five words found twice or more).
    """
    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
        return let(words_of(text), lambda words: let(lines, lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))))

    return let(F.coalesce(text, F.lit("")), of)


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > round(100 * MAX_REPEATED) * m["n_words"])


def _shares(m: Column) -> Column:
    """The share that each rule limits, in the order of RULES; 0 where there is nothing to divide by."""
    pairs = (("n_symbols", "word_chars"), ("n_capitals", "word_chars"), ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"))
    return F.array(*(F.coalesce(F.try_divide(m[a], m[b]), F.lit(0.0)) for a, b in pairs))


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Logarithm of the chance of at most ``k`` successes in ``n`` trials that each succeed with ``share``."""
    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + F.log(F.lit(share / (1 - share)))
        high = F.greatest(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log(F.exp(state["total"] - high) + F.exp(term - high))).alias("total"))

    none = n * F.log(F.lit(1 - share))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda state: state["total"])


def certified_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                      error: float = ERROR) -> DataFrame:
    """The cutoff of every rule for each language: lang, cutoffs (a map from the rule's number).

    ``measured`` has doc_id, lang and m (see :func:`measures`); ``labels`` has
    doc_id and quality (1: good).  A cutoff is certified if good documents
    above it are so few that a rate over ``false_rejections`` would show that
    few with a small chance.  Cutoffs are tested from the loosest on, up to the
    first that fails, so the chance needn't be divided by their number: half of
    ``error`` is shared by the rules of all languages, half by the rules on all
    languages together.  Of the certified cutoffs, the one is taken that tells
    junk from good documents best.  A language without one, for want of
    labels, gets one certified on all languages together, unless it rejects
    too large a share of that language's own good documents.
    """
    labelled = measured.join(labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id")
    rows = labelled.where(~base_failed(F.col("m"))).select("lang", F.col("quality").cast("long").alias("quality"), _shares(F.col("m")).alias("shares"))
    unlabelled = measured.select("lang").distinct().select(  # so that languages without labels are there too
        "lang", F.lit(None).cast("long").alias("quality"), F.array(*(F.lit(0.0) for _ in RULES)).alias("shares"))

    def above(count: Column) -> Column:
        return F.array(*(F.coalesce(F.sum(F.when(F.col("share") > cutoff, count)), F.lit(0)) for cutoff in CUTOFFS))

    good, junk = F.col("quality"), 1 - F.col("quality")
    counts = (rows.unionByName(unlabelled).select("lang", "quality", F.posexplode("shares").alias("rule", "share"))
              .groupBy("lang", "rule").agg(F.coalesce(F.sum(good), F.lit(0)).alias("good"), F.coalesce(F.sum(junk), F.lit(0)).alias("junk"),
                                           F.arrays_zip(above(good).alias("rejected"), above(junk).alias("found")).alias("above")))
    tried = counts.select("lang", "rule", "good", "junk", F.posexplode("above").alias("cutoff", "above")).select(
        "lang", "rule", "cutoff", "good", "junk", "above.rejected", "above.found")
    names = ("rejected", "found", "good", "junk")
    together = tried.groupBy("rule", "cutoff").agg(*(F.sum(name).alias(f"all_{name}") for name in names), F.count("*").alias("languages"))

    def certified(rejected: str, good: str, tests: Column) -> Column:
        return (F.col(rejected) < false_rejections * F.col(good)) & (
            binomial_tail(F.col(rejected), F.col(good), false_rejections) <= F.log(error / 2 / tests))

    def best(allowed: Column, rejected: str, found: str, good: str, junk: str) -> Column:
        gain = F.col(found) / F.col(junk) - F.col(rejected) / F.col(good)
        return F.max_by("cutoff", F.when(allowed & (F.col(found) > 0), F.struct(gain, "cutoff")))

    tests = F.lit(len(RULES))
    own = certified("rejected", "good", tests * F.col("languages"))
    shared = certified("all_rejected", "all_good", tests) & (F.col("rejected") <= false_rejections * F.col("good"))
    chosen = tried.join(F.broadcast(together), ["rule", "cutoff"]).groupBy("lang", "rule").agg(  # a row for each rule and cutoff
        F.coalesce(best(own, *names), best(shared, *(f"all_{name}" for name in names))).alias("cutoff"))
    cutoff = F.get(F.array(*map(F.lit, CUTOFFS)), F.col("cutoff"))
    return chosen.where("cutoff is not null").groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", cutoff))).alias("cutoffs"))


def kept(m: Column, cutoffs: Column) -> Column:
    """Whether a document passes the base rules and those of its language's cutoffs."""
    over = F.exists(F.transform(_shares(m), lambda share, k: share > F.try_element_at(cutoffs, k)), lambda x: F.coalesce(x, F.lit(False)))
    return ~base_failed(m) & ~F.coalesce(over, F.lit(False))


def with_cutoffs(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the cutoffs of each row's language (null where it has none); rows with a null ``lang`` are a language of their own."""
    return rows.join(cutoffs.withColumnRenamed("lang", "cutoffs_of"), F.col("lang").eqNullSafe(F.col("cutoffs_of")), "left").drop("cutoffs_of")


def judge_quality(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document: doc_id, m, base_failed, kept.

    A null, empty or short text fails the base rules.  Each row is judged by
    itself; rows without a doc_id are judged but don't help to find cutoffs.
    """
    return with_cutoffs(measured, certified_cutoffs(measured, labels)).select(
        "doc_id", "m", base_failed(F.col("m")).alias("base_failed"), kept(F.col("m"), F.col("cutoffs")).alias("kept"))


def good_documents(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The rows that pass, with all their columns; cutoffs come from :func:`certified_cutoffs`."""
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"), docs["lang"].alias("lang"))
    return with_cutoffs(rows, cutoffs).where(
        let(measures(F.col("row.text")), lambda m: kept(m, F.col("cutoffs")))).select("row.*")
