"""Find secrets in texts by patterns, with an inverted index of trigrams.

Most patterns can match only texts that hold certain runs of three
characters.  Which ones is derived from the pattern: a choice of sets of
trigrams, one of which must be present in full.  An index from trigrams to
texts then gives the few texts worth searching; only those are matched against
the pattern.  Patterns that need no trigram are matched against all texts.
"""

from __future__ import annotations

import re
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of the group that holds the secret."""
    kind: str
    pattern: str
    group: int
    least: int


#: What may stand between the lines of a key: white space (also escaped), quotes, and marks of quotations and comments.
_BETWEEN = r"""(?:\\[nrt]|<br\x20?/?>|[\x20\t\r\n"'>#*+,;|\\])"""
_HEADER = r"(?:Proc-Type|DEK-Info):\x20*[^\x20\t\r\n\\]++"
#: A key runs to its END line; without one, to its last line of base64, which alone may be short.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?>(?:{_BETWEEN}*+(?:{_HEADER}|[A-Za-z0-9+/=]++))*+{_BETWEEN}*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}*+{_HEADER})*+(?:{_BETWEEN}*+[A-Za-z0-9+/=]{{16,}}+)*+(?:{_BETWEEN}++[A-Za-z0-9+/=]++(?![^\r\n\"'\\]))?+)")
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", _PRIVATE_KEY, 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
)
_MOST_CHOICES = 64


def trigram_choices(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which any match holds in full; none if a match may lack all."""
    def after(states: set[tuple[frozenset[str], str]], items: list) -> set[tuple[frozenset[str], str]]:
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                states = {(found | ({(tail + chr(value).lower())[-3:]} if len(tail) > 1 else set()),
                           (tail + chr(value).lower())[-2:]) for found, tail in states}
            elif name == "SUBPATTERN":
                states = after(states, value[-1])
            elif name == "BRANCH":
                states = set().union(*(after(states, branch) for branch in value[1]))
            elif name in ("MAX_REPEAT", "MIN_REPEAT"):
                least, most, repeated = value
                once = after(states, repeated)
                if most > 1:  # what follows may follow another round
                    once = {(found, "") for found, _ in once}
                states = once if least else states | once if most == 1 else {(found, "") for found, _ in states}
            else:
                states = {(found, "") for found, _ in states}
        return states

    choices = {found for found, _ in after({(frozenset(), "")}, list(parser.parse(pattern)))}
    return sorted(choices, key=sorted) if all(choices) and len(choices) <= _MOST_CHOICES else []


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Texts worth searching: key, rules (numbers of the rules whose trigrams it holds)."""
    needs = [(rule, choice, trigram, len(trigrams)) for rule, one in enumerate(rules)
             for choice, trigrams in enumerate(trigram_choices(one.pattern)) for trigram in sorted(trigrams)]
    trigrams = sorted({need[2] for need in needs})
    held = let(F.lower("text"), lambda text: F.array_compact(F.array(
        *(F.when(F.contains(text, F.lit(trigram)), F.lit(trigram)) for trigram in trigrams))))
    postings = texts.select("key", F.explode(held).alias("trigram")).distinct()
    names = ("rule", "choice", "trigram", "needed")
    wanted = F.broadcast(texts.sparkSession.range(1).select(F.inline(F.array(  # as many rows as the rules have trigrams
        *(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, need))) for need in needs)))))
    whole = (postings.join(wanted, "trigram").groupBy("key", "rule", "choice")
             .agg(F.count("*").alias("held"), F.first("needed").alias("needed")).where("held = needed"))
    return whole.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows, their texts, and a key that equal rows share (a null doc_id is a value like others)."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"), text.alias("text"),
                       F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(text).alias("hash")).alias("key"))


def _searched(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows with the rules whose pattern may match."""
    rows = _keyed(docs)
    indexed = [k for k, rule in enumerate(rules) if trigram_choices(rule.pattern)]
    always = F.array(*(F.lit(k) for k in range(len(rules)) if k not in indexed)).cast("array<int>")
    if not indexed:
        return rows.withColumn("rules", always)
    return (rows.join(_candidates(rows.select("key", "text"), rules), "key", "left")
            .withColumn("rules", F.concat(F.coalesce("rules", F.array().cast("array<int>")), always)))


def _cut(text: Column, rule: Rule, use) -> Column:
    """``use`` a struct of the parts between matches, the matches, and their groups with the secret."""
    return let(F.struct(F.split(text, rule.pattern, -1).alias("parts"),
                        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("found"),
                        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("secrets")), use)


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Matches from left to right without overlap, as structs of start, rule, end; those too short are left out."""
    empty = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def add(state: Column, one: Column) -> Column:
        start = state["end"] + one["gap"]
        end = start + one["length"]
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(one["secret"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    # Each step copies the list so far, so lists are built for runs of matches, about as many runs as
    # there are matches in each, and joined at the end.
    def placed(cut: Column) -> Column:
        lengths = F.transform(F.sequence(F.lit(0), F.size(cut["found"]) - 1), lambda k: F.struct(
            F.char_length(F.get(cut["parts"], k)).alias("gap"), F.char_length(F.get(cut["found"], k)).alias("length"),
            F.char_length(F.get(cut["secrets"], k)).alias("secret")))
        return let(lengths, lambda all_lengths: let(F.ceil(F.sqrt(F.size(all_lengths))).cast("int"), lambda held: let(F.transform(
            F.sequence(F.lit(0), F.floor((F.size(all_lengths) - 1) / held).cast("int")),
            lambda run: F.slice(all_lengths, run * held + 1, held)), joined)))

    def joined(runs: Column) -> Column:
        def begin(state: Column, run: Column) -> Column:
            end = F.aggregate(run, state["end"], lambda so_far, one: so_far + one["gap"] + one["length"])
            return F.struct(end.alias("end"), F.concat(state["begins"], F.array(state["end"])).alias("begins"))

        nowhere = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("begins"))
        return let(F.aggregate(runs, nowhere, begin, lambda state: state["begins"]), lambda begins: F.flatten(F.transform(
            runs, lambda run, k: F.aggregate(run, F.struct(F.get(begins, k).alias("end"), empty.alias("spans")), add,
                                             lambda state: state["spans"]))))

    return F.when(text.rlike(rule.pattern), _cut(text, rule, placed)).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in every text: doc_id, spans.

    ``spans`` is an array of structs with start and end (code points, the end
    exclusive) and the number of the rule, by start and then by rule.  A
    null or empty text has none.  One row comes back for each given row,
    also where ids are null or repeated; other columns are ignored.
    """
    found = [F.when(F.array_contains("rules", number), _spans(F.col("text"), number, rule))
             .otherwise(F.array().cast("array<struct<start:int,rule:int,end:int>>")) for number, rule in enumerate(rules)]
    return _searched(docs.select("doc_id", "text"), rules).select("row.doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def _replaced(text: Column, number: int, rule: Rule) -> Column:
    """The text with each secret of this rule replaced by its kind in brackets."""
    def joined(cut: Column) -> Column:
        def with_match(part: Column, k: Column) -> Column:
            secret = F.char_length(F.get(cut["secrets"], k)) >= rule.least
            return F.concat(part, F.when(secret, F.lit(f"[{rule.kind}]")).otherwise(F.coalesce(F.get(cut["found"], k), F.lit(""))))
        return F.array_join(F.transform(cut["parts"], with_match), "")

    return let(text, lambda now: F.when(F.array_contains("rules", number) & now.rlike(rule.pattern), _cut(now, rule, joined))
               .otherwise(now))


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns, with each secret in ``text`` replaced by its kind in brackets."""
    text = F.col("text")
    for number, rule in enumerate(rules):
        text = _replaced(text, number, rule)
    rows = _searched(docs, rules).withColumn("clean", F.when(F.col("row.text").isNotNull(), text))
    return rows.select(*(F.col("clean").alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns))
