"""Find licence notices in texts.

A text is cut into overlapping windows of words.  Some minimum hashes of a
window's word pairs (its bands) are looked up among those of known notices:
if half of the pairs of a window and a notice are the same, the chance that no
band agrees is one half to the power of their number.  Only around windows
with a hit are the word pairs of the notices compared one by one.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let
from ledgerloom.llm.license_notices import NOTICES

#: Word pairs in a window, and from the start of one window to the next.
WINDOW, STEP = 7, 4
#: Bands of one hash each; a window that shares half of its pairs with a notice is missed once in 4,096.
BANDS = 12
#: Share of its word pairs that must be found of a notice with more than SHORT of them; of others, all must be.
CONTAINED, SHORT = 0.8, 12
_SEEDS = [(0x9E3779B97F4A7C15 * (band + 1) & 0xFFFFFFFFFFFFFFFF) - (1 << 63) for band in range(BANDS)]


def _pairs(text: Column) -> Column:
    """Hashes of neighbouring words, in order; letters and digits make words, case doesn't count."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return let(words, lambda w: F.when(F.size(w) < 2, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda k: F.xxhash64(F.get(w, k), F.get(w, k + 1)))))


def _band(pairs: Column, seed: int) -> Column:
    return F.array_min(F.transform(pairs, lambda pair: pair.bitwiseXOR(F.lit(seed))))


def _known(spark: SparkSession, notices: dict[str, tuple[str, ...]], contained: float) -> tuple[Column, list[int], list[list[int]]]:
    """The notices, all their word pairs, and for each band the minimum hashes of the notices' windows.

    A notice has its licence's name, its word pairs, those that must be found, and how many must be at least.
    """
    texts = [(name, text, re.findall(r"{(.*?)}", text)) for name, several in notices.items() for text in dict.fromkeys(several)]
    rows = (spark.createDataFrame(texts, "name string, text string, marked array<string>")
            .select("name", _pairs(F.col("text")).alias("pairs"), F.flatten(F.transform("marked", _pairs)).alias("marked")).collect())
    windows = spark.createDataFrame([(row.pairs[k:k + WINDOW],) for row in rows for k in range(max(1, len(row.pairs) - WINDOW + 1))],
                                    "pairs array<bigint>")
    bands = windows.agg(*(F.collect_set(_band(F.col("pairs"), seed)) for seed in _SEEDS)).first()

    def longs(values: list[int]) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})"

    known = [(row.name, sorted(set(row.pairs)), sorted(set(row.marked))) for row in rows]
    least = [len(pairs) if len(pairs) <= SHORT else contained * len(pairs) for _, pairs, _ in known]
    column = F.expr("array(" + ", ".join(
        f"named_struct('name', '{name}', 'pairs', {longs(pairs)}, 'marked', cast({longs(marked)} as array<bigint>), 'least', double({enough}))"
        for (name, pairs, marked), enough in zip(known, least)) + ")")
    return column, sorted({pair for _, pairs, _ in known for pair in pairs}), [sorted(band) for band in bands]


def find_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """Licences with a notice in each text: doc_id, licenses.

    ``licenses`` is an array of structs with the name and the largest share of
    the word pairs of one of its notices that was found in one place, by name;
    it is empty for a null, empty or other text.  A long notice may differ in
    some words (see ``contained``), but not in those in braces.  Each notice
    needs two words or more.  Rows are judged one by one, so null or repeated ids
    and other columns change nothing.
    """
    known, all_pairs, bands = _known(docs.sparkSession, notices, contained)

    def hit(window: Column) -> Column:
        return reduce(or_, (_band(window, seed).isin(values) for seed, values in zip(_SEEDS, bands)))

    def enough(notice: Column, pairs: Column) -> Column:
        return ((F.size(F.array_intersect(notice["pairs"], pairs)) >= notice["least"])
                & (F.size(F.array_except(notice["marked"], pairs)) == 0))

    def containment(notice: Column, pairs: Column, hits: Column) -> Column:
        """Largest share of the notice's word pairs around one of the hits; null if it is found around none."""
        size = F.size(notice["pairs"])
        near = F.transform(hits, lambda k: F.slice(pairs, F.greatest(F.lit(1), k + 1 - size), WINDOW + 2 * size))
        return F.array_max(F.transform(F.filter(near, lambda part: enough(notice, part)),
                                       lambda part: F.size(F.array_intersect(notice["pairs"], part)) / size))

    def verified(pairs: Column, hits: Column) -> Column:
        anywhere = let(F.array_intersect(F.array(*map(F.lit, all_pairs)), pairs),
                       lambda present: F.filter(known, lambda notice: enough(notice, present)))
        found = F.filter(F.transform(anywhere, lambda notice: F.struct(notice["name"].alias("name"), containment(notice, pairs, hits).alias("share"))),
                         lambda one: one["share"].isNotNull())
        return let(found, lambda found: F.transform(F.array_sort(F.array_distinct(found["name"])), lambda name: F.struct(
            name.alias("name"), F.array_max(F.filter(found, lambda one: one["name"] == name)["share"]).alias("containment"))))

    def licenses(pairs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(STEP))
        hits = F.filter(starts, lambda k: let(F.slice(pairs, k + 1, WINDOW), hit))
        none = F.array().cast("array<struct<name:string,containment:double>>")
        return F.when(F.size(pairs) == 0, none).otherwise(
            let(hits, lambda hits: F.when(F.size(hits) == 0, none).otherwise(verified(pairs, hits))))

    return docs.select("doc_id", let(_pairs(F.coalesce(docs["text"], F.lit(""))), licenses).alias("licenses"))
